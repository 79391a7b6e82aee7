"""Joins on keys too numerous to store one per row, such as every shingle in a corpus.

Documents are packed into *bundles* of a few megabytes. Each bundle sends its distinct keys to the
*shards* that own them, as one block of packed columns per shard, and receives responses in the
same order. A key therefore costs only a few shuffle bytes and carries no document id. Each bundle
requests a key only once, and with very many bundles, relays deduplicate the requests further
(see ``blocks``). Even a hot key found in a third of all documents does not overload any task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.types import StructType

from fitsync.llm.arrays import hash_to_range
from fitsync.llm.batches import Columns, to_pyarrow_schema, sliced
from fitsync.llm.blocks import (
    Layout,
    Records,
    ShuffleRoute,
    unpack_blocks,
    response_schema,
    select,
)
from fitsync.llm.storage import stored
from fitsync.llm.words import text_bytes

BUNDLE_BYTES = 2 * 1024**2
TEXT_BYTES_PER_SHARD = 4 * 1024**2

_MIN_SHARDS = 16
_MAX_COUNT = np.iinfo(np.uint16).max

# Yields (shard ids, requests), receives the responses via send(), then yields its output columns.
Step = Generator[tuple[np.ndarray, Records] | Columns, Records, None]


@dataclass(frozen=True)
class ShardLookup:
    """A sharded lookup, where ``respond(requests, state)`` handles one shard's requests in order.

    ``question`` and ``answer`` are the request and response layouts. ``states`` optionally holds
    one row per ``shard``; ``state`` is a list containing that row, if any. Set ``shards`` to the
    shard count to let relays merge duplicate requests (see ``blocks``).
    """

    question: Layout
    answer: Layout
    respond: Callable[[Records, list[dict]], Records]
    states: DataFrame | None = None
    shards: int | None = None


def pack_bundles(docs: DataFrame, bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """Pack documents into bundles with a ``bundle`` id, compressed ``rows`` and ``text_bytes``.

    Materialize the result to keep the ids stable.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in sliced(batches, bundle_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            size = len(text_bytes(batch["text"])[0])
            yield pa.record_batch(
                {"rows": [sink.getvalue().to_pybytes()], "text_bytes": [size]}
            )

    packed = docs.mapInArrow(pack_partition, "rows binary, text_bytes long")
    return packed.withColumn("bundle", monotonically_increasing_id())


def unpack_bundle(bundle: dict) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(bundle["rows"], options=options).read_next_batch()


def iter_rows(rows: pa.RecordBatch | pa.Table) -> Iterator[dict]:
    for index in range(len(rows)):
        yield from rows.slice(index, 1).to_pylist()


def compute_shard_count(total_text_bytes: int | None) -> int:
    return max(_MIN_SHARDS, math.ceil((total_text_bytes or 0) / TEXT_BYTES_PER_SHARD))


def hash_to_address(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Encode each hash as a shard id (high 32 bits) and an in-shard fingerprint (low 32 bits)."""
    return hash_to_range(hashes, shards) << 32 | hashes.view(np.int64) & 0xFFFFFFFF


def map_with_shard_lookup(
    bundles: DataFrame,
    step: Callable[[dict], Step],
    lookup: ShardLookup,
    schema: str | StructType,
    num_waves: int = 1,
) -> DataFrame:
    """Run ``step`` on each row of a materialized table, resolving its requests against the shards.

    The step runs twice, first to emit its requests and then to completion, and must emit the same
    requests both times. Executors keep no state in between, so any task can be retried. With
    ``num_waves > 1``, bundles are processed in sequential waves whose responses are materialized,
    so only one wave's requests are on disk at a time.
    """
    response_layout = lookup.answer
    respond = lookup.respond
    arrow_schema = to_pyarrow_schema(schema)
    route = ShuffleRoute(lookup.question)
    if lookup.shards:
        route = ShuffleRoute.between(
            bundles.sparkSession, bundles.count(), lookup.shards, lookup.question
        )

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle in iter_rows(batch):
                yield route.blocks(bundle["bundle"], *next(step(bundle)))

    def handle_requests(blocks: pa.Table, state: list[dict]) -> pa.Table:
        responses = respond(unpack_blocks(blocks, route.last.layout), state)
        return route.last.reply(blocks, responses, response_layout)

    def query_shards(blocks: DataFrame) -> DataFrame:
        requests_by_shard = blocks.groupBy("shard")
        if lookup.states is None:
            return requests_by_shard.applyInArrow(
                lambda group: handle_requests(group, []),
                response_schema(response_layout),
            )
        return requests_by_shard.cogroup(lookup.states.groupBy("shard")).applyInArrow(
            lambda group, state: handle_requests(group, state.to_pylist()),
            response_schema(response_layout),
        )

    def fetch_responses(bundles_df: DataFrame) -> DataFrame:
        return route.answered(
            bundles_df.mapInArrow(emit_requests, route.schema),
            response_layout,
            query_shards,
        )

    def complete_step(bundle_table: pa.Table, response_blocks: pa.Table) -> pa.Table:
        generator = step(next(iter_rows(bundle_table)))
        order = np.argsort(next(generator)[0] // route.span, kind="stable")
        inverse = np.empty_like(order)
        inverse[order] = np.arange(len(order))
        responses = select(
            unpack_blocks(response_blocks.sort_by("shard"), response_layout), inverse
        )
        return pa.table(generator.send(responses), schema=arrow_schema)

    if num_waves == 1:
        responses_df = fetch_responses(bundles)
    else:
        wave_id = pmod(xxhash64("bundle"), lit(num_waves))
        wave_responses = (
            stored(fetch_responses(bundles.filter(wave_id == wave)))
            for wave in range(num_waves)
        )
        responses_df = reduce(DataFrame.union, wave_responses)
    return (
        bundles.groupBy("bundle")
        .cogroup(responses_df.groupBy("sender"))
        .applyInArrow(complete_step, schema)
    )


def with_corpus_counts(
    bundles: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], tuple[np.ndarray, object]],
    build_output: Callable[[dict, pa.RecordBatch, object, np.ndarray], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Transform each bundle using the corpus-wide counts of its keys.

    ``extract_keys(rows)`` returns 64-bit hashes and a context object for
    ``build_output(bundle, rows, context, counts)``. Counts are consistent across bundles and
    saturate at 65,535. They are otherwise never underestimated, but fingerprint collisions inflate
    the count for about one key in a few thousand.
    """
    num_shards = compute_shard_count(bundles.agg(F.sum("text_bytes")).first()[0])

    def step(bundle: dict) -> Step:
        rows = unpack_bundle(bundle)
        keys, context = extract_keys(rows)
        addresses, inverse, counts = np.unique(
            hash_to_address(keys, num_shards), return_inverse=True, return_counts=True
        )
        requests = {"fingerprint": addresses, "count": np.minimum(counts, _MAX_COUNT)}
        responses = yield addresses >> 32, requests
        yield build_output(bundle, rows, context, responses["count"][inverse])

    def sum_counts(requests: Records, _: list) -> Records:
        inverse = np.unique(requests["fingerprint"], return_inverse=True)[1]
        totals = np.bincount(inverse, requests["count"])
        return {"count": np.minimum(totals, _MAX_COUNT).astype(np.uint16)[inverse]}

    count_lookup = ShardLookup(
        {"fingerprint": "u4", "count": "u2"},
        {"count": "u2"},
        sum_counts,
        shards=num_shards,
    )
    return map_with_shard_lookup(bundles, step, count_lookup, schema)
