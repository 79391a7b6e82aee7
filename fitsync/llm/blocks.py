"""Multi-hop shuffle of packed record blocks between large numbers of senders and shards.

Each sender emits one block per shard. With millions of both, a block would hold a single record,
and a hot key present in every sender would send millions of blocks to one shard. Above
``max_blocks``, blocks are therefore routed through relays. Each relay serves a subset of senders
and a contiguous range of shards. It deduplicates keys, sums their counts and forwards the result.
Responses follow the same route in reverse.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fitsync.llm.arrays import lengths_to_offsets, mix64, row_sums, is_run_start
from fitsync.llm.words import text_bytes

# Approximate block limit per sender or shard. One relay level supports the square of this limit.
MAX_BLOCKS_SETTING = "spark.fitsync.maxBlocks"
_MAX_BLOCKS_DEFAULT = 16_384

# Equal-length arrays by column name, and the NumPy dtypes used to serialize them.
Records = dict[str, np.ndarray]
Layout = Mapping[str, str]


@dataclass(frozen=True)
class ShuffleRoute:
    """One shuffle hop, with ``span`` relays per ``span`` shards. A span of 1 targets shards directly.

    Each hop divides the span by ``fan``. Records are keyed by all columns except ``count``.
    """

    layout: Layout
    span: int = 1
    fan: int = 1

    @classmethod
    def between(
        cls, spark: SparkSession, num_senders: int, num_shards: int, layout: Layout
    ) -> ShuffleRoute:
        max_blocks = max(
            int(spark.conf.get(MAX_BLOCKS_SETTING, str(_MAX_BLOCKS_DEFAULT))), 2
        )
        num_endpoints = max(num_senders, num_shards)
        hops = 1
        while max_blocks**hops < num_endpoints:
            hops += 1
        fan_out = math.ceil(num_endpoints ** (1 / hops))
        return cls(layout, fan_out ** (hops - 1), fan_out)

    @property
    def schema(self) -> str:
        return (
            f"sender long, relay long, shard long, {block_columns_ddl(self._columns)}"
        )

    @property
    def last(self) -> ShuffleRoute:
        return self if self.span == 1 else self._next.last

    def blocks(
        self, sender: int, shard_ids: np.ndarray, records: Records
    ) -> pa.RecordBatch:
        routing_columns = (
            {"within_span": shard_ids % self.span} if self.span > 1 else {}
        )
        blocks = pack_shard_blocks(
            shard_ids // self.span, records | routing_columns, self._columns
        )
        sender_ids = np.full(len(blocks["shard"]), sender)
        relay_ids = (mix64(sender_ids) % self.span).view(np.int64)
        return pa.record_batch({"sender": sender_ids, "relay": relay_ids, **blocks})

    def delivered(self, blocks: DataFrame) -> DataFrame:
        """Route blocks to their shards and return them in the layout of the ``last`` hop."""
        return (
            blocks if self.span == 1 else self._next.delivered(self._passed_on(blocks))
        )

    def answered(
        self,
        blocks: DataFrame,
        response_layout: Layout,
        shard_handler: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Route request blocks to ``shard_handler`` and return one response per block."""
        if self.span == 1:
            return shard_handler(blocks)

        def relay_responses(
            request_blocks: pa.Table, response_blocks: pa.Table
        ) -> pa.Table:
            responses = unpack_blocks(response_blocks.sort_by("shard"), response_layout)
            return self.reply(
                request_blocks,
                select(responses, self._merged(request_blocks)[1]),
                response_layout,
            )

        responses_df = self._next.answered(
            self._passed_on(blocks), response_layout, shard_handler
        )
        responses_df = responses_df.withColumn("span", expr(f"shard DIV {self.fan:d}"))
        cogrouped = blocks.groupBy("relay", "shard").cogroup(
            responses_df.groupBy("sender", "span")
        )
        return cogrouped.applyInArrow(relay_responses, response_schema(response_layout))

    def reply(
        self, request_blocks: pa.Table, responses: Records, response_layout: Layout
    ) -> pa.Table:
        """Pack per-record responses into one response block per request block."""
        name, dtype = next(iter(self.layout.items()))
        record_counts = (
            pc.binary_length(request_blocks[name]).to_numpy()
            // np.dtype(dtype).itemsize
        )
        response_blocks = _pack_records(
            responses, lengths_to_offsets(record_counts), response_layout
        )
        return pa.table(
            {
                "sender": request_blocks["sender"],
                "shard": request_blocks["shard"],
                **response_blocks,
            }
        )

    @property
    def _columns(self) -> Layout:
        return self.layout if self.span == 1 else {**self.layout, "within_span": "u4"}

    @property
    def _next(self) -> ShuffleRoute:
        layout = {
            name: "i8" if name == "count" else dtype
            for name, dtype in self.layout.items()
        }
        return ShuffleRoute(layout, self.span // self.fan, self.fan)

    def _passed_on(self, blocks: DataFrame) -> DataFrame:
        def merge_and_forward(request_blocks: pa.Table) -> pa.Table:
            merged = self._merged(request_blocks)[0]
            shard_ids = request_blocks["shard"][0].as_py() * self.span + merged[
                "within_span"
            ].astype(np.int64)
            return pa.table(
                self._next.blocks(request_blocks["relay"][0].as_py(), shard_ids, merged)
            )

        return blocks.groupBy("relay", "shard").applyInArrow(
            merge_and_forward, self._next.schema
        )

    def _merged(self, request_blocks: pa.Table) -> tuple[Records, np.ndarray]:
        """Deduplicate records by key, summing any counts.

        Return the merged records sorted by shard, and each input record's index into them.
        """
        records = unpack_blocks(request_blocks, self._columns)
        keys = [values for name, values in records.items() if name != "count"]
        order = np.lexsort(keys)
        is_group_start = np.any([is_run_start(key[order]) for key in keys], axis=0)
        merged = select(records, order[is_group_start])
        inverse = np.empty_like(order)
        inverse[order] = np.cumsum(is_group_start) - 1
        if "count" in records:
            offsets = np.append(np.flatnonzero(is_group_start), len(order))
            merged["count"] = row_sums(records["count"][order], offsets, np.int64)
        return merged, inverse


def block_columns_ddl(layout: Layout) -> str:
    return ", ".join(f"`{name}` binary" for name in layout)


def response_schema(response_layout: Layout) -> str:
    return f"sender long, shard long, {block_columns_ddl(response_layout)}"


def pack_shard_blocks(
    shard_ids: np.ndarray, records: Records, layout: Layout
) -> dict[str, pa.Array]:
    """Pack records into one row per ``shard``, with one binary value per column."""
    order = np.argsort(shard_ids, kind="stable")
    sorted_ids = shard_ids[order].astype(np.int64)
    starts = np.flatnonzero(is_run_start(sorted_ids))
    blocks = _pack_records(
        select(records, order), np.append(starts, len(order)), layout
    )
    return {"shard": pa.array(sorted_ids[starts]), **blocks}


def unpack_blocks(blocks: pa.Table, layout: Layout) -> Records:
    """Unpack all blocks and concatenate their records."""
    return {
        name: text_bytes(blocks[name].cast(pa.large_binary()).combine_chunks())[0].view(
            dtype
        )
        for name, dtype in layout.items()
    }


def select(records: Records, rows: np.ndarray | slice) -> Records:
    return {name: values[rows] for name, values in records.items()}


def _pack_records(
    records: Records, offsets: np.ndarray, layout: Layout
) -> dict[str, pa.Array]:
    blocks = {}
    for name, dtype in layout.items():
        values = np.ascontiguousarray(records[name], dtype)
        byte_offsets = pa.py_buffer(offsets * values.itemsize)
        data = pa.py_buffer(values.view(np.uint8))
        packed = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, [None, byte_offsets, data]
        )
        blocks[name] = packed.cast(pa.binary())
    return blocks
