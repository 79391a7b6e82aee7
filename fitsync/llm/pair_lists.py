"""Aggregate pair counts across bundles without shuffling one row per pair.

Larger corpora have more frequent words, which form many more rare pairs. Each bundle therefore
emits its pairs as one row of list columns per shard, which takes a third of the bytes per pair.

Pairs are sharded by their rarer id to avoid skew. Ids are ranked by frequency, so a very common id
is almost never the shard key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fitsync.llm.batches import to_pyarrow_schema
from fitsync.llm.blocks import ShuffleRoute

# Yields the left ids, right ids and counts of a record batch in chunks of bounded size.
PairExtractor = Callable[[pa.RecordBatch], Iterable[Sequence[np.ndarray]]]

# The more common id is encoded as a band of this many ids plus an offset. The band is usually 0.
_BAND_SIZE = 2**15

_PAIR_LIST_SCHEMA = (
    "shard long, rarer array<long>, band array<int>, place array<short>, "
    "rarer_first array<boolean>, count array<int>"
)
_PAIR_COUNT_SCHEMA = "left long, right long, count long"


def find_frequent_pairs(
    df: DataFrame, extract_pairs: PairExtractor, num_shards: int, min_count: int
) -> DataFrame:
    """Return ``left``, ``right`` and ``count`` for pairs that occur at least ``min_count`` times.

    Uses a multi-stage shuffle when the shard count would make the lists too short (see ``blocks``).
    """
    arrow_schema = to_pyarrow_schema(_PAIR_COUNT_SCHEMA)

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = arrow_schema.empty_table()
        for batch in batches:
            tables = [
                totals,
                *(
                    pa.table(pairs, schema=arrow_schema)
                    for pairs in _unpack_pairs(batch)
                ),
            ]
            grouped = pa.concat_tables(tables).group_by(
                ["left", "right"], use_threads=False
            )
            totals = grouped.aggregate([("count", "sum")]).rename_columns(
                {"count_sum": "count"}
            )
        yield from totals.filter(
            pc.greater_equal(totals["count"], min_count)
        ).to_batches()

    route = ShuffleRoute.between(df.sparkSession, 0, num_shards, {})
    shards_per_task = route.span
    lists = _shuffle_pair_lists(df, extract_pairs, num_shards, shards_per_task)
    while shards_per_task > 1:
        shards_per_task //= route.fan
        lists = _shuffle_pair_lists(lists, _unpack_pairs, num_shards, shards_per_task)
    return lists.groupBy("shard").applyInArrow(aggregate_shard, _PAIR_COUNT_SCHEMA)


def _shuffle_pair_lists(
    df: DataFrame, extract_pairs: PairExtractor, num_shards: int, shards_per_task: int
) -> DataFrame:
    """Pack pairs into list columns and repartition to one task per ``shards_per_task`` shards."""
    arrow_schema = to_pyarrow_schema(_PAIR_LIST_SCHEMA)

    def pack_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right, counts in (
            pairs for batch in batches for pairs in extract_pairs(batch)
        ):
            rare_ids = np.maximum(left, right)
            common_ids = np.minimum(left, right)
            arrays = [
                rare_ids % num_shards // shards_per_task,
                rare_ids,
                *divmod(common_ids, _BAND_SIZE),
                left > right,
                counts,
            ]
            # Sorting produces runs of equal values, which compress well in the shuffle.
            pairs = pa.table(arrays, arrow_schema.names).take(
                np.argsort(rare_ids, kind="stable")
            )
            grouped = pairs.group_by("shard", use_threads=False)
            lists = grouped.aggregate(
                [(name, "list") for name in arrow_schema.names[1:]]
            )
            yield from lists.rename_columns(arrow_schema.names).cast(
                arrow_schema
            ).to_batches()

    return df.mapInArrow(pack_pairs, _PAIR_LIST_SCHEMA).repartition(
        math.ceil(num_shards / shards_per_task), "shard"
    )


def _unpack_pairs(lists: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    arrays = (
        column.flatten().to_numpy(zero_copy_only=False) for column in lists.columns[1:]
    )
    rare_ids, bands, offsets, is_rare_first, counts = arrays
    common_ids = bands.astype(np.int64) * _BAND_SIZE + offsets
    yield [
        np.where(is_rare_first, rare_ids, common_ids),
        np.where(is_rare_first, common_ids, rare_ids),
        counts,
    ]
