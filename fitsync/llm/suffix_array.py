"""Distributed suffix sorting over many strings, using the difference cover {1, 2} modulo 3.

Implements DC3 (Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction", 2006),
with each sort run as a shuffle-based sample sort (Kulla and Sanders, "Scalable parallel suffix
array construction", 2007).

Each string is a row with a ``bundle`` ID and ``symbols``, a packed array of positive 64-bit
integers. Lexicographic names and ranks store the range partition ID in the high bits and the
position within that range in the low bits. This preserves order without a cumulative count across
ranges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from fitsync.llm.arrays import mix64
from fitsync.llm.blocks import (
    Layout,
    Records,
    block_columns_ddl,
    unpack_blocks,
    select,
    pack_shard_blocks,
)
from fitsync.llm.bundles import ShardLookup, Step, iter_rows, map_with_shard_lookup
from fitsync.llm.storage import MaterializeFn

POSITION_BITS = 40
SUFFIXES_PER_RANGE = 50_000

# These limit the sample collected to choose the splitters, and the size of the splitter broadcast.
MAX_RANGES = 2**17
_MAX_SAMPLE_SIZE = 2**20
_SAMPLES_PER_RANGE = 64

# A suffix record: its position modulo 3, its first two symbols, the ranks of the suffixes at
# offsets 0 to 2 (where those are in the DC3 sample), and a random salt that spreads equal suffixes
# across ranges.
_SUFFIX_DTYPES = {
    "residue": "u1",
    **dict.fromkeys(["symbol0", "symbol1", "rank0", "rank1", "rank2"], "i8"),
    "tie_break": "u4",
}


@dataclass(frozen=True)
class SuffixSorter:
    """Sorts about ``size`` items using range partitions that each fit in one task."""

    store: MaterializeFn
    size: int
    range_size: int = SUFFIXES_PER_RANGE

    def ranks(self, strings_df: DataFrame, depth: int) -> DataFrame:
        """Return the packed global ``ranks`` of the suffixes of each ``bundle``.

        Suffixes are ordered by their first ``depth`` symbols, and a suffix sorts before any longer
        suffix it is a prefix of. Suffixes that match to that depth are ordered arbitrarily and may
        share a rank. Each recursion level sorts two thirds of the previous level's suffixes, to a
        third of the depth.
        """
        sample_sorter = replace(self, size=math.ceil(self.size * 2 / 3))
        names_df = sample_sorter.names(strings_df, _build_sample_triple_keys, width=24)
        if depth <= 3:
            sample_ranks_df = names_df.withColumnRenamed("symbols", "ranks")
        else:
            sample_ranks_df = sample_sorter.ranks(names_df, math.ceil(depth / 3))
        return self._merged(strings_df.join(sample_ranks_df, "bundle"))

    def names(
        self, df: DataFrame, key_fn: Callable[[dict], np.ndarray], width: int
    ) -> DataFrame:
        """Encode each row's ``width``-byte keys as order-preserving integer ``symbols``."""
        layout = {"key": f"S{width}"}
        splitters = self._splitters(
            df,
            lambda row: {"key": np.unique(key_fn(row))},
            layout,
            lambda records: records["key"],
        )

        def encode_keys(row: dict) -> Step:
            keys, inverse_idx = np.unique(key_fn(row), return_inverse=True)
            range_ids = np.searchsorted(splitters.value["key"], keys)
            responses = yield range_ids, {"key": keys}
            symbols = (range_ids << POSITION_BITS) + responses["place"] + 1
            yield {
                "bundle": [row["bundle"]],
                "symbols": [symbols[inverse_idx].tobytes()],
            }

        def rank_keys(requests: Records, _: list) -> Records:
            return {"place": np.unique(requests["key"], return_inverse=True)[1]}

        lookup = ShardLookup(layout, {"place": "u4"}, rank_keys)
        return self.store(
            map_with_shard_lookup(
                df, encode_keys, lookup, "bundle long, symbols binary"
            )
        )

    def _merged(self, strings_df: DataFrame) -> DataFrame:
        """Merge the non-sample suffixes with the already ranked sample suffixes."""
        splitters = self._splitters(
            strings_df,
            _build_suffix_records,
            _SUFFIX_DTYPES,
            lambda records: _count_smaller_suffixes(records, records),
        )

        def rank_suffixes(row: dict) -> Step:
            suffixes = _build_suffix_records(row)
            range_ids = _count_smaller_suffixes(suffixes, splitters.value)
            responses = yield range_ids, suffixes
            ranks = (range_ids << POSITION_BITS) + responses["place"] + 1
            yield {"bundle": [row["bundle"]], "ranks": [ranks.tobytes()]}

        lookup = ShardLookup(
            _SUFFIX_DTYPES,
            {"place": "u4"},
            lambda records, _: {"place": _count_smaller_suffixes(records, records)},
        )
        return self.store(
            map_with_shard_lookup(
                strings_df, rank_suffixes, lookup, "bundle long, ranks binary"
            )
        )

    def _splitters(
        self,
        df: DataFrame,
        records_fn: Callable[[dict], Records],
        layout: Layout,
        sort_key: Callable[[Records], np.ndarray],
    ) -> Broadcast:
        """Broadcast the range boundaries, taken at even intervals from a sorted sample."""
        sc = df.sparkSession.sparkContext
        num_ranges = min(math.ceil(self.size / self.range_size), MAX_RANGES)
        if num_ranges <= 1:
            return sc.broadcast(
                {name: np.empty(0, dtype) for name, dtype in layout.items()}
            )
        sample_rate = min(num_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLE_SIZE) / self.size

        def sample_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in iter_rows(batch):
                    records = records_fn(row)
                    random_values = np.random.default_rng(row["bundle"]).random(
                        len(records[min(layout)])
                    )
                    sample_idx = np.flatnonzero(random_values < sample_rate)
                    yield pa.record_batch(
                        pack_shard_blocks(
                            0 * sample_idx, select(records, sample_idx), layout
                        )
                    )

        blocks = df.mapInArrow(
            sample_records, f"shard long, {block_columns_ddl(layout)}"
        ).toArrow()
        sample = unpack_blocks(blocks, layout)
        order = np.argsort(sort_key(sample))
        stride = max(1, math.ceil(len(order) / num_ranges))
        return sc.broadcast(select(sample, order[stride::stride]))


def _encode_sort_key(*columns: np.ndarray) -> np.ndarray:
    """Encode non-negative integer columns as byte strings that sort in tuple order."""
    return np.stack(columns, axis=1).astype(">u8").view(f"S{8 * len(columns)}").ravel()


def _pad_and_sample(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-padded symbols and the DC3 sample positions.

    The positions are 1, 4, 7, ... followed by 2, 5, 8, ..., so consecutive triples are adjacent in
    the string. The first padding zero counts as a position, so the last triple of each residue
    class contains the end-of-string sentinel.
    """
    symbols = np.frombuffer(row["symbols"], np.int64)
    positions_by_residue = [
        np.arange(residue, len(symbols) + 1, 3) for residue in (1, 2)
    ]
    return np.append(symbols, [0, 0, 0]), np.concatenate(positions_by_residue)


def _build_sample_triple_keys(row: dict) -> np.ndarray:
    symbols, sample_idx = _pad_and_sample(row)
    return _encode_sort_key(
        symbols[sample_idx], symbols[sample_idx + 1], symbols[sample_idx + 2]
    )


def _build_suffix_records(row: dict) -> Records:
    symbols, sample_idx = _pad_and_sample(row)
    ranks = np.zeros_like(symbols)
    ranks[sample_idx] = np.frombuffer(row["ranks"], np.int64)
    positions = np.arange(len(symbols) - 3)
    return {
        "residue": positions % 3,
        **{f"symbol{shift}": symbols[positions + shift] for shift in range(2)},
        **{f"rank{shift}": ranks[positions + shift] for shift in range(3)},
        "tie_break": mix64(mix64(positions) + np.uint64(row["bundle"])).astype(
            np.uint32
        ),
    }


def _count_smaller_suffixes(suffixes: Records, others: Records) -> np.ndarray:
    """For each suffix, count the suffixes in ``others`` that sort before it.

    For any two residues, a shift of at most two moves both into the DC3 sample. Two suffixes can
    therefore be compared by the symbols before that shift, and then by the ranks at the shift.
    """

    def build_sort_keys(records: Records, mask: np.ndarray, shift: int) -> np.ndarray:
        fields = [
            *(f"symbol{offset}" for offset in range(shift)),
            f"rank{shift}",
            "tie_break",
        ]
        return _encode_sort_key(*(records[field][mask] for field in fields))

    counts = np.zeros(len(suffixes["residue"]), np.int64)
    for residue, other_residue in product(range(3), repeat=2):
        shift = next(
            offset
            for offset in range(3)
            if (residue + offset) % 3 and (other_residue + offset) % 3
        )
        mask = suffixes["residue"] == residue
        sorted_keys = np.sort(
            build_sort_keys(others, others["residue"] == other_residue, shift)
        )
        counts[mask] += np.searchsorted(
            sorted_keys, build_sort_keys(suffixes, mask, shift)
        )
    return counts
