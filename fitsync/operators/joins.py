"""Skew-tolerant joins of many rows against one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    xxhash64,
    zeroifnull,
)

# Maximum number of 64-bit words in the ``flag_possible_matches`` Bloom filter; a power of two.
SIEVE_WORDS = 2**21


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a lookup table grouped by the join key, while letting Spark split a hot key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. A
    table already partitioned by the join key is not reshuffled, which sends all rows of a hot key
    to one task. Adding the key's hash to the join keys forces a shuffle on both sides. Spark still
    broadcasts the table if it is small enough.
    """
    key_hash = xxhash64(*on)
    left_df = rows.withColumn("_key_hash", key_hash)
    right_df = table.withColumn("_key_hash", key_hash)
    return left_df.join(right_df, ["_key_hash", *on], how).drop("_key_hash")


def semi_join(rows: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key exists in ``other_df``. Handles skew on either side."""
    return lookup_join(rows, other_df.select(*on).distinct(), on, "left_semi")


def flag_matches(
    rows: DataFrame, other_df: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag the rows whose join key exists in ``other_df``. Handles skew on either side.

    Use this when the key is expensive to compute. Spark pushes semi and anti joins below the
    projection that computes their key, and then recomputes it for every comparison.
    """
    keys_df = other_df.select(*on).distinct().withColumn(flag_col, lit(True))
    return lookup_join(rows, keys_df, on).withColumn(
        flag_col, coalesce(flag_col, lit(False))
    )


def flag_possible_matches(
    rows: DataFrame, other_df: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag the rows whose join key may exist in ``other_df``, without shuffling the rows.

    Each key in ``other_df`` sets one bit in a Bloom filter of bounded size. There are no false
    negatives, and with ten million keys the false positive rate is about one in fourteen. Only the
    flagged rows need an exact join, which avoids shuffling the remaining wide rows.
    """
    key_hash = xxhash64(*on)
    word_col = f"_{flag_col}_word"
    bits_col = f"_{flag_col}_bits"
    word_index = shiftright(key_hash, 6).bitwiseAND(SIEVE_WORDS - 1)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_df = other_df.groupBy(word_index.alias(word_col)).agg(
        bit_or(bit_mask).alias(bits_col)
    )
    joined_df = rows.join(broadcast(bloom_df), word_index == col(word_col), "left")
    return joined_df.withColumn(
        flag_col, zeroifnull(bits_col).bitwiseAND(bit_mask) != 0
    ).drop(word_col, bits_col)


def left_join_one_to_many(
    parent_df: DataFrame, rows: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join ``parent_df``, which has one row per key, to its many child rows.

    Spark never splits a skewed right side of a left join, so this uses an inner join and unions the
    unmatched parents back in.
    """
    unmatched_df = parent_df.join(rows.select(*on).distinct(), list(on), "left_anti")
    return parent_df.join(rows, list(on)).unionByName(
        unmatched_df, allowMissingColumns=True
    )
