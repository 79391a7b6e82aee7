"""Deterministic, size-bounded sampling for training classifiers and profiling rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from fitsync.llm.batches import row_key, sanitized_text


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2.0**52


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` falls in ``fold``, by CRC-32 of its string form; false if null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def build_sampling_keys(docs_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the sampling metadata (``key``, ``size``, ``draw``) and ``columns``, without text."""
    size = octet_length(sanitized_text()).alias("size")
    return docs_df.select(row_key().alias("key"), size, *columns).withColumn(
        "draw", uniform("key")
    )


@dataclass(frozen=True)
class SampleLimit:
    """The maximum number of documents and bytes of text in a sample."""

    documents: int
    text_bytes: int

    def take(self, docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Sample the rows with the lowest ``draw`` within the limits and join their full ``text``.

        ``keys_df`` comes from ``build_sampling_keys``. Texts larger than a quarter of the byte
        limit are excluded. Only the sampled texts are shuffled, and the window and the broadcast
        hold at most ``documents`` rows.
        """
        eligible_df = keys_df.filter(col("size") <= self.text_bytes // 4)
        candidates_df = eligible_df.orderBy("draw").limit(self.documents)
        cumulative_df = candidates_df.withColumn(
            "filled", F.sum("size").over(Window.orderBy("draw"))
        )
        sampled_df = (
            cumulative_df.filter(col("filled") <= self.text_bytes)
            .drop("filled")
            .distinct()
        )
        texts_df = docs_df.select(row_key().alias("key"), sanitized_text())
        return texts_df.join(broadcast(sampled_df), "key").distinct()
