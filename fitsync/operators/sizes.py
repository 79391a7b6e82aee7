"""Size-based partitioning and join heuristics. They affect performance only, never results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fitsync.session import materialize

# Below this many stored bytes per core, fixed overhead outweighs the cost of shuffling the rows.
SMALL_INPUT_SETTING = "spark.fitsync.smallInputBytesPerCore"
_DEFAULT_SMALL_INPUT_BYTES = 8 * 1024**2

_SMALL_INPUTS_PER_TASK = 8
_REPEATED_BROADCASTS = 32
_FULL_SPLIT_BYTES = 128 * 1024**2


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few files across all cores before expensive parsing or hashing.

    The text compresses so well that one row group, which a scan cannot split, can take minutes to
    process. A table with a full split per core is returned unchanged, which bounds the shuffle size.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or _estimate_bytes_per_core(df) >= _FULL_SPLIT_BYTES
        or len(df.inputFiles()) >= cores
    ):
        return df
    return df.repartition(cores)


def materialize_for_join(aggregated_df: DataFrame) -> DataFrame:
    """Materialize a presumably small aggregate of a large input before it is joined.

    Spark estimates the aggregate to be as large as its input, and shuffles the other side before
    runtime statistics are available. Once materialized, its size is known, so it is broadcast if
    it fits and shuffled otherwise.
    """
    return (
        aggregated_df if _has_small_input(aggregated_df) else materialize(aggregated_df)
    )


def task_count(df: DataFrame) -> int:
    """Return the partition count for an I/O-bound stage, which Spark must not coalesce.

    This is one per core for a small input, and the initial shuffle partition count otherwise.
    """
    spark = df.sparkSession
    if _has_small_input(df):
        return spark.sparkContext.defaultParallelism
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def can_broadcast(df: DataFrame, size_multiplier: int = 1) -> bool:
    """Return whether the total input size times ``size_multiplier`` fits the broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return (
        size_multiplier * _estimate_input_bytes(df)
        <= sql_conf.autoBroadcastJoinThreshold()
    )


def is_tiny(df: DataFrame) -> bool:
    """Return whether the input is small enough to be broadcast repeatedly across runs."""
    return can_broadcast(df, _REPEATED_BROADCASTS)


def avoid_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join unless the input is tiny, since a broadcast goes through the driver.

    Spark estimates a few columns of a wide table as a small fraction of its size, even for hashes,
    which do not compress. Without the hint, it broadcasts data far above its own threshold.
    """
    return df if is_tiny(df) else df.hint("merge")


def fits_in_one_task(df: DataFrame) -> bool:
    """Return whether the input is too small for any key to be worth splitting, on any cluster."""
    return _estimate_input_bytes(
        df
    ) < _SMALL_INPUTS_PER_TASK * _get_small_input_threshold(df)


def _has_small_input(df: DataFrame) -> bool:
    return _estimate_bytes_per_core(df) < _get_small_input_threshold(df)


def _get_small_input_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(SMALL_INPUT_SETTING, str(_DEFAULT_SMALL_INPUT_BYTES))
    )


def _estimate_bytes_per_core(df: DataFrame) -> float:
    return _estimate_input_bytes(df) / df.sparkSession.sparkContext.defaultParallelism


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total stored size of the leaf relations in the DataFrame's logical plan."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))
