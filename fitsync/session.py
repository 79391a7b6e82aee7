"""Spark session configuration and helpers to materialize intermediate tables in shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fitsync.sources import folders

SHARED_DIR_SETTING = "spark.checkpoint.dir"

JOB_SETTINGS = {
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew detection uses compressed sizes, and rows with a hot key compress unusually well.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Cap Arrow batch size: 10,000 long strings would be buffered off-heap and again in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # JSON allows duplicate keys in an object; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streaming state is kept per employee or visit and may not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default Spark runs one listing task per directory, up to 10,000, so task overhead dominates.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_LISTING_TASKS_PER_CORE = 2

# Allowing two concurrent writers lets Spark skip the sort in tasks that write a single file.
_MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Speculative execution of a delivery task would send duplicate requests.
    "spark.speculation": "false",
    # Capturing the Python call site of every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One sync run compiles more classes than the default cache holds; later runs reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured Spark session. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("fitsync")
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply ``JOB_SETTINGS`` and the listing parallelism without overriding existing values."""
    listing_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    for name, value in {
        **JOB_SETTINGS,
        _LISTING_PARALLELISM_SETTING: str(listing_tasks),
    }.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fitsync-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for output with no caller-specified path."""
    return f"{get_shared_dir(spark)}/fitsync/{prefix}-{uuid.uuid4().hex}"


def write_and_read(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write rows as Parquet and read them back. The path must not already exist."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_with_metrics(
    rows: DataFrame, path: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``write_and_read``, but also return aggregate metrics observed during the write."""
    observation = Observation()
    observed = rows.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    )
    return write_and_read(observed, path), observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a temporary table that survives executor loss and is deleted on exit.

    Unlike a checkpoint, the table gives Spark accurate size statistics and supports column pruning.
    """
    return write_and_read(rows, f"{_create_scratch_dir(rows.sparkSession)}/rows")


def materialize_bucketed(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Like ``materialize``, but bucket by ``key`` so joins and aggregations on it avoid a shuffle.

    The input should have one partition per bucket. Spark cannot split a bucket, so the key must
    not be skewed.
    """
    spark = rows.sparkSession
    table_name = f"fitsync_{uuid.uuid4().hex}"
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    path = f"{_create_scratch_dir(spark)}/rows"
    original_max_writers = spark.conf.get(_MAX_FILE_WRITERS_SETTING)
    spark.conf.set(_MAX_FILE_WRITERS_SETTING, "2")
    try:
        rows.write.bucketBy(num_buckets, key).saveAsTable(
            table_name, "parquet", path=path
        )
        return spark.table(table_name)
    finally:
        spark.conf.set(_MAX_FILE_WRITERS_SETTING, original_max_writers)
        # Bucketing metadata requires a catalog entry. Dropping an external table keeps its files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a shared scratch directory, then delete it so long-running jobs don't fill the disk."""
    path = _create_scratch_dir(spark)
    try:
        yield path
    finally:
        fs, hadoop_path = folders.locate(spark, path)
        fs.delete(hadoop_path, True)


def _create_scratch_dir(spark: SparkSession) -> str:
    path = new_output_path(spark, "scratch")
    fs, hadoop_path = folders.locate(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent Spark jobs concurrently so that small jobs can use idle cores."""
    with ThreadPoolExecutor(len(jobs) or 1) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
