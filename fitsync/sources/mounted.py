"""Write many small text files to a mounted file system directly from Spark tasks.

Without its native library, Hadoop spawns a ``chmod`` process for every directory, file and checksum
file it creates there. With one directory per company, that overhead dominates the run time.
"""

from __future__ import annotations

import os
import re
import shutil
import uuid
from collections.abc import Iterator
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit

from fitsync.sources import folders

# Hive-style encoding of partition values in directory names, as Spark's readers expect.
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on a mounted file system, such as a local disk or network share."""
    return folders.locate(spark, path)[0].getUri().getScheme() == "file"


def write_lines(lines_df: DataFrame, path: str, suffix: str, header: str = "") -> None:
    """Write the ``line`` column as text, partitioned by the other columns like ``partitionBy``.

    Each Spark partition writes one part file per output directory, so rows for the same directory
    must be contiguous within it. Null lines are skipped. The path must not exist, and is created
    atomically once all part files are written.
    """
    file_system, hadoop_path = folders.locate(lines_df.sparkSession, path)
    target = Path(file_system.makeQualified(hadoop_path).toUri().getPath())
    if target.exists():
        raise FileExistsError(f"{path} already exists")
    partition_cols = lines_df.drop("line").columns
    staging_dir = target.with_name(f"_temporary-{uuid.uuid4().hex}")
    parts_dir = staging_dir / "parts"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # All attempts of a task use the same part file name, so retries are idempotent.
        task = TaskContext.get()
        temp_path = staging_dir / str(task.taskAttemptId())
        part_name = f"part-{task.partitionId():05d}{suffix}"
        chunks = (
            chunk
            for batch in batches
            if len(batch)
            for chunk in _split_by_partition(batch)
        )
        for partition_values, group in groupby(chunks, lambda chunk: chunk[:-1]):
            with open(temp_path, "wb") as file:
                file.write(header.encode())
                file.writelines(chunk[-1] for chunk in group)
            partition_dir = os.path.join(
                parts_dir, *map(_partition_dir_name, partition_cols, partition_values)
            )
            os.makedirs(partition_dir, exist_ok=True)
            os.replace(temp_path, os.path.join(partition_dir, part_name))
        return iter(())

    line_bytes = (
        coalesce(concat("line", lit("\n")), lit("")).cast("binary").alias("line")
    )
    parts_dir.mkdir(parents=True)
    try:
        lines_df.select(*partition_cols, line_bytes).mapInArrow(
            write_partition, "none int"
        ).collect()
        (parts_dir / "_SUCCESS").touch()
        parts_dir.rename(target)
    finally:
        shutil.rmtree(staging_dir, ignore_errors=True)


def _split_by_partition(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Return ``(*partition_values, line_bytes)`` for each run of rows with equal partition values."""
    *keys, lines = batch.columns
    run_ends = {
        end for key in keys for end in pc.run_end_encode(key).run_ends.to_pylist()
    }
    offsets = pa.array(sorted({0, *run_ends, len(batch)}), pa.int32())
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, lines), pa.scalar(b"", lines.type)
    )
    return zip(
        *[key.take(offsets[:-1]).to_pylist() for key in keys], joined.to_pylist()
    )


def _partition_dir_name(column: str, value: int | str | None) -> str:
    text = "" if value is None else str(value)
    escaped = _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)
    return f"{column}={escaped or _HIVE_DEFAULT_PARTITION}"
