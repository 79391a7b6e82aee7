"""Versioned directories on any file system that Spark can write to.

Stored data is immutable. Each change is written to a new numbered directory, which is committed
once Spark writes its ``_SUCCESS`` marker. Readers ignore incomplete directories left by failed
jobs. With concurrent writers, a ``Journal`` records which directories are committed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_FOLDER_NAME_PATTERN = re.compile(r"(\d{8})-([a-z]+)-[0-9a-f]{12}")
_LOOKUPS_PER_THREAD, _MAX_THREADS = 32, 16


class CorruptStoreError(RuntimeError):
    """Committed files are missing or modified. Continuing would treat their rows as absent."""


class Folder(NamedTuple):
    number: int
    kind: str
    path: str

    @classmethod
    def new(cls, root: str, number: int, kind: str) -> Folder:
        """Generate a folder name. The random suffix avoids collisions with incomplete writes."""
        return cls(number, kind, f"{root}/{number:08d}-{kind}-{uuid.uuid4().hex[:12]}")

    @classmethod
    def at(cls, path: str) -> Folder | None:
        match = _FOLDER_NAME_PATTERN.fullmatch(path.rpartition("/")[2])
        return match and cls(int(match[1]), match[2], path)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def next_folder(root: str, kind: str, after: Folder | None) -> Folder:
    return Folder.new(root, after.number + 1 if after else 1, kind)


def finish(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write Parquet with the ``_SUCCESS`` marker ``finished`` needs, overriding cluster config."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.partitionBy(*partition_by).parquet(path)


def has_success_marker(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/_SUCCESS")


def numbered(spark: SparkSession, root: str) -> list[Folder]:
    """List the numbered directories under ``root``, newest first."""
    return sorted(filter(None, map(Folder.at, subfolders(spark, root))), reverse=True)


def finished(spark: SparkSession, root: str) -> Iterator[Folder]:
    return (
        folder
        for folder in numbered(spark, root)
        if has_success_marker(spark, folder.path)
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    fs, hadoop_path = locate(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [
        f"{path}/{entry.getPath().getName()}"
        for entry in entries
        if entry.isDirectory()
    ]


def size(spark: SparkSession, path: str) -> list[int]:
    """Return ``[file_count, total_bytes]`` for a path, or ``[0, 0]`` if it does not exist."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        return [0, 0]
    summary = fs.getContentSummary(hadoop_path)
    return [summary.getFileCount(), summary.getLength()]


def sizes(spark: SparkSession, root: str, paths: Iterable[str]) -> dict[str, list[int]]:
    """Return the ``size`` of each of the given paths, which are relative to ``root``."""
    paths = list(paths)
    with ThreadPoolExecutor(
        min(len(paths) // _LOOKUPS_PER_THREAD + 1, _MAX_THREADS)
    ) as pool:
        return dict(
            zip(paths, pool.map(lambda path: size(spark, f"{root}/{path}"), paths))
        )


def verify_committed_paths(
    spark: SparkSession, root: str, committed: Mapping[str, list[int]]
) -> list[str]:
    """Verify the committed ``sizes`` and return full paths. Spark would skip a zero-byte file."""
    for path, actual_size in sizes(spark, root, committed).items():
        if actual_size != committed[path]:
            raise CorruptStoreError(f"{root}/{path} is not as it was committed")
    return [f"{root}/{path}" for path in committed]


def create_if_absent(spark: SparkSession, path: str, name: str, text: str) -> bool:
    """Atomically create a directory with one file if absent. Only one concurrent caller succeeds.

    The directory is staged under a temporary name and then renamed. This requires atomic renames,
    as on HDFS, POSIX file systems and object stores with a hierarchical namespace. Renaming onto a
    non-empty directory either fails or moves the source into it, whereas some of these systems
    would overwrite a plain file.
    """
    fs, target_path = locate(spark, path)
    suffix = f".{uuid.uuid4().hex}"
    write_text(spark, f"{path}{suffix}/{name}", text)
    staging_path = target_path.suffix(suffix)
    if fs.rename(staging_path, target_path):
        staging_path = target_path.suffix(f"/{staging_path.getName()}")
        if not fs.exists(staging_path):
            return True
    fs.delete(staging_path, True)
    if not fs.exists(target_path):
        raise OSError(f"{path} could not be created")
    return False


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = locate(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def read_parquet_column_names(spark: SparkSession, uri: str) -> list[str]:
    """Read column names from a Parquet file's footer, given a URI from ``DataFrame.inputFiles``."""
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(
        spark._jsc.hadoopConfiguration(), locate(spark, unquote(uri))[1]
    )
    return [
        field.getName() for field in footer.getFileMetaData().getSchema().getFields()
    ]


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
