"""A keyed Parquet table that jobs update incrementally across runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from fitsync.operators.latest import latest_per_key
from fitsync.sources import folders
from fitsync.sources.schemas import FLAG, INT, schema

_FULL, _CHANGES = "full", "changes"
_CHANGE_COLUMNS = schema(_change_no=INT, _deleted=FLAG)
_KEY_RANGE_COLUMN = "key_range"


class StoredTable:
    """A merge-on-read table: the latest base snapshot plus the deltas written since.

    Write cost is proportional to the changed rows, and a DataFrame from ``read`` is unaffected by
    later writes. After ``max_changes`` writes, the deltas are compacted into a new base snapshot.
    Keys must not be null. If ``key_range`` (a numeric expression over the keys) is given, each write
    is partitioned by it, so reading a few keys scans only their partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_schema: StructType,
        keys: Sequence[str],
        max_changes: int = 32,
        key_range: Column | None = None,
    ):
        self._spark = spark
        self._path = path
        self._columns = table_schema
        self._keys = list(keys)
        self._max_changes = max_changes
        self._ranges = (
            []
            if key_range is None
            else [key_range.cast("long").alias(_KEY_RANGE_COLUMN)]
        )

    def exists(self) -> bool:
        return bool(self._live_folders())

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the full table, or only the key range partitions covering the rows of ``near``."""
        live_folders = self._live_folders()
        if not live_folders:
            return empty_table(self._spark, self._columns)
        key_ranges = None
        if near is not None and self._ranges:
            key_ranges = {
                str(value)
                for (value,) in near.select(self._ranges).distinct().collect()
            }
        *delta_paths, base_paths = [
            self._parts(folder, key_ranges) for folder in live_folders
        ]
        base_df = read_folders(self._spark, self._columns, base_paths)
        if not any(delta_paths):
            return base_df
        delta_schema = StructType([*self._columns, *_CHANGE_COLUMNS])
        delta_df = read_folders(
            self._spark, delta_schema, [path for paths in delta_paths for path in paths]
        )
        upserted_df = latest_per_key(delta_df, self._keys, ["_change_no"]).filter(
            ~col("_deleted")
        )
        unchanged_df = base_df.join(delta_df, self._keys, "left_anti")
        return upserted_df.select(self._columns.names).unionByName(unchanged_df)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        latest_folder = next(folders.finished(self._spark, self._path), None)
        self._write(rows, folders.next_folder(self._path, _FULL, latest_folder))

    def upsert(self, rows: DataFrame, delete: Column | None = None) -> None:
        """Upsert ``rows`` by key, deleting those where ``delete`` is true. Keys must be unique."""
        delete = lit(False) if delete is None else delete
        live_folders = self._live_folders()
        if not live_folders:
            self.replace(rows.filter(~delete))
            return
        folder = folders.next_folder(self._path, _CHANGES, live_folders[0])
        metadata_cols = lit(folder.number).alias("_change_no"), delete.alias("_deleted")
        self._write(rows, folder, *metadata_cols)
        if len(live_folders) >= self._max_changes:
            self.replace(self.read())

    def append_new(self, rows: DataFrame) -> None:
        """Insert the rows whose keys are not in the table yet."""
        self.upsert(rows.join(self.read(), self._keys, "left_anti"))

    def _write(
        self, rows: DataFrame, folder: folders.Folder, *metadata_cols: Column
    ) -> None:
        rows = rows.select(*self._columns.names, *self._ranges, *metadata_cols)
        if self._ranges:
            folders.finish(
                rows.hint("rebalance", _KEY_RANGE_COLUMN),
                folder.path,
                _KEY_RANGE_COLUMN,
            )
        else:
            folders.finish(rows, folder.path)

    def _parts(self, folder: folders.Folder, key_ranges: set[str] | None) -> list[str]:
        if not self._ranges:
            return [folder.path]
        paths = folders.subfolders(self._spark, folder.path)
        return [
            path
            for path in paths
            if key_ranges is None or path.rpartition("=")[2] in key_ranges
        ]

    def _live_folders(self) -> list[folders.Folder]:
        live_folders = []
        for folder in folders.finished(self._spark, self._path):
            live_folders.append(folder)
            if folder.kind == _FULL:
                break
        return live_folders


def read_folders(
    spark: SparkSession, table_schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet directories, failing on missing or corrupt files regardless of session config."""
    if not paths:
        return empty_table(spark, table_schema)
    strict_options = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}
    return spark.read.schema(table_schema).options(**strict_options).parquet(*paths)


def empty_table(spark: SparkSession, table_schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can eliminate joins against it."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) `{field.name}`"
        for field in table_schema
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)
