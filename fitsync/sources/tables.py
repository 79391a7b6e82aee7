"""Read source tables from Parquet files, staged copies or directly from a relational database."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Mapping
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fitsync.session import configure_session, materialize, run_concurrently
from fitsync.settings import Settings, SettingsError
from fitsync.sources import folders
from fitsync.sources.company_scope import build_scope_query, filter_to_scope
from fitsync.sources.cut import (
    filter_created_before,
    mask_deletions_after_cutoff,
    parse_cutoff,
    build_cutoff_query,
)
from fitsync.sources.journal import Journal
from fitsync.sources.schemas import DATABASE_TABLES, MANIFEST_SCHEMA, TABLES
from fitsync.sources.stored_table import read_folders

# Each JDBC connection runs the full company query, so open only one per this many result rows.
ROWS_PER_CONNECTION = 250_000


class MissingColumnsError(ValueError):
    """A source table is missing columns from its declared schema."""


class StaleLoadError(RuntimeError):
    """A load was rejected because one that started later has already been published."""


class Source(ABC):
    """Provides tables by name, each conforming exactly to its declared schema."""

    def __init__(self, spark: SparkSession):
        self.spark = configure_session(spark)
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def check(self, table_names: Collection[str]) -> None:
        """Raise on missing columns, which a file reader would silently fill with nulls."""
        for name in table_names:
            _require_columns(name, self._stored_columns(name))

    def select(
        self, name: str, company_id: int | None = None, cut: datetime | None = None
    ) -> DataFrame:
        """Return a table, optionally scoped to a company's extract and as of the ``cut`` time."""
        all_companies = company_id is None
        df = (
            self.table(name)
            if all_companies
            else filter_to_scope(name, company_id, self.table)
        )
        return (
            mask_deletions_after_cutoff(
                filter_created_before(df, name, cut, self.table), cut
            )
            if cut
            else df
        )

    def for_extract(self, company_id: int | None) -> Source:
        """Return a source with repeatable reads that contains at least the company's rows."""
        return self

    @abstractmethod
    def _read(self, name: str) -> DataFrame: ...

    def _stored_columns(self, name: str) -> list[str]:
        return self.table(name).columns


class ParquetSource(Source):
    """A directory with one ``<table>.parquet`` file or subdirectory per table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = folder.rstrip("/")

    def stream(self, name: str, batch_bytes: int | None = None) -> DataFrame:
        """Read a table as a file stream, picking up added files regardless of their age."""
        return self._stream(f"{self.folder}/{name}.parquet", TABLES[name], batch_bytes)

    def manifests(self, path: str | None = None) -> DataFrame:
        """Stream the export manifests, by default from ``export_manifests.parquet``."""
        path = path or f"{self.folder}/export_manifests.parquet"
        if not folders.exists(self.spark, path):
            raise SettingsError(
                f"Without manifests at {path}, no export is known to be whole"
            )
        return self._stream(path, MANIFEST_SCHEMA, None)

    def _stream(
        self, path: str, table_schema: StructType, batch_bytes: int | None
    ) -> DataFrame:
        reader = self.spark.readStream.schema(table_schema).option(
            "maxFileAge", "36500d"
        )
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        if folders.is_file(self.spark, path):
            # File streams require a directory or a glob, so use a glob matching only this file.
            parent_dir, _, file_name = path.rpartition("/")
            path = f"{parent_dir}/{{{file_name}}}"
        return reader.parquet(path)

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def _stored_columns(self, name: str) -> list[str]:
        """Read column names from the first file's Parquet footer, which needs no Spark job."""
        df = self.table(name)
        files = df.inputFiles()
        return (
            folders.read_parquet_column_names(self.spark, min(files))
            if files
            else df.columns
        )


class StagedSource(Source):
    """Staged copies of the ten source tables, replaced atomically by each load.

    A load writes its tables under ``loads`` and then publishes them with one entry in ``log``. An
    instance is pinned to the load published at its first access and ignores later loads by others.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = folder.rstrip("/")
        self._log = Journal(spark, f"{self.folder}/log")

    @property
    def cut(self) -> datetime | None:
        """The cutoff timestamp the tables were loaded as of, if any."""
        return self._published["cut"] and parse_cutoff(self._published["cut"])

    def load(
        self, source: Source, cut: datetime | None = None, company_id: int | None = None
    ) -> None:
        """Validate, copy and publish all tables, then switch this instance to the new copies.

        Loads may run concurrently. A load superseded by a later one raises ``StaleLoadError``, so
        readers never regress to an earlier state of the source.
        """
        source.check(DATABASE_TABLES)

        def allocate_load_number(entry: dict) -> int:
            entry["begun"] = entry.get("begun", entry.get("number", 0)) + 1
            return entry["begun"]

        load_number = self._log.update(allocate_load_number)
        folder = folders.Folder.new(f"{self.folder}/loads", load_number, "load")

        def copy_table(name: str) -> None:
            source.select(name, company_id, cut).write.parquet(f"{folder.path}/{name}")

        run_concurrently(
            self.spark, *[partial(copy_table, name) for name in DATABASE_TABLES]
        )
        load_metadata = {
            "number": load_number,
            "folder": folder.name,
            "cut": cut and cut.isoformat(),
            "company_id": company_id,
            "sizes": folders.sizes(self.spark, folder.path, DATABASE_TABLES),
        }

        def publish(entry: dict) -> None:
            if entry.get("number", 0) > load_number:
                raise StaleLoadError(
                    f"Load {folder.name} was overtaken by {entry['folder']}"
                )
            entry.update(load_metadata)

        self._log.update(publish)
        self._published, self._opened = load_metadata, {}

    def for_extract(self, company_id: int | None) -> Source:
        """Return this source, or raise if it was staged for a different company.

        A single-company load includes some visits at other companies, but not their full extracts.
        """
        if (staged_company_id := self._published.get("company_id")) not in (
            None,
            company_id,
        ):
            raise SettingsError(
                f"{self.folder} holds the extract of company {staged_company_id} only"
            )
        return self

    @cached_property
    def _published(self) -> dict:
        if "folder" not in (load_metadata := self._log.read()):
            raise FileNotFoundError(f"No load into {self.folder} has finished")
        return load_metadata

    def _read(self, name: str) -> DataFrame:
        root = f"{self.folder}/loads/{self._published['folder']}"
        sizes = self._published["sizes"]
        if name not in sizes:
            raise FileNotFoundError(
                f"Table {name} is not among those staged in {self.folder}"
            )
        paths = folders.verify_committed_paths(self.spark, root, {name: sizes[name]})
        return read_folders(self.spark, TABLES[name], paths)


class DatabaseSource(Source):
    """A JDBC database. Reads are range-partitioned on ``id``, with one connection per partition.

    ``options`` are passed to Spark's JDBC reader, e.g. ``user``, ``password`` and ``fetchsize``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = 16,
    ):
        super().__init__(spark)
        self._options = {"url": url, "fetchsize": "10000", **(options or {})}
        self._connections = connections

    def select(
        self, name: str, company_id: int | None = None, cut: datetime | None = None
    ) -> DataFrame:
        """Read a table, pushing the company and cutoff filters down to the database."""
        all_companies = company_id is None
        column_types = {
            field.name: field.dataType.simpleString() for field in TABLES[name]
        }
        df = self._scan(
            name,
            column_types,
            None if all_companies else build_scope_query(name, company_id),
            cut,
        )
        if name == "offices" and "business_name" not in df.columns:
            company_query = (
                None
                if all_companies
                else f"SELECT * FROM companies WHERE id = {company_id:d}"
            )
            companies_df = self._scan("companies", {"id": "bigint"}, company_query, cut)
            company_names_df = companies_df.select(
                col("id").alias("company_id"), "business_name"
            )
            df = df.join(company_names_df, "company_id", "left")
        _require_columns(name, df.columns)
        return (
            mask_deletions_after_cutoff(df.select(*column_types), cut)
            if cut
            else df.select(*column_types)
        )

    def for_extract(self, company_id: int | None) -> Source:
        return _CachedSource(self, company_id)

    def _read(self, name: str) -> DataFrame:
        return self.select(name)

    def _scan(
        self,
        name: str,
        column_types: Mapping[str, str],
        query: str | None,
        cut: datetime | None,
    ) -> DataFrame:
        """Read over JDBC with the declared column types, so zero dates arrive as strings."""
        pushdown_query = build_cutoff_query(query, name, cut) if cut else query
        reader = self._reader().options(
            dbtable=f"({pushdown_query}) wanted" if pushdown_query else name,
            customSchema=", ".join(
                f"`{column}` {data_type}" for column, data_type in column_types.items()
            ),
            **self._split(name, query),
        )
        df = reader.load()
        return df.toDF(*[column.lower() for column in df.columns])

    def _split(self, name: str, query: str | None) -> dict[str, str | int]:
        """Return the JDBC options that partition a table or query result by ``id`` range."""
        query_suffix = (
            f", COUNT(*) AS row_total FROM ({query}) wanted"
            if query
            else f" FROM {name}"
        )
        bounds_query = f"SELECT MIN(id) AS low_id, MAX(id) AS high_id{query_suffix}"
        min_id, max_id, *row_count = (
            self._reader().option("query", bounds_query).load().first()
        )
        if min_id is None:
            return {}
        num_partitions = (
            math.ceil(row_count[0] / ROWS_PER_CONNECTION)
            if query
            else self._connections
        )
        bounds = {"lowerBound": int(min_id), "upperBound": int(max_id)}
        return {
            "partitionColumn": "id",
            **bounds,
            "numPartitions": min(num_partitions, self._connections),
        }

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self._options)


class _CachedSource(Source):
    """Materializes each database table once, as of a shared cutoff taken before the first read."""

    def __init__(self, database: DatabaseSource, company_id: int | None):
        super().__init__(database.spark)
        self._select = partial(
            database.select, company_id=company_id, cut=parse_cutoff("now")
        )

    def _read(self, name: str) -> DataFrame:
        return materialize(self._select(name))


def open_source(
    spark: SparkSession,
    location: str,
    database_options: Mapping[str, str] | None = None,
) -> Source:
    """Open the source at ``location``: a Parquet directory, ``staged:<folder>`` or a ``jdbc:`` URL.

    Without ``database_options``, database credentials are taken from the settings.
    """
    if location.startswith("jdbc:"):
        options = database_options or Settings.from_environment().database_options()
        return DatabaseSource(spark, location, options)
    if location.startswith("staged:"):
        return StagedSource(spark, location.removeprefix("staged:"))
    return ParquetSource(spark, location)


def _require_columns(name: str, actual_columns: Iterable[str]) -> None:
    present = {column.lower() for column in actual_columns}
    missing = [column for column in TABLES[name].names if column not in present]
    if missing:
        raise MissingColumnsError(f"Table {name} lacks columns: {', '.join(missing)}")
