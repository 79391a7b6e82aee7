"""Simulate a load that fails halfway, and report what readers of the staged tables see."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit

from fitsync.session import new_output_path
from fitsync.sources.cut import parse_cutoff
from fitsync.sources.schemas import DATABASE_TABLES
from fitsync.sources.tables import Source, StagedSource, open_source


def source_consistent_cut(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    first_cut: str = "2025-07-01",
    second_cut: str = "2026-01-01",
) -> DataFrame:
    """Summarize the staged tables after a point-in-time load, a later failed load, and its retry.

    The source becomes unavailable after half of the tables in the second load. Readers then still
    see all ten tables from the first. Use ``source_table_load`` for a single point-in-time load.
    """
    first_cutoff = parse_cutoff(first_cut)
    second_cutoff = parse_cutoff(second_cut)
    source = open_source(spark, location)
    output = output or new_output_path(spark, "staged")
    summaries = []
    for load_source, cutoff in (
        (source, first_cutoff),
        (_FailingSource(source), second_cutoff),
        (source, second_cutoff),
    ):
        with suppress(_SourceUnavailableError):
            StagedSource(spark, output).load(load_source, cutoff)
        summaries.append(
            _summarize_load(StagedSource(spark, output), load_no=len(summaries) + 1)
        )
    return reduce(DataFrame.union, summaries)


class _SourceUnavailableError(ConnectionError):
    pass


class _FailingSource(Source):
    """A source whose ``select`` succeeds for the first half of the tables and raises for the rest."""

    def __init__(self, source: Source):
        super().__init__(source.spark)
        self._source = source

    def select(
        self, name: str, company_id: int | None = None, cut: datetime | None = None
    ) -> DataFrame:
        if list(DATABASE_TABLES).index(name) >= len(DATABASE_TABLES) // 2:
            raise _SourceUnavailableError(name)
        return self._source.select(name, company_id, cut)

    def _read(self, name: str) -> DataFrame:
        return self._source.table(name)


def _summarize_load(staged: StagedSource, load_no: int) -> DataFrame:
    rows = staged.spark.range(1).select(
        explode(lit(list(DATABASE_TABLES))).alias("table_name")
    )
    for name in DATABASE_TABLES:
        table = staged.table(name)
        table_rows = table.select(
            lit(name).alias("table_name"), table.colRegex("`id|deleted_at`")
        )
        rows = rows.unionByName(table_rows, allowMissingColumns=True)
    totals = rows.groupBy("table_name").agg(
        lit(staged.cut.isoformat()).cast("timestamp_ntz").alias("visible_cut"),
        count("id").alias("row_count"),
        count("deleted_at").alias("deleted_rows"),
        F.max("id").alias("max_id"),
    )
    return totals.select(lit(load_no).alias("load_no"), "*")
