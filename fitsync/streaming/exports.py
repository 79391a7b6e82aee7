"""A row version table maintained incrementally from the daily exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fitsync.functions.records import content_digest
from fitsync.plans.archive.versions import export_rows
from fitsync.session import new_output_path
from fitsync.sources.tables import ParquetSource
from fitsync.streaming.upserts import BATCH_BYTES, upsert_aggregation


def stream_row_versions(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Track the distinct versions of each company's rows and when each was first and last seen.

    A row that reverts to earlier content counts as that earlier version.
    """
    versions_df = (
        export_rows(ParquetSource(spark, location).stream("stored_rows", batch_bytes))
        .groupBy("company_id", content_digest().alias("digest"), "fiscal_code")
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.min("version").alias("first_version"),
            F.max("version").alias("last_version"),
            count("*").alias("sightings"),
        )
    )
    output = output or new_output_path(spark, "row-versions")
    return upsert_aggregation(versions_df, output, ["company_id", "digest"]).select(
        "first_row_id",
        "company_id",
        "fiscal_code",
        "first_version",
        "last_version",
        "sightings",
    )
