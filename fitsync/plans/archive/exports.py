"""Jobs on the history of full exports: daily changes, size estimates, CSV output and manifests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    max_by,
    size,
    struct,
    when,
    xxhash64,
)

from fitsync.functions.estimates import estimate_distinct_count
from fitsync.functions.records import content_digest, record_struct
from fitsync.functions.text import is_non_empty
from fitsync.operators.joins import lookup_join
from fitsync.operators.sizes import materialize_for_join, repartition_small_input
from fitsync.plans.archive.versions import Archive
from fitsync.session import materialize, new_output_path
from fitsync.sources.csv_exports import read_exports, write_exports
from fitsync.sources.schemas import RECORD_FIELDS

_EXPORT_KEY = ["company_id", "version"]


def diff_consecutive_exports(exports: DataFrame, content: Column) -> DataFrame:
    """Return the tax codes whose ``content`` differs between an export and the previous one.

    ``old`` and ``new`` are structs of ``row_id`` and ``content``, or null if the code is absent.
    Each row is emitted as new for its own version and as old for the next, so a single aggregation
    both deduplicates tax codes (keeping the last row) and pairs the two sides.
    """
    version_window = Window.partitionBy("company_id").orderBy("version")
    target_versions = {
        "as_new": when(lag("version").over(version_window).isNotNull(), col("version")),
        "as_old": lead("version").over(version_window),
    }
    version_lookup = materialize_for_join(
        exports.select(_EXPORT_KEY).distinct().withColumns(target_versions)
    )
    records = repartition_small_input(
        exports.filter(is_non_empty("fiscal_code"))
    ).select(
        *_EXPORT_KEY,
        "fiscal_code",
        struct("row_id", content.alias("content")).alias("row"),
    )

    def get_last_row(side: str) -> Column:
        return max_by("row", when(col("side") == side, col("row.row_id")))

    return (
        lookup_join(records, version_lookup, _EXPORT_KEY, "inner")
        .unpivot(
            ["company_id", "fiscal_code", "row"],
            list(target_versions),
            "side",
            "version",
        )
        .filter("version IS NOT NULL")
        .groupBy(*_EXPORT_KEY, "fiscal_code")
        .agg(get_last_row("as_old").alias("old"), get_last_row("as_new").alias("new"))
        .filter("NOT old.content <=> new.content")
    )


def export_change_feed(spark: SparkSession, location: str) -> DataFrame:
    """Return the inserts, updates and deletes between each company's consecutive exports.

    Employees are keyed by tax code, and rows without one are excluded. A company's first export has
    no baseline, so it produces no changes.
    """
    changes = diff_consecutive_exports(
        Archive(spark, location).exports, content_digest()
    )
    return changes.selectExpr(
        *_EXPORT_KEY,
        "fiscal_code",
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
        " AS change_type",
        "old.row_id AS old_row_id",
        "new.row_id AS new_row_id",
    )


def field_change_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count how often each record field changes between exports and triggers a resend, per company.

    ``sole_changes`` counts the updates in which no other field changed, i.e. the resends caused by
    this field alone.
    """
    field_changes = [
        expr(
            f"IF(old.content.{name} <=> new.content.{name}, NULL, struct('{name}' AS field_name,"
            f" old.content.{name} IS NULL AS was_null, new.content.{name} IS NULL AS is_null))"
        )
        for name in RECORD_FIELDS
    ]
    return (
        diff_consecutive_exports(Archive(spark, location).exports, record_struct())
        .filter("old IS NOT NULL AND new IS NOT NULL")
        .select("company_id", array_compact(array(*field_changes)).alias("changed"))
        .select("company_id", (size("changed") == 1).alias("sole"), inline("changed"))
        .groupBy("company_id", "field_name")
        .agg(
            count("*").alias("changes"),
            count_if("was_null").alias("from_null"),
            count_if("is_null").alias("to_null"),
            count_if("sole").alias("sole_changes"),
        )
    )


def approx_export_churn(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the distinct employees and row versions in the exports, per company and in total.

    The grand total has a null ``company_id``. A snapshot accumulates one row per row version, so
    this estimates both snapshot size and delivery volume.
    """
    employee_hash = when(
        is_non_empty("fiscal_code"), xxhash64("company_id", "fiscal_code")
    )
    hashed = repartition_small_input(Archive(spark, location).exports).select(
        "company_id",
        employee_hash.alias("employee"),
        xxhash64("company_id", content_digest()).alias("row_version"),
    )
    # Append an all-null row so the grand total is reported even when there are no exports.
    return (
        hashed.withColumn("company_id", explode(array("company_id", lit(None))))
        .unionByName(spark.range(1).drop("id"), allowMissingColumns=True)
        .groupBy("company_id")
        .agg(
            count("row_version").alias("export_rows"),
            estimate_distinct_count("employee").alias("employees"),
            estimate_distinct_count("row_version").alias("row_versions"),
        )
    )


def audit_csv_reload(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write every export as CSV, then read the files back and return the typed rows."""
    output = output or new_output_path(spark, "csv-archive")
    write_exports(Archive(spark, location).exports, output, per=_EXPORT_KEY)
    return read_exports(spark, output, per=_EXPORT_KEY).fillna({"version": ""})


def export_manifests(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Mark every export as complete by appending its current row count to the manifests.

    The upstream producer runs this after a delivery finishes; no sync consumes an export until then.
    """
    grouped_exports = Archive(spark, location).exports.groupBy("company_id", "version")
    manifests = materialize(
        grouped_exports.agg(count_distinct("row_id").alias("row_count"))
    )
    manifests.write.parquet(
        output or new_output_path(spark, "manifests"), mode="append"
    )
    return manifests
