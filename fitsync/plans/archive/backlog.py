"""Backlog jobs: detect, order, batch and validate the rows pending delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    struct,
    when,
)

from fitsync.functions.payload import is_unparseable_date, payload
from fitsync.functions.records import content_digest
from fitsync.functions.text import with_db_collation, is_non_empty
from fitsync.operators.joins import lookup_join
from fitsync.plans.archive.versions import Archive
from fitsync.session import materialize, new_output_path, write_and_read
from fitsync.sync.changes import TAX_CODE_KEY, build_changeset
from fitsync.sync.delivery import build_requests
from fitsync.sync.options import DEFAULT_BATCH_SIZE, DEFAULT_CAP


def pending_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return the rows of each company's latest export that are new or changed since its snapshot.

    Stored hashes are not recomputed, so a row with a missing or stale hash becomes pending again.
    """
    return Archive(spark, location).pending().select("row_id", *TAX_CODE_KEY, "_hash")


def capped_changeset(
    spark: SparkSession, location: str, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Return the rows that each company's next run will send, with its total pending row count."""
    output_cols = ["row_id", "last_name", "fiscal_code"]
    pending = materialize(
        Archive(spark, location).pending().select("company_id", *output_cols)
    )
    pending_counts = pending.groupBy("company_id").agg(count("*").alias("changed_rows"))
    return lookup_join(
        build_changeset(pending, cap), pending_counts, ["company_id"], "inner"
    ).select(
        "company_id", col("row_position").cast("int"), *output_cols, "changed_rows"
    )


def build_backlog_requests(
    archive: Archive, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    execution_id = concat_ws("-", "company_id", "batch_no")
    changeset = build_changeset(archive.pending(), cap=None)
    requests = build_requests(changeset, execution_id, payload(), batch_size)
    return requests.withColumn("batch_no", col("batch_no").cast("int"))


def payload_batches(
    spark: SparkSession, location: str, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Batch each company's full backlog into consecutive JSON requests, ordered by surname.

    A request's execution ID is ``<company_id>-<batch_no>``.
    """
    return build_backlog_requests(Archive(spark, location), batch_size).drop("rows")


def payload_validation(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Quarantine rows that can never be acknowledged or have an unparseable judgement date.

    A single write partitions all rows of the latest exports into ``verdict=ready`` and
    ``verdict=quarantine``. Returns the validation errors of the quarantined rows.
    """

    def build_error(name: str, condition: Column, field: str) -> Column:
        error = struct(lit(name).alias("problem"), col(field).alias("raw_value"))
        return when(condition, error)

    errors = array(
        build_error("missing_tax_code", ~is_non_empty("fiscal_code"), "fiscal_code"),
        build_error(
            "bad_judgement_date",
            is_unparseable_date("judgement_date"),
            "judgement_date",
        ),
    )
    validated = (
        Archive(spark, location)
        .newest_exports()
        .withColumn("problems", array_compact(errors))
        .withColumn("verdict", expr("IF(size(problems) = 0, 'ready', 'quarantine')"))
    )
    return (
        write_and_read(
            validated, output or new_output_path(spark, "validation"), "verdict"
        )
        .filter("verdict = 'quarantine'")
        .select("row_id", "company_id", inline("problems"))
        .select("row_id", "problem", "company_id", "raw_value")
    )


def shared_tax_codes(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate tax codes in an export, where one acknowledgement commits all their rows.

    A single distinct name suggests a duplicate entry; several suggest a placeholder or a typo.
    """
    full_name = struct(with_db_collation("last_name"), with_db_collation("first_name"))
    return (
        Archive(spark, location)
        .newest_exports()
        .filter(is_non_empty("fiscal_code"))
        .groupBy(*TAX_CODE_KEY, "last_name", "first_name", content_digest())
        .agg(count("*").alias("copies"), F.min("row_id").alias("row_id"))
        .groupBy(*TAX_CODE_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_records"),
            count_distinct(full_name).alias("distinct_names"),
            F.min("row_id").alias("first_row_id"),
        )
        .filter("row_count > 1")
    )
