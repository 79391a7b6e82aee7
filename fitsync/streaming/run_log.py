"""Streaming tables derived from the sync run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from fitsync.functions.dates import to_local_date
from fitsync.functions.responses import ACCEPTED, FAILED, PARTIAL_FAILURE, SUCCESS
from fitsync.functions.text import is_non_empty
from fitsync.operators.latest import latest_per_key
from fitsync.plans.run_log.runs import (
    RUN_ORDER,
    SENT_CODE_KEY,
    filter_successful_http_runs,
    reconcile_runs,
    sent_records,
)
from fitsync.session import new_output_path
from fitsync.sources.tables import ParquetSource
from fitsync.streaming.copies import deduplicate_stream
from fitsync.streaming.upserts import BATCH_BYTES, upsert_aggregation


def stream_sync_health(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain counts of run outcomes and accepted records per company and local day.

    Runs are deduplicated by ``run_id``. Late-arriving runs count toward the day on which they ran.
    """
    run_log = ParquetSource(spark, location).stream("sync_runs", batch_bytes)
    status = col("status")
    runs = reconcile_runs(run_log).select(
        "run_id", "company_id", "run_at", status, "accepted_rows", "failed_codes"
    )
    daily_counts = (
        deduplicate_stream(runs, "run_id")
        .groupBy("company_id", to_local_date("run_at").alias("run_day"))
        .agg(
            count("*").alias("runs"),
            count_if(status == FAILED).alias("failed_runs"),
            count_if(status == PARTIAL_FAILURE).alias("partial_runs"),
            count_if(status == SUCCESS).alias("success_runs"),
            F.sum("accepted_rows").alias("accepted_rows"),
            F.sum("failed_codes").alias("failed_codes"),
        )
    )
    return upsert_aggregation(
        daily_counts,
        output or new_output_path(spark, "health"),
        ["company_id", "run_day"],
    )


def stream_retry_queue(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain a table of the tax codes whose latest attempt was not accepted.

    Accepted codes are deleted from the table but kept in the streaming state, so a late-arriving
    failure cannot reinsert them. Duplicate runs cannot change which attempt is the latest, so no
    deduplication is needed.
    """
    run_log = filter_successful_http_runs(
        ParquetSource(spark, location).stream("sync_runs", batch_bytes)
    )
    attempts = sent_records(reconcile_runs(run_log)).filter(is_non_empty("tax_code"))
    latest_attempts = latest_per_key(
        attempts.select(*SENT_CODE_KEY, "run_id", "run_at", "outcome"),
        SENT_CODE_KEY,
        RUN_ORDER,
    )
    output = output or new_output_path(spark, "retry-queue")
    return upsert_aggregation(
        latest_attempts, output, SENT_CODE_KEY, absent=col("outcome") == ACCEPTED
    )
