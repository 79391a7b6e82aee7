"""Analyze retries: how many attempts records need, and which are never accepted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from fitsync.functions.responses import ACCEPTED, REJECTED
from fitsync.operators.ordered import OrderedGroups
from fitsync.plans.run_log.runs import (
    RUN_ORDER,
    SENT_CODE_KEY,
    get_acknowledged_runs,
    read_run_log,
    sent_records,
)


def build_attempt_series(run_log: DataFrame) -> DataFrame:
    """Group each tax code's attempts into series, starting a new one after every acceptance.

    Only the last series can lack an acceptance. A run counts as one attempt no matter how many
    times it sent the code. A null code is treated as an empty string.
    """
    records = sent_records(get_acknowledged_runs(run_log)).fillna({"tax_code": ""})
    attempts = records.select(*SENT_CODE_KEY, *RUN_ORDER, "outcome").distinct()
    is_accepted = col("outcome") == ACCEPTED
    return (
        OrderedGroups.of(attempts, SENT_CODE_KEY, RUN_ORDER)
        .with_count_before(series=is_accepted)
        .rows.groupBy(*SENT_CODE_KEY, "series")
        .agg(
            count("*").alias("attempts"),
            count_if(col("outcome") == REJECTED).alias("rejected_attempts"),
            F.min("run_at").alias("first_at"),
            F.max("run_at").alias("last_at"),
            F.max(when(is_accepted, col("run_id"))).alias("accepting_run"),
        )
    )


def stuck_tax_codes(
    spark: SparkSession, location: str, min_attempts: int = 3
) -> DataFrame:
    """Find tax codes that fail repeatedly and so keep occupying slots in the capped changeset.

    Attempts are counted since the code was last accepted. Records without a tax code can never be
    accepted and are reported under the empty string.
    """
    series = build_attempt_series(read_run_log(spark, location))
    stuck = series.filter(
        col("accepting_run").isNull() & (col("attempts") >= min_attempts)
    )
    return stuck.selectExpr(
        *SENT_CODE_KEY,
        "attempts",
        "rejected_attempts",
        "first_at AS first_failed_at",
        "last_at AS last_failed_at",
    )


def delivery_latency(spark: SparkSession, location: str) -> DataFrame:
    """Return the attempt count and latency in whole seconds of each accepted delivery.

    A delivery starts with the first attempt after the tax code's previous acceptance.
    """
    delivered = build_attempt_series(read_run_log(spark, location)).filter(
        "accepting_run IS NOT NULL"
    )
    return delivered.selectExpr(
        "accepting_run AS run_id",
        "tax_code",
        "company_id",
        "attempts",
        "first_at AS first_sent_at",
        "last_at AS accepted_at",
        "CAST(last_at - first_at AS BIGINT) AS wait_seconds",
    )
