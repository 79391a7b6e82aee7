"""Fitness judgement reports: history, expiry and outcomes by risk exposure."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    lit,
    max_by,
    when,
)

from fitsync.functions.dates import parse_strict_date
from fitsync.functions.text import with_db_collation
from fitsync.operators.joins import lookup_join
from fitsync.operators.latest import latest_per_key
from fitsync.operators.ordered import OrderedGroups
from fitsync.plans.visits.history import (
    EMPLOYEE_KEY,
    VISIT_ORDER,
    get_current_visits,
    get_backfill_source_visits,
    eligible_visits,
    forward_fill_dates,
)
from fitsync.plans.visits.labels import get_duty_risks
from fitsync.session import materialize
from fitsync.sources.tables import open_source


def fitness_history(spark: SparkSession, location: str) -> DataFrame:
    """Build each employee's fitness result history as contiguous validity periods (SCD Type 2).

    Visits are sorted newest first, so the preceding row is the next visit in time. A period ends
    when the next visit has a different result, and that visit's start time becomes ``valid_to``.
    """
    visits_df = eligible_visits(open_source(spark, location)).select(
        *EMPLOYEE_KEY, *VISIT_ORDER, "result"
    )
    deduplicated_df = latest_per_key(
        visits_df, [*EMPLOYEE_KEY, "start_date"], ["examination_id"]
    )
    is_period_end = ~col("result").eqNullSafe(col("next_result"))
    with_next_visit_df = (
        OrderedGroups.of(deduplicated_df, EMPLOYEE_KEY, [desc("start_date")])
        .with_last_before(next_result=col("result"), next_start=col("start_date"))
        .with_count_before(later_periods=is_period_end)
        .rows
    )
    period_id = col("later_periods") + is_period_end.cast("long")
    return (
        with_next_visit_df.groupBy(*EMPLOYEE_KEY, period_id.alias("period"), "result")
        .agg(
            F.min("start_date").alias("valid_from"),
            max_by("next_start", "start_date").alias("valid_to"),
            count("*").alias("visits"),
            max_by("examination_id", "start_date").alias("last_examination_id"),
        )
        .select(
            *EMPLOYEE_KEY,
            "valid_from",
            "valid_to",
            "result",
            "visits",
            "last_examination_id",
        )
    )


def fitness_expiry_report(
    spark: SparkSession,
    location: str,
    report_date: str = "2026-04-01",
    soon_days: int = 60,
) -> DataFrame:
    """Count active employees per site by judgement status: expired, due soon, due later or undated.

    The expiration date matches the extract, so it may be forward-filled from an earlier visit.
    ``due_soon`` covers ``report_date`` through ``soon_days`` days after it, inclusive.
    """
    as_of_date = lit(date.fromisoformat(report_date))
    source = open_source(spark, location)
    date_cols = ["expiration_date"]
    latest_df = materialize(
        get_current_visits(source, *date_cols).select(
            *EMPLOYEE_KEY, "office_id", *VISIT_ORDER, *date_cols
        )
    )
    days_left = datediff("expires", as_of_date)
    return (
        forward_fill_dates(
            latest_df,
            get_backfill_source_visits(source, latest_df, date_cols),
            date_cols,
        )
        .withColumn("expires", parse_strict_date("expiration_date"))
        .groupBy("office_id", "company_id")
        .agg(
            count("*").alias("employees"),
            count_if(days_left < 0).alias("expired"),
            count_if(days_left.between(0, soon_days)).alias("due_soon"),
            count_if(days_left > soon_days).alias("due_later"),
            count_if(days_left.isNull()).alias("undated"),
            F.min(when(days_left < 0, col("expires"))).alias("oldest_expiration"),
        )
    )


def risk_exposure_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Count active employees by company, workplace risk and fitness result.

    A null ``risk_label`` means no risk. Counts are pre-aggregated by job role before the
    one-to-many join to risks.
    """
    source = open_source(spark, location)
    canonical_label = F.min("description").over(
        Window.partitionBy(with_db_collation("description"))
    )
    descriptions_df = source.table("risks").select("description").distinct()
    labels_df = descriptions_df.withColumn("risk_label", canonical_label)
    exposures_df = (
        lookup_join(get_duty_risks(source), labels_df, ["description"], "inner")
        .select("duty_id", "risk_label")
        .distinct()
        .join(
            source.table("duties").selectExpr("id AS duty_id"), "duty_id", "left_semi"
        )
    )
    return (
        get_current_visits(source, "result")
        .groupBy("company_id", "duty_id", "result")
        .count()
        .join(exposures_df, "duty_id", "left")
        .groupBy("company_id", "risk_label", "result")
        .agg(F.sum("count").alias("employees"))
    )
