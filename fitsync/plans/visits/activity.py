"""Activity reports on visits, tests and judgement transmission delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    lit,
    percentile_approx,
    trunc,
    when,
    year,
    zeroifnull,
)

from fitsync.functions.dates import to_local_date, parse_strict_date
from fitsync.functions.estimates import estimate_distinct_count
from fitsync.functions.visits import is_attended, is_eligible, is_integrative, is_live
from fitsync.operators.latest import latest_per_key
from fitsync.plans.visits.history import (
    VISIT_ORDER,
    get_all_employments,
    get_company_employments,
    visits,
)
from fitsync.sources.tables import Source, open_source

# A test gets a due date only if its repeat interval, in months, is within this range.
REPEAT_MONTHS = (1, 1200)

DELAY_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def get_attended_visits(source: Source) -> DataFrame:
    """Return the non-deleted, attended visits with their patient IDs."""
    attended_df = visits(source).filter(is_live() & is_attended())
    joined_df = attended_df.join(get_all_employments(source), "assumption_id")
    return joined_df.select("patient_id", *VISIT_ORDER)


def get_live_examination_details(source: Source) -> DataFrame:
    return (
        source.table("examination_details")
        .filter(is_live())
        .select("examination_id", "test_id")
    )


def latest_test_per_employee(spark: SparkSession, location: str) -> DataFrame:
    """Return the last date and next due date per patient and test, across all employments.

    Basic tests are included. A test without a valid repeat interval has a null due date.
    """
    source = open_source(spark, location)
    # Collecting a set per visit deduplicates tests and partitions the largest table by the join key.
    patient_tests_df = (
        get_live_examination_details(source)
        .groupBy("examination_id")
        .agg(collect_set("test_id").alias("test_ids"))
        .join(get_attended_visits(source), "examination_id")
        .select("patient_id", explode("test_ids").alias("test_id"), *VISIT_ORDER)
    )
    latest_df = latest_per_key(
        patient_tests_df, ["patient_id", "test_id"], VISIT_ORDER, visits=count("*")
    )
    tests_df = source.table("tests").selectExpr("id AS test_id", "periodicity")
    last_test_date = col("start_date").cast("date")
    months = col("periodicity")
    return latest_df.join(tests_df, "test_id").select(
        "patient_id",
        "test_id",
        "examination_id",
        last_test_date.alias("last_done"),
        "visits",
        when(months.between(*REPEAT_MONTHS), add_months(last_test_date, months)).alias(
            "due_date"
        ),
    )


def approx_people_per_test(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the distinct patient count per test and year. A null year marks the test's total."""
    source = open_source(spark, location)
    return (
        get_live_examination_details(source)
        .join(get_attended_visits(source), "examination_id")
        .withColumn("visit_year", year("start_date"))
        .groupingSets([["test_id", "visit_year"], ["test_id"]], "test_id", "visit_year")
        .agg(
            count("*").alias("detail_rows"),
            estimate_distinct_count("patient_id").alias("people"),
        )
    )


def visit_activity_totals(spark: SparkSession, location: str) -> DataFrame:
    """Count visits, patients and integrative tests per company and month, per company, and overall.

    Each rollup level is pre-aggregated by patient. This avoids skew from the largest company and
    the grand total, and turns the distinct patient count into a plain count.
    """
    source = open_source(spark, location)
    details_df = get_live_examination_details(source).filter(is_integrative())
    test_counts_df = details_df.groupBy("examination_id").agg(count("*").alias("tests"))
    measures = {
        "visits": count("*"),
        "missed": count_if(~is_attended()),
        "released": count_if(is_eligible()),
        "people": lit(1),
        "integrative_tests": F.sum("tests"),
    }
    patient_totals_df = (
        visits(source)
        .filter(is_live())
        .join(test_counts_df, "examination_id", "left")
        .join(get_company_employments(source), "assumption_id")
        .withColumn("visit_month", trunc(to_local_date("start_date"), "month"))
        .rollup("patient_id", "company_id", "visit_month")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .filter(col("patient_id").isNotNull())
    )
    # Append an all-null row so that the grand total is present even when there are no visits.
    return (
        patient_totals_df.unionByName(
            spark.range(1).drop("id"), allowMissingColumns=True
        )
        .groupBy("company_id", "visit_month")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in measures])
    )


def approx_transmission_delay(spark: SparkSession, location: str) -> DataFrame:
    """Estimate per-company quantiles of the days between a visit and its judgement's transmission.

    Only the visit's original transmission date is used, never a forward-filled one. Each quantile
    is an observed delay with a relative rank error of at most 0.001; the count and maximum are exact.
    """
    source = open_source(spark, location)
    delay = datediff(
        parse_strict_date("transmission_date"), col("start_date").cast("date")
    )
    company_stats_df = (
        visits(source)
        .filter(is_live() & is_attended())
        .select("assumption_id", delay.alias("delay"))
        .dropna()
        .join(get_company_employments(source), "assumption_id")
        .groupBy("company_id")
        .agg(
            count("*").alias("visits"),
            percentile_approx("delay", list(DELAY_QUANTILES.values()), 1000).alias(
                "quantiles"
            ),
            F.max("delay").alias("max_days"),
        )
    )
    quantile_cols = [
        col("quantiles")[i].alias(name) for i, name in enumerate(DELAY_QUANTILES)
    ]
    return company_stats_df.select("company_id", "visits", *quantile_cols, "max_days")
