"""Latest visit per employee, year-end snapshots, and reasons for exclusion from the extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    make_date,
    max_by,
    sequence,
    struct,
    when,
    year,
    zeroifnull,
)

from fitsync.functions.text import is_non_empty
from fitsync.functions.visits import is_attended, is_eligible, is_live
from fitsync.operators.latest import latest_per_key
from fitsync.plans.visits.history import (
    EMPLOYEE_KEY,
    VISIT_ORDER,
    get_current_visits,
    eligible_visits,
    get_valid_employments,
    visits,
)
from fitsync.sources.schemas import ID, TEXT, TIME, schema
from fitsync.sources.tables import open_source

LATEST_VISIT_SCHEMA = schema(
    company_id=ID,
    patient_id=ID,
    examination_id=ID,
    assumption_id=ID,
    office_id=ID,
    start_date=TIME,
    result=TEXT,
)


def latest_visit_per_employee(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest released visit for each active employee in each company.

    The extract is built from these visits. Ties on start time are broken by the highest id.
    """
    return get_current_visits(open_source(spark, location), "result").select(
        LATEST_VISIT_SCHEMA.names
    )


def latest_visit_ties(spark: SparkSession, location: str) -> DataFrame:
    """Return employees with several visits tied for the latest start time, flagging conflicts.

    The extract picks the highest id. This only matters when the tied visits are ``conflicting``,
    i.e. they differ in result, expiration date or prescription. Ended employments are included.
    """
    compared_fields = struct("result", "expiration_date", "prescription_to_company")
    per_start_time = (
        eligible_visits(open_source(spark, location))
        .groupBy(*EMPLOYEE_KEY, "start_date")
        .agg(
            count("*").alias("tied_visits"),
            F.max("examination_id").alias("chosen_examination_id"),
            (F.min(compared_fields) != F.max(compared_fields)).alias("conflicting"),
        )
    )
    return latest_per_key(per_start_time, EMPLOYEE_KEY, ["start_date"]).filter(
        "tied_visits > 1"
    )


def extract_exclusion_reasons(spark: SparkSession, location: str) -> DataFrame:
    """Label each employee as exported, or with the first rule that none of their visits passes."""
    source = open_source(spark, location)
    not_deleted = is_live()
    attended = not_deleted & is_attended()
    eligibility_checks = {
        "any_live": not_deleted,
        "any_attended": attended,
        "any_result": attended & is_non_empty("result"),
    }
    per_employment = (
        visits(source)
        .groupBy("assumption_id")
        .agg(
            count("*").alias("visits"),
            F.max(when(is_eligible(), struct(*VISIT_ORDER))).alias("latest"),
            *[
                bool_or(condition).alias(name)
                for name, condition in eligibility_checks.items()
            ],
        )
    )
    per_employee = (
        get_valid_employments(source)
        .join(per_employment, "assumption_id", "left")
        .groupBy(*EMPLOYEE_KEY)
        .agg(
            zeroifnull(F.sum("visits")).alias("visits"),
            F.max("latest").alias("latest"),
            max_by("employment_end", "latest").alias("employment_end"),
            *[bool_or(name).alias(name) for name in eligibility_checks],
        )
    )
    reason = (
        when(col("visits") == 0, "no_visit")
        .when(~col("any_live"), "all_deleted")
        .when(~col("any_attended"), "none_attended")
        .when(~col("any_result"), "no_result")
        .when(col("latest").isNull(), "not_released")
        .when(col("employment_end").isNotNull(), "employment_ended")
        .otherwise("exported")
    )
    return per_employee.select(
        *EMPLOYEE_KEY, reason.alias("reason"), "visits", "latest.examination_id"
    )


def extract_at_year_ends(
    spark: SparkSession, location: str, first_year: int = 2018, last_year: int = 2025
) -> DataFrame:
    """Return each employee's latest visit and result as of 31 December of each year in the range.

    Only an employee's last visit of a year can apply, and it is forward-filled until the year of
    their next visit. The window therefore processes at most one row per employee and year.
    """
    visits_with_year = (
        eligible_visits(open_source(spark, location))
        .withColumn("year", greatest(year("start_date"), lit(first_year)))
        .filter(col("year") <= last_year)
        .select(*EMPLOYEE_KEY, "year", *VISIT_ORDER, "result", "employment_end")
    )
    year_window = Window.partitionBy(*EMPLOYEE_KEY).orderBy("year")
    return (
        latest_per_key(visits_with_year, [*EMPLOYEE_KEY, "year"], VISIT_ORDER)
        .withColumn("until", lead("year", default=last_year + 1).over(year_window) - 1)
        .withColumn("year", explode(sequence("year", "until")))
        .withColumn("as_of", make_date("year", lit(12), lit(31)))
        .filter("employment_end IS NULL OR employment_end > as_of")
        .withColumn("age_days", datediff("as_of", col("start_date").cast("date")))
        .select("as_of", *EMPLOYEE_KEY, "examination_id", "result", "age_days")
    )
