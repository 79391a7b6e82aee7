"""Steps that transform the latest visits into extract rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitsync.functions.records import surname_sort_keys
from fitsync.functions.visits import is_integrative
from fitsync.operators.joins import left_join_one_to_many
from fitsync.operators.ordered import OrderedGroups
from fitsync.plans.extract.records import build_extract
from fitsync.plans.visits.history import (
    EMPLOYEE_KEY,
    BACKFILL_DATE_COLUMNS,
    get_current_visits,
    get_backfill_source_visits,
    forward_fill_dates,
    visits,
)
from fitsync.plans.visits.labels import (
    get_duty_risks,
    integrative_tests,
    get_job_roles_with_risks,
    with_job_title,
    with_names,
    with_test_lists,
)
from fitsync.session import materialize
from fitsync.sources.schemas import RECORD_FIELDS
from fitsync.sources.tables import open_source


def details_without_basic_tests(spark: SparkSession, location: str) -> DataFrame:
    """Return the examination details for non-basic tests, including soft-deleted rows."""
    details_df = open_source(spark, location).table("examination_details")
    return details_df.filter(is_integrative()).select(
        "id", "examination_id", "test_id", "deleted_at"
    )


def tests_per_visit(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per visit and integrative test, with a null test for visits that have none."""
    source = open_source(spark, location)
    tests_df = integrative_tests(source.table("examination_details"), source)
    return left_join_one_to_many(
        visits(source).select("examination_id"), tests_df, ["examination_id"]
    )


def risks_per_duty(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per job role and exported risk, with a null risk for roles that have none."""
    source = open_source(spark, location)
    duties_df = source.table("duties").selectExpr("id AS duty_id")
    return left_join_one_to_many(duties_df, get_duty_risks(source), ["duty_id"])


def employee_names(spark: SparkSession, location: str) -> DataFrame:
    """Return each active employee's job, doctor and site. Nulls indicate unmatched lookups."""
    source = open_source(spark, location)
    lookup_cols = (
        "mansione",
        "base_periodicity",
        "medico_competente",
        "company_name",
        "office_location",
    )
    return with_names(get_current_visits(source, "user_id"), source).select(
        *EMPLOYEE_KEY, *lookup_cols
    )


def employee_lists(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate risks and tests into one row per active employee."""
    source = open_source(spark, location)
    agg_cols = "risk_factors", "risk_count", "integrative_tests", "test_count"
    with_tests_df = with_test_lists(get_current_visits(source), source)
    return with_job_title(with_tests_df, get_job_roles_with_risks(source)).select(
        *EMPLOYEE_KEY, *agg_cols
    )


def employee_dates(spark: SparkSession, location: str) -> DataFrame:
    """Return each active employee's three forward-filled dates as raw strings."""
    source = open_source(spark, location)
    latest_df = materialize(get_current_visits(source, *BACKFILL_DATE_COLUMNS))
    return forward_fill_dates(
        latest_df, get_backfill_source_visits(source, latest_df)
    ).select(*EMPLOYEE_KEY, *BACKFILL_DATE_COLUMNS)


def extract_records(spark: SparkSession, location: str) -> DataFrame:
    """Return only the 20 record fields that are hashed and exported."""
    return build_extract(open_source(spark, location)).select(*RECORD_FIELDS)


def extract_order(spark: SparkSession, location: str) -> DataFrame:
    """Return each active employee's row position in their company's extract."""
    source = open_source(spark, location)
    names_df = with_names(get_current_visits(source, "user_id"), source).select(
        *EMPLOYEE_KEY, "last_name"
    )
    ordered_groups = OrderedGroups.of(
        names_df, ["company_id"], surname_sort_keys("patient_id")
    )
    return ordered_groups.numbered("row_position")
