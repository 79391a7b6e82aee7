"""Steps that filter and rank visits to select one per employee."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitsync.functions.visits import is_active, is_eligible
from fitsync.operators.joins import flag_matches
from fitsync.plans.extract.records import DEFAULT_COMPANY_ID
from fitsync.plans.visits.history import (
    EMPLOYEE_KEY,
    get_company_employments,
    eligible_visits,
    get_valid_employments,
    latest_visits,
    visits,
)
from fitsync.settings import parse_company_id
from fitsync.sources.tables import open_source


def visits_as_read(spark: SparkSession, location: str) -> DataFrame:
    """Validate the source visits and read them with their declared schema."""
    source = open_source(spark, location)
    source.check(["examinations"])
    return source.table("examinations")


def visits_of_company(
    spark: SparkSession, location: str, company_id: str | int = DEFAULT_COMPANY_ID
) -> DataFrame:
    """Return all visits for one company, as determined by the employment's office."""
    parsed_company_id = parse_company_id(company_id)
    source = open_source(spark, location)
    joined_df = visits(source).join(
        get_company_employments(source, parsed_company_id), "assumption_id"
    )
    return joined_df.select("examination_id", "office_id", "patient_id", "start_date")


def exportable_visits(spark: SparkSession, location: str) -> DataFrame:
    """Return the non-deleted, attended and released visits that have a result."""
    eligible_df = visits(open_source(spark, location)).filter(is_eligible())
    return eligible_df.select("examination_id", "assumption_id", "start_date", "result")


def visits_with_employee(spark: SparkSession, location: str) -> DataFrame:
    """Return the visits with a matching employment, office and patient, including their keys."""
    source = open_source(spark, location)
    joined_df = visits(source).join(get_valid_employments(source), "assumption_id")
    return joined_df.select(
        "examination_id", "assumption_id", "office_id", *EMPLOYEE_KEY
    )


def ranked_visits(spark: SparkSession, location: str) -> DataFrame:
    """Return each employee's latest eligible visit, before ended employments are filtered out."""
    source = open_source(spark, location)
    latest_df = latest_visits(visits(source), get_valid_employments(source))
    return latest_df.select(
        *EMPLOYEE_KEY, "examination_id", "start_date", "employment_end"
    )


def active_after_ranking(spark: SparkSession, location: str) -> DataFrame:
    """Flag whether each ranked employee is kept and has an eligible visit on an active employment.

    Rows with ``has_open_visit`` but not ``stays`` are excluded only because the active employment
    filter is applied after ranking.
    """
    source = open_source(spark, location)
    latest_df = latest_visits(visits(source), get_valid_employments(source))
    flagged_df = latest_df.select(
        *EMPLOYEE_KEY, "examination_id", is_active().alias("stays")
    )
    active_visits_df = eligible_visits(source).filter(is_active())
    return flag_matches(flagged_df, active_visits_df, EMPLOYEE_KEY, "has_open_visit")
