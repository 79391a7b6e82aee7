"""Enrich visits with employee, office, job title, doctor, risk and test labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitsync.functions.dates import to_local_time
from fitsync.functions.visits import (
    full_name,
    is_eligible,
    is_integrative,
    is_live,
    job_title,
)
from fitsync.operators.joins import lookup_join
from fitsync.operators.lists import with_label_list
from fitsync.plans.visits.history import (
    get_all_employments,
    get_office_companies,
    visits,
)
from fitsync.sources.tables import Source, open_source


def get_doctors(source: Source) -> DataFrame:
    users = source.table("users")
    return users.select(
        col("id").alias("user_id"), full_name().alias("medico_competente")
    )


def get_job_roles(source: Source) -> DataFrame:
    return source.table("duties").selectExpr(
        "id AS duty_id", "description AS duty_description", "base_periodicity"
    )


def get_duty_risks(source: Source) -> DataFrame:
    """Return one row per link between a job role and an existing risk, with its description."""
    risks = source.table("risks").selectExpr("id AS risk_id", "description")
    return (
        source.table("duty_has_risk")
        .join(risks, "risk_id")
        .select("duty_id", "description")
    )


def get_job_roles_with_risks(source: Source) -> DataFrame:
    roles = get_job_roles(source)
    risks = get_duty_risks(source)
    return with_label_list(roles, risks, "duty_id", "risk_factors", "risk_count")


def integrative_tests(details: DataFrame, source: Source) -> DataFrame:
    """Return one row per non-deleted detail of an existing integrative test, with its label."""
    tests = source.table("tests").selectExpr("id AS test_id", "description")
    integrative_details = details.filter(is_live() & is_integrative())
    return integrative_details.join(tests, "test_id").select(
        "examination_id", "description"
    )


def with_test_lists(
    df: DataFrame, source: Source, only: DataFrame | None = None
) -> DataFrame:
    """Add each visit's test list. If ``only`` is given, filter the details to those visits."""
    details = source.table("examination_details")
    if only is not None:
        details = details.join(only, "examination_id", "left_semi")
    tests = integrative_tests(details, source)
    return with_label_list(
        df, tests, "examination_id", "integrative_tests", "test_count"
    )


def with_job_title(employments: DataFrame, roles: DataFrame) -> DataFrame:
    return lookup_join(employments, roles, ["duty_id"]).withColumn(
        "mansione", job_title()
    )


def with_names(
    df: DataFrame, source: Source, roles: DataFrame | None = None
) -> DataFrame:
    """Add employee, company, doctor and job columns to visits already joined to employments.

    Rows without a matching patient or office are dropped. A missing doctor or job role yields
    nulls. Pass ``roles`` to bring in additional job role columns through the same join.
    """
    patients = source.table("patients").selectExpr(
        "id AS patient_id", "surname AS last_name", "name AS first_name", "fiscal_code"
    )
    offices = source.table("offices").selectExpr(
        "id AS office_id",
        "company_id",
        "business_name AS company_name",
        "name AS office_location",
    )
    enriched = (
        df.drop("company_id")
        .join(get_doctors(source), "user_id", "left")
        .join(patients, "patient_id")
        .join(offices, "office_id")
    )
    return with_job_title(enriched, get_job_roles(source) if roles is None else roles)


def visit_enrichment(spark: SparkSession, location: str) -> DataFrame:
    """Return every visit with its employee, company, job title, doctor and local start time."""
    source = open_source(spark, location)
    employment_visits = visits(source).join(
        get_all_employments(source), "assumption_id"
    )
    return with_names(
        employment_visits.withColumn("eligible", is_eligible()), source
    ).select(
        "examination_id",
        "company_id",
        "patient_id",
        "fiscal_code",
        "mansione",
        "base_periodicity",
        "medico_competente",
        "company_name",
        "office_location",
        to_local_time("start_date").alias("local_start"),
        "eligible",
    )


def duty_risk_lists(spark: SparkSession, location: str) -> DataFrame:
    """Return each job role's risks as a sorted list, deduplicated across spelling variants."""
    roles = get_job_roles_with_risks(open_source(spark, location))
    return roles.select("duty_id", "risk_factors", "risk_count")


def office_risk_lists(spark: SparkSession, location: str) -> DataFrame:
    """Return a sorted list of risks for each office, aggregated over all its job roles."""
    source = open_source(spark, location)
    duties = source.table("duties").selectExpr("id AS duty_id", "office_id")
    risks = get_duty_risks(source).join(duties, "duty_id")
    offices = get_office_companies(source)
    return with_label_list(offices, risks, "office_id", "risk_factors", "risk_count")


def visit_test_lists(spark: SparkSession, location: str) -> DataFrame:
    """Return each visit's integrative tests as a sorted list, keeping visits with no tests."""
    source = open_source(spark, location)
    return with_test_lists(visits(source).select("examination_id"), source)
