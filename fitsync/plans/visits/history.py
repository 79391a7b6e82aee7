"""Shared visit transformations: employment joins, latest-visit selection and date backfill."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from fitsync.functions.dates import nullify_zero_date
from fitsync.functions.visits import is_active, is_attended, is_eligible
from fitsync.operators.asof import asof_join
from fitsync.operators.joins import lookup_join
from fitsync.operators.latest import latest_per_key
from fitsync.operators.sizes import materialize_for_join
from fitsync.sources.tables import Source

# Employees are keyed by company and patient, since one person may work for several companies.
EMPLOYEE_KEY = ["company_id", "patient_id"]
VISIT_ORDER = ["start_date", "examination_id"]

# Date columns that are forward-filled from an earlier visit when missing.
BACKFILL_DATE_COLUMNS = ("expiration_date", "transmission_date", "result_file_date")


def visits(source: Source) -> DataFrame:
    return source.table("examinations").withColumnRenamed("id", "examination_id")


def get_all_employments(source: Source) -> DataFrame:
    return source.table("assumptions").selectExpr(
        "id AS assumption_id",
        "patient_id",
        "office_id",
        "duty_id",
        "duty_alias",
        "end_date AS employment_end",
    )


def get_office_companies(source: Source) -> DataFrame:
    return source.table("offices").selectExpr("id AS office_id", "company_id")


def get_company_employments(source: Source, company_id: int | None = None) -> DataFrame:
    """Inner-join employments to offices. ``company_id`` comes from the office, never the patient."""
    offices_df = get_office_companies(source)
    if company_id is not None:
        offices_df = offices_df.filter(col("company_id") == company_id)
    return get_all_employments(source).join(offices_df, "office_id")


def get_valid_employments(source: Source, company_id: int | None = None) -> DataFrame:
    """Return the employments with a matching office and patient, including soft-deleted ones."""
    patients_df = source.table("patients").selectExpr("id AS patient_id")
    return get_company_employments(source, company_id).join(
        patients_df, "patient_id", "left_semi"
    )


def eligible_visits(source: Source) -> DataFrame:
    """Return all visits eligible for export, joined to their employments."""
    return (
        visits(source)
        .filter(is_eligible())
        .join(get_valid_employments(source), "assumption_id")
    )


def latest_visits(
    visits_df: DataFrame, employments_df: DataFrame, *columns: str
) -> DataFrame:
    """Return each employee's latest eligible visit, with the given visit columns and its employment.

    Visits are first reduced to the latest per employment, which keeps the full history out of the
    join and avoids skew from hot keys.
    """
    eligible_df = visits_df.filter(is_eligible()).select(
        "assumption_id", *VISIT_ORDER, *columns
    )
    latest_per_employment_df = latest_per_key(
        eligible_df, ["assumption_id"], VISIT_ORDER
    )
    joined_df = latest_per_employment_df.join(employments_df, "assumption_id")
    return latest_per_key(joined_df, EMPLOYEE_KEY, VISIT_ORDER)


def get_current_visits(
    source: Source, *columns: str, company_id: int | None = None
) -> DataFrame:
    """Return the latest visit for each active employee.

    The active employment filter is applied after ranking: if the latest visit's employment has
    ended, there is no fallback to an older visit on an active employment.
    """
    visits_df = visits(source)
    employments_df = get_valid_employments(source, company_id)
    if company_id is not None:
        employments_df = materialize_for_join(employments_df)
        visits_df = visits_df.join(employments_df, "assumption_id", "left_semi")
    return latest_visits(visits_df, employments_df, *columns).filter(is_active())


def get_backfill_source_visits(
    source: Source,
    target_df: DataFrame | None = None,
    columns: Sequence[str] = BACKFILL_DATE_COLUMNS,
) -> DataFrame:
    """Return the backfill donors: all attended visits, including deleted and cross-company ones.

    If ``target_df`` is given, keep only donors that precede one of the same patient's target visits
    with a missing date.
    """
    attended_df = visits(source).filter(is_attended())
    employments_df = get_all_employments(source).select(
        "assumption_id", "patient_id", "office_id"
    )
    if target_df is None:
        return attended_df.join(employments_df, "assumption_id")
    cutoff = F.max("start_date").alias("last_need")
    cutoffs_df = (
        target_df.filter(has_missing_date(columns)).groupBy("patient_id").agg(cutoff)
    )
    donors_df = attended_df.join(
        materialize_for_join(
            lookup_join(employments_df, cutoffs_df, ["patient_id"], "inner")
        ),
        "assumption_id",
    )
    return donors_df.filter("start_date < last_need").drop("last_need")


def has_missing_date(columns: Sequence[str] = BACKFILL_DATE_COLUMNS) -> Column:
    return reduce(or_, [nullify_zero_date(name).isNull() for name in columns])


def forward_fill_dates(
    target_df: DataFrame,
    donors_df: DataFrame,
    columns: Sequence[str] = BACKFILL_DATE_COLUMNS,
) -> DataFrame:
    """Fill each null or zero date with the patient's latest value from a strictly earlier donor."""
    needs_fill = has_missing_date(columns)
    donor_exprs = {f"earlier_{name}": nullify_zero_date(name) for name in columns}
    joined_df = asof_join(
        target_df.filter(needs_fill), donors_df, "patient_id", *VISIT_ORDER, donor_exprs
    )
    filled_cols = {
        name: coalesce(nullify_zero_date(name), f"earlier_{name}") for name in columns
    }
    return target_df.filter(~needs_fill).unionByName(
        joined_df.withColumns(filled_cols).drop(*donor_exprs)
    )
