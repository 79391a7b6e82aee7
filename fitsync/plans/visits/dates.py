"""Validation, backfill, auditing and recovery of visit dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    struct,
    when,
    year,
)

from fitsync.functions.date_recovery import resolve_ambiguous_date, extract_date_parts
from fitsync.functions.dates import (
    is_zero_date,
    to_local_date,
    to_local_time,
    parse_strict_date,
    parse_utc_date,
    nullify_zero_date,
)
from fitsync.functions.payload import is_unparseable_date, to_payload_time
from fitsync.functions.visits import is_eligible, is_live, is_released
from fitsync.operators.asof import asof_join
from fitsync.plans.visits.history import (
    EMPLOYEE_KEY,
    BACKFILL_DATE_COLUMNS,
    VISIT_ORDER,
    get_all_employments,
    get_company_employments,
    get_current_visits,
    get_backfill_source_visits,
    forward_fill_dates,
    has_missing_date,
    get_office_companies,
    visits,
)
from fitsync.session import materialize
from fitsync.sources.tables import open_source

# Maximum number of days between a recovered judgement date and its visit.
MAX_PLAUSIBLE_DAYS = 366


def visit_date_validation(spark: SparkSession, location: str) -> DataFrame:
    """Report zero, empty and unparseable values in the four string date columns of the visits.

    Only the judgement date may include a time. Nulls are valid, and values are not trimmed first.
    """
    unpivoted_df = visits(open_source(spark, location)).unpivot(
        "examination_id",
        ["release_date", *BACKFILL_DATE_COLUMNS],
        "column_name",
        "raw_value",
    )
    allows_time = col("column_name") == "result_file_date"
    parsed_date = when(allows_time, parse_utc_date("raw_value")).otherwise(
        parse_strict_date("raw_value")
    )
    error_type = (
        when(is_zero_date("raw_value"), "zero")
        .when(col("raw_value") == "", "empty")
        .otherwise("invalid")
    )
    invalid_df = unpivoted_df.filter(
        col("raw_value").isNotNull() & parsed_date.isNull()
    )
    return invalid_df.withColumn("problem", error_type)


def visit_date_backfill(spark: SparkSession, location: str) -> DataFrame:
    """Forward-fill each visit's missing dates from the same patient's earlier attended visits.

    Only nulls and zero dates count as missing. Empty or invalid strings are left unchanged and can
    also propagate to later visits.
    """
    source = open_source(spark, location)
    joined_df = visits(source).join(get_all_employments(source), "assumption_id")
    dates_df = joined_df.select("patient_id", *VISIT_ORDER, *BACKFILL_DATE_COLUMNS)
    filled_df = forward_fill_dates(dates_df, get_backfill_source_visits(source))
    return filled_df.select("examination_id", "patient_id", *BACKFILL_DATE_COLUMNS)


def backfill_donor_audit(spark: SparkSession, location: str) -> DataFrame:
    """Trace each filled extract date to the earlier visit that supplied it (the donor).

    Deleted, unreleased and cross-company donors are flagged. The backfill uses any of the patient's
    attended visits, so a company can receive a date that was withdrawn or belongs to another
    employer. The donor columns are null when no donor was found.
    """
    source = open_source(spark, location)
    incomplete_df = get_current_visits(source, *BACKFILL_DATE_COLUMNS).filter(
        has_missing_date()
    )
    latest_df = materialize(
        incomplete_df.select(*EMPLOYEE_KEY, *VISIT_ORDER, *BACKFILL_DATE_COLUMNS)
    )
    donors_df = get_backfill_source_visits(source, latest_df).join(
        get_office_companies(source), "office_id", "left"
    )
    donor_metadata_cols = [
        col("examination_id").alias("donor_id"),
        (~is_live()).alias("donor_deleted"),
        (~is_released()).alias("donor_unreleased"),
        col("company_id").alias("donor_company_id"),
    ]
    donor_exprs = {
        f"{name}_donor": when(
            nullify_zero_date(name).isNotNull(),
            struct(col(name).alias("donor_value"), *donor_metadata_cols),
        )
        for name in BACKFILL_DATE_COLUMNS
    }
    date_structs = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("own_value"),
            col(f"{name}_donor").alias("donor"),
        )
        for name in BACKFILL_DATE_COLUMNS
    ]
    is_same_company = col("donor.donor_company_id").eqNullSafe(col("company_id"))
    return (
        asof_join(latest_df, donors_df, "patient_id", *VISIT_ORDER, donor_exprs)
        .select(*EMPLOYEE_KEY, "examination_id", inline(array(*date_structs)))
        .filter(nullify_zero_date("own_value").isNull())
        .select(
            *EMPLOYEE_KEY,
            "column_name",
            "examination_id",
            "donor.donor_id",
            "donor.donor_value",
            "donor.donor_deleted",
            "donor.donor_unreleased",
            when(col("donor").isNotNull(), ~is_same_company).alias(
                "donor_other_company"
            ),
        )
    )


def visit_time_shift_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count visits sent with the wrong time or date due to the fixed offset, per company and year.

    The offset matches daylight saving time, so a winter visit is sent with a timestamp one hour too
    early. That falls on the previous day if the visit starts within an hour after midnight UTC.
    """
    source = open_source(spark, location)
    actual_time = col("start_date")
    sent_time = to_payload_time(to_local_time("start_date"))
    return (
        visits(source)
        .filter(is_eligible())
        .join(get_company_employments(source), "assumption_id")
        .groupBy("company_id", year(actual_time).alias("visit_year"))
        .agg(
            count("*").alias("visits"),
            count_if(sent_time != actual_time).alias("wrong_time"),
            count_if(sent_time.cast("date") != actual_time.cast("date")).alias(
                "wrong_day"
            ),
        )
    )


def judgement_date_recovery(
    spark: SparkSession, location: str, within_days: int = MAX_PLAUSIBLE_DAYS
) -> DataFrame:
    """Return the judgement dates that would be sent as null, each with its most likely value.

    ``form`` is the format used to parse the string. It is ``implausible`` if no format yields a
    valid date within ``within_days`` of the visit, and ``no_date`` for free-text remarks. No date is
    inferred in either case.
    """
    unparseable_df = visits(open_source(spark, location)).filter(_needs_recovery())
    failure_reason = when(col("parts").isNull(), "no_date").otherwise("implausible")
    return _with_parsed_date(unparseable_df, within_days).select(
        "examination_id",
        col("result_file_date").alias("raw_value"),
        coalesce("reading.form", failure_reason).alias("form"),
        col("reading.date").alias("recovered_date"),
        datediff("reading.date", to_local_date("start_date")).alias("days_after_visit"),
    )


def with_recovered_dates(visits_df: DataFrame) -> DataFrame:
    """Normalize recoverable judgement dates to ISO format, leaving other values unchanged."""
    recovered_date = coalesce(col("reading.date").cast("string"), "result_file_date")
    parsed_df = _with_parsed_date(visits_df, MAX_PLAUSIBLE_DAYS)
    return parsed_df.withColumn("result_file_date", recovered_date).drop(
        "parts", "reading"
    )


def _needs_recovery() -> Column:
    return is_unparseable_date("result_file_date") & ~is_zero_date("result_file_date")


def _with_parsed_date(visits_df: DataFrame, within_days: int) -> DataFrame:
    date_parts = when(_needs_recovery(), extract_date_parts("result_file_date"))
    parse_result = resolve_ambiguous_date(
        "parts", to_local_date("start_date"), within_days
    )
    return visits_df.withColumn("parts", date_parts).withColumn("reading", parse_result)
