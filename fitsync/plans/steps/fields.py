"""Individual fields before and after transformation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitsync.functions.dates import to_local_time, nullify_zero_date
from fitsync.functions.payload import PAYLOAD_FIELDS, payload
from fitsync.plans.archive.versions import Archive
from fitsync.plans.visits.history import (
    BACKFILL_DATE_COLUMNS,
    get_all_employments,
    visits,
)
from fitsync.plans.visits.labels import get_doctors, get_job_roles, with_job_title
from fitsync.sources.tables import open_source


def job_titles(spark: SparkSession, location: str) -> DataFrame:
    """Return each employment's job title, falling back to the job role's description."""
    source = open_source(spark, location)
    titles_df = with_job_title(get_all_employments(source), get_job_roles(source))
    return titles_df.select(
        "assumption_id", "duty_alias", "duty_description", "mansione"
    )


def doctor_names(spark: SparkSession, location: str) -> DataFrame:
    """Return each doctor's name in the export format."""
    return get_doctors(open_source(spark, location))


def dates_without_zeros(spark: SparkSession, location: str) -> DataFrame:
    """Return each visit's original dates, with zero dates replaced by null."""
    cleaned_cols = [
        nullify_zero_date(name).alias(name) for name in BACKFILL_DATE_COLUMNS
    ]
    return visits(open_source(spark, location)).select("examination_id", *cleaned_cols)


def local_visit_times(spark: SparkSession, location: str) -> DataFrame:
    """Return each visit's start timestamp in UTC and in local time."""
    local_start = to_local_time("start_date").alias("local_start")
    return visits(open_source(spark, location)).select(
        "examination_id", "start_date", local_start
    )


def sent_visit_times(spark: SparkSession, location: str) -> DataFrame:
    """Return each exported visit time and the offset-adjusted string sent to the receiver."""
    return _select_payload_field(spark, location, "lastVisitDateTime")


def sent_judgement_dates(spark: SparkSession, location: str) -> DataFrame:
    """Return each exported judgement date and the UTC date sent to the receiver."""
    return _select_payload_field(spark, location, "judgementDate")


def sent_prescriptions(spark: SparkSession, location: str) -> DataFrame:
    """Return each exported prescription and the text sent to the receiver."""
    return _select_payload_field(spark, location, "prescriptionsLimitations")


def _select_payload_field(
    spark: SparkSession, location: str, field_name: str
) -> DataFrame:
    exports_df = Archive(spark, location).exports
    return exports_df.select(
        "row_id", PAYLOAD_FIELDS[field_name], payload()[field_name].alias(field_name)
    )
