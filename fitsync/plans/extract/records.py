"""Build the extract: one fitness record per active employee, from their latest released visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fitsync.functions.dates import to_local_time, parse_strict_date
from fitsync.functions.payload import payload
from fitsync.functions.records import fingerprint, surname_sort_keys
from fitsync.operators.ordered import OrderedGroups
from fitsync.plans.visits.dates import with_recovered_dates
from fitsync.plans.visits.history import (
    EMPLOYEE_KEY,
    BACKFILL_DATE_COLUMNS,
    get_current_visits,
    get_backfill_source_visits,
    forward_fill_dates,
)
from fitsync.plans.visits.labels import (
    get_job_roles_with_risks,
    with_names,
    with_test_lists,
)
from fitsync.session import materialize, new_output_path
from fitsync.settings import parse_company_id
from fitsync.sources.csv_exports import csv_record, build_export_path, write_exports
from fitsync.sources.extract_table import read_extract, write_by_company
from fitsync.sources.schemas import DATABASE_TABLES, RECORD_FIELDS
from fitsync.sources.tables import Source, open_source
from fitsync.sync.options import new_execution_id, utc_now

DEFAULT_COMPANY_ID = "189"


def build_extract(
    source: Source, company_id: int | None = None, recover_dates: bool = False
) -> DataFrame:
    """Build the 20 record fields for every active employee, for one company or all companies.

    The latest visits are materialized first. They are a fraction of the history, and once their size
    is known Spark uses them to filter the two large inputs: the test details and the earlier visits.

    With ``recover_dates``, judgement dates entered in non-ISO formats are normalized to ISO.
    """
    source = source.for_extract(company_id)
    source.check(DATABASE_TABLES)
    visit_cols = (
        "user_id",
        "description",
        "result",
        "prescription_to_company",
        *BACKFILL_DATE_COLUMNS,
    )
    latest_visits = materialize(
        get_current_visits(source, *visit_cols, company_id=company_id)
    )
    backfill_visits = get_backfill_source_visits(source, latest_visits)
    if recover_dates:
        latest_visits = with_recovered_dates(latest_visits)
        backfill_visits = with_recovered_dates(backfill_visits)
    visits_with_tests = with_test_lists(
        forward_fill_dates(latest_visits, backfill_visits), source, only=latest_visits
    )
    enriched = with_names(visits_with_tests, source, get_job_roles_with_risks(source))

    transmission_date = parse_strict_date("transmission_date")
    null_string = lit(None).cast("string")
    derived_cols = {
        "tipologia": col("description"),
        "prescriptions": col("prescription_to_company"),
        "last_visit_date": to_local_time("start_date"),
        "expiration_date": parse_strict_date("expiration_date"),
        "immuno_judgement": null_string,
        "immuno_expiration": null_string,
        "transmission_to_worker": transmission_date,
        "transmission_to_employer": transmission_date,
        "judgement_date": col("result_file_date"),
    }
    return enriched.withColumns(derived_cols).select(*EMPLOYEE_KEY, *RECORD_FIELDS)


def latest_record_extract(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Build every company's extract and write it as a table that can be read by company.

    The grain is one row per employee and company, so a person with two employers has two rows.
    ``read_extract`` reads one company's rows without scanning the others.
    """
    output = output or new_output_path(spark, "extract")
    write_by_company(build_extract(open_source(spark, location)), output, "patient_id")
    return read_extract(spark, output)


def company_extract(
    spark: SparkSession, location: str, company_id: str | int = DEFAULT_COMPANY_ID
) -> DataFrame:
    """Return one company's extract, with row numbers in surname order.

    Visits at other companies never count as the latest visit, but are used to backfill its missing
    dates. A non-integer ID is rejected before any table is read.
    """
    parsed_company_id = parse_company_id(company_id)
    extract = build_extract(open_source(spark, location), parsed_company_id)
    ordered = OrderedGroups.of(extract, ["company_id"], surname_sort_keys("patient_id"))
    return ordered.numbered("row_position").select(
        "row_position", "patient_id", *RECORD_FIELDS
    )


def audit_csv_export(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    execution_id: str | None = None,
) -> DataFrame:
    """Write each company's extract as CSV under ``exports/`` and return the records as written."""
    extract = materialize(build_extract(open_source(spark, location)))
    output_root = output or new_output_path(spark, "audit")
    export_path = build_export_path(
        output_root, utc_now(), execution_id or new_execution_id()
    )
    write_exports(extract, export_path, tiebreak="patient_id")
    return extract.select(*EMPLOYEE_KEY, csv_record().alias("csv_record"))


def row_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """Return the fingerprint (content hash) of each extract row, for change detection.

    Only the 20 record fields are hashed, so two people with identical records share a fingerprint.
    """
    extract = build_extract(open_source(spark, location))
    return extract.select(*EMPLOYEE_KEY, fingerprint().alias("_hash"))


def payload_records(spark: SparkSession, location: str) -> DataFrame:
    """Map each extract row to the receiver's 18-field payload schema and formats."""
    extract = build_extract(open_source(spark, location))
    return extract.withColumn("payload", payload()).select(*EMPLOYEE_KEY, "payload.*")
