"""Steps that diff, send and reconcile the latest exports, resuming from the logged cursors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    explode,
    lit,
    sort_array,
    to_json,
)

from fitsync.functions.payload import payload
from fitsync.functions.responses import ACCEPTED
from fitsync.plans.archive.versions import Archive, filter_to_versions
from fitsync.plans.rehearsals.stand_in import stand_in_receiver
from fitsync.plans.rehearsals.takeover import take_over
from fitsync.plans.run_log.runs import (
    get_acknowledged_runs,
    get_latest_cursors,
    read_run_log,
    sent_records,
)
from fitsync.session import new_output_path
from fitsync.sources.csv_exports import read_exports, write_exports
from fitsync.sync.changes import (
    ROW_VERSION_KEY,
    build_changeset,
    with_row_hash,
    hashed_rows,
    get_pending_rows,
)
from fitsync.sync.delivery import build_requests
from fitsync.sync.options import DEFAULT_BATCH_SIZE, DEFAULT_CAP, RunOptions
from fitsync.sync.run import run_sync


def stored_cursors(spark: SparkSession, location: str) -> DataFrame:
    """Return the snapshot version that each company resumes from and the run that wrote it."""
    return get_latest_cursors(read_run_log(spark, location))


def baseline_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return the snapshot rows at each company's cursor. A missing snapshot yields no rows."""
    return filter_to_versions(
        Archive(spark, location).snapshots, stored_cursors(spark, location)
    )


def baseline_hashes(spark: SparkSession, location: str) -> DataFrame:
    """Return each baseline's distinct valid row hashes, which are all that change detection needs."""
    return (
        hashed_rows(baseline_rows(spark, location)).select(ROW_VERSION_KEY).distinct()
    )


def audited_rows(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the latest exports as audit CSV files and count the written records per company."""
    output = output or new_output_path(spark, "audit")
    write_exports(Archive(spark, location).newest_exports(), output)
    return (
        read_exports(spark, output)
        .groupBy("company_id")
        .agg(count("*").alias("records"))
    )


def export_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """Return the hash of every archived export row."""
    hashed_df = with_row_hash(Archive(spark, location).exports)
    return hashed_df.select("row_id", "company_id", "version", "_hash")


def changed_since_cursor(spark: SparkSession, location: str) -> DataFrame:
    """Return the rows of the latest exports that are not in the baseline snapshot."""
    return _load_pending_rows(spark, location).select(
        "row_id", "company_id", "fiscal_code", "_hash"
    )


def export_payloads(spark: SparkSession, location: str) -> DataFrame:
    """Map the rows of the latest exports to the receiver's payload schema."""
    exports_df = Archive(spark, location).newest_exports()
    return exports_df.withColumn("payload", payload()).select(
        "row_id", "company_id", "payload.*"
    )


def next_requests(
    spark: SparkSession, location: str, execution_id: str = "next"
) -> DataFrame:
    """Build the request that each company's next run would post."""
    changeset_df = build_changeset(_load_pending_rows(spark, location), DEFAULT_CAP)
    requests_df = build_requests(
        changeset_df, lit(execution_id), payload(), DEFAULT_BATCH_SIZE
    )
    return requests_df.select("company_id", "record_count", "request_body")


def next_run_summary(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Perform a dry run and report each company's total, pending and would-be-sent row counts."""
    store, extract_df = take_over(
        Archive(spark, location), output, stored_cursors(spark, location)
    )
    report_df = run_sync(
        extract_df, store, None, RunOptions(dry_run=True, audit=False)
    ).report
    count_cols = "total_rows", "changed_rows", "sent_rows"
    return report_df.select("company_id", "compared_to", "status", *count_cols)


def next_state(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Simulate the next run against the stub receiver and return the state records it writes."""
    store, extract_df = take_over(
        Archive(spark, location), output, stored_cursors(spark, location)
    )
    run_sync(extract_df, store, stand_in_receiver, RunOptions(audit=False))
    count_cols = (
        "last_total_rows",
        "last_changed_rows",
        "last_sent_rows",
        "last_failed_codes",
    )
    state_df = store.state().dropna(subset="last_status")
    return state_df.select("company_id", "last_status", *count_cols, "last_status_code")


def acknowledged_records(spark: SparkSession, location: str) -> DataFrame:
    """Return the logged records whose tax code was successfully acknowledged in the same run."""
    records_df = sent_records(get_acknowledged_runs(read_run_log(spark, location)))
    return records_df.filter(col("outcome") == ACCEPTED).select(
        "run_id", "record_no", "tax_code"
    )


def unacknowledged_codes(spark: SparkSession, location: str) -> DataFrame:
    """Return the tax codes that a logged run sent without receiving a successful acknowledgement."""
    unacked_code = explode(array_except("sent_codes", "accepted_codes")).alias(
        "tax_code"
    )
    return get_acknowledged_runs(read_run_log(spark, location)).select(
        "run_id", unacked_code
    )


def failed_code_lists(spark: SparkSession, location: str) -> DataFrame:
    """Return each acknowledged run's rejected and unacknowledged tax codes as one JSON array."""
    codes_json = to_json(sort_array("failed_tax_codes")).alias("failed_tax_codes")
    return get_acknowledged_runs(read_run_log(spark, location)).select(
        "run_id", "failed_codes", codes_json
    )


def _load_pending_rows(spark: SparkSession, location: str) -> DataFrame:
    extract_df = with_row_hash(Archive(spark, location).newest_exports())
    return get_pending_rows(extract_df, baseline_rows(spark, location))
