"""Simulate migrating an existing sync: import its snapshots and use its latest exports as the extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fitsync.functions.responses import ACCEPTED
from fitsync.plans.archive.versions import Archive, get_latest_versions
from fitsync.plans.rehearsals.rollout import RUN_SUMMARY_COLUMNS, union_run_reports
from fitsync.plans.rehearsals.stand_in import receiver_in_outage, stand_in_receiver
from fitsync.plans.run_log.runs import get_latest_cursors, read_run_log
from fitsync.session import materialize, new_output_path, run_concurrently
from fitsync.sources.snapshot_documents import (
    read_documents,
    write_cursors,
    write_documents,
)
from fitsync.sync.changes import ROW_VERSION_KEY, flag_in_snapshot, get_pending_rows
from fitsync.sync.drain import drain, classify_backlog_rows
from fitsync.sync.handover import export_store, import_store
from fitsync.sync.options import DEFAULT_CAP, RunOptions
from fitsync.sync.receivers import Receiver
from fitsync.sync.run import SyncRun, deliver, materialize_extract, run_sync
from fitsync.sync.store import SyncStore


def take_over(
    archive: Archive, root: str | None, cursors: DataFrame | None = None
) -> tuple[SyncStore, DataFrame]:
    """Return a new store seeded with the archive's snapshots, and the materialized extract.

    If ``cursors`` is omitted, every company resumes from its latest snapshot.
    """
    spark = archive.exports.sparkSession
    store = SyncStore(spark, root or new_output_path(spark, "store"))
    cursors = get_latest_versions(archive.snapshots) if cursors is None else cursors
    _, extract = run_concurrently(
        spark,
        lambda: store.adopt(archive.snapshots, cursors),
        lambda: materialize_extract(archive.newest_exports()),
    )
    return store, extract


def sync_from_stored_state(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Sync each company once from its logged cursor, treating a missing snapshot as empty."""
    cursors = get_latest_cursors(read_run_log(spark, location))
    store, extract = take_over(Archive(spark, location), output, cursors)
    report = run_sync(extract, store, stand_in_receiver).report
    return report.select("company_id", "compared_to", *RUN_SUMMARY_COLUMNS)


def sync_store_handover(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Import a sync from JSON snapshots and cursors, run it once, and export it in the same format.

    The archive is first written to ``received`` in the format another installation would provide.
    The result counts rows per hash in the documents under ``exported`` and flags new hashes.
    """
    archive, output = Archive(spark, location), output or new_output_path(
        spark, "handover"
    )
    cursors = get_latest_cursors(read_run_log(spark, location))
    *_, extract = run_concurrently(
        spark,
        lambda: write_documents(archive.snapshots, f"{output}/received/snapshots"),
        lambda: write_cursors(cursors, f"{output}/received/cursors"),
        lambda: materialize_extract(archive.newest_exports()),
    )
    store = SyncStore(spark, f"{output}/store")
    import_store(store, f"{output}/received")
    imported_cursors = store.cursors()
    baseline = store.snapshots()
    run_sync(extract, store, stand_in_receiver)
    export_store(store, f"{output}/exported")

    exported_rows = read_documents(spark, f"{output}/exported/snapshots")
    hash_counts = flag_in_snapshot(
        exported_rows.groupBy("company_id", "_hash").count(), baseline
    )
    return hash_counts.join(imported_cursors, "company_id", "left").selectExpr(
        "company_id",
        "_hash",
        "version AS imported_version",
        "count AS copies",
        "(_hash != '' AND NOT known) IS TRUE AS is_new",
    )


def sync_version_override(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    compare_version: str | None = None,
) -> DataFrame:
    """Sync against a specific snapshot version and return the sent rows, flagging resends.

    ``compare_version`` defaults to each company's oldest snapshot.
    """
    archive = Archive(spark, location)
    store, extract = take_over(archive, output)
    current_snapshots = store.snapshots()
    min_version = F.min("version").alias("version")
    oldest_versions = materialize(
        archive.snapshots.groupBy("company_id").agg(min_version)
    )
    filtered_extract = extract.join(oldest_versions, "company_id", "left_semi")
    options = RunOptions(compare_version=compare_version or oldest_versions)
    run = run_sync(filtered_extract, store, stand_in_receiver, options)
    sent_rows = flag_in_snapshot(run.sent_rows(), current_snapshots, "is_resend")
    return sent_rows.join(run.report, "company_id").select(
        "company_id",
        col("row_position").cast("int"),
        "compared_to",
        "row_id",
        "fiscal_code",
        (col("outcome") == ACCEPTED).alias("accepted"),
        "is_resend",
    )


def sync_receiver_failure(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Simulate a run during an outage that affects most companies, followed by a recovery run.

    An affected company keeps its audit export, but its snapshot and state are not updated.
    """
    store, extract = take_over(Archive(spark, location), output)
    reports = []
    for receiver in (receiver_in_outage, stand_in_receiver):
        report = run_sync(extract, store, receiver).report
        pending_counts = (
            get_pending_rows(extract, store.snapshots()).groupBy("company_id").count()
        )
        reports.append(report.join(pending_counts, "company_id", "left"))
    return union_run_reports(reports).selectExpr(
        "company_id",
        "run_no",
        "status",
        "changed_rows AS pending_before",
        "accepted_rows",
        "zeroifnull(count) AS pending_after",
    )


def sync_restart_after_stop(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return the rows added to the snapshots when a run restarts between delivery and commit.

    The first attempt stops after storing its responses, without releasing its lease. The second
    relies only on persisted state. It takes over the lease and commits the stored responses, so
    the result matches that of a single run.
    """
    archive = Archive(spark, location)
    store, extract = take_over(archive, output)
    baseline = store.snapshots()
    deliver(extract, store, stand_in_receiver)

    reopened_store = SyncStore(spark, store.root)
    extract = materialize_extract(archive.newest_exports())
    run_sync(extract, reopened_store, stand_in_receiver, RunOptions(take_over=True))
    added_rows = flag_in_snapshot(reopened_store.snapshots(), baseline).filter(
        "_hash != '' AND NOT known"
    )
    return added_rows.select("company_id", "_hash", "fiscal_code", "last_name")


def backlog_delivery(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Deliver every pending row in one uncapped run, as in an initial load, and list the outcomes."""
    store, extract = take_over(Archive(spark, location), output)
    run = run_sync(extract, store, stand_in_receiver, RunOptions(cap=None, audit=False))
    return run.sent_rows().select("row_id", "company_id", "fiscal_code", "outcome")


def backlog_drain(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    cap: int = DEFAULT_CAP,
    receiver: Receiver = stand_in_receiver,
) -> DataFrame:
    """Repeat the capped sync while it makes progress, and list which rows it clears or never sends.

    Each run posts to ``receiver`` and commits to a new store at ``output``. Failed rows keep their
    position in the backlog, so ``cap`` of them block every row that sorts after them.
    """
    store, extract = take_over(Archive(spark, location), output)
    backlog = get_pending_rows(
        extract.select(*ROW_VERSION_KEY, "row_id"), store.snapshots()
    )

    def run_capped_sync(df: DataFrame, **options) -> SyncRun:
        return run_sync(
            df, store, receiver, RunOptions(cap=cap, audit=False, **options)
        )

    return classify_backlog_rows(backlog, drain(extract, run_capped_sync))
