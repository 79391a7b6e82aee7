"""Streaming sync: trigger one run for each complete export.

The stream only assembles exports, under ``intake`` in the store. Runs start once it has caught up.
Their state is kept in the store, because a row counts as synced only after it is accepted.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, zeroifnull

from fitsync.session import scratch_folder, write_and_read, write_with_metrics
from fitsync.settings import SettingsError
from fitsync.sources.folders import CorruptStoreError
from fitsync.streaming.intake import EXPORT_KEY, ExportIntake
from fitsync.sync.changes import with_row_hash
from fitsync.sync.leases import LeaseRequest
from fitsync.sync.log import log_event
from fitsync.sync.options import RunOptions
from fitsync.sync.receivers import Receiver
from fitsync.sync.run import run_sync
from fitsync.sync.store import SyncStore


class LateExportError(RuntimeError):
    """Rows arrived after a newer export and were not sent. All other exports have been synced."""


def sync_arrived_exports(
    rows: DataFrame,
    manifests: DataFrame,
    store: SyncStore,
    receiver: Receiver,
    **options,
) -> None:
    """Ingest all available data from both streams, then sync every export that is released.

    An export is held until it has all rows declared in its manifest; see ``ExportIntake``. The next
    call resumes an interrupted one without repeating committed runs. It also retries a company's
    latest export if its run failed. ``options`` are passed to ``RunOptions``.

    Late rows stay in the intake and are listed by ``get_late_exports``; the call that ingests them
    raises. A concurrent call on the same store fails immediately with ``ConcurrentRunError``.
    """
    if options.get("dry_run"):
        raise SettingsError(
            "A stream cannot be a dry run: it would count the exports as done"
        )
    intake = get_export_intake(store)
    run_options = RunOptions(**options)
    lease_request = LeaseRequest(
        seconds=run_options.lease_seconds, take_over=run_options.take_over
    )
    with intake.exclusively(lease_request), scratch_folder(store.spark) as scratch:
        late_row_count = intake.load(rows, manifests)
        released = write_and_read(intake.unhandled(), f"{scratch}/released")
        if not released.isEmpty():
            pending = _with_progress(released, store).filter("NOT has_run")
            sync_exports_in_order(
                pending, intake.released_rows(pending), store, receiver, **options
            )
            intake.mark_handled(_with_progress(released, store).filter("has_run"))
    if late_row_count:
        log_event("exports_late", logging.ERROR, rows=late_row_count)
        raise LateExportError(
            f"{late_row_count} rows came after a newer export and were not sent"
        )


def sync_exports_in_order(
    exports: DataFrame, rows: DataFrame, store: SyncStore, receiver: Receiver, **options
) -> None:
    """Sync exports in ``version`` order, batching every company's n-th export into one run.

    Fails before the first run if the readable row count differs from the total ``released_rows``.
    """
    rank_col = (
        row_number()
        .over(Window.partitionBy("company_id").orderBy("version"))
        .alias("turn")
    )
    metrics = {
        "turns": zeroifnull(F.max("turn")),
        "size": zeroifnull(F.sum("released_rows")),
    }
    with scratch_folder(store.spark) as scratch:
        ranked = exports.select(*EXPORT_KEY, "released_rows", rank_col)
        ranked, totals = write_with_metrics(ranked, f"{scratch}/turns", **metrics)
        rows = write_and_read(
            with_row_hash(rows.join(ranked, EXPORT_KEY)), f"{scratch}/rows", "turn"
        )
        if (row_count := rows.count()) != totals["size"]:
            raise CorruptStoreError(
                f"{totals['size']} rows were released, but {row_count} can be read"
            )
        for rank in range(1, totals["turns"] + 1):
            extract, companies = (
                df.filter(col("turn") == rank) for df in (rows, ranked)
            )
            run_sync(
                extract, store, receiver, RunOptions(companies=companies, **options)
            )


def get_export_intake(store: SyncStore) -> ExportIntake:
    return ExportIntake(store.spark, f"{store.root}/intake")


def get_late_exports(store: SyncStore) -> DataFrame:
    """Return the number of late-arriving ``rows`` per company and version."""
    late_exports = get_export_intake(store).exports().filter("late_rows > 0")
    return late_exports.selectExpr(*EXPORT_KEY, "late_rows AS rows")


def _with_progress(exports: DataFrame, store: SyncStore) -> DataFrame:
    """Add ``has_run``. Exports are append-only, so the row count identifies each release."""
    last_runs = store.state().select(
        "company_id", "last_extract_version", "last_total_rows"
    )
    has_run = """version < last_extract_version
        OR (version = last_extract_version AND released_rows <= last_total_rows)"""
    joined = exports.join(last_runs, "company_id", "left")
    return joined.withColumn("has_run", expr(has_run).eqNullSafe(True))
