"""Expire old runs from a store while preserving every accepted row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc

from fitsync.functions.responses import FAILED
from fitsync.operators.joins import lookup_join, semi_join
from fitsync.operators.ordered import top_n_per_key
from fitsync.session import scratch_folder, write_with_metrics
from fitsync.sources.extract_table import collect_range_starts
from fitsync.sync.log import log_event
from fitsync.sync.store import RETENTION, SyncStore

DEFAULT_RETAINED_RUNS = 2

_RUN_KEYS = ["company_id", "run_number"]
_SNAPSHOT_KEYS = ["company_id", "version"]


def expire_runs(store: SyncStore, keep: int = DEFAULT_RETAINED_RUNS) -> list[str]:
    """Retain each company's last ``keep`` completed runs and any failed runs since the oldest one.

    The retained runs' snapshots, the current snapshots and the state are preserved, so no row
    becomes pending. All other versions and reports are dropped. Each company range that changed
    since the last retention run is rewritten as a single part; other ranges are untouched. The
    changes are committed atomically, so an interruption before the commit leaves the store intact.

    Returns the unreferenced folders that ``SyncStore.free`` is not allowed to delete.
    """
    if keep < 1:
        raise ValueError(f"At least one run must be kept, not {keep}")
    with store.leased(RETENTION) as lease, scratch_folder(store.spark) as scratch_dir:
        reports = lookup_join(
            store.reports(), _get_oldest_retained_runs(store, keep), ["company_id"]
        )
        expired_runs = reports.filter("run_number < since").select(_RUN_KEYS)
        expired_runs, metrics = write_with_metrics(
            expired_runs, f"{scratch_dir}/runs", expired=count("*")
        )
        if ranges := collect_range_starts(expired_runs) | store.ranges_written_since(
            RETENTION
        ):
            scoped_store = store.within(ranges)
            retained_reports = scoped_store.reports().join(
                expired_runs, _RUN_KEYS, "left_anti"
            )
            retained_versions = retained_reports.selectExpr(
                "company_id", "current_version AS version"
            )
            past_versions = retained_versions.join(
                scoped_store.cursors(), _SNAPSHOT_KEYS, "left_anti"
            )
            scoped_store.rewrite(
                lease,
                retained_reports,
                semi_join(scoped_store.all_snapshots(), past_versions, _SNAPSHOT_KEYS),
            )
    unused_folders = store.free()
    log_event(
        "runs_expired", reports=metrics["expired"], unused_folders=len(unused_folders)
    )
    return unused_folders


def get_snapshots_by_run(store: SyncStore) -> DataFrame:
    """Return the snapshot as of each completed run, with ``run_number`` and ``extract_version``."""
    run_columns = (
        "company_id",
        "current_version AS version",
        "run_number",
        "extract_version",
    )
    runs = _get_completed_runs(store).selectExpr(*run_columns)
    return (
        store.all_snapshots()
        .join(runs, _SNAPSHOT_KEYS)
        .filter("accepted_in <= run_number")
    )


def _get_oldest_retained_runs(store: SyncStore, keep: int) -> DataFrame:
    latest_runs = top_n_per_key(
        _get_completed_runs(store), ["company_id"], [desc("run_number")], keep, "age"
    )
    return latest_runs.filter(col("age") == keep).selectExpr(
        "company_id", "run_number AS since"
    )


def _get_completed_runs(store: SyncStore) -> DataFrame:
    return store.reports().filter(col("status") != FAILED)
