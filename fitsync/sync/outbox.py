"""Resume a delivery by reusing responses stored by interrupted runs instead of resending."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, lit

from fitsync.operators.joins import semi_join
from fitsync.sources.folders import Folder
from fitsync.sources.schemas import ID, INT, TEXT, schema
from fitsync.sources.stored_table import empty_table
from fitsync.sync.delivery import list_completed_waves
from fitsync.sync.leases import Lease
from fitsync.sync.store import PREVIEW, SyncStore

_ROW_MATCH_KEYS = ["company_id", "row_id", "_hash"]
_POSTED_ROWS_SCHEMA = schema(company_id=ID, row_id=ID, _hash=TEXT, posted_in=INT)


def load_stored_responses(
    store: SyncStore, lease: Lease, pending: DataFrame
) -> DataFrame | None:
    """Load the successful requests of the runs being resumed, with the run number in ``posted_in``.

    Excludes failed requests and companies that have no pending rows or have since completed a run.
    Requests whose rows have since changed are included, because the receiver already has them.
    """
    request_dfs = _read_stored_requests(store, map(store.run_folder, lease.stopped))
    if not request_dfs:
        return None
    successful = reduce(DataFrame.unionByName, request_dfs).filter("failure IS NULL")
    last_runs = store.state(lease.claim.company_id).select(
        "company_id", "last_run_number"
    )
    return (
        semi_join(successful, pending, ["company_id"])
        .join(last_runs, "company_id", "left")
        .filter("posted_in > zeroifnull(last_run_number)")
        .drop("last_run_number")
    )


def unanswered(changeset: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the rows still to be posted. Positions are preserved, so rows stay in their batch."""
    posted_keys = responses.select("company_id", inline("rows")).select(_ROW_MATCH_KEYS)
    return changeset.join(posted_keys, _ROW_MATCH_KEYS, "left_anti").select(
        changeset.columns
    )


def posted_rows(store: SyncStore) -> DataFrame:
    """Return one record per row delivery attempt in a completed wave, including uncommitted runs."""
    live_runs = [run for run in store.run_folders() if run.kind != PREVIEW]
    posted_dfs = [
        df.select("company_id", "posted_in", inline("rows")).select(
            _POSTED_ROWS_SCHEMA.names
        )
        for df in _read_stored_requests(store, live_runs)
    ]
    return reduce(
        DataFrame.union, posted_dfs, empty_table(store.spark, _POSTED_ROWS_SCHEMA)
    )


def _read_stored_requests(store: SyncStore, runs: Iterable[Folder]) -> list[DataFrame]:
    return [
        store.spark.read.parquet(*wave_paths).withColumn("posted_in", lit(run.number))
        for run in runs
        if (wave_paths := list_completed_waves(store.spark, f"{run.path}/deliveries"))
    ]
