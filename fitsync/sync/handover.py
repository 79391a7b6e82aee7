"""Migrate sync state between installations as JSON snapshot documents and cursors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit

from fitsync.session import scratch_folder, write_with_metrics
from fitsync.sources import folders
from fitsync.sources.snapshot_documents import (
    validate_row_count,
    read_cursors,
    read_documents,
    write_cursors,
    write_documents,
)
from fitsync.sync.store import SyncStore


def import_documents(
    store: SyncStore,
    path: str,
    company_id: int | None = None,
    cursors: DataFrame | str | None = None,
) -> None:
    """Initialize a store from the snapshot documents under ``path``. Corrupt documents raise.

    ``cursors`` is a DataFrame of ``company_id`` and ``version``, or one version for every company
    that has documents. If omitted, each company resumes from its latest snapshot, which is
    incorrect after a run against an older one. A standalone document does not identify its
    company, so ``company_id`` must supply it.
    """
    if not folders.exists(store.spark, path):
        raise FileNotFoundError(f"There are no snapshot documents at {path}")
    company_filter = (
        lit(True) if company_id is None else col("company_id") == company_id
    )
    resolved_company_id = coalesce("company_id", lit(company_id))
    rows = read_documents(store.spark, path).withColumn(
        "company_id", resolved_company_id
    )
    metrics = {
        "found": count("*"),
        "wanted": count_if(company_filter),
        "unassigned": count_if(company_filter & isnull("company_id")),
    }
    with scratch_folder(store.spark) as scratch:
        rows, totals = write_with_metrics(rows, f"{scratch}/rows", **metrics)
        validate_row_count(store.spark, path, totals["found"])
        rows = rows.filter(company_filter)
        if totals["unassigned"] or not (
            totals["wanted"] or isinstance(cursors, DataFrame)
        ):
            raise ValueError(
                f"{path} holds no snapshot rows, or rows of an unknown company"
            )
        if not isinstance(cursors, DataFrame):
            version = F.max("version") if cursors is None else lit(cursors)
            cursors = rows.groupBy("company_id").agg(version.alias("version"))
        store.adopt(rows, cursors.filter(company_filter))


def export_store(store: SyncStore, path: str, company_id: int | None = None) -> None:
    """Write ``cursors`` and the ``snapshots`` they reference, with rows in acceptance order."""
    cursors = store.cursors().dropna()
    if company_id is not None:
        cursors = cursors.filter(col("company_id") == company_id)
    rows = store.snapshots(company_id=company_id)
    write_documents(rows, f"{path}/snapshots", order=["accepted_in", "row_id"])
    write_cursors(cursors, f"{path}/cursors")


def import_store(store: SyncStore, path: str) -> None:
    """Initialize a store from the output of ``export_store``."""
    cursors = read_cursors(store.spark, f"{path}/cursors")
    import_documents(store, f"{path}/snapshots", cursors=cursors)
