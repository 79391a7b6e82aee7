"""Simulate rolling out a sync with no existing state."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fitsync.functions.json_text import to_canonical_json
from fitsync.plans.archive.versions import export_rows
from fitsync.plans.rehearsals.stand_in import stand_in_receiver
from fitsync.plans.sync_job import SyncJob
from fitsync.session import new_output_path
from fitsync.settings import Settings
from fitsync.sources.tables import ParquetSource
from fitsync.streaming.recurring import sync_arrived_exports
from fitsync.streaming.upserts import BATCH_BYTES
from fitsync.sync.store import SyncStore

RUN_SUMMARY_COLUMNS = [
    "status",
    "total_rows",
    "changed_rows",
    "sent_rows",
    "failed_codes",
    "snapshot_rows",
]


def union_run_reports(reports: list[DataFrame]) -> DataFrame:
    numbered = [
        report.withColumn("run_no", lit(run_no))
        for run_no, report in enumerate(reports, 1)
    ]
    return reduce(DataFrame.unionByName, numbered)


def dry_run_preview(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    execution_id: str = "preview",
) -> DataFrame:
    """Return the request that each company's first run would send.

    No snapshot or state is written. The audit export, the report and the unsent requests are
    written, and they contain health data.
    """
    job = SyncJob(
        Settings(location, output or new_output_path(spark, "store")), dry_run=True
    )
    run = job.run(job.extract(spark), execution_id=execution_id)
    request_bodies = run.deliveries.select("company_id", "request_body")
    return run.report.join(request_bodies, "company_id").selectExpr(
        "company_id",
        "status",
        "total_rows",
        "sent_rows AS request_rows",
        "request_body",
    )


def incremental_sync(
    spark: SparkSession, location: str, output: str | None = None, runs: int = 3
) -> DataFrame:
    """Simulate the first runs of the scheduled job, each with a fresh extract.

    Only companies with employees are reported.
    """
    job = SyncJob(
        Settings(location, output or new_output_path(spark, "store")), stand_in_receiver
    )
    reports = union_run_reports(
        [job.run(job.extract(spark)).report for _ in range(runs)]
    )
    return reports.filter("total_rows > 0").select(
        "company_id", "run_no", *RUN_SUMMARY_COLUMNS
    )


def sync_run_result(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    company_id: str = "all",
) -> DataFrame:
    """Return the full results of a first live run and a subsequent dry run, for one company or all.

    Results include the snapshot versions, the audit export, the HTTP status, the accepted and
    failed tax codes as JSON arrays, and the request that the dry run would have sent.
    """
    settings = Settings(location, output or new_output_path(spark, "store"), company_id)
    jobs = SyncJob(settings, stand_in_receiver), SyncJob(settings, dry_run=True)
    results = [
        job.run(job.extract(spark), execution_id=f"{{company_id}}-{run_no}").results()
        for run_no, job in enumerate(jobs, 1)
    ]
    json_columns = {
        name: to_canonical_json(col(name))
        for name in ("accepted_tax_codes", "failed_tax_codes")
    }
    output_columns = results[0].drop("company_id", "error", "batch_no").columns
    return (
        union_run_reports(results)
        .withColumns(json_columns)
        .select("company_id", "run_no", *output_columns)
    )


def recurring_sync(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    manifests: str | None = None,
) -> DataFrame:
    """Stream the archived exports and sync each complete one, carrying the snapshots forward.

    The ``manifests`` directory determines when an export is complete. For an archive that is known
    to be complete, the ``export_manifests`` job generates it.
    """
    store = SyncStore(spark, output or new_output_path(spark, "store"))
    source = ParquetSource(spark, location)
    export_stream = export_rows(source.stream("stored_rows", batch_bytes))
    sync_arrived_exports(
        export_stream, source.manifests(manifests), store, stand_in_receiver
    )
    return store.reports().selectExpr(
        "company_id", "extract_version AS version", *RUN_SUMMARY_COLUMNS
    )
