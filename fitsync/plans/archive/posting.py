"""Post a backlog without updating any snapshot, for a one-off load or to test an endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from fitsync.functions.responses import run_status
from fitsync.plans.archive.backlog import build_backlog_requests
from fitsync.plans.archive.versions import Archive
from fitsync.session import new_output_path
from fitsync.settings import Settings, SettingsError
from fitsync.sync.delivery import post_requests
from fitsync.sync.receivers import Receiver


def post_backlog(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    receiver: Receiver | None = None,
) -> DataFrame:
    """Post all pending rows, persist each request with its response, and return per-request status.

    ``receiver`` defaults to the configured endpoint. A request is ``failed``, with no rows accepted,
    if it gets no response, a non-2xx status, invalid JSON or no result list.
    """
    connections = None
    if receiver is None:
        settings = Settings.from_environment()
        if settings.dry_run:
            raise SettingsError(
                "This job always posts, but the settings ask for a dry run"
            )
        receiver = settings.http_receiver()
        connections = settings.connections
    output = output or new_output_path(spark, "deliveries")
    requests = build_backlog_requests(Archive(spark, location))
    deliveries = post_requests(requests, receiver, f"{output}/deliveries", connections)
    failed_code_count = size("failed_tax_codes")
    status = run_status(
        nothing_pending=lit(False),
        dry_run=lit(False),
        answered=col("failure").isNull(),
        any_failure=failed_code_count > 0,
    )
    return deliveries.select(
        "company_id",
        "batch_no",
        "record_count",
        "status_code",
        status.alias("status"),
        "failure",
        "accepted_rows",
        failed_code_count.cast("long").alias("failed_codes"),
    )
