"""Simulate concurrent runs and mid-delivery crashes, and report what the receiver gets.

Post counts come from the stored requests of every run, whether or not it committed.
"""

from __future__ import annotations

import math
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr

from fitsync.operators.joins import lookup_join
from fitsync.plans.archive.versions import Archive
from fitsync.plans.rehearsals.stand_in import stand_in_receiver
from fitsync.plans.rehearsals.takeover import take_over
from fitsync.session import run_concurrently
from fitsync.sync.changes import ROW_VERSION_KEY, flag_in_snapshot, get_pending_rows
from fitsync.sync.leases import ConcurrentRunError, Lease
from fitsync.sync.options import DEFAULT_BATCH_SIZE, REQUESTS_PER_TASK, RunOptions
from fitsync.sync.outbox import posted_rows
from fitsync.sync.receivers import Receiver
from fitsync.sync.run import SyncRun, deliver, run_sync
from fitsync.sync.store import SyncStore

_ROW_ID_KEY = ["company_id", "row_id"]


def sync_concurrent_runs(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    rivals: int = 3,
    receiver: Receiver = stand_in_receiver,
) -> DataFrame:
    """Start ``rivals`` identical runs concurrently, and count posts and commits per company.

    The runs share only storage. None commits until all have delivered or been refused, which
    guarantees that they overlap. The run that acquires the lease sends each company's first
    pending rows exactly once.
    """
    store, extract = take_over(Archive(spark, location), output)

    def try_deliver() -> SyncRun | None:
        try:
            return deliver(
                extract, SyncStore(spark, store.root), receiver, RunOptions(audit=False)
            )
        except ConcurrentRunError:
            return None

    delivered_runs = list(
        filter(None, run_concurrently(spark, *[try_deliver] * rivals))
    )
    for run in delivered_runs:
        run.commit()

    posts_per_run = posted_rows(store).groupBy("company_id", "posted_in").count()
    posts = posts_per_run.groupBy("company_id").agg(
        expr("count(*) runs"), expr("sum(count) posts")
    )
    commits = store.reports().groupBy("company_id")
    commits = commits.agg(
        expr("count(*) commits"), expr("sum(accepted_rows) accepted_rows")
    )
    return commits.join(posts, "company_id", "left").selectExpr(
        "company_id",
        f"{rivals - len(delivered_runs):d}L AS runs_refused",
        "zeroifnull(runs) AS runs_posted",
        "commits AS runs_committed",
        "zeroifnull(posts) AS posted_rows",
        "accepted_rows",
    )


def backlog_resume(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    waves_before_stop: int = 1,
    receiver: Receiver = stand_in_receiver,
) -> DataFrame:
    """Crash an uncapped load between two waves of requests, restart it, and count posts per row.

    The restart relies only on persisted state. It reuses the responses from completed waves, so
    every pending row is posted exactly once and every accepted row ends up ``in_snapshot``.
    """
    store, extract = take_over(Archive(spark, location), output)
    backlog = get_pending_rows(
        extract.select(*ROW_VERSION_KEY, "row_id"), store.snapshots()
    )
    options = {
        "cap": None,
        "audit": False,
        **_get_wave_size_options(backlog, waves_before_stop + 2),
    }
    with suppress(_SimulatedCrashError):
        crashing_store = _CrashingStore(spark, store.root, waves_before_stop)
        deliver(extract, crashing_store, receiver, RunOptions(**options))
    run = run_sync(extract, store, receiver, RunOptions(take_over=True, **options))

    posts = (
        posted_rows(store).groupBy(_ROW_ID_KEY).agg(count("*").alias("times_posted"))
    )
    rows = flag_in_snapshot(
        lookup_join(run.sent_rows(), posts, _ROW_ID_KEY),
        store.snapshots(),
        "in_snapshot",
    )
    return rows.select("row_id", "company_id", "outcome", "times_posted", "in_snapshot")


def _get_wave_size_options(backlog: DataFrame, target_waves: int) -> dict[str, int]:
    """Return run options that split even a small backlog into about ``target_waves`` waves.

    A large backlog takes more waves.
    """
    batch_count = ceil(col("count") / DEFAULT_BATCH_SIZE)
    request_count = (
        backlog.groupBy("company_id").count().agg(F.sum(batch_count)).first()[0] or 1
    )
    requests_per_wave = math.ceil(request_count / target_waves)
    connections = min(
        requests_per_wave, backlog.sparkSession.sparkContext.defaultParallelism
    )
    requests_per_task = min(requests_per_wave // connections, REQUESTS_PER_TASK)
    return {"connections": connections, "requests_per_task": requests_per_task}


class _SimulatedCrashError(RuntimeError):
    pass


class _CrashingStore(SyncStore):
    """A store that simulates a crash during the lease renewal that precedes each wave."""

    def __init__(self, spark: SparkSession, root: str, waves_before_crash: int):
        super().__init__(spark, root)
        self._waves_left = waves_before_crash

    def renew(self, lease: Lease) -> None:
        if self._waves_left < 1:
            raise _SimulatedCrashError
        self._waves_left -= 1
        super().renew(lease)
