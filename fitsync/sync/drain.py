"""Drain a backlog in capped runs, for receivers that limit the number of rows per run."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fitsync.functions.responses import ACCEPTED
from fitsync.operators.joins import lookup_join
from fitsync.sync.changes import ROW_VERSION_KEY
from fitsync.sync.run import Extract, SyncRun


def drain(
    extract: Extract, run: Callable[..., SyncRun], **options
) -> Iterator[SyncRun]:
    """Call ``run(extract, **options)`` until no rows are accepted. Each run is committed.

    A company is excluded after its first run with no accepted rows, so its failing rows are not
    reposted while other companies continue.
    """
    first_run = last_run = run(extract, **options)
    yield last_run
    while last_run.totals["accepted_rows"]:
        active_companies = last_run.report.filter("accepted_rows > 0").select(
            "company_id"
        )
        options |= {"compare_version": None, "companies": active_companies}
        last_run = run(
            first_run.extract.join(active_companies, "company_id", "left_semi"),
            **options,
        )
        yield last_run


def classify_backlog_rows(backlog: DataFrame, runs: Iterable[SyncRun]) -> DataFrame:
    """Classify each initially pending row by its outcome across ``runs``, numbered from 1.

    A row is ``cleared`` once it or a duplicate is accepted, ``failing`` if it was sent but never
    accepted, and ``blocked`` if it was never sent.
    """
    sent_dfs = [
        run.sent_rows().withColumn("run_no", lit(run_no))
        for run_no, run in enumerate(runs, 1)
    ]
    sent = reduce(DataFrame.unionByName, sent_dfs)
    row_key = ["company_id", "row_id"]
    attempts = sent.groupBy(row_key).count()
    accepted = sent.filter(col("outcome") == ACCEPTED).groupBy(ROW_VERSION_KEY)
    cleared = accepted.agg(F.min("run_no").alias("cleared_in_run"))
    return lookup_join(
        lookup_join(backlog, attempts, row_key), cleared, ROW_VERSION_KEY
    ).selectExpr(
        "row_id",
        "company_id",
        "nvl2(cleared_in_run, 'cleared', nvl2(count, 'failing', 'blocked')) AS state",
        "cleared_in_run",
        "int(zeroifnull(count)) AS times_sent",
    )
