"""Orchestrate a sync run: audit, compare, deliver, reconcile and commit."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count_if,
    explode,
    expr,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from fitsync.functions.payload import payload
from fitsync.functions.responses import (
    ACCEPTED,
    DRY_RUN,
    FAILED,
    NO_CHANGES,
    PARTIAL_FAILURE,
    SUCCESS,
)
from fitsync.operators.joins import left_join_one_to_many
from fitsync.session import (
    configure_session,
    materialize,
    scratch_folder,
    run_concurrently,
    write_and_read,
    write_with_metrics,
)
from fitsync.sources.csv_exports import build_export_path, write_exports
from fitsync.sources.extract_table import range_starts_agg, get_range_start
from fitsync.sources.folders import Folder
from fitsync.sources.schemas import RECORD_FIELDS
from fitsync.sync.changes import (
    fetch_changeset,
    with_row_hash,
    hashed_rows,
    deduplicate_row_versions,
    get_pending_keys,
)
from fitsync.sync.delivery import (
    build_requests,
    post_requests,
    get_row_outcomes,
    store_unsent_requests,
)
from fitsync.sync.leases import Lease
from fitsync.sync.log import log_event
from fitsync.sync.options import RunOptions
from fitsync.sync.outbox import load_stored_responses, unanswered
from fitsync.sync.receivers import Receiver
from fitsync.sync.report import Comparison, build_report
from fitsync.sync.store import LIVE, OVERRIDE, PREVIEW, SyncStore

# A materialized extract, or a factory that is called once the run has acquired its lease.
Extract = DataFrame | Callable[[], DataFrame]

_ROW_COLUMNS = ["company_id", "row_id", *RECORD_FIELDS, "_hash"]


@dataclass(frozen=True)
class SyncRun:
    """A run whose requests have been answered and stored. It holds its lease until it commits.

    Attributes:
        store: The store, showing only the ranges of the run's companies.
        deliveries: One row per request, with its body, its response and the codes that failed.
        report: One row per company, with its status and counts.
        totals: The number of companies per status, and the run's sums of rows and requests.
    """

    store: SyncStore
    lease: Lease
    options: RunOptions
    extract: DataFrame
    baseline_rows: DataFrame
    deliveries: DataFrame
    report: DataFrame
    totals: dict[str, int]

    @property
    def folder(self) -> Folder:
        return self.lease.folder

    def sent_rows(self) -> DataFrame:
        """Return every sent row with its ``row_position`` and ``outcome``."""
        return get_row_outcomes(self.deliveries)

    def failed_codes(self) -> DataFrame:
        """Return each company's distinct ``tax_code`` values that were rejected or unacknowledged."""
        return self._failures().distinct()

    def results(self) -> DataFrame:
        """Return the run's results: one row per request, or one for a company with no requests.

        The tax code arrays are null for failed requests, and ``request_body`` is only set in a dry
        run. With the default cap and batch size, each company has exactly one row.
        """
        sent_codes = col("rows.fiscal_code")
        has_response = col("failure").isNull()
        code_columns = {
            "accepted_tax_codes": array_intersect(sent_codes, "accepted_codes"),
            "failed_tax_codes": col("failed_tax_codes"),
        }
        requests = self.deliveries.select(
            "company_id",
            "batch_no",
            "status_code",
            *[
                when(has_response, sort_array(codes)).alias(name)
                for name, codes in code_columns.items()
            ],
            when(lit(self.options.dry_run), col("request_body")).alias("request_body"),
        )
        companies = self.report.selectExpr(
            "company_id",
            "execution_id",
            "status",
            f"status NOT IN ('{PARTIAL_FAILURE}', '{FAILED}') AS success",
            "error",
            "compared_to",
            f"IF(status = '{NO_CHANGES}', NULL, current_version) AS current_version",
            "audit_export || '/company_id=' || company_id AS csv_path",
            "total_rows",
            "changed_rows",
            "sent_rows",
        )
        return left_join_one_to_many(companies, requests, ["company_id"])

    def commit(self) -> None:
        """Append the accepted rows to the snapshots, leaving failed companies unchanged."""
        has_responses = self.totals[SUCCESS] + self.totals[PARTIAL_FAILURE] > 0
        new_snapshot_rows = self._gained() if has_responses else None
        failed_codes = self._failures() if self.totals["failed_codes"] else None
        with self.store.holding(self.lease):
            self.store.commit(self.lease, self.report, new_snapshot_rows, failed_codes)
        log_event(
            "run_committed",
            execution_id=self.options.execution_id,
            path=self.folder.path,
        )

    def _failures(self) -> DataFrame:
        return self.deliveries.select(
            "company_id", explode("failed_tax_codes").alias("tax_code")
        )

    def _gained(self) -> DataFrame:
        """Return the accepted rows, plus the baseline rows of companies starting a new version."""
        accepted = self.sent_rows().filter(col("outcome") == ACCEPTED)
        accepted = accepted.select(*_ROW_COLUMNS, col("posted_in").alias("accepted_in"))
        rows = deduplicate_row_versions(accepted).withColumn("version", lit(None))
        if self.totals["copied_baselines"]:
            rows = rows.unionByName(hashed_rows(self.baseline_rows))
        cursors = self.report.select("company_id", "current_version")
        new_rows = rows.join(cursors, "company_id").filter(
            "NOT version <=> current_version"
        )
        return new_rows.withColumn("version", col("current_version"))


def materialize_extract(rows: DataFrame) -> DataFrame:
    """Add row hashes to an extract and materialize it, so every step of a run sees the same rows.

    ``rows`` must have a ``company_id``, a ``row_id`` that is unique within the company, and the
    record fields. An optional ``version`` column is reported as the run's ``extract_version``.
    """
    return materialize(with_row_hash(rows))


def run_sync(
    extract: Extract,
    store: SyncStore,
    receiver: Receiver | None,
    options: RunOptions | None = None,
) -> SyncRun:
    """Run the sync once for every company in a materialized extract.

    A failed request does not raise: it is reported, none of its rows are committed, and other
    requests are unaffected. Rows that were not accepted remain pending for the next run.

    Raises ``ConcurrentRunError`` before posting anything if another run holds a lease on any of
    the companies. When resuming an interrupted run, only rows without a stored response are posted.
    """
    options = options or RunOptions()
    try:
        run = deliver(extract, store, receiver, options)
        if not options.dry_run:
            run.commit()
    except Exception as error:
        # Spark error messages can contain row values, so log only the exception type.
        error_type = type(error).__name__
        log_event(
            "run_stopped",
            logging.ERROR,
            execution_id=options.execution_id,
            error=error_type,
        )
        raise
    return run


def deliver(
    extract: Extract,
    store: SyncStore,
    receiver: Receiver | None,
    options: RunOptions | None = None,
) -> SyncRun:
    """Run every step before the commit, leaving snapshots and cursors unchanged."""
    options = options or RunOptions()
    if receiver is None and not options.dry_run:
        raise ValueError("A live run needs a receiver")
    configure_session(store.spark)
    log_event("run_started", execution_id=options.execution_id, dry_run=options.dry_run)

    run_kind = (
        PREVIEW
        if options.dry_run
        else LIVE if options.compare_version is None else OVERRIDE
    )
    lease = store.begin(run_kind, options.claim())
    with store.holding(lease), scratch_folder(store.spark) as scratch_dir:
        extract = extract if isinstance(extract, DataFrame) else extract()
        if options.company_id is not None:
            extract = extract.filter(col("company_id") == options.company_id)
        companies, ranges = _resolve_scope(extract, options, f"{scratch_dir}/companies")
        return _deliver_under_lease(
            extract,
            companies,
            store.within(ranges),
            lease,
            receiver,
            options,
            scratch_dir,
        )


def _resolve_scope(
    extract: DataFrame, options: RunOptions, path: str
) -> tuple[DataFrame | None, set[int]]:
    """Return the run's companies (written to ``path``; None for a single-company run) and ranges."""
    if options.company_id is not None:
        return None, {get_range_start(options.company_id)}
    companies = extract.select("company_id")
    if options.companies is not None:
        companies = companies.union(options.companies.select("company_id"))
    companies, metrics = write_with_metrics(
        companies.distinct(), path, ranges=range_starts_agg()
    )
    return companies, set(metrics["ranges"])


def _deliver_under_lease(
    extract: DataFrame,
    companies: DataFrame | None,
    store: SyncStore,
    lease: Lease,
    receiver: Receiver | None,
    options: RunOptions,
    scratch_dir: str,
) -> SyncRun:
    baselines = _resolve_baselines(store, options)
    expected_companies = _get_expected_companies(store, options)
    folder = lease.folder
    override_versions = None if options.compare_version is None else baselines
    baseline_rows = store.snapshots(override_versions, options.company_id)

    audit_export, steps = None, []
    if options.audit:
        audit_export = build_export_path(
            store.root, options.run_at, options.execution_id
        )
        steps.append(
            partial(write_exports, extract, audit_export, expected=expected_companies)
        )
    # Join the extract to the snapshot only once; the requests and the report reuse the result.
    scoped_baseline = store.snapshots(override_versions, options.company_id, companies)
    steps.append(
        partial(
            write_and_read,
            get_pending_keys(extract, scoped_baseline),
            f"{scratch_dir}/pending",
        )
    )
    *_, pending_keys = run_concurrently(store.spark, *steps)
    deliveries = _collect_deliveries(
        extract, pending_keys, store, lease, receiver, options
    )
    comparison = Comparison(
        extract, expected_companies, baselines, scoped_baseline, pending_keys
    )
    report = build_report(comparison, deliveries, options, folder.number, audit_export)
    report, totals = write_with_metrics(
        report, f"{folder.path}/report", **_build_total_aggregates()
    )
    level = logging.ERROR if totals["failed_requests"] else logging.INFO
    log_event(
        "run_reported",
        level,
        execution_id=options.execution_id,
        path=folder.path,
        **totals,
    )
    return SyncRun(
        store, lease, options, extract, baseline_rows, deliveries, report, totals
    )


def _collect_deliveries(
    extract: DataFrame,
    pending_keys: DataFrame,
    store: SyncStore,
    lease: Lease,
    receiver: Receiver | None,
    options: RunOptions,
) -> DataFrame:
    """Deliver pending rows and return each request with its response and ``posted_in`` run number."""
    path = f"{lease.folder.path}/deliveries"
    changeset = fetch_changeset(extract.select(_ROW_COLUMNS), pending_keys, options.cap)
    stored_responses = load_stored_responses(store, lease, pending_keys)
    if stored_responses is not None:
        log_event(
            "run_resumed", execution_id=options.execution_id, stopped=lease.stopped
        )
        changeset = unanswered(changeset, stored_responses)
    record_payload = payload(options.strict_dates, options.shift_hours)
    requests = build_requests(
        changeset, options.execution_id_column(), record_payload, options.batch_size
    )
    if options.dry_run:
        deliveries = store_unsent_requests(requests, path)
    else:
        concurrency_args = options.connections, options.requests_per_task
        deliveries = post_requests(
            requests,
            receiver,
            path,
            *concurrency_args,
            before_wave=partial(store.renew, lease),
        )
    deliveries = deliveries.withColumn("posted_in", lit(lease.folder.number))
    if stored_responses is None:
        return deliveries
    return deliveries.unionByName(
        write_and_read(stored_responses, f"{lease.folder.path}/resumed")
    )


def _get_expected_companies(store: SyncStore, options: RunOptions) -> DataFrame | None:
    if options.company_id is None or options.companies is not None:
        return options.companies
    return store.spark.sql(f"SELECT {options.company_id:d}L AS company_id")


def _resolve_baselines(store: SyncStore, options: RunOptions) -> DataFrame:
    """Return each company's baseline ``version``: the caller's override (``named``) or its cursor."""
    cursors = store.cursors(options.company_id)
    overrides = options.compare_version
    if isinstance(overrides, str) and options.company_id is not None:
        overrides = _get_expected_companies(store, options).withColumn(
            "version", lit(overrides)
        )
    elif isinstance(overrides, str):
        # Override only companies that have this version; the rest would get an empty baseline.
        overrides = store.versions().filter(col("version") == overrides)
    default_baselines = cursors.withColumn("named", lit(False))
    if overrides is None:
        return default_baselines
    overrides = overrides.selectExpr("company_id", "version", "true AS named").dropna()
    return default_baselines.join(overrides, "company_id", "left_anti").unionByName(
        overrides
    )


def _build_total_aggregates() -> dict[str, Column]:
    statuses = SUCCESS, PARTIAL_FAILURE, FAILED, NO_CHANGES, DRY_RUN
    row_count_columns = "total_rows", "changed_rows", "sent_rows", "accepted_rows"
    sum_columns = *row_count_columns, "failed_codes", "failed_requests"
    return {
        **{status: count_if(col("status") == status) for status in statuses},
        **{name: zeroifnull(F.sum(name)) for name in sum_columns},
        "copied_baselines": expr("count_if(current_version != compared_to)"),
    }
