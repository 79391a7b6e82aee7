"""Storage for a sync's audit exports, snapshots and state.

    exports/<time>-<execution id>/company_id=<id>/   the full extract as CSV
    runs/<number>-<kind>-<random>/deliveries/        requests and responses, written in waves
                                 /resumed/           deliveries recovered from an interrupted run
                                 /report/            the outcome per company
                                 /<table>/<range>/   the table parts written by the run
    log/                                             transaction log of leases and committed parts

The tables are ``state``, ``failed`` (failed tax codes from each company's last run), ``ledger``
(all reports), ``snapshot`` and ``retired`` (snapshots that no cursor can reference). Tables are
range-partitioned by company id, and each part belongs to one range. A run reads and rewrites only
the ranges of its companies and compacts small parts incrementally (see ``parts``), so its cost does
not grow with the run history. A single log update commits all tables atomically. The log also
records the size of every part so that missing files are detected.
"""

from __future__ import annotations

import copy
import itertools
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext, suppress
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fitsync.functions.responses import FAILED
from fitsync.operators.joins import lookup_join
from fitsync.session import run_concurrently
from fitsync.sources import folders
from fitsync.sources.extract_table import (
    get_range_start,
    collect_range_starts,
    write_by_company,
)
from fitsync.sources.folders import CorruptStoreError, Folder
from fitsync.sources.journal import Journal, Result
from fitsync.sources.schemas import (
    COUNT,
    FLAG,
    ID,
    INT,
    RECORD_TYPES,
    TEXT,
    TIME,
    schema,
)
from fitsync.sources.stored_table import read_folders
from fitsync.sync.changes import get_last_accepted_rows
from fitsync.sync.heartbeat import LeaseHeartbeat
from fitsync.sync.leases import LeaseRequest, Lease
from fitsync.sync.parts import (
    MAX_PARTS_PER_RANGE,
    Parts,
    select_parts_to_compact,
    filter_parts_by_range,
    range_of,
    exclude_parts,
)

# accepted_in is the number of the run in which a row was accepted. Copied rows preserve it.
SNAPSHOT_SCHEMA = schema(
    company_id=ID, version=TEXT, accepted_in=INT, row_id=ID, **RECORD_TYPES, _hash=TEXT
)
FAILED_CODES_SCHEMA = schema(company_id=ID, tax_code=TEXT)

# Per-company report columns. The state table also stores them for the last committed run.
_OUTCOME_TYPES = {
    "run_number": INT,
    "execution_id": TEXT,
    "run_at": TIME,
    "extract_version": TEXT,
    "status": TEXT,
    "total_rows": COUNT,
    "changed_rows": COUNT,
    "sent_rows": COUNT,
    "accepted_rows": COUNT,
    "failed_codes": COUNT,
    "failed_requests": COUNT,
    "status_code": INT,
    "error": TEXT,
}
REPORT_SCHEMA = schema(
    company_id=ID,
    **_OUTCOME_TYPES,
    dry_run=FLAG,
    compared_to=TEXT,
    current_version=TEXT,
    snapshot_rows=COUNT,
    audit_export=TEXT,
)
STATE_SCHEMA = schema(
    company_id=ID,
    current_version=TEXT,
    **{f"last_{name}": data_type for name, data_type in _OUTCOME_TYPES.items()},
)

_TABLE_SCHEMAS = {
    "state": STATE_SCHEMA,
    "failed": FAILED_CODES_SCHEMA,
    "ledger": REPORT_SCHEMA,
    "snapshot": SNAPSHOT_SCHEMA,
    "retired": SNAPSHOT_SCHEMA,
}

_RUN_ARTIFACTS = "deliveries", "resumed", "report"

# Run kinds. An override is a live run against a caller-specified baseline version.
LIVE = "live"
OVERRIDE = "override"
PREVIEW = "preview"
IMPORT = "import"
COMPACTION = "compaction"
RETENTION = "retention"


class _TableUpdate(NamedTuple):
    """A pending table change: the existing parts to retain and the rows to write as new parts."""

    parts: Parts
    rows: DataFrame | None = None


class _RangeConflictError(Exception):
    """A concurrent run for another company in the same range committed first."""


class SyncStore:
    """Transactional sync storage. Reads are point-in-time and valid until their files are deleted."""

    def __init__(
        self, spark: SparkSession, root: str, max_parts: int = MAX_PARTS_PER_RANGE
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._runs = f"{self.root}/runs"
        self._log = Journal(spark, f"{self.root}/log")
        self._keeper = LeaseHeartbeat(spark, self._entry, self._update)
        self._max_parts = max_parts
        self._own_runs: list[Folder] = []
        self._ranges: set[int] | None = None

    def within(self, ranges: set[int]) -> SyncStore:
        """Return a view scoped to the given company ranges. Parts of other ranges are never read."""
        view = copy.copy(self)
        view._ranges = ranges
        return view

    def state(self, company_id: int | None = None) -> DataFrame:
        """Return one row per company with its cursor and last committed run."""
        return self._read(self._tables(), ["state"], company_id)

    def cursors(self, company_id: int | None = None) -> DataFrame:
        return _select_cursors(self.state(company_id))

    def failed_codes(self, company_id: int | None = None) -> DataFrame:
        """Return each ``tax_code`` that failed in its company's last committed run."""
        return self._read(self._tables(), ["failed"], company_id).distinct()

    def reports(self, company_id: int | None = None) -> DataFrame:
        """Return the per-company reports of all committed runs, including failed companies."""
        return self._read(self._tables(), ["ledger"], company_id)

    def snapshots(
        self,
        versions: DataFrame | None = None,
        company_id: int | None = None,
        companies: DataFrame | None = None,
    ) -> DataFrame:
        """Return each company's snapshot rows at ``versions``, defaulting to its cursor.

        An unknown version yields no rows. A missing or unreadable file raises an error.
        If ``companies`` is given, the result is restricted to those companies.
        """
        tables = self._tables()
        table_names = ["snapshot", "retired"]
        if versions is None:
            versions = _select_cursors(self._read(tables, ["state"], company_id))
            table_names = ["snapshot"]
        if companies is not None:
            versions = versions.join(companies, "company_id", "left_semi")
        rows = self._read(tables, table_names, company_id)
        return lookup_join(rows, versions, ["company_id", "version"], "left_semi")

    def all_snapshots(self) -> DataFrame:
        return self._read(self._tables(), ["snapshot", "retired"])

    def versions(self) -> DataFrame:
        """Return the ``company_id`` and ``version`` of every stored snapshot."""
        return self.all_snapshots().select("company_id", "version").distinct()

    def run_folder(self, name: str) -> Folder:
        return Folder.at(f"{self._runs}/{name}")

    def run_folders(self) -> list[Folder]:
        """List the folders of all runs, committed or not, newest first."""
        return folders.numbered(self.spark, self._runs)

    def begin(self, kind: str, lease_request: LeaseRequest = LeaseRequest()) -> Lease:
        """Start a run, failing if its companies are already leased. Previews take no lease."""

        def acquire_lease(log: dict) -> Lease:
            log["runs"] += 1
            folder = Folder.new(self._runs, log["runs"], kind)
            return Lease.take(
                {} if kind == PREVIEW else log["leases"], folder, lease_request
            )

        lease = (
            acquire_lease(self._entry())
            if kind == PREVIEW
            else self._update(acquire_lease)
        )
        self._own_runs.append(lease.folder)
        return lease

    def renew(self, lease: Lease) -> None:
        """Extend a run's lease, or fail if it was taken over."""
        self._keeper.renew(lease)

    def abandon(self, lease: Lease) -> None:
        """Release an uncommitted run's lease so the next run need not wait for it to expire."""
        self._keeper.abandon(lease)

    def holding(self, lease: Lease) -> AbstractContextManager:
        """Return a context manager that keeps the lease alive and abandons it on error."""
        return (
            nullcontext()
            if lease.folder.kind == PREVIEW
            else self._keeper.holding(lease)
        )

    @contextmanager
    def leased(self, kind: str) -> Iterator[Lease]:
        """Hold a lease on all companies for the duration of a maintenance operation."""
        lease = self.begin(kind)
        with self.holding(lease):
            yield lease
        self.abandon(lease)

    def commit(
        self,
        lease: Lease,
        report: DataFrame,
        new_snapshot_rows: DataFrame | None,
        failed_codes: DataFrame | None,
    ) -> None:
        """Commit a run, replacing the state and failed codes of the companies that completed it."""
        ranges = collect_range_starts(report) if self._ranges is None else self._ranges
        last_run_columns = [f"{name} AS last_{name}" for name in _OUTCOME_TYPES]
        completed = report.filter(col("status") != FAILED)
        state = completed.selectExpr("company_id", "current_version", *last_run_columns)

        def build_updates(tables: dict[str, Parts]) -> dict[str, _TableUpdate]:
            # Only an override can move a cursor back to a retired snapshot.
            restored_parts = filter_parts_by_range(
                tables["retired"], ranges if lease.folder.kind == OVERRIDE else ()
            )
            active_parts = restored_parts | tables["snapshot"]
            return {
                "state": self._replaced("state", tables["state"], ranges, state, state),
                "failed": self._replaced(
                    "failed", tables["failed"], ranges, state, failed_codes
                ),
                "ledger": self._extended("ledger", tables["ledger"], ranges, report),
                "snapshot": self._extended(
                    "snapshot", active_parts, ranges, new_snapshot_rows
                ),
                "retired": _TableUpdate(
                    exclude_parts(tables["retired"], restored_parts)
                ),
            }

        self._commit(lease, build_updates)

    def adopt(self, snapshot_rows: DataFrame, cursors: DataFrame) -> None:
        """Seed an empty store with imported snapshots and a ``version`` per company to resume from."""
        with self.leased(IMPORT) as lease:
            if any(self._tables().values()):
                raise FileExistsError(f"{self.root} already holds a sync")
            rows = snapshot_rows.withColumn("accepted_in", lit(lease.folder.number))
            state = cursors.selectExpr("company_id", "version AS current_version")
            updates = {
                "snapshot": _TableUpdate({}, rows),
                "state": _TableUpdate({}, state),
            }
            self._commit(lease, lambda _: updates)

    def open_version(self, rows: DataFrame, version: str) -> None:
        """Write persisted rows as a new snapshot version and move their companies' cursors to it."""
        with self.leased(IMPORT) as lease:
            metadata_columns = {
                "version": lit(version),
                "accepted_in": lit(lease.folder.number),
            }
            rows, ranges, tables = (
                rows.withColumns(metadata_columns),
                collect_range_starts(rows),
                self._tables(),
            )
            new_state = (
                rows.select("company_id")
                .distinct()
                .join(self.state(), "company_id", "left")
            )
            new_state = new_state.withColumn("current_version", lit(version))
            updates = {
                "snapshot": self._extended(
                    "snapshot", tables["snapshot"], ranges, rows
                ),
                "state": self._replaced(
                    "state", tables["state"], ranges, new_state, new_state
                ),
            }
            self._commit(lease, lambda _: updates)

    def compact(self, version: str) -> None:
        """Move every cursor to a new snapshot containing only each employee's last accepted row.

        After compaction, a record that reverts to an earlier value is resent. Old versions stay
        readable.
        """
        with self.leased(COMPACTION) as lease:
            latest_rows = get_last_accepted_rows(self.snapshots(), "accepted_in")
            tables = self._tables()
            updates = {
                "snapshot": _TableUpdate(
                    {}, latest_rows.withColumn("version", lit(version))
                ),
                "retired": _TableUpdate(tables["retired"] | tables["snapshot"]),
                "state": _TableUpdate(
                    {}, self.state().withColumn("current_version", lit(version))
                ),
            }
            self._commit(lease, lambda _: updates)

    def rewrite(
        self, lease: Lease, reports: DataFrame, retired_snapshots: DataFrame
    ) -> None:
        """Rewrite the ranges in scope, replacing their reports and non-current snapshots."""
        rows_by_table = {
            "state": self.state(),
            "failed": self.failed_codes(),
            "ledger": reports,
            "snapshot": self.snapshots(),
            "retired": retired_snapshots,
        }

        def build_updates(tables: dict[str, Parts]) -> dict[str, _TableUpdate]:
            untouched_parts = {
                name: exclude_parts(parts, self._shown(parts))
                for name, parts in tables.items()
            }
            return {
                name: _TableUpdate(untouched_parts[name], rows)
                for name, rows in rows_by_table.items()
            }

        self._commit(lease, build_updates)

    def ranges_written_since(self, kind: str) -> set[int]:
        """Return the ranges that contain parts written by a run of any other kind."""
        paths = [
            path for parts in self._tables().values() for path in self._shown(parts)
        ]
        return {
            range_of(path)
            for path in paths
            if self.run_folder(path.split("/")[0]).kind != kind
        }

    def free(self) -> list[str]:
        """Delete the unreferenced folders this instance created, and return the remaining ones.

        Folders created by other jobs are left for the storage owner to delete. A run's requests and
        responses are retained while it has a report or can be resumed. Audit exports are never
        returned.
        """
        runs, log = self.run_folders(), self._entry()
        reported_runs = (
            self._rows("ledger", log["tables"]["ledger"])
            .select("run_number")
            .distinct()
        )
        reported_runs = {number for (number,) in reported_runs.collect()}
        part_paths = [path for parts in log["tables"].values() for path in parts]
        referenced_paths = {f"{self._runs}/{path}" for path in part_paths}
        table_dirs = {path.rpartition("/")[0] for path in referenced_paths}

        def find_unused(run: Folder) -> list[str]:
            if run.name in log["leases"] or run.number > log["runs"]:
                return []
            if run.number in reported_runs and run.kind != PREVIEW:
                referenced_paths.update(f"{run.path}/{name}" for name in _RUN_ARTIFACTS)
            subdirs = set(folders.subfolders(self.spark, run.path))
            for table_dir in subdirs & table_dirs:
                subdirs = subdirs - {table_dir} | set(
                    folders.subfolders(self.spark, table_dir)
                )
            return (
                sorted(subdirs - referenced_paths)
                if subdirs & referenced_paths
                else [run.path]
            )

        for path in [path for run in self._own_runs for path in find_unused(run)]:
            file_system, hadoop_path = folders.locate(self.spark, path)
            file_system.delete(hadoop_path, True)
        return [
            path
            for run in reversed(runs)
            if run not in self._own_runs
            for path in find_unused(run)
        ]

    def _entry(self) -> dict:
        return self._started(self._log.read())

    def _tables(self) -> dict[str, Parts]:
        return self._entry()["tables"]

    def _update(self, update_fn: Callable[[dict], Result]) -> Result:
        return self._log.update(lambda log: update_fn(self._started(log)))

    def _started(self, log: dict) -> dict:
        if not log:
            has_runs = any(run.kind != PREVIEW for run in self.run_folders())
            if has_runs and not self._log.read():
                raise CorruptStoreError(f"{self.root} has runs but no log")
            log.update(runs=0, leases={}, tables={name: {} for name in _TABLE_SCHEMAS})
        return log

    def _read(
        self,
        tables: dict[str, Parts],
        table_names: list[str],
        company_id: int | None = None,
    ) -> DataFrame:
        parts = self._shown(reduce(dict.__or__, [tables[name] for name in table_names]))
        if company_id is None:
            return self._rows(table_names[0], parts)
        range_rows = self._rows(
            table_names[0], filter_parts_by_range(parts, {get_range_start(company_id)})
        )
        return range_rows.filter(col("company_id") == company_id)

    def _shown(self, parts: Parts) -> Parts:
        return (
            parts
            if self._ranges is None
            else filter_parts_by_range(parts, self._ranges)
        )

    def _rows(self, table_name: str, parts: Parts) -> DataFrame:
        paths = folders.verify_committed_paths(self.spark, self._runs, parts)
        return read_folders(self.spark, _TABLE_SCHEMAS[table_name], paths)

    def _extended(
        self, table_name: str, parts: Parts, ranges: set[int], rows: DataFrame | None
    ) -> _TableUpdate:
        """Build an update that appends ``rows``, merging in any parts due for compaction."""
        if rows is None:
            return _TableUpdate(parts)
        parts_to_compact = select_parts_to_compact(
            filter_parts_by_range(parts, ranges), self._max_parts
        )
        merged = self._rows(table_name, parts_to_compact).unionByName(
            rows, allowMissingColumns=True
        )
        return _TableUpdate(exclude_parts(parts, parts_to_compact), merged)

    def _replaced(
        self,
        table_name: str,
        parts: Parts,
        ranges: set[int],
        companies: DataFrame,
        rows: DataFrame | None,
    ) -> _TableUpdate:
        """Build an update that replaces all existing rows of ``companies`` with ``rows``."""
        old_parts = filter_parts_by_range(parts, ranges)
        if not old_parts:
            return _TableUpdate(parts, rows)
        retained_rows = self._rows(table_name, old_parts).join(
            companies, "company_id", "left_anti"
        )
        return _TableUpdate(
            exclude_parts(parts, old_parts),
            retained_rows if rows is None else retained_rows.unionByName(rows),
        )

    def _commit(
        self,
        lease: Lease,
        build_updates: Callable[[dict[str, Parts]], dict[str, _TableUpdate]],
    ) -> None:
        """Write the new parts and commit them to the log, retrying on a range conflict."""
        for attempt in itertools.count():
            before = self._tables()
            after = self._written(
                build_updates(before), lease.folder, f"-{attempt}" if attempt else ""
            )
            with suppress(_RangeConflictError):
                self._update(
                    partial(_apply_commit, lease=lease, before=before, after=after)
                )
                return

    def _written(
        self, updates: dict[str, _TableUpdate], run: Folder, suffix: str
    ) -> dict[str, Parts]:
        def write_table(table_name: str) -> Parts:
            parts, rows = updates[table_name]
            if rows is None:
                return parts
            path = f"{run.path}/{table_name}{suffix}"
            columns = _TABLE_SCHEMAS[table_name].names
            rows = (
                self._rows(table_name, {})
                .unionByName(rows, allowMissingColumns=True)
                .select(columns)
            )
            write_by_company(rows, path, columns[1])
            part_dirs = folders.subfolders(self.spark, path)
            relative_paths = [
                part_dir.removeprefix(f"{self._runs}/") for part_dir in part_dirs
            ]
            return parts | folders.sizes(self.spark, self._runs, relative_paths)

        return dict(
            zip(
                updates,
                run_concurrently(
                    self.spark, *[partial(write_table, name) for name in updates]
                ),
            )
        )


def _select_cursors(state: DataFrame) -> DataFrame:
    return state.selectExpr("company_id", "current_version AS version")


def _apply_commit(
    log: dict, lease: Lease, before: dict[str, Parts], after: dict[str, Parts]
) -> None:
    """Replace the ranges changed by a commit, preserving concurrent changes to other ranges."""
    lease.finish(log["leases"])
    for name, parts in after.items():
        changed_ranges = set(map(range_of, parts.keys() ^ before[name].keys()))
        current_parts = filter_parts_by_range(log["tables"][name], changed_ranges)
        if current_parts != filter_parts_by_range(before[name], changed_ranges):
            raise _RangeConflictError
        log["tables"][name] = exclude_parts(
            log["tables"][name], current_parts
        ) | filter_parts_by_range(parts, changed_ranges)
