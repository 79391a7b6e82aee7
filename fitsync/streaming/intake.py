"""Ingest exports that arrive in parts, and release each one only when it is complete.

The producer sends a *manifest* with each export: its company, version and row count. An export is
complete once that many distinct ``row_id`` values have arrived; there is no timeout. It is released
when the company's earlier exports are complete too. A later manifest replaces an earlier one;
within a micro-batch, the higher row count wins.

    arrivals/<batch>-<random>/   a raw micro-batch, or the deduplicated new rows of some exports
    ledger/                      per export: row counts, arrival directories and release status
    loads/, checkpoint/          leases, the number of finished loads, and stream progress

Each batch is read once and written without a shuffle. Only exports that may contain duplicates are
deduplicated and rewritten; a release updates only the ledger. A directory is committed for an
export once its ledger entry references it, so a failure at any point neither loses rows nor repeats
a release.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from fitsync.session import scratch_folder, write_and_read, write_with_metrics
from fitsync.sources import folders
from fitsync.sources.folders import Folder
from fitsync.sources.journal import Journal
from fitsync.sources.schemas import (
    COUNT,
    ID,
    INT,
    MANIFEST_SCHEMA,
    RECORD_TYPES,
    TEXT,
    schema,
)
from fitsync.sources.stored_table import StoredTable, read_folders
from fitsync.streaming.upserts import process_available_batches
from fitsync.sync.heartbeat import LeaseHeartbeat
from fitsync.sync.leases import LeaseRequest, Lease

EXPORT_KEY = ["company_id", "version"]

_EXPORT_ROW_KEY = [*EXPORT_KEY, "row_id"]
_ROW_SCHEMA = schema(
    row_id=ID, company_id=ID, version=TEXT, **RECORD_TYPES, arrival=TEXT
)
_LEDGER_SCHEMA = schema(
    company_id=ID,
    version=TEXT,
    declared_rows=COUNT,
    distinct_rows=COUNT,
    repeated_rows=COUNT,
    arrivals=ArrayType(TEXT),
    last_batch=TEXT,
    whole_in_load=INT,
    released_in_load=INT,
    released_rows=COUNT,
    released_arrivals=ArrayType(TEXT),
    handled_rows=COUNT,
    late_rows=COUNT,
)


class ExportIntake:
    """An export ingestion directory with concurrent readers and one writer; see ``exclusively``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._ledger = StoredTable(spark, f"{root}/ledger", _LEDGER_SCHEMA, EXPORT_KEY)
        self._loads = Journal(spark, f"{root}/loads")
        self._keeper = LeaseHeartbeat(spark, self._loads.read, self._loads.update)
        self._lease: Lease | None = None

    @contextmanager
    def exclusively(
        self, lease_request: LeaseRequest = LeaseRequest()
    ) -> Iterator[None]:
        """Hold the write lease for a block. Raise ``ConcurrentRunError`` if another job holds it.

        Each write acquires the lease itself; wrap several in one block to exclude other writers
        between them. A job whose lease is taken over starts no further ledger writes.
        """
        if self._lease:
            yield
            return

        def acquire_lease(state: dict) -> Lease:
            load_folder = Folder.new(self._root, state.get("finished", 0) + 1, "load")
            return Lease.take(
                state.setdefault("leases", {}), load_folder, lease_request
            )

        self._lease = self._loads.update(acquire_lease)
        try:
            with self._keeper.holding(self._lease):
                yield
            self._keeper.abandon(self._lease)
        finally:
            self._lease = None

    def load(self, rows_df: DataFrame, manifests_df: DataFrame) -> int:
        """Ingest both streams, release eligible exports, and return the number of new late rows.

        Duplicate rows are ignored. If a company's last released export grows beyond its manifest
        count, it is released again with all its rows. Rows are *late* if a newer export of their
        company has been released. They are stored but withheld, as they could overwrite newer values.
        """
        manifests_df = manifests_df.select(MANIFEST_SCHEMA.names)
        combined_df = rows_df.select(_ROW_SCHEMA.names[:-1]).unionByName(
            manifests_df, allowMissingColumns=True
        )
        with self.exclusively():
            load_number = self._loads.read().get("finished", 0) + 1
            process_available_batches(combined_df, self._root, self._take_in)
            late_row_count = self._release(load_number)
            self._loads.update(lambda state: state.update(finished=load_number))
        return late_row_count

    def exports(self) -> DataFrame:
        """Return the ledger: one row per export for which a row or a manifest has arrived."""
        return self._ledger.read()

    def unhandled(self) -> DataFrame:
        """Return the released exports not passed to ``mark_handled`` since their latest release."""
        return self.exports().filter("NOT released_rows <=> handled_rows")

    def mark_handled(self, exports_df: DataFrame) -> None:
        with self.exclusively():
            self._record(exports_df.withColumn("handled_rows", col("released_rows")))

    def released_rows(self, exports_df: DataFrame | None = None) -> DataFrame:
        """Return the released rows of the given ledger entries, or of all exports by default."""
        exports_df = self.exports() if exports_df is None else exports_df
        rows_df = read_folders(
            self._spark, _ROW_SCHEMA, [*self._arrivals(exports_df, "released_arrivals")]
        )
        # Keep the arrival out of the join keys, so downstream per-export steps reuse this shuffle.
        key_conditions = [rows_df[name] == exports_df[name] for name in EXPORT_KEY]
        is_released = array_contains(
            exports_df["released_arrivals"], rows_df["arrival"]
        )
        released_df = rows_df.join(
            exports_df, [*key_conditions, is_released], "left_semi"
        )
        return released_df.filter("row_id IS NOT NULL").drop("arrival")

    def unused_folders(self) -> list[str]:
        """List arrival directories whose exports are all handled and have a newer handled export.

        Once the owner deletes these directories, any redelivered row from them counts as late.
        """
        is_handled = expr("handled_rows <=> distinct_rows")
        latest_handled = F.max(when(is_handled, col("version"))).over(
            Window.partitionBy("company_id")
        )
        exports_df = self.exports().withColumn(
            "settled", is_handled & (col("version") < latest_handled)
        )
        unused_paths = self._arrivals(exports_df) - self._arrivals(
            exports_df.filter("NOT settled")
        )
        return sorted(self._existing(unused_paths))

    def _record(self, exports_df: DataFrame) -> None:
        self._keeper.renew(self._lease)
        self._ledger.upsert(exports_df)

    def _arrivals(self, exports_df: DataFrame, column: str = "arrivals") -> set[str]:
        dir_names = exports_df.select(explode(column)).distinct().collect()
        return {f"{self._root}/arrivals/{name}" for (name,) in dir_names}

    def _existing(self, paths: set[str]) -> list[str]:
        return [path for path in paths if folders.exists(self._spark, path)]

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        raw_dir, deduped_dir = (
            f"{batch_id:08d}-{uuid.uuid4().hex[:12]}" for _ in range(2)
        )
        batch_df = self._store(batch_df, raw_dir)
        batch_counts_df = batch_df.groupBy(EXPORT_KEY).agg(
            count("row_id").alias("arrived"),
            count_distinct("row_id").alias("added"),
            F.max("row_count").alias("row_count"),
        )
        can_skip_dedup = """company_id IS NOT NULL AND version IS NOT NULL
            AND arrived = added AND zeroifnull(distinct_rows) = 0"""
        affected_df = batch_counts_df.join(
            self.exports(), EXPORT_KEY, "left"
        ).withColumn("plain", expr(can_skip_dedup))
        # A batch replayed after a restart may already be in the ledger. A stream that has lost its
        # checkpoint also reuses batch IDs, but with different rows and a new query ID.
        query_id = self._spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_key = lit(f"{query_id}/{batch_id}")
        affected_df = affected_df.filter(~col("last_batch").eqNullSafe(batch_key))
        metric_exprs = {
            "exports": count("*"),
            "whole": expr("count_if(arrived > 0 AND plain)"),
            "sifted": expr("count_if(arrived > 0 AND NOT plain)"),
        }
        with scratch_folder(self._spark) as scratch_dir:
            affected_df, metrics = write_with_metrics(
                affected_df, f"{scratch_dir}/touched", **metric_exprs
            )
            if metrics["sifted"]:
                new_rows_df = self._store(
                    self._new_rows(batch_df, affected_df.filter("NOT plain")),
                    deduped_dir,
                )
                with_counts_df = affected_df.join(
                    new_rows_df.groupBy(EXPORT_KEY).count(), EXPORT_KEY, "left"
                )
                affected_df = with_counts_df.withColumn(
                    "added", expr("IF(plain, added, zeroifnull(count))")
                )
            if not metrics["whole"]:
                # Safe to delete: this call created the directory and the ledger will never reference it.
                file_system, raw_path = folders.locate(
                    self._spark, f"{self._root}/arrivals/{raw_dir}"
                )
                file_system.delete(raw_path, True)
            if not metrics["exports"]:
                return

            added_count = col("added")
            prior_arrivals = coalesce("arrivals", array())
            arrival_dir = when(col("plain"), raw_dir).otherwise(deduped_dir)
            ledger_updates = {
                "declared_rows": coalesce("row_count", "declared_rows"),
                "distinct_rows": zeroifnull("distinct_rows") + added_count,
                "repeated_rows": zeroifnull("repeated_rows")
                + col("arrived")
                - added_count,
                "arrivals": when(
                    added_count > 0, array_append(prior_arrivals, arrival_dir)
                ).otherwise(prior_arrivals),
                "last_batch": batch_key,
            }
            self._record(affected_df.withColumns(ledger_updates))

    def _store(self, df: DataFrame, arrival_dir: str) -> DataFrame:
        tagged_df = df.withColumn("arrival", lit(arrival_dir))
        return write_and_read(tagged_df, f"{self._root}/arrivals/{arrival_dir}")

    def _new_rows(self, batch_df: DataFrame, exports_df: DataFrame) -> DataFrame:
        """Return the deduplicated batch rows of the given exports that are not stored yet."""
        existing_df = read_folders(
            self._spark, _ROW_SCHEMA, self._existing(self._arrivals(exports_df))
        )
        incoming_df = batch_df.filter("row_id IS NOT NULL").join(
            exports_df, EXPORT_KEY, "left_semi"
        )
        return (
            incoming_df.select(_ROW_SCHEMA.names)
            .join(existing_df, _EXPORT_ROW_KEY, "left_anti")
            .dropDuplicates(_EXPORT_ROW_KEY)
        )

    def _release(self, load_number: int) -> int:
        company_window = Window.partitionBy("company_id")
        was_released = col("released_in_load").isNotNull()
        latest_released = F.max(when(was_released, col("version"))).over(company_window)
        status_cols = {
            "whole": expr("(distinct_rows >= declared_rows) IS TRUE"),
            "overtaken": (col("version") < latest_released).eqNullSafe(True),
        }
        is_pending = ~(was_released | col("whole") | col("overtaken"))
        is_release_candidate = expr(
            "whole AND NOT overtaken AND NOT released_rows <=> distinct_rows"
        )
        late_row_count = expr(
            "IF(overtaken, distinct_rows - zeroifnull(released_rows), 0)"
        )
        decision_cols = {
            "due": is_release_candidate
            & ~bool_or(is_pending).over(company_window.orderBy("version")),
            "newly_late": late_row_count - zeroifnull("late_rows"),
        }
        ledger_updates = {
            "whole_in_load": expr(
                f"coalesce(whole_in_load, IF(whole, {load_number:d}, NULL))"
            ),
            "released_in_load": expr(f"IF(due, {load_number:d}, released_in_load)"),
            "released_rows": expr("IF(due, distinct_rows, released_rows)"),
            "released_arrivals": expr("IF(due, arrivals, released_arrivals)"),
            "late_rows": late_row_count,
        }
        status_df = self.exports().withColumns(status_cols).withColumns(decision_cols)
        changed_df = status_df.filter(
            "due OR newly_late > 0 OR (whole AND whole_in_load IS NULL)"
        )
        with scratch_folder(self._spark) as scratch_dir:
            metric_exprs = {
                "exports": count("*"),
                "late_rows": zeroifnull(F.sum("newly_late")),
            }
            changed_df, metrics = write_with_metrics(
                changed_df, f"{scratch_dir}/changed", **metric_exprs
            )
            if metrics["exports"]:
                self._record(changed_df.withColumns(ledger_updates))
        return metrics["late_rows"]
