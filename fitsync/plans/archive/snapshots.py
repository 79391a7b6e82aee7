"""Snapshot maintenance jobs: import, merge, compaction, hash repair, rebuild and JSON round trip.

Each job writes its result to a new location and leaves the archive unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sha2, to_json, unhex, when

from fitsync.functions.payload import payload
from fitsync.functions.responses import ACCEPTED
from fitsync.functions.text import is_non_empty
from fitsync.operators.joins import lookup_join, semi_join
from fitsync.operators.latest import earliest_per_key
from fitsync.plans.archive.versions import Archive
from fitsync.plans.run_log.runs import (
    RUN_ORDER,
    get_acknowledged_runs,
    get_latest_cursors,
    read_run_log,
    sent_records,
)
from fitsync.session import materialize, new_output_path, write_and_read
from fitsync.sources.snapshot_documents import read_documents, write_documents
from fitsync.sync.changes import (
    ROW_VERSION_KEY,
    TAX_CODE_KEY,
    with_row_hash,
    get_last_accepted_rows,
    merge_snapshot,
)
from fitsync.sync.options import utc_now, format_version
from fitsync.sync.store import SyncStore


def import_archive(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Bootstrap a store from the archived snapshots and run log cursors, so nothing is resent.

    Returns each company's cursor and the row count of its snapshot, as read back from the store.
    """
    store = SyncStore(spark, output or new_output_path(spark, "store"))
    store.adopt(
        Archive(spark, location).snapshots,
        get_latest_cursors(read_run_log(spark, location)),
    )
    row_counts = store.snapshots().groupBy("company_id").count()
    cursors = store.state().join(row_counts, "company_id", "left")
    return cursors.selectExpr(
        "company_id", "current_version", "zeroifnull(count) AS snapshot_rows"
    )


def snapshot_rebuild(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Rebuild lost snapshots from the exports and the run log, so accepted rows are not resent.

    An export row is confirmed if the run log has an accepted record for its company with the same
    18 payload fields. Confirmed rows are deduplicated by fingerprint and written as a new snapshot
    to the store at ``output``, and the cursors advance to it. Each row is returned with the first
    run that accepted it. To replace a corrupted store, pass a new directory.
    """
    join_keys = ["company_id", "digest"]
    digest = unhex(sha2(to_json("payload"), 256))
    records = sent_records(get_acknowledged_runs(read_run_log(spark, location)))
    accepted = records.filter(col("outcome") == ACCEPTED).withColumn("digest", digest)
    first_accepted = earliest_per_key(
        accepted.select(*join_keys, *RUN_ORDER), join_keys, RUN_ORDER
    )

    exports = with_row_hash(Archive(spark, location).exports)
    candidates = earliest_per_key(exports, ROW_VERSION_KEY, ["row_id"]).withColumn(
        "payload", payload()
    )
    candidates = candidates.withColumn("digest", digest).drop("payload")
    confirmed = materialize(lookup_join(candidates, first_accepted, join_keys, "inner"))
    store = SyncStore(spark, output or new_output_path(spark, "store"))
    store.open_version(confirmed, format_version(utc_now()))
    first_run_cols = "run_id", "run_at AS accepted_at"
    return confirmed.selectExpr(
        *ROW_VERSION_KEY, "row_id", "fiscal_code", *first_run_cols
    )


def snapshot_merge(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Merge pending rows whose tax code is accepted in the run log into each latest snapshot."""
    archive = Archive(spark, location)
    accepted_codes = get_acknowledged_runs(read_run_log(spark, location)).select(
        "company_id", explode("accepted_codes").alias("fiscal_code")
    )
    accepted = with_row_hash(
        semi_join(archive.newest_exports(), accepted_codes, TAX_CODE_KEY)
    )
    merged = _assign_new_version(merge_snapshot(archive.newest_snapshots(), accepted))
    written = write_and_read(
        merged, output or new_output_path(spark, "merged-snapshots")
    )
    return written.select("row_id", *TAX_CODE_KEY, "_hash", "origin")


def snapshot_compaction(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Compact each latest snapshot to the last accepted row per employee, as a new version.

    Without compaction, a row that reverts to an earlier value matches the snapshot and is not resent.
    """
    compacted = _assign_new_version(
        get_last_accepted_rows(Archive(spark, location).newest_snapshots())
    )
    written = write_and_read(
        compacted, output or new_output_path(spark, "compacted-snapshots")
    )
    return written.select(*TAX_CODE_KEY, "row_id", "_hash", "superseded_rows")


def snapshot_hash_repair(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write all snapshot rows with recomputed fingerprints, and return the hashes that changed."""
    rehashed = with_row_hash(
        Archive(spark, location).snapshots.withColumn("old_hash", col("_hash"))
    )
    problem = when(is_non_empty("old_hash"), "mismatch").otherwise("missing")
    return (
        write_and_read(rehashed, output or new_output_path(spark, "repaired-snapshots"))
        .filter("NOT old_hash <=> _hash")
        .withColumns({"problem": problem, "new_hash": col("_hash")})
        .select("row_id", "company_id", "version", "problem", "old_hash", "new_hash")
    )


def snapshot_document_round_trip(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write every snapshot as JSON documents, then read them back and return the rows."""
    output = output or new_output_path(spark, "snapshot-documents")
    write_documents(Archive(spark, location).snapshots, output)
    return read_documents(spark, output).drop("row_id")


def _assign_new_version(df: DataFrame) -> DataFrame:
    return df.withColumn("version", lit(format_version(utc_now())))
