"""Reconciliation jobs for drift between the receiver and the export that the sync cannot detect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, size, when

from fitsync.functions.payload import PAYLOAD_FIELDS, payload
from fitsync.functions.records import differing_fields, record_struct
from fitsync.functions.text import is_non_empty
from fitsync.operators.joins import lookup_join
from fitsync.operators.latest import latest_per_key
from fitsync.plans.archive.versions import Archive, get_latest_versions
from fitsync.plans.run_log.answers import get_last_accepted_payloads
from fitsync.plans.run_log.runs import SENT_CODE_KEY, read_run_log
from fitsync.sources.schemas import RECORD_FIELDS
from fitsync.sync.changes import (
    TAX_CODE_KEY,
    with_row_hash,
    flag_in_snapshot,
    get_last_accepted_rows,
)

UNSENT_FIELDS = [name for name in RECORD_FIELDS if name not in PAYLOAD_FIELDS.values()]


def vanished_employees(spark: SparkSession, location: str) -> DataFrame:
    """Find accepted employees missing from the latest export. Deletes never reach the receiver.

    ``last_exported_version`` is the last export that contained the tax code, if one is retained.
    """
    archive = Archive(spark, location)
    output_cols = [*TAX_CODE_KEY, "row_id", "last_name", "first_name", "result"]
    last_seen = (
        archive.exports.filter(is_non_empty("fiscal_code"))
        .groupBy(*TAX_CODE_KEY)
        .agg(F.max("version").alias("last_exported_version"))
    )
    accepted = get_last_accepted_rows(
        archive.newest_snapshots().select(output_cols)
    ).join(last_seen, TAX_CODE_KEY, "left")
    return (
        lookup_join(
            accepted, get_latest_versions(archive.exports), ["company_id"], "inner"
        )
        .filter("NOT last_exported_version <=> version")
        .select(*output_cols, "last_exported_version")
    )


def reverted_rows(spark: SparkSession, location: str) -> DataFrame:
    """Find rows that reverted to a previously accepted value.

    These rows are not pending, but are stale at the receiver. Only tax codes that are unique within
    the export can be checked. Snapshot compaction resolves the drift.
    """
    archive = Archive(spark, location)
    snapshot = archive.newest_snapshots()
    exported = with_row_hash(
        archive.newest_exports().filter(is_non_empty("fiscal_code"))
    )
    exported = exported.select(
        *TAX_CODE_KEY, "row_id", "_hash", record_struct().alias("exported")
    )
    latest_per_code = latest_per_key(
        exported, TAX_CODE_KEY, ["row_id"], holders=count("*")
    )
    unique_code_rows = latest_per_code.filter("holders = 1")
    accepted = get_last_accepted_rows(snapshot).select(
        *TAX_CODE_KEY, col("row_id").alias("held_row_id"), record_struct().alias("held")
    )
    diff_fields = array_join(differing_fields("exported", "held"), ",").alias(
        "differing_fields"
    )
    return (
        flag_in_snapshot(
            unique_code_rows.join(accepted, TAX_CODE_KEY).filter("exported != held"),
            snapshot,
        )
        .filter("known")
        .select("row_id", *TAX_CODE_KEY, "held_row_id", diff_fields)
    )


def needless_resends(spark: SparkSession, location: str) -> DataFrame:
    """Find pending rows whose payload matches the last accepted one, and report why they are pending.

    The ``cause`` is a field that is hashed but never sent, a difference that payload formatting
    removes, or otherwise a stored hash that does not match its row.
    """
    archive = Archive(spark, location)
    pending = archive.pending().filter(is_non_empty("fiscal_code"))
    pending = pending.select(
        "row_id",
        *TAX_CODE_KEY,
        record_struct().alias("new"),
        payload().alias("to_send"),
    )
    accepted = get_last_accepted_rows(archive.newest_snapshots()).select(
        *TAX_CODE_KEY,
        col("row_id").alias("held_row_id"),
        record_struct().alias("held"),
        payload().alias("sent"),
    )
    cause = (
        when(size(differing_fields("new", "held", UNSENT_FIELDS)) > 0, "unsent_field")
        .when(col("new") != col("held"), "formatting")
        .otherwise("stored_hash")
    )
    return (
        lookup_join(pending, accepted, TAX_CODE_KEY, "inner")
        .filter(size(differing_fields("to_send", "sent", list(PAYLOAD_FIELDS))) == 0)
        .select("row_id", *TAX_CODE_KEY, "held_row_id", cause.alias("cause"))
    )


def receiver_drift(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile the latest export with the last accepted payloads in the run log, by tax code.

    Both sides are compared as payloads. For a duplicate tax code, the last export row is used.
    """
    exported = (
        Archive(spark, location)
        .newest_exports()
        .filter(is_non_empty("fiscal_code"))
        .withColumn("exported", payload())
        .selectExpr("company_id", "fiscal_code AS tax_code", "row_id", "exported")
    )
    is_matched = col("row_id").isNotNull() & col("run_id").isNotNull()
    diff_count = size(differing_fields("exported", "payload", list(PAYLOAD_FIELDS)))
    drift = (
        when(col("run_id").isNull(), "never_accepted")
        .when(col("row_id").isNull(), "not_exported")
        .when(col("differing_fields") == 0, "in_sync")
        .otherwise("differs")
    )
    return (
        latest_per_key(exported, SENT_CODE_KEY, ["row_id"])
        .join(
            get_last_accepted_payloads(read_run_log(spark, location)),
            SENT_CODE_KEY,
            "full",
        )
        .withColumn("differing_fields", when(is_matched, diff_count))
        .select(
            *SENT_CODE_KEY, drift.alias("drift"), "row_id", "run_id", "differing_fields"
        )
    )
