"""Run-level jobs: the run ledger, per-company sync state, baselines and missed daily runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    lead,
    lit,
    nullif,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from fitsync.functions.dates import to_local_date
from fitsync.functions.responses import FAILED
from fitsync.operators.joins import lookup_join
from fitsync.operators.latest import latest_per_key
from fitsync.operators.ordered import OrderedGroups
from fitsync.plans.archive.versions import Archive
from fitsync.plans.run_log.runs import RUN_ORDER, get_deduplicated_runs, read_run_log
from fitsync.session import new_output_path
from fitsync.sources.schemas import COUNT, ID, INT, TEXT, TIME, schema
from fitsync.sources.stored_table import StoredTable

LEDGER_SCHEMA = schema(
    run_id=ID,
    company_id=ID,
    execution_id=TEXT,
    run_at=TIME,
    status=TEXT,
    request_rows=COUNT,
    accepted_rows=COUNT,
    failed_codes=COUNT,
)

LOGGED_STATE_SCHEMA = schema(
    company_id=ID,
    last_run_id=ID,
    last_run_at=TIME,
    current_version=TEXT,
    last_status=TEXT,
    last_sent_rows=COUNT,
    last_failed_codes=COUNT,
    last_status_code=INT,
    last_failed_tax_codes=ArrayType(TEXT),
)


def is_completed() -> Column:
    """Return true for live runs that did not fail and therefore wrote their state."""
    return ~col("dry_run") & (col("status") != FAILED)


def run_ledger(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Append runs not yet in the ledger, with their status and counts, and return the ledger."""
    ledger = StoredTable(
        spark, output or new_output_path(spark, "ledger"), LEDGER_SCHEMA, ["run_id"]
    )
    ledger.append_new(get_deduplicated_runs(read_run_log(spark, location)))
    return ledger.read()


def upsert_run_state(state: StoredTable, run_log: DataFrame) -> None:
    """Upsert each company's latest completed run, unless the stored state is at least as recent."""
    records = get_deduplicated_runs(run_log.filter("NOT dry_run")).filter(
        is_completed()
    )
    records = records.selectExpr(
        "company_id",
        "run_id AS last_run_id",
        "run_at AS last_run_at",
        "written_version AS current_version",
        "status AS last_status",
        "request_rows AS last_sent_rows",
        "failed_codes AS last_failed_codes",
        "IF(has_request, status_code, NULL) AS last_status_code",
        "sort_array(failed_tax_codes) AS last_failed_tax_codes",
    )
    order_by = ["last_run_at", "last_run_id"]
    existing = state.read().select("company_id", struct(*order_by).alias("held"))
    latest = latest_per_key(records, ["company_id"], order_by).join(
        existing, "company_id", "left"
    )
    state.upsert(
        latest.filter(col("held").isNull() | (struct(*order_by) > col("held")))
    )


def sync_state_upsert(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    late_from: str = "2026-04-01",
) -> DataFrame:
    """Maintain one state record per company, from its latest live run that did not fail.

    Rows logged on or after ``late_from`` are loaded as a second batch. The latest run is kept
    regardless of which batch contains it.
    """
    state = StoredTable(
        spark,
        output or new_output_path(spark, "state"),
        LOGGED_STATE_SCHEMA,
        ["company_id"],
    )
    run_log = read_run_log(spark, location)
    is_late = col("logged_at") >= lit(late_from).cast("timestamp_ntz")
    for batch in (run_log.filter(~is_late), run_log.filter(is_late)):
        upsert_run_state(state, batch)
    return state.read().drop("last_failed_tax_codes")


def run_baseline_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Return each run's baseline snapshot version and its size.

    The baseline is the requested version, falling back to the cursor at the time of the run, if
    any. Sizes reflect the snapshot as currently stored, and are 0 if it no longer exists.
    """
    runs = read_run_log(spark, location).select(
        "company_id", *RUN_ORDER, "compare_version", "written_version"
    )
    baseline_source = (
        when(col("compare_version").isNotNull(), "override")
        .when(col("cursor").isNotNull(), "cursor")
        .otherwise("none")
    )
    baselines = (
        OrderedGroups.of(runs.distinct(), ["company_id"], RUN_ORDER)
        .with_last_before(cursor=col("written_version"))
        .rows.withColumn("version", coalesce("compare_version", "cursor"))
    )
    snapshot_sizes = (
        Archive(spark, location)
        .snapshots.groupBy("company_id", "version")
        .agg(
            count("*").alias("snapshot_rows"),
            count_distinct(nullif("_hash", lit(""))).alias("distinct_hashes"),
        )
    )
    return lookup_join(baselines, snapshot_sizes, ["company_id", "version"]).select(
        "run_id",
        "company_id",
        col("version").alias("compared_to"),
        baseline_source.alias("baseline_source"),
        zeroifnull("snapshot_rows").alias("snapshot_rows"),
        zeroifnull("distinct_hashes").alias("distinct_hashes"),
    )


def missed_daily_runs(spark: SparkSession, location: str) -> DataFrame:
    """Find ranges of consecutive local dates on which a company's sync did not complete.

    Runs are aggregated to one row per company and day, so window partitions are bounded by the
    number of days. Each day with a completed run starts a new interval, and the gap covers the
    days between it and the next such day.
    """
    run_log = read_run_log(spark, location)
    last_day = run_log.agg(F.max(to_local_date("run_at"))).scalar()
    daily_runs = (
        get_deduplicated_runs(run_log)
        .groupBy("company_id", to_local_date("run_at").alias("day"))
        .agg(bool_or(is_completed()).alias("covered"), count("*").alias("runs"))
    )
    company_window = Window.partitionBy("company_id").orderBy("day")
    intervals = (
        daily_runs.withColumn("stretch", count_if("covered").over(company_window))
        .withColumn(
            "until", coalesce(date_sub(lead("day").over(company_window), 1), last_day)
        )
        .groupBy("company_id", "stretch")
        .agg(
            F.min(date_add("day", col("covered").cast("int"))).alias("gap_start"),
            F.max("until").alias("gap_end"),
            F.sum(when(col("covered"), 0).otherwise(col("runs"))).alias(
                "attempted_runs"
            ),
        )
    )
    gap_days = (datediff("gap_end", "gap_start") + 1).alias("gap_days")
    gaps = intervals.filter("gap_start <= gap_end")
    return gaps.select("company_id", "gap_start", "gap_end", gap_days, "attempted_runs")
