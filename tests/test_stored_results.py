"""Tests for the output that jobs persist and for idempotency on reruns."""

import pytest
from pyspark.sql.functions import lit

from fitsync.plans.archive.backlog import payload_validation
from fitsync.plans.archive.posting import post_backlog
from fitsync.plans.archive.snapshots import (
    snapshot_compaction,
    snapshot_hash_repair,
    snapshot_merge,
)
from fitsync.plans.archive.versions import Archive
from fitsync.plans.rehearsals.takeover import backlog_delivery
from fitsync.plans.run_log.answers import acknowledgement_table
from fitsync.plans.run_log.ledger import (
    LOGGED_STATE_SCHEMA,
    run_ledger,
    sync_state_upsert,
)
from fitsync.settings import SettingsError
from fitsync.sources.stored_table import StoredTable
from fitsync.sql_checks import load_check_sql
from fitsync.sync.changes import with_row_hash, get_pending_rows
from fitsync.sync.store import SyncStore
from tests.awkward import generate_edge_case_tables
from tests.support import (
    append_file,
    assert_same_rows,
    collect_sorted_column,
    run_sql,
    write_tables,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def read_as_snapshots(spark, path) -> list[dict]:
    df = spark.read.parquet(path).withColumn("kind", lit("snapshot"))
    return df.toArrow().to_pylist()


@pytest.mark.parametrize("job", [run_ledger, sync_state_upsert])
def test_incremental_run_log_load_is_idempotent(spark, tmp_path, output, job):
    runs = generate_edge_case_tables()["sync_runs"]
    location = write_tables(tmp_path / "in", sync_runs=runs[::2])
    job(spark, location, output)
    append_file(location, "sync_runs", runs[1::2])
    expected = run_sql(location, load_check_sql(job.__name__))
    for _ in range(2):
        assert_same_rows(job(spark, location, output).toArrow(), expected)


def test_stored_state_contains_failed_tax_codes(spark, awkward, output):
    sync_state_upsert(spark, awkward, output)
    state_df = StoredTable(spark, output, LOGGED_STATE_SCHEMA, ["company_id"]).read()
    failed_codes_df = state_df.selectExpr(
        "last_run_id AS run_id", "explode(last_failed_tax_codes) tax_code"
    )
    expected_sql = f"""SELECT run_id, tax_code FROM ({load_check_sql("failed_tax_codes")})
                   WHERE run_id IN (SELECT last_run_id FROM ({load_check_sql("sync_state_upsert")}))"""
    assert_same_rows(failed_codes_df.toArrow(), run_sql(awkward, expected_sql))


def test_requests_without_acknowledgements_are_reported(spark, awkward, output):
    acknowledgement_table(spark, awkward, output)
    expected = run_sql(awkward, load_check_sql("failed_requests"))
    assert_same_rows(spark.read.parquet(output).toArrow(), expected)


def test_validation_partitions_rows_into_ready_and_quarantine(spark, awkward, output):
    invalid_ids = set(
        collect_sorted_column(payload_validation(spark, awkward, output), "row_id")
    )
    all_ids = set(
        collect_sorted_column(Archive(spark, awkward).newest_exports(), "row_id")
    )
    for verdict, expected_ids in ("quarantine", invalid_ids), (
        "ready",
        all_ids - invalid_ids,
    ):
        partition_df = spark.read.parquet(f"{output}/verdict={verdict}")
        assert collect_sorted_column(partition_df, "row_id") == sorted(expected_ids)


def test_hash_repair_is_idempotent_and_preserves_records(
    spark, awkward, tmp_path, output
):
    snapshot_hash_repair(spark, awkward, output)
    repaired_dir = write_tables(
        tmp_path / "repaired", stored_rows=read_as_snapshots(spark, output)
    )
    assert snapshot_hash_repair(spark, repaired_dir).isEmpty()
    before_df, after_df = (
        Archive(spark, path).snapshots.drop("_hash") for path in (awkward, repaired_dir)
    )
    assert_same_rows(after_df.toArrow(), before_df.toArrow())


def test_snapshot_compaction_is_idempotent(spark, awkward, tmp_path, output):
    first_pass_df = snapshot_compaction(spark, awkward, output).withColumn(
        "superseded_rows", lit(0)
    )
    rows = generate_edge_case_tables()["stored_rows"] + read_as_snapshots(spark, output)
    second_pass_df = snapshot_compaction(
        spark, write_tables(tmp_path / "compacted", stored_rows=rows)
    )
    assert_same_rows(second_pass_df.toArrow(), first_pass_df.toArrow())


def test_snapshot_merge_is_idempotent(spark, awkward, tmp_path, output):
    first_pass_df = snapshot_merge(spark, awkward, output).withColumn(
        "origin", lit("kept")
    )
    tables = generate_edge_case_tables()
    tables["stored_rows"] += read_as_snapshots(spark, output)
    second_pass_df = snapshot_merge(spark, write_tables(tmp_path / "merged", **tables))
    assert_same_rows(second_pass_df.toArrow(), first_pass_df.toArrow())


def test_uncapped_delivery_leaves_only_unaccepted_rows_pending(spark, awkward, output):
    outcomes_df = backlog_delivery(spark, awkward, output)
    extract_df = with_row_hash(Archive(spark, awkward).newest_exports())
    pending_df = get_pending_rows(extract_df, SyncStore(spark, output).snapshots())
    assert collect_sorted_column(pending_df, "row_id") == collect_sorted_column(
        outcomes_df.filter("outcome != 'accepted'"), "row_id"
    )


def test_post_backlog_raises_in_dry_run_mode(monkeypatch):
    monkeypatch.setenv("FITSYNC_DRY_RUN", "true")
    with pytest.raises(SettingsError, match="dry run"):
        post_backlog(None, "nowhere")
