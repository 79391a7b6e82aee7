"""Tests for sync runs: the requests sent, the run report and the resulting store state."""

import json
import logging
import os
import re
from pathlib import Path

import pytest
from pyspark import TaskContext

from fitsync.plans.rehearsals.stand_in import stand_in_receiver
from fitsync.sources.folders import CorruptStoreError
from fitsync.sync import run as run_module
from fitsync.sync.changes import with_row_hash, merge_snapshot
from fitsync.sync.handover import export_store, import_store
from fitsync.sync.leases import ConcurrentRunError
from fitsync.sync.receivers import Response
from fitsync.sync.run import deliver
from fitsync.sync.store import SyncStore
from tests.support import assert_same_rows, collect_sorted_column, records
from tests.syncing import (
    accept_all,
    answer,
    collect_by_company,
    never_called,
    person,
    sent_codes,
)


def get_output_types(store) -> set[str]:
    """Return the output types present in the store."""
    root = Path(store.root)
    exports = {"exports"} if list(root.glob("exports/*/*/*.csv")) else set()
    return exports | {path.name for path in root.glob("runs/*/[!.]*")}


def test_accepted_rows_are_committed_and_not_resent(extract, store, sync):
    extract_df = extract(person("B"), person("A"), person("A"))
    first_run = sync(extract_df, audit=True, execution_id="first")
    [request] = first_run.deliveries.collect()
    assert json.loads(request.request_body)["executionId"] == "first"
    assert collect_by_company(first_run.report, "status", "snapshot_rows") == {
        1: ("success", 2)
    }
    assert first_run.totals["sent_rows"] == 3
    commit_outputs = {"snapshot", "state", "ledger"}
    assert get_output_types(store) == {
        "exports",
        "deliveries",
        "report",
        *commit_outputs,
    }
    assert first_run.report.first().audit_export.endswith("Z-first")
    cursors_before = store.cursors().collect()

    second_run = sync(extract_df, never_called)
    assert collect_by_company(store.state(), "last_status", "last_total_rows") == {
        1: ("no_changes", 3)
    }
    assert not Path(second_run.folder.path, "snapshot").exists()
    assert store.cursors().collect() == cursors_before
    assert collect_sorted_column(store.snapshots(), "fiscal_code") == ["A", "B"]


@pytest.mark.parametrize("cap", [20, None])
def test_commits_only_acknowledged_codes_and_reports_failures(
    extract, store, sync, cap
):
    def receiver(request):
        if request.company_id == 2:
            return answer()
        rejections = [(code, False) for code in ("both", "no", "stray")]
        return answer(("both", True), *rejections, ("OK", True))

    same_code_rows = [person("OK", first_name=name) for name in ("Ada", "Ugo")]
    other_rows = [person(code) for code in ("both", "no", "ok", "OK ", None, None, "")]
    run = sync(
        extract(*same_code_rows, *other_rows, person("lone", 2)), receiver, cap=cap
    )
    assert collect_by_company(store.state(), "last_status", "last_failed_codes") == {
        1: ("partial_failure", 7),
        2: ("partial_failure", 1),
    }
    failed_df = store.failed_codes()
    failed_codes = [
        collect_sorted_column(failed_df.filter(f"company_id = {n}"), "tax_code")
        for n in (1, 2)
    ]
    assert failed_codes == [[None, "", "OK ", "both", "no", "ok", "stray"], ["lone"]]
    assert collect_sorted_column(store.snapshots(), "fiscal_code") == [
        "OK",
        "OK",
        "both",
    ]
    assert run.totals["accepted_rows"] == 3
    sync(extract(*same_code_rows), never_called)
    assert collect_by_company(store.failed_codes(), "tax_code") == {2: ("lone",)}


def test_failed_request_preserves_state_and_does_not_affect_other_companies(
    extract, store, sync, caplog
):
    def failing_receiver(request):
        # Simulate a different failure mode for each of companies 1-4.
        return {
            1: Response(500, accept_all(request).body),
            2: Response(200, "<html>"),
            3: Response(200, '{"ok": true}'),
            4: Response(None, None, "TimeoutError"),
        }.get(request.company_id) or accept_all(request)

    sync(extract(person("old")))
    state_before = store.state().collect()
    extract_df = extract(*[person("new", company_id) for company_id in range(1, 6)])
    caplog.clear()
    with caplog.at_level(logging.ERROR, "fitsync"):
        run = sync(extract_df, failing_receiver, audit=True)
    assert collect_by_company(run.report, "status", "error") == {
        1: ("failed", "bad_status: HTTP 500"),
        2: ("failed", "invalid_json: HTTP 200"),
        3: ("failed", "no_list: HTTP 200"),
        4: ("failed", "no_response: TimeoutError"),
        5: ("success", None),
    }
    assert json.loads(caplog.messages[0])["failed"] == 4
    assert len(list(Path(store.root).glob("exports/*/company_id=*"))) == 5
    assert store.state().filter("company_id < 5").collect() == state_before
    assert collect_by_company(store.snapshots(), "fiscal_code") == {
        1: ("old",),
        5: ("new",),
    }
    assert sync(extract_df).totals["accepted_rows"] == 4


def test_dry_run_writes_audit_export_but_no_snapshot_or_state(extract, store, sync):
    run = sync(extract(person("B"), person("A")), None, dry_run=True, audit=True)
    assert collect_by_company(run.report, "status", "sent_rows", "error") == {
        1: ("dry_run", 2, None)
    }
    body = json.loads(run.deliveries.first().request_body)
    assert [record["taxIdCode"] for record in body["employeeDataList"]] == ["A", "B"]
    assert get_output_types(store) == {"exports", "deliveries", "report"}
    assert store.state().isEmpty() and store.reports().isEmpty()


@pytest.mark.parametrize("dry_run", [False, True])
def test_requested_company_without_rows_reports_no_changes(
    extract, store, sync, dry_run
):
    run = sync(extract(), never_called, company_id=7, dry_run=dry_run, audit=True)
    assert collect_by_company(run.report, "status", "total_rows") == {
        7: ("no_changes", 0)
    }
    assert store.state().count() == (0 if dry_run else 1)


def test_capped_runs_drain_backlog_unless_blocked_by_rejected_rows(
    extract, store, sync
):
    valid_rows = [person(f"{number:02d}a") for number in range(45)]
    blocked_rows = [person(f"{number:02d}3", 2) for number in range(20)] + [
        person("99a", 2)
    ]
    extract_df = extract(*valid_rows, *blocked_rows)
    sent_counts = [
        collect_by_company(sync(extract_df, stand_in_receiver).report, "sent_rows")
        for _ in range(4)
    ]
    assert sent_counts == [{1: (count,), 2: (20,)} for count in (20, 20, 5, 0)]
    assert collect_by_company(
        store.snapshots().groupBy("company_id").count(), "count"
    ) == {1: (45,)}


def test_uncapped_run_commits_successful_batches(extract, store, sync, tmp_path):
    def receiver(request):
        with open(tmp_path / "posts", "a") as request_log:
            print(*sent_codes(request), file=request_log)
        return Response(503, "") if "c" in sent_codes(request) else accept_all(request)

    run = sync(extract(*map(person, "edcba")), receiver, cap=None, batch_size=2)
    assert collect_by_company(run.report, "status", "failed_requests") == {
        1: ("partial_failure", 1)
    }
    assert collect_sorted_column(store.snapshots(), "fiscal_code") == ["a", "b", "e"]
    assert collect_sorted_column(
        run.sent_rows().filter("outcome = 'unanswered'"), "fiscal_code"
    ) == ["c", "d"]
    assert sorted((tmp_path / "posts").read_text().splitlines()) == ["a b", "c d", "e"]


def test_reverted_value_is_resent_only_after_compaction(extract, store, sync):
    fit_df, unfit_df = (
        extract(person("A", result=result)) for result in ("Idoneo", "Non idoneo")
    )
    assert [sync(df).totals["sent_rows"] for df in (fit_df, unfit_df, fit_df)] == [
        1,
        1,
        0,
    ]
    previous_cursors_df = store.cursors()
    store.compact("compacted")
    assert collect_sorted_column(store.snapshots(), "result") == ["Non idoneo"]
    assert store.snapshots(previous_cursors_df).count() == 2
    assert sync(fit_df).totals["sent_rows"] == 1


def test_compaction_prefers_newly_accepted_rows_over_carried_forward_rows(
    spark, extract, store, sync
):
    imported_df = records(
        spark, person("A", row_id=99, result="old", _hash="x"), person("unhashed")
    )
    store.adopt(imported_df, imported_df.select("company_id", "version").distinct())
    sync(extract(person("A", result="new")))
    store.compact("compacted")
    assert collect_sorted_column(store.snapshots(), "result") == ["new"]


def test_cursor_can_roll_back_to_pre_compaction_version(extract, store, sync):
    extract_df = extract(person("A"))
    previous_version = sync(extract_df).report.first().current_version
    store.compact("compacted")
    sync(extract_df, never_called, compare_version=previous_version)
    assert collect_by_company(store.snapshots(), "version", "fiscal_code") == {
        1: (previous_version, "A")
    }


def test_compare_version_overrides_cursor_and_is_not_modified(
    spark, extract, store, sync
):
    history = [person("A"), person("A", version="v2"), person("B", version="v2")]
    snapshots_df = with_row_hash(records(spark, *history))
    versions_df = snapshots_df.select("company_id", "version").distinct()
    store.adopt(snapshots_df, versions_df.filter("version = 'v2'"))
    with pytest.raises(FileExistsError):
        store.adopt(snapshots_df, versions_df)

    run = sync(extract(person("A"), person("B")), compare_version="v1")
    assert collect_sorted_column(run.sent_rows(), "fiscal_code") == ["B"]
    assert store.cursors().first().version == run.report.first().current_version
    assert collect_sorted_column(store.snapshots(), "fiscal_code") == ["A", "B"]
    assert collect_sorted_column(
        store.snapshots(versions_df.filter("version = 'v1'")), "fiscal_code"
    ) == ["A"]


def test_unknown_compare_version_resets_baseline_only_for_requested_company(
    extract, sync
):
    extract_df = extract(person("A"))
    sync(extract_df)
    assert (
        sync(extract_df, never_called, compare_version="another's").totals["no_changes"]
        == 1
    )
    assert (
        sync(extract_df, compare_version="none", company_id=1).totals["sent_rows"] == 1
    )


def test_reported_snapshot_size_matches_stored_row_count(spark, extract, store, sync):
    stored_rows = [
        person("old", 1, _hash=row_hash) for row_hash in ("x", "x", "", None)
    ]
    cursors_df = records(spark, {"company_id": 1}, {"company_id": 2, "version": "gone"})
    store.adopt(records(spark, *stored_rows), cursors_df)
    run = sync(extract(person("new", 1), person("new", 2)))
    row_counts = collect_by_company(
        store.snapshots().groupBy("company_id").count(), "count"
    )
    assert (
        collect_by_company(run.report, "snapshot_rows")
        == row_counts
        == {1: (3,), 2: (1,)}
    )


def test_corrupt_store_raises_instead_of_using_empty_baseline(extract, store, sync):
    extract_df = extract(person("A"))
    run_dir = Path(sync(extract_df).folder.path)
    for checksum_file in run_dir.rglob("*.crc"):
        checksum_file.unlink()
    # Simulate corruption by truncating, deleting and then zero-filling each file.
    for pattern in ("snapshot/*/*.parquet", "state/*/*.parquet"):
        data_file = max(run_dir.glob(pattern), key=lambda path: path.stat().st_size)
        original_bytes = data_file.read_bytes()
        for corrupt_file in (lambda path: path.write_bytes(b""), Path.unlink):
            corrupt_file(data_file)
            with pytest.raises(CorruptStoreError):
                sync(extract_df, never_called)
        data_file.write_bytes(bytes(len(original_bytes)))
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            sync(extract_df, never_called)
        data_file.write_bytes(original_bytes)
    assert sync(extract_df, never_called, dry_run=True).totals["no_changes"] == 1
    log_dir = Path(store.root, "log")
    max(log_dir.glob("*/entry.json")).write_text("")
    with pytest.raises(CorruptStoreError, match="cannot be read"):
        sync(extract_df, never_called)
    log_dir.rename(log_dir.with_name("mislaid"))
    with pytest.raises(CorruptStoreError, match="no log"):
        sync(extract_df, never_called)


def test_single_company_run_prunes_partitions_and_joins_on_hash_once(
    extract, store, sync, monkeypatch
):
    sync(extract(*[person("A", company_id) for company_id in (-1, 7, 8, 1000)]))
    query_plans = []
    input_files = set()
    original_write = run_module.write_and_read

    def spy_write_and_read(df, path):
        query_plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        input_files.update(file for file in df.inputFiles() if "/snapshot/" in file)
        return original_write(df, path)

    monkeypatch.setattr(run_module, "write_and_read", spy_write_and_read)
    run = sync(extract(person("A", 7), person("B", 7)), company_id=7)
    assert {Path(file).parent.name for file in input_files} == {"companies_from=0"}
    assert collect_sorted_column(run.baseline_rows, "company_id") == [7]
    assert len(re.findall(r"Join .*\(_hash#", "".join(query_plans))) == 1
    assert collect_sorted_column(run.sent_rows(), "fiscal_code") == ["B"]
    assert store.snapshots(company_id=-1).count() == 1


def test_store_export_import_round_trip(spark, extract, store, sync, tmp_path):
    sync(extract(person("A", result="old", row_id=9), person("B", 2)))
    sync(extract(person("A", result="new")))
    export_store(store, str(tmp_path / "handed over"))
    imported_store = SyncStore(spark, str(tmp_path / "copy"))
    import_store(imported_store, str(tmp_path / "handed over"))
    assert collect_by_company(
        imported_store.cursors(), "version"
    ) == collect_by_company(store.cursors(), "version")
    expected_df, actual_df = (
        s.snapshots().drop("row_id", "accepted_in") for s in (store, imported_store)
    )
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())
    imported_store.compact("compacted")
    assert collect_sorted_column(imported_store.snapshots(company_id=1), "result") == [
        "new"
    ]


@pytest.mark.parametrize("files", ["cursors/*.json", "snapshots/*/*/*/*.json"])
def test_import_rejects_empty_or_missing_file(
    spark, extract, store, sync, tmp_path, files
):
    sync(extract(person("A"), person("B", 2)))
    export_store(store, str(tmp_path / "out"))
    # Simulate corruption by truncating and then deleting the file.
    data_file = max(
        (tmp_path / "out").glob(files), key=lambda path: path.stat().st_size
    )
    for corrupt_file in (lambda path: path.write_bytes(b""), Path.unlink):
        corrupt_file(data_file)
        with pytest.raises(ValueError, match="MALFORMED"):
            import_store(
                SyncStore(spark, str(tmp_path / "copy")), str(tmp_path / "out")
            )


def test_interrupted_run_leaves_state_unchanged_and_cannot_commit_after_takeover(
    extract, store, sync
):
    extract_df = extract(person("A"))
    interrupted_run = deliver(extract_df, store, accept_all)
    assert store.snapshots().isEmpty() and store.state().isEmpty()
    assert sync(extract_df, take_over=True).totals["sent_rows"] == 1
    with pytest.raises(ConcurrentRunError):
        interrupted_run.commit()
    assert store.snapshots().count() == store.reports().count() == 1


def test_task_failure_after_post_is_retried_and_commits_once(
    extract, store, sync, tmp_path
):
    def receiver(request):
        with open(tmp_path / "posts", "a") as request_log:
            print(*sent_codes(request), file=request_log)
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return accept_all(request)

    assert sync(extract(person("A")), receiver).totals["accepted_rows"] == 1
    assert (tmp_path / "posts").read_text().split() == ["A", "A"]
    assert collect_sorted_column(store.snapshots(), "fiscal_code") == ["A"]


def test_task_retry_resends_only_requests_from_failed_task(extract, sync, tmp_path):
    def receiver(request):
        with open(tmp_path / "posts", "a") as request_log:
            print(*sent_codes(request), file=request_log)
        if len((tmp_path / "posts").read_text().split()) == 12:
            os._exit(1)
        return accept_all(request)

    options = {"cap": None, "batch_size": 1, "connections": 1, "requests_per_task": 3}
    run = sync(extract(*map(person, "abcdefghijkl")), receiver, **options)
    assert run.totals["accepted_rows"] == 12
    assert len((tmp_path / "posts").read_text().split()) == 12 + 3


def test_strict_dates_fails_on_invalid_date_before_sending(extract, store, sync):
    extract_df = extract(person("A"), person("B", 2, judgement_date="n.d."))
    with pytest.raises(Exception, match="Unreadable date"):
        sync(extract_df, never_called, strict_dates=True)
    assert store.state().isEmpty()


def test_merge_snapshot_is_idempotent(spark):
    snapshot_df = records(spark, person("old", _hash="x"), person("lost", _hash=""))
    accepted_df = with_row_hash(records(spark, person("new"), person("new")))
    merged_df = merge_snapshot(snapshot_df, accepted_df).drop("origin")
    assert collect_sorted_column(merged_df, "fiscal_code") == ["new", "old"]
    assert collect_sorted_column(merge_snapshot(merged_df, accepted_df), "origin") == [
        "kept",
        "kept",
    ]
