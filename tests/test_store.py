"""Tests for the sync store: concurrent runs, failure recovery, compaction and retention."""

import shutil
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from fitsync.plans.sync_job import SyncJob
from fitsync.settings import Settings
from fitsync.sources import folders
from fitsync.sources.journal import Journal
from fitsync.sync.heartbeat import LeaseHeartbeat
from fitsync.sync.leases import LeaseRequest, ConcurrentRunError
from fitsync.sync.options import RunOptions
from fitsync.sync.parts import select_parts_to_compact, range_of, exclude_parts
from fitsync.sync.receivers import Response
from fitsync.sync.retention import expire_runs, get_snapshots_by_run
from fitsync.sync.run import deliver, run_sync
from fitsync.sync.store import LIVE, PREVIEW, SyncStore
from tests.support import (
    assert_same_rows,
    collect_sorted_column,
    inject_failure_after,
    wait_until,
)
from tests.syncing import (
    BlockingReceiver,
    RecordingReceiver,
    accept_all,
    collect_by_company,
    never_called,
    person,
    sent_codes,
)

MULTI_WAVE_OPTIONS = {
    "cap": None,
    "batch_size": 1,
    "connections": 1,
    "requests_per_task": 3,
    "audit": False,
}


def get_input_folders(df) -> set[Path]:
    return {Path(file).parent for file in df.inputFiles()}


def test_concurrent_journal_writers_lose_no_updates(spark, tmp_path):
    def append_value(value: int) -> None:
        Journal(spark, str(tmp_path)).update(
            lambda state: state.setdefault("seen", []).append(value)
        )

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(append_value, range(40)))
    (tmp_path / "latest").write_text("torn")
    assert sorted(Journal(spark, str(tmp_path)).read()["seen"]) == list(range(40))
    assert len(list(tmp_path.rglob("entry.json"))) == 40


class TestLeases:
    def test_exactly_one_of_two_concurrent_runs_posts_and_commits(
        self, spark, extract, store, tmp_path
    ):
        df = extract(person("A"))
        receiver = RecordingReceiver(tmp_path)
        barrier = threading.Barrier(2)

        def run():
            barrier.wait()
            run_sync(df, SyncStore(spark, store.root), receiver)

        with ThreadPoolExecutor(2) as pool:
            futures = [pool.submit(run) for _ in range(2)]
        assert {type(future.exception()) for future in futures} == {
            type(None),
            ConcurrentRunError,
        }
        assert receiver.codes == ["A"]
        assert store.snapshots().count() == store.reports().count() == 1

    def test_job_holds_lease_during_extraction(
        self, spark, empty, extract, store, monkeypatch
    ):
        settings = Settings(empty, store.root, company_id="1")
        active_job = SyncJob(settings, accept_all)
        concurrent_job = SyncJob(settings, never_called)

        def extract_with_concurrent_run(*_):
            with pytest.raises(ConcurrentRunError, match="holds its lease"):
                concurrent_job.extract_and_run(spark)
            return extract(person("A"))

        monkeypatch.setattr(active_job, "extract", extract_with_concurrent_run)
        monkeypatch.setattr(concurrent_job, "extract", never_called)
        active_job.extract_and_run(spark)
        assert collect_sorted_column(store.snapshots(), "fiscal_code") == ["A"]

    def test_lease_blocks_only_runs_with_overlapping_companies(self, store):
        first_lease = store.begin(LIVE, LeaseRequest(company_id=1))
        second_lease = store.begin(LIVE, LeaseRequest(company_id=2))
        store.begin(PREVIEW)
        for company_id in (1, None):
            with pytest.raises(ConcurrentRunError, match="holds its lease"):
                store.begin(LIVE, LeaseRequest(company_id))
        store.abandon(first_lease)
        store.abandon(second_lease)
        store.begin(LIVE)
        with pytest.raises(ConcurrentRunError):
            store.begin(LIVE, LeaseRequest(company_id=3))

    def test_expired_lease_is_renewable_until_taken_over(self, store):
        expired_lease = store.begin(LIVE, LeaseRequest(purpose="any", seconds=0))
        store.renew(expired_lease)
        store.begin(LIVE)
        with pytest.raises(ConcurrentRunError, match="lost its lease"):
            store.renew(expired_lease)

    def test_run_posts_no_further_waves_after_losing_lease(
        self, extract, store, sync, tmp_path, monkeypatch
    ):
        receiver = RecordingReceiver(tmp_path)
        original_finish = folders.finish

        def finish_and_lose_lease(*args):
            original_finish(*args)
            store.begin(LIVE, LeaseRequest(take_over=True))

        monkeypatch.setattr(folders, "finish", finish_and_lose_lease)
        with pytest.raises(ConcurrentRunError):
            sync(extract(*map(person, "abcdef")), receiver, **MULTI_WAVE_OPTIONS)
        assert len(receiver.codes) == 3 and store.state().isEmpty()

    def test_companies_in_same_partition_can_commit_concurrently(
        self, extract, store, monkeypatch
    ):
        df = extract(person("A", 1), person(None, 1), person("B", 2), person(None, 2))
        company_options = [
            RunOptions(company_id=company_id, audit=False) for company_id in (1, 2)
        ]
        first_run, *pending_runs = (
            deliver(df, store, accept_all, options) for options in company_options
        )
        original_write = SyncStore._written

        def write_with_concurrent_commit(*args):
            written = original_write(*args)
            while pending_runs:
                pending_runs.pop().commit()
            return written

        monkeypatch.setattr(SyncStore, "_written", write_with_concurrent_commit)
        first_run.commit()
        assert collect_by_company(store.snapshots(), "fiscal_code") == {
            1: ("A",),
            2: ("B",),
        }
        for table in (
            store.state(),
            store.failed_codes(),
            store.reports(),
            store.snapshots(),
        ):
            assert collect_sorted_column(table, "company_id") == [1, 2]


class TestHeartbeat:
    def test_heartbeat_keeps_lease_alive_during_long_wave(
        self, extract, store, sync, tmp_path
    ):
        df = extract(person("A"))
        blocking_receiver = BlockingReceiver(tmp_path)
        receiver = RecordingReceiver(tmp_path, blocking_receiver)
        with ThreadPoolExecutor(1) as pool, blocking_receiver:
            future = pool.submit(sync, df, receiver, lease_seconds=4)
            wait_until(lambda: receiver.codes)
            time.sleep(5)
            with pytest.raises(ConcurrentRunError, match="holds its lease"):
                sync(df, never_called)
        assert collect_by_company(future.result().report, "status") == {1: ("success",)}
        assert (
            receiver.codes
            == collect_sorted_column(store.snapshots(), "fiscal_code")
            == ["A"]
        )

    def test_lease_takeover_cancels_run_mid_wave(self, extract, store, sync, tmp_path):
        df = extract(*map(person, "abc"))
        blocking_receiver = BlockingReceiver(tmp_path)
        receiver = RecordingReceiver(tmp_path, blocking_receiver)
        with ThreadPoolExecutor(1) as pool, blocking_receiver:
            future = pool.submit(
                sync, df, receiver, lease_seconds=2, **MULTI_WAVE_OPTIONS
            )
            wait_until(lambda: receiver.codes)
            sync(df, take_over=True)
            with pytest.raises(ConcurrentRunError, match="lost its lease"):
                future.result(timeout=30)
        assert collect_sorted_column(store.snapshots(), "accepted_in") == [2, 2, 2]

    def test_failed_renewal_is_retried(self, store, monkeypatch, caplog):
        lease = store.begin(LIVE, LeaseRequest(seconds=2))
        attempts = []
        original_renew = LeaseHeartbeat.renew

        def fail_once(*args):
            attempts.append(len(attempts))
            if len(attempts) == 1:
                raise OSError("unreachable")
            original_renew(*args)

        monkeypatch.setattr(LeaseHeartbeat, "renew", fail_once)
        with store.holding(lease):
            wait_until(lambda: len(attempts) > 10)
            with pytest.raises(ConcurrentRunError, match="holds its lease"):
                store.begin(LIVE)
        assert "lease_not_renewed" in caplog.text
        assert not store.spark.sparkContext.getJobTags()


class TestResuming:
    def test_resumed_load_reposts_only_incomplete_wave(
        self, spark, extract, store, sync, tmp_path
    ):
        df = extract(*map(person, "abcdefghijkl"))
        receiver = RecordingReceiver(tmp_path)

        def failing_receiver(request):
            if len(receiver.codes) == 7:
                raise OSError("stopped")
            return receiver(request)

        with pytest.raises(Exception, match="stopped"):
            sync(df, failing_receiver, **MULTI_WAVE_OPTIONS)
        assert store.snapshots().isEmpty()
        run = run_sync(
            df, SyncStore(spark, store.root), receiver, RunOptions(**MULTI_WAVE_OPTIONS)
        )
        assert sorted(receiver.codes) == sorted([*"abcdefghijkl", receiver.codes[6]])
        assert collect_sorted_column(run.deliveries, "batch_no") == list(range(1, 13))
        assert collect_by_company(run.report, "status", "sent_rows") == {
            1: ("success", 12)
        }
        assert collect_sorted_column(store.snapshots(), "fiscal_code") == list(
            "abcdefghijkl"
        )

    def test_resume_posts_failed_and_changed_rows_and_keeps_saved_responses(
        self, extract, store, sync, tmp_path
    ):
        def flaky_receiver(request):
            return (
                Response(503, "") if "B" in sent_codes(request) else accept_all(request)
            )

        initial_df = extract(person("A", result="old"), person("B"), person("C"))
        deliver(
            initial_df,
            store,
            flaky_receiver,
            RunOptions(**MULTI_WAVE_OPTIONS, lease_seconds=0),
        )
        receiver = RecordingReceiver(tmp_path)
        sync(extract(person("A", result="new"), person("B"), person("C")), receiver)
        assert receiver.codes == ["A", "B"]
        assert collect_sorted_column(store.snapshots(), "fiscal_code") == [
            "A",
            "A",
            "B",
            "C",
        ]
        store.compact("compacted")
        assert collect_sorted_column(store.snapshots(), "result") == [None, None, "new"]

    def test_saved_responses_are_reused_once_and_only_for_same_baseline(
        self, extract, store, sync, tmp_path
    ):
        rows = [person(code, company_id) for company_id, code in enumerate("ABC", 1)]
        receiver = RecordingReceiver(tmp_path)
        deliver(
            extract(*rows), store, accept_all, RunOptions(audit=False, lease_seconds=0)
        )
        sync(extract(*rows), never_called, company_id=1)
        sync(extract(*rows), receiver, company_id=2, compare_version="another")
        run = sync(extract(*rows, person("D", 1)), receiver)
        assert receiver.codes == ["B", "D"]
        assert collect_sorted_column(run.sent_rows(), "fiscal_code") == ["C", "D"]
        assert collect_sorted_column(store.snapshots(), "fiscal_code") == list("ABCD")


class TestLongHistory:
    def test_compaction_bounds_part_count_and_write_amplification(self):
        parts, rewritten_size, num_runs = {"load/companies_from=0": [1, 10**6]}, 0, 5000
        for run_number in range(num_runs):
            parts_to_compact = select_parts_to_compact(parts, max_parts=12)
            compacted_size = sum(size for _, size in parts_to_compact.values())
            parts = exclude_parts(parts, parts_to_compact) | {
                f"{run_number}/companies_from=0": [1, compacted_size + 1]
            }
            rewritten_size += compacted_size
            assert len(parts) <= 12
        assert sum(size for _, size in parts.values()) == 10**6 + num_runs
        assert "load/companies_from=0" in parts and rewritten_size < 12 * num_runs

    def test_compaction_limits_input_folders_and_preserves_hashes(
        self, spark, extract, tmp_path
    ):
        store = SyncStore(spark, str(tmp_path), max_parts=2)
        options = RunOptions(audit=False)
        versions = [person("A", result=str(i)) for i in range(5)]
        for i, row in enumerate(versions):
            run_sync(extract(row, person(None, 2 + i)), store, accept_all, options)
            assert len(get_input_folders(store.all_snapshots())) <= 2
            assert len(get_input_folders(store.reports())) <= 2
            assert len(get_input_folders(store.failed_codes())) == 1
        assert collect_sorted_column(store.snapshots(), "accepted_in") == [
            1,
            2,
            3,
            4,
            5,
        ]
        assert (store.reports().count(), store.failed_codes().count()) == (10, 5)
        assert (
            run_sync(extract(*versions), store, never_called, options).totals[
                "no_changes"
            ]
            == 1
        )

    @pytest.mark.parametrize("named", [1001, None])
    def test_single_company_run_rewrites_only_its_partition(
        self, extract, store, sync, named
    ):
        sync(
            extract(
                *[
                    person(code, company_id)
                    for code in ("A", None)
                    for company_id in (1, 1001, 1002, 5000)
                ]
            )
        )
        run = sync(extract(person("B", 1001)), company_id=named)
        written_partitions = {
            path.name for path in Path(run.folder.path).glob("*/companies_from=*")
        }
        assert written_partitions == {"companies_from=1000"}
        assert collect_sorted_column(store.state(), "last_run_number") == [1, 1, 1, 2]
        assert collect_sorted_column(store.failed_codes(), "company_id") == [
            1,
            1002,
            5000,
        ]

    @pytest.mark.parametrize(
        "options", [{}, {"dry_run": True}, {"compare_version": "absent"}]
    )
    def test_run_prunes_partitions_outside_its_company_ranges(
        self, spark, extract, sync, monkeypatch, options
    ):
        sync(
            extract(*[person("A", company_id) for company_id in (1, 1001, 2001, 5000)])
        )
        opened_paths, original_size = [], folders.size
        monkeypatch.setattr(
            folders,
            "size",
            lambda *args: opened_paths.append(args[1]) or original_size(*args),
        )
        empty_company_df = spark.sql("SELECT 2001L AS company_id")
        run = sync(
            extract(person("A", 1001), person("B", 1001)),
            companies=empty_company_df,
            **options,
        )
        assert set(map(range_of, opened_paths)) == {1000, 2000}
        assert collect_by_company(run.report, "changed_rows") == {
            1001: (1,),
            2001: (0,),
        }


class TestRetention:
    @pytest.fixture
    def runs(self, extract, sync):
        """Run four syncs and return their results.

        Company 1 updates a value, loses employees and finally has no changes to send.
        Company 2 appears in only one run.
        """
        old_row, new_row = (person("A", result=result) for result in ("old", "new"))
        history = [
            [old_row, person("B")],
            [new_row, person("Z", 2)],
            [new_row, person("C")],
            [new_row],
        ]
        return [sync(extract(*rows)) for rows in history]

    def test_expiry_preserves_state_and_retained_snapshots_and_deletes_the_rest(
        self, runs, extract, store, sync
    ):
        state = store.state().toArrow()
        retained_snapshots = (
            get_snapshots_by_run(store)
            .filter("run_number > 2 OR company_id = 2")
            .toArrow()
        )
        assert expire_runs(store, keep=2) == []
        assert collect_sorted_column(store.reports(), "run_number") == [2, 3, 4]
        assert_same_rows(store.state().toArrow(), state)
        assert_same_rows(get_snapshots_by_run(store).toArrow(), retained_snapshots)
        remaining_dirs = [
            sorted(path.name for path in Path(run.folder.path).glob("*"))
            for run in runs
        ]
        assert remaining_dirs == [[], *[["deliveries", "report"]] * 3]

        files = set(Path(store.root, "runs").rglob("*"))
        assert expire_runs(store, keep=2) == []
        assert set(Path(store.root, "runs").rglob("*")) == files
        sync(extract(person("A", result="old"), person("B")), never_called)

    def test_partition_without_new_runs_is_not_rewritten(self, extract, store, sync):
        sync(extract(person("A", 1), person("B", 5000)))
        expire_runs(store, keep=1)
        unchanged_dirs = get_input_folders(store.snapshots(company_id=5000))
        sync(extract(person("C", 1)))
        assert expire_runs(store, keep=1) == []
        assert get_input_folders(store.snapshots(company_id=5000)) == unchanged_dirs
        assert len(list(Path(store.root).glob("runs/*/snapshot/companies_from=*"))) == 2
        assert collect_by_company(store.reports(), "run_number") == {
            1: (3,),
            5000: (1,),
        }
        assert collect_sorted_column(store.snapshots(), "fiscal_code") == list("ABC")

    def test_expiry_is_atomic_and_lists_other_jobs_folders_without_deleting(
        self, spark, runs, store, monkeypatch
    ):
        store.compact("compacted")
        reopened_store = SyncStore(spark, store.root)
        snapshots_before = store.snapshots().toArrow()
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="stopped"
        ):
            inject_failure_after(patch, SyncStore, "_written")
            expire_runs(reopened_store, keep=1)
        assert store.reports().count() == 5

        unused_paths = expire_runs(reopened_store, keep=1)
        assert (
            runs[0].folder.path in unused_paths
            and f"{runs[3].folder.path}/state" in unused_paths
        )
        for path in unused_paths:
            shutil.rmtree(path)
        assert_same_rows(store.snapshots().toArrow(), snapshots_before)
        assert collect_sorted_column(
            get_snapshots_by_run(store), "fiscal_code"
        ) == list("AABCZ")

    def test_baseline_lookup_count_after_expiry_matches_new_store(
        self, spark, runs, extract, store, tmp_path, monkeypatch
    ):
        new_store = SyncStore(spark, str(tmp_path / "new"))
        run_sync(extract(person("A")), new_store, accept_all, RunOptions(audit=False))
        expire_runs(store)
        lookup_paths, original_locate = [], folders.locate
        monkeypatch.setattr(
            folders,
            "locate",
            lambda *args: lookup_paths.append(args[1]) or original_locate(*args),
        )
        monkeypatch.setattr(folders, "subfolders", None)
        for sync_store in (store, new_store):
            sync_store.snapshots(company_id=1)
        assert 2 * sum(path.startswith(new_store.root) for path in lookup_paths) == len(
            lookup_paths
        )
