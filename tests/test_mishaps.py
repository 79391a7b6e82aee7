"""Test the concurrent and interrupted run simulations against recorded receiver requests."""

import pytest

from fitsync.plans.rehearsals.mishaps import backlog_resume, sync_concurrent_runs
from fitsync.plans.rehearsals.stand_in import stand_in_receiver
from fitsync.sync.outbox import posted_rows
from tests.support import (
    collect_sorted_column,
    collect_sorted_rows,
    with_ids,
    write_tables,
)
from tests.syncing import RecordingReceiver, person

# Synthetic tax codes. The stub receiver rejects B3 and returns no acknowledgement for D7.
CODES = {1: ["A1", "B3"], 2: ["C1"], 3: ["D7"], 1001: [f"E{i:02d}1" for i in range(45)]}


@pytest.fixture
def location(tmp_path):
    rows = [
        person(code, company_id)
        for company_id, codes in CODES.items()
        for code in codes
    ]
    return write_tables(tmp_path / "in", stored_rows=with_ids("row_id", rows))


@pytest.fixture
def receiver(tmp_path):
    return RecordingReceiver(tmp_path, stand_in_receiver)


def test_only_one_of_four_concurrent_runs_posts_and_commits(spark, location, receiver):
    assert collect_sorted_rows(
        sync_concurrent_runs(spark, location, rivals=4, receiver=receiver)
    ) == [
        (1, 3, 1, 1, 2, 1),
        (2, 3, 1, 1, 1, 1),
        (3, 3, 1, 1, 1, 0),
        (1001, 3, 1, 1, 20, 20),
    ]
    assert sorted(receiver.codes) == ["A1", "B3", "C1", "D7", *CODES[1001][:20]]


def test_interrupted_load_resumes_backlog_without_resending(
    spark, location, store, receiver
):
    assert collect_sorted_rows(
        backlog_resume(spark, location, store.root, receiver=receiver)
    ) == [
        (1, 1, "accepted", 1, True),
        (2, 1, "rejected", 1, False),
        (3, 2, "accepted", 1, True),
        (4, 3, "unanswered", 1, False),
        *[(row_id, 1001, "accepted", 1, True) for row_id in range(5, 50)],
    ]
    assert sorted(receiver.codes) == sum(CODES.values(), [])
    assert set(collect_sorted_column(posted_rows(store), "posted_in")) == {2, 3}
