"""Test that a sync run compares keys and fetches only the records it sends. All data is synthetic."""

import re

import pytest

from fitsync.sync import run as run_module
from fitsync.sync.changes import (
    build_changeset,
    fetch_changeset,
    get_pending_keys,
    get_pending_rows,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    collect_sorted_column,
    get_executed_plan,
    session_settings,
)
from tests.syncing import person


def test_run_does_not_broadcast_hashes_or_materialize_full_pending_records(
    spark, extract, store, sync, monkeypatch
):
    extract_df = extract(*map(person, "ABC"), person("D", 2))
    sync(extract_df, cap=1)
    writes = []
    original_write = run_module.write_and_read

    def write_spy(pending_df, path):
        writes.append((pending_df.columns, get_executed_plan(pending_df)))
        return original_write(pending_df, path)

    monkeypatch.setattr(run_module, "write_and_read", write_spy)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        run = sync(extract_df.filter("company_id = 1"), cap=1)
    [(columns, plan)] = writes
    assert not re.search(r"BroadcastHashJoin .*\b_hash#", plan)
    assert columns == ["company_id", "row_id", "_hash", "last_name"]
    assert (
        collect_sorted_column(run.sent_rows(), "fiscal_code"),
        run.totals["changed_rows"],
    ) == (["B"], 2)
    assert collect_sorted_column(
        store.snapshots(companies=run.report), "fiscal_code"
    ) == ["A", "B"]


@pytest.mark.parametrize("cap", [3, None])
def test_fetched_records_match_changeset_with_duplicate_or_null_ids(
    spark, extract, cap
):
    row_ids = {"A": 1, "B": 1, "C": None, "D": 2, "E": 3}
    extract_df = extract(
        *[person(code, row_id=row_ids[code]) for code in "EDDCBA"], person("A", 2)
    )
    snapshot_df = extract(person("A"))
    expected = build_changeset(get_pending_rows(extract_df, snapshot_df), cap).toArrow()
    assert sorted(expected["fiscal_code"].to_pylist()) == list(
        "ABCD" if cap else "ABCDDE"
    )
    with session_settings(spark, LARGE_DATA_CONF):
        fetched_df = fetch_changeset(
            extract_df, get_pending_keys(extract_df, snapshot_df), cap
        )
        assert_same_rows(fetched_df.toArrow(), expected)
