"""Test the archive and run log reports against hand-computed results."""

import json
from datetime import date, datetime

import pytest

from fitsync.plans.archive import backlog, drift, exports, snapshots
from fitsync.plans.run_log import answers, ledger, retries
from fitsync.sync.store import SyncStore
from tests.awkward import fingerprint_of
from tests.support import collect_sorted_column, write_tables


def exported(version: str, code: str | None, **fields) -> dict:
    return {"version": version, "fiscal_code": code, **fields}


def held(code: str | None, version: str = "v1", **fields) -> dict:
    row = exported(version, code, kind="snapshot", **fields)
    return {"_hash": fingerprint_of(row)} | row


def day(day_of_month: int, hour: int = 3, **time_parts) -> datetime:
    return datetime(2026, 3, day_of_month, hour, **time_parts)


def run(run_id: int, sent: list, *acks: tuple, **fields) -> dict:
    """Build a live run for company 1 on day ``run_id``. ``sent`` holds records or tax codes."""
    records = [item if isinstance(item, dict) else {"taxIdCode": item} for item in sent]
    results = [{"taxIdCode": code, "success": success} for code, success in acks]
    return {
        "run_id": run_id,
        "company_id": 1,
        "run_at": day(run_id),
        "dry_run": False,
        "request_body": json.dumps({"employeeDataList": records}) if sent else None,
        "status_code": 200,
        "response_body": json.dumps({"saveResultList": results}),
        **fields,
    }


def build_sent_record(code: str, **fields) -> dict:
    return {"taxIdCode": code, "prescriptionsLimitations": "-", **fields}


@pytest.fixture
def report(spark, tmp_path):
    """Return a report runner that assigns stored rows a 1-based ``row_id`` in list order."""

    def run_report(job, stored_rows=(), runs=(), columns="*") -> list[tuple]:
        rows_with_ids = [
            {"row_id": row_id} | row for row_id, row in enumerate(stored_rows, 1)
        ]
        location = write_tables(tmp_path, stored_rows=rows_with_ids, sync_runs=runs)
        df = job(spark, location).select(*columns.split())
        return list(map(tuple, df.orderBy(df.columns).collect()))

    return run_report


def test_change_feed_emits_delete_then_insert_for_reappearing_tax_code(report):
    stored_rows = [
        exported("v1", "A"),
        exported("v1", "B"),
        exported("v2", "B"),
        exported("v2", "B", result=""),
        exported("v4", "A"),
        exported("v4", "B", result=""),
        exported("v4", None),
        exported("v4", ""),
        exported("v3", "A", company_id=2),
    ]
    assert report(exports.export_change_feed, stored_rows) == [
        (1, "v2", "A", "delete", 1, None),
        (1, "v2", "B", "update", 2, 4),
        (1, "v4", "A", "insert", None, 5),
    ]


def test_field_changes_distinguish_null_from_empty_and_require_consecutive_exports(
    report,
):
    stored_rows = [
        exported("v1", "A"),
        exported("v2", "A", result=""),
        exported("v3", "A", mansione="x"),
        exported("v1", "B", tipologia="before a gap"),
        exported("v3", "B", tipologia="after it"),
    ]
    assert report(exports.field_change_counts, stored_rows) == [
        (1, "mansione", 1, 1, 0, 0),
        (1, "result", 2, 1, 1, 1),
    ]


def test_employee_missing_from_export_is_reported_with_last_accepted_row(report):
    stored_rows = [
        held("A", result="old"),
        held("A", result="last", _hash=None),
        held("b"),
        held(""),
        held("older snapshot", "v0"),
        held("no export", company_id=2),
        exported("v1", "A"),
        exported("v2", "B"),
    ]
    assert report(drift.vanished_employees, stored_rows) == [
        (1, "A", 2, None, None, "last", "v1"),
        (1, "b", 3, None, None, None, None),
    ]


def test_reverted_row_matches_snapshot_hash_but_differs_from_last_accepted_row(report):
    stored_rows = [
        held("A"),
        held("A", result="", last_name="Verdi"),
        exported("v1", "A"),
        *[held("shared"), held("shared", result="x"), *[exported("v1", "shared")] * 2],
        *[held("pending", result="x"), exported("v1", "pending")],
        *[held("same", result="x"), held("same"), exported("v1", "same")],
    ]
    assert report(drift.reverted_rows, stored_rows) == [
        (3, 1, "A", 2, "last_name,result")
    ]


def test_redundant_resend_is_classified_by_first_matching_cause(report):
    stored_rows = [
        held("A"),
        held("B"),
        held("C", _hash="outdated"),
        held("D"),
        exported("v1", "A", office_location="Nuova", prescriptions=" "),
        exported("v1", "B", prescriptions="\t"),
        *[exported("v1", "C")] * 2,
        exported("v1", "D", result="really new"),
    ]
    assert report(drift.needless_resends, stored_rows) == [
        (5, 1, "A", 1, "unsent_field"),
        (6, 1, "B", 2, "formatting"),
        (7, 1, "C", 3, "stored_hash"),
        (8, 1, "C", 3, "stored_hash"),
    ]


def test_receiver_drift_compares_export_in_payload_format(report):
    stored_rows = [
        exported("v1", "A", result="x"),
        *(exported("v1", code) for code in [*"ABC", ""]),
    ]
    sent = [
        build_sent_record("A"),
        build_sent_record("B", lastName="", visitFrequency=0),
        "C",
        "D",
    ]
    runs = [run(1, sent, ("A", True), ("B", True), ("C", False), ("D", True))]
    assert report(drift.receiver_drift, stored_rows, runs) == [
        (1, "A", "in_sync", 2, 1, 0),
        (1, "B", "differs", 3, 1, 2),
        (1, "C", "never_accepted", 4, None, None),
        (1, "D", "not_exported", None, 1, None),
    ]


def test_shared_tax_codes_counts_distinct_records_and_normalized_names(report):
    stored_rows = [
        exported("v2", "A", last_name=name) for name in ("Dè", "Dè", "DE ", "", None)
    ]
    stored_rows += [exported("v2", code) for code in ("a", "", "", None, None)]
    stored_rows += [exported("v1", "a")]
    assert report(backlog.shared_tax_codes, stored_rows) == [(1, "A", 5, 4, 3, 1)]


def test_ack_is_classified_by_first_matching_anomaly(report):
    acks = [
        ("x", True),
        ("x", False),
        ("A", True),
        ("A", False),
        ("B", "true"),
        ("D", False),
    ]
    log_entry = run(1, list("AABBCDDE"), *acks, ("C", False), ("C", 1), ("E", True))
    assert report(answers.acknowledgement_anomalies, runs=[log_entry, log_entry]) == [
        (1, "A", 1, "contradicting", 2, 1, 1),
        (1, "B", 1, "shared_code", 2, 1, 0),
        (1, "C", 1, "repeated", 1, 0, 2),
        (1, "x", 1, "never_sent", 0, 1, 1),
    ]


def test_receiver_state_keeps_last_record_of_latest_accepted_run(report):
    def build_run(
        run_id: int, *last_names: str, success: bool = True, **fields
    ) -> dict:
        return run(
            run_id,
            [build_sent_record("A", lastName=n) for n in last_names],
            ("A", success),
            **fields,
        )

    runs = [
        *[build_run(2, "first of two", "held")] * 2,
        build_run(1, "same time, lower id", run_at=day(2)),
        build_run(9, "earlier", run_at=day(1)),
        build_run(3, "rejected", success=False),
        build_run(4, "dry", dry_run=True),
        build_run(5, "failed", status_code=500),
    ]
    columns = "run_id accepted_at times_accepted lastName firstName"
    assert report(answers.receiver_state, [], runs, columns) == [
        (2, day(2), 4, "held", None)
    ]


def test_baseline_lookup_excludes_cursor_written_by_same_run(report):
    stored_rows = [held("A", _hash=value) for value in ("x", "x", "X", "", None)]
    runs = [
        *[run(1, [], written_version="v1")] * 2,
        run(2, [], run_at=day(1), dry_run=True),
        run(3, [], compare_version="gone", written_version="v2"),
        run(4, []),
    ]
    assert report(ledger.run_baseline_lookup, stored_rows, runs) == [
        (1, 1, None, "none", 0, 0),
        (2, 1, "v1", "cursor", 5, 2),
        (3, 1, "gone", "override", 0, 0),
        (4, 1, "v2", "cursor", 0, 0),
    ]


def test_missed_runs_use_local_dates_up_to_latest_run_across_companies(report):
    runs = [
        run(1, []),
        *[run(2, ["A"], status_code=500)] * 2,
        run(3, [], run_at=day(3, 23)),
        run(4, [], company_id=2, dry_run=True),
        run(6, [], company_id=3),
    ]
    assert report(ledger.missed_daily_runs, runs=runs) == [
        (1, date(2026, 3, 2), date(2026, 3, 3), 2, 1),
        (1, date(2026, 3, 5), date(2026, 3, 6), 2, 0),
        (2, date(2026, 3, 4), date(2026, 3, 6), 3, 1),
    ]


def test_tax_code_is_stuck_after_three_attempts_since_last_acceptance(report):
    runs = [
        run(1, ["A", "B", None]),
        run(2, ["A", ""], ("A", True)),
        *[run(3, ["A", "A", "B", "B", None, ""], ("A", False))] * 2,
        run(4, ["A"]),
        run(5, ["B"], status_code=500),
        run(6, ["A"], ("A", False)),
    ]
    assert report(retries.stuck_tax_codes, runs=runs) == [
        (1, "", 3, 0, day(1), day(3)),
        (1, "A", 3, 2, day(3), day(6)),
    ]


def test_delivery_latency_is_whole_seconds_since_first_attempt(report):
    first_attempt_at = day(1, microsecond=1)
    runs = [
        *[run(1, ["A", "A"], ("A", False), run_at=first_attempt_at)] * 2,
        run(2, ["A"], ("A", True)),
        run(3, ["A"], ("A", True)),
        run(4, ["A"]),
    ]
    assert report(retries.delivery_latency, runs=runs) == [
        (2, "A", 1, 2, first_attempt_at, day(2), 86_399),
        (3, "A", 1, 1, day(3), day(3), 0),
    ]


def test_rebuilt_snapshot_contains_rows_matching_accepted_records(
    spark, report, tmp_path
):
    stored_rows = [
        exported("v1", "A"),
        exported("v2", "A"),
        exported("v2", "A", office_location="never sent"),
        exported("v2", "A", result=""),
        exported("v2", "B"),
        exported("v2", "A", company_id=2),
    ]
    runs = [
        run(1, [build_sent_record("A")], ("A", True), run_at=day(5)),
        *[
            run(
                2,
                [build_sent_record("A"), build_sent_record("B")],
                ("A", True),
                ("B", False),
            )
        ]
        * 2,
    ]
    store = SyncStore(spark, str(tmp_path / "store"))

    def rebuild(spark, location):
        return snapshots.snapshot_rebuild(spark, location, store.root)

    matched_rows = report(
        rebuild, stored_rows, runs, "company_id row_id run_id accepted_at"
    )
    assert matched_rows == [(1, 1, 2, day(2)), (1, 3, 2, day(2))]
    expected_hashes = sorted(map(fingerprint_of, [stored_rows[0], stored_rows[2]]))
    assert collect_sorted_column(store.snapshots(), "_hash") == expected_hashes
