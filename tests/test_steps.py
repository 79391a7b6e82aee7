"""Tests for each extract and sync step, using a small dataset with hand-computed results."""

import json
from datetime import date, datetime

import pytest

from fitsync.plans.archive import snapshots
from fitsync.plans.steps import assembly, fields, selection, sending
from fitsync.plans.visits import labels
from tests.awkward import fingerprint_of
from tests.support import collect_sorted_rows, with_ids, write_tables
from tests.syncing import person

WINTER = datetime(2025, 1, 10, 10)
SUMMER = datetime(2025, 7, 10, 10)
ENDED = date(2025, 8, 1)
EXPORTED_RECORDS = [
    person("A1"),
    person("B1", prescriptions=" x", last_visit_date=WINTER),
    person("C3", prescriptions="\t", judgement_date="2025-01-11T00:30:00+02:00"),
]
STORED_FINGERPRINT = fingerprint_of(EXPORTED_RECORDS[0])

# Each case is (step, columns to compare, expected rows in sorted order).
CASES = [
    (selection.visits_as_read, "id", [1, 2, 3, 4, 5, 6]),
    (selection.visits_of_company, "examination_id", [1, 2, 3, 4, 5]),
    (selection.exportable_visits, "examination_id", [2, 3, 4, 5, 6]),
    (selection.visits_with_employee, "patient_id", [1, 1, 2, 2, 3]),
    (
        selection.ranked_visits,
        "examination_id employment_end",
        [(2, None), (4, ENDED), (5, None)],
    ),
    (
        selection.active_after_ranking,
        "patient_id stays has_open_visit",
        [(1, True, True), (2, False, True), (3, True, True)],
    ),
    (assembly.details_without_basic_tests, "id", [1, 3]),
    (assembly.tests_per_visit, "description", [*[None] * 5, "Vista"]),
    (
        assembly.risks_per_duty,
        "duty_id description",
        [(1, "Rumore"), (1, "acidi"), (2, None)],
    ),
    (
        assembly.employee_names,
        "patient_id mansione medico_competente",
        [(1, "Addetto", "Ugo Neri"), (3, "Capo", None)],
    ),
    (
        assembly.employee_lists,
        "risk_factors integrative_tests",
        [(None, None), ("acidi, Rumore", "Vista")],
    ),
    (
        assembly.employee_dates,
        "patient_id expiration_date",
        [(1, "2026-01-10"), (3, None)],
    ),
    (
        assembly.extract_records,
        "last_name expiration_date",
        [("Verdi", date(2026, 1, 10)), ("àlberti", None)],
    ),
    (assembly.extract_order, "row_position last_name", [(1, "àlberti"), (2, "Verdi")]),
    (labels.office_risk_lists, "office_id risk_factors", [(1, "acidi, Rumore")]),
    (fields.job_titles, "mansione", [None, None, "Addetto", "Capo"]),
    (fields.doctor_names, "medico_competente", ["Ugo Neri"]),
    (fields.dates_without_zeros, "expiration_date", [*[None] * 5, "2026-01-10"]),
    (
        fields.local_visit_times,
        "local_start",
        [WINTER.replace(hour=11)] * 2 + [SUMMER.replace(hour=12)] * 4,
    ),
    (
        fields.sent_visit_times,
        "lastVisitDateTime",
        [None, None, "2025-01-10T08:00:00.000Z"],
    ),
    (fields.sent_judgement_dates, "judgementDate", [None, None, "2025-01-10"]),
    (fields.sent_prescriptions, "prescriptionsLimitations", [" x", "-", "-"]),
    (sending.stored_cursors, "company_id version", [(1, "s1")]),
    (sending.baseline_rows, "row_id", [4, 5]),
    (sending.baseline_hashes, "_hash", [STORED_FINGERPRINT]),
    (snapshots.import_archive, "current_version snapshot_rows", [("s1", 2)]),
    (sending.audited_rows, "company_id records", [(1, 3)]),
    (
        sending.export_fingerprints,
        "_hash",
        sorted(map(fingerprint_of, EXPORTED_RECORDS)),
    ),
    (sending.changed_since_cursor, "fiscal_code", ["B1", "C3"]),
    (sending.export_payloads, "row_id taxIdCode", [(1, "A1"), (2, "B1"), (3, "C3")]),
    (sending.next_requests, "company_id record_count", [(1, 2)]),
    (sending.next_run_summary, "status total_rows changed_rows", [("dry_run", 3, 2)]),
    (sending.next_state, "last_status last_failed_codes", [("partial_failure", 1)]),
    (sending.acknowledged_records, "record_no tax_code", [(1, "A1")]),
    (sending.unacknowledged_codes, "tax_code", ["C3"]),
    (sending.failed_code_lists, "failed_tax_codes", ['["C3","stray"]']),
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write the input tables and return their location.

    Patient 1 has an unreleased visit with an expiration date. Patient 2's latest visit
    belongs to an employment that has ended.
    """
    acks = [
        {"taxIdCode": "A1", "success": True},
        {"taxIdCode": "stray", "success": False},
    ]
    run = {
        "run_id": 1,
        "company_id": 1,
        "run_at": SUMMER,
        "dry_run": False,
        "written_version": "s1",
        "request_body": json.dumps(
            {"employeeDataList": [{"taxIdCode": c} for c in ("A1", "C3")]}
        ),
        "status_code": 200,
        "response_body": json.dumps({"saveResultList": acks}),
    }
    snapshot_rows = [
        {"kind": "snapshot", "version": version, "_hash": row_hash}
        for version, row_hash in [
            ("s1", STORED_FINGERPRINT),
            ("s1", ""),
            ("s2", "newer"),
        ]
    ]
    source_tables = {
        "offices": [{"company_id": 189}],
        "patients": [{}, {}, {"surname": "àlberti"}],
        "users": [{"name": "Ugo", "surname": "Neri"}],
        "duties": [{"office_id": 1}, {}],
        "risks": [{"description": "Rumore"}, {"description": "acidi"}],
        "duty_has_risk": [{"duty_id": 1, "risk_id": 1}, {"duty_id": 1, "risk_id": 2}],
        "tests": [{"description": "Vista"}],
        "assumptions": [
            {"duty_id": 1},
            {"patient_id": 2},
            {"patient_id": 2, "end_date": ENDED},
            {"patient_id": 3, "duty_id": 2, "duty_alias": "Capo"},
        ],
        "examinations": [
            {
                "start_date": WINTER,
                "release_date": None,
                "expiration_date": "2026-01-10",
            },
            {"start_date": SUMMER, "expiration_date": "0000-00-00"},
            {"start_date": WINTER, "assumption_id": 2},
            *(
                {"start_date": SUMMER, "assumption_id": id_, "user_id": 9}
                for id_ in (3, 4, 9)
            ),
        ],
        "examination_details": [
            {"examination_id": 2},
            {"examination_id": 2, "test_id": 113},
            {"examination_id": 5, "deleted_at": SUMMER},
        ],
    }
    tables_with_ids = {
        name: with_ids("id", rows) for name, rows in source_tables.items()
    }
    archive_tables = {
        "stored_rows": with_ids("row_id", EXPORTED_RECORDS + snapshot_rows),
        "sync_runs": [run],
    }
    return write_tables(
        tmp_path_factory.mktemp("steps"), **tables_with_ids, **archive_tables
    )


@pytest.mark.parametrize(
    "step, columns, expected", CASES, ids=[case[0].__name__ for case in CASES]
)
def test_step_returns_expected_rows(spark, tables, step, columns, expected):
    actual = collect_sorted_rows(step(spark, tables), columns)
    assert [row if len(row) > 1 else row[0] for row in actual] == expected
