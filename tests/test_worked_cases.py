"""Tests for sync simulations, exports, payloads and label lists against hand-computed results."""

import hashlib
from datetime import date, datetime

import pytest

from fitsync.plans.archive import backlog, exports, snapshots
from fitsync.plans.extract import records
from fitsync.plans.people import duplicates
from fitsync.plans.rehearsals import rollout, takeover
from fitsync.plans.visits import dates, labels
from tests.awkward import fingerprint_of
from tests.support import collect_sorted_rows, with_ids, write_tables
from tests.syncing import person

PAYLOAD = (
    '{"firstName":"Ada","lastName":"Verdi","taxIdCode":"A1","jobTitle":null,"type":null,'
    '"visitFrequency":null,"riskFactorsEvaluated":null,"additionalExaminations":null,'
    '"fitnessJudgement":"Idoneo","prescriptionsLimitations":"a, \\"b\\"",'
    '"lastVisitDateTime":"2025-01-10T09:00:00.000Z","fitnessExpirationDate":"2026-01-10",'
    '"immunologicalCoverageStatus":null,"immunologicalCoverageExpiration":null,'
    '"competentDoctor":null,"sentToWorkerDate":null,"sentToEmployerDate":null,'
    '"judgementDate":null}'
)
RECORD = {
    "last_name": "Verdi",
    "first_name": "Ada",
    "fiscal_code": "A1",
    "result": "Idoneo",
    "prescriptions": 'a, "b"',
    "last_visit_date": datetime(2025, 1, 10, 11),
    "expiration_date": date(2026, 1, 10),
}


def fingerprint_for_code(code: str) -> str:
    return fingerprint_of(person(code))


@pytest.fixture(scope="module")
def running(tmp_path_factory):
    """Write sync state: company 1 has snapshots s1 (A1) and s2 (A1, B1), cursor at s1; company 3 is new."""
    export_rows = [*map(person, ["A1", "B1", "C3", "D1"]), person("E1", 3)]
    snapshot_rows = [
        person(code, kind="snapshot", version=version, _hash=fingerprint_for_code(code))
        for version, code in [("s1", "A1"), ("s2", "A1"), ("s2", "B1")]
    ]
    run = {
        "run_id": 1,
        "company_id": 1,
        "run_at": datetime(2026, 3, 1),
        "dry_run": False,
    }
    return write_tables(
        tmp_path_factory.mktemp("running"),
        stored_rows=with_ids("row_id", export_rows + snapshot_rows),
        sync_runs=[run | {"written_version": "s1"}],
    )


class TestRehearsals:
    def test_sync_resumes_from_stored_cursor(self, spark, running):
        assert collect_sorted_rows(takeover.sync_from_stored_state(spark, running)) == [
            (1, "s1", "partial_failure", 4, 3, 3, 1, 3),
            (3, None, "success", 1, 1, 1, 0, 1),
        ]

    def test_store_export_includes_baseline_and_newly_accepted_rows(
        self, spark, running
    ):
        assert set(
            collect_sorted_rows(takeover.sync_store_handover(spark, running))
        ) == {
            (1, fingerprint_for_code("A1"), "s1", 1, False),
            (1, fingerprint_for_code("B1"), "s1", 1, True),
            (1, fingerprint_for_code("D1"), "s1", 1, True),
            (3, fingerprint_for_code("E1"), None, 1, True),
        }

    def test_version_override_to_oldest_snapshot_resends_rows(self, spark, running):
        assert collect_sorted_rows(takeover.sync_version_override(spark, running)) == [
            (1, 1, "s1", 2, "B1", True, True),
            (1, 2, "s1", 3, "C3", False, False),
            (1, 3, "s1", 4, "D1", True, False),
        ]

    def test_next_run_recovers_from_receiver_outage(self, spark, running):
        assert collect_sorted_rows(takeover.sync_receiver_failure(spark, running)) == [
            (1, 1, "failed", 2, 0, 2),
            (1, 2, "partial_failure", 2, 1, 1),
            (3, 1, "success", 1, 1, 0),
            (3, 2, "no_changes", 0, 0, 0),
        ]

    def test_restart_commits_same_rows_as_uninterrupted_run(self, spark, running):
        assert collect_sorted_rows(
            takeover.sync_restart_after_stop(spark, running)
        ) == [
            (1, fingerprint_for_code("D1"), "D1", "D1"),
            (3, fingerprint_for_code("E1"), "E1", "E1"),
        ]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write one winter visit at 10:00 UTC and an export with 21 copies of the matching record."""
    visit = {
        "id": 1,
        "start_date": datetime(2025, 1, 10, 10),
        "expiration_date": "2026-01-10",
        "prescription_to_company": 'a, "b"',
    }
    return write_tables(
        tmp_path_factory.mktemp("one"),
        offices=[{"id": 1}],
        patients=[{"id": 1, "fiscal_code": "A1"}],
        assumptions=[{"id": 1}],
        examinations=[visit],
        stored_rows=with_ids("row_id", [RECORD] * 21),
    )


class TestOneEmployee:
    def test_audit_csv_export(self, spark, tables):
        expected_line = 'Verdi,Ada,A1,,,,,,Idoneo,"a, ""b""",2025-01-10T11:00:00.000Z,'
        expected_line += "2026-01-10T00:00:00.000Z,,,,,,,,Sede"
        assert collect_sorted_rows(records.audit_csv_export(spark, tables)) == [
            (1, 1, expected_line)
        ]

    def test_row_fingerprint(self, spark, tables):
        expected_hash = hashlib.sha1(
            b'{"last_name":"Verdi","first_name":"Ada","fiscal_code":"A1","mansione":null,'
            b'"tipologia":null,"base_periodicity":null,"risk_factors":null,'
            b'"integrative_tests":null,"result":"Idoneo","prescriptions":"a, \\"b\\"",'
            b'"last_visit_date":"2025-01-10T11:00:00.000Z",'
            b'"expiration_date":"2026-01-10T00:00:00.000Z","immuno_judgement":null,'
            b'"immuno_expiration":null,"medico_competente":null,"transmission_to_worker":null,'
            b'"transmission_to_employer":null,"judgement_date":null,"company_name":null,'
            b'"office_location":"Sede"}'
        )
        assert collect_sorted_rows(records.row_fingerprints(spark, tables)) == [
            (1, 1, expected_hash.hexdigest())
        ]

    def test_payload_record(self, spark, tables):
        visit_fields = "Idoneo", 'a, "b"', "2025-01-10T09:00:00.000Z", "2026-01-10"
        assert collect_sorted_rows(records.payload_records(spark, tables)) == [
            (1, 1, "Ada", "Verdi", "A1", *[None] * 5, *visit_fields, *[None] * 6)
        ]

    def test_dry_run_previews_request_body(self, spark, tables):
        expected_body = f'{{"executionId":"preview","employeeDataList":[{PAYLOAD}]}}'
        assert collect_sorted_rows(rollout.dry_run_preview(spark, tables)) == [
            (1, "dry_run", 1, 1, expected_body)
        ]

    def test_backlog_is_split_into_batches(self, spark, tables):
        assert collect_sorted_rows(backlog.payload_batches(spark, tables)) == [
            (
                1,
                1,
                20,
                f'{{"executionId":"1-1","employeeDataList":[{",".join([PAYLOAD] * 20)}]}}',
            ),
            (1, 2, 1, f'{{"executionId":"1-2","employeeDataList":[{PAYLOAD}]}}'),
        ]


@pytest.mark.parametrize(
    "job, kind, empty_text",
    [
        (exports.audit_csv_reload, "export", None),
        (snapshots.snapshot_document_round_trip, "snapshot", ""),
    ],
)
def test_round_trip_keeps_duplicates_and_whitespace_and_truncates_to_millis(
    spark, tmp_path, job, kind, empty_text
):
    text = ' "é",\r\n\\ '
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123_999)
    row = {
        "kind": kind,
        "result": "",
        "prescriptions": text,
        "last_visit_date": timestamp,
    }
    loaded_df = job(
        spark, write_tables(tmp_path, stored_rows=with_ids("row_id", [row, row]))
    )
    expected = 1, "v1", empty_text, text, timestamp.replace(microsecond=123_000)
    columns = "company_id version result prescriptions last_visit_date"
    assert collect_sorted_rows(loaded_df, columns) == [expected, expected]


def test_label_lists_are_deduplicated_and_sorted_by_collation(spark, tmp_path):
    label_rows = with_ids(
        "id", [{"description": label} for label in ("rumore", "Rumoré ", "acidi", "x")]
    )
    details = [{"test_id": test_id} for test_id in (1, 1, 2, 3, 101, 999)]
    location = write_tables(
        tmp_path,
        duties=[{"id": 1}, {"id": 2}],
        risks=label_rows,
        duty_has_risk=with_ids(
            "id", [{"duty_id": 1, "risk_id": risk_id} for risk_id in (1, 1, 2, 3, 99)]
        ),
        examinations=[{"id": 1}, {"id": 2}],
        tests=[*label_rows, {"id": 101, "description": "basic"}],
        examination_details=with_ids(
            "id", [*details, {"test_id": 4, "deleted_at": datetime(2025, 1, 1)}]
        ),
    )
    for job in (labels.duty_risk_lists, labels.visit_test_lists):
        assert collect_sorted_rows(job(spark, location)) == [
            (1, "acidi, Rumoré ", 2),
            (2, None, 0),
        ]


def test_backfills_date_from_latest_strictly_earlier_attended_visit(spark, tmp_path):
    history = [
        (1, "a", 0),
        (1, "b", 0),
        (1, None, 0),
        (2, "c", 1),
        (3, "0000-00-00", 0),
    ]
    visits = [
        {
            "start_date": datetime(2025, 1, day),
            "expiration_date": expiration_date,
            "no_show": no_show,
        }
        for day, expiration_date, no_show in [*history, (4, "", 0), (5, None, 0)]
    ]
    location = write_tables(
        tmp_path, assumptions=[{"id": 1}], examinations=with_ids("id", visits)
    )
    actual = collect_sorted_rows(
        dates.visit_date_backfill(spark, location), "examination_id expiration_date"
    )
    assert actual == list(enumerate(["a", "b", None, "c", "b", "", ""], 1))


def test_finds_identity_clusters_and_near_duplicate_people(spark, tmp_path):
    birthdate = {"birthdate": date(1980, 1, 1)}
    placeholder = {"fiscal_code": "XXXXXXXXXXXXXXX0"}
    # The people and email addresses are synthetic test data.
    people = [
        {"surname": "Verdi", "fiscal_code": "A1", **birthdate},
        {
            "surname": " VÉRDI",
            "fiscal_code": " a1",
            "email": "a@example.invalid",
            **birthdate,
        },
        {"surname": "Bianchi", "email": "A@example.invalid ", **birthdate},
        {"surname": "Verde", "fiscal_code": "A1", **birthdate},
        placeholder,
        placeholder,
    ]
    location = write_tables(tmp_path, patients=with_ids("id", people))
    clusters = collect_sorted_rows(duplicates.person_identity_clusters(spark, location))
    assert clusters == [
        (1, 1, 4),
        (2, 1, 4),
        (3, 1, 4),
        (4, 1, 4),
        (5, 5, 1),
        (6, 6, 1),
    ]
    pairs = collect_sorted_rows(duplicates.near_duplicate_people(spark, location))
    assert pairs == [(1, 2, 0, False), (1, 4, 1, True), (2, 4, 1, False)]
