"""Tests for the visit reports against hand-computed expected results."""

from datetime import date, datetime

import pytest

from fitsync.plans.visits import activity, dates, fitness, latest
from tests.support import write_tables

DELETED_AT = datetime(2025, 12, 1)
ZERO_DATE = "0000-00-00"


def make_visit(
    id_: int, employment_id: int, start_date: str = "2025-06-01 10:00", **fields
) -> dict:
    return {
        "id": id_,
        "assumption_id": employment_id,
        "start_date": at(start_date),
        **fields,
    }


def at(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp)


@pytest.fixture
def report(spark, tmp_path):
    """Return a report runner. By default, employment n belongs to patient n at office 1 of company 1."""

    def run_report(
        job, visits: list, employments: dict | None = None, **tables
    ) -> list[tuple]:
        overrides = employments or {}
        employment_ids = {row["assumption_id"] for row in visits} | set(overrides)
        location = write_tables(
            tmp_path,
            examinations=visits,
            assumptions=[
                {"id": id_, "patient_id": id_} | overrides.get(id_, {})
                for id_ in employment_ids
            ],
            patients=[{"id": id_} for id_ in employment_ids],
            offices=[{"id": id_, "company_id": id_} for id_ in (1, 2)],
            **tables,
        )
        report_df = job(spark, location)
        return list(map(tuple, report_df.orderBy(report_df.columns).collect()))

    return run_report


def test_tied_visits_conflict_unless_values_match_exactly(report):
    visits = [
        *[make_visit(id_, 1) for id_ in (1, 2, 3)],
        make_visit(4, 2, prescription_to_company=""),
        make_visit(5, 2),
        make_visit(6, 3, expiration_date=ZERO_DATE),
        make_visit(7, 3),
        *[make_visit(id_, 4, "2024-01-01") for id_ in (8, 9)],
        make_visit(10, 4),
        make_visit(11, 4, no_show=1),
    ]
    visit_time = at("2025-06-01 10:00")
    assert report(
        latest.latest_visit_ties, visits, {1: {"end_date": date(2025, 7, 1)}}
    ) == [
        (1, 1, visit_time, 3, 3, False),
        (1, 2, visit_time, 2, 5, True),
        (1, 3, visit_time, 2, 7, True),
    ]


def test_exclusion_reason_is_first_filter_that_leaves_no_visits(report):
    visits = [
        make_visit(1, 2, deleted_at=DELETED_AT),
        make_visit(2, 3, deleted_at=DELETED_AT),
        make_visit(3, 3, no_show=2),
        make_visit(4, 4, result=""),
        make_visit(5, 4, result=None),
        make_visit(6, 5, release_date=None),
        make_visit(7, 6),
        make_visit(8, 7, release_date=ZERO_DATE),
        make_visit(9, 8, "2020-01-01"),
    ]
    employments = {1: {}, 6: {"end_date": date(2099, 1, 1)}, 8: {"patient_id": 6}}
    assert report(latest.extract_exclusion_reasons, visits, employments) == [
        (1, 1, "no_visit", 0, None),
        (1, 2, "all_deleted", 1, None),
        (1, 3, "none_attended", 2, None),
        (1, 4, "no_result", 2, None),
        (1, 5, "not_released", 1, None),
        (1, 6, "employment_ended", 2, 7),
        (1, 7, "exported", 1, 8),
    ]


def test_year_end_extract_includes_last_second_and_excludes_employment_ending_that_day(
    report,
):
    visits = [
        make_visit(1, 1, "2024-12-31 23:59:59"),
        make_visit(2, 1, "2025-01-01", result="Non idoneo"),
        make_visit(3, 2, "2023-12-30"),
        make_visit(4, 3, "2025-12-01"),
    ]
    employments = {
        2: {"end_date": date(2024, 12, 31)},
        3: {"end_date": date(2026, 1, 1)},
    }
    assert report(latest.extract_at_year_ends, visits, employments) == [
        (date(2023, 12, 31), 1, 2, 3, "Idoneo", 1),
        (date(2024, 12, 31), 1, 1, 1, "Idoneo", 0),
        (date(2025, 12, 31), 1, 1, 2, "Non idoneo", 364),
        (date(2025, 12, 31), 1, 3, 4, "Idoneo", 30),
    ]


def test_backfill_audit_traces_each_missing_date_to_strictly_earlier_source_visit(
    report,
):
    visits = [
        make_visit(
            1, 2, "2023-01-01", expiration_date="2024-01-01", deleted_at=DELETED_AT
        ),
        make_visit(
            2,
            1,
            "2024-01-01",
            result_file_date="",
            expiration_date=ZERO_DATE,
            release_date=None,
        ),
        make_visit(3, 1, "2025-01-01", transmission_date="2025-01-02", no_show=1),
        make_visit(4, 1, transmission_date="2025-06-02"),
        make_visit(5, 1, expiration_date=ZERO_DATE),
    ]
    assert report(
        dates.backfill_donor_audit, visits, {2: {"patient_id": 1, "office_id": 2}}
    ) == [
        (1, 1, "expiration_date", 5, 1, "2024-01-01", True, False, True),
        (1, 1, "result_file_date", 5, 2, "", False, True, False),
        (1, 1, "transmission_date", 5, None, None, None, None, None),
    ]


def test_date_validation_allows_time_component_only_in_judgement_date(report):
    timestamp = "2024-02-29T23:59:59.5+02:00"
    visits = [
        make_visit(
            1,
            1,
            result_file_date=timestamp,
            expiration_date=timestamp,
            transmission_date="2024-02-29",
        ),
        make_visit(
            2,
            1,
            release_date="",
            expiration_date=f"{ZERO_DATE} 00:00:00",
            deleted_at=DELETED_AT,
        ),
        make_visit(3, 1, release_date="2025-02-29", transmission_date="2025-01-01 "),
        make_visit(4, 1, result_file_date="2025-01-01 24:00:00", release_date=None),
    ]
    assert report(dates.visit_date_validation, visits) == [
        (1, "expiration_date", timestamp, "invalid"),
        (2, "expiration_date", f"{ZERO_DATE} 00:00:00", "zero"),
        (2, "release_date", "", "empty"),
        (3, "release_date", "2025-02-29", "invalid"),
        (3, "transmission_date", "2025-01-01 ", "invalid"),
        (4, "result_file_date", "2025-01-01 24:00:00", "invalid"),
    ]


def test_time_shift_audit_counts_wrong_offsets_before_dst_and_date_changes(report):
    start_times = [
        "2025-03-30 00:59",
        "2025-03-30 01:00",
        "2025-01-01 01:00",
        "2024-07-01 00:00",
    ]
    visits = [make_visit(id_, 1, ts) for id_, ts in enumerate(start_times)] + [
        make_visit(9, 1, no_show=1)
    ]
    assert report(dates.visit_time_shift_audit, visits) == [
        (1, 2024, 1, 0, 0),
        (1, 2025, 3, 2, 1),
    ]


def test_fitness_history_ignores_superseded_visit_with_same_timestamp(report):
    results = [(2020, "A"), (2021, "B"), (2021, "A"), (2022, "a"), (2023, "A")]
    visits = [
        make_visit(id_, 1, f"{year}-01-01", result=result)
        for id_, (year, result) in enumerate(results)
    ]
    assert report(fitness.fitness_history, visits) == [
        (1, 1, at("2020-01-01"), at("2022-01-01"), "A", 2, 2),
        (1, 1, at("2022-01-01"), at("2023-01-01"), "a", 1, 3),
        (1, 1, at("2023-01-01"), None, "A", 1, 4),
    ]


def test_due_soon_covers_report_date_through_day_60_inclusive(report):
    expiration_dates = [
        "2026-03-31",
        "2026-04-01",
        "2026-05-31",
        "2026-06-01",
        "2026-04-00",
        None,
        ZERO_DATE,
    ]
    visits = [
        make_visit(id_, id_, expiration_date=value)
        for id_, value in enumerate(expiration_dates, 1)
    ]
    visits.append(make_visit(8, 7, "2019-01-01", expiration_date="2020-01-01"))
    [office_row] = report(fitness.fitness_expiry_report, visits)
    assert office_row == (1, 1, 7, 2, 2, 1, 2, date(2020, 1, 1))


def test_risk_spelling_variants_are_deduplicated_to_global_min_label(report):
    labels = ["rumore ", "Rumòre", "RUMORE", "Polveri"]
    actual = report(
        fitness.risk_exposure_outcomes,
        [make_visit(1, 1), make_visit(2, 2), make_visit(3, 3, result="Non idoneo")],
        {1: {"duty_id": 1}, 2: {"duty_id": 1}, 3: {"duty_id": 9}},
        duties=[{"id": 1, "deleted_at": DELETED_AT}],
        risks=[{"id": id_, "description": label} for id_, label in enumerate(labels)],
        duty_has_risk=[
            {"id": id_, "duty_id": duty_id, "risk_id": risk_id}
            for id_, (duty_id, risk_id) in enumerate(
                [(1, 0), (1, 0), (1, 1), (1, 77), (9, 3)]
            )
        ],
    )
    assert actual == [(1, None, "Non idoneo", 1), (1, "RUMORE", "Idoneo", 2)]


def test_due_date_is_clamped_to_month_end_and_duplicate_tests_count_once(report):
    details = [
        (1, 1, None),
        (2, 1, None),
        (2, 1, None),
        (3, 1, None),
        (1, 101, None),
        (2, 101, DELETED_AT),
    ]
    actual = report(
        activity.latest_test_per_employee,
        [
            make_visit(1, 1, "2023-05-05"),
            make_visit(2, 2, "2024-01-31 23:30"),
            make_visit(3, 1, no_show=1),
        ],
        {2: {"patient_id": 1, "office_id": 2}},
        tests=[{"id": 1, "periodicity": 1}, {"id": 101, "deleted_at": DELETED_AT}],
        examination_details=[
            {
                "id": id_,
                "examination_id": visit_id,
                "test_id": test_id,
                "deleted_at": deleted_at,
            }
            for id_, (visit_id, test_id, deleted_at) in enumerate(details)
        ],
    )
    assert actual == [
        (1, 1, 2, date(2024, 1, 31), 2, date(2024, 2, 29)),
        (1, 101, 1, date(2023, 5, 5), 1, None),
    ]


def test_activity_totals_group_by_local_month_and_count_distinct_people_per_rollup_level(
    report,
):
    actual = report(
        activity.visit_activity_totals,
        [
            make_visit(1, 1, "2025-01-31 22:59"),
            make_visit(2, 1, "2025-01-31 23:00", no_show=2),
            make_visit(3, 2, "2025-02-10", release_date=None),
            make_visit(4, 2, deleted_at=DELETED_AT),
        ],
        {2: {"patient_id": 1, "office_id": 2}},
        examination_details=[
            {"id": id_, "test_id": test_id}
            for id_, test_id in enumerate([100, 100, 101, 109, 110, 113])
        ],
    )
    assert actual == [
        (None, None, 3, 1, 1, 1, 3),
        (1, None, 2, 1, 1, 1, 3),
        (1, date(2025, 1, 1), 1, 0, 1, 1, 3),
        (1, date(2025, 2, 1), 1, 1, 0, 1, 0),
        (2, None, 1, 0, 0, 1, 0),
        (2, date(2025, 2, 1), 1, 0, 0, 1, 0),
    ]
