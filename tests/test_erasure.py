"""Test that erasure removes all data for the specified employees and preserves everything else."""

import json

import pytest

from fitsync.plans.archive.erasure import employee_data_erasure
from tests.awkward import generate_edge_case_tables
from tests.support import build_arrow_table, assert_same_rows, write_tables

EMPLOYEE_SCHEMA = "company_id long, tax_code string"
BODY_LIST_KEYS = {"request_body": "employeeDataList", "response_body": "saveResultList"}


def normalize_tax_code(code) -> str | None:
    return code.strip(" ").encode().upper().decode() if isinstance(code, str) else None


def expected_body_after_erasure(body: str | None, list_key: str, codes: set[str]):
    """Return the expected body: the original if unchanged, a dict if entries are removed, or "" if blanked."""
    try:
        parsed = json.loads(body)
        entries = parsed[list_key] + []
    except (KeyError, TypeError, ValueError):
        return (
            ""
            if any(code in normalize_tax_code(body or "") for code in codes)
            else body
        )
    erase_mask = [
        isinstance(entry, dict) and normalize_tax_code(entry.get("taxIdCode")) in codes
        for entry in entries
    ]
    retained = [
        entry for entry, should_erase in zip(entries, erase_mask) if not should_erase
    ]
    return parsed | {list_key: retained} if any(erase_mask) else body


@pytest.fixture
def erase(spark, tmp_path):
    def run_erasure(location: str, employees: list[tuple], output_dir: str = "out"):
        employees_df = spark.createDataFrame(employees, EMPLOYEE_SCHEMA)
        report_df = employee_data_erasure(
            spark, location, str(tmp_path / output_dir), employees_df
        )
        table_paths = [
            f"{tmp_path}/{output_dir}/{table}.parquet"
            for table in ("stored_rows", "sync_runs")
        ]
        return sorted(map(tuple, report_df.collect())), *map(
            spark.read.parquet, table_paths
        )

    return run_erasure


def test_erasure_matches_reference_and_is_idempotent(awkward, erase, tmp_path):
    tables = generate_edge_case_tables()
    employees = [
        (row["company_id"], row["fiscal_code"]) for row in tables["stored_rows"][::5]
    ]
    erased_keys = {
        (company_id, normalize_tax_code(code))
        for company_id, code in employees
        if normalize_tax_code(code)
    }
    report, rows_df, runs_df = erase(awkward, employees)
    assert [row[:2] for row in report] == sorted(erased_keys)
    assert all(map(sum, list(zip(*report))[2:]))

    def is_retained(row: dict) -> bool:
        return (
            row["company_id"],
            normalize_tax_code(row["fiscal_code"]),
        ) not in erased_keys

    expected_rows = build_arrow_table(
        "stored_rows", filter(is_retained, tables["stored_rows"])
    )
    assert_same_rows(rows_df.toArrow(), expected_rows)
    original_runs = sorted(tables["sync_runs"], key=lambda run: run["run_id"])
    for old, new in zip(
        original_runs, runs_df.orderBy("run_id").toArrow().to_pylist(), strict=True
    ):
        codes = {
            code for company_id, code in erased_keys if company_id == old["company_id"]
        }
        expected_bodies = {
            column: expected_body_after_erasure(old[column], key, codes)
            for column, key in BODY_LIST_KEYS.items()
        }
        parsed_bodies = {
            column: json.loads(new[column])
            for column in BODY_LIST_KEYS
            if isinstance(expected_bodies[column], dict)
        }
        assert new | parsed_bodies == old | expected_bodies

    rerun_report, rerun_rows_df, rerun_runs_df = erase(
        str(tmp_path / "out"), employees, "again"
    )
    assert rerun_report == [
        (*employee, 0, 0, 0, 0, 0) for employee in sorted(erased_keys)
    ]
    assert_same_rows(rerun_rows_df.toArrow(), rows_df.toArrow())
    assert_same_rows(rerun_runs_df.toArrow(), runs_df.toArrow())


def test_erases_former_employees_by_default_ignoring_case_and_padding(spark, tmp_path):
    snapshot_rows = [
        {"kind": "snapshot", "fiscal_code": code}
        for code in ("ab1", "AB1 ", "cd2", " ")
    ]
    export_rows = [{"fiscal_code": "Ab1"}, {"version": "v2", "fiscal_code": " CD2"}]
    other_company_row = {"company_id": 2, "fiscal_code": "AB1"}
    entries = [
        {"taxIdCode": "ab1"},
        "AB1",
        None,
        {"taxIdCode": "AB1"},
        {"note": [1.5, None, "é"]},
    ]
    # The truncated response is synthetic.
    run = {
        "run_id": 1,
        "company_id": 1,
        "request_body": json.dumps({"executionId": None, "employeeDataList": entries}),
        "response_body": '{"saveResultList": [{"taxIdCode": "é-aB1',
    }
    rows = [
        row | {"row_id": row_id}
        for row_id, row in enumerate([*snapshot_rows, *export_rows, other_company_row])
    ]
    location = write_tables(tmp_path / "in", stored_rows=rows, sync_runs=[run, run])
    report_df = employee_data_erasure(spark, location, str(tmp_path / "out"))
    assert report_df.collect() == [(1, "AB1", 1, 2, 2, 0, 1)]
    first, second = spark.read.parquet(
        str(tmp_path / "out/sync_runs.parquet")
    ).collect()
    expected_request = {
        "executionId": None,
        "employeeDataList": ["AB1", None, entries[-1]],
    }
    assert first == second and (
        json.loads(first.request_body),
        first.response_body,
    ) == (expected_request, "")
