"""Helpers for building small test tables and comparing results."""

import time
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fitsync.operators.sizes import SMALL_INPUT_SETTING
from fitsync.sources.schemas import MANIFEST_SCHEMA, TABLES

# Defaults for columns a test omits. They describe one eligible visit by one active employee.
DEFAULTS = {
    "patients": {"name": "Ada", "surname": "Verdi"},
    "assumptions": {"office_id": 1, "patient_id": 1, "start_date": date(2020, 1, 1)},
    "examinations": {
        "assumption_id": 1,
        "user_id": 1,
        "no_show": 0,
        "start_date": datetime(2025, 6, 1, 10),
        "result": "Idoneo",
        "release_date": "2025-06-02",
    },
    "examination_details": {"examination_id": 1, "test_id": 1},
    "offices": {"company_id": 1, "name": "Sede"},
    "duties": {"description": "Addetto"},
    "tests": {"periodicity": 0},
    "stored_rows": {"company_id": 1, "kind": "export", "version": "v1"},
    "export_manifests": {"company_id": 1, "version": "v1"},
}


def build_arrow_table(table_name: str, rows) -> pa.Table:
    rows_with_defaults = [DEFAULTS.get(table_name, {}) | row for row in rows]
    return pa.Table.from_pylist(
        rows_with_defaults, to_arrow_schema(TABLES.get(table_name, MANIFEST_SCHEMA))
    )


def append_file(folder, table_name: str, rows) -> None:
    """Append rows to a table as a new Parquet file, simulating streaming input."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        build_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(folder, **rows) -> str:
    """Write all tables, leaving unspecified ones empty."""
    for table_name in TABLES:
        append_file(folder, table_name, rows.get(table_name, []))
    return str(folder)


def records(spark, *rows):
    """Create a ``stored_rows`` DataFrame, defaulting ``row_id`` to the 1-based row position."""
    rows_with_ids = [{"row_id": row_id} | row for row_id, row in enumerate(rows, 1)]
    return spark.createDataFrame(
        build_arrow_table("stored_rows", rows_with_ids), TABLES["stored_rows"]
    )


def evaluate_expression(spark, expression, values, data_type="string") -> list:
    """Evaluate an expression over a ``value`` column and return one result per input value."""
    df = spark.createDataFrame(pa.table({"value": list(values)}), f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def collect_sorted_column(rows, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return [row[0] for row in rows.select(column).orderBy(column).collect()]


def collect_sorted_rows(df, columns: str = "*") -> list[tuple]:
    selected_df = df.select(*columns.split())
    return list(map(tuple, selected_df.orderBy(selected_df.columns).collect()))


def with_ids(id_column: str, rows: list[dict]) -> list[dict]:
    return [{id_column: row_id} | row for row_id, row in enumerate(rows, 1)]


def run_sql(location, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in TABLES:
            path = Path(location) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table_name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows (including duplicates), in any row order."""
    assert actual.column_names == expected.column_names
    actual_counts, expected_counts = (
        Counter(map(repr, table.to_pylist())) for table in (actual, expected)
    )
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], [])


def get_executed_plan(rows) -> str:
    """Execute the DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def inject_failure_after(monkeypatch, target, method_name: str) -> None:
    """Patch a write method to raise after it completes, before the stream can commit the batch."""
    original = getattr(target, method_name)

    def write_then_fail(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError("stopped")

    monkeypatch.setattr(target, method_name, write_then_fail)


def wait_until(condition, timeout_seconds: float = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "The condition was not met in time"
        time.sleep(0.05)


@contextmanager
def session_settings(spark, settings: dict):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Keep small tables in many partitions so that groups span partitions and joins shuffle, as on a cluster.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    SMALL_INPUT_SETTING: "0",
}
