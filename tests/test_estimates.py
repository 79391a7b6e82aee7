"""Test that approximate counts and quantiles stay within their stated error bounds."""

import math

import pytest

from fitsync.plans.archive.exports import approx_export_churn
from fitsync.plans.visits.activity import (
    DELAY_QUANTILES,
    approx_people_per_test,
    approx_transmission_delay,
)
from fitsync.sql_checks import load_check_sql
from tests.awkward import generate_edge_case_tables
from tests.support import run_sql, write_tables


@pytest.fixture(params=["sample", "awkward", "empty"])
def location(request, samples):
    if request.param == "sample":
        return str(samples / "sf0.1")
    return request.getfixturevalue(request.param)


def index_by_key(table, *key_columns) -> dict:
    return {
        tuple(row[column] for column in key_columns): row for row in table.to_pylist()
    }


@pytest.mark.parametrize(
    ("job", "sql", "key", "estimated"),
    [
        (
            approx_people_per_test,
            "exact_people_per_test",
            ["test_id", "visit_year"],
            ["people"],
        ),
        (
            approx_export_churn,
            "exact_export_churn",
            ["company_id"],
            ["employees", "row_versions"],
        ),
    ],
)
def test_distinct_counts_are_within_tolerance_and_other_columns_are_exact(
    spark, location, job, sql, key, estimated
):
    approx = index_by_key(job(spark, location).toArrow(), *key)
    exact = index_by_key(run_sql(location, load_check_sql(sql)), *key)
    pairs = [
        (approx[k].pop(column), exact[k].pop(column))
        for k in exact
        for column in estimated
    ]
    assert approx == exact
    within_tolerance = [
        abs(estimate - true_count) <= max(2, 0.05 * true_count)
        for estimate, true_count in pairs
    ]
    assert sum(within_tolerance) >= 0.95 * len(pairs)
    assert all(
        abs(estimate - true_count) <= max(5, 0.15 * true_count)
        for estimate, true_count in pairs
    )


def test_duplicate_exports_do_not_change_estimates(spark, awkward, tmp_path):
    rows = generate_edge_case_tables()["stored_rows"]
    duplicated_path = write_tables(
        tmp_path, stored_rows=[row | {"version": "x"} for row in rows] + rows
    )
    baseline_df, duplicated_df = (
        approx_export_churn(spark, path).drop("export_rows")
        for path in (awkward, duplicated_path)
    )
    assert set(baseline_df.collect()) == set(duplicated_df.collect())


def test_delay_quantiles_are_within_one_percent_rank_error(spark, location):
    approx = index_by_key(
        approx_transmission_delay(spark, location).toArrow(), "company_id"
    )
    exact = index_by_key(
        run_sql(location, load_check_sql("sorted_transmission_delays")), "company_id"
    )
    assert approx.keys() == exact.keys()
    for company_key, row in approx.items():
        delays = exact[company_key]["delays"]
        assert (row["visits"], row["max_days"]) == (len(delays), delays[-1])
        for column, quantile in DELAY_QUANTILES.items():
            min_rank = max(1, math.floor((quantile - 0.01) * len(delays)))
            assert (
                row[column]
                in delays[min_rank - 1 : math.ceil((quantile + 0.01) * len(delays))]
            )
