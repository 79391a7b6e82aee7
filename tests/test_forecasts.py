"""Test no-show and rejection predictions for holdout accuracy and label leakage."""

from datetime import datetime

import pytest

from fitsync.plans.forecasts.no_shows import no_show_prediction
from fitsync.plans.forecasts.rejections import rejection_prediction
from fitsync.sql_checks import load_check_sql
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_DATA_CONF, run_sql, session_settings, write_tables


def area_under_curve(scores, is_positive) -> float:
    """Return the ROC AUC, the probability that a positive row scores above a negative one."""
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / n_pos / n_neg


def test_no_show_prediction_meets_auc_threshold_and_matches_base_rate(spark, samples):
    location = str(samples / "sf0.1")
    labels = run_sql(
        location,
        "SELECT id AS examination_id, no_show <> 0 AS missed FROM examinations"
        " WHERE start_date < '2026-04-01'",
    )
    scored = (
        no_show_prediction(spark, location)
        .toArrow()
        .to_pandas()
        .merge(labels.to_pandas())
    )
    assert area_under_curve(scored.miss_probability, scored.missed) >= 0.70
    assert scored.miss_probability.mean() == pytest.approx(
        scored.missed.mean(), abs=0.015
    )


def test_rejection_prediction_meets_auc_threshold(spark, samples):
    location = str(samples / "sf0.1")
    labels = run_sql(location, load_check_sql("sent_record_outcomes"))
    scored = (
        rejection_prediction(spark, location)
        .toArrow()
        .to_pandas()
        .merge(labels.to_pandas())
    )
    assert (
        area_under_curve(scored.failure_probability, scored.outcome != "accepted")
        >= 0.85
    )


def test_scores_all_holdout_visits_without_label_leakage(spark, awkward, tmp_path):
    tables = generate_edge_case_tables()
    holdout_rows = [
        row for row in tables["examinations"] if row["start_date"].year >= 2025
    ]
    for row in holdout_rows:
        row.update(no_show=1 - min(row["no_show"], 1), result=None, release_date=None)
    tables["examinations"].reverse()

    scores = sorted(no_show_prediction(spark, awkward).collect())
    with session_settings(spark, LARGE_DATA_CONF):
        flipped_label_scores = sorted(
            no_show_prediction(spark, write_tables(tmp_path, **tables)).collect()
        )
    assert scores == flipped_label_scores
    assert [row[0] for row in scores] == [
        row["id"] for row in holdout_rows if not row["deleted_at"]
    ]
    assert all(0 < row.miss_probability < 1 for row in scores)


def test_scores_all_holdout_records_without_label_leakage(spark, awkward, tmp_path):
    runs = generate_edge_case_tables()["sync_runs"]
    for run in runs:
        if run["run_at"] >= datetime(2026, 3, 20) and run["response_body"]:
            run["response_body"] = run["response_body"].replace("true", "false")

    scores = sorted(rejection_prediction(spark, awkward).collect())
    flipped_label_df = rejection_prediction(
        spark, write_tables(tmp_path, sync_runs=runs)
    )
    assert scores == sorted(flipped_label_df.collect())
    holdout_sql = f"{load_check_sql('sent_records')} WHERE run_at >= '2026-03-20' ORDER BY run_id, record_no"
    sent_records = run_sql(awkward, holdout_sql).to_pylist()
    assert [row[:2] for row in scores] == [
        (row["run_id"], row["record_no"]) for row in sent_records
    ]
    entry_score_pairs = {
        (row["entry"], score[2]) for row, score in zip(sent_records, scores)
    }
    assert len(entry_score_pairs) == len({row["entry"] for row in sent_records})


def test_score_defaults_to_one_half_without_training_data(spark, tmp_path):
    location = write_tables(tmp_path, examinations=[{"id": 1}])
    assert [tuple(row) for row in no_show_prediction(spark, location).collect()] == [
        (1, 0.5)
    ]
    assert rejection_prediction(spark, location).isEmpty()
