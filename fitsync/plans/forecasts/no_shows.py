"""Predict no-shows for booked visits. A missed visit lets the exported judgement expire."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    hour,
    lit,
    lower,
    trim,
    trunc,
    weekday,
    when,
)

from fitsync.functions.dates import to_local_time
from fitsync.functions.visits import is_attended, is_live
from fitsync.operators.classifier import predict_unlabelled
from fitsync.plans.visits.history import get_all_employments, visits
from fitsync.sources.tables import open_source

# Longer booking lead times are clipped to this many weeks.
MAX_LEAD_TIME_WEEKS = 13


def no_show_prediction(
    spark: SparkSession, location: str, score_from: str = "2025-01-01"
) -> DataFrame:
    """Predict the no-show probability of every visit on or after ``score_from``.

    The model is trained on earlier visits, using only features available at booking time: lead
    time, weekday, time of day, visit type, doctor and the patient's attendance history.
    """
    source = open_source(spark, location)
    is_training_row = col("start_date") < lit(score_from).cast("timestamp_ntz")
    local_start = to_local_time("start_date")
    lead_weeks = floor(
        (col("start_date") - col("created_at")).cast("long") / (7 * 24 * 3600)
    )
    categorical_features = {
        "notice_weeks": (
            when(lead_weeks < 0, -1)
            .when(lead_weeks > MAX_LEAD_TIME_WEEKS, MAX_LEAD_TIME_WEEKS)
            .otherwise(coalesce(lead_weeks, lit(-1)))
        ),
        "weekday": weekday(local_start.cast("date")),
        "time_of_day": floor(hour(local_start) / 3),
    }
    bookings = (
        visits(source)
        .filter(is_live())
        .join(get_all_employments(source), "assumption_id", "left")
        .select(
            "examination_id",
            when(is_training_row, ~is_attended()).alias("label"),
            trunc(col("start_date").cast("date"), "month").alias("period"),
            lower(trim("description")).alias("visit_type"),
            "user_id",
            "patient_id",
            *[feature.alias(name) for name, feature in categorical_features.items()],
        )
    )
    smoothing_by_column = {"visit_type": 50, "user_id": 200, "patient_id": 10}
    predictions = predict_unlabelled(
        bookings, list(categorical_features), smoothing_by_column
    )
    return predictions.selectExpr("examination_id", "probability AS miss_probability")
