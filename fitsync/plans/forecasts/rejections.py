"""Predict which records the receiver will not accept, so they can be fixed before they block others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, length, lit, log, when, zeroifnull

from fitsync.functions.responses import ACCEPTED
from fitsync.functions.text import is_non_empty
from fitsync.operators.classifier import predict_unlabelled
from fitsync.plans.run_log.runs import get_acknowledged_runs, read_run_log, sent_records

# Payload fields that are sometimes missing and that a receiver may require.
OPTIONAL_FIELDS = (
    "jobTitle",
    "type",
    "visitFrequency",
    "riskFactorsEvaluated",
    "additionalExaminations",
    "fitnessExpirationDate",
    "competentDoctor",
    "sentToWorkerDate",
    "judgementDate",
)


def rejection_prediction(
    spark: SparkSession, location: str, score_from: str = "2026-03-20"
) -> DataFrame:
    """Predict the probability of non-acceptance for every record sent on or after ``score_from``.

    The model is trained on earlier responses, using only features of the record itself: tax code
    format, missing fields, prescription length and the tax code's acceptance history.
    """
    is_training_row = col("run_at") < lit(score_from).cast("timestamp_ntz")
    prescription_length = zeroifnull(length("payload.prescriptionsLimitations"))
    categorical_features = {
        "code_form": (
            when(~is_non_empty("tax_code"), "missing")
            .when(col("tax_code").rlike(r"\A[A-Z0-9]{16}\z"), "regular")
            .otherwise("irregular")
        ),
        "prescription_size": floor(log(4.0, prescription_length + 1)),
    }
    for name in OPTIONAL_FIELDS:
        categorical_features[f"has_{name}"] = is_non_empty(
            col("payload")[name].cast("string")
        )
    records = sent_records(get_acknowledged_runs(read_run_log(spark, location))).select(
        "run_id",
        "record_no",
        when(is_training_row, col("outcome") != ACCEPTED).alias("label"),
        col("run_at").cast("date").alias("period"),
        "tax_code",
        *[feature.alias(name) for name, feature in categorical_features.items()],
    )
    predictions = predict_unlabelled(
        records, list(categorical_features), {"tax_code": 1}
    )
    return predictions.selectExpr(
        "run_id", "record_no", "probability AS failure_probability"
    )
