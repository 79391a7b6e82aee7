"""Logistic regression on aggregated counts, so fit time is independent of the training set size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    rint,
    sort_array,
    struct,
    zeroifnull,
)

from fitsync.operators.joins import lookup_join
from fitsync.session import materialize

# Target encodings are log odds ratios, rounded to this step and clipped to this magnitude.
_TARGET_ENCODING_STEP = 0.25
_TARGET_ENCODING_LIMIT = 3.0

# L2 regularisation strength, which is divided by the number of training rows.
_SHRINKAGE = 4.0

# Weights are rounded to this many decimals, as further digits vary with task aggregation order.
_WEIGHT_DIGITS = 3


def predict_unlabelled(
    df: DataFrame,
    categorical_cols: Sequence[str],
    target_encoded_cols: Mapping[str, float],
) -> DataFrame:
    """Train on the rows with a non-null boolean ``label`` and return the rest with a ``probability``.

    Args:
        df: Contains ``label``, ``period`` (a coarse time bucket) and the columns named below.
        categorical_cols: Columns with guaranteed low cardinality, which are one-hot encoded.
        target_encoded_cols: Columns of any cardinality, such as a person id, mapped to their
            smoothing weight. Each is target-encoded from the labels of earlier periods; the weight
            is the number of rows needed to outweigh the base rate.

    Every feature then has low cardinality, so the training rows aggregate to exact counts per
    combination, and the fit iterates over that bounded table instead of over the rows.
    """
    df = materialize(df)
    is_labelled = col("label").isNotNull()
    distinct_aggs = [sort_array(collect_set(name)) for name in categorical_cols]
    positive_count, labelled_count, *category_values = (
        df.filter(is_labelled)
        .agg(count_if("label"), count("*"), *distinct_aggs)
        .first()
    )
    base_rate = (positive_count + 1) / (labelled_count + 2)
    if positive_count in (0, labelled_count):
        return df.filter(~is_labelled).withColumn("probability", lit(base_rate))

    features_df = df
    for key, smoothing in target_encoded_cols.items():
        encoding_df = _compute_target_encoding(df, key, smoothing, base_rate)
        features_df = lookup_join(
            features_df.withColumn("_key", struct(key)), encoding_df, ["_key", "period"]
        )

    encoding_cols = [f"{key}_record" for key in target_encoded_cols]
    features = [col(name) for name in encoding_cols]
    for name, distinct_values in zip(categorical_cols, category_values):
        features += [
            col(name).eqNullSafe(value).cast("double") for value in distinct_values
        ]
    counts_df = (
        features_df.filter(is_labelled)
        .groupBy("label", *categorical_cols, *encoding_cols)
        .count()
    )
    log_odds = _fit_log_odds(counts_df, features, _SHRINKAGE / labelled_count)
    probability = (1 / (1 + exp(-log_odds))).alias("probability")
    return features_df.filter(~is_labelled).select(*df.columns, probability)


def _fit_log_odds(
    counts_df: DataFrame, features: list[Column], reg_param: float
) -> Column:
    """Fit and return the log odds as a column expression, so scoring needs no model on executors."""
    feature_vector = array_to_vector(array(*features)).alias("features")
    model = LogisticRegression(
        weightCol="count",
        regParam=reg_param,
        standardization=False,
        maxIter=50,
        tol=1e-5,
    ).fit(
        materialize(counts_df).select(
            feature_vector, col("label").cast("double"), "count"
        )
    )
    weights = model.coefficients.toArray().round(_WEIGHT_DIGITS).tolist()
    intercept = lit(round(model.intercept, _WEIGHT_DIGITS))
    return sum(
        (feature * weight for feature, weight in zip(features, weights)), intercept
    )


def _compute_target_encoding(
    df: DataFrame, key: str, smoothing: float, base_rate: float
) -> DataFrame:
    """Return the smoothed log odds ratio to the base rate per key and period, from earlier periods."""
    prior_periods = (
        Window.partitionBy("_key")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    positives, negatives = (
        zeroifnull(F.sum(c).over(prior_periods)) for c in ("yes", "no")
    )
    odds_ratio = (positives / base_rate + smoothing) / (
        negatives / (1 - base_rate) + smoothing
    )
    clipped = greatest(
        lit(-_TARGET_ENCODING_LIMIT),
        least(lit(_TARGET_ENCODING_LIMIT), log(odds_ratio)),
    )
    rounded = rint(clipped / _TARGET_ENCODING_STEP) * _TARGET_ENCODING_STEP
    return (
        df.groupBy(struct(key).alias("_key"), "period")
        .agg(count_if("label").alias("yes"), count_if(~col("label")).alias("no"))
        .select("_key", "period", rounded.alias(f"{key}_record"))
    )
