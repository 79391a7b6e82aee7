"""Deduplicate to the latest or earliest row per key.

These operators are aggregations, so each task shuffles only one row per key and they support
streaming DataFrames. All columns are shuffled, so select only the required ones first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the maximum ``order_by`` per key, plus any per-key ``aggregates``."""
    return _select_one_per_key(max_by, df, keys, order_by, aggregates)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the minimum ``order_by`` per key, plus any per-key ``aggregates``."""
    return _select_one_per_key(min_by, df, keys, order_by, aggregates)


def _select_one_per_key(
    select_fn: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    selected_row = select_fn(struct(*value_cols), struct(*order_by)).alias("_picked")
    agg_exprs = [value.alias(name) for name, value in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(selected_row, *agg_exprs)
        .select(*keys, "_picked.*", *aggregates)
    )
