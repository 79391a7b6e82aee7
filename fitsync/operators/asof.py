"""As-of join: look up the last known value before each row's timestamp.

Both sides are unioned into one timeline, which is shuffled once and forward-filled. A key with a
long history is first split into time buckets at timestamps sampled from that history. A small
carry-over table gives each bucket the last values from the preceding buckets. The sampling affects
only partitioning, not the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    last,
    lit,
    max_by,
    nvl2,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fitsync.operators.sizes import fits_in_one_task
from fitsync.session import materialize

ROWS_PER_BUCKET = 200_000

# Bounds both broadcasts: the split points, and the carry-over table (up to three rows per point).
MAX_SPLIT_POINTS = 4096


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    time_col: str,
    tiebreak_col: str,
    values: Mapping[str, Column],
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add the latest non-null values from strictly earlier ``right_df`` rows with the same key.

    ``values`` maps new column names to expressions over ``right_df``. Nulls are skipped per column,
    so the values may come from different rows. Ties on ``time_col`` go to the greatest
    ``tiebreak_col``. The cost is linear in the length of a key's history.
    """
    right_values_df = right_df.select(
        key, time_col, tiebreak_col, *[v.alias(name) for name, v in values.items()]
    )
    timeline_df = left_df.withColumn("_is_donor", lit(False)).unionByName(
        right_values_df.withColumn("_is_donor", lit(True)), allowMissingColumns=True
    )
    # Left rows sort before right rows with the same timestamp, so only strictly earlier rows match.
    order_by = [time_col, "_is_donor", tiebreak_col]
    if fits_in_one_task(timeline_df):
        filled_df = timeline_df.withColumns(
            _last_preceding_values(values, [key], order_by)
        )
    else:
        bucketed_df = _assign_time_buckets(
            materialize(timeline_df), key, time_col, tiebreak_col, rows_per_bucket
        )
        carry_cols = {name: f"_carried_{name}" for name in values}
        last_value_aggs = [
            max_by(name, when(col(name).isNotNull(), struct(*order_by))).alias(
                carry_cols[name]
            )
            for name in values
        ]
        carry_df = (
            bucketed_df.filter("_is_cut").groupBy(key, "_bucket").agg(*last_value_aggs)
        )
        carry_df = materialize(
            carry_df.withColumns(
                _last_preceding_values(carry_cols.values(), [key], ["_bucket"])
            )
        )
        filled_df = (
            bucketed_df.withColumns(
                _last_preceding_values(values, [key, "_bucket", "_salt"], order_by)
            )
            .join(broadcast(carry_df), [key, "_bucket"], "left")
            .withColumns({name: coalesce(name, carry_cols[name]) for name in values})
        )
    return filled_df.filter("NOT _is_donor").select(*left_df.columns, *values)


def _last_preceding_values(
    columns: Iterable[str], partition_by: list[str], order_by: list[str]
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {name: last(name, ignorenulls=True).over(window) for name in columns}


def _assign_time_buckets(
    timeline_df: DataFrame,
    key: str,
    time_col: str,
    tiebreak_col: str,
    rows_per_bucket: int,
) -> DataFrame:
    """Assign time buckets, sampling one row in ``rows_per_bucket`` as a split point.

    Most keys are not split at all. Rows exactly at a split point get their own bucket. They cannot
    match each other, so they are salted, which distributes even a key whose rows all share one
    timestamp.
    """
    sample_hash = xxhash64(key, time_col, "_is_donor", tiebreak_col)
    sample_df = (
        timeline_df.filter(pmod(sample_hash, lit(rows_per_bucket)) == 0)
        .orderBy(sample_hash)
        .limit(MAX_SPLIT_POINTS)
    )
    splits_df = materialize(
        sample_df.groupBy(key).agg(sort_array(collect_list(time_col)).alias("_cuts"))
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        is_earlier = get("_cuts", index + step - 1) < col(time_col)
        return when(is_earlier, index + step).otherwise(index)

    step_sizes = lit([2**bit for bit in reversed(range(MAX_SPLIT_POINTS.bit_length()))])
    split_index = nvl2(
        "_cuts", aggregate(step_sizes, lit(0), binary_search_step), lit(0)
    )
    indexed_df = timeline_df.join(broadcast(splits_df), key, "left").withColumn(
        "_passed", split_index
    )
    is_split_point = (get("_cuts", "_passed") == col(time_col)).eqNullSafe(True)
    bucket_cols = {
        "_is_cut": col("_cuts").isNotNull(),
        "_bucket": 2 * col("_passed") + is_split_point.cast("int"),
        "_salt": when(
            is_split_point, pmod(xxhash64(tiebreak_col), size("_cuts"))
        ).otherwise(0),
    }
    return indexed_df.withColumns(bucket_cols).drop("_cuts", "_passed")
