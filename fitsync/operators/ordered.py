"""Row numbers and running aggregates over ordered groups of any size.

A plain window sorts each group in one task, which fails once a company or a walk-in employment
holds a large share of a table. Here the rows are range-partitioned by key *and* sort order, so a
large group is split across consecutive, evenly sized partitions. Windows run within each partition,
and a small summary of the split groups carries the running state across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    last,
    max_by,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from fitsync.session import materialize

SortOrder = Sequence[str | Column]

# monotonically_increasing_id starts each partition at a multiple of this.
_POSITIONS_PER_SLICE = 2**33


@dataclass(frozen=True)
class OrderedGroups:
    """Sorted rows tagged with their partition id and position. Running aggregates can be chained."""

    sliced: DataFrame
    keys: Sequence[str]
    groups_at_cuts: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: SortOrder
    ) -> OrderedGroups:
        """Sort the rows of each key. Keys must not be null; ``order_by`` should have no ties."""
        sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
            *keys, *order_by
        )
        position_cols = {
            "_slice": spark_partition_id(),
            "_place": monotonically_increasing_id(),
        }
        # Range boundaries are sampled, so materialize the result to keep them stable across reuse.
        partitioned_df = materialize(sorted_df.withColumns(position_cols))
        first_rows_df = partitioned_df.filter(
            col("_place") == col("_slice") * _POSITIONS_PER_SLICE
        )
        return cls(partitioned_df, keys, first_rows_df.select(*keys))

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice", "_place")

    def with_last_before(self, **values: Column) -> OrderedGroups:
        """Add the last non-null value of each expression among the group's preceding rows."""
        return self._running(
            values,
            summary=lambda value: max_by(value, when(value.isNotNull(), col("_place"))),
            running=lambda value: last(value, ignorenulls=True),
            combine=coalesce,
        )

    def with_count_before(self, **conditions: Column) -> OrderedGroups:
        """Add the number of preceding rows in the group that satisfy each condition."""
        return self._running(
            {name: condition.cast("long") for name, condition in conditions.items()},
            summary=F.sum,
            running=F.sum,
            combine=lambda local_count, carry_count: zeroifnull(local_count)
            + zeroifnull(carry_count),
        )

    def numbered(self, position_col: str) -> DataFrame:
        """Return the rows with a 1-based row number per group, without sorting them again."""
        sizes_df = self.sliced.groupBy(*self.keys, "_slice").agg(
            count("*").alias("_size"), F.min("_place").alias("_first")
        )
        preceding_count = zeroifnull(F.sum("_size").over(self._earlier_slices()))
        offsets_df = sizes_df.select(
            *self.keys, "_slice", (preceding_count + 1 - col("_first")).alias("_shift")
        )
        return (
            self.sliced.join(offsets_df, [*self.keys, "_slice"])
            .withColumn(position_col, col("_place") + col("_shift"))
            .drop("_slice", "_place", "_shift")
        )

    def _earlier_slices(self) -> WindowSpec:
        return _preceding_rows_frame(Window.partitionBy(*self.keys).orderBy("_slice"))

    def _running(
        self,
        values: Mapping[str, Column],
        summary: Callable[[Column], Column],
        running: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        partition_keys = [*self.keys, "_slice"]
        preceding_rows = _preceding_rows_frame(
            Window.partitionBy(*partition_keys).orderBy("_place")
        )
        preceding_partitions = self._earlier_slices()
        carry_cols = {name: f"_carried_{name}" for name in values}
        # Both broadcasts are bounded by the number of partitions, regardless of the row count.
        carry_df = (
            self.sliced.join(
                broadcast(self.groups_at_cuts), list(self.keys), "left_semi"
            )
            .groupBy(*partition_keys)
            .agg(
                *[
                    summary(value).alias(carry_cols[name])
                    for name, value in values.items()
                ]
            )
            .withColumns(
                {
                    c: running(col(c)).over(preceding_partitions)
                    for c in carry_cols.values()
                }
            )
        )
        local_values = {
            name: running(value).over(preceding_rows) for name, value in values.items()
        }
        combined_values = {
            name: combine(col(name), col(carry_cols[name])) for name in values
        }
        joined_df = self.sliced.withColumns(local_values).join(
            broadcast(carry_df), partition_keys, "left"
        )
        return replace(
            self,
            sliced=joined_df.withColumns(combined_values).drop(*carry_cols.values()),
        )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    limit: int | None,
    position_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key (all rows if None) with a 1-based row number.

    For limits up to ``windowGroupLimitThreshold``, Spark applies the rank limit in every task before
    the shuffle, so a plain window receives at most ``limit`` rows per task for a hot key.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit is not None and limit <= threshold:
        ranked_df = df.withColumn(
            position_col,
            row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
    else:
        ranked_df = OrderedGroups.of(df, keys, order_by).numbered(position_col)
    if limit is not None:
        ranked_df = ranked_df.filter(col(position_col) <= limit)
    return ranked_df.withColumn(position_col, col(position_col).cast("long"))


def chunk_number(position_col: str, chunk_size: int) -> Column:
    """Return a row's 1-based chunk number, with ``chunk_size`` consecutive positions per chunk."""
    return expr(f"({position_col} - 1) DIV {chunk_size:d} + 1")


def collect_ordered_list(value: Column, position_col: str) -> Column:
    """Collect the values of a bounded group, such as a chunk, into a list sorted by position."""
    return sort_array(collect_list(struct(position_col, value.alias("value"))))["value"]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
