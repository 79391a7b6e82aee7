"""Aggregate related labels into one ordered list per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, array_size, collect_set, zeroifnull

from fitsync.functions.text import LABEL_SEPARATOR, deduplicate_labels


def with_label_list(
    parent_df: DataFrame, labels_df: DataFrame, key: str, list_col: str, count_col: str
) -> DataFrame:
    """Add each row's distinct label ``description``s as a delimited list, along with their count.

    Rows without labels get null and 0. Labels are aggregated before the join to avoid fan-out.
    Exact duplicates are removed before the shuffle, so each group holds only its distinct
    spellings, and the slower collation-aware deduplication runs only on those.
    """
    label_sets_df = labels_df.groupBy(key).agg(
        collect_set("description").alias("_labels")
    )
    joined_df = parent_df.join(label_sets_df, key, "left").withColumn(
        "_labels", deduplicate_labels("_labels")
    )
    output_cols = {
        list_col: array_join("_labels", LABEL_SEPARATOR),
        count_col: zeroifnull(array_size("_labels")).cast("long"),
    }
    return joined_df.withColumns(output_cols).drop("_labels")
