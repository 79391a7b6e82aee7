"""Approximate counts."""

from pyspark.sql import Column
from pyspark.sql.functions import approx_count_distinct

from fitsync.functions import ColumnOrName


def estimate_distinct_count(value: ColumnOrName) -> Column:
    """Estimate the distinct count using a sketch of about 3 KB, with a standard error under 2%.

    The estimate depends only on the set of values, not on row order or duplicates.
    """
    return approx_count_distinct(value, rsd=0.02)
