"""Read and write CSV audit exports: a header and the 20 record fields, one directory per export."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, to_csv, xxhash64

from fitsync.functions.dates import ISO_FORMATS
from fitsync.functions.records import record_struct, surname_sort_keys
from fitsync.operators.ordered import SortOrder
from fitsync.operators.sizes import task_count
from fitsync.sources.mounted import is_mounted, write_lines
from fitsync.sources.schemas import ID, RECORD_FIELDS, RECORD_TYPES, TEXT, schema

# Quote exactly those fields that contain a quote, comma, CR or LF, and preserve whitespace.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **ISO_FORMATS,
}
# The writer quotes a first field that starts with the comment character. Setting that to a comma
# avoids extra quoting, since fields containing commas are quoted anyway.
_WRITE_OPTIONS = {**_CSV_OPTIONS, "comment": ","}
_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "header": "true",
    "enforceSchema": "false",
    "multiLine": "true",
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
}
_PARTITION_COLUMN_TYPES = {"company_id": ID, "version": TEXT}


def build_export_path(root: str, run_at: datetime, execution_id: str) -> str:
    """Build a run's export path. Paths sort chronologically and the execution id is URL-encoded."""
    return f"{root}/exports/{run_at:%Y-%m-%dT%H%M%S.%f}Z-{quote(execution_id, safe='')}"


def csv_record() -> Column:
    """Serialize a row's record as a CSV export line, without the line terminator."""
    return to_csv(record_struct(), _WRITE_OPTIONS)


def write_exports(
    rows: DataFrame,
    path: str,
    per: Sequence[str] = ("company_id",),
    tiebreak: str = "row_id",
    expected: DataFrame | None = None,
) -> None:
    """Write one export per value of ``per``, sorted by surname. Fail if the path already exists.

    Regardless of size, each export is a directory of part files. Every part has a header, and file
    name order preserves the sort order. A value in ``expected`` with no rows gets a single
    header-only part.
    """
    order = [*per, *surname_sort_keys(tiebreak)]
    ordered = _repartition_exports(rows, per, order).sortWithinPartitions(*order)
    without_rows = None
    if expected is not None:
        without_rows = expected.select(*per).subtract(rows.select(*per).distinct())
    write_fn = (
        _write_to_mounted_fs
        if is_mounted(rows.sparkSession, path)
        else _write_with_spark
    )
    write_fn(ordered, without_rows, path, per)


def read_exports(
    spark: SparkSession, path: str, per: Sequence[str] = ("company_id",)
) -> DataFrame:
    """Read exports with an explicit schema, failing on a header mismatch or malformed record.

    CSV does not distinguish empty strings from nulls; both are read as null.
    """
    export_schema = schema(
        **RECORD_TYPES, **{name: _PARTITION_COLUMN_TYPES[name] for name in per}
    )
    rows = spark.read.schema(export_schema).options(**_READ_OPTIONS).csv(path)
    # Spark only validates the columns a query uses. This always-true filter references every
    # non-string column so that column pruning cannot hide malformed values.
    non_string_cols = [
        name for name, data_type in RECORD_TYPES.items() if data_type != TEXT
    ]
    return rows.filter(F.hash(*non_string_cols) >= -(2**31)).select(
        *per, *RECORD_FIELDS
    )


def _repartition_exports(
    rows: DataFrame, per: Sequence[str], order: SortOrder
) -> DataFrame:
    """Hash-partition small exports and range-partition those above the average rows per task.

    Range partitioning needs an extra sampling pass over the full records, which small exports
    avoid. There are always fewer large exports than tasks, regardless of the row count.
    """
    num_tasks = task_count(rows)
    export_hash = xxhash64(*per)
    counts = rows.select(export_hash.alias("export")).rollup("export").count()
    top_counts = dict(counts.orderBy(desc("count"), "export").take(num_tasks))
    rows_per_task = top_counts.pop(None, 0) / num_tasks
    large_counts = {
        key: count for key, count in top_counts.items() if count > rows_per_task
    }
    if not large_counts:
        return rows.repartition(num_tasks, *per)
    is_large = export_hash.isin(*large_counts)
    num_ranges = math.ceil(sum(large_counts.values()) / rows_per_task)
    small_exports = rows.filter(~is_large).repartition(
        max(num_tasks - num_ranges, 1), *per
    )
    return (
        rows.filter(is_large)
        .repartitionByRange(num_ranges, *order)
        .union(small_exports)
    )


def _write_to_mounted_fs(
    ordered: DataFrame, without_rows: DataFrame | None, path: str, per: Sequence[str]
) -> None:
    lines = ordered.select(*per, csv_record().alias("line"))
    if without_rows is not None:
        lines = lines.unionByName(without_rows, allowMissingColumns=True)
    write_lines(lines, path, ".csv", header=",".join(RECORD_FIELDS) + "\n")


def _write_with_spark(
    ordered: DataFrame, without_rows: DataFrame | None, path: str, per: Sequence[str]
) -> None:
    records = ordered.select(*per, *RECORD_FIELDS)
    records.write.partitionBy(*per).options(header="true", **_WRITE_OPTIONS).csv(path)
    if without_rows is not None:
        headers = without_rows.select(
            *per, *[lit(name).alias(name) for name in RECORD_FIELDS]
        )
        headers.write.partitionBy(*per).options(**_WRITE_OPTIONS).csv(
            path, mode="append"
        )
