"""Snapshots as JSON documents ``{"version": ..., "rows": [...]}``, for exchange and backup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    from_json,
    lit,
    raise_error,
    size,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from fitsync.functions.json_text import JSON_OPTIONS, parse_strict_json
from fitsync.operators.ordered import OrderedGroups, chunk_number, collect_ordered_list
from fitsync.session import configure_session
from fitsync.sources import folders
from fitsync.sources.mounted import is_mounted, write_lines
from fitsync.sources.schemas import ID, RECORD_TYPES, TEXT, schema
from fitsync.sources.stored_table import empty_table

_ROW_SCHEMA = schema(**RECORD_TYPES, _hash=TEXT)
_PARTITION_COLUMN_TYPES = {"company_id": ID, "snapshot": TEXT, "from_row": ID}
_DOCUMENT_SCHEMA = schema(version=TEXT, rows=ArrayType(_ROW_SCHEMA))
_FILE_SCHEMA = schema(file=TEXT, value=TEXT, company_id=ID, from_row=ID)
_CURSOR_SCHEMA = schema(company_id=ID, version=TEXT)

# Sidecar file holding a directory's row count. Spark's readers skip underscore-prefixed files.
_COUNT = "_COUNT"


def write_documents(
    snapshots_df: DataFrame,
    path: str,
    rows_per_document: int = 2000,
    order: Sequence[str] = ("row_id",),
) -> None:
    """Write each snapshot's rows in acceptance order, as given by the ``order`` columns.

    Large snapshots are split into several documents, so no task has to hold an entire snapshot.
    Each document is a file under ``company_id=<id>/snapshot=<version>/from_row=<position>``.
    """
    snapshot_key = ["company_id", "version"]
    observation = Observation()
    # Rows with a null snapshot key are counted but not written, so an import detects the loss.
    ordered_groups = OrderedGroups.of(
        snapshots_df.withColumn("_key", struct(*snapshot_key)), ["_key"], order
    )
    documents_df = (
        ordered_groups.numbered("position")
        .groupBy(*snapshot_key, chunk_number("position", rows_per_document))
        .agg(
            collect_ordered_list(struct(*_ROW_SCHEMA.names), "position").alias("rows"),
            F.min("position").alias("from_row"),
        )
        .observe(observation, zeroifnull(F.sum(size("rows"))).alias("rows"))
        .dropna(subset=snapshot_key)
        .withColumn("snapshot", col("version"))
        .select(*_DOCUMENT_SCHEMA.names, *_PARTITION_COLUMN_TYPES)
    )
    if is_mounted(snapshots_df.sparkSession, path):
        json_col = to_json(struct(*_DOCUMENT_SCHEMA.names), JSON_OPTIONS)
        write_lines(
            documents_df.select(*_PARTITION_COLUMN_TYPES, json_col.alias("line")),
            path,
            ".json",
        )
    else:
        documents_df.write.partitionBy(*_PARTITION_COLUMN_TYPES).options(
            **JSON_OPTIONS
        ).json(path)
    folders.write_text(
        snapshots_df.sparkSession, f"{path}/{_COUNT}", str(observation.get["rows"])
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents under a path, one per file. ``row_id`` is the position in the snapshot.

    A missing path or a document without rows yields no rows. A file that is empty or is not exactly
    one valid document raises an error, because treating it as empty would resend every row.
    """
    files_df = empty_table(spark, _FILE_SCHEMA)
    if folders.exists(spark, path):
        text_df = configure_session(spark).read.text(path, wholetext=True)
        _reject_empty_files(text_df, path)
        text_df = text_df.selectExpr("*", "_metadata.file_path AS file")
        files_df = files_df.unionByName(text_df, allowMissingColumns=True)
    parsed = from_json("value", _DOCUMENT_SCHEMA, {**JSON_OPTIONS, "mode": "FAILFAST"})
    malformed_error = raise_error(concat(lit("MALFORMED snapshot document "), "file"))
    document = when(parse_strict_json("value").isNotNull(), parsed).otherwise(
        malformed_error
    )
    exploded_df = files_df.withColumn("document", document).selectExpr(
        "company_id",
        "document.version",
        "from_row",
        "posexplode(document.rows) AS (i, row)",
    )
    return exploded_df.selectExpr(
        "coalesce(from_row, 1) + i AS row_id", "company_id", "version", "row.*"
    )


def write_cursors(cursors: DataFrame, path: str) -> None:
    """Write one line of JSON per company: its ``company_id`` and the ``version`` to resume from."""
    observation = Observation()
    cursors.select(_CURSOR_SCHEMA.names).observe(
        observation, count("*").alias("rows")
    ).write.json(path)
    folders.write_text(
        cursors.sparkSession, f"{path}/{_COUNT}", str(observation.get["rows"])
    )


def read_cursors(spark: SparkSession, path: str) -> DataFrame:
    """Read cursors. A missing cursor is an error, because its company's rows would be resent."""
    cursors_df = spark.read.json(path, _CURSOR_SCHEMA, mode="FAILFAST")
    cursor_count = cursors_df.filter("company_id IS NOT NULL").count()
    if not validate_row_count(spark, path, cursor_count):
        _reject_empty_files(spark.read.format("binaryFile").load(path), path)
        if not cursor_count:
            raise ValueError(f"MALFORMED: {path} holds no cursor")
    return cursors_df


def validate_row_count(spark: SparkSession, path: str, rows: int) -> bool:
    """Raise if ``rows`` differs from the recorded row count. Return False if none was recorded."""
    if not folders.exists(spark, f"{path}/{_COUNT}"):
        return False
    if (expected_count := folders.read_text(spark, f"{path}/{_COUNT}")) != str(rows):
        raise ValueError(
            f"MALFORMED: {path} holds {rows} rows, but {expected_count} were written"
        )
    return True


def _reject_empty_files(files_df: DataFrame, path: str) -> None:
    """Raise if any input file is empty.

    Spark lists empty files but excludes them from the scan, so no file has to be opened.
    """
    scan = files_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    if scan.selectedPartitions().totalNumberOfFiles() < len(files_df.inputFiles()):
        raise ValueError(f"MALFORMED: a file under {path} is empty")
