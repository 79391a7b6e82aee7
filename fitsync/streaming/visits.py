"""Streaming tables derived from visits and their tests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, count, expr, lit, when

from fitsync.functions.text import join_labels
from fitsync.functions.visits import is_active, is_eligible
from fitsync.operators.joins import semi_join
from fitsync.operators.latest import latest_per_key
from fitsync.plans.visits.history import (
    EMPLOYEE_KEY,
    VISIT_ORDER,
    get_all_employments,
    get_office_companies,
)
from fitsync.plans.visits.labels import integrative_tests
from fitsync.session import new_output_path, scratch_folder, write_and_read
from fitsync.sources.schemas import COUNT, FLAG, ID, TEXT, TIME, schema
from fitsync.sources.stored_table import StoredTable
from fitsync.sources.tables import ParquetSource, Source
from fitsync.streaming.upserts import (
    BATCH_BYTES,
    process_available_batches,
    upsert_aggregation,
)

IDS_PER_PARTITION = 1_000_000

# batch_no is the last micro-batch merged into an employee's row.
_LATEST_VISIT_SCHEMA = schema(
    company_id=ID,
    patient_id=ID,
    examination_id=ID,
    start_date=TIME,
    result=TEXT,
    eligible_visits=COUNT,
    active=FLAG,
    batch_no=COUNT,
)


def stream_latest_visit(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain each employee's latest released visit. An older visit never overwrites a newer one.

    Spark cannot split a skewed join upstream of a streaming aggregation, so the table itself holds
    the state: each micro-batch is reduced to one visit per employment, joined, and merged into it.
    The table and its changes are range-partitioned by patient ID, and a micro-batch reads only
    the partitions that its visits affect.
    """
    source = ParquetSource(spark, location)
    output = output or new_output_path(spark, "latest-visits")
    patient_range = expr(f"patient_id DIV {IDS_PER_PARTITION:d}")
    table = StoredTable(
        spark,
        f"{output}/table",
        _LATEST_VISIT_SCHEMA,
        EMPLOYEE_KEY,
        key_range=patient_range,
    )
    visits = _stream_eligible_visits(source, batch_bytes).select(
        "assumption_id", *VISIT_ORDER, "result"
    )
    process_available_batches(
        visits, output, partial(_merge_visits, source=source, table=table)
    )
    return table.read().drop("batch_no")


def _merge_visits(
    arrived: DataFrame, batch_no: int, source: Source, table: StoredTable
) -> None:
    # Put the micro-batch first in every join so that it is the side Spark can broadcast.
    candidates = (
        latest_per_key(
            arrived, ["assumption_id"], VISIT_ORDER, eligible_visits=count("*")
        )
        .join(get_all_employments(source), "assumption_id")
        .join(get_office_companies(source), "office_id")
        .join(source.table("patients").selectExpr("id AS patient_id"), "patient_id")
        .withColumns({"active": is_active(), "batch_no": lit(None).cast("long")})
        .select(_LATEST_VISIT_SCHEMA.names)
    )
    with scratch_folder(arrived.sparkSession) as scratch:
        if table.exists():
            candidates = write_and_read(candidates, f"{scratch}/fresh")
            candidates = candidates.unionByName(
                semi_join(table.read(near=candidates), candidates, EMPLOYEE_KEY)
            )
        merged = latest_per_key(
            candidates,
            EMPLOYEE_KEY,
            VISIT_ORDER,
            eligible_visits=F.sum("eligible_visits"),
            repeated=bool_or(col("batch_no").eqNullSafe(batch_no)),
        )
        updates = merged.filter("NOT repeated")
        table.upsert(updates.withColumn("batch_no", lit(batch_no).cast("long")))


def stream_visit_tests(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain each released visit's test list, whether the visit or its tests arrive first.

    The two streams are unioned and aggregated instead of joined. This keeps one small state value
    per visit, whereas a join without a watermark would retain every detail row indefinitely.
    """
    source = ParquetSource(spark, location)
    visits = _stream_eligible_visits(source, batch_bytes).selectExpr(
        "examination_id", "true AS released"
    )
    tests = integrative_tests(source.stream("examination_details", batch_bytes), source)
    test_labels = when(col("detail_rows") > 0, join_labels("spellings")).alias(
        "integrative_tests"
    )
    visit_tests = (
        visits.unionByName(tests, allowMissingColumns=True)
        .groupBy("examination_id")
        .agg(
            bool_or("released").alias("released"),
            collect_set("description").alias("spellings"),
            count("description").alias("detail_rows"),
        )
        .filter("released")
        .select("examination_id", test_labels, "detail_rows")
    )
    return upsert_aggregation(
        visit_tests, output or new_output_path(spark, "visit-tests"), ["examination_id"]
    )


def _stream_eligible_visits(source: ParquetSource, batch_bytes: int) -> DataFrame:
    visits = source.stream("examinations", batch_bytes)
    return visits.filter(is_eligible()).withColumnRenamed("id", "examination_id")
