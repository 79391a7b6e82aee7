"""Run log readers and transformations. The transformations support batch and streaming input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    get,
    posexplode,
    when,
)

from fitsync.functions.json_text import get_json_array, parse_strict_json
from fitsync.functions.payload import PAYLOAD_FIELDS
from fitsync.functions.responses import outcome, run_status
from fitsync.operators.latest import latest_per_key
from fitsync.operators.sizes import repartition_small_input
from fitsync.sources.schemas import INT, TEXT, schema
from fitsync.sources.tables import open_source
from fitsync.sync.delivery import parse_responses, reconcile_acks

RUN_ORDER = ["run_at", "run_id"]
SENT_CODE_KEY = ["company_id", "tax_code"]

_PAYLOAD_SCHEMA = schema(
    **dict.fromkeys(PAYLOAD_FIELDS, TEXT) | {"visitFrequency": INT}
)


def read_run_log(spark: SparkSession, location: str) -> DataFrame:
    """Read the raw sync run log, including duplicates."""
    return open_source(spark, location).table("sync_runs")


def reconcile_runs(log_df: DataFrame) -> DataFrame:
    """Replace the request and response bodies with parsed fields, and add run status and counts.

    An unparseable request yields no records.
    """

    def parse_request_records(element_schema: str) -> Column:
        return coalesce(
            get_json_array("_request", "employeeDataList", element_schema), array()
        )

    parsed_cols = {
        "records": parse_request_records(_PAYLOAD_SCHEMA.simpleString()),
        "sent_codes": parse_request_records("struct<taxIdCode:string>")["taxIdCode"],
        "has_request": col("request_body").isNotNull(),
        "acks": when(~col("dry_run"), col("acks")),
    }
    failed_code_count = array_size("failed_tax_codes").cast("long")
    summary_cols = {
        "request_rows": array_size("sent_codes").cast("long"),
        "failed_codes": failed_code_count,
        "status": run_status(
            nothing_pending=~col("has_request"),
            dry_run=col("dry_run"),
            answered=col("failure").isNull(),
            any_failure=failed_code_count > 0,
        ),
    }
    runs_df = parse_responses(log_df).withColumn(
        "_request", parse_strict_json("request_body")
    )
    runs_df = reconcile_acks(runs_df.withColumns(parsed_cols)).withColumns(summary_cols)
    return runs_df.drop("_request", "request_body", "response_body")


def get_deduplicated_runs(log_df: DataFrame) -> DataFrame:
    """Return one reconciled row per run.

    The log has at-least-once delivery. Deduplication runs last so that its shuffle includes only
    the columns used downstream, and never the request or response bodies.
    """
    return reconcile_runs(repartition_small_input(log_df)).dropDuplicates(["run_id"])


def filter_successful_http_runs(log_df: DataFrame) -> DataFrame:
    """Keep live runs with a 2xx status code. The predicate is pushed down to the scan."""
    return log_df.filter(~col("dry_run") & col("status_code").between(200, 299))


def get_acknowledged_runs(log_df: DataFrame) -> DataFrame:
    """Return the live runs whose response contains a list of acknowledgements."""
    return get_deduplicated_runs(filter_successful_http_runs(log_df)).filter(
        col("failure").isNull()
    )


def sent_records(runs_df: DataFrame) -> DataFrame:
    """Explode acknowledged runs into records, each with its position, ``outcome`` and ``payload``."""
    tax_codes = when(col("acks").isNotNull(), col("sent_codes"))
    return runs_df.select(
        "*", posexplode(tax_codes).alias("_index", "tax_code")
    ).select(
        "run_id",
        (col("_index") + 1).alias("record_no"),
        "company_id",
        "run_at",
        "tax_code",
        outcome("tax_code").alias("outcome"),
        get("records", "_index").alias("payload"),
    )


def get_latest_cursors(log_df: DataFrame) -> DataFrame:
    """Return each company's cursor: the most recent non-null ``version`` written by its runs."""
    cursors_df = log_df.selectExpr(
        "company_id", "written_version AS version", *RUN_ORDER
    ).dropna()
    return latest_per_key(cursors_df, ["company_id"], RUN_ORDER)
