"""Batch rows into requests, post them from the executors, and parse the responses."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
)

from fitsync.functions.json_text import parse_strict_json
from fitsync.functions.payload import request_body
from fitsync.functions.responses import acknowledgements, failure_reason, outcome
from fitsync.operators.ordered import chunk_number, collect_ordered_list
from fitsync.session import scratch_folder, write_and_read
from fitsync.sources import folders
from fitsync.sources.schemas import INT, TEXT, schema
from fitsync.sync.options import REQUESTS_PER_TASK
from fitsync.sync.receivers import Receiver, Request

_RESPONSE_TYPES = {"status_code": INT, "response_body": TEXT, "transport_error": TEXT}


def build_requests(
    changeset: DataFrame, execution_id: Column, payload: Column, batch_size: int
) -> DataFrame:
    """Batch each company's numbered rows into consecutive requests.

    Each request has a ``batch_no``, which ``execution_id`` may reference, a ``request_body`` and
    its source ``rows``. A request contains at most ``batch_size`` rows.
    """
    row_struct = struct(*[name for name in changeset.columns if name != "company_id"])
    return (
        changeset.withColumn("batch_no", chunk_number("row_position", batch_size))
        .groupBy("company_id", "batch_no")
        .agg(
            collect_list(row_struct).alias("rows"),
            collect_ordered_list(payload, "row_position").alias("payloads"),
        )
        .select(
            "company_id",
            "batch_no",
            size("payloads").alias("record_count"),
            request_body(execution_id, col("payloads")).alias("request_body"),
            "rows",
        )
    )


def post_requests(
    requests: DataFrame,
    receiver: Receiver,
    path: str,
    connections: int | None = None,
    requests_per_task: int = REQUESTS_PER_TASK,
    before_wave: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Eagerly post the requests, persist them with reconciled responses, and return the result.

    All requests are materialized before the first is posted. They are distributed evenly across
    tasks, and a task's responses are durable once it completes. Delivery is at-least-once: a lost
    task reposts about ``requests_per_task`` requests, regardless of backlog size. Tasks run in
    waves of ``connections`` (one per core by default), and each wave is persisted before the next
    starts. ``before_wave`` can abort the delivery by raising.
    """
    spark = requests.sparkSession
    with scratch_folder(spark) as scratch:
        parallelism = connections or spark.sparkContext.defaultParallelism
        waves = _split_into_waves(
            requests, f"{scratch}/requests", parallelism * requests_per_task
        )
        for wave_no, wave_df in enumerate(waves):
            before_wave()
            deliveries = reconcile_deliveries(
                _send_requests(wave_df.repartition(parallelism), receiver)
            )
            folders.finish(deliveries, f"{path}/wave={wave_no}")
    return spark.read.schema(deliveries.schema).parquet(path).drop("wave")


def list_completed_waves(spark: SparkSession, path: str) -> list[str]:
    """List the wave folders that ``post_requests`` fully wrote, even if it was interrupted."""
    return [
        wave
        for wave in folders.subfolders(spark, path)
        if folders.has_success_marker(spark, wave)
    ]


def store_unsent_requests(requests: DataFrame, path: str) -> DataFrame:
    """Persist the requests as ``post_requests`` does, but unsent and with null responses."""
    null_responses = {
        name: lit(None).cast(dtype) for name, dtype in _RESPONSE_TYPES.items()
    }
    return write_and_read(
        reconcile_deliveries(requests.withColumns(null_responses)), path
    )


def _split_into_waves(
    requests: DataFrame, path: str, max_wave_size: int
) -> Iterator[DataFrame]:
    """Persist the requests and yield one or more evenly sized waves of at most ``max_wave_size``.

    Each wave is a contiguous row range, so it scans only its own files and nothing is rewritten.
    """
    observation = Observation()
    reader = requests.sparkSession.read.schema(requests.schema)
    observed = requests.observe(observation, count("*").alias("requests"))
    observed.write.option("maxRecordsPerFile", max_wave_size).parquet(path)
    staged_df = reader.parquet(path)
    total = observation.get["requests"]
    if total <= max_wave_size:
        yield staged_df
        return
    file_name = col("_metadata.file_name")
    row_index = col("_metadata.row_index")
    files, row_counts = zip(*sorted(staged_df.groupBy(file_name).count().collect()))
    offsets = [0, *accumulate(row_counts)]
    num_waves = math.ceil(total / max_wave_size)
    for start, end in pairwise(
        total * wave_no // num_waves for wave_no in range(num_waves + 1)
    ):
        first, last = (
            bisect_right(offsets, start) - 1,
            bisect_right(offsets, end - 1) - 1,
        )
        before_start = (file_name == files[first]) & (
            row_index < start - offsets[first]
        )
        past_end = (file_name == files[last]) & (row_index >= end - offsets[last])
        wave_df = reader.parquet(
            *[f"{path}/{name}" for name in files[first : last + 1]]
        )
        yield wave_df.filter(~before_start & ~past_end)


def _send_requests(requests: DataFrame, receiver: Receiver) -> DataFrame:
    """Add the receiver's response. Only the company ID and body are serialized to Python."""

    def send_batch(company_ids: pa.Array, bodies: pa.Array) -> pa.Array:
        batch = map(Request, company_ids.to_pylist(), bodies.to_pylist())
        response_type = pa.struct(
            zip(_RESPONSE_TYPES, (pa.int32(), bodies.type, bodies.type))
        )
        return pa.array([tuple(receiver(request)) for request in batch], response_type)

    # Spark may re-evaluate a deterministic UDF for every field that is read from its result.
    send_udf = arrow_udf(send_batch, schema(**_RESPONSE_TYPES)).asNondeterministic()
    responses = requests.withColumn("_answer", send_udf("company_id", "request_body"))
    return responses.select(*requests.columns, "_answer.*")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``failure`` reason, if any, and its ``acks`` (null on failure)."""
    acks = when(col("failure").isNull(), acknowledgements("_response"))
    return (
        responses.withColumn("_response", parse_strict_json("response_body"))
        .withColumn("failure", failure_reason("status_code", "_response"))
        .withColumn("acks", acks)
        .drop("_response")
    )


def reconcile_acks(responses: DataFrame) -> DataFrame:
    """Match each request's ``sent_codes`` against its ``acks``.

    A code fails if it was rejected (even if it also succeeded or was never sent), or if it was sent
    but has no successful ack. When ``acks`` is null, no code counts as accepted or failed.
    """
    ack_cols = {
        "accepted_codes": expr("filter(acks, ack -> ack.success).tax_code"),
        "rejected_codes": expr("filter(acks, ack -> NOT ack.success).tax_code"),
    }
    failed = array_union("rejected_codes", array_except("sent_codes", "accepted_codes"))
    accepted = expr("filter(sent_codes, code -> array_contains(accepted_codes, code))")
    result_cols = {
        "failed_tax_codes": coalesce(failed, array()),
        "accepted_rows": array_size(accepted).cast("long"),
    }
    return responses.withColumns(ack_cols).withColumns(result_cols)


def reconcile_deliveries(deliveries: DataFrame) -> DataFrame:
    """Reconcile requests with their responses. Malformed responses never raise."""
    responses = deliveries.withColumn("sent_codes", col("rows.fiscal_code"))
    return reconcile_acks(parse_responses(responses)).drop("sent_codes", "acks")


def get_row_outcomes(reconciled: DataFrame) -> DataFrame:
    """Return each sent row with its ``outcome``. Rows of a failed request count as unanswered."""
    ack_cols = "accepted_codes", "rejected_codes"
    rows = reconciled.select("company_id", "posted_in", *ack_cols, inline("rows"))
    return rows.withColumn("outcome", outcome("fiscal_code")).drop(*ack_cols)
