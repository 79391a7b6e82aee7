"""Analyze the receiver's responses at the record level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    exists,
    explode,
    expr,
    inline,
    when,
)

from fitsync.functions.responses import ACCEPTED, REJECTED, UNANSWERED
from fitsync.operators.latest import latest_per_key
from fitsync.plans.run_log.runs import (
    RUN_ORDER,
    SENT_CODE_KEY,
    get_acknowledged_runs,
    get_deduplicated_runs,
    read_run_log,
    sent_records,
)
from fitsync.session import materialize, new_output_path

_FAILURE_REPORT_COLUMNS = [
    "run_id",
    "company_id",
    "execution_id",
    "run_at",
    "status_code",
]


def acknowledgement_table(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return one row per acknowledgement in the logged responses.

    Live requests without a usable response are written to ``output`` with their failure reason.
    """
    live_runs = get_deduplicated_runs(
        read_run_log(spark, location).filter("NOT dry_run")
    )
    runs = materialize(
        live_runs.select(*_FAILURE_REPORT_COLUMNS, "has_request", "failure", "acks")
    )
    _failures(runs).write.parquet(output or new_output_path(spark, "failed-requests"))
    acks = runs.select("run_id", "company_id", inline("acks"))
    return acks.select("run_id", "entry_no", "company_id", "tax_code", "success")


def failed_requests(spark: SparkSession, location: str) -> DataFrame:
    """List failed live requests with the reason: no response, bad status, invalid JSON or no result list."""
    return _failures(
        get_deduplicated_runs(read_run_log(spark, location).filter("NOT dry_run"))
    )


def sent_record_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Classify each record of an acknowledged run as accepted, rejected or unanswered.

    Acknowledgements are keyed by tax code rather than by record, so records with the same tax code
    have the same outcome, and a record without one is always unanswered.
    """
    return sent_records(get_acknowledged_runs(read_run_log(spark, location))).drop(
        "payload"
    )


def failed_tax_codes(spark: SparkSession, location: str) -> DataFrame:
    """Return each run's failed tax codes: those rejected, and those sent but not acknowledged.

    A rejection counts even if the code also has a success, or if the run did not send that code.
    """
    tax_code = col("tax_code")
    reason = when(array_contains("rejected_codes", tax_code), REJECTED).otherwise(
        UNANSWERED
    )
    was_sent = exists("sent_codes", lambda sent_code: sent_code.eqNullSafe(tax_code))
    return (
        get_acknowledged_runs(read_run_log(spark, location))
        .withColumn("tax_code", explode("failed_tax_codes"))
        .select(
            "run_id",
            tax_code,
            "company_id",
            reason.alias("reason"),
            was_sent.alias("was_sent"),
        )
    )


def acknowledgement_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Find unsolicited, conflicting, ambiguous or duplicate acknowledgements.

    These make a commit unreliable. Returns one row per run and tax code, with the first anomaly
    that applies. ``shared_code`` means that one success applied to several records.
    """
    sent_count = col("sent_records")
    successes = col("successes")
    failures = col("failures")
    anomaly = (
        when(sent_count == 0, "never_sent")
        .when((successes > 0) & (failures > 0), "contradicting")
        .when((sent_count > 1) & (successes > 0), "shared_code")
        .when(successes + failures > sent_count, "repeated")
    )
    times_sent = expr("array_size(filter(sent_codes, code -> code = tax_code))").cast(
        "long"
    )
    return (
        get_acknowledged_runs(read_run_log(spark, location))
        .select("run_id", "company_id", "sent_codes", inline("acks"))
        .groupBy("run_id", "tax_code", "company_id")
        .agg(
            F.max(times_sent).alias("sent_records"),
            count_if("success").alias("successes"),
            count_if(~col("success")).alias("failures"),
        )
        .withColumn("anomaly", anomaly)
        .filter("anomaly IS NOT NULL")
        .select(
            "run_id",
            "tax_code",
            "company_id",
            "anomaly",
            sent_count,
            successes,
            failures,
        )
    )


def get_last_accepted_payloads(run_log: DataFrame) -> DataFrame:
    """Return the last accepted ``payload`` and the acceptance count per company and tax code."""
    accepted = sent_records(get_acknowledged_runs(run_log)).filter(
        col("outcome") == ACCEPTED
    )
    order_by = [*RUN_ORDER, "record_no"]
    return latest_per_key(
        accepted.drop("outcome"), SENT_CODE_KEY, order_by, times_accepted=count("*")
    )


def receiver_state(spark: SparkSession, location: str) -> DataFrame:
    """Reconstruct the receiver's current state from the log: each employee's last accepted record."""
    return get_last_accepted_payloads(read_run_log(spark, location)).select(
        "company_id",
        "run_id",
        col("run_at").alias("accepted_at"),
        "times_accepted",
        "payload.*",
    )


def _failures(live_runs: DataFrame) -> DataFrame:
    failed_runs = live_runs.filter("has_request AND failure IS NOT NULL")
    return failed_runs.select(*_FAILURE_REPORT_COLUMNS, col("failure").alias("reason"))
