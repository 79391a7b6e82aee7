"""Build the per-company report of a sync run."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from fitsync.functions.responses import run_status
from fitsync.sync.options import RunOptions, format_version
from fitsync.sync.store import REPORT_SCHEMA

_TOTAL_EXPRESSIONS = {
    "total_rows": "zeroifnull(sum(IF(extracted, alike, 0)))",
    "changed_rows": "zeroifnull(sum(IF(pending, alike, 0)))",
    "extract_version": "max(version)",
    "compared_to": "max(compared_to)",
    "named": "bool_or(named)",
    "baseline_rows": "zeroifnull(sum(IF(hashed IS NOT NULL, alike, 0)))",
    "hashed_rows": "zeroifnull(sum(IF(hashed, alike, 0)))",
    "sent_rows": "zeroifnull(sum(record_count))",
    "accepted_rows": "zeroifnull(sum(accepted_rows))",
    "answered": "count(record_count) > count(failure)",
    "failed_requests": "count(failure)",
    "status_code": "max(status_code)",
    "error": "min(failure || coalesce(': ' || transport_error, ': HTTP ' || status_code, ''))",
    "failed_codes": "zeroifnull(sum(IF(failed, alike, 0)))",
    "expected": "count(expected) > 0",
    "gained_rows": "zeroifnull(sum(IF(gained, alike, 0)))",
}


@dataclass(frozen=True)
class Comparison:
    """Inputs and result of change detection. ``expected`` companies are reported even without rows."""

    extract: DataFrame
    expected: DataFrame | None
    baselines: DataFrame
    baseline_rows: DataFrame
    pending: DataFrame


def build_report(
    comparison: Comparison,
    deliveries: DataFrame,
    options: RunOptions,
    run_number: int,
    audit_export: str | None,
) -> DataFrame:
    """Aggregate each company's row counts and derive its run status and next cursor.

    A company normally appends to its current snapshot version. It gets a new version if it has
    none, if the caller overrode the baseline (which must not be modified), or if the baseline
    contains rows without a hash (which are not carried over).
    """
    agg_exprs = dict(_TOTAL_EXPRESSIONS)
    if options.dry_run:
        agg_exprs.update(answered="false", failed_requests="0L", error="string(NULL)")
    company_totals = (
        _facts(comparison, deliveries)
        .groupBy("company_id")
        .agg(*[F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()])
        .filter("total_rows > 0 OR expected")
    )

    has_response = col("answered")
    needs_new_version = F.expr(
        "compared_to IS NULL OR named OR hashed_rows < baseline_rows"
    )
    new_version = when(has_response & needs_new_version, format_version(options.run_at))
    derived_columns = {
        "run_number": lit(run_number),
        "execution_id": options.execution_id_column(),
        "run_at": lit(options.run_at.isoformat()).cast("timestamp_ntz"),
        "dry_run": lit(options.dry_run),
        "audit_export": lit(audit_export).cast("string"),
        "status": run_status(
            nothing_pending=F.expr("sent_rows = 0"),
            dry_run=lit(options.dry_run),
            answered=has_response,
            any_failure=F.expr("failed_codes > 0 OR failed_requests > 0"),
        ),
        "current_version": coalesce(new_version, "compared_to"),
        "snapshot_rows": F.expr(
            "IF(answered, hashed_rows + gained_rows, baseline_rows)"
        ),
    }
    return company_totals.withColumns(derived_columns).select(REPORT_SCHEMA.names)


def _facts(comparison: Comparison, deliveries: DataFrame) -> DataFrame:
    """Union all report inputs so that a single aggregation replaces five joins."""
    extract = comparison.extract
    expected = comparison.expected
    expected = extract.limit(0) if expected is None else expected
    request_columns = (
        "record_count",
        "accepted_rows",
        "failure",
        "status_code",
        "transport_error",
    )
    explode_outcomes_expr = """inline(concat(
        transform(
            failed_tax_codes,
            code -> (struct(code AS code) AS failed_code, NULL AS gained_hash)
        ),
        zip_with(rows.fiscal_code, rows._hash, (code, own) -> (
            NULL AS failed_code, IF(array_contains(accepted_codes, code), own, NULL) AS gained_hash
        ))
    ))"""
    outcomes = deliveries.selectExpr("company_id", explode_outcomes_expr).distinct()
    outcome_flags = (
        "failed_code IS NOT NULL AS failed",
        "gained_hash IS NOT NULL AS gained",
    )
    row_facts = _union_by_name(
        extract.selectExpr("company_id", "true AS extracted", _version_expr(extract)),
        comparison.pending.selectExpr("company_id", "true AS pending"),
        comparison.baseline_rows.selectExpr(
            "company_id", "coalesce(_hash != '', false) AS hashed"
        ),
        outcomes.selectExpr("company_id", *outcome_flags),
    )
    return _union_by_name(
        # String aggregates force a sort-based aggregation, so pre-aggregate to shrink its input.
        row_facts.groupBy(row_facts.columns).agg(count("*").alias("alike")),
        expected.selectExpr("company_id", "true AS expected", _version_expr(expected)),
        comparison.baselines.selectExpr(
            "company_id", "version AS compared_to", "named"
        ),
        deliveries.select("company_id", *request_columns),
    )


def _union_by_name(*tables: DataFrame) -> DataFrame:
    return reduce(
        lambda rows, other: rows.unionByName(other, allowMissingColumns=True), tables
    )


def _version_expr(rows: DataFrame) -> str:
    return "version" if "version" in rows.columns else "string(NULL) AS version"
