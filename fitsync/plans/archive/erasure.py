"""Erase employee data from the archive and the run log, which retain it after an employee leaves.

Tax codes are matched within a company, ignoring ASCII case and leading or trailing spaces.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    flatten,
    lit,
    nvl2,
    posexplode,
    sequence,
    substring,
    transform,
    trim,
    when,
)

from fitsync.functions import ColumnOrName
from fitsync.functions.json_text import (
    get_json_array,
    get_json_string,
    parse_strict_json,
    remove_json_entries,
)
from fitsync.functions.text import ascii_upper
from fitsync.operators.joins import lookup_join
from fitsync.operators.sizes import repartition_small_input
from fitsync.plans.archive.drift import vanished_employees
from fitsync.plans.archive.versions import Archive
from fitsync.session import materialize, new_output_path, run_concurrently
from fitsync.sources.tables import open_source

_EMPLOYEE_KEY = ["company_id", "tax_code"]
_BODY_LIST_FIELDS = {
    "request_body": "employeeDataList",
    "response_body": "saveResultList",
}

# Sentinel position for a tax code found anywhere in a body that has no parseable list.
_ANY_POSITION = -1

_COUNT_CONDITIONS = {
    "export_rows": "found_in = 'export'",
    "snapshot_rows": "found_in = 'snapshot'",
    "request_records": f"found_in = 'request_body' AND place != {_ANY_POSITION}",
    "acknowledgements": f"found_in = 'response_body' AND place != {_ANY_POSITION}",
    "emptied_bodies": f"place = {_ANY_POSITION}",
}


def employee_data_erasure(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    employees: DataFrame | str | None = None,
) -> DataFrame:
    """Copy the archive and run log without the given employees; return erasure counts for each.

    ``employees`` is a DataFrame or Parquet path with ``company_id`` and ``tax_code``. It defaults
    to employees that the receiver accepted and that are no longer in their company's export.
    """
    if isinstance(employees, str):
        employees = spark.read.parquet(employees)
    elif employees is None:
        exported_codes = _select_distinct_tax_codes(
            Archive(spark, location).newest_exports(), "fiscal_code"
        )
        removed_codes = _select_distinct_tax_codes(
            vanished_employees(spark, location), "fiscal_code"
        )
        employees = removed_codes.join(exported_codes, _EMPLOYEE_KEY, "left_anti")
    source = open_source(spark, location)
    tables = source.table("stored_rows"), source.table("sync_runs")
    return erase_employees(
        *tables, employees, output or new_output_path(spark, "erased")
    )


def erase_employees(
    stored_rows: DataFrame, runs: DataFrame, employees: DataFrame, output: str
) -> DataFrame:
    """Write ``stored_rows.parquet`` and ``sync_runs.parquet`` without the employees' records.

    Their rows go from every export and snapshot, and their entries from the list of every request
    and response. A body without a readable list is emptied if it holds one of their codes anywhere.
    Every run stays, and a body that names none of them is not touched. The originals are left for
    the caller to dispose of. The report counts copies of a run once.
    """
    tax_codes = materialize(_select_distinct_tax_codes(employees, "tax_code"))
    mentions = [
        _find_mentions(repartition_small_input(runs), body_col, tax_codes)
        for body_col in _BODY_LIST_FIELDS
    ]
    mentions = materialize(reduce(DataFrame.unionByName, mentions).distinct())
    keyed_rows = stored_rows.withColumn("tax_code", _normalize_tax_code("fiscal_code"))
    redacted_tables = {
        "stored_rows": keyed_rows.join(tax_codes, _EMPLOYEE_KEY, "left_anti").select(
            stored_rows.columns
        ),
        "sync_runs": _remove_mentions(runs, mentions),
    }
    writes = [
        partial(df.write.parquet, f"{output}/{name}.parquet")
        for name, df in redacted_tables.items()
    ]
    run_concurrently(runs.sparkSession, *writes)

    erased_rows = keyed_rows.join(tax_codes, _EMPLOYEE_KEY, "left_semi").selectExpr(
        *_EMPLOYEE_KEY, "kind AS found_in"
    )
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    counts = [
        count_if(expr(condition)).alias(name)
        for name, condition in _COUNT_CONDITIONS.items()
    ]
    return (
        reduce(union_by_name, [tax_codes, erased_rows, mentions])
        .groupBy(_EMPLOYEE_KEY)
        .agg(*counts)
    )


def _normalize_tax_code(tax_code: ColumnOrName) -> Column:
    return ascii_upper(trim(tax_code))


def _select_distinct_tax_codes(df: DataFrame, tax_code_col: str) -> DataFrame:
    tax_codes = df.select(
        col("company_id").cast("long"),
        _normalize_tax_code(tax_code_col).alias("tax_code"),
    )
    return tax_codes.filter("tax_code != ''").distinct()


def _find_mentions(runs: DataFrame, body_col: str, tax_codes: DataFrame) -> DataFrame:
    """Return each list position (``place``) in ``body_col`` that matches one of the tax codes."""
    entries = get_json_array(
        parse_strict_json(body_col), _BODY_LIST_FIELDS[body_col], "variant"
    )
    entry_codes = transform(
        entries, lambda entry: _normalize_tax_code(get_json_string(entry, "taxIdCode"))
    )
    null_placeholder = array(lit(None).cast("string"))
    # Emit one placeholder row for a body with no list, so a single scan and parse covers both cases.
    exploded = runs.withColumn("listed", entry_codes).select(
        "run_id",
        "company_id",
        when(col("listed").isNull(), ascii_upper(body_col).cast("binary")).alias(
            "unreadable"
        ),
        posexplode(coalesce("listed", null_placeholder)).alias("place", "entry"),
    )
    code_lengths = tax_codes.groupBy("company_id").agg(
        expr("collect_set(octet_length(tax_code)) AS sizes")
    )
    candidates = lookup_join(exploded, code_lengths, ["company_id"], "inner").select(
        "run_id",
        "company_id",
        lit(body_col).alias("found_in"),
        nvl2("unreadable", lit(_ANY_POSITION), "place").alias("place"),
        explode(
            nvl2("unreadable", _extract_substrings("unreadable"), array("entry"))
        ).alias("tax_code"),
    )
    return candidates.join(tax_codes, _EMPLOYEE_KEY, "left_semi")


def _extract_substrings(text_col: str) -> Column:
    """Return all substrings of ``text_col`` whose length is in the ``sizes`` column.

    An equi-join of these to the tax codes keeps the cost linear, unlike testing every tax code of a
    large company against each of its bodies.
    """
    start_positions = sequence(lit(1), F.length(text_col) + 1)

    def substrings_of_length(length: Column) -> Column:
        return transform(
            start_positions,
            lambda start: substring(text_col, start, length).cast("string"),
        )

    return flatten(transform("sizes", substrings_of_length))


def _remove_mentions(runs: DataFrame, mentions: DataFrame) -> DataFrame:
    def redact_body(body_col: str) -> Column:
        positions = col(f"in_{body_col}")
        parsed = parse_strict_json(body_col)
        return (
            when(array_contains(positions, _ANY_POSITION), "")
            .when(
                array_size(positions) > 0,
                remove_json_entries(parsed, _BODY_LIST_FIELDS[body_col], positions),
            )
            .otherwise(col(body_col))
        )

    position_aggs = [
        expr(f"collect_set(IF(found_in = '{name}', place, NULL)) AS in_{name}")
        for name in _BODY_LIST_FIELDS
    ]
    joined = lookup_join(
        runs, mentions.groupBy("run_id").agg(*position_aggs), ["run_id"]
    )
    return joined.withColumns(
        {body_col: redact_body(body_col) for body_col in _BODY_LIST_FIELDS}
    ).select(runs.columns)
