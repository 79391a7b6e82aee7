"""Filter source tables to the rows needed for one company's extract, using SQL or semi joins."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fitsync.operators.joins import semi_join


class Scope(NamedTuple):
    """The rows of ``table`` whose ``column`` matches ``parent_column`` in the parent scope."""

    table: str
    column: str
    parent: str | None = None
    parent_column: str = "id"


# Scopes are listed in dependency order. The employees' employments and visits at other companies
# are included because those visits are used to fill in missing dates.
SCOPES = {
    "offices": Scope("offices", "company_id"),
    "own_employments": Scope("assumptions", "office_id", "offices"),
    "assumptions": Scope("assumptions", "patient_id", "own_employments", "patient_id"),
    "patients": Scope("patients", "id", "own_employments", "patient_id"),
    "duties": Scope("duties", "id", "own_employments", "duty_id"),
    "own_visits": Scope("examinations", "assumption_id", "own_employments"),
    "examinations": Scope("examinations", "assumption_id", "assumptions"),
    "duty_has_risk": Scope("duty_has_risk", "duty_id", "duties"),
    "examination_details": Scope("examination_details", "examination_id", "own_visits"),
    "users": Scope("users", "id", "own_visits", "user_id"),
    "risks": Scope("risks", "id", "duty_has_risk", "risk_id"),
    "tests": Scope("tests", "id", "examination_details", "test_id"),
}


def build_scope_query(scope_name: str, company_id: int, columns: str = "t.*") -> str:
    """Build a SQL query that selects the company's rows for a scope.

    The query joins on distinct keys because a database may re-evaluate nested IN subqueries per row.
    """
    scope = SCOPES[scope_name]
    base_query = f"SELECT {columns} FROM {scope.table} t"
    if scope.parent is None:
        return f"{base_query} WHERE t.{scope.column} = {company_id:d}"
    keys_query = build_scope_query(
        scope.parent, company_id, f"DISTINCT t.{scope.parent_column} AS wanted"
    )
    return f"{base_query} JOIN ({keys_query}) p ON t.{scope.column} = p.wanted"


def filter_to_scope(
    scope_name: str, company_id: int, table: Callable[[str], DataFrame]
) -> DataFrame:
    """Select the same rows as ``build_scope_query`` by filtering the full tables in Spark."""
    scope = SCOPES[scope_name]
    df = table(scope.table)
    if scope.parent is None:
        return df.filter(col(scope.column) == company_id)
    parent_keys = filter_to_scope(scope.parent, company_id, table).select(
        scope.parent_column
    )
    return semi_join(df, parent_keys.toDF(scope.column), [scope.column]).select(
        df.columns
    )
