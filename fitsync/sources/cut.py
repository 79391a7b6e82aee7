"""Point-in-time reads of the source tables as of a cutoff, regardless of how long the reads take.

Visits and details created at or after the cutoff are excluded, as are the details of those visits.
Rows with a null ``created_at`` are treated as created before the cutoff. Soft deletes at or after
the cutoff are ignored. The tables keep no other history, so values updated in place are returned
as they are at read time.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from fitsync.operators.sizes import materialize_for_join
from fitsync.settings import SettingsError

_VISITS = "examinations"
_DETAILS = "examination_details"


def parse_cutoff(text: str) -> datetime:
    """Parse ``now`` or an ISO timestamp into a naive UTC datetime, assuming UTC if no offset."""
    try:
        parsed = (
            datetime.now(timezone.utc)
            if text == "now"
            else datetime.fromisoformat(text)
        )
    except ValueError:
        raise SettingsError(
            f"The cut must be an ISO time or 'now', not {text!r}"
        ) from None
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def filter_created_before(
    df: DataFrame, table_name: str, cut: datetime, table: Callable[[str], DataFrame]
) -> DataFrame:
    """Filter visits and details to rows created before the cutoff. Other tables pass through."""
    if table_name not in (_VISITS, _DETAILS):
        return df
    is_post_cutoff = col("created_at") >= _cutoff_literal(cut)
    pre_cutoff_df = df.filter(col("created_at").isNull() | ~is_post_cutoff)
    if table_name == _VISITS:
        return pre_cutoff_df
    post_cutoff_visits = (
        table(_VISITS).filter(is_post_cutoff).selectExpr("id AS examination_id")
    )
    return pre_cutoff_df.join(
        materialize_for_join(post_cutoff_visits), "examination_id", "left_anti"
    ).select(df.columns)


def build_cutoff_query(query: str | None, table_name: str, cut: datetime) -> str | None:
    """Build the SQL equivalent of ``filter_created_before`` over ``query`` or the full table."""
    if table_name not in (_VISITS, _DETAILS):
        return query
    cutoff_sql = f"{{ts '{cut.isoformat(sep=' ')}'}}"
    condition = f"(t.created_at IS NULL OR t.created_at < {cutoff_sql})"
    if table_name == _DETAILS:
        visit_condition = f"v.id = t.examination_id AND v.created_at >= {cutoff_sql}"
        condition += (
            f" AND NOT EXISTS (SELECT 1 FROM {_VISITS} v WHERE {visit_condition})"
        )
    return (
        f"SELECT t.* FROM {f'({query})' if query else table_name} t WHERE {condition}"
    )


def mask_deletions_after_cutoff(df: DataFrame, cut: datetime) -> DataFrame:
    if "deleted_at" not in df.columns:
        return df
    deleted_at = col("deleted_at")
    return df.withColumn(
        "deleted_at", when(deleted_at < _cutoff_literal(cut), deleted_at)
    )


def _cutoff_literal(cut: datetime) -> Column:
    return lit(cut.isoformat()).cast("timestamp_ntz")
