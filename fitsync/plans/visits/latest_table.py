"""A stored table of latest visits, updated incrementally without re-ranking every employee."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from fitsync.functions.visits import is_active
from fitsync.operators.joins import semi_join
from fitsync.operators.sizes import materialize_for_join
from fitsync.plans.visits.history import EMPLOYEE_KEY, latest_visits
from fitsync.plans.visits.latest import LATEST_VISIT_SCHEMA
from fitsync.session import materialize
from fitsync.sources.stored_table import StoredTable


def filter_changed_since(visits: DataFrame, cutoff: str) -> DataFrame:
    """Return visits created or deleted at or after ``cutoff``, an ISO timestamp string in UTC."""
    cutoff_ts = lit(cutoff).cast("timestamp_ntz")
    return visits.filter(
        (col("created_at") >= cutoff_ts) | (col("deleted_at") >= cutoff_ts)
    )


class LatestVisitTable:
    """The latest visit of each active employee, keyed by company and patient."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, LATEST_VISIT_SCHEMA, EMPLOYEE_KEY)

    def read(self) -> DataFrame:
        return self._table.read()

    def rebuild(self, visits: DataFrame, employments: DataFrame) -> None:
        self._table.replace(_select_latest_active_visits(visits, employments))

    def merge(
        self, changes: DataFrame, visits: DataFrame, employments: DataFrame
    ) -> DataFrame:
        """Merge changed visits and return the resulting inserts, updates and deletes.

        Affected employees are re-ranked over all their ``visits``, because deleting a visit can
        make an older one the latest. Only differences are written, so the merge is idempotent.
        """
        changed_employments = semi_join(employments, changes, ["assumption_id"])
        affected = materialize_for_join(
            semi_join(employments, changed_employments, EMPLOYEE_KEY)
        )
        recomputed = _select_latest_active_visits(
            visits.join(affected, "assumption_id", "left_semi"), affected
        )
        existing = semi_join(self.read(), affected, EMPLOYEE_KEY).select(
            *EMPLOYEE_KEY, col("examination_id").alias("old_examination_id")
        )
        old_id = col("old_examination_id")
        new_id = col("examination_id")
        action = (
            when(old_id.isNull(), "insert")
            .when(new_id.isNull(), "delete")
            .otherwise("update")
        )
        diff = materialize(
            existing.join(recomputed, EMPLOYEE_KEY, "full")
            .filter(~old_id.eqNullSafe(new_id))
            .withColumn("action", action)
        )
        self._table.upsert(diff, delete=new_id.isNull())
        return diff.select(
            *EMPLOYEE_KEY, "action", old_id, new_id.alias("new_examination_id")
        )


def _select_latest_active_visits(
    visits: DataFrame, employments: DataFrame
) -> DataFrame:
    latest = latest_visits(visits, employments, "result")
    return latest.filter(is_active()).select(LATEST_VISIT_SCHEMA.names)
