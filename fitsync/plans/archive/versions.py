"""Read archived exports and snapshots, and select the latest version of each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitsync.operators.joins import lookup_join
from fitsync.operators.sizes import materialize_for_join
from fitsync.sources.tables import open_source
from fitsync.sync.changes import with_row_hash, get_pending_rows


def export_rows(stored_rows: DataFrame) -> DataFrame:
    return stored_rows.filter("kind = 'export'").drop("kind", "_hash")


def get_latest_versions(df: DataFrame) -> DataFrame:
    versions = df.select("company_id", "version").distinct()
    return versions.groupBy("company_id").agg(F.max("version").alias("version"))


def filter_to_versions(df: DataFrame, versions: DataFrame) -> DataFrame:
    """Filter the rows to the given version of each company."""
    join_keys = ["company_id", "version"]
    return lookup_join(
        df, materialize_for_join(versions.select(join_keys)), join_keys, "left_semi"
    )


class Archive:
    """Reader for each company's exports (full daily extracts) and snapshots (all accepted rows)."""

    def __init__(self, spark: SparkSession, location: str):
        stored_rows = open_source(spark, location).table("stored_rows")
        self.exports = export_rows(stored_rows)
        self.snapshots = stored_rows.filter("kind = 'snapshot'").drop("kind")

    def newest_exports(self) -> DataFrame:
        return filter_to_versions(self.exports, get_latest_versions(self.exports))

    def newest_snapshots(self) -> DataFrame:
        return filter_to_versions(self.snapshots, get_latest_versions(self.snapshots))

    def pending(self) -> DataFrame:
        """Return the fingerprinted rows of the latest exports that are not in the latest snapshots."""
        return get_pending_rows(
            with_row_hash(self.newest_exports()), self.newest_snapshots()
        )
