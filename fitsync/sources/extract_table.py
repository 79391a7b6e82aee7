"""Store the extract for all companies as one Parquet table optimized for single-company reads.

Partitioning by company would produce tiny files for most companies and one huge task for the
largest. Instead, the table is partitioned by company id range and files are sorted by company, so
readers prune all other partitions and skip nearly all row groups using their statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod

from fitsync.sources.schemas import ID, RECORD_TYPES, schema

COMPANIES_PER_PARTITION = 1000

_EXTRACT_TABLE_SCHEMA = schema(
    company_id=ID, patient_id=ID, **RECORD_TYPES, companies_from=ID
)


def write_by_company(df: DataFrame, path: str, *sort_cols: str) -> None:
    (
        df.withColumn("companies_from", _range_start_expr(col("company_id")))
        .hint("rebalance", "companies_from")
        .sortWithinPartitions("companies_from", "company_id", *sort_cols)
        .write.partitionBy("companies_from")
        .parquet(path)
    )


def get_range_start(company_id: int) -> int:
    """Return the partition value under which ``write_by_company`` stores a company's rows."""
    return company_id - company_id % COMPANIES_PER_PARTITION


def collect_range_starts(df: DataFrame) -> set[int]:
    range_starts = df.select(_range_start_expr(col("company_id"))).distinct()
    return {start for (start,) in range_starts.collect()}


def range_starts_agg() -> Column:
    """Return ``collect_range_starts`` as an aggregate, for jobs that already scan the rows."""
    return collect_set(_range_start_expr(col("company_id")))


def read_extract(
    spark: SparkSession, path: str, company_id: int | None = None
) -> DataFrame:
    """Read the stored extract, optionally filtered to one company."""
    df = spark.read.schema(_EXTRACT_TABLE_SCHEMA).parquet(path)
    if company_id is not None:
        company_id_lit = lit(company_id)
        partition_filter = col("companies_from") == _range_start_expr(company_id_lit)
        df = df.filter(partition_filter & (col("company_id") == company_id_lit))
    return df.drop("companies_from")


def _range_start_expr(company_id: Column) -> Column:
    return company_id - pmod(company_id, lit(COMPANIES_PER_PARTITION))
