"""Stage copies of the database tables so that jobs do not have to query it repeatedly."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from fitsync.plans.extract.records import DEFAULT_COMPANY_ID
from fitsync.session import new_output_path
from fitsync.settings import parse_company_id
from fitsync.sources.cut import parse_cutoff
from fitsync.sources.schemas import DATABASE_TABLES
from fitsync.sources.tables import Source, StagedSource, open_source

# Maps each foreign key column to the table whose id it references.
FOREIGN_KEYS = {
    "assumption_id": "assumptions",
    "user_id": "users",
    "examination_id": "examinations",
    "test_id": "tests",
    "office_id": "offices",
    "patient_id": "patients",
    "duty_id": "duties",
    "risk_id": "risks",
}


def source_table_load(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    cut: str | None = None,
) -> DataFrame:
    """Stage the ten source tables and report row counts, id ranges and orphan rows for each.

    Tables are copied unchanged, or as of the cutoff ``cut`` (an ISO timestamp or ``now``). All
    tables are validated before any is copied. A new load replaces the previous one only after all
    ten are staged. Other jobs read the staged tables from the location ``staged:<output>``.
    """
    cutoff = parse_cutoff(cut) if cut else None
    staged = StagedSource(spark, output or new_output_path(spark, "staged"))
    staged.load(open_source(spark, location), cutoff)
    return reduce(
        DataFrame.unionByName, [profile_table(staged, name) for name in DATABASE_TABLES]
    )


def company_source_load(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    company_id: str | int = DEFAULT_COMPANY_ID,
) -> DataFrame:
    """Stage only the rows that one company's extract depends on, and list them by table and id.

    This includes its employees' employments and visits at other companies, flagged
    ``other_company``. A database source is queried once per table, and only for these rows. The
    extract and the sync read the staged tables from the location ``staged:<output>``.
    """
    parsed_company_id = parse_company_id(company_id)
    staged = StagedSource(spark, output or new_output_path(spark, "staged"))
    staged.load(open_source(spark, location), company_id=parsed_company_id)

    tables = {
        name: staged.table(name).withColumn("own", lit(True))
        for name in DATABASE_TABLES
    }
    for name, foreign_key in (
        ("assumptions", "office_id"),
        ("examinations", "assumption_id"),
    ):
        parents = tables[FOREIGN_KEYS[foreign_key]].select(
            col("id").alias(foreign_key), "own"
        )
        tables[name] = staged.table(name).join(parents, foreign_key, "left")
    id_dfs = [
        df.selectExpr(f"'{name}' AS table_name", "id", "own IS NULL AS other_company")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, id_dfs)


def profile_table(source: Source, name: str) -> DataFrame:
    """Return a single row of summary statistics for a table.

    An orphan row has a non-null foreign key that matches no parent row, soft-deleted or not.
    """
    df = source.table(name)
    deleted_at = col("deleted_at") if "deleted_at" in df.columns else lit(None)
    is_orphan = lit(False)
    for key in [column for column in df.columns if column in FOREIGN_KEYS]:
        parent_ids = source.table(FOREIGN_KEYS[key]).selectExpr(
            f"id AS {key}", f"id AS found_{key}"
        )
        df = df.join(parent_ids, key, "left")
        is_orphan |= ~col(key).eqNullSafe(col(f"found_{key}"))
    return df.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        count(deleted_at).alias("deleted_rows"),
        count_if(is_orphan).alias("orphan_rows"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
