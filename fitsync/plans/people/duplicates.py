"""Detect people who are registered more than once.

Duplicates split a person's visit history, so dates are filled from the wrong visits, and a single
acknowledgement can apply to several of their rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, trim

from fitsync.functions import ColumnOrName
from fitsync.functions.text import ascii_upper, normalize_text, is_non_empty
from fitsync.operators.components import connected_components
from fitsync.operators.joins import lookup_join
from fitsync.operators.similar import find_pairs_within_one_edit
from fitsync.session import materialize
from fitsync.sources.tables import open_source

PLACEHOLDER_TAX_CODE = "XXXXXXXXXXXXXXX0"


def person_identity_clusters(
    spark: SparkSession, location: str, placeholder: str = PLACEHOLDER_TAX_CODE
) -> DataFrame:
    """Cluster patients that are transitively linked by a shared tax code or email.

    Each tax code and each email is represented by its minimum patient id, and a patient only
    connects those two nodes. The graph therefore has at most one edge per patient, and none for
    most patients.
    """
    tax_code = nullif(_normalize_text("fiscal_code"), _normalize_text(lit(placeholder)))
    patients = open_source(spark, location).table("patients")
    identifiers = patients.select(
        col("id").alias("patient_id"),
        tax_code.alias("code"),
        _normalize_text("email").alias("email"),
    )
    edges = identifiers
    for match_key in ("code", "email"):
        min_ids = identifiers.groupBy(match_key).agg(
            F.min("patient_id").alias(f"{match_key}_holder")
        )
        edges = lookup_join(edges, min_ids, [match_key])
    edges = materialize(
        edges.selectExpr(
            "patient_id",
            "coalesce(code_holder, email_holder, patient_id) AS node",
            "email_holder AS neighbour",
        )
    )
    members = lookup_join(edges, connected_components(edges), ["node"]).selectExpr(
        "patient_id", "coalesce(root, node) AS root"
    )
    clusters = members.groupBy("root").agg(
        F.min("patient_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return lookup_join(members, clusters, ["root"], "inner").drop("root")


def near_duplicate_people(spark: SparkSession, location: str) -> DataFrame:
    """Find patient pairs with the same birth date and first name, and surnames within one edit.

    Case, accents and surrounding spaces are ignored. An edit is a single-character insertion,
    deletion or substitution.
    """
    patients = open_source(spark, location).table("patients").dropna(subset="birthdate")
    normalized_names = [
        normalize_text(name).alias(name) for name in ("name", "surname")
    ]
    people = patients.select("id", "fiscal_code", "birthdate", *normalized_names)
    is_same_code = col("first.fiscal_code").eqNullSafe(col("second.fiscal_code"))
    return find_pairs_within_one_edit(
        people, ["birthdate", "name"], "surname", "id"
    ).select(
        col("first.id").alias("patient_id"),
        col("second.id").alias("other_patient_id"),
        col("edits").alias("surname_edits"),
        (is_non_empty("first.fiscal_code") & is_same_code).alias("same_tax_code"),
    )


def _normalize_text(text: ColumnOrName) -> Column:
    return nullif(ascii_upper(trim(text)), lit(""))
