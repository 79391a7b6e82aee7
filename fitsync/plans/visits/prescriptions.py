"""Cluster the work restrictions in free-text prescriptions into recurring themes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    max_by,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
)

from fitsync.functions.text import normalize_text
from fitsync.functions.visits import is_live
from fitsync.operators.joins import lookup_join
from fitsync.plans.visits.history import get_company_employments, visits
from fitsync.session import materialize
from fitsync.sources.tables import open_source

OTHER_THEME = "other"

# Split on line breaks, semicolons, sentence ends, and commas before a capital or masked number.
_CLAUSE_DELIMITER_PATTERN = r"[\r\n;]+|[.!?](?=\s|\z)|,\s+(?=[\p{Lu}#])"
_NUMBER_PATTERN = r"#?\d+(?:[.,]\d+)?"

# Italian articles, prepositions and conjunctions, without accents. Ignored when matching themes.
_STOP_WORDS = (
    "ad agli ai al all alla alle allo che con da dagli dai dal dall dalla dalle degli dei del dell "
    "della delle dello di ed fra gli il in la le lo negli nei nel nell nella nelle per piu su "
    "sugli sui sul sull sulla sulle tra un una uno"
).split()


def prescription_themes(
    spark: SparkSession,
    location: str,
    min_share: float = 0.005,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Count prescription clauses, visits and employees per company and theme.

    Themes are derived from the text; see ``assign_themes``. A prescription counts under the theme
    of each of its clauses. A clause that occurs once and matches no theme counts under ``other``.
    """
    source = open_source(spark, location)
    masked_text = regexp_replace("prescription_to_company", _NUMBER_PATTERN, "#")
    wording = trim(regexp_replace("clause", r"[\s\p{Z}\x{FEFF}]+", " "))
    clauses = materialize(
        visits(source)
        .filter(is_live())
        .withColumn("clause", explode(split(masked_text, _CLAUSE_DELIMITER_PATTERN)))
        .filter(col("clause").rlike(r"\p{L}"))
        .join(get_company_employments(source), "assumption_id")
        .select("company_id", "patient_id", "examination_id", wording.alias("wording"))
    )
    themes = assign_themes(
        clauses.groupBy("wording").count(), min_share, min_similarity
    )
    return (
        lookup_join(clauses, themes, ["wording"])
        .fillna({"theme": OTHER_THEME})
        .groupBy("company_id", "theme")
        .agg(
            count("*").alias("clauses"),
            count_distinct("examination_id").alias("visits"),
            count_distinct("patient_id").alias("employees"),
        )
    )


def assign_themes(
    wording_counts: DataFrame, min_share: float, min_similarity: float
) -> DataFrame:
    """Map each ``wording`` to a ``theme``, given its ``count``. Wordings with no theme are dropped.

    Wordings with the same set of word stems are grouped into one phrase. A recurring phrase that
    accounts for at least ``min_share`` of all clauses is a frequent theme, named after its most
    common wording, so there are at most ``1 / min_share`` themes to compare against. Each wording
    is assigned the most frequent theme whose stems have a Dice coefficient of at least
    ``min_similarity`` with its own. An unmatched recurring phrase becomes its own theme, so a small
    company keeps its themes regardless of how large the others grow.
    """
    words = regexp_extract_all(normalize_text("wording"), lit(r"\p{L}{2,}"), 0)
    stems = transform(
        array_except("words", lit(_STOP_WORDS)),
        lambda word: regexp_replace(word, r"(?<=.{3})h?[aeiou]+\z", ""),
    )
    stemmed = materialize(
        wording_counts.withColumn("words", words).select(
            "wording", "count", sort_array(array_distinct(stems)).alias("stems")
        )
    )
    total_clauses = stemmed.agg(F.sum("count")).scalar()
    recurring_phrases = (
        stemmed.groupBy("stems")
        .agg(
            F.sum("count").alias("weight"),
            max_by("wording", struct("count", "wording")).alias("theme"),
        )
        .filter("weight >= 2 AND size(stems) > 0")
    )
    theme_stems = recurring_phrases.filter(
        col("weight") >= total_clauses * min_share
    ).select(
        "theme", "weight", size("stems").alias("size"), explode("stems").alias("stem")
    )
    matches = (
        stemmed.select(
            "wording", size("stems").alias("own"), explode("stems").alias("stem")
        )
        .join(theme_stems, "stem")
        .groupBy("wording", "own", "theme", "weight", "size")
        .count()
        .filter(expr("2 * count / (own + size)") >= min_similarity)
        .groupBy("wording")
        .agg(max_by("theme", struct("weight", "theme")).alias("large_theme"))
    )
    candidates = lookup_join(stemmed, recurring_phrases, ["stems"]).join(
        matches, "wording", "left"
    )
    return candidates.select(
        "wording", coalesce("large_theme", "theme").alias("theme")
    ).dropna()
