"""Collocation mining: find phrases whose parts co-occur far more often than expected by chance."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    get,
    lit,
    sequence,
    size,
    struct,
    transform,
)

from fitsync.llm.phrases import BUNDLE_BYTES, MAX_BROADCAST_BYTES, find_frequent_phrases
from fitsync.llm.storage import stored, workspace
from fitsync.operators.joins import lookup_join
from fitsync.operators.ordered import top_n_per_key

SCORE_SCALE = 1000


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds for candidate phrases.

    Candidates have two to ``max_words`` words and occur at least ``min_count`` times. A candidate
    is dropped if a longer one containing it has at least ``nested_percent`` percent of its count.
    """

    min_count: int = 100
    max_words: int = 5
    nested_percent: int = 100

    def __post_init__(self):
        if self.min_count < 1 or self.max_words < 2:
            raise ValueError("A phrase needs two words and one occurrence")


def mine_collocations(
    docs: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Return every candidate ``phrase`` per ``lang``, scored by its lowest-scoring split.

    Text is lowercased (ASCII only) and segmented at line breaks and ``.,;:!?``. Words are delimited
    by spaces and tabs, and phrases never cross segment boundaries. Each two-way split of a phrase
    scores ``1000 * count * words / (left_count * right_count)``, using exact floor division, where
    ``words`` is the language's total word count. Ties go to the earliest split; ``cut`` is the
    number of words before it.

    A null language is treated as ``und``. Null and empty texts are skipped, while duplicate rows
    and overlapping occurrences are all counted. Other columns are ignored. ``max_broadcast_bytes``
    and ``bundle_bytes`` affect only how the work is distributed.
    """
    with workspace(docs.sparkSession) as materialize:
        totals, (unigrams, *ngram_levels) = find_frequent_phrases(
            docs,
            config.min_count,
            config.max_words,
            materialize,
            max_broadcast_bytes,
            bundle_bytes,
        )
        expanded = unigrams.selectExpr(
            "id",
            "lang",
            "array(word) AS terms",
            "array(count) AS heads",
            "array(count) AS tails",
        )
        candidates = []
        for ngrams, longer_ngrams in zip(ngram_levels, [*ngram_levels[1:], None]):
            expanded = materialize(_with_text_and_counts(ngrams, expanded))
            candidates.append(
                expanded
                if longer_ngrams is None
                else _drop_nested_phrases(expanded, longer_ngrams, config)
            )
        phrases = reduce(DataFrame.unionByName, candidates).join(totals, "lang")
        return stored(
            phrases.withColumn("weakest", min_score_split()).select(
                "lang",
                array_join("terms", " ").alias("phrase"),
                col("tails")[0].alias("count"),
                "words",
                "weakest.*",
            )
        )


def top_collocations(phrases: DataFrame, limit: int) -> DataFrame:
    """Return the top phrases per language with a ``rank`` by score, count, then byte order."""
    order = [desc("score"), desc("count"), "phrase"]
    return top_n_per_key(phrases, ["lang"], order, limit, "rank")


def min_score_split() -> Column:
    """Return the lowest-scoring split, computed from the ``heads``, ``tails`` and ``words`` columns."""

    def score_split(split_pos: Column) -> Column:
        left_count = get("heads", split_pos - 1)
        right_count = get("tails", split_pos)
        numerator = _to_decimal(SCORE_SCALE * col("tails")[0]) * _to_decimal(
            col("words")
        )
        score = call_function(
            "div", numerator, _to_decimal(left_count) * _to_decimal(right_count)
        )
        fields = {
            "score": score,
            "cut": split_pos,
            "left_count": left_count,
            "right_count": right_count,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    return array_min(transform(sequence(lit(1), size("heads") - 1), score_split))


def _with_text_and_counts(ngrams: DataFrame, shorter_ngrams: DataFrame) -> DataFrame:
    """Resolve each n-gram to its terms and the counts of all its prefixes and suffixes.

    ``heads`` holds prefix counts, from the first word to the full phrase. ``tails`` holds suffix
    counts, from the full phrase to the last word.
    """
    prefixes = shorter_ngrams.selectExpr("id AS left", "lang", "terms", "heads")
    suffixes = shorter_ngrams.selectExpr(
        "id AS right", "element_at(terms, -1) AS last_term", "tails"
    )
    return (
        ngrams.join(prefixes, "left")
        .join(suffixes, "right")
        .selectExpr(
            "id",
            "lang",
            "array_append(terms, last_term) AS terms",
            "array_append(heads, count) AS heads",
            "array_prepend(tails, count) AS tails",
        )
    )


def _drop_nested_phrases(
    phrases: DataFrame, longer_ngrams: DataFrame, config: CollocationConfig
) -> DataFrame:
    """Drop phrases contained in a longer phrase that meets the ``nested_percent`` threshold.

    A phrase is never more frequent than its subphrases, so only one-word extensions need checking.
    """
    extension_counts = longer_ngrams.select(
        explode(array("left", "right")).alias("id"), "count"
    )
    max_counts = extension_counts.groupBy("id").agg(F.max("count").alias("around"))
    is_nested = 100 * col("around") >= config.nested_percent * col("tails")[0]
    return (
        lookup_join(phrases, max_counts, ["id"])
        .filter(~coalesce(is_nested, lit(False)))
        .drop("around")
    )


def _to_decimal(count: Column) -> Column:
    """Cast to a decimal type narrow enough that the product of two values is exact."""
    return count.cast("decimal(18,0)")
