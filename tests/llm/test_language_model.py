"""Tests for the Bloom filter and for n-gram scores, validated against exact counts."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql.functions import collect_list, lit

from fitsync.llm import bundles
from fitsync.llm.bloom_filter import (
    build_filter,
    counts_to_levels,
    query_levels,
    levels_to_counts,
)
from fitsync.llm.language_model import Smoothing, score_texts, train_ngram_model
from fitsync.llm.storage import stored
from tests.llm.brute_force import compute_unigram_scores, split_words
from tests.llm.corpora import EDGE_CASE_ROWS, Prose, collect_sorted_by_id, documents
from tests.support import get_executed_plan

TEXT_GENERATOR = Prose()
PHRASES = [TEXT_GENERATOR.text(6) for _ in range(40)]
TEXTS = [
    " ".join([*TEXT_GENERATOR.dice.choices(PHRASES, k=20), TEXT_GENERATOR.text(20)])
    for _ in range(330)
]
TRAINING = [*TEXTS[:300], *(text for _, text in EDGE_CASE_ROWS)]
HELD_OUT = TEXTS[300:]


@pytest.fixture(scope="module")
def model(spark):
    return train_ngram_model(documents(spark, TRAINING))


def compute_exact_score(
    counts: Counter, text: str, smoothing: Smoothing = Smoothing()
) -> float:
    """Score a text with the same model backed by a dictionary, so there are no false positives."""

    def discounted_count(ngram: tuple) -> float:
        count = counts[ngram]
        if len(ngram) == 1 or not count:
            return max(count - smoothing.discount, 0)
        quantised = (3 * 2 ** (count.bit_length() - 1) - 1) / 2
        return min(
            quantised - smoothing.discount,
            discounted_count(ngram[1:]),
            discounted_count(ngram[:-1]),
        )

    total = 1 + sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1)
    tokens = (None, *split_words(text, True), None)
    score = 0.0
    for end in range(2, len(tokens) + 1):
        probability = (counts[tokens[end - 1 : end]] + 1) / total
        for ngram in (tokens[end - length : end] for length in (2, 3) if length <= end):
            weight = smoothing.weight / (
                discounted_count(ngram[:-1]) + smoothing.half_count
            )
            probability = (
                weight * discounted_count(ngram)
                + (1 - weight * discounted_count(ngram[:-1])) * probability
            )
        score += math.log10(probability)
    return score


def test_bloom_filter_never_underestimates_levels_and_rarely_overestimates():
    keys = np.arange(200_000, dtype=np.uint32)
    counts = np.where(keys % 2, np.random.default_rng(0).zipf(2, len(keys)), 0)
    bloom_filter = build_filter(keys, counts_to_levels(counts))
    estimated_counts = levels_to_counts(query_levels(bloom_filter, keys))
    level_errors = np.frexp(estimated_counts)[1] - np.frexp(counts)[1]
    assert level_errors.min() == 0 and np.mean(level_errors > 0) < 0.02
    assert bloom_filter.nbytes < 3 * np.count_nonzero(counts)


def test_scores_approximate_exact_count_scores(spark, model):
    sequences = [(None, *split_words(text, True), None) for text in TRAINING]
    counts = Counter(
        tokens[end - length : end]
        for tokens in sequences
        for end in range(2, len(tokens) + 1)
        for length in range(1, min(end, 3) + 1)
    )
    scores = [
        row.score
        for row in collect_sorted_by_id(score_texts(documents(spark, HELD_OUT), model))
    ]
    assert scores == pytest.approx(
        [compute_exact_score(counts, text) for text in HELD_OUT], rel=0.02
    )


def test_ngrams_seen_once_score_above_unseen_ones(spark):
    words = [f"word{i}" for i in range(50)]
    seen_text = " ".join(words)
    unseen_text = " ".join(reversed(words))
    single_doc_model = train_ngram_model(documents(spark, [seen_text]))
    seen_row, unseen_row = collect_sorted_by_id(
        score_texts(documents(spark, [seen_text, unseen_text]), single_doc_model)
    )
    assert seen_row.score > unseen_row.score + 0.1


def test_word_order_affects_score_but_not_base_score(spark, model):
    shuffled_text = " ".join(
        sorted(HELD_OUT[0].split(), key=lambda _: TEXT_GENERATOR.dice.random())
    )
    original_row, shuffled_row = collect_sorted_by_id(
        score_texts(documents(spark, [HELD_OUT[0], shuffled_text]), model)
    )
    assert original_row.base_score == pytest.approx(shuffled_row.base_score)
    assert shuffled_row.score < original_row.base_score < original_row.score < 0


def test_base_score_is_exact_and_scores_are_independent_of_broadcast_limit(
    spark, model
):
    texts = [
        *HELD_OUT,
        HELD_OUT[0].upper(),
        TEXT_GENERATOR.text(200_000),
        *(text for _, text in EDGE_CASE_ROWS),
    ]
    docs = documents(spark, texts).withColumns(
        {"score": lit("x"), "shard": lit("kept")}
    )
    limits = 10**6, 500, 0
    full_broadcast, partial_broadcast, no_broadcast = (
        collect_sorted_by_id(score_texts(docs, model, broadcast_entries=n))
        for n in limits
    )
    assert full_broadcast == partial_broadcast == no_broadcast and {
        row.shard for row in full_broadcast
    } == {"kept"}
    for row, expected in zip(
        full_broadcast, compute_unigram_scores(TRAINING, texts), strict=True
    ):
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(expected)
    assert model.totals.tokens == sum(len(split_words(text)) + 1 for text in TRAINING)


def test_each_lookup_round_shuffles_requests_but_not_the_model(
    spark, model, monkeypatch
):
    shuffle_counts = []

    def spy_stored(df):
        shuffle_counts.append(get_executed_plan(df).count("Exchange hashpartitioning"))
        return stored(df)

    monkeypatch.setattr(bundles, "stored", spy_stored)
    score_texts(documents(spark, HELD_OUT), model, broadcast_entries=0)
    assert shuffle_counts == [1, 1]
    assert not spark.catalog.listTables(pattern="fitsync_*")


def test_count_blocks_are_sorted_and_totals_include_edge_case_and_duplicate_rows(
    spark, monkeypatch
):
    blocks = []
    original_apply = GroupedData.applyInArrow

    def spy_apply_in_arrow(grouped, *args):
        for _, group_blocks in grouped.agg(collect_list("count")).collect():
            blocks.extend(np.array(list(block)) for block in group_blocks)
        return original_apply(grouped, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply_in_arrow)
    rows = [
        (None, None),
        (None, ""),
        (1, "ha " * 255),
        (1, "ho " * 700),
        *enumerate(TRAINING),
    ] * 2
    model = train_ngram_model(spark.createDataFrame(rows, "doc_id long, text string"))
    # Expect one ascending run each for unigrams, bigrams and trigrams.
    assert max(np.count_nonzero(np.diff(block) < 0) for block in blocks) <= 2
    model_counts = [
        np.frombuffer(buffer, np.int64)
        for (buffer,) in model.parts.select("counts").collect()
    ]
    word_counts = Counter(word for _, text in rows for word in split_words(text or ""))
    assert sorted(np.concatenate(model_counts)) == sorted(
        [*word_counts.values(), len(rows)]
    )


def test_edge_case_and_duplicate_rows_score_the_same_without_bucketing(spark, model):
    rows = [*EDGE_CASE_ROWS, (None, None), (None, ""), *enumerate(HELD_OUT)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bucketed_rows, unbucketed_rows = (
        Counter(score_texts(docs, model_variant, broadcast_entries=500).collect())
        for model_variant in (model, replace(model, parts=stored(model.parts)))
    )
    assert bucketed_rows == unbucketed_rows
    assert Counter(row[:2] for row in bucketed_rows.elements()) == Counter(rows)


@pytest.mark.parametrize("limit", [10**6, 0])
def test_empty_input(spark, limit):
    empty_df = documents(spark, [])
    empty_model = train_ngram_model(empty_df)
    assert score_texts(empty_df, empty_model, broadcast_entries=limit).collect() == []
    [row] = score_texts(
        documents(spark, ["a b"]), empty_model, broadcast_entries=limit
    ).collect()
    assert tuple(row)[2:] == (3, 0, 0, 0)
