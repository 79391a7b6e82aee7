"""Tests for the subword quality classifier, evaluated on held-out texts."""

import math
from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from fitsync.llm.quality_classifier import (
    BUCKET_BITS,
    SubwordModel,
    TrainingConfig,
    score_quality,
    train_classifier,
)
from fitsync.llm.words import WordSpans
from tests.llm.brute_force import compute_base_counts, split_words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    Prose,
    collect_sorted_by_id,
    documents,
    table,
)

LABEL_SCHEMA = "doc_id long, label int"
FAST_TRAINING = TrainingConfig(shards=3, steps_per_pass=600)


def generate_labelled_texts(generator: Prose, count: int) -> list[tuple[str, int]]:
    """Generate (text, label) pairs, alternating between clean and junk texts.

    Junk texts have either repeated words or a suffix that only character n-grams can detect.
    """
    corruptions = [
        lambda word: f"{word}{generator.dice.randrange(9999)}qx",
        lambda word: f"{word} " * 9,
    ]
    return [
        (
            (" ".join(map(corruptions[i % 4 // 2], generator.words(60))), 0)
            if i % 2
            else (generator.text(90), 1)
        )
        for i in range(count)
    ]


EXAMPLES = generate_labelled_texts(Prose(), 300)
TEXTS = [text for text, _ in EXAMPLES]
LABELS = [(doc_id, label) for doc_id, (_, label) in enumerate(EXAMPLES[:200])]


@pytest.fixture(scope="module")
def model(spark):
    return train_classifier(
        documents(spark, TEXTS), table(spark, LABELS, LABEL_SCHEMA), FAST_TRAINING
    )


def test_classifies_held_out_texts_accurately(spark, model):
    scored_rows = collect_sorted_by_id(score_quality(documents(spark, TEXTS), model))
    is_correct = [
        row.predicted == label for row, (_, label) in zip(scored_rows, EXAMPLES)
    ]
    assert sum(is_correct[200:]) >= 98


def test_training_is_unaffected_by_partitioning_duplicates_and_invalid_labels(
    spark, model
):
    labels = [*LABELS, *LABELS[:9], (250, None), (251, 7), (None, 0), (9999, 0)]
    docs = table(
        spark, [*enumerate(TEXTS), (0, TEXTS[0]), (None, "no id")], partitions=5
    )
    retrained_model = train_classifier(
        docs, table(spark, labels, LABEL_SCHEMA), FAST_TRAINING
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_score_depends_only_on_the_full_text(spark, model):
    mostly_junk = " ".join([TEXTS[0], *TEXTS[1::4] * 5])
    rows = [*EDGE_CASE_ROWS, (1, TEXTS[0]), (2, mostly_junk), (3, TEXTS[0])]
    scored_rows = score_quality(
        table(spark, rows).withColumn("score", lit("x")), model
    ).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    scores = {row.doc_id: row.score for row in scored_rows}
    assert scores[-1] == scores[-2]
    assert scores[1] == pytest.approx(scores[3]) and scores[2] < 0.5 < scores[1]


def test_empty_training_set_gives_scores_of_one_half(spark):
    empty_df = documents(spark, [])
    model = train_classifier(
        empty_df, table(spark, [], LABEL_SCHEMA), TrainingConfig(passes=1)
    )
    assert score_quality(empty_df, model).collect() == []
    scored_rows = score_quality(documents(spark, ["a text", None]), model).collect()
    assert {(row.score, row.predicted) for row in scored_rows} == {(0.5, 1)}


def get_feature_indices(text: str) -> list[int]:
    """Return the index of each embedding averaged for a text, computed one feature at a time."""
    indices = [2**BUCKET_BITS] + [2**BUCKET_BITS + 1] * compute_base_counts(text)[4]
    for word in split_words(text):
        indices.append(
            int(WordSpans.of(pa.array([word])).hashes()[0]) >> 64 - BUCKET_BITS
        )
    for length in (3, 4, 5):
        for start in range(len(text) + 3 - length):
            ngram = f" {text} "[start : start + length]
            ngram_hash = 0
            if not set(ngram[1:-1]) & set(" \t\n\x0b\x0c\r"):
                for char in ngram:
                    ngram_hash = (ngram_hash ^ ord(char)) * 0x9E3779B1 % 2**32
                indices.append(ngram_hash >> 32 - BUCKET_BITS)
    return indices


def reference_softmax(weights: np.ndarray, text: str) -> list[float]:
    mean_embedding = [
        fmean(column) for column in zip(*weights[get_feature_indices(text)].tolist())
    ]
    exp_logits = [
        math.exp(sum(a * b for a, b in zip(row, mean_embedding)))
        for row in weights[-2:].tolist()
    ]
    return [exp_logit / sum(exp_logits) for exp_logit in exp_logits]


def test_score_matches_reference_softmax_of_mean_embedding(spark, model):
    texts = [*TEXTS[250:256], "Éé 東京\tx a b c a b c", "a", ""]
    scores = [
        row.score
        for row in collect_sorted_by_id(score_quality(documents(spark, texts), model))
    ]
    assert scores == pytest.approx(
        [reference_softmax(model.weights, text)[1] for text in texts], rel=1e-3
    )


def test_sgd_step_follows_negative_numerical_gradient():
    text = "one two two"
    shape = SubwordModel.untrained(3, seed=0).weights.shape
    initial_weights = np.random.default_rng(0).normal(size=shape)
    feature_indices, counts = map(
        np.array, zip(*Counter(get_feature_indices(text)).items())
    )
    updated_model = SubwordModel(initial_weights.copy())
    updated_model.step((feature_indices, counts / counts.sum()), label=1, rate=0.1)

    def finite_difference(row: int, column: int) -> float:
        perturbed_weights = initial_weights.copy()
        perturbed_weights[row, column] += 1e-6
        return (
            math.log(
                reference_softmax(initial_weights, text)[1]
                / reference_softmax(perturbed_weights, text)[1]
            )
            / 1e-6
        )

    for rows in (feature_indices, [-2, -1]):
        gradient = np.array(
            [[finite_difference(row, column) for column in range(3)] for row in rows]
        )
        step_sizes = (initial_weights - updated_model.weights)[rows] / gradient
        assert step_sizes.min() > 0 and step_sizes == pytest.approx(
            step_sizes.mean(), rel=1e-3
        )
