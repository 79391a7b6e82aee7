"""Test language identification on held-out texts in synthetic languages."""

from collections import Counter
from itertools import product
from math import log10
from statistics import fmean

import pytest
from pyspark.sql.functions import lit

from fitsync.llm.language_id import identify_language, train_language_model
from fitsync.llm.sampling import SampleLimit
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    Prose,
    collect_sorted_by_id,
    documents,
    table,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
LANGUAGES = {
    "aa": Prose(1, "ba ke ti mo lu ra"),
    "bb": Prose(2, "ba ke sch ung ö rei"),
    "cc": Prose(3, "да ни ко ле ст"),
}


@pytest.fixture(scope="module")
def model(spark):
    """Train a model with a 100:1 class imbalance, where sampling must keep the minority languages."""
    labels = ["aa"] * 500 + ["bb", "cc"] * 5
    rows = [
        (doc_id, LANGUAGES[lang].text(150), lang) for doc_id, lang in enumerate(labels)
    ]
    rows += [(600, "timolura " * 9, "bb"), (601, "да " * 99, None), (602, None, "aa")]
    return train_language_model(
        table(spark, rows, LABELLED_SCHEMA), SampleLimit(40, 10**6)
    )


def predict_languages(spark, model, texts) -> list:
    return collect_sorted_by_id(identify_language(documents(spark, texts), model))


def test_classifies_held_out_texts(spark, model):
    labels = list(LANGUAGES) * 40
    predictions = predict_languages(
        spark, model, [LANGUAGES[lang].text(8).title() for lang in labels]
    )
    assert [row.lang_pred for row in predictions] == labels


def test_known_word_takes_precedence_and_unseen_word_backs_off_to_ngrams(spark, model):
    cases = {
        "timolura": "bb",
        "timoluralu": "aa",
        "xxungschxx": "bb",
        "qÖq": "bb",
        "щд": "cc",
    }
    assert [row.lang_pred for row in predict_languages(spark, model, cases)] == list(
        cases.values()
    )


def test_uses_full_text_and_scores_mixed_language_lower(spark, model):
    aa_text = LANGUAGES["aa"].text(3000)
    cc_text = LANGUAGES["cc"].text(4000)
    monolingual, mixed = predict_languages(
        spark, model, [cc_text, f"{aa_text} {cc_text}"]
    )
    assert (monolingual.lang_pred, mixed.lang_pred) == ("cc", "cc")
    assert 1 / 3 < mixed.score < 0.95 < monolingual.score <= 1


def test_handles_edge_case_rows(spark, model):
    docs_df = table(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 ́"), (2, "東京")])
    predictions = identify_language(
        docs_df.withColumn("score", lit("x")), model
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 2
    undetermined = {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    }
    assert undetermined == {(doc_id, 0) for doc_id in (None, -1, -2, -3, 1)}
    assert [(row.lang_pred, row.score) for row in predictions if row.doc_id == 2] == [
        ("aa", 1 / 3)
    ]


def test_retains_all_features_and_matches_reference_scores(spark):
    def extract_features(word: str, length: int) -> list[str]:
        padded = f" {word} " if length > 1 else word
        ngrams = [padded[i : i + length] for i in range(len(padded) - length + 1)]
        return ngrams if length else [word]

    texts = {lang: generator.text(300) for lang, generator in LANGUAGES.items()}
    counts = {
        length: [
            Counter(
                feature
                for word in text.split()
                for feature in extract_features(word, length)
            )
            for text in texts.values()
        ]
        for length in (0, 5, 4, 3, 2, 1)
    }

    def score_word(word: str) -> list[float]:
        for length, tables in counts.items():
            if known := [
                feature
                for feature in extract_features(word, length)
                if any(feature in t for t in tables)
            ]:
                return [
                    fmean(log10(t[feature] / t.total() or 1e-8) for feature in known)
                    for t in tables
                ]
        return [-8.0] * len(texts)

    rows = [(doc_id, text, lang) for doc_id, (lang, text) in enumerate(texts.items())]
    trained_model = train_language_model(table(spark, rows, LABELLED_SCHEMA))
    assert {
        length: len(feature_table.language)
        for length, feature_table in trained_model.tables.items()
    } == {length: sum(map(len, tables)) for length, tables in counts.items()}
    mixed_texts = [
        f"{a.text(5)} {b.text(4)} qx" for a, b in product(LANGUAGES.values(), repeat=2)
    ]
    for text, row in zip(
        mixed_texts, predict_languages(spark, trained_model, mixed_texts), strict=True
    ):
        likelihoods = [
            10 ** fmean(log_probs) for log_probs in zip(*map(score_word, text.split()))
        ]
        assert row.lang_pred == list(texts)[likelihoods.index(max(likelihoods))]
        assert row.score == pytest.approx(max(likelihoods) / sum(likelihoods), rel=1e-4)


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = train_language_model(table(spark, [], LABELLED_SCHEMA))
    assert [
        row.lang_pred for row in predict_languages(spark, empty_model, ["bake"])
    ] == ["und"]
    assert predict_languages(spark, model, []) == []
