"""Tests for the base counts, the quality rules and the rule order of the filter cascade."""

import random
import unicodedata
from itertools import groupby

import numpy as np
import pyarrow.compute as pc
from pyspark.sql.functions import lit

from fitsync.llm.quality_rules import (
    TIMING_SAMPLE,
    QualityRule,
    greedy_order,
    apply_quality_rules,
    order_rules,
)
from tests.llm.brute_force import compute_base_counts, split_words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    Prose,
    collect_sorted_by_id,
    documents,
    table,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_base_counts_match_reference_on_random_and_edge_case_rows(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "É", "#", "<>", " ", " ", " ", "\n", "\r\n", "\x0b", "\xa0"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(400))))
        for doc_id in range(200)
    ]
    rows += [*EDGE_CASE_ROWS, (200, Prose().text(150_000))]
    docs = table(spark, rows).withColumns({"n_words": lit("taken"), "other": lit(1)})
    result_rows = apply_quality_rules(docs).collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        assert tuple(row[name] for name in BASE_COLUMNS) == compute_base_counts(
            row.text
        )
        assert (row.kept, row.other) == (row.rejected_by is None, 1)
        assert row.base_failed == (row.rejected_by == "base")


def plain_verdicts(text: str) -> list[bool]:
    """Return a rejection flag for the base check and each rule, without short-circuiting."""
    n_words, n_chars, n_symbols, n_dup_lines, _, base_failed = compute_base_counts(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    categories = [unicodedata.category(char) for char in text]
    n_letters = sum(category[0] in "LM" for category in categories)
    n_uppercase_runs = sum(
        category == "Lu" and len(list(run)) > 1 for category, run in groupby(categories)
    )
    return [
        base_failed,
        n_symbols > 0.1 * n_words,
        n_chars < 3 * n_words,
        n_chars > 10 * n_words,
        n_dup_lines > 0.3 * len(lines),
        n_chars - n_letters > 0.4 * n_chars,
        n_uppercase_runs > 0.5 * n_words,
        sum(line.lstrip(" \t")[0] in "-*•‣◦▪" for line in lines) > 0.9 * len(lines),
        sum(line.rstrip(" \t\r").endswith(("...", "…")) for line in lines)
        > 0.3 * len(lines),
        sum(char < "\t" or "\r" < char < " " or char == "\ufffd" for char in text)
        > 0.01 * n_chars,
        "lorem ipsum" in text.lower(),
    ]


def test_cascade_keeps_only_documents_that_pass_all_rules(spark):
    generator = Prose(4)
    # Synthetic line corruptions, written for this test.
    corruptions = [
        "{} # <>",
        "a b c d e f g h i j k l m",
        "menu",
        "• {}",
        "{}…",
        "{}\ufffd\x01",
    ]
    corruptions = [
        template.format
        for template in (*corruptions, "{} " + "1" * 70, "{} Lorem Ipsum")
    ]
    corruptions += [
        str.upper,
        lambda line: " ".join(word[-2:] for word in line.split()),
    ]
    texts = [
        "\n".join(
            corrupt(generator.text(8)) if i < n_corrupted else generator.text(8)
            for i in range(20)
        )
        for corrupt in corruptions
        for n_corrupted in range(21)
    ]
    rejection_flags = list(map(plain_verdicts, texts))
    assert all(map(any, zip(*rejection_flags))) and not all(map(any, rejection_flags))
    kept_flags = [
        row.kept
        for row in collect_sorted_by_id(apply_quality_rules(documents(spark, texts)))
    ]
    assert kept_flags == [not any(flags) for flags in rejection_flags]


def test_each_rule_rejects_text_that_violates_it(spark):
    words = [word[:6] for word in Prose().words(120)]
    lines = [" ".join(words[start : start + 12]) for start in range(0, 120, 12)]
    cases = {
        None: "\n".join(lines),
        "base": " ".join(words[:49]),
        "symbols": " ".join(f"#{word}" for word in words),
        "short_words": " ".join(
            first + second for first in "abcdefgh" for second in "ijklmnop"
        ),
        "long_words": " ".join(word * 4 for word in words),
        "duplicate_lines": "\nmenu\n".join(lines),
        "few_letters": " ".join(f"{word}{i:07d}"[-9:] for i, word in enumerate(words)),
        "capitals": " ".join(words).upper(),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "...\n".join(lines),
        "broken_characters": "�� ".join(lines),
        "placeholder": " ".join([*words, "Lorem ipsum"]),
    }
    result_rows = collect_sorted_by_id(
        apply_quality_rules(documents(spark, cases.values()))
    )
    assert [row.rejected_by for row in result_rows] == list(cases)


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rejections = [
        frozenset(rule_indices)
        for rule_indices in [(0, 1)] * 6 + [(2,)] * 3 + [(3,)] * 40
    ]
    assert greedy_order([1, 1.1, 1, 100, 0.5], rejections) == [0, 2, 3, 4, 1]


def test_later_rules_skip_already_rejected_documents(spark, tmp_path):
    def record_inputs(texts, _):
        with open(tmp_path / "seen", "a") as log_file:
            log_file.writelines(text[:4] + "\n" for text in texts.to_pylist())
        return np.zeros(len(texts), bool)

    spam_rule = QualityRule(
        "spam", lambda texts, _: pc.starts_with(texts, "spam").to_numpy(False)
    )
    rules = [QualityRule("watch", record_inputs), spam_rule]
    generator = Prose()
    docs = documents(
        spark, [f"{prefix} {generator.text(60)}" for prefix in ("spam", "fine") * 5]
    )
    assert [rule.name for rule in order_rules(docs, rules, TIMING_SAMPLE)] == [
        "spam",
        "watch",
    ]
    result_df = apply_quality_rules(docs, rules)
    (tmp_path / "seen").write_text("")
    assert [row.kept for row in collect_sorted_by_id(result_df)] == [False, True] * 5
    assert (tmp_path / "seen").read_text().split() == ["fine"] * 5


def test_empty_input(spark):
    result_df = apply_quality_rules(documents(spark, []))
    assert result_df.collect() == [] and set(BASE_COLUMNS) < set(result_df.columns)
