"""Heuristic quality filtering with a rule cascade that short-circuits on the first rejection."""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fitsync.llm.arrays import row_sums
from fitsync.llm.batches import to_pyarrow_schema, sliced, with_text_metrics
from fitsync.llm.sampling import SampleLimit, build_sampling_keys
from fitsync.llm.words import WordSpans, is_whitespace, is_utf8_start_byte, text_bytes

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"

TIMING_SAMPLE = SampleLimit(documents=2000, text_bytes=8 * 1024**2)

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean, rejected_by string"
)

Counts = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class QualityRule:
    """A named filter. ``rejects(texts, counts)`` returns a boolean per text, given base counts."""

    name: str
    rejects: Callable[[pa.Array, Counts], np.ndarray]


def _count_matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.count_substring_regex(texts, pattern).to_numpy()


def _max_ratio_rule(name: str, pattern: str, max_ratio: float, of: str) -> QualityRule:
    return QualityRule(
        name,
        lambda texts, counts: _count_matches(texts, pattern) > max_ratio * counts[of],
    )


def _has_low_letter_ratio(texts: pa.Array, counts: Counts) -> np.ndarray:
    letters_and_spaces = pc.replace_substring_regex(texts, r"[^\pL\pM\t-\r ]+", "")
    non_letter_counts = pc.subtract(
        pc.utf8_length(texts), pc.utf8_length(letters_and_spaces)
    ).to_numpy()
    return non_letter_counts > 0.4 * counts["word_chars"]


# Most thresholds come from Rae et al., "Scaling Language Models" (2021), appendix A.1.
DEFAULT_RULES = (
    QualityRule(
        "symbols", lambda _, counts: counts["n_symbols"] > 0.1 * counts["n_words"]
    ),
    QualityRule(
        "short_words", lambda _, counts: counts["word_chars"] < 3 * counts["n_words"]
    ),
    QualityRule(
        "long_words", lambda _, counts: counts["word_chars"] > 10 * counts["n_words"]
    ),
    QualityRule(
        "duplicate_lines",
        lambda _, counts: counts["n_dup_lines"] > 0.3 * counts["n_lines"],
    ),
    QualityRule("few_letters", _has_low_letter_ratio),
    _max_ratio_rule("capitals", r"\p{Lu}{2,}", 0.5, of="n_words"),
    _max_ratio_rule("bullet_lines", r"(?m)^[ \t]*[-*•‣◦▪].*", 0.9, of="n_lines"),
    _max_ratio_rule("ellipsis_lines", r"(?m)(\.\.\.|…)[ \t\r]*$", 0.3, of="n_lines"),
    _max_ratio_rule(
        "broken_characters", r"[\x00-\x08\x0E-\x1F\x{FFFD}]", 0.01, of="word_chars"
    ),
    _max_ratio_rule("placeholder", r"(?i)lorem ipsum", 0, of="n_words"),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample: SampleLimit = TIMING_SAMPLE,
) -> DataFrame:
    """Add metrics for each full text, and whether it passes the base check and the rules.

    Words are delimited by ASCII whitespace. Every row gets ``n_words``, ``word_chars`` (code points
    in words), ``n_symbols``, ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an
    earlier line) and ``n_repeat_words`` (words in a 3-word window that occurs more than once).
    ``base_failed`` flags texts with fewer than 50 words, including null and empty ones, or with
    more than 50% repeated words. Only the remaining texts enter the cascade, and each rule runs
    only on those that passed the earlier rules. ``rejected_by`` is ``base``, the name of the rule
    that fired, or null.

    The sample determines only the rule order, and therefore which rule is reported when several
    would fire. ``kept`` depends only on the text, so it is the same for duplicate rows.
    """
    ordered_rules = order_rules(docs, rules, sample)
    reasons = np.array([None, "base", *(rule.name for rule in ordered_rules)], object)

    def evaluate_batch(texts: pa.Array) -> dict:
        counts = _compute_base_counts(texts)
        base_failed = _fails_base_check(counts)
        reason_codes = base_failed.astype(np.int64)
        for code, rule in enumerate(ordered_rules, 2):
            remaining = np.flatnonzero(reason_codes == 0)
            if not len(remaining):
                break
            reason_codes[
                remaining[rule.rejects(*_take_rows(texts, counts, remaining))]
            ] = code
        return dict(
            counts,
            base_failed=base_failed,
            kept=reason_codes == 0,
            rejected_by=reasons[reason_codes],
        )

    return with_text_metrics(docs, evaluate_batch, _METRICS_SCHEMA)


def order_rules(
    docs: DataFrame, rules: Sequence[QualityRule], sample: SampleLimit
) -> list[QualityRule]:
    """Profile the rules on the executors using a sample, and order them by rejections per second."""
    schema = "seconds array<double>, fired array<array<int>>"
    arrow_schema = to_pyarrow_schema(schema)

    def profile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            counts = _compute_base_counts(batch["text"])
            rule_inputs = _take_rows(
                batch["text"], counts, np.flatnonzero(~_fails_base_check(counts))
            )
            seconds, rejection_masks = [], []
            for rule in rules:
                start_time = time.perf_counter()
                rejection_masks.append(rule.rejects(*rule_inputs))
                seconds.append(time.perf_counter() - start_time)
            fired = [
                np.flatnonzero(row).tolist()
                for row in np.transpose(rejection_masks)
                if row.any()
            ]
            yield pa.record_batch(
                {"seconds": [seconds], "fired": [fired]}, arrow_schema
            )

    profiles = (
        sample.take(docs, build_sampling_keys(docs))
        .select("text")
        .mapInArrow(profile_rules, schema)
        .collect()
    )
    seconds = [
        sum(profile.seconds[index] for profile in profiles)
        for index in range(len(rules))
    ]
    fired_by_doc = [frozenset(fired) for profile in profiles for fired in profile.fired]
    return [rules[index] for index in greedy_order(seconds, fired_by_doc)]


def greedy_order(
    costs: Sequence[float], fired_by_doc: Sequence[frozenset[int]]
) -> list[int]:
    """Order rule indices greedily by the number of remaining documents rejected per unit cost.

    ``fired_by_doc`` holds the rules that fire on each document. Counting only documents not yet
    rejected moves redundant rules later. Ties are broken by lower cost, then by lower index.
    """
    order, pending = [], list(range(len(costs)))
    while pending:
        gains = Counter(
            rule for fired in fired_by_doc if fired.isdisjoint(order) for rule in fired
        )
        sort_keys = [
            (-gains[rule] / max(costs[rule], 1e-9), costs[rule], rule)
            for rule in pending
        ]
        order.append(min(sort_keys)[-1])
        pending.remove(order[-1])
    return order


def _compute_base_counts(texts: pa.Array) -> Counts:
    data, offsets = text_bytes(texts)
    in_word = ~is_whitespace(data)
    words = WordSpans.marked(data, offsets, in_word)
    is_symbol = np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    is_repeated = words.in_repeated_window(words.hashes(), REPEAT_WINDOW)
    return {
        "n_words": words.per_text,
        "word_chars": row_sums(in_word & is_utf8_start_byte(data), offsets),
        "n_symbols": np.diff(np.searchsorted(np.flatnonzero(is_symbol), offsets)),
        "n_lines": np.array([len(lines) for lines in lines_by_text]),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_by_text]
        ),
        "n_repeat_words": row_sums(is_repeated, words.bounds),
    }


def _fails_base_check(counts: Counts) -> np.ndarray:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


def _take_rows(
    texts: pa.Array, counts: Counts, indices: np.ndarray
) -> tuple[pa.Array, Counts]:
    return texts.take(indices), {
        name: values[indices] for name, values in counts.items()
    }
