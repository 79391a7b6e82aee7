"""Test column expressions against hand-computed values and Python standard library results."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import struct

from fitsync.functions.dates import (
    to_local_time,
    parse_strict_date,
    parse_utc_date,
    nullify_zero_date,
)
from fitsync.functions.json_text import to_canonical_json, parse_strict_json
from fitsync.functions.payload import payload, to_payload_date
from fitsync.functions.records import content_digest, fingerprint
from fitsync.functions.responses import acknowledgements
from fitsync.functions.text import default_if_blank, normalize_text, join_labels
from tests.awkward import COMBINING_GRAVE, TEXTS, fingerprint_of
from tests.support import evaluate_expression, records


def check(spark, expression, cases: dict, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


def test_nullify_zero_date_only_replaces_zero_dates(spark):
    cases = {
        "0000-00-00": None,
        "0000-00-00 00:00:00": None,
        "": "",
        "junk": "junk",
        None: None,
    }
    check(spark, nullify_zero_date("value"), cases)
    check(
        spark, nullify_zero_date("value"), {date(2025, 1, 2): date(2025, 1, 2)}, "date"
    )


def test_parse_strict_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2025-02-29",
        "2025-05-00",
        "2025-1-5",
        "0000-01-01",
        "2025-01-05\n",
        "2025",
        "",
    ]
    check(
        spark,
        parse_strict_date("value"),
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_parse_utc_date_applies_offset(spark):
    cases = {
        "2025-01-01": date(2025, 1, 1),
        "2025-01-01 23:59:59": date(2025, 1, 1),
        "2025-01-01T23:59:59.9999999999Z": date(2025, 1, 1),
        "2025-01-01T01:59:59+02:00": date(2024, 12, 31),
        "2025-01-01T02:00:00+02:00": date(2025, 1, 1),
        "2025-01-01T23:45:00-00:30": date(2025, 1, 2),
    }
    invalid = [
        "2025-01-01T24:00:00",
        "2025-01-01T10:00",
        "01/02/2025",
        "2025-13-01 10:00:00",
    ]
    check(spark, parse_utc_date("value"), cases | dict.fromkeys(invalid))


def test_unparseable_payload_date_returns_null_or_raises_in_strict_mode(spark):
    check(
        spark,
        to_payload_date("value"),
        {"n.d.": None, "2025-01-01T10:00:00Z": "2025-01-01"},
    )
    check(spark, to_payload_date("value", strict=True), {"": None, None: None})
    with pytest.raises(Exception, match="Unreadable date: n.d."):
        evaluate_expression(spark, to_payload_date("value", strict=True), ["n.d."])


def test_default_if_blank_replaces_blanks_without_trimming_other_text(spark):
    blanks = [
        None,
        "",
        "   ",
        "\t\r\n\x0b\x0c",
        "\xa0",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]
    check(
        spark,
        default_if_blank("value", "-"),
        dict.fromkeys(blanks, "-") | {" no pesi ": " no pesi "},
    )


def test_fixed_offset_makes_winter_visit_times_one_hour_early(spark):
    df = records(
        spark, *[{"last_visit_date": datetime(2025, m, 15, 10)} for m in (1, 7)]
    )
    local_df = df.withColumn("last_visit_date", to_local_time("last_visit_date"))
    shifted = [
        row[0] for row in local_df.select(payload()["lastVisitDateTime"]).collect()
    ]
    assert shifted == ["2025-01-15T09:00:00.000Z", "2025-07-15T10:00:00.000Z"]
    unshifted = local_df.select(
        payload(shift_hours=None)["lastVisitDateTime"]
    ).collect()
    assert [row[0][10:] for row in unshifted] == ["T10:00:00.000Z"] * 2


def test_join_labels_deduplicates_and_sorts_ignoring_case_accents_and_trailing_spaces(
    spark,
):
    labels = [
        "zinco",
        "umidità",
        "UMIDITA ",
        f"Umidita{COMBINING_GRAVE}",
        "Èsteri",
        " z",
        "",
    ]
    joined = evaluate_expression(
        spark, join_labels("value"), [labels, [""], None], "array<string>"
    )
    assert joined == [",  z, Èsteri, UMIDITA , zinco", "", None]


def test_normalize_text_lowercases_strips_accents_and_trims(spark):
    check(
        spark,
        normalize_text("value"),
        {" ÈŞ ": "es", f"e{COMBINING_GRAVE}": "e", "Øй": "øи", None: None},
    )


def test_canonical_json_escaping_matches_json_dumps(spark):
    texts = ["".join(map(chr, range(0x100))), "\\\x1f\\\\u001F\\u000B", *TEXTS]
    expected = [
        json.dumps({"value": t}, ensure_ascii=False, separators=(",", ":"))
        for t in texts
    ]
    assert (
        evaluate_expression(spark, to_canonical_json(struct("value")), texts)
        == expected
    )


def test_fingerprint_is_sha1_of_record_json(spark):
    rows = [
        {},
        {"prescriptions": ""},
        {
            "prescriptions": "a\x1eb",
            "base_periodicity": 0,
            "expiration_date": date(1, 1, 1),
        },
        {
            "last_visit_date": datetime(2025, 3, 9, 2, 30, 0, 999999),
            "office_location": "Sede 🌡",
        },
    ]
    hashes = [row[0] for row in records(spark, *rows).select(fingerprint()).collect()]
    assert hashes == [fingerprint_of(row) for row in rows]


def test_content_digest_distinguishes_different_records(spark):
    timestamp_rows = [
        {"last_visit_date": datetime(2025, 1, 1, 0, 0, 0, micros)} for micros in (1, 2)
    ]
    df = records(spark, {}, {}, {"result": ""}, {"mansione": ""}, *timestamp_rows)
    assert df.select(content_digest()).distinct().count() == 5


def test_parse_strict_json_accepts_only_a_single_complete_value(spark):
    # The malformed inputs are synthetic test data.
    malformed = [
        "",
        "{} x",
        "{}{}",
        "{},1",
        "{}]",
        "{'a':1}",
        "[NaN]",
        "[1,]",
        '{"a":[1',
        None,
    ]
    valid = ["{}", ' {\n"a": [1]}\n', '{"a":1,"a":2}', "0", "null"]
    cases = dict.fromkeys(malformed, False) | dict.fromkeys(valid, True)
    check(spark, parse_strict_json("value").isNotNull(), cases)


def test_ack_success_requires_boolean_true_or_exact_true_string(spark):
    flags = [True, "true", False, "false", "TRUE", 1, None]
    entries = [{"taxIdCode": "A", "success": flag} for flag in flags] + [
        {"taxIdCode": "A"}
    ]
    body = json.dumps({"saveResultList": entries})
    [acks] = evaluate_expression(
        spark, acknowledgements(parse_strict_json("value")), [body]
    )
    assert [ack.success for ack in acks] == [True, True] + [False] * 6


def test_acks_skip_entries_without_string_tax_code_and_preserve_positions(spark):
    invalid_entries = [
        None,
        3,
        '{"taxIdCode":"B"}',
        {"taxIdCode": 5},
        {"taxIdCode": ""},
        {"success": True},
    ]
    bodies = [
        json.dumps({"saveResultList": [*invalid_entries, {"taxIdCode": "5"}]}),
        "{}",
    ]
    acks, missing_acks = evaluate_expression(
        spark, acknowledgements(parse_strict_json("value")), bodies
    )
    assert [tuple(ack) for ack in acks] == [(7, "5", False)]
    assert missing_acks is None
