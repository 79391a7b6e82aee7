"""Tests for license detection and inheritance. All files and copyright holders are fictional."""

import math
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from fitsync.llm import storage
from fitsync.llm.license_templates import ALL_RIGHTS_RESERVED, FULL_TEXTS, TEMPLATES
from fitsync.llm.licenses import scan_licenses
from tests.llm.corpora import EDGE_CASE_ROWS, Prose, collect_sorted_by_id, table

FILE_SCHEMA = "doc_id long, path string, text string"
FILLER = Prose().text(200)


def run_license_scan(spark, files: dict, **options) -> list:
    rows = [(doc_id, *file) for doc_id, file in enumerate(files.items())]
    return collect_sorted_by_id(
        scan_licenses(table(spark, rows, FILE_SCHEMA), **options)
    )


def header(license_id: str, comment_prefix: str) -> str:
    lines = ["Copyright (c) 2020 Ada Verdi. All rights reserved.", ""]
    return "".join(
        f"{comment_prefix} {line}\n"
        for line in lines + textwrap.wrap(TEMPLATES[license_id][-1])
    )


def test_every_template_matches_its_own_license(spark):
    cases = [
        (license_id, text) for license_id, texts in TEMPLATES.items() for text in texts
    ]
    files = {
        f"{i}.txt": f"{FILLER}\n{text}\n{FILLER}" for i, (_, text) in enumerate(cases)
    }
    assert [row.license for row in run_license_scan(spark, files)] == [
        license_id for license_id, _ in cases
    ]


def test_detects_headers_and_reworded_notices_but_ignores_unrelated_mentions(spark):
    cases = {
        header("Apache-2.0", "#") + "import os": "Apache-2.0",
        header("BSD-2-Clause", "//") + "int x;": "BSD-2-Clause",
        f"/*\n{header('BSD-3-Clause', ' *')} */\nint x;": "BSD-3-Clause",
        header("GPL-2.0", "--") + "SELECT 1": "GPL-2.0",
        f"{FILLER * 300}\r\nThis page is released under the MIT licence": "MIT",
        "All rights reserved.\nLicensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All Rights Reserved": ALL_RIGHTS_RESERVED,
        "Her driving license was under the sofa, next to the public library card.": None,
        FILLER: None,
    }
    files = {f"{i}.txt": text for i, text in enumerate(cases)}
    assert [row.license for row in run_license_scan(spark, files)] == list(
        cases.values()
    )


def test_detects_line_wrapped_notice_at_any_position(spark):
    filler, cases = textwrap.fill(FILLER), {}
    license_ids = (
        "MIT BSD-2-Clause BSD-3-Clause GPL-2.0 GPL-3.0 LGPL-2.1 ISC MPL-2.0 Apache-2.0"
    )
    for license_id in license_ids.split():
        plain_notice = textwrap.fill(TEMPLATES[license_id][-1], 76)
        texts = [
            f"<?php\n/*\n{header(license_id, ' *')} */\necho 1;",
            f'<?xml version="1.0"?>\n<!--\n{header(license_id, "")}-->\n<a/>',
            f"package x;\n{header(license_id, '//')}class X {{}}".replace("\n", "\r\n"),
            f'#!/usr/bin/env python\n"""\n{header(license_id, "")}"""\nimport os',
            f"/* First. */\n{filler}\n/*\n{header(license_id, ' *')} */",
            f"{filler}\n\n{plain_notice}\n\n{filler}",
            "\n\n".join(
                [
                    filler,
                    *map(textwrap.fill, TEMPLATES[license_id][-1].split(": ")),
                    filler,
                ]
            ),
            f"{filler}\n{plain_notice}\n{filler}\nA driving license lay under the sofa.",
        ]
        cases |= dict.fromkeys(texts, license_id)
    files = {f"{i}.txt": text for i, text in enumerate(cases)}
    assert [row.license for row in run_license_scan(spark, files)] == list(
        cases.values()
    )


def test_detects_notice_after_many_lines_and_unclosed_comments(spark):
    lines = ["# no license here\n", "/* x\n", "\n", "-\n"]
    notice = f"\n{textwrap.fill(FILLER)}\n\n{header('MIT', '')}"
    files = {f"{i}.txt": line * 20_000 + notice for i, line in enumerate(lines)}
    assert [row.license for row in run_license_scan(spark, files)] == ["MIT"] * len(
        lines
    )


def test_files_inherit_license_from_full_text_license_file(spark):
    files = {}
    for license_id, text in FULL_TEXTS.items():
        # Mimic how projects ship licenses: with their own copyright line, rewrapped and without the appendix.
        terms = textwrap.fill(text.partition("END OF TERMS AND CONDITIONS")[0], 60)
        for folder, license_text in (
            ("as_published", text),
            ("edited", f"(c) 2020 Ada Verdi\n\n{terms}"),
        ):
            files |= {
                f"{license_id}/{folder}/COPYING": license_text,
                f"{license_id}/{folder}/src/main.c": "int x;",
            }
    assert {
        "GPL-2.0",
        "LGPL-2.1",
        "CC0-1.0",
        "Apache-2.0",
        "MPL-2.0",
    } <= FULL_TEXTS.keys()
    rows = run_license_scan(spark, files)
    assert {row.path: row.license for row in rows} == {
        path: path.split("/")[0] for path in files
    }
    assert min(row.similarity for row in rows) > 0.85
    assert all(row.licenses == [row.license] for row in rows)


def test_whole_text_match_takes_precedence_over_line_matches_in_license_files(spark):
    text = f"{header('MIT', '')}\nThe fonts:\nLicensed under the Apache License, Version 2.0."
    rows = run_license_scan(spark, {"a/LICENSE": text, "b/notes.txt": text})
    assert [row.license for row in rows] == ["MIT", "Apache-2.0"]


def test_similarity_equals_tf_idf_cosine(spark):
    templates = {"one": ["license to fish and to fish"], "two": ["license to hunt"]}
    notice = "a license to fish"
    doc_freq = Counter(
        word for [text] in templates.values() for word in set(text.split())
    )

    def vectorize(text: str) -> dict:
        counts = Counter(text.split()).items()
        weights = {
            w: (1 + math.log(n)) * (1 + math.log(3 / (1 + doc_freq[w])))
            for w, n in counts
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    cosine = sum(
        w * vectorize(*templates["one"]).get(word, 0)
        for word, w in vectorize(notice).items()
    )
    [row] = run_license_scan(
        spark, {"f": notice}, templates=templates, min_similarity=0.5
    )
    assert (row.license, row.similarity) == ("one", pytest.approx(cosine, abs=1e-6))


def test_files_inherit_from_nearest_license_file(spark):
    files = {
        "LICENSE": (header("MIT", ""), "MIT", "LICENSE"),
        "top.txt": (FILLER, "MIT", "LICENSE"),
        "a/COPYING.md": (header("GPL-3.0", ""), "GPL-3.0", "a/COPYING.md"),
        "a/b/c/deep.txt": (None, "GPL-3.0", "a/COPYING.md"),
        "a/b/own.txt": ("SPDX-License-Identifier: ISC", "ISC", "a/b/own.txt"),
        "ab/beside.txt": ("", "MIT", "LICENSE"),
        "ab/license.py": ("x = 1", "MIT", "LICENSE"),
        "a/odd/LICENCE": ("Ask first.", "NOASSERTION", "a/odd/LICENCE"),
        "a/odd/hidden.txt": (FILLER, "NOASSERTION", "a/odd/LICENCE"),
        "tie/LICENSE-MIT": (TEMPLATES["MIT"][-1], "MIT", "tie/LICENSE-MIT"),
        "tie/LICENSE-ISC": (TEMPLATES["ISC"][-1], "ISC", "tie/LICENSE-ISC"),
        "tie/either.txt": (FILLER, "ISC", "tie/LICENSE-ISC"),
    }
    rows = run_license_scan(spark, {path: text for path, (text, *_) in files.items()})
    assert [(row.license, row.license_path) for row in rows] == [
        case[1:] for case in files.values()
    ]
    for row in rows:
        assert row.origin == ("own" if row.path == row.license_path else "inherited")


def test_handles_common_license_file_names_and_multiple_licenses(spark):
    mit, gpl, bsd = "MIT", "GPL-3.0", "BSD-3-Clause"
    bundled_text = (
        f"{FULL_TEXTS[bsd]}\n\nThe bundled library comes under:\n\n{FULL_TEXTS[gpl]}"
    )
    files = {
        "helper/LICENSE": FULL_TEXTS[mit],
        "helper/src/license_utils.py": "def read_license(): ...",
        "helper/src/license-checker.min.js": "check()",
        "suffix/LICENSE.MIT": FULL_TEXTS[mit],
        "prefix/MIT-LICENSE.txt": FULL_TEXTS[mit],
        "version/LICENSE-2.0.txt": FULL_TEXTS["Apache-2.0"],
        "lesser/COPYING": FULL_TEXTS[gpl],
        "lesser/COPYING.LESSER": FULL_TEXTS["LGPL-3.0"],
        "bundled/LICENSE.txt": bundled_text,
    }
    expected = {
        "helper": (mit, [mit]),
        "suffix": (mit, [mit]),
        "prefix": (mit, [mit]),
        "version": ("Apache-2.0", ["Apache-2.0"]),
        "lesser": ("LGPL-3.0", [gpl, "LGPL-3.0"]),
        "bundled": (bsd, [bsd, gpl]),
    }
    rows = run_license_scan(
        spark, {f"{project}/src/main.c": "int x;" for project in expected} | files
    )
    assert (
        dict(zip(expected, ((row.license, row.licenses) for row in rows))) == expected
    )


def test_handles_edge_case_rows_without_python_udfs_or_cross_joins(spark, monkeypatch):
    plans = []
    original_write_and_read = storage.write_and_read

    def spy_write_and_read(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write_and_read(df, path)

    monkeypatch.setattr(storage, "write_and_read", spy_write_and_read)
    rows = [(doc_id, "d/same", text) for doc_id, text in EDGE_CASE_ROWS]
    rows += [
        (1, None, "All rights reserved."),
        (2, None, None),
        (3, "", ""),
        (4, "d/LICENSE", ""),
    ]
    files_df = table(spark, rows, FILE_SCHEMA).withColumns(
        {"license": lit(1), "notices": lit(2)}
    )
    assert Counter(
        (row.origin, row.license) for row in scan_licenses(files_df).collect()
    ) == {
        ("inherited", "NOASSERTION"): len(EDGE_CASE_ROWS),
        ("own", "NOASSERTION"): 1,
        ("own", ALL_RIGHTS_RESERVED): 1,
        ("none", None): 2,
    }
    assert plans and not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans)
    )


def test_empty_input(spark):
    assert run_license_scan(spark, {}) == []
