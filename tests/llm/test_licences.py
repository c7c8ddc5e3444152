"""Tests for licence scanning against brute-force cosine similarity and inheritance from parent directories."""

import math
from collections import Counter

import pytest
import regex

from gaugewatch.frames import create_small_df
from gaugewatch.llm import licences
from gaugewatch.llm.licence_templates import (
    FULL_TEXTS,
    QUALIFIERS,
    RESERVED,
    TEMPLATES,
    UNKNOWN,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    is_native,
    with_clashing_columns,
)

FILES_SCHEMA = "path string, text string"
MIT = next(
    template.text
    for template in TEMPLATES
    if template.text.startswith("Permission is hereby")
)
APACHE_HEADER = """/*
 * Copyright 2020 A made-up company. All rights reserved.
 *
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 */
int main() {}
"""


def best_cosine_by_hand(line: str) -> float:
    index = licences.index_templates(TEMPLATES, licences.THRESHOLD)

    def to_unit_vector(text: str) -> dict[str, float]:
        counts = Counter(regex.findall(r"\p{L}+|\p{N}+(?:\.[1-9])?", text.lower()))
        weights = {
            term: math.sqrt(n) * index.idf.get(term, index.unseen_idf)
            for term, n in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def matches_versions_and_qualifiers(query: dict, candidate: dict) -> bool:
        versions = {term for term in candidate if regex.match("[1-9]", term)}
        return (
            versions <= query.keys()
            and query.keys() & QUALIFIERS == candidate.keys() & QUALIFIERS
        )

    query = to_unit_vector(line)
    candidates = [
        vec
        for vec in (to_unit_vector(template.text) for template in TEMPLATES)
        if matches_versions_and_qualifiers(query, vec)
    ]
    return max(
        (
            sum(query[t] * vec[t] for t in query.keys() & vec)
            for vec in candidates
            if len(query.keys() & vec) >= 3
        ),
        default=0,
    )


def test_pruning_keeps_all_passages_that_reach_the_threshold(spark):
    generator = TextGenerator(17)
    originals = [" ".join(template.text.split()) for template in TEMPLATES[::3]]
    lines = [
        generator.edited(text, round(edit_rate * text.count(" ")))
        for text in originals
        for edit_rate in (0, 0.15, 0.3, 0.6)
    ]
    expected = {
        str(n): cosine
        for n, cosine in enumerate(map(best_cosine_by_hand, lines))
        if cosine >= licences.THRESHOLD
    }
    matches_df = licences.match_licences(
        create_small_df(
            spark, [(str(n), line) for n, line in enumerate(lines)], FILES_SCHEMA
        )
    )
    assert dict(matches_df.select("path", "similarity").collect()) == pytest.approx(
        expected
    )
    assert len(originals) < len(expected) < len(lines) - len(originals)
    assert is_native(matches_df)


def test_each_template_matches_its_own_licence(spark):
    files = create_small_df(
        spark,
        [(f"{n}", template.text) for n, template in enumerate(TEMPLATES)],
        FILES_SCHEMA,
    )
    actual = dict(licences.match_licences(files).select("path", "licence").collect())
    assert actual == {str(n): template.licence for n, template in enumerate(TEMPLATES)}


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_inline_notice_takes_precedence_over_nearest_licence_file(
    spark, broadcast_bytes
):
    prose = TextGenerator(18).prose(50_000)
    cases = [
        ("a/LICENSE", f"Copyright somebody\n\n{MIT}", "MIT", None),
        ("a/x.c", APACHE_HEADER, "Apache-2.0", None),
        ("a/x.c", APACHE_HEADER, "Apache-2.0", None),
        ("a/y.txt", "Mit der Zeit.\nMit.\nthe of the and", "MIT", "a/LICENSE"),
        ("a/long.txt", f"{prose}\nAll rights reserved.", RESERVED, None),
        (
            "a/b/COPYING.md",
            "This work is licensed under the GNU General Public Licence, version 3.",
            "GPL-3.0",
            None,
        ),
        ("a/b/c/LICENSE", "Ask us first.", UNKNOWN, None),
        ("a/b/c/d/deep.txt", None, UNKNOWN, "a/b/c/LICENSE"),
        ("a/b/f/g/deep.txt", None, "GPL-3.0", "a/b/COPYING.md"),
        ("a/bc/z.txt", "", "MIT", "a/LICENSE"),
        ("a/e/license.py", "Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", None),
        ("a/e/other.py", "pass", "MIT", "a/LICENSE"),
        ("/root/LICENSE-MIT", "SPDX-License-Identifier: MIT", "MIT", None),
        ("/root//file", "x", "MIT", "/root/LICENSE-MIT"),
        (None, APACHE_HEADER, None, None),
        *((f"ab/{n}", text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    files = with_clashing_columns(
        create_small_df(spark, [case[:2] for case in cases], FILES_SCHEMA),
        "licence",
        "directory",
        "file",
    )
    scanned = licences.scan_licences(files, broadcast_bytes=broadcast_bytes)
    actual = scanned.select("path", "licence", "inherited_from", "directory").collect()
    assert Counter(map(tuple, actual)) == Counter(
        (path, licence, origin, "extra") for path, _, licence, origin in cases
    )
    assert is_native(scanned)


def test_root_licence_applies_to_all_files_and_empty_input_returns_no_rows(spark):
    files = create_small_df(
        spark, [("LICENSE.txt", MIT), ("top", "x"), ("a/b/c", "y")], FILES_SCHEMA
    )
    assert {row.licence for row in licences.scan_licences(files).collect()} == {"MIT"}
    assert licences.scan_licences(files.limit(0)).collect() == []


def test_licence_files_match_on_full_text_and_notices_on_version_and_qualifiers(spark):
    texts = dict(FULL_TEXTS)
    # The copyright holder, extra clause and retitled licence are fictional.
    extra_clause = (
        "The above does not grant you the right to sell the software. "
        + TextGenerator(19).prose(150)
    )
    files = [
        (f"Copyright (c) 2031 A. Person\n\n{' '.join(text.split())}", name)
        for name, text in FULL_TEXTS
    ] + [
        (texts["Apache-2.0"].partition("APPENDIX")[0], "Apache-2.0"),
        (texts["GPL-2.0"].partition("END OF TERMS")[0], "GPL-2.0"),
        (
            regex.sub(
                "(?i)the copyright holders?", "Example Ltd", texts["BSD-3-Clause"]
            ),
            "BSD-3-Clause",
        ),
        (
            texts["GPL-3.0"].replace(
                "Version 3, 29 June 2007", "Version 4, 1 May 2040"
            ),
            UNKNOWN,
        ),
        (f"{texts['MIT']}\n\n{extra_clause}", UNKNOWN),
        (f"{texts['MIT']}\n\n{texts['BSD-2-Clause']}", UNKNOWN),
        (None, UNKNOWN),
    ]
    notices = [
        ("Licensed under CC BY-ND 4.0.", "CC-BY-ND-4.0"),
        ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
        (
            "Released under the GNU Lesser General Public License, version 2.1.",
            "LGPL-2.1",
        ),
        ("Released under the GNU Affero General Public License, version 2.", None),
        ("Released under the Apache License, Version 1.1.", None),
        ("This work is not licensed under the MIT License.", None),
    ]
    cases = {f"{n}/LICENSE": case for n, case in enumerate(files)} | {
        f"{n}.c": case for n, case in enumerate(notices)
    }
    scanned = licences.scan_licences(
        create_small_df(
            spark, [(path, text) for path, (text, _) in cases.items()], FILES_SCHEMA
        )
    )
    assert dict(scanned.select("path", "licence").collect()) == {
        path: name for path, (_, name) in cases.items()
    }
