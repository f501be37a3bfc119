"""Tests for license scanning and patience alignment."""

from __future__ import annotations

from itertools import combinations, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from loanbook.llm.license_texts import LICENSE_TEMPLATES
from loanbook.llm.licenses import LicenseScanner, scan_licenses
from loanbook.llm.patience import align, longest_increasing_subsequence
from loanbook.llm.queries import license_scan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)

MIT, BSD_2, BSD_3 = (
    LICENSE_TEMPLATES[name][-1] for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause")
)


@given(st.permutations(range(7)))
def test_longest_increasing_subsequence_matches_brute_force(values):
    increasing = [
        subseq
        for n in range(8)
        for subseq in combinations(values, n)
        if list(subseq) == sorted(subseq)
    ]
    actual = tuple(
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    )
    assert actual in increasing and len(actual) == len(increasing[-1])


@given(st.text("abcde", max_size=20), st.text("abcde", max_size=20))
def test_align_pairs_equal_words_in_order_and_fully_matches_identical_text(
    text, template
):
    pairs = align(text, template)
    assert all(
        text[text_idx] == template[template_idx] for text_idx, template_idx in pairs
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))
    assert len(align(text, text)) == len(text)


def test_align_matches_repeated_words_between_anchors():
    assert align("the cat saw the big dog".split(), "the cat and the dog".split()) == [
        (0, 0),
        (1, 1),
        (3, 3),
        (5, 4),
    ]


@settings(deadline=None)
@given(st.text("abcdx", max_size=30), st.text("abcd", min_size=4, max_size=8))
def test_scan_finds_highest_coverage_window(text, template):
    scanner = LicenseScanner(
        {"L": [" ".join(template)]}, min_coverage=0.7, exact_below=0, max_stretch=1.5
    )
    [matches] = scanner.scan([" ".join(text).encode()])["matches"]
    windows = [
        text[start : start + int(1.5 * len(template))]
        for start in range(len(text))
        if text[start] in template
    ]
    max_coverage = max(
        (len(align(window, template)) / len(template) for window in windows), default=0
    )
    assert max((match[1] for match in matches), default=0) == (
        max_coverage if max_coverage >= 0.7 else 0
    )


def test_detects_verbatim_edited_repeated_and_trailing_licenses(spark):
    edited_text = (
        MIT.replace("any person", "anybody at all").replace("sublicense, ", "").upper()
    )
    cases = {
        f"é {random_text(1, 50)} {MIT} {random_text(2, 50)}": ["MIT"],
        edited_text: ["MIT"],
        MIT[: len(MIT) // 2]: [],
        " ".join(sorted(MIT.split())): [],
        BSD_2: ["BSD-2-Clause"],
        BSD_3: ["BSD-3-Clause"],
        "CC BY-NC 4.0, and for the images CC BY 4.0": ["CC-BY-NC-4.0", "CC-BY-4.0"],
        "All rights reserved. " * 3: ["LicenseRef-All-Rights-Reserved"] * 3,
        f"{random_text(3, 800_000)}\n// SPDX-License-Identifier: GPL-2.0": ["GPL-2.0"],
    }
    rows = (
        scan_licenses(documents(spark, cases)).drop("text").orderBy("doc_id").collect()
    )
    assert [[match.license for match in row.matches] for row in rows] == list(
        cases.values()
    )
    assert [row.licenses for row in rows] == [
        sorted(set(names)) for names in cases.values()
    ]
    exact_match = rows[0].matches[0]
    fuzzy_match = rows[1].matches[0]
    assert exact_match.coverage == 1 and next(iter(cases)).encode()[
        exact_match.start : exact_match.end
    ].decode() == MIT.rstrip(".")
    assert 0.9 < fuzzy_match.coverage < 1


def test_handles_edge_cases_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, "MIT License", "MIT License"]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "matches", "Licenses", "coverage"
    )
    rows = scan_licenses(docs_df).collect()
    assert [(row.licenses, row.coverage) for row in rows] == [([], "own")] * len(
        EDGE_CASE_TEXTS
    ) + [(["MIT"], "own")] * 2
    assert not scan_licenses(documents(spark, [])).collect()


def test_license_scan_matches_notices_in_sample_data(spark, sample_folder):
    notices = {
        "Apache License, Version 2.0": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "MIT License": "MIT",
    }
    expected = {
        row["doc_id"]: ",".join(
            name for notice, name in notices.items() if notice in row["text"]
        )
        for row in read_sample_rows(sample_folder, "documents")
    }
    assert {
        row.doc_id: row.licenses for row in license_scan(spark, sample_folder).collect()
    } == expected
    assert any(expected.values())
