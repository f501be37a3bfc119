"""Tests for the FM-index and benchmark contamination detection, using a sliding-window reference."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanbook.llm.decontamination import find_contamination, text_without_spans
from loanbook.llm.fm_index import FMIndex, suffix_array
from loanbook.llm.queries import benchmark_overlap
from loanbook.llm.statements import BENCHMARK_OVERLAP
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    documents,
    plain_words,
    random_text,
    with_conflicting_columns,
)


def items(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def brute_force_contamination(
    text: str | None, benchmark: list[str | None], window: int
) -> tuple[int, int, list[str]]:
    words = plain_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in enumerate(map(plain_words, benchmark)):
        width = min(window, len(item))
        ngrams = [
            item[offset : offset + width]
            for offset in range(len(item) - width + 1)
            if item
        ]
        for start in range(len(words)):
            if words[start : start + width] in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(str(item_id))
    return len(words), len(hit_positions), sorted(matched_ids)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=150),
    st.lists(st.lists(st.integers(1, 5), min_size=1, max_size=4)),
)
def test_fm_index_finds_all_occurrences(text, patterns):
    terminated = [*text, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )
    padded_patterns = np.array(
        [[*pattern, 0, 0, 0][:4] for pattern in patterns], np.int64
    ).reshape(-1, 4)
    matches = FMIndex(np.array(text, np.int64), sample_every=5).find(padded_patterns)
    expected = [
        (i, pos)
        for i, pattern in enumerate(patterns)
        for pos in range(len(text))
        if text[pos : pos + len(pattern)] == pattern
    ]
    assert sorted(zip(*matches)) == expected


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 600, "block_bytes": 120}], ids=["whole", "in blocks"]
)
def test_contamination_matches_brute_force(spark, sizes):
    benchmark = [
        *(random_text(seed, 3 + seed % 7, vocabulary=5) for seed in range(12)),
        "ONE",
        "naïve cafÉ",
        None,
        "",
        "?!",
    ]
    texts = [
        *(random_text(100 + seed, seed, vocabulary=6) for seed in range(90)),
        *EDGE_CASE_TEXTS,
    ]
    rows = (
        find_contamination(documents(spark, texts), items(spark, benchmark), 4, **sizes)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_words, row.n_hit, row["items"]) for row in rows] == [
        brute_force_contamination(text, benchmark, 4) for text in texts
    ]
    assert (
        all(row.contaminated == (row.n_hit > 0) for row in rows)
        and sum(row.contaminated for row in rows) > 30
    )
    assert all(
        a.end_word < b.first_word
        for row in rows
        for a, b in zip(row.spans, row.spans[1:])
    )


def test_merges_and_removes_spans_within_document_boundaries(spark):
    texts = ["é A b, c d! keep a b c", "x a b", "c d y", None]
    result_df = find_contamination(
        documents(spark, texts).coalesce(1), items(spark, ["a b c d"]), window=3
    )
    rows = result_df.select("spans", text_without_spans().alias("clean")).collect()
    assert [row.spans for row in rows] == [[(1, 5, 3, 11), (6, 9, 18, 23)], [], [], []]
    assert [row.clean for row in rows] == ["é ! keep ", *texts[1:]]


def test_handles_long_texts_duplicates_null_ids_and_empty_inputs(spark):
    passage = random_text(1, 30)
    texts = [f"{random_text(2, 700_000)} {passage}", "ha " * 50_000, passage, passage]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [1, None, 2, 2]), "spans", "items", "n_hit"
    )
    benchmark_df = items(spark, [passage, passage, "ha " * 12], [7, 7, None])
    rows = (
        find_contamination(docs_df, benchmark_df)
        .select("doc_id", "n_hit", "items")
        .collect()
    )
    assert rows == [(1, 30, ["7"]), (None, 50_000, []), (2, 30, ["7"]), (2, 30, ["7"])]
    assert not any(
        row.contaminated
        for row in find_contamination(docs_df, items(spark, [])).drop("text").collect()
    )
    assert not find_contamination(documents(spark, []), benchmark_df).collect()


def test_benchmark_overlap_matches_reference_sql(spark, sample_folder):
    assert_matches_statement(
        benchmark_overlap(spark, sample_folder), sample_folder, BENCHMARK_OVERLAP
    )
