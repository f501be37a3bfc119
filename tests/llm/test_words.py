"""Tests for executor-side word splitting against a pure Python reference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from loanbook.llm.words import (
    NOT_ALPHANUMERIC,
    WordCache,
    hash_words,
    pieces,
    split_words,
)
from tests.llm.corpora import plain_words, spaced_words


@settings(deadline=None)
@given(st.lists(st.text("aB É\t\n,\x00\x1c", max_size=12), max_size=6))
def test_words_and_byte_spans_match_python_reference(texts):
    encoded = [text.encode() for text in texts]
    for words, reference_split in (
        (split_words(encoded), spaced_words),
        (split_words(encoded, NOT_ALPHANUMERIC), plain_words),
    ):
        expected = [word for text in texts for word in reference_split(text)]
        assert words.vocabulary.take(words.ids).to_pylist() == expected
        assert words.counts.tolist() == [len(reference_split(text)) for text in texts]
        positions = np.arange(len(words.ids))
        spans = zip(
            words.text_of(positions),
            *words.byte_span(positions, positions),
            strict=True,
        )
        assert [
            encoded[text_index][start:end].lower() for text_index, start, end in spans
        ] == expected


def test_batching_keeps_texts_intact_and_in_order():
    texts = ["a" * 3_000, None, "b" * 700, "", "c" * 900]
    batches = list(pieces(pa.array(texts), 1_000))
    assert len(batches) > 1 and sum(batches, []) == [
        (text or "").encode() for text in texts
    ]
    assert not list(pieces(pa.array([], pa.string())))


def test_word_hash_is_independent_of_vocabulary():
    first_hashes, second_hashes = (
        hash_words(split_words([text]).vocabulary)
        for text in (b"ab ba a ab\0", b"x ba")
    )
    assert len(set(first_hashes)) == 4 and first_hashes[1] == second_hashes[1]


def test_word_cache_avoids_recomputation_and_stays_correct_when_full():
    for capacity, expected_misses in (
        (1_000, [b"a", b"bb", b"ccc"]),
        (0, [b"a", b"bb", b"ccc", b"a"]),
    ):
        misses = []
        cache = WordCache(
            lambda words, misses=misses: misses.extend(words.to_pylist())
            or pc.binary_length(words),
            capacity,
        )
        assert cache(split_words([b"a bb"]).vocabulary).to_pylist() == [1, 2]
        assert cache(split_words([b"ccc a"]).vocabulary).to_pylist() == [3, 1]
        assert misses == expected_misses
