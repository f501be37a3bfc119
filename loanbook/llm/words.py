"""Vectorized word tokenization of text batches within a task, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanbook.llm.ragged import lengths_to_offsets, concat_ranges, mix64

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Intermediate arrays take about 20 times the size of the input text, so tasks process it in chunks of this size.
PIECE_BYTES = 4 << 20


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, flattened and dictionary-encoded as indices into a vocabulary."""

    ids: np.ndarray
    vocabulary: pa.LargeBinaryArray
    bounds: np.ndarray
    word_edges: np.ndarray
    text_starts: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def byte_span(
        self, first_word: np.ndarray, last_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the UTF-8 byte offsets, within their text, where each ``first_word`` starts and ``last_word`` ends."""
        text_start = self.text_starts[self.text_of(first_word)]
        return (
            self.word_edges[2 * first_word] - text_start,
            self.word_edges[2 * last_word + 1] - text_start,
        )

    def numbered_by(self, target_vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in ``target_vocabulary``, or -1 if it is missing."""
        return lookup_word_indices(self.vocabulary, target_vocabulary)[self.ids]


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def split_words(
    texts: list[bytes], separators: bytes = WHITE_SPACE, lower: bool = True
) -> TokenizedTexts:
    """Split texts into maximal runs of non-separator bytes. ``lower`` lowercases ASCII letters only."""
    delimiter = separators[:1]
    joined = delimiter.join([b"", *texts, b""])
    is_word_byte = np.frombuffer(
        joined.translate(bytes(code not in separators for code in range(256))), bool
    )
    edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    word_bytes = joined.translate(
        bytes(range(256)).lower() if lower else None, separators
    )
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(edges[1::2] - edges[::2])),
        pa.py_buffer(word_bytes),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(edges) // 2, buffers
    ).dictionary_encode()
    starts = lengths_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    return TokenizedTexts(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        np.searchsorted(edges, starts) // 2,
        edges,
        starts,
    )


def pieces(texts: pa.Array, chunk_bytes: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """Yield the texts in order, in chunks of about ``chunk_bytes`` bytes. Individual texts are never split."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    # Applying a minimum length per text also caps the number of rows in a chunk.
    chunk_starts = np.unique(
        lengths_to_offsets(np.maximum(lengths, 256))[:-1] // chunk_bytes,
        return_index=True,
    )[1]
    for start, count in zip(
        chunk_starts, np.diff(chunk_starts, append=len(texts)), strict=True
    ):
        yield as_bytes(texts.slice(start, count))


def lookup_word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1 if it is missing."""
    return pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy()


def vocabulary_buffers(
    vocabulary: pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all words and the offsets that delimit them."""
    _, offsets_buffer, data_buffer = vocabulary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(vocabulary) + 1, 8 * vocabulary.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_words(vocabulary: pa.LargeBinaryArray) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across tasks."""
    word_bytes, offsets = vocabulary_buffers(vocabulary)
    return mix64(
        np.add.reduceat(
            mix64(concat_ranges(0, np.diff(offsets)) << 8 | word_bytes), offsets[:-1]
        )
    )


class WordCache:
    """Memoizes an expensive per-word function, since most words in a chunk also occur in earlier chunks.

    The cache stops growing at ``max_bytes``, by which point it already holds the frequent words.
    """

    def __init__(
        self, function: Callable[[pa.Array], pa.Array], max_bytes: int = 32 << 20
    ) -> None:
        self._function = function
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._values = function(self._words)

    def __call__(self, vocabulary: pa.LargeBinaryArray) -> pa.Array:
        """Return the function's value for each word in ``vocabulary``. The words must be distinct."""
        # Look up the cached words in the vocabulary, not the reverse, to build the smaller hash table.
        vocab_indices = lookup_word_indices(self._words, vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = vocabulary.take(misses)
        values = pa.concat_arrays([self._values, self._function(new_words)])
        if self._words.nbytes + new_words.nbytes + values.nbytes <= self._max_bytes:
            self._words, self._values = (
                pa.concat_arrays([self._words, new_words]),
                values,
            )
        return values.take(cache_indices)
