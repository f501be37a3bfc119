"""Task-local operations on word shingles: MinHash signatures, Bayesian candidate pruning and exact Jaccard similarity.

Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle width, including an
empty one, produces a single shingle.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from loanbook.llm.ragged import lengths_to_offsets, concat_ranges, mix64
from loanbook.llm.words import TokenizedTexts, hash_words, split_words

# Number of signature values compared per pruning step.
_HASHES_PER_STEP = 32
# Cells per chunk of the incidence matrix that is multiplied to count shared shingles.
_MATRIX_CELLS = 1 << 22


def minhash_signatures(texts: list[bytes], width: int, hashes: int) -> np.ndarray:
    """Compute each text's MinHash signature, with one 16-bit value for each of ``hashes`` hash functions."""
    words = split_words(texts)
    word_ids, starts, counts = _pad_word_ids(words, width)
    word_hashes = np.append(np.uint64(0), hash_words(words.vocabulary))[word_ids]
    multipliers = mix64(np.arange(width + hashes)) | 1
    shingles = mix64(
        sum(word_hashes[starts + i] * multipliers[i] for i in range(width))
    )
    offsets = lengths_to_offsets(counts)[:-1]
    buffer = np.empty_like(shingles)
    minima = [
        np.minimum.reduceat(np.multiply(shingles, factor, out=buffer), offsets)
        for factor in multipliers[width:]
    ]
    return mix64(np.stack(minima, axis=1)).astype("<u2")


def min_matches_by_step(
    hashes: int, threshold: float, tolerance: float
) -> dict[int, int]:
    """Map the number of hashes compared after each step to the minimum matches needed to keep a candidate pair.

    With a uniform prior, m matches out of n give the similarity a Beta(m + 1, n - m + 1) posterior. Its mass above the
    threshold equals the Binomial(n + 1, threshold) CDF at m, and must be at least ``tolerance``.
    """

    def find_min_matches(compared: int) -> int:
        trials, posterior = compared + 1, 0.0
        for matches in range(compared):
            posterior += (
                math.comb(trials, matches)
                * threshold**matches
                * (1 - threshold) ** (trials - matches)
            )
            if posterior >= tolerance:
                return matches
        return compared

    return {
        n: find_min_matches(n)
        for n in [*range(_HASHES_PER_STEP, hashes, _HASHES_PER_STEP), hashes]
    }


def prune_candidate_pairs(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray, needed: dict[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs that pass incremental signature comparison (Satuluri and Parthasarathy, 2012)."""
    matches, start = np.zeros(len(left), np.int64), 0
    for end, min_matches in needed.items():
        matches = matches + np.count_nonzero(
            signatures[left, start:end] == signatures[right, start:end], axis=1
        )
        is_candidate = matches >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
        start = end
    return left, right


def jaccard_similarities(
    texts: list[bytes], width: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity matrix between the texts indexed by ``left`` and ``right``."""
    word_ids, starts, counts = _pad_word_ids(split_words(texts), width)
    shingles = word_ids[starts]
    bits_per_word = int(word_ids.max()).bit_length()
    for i in range(1, width):
        if int(shingles.max()).bit_length() + bits_per_word > 63:
            shingles = pd.factorize(shingles)[0]
        shingles = shingles << bits_per_word | word_ids[starts + i]

    postings = np.sort(
        pd.factorize(shingles)[0] << 32 | np.repeat(np.arange(len(texts)), counts)
    )
    shingles, text_ids = np.divmod(
        postings[np.append(True, postings[1:] != postings[:-1])], 1 << 32
    )
    sizes = np.bincount(text_ids)
    is_shared = np.bincount(shingles) > 1
    columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
    text_ids = text_ids[is_shared[shingles]]

    overlap = np.zeros((len(left), len(right)))
    chunk_size = max(1, _MATRIX_CELLS // len(texts))
    for chunk_start in range(0, np.count_nonzero(is_shared), chunk_size):
        chunk = slice(
            *np.searchsorted(columns, [chunk_start, chunk_start + chunk_size])
        )
        incidence = np.zeros(
            (len(texts), columns[chunk][-1] - chunk_start + 1), np.float32
        )
        incidence[text_ids[chunk], columns[chunk] - chunk_start] = 1
        overlap += incidence[left] @ incidence[right].T
    return np.where(
        left[:, np.newaxis] == right,
        1.0,
        overlap / (sizes[left, np.newaxis] + sizes[right] - overlap),
    )


def _pad_word_ids(
    words: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one-based word ids with short texts zero-padded, shingle start offsets, and shingle counts per text."""
    counts = np.maximum(words.counts - width + 1, 1)
    offsets = lengths_to_offsets(counts + width - 1)
    word_ids = np.zeros(offsets[-1], np.int64)
    word_ids[concat_ranges(offsets[:-1], words.counts)] = words.ids + 1
    return word_ids, concat_ranges(offsets[:-1], counts), counts
