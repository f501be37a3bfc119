"""An FM-index over integer symbols (Ferragina and Manzini, 2000) with vectorized phrase search."""

from __future__ import annotations

import numpy as np

from loanbook.llm.ragged import lengths_to_offsets, concat_ranges


class FMIndex:
    """Indexes a sequence of positive symbols, storing only its Burrows-Wheeler transform and a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16) -> None:
        text = np.append(symbols, 0)
        suffixes = suffix_array(text)
        self._transform = WaveletTree(text[suffixes - 1])
        is_sampled = suffixes % sample_every == 0
        self._sampled = RankedBits(is_sampled)
        self._samples = suffixes[is_sampled]
        self._length = len(text)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and position of every match. Each row of ``phrases`` is one zero-padded phrase."""
        phrase_indices, low, high = self._search_backwards(phrases)
        return np.repeat(phrase_indices, high - low), self._locate(
            concat_ranges(low, high - low)
        )

    def _search_backwards(
        self, phrases: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of matching phrases and the suffix array range of each."""
        active = np.arange(len(phrases))
        ranges = np.repeat([[0], [self._length]], len(phrases), axis=1)
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[active, column]
            not_padding = symbols > 0
            ranges[:, not_padding] = self._transform.sorted_rank(
                symbols[not_padding], ranges[:, not_padding]
            )
            has_match = ranges[0] < ranges[1]
            active = active[has_match]
            ranges = ranges[:, has_match]
        return active, *ranges

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Convert suffix array rows to text positions by applying LF-mapping until each reaches a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_place(rows[~is_sampled])
            steps = steps + 1
        return positions


class RankedBits:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level (the wavelet matrix of Claude and Navarro, 2012).

    It branches on the least significant bit first, so its leaves are the symbols in stable sorted order. A position's
    leaf index is the number of smaller symbols plus its rank among equal ones, which is one LF-mapping step.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            self._levels.append(RankedBits(bits))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all smaller symbols plus equal ones before each position. Symbols too wide for the tree return 0."""
        for level, bits in enumerate(self._levels):
            positions = self._descend(bits, positions, symbols >> level & 1)
        return np.where(symbols >> len(self._levels), 0, positions)

    def sorted_place(self, positions: np.ndarray) -> np.ndarray:
        """Return the `sorted_rank` of the symbol stored at each position."""
        for bits in self._levels:
            positions = self._descend(bits, positions, bits.at(positions))
        return positions

    @staticmethod
    def _descend(
        bits: RankedBits, positions: np.ndarray, go_right: np.ndarray
    ) -> np.ndarray:
        ones = bits.rank(positions)
        return np.where(go_right, bits.zeros + ones, positions - ones)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties. The text must end in a unique smallest symbol."""
    order = np.argsort(text)
    keys = text[order]
    tied = np.arange(len(text))
    rank = np.empty(len(text), np.int64)
    prefix_length = 1
    while True:
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[order[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        if not len(tied):
            return order
        suffixes = order[tied]
        keys = rank[suffixes] * len(text) + rank[suffixes + prefix_length]
        key_order = np.argsort(keys)
        order[tied], keys, prefix_length = (
            suffixes[key_order],
            keys[key_order],
            2 * prefix_length,
        )
