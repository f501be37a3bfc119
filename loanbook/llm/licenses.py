"""License detection: find license texts and notices in documents, with the location and coverage of each match."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.frames import map_texts, expand_struct
from loanbook.llm.license_texts import LICENSE_TEMPLATES
from loanbook.llm.patience import align
from loanbook.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, split_words

_RESULT_SCHEMA = "matches array<struct<license: string, coverage: double, start: bigint, end: bigint>>"


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    min_coverage: float = 0.8,
    exact_below: int = 20,
    max_stretch: float = 1.25,
) -> DataFrame:
    """Scan each row's full ``text`` and add its template ``matches`` and their sorted, distinct ``licenses``.

    Each license is detected by its templates and its ``SPDX-License-Identifier`` tag, ignoring case, punctuation and
    line breaks. A match contains the ``license``, the ``coverage`` (the fraction of template words matched in order by
    patience alignment) and its ``start`` and ``end`` as UTF-8 byte offsets. It must reach ``min_coverage`` within a
    window of ``max_stretch`` times the template's length. Templates with fewer than ``exact_below`` words require
    full coverage. Overlaps are resolved by the highest count of matched minus missing words, then by license name.

    No shuffle is required. Null and empty texts have no matches. All rows are preserved, including duplicates, and
    existing ``matches`` and ``licenses`` columns are overwritten.
    """
    scanner = LicenseScanner(templates, min_coverage, exact_below, max_stretch)
    scanned = expand_struct(docs, map_texts(scanner.scan, _RESULT_SCHEMA))
    return scanned.withColumn(
        "licenses", F.array_sort(F.array_distinct("matches.license"))
    )


class _Template(NamedTuple):
    license: str
    words: list[int]
    copies: np.ndarray
    needed: int
    width: int


class _Match(NamedTuple):
    template: _Template
    found: int
    first: int
    last: int

    @property
    def precedence(self) -> tuple[int, str, int]:
        return (
            len(self.template.words) - 2 * self.found,
            self.template.license,
            self.first,
        )


class LicenseScanner:
    """Aligns templates with text windows prefiltered by word overlap. The prefilter never drops a match."""

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]],
        min_coverage: float,
        exact_below: int,
        max_stretch: float,
    ) -> None:
        if not 0 < min_coverage <= 1 <= max_stretch:
            raise ValueError("expected 0 < min_coverage <= 1 <= max_stretch")
        entries = [
            (name, text)
            for name in templates
            for text in (*templates[name], f"SPDX-License-Identifier: {name}")
        ]
        words = split_words([text.encode() for _, text in entries], NOT_ALPHANUMERIC)
        self._vocabulary = words.vocabulary
        self._templates = []
        for (name, _), ids in zip(entries, np.split(words.ids, words.bounds[1:-1])):
            if not len(ids):
                raise ValueError(f"a template of {name} has no words")
            min_words = (
                len(ids)
                if len(ids) < exact_below
                else int(np.ceil(min_coverage * len(ids) - 1e-9))
            )
            word_counts = np.bincount(ids, minlength=len(words.vocabulary))
            self._templates.append(
                _Template(
                    name,
                    ids.tolist(),
                    word_counts,
                    min_words,
                    int(max_stretch * len(ids)),
                )
            )

    def scan(self, texts: list[bytes]) -> dict[str, list[list[tuple]]]:
        words = split_words(texts, NOT_ALPHANUMERIC)
        word_ids = words.numbered_by(self._vocabulary)
        matches: list[list[_Match]] = [[] for _ in texts]
        for template, text_idx in self._candidates(words, word_ids):
            matches[text_idx] += _find_matches(
                word_ids[words.bounds[text_idx] : words.bounds[text_idx + 1]], template
            )

        def to_record(match: _Match, offset: int) -> tuple:
            start, end = words.byte_span(offset + match.first, offset + match.last)
            return (
                match.template.license,
                match.found / len(match.template.words),
                int(start),
                int(end),
            )

        per_row = zip(matches, words.bounds)
        return {
            "matches": [
                [to_record(match, offset) for match in _remove_overlaps(row)]
                for row, offset in per_row
            ]
        }

    def _candidates(
        self, words: TokenizedTexts, word_ids: np.ndarray
    ) -> Iterator[tuple[_Template, int]]:
        """Yield (template, text index) pairs that share enough words, ignoring word order."""
        positions = np.flatnonzero(word_ids >= 0)
        keys, word_counts = np.unique(
            words.text_of(positions) << 32 | word_ids[positions], return_counts=True
        )
        text_indices, ids = np.divmod(keys, 1 << 32)
        for template in self._templates:
            shared_counts = np.bincount(
                text_indices, np.minimum(word_counts, template.copies[ids])
            )
            for text_idx in np.flatnonzero(shared_counts >= template.needed):
                yield template, text_idx


def _find_matches(word_ids: np.ndarray, template: _Template) -> Iterator[_Match]:
    """Align candidate windows by descending upper bound, skipping those that cannot improve on an overlapping match."""
    upper_bounds = _common_words_by_window(word_ids, template)
    starts = np.flatnonzero(
        (upper_bounds >= template.needed)
        & (word_ids >= 0)
        & (template.copies[word_ids] > 0)
    )
    best_scores = np.zeros(len(word_ids), np.int64)
    for start in starts[np.argsort(-upper_bounds[starts], kind="stable")].tolist():
        if upper_bounds[start] > best_scores[start]:
            pairs = align(
                word_ids[start : start + template.width].tolist(), template.words
            )
            if len(pairs) >= template.needed:
                first = start + pairs[0][0]
                last = start + pairs[-1][0]
                overlapping = slice(max(first - template.needed + 1, 0), last + 1)
                best_scores[overlapping] = np.maximum(
                    best_scores[overlapping], len(pairs)
                )
                yield _Match(template, len(pairs), first, last)


def _common_words_by_window(word_ids: np.ndarray, template: _Template) -> np.ndarray:
    """Count the words each sliding window shares with the template, an upper bound on the alignment length."""
    positions = np.flatnonzero((word_ids >= 0) & (template.copies[word_ids] > 0))
    positions = positions[np.argsort(word_ids[positions], kind="stable")]
    ids = word_ids[positions]
    # A word counts in every window containing it, unless earlier occurrences there already reach the template's count.
    earlier = np.arange(len(ids)) - template.copies[ids]
    surplus_until = np.where(
        (earlier >= 0) & (ids[earlier.clip(0)] == ids), positions[earlier.clip(0)], -1
    )
    increments = np.bincount(
        np.maximum(positions - template.width, surplus_until) + 1,
        minlength=len(word_ids) + 1,
    )
    return np.cumsum(
        increments - np.bincount(positions + 1, minlength=len(word_ids) + 1)
    )[:-1]


def _remove_overlaps(matches: list[_Match]) -> list[_Match]:
    selected, covered_positions = [], set()
    for match in sorted(matches, key=lambda match: match.precedence):
        if covered_positions.isdisjoint(span := range(match.first, match.last + 1)):
            selected.append(match)
            covered_positions.update(span)
    return sorted(selected, key=lambda match: match.first)
