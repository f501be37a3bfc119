"""Word sequence alignment using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the index pairs of matching words, strictly increasing in both sequences.

    Words that occur exactly once on each side are anchors. The longest order-preserving chain of anchors is matched,
    then the gaps between them are aligned the same way, since a repeated word is often unique within a gap.
    """
    matches: list[Pair] = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        before, after = gaps.pop()
        anchors = _find_anchors(
            text[before[0] + 1 : after[0]], template[before[1] + 1 : after[1]]
        )
        chain = [
            (before[0] + 1 + i, before[1] + 1 + j)
            for i, j in longest_increasing_subsequence(anchors)
        ]
        if chain:
            matches += chain
            gaps += [
                (a, b)
                for a, b in pairwise([before, *chain, after])
                if b[0] - a[0] > 1 and b[1] - a[1] > 1
            ]
    return sorted(matches)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence with strictly increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int] = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else -1)
        pile_tops[pile : pile + 1] = [index]
    chain = []
    index = pile_tops[-1] if pile_tops else -1
    while index >= 0:
        chain.append(pairs[index])
        index = predecessors[index]
    return chain[::-1]


def _find_anchors(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the index pairs of words that occur exactly once on each side, in text order.

    Falls back to the first occurrences of the rarest shared word.
    """
    text_freq = Counter(text)
    template_freq = Counter(template)
    positions = {
        word: index
        for index, word in enumerate(template)
        if template_freq[word] == text_freq[word] == 1
    }
    if positions:
        return [
            (index, positions[word])
            for index, word in enumerate(text)
            if word in positions
        ]
    shared_words = [word for word in text_freq if word in template_freq]
    if not shared_words:
        return []
    rarest = min(shared_words, key=lambda word: text_freq[word] + template_freq[word])
    return [(text.index(rarest), template.index(rarest))]
