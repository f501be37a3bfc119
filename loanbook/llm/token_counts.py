"""Token counting for a SentencePiece BPE model, using vectorized merges over arrays of pre-tokens."""

from __future__ import annotations

import heapq
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loanbook.llm.frames import map_texts, expand_struct
from loanbook.llm.ragged import lengths_to_offsets
from loanbook.llm.words import WordCache, vocabulary_buffers, split_words

# SentencePiece's whitespace symbol, and a delimiter byte that never occurs in valid UTF-8.
_SPACE = "▁"
_SPLIT_MARKER = b"\xff"
# The vectorized path runs one iteration per merge of its longest sequence, so longer sequences use a heap instead.
_MAX_VECTORIZED_LENGTH = 200
_PROBE_TEXT = (
    "  Unbelievable   tokenisations, 2024:\n\tnaïve 東京 🜁 <s> internationalisation"
)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) for each row's full ``text``.

    Counts match the SentencePiece library, excluding BOS and EOS tokens. No shuffle is required. Null text is
    treated as empty, with zero bytes and zero tokens. All rows are preserved, including duplicates, and existing
    columns with these three names are overwritten.
    """
    counter = TokenCounter(Path(model_path).read_bytes())
    with_counts = expand_struct(
        docs, map_texts(counter.count, "n_bytes bigint, n_tokens bigint")
    )
    return with_counts.withColumn("over_limit", F.col("n_tokens") > limit)


class MergeTable:
    """Lookup table of BPE merge rules and their ranks. The last entry is a sentinel for unmergeable pairs."""

    def __init__(self, piece_to_id: dict[str, int], scores: dict[str, float]) -> None:
        merges = [
            (
                piece_to_id[piece[:split]] << 32 | piece_to_id[piece[split:]],
                piece_id,
                -scores[piece],
            )
            for piece, piece_id in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id
        ]
        keys, merged_ids, costs = zip(*merges, strict=True)
        self._keys = pd.Index(keys, dtype=np.int64)
        self.never = len(merges)
        self.merged = np.array([*merged_ids, 0])
        self.rank = np.append(np.unique(costs, return_inverse=True)[1], self.never)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the table index of each symbol pair, or -1 if it has no merge rule."""
        return self._keys.get_indexer(left << 32 | right)

    @cached_property
    def by_key(self) -> dict[int, tuple[int, int]]:
        return {
            key: (int(self.rank[idx]), int(self.merged[idx]))
            for idx, key in enumerate(self._keys)
        }


def count_bpe_tokens_batch(
    symbols: np.ndarray, lengths: np.ndarray, table: MergeTable
) -> np.ndarray:
    """Return the token count after BPE merging for each sequence in a batch of non-empty sequences.

    Each iteration merges the lowest-ranked pair in every sequence, taking the leftmost on ties. Sequences with
    no mergeable pair are dropped from the working arrays.
    """
    token_counts = lengths.copy()
    active = np.arange(len(lengths))
    symbols = symbols.copy()
    pairs = table.find(symbols, np.roll(symbols, -1))
    pairs[np.cumsum(lengths) - 1] = -1
    while len(active):
        offsets = lengths_to_offsets(lengths)
        best_pairs = np.minimum.reduceat(
            table.rank[pairs] << 32 | np.arange(len(pairs)), offsets[:-1]
        )
        can_merge = best_pairs >> 32 < table.never
        pos = best_pairs[can_merge] & 0xFFFFFFFF
        symbols[pos], pairs[pos] = table.merged[pairs[pos]], -1
        pos_with_next = pos[pos + 2 < offsets[1:][can_merge]]
        pos_with_prev = pos[pos > offsets[:-1][can_merge]]
        pairs[pos_with_next] = table.find(
            symbols[pos_with_next], symbols[pos_with_next + 2]
        )
        pairs[pos_with_prev - 1] = table.find(
            symbols[pos_with_prev - 1], symbols[pos_with_prev]
        )

        keep_mask = np.repeat(can_merge, lengths)
        keep_mask[pos + 1] = False
        symbols = symbols[keep_mask]
        pairs = pairs[keep_mask]
        active = active[can_merge]
        lengths = lengths[can_merge] - 1
        token_counts[active] = lengths
    return token_counts


def count_bpe_tokens_single(symbols: list[int], table: MergeTable) -> int:
    """Count tokens like `count_bpe_tokens_batch` for one long sequence, using a heap in O(n log n) time."""
    end = token_count = len(symbols)
    prev_idx = list(range(-1, end))
    next_idx = list(range(1, end + 1))

    def lookup_merge(left: int) -> tuple[int, int] | None:
        if left < 0 or next_idx[left] == end:
            return None
        return table.by_key.get(symbols[left] << 32 | symbols[next_idx[left]])

    heap = [
        merge[0] << 32 | left for left in range(end) if (merge := lookup_merge(left))
    ]
    heapq.heapify(heap)
    while heap:
        rank, left = divmod(heapq.heappop(heap), 1 << 32)
        merge = lookup_merge(left)
        if merge is None or merge[0] != rank:
            continue
        right = next_idx[left]
        symbols[left], next_idx[left], next_idx[right] = merge[1], next_idx[right], end
        prev_idx[next_idx[left]] = left
        token_count -= 1
        for neighbour in (prev_idx[left], left):
            if merge := lookup_merge(neighbour):
                heapq.heappush(heap, merge[0] << 32 | neighbour)
    return token_count


class TokenCounter:
    """Counts tokens per text, relying on SentencePiece only for normalisation and the model's vocabulary."""

    def __init__(self, model: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        piece_ids = [
            idx
            for idx in range(processor.vocab_size())
            if not any(check(idx) for check in reserved_checks)
        ]
        piece_to_id = {processor.id_to_piece(idx): idx for idx in piece_ids}
        self._table = MergeTable(
            piece_to_id,
            {piece: processor.get_score(idx) for piece, idx in piece_to_id.items()},
        )
        code_point_to_id = {
            ord(piece): idx for piece, idx in piece_to_id.items() if len(piece) == 1
        }
        self._characters = pd.Index(code_point_to_id, dtype=np.int64)
        self._symbols = np.array([*code_point_to_id.values(), processor.unk_id()])
        char_bigrams = {
            ord(left) << 32 | ord(right)
            for piece in piece_to_id
            for left, right in zip(piece, piece[1:])
        }
        self._neighbours = pd.Index(sorted(char_bigrams), dtype=np.int64)

        probe = pa.array([processor.normalize(_PROBE_TEXT).encode()], pa.large_binary())
        spans_words = any(_SPACE in piece.lstrip(_SPACE) for piece in piece_to_id)
        if spans_words or self._count_pre_tokens(probe)[0].as_py() != len(
            processor.encode(_PROBE_TEXT)
        ):
            raise ValueError(
                "expected a BPE model with byte fallback whose pieces do not span words"
            )

    def count(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        pre_tokens = split_words(
            [self._with_cuts(text) for text in texts], _SPLIT_MARKER, lower=False
        )
        offsets = lengths_to_offsets(
            self._memo(pre_tokens.vocabulary).to_numpy()[pre_tokens.ids]
        )
        return {
            "n_bytes": np.array([len(text) for text in texts]),
            "n_tokens": np.diff(offsets[pre_tokens.bounds]),
        }

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._count_pre_tokens)

    def _with_cuts(self, text: bytes) -> bytes:
        """Normalise the text and insert a split marker before each run of spaces, a boundary no piece crosses."""
        space = _SPACE.encode()
        return (
            self._library.normalize(text)
            .replace(space, _SPLIT_MARKER + space)
            .replace(space + _SPLIT_MARKER, space)
        )

    def _count_pre_tokens(self, pre_tokens: pa.LargeBinaryArray) -> pa.Array:
        utf8_bytes, _ = vocabulary_buffers(pre_tokens)
        code_points = np.frombuffer(
            utf8_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        pre_token_starts = lengths_to_offsets(
            pc.utf8_length(pre_tokens.cast(pa.large_string())).to_numpy()
        )[:-1]
        char_indices = self._characters.get_indexer(code_points)
        symbols = self._symbols[char_indices]

        # Split between characters that are not adjacent in any piece and so never merge. This also segments unspaced text.
        is_segment_start = (
            self._neighbours.get_indexer(np.roll(code_points, 1) << 32 | code_points)
            < 0
        )
        is_segment_start[pre_token_starts] = True
        starts = np.flatnonzero(is_segment_start)
        lengths = np.diff(starts, append=len(code_points))
        is_short = lengths <= _MAX_VECTORIZED_LENGTH

        # Byte fallback: an out-of-vocabulary character counts as one symbol, plus one token per additional UTF-8 byte.
        counts = np.where(
            char_indices < 0,
            np.searchsorted([0x80, 0x800, 0x10000], code_points, side="right"),
            0,
        )
        counts[starts[is_short]] += count_bpe_tokens_batch(
            symbols[np.repeat(is_short, lengths)], lengths[is_short], self._table
        )
        for start, length in zip(starts[~is_short], lengths[~is_short], strict=True):
            counts[start] += count_bpe_tokens_single(
                symbols[start : start + length].tolist(), self._table
            )
        return pa.array(np.add.reduceat(counts, pre_token_starts), pa.int32())
