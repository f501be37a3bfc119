"""Detect benchmark contamination in training documents using one FM-index per document shard."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.fm_index import FMIndex
from loanbook.llm.frames import map_texts, temp_column_name, expand_struct
from loanbook.llm.ragged import to_list_array, lengths_to_offsets, concat_ranges
from loanbook.llm.words import (
    NOT_ALPHANUMERIC,
    PIECE_BYTES,
    TokenizedTexts,
    as_bytes,
    split_words,
)
from loanbook.storage.scratch import materialize

_SPAN_FIELDS = ["first_word", "end_word", "start", "end"]
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: bigint' for name in _SPAN_FIELDS)}>>"
_RESULT_SCHEMA = f"n_words bigint, spans {_SPANS_TYPE}, items array<string>"

# In the index, a single gap symbol separates runs of benchmark words. Word symbols start at _FIRST_WORD.
_GAP, _FIRST_WORD = 1, 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = PIECE_BYTES,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Annotate each row with the overlap between its full ``text`` and the benchmark items (``item_id``, ``text``).

    A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
    The search phrases are each item's n-grams of ``window`` words, or the entire item if it is shorter.

    - ``n_words``: total word count; ``n_hit``: words covered by a match; ``contaminated``: whether there is a match.
    - ``spans``: the matches, merged when overlapping or adjacent, as half-open ranges of words (``first_word``,
      ``end_word``) and of UTF-8 bytes (``start``, ``end``).
    - ``items``: distinct ids of the matched items, as sorted strings. Items with a null id match but are not listed.

    The documents are not shuffled: each task indexes ``shard_bytes`` of them at a time. The benchmark is sent to all
    tasks in blocks of about ``block_bytes``, with one pass over the documents per block. Null and empty texts in
    either input have no words. All rows are preserved, including duplicates, and the five output columns overwrite
    any existing columns with the same names.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    num_blocks = max(
        1,
        math.ceil(
            (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes
        ),
    )

    def search_block(block: int) -> Column:
        index = PhraseIndex(
            items.where(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
            ).toArrow(),
            window,
        )
        return map_texts(index.search, _RESULT_SCHEMA, shard_bytes)

    result_df = expand_struct(docs, search_block(0))
    temp_col = temp_column_name()
    for block in range(1, num_blocks):
        spans = _merge_spans(F.concat("spans", F.col(temp_col).spans))
        merged_cols = {
            "spans": spans,
            "items": F.array_union("items", F.col(temp_col)["items"]),
        }
        result_df = (
            materialize(result_df)
            .withColumn(temp_col, search_block(block))
            .withColumns(merged_cols)
            .drop(temp_col)
        )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return result_df.withColumns(
        {
            "items": F.array_sort("items"),
            "n_hit": n_hit,
            "contaminated": F.size("spans") > 0,
        }
    )


def text_without_spans() -> Column:
    """Return ``text`` with the ``spans`` from `find_contamination` removed. Nulls are preserved."""
    content = F.col("text").cast("binary")
    spans = F.col("spans")
    starts = F.array_prepend(spans["end"], F.lit(0).cast("bigint"))
    ends = F.array_append(spans["start"], F.octet_length("text").cast("bigint"))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )
    return F.when(content.isNotNull(), F.array_join(segments, ""))


class PhraseIndex:
    """Maps distinct benchmark phrases, stored as rows of symbols, to the items that contain them."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = split_words(as_bytes(items["text"]), NOT_ALPHANUMERIC)
        phrases_per_item = np.where(
            words.counts > 0, np.maximum(words.counts - window + 1, 1), 0
        )
        item_indices = np.repeat(np.arange(words.texts), phrases_per_item)
        starts = concat_ranges(words.bounds[:-1], phrases_per_item)
        lengths = np.minimum(words.counts, window)[item_indices]
        symbols = np.zeros((len(starts), window), np.int32)
        for column in range(window):
            symbols[lengths > column, column] = (
                words.ids[starts[lengths > column] + column] + _FIRST_WORD
            )

        self._vocabulary = words.vocabulary
        self._symbols, phrase_indices, counts = np.unique(
            symbols, axis=0, return_inverse=True, return_counts=True
        )
        self._lengths = np.count_nonzero(self._symbols, axis=1)
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        self._item_ids = encoded_ids.dictionary
        self._items = encoded_ids.indices.fill_null(-1).to_numpy()[
            item_indices[np.argsort(phrase_indices.ravel())]
        ]
        self._item_bounds = lengths_to_offsets(counts)
        self._shortest_with = np.full(len(words.vocabulary), window)
        np.minimum.at(
            self._shortest_with, words.ids, np.repeat(words.counts, words.counts)
        )

    def search(self, shard: list[bytes]) -> dict[str, np.ndarray | pa.Array]:
        """Index a shard and return the word count, merged spans and matched item ids for each text."""
        words = split_words(shard, NOT_ALPHANUMERIC)
        symbols, word_positions = self._indexable(words)
        phrase_indices, match_positions = FMIndex(symbols).find(self._symbols)
        starts = word_positions[match_positions]
        spans = _build_spans(words, starts, starts + self._lengths[phrase_indices])
        return {
            "n_words": words.counts,
            "spans": spans,
            "items": self._items_found(words, starts, phrase_indices),
        }

    def _indexable(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Encode the shard as symbols and return them with their original word positions.

        A match must lie within one text, in a run of benchmark words at least as long as the shortest phrase using
        any of those words. Everything else collapses to a gap symbol, keeping the index small without losing matches.
        """
        vocab_ids = words.numbered_by(self._vocabulary)
        is_run_start = np.append(True, vocab_ids < 0)
        is_run_start[words.bounds] = True
        positions = np.flatnonzero(vocab_ids >= 0)
        run_starts = np.flatnonzero(is_run_start[positions])
        run_lengths = np.diff(run_starts, append=len(positions))
        is_long_enough = run_lengths >= np.minimum.reduceat(
            self._shortest_with[vocab_ids[positions]], run_starts
        )
        positions = positions[np.repeat(is_long_enough, run_lengths)]
        gaps = np.flatnonzero(is_run_start[positions])
        return np.insert(vocab_ids[positions] + _FIRST_WORD, gaps, _GAP), np.insert(
            positions, gaps, -1
        )

    def _items_found(
        self, words: TokenizedTexts, starts: np.ndarray, phrase_indices: np.ndarray
    ) -> pa.ListArray:
        text_indices, phrase_indices = np.divmod(
            np.unique(words.text_of(starts) << 32 | phrase_indices), 1 << 32
        )
        counts = (
            self._item_bounds[phrase_indices + 1] - self._item_bounds[phrase_indices]
        )
        text_indices = np.repeat(text_indices, counts)
        item_indices = self._items[
            concat_ranges(self._item_bounds[phrase_indices], counts)
        ]
        text_indices, item_indices = np.divmod(
            np.unique((text_indices << 32 | item_indices)[item_indices >= 0]), 1 << 32
        )
        return to_list_array(
            self._item_ids.take(item_indices), text_indices, words.texts
        )


def _build_spans(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Merge overlapping or adjacent word ranges into a list of spans for each text."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    text_indices = words.text_of(starts)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > max_ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]
    text_indices = text_indices[is_span_start]
    fields = [
        starts - words.bounds[text_indices],
        ends - words.bounds[text_indices],
        *words.byte_span(starts, ends - 1),
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, _SPAN_FIELDS), text_indices, words.texts
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans from different benchmark blocks."""

    def merge_or_append(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end_word", F.greatest(last.end_word, span.end_word))
        extended = extended.withField("end", F.greatest(last.end, span.end))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(span.first_word <= last.end_word, merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(
        F.array_sort(spans), F.array().cast(_SPANS_TYPE), merge_or_append
    )
