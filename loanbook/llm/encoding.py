"""Encode text as token ids using a ``tokenizers`` file, caching per word when that gives identical output."""

from __future__ import annotations

from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from loanbook.llm.ragged import lengths_to_offsets
from loanbook.llm.words import WordCache, split_words

_PROBE_TEXT = " It's  one\ttwo,\n\n3 4\v. .\f\rnaïve ́ 東 京 "
# Tokenizer call overhead exceeds the cost of encoding a word, so words are batched and joined with this separator.
_SEPARATOR = "|"
_WORDS_PER_CALL = 128
_WORD_END = -1


class Encoder:
    """Encodes full texts, matching ``tokenizers`` output without added special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer_json = tokenizer_json
        self._end_id = end_id

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Return the token ids of each text, with ``end_id`` appended."""
        if self._ignores_white_space:
            words = split_words(texts, lower=False)
            ids_by_word = self._memo(words.vocabulary).take(words.ids)
            ids, offsets = (
                ids_by_word.values.to_numpy(),
                ids_by_word.offsets.to_numpy()[words.bounds],
            )
        else:
            ids_by_text = [
                np.array(self._ids(text.decode(errors="replace")), np.int32)
                for text in texts
            ]
            ids, offsets = np.concatenate(ids_by_text), lengths_to_offsets(
                [len(ids) for ids in ids_by_text]
            )
        ids_with_eos = np.insert(ids, offsets[1:], self._end_id)
        return pa.ListArray.from_arrays(
            (offsets + np.arange(len(offsets))).astype(np.int32), ids_with_eos
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ignores_white_space(self) -> bool:
        """Whether the tokenizer treats whitespace only as a delimiter, so words can be encoded independently."""
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        return (
            all(content.split() == [content] for content in added_tokens)
            and len(self._ids(_SEPARATOR)) == 1
            and self._ids(_PROBE_TEXT)
            == [*chain.from_iterable(map(self._ids, _PROBE_TEXT.split()))]
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, vocabulary: pa.Array) -> pa.ListArray:
        [separator_id] = self._ids(_SEPARATOR)
        batches = [np.empty(0, np.int32)]
        for start in range(0, len(vocabulary), _WORDS_PER_CALL):
            words = vocabulary.slice(start, _WORDS_PER_CALL).to_numpy(
                zero_copy_only=False
            )
            joined = f" {_SEPARATOR} ".encode().join([*words, b""])
            ids = np.array(self._ids(joined.decode(errors="replace")), np.int32)
            ids[ids == separator_id] = _WORD_END
            if np.count_nonzero(ids == _WORD_END) != len(words):
                # A word contains the separator token, so fall back to encoding each word separately.
                ids_by_word = (
                    [*self._ids(word.decode(errors="replace")), _WORD_END]
                    for word in words
                )
                ids = np.fromiter(chain.from_iterable(ids_by_word), np.int32)
            batches.append(ids)
        ids = np.concatenate(batches)
        lengths = np.diff(np.flatnonzero(ids == _WORD_END), prepend=-1) - 1
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), ids[ids != _WORD_END]
        )
