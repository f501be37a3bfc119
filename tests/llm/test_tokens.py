"""Tests for token counts and token files against the reference tokenizer libraries."""

from __future__ import annotations

import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loanbook.llm.encoding import Encoder
from loanbook.llm.queries import stored_tokens, token_counts
from loanbook.llm.token_counts import TokenCounter, count_tokens
from loanbook.llm.token_files import (
    TokenLayout,
    compute_checksums,
    read_tokens,
    write_tokens,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    tokenizer_file,
    with_conflicting_columns,
)

PIECES, WORDS, BYTES = map(
    tokenizer_file, ("piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json")
)
LONG_UNBROKEN_TEXTS = [
    " " * 20_001,
    "a" * 50_001,
    "=-" * 9_000,
    "".join(random.Random(1).choices("etaoinshr", k=100_000)),
]
TEXT_LISTS = st.lists(
    st.text(max_size=40) | st.text(" ▁aeinst'|.\n\r=1é́東", max_size=300),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=PIECES)


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter(Path(PIECES).read_bytes())


@pytest.fixture(scope="module", params=[WORDS, BYTES], ids=["words", "bytes"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    return Encoder(
        Path(request.param).read_text(encoding="utf-8"), 2
    ), Tokenizer.from_file(request.param)


def expected_token_ids(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@settings(deadline=None, max_examples=200)
@given(texts=TEXT_LISTS)
def test_token_counter_matches_sentencepiece(counter, library, texts):
    assert counter.count([text.encode() for text in texts])["n_tokens"].tolist() == [
        *map(len, library.encode(texts))
    ]


def test_count_tokens_handles_edge_case_long_and_duplicate_texts(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *LONG_UNBROKEN_TEXTS,
        random_text(1, 200_000),
        "one",
        "one two",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "n_tokens", "over_limit"
    )
    rows = (
        count_tokens(docs, PIECES, limit=1)
        .select("n_bytes", "n_tokens", "over_limit")
        .collect()
    )
    sizes = [
        (len((text or "").encode()), len(library.encode(text or ""))) for text in texts
    ]
    assert rows == [(n_bytes, n_tokens, n_tokens > 1) for n_bytes, n_tokens in sizes]
    assert not count_tokens(documents(spark, []), PIECES).collect()


def test_token_counts_match_sentencepiece_on_sample_data(spark, sample_folder, library):
    rows_with_counts = [
        (row, len(library.encode(row["text"])))
        for row in read_sample_rows(sample_folder, "documents")
    ]
    expected = [
        (row["doc_id"], len(row["text"].encode()), n_tokens, n_tokens > 4096)
        for row, n_tokens in rows_with_counts
    ]
    assert_same_rows(token_counts(spark, sample_folder), expected)


@settings(deadline=None, max_examples=200)
@given(texts=TEXT_LISTS)
def test_encoder_matches_reference_tokenizer_on_full_texts(encoders, texts):
    encoder, tokenizer = encoders
    assert encoder.encode(
        [text.encode() for text in texts]
    ).to_pylist() == expected_token_ids(tokenizer, texts)


def test_edge_case_long_and_duplicate_texts_round_trip_in_doc_id_order(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, random_text(2, 100_000), "twice", "twice", "no id"]
    doc_ids = [*range(-3, len(texts) - 6), 50, 50, None]
    docs = with_conflicting_columns(
        documents(spark, texts[::-1], doc_ids[::-1]), "file", "ids", "offset"
    )
    write_tokens(docs, str(tmp_path), WORDS, end_id=2, files=3)
    expected = expected_token_ids(Tokenizer.from_file(WORDS), texts)
    lengths = [*map(len, expected)]
    stored_rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    assert stored_rows == list(
        zip(doc_ids, accumulate(lengths, initial=0), lengths, expected)
    )
    doc_ids_by_file = [
        pq.read_table(path)["doc_id"].to_pylist()
        for path in sorted(tmp_path.glob("tokens/*.parquet"))
    ]
    assert len(doc_ids_by_file) == 3 and sum(doc_ids_by_file, []) == doc_ids


def test_empty_token_store_has_no_checksums(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), WORDS, end_id=2)
    assert not compute_checksums(read_tokens(spark, str(tmp_path))).collect()


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_supports_predicate_pushdown_and_column_pruning(
    spark, tmp_path, capsys, encoding, stored_as
):
    texts = [random_text(seed, 200) for seed in range(300)]
    layout = TokenLayout(encoding, row_group_bytes=32 << 10, page_bytes=4 << 10)
    write_tokens(documents(spark, texts), str(tmp_path), WORDS, 2, layout, files=1)
    metadata = pq.read_metadata(next(tmp_path.glob("tokens/*.parquet")))
    doc_id_chunk = metadata.row_group(0).column(0)
    token_ids_chunk = metadata.row_group(0).column(4)
    assert metadata.num_row_groups > 2 and stored_as in token_ids_chunk.encodings
    assert doc_id_chunk.has_column_index and token_ids_chunk.has_offset_index

    filtered_df = read_tokens(spark, str(tmp_path)).where("doc_id = 217")
    assert [row.ids for row in filtered_df.collect()] == expected_token_ids(
        Tokenizer.from_file(WORDS), [texts[217]]
    )
    filtered_df.drop("ids").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,217)" in plan and "ids:array" not in plan


def test_checksums_match_crc32_on_sample_data(spark, sample_folder):
    rows = sorted(
        read_sample_rows(sample_folder, "documents"), key=lambda row: row["doc_id"]
    )
    encoded = expected_token_ids(
        Tokenizer.from_file(WORDS), [row["text"] for row in rows]
    )
    expected = [
        (
            row["doc_id"],
            start,
            len(token_ids),
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        )
        for row, start, token_ids in zip(
            rows, accumulate(map(len, encoded), initial=0), encoded
        )
    ]
    assert_same_rows(stored_tokens(spark, sample_folder), expected)
