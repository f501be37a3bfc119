"""Small synthetic corpora for the tests."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.session import create_local_dataframe
from tests.compare import assert_same_rows, table_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "  Two   Words  ",
    "naïve CAFÉ 東京都に住む 🜁🙂 ΟΔΟΣ İx J̌ é     �",
    "nul\x00inside \x1c\x85 ▁marked▁▁ text ▁",
    "<s> </s> <unk> <0x41> <|endoftext|> <|ENDOFTEXT|> a<|startoftext|>b | || a|b",
    "It's 2024, they'll pay $1,234.50!!\r\n\r\n});\r",
]


def random_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    texts = list(texts)
    return create_local_dataframe(
        spark,
        zip(ids or range(len(texts)), texts, strict=True),
        "doc_id bigint, text string",
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, an unhashable map column, and a column whose name needs escaping."""
    edge_case_cols = {"a.b`c": F.lit(1), "tags": F.create_map(F.lit("k"), F.lit("v"))}
    return df.withColumns({**{name: F.lit("own") for name in names}, **edge_case_cols})


def spaced_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def plain_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def read_sample_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def assert_matches_statement(result_df: DataFrame, folder: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(table_rows(actual), table_rows(expected))
