"""Tests for exact top-k search against a brute-force sort of all scores."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.errors import PythonException

from loanbook.llm.queries import nearest_embeddings
from loanbook.llm.statements import NEAREST_EMBEDDINGS
from loanbook.llm.top_k import quantize, top_inner_products
from loanbook.session import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import assert_matches_statement, with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        neg_scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], start=1)
        ]
    return rows


@pytest.mark.parametrize(
    ("largest", "slices", "block_values"),
    [(2, 3, 50), (1_000, 2, 10_000), (2**29, 7, 10_000)],
)
def test_matches_brute_force_with_ties_duplicate_vectors_and_large_scores(
    spark, largest, slices, block_values
):
    rng = random.Random(largest)
    vectors = [
        [rng.choice([-1, 1]) * (largest - rng.randrange(3)) for _ in range(5)]
        for _ in range(9_000)
    ]
    rows = [
        (vec_id, vectors[vec_id if vec_id % 3 else 0]) for vec_id in range(len(vectors))
    ]
    candidates_df = create_local_dataframe(spark, rows, VECTORS_SCHEMA).repartition(2)
    top_k_df = top_inner_products(
        candidates_df.where("vec_id < 20"), candidates_df, 7, slices, block_values
    )
    assert_same_rows(top_k_df, brute_force_top_k(rows[:20], rows, 7))


def test_handles_fewer_than_k_rows_and_negative_ragged_duplicate_or_null_vectors(spark):
    valid_rows = [(1, [5, 5]), (2, [-1, -2, 9]), (3, [-3]), (4, []), (3, [-3])]
    df = with_conflicting_columns(
        create_local_dataframe(
            spark,
            [*valid_rows, (None, [1, 1]), (5, None), (6, [1, None])],
            VECTORS_SCHEMA,
        ),
        "offset",
    )
    assert_same_rows(
        top_inner_products(df, df), brute_force_top_k(valid_rows[:4], valid_rows, 10)
    )
    assert not top_inner_products(df, df.limit(0)).collect()
    assert not top_inner_products(df.limit(0), df).collect()


def test_raises_when_scores_could_overflow(spark):
    df = create_local_dataframe(spark, [(1, [1]), (2, [2**40])], VECTORS_SCHEMA)
    with pytest.raises(PythonException, match="too long"):
        top_inner_products(df.where("vec_id = 1"), df)


def test_quantize_rounds_down_and_drops_invalid_embeddings(spark):
    rows = [
        (1, [0.5, -0.0001]),
        (2, None),
        (3, [1.0, None]),
        (4, [math.nan]),
        (5, [-math.inf]),
    ]
    assert quantize(
        create_local_dataframe(spark, rows, "vec_id bigint, embedding array<float>")
    ).collect() == [(1, [512, -1])]


def test_nearest_embeddings_matches_sql_on_sample_data(spark, large_folder):
    assert_matches_statement(
        nearest_embeddings(spark, large_folder), large_folder, NEAREST_EMBEDDINGS
    )
