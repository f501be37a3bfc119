"""Tests for minimax sharding against an in-memory search over all key groups."""

from __future__ import annotations

import random
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from loanbook.llm.queries import shard_assignment
from loanbook.llm.sharding import assign_shards
from loanbook.llm.tables import stored_size, text_key
from loanbook.session import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)


def least_capacity(sizes: list[int], num_shards: int) -> int:
    def is_feasible(capacity: int) -> bool:
        shards_used, shard_size = 1, 0
        for size in sizes:
            shards_used, shard_size = (
                (shards_used, shard_size + size)
                if shard_size + size <= capacity
                else (shards_used + 1, size)
            )
        return shards_used <= num_shards

    return bisect_left(range(sum(sizes) + 1), True, lo=max(sizes), key=is_feasible)


def validated_shard_sizes(rows: list[Row]) -> list[int]:
    """Assert that shard and slot numbers are contiguous from zero, then return each shard's size."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert sorted(rows_by_shard) == list(range(len(rows_by_shard)))
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return [
        sum(row.size for row in rows_by_shard[shard]) for shard in sorted(rows_by_shard)
    ]


def collect_shard_assignments(
    spark, rows: list[tuple], num_shards: int, partitions: int = 3
) -> list[Row]:
    df = create_local_dataframe(spark, rows, "key bigint, size bigint").repartition(
        partitions
    )
    return assign_shards(df, num_shards, F.col("key"), F.col("size")).collect()


@pytest.mark.parametrize(
    ("spread", "count", "shards"),
    [(2**63, 30_000, 24), (3_000, 9_000, 7), (9, 40, 5), (9, 9, 1)],
)
def test_minimizes_max_shard_size(spark, spread, count, shards):
    rng = random.Random(count)
    rows = [
        (rng.randrange(-spread, spread), int(10 * rng.paretovariate(2)))
        for _ in range(count)
    ]
    size_by_key = Counter()
    for key, size in rows:
        size_by_key[key] += size
    result = collect_shard_assignments(spark, rows, shards)
    assert len(validated_shard_sizes(result)) == shards and len(result) == count
    assert max(validated_shard_sizes(result)) == least_capacity(
        [size_by_key[key] for key in sorted(size_by_key)], shards
    )
    shards_in_key_order = [
        shard for _, shard in sorted({(row.key, row.shard) for row in result})
    ]
    assert len(shards_in_key_order) == len(
        size_by_key
    ) and shards_in_key_order == sorted(shards_in_key_order)


def test_isolates_hot_key_and_balances_other_shards_regardless_of_partitioning(spark):
    rows = [(key, 10) for key in range(1_001)] + [(400, 10)] * 500
    result = collect_shard_assignments(spark, rows, 6)
    assert validated_shard_sizes(result) == [2_000, 2_000, 5_010, 2_000, 2_000, 2_000]
    assert_same_rows(collect_shard_assignments(spark, rows, 6, partitions=8), result)


def test_handles_nulls_fewer_keys_than_shards_and_empty_input(spark):
    result = collect_shard_assignments(
        spark, [(None, 5), (None, None), (1, -4), (2, 3)], 24
    )
    assert {(row.key, row.shard) for row in result} == {(None, 0), (1, 1), (2, 2)}
    assert not collect_shard_assignments(spark, [], 24)


def test_preserves_input_columns_for_edge_case_long_and_duplicate_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "x" * 2_000_000, "one"]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)),
        "key",
        "row",
        "offset",
        "bucket",
        "shard",
    )
    sharded_df = assign_shards(docs, 3, text_key(), stored_size())
    assert sharded_df.columns == [*docs.columns, "slot"]
    rows = sharded_df.withColumn("size", stored_size()).collect()
    assert 2_000_008 in validated_shard_sizes(rows) and {
        (row.key, row.row, row.offset) for row in rows
    } == {("own",) * 3}
    assert len({(row.text or "", row.shard) for row in rows}) == len(texts) - 2


def test_balances_shards_and_colocates_duplicates_on_sample_data(spark, large_folder):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_rows(large_folder, "documents")
    }
    rows = shard_assignment(spark, large_folder).collect()
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert len(validated_shard_sizes(rows)) == 24 and max(
        validated_shard_sizes(rows)
    ) < 1.1 * min(validated_shard_sizes(rows))
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
