"""Tests for source mixing: check targets against hand-computed values and blocks against their source texts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanbook.llm.mixing import SourceMix, cyclic_weights, permute_index
from loanbook.llm.queries import source_mix
from loanbook.session import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_sample_rows,
    spaced_words,
    with_conflicting_columns,
)

DOCS = "doc_id bigint, source string, text string"
WEIGHTS = "source string, weight double"
SIZES = [
    ("hot", 700),
    *[("hot", 13)] * 100,
    *[("small", 10)] * 5,
    *[(None, 19)] * 50,
    ("unweighted", 1_000),
]
ROWS = [
    (n, source, " ".join(f"{n}:{word}" for word in range(size)))
    for n, (source, size) in enumerate(SIZES)
]


def make_small_mix(spark, num_partitions: int, seed: int = 0) -> SourceMix:
    weights_df = create_local_dataframe(
        spark, [("hot", 1.0), ("small", 2.0), (None, 1.0), ("absent", 9.0)], WEIGHTS
    )
    docs_df = create_local_dataframe(spark, ROWS, DOCS).repartition(num_partitions)
    return SourceMix(docs_df, weights_df, block_words=16, shard_blocks=50, seed=seed)


@pytest.fixture(scope="module")
def mix(spark) -> SourceMix:
    return make_small_mix(spark, 3)


def expected_capped_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3.0 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_permute_index_is_a_permutation_for_any_size(spark):
    indices_df = spark.range(1, 70).select(
        F.col("id").alias("size"), F.explode(F.sequence(F.lit(0), F.col("id") - 1))
    )
    rows = indices_df.select(
        "size",
        "col",
        permute_index(F.col("col"), F.col("size"), F.lit(5)).alias("image"),
    ).collect()
    assert sorted((row.size, row.image) for row in rows) == sorted(
        (row.size, row.col) for row in rows
    )
    assert sum(row.col == row.image for row in rows) < 0.1 * len(rows)


def test_targets_are_capped_redistributed_and_met(mix):
    usage_df = mix.usage()
    by_source_df = usage_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.count("*")
    )
    expected = [
        ("hot", 2_000, 1_925.0, 1_925, 101),
        ("small", 50, 150.0, 150, 5),
        (None, 950, 1_925.0, 1_925, 50),
    ]
    assert_same_rows(by_source_df, [*expected, ("unweighted", 1_000, 0.0, 0, 1)])
    assert all(
        0 <= row.taken / row.size - row.target // row.source_size <= 1
        for row in usage_df.collect()
    )


def test_blocks_fill_contiguous_slots_with_exactly_the_sampled_words(mix):
    blocks = mix.blocks().collect()
    assert sorted((row.shard, row.slot) for row in blocks) == [
        divmod(i, 50) for i in range(len(blocks))
    ]
    assert (
        max(len(row.words) for row in blocks) == 16
        and sum(len(row.words) < 16 for row in blocks) <= 7
    )
    words_per_doc = Counter(
        int(word.split(":")[0]) for row in blocks for word in row.words
    )
    assert words_per_doc == {
        row.doc_id: row.taken for row in mix.usage().collect() if row.taken
    }
    assert max(Counter(word for row in blocks for word in row.words).values()) == 3
    hot_blocks_per_shard = Counter(
        row.shard
        for row in blocks
        if SIZES[int(row.words[0].split(":")[0])][0] == "hot"
    )
    assert len(blocks) == 121 + 12 + 122 and all(
        12 < hot_blocks_per_shard[shard] < 38 for shard in range(5)
    )


def test_mix_depends_on_seed_but_not_partitioning(spark, mix):
    assert_same_rows(make_small_mix(spark, 7).spans(), mix.spans())
    assert set(make_small_mix(spark, 3, seed=1).slots.collect()) != set(
        mix.slots.collect()
    )


def test_preserves_input_columns_for_edge_cases_long_texts_and_duplicates(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 100_000, "same", "same"]
    docs_df = with_conflicting_columns(
        create_local_dataframe(spark, [(None, None, text) for text in texts], DOCS),
        "size",
        "row",
        "key",
        "shard",
    )
    upsampled_mix = SourceMix(docs_df, cyclic_weights(docs_df, (5, 2, 1)), budget=2)
    sizes = [len(spaced_words(text)) for text in texts]
    assert_same_rows(
        upsampled_mix.usage().select("size", "taken"),
        [(size, 2 * size) for size in sizes],
    )
    mixed_df = upsampled_mix.documents()
    assert mixed_df.dtypes == docs_df.dtypes
    assert_same_rows(
        mixed_df.select("text", "size"),
        [(text, "own") for text in texts if spaced_words(text)] * 2,
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "a", None), (2, "b", " ")]], ids=["no rows", "no words"]
)
def test_handles_empty_input_and_blank_texts(spark, rows):
    docs_df = create_local_dataframe(spark, rows, DOCS)
    assert_same_rows(
        SourceMix(docs_df, cyclic_weights(docs_df, (1,))).usage(),
        [(doc_id, 0, 0, 0.0, 0, source) for doc_id, source, _ in rows],
    )


def test_source_mix_meets_targets_on_sample_data(spark, sample_folder):
    sizes = Counter()
    for row in read_sample_rows(sample_folder, "documents"):
        sizes[row["source"]] += len(spaced_words(row["text"]))
    targets = expected_capped_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    )
    by_source_df = (
        source_mix(spark, sample_folder)
        .groupBy("source", "source_size", "target")
        .sum("taken")
    )
    assert_same_rows(
        by_source_df,
        [
            (source, sizes[source], target, round(target))
            for source, target in targets.items()
        ],
    )
