"""Tests for the Jaccard similarity join, using a brute-force all-pairs reference."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanbook.llm.components import connected_components, spanning_stars
from loanbook.llm.jaccard import JaccardJoin
from loanbook.llm.queries import near_duplicate_classes
from loanbook.llm.shingles import (
    min_matches_by_step,
    prune_candidate_pairs,
    minhash_signatures,
    jaccard_similarities,
)
from loanbook.llm.tiles import assign_tiles
from loanbook.session import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    spaced_words,
    with_conflicting_columns,
)


def get_shingles(text: str | None) -> set[tuple]:
    words = spaced_words(text)
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def jaccard(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, set[int]]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_clusters(texts: dict[int, str | None]) -> list[tuple]:
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if jaccard(shingles[a], shingles[b]) >= 0.8
    ]
    components = find_connected_components(texts, edges)
    return [
        (
            node,
            min(components[node]),
            len(components[node]),
            sum(node in edge for edge in edges),
        )
        for node in texts
    ]


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@settings(deadline=None)
@given(st.lists(st.text("aAb  \n", max_size=40), min_size=1, max_size=5))
def test_similarities_are_exact(texts):
    indices = np.arange(len(texts))
    expected = [
        [jaccard(get_shingles(a), get_shingles(b)) for b in texts] for a in texts
    ]
    assert (
        jaccard_similarities(
            [text.encode() for text in texts], 5, indices, indices
        ).tolist()
        == expected
    )


def test_min_matches_is_smallest_count_reaching_posterior_tolerance():
    similarity = (np.arange(100_000) + 0.5) / 100_000
    for num_hashes, min_matches in min_matches_by_step(128, 0.8, 1e-4).items():
        below_min, at_min = (
            similarity**m * (1 - similarity) ** (num_hashes - m)
            for m in (min_matches - 1, min_matches)
        )
        assert (
            below_min[80_000:].sum() / below_min.sum()
            < 1e-4
            <= at_min[80_000:].sum() / at_min.sum()
        )


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    texts = [random_text(seed, 104).split() for seed in range(500)]
    signatures = minhash_signatures(
        [" ".join(words[:size]).encode() for words in texts for size in (104, 84, 34)],
        5,
        128,
    )
    full_text_idx = np.arange(0, 1_500, 3)
    min_matches = min_matches_by_step(128, 0.8, 1e-7)
    assert (
        signatures[full_text_idx] == signatures[full_text_idx + 1]
    ).mean() == pytest.approx(0.8, abs=0.01)
    assert (
        len(
            prune_candidate_pairs(
                signatures, full_text_idx, full_text_idx + 1, min_matches
            )[0]
        )
        == 500
    )
    assert not len(
        prune_candidate_pairs(
            signatures, full_text_idx, full_text_idx + 2, min_matches
        )[0]
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(40), 40)),
        *((199, node) for node in range(100, 199)),
    ]
    edges += [tuple(rng.sample(range(200, 400), 2)) for _ in range(90)]
    expected = {
        node: min(component)
        for node, component in find_connected_components(
            {n for edge in edges for n in edge}, edges
        ).items()
    }
    assert (
        dict(
            connected_components(
                create_local_dataframe(spark, edges, "node bigint, other bigint")
            ).collect()
        )
        == expected
    )
    star_edges = dict(zip(*spanning_stars(*np.array(edges).T, 400), strict=True))
    assert star_edges == {node: root for node, root in expected.items() if node != root}


@pytest.mark.parametrize(
    "blocks", [{}, {"block_signatures": 16, "block_texts": 9}], ids=["whole", "tiled"]
)
def test_clusters_and_edge_counts_match_brute_force(spark, blocks):
    base_text = random_text(1, 150)
    long_text_words = random_text(2, 400).split()
    passage = random_text(3, 60)
    texts = [
        *(mutate_text(base_text, seed, seed % 6) for seed in range(120)),
        *(" ".join(long_text_words[start : start + 100]) for start in range(0, 120, 8)),
        *(f"{passage} {random_text(100 + seed, 3 + seed)}" for seed in range(40)),
        *(
            mutate_text(random_text(200 + seed // 2, 90), seed, seed % 3)
            for seed in range(60)
        ),
        *(random_text(4, num_words) for num_words in (104, 84, 83)),
        *EDGE_CASE_TEXTS,
        "ONE",
    ]
    random.Random(0).shuffle(texts)
    join = JaccardJoin(**blocks)
    docs_df = documents(spark, texts)
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert_same_rows(join.classes(docs_df), expected)
    if blocks:
        assert_same_rows(
            join.deduplicate(docs_df).select("doc_id"),
            {(cluster_id,) for _, cluster_id, *_ in expected},
        )


def test_assign_tiles_pairs_large_core_only_with_other_group_members(spark):
    members_df = spark.range(1_003).selectExpr(
        "id AS node", "0L AS group", "if(id < 1000, 0, id) AS core"
    )
    tiles_df = assign_tiles(members_df, F.lit(1 / 8))
    assert (
        tiles_df.count() == 1_000 + 3 * 126
        and tiles_df.groupBy("low", "high").count().agg(F.max("count")).first()[0] < 30
    )
    assert assign_tiles(members_df.where("core = 0"), F.lit(1 / 8)).isEmpty()


def test_deduplicate_handles_long_texts_duplicates_and_null_ids(spark):
    long_text = random_text(5, 150_000)
    rows = [
        (9, long_text),
        (8, f"{long_text} more"),
        (1, "twice"),
        (1, "twice"),
        (1, "other"),
        (None, "Twice"),
        (None, "alone"),
    ]
    ids, texts = zip(*rows, (4, None), (5, ""), strict=True)
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids), "digest", "key", "row", "node"
    )
    deduped_df = JaccardJoin().deduplicate(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [rows[1], (1, "twice"), (1, "other"), (None, "alone"), (4, None)],
    )


def test_empty_input_returns_no_clusters(spark):
    assert not JaccardJoin().classes(documents(spark, [])).collect()


def test_sample_data_clusters_match_brute_force(spark, sample_folder):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(sample_folder, "documents")
    }
    assert_same_rows(
        near_duplicate_classes(spark, sample_folder), brute_force_clusters(texts)
    )
