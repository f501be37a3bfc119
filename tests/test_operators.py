"""Test the generic operators against pure Python reference results on data skewed by one hot key."""

from __future__ import annotations

import statistics
from itertools import groupby
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql import functions as F

from loanbook.operators.chains import CYCLE, ORIGIN, UNKNOWN_PARENT, trace_to_roots
from loanbook.operators.diff import diff_by_key
from loanbook.operators.median import aggregate_with_median
from loanbook.operators.rows import distinct_numbers, max_row_per_key, expand_copies
from loanbook.operators.skew import salted_join, profile_keys
from loanbook.operators.windows import trailing_window
from loanbook.session import create_local_dataframe
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("hot_keys")


def skewed_rows(num_hot_rows: int = 1_200) -> list[tuple]:
    rng = Random(3)
    keys = ["hot"] * num_hot_rows + [f"k{i}" for i in range(20)] * 5 + [None] * 5
    return [(key, rng.choice([7, rng.randrange(num_hot_rows)])) for key in keys]


def largest_task_share(df) -> float:
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    return create_local_dataframe(spark, skewed_rows(), "key string, value int")


def test_profile_keys_finds_hot_key_and_value_range(skewed):
    profile = profile_keys(skewed, ["key"], span="value")
    values = [value for _, value in skewed_rows()]
    assert (profile.rows, profile.least, profile.greatest) == (
        len(values),
        min(values),
        max(values),
    )
    assert_same_rows(skewed.where(profile.is_hot).select("key").distinct(), [("hot",)])
    assert not profile_keys(skewed.where("key != 'hot'"), ["key"]).is_skewed


@pytest.mark.parametrize("reach", [3, 150])
def test_window_frames_with_per_row_bounds_are_exact_across_slices(skewed, reach):
    df = skewed.withColumns(
        {"farthest": F.col("value") % (reach + 1), "nearest": F.col("value") % 3}
    )

    def compute_frame_sums(key_subset):
        window = trailing_window(key_subset.of(df), key_subset, ["value"], reach)
        return key_subset.in_full(
            window.with_frame_sum("total", "value", "farthest", "nearest").counted(
                "key", "total"
            )
        )

    expected = []
    for key, group in groupby(
        sorted(skewed_rows(), key=lambda row: (row[0] or "", row[1])), itemgetter(0)
    ):
        values = [value for _, value in group]
        for i, value in enumerate(values):
            frame = values[max(i - value % (reach + 1), 0) : max(i - value % 3 + 1, 0)]
            expected.append((key, sum(frame) if frame else None))
    assert_same_rows(profile_keys(df, ["key"]).by_part(compute_frame_sums), expected)


def test_hot_key_is_split_into_small_window_partitions(skewed):
    def count_partition_rows(key_subset):
        window = trailing_window(key_subset.of(skewed), key_subset, ["value"], 3)
        return window.rows.groupBy(*window.partition).count().select("count")

    assert (
        profile_keys(skewed, ["key"])
        .by_part(count_partition_rows)
        .agg(F.max("count"))
        .first()[0]
        < len(skewed_rows()) / 20
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = create_local_dataframe(
        spark,
        [("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("absent", 5)],
        "key string, tag int",
    )
    assert_same_rows(
        salted_join(skewed, right_df, ["key"], how), skewed.join(right_df, "key", how)
    )


def test_salted_join_supports_skew_on_both_sides(spark, skewed):
    right_df = create_local_dataframe(
        spark,
        [(key, tag) for key in ("hot", "k1") for tag in range(35)],
        "key string, tag int",
    )
    joined_df = salted_join(
        skewed, right_df, ["key"], right_profile=profile_keys(right_df, ["key"])
    )
    assert_same_rows(joined_df, skewed.join(right_df, "key"))
    with pytest.raises(ValueError, match="cannot be salted"):
        salted_join(skewed, right_df, ["key"], "full")


def test_salted_join_balances_tasks_when_key_is_hot_on_both_sides(skewed):
    right_df = skewed.withColumnRenamed("value", "other")
    joined_df = salted_join(
        skewed, right_df, ["key"], right_profile=profile_keys(right_df, ["key"])
    )
    assert largest_task_share(joined_df) < 0.3


def test_expand_copies_distributes_large_count_across_tasks(spark):
    expanded_df = expand_copies(
        create_local_dataframe(
            spark, [("a", 1), ("b", 1_000_001)], "key string, copies bigint"
        )
    )
    assert_same_rows(expanded_df.groupBy("key").count(), [("a", 1), ("b", 1_000_001)])
    assert largest_task_share(expanded_df) < 0.3


def test_max_row_per_key_ranks_nulls_lowest(spark):
    df = create_local_dataframe(
        spark,
        [(1, None, "z"), (1, 0, None), (1, 0, "Z"), (2, None, None)],
        "k int, a int, b string",
    )
    assert_same_rows(
        max_row_per_key(df, ["k"], ["a", "b"]), [(1, 0, "Z"), (2, None, None)]
    )


def test_distinct_numbers(spark):
    rows = [*skewed_rows(), ("edge", -1), ("edge", 0), ("edge", 63), ("edge", 64)]
    assert_same_rows(
        distinct_numbers(
            create_local_dataframe(spark, rows, "key string, value int"),
            ["key"],
            "value",
        ),
        set(rows),
    )


def test_median_is_exact_not_approximate(spark):
    rng = Random(5)
    groups = {
        "large": [rng.random() for _ in range(300_000)],
        "tied": [1.0] * 9 + [5.0],
        "two": [1.0, 2.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("empty", None)]
    medians_df = aggregate_with_median(
        create_local_dataframe(spark, rows, "name string, value double"),
        ["name"],
        "value",
        "median",
    )
    expected = [(name, statistics.median(values)) for name, values in groups.items()]
    assert_same_rows(medians_df, [*expected, ("empty", None)])


def test_trace_to_roots_handles_long_chains_and_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 300)]
    fan_out = [(node, 299) for node in range(1_000, 1_100)]
    orphans = [(500, 9_999), (501, 500)]
    cycles = [(600, 600), (601, 602), (602, 603), (603, 601), (604, 601)]
    expected = [
        *((node, 0, node, ORIGIN) for node in range(300)),
        *((node, 0, 300, ORIGIN) for node, _ in fan_out),
        *((node, 500, node - 500, UNKNOWN_PARENT) for node, _ in orphans),
        *((node, None, None, CYCLE) for node, _ in cycles),
    ]
    edges_df = create_local_dataframe(
        spark, [(0, None), *chain, *fan_out, *orphans, *cycles], "node int, parent int"
    )
    assert_same_rows(trace_to_roots(edges_df), expected)


def test_diff_by_key_compares_distinct_values_per_column(spark):
    versions = {
        "repeated": ([(1.0, 2.0)], [(1.0, 2.0)] * 40),
        "recombined": ([(1.0, 2.0), (3.0, 4.0)], [(1.0, 4.0), (3.0, 2.0)]),
        "shifted": ([(1.0, None)], [(None, 1.0)]),
        "signed zero": ([(0.0, 1.0)], [(-0.0, 1.0), (0.0, 2.0)]),
        "old": ([(1.0, 1.0), (2.0, 2.0)], []),
        "new": ([], [(None, None)]),
    }
    old_df, new_df = (
        create_local_dataframe(
            spark,
            [(k, *row) for k in versions for row in versions[k][side]],
            "k string, a double, b double",
        )
        for side in (0, 1)
    )
    changed_rows = [
        ("shifted", "changed", ["a", "b"]),
        ("signed zero", "changed", ["b"]),
    ]
    assert_same_rows(
        diff_by_key(old_df, new_df, ["k"]),
        [*changed_rows, ("old", "removed", None), ("new", "added", None)],
    )
