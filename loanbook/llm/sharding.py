"""Range partitioning of ordered groups into contiguous shards, minimising the size of the largest shard.

The capacity is found by binary search with a greedy feasibility check. There are too many groups to collect, so the
search runs on totals per key range and assumes a range can be cut anywhere. Spark then splits the ranges that contain a
cut, until all cuts lie on group boundaries. At that point the lower bound on capacity is feasible, and thus optimal.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.frames import row_hash, temp_column_name, expand_struct, with_offsets
from loanbook.storage.scratch import materialized

# Key prefix length in bits for the initial aggregation, and the extra bits used each time a range is split.
_FIRST_BITS, _FURTHER_BITS = 12, 6
# Approximate number of ranges split per pass. Ranges near a cut are split too, since cuts move as they are refined.
_RUNS_PER_PASS = 512
_SLOT_BUCKETS = 1024


def assign_shards(
    df: DataFrame, num_shards: int, key: Column, size: Column
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive, zero-based ``slot`` within it, in pseudorandom order.

    Rows with the same integer ``key`` form a group, which is never split, and each shard is a key range. Use a hash of
    the text to co-locate duplicates and randomise the rest. The boundaries minimise the maximum total ``size`` per
    shard. A group too large for an even share gets its own shard, and the others are still balanced. Shards are empty
    only if there are too few groups. The result does not depend on the input partitioning.

    Null keys form a group that sorts first, and a null or negative size counts as 0. All rows are kept, including
    duplicates, each with its own slot. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    keyed_df = df.select(
        F.struct("*").alias("row"),
        row_hash(df).alias("fingerprint"),
        F.coalesce(key.cast("bigint"), F.lit(-(2**63))).alias("key"),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
    )
    with materialized(df.sparkSession, keyed_df.select("key", "size")) as sizes:
        boundaries = minimax_cuts(sizes, num_shards)
    sharded_df = keyed_df.select(
        "row", "fingerprint", _count_at_most(boundaries, F.col("key")).alias("shard")
    )
    slots_df = with_offsets(
        sharded_df, F.lit(1), "shard", ["fingerprint"], _SLOT_BUCKETS
    )
    temp_col = temp_column_name()
    slots_df = slots_df.select(
        "row.*", F.struct("shard", F.col("offset").alias("slot")).alias(temp_col)
    )
    return expand_struct(slots_df, F.col(temp_col)).drop(temp_col)


def minimax_cuts(sizes: DataFrame, num_shards: int) -> list[int]:
    """Return the starting key of every shard after the first, given rows of ``key`` and ``size``."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    ranges = _aggregate_key_ranges(sizes, F.lit(64 - _FIRST_BITS))
    while True:
        cumulative = _CumulativeRanges(ranges)
        capacity = cumulative.least_capacity(num_shards)
        unresolved = cumulative.runs_cut_inside(capacity, num_shards)
        if not unresolved:
            return [
                ranges[cut].low for cut in cumulative.even_cuts(capacity, num_shards)
            ]
        radius = _RUNS_PER_PASS // (2 * len(unresolved))
        to_split = {
            r
            for cut in unresolved
            for r in ranges[max(cut - radius, 0) : cut + radius + 1]
            if r.low < r.high
        }
        ranges = sorted(
            [
                *set(ranges) - to_split,
                *_aggregate_key_ranges(sizes, _finer_shift(to_split)),
            ]
        )


class _KeyRange(NamedTuple):
    """An inclusive key range and its total size. It holds a single group if ``low == high``."""

    low: int
    high: int
    size: int


class _CumulativeRanges:
    """Prefix sums over sorted key ranges. ``edges`` holds the cumulative size before each range, then the total."""

    def __init__(self, ranges: Sequence[_KeyRange]) -> None:
        self.runs = ranges
        self.edges = [0, *accumulate(key_range.size for key_range in ranges)]

    def least_capacity(self, num_shards: int) -> int:
        capacities = range(self.edges[-1] + 1)
        return bisect_left(
            capacities,
            True,
            key=lambda cap: self.runs_cut_inside(cap, num_shards) is not None,
        )

    def runs_cut_inside(self, capacity: int, num_shards: int) -> list[int] | None:
        """Fill shards greedily and return the indices of multi-group ranges containing a cut, or None if infeasible."""
        offset, cut_indices = 0, []
        for _ in range(num_shards):
            if offset + capacity >= self.edges[-1]:
                return cut_indices
            index = bisect_right(self.edges, offset + capacity) - 1
            if self.runs[index].low == self.runs[index].high:
                offset = (
                    self.edges[index]
                    if self.edges[index] > offset
                    else self.edges[index + 1]
                )
            else:
                offset += capacity
                if offset > self.edges[index]:
                    cut_indices.append(index)
        return cut_indices if offset == self.edges[-1] else None

    def even_cuts(self, capacity: int, num_shards: int) -> list[int]:
        """Return the starting range index of every shard after the first.

        Spare capacity is spread across shards, since greedy cuts would leave it all in the last one.
        """
        edges, num_ranges = self.edges, len(self.runs)
        earliest = [num_ranges]
        for _ in range(num_shards - 1):
            earliest.append(
                max(
                    0,
                    min(
                        earliest[-1] - 1,
                        bisect_left(edges, edges[earliest[-1]] - capacity),
                    ),
                )
            )
        cuts = [0]
        for remaining_shards in reversed(range(1, min(num_shards, num_ranges))):
            start = edges[cuts[-1]]
            target = start + (edges[-1] - start) / (remaining_shards + 1)
            upper = bisect_left(edges, target, 1, num_ranges)
            nearest = min(
                upper - 1, upper, key=lambda index: abs(edges[index] - target)
            )
            latest = min(
                bisect_right(edges, start + capacity) - 1, num_ranges - remaining_shards
            )
            cuts.append(
                max(min(nearest, latest), earliest[remaining_shards], cuts[-1] + 1)
            )
        return cuts[1:]


def _aggregate_key_ranges(sizes: DataFrame, shift: Column) -> list[_KeyRange]:
    """Aggregate sizes by key prefix, ignoring the low ``shift`` bits. Rows with a null shift are skipped."""
    groups = (
        sizes.withColumn("shift", shift)
        .dropna(subset="shift")
        .groupBy("shift", F.expr("shiftright(key, shift)"))
    )
    return sorted(
        _KeyRange(*row[2:])
        for row in groups.agg(F.min("key"), F.max("key"), F.sum("size")).collect()
    )


def _finer_shift(ranges: set[_KeyRange]) -> Column:
    """Return the bit shift that subdivides each range, or null for other keys. Keys are matched to ranges by prefix."""
    prefixes = defaultdict(list)
    for key_range in ranges:
        suffix_bits = (key_range.low ^ key_range.high).bit_length()
        prefixes[suffix_bits].append(f"{key_range.low >> suffix_bits}L")
    cases = (
        f"WHEN shiftright(key, {suffix_bits}) IN ({', '.join(literals)}) THEN {max(suffix_bits - _FURTHER_BITS, 0)}"
        for suffix_bits, literals in prefixes.items()
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def _count_at_most(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements of ``sorted_values`` less than or equal to ``value``, using binary search."""
    array_col = F.expr(
        f"array({', '.join(f'{number}L' for number in sorted_values)})"
    ).cast("array<bigint>")
    strides = F.lit(
        [1 << bit for bit in range(len(sorted_values).bit_length(), -1, -1)]
    )

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(array_col, count + stride) <= value, count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)
