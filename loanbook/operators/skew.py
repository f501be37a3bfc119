"""Data skew handling: hot key detection, and skew-aware aggregations and joins."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators.rows import COPIES, as_counted, count_copies, expand_copies
from loanbook.session import get_shuffle_partitions

# Approximate row limit for a task that sorts or groups by key. Larger inputs increase task count, not task size.
TASK_ROWS_SETTING = "spark.loanbook.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000
# A key is hot if its row count exceeds this setting and either fills a task or half an average shuffle partition.
HOT_ROWS_SETTING = "spark.loanbook.hotKeyRows"
DEFAULT_HOT_ROWS = 50_000
# Maximum number of narrow rows to broadcast.
BROADCAST_ROWS = 500_000

# Keys are counted in hash buckets. The bucket count depends on the cluster configuration, not on the data.
_MIN_BUCKETS = 1_024
_BUCKETS_PER_TASK = 8
# Hot key splits are hash partitioned, so several per task are needed to balance the load.
_PIECES_PER_TASK = 4


@dataclass(frozen=True)
class KeyPart:
    """A subset of a profile's keys: non-hot keys hash partitioned into ``tasks``, or hot keys split into ``pieces``."""

    keys: tuple[str, ...]
    belongs: Column
    tasks: int
    pieces: int | None = None

    @property
    def is_hot(self) -> bool:
        return self.pieces is not None

    def of(self, rows: DataFrame) -> DataFrame:
        """Filter any DataFrame that has the key columns to the rows in this subset."""
        return rows.where(self.belongs)

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Repartition this subset's rows by key into bounded partitions. Hot keys are not repartitioned."""
        return rows if self.is_hot else rows.repartition(self.tasks, *self.keys)

    def counted(self, rows: DataFrame) -> DataFrame:
        """Convert this subset's rows to a counted DataFrame. Deduplication is only worth a shuffle for hot keys."""
        return count_copies(rows) if self.is_hot else as_counted(rows)

    def in_full(self, counted_df: DataFrame) -> DataFrame:
        """Expand a counted DataFrame back into individual rows, reversing `counted`."""
        return expand_copies(counted_df) if self.is_hot else counted_df.drop(COPIES)


@dataclass(frozen=True)
class KeyProfile:
    """Key distribution statistics for a table. They affect query plans but never results."""

    keys: tuple[str, ...]
    rows: int
    tasks: int
    buckets: int
    hot_buckets: frozenset[int]
    pieces: int
    least: Any = None
    greatest: Any = None

    @property
    def is_skewed(self) -> bool:
        return bool(self.hot_buckets)

    @property
    def is_hot(self) -> Column:
        """A predicate matching rows of any table whose key hashes to a hot bucket. Never null."""
        return _hash_bucket(self.keys, self.buckets).isin(sorted(self.hot_buckets))

    def by_part(self, compute: Callable[[KeyPart], DataFrame]) -> DataFrame:
        """Apply ``compute`` separately to the non-hot keys and any hot keys, and union the results."""
        if not self.is_skewed:
            return compute(KeyPart(self.keys, F.lit(True), self.tasks))
        non_hot_part = KeyPart(self.keys, ~self.is_hot, self.tasks)
        hot_part = KeyPart(self.keys, self.is_hot, self.tasks, self.pieces)
        return compute(non_hot_part).unionByName(compute(hot_part))

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Repartition rows that contain no hot keys by key into bounded partitions.

        AQE does not coalesce these partitions, and Spark skips the shuffle if the partitioning already matches.
        """
        return rows.repartition(self.tasks, *self.keys)

    def together_with(self, other: KeyProfile) -> KeyProfile:
        """Return a copy of this profile that also includes the hot keys of ``other``."""
        if (self.keys, self.buckets) != (other.keys, other.buckets):
            raise ValueError(
                "the profiles were taken on different keys or under different shuffle settings"
            )
        num_tasks = max(self.tasks, other.tasks)
        num_splits = max(self.pieces, other.pieces)
        return replace(
            self,
            tasks=num_tasks,
            hot_buckets=self.hot_buckets | other.hot_buckets,
            pieces=num_splits,
        )


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the session's shuffle partition count, raised if needed to keep tasks within `TASK_ROWS_SETTING`."""
    return max(
        get_shuffle_partitions(spark), math.ceil(row_count / _get_rows_per_task(spark))
    )


def profile_keys(
    rows: DataFrame, keys: Sequence[str], span: str | None = None, weight: int = 1
) -> KeyProfile:
    """Count the rows per hash bucket of the keys, in one narrow scan that shuffles only the counts.

    The same scan computes the minimum and maximum of the ``span`` column. If a join will multiply the rows,
    pass its expected fan-out as ``weight`` to lower the hot key threshold.
    """
    spark = rows.sparkSession
    threshold = int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))) / weight
    num_tasks = get_shuffle_partitions(spark)
    buckets = max(_MIN_BUCKETS, _BUCKETS_PER_TASK * num_tasks)
    span_aggs = (
        [F.min(span).alias("least"), F.max(span).alias("greatest")] if span else []
    )
    stats = (
        rows.groupBy(_hash_bucket(keys, buckets).alias("bucket"))
        .agg(F.count("*").alias("rows"), *span_aggs)
        .toArrow()
    )

    bucket_sizes = stats["rows"].to_numpy()
    row_count = int(bucket_sizes.sum())
    # A hot key's bucket also holds its share of the rows of all other keys.
    is_hot = bucket_sizes > max(
        threshold,
        min(row_count / num_tasks / 2, row_count / buckets + _get_rows_per_task(spark)),
    )
    required_tasks = estimate_task_count(spark, row_count)
    return KeyProfile(
        keys=tuple(keys),
        rows=row_count,
        tasks=required_tasks,
        buckets=buckets,
        hot_buckets=frozenset(stats["bucket"].to_numpy()[is_hot].tolist()),
        pieces=_PIECES_PER_TASK
        * min(required_tasks, int(bucket_sizes[is_hot].sum() / threshold)),
        least=pc.min(stats["least"]).as_py() if span else None,
        greatest=pc.max(stats["greatest"]).as_py() if span else None,
    )


def aggregate_by_key(
    rows: DataFrame, profile: KeyProfile, *aggregates: Column
) -> DataFrame:
    """Aggregate the profiled rows by a high-cardinality key, with nearly as many keys as rows.

    Map-side aggregation would buffer a whole input split for almost no reduction, so it is only used for hot keys.
    """
    return profile.by_part(
        lambda part: part.gathered(part.of(rows)).groupBy(*part.keys).agg(*aggregates)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    left_profile: KeyProfile | None = None,
    right_profile: KeyProfile | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, salting the left side's hot keys. Falls back to a plain join if there are none.

    AQE only splits a skewed join when both sides come directly from a shuffle, which is not the case
    after a window or an aggregation. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The
    left side is profiled unless ``left_profile``, on some or all of the join keys, is given. For an inner join,
    pass ``right_profile`` to salt the right side's hot keys as well.
    """
    if how not in ("inner", "left", "left_semi", "left_anti") or (
        right_profile and how != "inner"
    ):
        raise ValueError(f"a {how} join cannot be salted in this way")
    left_profile = left_profile or profile_keys(left, keys)
    salt_cols = []
    if left_profile.is_skewed:
        left, right = _salt_join_sides(left, right, left_profile, "_left_salt")
        salt_cols.append("_left_salt")
    if right_profile and right_profile.is_skewed:
        right, left = _salt_join_sides(right, left, right_profile, "_right_salt")
        salt_cols.append("_right_salt")
        # This join has a high fan-out, so its partitions must not be coalesced by input size.
        left, right = (
            df.repartition(get_shuffle_partitions(left.sparkSession), *keys, *salt_cols)
            for df in (left, right)
        )
    return left.join(right, [*keys, *salt_cols], how).drop(*salt_cols)


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, profile: KeyProfile
) -> DataFrame:
    """Semi-join the profiled rows against the materialized keys in ``keys_df``.

    A small key set is broadcast to avoid shuffling the rows. A large one is joined in bounded partitions.
    """
    keys = list(profile.keys)
    if keys_df.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(keys_df), keys, "left_semi")

    def semi_join(part: KeyPart) -> DataFrame:
        if part.is_hot:
            return salted_join(
                part.of(rows), part.of(keys_df), keys, "left_semi", profile
            )
        return part.gathered(part.of(rows)).join(
            part.of(keys_df).hint("merge"), keys, "left_semi"
        )

    return profile.by_part(semi_join)


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame of at most `BROADCAST_ROWS` rows. Larger ones are unchanged."""
    return F.broadcast(rows) if row_count <= BROADCAST_ROWS else rows


def _salt_join_sides(
    skewed_df: DataFrame, other_df: DataFrame, profile: KeyProfile, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the skewed side's hot rows, and replicate the other side's hot rows once per salt value."""
    # The partition ID distinguishes identical rows and, unlike a random number, is stable across task retries.
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *skewed_df.columns), F.lit(profile.pieces)
    ).cast("int")
    all_salts = F.sequence(
        F.lit(0), F.when(profile.is_hot, profile.pieces - 1).otherwise(0)
    )
    return (
        skewed_df.withColumn(salt_col, F.when(profile.is_hot, salt).otherwise(0)),
        other_df.withColumn(salt_col, F.explode(all_salts)),
    )


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def _hash_bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets))
