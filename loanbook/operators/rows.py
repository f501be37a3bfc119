"""Row-level operators: union, deduplication by key, and collapsing duplicate rows into counts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.session import get_shuffle_partitions

# In a *counted* DataFrame, this column holds the number of identical rows that each row represents.
COPIES = "copies"

_COPIES_PER_BLOCK = 10_000
_WORD_BITS = 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, comparing the ``order_by`` columns in order with nulls lowest.

    Uses an aggregate instead of a ranking window so that rows are partially aggregated before the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_by)).alias("winner"))
        .select(*keys, "winner.*")
    )


def distinct_numbers(
    df: DataFrame, keys: Sequence[str], number_col: str, by_keys: bool = False
) -> DataFrame:
    """Deduplicate on the keys and a non-null integer column whose values are close together within each key.

    Adjacent integers are packed into a 64-bit bitmap, so up to 64 rows are shuffled as one. ``by_keys``
    partitions the result by the keys, at the cost of a second shuffle of the bitmaps.
    """
    bit_index = F.pmod(number_col, F.lit(_WORD_BITS))
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    bitmaps_df = df.groupBy(*keys, (F.col(number_col) - bit_index).alias("_base")).agg(
        F.bit_or(bit_mask).alias("_word")
    )
    return (
        (
            bitmaps_df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
            if by_keys
            else bitmaps_df
        )
        .withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS - 1))))
        .where(F.getbit("_word", "_bit") == 1)
        .select(*keys, (F.col("_base") + F.col("_bit")).alias(number_col))
    )


def as_counted(df: DataFrame) -> DataFrame:
    """Add a `COPIES` column set to 1, unless the DataFrame is already counted."""
    return (
        df if COPIES in df.columns else df.withColumn(COPIES, F.lit(1).cast("bigint"))
    )


def count_copies(df: DataFrame) -> DataFrame:
    """Deduplicate a plain or counted DataFrame, recording each distinct row's total count in `COPIES`."""
    value_cols = [name for name in df.columns if name != COPIES]
    return as_counted(df).groupBy(*value_cols).agg(F.sum(COPIES).alias(COPIES))


def expand_copies(counted_df: DataFrame) -> DataFrame:
    """Explode a counted DataFrame into one row per copy. Large counts are split into blocks expanded in parallel."""
    copies = F.col(COPIES)
    block_starts = F.sequence(
        F.lit(0).cast("bigint"), copies - 1, F.lit(_COPIES_PER_BLOCK).cast("bigint")
    )
    return (
        counted_df.withColumn("_start", F.explode(block_starts))
        # Blocks are tiny until exploded, so their partitions must not be coalesced by size.
        .repartition(
            get_shuffle_partitions(counted_df.sparkSession),
            *counted_df.columns,
            "_start",
        )
        .withColumn(
            "_copy",
            F.explode(
                F.sequence(
                    "_start", F.least(copies, F.col("_start") + _COPIES_PER_BLOCK) - 1
                )
            ),
        )
        .drop("_start", "_copy", COPIES)
    )
