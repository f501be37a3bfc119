"""Exact median aggregation that avoids collecting all of a group's values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.operators.skew import broadcast_if_small
from loanbook.storage.scratch import materialize

# The quantile sketch's relative rank error is at most 1 / _ACCURACY, so this margin always contains the median.
_ACCURACY = 50_000
_MARGIN = 5 / _ACCURACY


def aggregate_with_median(
    df: DataFrame, keys: Sequence[str], value_col: str, alias: str, *aggs: Column
) -> DataFrame:
    """Group by non-null ``keys`` and compute ``aggs`` plus the exact median of ``value_col``, named ``alias``.

    Spark's built-in median holds every distinct value of a group in memory. Here, the first pass bounds the
    median with a quantile sketch. The second pass clamps values to those bounds and counts them, so only the
    few values within the bounds are sorted. The input is scanned twice.
    """
    value = F.col(value_col).cast("double")
    bounds = F.percentile_approx(value, [0.5 - _MARGIN, 0.5 + _MARGIN], _ACCURACY)
    groups_df = materialize(df.groupBy(*keys).agg(*aggs, bounds.alias("_bracket")))
    bounds_df = broadcast_if_small(
        groups_df.select(*keys, "_bracket"), groups_df.count()
    )

    clamped = F.least(F.greatest(value, F.col("_bracket")[0]), F.col("_bracket")[1])
    counts_df = (
        df.where(value.isNotNull())
        .join(bounds_df, list(keys))
        .groupBy(*keys, clamped.alias("_value"))
        .count()
    )
    window = Window.partitionBy(*keys)
    ranked_df = counts_df.withColumns(
        {
            "_through": F.sum("count").over(window.orderBy("_value")),
            "_size": F.sum("count").over(window),
        }
    )
    twice_cumulative_count = 2 * F.col("_through")
    group_size = F.col("_size")
    lower = F.min(F.when(twice_cumulative_count >= group_size, F.col("_value")))
    upper = F.min(F.when(twice_cumulative_count > group_size, F.col("_value")))
    medians_df = ranked_df.groupBy(*keys).agg(((lower + upper) / 2).alias(alias))
    return groups_df.drop("_bracket").join(medians_df, list(keys), "left")
