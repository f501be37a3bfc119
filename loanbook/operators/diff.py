"""Diff two versions of a table whose keys need not be unique."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.aggregates import total
from loanbook.functions.codes import decode
from loanbook.operators.rows import union_all
from loanbook.operators.skew import (
    aggregate_by_key,
    profile_keys,
    filter_by_keys,
    estimate_task_count,
)
from loanbook.storage.scratch import materialize

# Bitmask recording which sides of the diff contain a key or value.
_OLD, _NEW, _BOTH = 1, 2, 3
_CHANGE_TYPE_BY_SIDE = {_OLD: "removed", _NEW: "added"}


def diff_by_key(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per non-null key that differs, with its ``change_type`` and ``changed_columns``.

    A column has changed if its set of values for the key, including null, differs between the two sides.
    ``changed_columns`` is in schema order, and is null for added or removed keys.

    The first pass finds each key's minimum and maximum row. Only the few keys where these differ are then
    compared column by column. Both passes scale their task count to bound the rows per task.
    """
    columns = [name for name in old_df.columns if name not in keys]
    combined_df = old_df.withColumn("sides", F.lit(_OLD)).unionByName(
        new_df.withColumn("sides", F.lit(_NEW))
    )
    sides = F.col("sides")
    profile = profile_keys(combined_df, keys)
    summary_df = aggregate_by_key(
        combined_df.select(*keys, sides, F.struct(*columns).alias("row")),
        profile,
        F.bit_or(sides).alias("sides"),
        (F.min("row") == F.max("row")).alias("alike"),
        F.count("*").alias("_rows"),
    )
    candidates_df = materialize(summary_df.where((sides != _BOTH) | ~F.col("alike")))
    unmatched_df = candidates_df.where(sides != _BOTH).select(
        *keys, decode(sides, _CHANGE_TYPE_BY_SIDE).alias("change_type")
    )
    matched_df = candidates_df.where(sides == _BOTH)
    compare_df = filter_by_keys(combined_df, matched_df.select(*keys), profile)
    # The comparison explodes each value into its own row, so size the tasks by value count.
    value_count = matched_df.agg(total("_rows")).first()[0] * len(columns)
    value_profile = replace(
        profile, tasks=estimate_task_count(combined_df.sparkSession, value_count)
    )
    changed_df = value_profile.by_part(
        lambda part: _changed_columns(part.gathered(part.of(compare_df)), keys, columns)
    )
    return union_all([unmatched_df, changed_df])


def _changed_columns(
    combined_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Find each key's changed columns, grouping by value to avoid collecting a key's values in one place."""
    dtypes = dict(combined_df.dtypes)
    # Adding 0 normalizes -0.0, which equals 0.0 but casts to a different string.
    cast_exprs = (
        f"string(`{name}` + 0)" if dtypes[name] == "double" else f"string(`{name}`)"
        for name in columns
    )
    changed_names = F.transform(
        F.sort_array(F.collect_set("position")),
        lambda position: F.lit(columns)[position],
    )
    return (
        combined_df.select(
            *keys,
            "sides",
            F.posexplode(F.array(*map(F.expr, cast_exprs))).alias("position", "value"),
        )
        .groupBy(*keys, "position", "value")
        .agg(F.bit_or("sides").alias("sides"))
        .where(F.col("sides") != _BOTH)
        .groupBy(*keys)
        .agg(
            F.lit("changed").alias("change_type"),
            changed_names.alias("changed_columns"),
        )
    )
