"""Change detection between releases. The publisher restates the full history in each release, without a changelog."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.aggregates import total
from loanbook.models.metrics import monthly_totals
from loanbook.models.staging import stage_performance
from loanbook.operators.diff import diff_by_key
from loanbook.operators.rows import union_all
from loanbook.schemas import ORIGINATION, PERFORMANCE, Layout


def release_corrections(
    old: DataFrame, new: DataFrame, years: Collection[int]
) -> DataFrame:
    """Return the added, removed and changed loan-months for the given vintage years, with the changed columns."""
    changes = diff_by_key(
        _fields(old, PERFORMANCE, years),
        _fields(new, PERFORMANCE, years),
        PERFORMANCE.key,
    )
    return changes.withColumn("changed_columns", F.array_join("changed_columns", ","))


def origination_field_changes(
    old: DataFrame, new: DataFrame, years: Collection[int]
) -> DataFrame:
    """For each origination field, count the loans present in both releases whose value changed."""
    old = _fields(old, ORIGINATION, years)
    new = _fields(new, ORIGINATION, years)
    value_cols = [name for name in ORIGINATION.fields if name not in ORIGINATION.key]
    common_loans = (
        old.select(*ORIGINATION.key)
        .distinct()
        .join(new.select(*ORIGINATION.key).distinct(), "loan_num")
    )
    return (
        diff_by_key(old, new, ORIGINATION.key)
        .agg(
            *(
                F.count_if(F.array_contains("changed_columns", name)).alias(name)
                for name in value_cols
            )
        )
        .unpivot([], value_cols, "column_name", "loans_changed")
        .select(
            "column_name",
            common_loans.agg(F.count("*")).scalar().alias("loans_compared"),
            "loans_changed",
        )
        .withColumn("changed_share", F.try_divide("loans_changed", "loans_compared"))
    )


def release_impact(old: DataFrame, new: DataFrame, years: Collection[int]) -> DataFrame:
    """Compare published and newly loaded principal, loan count and loss per month for each given vintage year.

    Use this before publishing to see which historical dashboard metrics the corrections would change.
    """
    sides = {"published": old, "loaded": new}
    staged = union_all(
        stage_performance(df).withColumn("side", F.lit(side))
        for side, df in sides.items()
    )
    metric_cols = {
        "upb": "total_current_upb",
        "loans": "total_loans",
        "loss": "total_monthly_loss",
    }
    agg_exprs = (
        total(F.when(F.col("side") == side, F.col(source_col))).alias(f"{side}_{name}")
        for name, source_col in metric_cols.items()
        for side in sides
    )
    totals = monthly_totals(staged.where(F.col("year").isin(*years)), "side", "year")
    return totals.groupBy("year", "month_reporting").agg(*agg_exprs)


def _fields(df: DataFrame, layout: Layout, years: Collection[int]) -> DataFrame:
    return (
        df.where(F.col("year").isin(*years))
        .dropna(subset=list(layout.key))
        .select(*layout.fields)
    )
