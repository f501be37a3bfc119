"""Reusable column-level data quality tests. Nulls pass every test except `not_null`."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.aggregates import total
from loanbook.operators.rows import COPIES, as_counted, union_all
from loanbook.operators.skew import salted_join


class ColumnTest(NamedTuple):
    """A named test. ``fails`` is the row-level failure predicate, or ``None`` for `unique`, which needs aggregation."""

    name: str
    column: str
    fails: Callable[[Column], Column] | None

    @property
    def labels(self) -> tuple[Column, Column]:
        return F.lit(self.name).alias("test_name"), F.lit(self.column).alias(
            "column_name"
        )


def not_null(column: str) -> ColumnTest:
    return ColumnTest("not_null", column, lambda value: value.isNull())


def unique(column: str) -> ColumnTest:
    """Create a test that fails on duplicate values."""
    return ColumnTest("unique", column, None)


def accepted_values(column: str, values: Sequence) -> ColumnTest:
    return ColumnTest("accepted_values", column, lambda value: ~value.isin(*values))


def accepted_values_with_null(column: str, values: Sequence) -> ColumnTest:
    """Create an `accepted_values` test whose name makes it explicit that nulls are expected."""
    return accepted_values(column, values)._replace(name="accepted_values_with_null")


def is_positive(column: str) -> ColumnTest:
    return ColumnTest("is_positive", column, lambda value: value <= 0)


def is_not_negative(column: str) -> ColumnTest:
    return ColumnTest("is_not_negative", column, lambda value: value < 0)


def is_negative_or_zero(column: str) -> ColumnTest:
    return ColumnTest("is_negative_or_zero", column, lambda value: value > 0)


def is_valid_probability(column: str) -> ColumnTest:
    """Create a test that fails on values outside the inclusive range [0, 1]."""
    return ColumnTest(
        "is_valid_probability", column, lambda value: ~value.between(0, 1)
    )


def is_even(column: str) -> ColumnTest:
    """Create a test that fails when ``value % 2 == 1``.

    Negative odd values have a remainder of -1 and pass; add a sign test to catch them.
    """
    return ColumnTest("is_even", column, lambda value: value % 2 == 1)


def is_odd(column: str) -> ColumnTest:
    return ColumnTest("is_odd", column, lambda value: value % 2 == 0)


def failing_rows(df: DataFrame, tests: Sequence[ColumnTest]) -> DataFrame:
    """Return each row once per test it fails, with ``test_name`` and ``column_name`` as the leading columns."""
    failure_dfs = []
    if failure_labels := [
        F.when(test.fails(F.col(test.column)), F.struct(*test.labels))
        for test in tests
        if test.fails
    ]:
        failure_dfs.append(
            df.select(F.inline(F.array_compact(F.array(*failure_labels))), "*")
        )
    for test in tests:
        if not test.fails:
            non_null = df.where(F.col(test.column).isNotNull())
            duplicates = non_null.groupBy(test.column).count().where(F.col("count") > 1)
            failure_dfs.append(
                salted_join(non_null, duplicates, [test.column], "left_semi").select(
                    *test.labels, "*"
                )
            )
    return union_all(failure_dfs).select("test_name", "column_name", *df.columns)


def count_failures(
    df: DataFrame, tests: Sequence[ColumnTest], by: Sequence[str] = ()
) -> DataFrame:
    """Count the non-null values (``checked``) and the ``failures`` per group and test.

    All row-level tests share a single scan. For `unique`, each duplicated value counts as one failure.
    The input may be pre-aggregated, with row counts in the `COPIES` column.
    """
    df, counts = as_counted(df), []
    agg_exprs = [
        F.struct(
            *test.labels,
            _count_rows_where(F.isnotnull(test.column)).alias("checked"),
            _count_rows_where(test.fails(F.col(test.column))).alias("failures"),
        )
        for test in tests
        if test.fails
    ]
    if agg_exprs:
        counts.append(
            df.groupBy(*by)
            .agg(F.array(*agg_exprs).alias("tallies"))
            .select(*by, F.inline("tallies"))
        )
    for test in tests:
        if not test.fails:
            value_counts = df.groupBy(*by, test.column).agg(
                _count_rows_where(F.isnotnull(test.column)).alias("times")
            )
            duplicate_count = F.count_if(F.col("times") > 1).alias("failures")
            counts.append(
                value_counts.groupBy(*by).agg(
                    *test.labels, total("times").alias("checked"), duplicate_count
                )
            )
    return union_all(counts)


def _count_rows_where(condition: Column) -> Column:
    return total(F.when(condition, F.col(COPIES)))
