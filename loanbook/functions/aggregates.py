"""Aggregate expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 instead of null if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of the non-null values, or null if their total weight is zero."""
    return F.try_divide(
        F.sum(value.cast("double") * weight), F.sum(F.when(value.isNotNull(), weight))
    )
