"""Reporting month conversions. Source files use YYYYMM strings; models use month-end dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

EARLIEST_MONTH = 190001


def month_end(text: Column) -> Column:
    """Parse a YYYYMM string as a month-end date, returning null if it is invalid or before 1900."""
    yyyymm = text.try_cast("int")
    # The coalesce fallback is unreachable. It lets Spark null-check the result without computing the date.
    return F.when(
        _is_valid_month(text),
        F.coalesce(_last_day(yyyymm / 100, yyyymm % 100), F.lit(date.max)),
    )


def month_index(date_col: Column | str) -> Column:
    """Convert a date to a sequential month index. Subtracting two indexes gives a number of calendar months."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_index_of_text(text: Column) -> Column:
    """Convert a YYYYMM string to its `month_index` without computing the date. Each valid string has a unique index."""
    yyyymm = text.try_cast("int")
    return F.when(
        _is_valid_month(text), (yyyymm / 100).cast("int") * 12 + yyyymm % 100 - 1
    )


def month_end_of_index(index: Column) -> Column:
    """Convert a `month_index` to its month-end date."""
    return _last_day(index / 12, index % 12 + 1)


def next_month_end(date_col: Column | str) -> Column:
    """Return the last day of the following month."""
    return F.last_day(F.add_months(date_col, 1))


def _is_valid_month(text: Column) -> Column:
    yyyymm = text.try_cast("int")
    # Requiring a six-digit value in exactly six bytes rules out signs and padding.
    return (
        (F.octet_length(text) == 6)
        & (yyyymm >= EARLIEST_MONTH)
        & ((yyyymm - 1) % 100 < 12)
    )


def _last_day(year: Column, month: Column) -> Column:
    return F.last_day(F.make_date(year.cast("int"), month, F.lit(1)))
