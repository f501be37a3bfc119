"""Observed defaults: each loan's current default flag and one-year default outcome."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.models.history import LoanHistory, default_flag
from loanbook.operators.rows import COPIES
from loanbook.operators.skew import KeyPart, salted_join
from loanbook.operators.windows import coarse_window
from loanbook.schemas import LOAN_MONTH_KEY

HORIZON = 12


def actual_defaults(history: LoanHistory, horizon: int = HORIZON) -> DataFrame:
    """Compute default flags for every row of the history, preserving duplicates.

    ``ever_bad_one_year_default`` is 1 if any of the loan's next ``horizon`` rows is in default. The window is
    row-based, so reporting gaps extend the period it covers. The flag is null for a loan's last row, and for
    months less than a full horizon before the portfolio's latest month.
    """
    flags_df = history.rows.select(*LOAN_MONTH_KEY, default_flag())
    return history.profile.by_part(
        lambda part: part.in_full(
            _look_ahead(history, part, part.of(flags_df), horizon)
        )
    )


@cache
def outcome_tallies() -> dict[str, Column]:
    """Return aggregate expressions that count `actual_defaults` rows, weighted by `COPIES`.

    The counts cover all rows, rows in default, rows with a known outcome and rows with a default outcome.
    """
    copies = F.col(COPIES)
    outcome = F.col("ever_bad_one_year_default")
    conditions = {
        "reports": F.col("curr_default").isNotNull(),
        "in_default": F.col("curr_default") == 1,
        "known": outcome.isNotNull(),
        "went_bad": outcome == 1,
    }
    return {
        name: F.sum(F.when(condition, copies).otherwise(0))
        for name, condition in conditions.items()
    }


def with_outcomes(
    history: LoanHistory, part: KeyPart, flags_df: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Add the `outcome_tallies` of each loan-month to the rows of a `KeyPart`.

    The input holds the part's rows from any start month onward, with the key, ``curr_default`` and
    ``value_cols``. Rows of non-hot loans are returned sorted by those columns, in that order, so a downstream
    window needs no extra shuffle or sort.
    """
    count_exprs = outcome_tallies()
    if part.is_hot:
        defaults_df = _look_ahead(history, part, flags_df.drop(*value_cols))
        counts_df = defaults_df.groupBy(*LOAN_MONTH_KEY).agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        return salted_join(
            flags_df, counts_df, LOAN_MONTH_KEY, left_profile=history.profile
        )
    loan_month_window = Window.partitionBy(*LOAN_MONTH_KEY)
    defaults_df = _look_ahead(history, part, flags_df, tie_breakers=value_cols)
    return defaults_df.withColumns(
        {name: expr.over(loan_month_window) for name, expr in count_exprs.items()}
    )


def _look_ahead(
    history: LoanHistory,
    part: KeyPart,
    flags_df: DataFrame,
    horizon: int = HORIZON,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    # A hot loan has at most two distinct rows per calendar month, regardless of its row count.
    window = coarse_window(
        flags_df,
        part,
        ["month_reporting", "curr_default", *tie_breakers],
        ahead=horizon,
    )
    future_default = F.max("curr_default").over(window.spec.rowsBetween(1, horizon))
    is_observable = F.col("month_reporting") <= F.add_months(
        history.latest_month, -horizon
    )
    return window.with_columns(
        ever_bad_one_year_default=F.when(is_observable, future_default)
    ).counted()
