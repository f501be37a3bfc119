"""Loan history and loan master data: the base datasets for every model that tracks loans over time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loanbook.functions.loans import is_default, loan_state, months_late
from loanbook.functions.months import month_index
from loanbook.operators.rows import max_row_per_key
from loanbook.operators.skew import KeyProfile, profile_keys, filter_by_keys
from loanbook.schemas import LOAN_MONTH_KEY
from loanbook.storage.scratch import materialize

# Reported columns included in the panel. Deduplication uses them in this order to break ties on load date.
PANEL_VALUES = (
    "current_delinquency_status",
    "zero_balance_code",
    "current_actual_upb",
    "year",
    "current_int_rate",
    "actual_loss",
    "zero_bal_removal_upb",
    "modification_flag",
    "remaining_months_to_legal_maturity",
)
# Panel columns derived from the delinquency status and the zero-balance code.
PANEL_STATES = {
    "months_late": lambda status, _: months_late(status),
    "curr_default": is_default,
    "loan_state": loan_state,
}


def default_flag() -> Column:
    """Return ``curr_default`` for a performance row: 1 if the loan is in default, else 0."""
    return is_default(
        F.col("current_delinquency_status"), F.col("zero_balance_code")
    ).alias("curr_default")


class LoanHistory:
    """Staged performance rows with a non-null loan number and reporting month.

    On first use, a single scan profiles those two columns to find the month range and detect hot loans (those
    with too many rows for one task). Models that share a history reuse this profile.
    """

    def __init__(
        self, performance_df: DataFrame, profile: KeyProfile | None = None
    ) -> None:
        """Pass a ``profile`` of these rows, or of a superset, to skip the profiling scan."""
        self._named = performance_df.where(F.col("loan_num").isNotNull())
        self._profile = profile
        self.rows = self._named.where(F.col("month_reporting").isNotNull())

    @property
    def profile(self) -> KeyProfile:
        """The distribution of rows across loans and the range of reporting months."""
        self._profile = self._profile or profile_keys(
            self._named, ["loan_num"], span="month_reporting"
        )
        return self._profile

    def since(self, month: date) -> LoanHistory:
        """Return the history from ``month`` onward.

        Earlier rows are never read unless this history has already been profiled.
        """
        return LoanHistory(
            self.rows.where(F.col("month_reporting") >= month), self._profile
        )

    def latest(self) -> LoanHistory:
        """Return the history for the latest month. Any new profiling scan covers only that month."""
        return self.since(
            self.rows.agg(F.max("month_reporting")).first()[0] or date.max
        )

    def shuffled_once(self, *columns: str) -> LoanHistory:
        """Select the given columns and repartition by loan, so that several models in a query share one shuffle.

        Spark reuses an exchange only if all its consumers need the same rows and columns. Unpacking the values after
        the shuffle blocks per-consumer filter pushdown and column pruning. A skewed history is returned unchanged,
        because repartitioning would send all rows of a hot loan to one task.
        """
        if self.profile.is_skewed:
            return self
        values = F.inline(F.array(F.struct("month_reporting", *columns)))
        return LoanHistory(
            self.profile.gathered(self.rows).select("loan_num", values), self.profile
        )

    @property
    def first_month(self) -> Column:
        """The earliest month across all loans, as a literal; null for an empty history."""
        return F.lit(self.profile.least).cast("date")

    @property
    def latest_month(self) -> Column:
        """The latest month across all loans, as a literal; null for an empty history."""
        return F.lit(self.profile.greatest).cast("date")

    def months_observed_after(self, month: Column | str) -> Column:
        """Return the number of calendar months from ``month`` to the history's latest month."""
        return month_index(self.latest_month) - month_index(month)

    def calendar(self) -> DataFrame:
        """Return a monthly date spine from the first through the latest month, including months with no data."""
        first, latest = (
            F.trunc(month, "month") for month in (self.first_month, self.latest_month)
        )
        starts = F.explode(F.sequence(first, latest, F.expr("INTERVAL 1 MONTH"))).alias(
            "start"
        )
        return (
            self.rows.sparkSession.range(1)
            .select(starts)
            .select(F.last_day("start").alias("month_reporting"))
        )

    def panel(self, *columns: str, loans_with: Column | None = None) -> DataFrame:
        """Return one row per loan and month with the given columns (default: all panel values and states).

        Deduplication keeps the latest load, breaking ties by the greatest values. The result is partitioned
        by loan, so windows, aggregations and joins by loan need no further shuffle. They cannot be skewed,
        since a loan has at most one row per calendar month. The partition count scales with the row count.

        ``loans_with`` should be a selective predicate. Only loans with at least one matching staged row are kept.
        """
        columns = columns or (*PANEL_VALUES, *PANEL_STATES)
        required_cols = {
            "zero_balance_code" if name in PANEL_STATES else name for name in columns
        }
        codes = F.col("current_delinquency_status"), F.col("zero_balance_code")
        exprs = (
            PANEL_STATES[name](*codes).alias(name) if name in PANEL_STATES else name
            for name in columns
        )
        return self._one_per_month(
            _dedup_order_columns(PANEL_VALUES, required_cols), loans_with
        ).select(*LOAN_MONTH_KEY, *exprs)

    def _one_per_month(
        self, order_by: Sequence[str], loans_with: Column | None
    ) -> DataFrame:
        df = self.rows.select(*LOAN_MONTH_KEY, *order_by)
        # Pre-aggregate hot loans to one row per month before repartitioning by loan.
        reduced_df = self.profile.by_part(
            lambda part: (
                max_row_per_key(part.of(df), LOAN_MONTH_KEY, order_by)
                if part.is_hot
                else part.of(df)
            )
        )
        if loans_with is not None:
            loan_keys_df = materialize(
                self.rows.where(loans_with).select("loan_num").distinct()
            )
            reduced_df = filter_by_keys(reduced_df, loan_keys_df, self.profile)
        next_month = F.lead("month_reporting").over(
            Window.partitionBy("loan_num").orderBy("month_reporting", *order_by)
        )
        is_superseded = next_month.eqNullSafe(F.col("month_reporting"))
        return (
            self.profile.gathered(reduced_df)
            .withColumn("beaten", is_superseded)
            .where(~F.col("beaten"))
        )


def loan_window() -> WindowSpec:
    """Return a window over panel rows, partitioned by loan and ordered by reporting month."""
    return Window.partitionBy("loan_num").orderBy("month_reporting")


def in_previous_month(value: Column | str) -> Column:
    """Return the value from the loan's panel row for the previous calendar month, or null if there is none."""
    gap = month_index("month_reporting") - month_index(
        F.lag("month_reporting").over(loan_window())
    )
    return F.when(gap == 1, F.lag(value).over(loan_window()))


def in_next_month(value: Column | str) -> Column:
    """Return the value from the loan's panel row for the next calendar month, or null if there is none."""
    gap = month_index(F.lead("month_reporting").over(loan_window())) - month_index(
        "month_reporting"
    )
    return F.when(gap == 1, F.lead(value).over(loan_window()))


def within_months(event: Column, months: int) -> Column:
    """Return 1 if the event occurs in the loan's panel rows within the next ``months`` calendar months, else 0."""
    next_event_month = F.min(F.when(event, F.col("month_reporting"))).over(
        loan_window().rowsBetween(1, months)
    )
    return F.when(
        month_index(next_event_month) - month_index("month_reporting") <= months, 1
    ).otherwise(0)


def loan_master(origination_df: DataFrame, *columns: str) -> DataFrame:
    """Return one staged origination row per loan with the given columns (default: all).

    Deduplication keeps the latest load, breaking ties by the greatest values in column order.
    """
    value_cols = [
        name for name in origination_df.columns if name not in ("loan_num", "date")
    ]
    columns = columns or (*value_cols, "date")
    valid_df = origination_df.where(F.col("loan_num").isNotNull())
    return max_row_per_key(
        valid_df, ["loan_num"], _dedup_order_columns(value_cols, set(columns))
    ).select("loan_num", *columns)


def _dedup_order_columns(
    tie_breakers: Sequence[str], required_cols: set[str]
) -> list[str]:
    """Return the load date and the tie-breakers through the last required one; later ones cannot affect the result."""
    last_index = max(
        (index for index, name in enumerate(tie_breakers) if name in required_cols),
        default=-1,
    )
    return ["date", *tie_breakers[: last_index + 1]]
