"""Monthly dashboard metrics: portfolio size, profit and loss, and default rates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.aggregates import weighted_mean
from loanbook.functions.months import month_end_of_index, month_index
from loanbook.models.defaults import outcome_tallies
from loanbook.models.history import LoanHistory
from loanbook.models.interest import total_interest_paid
from loanbook.models.predictions import Scoring
from loanbook.operators.rows import COPIES, as_counted, distinct_numbers, union_all
from loanbook.operators.skew import aggregate_by_key, profile_keys
from loanbook.schemas import LOAN_MONTH_KEY

DASHBOARD_SERIES = (
    "total_current_upb",
    "total_loans",
    "total_monthly_interest",
    "total_monthly_loss",
    "current_default_rate",
    "ever_bad_one_year_default_rate",
    "predicted_ever_bad_one_year_default_rate",
)
# Performance columns required by the history-based models, in addition to the loan-month key.
_SHARED_HISTORY_COLUMNS = (
    "current_delinquency_status",
    "zero_balance_code",
    "current_actual_upb",
    "curr_int_upb",
    "current_int_rate",
    "borrower_assistance_status_code",
    "payment_deferral",
)


def monthly_amounts(performance: DataFrame, *group_by: str) -> DataFrame:
    """Sum unpaid principal and realized loss by month and any ``group_by`` columns.

    Includes every staged row with a non-null month, even duplicates and rows without a loan number.
    """
    return (
        performance.where(F.col("month_reporting").isNotNull())
        .groupBy(*group_by, "month_reporting")
        .agg(
            F.sum("current_actual_upb").alias("total_current_upb"),
            F.sum("actual_loss").alias("total_monthly_loss"),
        )
    )


def monthly_principal(performance: DataFrame) -> DataFrame:
    """Return the portfolio's unpaid principal for each month."""
    return monthly_amounts(performance).select("month_reporting", "total_current_upb")


def monthly_loss(performance: DataFrame) -> DataFrame:
    """Return the monthly gain or loss (negative) on sales of defaulted loans. Months without a sale are omitted."""
    sales_df = performance.where(F.col("actual_loss").isNotNull())
    return monthly_amounts(sales_df).select("month_reporting", "total_monthly_loss")


def monthly_loan_count(performance: DataFrame, *group_by: str) -> DataFrame:
    """Return the exact distinct loan count by month and any ``group_by`` columns."""
    df = performance.where(F.col("month_reporting").isNotNull()).withColumn(
        "month", month_index("month_reporting")
    )
    return (
        distinct_numbers(df, [*group_by, "loan_num"], "month")
        .groupBy(*group_by, "month")
        .agg(F.count("loan_num").alias("total_loans"))
        .select(
            *group_by,
            month_end_of_index(F.col("month")).alias("month_reporting"),
            "total_loans",
        )
    )


def monthly_totals(performance: DataFrame, *group_by: str) -> DataFrame:
    """Return unpaid principal, distinct loan count and realized loss by month and any ``group_by`` columns."""
    return combine_metrics(
        [
            monthly_amounts(performance, *group_by),
            monthly_loan_count(performance, *group_by),
        ],
        *group_by,
    )


def monthly_interest(history: LoanHistory) -> DataFrame:
    """Return the interest paid in each month, recognizing arrears when they are settled."""
    return total_interest_paid(history, "month_reporting").withColumnRenamed(
        "interest_paid", "total_monthly_interest"
    )


def portfolio_risk(scoring: Scoring) -> DataFrame:
    """Compute the current, actual one-year and predicted one-year default rates of scored loans by month.

    The rates are means over all pairs of a default flag and a prediction for the same loan-month, computed from
    counts to avoid a many-to-many join. Loans in default are not scored, so the current rate is 0 unless a
    loan-month was reported as both performing and in default.
    """
    return _default_rates(scoring.counted_outcomes())


def portfolio_risk_from_tables(
    defaults_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    """Compute `portfolio_risk` from stored default flags and predictions."""
    start_month = predictions_df.agg(F.min("month_reporting")).scalar()
    combined_df = as_counted(
        union_all(
            [defaults_df.where(F.col("month_reporting") >= start_month), predictions_df]
        )
    )
    loan_months_df = aggregate_by_key(
        combined_df,
        profile_keys(combined_df, LOAN_MONTH_KEY),
        F.avg("prediction").alias("prediction"),
        F.count("prediction").alias("scores"),
        *(expr.alias(name) for name, expr in outcome_tallies().items()),
    )
    matched_df = loan_months_df.where((F.col("scores") > 0) & (F.col("reports") > 0))
    return _default_rates(matched_df.withColumnRenamed("scores", COPIES))


def combine_metrics(metrics: Iterable[DataFrame], *group_by: str) -> DataFrame:
    """Merge metric tables into one row per month and group, with nulls for missing metrics (as in a full outer join)."""
    combined_df = union_all(metrics)
    agg_exprs = (
        F.max(name).alias(name)
        for name in DASHBOARD_SERIES
        if name in combined_df.columns
    )
    return combined_df.groupBy(*group_by, "month_reporting").agg(*agg_exprs)


def shared_history(performance: DataFrame) -> LoanHistory:
    """Build a history that lets a query reuse one shuffle for default flags, scores, interest and loan counts."""
    return LoanHistory(performance).shuffled_once(*_SHARED_HISTORY_COLUMNS)


def with_loan_counts(history: LoanHistory, metrics: Iterable[DataFrame]) -> DataFrame:
    """Add the history's loan counts to the metrics with `combine_metrics`, using 0 for months with no loans."""
    return combine_metrics([*metrics, monthly_loan_count(history.rows)]).fillna(
        {"total_loans": 0}
    )


def dashboard_series(origination: DataFrame, performance: DataFrame) -> DataFrame:
    """Compute all dashboard series from the two staged tables."""
    history = shared_history(performance)
    interest_df = monthly_interest(history)
    risk_df = portfolio_risk(Scoring(history, origination))
    return with_loan_counts(
        history, [monthly_amounts(performance), interest_df, risk_df]
    )


def _default_rates(scored_df: DataFrame) -> DataFrame:
    """Compute monthly default rates from `COPIES`-weighted predictions and their loan-month outcome counts."""
    pair_counts = {
        name: F.col(name) * F.col(COPIES)
        for name in ("reports", "in_default", "known", "went_bad")
    }
    return scored_df.groupBy("month_reporting").agg(
        (F.sum(pair_counts["in_default"]) / F.sum(pair_counts["reports"])).alias(
            "current_default_rate"
        ),
        F.try_divide(F.sum(pair_counts["went_bad"]), F.sum(pair_counts["known"])).alias(
            "ever_bad_one_year_default_rate"
        ),
        weighted_mean(F.col("prediction"), pair_counts["reports"]).alias(
            "predicted_ever_bad_one_year_default_rate"
        ),
    )
