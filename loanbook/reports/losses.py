"""Credit loss reports: historical loss severity and expected loss on the current portfolio."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.aggregates import weighted_mean
from loanbook.functions.loans import LIQUIDATION_CODES
from loanbook.models.history import LoanHistory
from loanbook.models.predictions import Scoring
from loanbook.operators.median import aggregate_with_median
from loanbook.operators.rows import COPIES, union_all
from loanbook.schemas import LOAN_MONTH_KEY
from loanbook.storage.scratch import materialize

SALE_COLUMNS = ("zero_balance_code", "actual_loss", "zero_bal_removal_upb")


def is_measured_sale() -> Column:
    """Check whether a panel row is a liquidation with a reported loss and a positive removal balance."""
    is_liquidated = F.col("zero_balance_code").isin(*LIQUIDATION_CODES)
    return (
        is_liquidated
        & F.col("actual_loss").isNotNull()
        & (F.col("zero_bal_removal_upb") > 0)
    )


def measured_sales(history: LoanHistory) -> DataFrame:
    """Return the panel rows that satisfy `is_measured_sale`."""
    return history.panel(*SALE_COLUMNS, loans_with=is_measured_sale()).where(
        is_measured_sale()
    )


def loss_severity(history: LoanHistory) -> DataFrame:
    """Compute overall and median loss severity (the share of the balance lost) by year and liquidation type."""
    loan_severity = -F.col("actual_loss") / F.col("zero_bal_removal_upb")
    liquidations = materialize(
        measured_sales(history).withColumns(
            {"report_year": F.year("month_reporting"), "own_severity": loan_severity}
        )
    )
    removed_upb = F.sum("zero_bal_removal_upb")
    total_loss = F.sum("actual_loss")
    return aggregate_with_median(
        liquidations,
        ["report_year", "zero_balance_code"],
        "own_severity",
        "median_severity",
        F.count("*").alias("liquidations"),
        removed_upb.alias("removed_upb"),
        total_loss.alias("total_loss"),
        (-total_loss / removed_upb).alias("severity"),
    )


def loan_exposures(scoring: Scoring) -> DataFrame:
    """Return each scored loan-month that has a positive balance, with its vintage year and mean ``probability``."""
    balance = F.col("current_actual_upb")
    balances = scoring.scored_history.panel("year", "current_actual_upb").where(
        balance > 0
    )
    return (
        scoring.scored_history.profile.gathered(
            union_all([balances, scoring.pooled_predictions()])
        )
        .groupBy(*LOAN_MONTH_KEY)
        .agg(
            F.max("year").alias("year"),
            F.max(balance).alias("current_actual_upb"),
            weighted_mean(F.col("prediction"), F.col(COPIES)).alias("probability"),
        )
        .dropna(subset=["current_actual_upb", "probability"])
    )


def expected_loss(scoring: Scoring) -> DataFrame:
    """Compute one-year expected loss per month and vintage year: probability of default * balance * severity.

    Severity is point-in-time: it covers all liquidations through the month, so later data never changes a
    month's results.
    """
    balance = F.col("current_actual_upb")
    probability = F.col("probability")
    exposures = (
        loan_exposures(scoring)
        .groupBy("month_reporting", "year")
        .agg(
            F.count("*").alias("loans"),
            F.sum(balance).alias("exposure"),
            F.sum(probability * balance).alias("expected_default_upb"),
        )
    )
    monthly_liquidations = (
        measured_sales(scoring.history)
        .groupBy("month_reporting")
        .agg(
            F.sum("actual_loss").alias("lost"),
            F.sum("zero_bal_removal_upb").alias("sold"),
        )
    )
    # An unpartitioned window is safe here because the input is already aggregated by month and vintage year.
    cumulative_window = Window.orderBy("month_reporting")
    return (
        union_all([exposures, monthly_liquidations])
        .withColumn(
            "severity",
            -F.sum("lost").over(cumulative_window)
            / F.sum("sold").over(cumulative_window),
        )
        .withColumn("expected_loss", F.col("expected_default_upb") * F.col("severity"))
        .where(F.col("loans").isNotNull())
        .drop("lost", "sold")
    )
