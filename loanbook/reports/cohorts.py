"""Loan lifetime reports: per-loan summaries, and default curves and grids by cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.aggregates import total
from loanbook.functions.codes import band
from loanbook.functions.months import month_index
from loanbook.models.history import LoanHistory, loan_window, loan_master
from loanbook.models.interest import total_interest_paid

SCORE_BANDS = (700, 750, 800)
LTV_BANDS = (60, 80, 95)


def loan_lifetime_summary(history: LoanHistory, origination: DataFrame) -> DataFrame:
    """Return one row per reported loan with its date range, first default, last state, loss and interest earned."""
    return (
        _summarize_loan_lifetimes(history)
        .join(total_interest_paid(history, "loan_num"), "loan_num", "left")
        .fillna({"interest_paid": 0.0})
        .join(
            loan_master(origination, "upb").withColumnRenamed("upb", "original_upb"),
            "loan_num",
            "left",
        )
    )


def vintage_default_curves(history: LoanHistory) -> DataFrame:
    """Compute cumulative default rate and loss by months on book, to compare vintage years at the same age.

    A loan's vintage year is taken from its earliest row, and its age is measured from that row.
    """
    cumulative_window = loan_window().rowsBetween(Window.unboundedPreceding, 0)
    age = month_index("month_reporting") - month_index(
        F.first("month_reporting").over(cumulative_window)
    )
    is_first_default = (F.col("curr_default") == 1) & (
        F.sum("curr_default").over(cumulative_window) == 1
    )
    totals_by_age = (
        history.panel("year", "curr_default", "actual_loss")
        .withColumns(
            {
                "year": F.first("year").over(cumulative_window),
                "age": age,
                "fell": is_first_default,
            }
        )
        .groupBy("year", "age")
        .agg(
            F.count("*").alias("loans"),
            F.count_if("fell").alias("defaults"),
            total("actual_loss").alias("loss"),
        )
    )
    cohort_window = Window.partitionBy("year").orderBy("age")
    curves = totals_by_age.withColumns(
        {
            # Every loan has exactly one row at age 0, so the first count is the cohort size.
            "cohort_loans": F.first("loans").over(cohort_window),
            "defaulted": F.sum("defaults").over(cohort_window),
            "cumulative_loss": F.sum("loss").over(cohort_window),
            "stands_until": F.coalesce(
                F.lead("age").over(cohort_window) - 1, F.col("age")
            ),
        }
    )
    # Forward-fill the cumulative values across ages at which no loan reported.
    return curves.withColumn(
        "months_on_book", F.explode(F.sequence("age", "stands_until"))
    ).select(
        "year",
        "months_on_book",
        "cohort_loans",
        F.when(F.col("months_on_book") == F.col("age"), F.col("defaults"))
        .otherwise(0)
        .alias("new_defaults"),
        (F.col("defaulted") / F.col("cohort_loans")).alias("cumulative_default_rate"),
        "cumulative_loss",
    )


def default_survival_curve(history: LoanHistory, origination: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier default-free survival by credit score band and months since the first report.

    Loans that exit or remain active without defaulting are right-censored at their last observed month.
    """
    first_default_month = F.col("first_default_month")
    duration = month_index(
        F.coalesce(first_default_month, F.col("last_month"))
    ) - month_index("first_month")
    event_counts = (
        _summarize_loan_lifetimes(history)
        .join(loan_master(origination, "credit_score"), "loan_num")
        .groupBy(
            band(F.col("credit_score"), SCORE_BANDS).alias("score_band"),
            duration.alias("duration"),
        )
        .agg(
            F.count(first_default_month).alias("defaults"),
            F.count_if(first_default_month.isNull()).alias("censored"),
        )
    )
    band_window = Window.partitionBy("score_band")
    at_risk = F.sum(F.col("defaults") + F.col("censored")).over(
        band_window.orderBy(F.desc("duration"))
    )
    survival = F.product(1 - F.col("defaults") / F.col("at_risk")).over(
        band_window.orderBy("duration")
    )
    return event_counts.withColumn("at_risk", at_risk).select(
        "score_band",
        "duration",
        "at_risk",
        "defaults",
        "censored",
        survival.alias("survival"),
    )


def score_ltv_default_grid(history: LoanHistory, origination: DataFrame) -> DataFrame:
    """Compute lifetime default rate and loss by credit score band and loan-to-value band; ``all`` marks subtotals."""
    bands = {
        "score_band": band(F.col("credit_score"), SCORE_BANDS),
        "ltv_band": band(F.col("ltv"), LTV_BANDS),
    }
    loan_count = F.count("*")
    default_count = F.count("first_default_month")
    return (
        loan_master(origination, "credit_score", "ltv")
        .withColumns(bands)
        .join(_summarize_loan_lifetimes(history), "loan_num", "left")
        .cube(*bands)
        .agg(
            loan_count.alias("loans"),
            default_count.alias("defaulted"),
            (default_count / loan_count).alias("default_rate"),
            total("total_loss").alias("total_loss"),
        )
        .fillna("all", list(bands))
    )


def _summarize_loan_lifetimes(history: LoanHistory) -> DataFrame:
    month = F.col("month_reporting")
    return (
        history.panel("curr_default", "loan_state", "actual_loss")
        .groupBy("loan_num")
        .agg(
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
            F.count("*").cast("int").alias("months_reported"),
            F.min(F.when(F.col("curr_default") == 1, month)).alias(
                "first_default_month"
            ),
            F.max_by("loan_state", month).alias("last_state"),
            total("actual_loss").alias("total_loss"),
        )
    )
