"""Point-in-time features for each loan-month, built from origination terms and performance history to date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.months import month_end, month_index
from loanbook.models.history import loan_window, loan_master

# Origination columns used to derive features.
_LOAN_TERM_COLUMNS = """
    first_payment_month int_rate loan_purpose credit_score upb ltv dti occupancy_status num_borrowers mi_percentage
""".split()
# A month's market rate is the mean rate of loans whose first payment falls within this trailing window.
_MARKET_RATE_WINDOW_MONTHS = 4


def is_holdout() -> Column:
    """Flag loans whose number ends in 0, 1 or 2, which are held out from training for model evaluation."""
    return F.substring("loan_num", -1, 1).isin("0", "1", "2")


def loan_month_features(panel: DataFrame, origination: DataFrame) -> DataFrame:
    """Return the panel rows that have origination data, with every feature added as a non-null column.

    Each model selects the features it needs, and Spark's column pruning skips the rest.
    """
    loan_terms = loan_master(origination, *_LOAN_TERM_COLUMNS)
    joined = panel.join(loan_terms, "loan_num").join(
        F.broadcast(_market_rates(loan_terms)), "month_reporting", "left"
    )
    return joined.withColumns(
        _term_features() | _month_features() | _history_features()
    )


def _term_features() -> dict[str, Column]:
    return {
        "score": _in_range_or_default("credit_score", 300, 850, usual=740),
        "first_ltv": _in_range_or_default("ltv", 1, 200, usual=75),
        "debt_to_income": _in_range_or_default("dti", 1, 100, usual=35),
        "insured_percent": _in_range_or_default("mi_percentage", 0, 100, usual=0),
        "sole_borrower": _indicator(F.col("num_borrowers") == 1),
        "investment": _indicator(F.col("occupancy_status") == "I"),
        "cash_out": _indicator(F.col("loan_purpose") == "C"),
    }


def _month_features() -> dict[str, Column]:
    rate = _in_range_or_default(
        F.coalesce("current_int_rate", "int_rate"), 0, 25, usual=4
    )
    incentive = F.greatest(
        F.least(F.zeroifnull(rate - F.col("market_rate")), F.lit(2)), F.lit(-2)
    )
    # In the month a loan is sold, use its balance at removal.
    balance = F.coalesce("zero_bal_removal_upb", "current_actual_upb")
    return {
        "rate": rate,
        "incentive": incentive,
        "positive_incentive": F.greatest(incentive, F.lit(0)),
        "log_balance": F.log(_in_range_or_default(balance, 1, 1e8, usual=200_000)),
        "amortized_ltv": _in_range_or_default(
            F.col("ltv") * F.try_divide(balance, F.col("upb")), 0, 200, usual=70
        ),
        "late_30": _indicator(F.col("months_late") == 1),
        "late_60": _indicator(F.col("months_late") == 2),
        "modified": _indicator(F.col("modification_flag").isin("Y", "P")),
        # REO dispositions (09) and loan sales (15), as opposed to property sales before REO acquisition.
        "late_sale": _indicator(F.col("zero_balance_code").isin("09", "15")),
    }


def _history_features() -> dict[str, Column]:
    cumulative_window = loan_window()
    past_year_window = loan_window().rowsBetween(-12, -1)
    months_on_book = month_index("month_reporting") - month_index(
        F.first("month_reporting").over(cumulative_window)
    )
    return {
        "log_age": F.log1p(months_on_book),
        "log_recent_late_months": F.log1p(
            F.count_if(F.col("months_late") > 0).over(past_year_window)
        ),
        "log_default_months": F.log1p(
            F.sum("curr_default").over(cumulative_window) - F.col("curr_default")
        ),
    }


def _market_rates(loan_terms: DataFrame) -> DataFrame:
    """Compute the rolling mean rate of new loans. The result has at most one row per month, so it can be broadcast."""
    monthly_totals = (
        loan_terms.where(F.col("int_rate") > 0)
        .groupBy(month_end(F.col("first_payment_month")).alias("began"))
        .agg(F.sum("int_rate").alias("rates"), F.count("*").alias("loans"))
    )
    return (
        monthly_totals.withColumn(
            "later",
            F.explode(F.sequence(F.lit(0), F.lit(_MARKET_RATE_WINDOW_MONTHS - 1))),
        )
        .groupBy(
            F.last_day(F.add_months("began", F.col("later"))).alias("month_reporting")
        )
        .agg((F.sum("rates") / F.sum("loans")).alias("market_rate"))
    )


def _in_range_or_default(
    value: Column | str, lower_bound: float, upper_bound: float, usual: float
) -> Column:
    """Cast the value to double, imputing ``usual`` if it is null or out of range."""
    double_value = (F.col(value) if isinstance(value, str) else value).cast("double")
    return F.when(
        double_value.between(lower_bound, upper_bound), double_value
    ).otherwise(usual)


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1.0).otherwise(0.0)
