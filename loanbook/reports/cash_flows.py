"""Cash flow reports: scheduled payments, prepayment speeds, balance roll-forward and realized yields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.aggregates import total
from loanbook.functions.loans import (
    REPAID_CODE,
    annuity_factor,
    has_plausible_terms,
    level_payment,
    monthly_rate,
)
from loanbook.functions.months import month_index, next_month_end
from loanbook.models.history import (
    LoanHistory,
    loan_window,
    in_next_month,
    in_previous_month,
)

# Bisection bounds for the monthly yield, and the iterations needed for a precision of 1e-10.
_YIELD_BOUNDS = (-0.1, 0.1)
_BISECTION_ITERATIONS = 31

_ROLL_FORWARD_COLUMNS = (
    "opening_upb",
    "entered_upb",
    "increased_upb",
    "repaid_upb",
    "closed_upb",
    "unreported_upb",
    "closing_upb",
)


def scheduled_payment(origination: DataFrame) -> DataFrame:
    """Compute each origination row's monthly rate, first month's interest and level payment.

    The payment is null when the loan terms are implausible.
    """
    upb = F.col("upb")
    rate_pct = F.col("int_rate")
    term = F.col("loan_term")
    return origination.select(
        "loan_num",
        monthly_rate(rate_pct).alias("monthly_rate"),
        (upb * monthly_rate(rate_pct)).alias("first_interest"),
        F.when(
            has_plausible_terms(rate_pct, term), level_payment(upb, rate_pct, term)
        ).alias("monthly_payment"),
    )


def cash_flow_projection(history: LoanHistory) -> DataFrame:
    """Project scheduled monthly interest and principal for the loans open in the latest month.

    An amortization schedule is proportional to the balance, so loans with the same rate and term are pooled
    before the schedules are exploded into months.
    """
    rate_pct = F.col("current_int_rate")
    remaining_term = F.col("remaining_months_to_legal_maturity")
    is_open = F.col("zero_balance_code").isNull() & (F.col("current_actual_upb") > 0)
    pools = (
        history.latest()
        .panel()
        .where(is_open & has_plausible_terms(rate_pct, remaining_term))
        .groupBy(rate_pct, remaining_term.cast("int").alias("term"))
        .agg(F.count("*").alias("loans"), F.sum("current_actual_upb").alias("balance"))
    )
    term = F.col("term")
    payment = F.col("payment")
    opening_balance = F.col("opening")
    interest = opening_balance * monthly_rate(rate_pct)
    return (
        pools.withColumn("payment", level_payment(F.col("balance"), rate_pct, term))
        .withColumn("months_ahead", F.explode(F.sequence(F.lit(1), term)))
        # The opening balance is the present value of the remaining payments.
        .withColumn(
            "opening",
            payment
            * annuity_factor(monthly_rate(rate_pct), term - F.col("months_ahead") + 1),
        )
        .groupBy("months_ahead")
        .agg(
            F.sum("loans").alias("loans"),
            F.sum(opening_balance).alias("opening_upb"),
            F.sum(interest).alias("interest"),
            F.sum(payment - interest).alias("principal"),
        )
    )


def prepayment_speeds(history: LoanHistory) -> DataFrame:
    """Compute the share of each vintage year's opening balance paid off in full, monthly and annualized."""
    opening_balance = F.col("opening")
    active_balance = F.when(
        F.col("zero_balance_code").isNull(), F.col("current_actual_upb")
    )
    # Cap the rate at 1, since two sums of the same balances can differ by floating-point error.
    prepayment_rate = F.least(F.col("prepaid_upb") / F.col("opening_upb"), F.lit(1.0))
    return (
        history.panel("year", "current_actual_upb", "zero_balance_code")
        .withColumn("opening", in_previous_month(active_balance))
        .where(opening_balance > 0)
        .groupBy("year", "month_reporting")
        .agg(
            F.count("*").alias("loans"),
            F.sum(opening_balance).alias("opening_upb"),
            total(
                F.when(F.col("zero_balance_code") == REPAID_CODE, opening_balance)
            ).alias("prepaid_upb"),
        )
        .withColumns(
            {
                "monthly_rate": prepayment_rate,
                "annual_rate": 1 - F.pow(1 - prepayment_rate, 12),
            }
        )
    )


def balance_roll_forward(history: LoanHistory) -> DataFrame:
    """Reconcile opening to closing unpaid principal for every calendar month in the history.

    closing = opening + entered + increased - repaid - closed - unreported, where *entered* and *unreported*
    are the balances of loans that have a row in only one of the two months.
    """
    month = F.col("month_reporting")
    balance = F.col("balance")
    previous_balance = F.col("before")
    is_closed = F.col("zero_balance_code").isNotNull()
    monthly_totals = (
        history.panel("current_actual_upb", "zero_balance_code")
        .withColumn("balance", F.zeroifnull("current_actual_upb"))
        .withColumns(
            {"before": in_previous_month(balance), "after": in_next_month(balance)}
        )
        .groupBy(month)
        .agg(
            F.sum(F.when(previous_balance.isNull(), balance)).alias("entered_upb"),
            F.sum(F.when(balance > previous_balance, balance - previous_balance)).alias(
                "increased_upb"
            ),
            F.sum(
                F.when(
                    (balance < previous_balance) & ~is_closed,
                    previous_balance - balance,
                )
            ).alias("repaid_upb"),
            F.sum(
                F.when(
                    (balance < previous_balance) & is_closed, previous_balance - balance
                )
            ).alias("closed_upb"),
            F.sum(balance).alias("closing_upb"),
            F.sum(balance).alias("opening_upb"),
            F.sum(F.when(F.col("after").isNull(), balance)).alias("unreported_upb"),
        )
    )
    # Shift two amounts to the next month: the closing balance becomes its opening balance, and the balance of
    # loans that stop reporting becomes its unreported balance.
    effective_month = F.when(
        F.col("movement").isin("opening_upb", "unreported_upb"), next_month_end(month)
    ).otherwise(month)
    movements = (
        monthly_totals.unpivot(month, list(_ROLL_FORWARD_COLUMNS), "movement", "amount")
        .groupBy(effective_month.alias("month_reporting"))
        .agg(
            *(
                F.sum(F.when(F.col("movement") == name, F.col("amount"))).alias(name)
                for name in _ROLL_FORWARD_COLUMNS
            )
        )
    )
    return history.calendar().join(movements, "month_reporting", "left").fillna(0.0)


def loan_realized_yield(history: LoanHistory) -> DataFrame:
    """Compute each closed loan's internal rate of return on its first balance, from repayments, interest and loss.

    The yield is twelve times the monthly rate, or null if the monthly rate is not between -10% and 10%. A loan has
    at most one cash flow per calendar month, which bounds the size of the array passed to the solver.
    """
    month, balance = F.col("month"), F.col("balance")
    months_elapsed = F.zeroifnull(month - F.lag(month).over(loan_window()))
    accrued_balance = F.lag(balance).over(loan_window()) * (
        1 + months_elapsed * F.lag("percent").over(loan_window()) / 1200
    )
    closed_loans = (
        history.panel(
            "current_actual_upb", "current_int_rate", "actual_loss", "zero_balance_code"
        )
        .withColumnsRenamed(
            {"current_actual_upb": "balance", "current_int_rate": "percent"}
        )
        .fillna(0.0)
        .withColumn("month", month_index("month_reporting"))
        .withColumns(
            {
                "gap": months_elapsed,
                "amount": F.coalesce(
                    accrued_balance - balance + F.col("actual_loss"), -balance
                ),
            }
        )
        .groupBy("loan_num")
        .agg(
            F.collect_list(F.struct(month, "gap", "amount")).alias("flows"),
            (F.max(month) - F.min(month)).alias("months_held"),
            F.min_by(balance, month).alias("invested"),
            F.max_by(F.col("zero_balance_code").isNotNull(), month).alias("closed"),
        )
        .where((F.col("months_held") > 0) & (F.col("invested") > 0) & F.col("closed"))
        .withColumn("flows", _fill_missing_months(F.col("flows")))
    )
    return closed_loans.select(
        "loan_num",
        "months_held",
        (12 * _internal_rate_of_return(F.col("flows"))).alias("annual_yield"),
    )


def _fill_missing_months(cash_flows: Column) -> Column:
    """Return the amounts in reverse chronological order, filling unreported months with 0."""
    return F.flatten(
        F.transform(
            F.sort_array(cash_flows, asc=False),
            lambda flow: F.concat(
                F.array(flow["amount"]), F.array_repeat(F.lit(0.0), flow["gap"] - 1)
            ),
        )
    )


def _present_value(cash_flows: Column, growth_factor: Column) -> Column:
    """Discount monthly cash flows (latest first) using Horner's rule. ``growth_factor`` is 1 + the monthly rate."""
    return F.aggregate(
        cash_flows, F.lit(0.0), lambda acc, amount: acc / growth_factor + amount
    )


def _internal_rate_of_return(cash_flows: Column) -> Column:
    """Find a monthly rate with zero net present value by bisection, or null if the bounds do not bracket it."""
    low, high = _YIELD_BOUNDS
    steps = F.lit(
        [(high - low) / 2**exponent for exponent in range(2, _BISECTION_ITERATIONS + 1)]
    )
    growth_factor = F.aggregate(
        steps,
        F.lit(1 + (low + high) / 2),
        lambda guess, step: guess + step * F.signum(_present_value(cash_flows, guess)),
    )
    is_bracketed = (_present_value(cash_flows, F.lit(1 + low)) > 0) & (
        _present_value(cash_flows, F.lit(1 + high)) < 0
    )
    return F.when(is_bracketed, growth_factor - 1)
