"""Delinquency and cure reports. Unlike the models, these reports count calendar months, not rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.aggregates import total
from loanbook.functions.codes import decode
from loanbook.functions.loans import REO_ACQUISITION_STATUS
from loanbook.functions.months import month_index
from loanbook.models.history import (
    LoanHistory,
    loan_window,
    in_next_month,
    within_months,
)

# Markov chain states for `lifetime_default_probability`: the transient states, then the two absorbing states.
_TRANSIENT_STATES = ("current", "late_30", "late_60")
_MARKOV_STATES = (*_TRANSIENT_STATES, "default", "exit")
_ABSORBING_STATE_MAP = {
    "late_90": "default",
    "reo": "default",
    "liquidated": "default",
    "prepaid": "exit",
    "removed": "exit",
}


def delinquency_buckets(history: LoanHistory) -> DataFrame:
    """Build the monthly ageing report: loan count and balance per state, with their shares of the monthly total."""
    month_window = Window.partitionBy("month_reporting")
    return (
        history.panel("loan_state", "current_actual_upb")
        .groupBy("month_reporting", "loan_state")
        .agg(
            F.count("*").alias("loans"), total("current_actual_upb").alias("total_upb")
        )
        .withColumns(
            {
                "loan_share": F.col("loans") / F.sum("loans").over(month_window),
                "upb_share": F.try_divide(
                    "total_upb", F.sum("total_upb").over(month_window)
                ),
            }
        )
    )


def whole_book_default_rates(history: LoanHistory) -> DataFrame:
    """Compute each month's current default rate for all loans and one-year rate for open, non-defaulted loans.

    The dashboard's rates cover only scored loans, which excludes early years and loans already in default.
    """
    is_at_risk = (F.col("curr_default") == 0) & F.col("zero_balance_code").isNull()
    one_year_rate = F.avg(F.when(is_at_risk, F.col("defaults_soon")))
    return (
        history.panel("curr_default", "zero_balance_code")
        .withColumn("defaults_soon", within_months(F.col("curr_default") == 1, 12))
        .groupBy("month_reporting")
        .agg(
            F.count("*").alias("loans"),
            F.avg("curr_default").alias("current_default_rate"),
            F.count_if(is_at_risk).alias("at_risk"),
            F.when(
                history.months_observed_after("month_reporting") >= 12, one_year_rate
            ).alias("one_year_default_rate"),
        )
    )


def roll_rates(history: LoanHistory) -> DataFrame:
    """Compute month-over-month state transition rates, grouped by the year of the earlier month."""
    transition_counts = (
        _transitions(history, "current_actual_upb")
        .groupBy(
            F.year("month_reporting").alias("report_year"), "from_state", "to_state"
        )
        .agg(
            F.count("*").alias("transitions"),
            total("current_actual_upb").alias("total_upb"),
        )
    )
    from_state_total = F.sum("transitions").over(
        Window.partitionBy("report_year", "from_state")
    )
    return transition_counts.withColumn(
        "roll_rate", F.col("transitions") / from_state_total
    )


def lifetime_default_probability(
    history: LoanHistory, horizons: Sequence[int] = (12, 36, 60, 120, 360)
) -> DataFrame:
    """Estimate default and exit probabilities within each horizon, per vintage year and starting state.

    Each vintage's observed monthly transitions define a Markov chain with default and exit as absorbing states.
    """
    to_state = F.coalesce(
        decode(F.col("to_state"), _ABSORBING_STATE_MAP), F.col("to_state")
    )
    transition_probs = (
        _transitions(history, "year")
        .where(
            F.col("from_state").isin(*_TRANSIENT_STATES)
            & (F.col("to_state") != "unknown")
        )
        .groupBy("year", "from_state")
        .agg(
            F.array(
                *(F.avg((to_state == state).cast("int")) for state in _MARKOV_STATES)
            ).alias("shares")
        )
    )
    markov_chains = transition_probs.groupBy("year").agg(
        F.map_from_entries(F.collect_list(F.struct("from_state", "shares"))).alias(
            "observed"
        )
    )
    # States with no observed outgoing transitions, including default and exit, are treated as absorbing.
    matrix = F.transform(
        F.lit(list(_MARKOV_STATES)),
        lambda s: F.coalesce(F.col("observed")[s], _one_hot_distribution(s)),
    )
    horizon_distribution = F.aggregate(
        F.sequence(F.lit(1), "horizon"),
        _one_hot_distribution(F.col("start_state")),
        lambda acc, _: _apply_transition_matrix(acc, F.col("matrix")),
    )
    return (
        markov_chains.select(
            "year",
            matrix.alias("matrix"),
            F.explode(F.lit(list(_TRANSIENT_STATES))).alias("start_state"),
        )
        .withColumn("horizon", F.explode(F.lit(list(horizons))))
        .withColumn("reached", horizon_distribution)
        .select(
            "year",
            "start_state",
            "horizon",
            *(
                F.col("reached")[_MARKOV_STATES.index(state)].alias(
                    f"{state}_probability"
                )
                for state in ("default", "exit")
            ),
        )
    )


def delinquency_episodes(history: LoanHistory) -> DataFrame:
    """Return each run of consecutive delinquent months per loan, with its length, worst delinquency and outcome."""
    is_delinquent = (F.col("months_late") >= 1) | (
        F.col("current_delinquency_status") == REO_ACQUISITION_STATUS
    )
    # Gaps and islands: month index minus row number is constant across consecutive months.
    episode_id = month_index("month_reporting") - F.row_number().over(loan_window())
    outcome = (
        F.when(F.col("zero_balance_code").isNotNull(), "closed")
        .when(F.col("then_late") == 0, "cured")
        .when(F.col("month_reporting") == history.latest_month, "open")
        .otherwise("unknown")
    )
    return (
        history.panel("months_late", "current_delinquency_status", "zero_balance_code")
        .withColumn("then_late", in_next_month("months_late"))
        .where(is_delinquent)
        .withColumn("episode", episode_id)
        .groupBy("loan_num", "episode")
        .agg(
            F.min("month_reporting").alias("start_month"),
            F.max("month_reporting").alias("end_month"),
            F.count("*").cast("int").alias("months"),
            F.max("months_late").alias("worst_months_late"),
            F.max_by(outcome, "month_reporting").alias("outcome"),
        )
        .drop("episode")
    )


def modification_redefault(
    history: LoanHistory, horizons: Sequence[int] = (6, 12, 24)
) -> DataFrame:
    """Compute the redefault rate within each horizon after a loan's first modification, by modification year.

    Only modifications seasoned for the full horizon are counted.
    """
    month = F.col("month_reporting")
    modification_month = F.col("modified")
    horizon = F.col("horizon")
    is_newly_modified = F.col("modification_flag") == "Y"
    first_modification_month = F.min(F.when(is_newly_modified, month)).over(
        loan_window()
    )
    redefault_month = F.min(
        F.when((F.col("curr_default") == 1) & (month > modification_month), month)
    )
    is_seasoned = history.months_observed_after(modification_month) >= horizon
    return (
        history.panel("modification_flag", "curr_default", loans_with=is_newly_modified)
        .withColumn("modified", first_modification_month)
        .where(modification_month.isNotNull())
        .groupBy("loan_num", "modified")
        .agg(
            (month_index(redefault_month) - month_index(modification_month)).alias(
                "months_to_default"
            )
        )
        .withColumn("horizon", F.explode(F.lit(list(horizons))))
        .groupBy(F.year(modification_month).alias("modification_year"), "horizon")
        .agg(
            F.count_if(is_seasoned).alias("loans"),
            F.count_if(is_seasoned & (F.col("months_to_default") <= horizon)).alias(
                "redefaults"
            ),
        )
        .withColumn("redefault_rate", F.try_divide("redefaults", "loans"))
    )


def _transitions(history: LoanHistory, *columns: str) -> DataFrame:
    """Return panel rows that have a row in the next calendar month, with ``from_state`` and ``to_state``."""
    panel = history.panel("loan_state", *columns).withColumnRenamed(
        "loan_state", "from_state"
    )
    return panel.withColumn("to_state", in_next_month("from_state")).dropna(
        subset="to_state"
    )


def _one_hot_distribution(state: Column) -> Column:
    """Return the distribution over the Markov states that assigns probability 1 to ``state``."""
    return F.transform(
        F.lit(list(_MARKOV_STATES)), lambda s: (s == state).cast("double")
    )


def _apply_transition_matrix(distribution: Column, matrix: Column) -> Column:
    """Advance the state distribution by one month."""
    return F.transform(
        distribution,
        lambda _, j: sum(
            distribution[i] * matrix[i][j] for i in range(len(_MARKOV_STATES))
        ),
    )
