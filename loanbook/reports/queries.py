"""Report queries that read their inputs from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.models.portfolio import Portfolio
from loanbook.reports import (
    backtests,
    cash_flows,
    cohorts,
    composition,
    delinquency,
    losses,
    sketches,
    tail_risk,
)


def origination_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return origination volume and credit quality per vintage quarter, per year and overall."""
    return composition.origination_profile(Portfolio(spark, folder).origination)


def segment_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly portfolio size, loss and default rate by state, purpose and other origination attributes."""
    portfolio = Portfolio(spark, folder)
    return composition.segment_metrics(portfolio.history, portfolio.origination)


def servicer_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten largest servicers per month, with their market share and default rate."""
    portfolio = Portfolio(spark, folder)
    return composition.servicer_ranking(portfolio.history, portfolio.origination)


def refinance_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each loan's refinance chain back to the original loan."""
    return composition.refinance_chains(Portfolio(spark, folder).origination)


def delinquency_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly loan counts and balances per delinquency bucket."""
    return delinquency.delinquency_buckets(Portfolio(spark, folder).history)


def whole_book_default_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current and one-year default rates of the whole portfolio per month."""
    return delinquency.whole_book_default_rates(Portfolio(spark, folder).history)


def roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-to-month transition rates between delinquency states, per calendar year."""
    return delinquency.roll_rates(Portfolio(spark, folder).history)


def lifetime_default_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Return long-horizon default and payoff probabilities per vintage year."""
    return delinquency.lifetime_default_probability(Portfolio(spark, folder).history)


def delinquency_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loan's delinquency episodes and their outcomes."""
    return delinquency.delinquency_episodes(Portfolio(spark, folder).history)


def modification_redefault(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 6-, 12- and 24-month redefault rates of modified loans."""
    return delinquency.modification_redefault(Portfolio(spark, folder).history)


def loan_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each loan's full reporting history in one row."""
    portfolio = Portfolio(spark, folder)
    return cohorts.loan_lifetime_summary(portfolio.history, portfolio.origination)


def vintage_default_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative default rate and loss by months on book, per vintage year."""
    return cohorts.vintage_default_curves(Portfolio(spark, folder).history)


def default_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the default-free survival probability by credit score band and loan age."""
    portfolio = Portfolio(spark, folder)
    return cohorts.default_survival_curve(portfolio.history, portfolio.origination)


def score_ltv_default_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lifetime default rate and loss by credit score and loan-to-value."""
    portfolio = Portfolio(spark, folder)
    return cohorts.score_ltv_default_grid(portfolio.history, portfolio.origination)


def scheduled_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loan's level monthly payment under its original terms."""
    return cash_flows.scheduled_payment(Portfolio(spark, folder).origination)


def cash_flow_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project the scheduled interest and principal of open loans to maturity."""
    return cash_flows.cash_flow_projection(Portfolio(spark, folder).history)


def prepayment_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly and annualized prepayment rates per vintage year."""
    return cash_flows.prepayment_speeds(Portfolio(spark, folder).history)


def balance_roll_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the monthly change in unpaid principal by cause."""
    return cash_flows.balance_roll_forward(Portfolio(spark, folder).history)


def loan_realized_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Return the realized annual yield of each closed loan."""
    return cash_flows.loan_realized_yield(Portfolio(spark, folder).history)


def loss_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fraction of the balance lost when defaulted loans are sold."""
    return losses.loss_severity(Portfolio(spark, folder).history)


def expected_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Return the one-year expected loss per month and vintage year."""
    return losses.expected_loss(Portfolio(spark, folder).scoring)


def portfolio_loss_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the median and tail quantiles of the simulated one-year defaulted balance and loss."""
    return tail_risk.loss_quantiles(Portfolio(spark, folder).scoring)


def scorecard_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted and actual default rates by predicted risk band."""
    return backtests.scorecard_calibration(Portfolio(spark, folder).scoring)


def scorecard_discrimination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the scorecard's discriminatory power per month."""
    return backtests.scorecard_discrimination(Portfolio(spark, folder).scoring)


def score_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Measure monthly drift in predicted risk, using the first scored year as the baseline."""
    return backtests.score_stability(Portfolio(spark, folder).scoring)


def scorecard_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each scorecard condition's contribution to predicted risk per month."""
    return backtests.scorecard_contributions(Portfolio(spark, folder).scoring)


def approx_loan_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of loans and defaulted loans per month, per year and overall."""
    return sketches.approx_loan_counts(Portfolio(spark, folder).history)


def approx_balance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly percentiles of balance, interest rate and current loan-to-value."""
    return sketches.approx_balance_quantiles(Portfolio(spark, folder).performance)
