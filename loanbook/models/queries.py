"""Query entry points that run the models against a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.models import defaults, history, interest, metrics
from loanbook.models.portfolio import Portfolio
from loanbook.storage.scratch import scratch_folder
from loanbook.storage.table import Table


def stage_origination(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the origination table and store it."""
    return _stored("stage_origination", Portfolio(spark, folder).origination)


def stage_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the performance table and store it."""
    return _stored("stage_performance", Portfolio(spark, folder).performance)


def loan_master(spark: SparkSession, folder: str) -> DataFrame:
    """Return one origination row per loan."""
    return history.loan_master(Portfolio(spark, folder).origination)


def loan_month_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per loan and month, with its delinquency state."""
    return Portfolio(spark, folder).history.panel()


def actual_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current default flag and one-year default outcome for each loan-month."""
    return defaults.actual_defaults(Portfolio(spark, folder).history)


def scorecard_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scorecard features for each performing loan-month."""
    return Portfolio(spark, folder).scoring.features()


def default_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the one-year probability of default for each performing loan-month."""
    return Portfolio(spark, folder).scoring.predictions()


def loan_interest_paid(spark: SparkSession, folder: str) -> DataFrame:
    """Return interest due and interest paid for each loan-month."""
    return interest.loan_interest_paid(Portfolio(spark, folder).history)


def monthly_interest(spark: SparkSession, folder: str) -> DataFrame:
    """Return interest paid per month."""
    return metrics.monthly_interest(Portfolio(spark, folder).history)


def monthly_principal(spark: SparkSession, folder: str) -> DataFrame:
    """Return unpaid principal per month."""
    return metrics.monthly_principal(Portfolio(spark, folder).performance)


def monthly_loan_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct loans per month."""
    return metrics.monthly_loan_count(Portfolio(spark, folder).performance)


def monthly_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Return realized loss per month."""
    return metrics.monthly_loss(Portfolio(spark, folder).performance)


def portfolio_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual and predicted default rates per month."""
    return metrics.portfolio_risk(Portfolio(spark, folder).scoring)


def dashboard_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return all monthly series in one wide table."""
    portfolio = Portfolio(spark, folder)
    return metrics.dashboard_series(portfolio.origination, portfolio.performance)


def _stored(table_name: str, df: DataFrame) -> DataFrame:
    table = Table(scratch_folder(df.sparkSession, "models") / table_name)
    table.overwrite(df)
    return table.read()
