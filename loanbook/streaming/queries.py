"""Entry points that run each streaming job once over all available input in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanbook.models.portfolio import Portfolio
from loanbook.settings import RUN_DATE
from loanbook.sources.tables import stream_table
from loanbook.storage.scratch import scratch_folder
from loanbook.streaming.loans import DefaultAlerts, DefaultScores, LoanState
from loanbook.streaming.releases import ArchiveLoad, ReleaseWatch
from loanbook.streaming.totals import MonthlyMetrics, StateExposure


def stream_release_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Return when each release was first and last seen on the download page."""
    job = ReleaseWatch(scratch_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, folder, "download_pages"))


def stream_archive_load(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load archives as their downloads arrive, and summarize each vintage."""
    job = ArchiveLoad(scratch_folder(spark, "stream"), run_date)
    return job.catch_up(stream_table(spark, folder, "release_archives"))


def stream_monthly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the principal, loan count and loss per month."""
    job = MonthlyMetrics(scratch_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, folder, "raw_performance"))


def stream_state_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the balance and defaulted balance per month and state."""
    job = StateExposure(
        scratch_folder(spark, "stream"), Portfolio(spark, folder).origination
    )
    return job.catch_up(stream_table(spark, folder, "raw_performance"))


def stream_loan_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loan's latest status and balance."""
    job = LoanState(scratch_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, folder, "raw_performance"))


def stream_default_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert for each loan that has defaulted."""
    job = DefaultAlerts(scratch_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, folder, "raw_performance"))


def stream_default_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loan's latest probability of default."""
    job = DefaultScores(
        scratch_folder(spark, "stream"), Portfolio(spark, folder).origination
    )
    return job.catch_up(stream_table(spark, folder, "raw_performance"))
