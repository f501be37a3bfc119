"""Queries for inspecting the publisher's source data in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.sources import delimited
from loanbook.sources.archives import Delivery
from loanbook.sources.pages import with_latest_release
from loanbook.sources.tables import read_table


def latest_release(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest released quarter for each download page snapshot."""
    return with_latest_release(read_table(spark, folder, "download_pages")).drop(
        "polled_at"
    )


def archive_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each download's validation status and whether it was selected for its archive."""
    return Delivery(read_table(spark, folder, "release_archives")).validation()


def download_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Return attempt and failure counts, the last failure and recovery status for archives with a failed download."""
    return Delivery(read_table(spark, folder, "release_archives")).retries()


def malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source lines that the loader would silently pad, truncate or fill with nulls."""
    return delimited.malformed_lines(read_table(spark, folder, "release_lines"))
