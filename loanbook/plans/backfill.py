"""Detect new releases and plan which vintages to backfill."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.months import month_end
from loanbook.operators.rows import union_all
from loanbook.schemas import Vintage
from loanbook.sources.pages import with_latest_release


def latest_loaded_vintage(raw_origination: DataFrame) -> DataFrame:
    """Return one row with the latest ``vintage`` (year, quarter) in production, which is null if nothing is loaded."""
    vintages_df = raw_origination.select("year", "quarter").distinct()
    return vintages_df.agg(F.max(F.struct("year", "quarter")).alias("vintage"))


def loaded_vintages(
    raw_origination: DataFrame, raw_performance: DataFrame
) -> DataFrame:
    """Summarize each production vintage: row counts, last load date, last month, and whether it is the latest."""
    metadata_cols = ["year", "quarter", "date"]
    combined_df = union_all(
        [
            raw_origination.select(*metadata_cols, F.lit(True).alias("originated")),
            raw_performance.select(
                *metadata_cols, F.lit(False).alias("originated"), "month_reporting"
            ),
        ]
    )
    is_latest = F.struct("year", "quarter").eqNullSafe(
        latest_loaded_vintage(raw_origination).scalar()
    )
    return (
        combined_df.groupBy("year", "quarter")
        .agg(
            F.count_if("originated").alias("origination_rows"),
            F.count_if(~F.col("originated")).alias("performance_rows"),
            F.max("date").alias("last_load_date"),
            F.max(month_end(F.col("month_reporting"))).alias("last_month"),
        )
        .withColumn("is_latest", is_latest)
    )


def backfill_plan(
    pages_df: DataFrame, raw_origination: DataFrame, start_year: int
) -> DataFrame:
    """Return each year to reload with its last quarter, or no rows unless the latest page shows a new release.

    A release may silently correct any vintage, so all years from ``start_year`` are included.
    """
    page_release = F.struct(
        F.col("release_year").alias("year"), F.col("release_quarter").alias("quarter")
    )
    latest_df = with_latest_release(pages_df).agg(
        F.max_by(page_release, F.struct("polled_at", "poll_id")).alias("release")
    )
    release = F.col("release")
    is_new = F.coalesce(
        release > latest_loaded_vintage(raw_origination).scalar(), F.lit(True)
    )
    last_quarter = F.when(
        F.col("year") == release["year"], release["quarter"]
    ).otherwise(4)
    return (
        latest_df.where(is_new & (release["year"] >= start_year))
        .withColumn("year", F.explode(F.sequence(F.lit(start_year), release["year"])))
        .select("year", last_quarter.alias("last_quarter"))
    )


def planned_vintages(plan: Iterable[Sequence[int]]) -> list[Vintage]:
    """Expand (year, last quarter) pairs into one vintage per quarter."""
    return [
        Vintage(year, quarter)
        for year, last_quarter in plan
        for quarter in range(1, last_quarter + 1)
    ]
