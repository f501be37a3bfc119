"""Streaming jobs that monitor the publisher's download page and ingest downloaded archives."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.operators.skew import broadcast_if_small
from loanbook.schemas import LAYOUTS, ORIGINATION, PERFORMANCE
from loanbook.session import run_concurrently
from loanbook.sources.archives import (
    VALIDATION_COLUMNS,
    select_first_valid_downloads,
    validate_downloads,
    unpacked_rows,
)
from loanbook.sources.pages import with_latest_release
from loanbook.sources.unzip import STATUS_VALID
from loanbook.storage.files import Location
from loanbook.storage.scratch import materialized
from loanbook.storage.table import Table
from loanbook.storage.warehouse import Warehouse
from loanbook.streaming.job import StreamJob

_ZIP_COLUMNS = {
    "download_id": "bigint",
    "file_name": "string",
    "content": "binary",
    "date": "date",
    "change": "string",
}


class ReleaseWatch(StreamJob):
    """Logs when each release was first and last seen as the latest, from a stream of download page polls."""

    output_mode = "complete"

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self._log = Table(folder / "release_log").create(
            {
                "release_year": "int",
                "release_quarter": "int",
                "first_seen_at": "timestamp",
                "last_seen_at": "timestamp",
                "polls": "bigint",
            }
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            with_latest_release(stream_df)
            .where(F.col("links") > 0)
            .groupBy("release_year", "release_quarter")
            .agg(
                F.min("polled_at").alias("first_seen_at"),
                F.max("polled_at").alias("last_seen_at"),
                F.count("*").alias("polls"),
            )
        )

    def absorb(self, batch_df: DataFrame, change: str) -> None:
        # Never skip a replayed batch: consuming it is what updates the state store, and the overwrite is idempotent.
        self._log.overwrite(batch_df)

    def result(self) -> DataFrame:
        return self._log.read()


class ArchiveLoad(StreamJob):
    """Loads each archive's first valid download from a stream into the audit tables exactly once.

    The job's directory is a `Warehouse`, where the tables can be audited and published. Every download is recorded
    with its validation status, including rejected ones. Loaded zips are retained alongside the tables to identify
    the rows to replace if an earlier valid download of the same archive arrives late.
    """

    def __init__(self, folder: Location, run_date: date | None = None) -> None:
        """``run_date`` sets the load date of the rows. It defaults to the day on which they are loaded."""
        super().__init__(folder)
        self._run_date = run_date
        self._verdicts = Table(folder / "downloads").create(VALIDATION_COLUMNS)
        self._zips = Table(folder / "loaded_archives").create(_ZIP_COLUMNS)
        self._audit = {layout: Warehouse(folder).audit(layout) for layout in LAYOUTS}

    def rejected_downloads(self) -> DataFrame:
        return self._verdicts.read().where(F.col("status") != STATUS_VALID)

    def absorb(self, batch_df: DataFrame, change: str) -> None:
        with (
            materialized(self.spark, validate_downloads(batch_df)) as validation_df,
            materialized(
                self.spark, self._downloads_to_load(validation_df)
            ) as selected_df,
        ):
            self._load(batch_df, selected_df, change)
            # Write the validation results last, so a replay before this point selects the same downloads.
            self._verdicts.append(validation_df, change)

    def result(self) -> DataFrame:
        """Return download, rejection and loaded archive counts per vintage, with audit table totals."""
        vintage_keys = ["year", "quarter"]
        is_valid = F.col("status") == STATUS_VALID
        download_stats_df = (
            self._verdicts.read()
            .groupBy(*vintage_keys)
            .agg(
                F.count("*").alias("downloads"),
                F.count_if(~is_valid).alias("rejected"),
                F.count_distinct(F.when(is_valid, F.col("archive_id"))).alias(
                    "archives"
                ),
            )
        )
        origination_stats_df = (
            self._audit[ORIGINATION]
            .read()
            .groupBy(*vintage_keys)
            .agg(F.count("*").alias("origination_rows"))
        )
        performance_stats_df = (
            self._audit[PERFORMANCE]
            .read()
            .groupBy(*vintage_keys)
            .agg(
                F.count("*").alias("performance_rows"),
                F.sum("current_actual_upb").alias("total_current_upb"),
            )
        )
        summary_df = download_stats_df.join(
            origination_stats_df, vintage_keys, "left"
        ).join(performance_stats_df, vintage_keys, "left")
        return summary_df.fillna(0, ["origination_rows", "performance_rows"])

    def _load(self, batch_df: DataFrame, selected_df: DataFrame, change: str) -> None:
        selected_count = selected_df.count()
        if not selected_count:
            return
        selected_df, load_date = broadcast_if_small(selected_df, selected_count), F.lit(
            self._run_date or date.today()
        )
        incoming_df = batch_df.join(
            selected_df, "download_id", "left_semi"
        ).withColumns({"date": load_date, "change": F.lit(change)})
        self._zips.append(incoming_df.dropDuplicates(["download_id"]), change)

        # Read the stored zips back so that a replay on a later day keeps the original load date.
        new_zips_df = self._zips.read().where(F.col("change") == change)
        affected_years = [
            row.year
            for row in selected_df.dropna(subset="loaded_id")
            .select("year")
            .distinct()
            .collect()
        ]
        if affected_years:
            superseded_df = self._zips.read().join(
                selected_df.select(F.col("loaded_id").alias("download_id")),
                "download_id",
            )
            self._take_out(superseded_df, affected_years, f"{change}-superseded")
        with unpacked_rows(self.spark, new_zips_df, LAYOUTS) as dfs_by_layout:
            run_concurrently(
                self.spark,
                lambda layout: self._audit[layout].append(
                    dfs_by_layout[layout], change
                ),
                LAYOUTS,
            )

    def _take_out(self, zips_df: DataFrame, years: list[int], change: str) -> None:
        """Delete one matching row from the audit tables for each row in the given zips."""
        with unpacked_rows(self.spark, zips_df, LAYOUTS) as dfs_by_layout:
            for layout, table in self._audit.items():
                table.replace_partitions(
                    table.read(years).exceptAll(dfs_by_layout[layout]), years, change
                )

    def _downloads_to_load(self, validation_df: DataFrame) -> DataFrame:
        """Return each archive's first valid download in the batch, unless an earlier one (``loaded_id``) is loaded."""
        loaded_df = select_first_valid_downloads(self._verdicts.read()).select(
            "archive_id", F.col("download_id").alias("loaded_id")
        )
        return (
            select_first_valid_downloads(validation_df)
            .dropna(subset="download_id")
            .join(loaded_df, "archive_id", "left")
            .where(
                F.col("loaded_id").isNull()
                | (F.col("download_id") < F.col("loaded_id"))
            )
        )
