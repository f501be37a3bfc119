"""Validate downloaded release archives and extract their rows."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import date
from functools import cached_property, partial
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators.skew import broadcast_if_small
from loanbook.schemas import ARCHIVE_PREFIX, LAYOUTS, Layout, Vintage, to_ddl
from loanbook.session import get_shuffle_partitions
from loanbook.sources import unzip
from loanbook.sources.delimited import parse_blocks, with_vintage
from loanbook.storage.scratch import materialize, materialized

log = logging.getLogger(__name__)

# Pickle the unzip module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(unzip)

VALIDATION_COLUMNS = {
    "download_id": "bigint",
    "archive_id": "bigint",
    "year": "int",
    "quarter": "int",
    "status": "string",
    "members": "int",
}
_BLOCKS_SCHEMA = "date date, year int, quarter int, member int, text binary"


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list zip files as downloads, one archive per file, with a ``path`` instead of ``content``.

    Tasks stream each file from its path, so there is no size limit. A replaced file counts as a new download.
    """
    files = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True, pathGlobFilter="*.zip"
    )
    return files.select(
        F.xxhash64("path", "modificationTime", "length").alias("download_id"),
        F.xxhash64("path").alias("archive_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("fetched_at"),
        F.col("_metadata.file_path").alias("path"),
    )


def validate_downloads(downloads: DataFrame, until_valid: bool = False) -> DataFrame:
    """Validate each download and return its IDs, vintage, ``status`` and number of ``members``.

    The status is ``bad_signature`` (not a zip file), ``corrupt`` (truncated, damaged or empty), ``incomplete`` (one
    of the vintage's two files is missing) or ``valid``. Invalid content never fails the job. With ``until_valid``,
    downloads after an archive's first valid one are neither opened nor returned.
    """
    zips = _zips(downloads, LAYOUTS, "archive_id")
    if until_valid:
        zips = _repartition_for_unzip(zips, "archive_id").sortWithinPartitions(
            "archive_id", "download_id"
        )
    else:
        zips = _repartition_for_unzip(zips, "download_id")
    return zips.mapInArrow(
        partial(unzip.judge_batches, until_valid=until_valid),
        to_ddl(VALIDATION_COLUMNS),
    )


def select_first_valid_downloads(validation_results: DataFrame) -> DataFrame:
    """Return one row per archive with its first valid ``download_id``, or null if it has none."""
    first_valid_id = F.min(
        F.when(F.col("status") == unzip.STATUS_VALID, F.col("download_id"))
    )
    return validation_results.groupBy("archive_id", "year", "quarter").agg(
        first_valid_id.alias("download_id")
    )


@contextmanager
def unpacked_rows(
    spark: SparkSession, downloads: DataFrame, layouts: Collection[Layout]
) -> Iterator[dict[Layout, DataFrame]]:
    """Extract valid downloads with a load ``date`` into one DataFrame per layout, usable only within the context.

    Zip files are not splittable, so one task decompresses each archive, once for all layouts. The text is
    materialized in blocks so that parsing is distributed across the cluster regardless of archive size.
    """
    zips = _repartition_for_unzip(
        _zips(downloads, layouts, "date"), "download_id"
    ).drop("download_id")
    with materialized(
        spark, zips.mapInArrow(unzip.unpack_batches, _BLOCKS_SCHEMA)
    ) as blocks:
        yield {
            layout: parse_blocks(blocks.where(F.col("member") == member_index), layout)
            for member_index, layout in enumerate(layouts)
        }


class VintageCoverage(NamedTuple):
    """Counts of a vintage's archives with and without a valid download."""

    usable: int
    unusable: int


class Delivery:
    """A set of downloads, validated once, from which each archive's first valid download is read."""

    def __init__(
        self, downloads: DataFrame, vintages: Collection[Vintage] | None = None
    ) -> None:
        """If ``vintages`` is given, expect those vintages and skip all other downloads without opening them."""
        if vintages is not None:
            downloads = downloads.where(
                F.col("file_name").isin([f"{ARCHIVE_PREFIX}{v}.zip" for v in vintages])
            )
        self._downloads = downloads
        self._expected = set(vintages or ())

    @cached_property
    def coverage(self) -> dict[Vintage, VintageCoverage]:
        """Archive counts for each vintage present. Safe to collect: file names allow at most 40,000 vintages."""
        counts = self._archives.groupBy("year", "quarter").agg(
            F.count("download_id"), F.count_if(F.col("download_id").isNull())
        )
        return {
            Vintage(*row[:2]): VintageCoverage(*row[2:])
            for row in sorted(counts.collect())
        }

    @property
    def vintages(self) -> list[Vintage]:
        """The vintages with at least one valid download."""
        return [vintage for vintage, counts in self.coverage.items() if counts.usable]

    def problems(self) -> list[str]:
        """Return messages describing missing vintages and archives without a valid download."""
        missing = [
            f"{vintage} has no archive"
            for vintage in sorted(self._expected - self.coverage.keys())
        ]
        return missing + [
            f"{vintage} has {counts.unusable} archive(s) without a valid download"
            for vintage, counts in self.coverage.items()
            if counts.unusable
        ]

    def bad_archives(self) -> DataFrame:
        """The ``archive_id``, ``year`` and ``quarter`` of each archive without a valid download."""
        return self._archives.where(F.col("download_id").isNull()).drop("download_id")

    def log_problems(self) -> None:
        """Log a warning for each missing or incomplete vintage and each archive that must be downloaded again."""
        for problem in self.problems():
            log.warning("Incomplete load: %s", problem)
        if any(counts.unusable for counts in self.coverage.values()):
            for archive_id, *vintage in self.bad_archives().toLocalIterator():
                log.warning(
                    "Archive %d of %s has no valid download",
                    archive_id,
                    Vintage(*vintage),
                )

    def retries(self) -> DataFrame:
        """Summarize archives with a failed download. Those that have not ``recovered`` must be downloaded again."""
        failed = F.col("status") != unzip.STATUS_VALID
        return (
            validate_downloads(self._downloads)
            .groupBy("archive_id", "year", "quarter")
            .agg(
                F.count("*").alias("attempts"),
                F.count_if(failed).alias("failures"),
                F.max_by("status", F.when(failed, F.col("download_id"))).alias(
                    "last_failure"
                ),
                F.bool_or(~failed).alias("recovered"),
            )
            .where(F.col("failures") > 0)
        )

    def validation(self) -> DataFrame:
        """Return each download's validation status and whether it was selected for its archive."""
        results = materialize(validate_downloads(self._downloads))
        selected = select_first_valid_downloads(results).select(
            "download_id", F.lit(True).alias("chosen")
        )
        return (
            results.join(selected, "download_id", "left")
            .fillna({"chosen": False})
            .drop("year", "quarter")
        )

    def chosen(self) -> DataFrame:
        """Return the ``year`` and ``download_id`` of each archive's first valid download."""
        return self._archives.select("year", "download_id").dropna()

    def rows(
        self,
        layouts: Collection[Layout],
        run_date: date,
        years: Collection[int] | None = None,
    ) -> AbstractContextManager[dict[Layout, DataFrame]]:
        """Return `unpacked_rows` for the selected downloads, optionally filtered by vintage year."""
        selected = (
            self.chosen()
            if years is None
            else self.chosen().where(F.col("year").isin(*years))
        )
        selected = broadcast_if_small(
            selected, sum(counts.usable for counts in self.coverage.values())
        )
        downloads = self._downloads.join(
            selected, "download_id", "left_semi"
        ).withColumn("date", F.lit(run_date))
        return unpacked_rows(downloads.sparkSession, downloads, layouts)

    @cached_property
    def _archives(self) -> DataFrame:
        return materialize(
            select_first_valid_downloads(
                validate_downloads(self._downloads, until_valid=True)
            )
        )


def _zips(
    downloads: DataFrame, layouts: Collection[Layout], *extra_cols: str
) -> DataFrame:
    """Select each download's ID, vintage, content or path (as ``zip``) and expected member ``names``."""
    names = [
        F.format_string(f"{layout.file_prefix}%04dQ%d.txt", "year", "quarter")
        for layout in layouts
    ]
    source = F.col("content" if "content" in downloads.columns else "path").alias("zip")
    zip_files = with_vintage(downloads, ARCHIVE_PREFIX, "zip")
    return zip_files.select(
        "download_id",
        *extra_cols,
        "year",
        "quarter",
        source,
        F.array(*names).alias("names"),
    )


def _repartition_for_unzip(zips: DataFrame, partition_key: str) -> DataFrame:
    """Repartition with a fixed count to prevent AQE coalescing, since input size understates decompression cost."""
    return zips.repartition(get_shuffle_partitions(zips.sparkSession), partition_key)
