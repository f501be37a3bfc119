"""Micro-batch sinks: upserts by loan number and incremental aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.storage.files import Location
from loanbook.storage.scratch import materialized
from loanbook.storage.table import Table

DEFAULT_BUCKETS = 256
# Number of trailing characters of a loan number to ignore when bucketing, capped at a quarter of its length.
_SERIAL_DIGITS = 3


class BucketedLoanTable:
    """A table bucketed by loan number, so that a batch reads and rewrites only the affected buckets.

    Files arrive one vintage at a time, and loans within a vintage are numbered sequentially. Hashing a prefix
    co-locates consecutive loan numbers, whereas hashing the full number would make every batch touch every bucket.
    """

    def __init__(
        self, location: Location, columns: Mapping[str, str], buckets: int | None = None
    ) -> None:
        """The number of ``buckets`` is persisted at table creation and cannot change. Allow one per 10,000 loans."""
        metadata_file = location.parent / "_buckets" / f"{location.name}.json"
        if not metadata_file.exists():
            if location.exists():
                raise ValueError(
                    f"{location} does not say how it is bucketed; start the stream in a new folder"
                )
            metadata_file.write_json(buckets or DEFAULT_BUCKETS)
        if buckets not in (None, stored_buckets := metadata_file.read_json()):
            raise ValueError(f"{location} has {stored_buckets} buckets, not {buckets}")
        self._table = Table(location).create({**columns, "bucket": "int"}, ["bucket"])
        length = F.length("loan_num")
        prefix = F.left(
            "loan_num",
            length - F.least((length / 4).cast("int"), F.lit(_SERIAL_DIGITS)),
        )
        self.bucket = F.pmod(F.xxhash64(prefix), F.lit(stored_buckets)).cast("int")

    def buckets_of(self, loans_df: DataFrame) -> list[int]:
        """Return the distinct bucket IDs of the given loans."""
        return [
            bucket for (bucket,) in loans_df.select(self.bucket).distinct().collect()
        ]

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read the given buckets, or the whole table by default."""
        return self._table.read(buckets).drop("bucket")

    def append(self, df: DataFrame, change: str) -> None:
        """Append rows without modifying existing ones."""
        self._table.append(self._in_buckets(df), change)

    def replace_buckets(
        self, df: DataFrame, buckets: Sequence[int], change: str
    ) -> None:
        """Overwrite the given buckets with the rows of ``df``."""
        self._table.replace_partitions(self._in_buckets(df), buckets, change)

    def upsert(self, updates_df: DataFrame, change: str) -> None:
        """Upsert rows by loan number. Expects one row per loan."""
        with materialized(self._table.spark, updates_df) as source_df:
            if buckets := self.buckets_of(source_df):
                unchanged_df = self.read(buckets).join(
                    source_df, "loan_num", "left_anti"
                )
                self.replace_buckets(
                    unchanged_df.unionByName(source_df), buckets, change
                )

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", self.bucket).hint("rebalance", "bucket")


def add_to_totals(
    table: Table, amounts_df: DataFrame, keys: Sequence[str], change: str
) -> None:
    """Merge a batch's amounts into a small table of running totals per key. An all-null sum stays null."""
    existing_df = table.read()
    sum_exprs = (
        F.sum(name).alias(name) for name in existing_df.columns if name not in keys
    )
    table.overwrite(
        existing_df.unionByName(amounts_df).groupBy(*keys).agg(*sum_exprs), change
    )
