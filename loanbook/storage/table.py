"""Partitioned Parquet tables with crash-safe writes.

Spark's static overwrite clears the target before writing, so a job that fails midway loses data, and its
dynamic overwrite keeps months that are absent from the new data. This module instead writes to a staging
directory, records the directories to replace in a commit manifest, and swaps the data in with renames. The next
writer completes any interrupted swap. Replaced directories are backed up under ``_changes`` so that a bad load
can be rolled back. A table supports only one writer at a time.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.schemas import to_ddl
from loanbook.session import ScopedSetting
from loanbook.storage.files import Location

MAX_ROWS_PER_FILE = 5_000_000
# How long a reader waits for a swap to finish before assuming that the writer has failed.
SWAP_WAIT_SECONDS = 30

# Partition values that are unsafe as directory names (empty, too long, special characters) share a fallback
# partition. The original value is preserved in a separate column.
_SAFE_PARTITION_PATTERN = r"\A[0-9A-Za-z-]{1,16}\z"
FALLBACK_PARTITION = "~other"
RAW_PARTITION_COLUMN = "partition_text"

_LISTING_PARALLELISM_SETTING = ScopedSetting(
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_CONCURRENT_WRITERS_SETTING = ScopedSetting("spark.sql.maxConcurrentOutputFileWriters")
# Exceeds the number of files in a default-sized input split. Past this limit, Spark sorts the remaining rows.
_MAX_CONCURRENT_WRITERS = 64
_DEFINITION_FILE = "_table.json"
_CHANGES_FOLDER = "_changes"


class TableDefinition(NamedTuple):
    """A table's schema and partition columns."""

    columns: dict[str, str]
    partition_by: list[str]

    @property
    def text_partition(self) -> str | None:
        return next(
            (name for name in self.partition_by if self.columns[name] == "string"), None
        )

    def folders(self, values: Collection[int]) -> list[str]:
        """Return the top-level directory names for the given values of the first partition column."""
        return [f"{self.partition_by[0]}={value}" for value in sorted(set(values))]


class Table:
    """A Parquet table. Partitions are replaced at the level of the first partition column, an integer.

    Every write takes an optional idempotency key, ``change``, and is a no-op if that change has already been
    applied. A restarted job or a replayed micro-batch therefore takes effect exactly once.
    """

    def __init__(
        self,
        location: Location,
        on_change: Callable[[Table], None] = lambda table: None,
    ) -> None:
        """``on_change`` is called as the last step of every write, and again if that write has to be recovered."""
        self.spark = location.spark
        self._on_change = on_change
        self.location = location
        self.name = location.name
        self._root = location.parent
        self._changes = self._root / _CHANGES_FOLDER / self.name
        self._pending = self._changes / "pending.json"

    def exists(self) -> bool:
        return (self.location / _DEFINITION_FILE).exists()

    def describe(self) -> TableDefinition:
        """Return the stored schema and partitioning."""
        return TableDefinition(**(self.location / _DEFINITION_FILE).read_json())

    def create(
        self, columns: Mapping[str, str], partition_by: Sequence[str] = ()
    ) -> Table:
        """Recover any interrupted write, then create the table or check that its existing definition matches."""
        self.recover()
        expected_definition = TableDefinition(dict(columns), list(partition_by))
        if not self.exists():
            (self.location / _DEFINITION_FILE).write_json(expected_definition._asdict())
        elif self.describe() != expected_definition:
            raise ValueError(f"{self.location} exists with other columns or partitions")
        return self

    def has_applied(self, change: str) -> bool:
        """Return whether the given change has been fully applied."""
        return self._receipt(change).exists()

    def version(self) -> int:
        """Return the number of changes applied so far."""
        return len((self._changes / "applied").entries())

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table, optionally pruning the file listing to the given values of the first partition column."""
        deadline = time.monotonic() + SWAP_WAIT_SECONDS
        while self._pending.exists():
            if time.monotonic() > deadline:
                raise RuntimeError(
                    f"{self.location} is in the middle of a change; restart its job, or recover it"
                )
            time.sleep(0.1)
        definition = self.describe()
        paths = self._data_paths(definition, partitions)
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {data_type}) AS `{name}`"
                for name, data_type in definition.columns.items()
            )
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(
            to_ddl({**definition.columns, RAW_PARTITION_COLUMN: "string"})
        )
        # By default Spark would launch one listing task per directory.
        with _LISTING_PARALLELISM_SETTING.applied_to(
            self.spark, self.spark.sparkContext.defaultParallelism
        ):
            df = reader.option("basePath", self.location.uri).parquet(*paths)
        if self.has_unfit_text():
            # Use two scans rather than a conditional column to preserve partition pruning.
            partition_col = definition.text_partition
            is_fallback = F.col(partition_col).eqNullSafe(FALLBACK_PARTITION)
            df = df.where(~is_fallback).unionByName(
                df.where(is_fallback).withColumn(
                    partition_col, F.col(RAW_PARTITION_COLUMN)
                )
            )
        return df.select(*definition.columns)

    def has_unfit_text(self) -> bool:
        """Return whether the table has a fallback partition for values that are unsafe as directory names."""
        partition_col = self.describe().text_partition
        return partition_col is not None and self.location.contains(
            f"*/{partition_col}={FALLBACK_PARTITION}"
        )

    def append(self, df: DataFrame, change: str | None = None) -> None:
        """Append rows to the table."""
        self._apply(df, self.describe(), [], change)

    def replace_partitions(
        self,
        df: DataFrame,
        values: Collection[int],
        change: str | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite the partitions for the given values of the first partition column.

        A listed partition with no matching rows is emptied. Other rows are ignored and other partitions untouched.
        ``df`` may be read from this same table. Set ``clustered`` to skip the shuffle and sort when ``df`` comes
        directly from a table with the same partitioning.
        """
        definition = self.describe()
        filtered_df = df.where(F.col(definition.partition_by[0]).isin(*values))
        self._apply(
            filtered_df, definition, definition.folders(values), change, clustered
        )

    def overwrite(
        self, df: DataFrame, change: str | None = None, partition_by: Sequence[str] = ()
    ) -> None:
        """Create or fully replace the table, using the schema of ``df``."""
        self._apply(
            df, TableDefinition(dict(df.dtypes), list(partition_by)), None, change
        )

    def recover(self) -> None:
        """Complete the swap in the pending manifest, if any. Every step is idempotent, so it is safe to retry."""
        if not self._pending.exists():
            return
        manifest = self._pending.read_json()
        for folder in manifest["replaced"]:
            backup = self._changes / manifest["attempt"] / "previous" / folder
            if not backup.exists():
                (self._root / folder).move_to(backup)
        for source, target in manifest["incoming"].items():
            if (self._root / source).exists():
                _merge_folders(self._root / source, self._root / target)
        self._on_change(self)
        self._pending.move_to(self._receipt(manifest["change"]))

    def _data_paths(
        self, definition: TableDefinition, partitions: Collection[int] | None
    ) -> list[str]:
        if not definition.partition_by:
            return [self.location.uri]
        folders = self.location.entries()
        if partitions is not None:
            folders = sorted(set(folders) & set(definition.folders(partitions)))
        # Globbing the leaf directories lets Spark list them all in one job rather than one job per parent.
        leaf_glob = (
            "/*" * (len(definition.partition_by) - 1) if len(folders) > 1 else ""
        )
        return [f"{self.location / folder}{leaf_glob}" for folder in folders]

    def _receipt(self, change: str) -> Location:
        return self._changes / "applied" / f"{change}.json"

    def _apply(
        self,
        df: DataFrame,
        definition: TableDefinition,
        folders: list[str] | None,
        change: str | None,
        clustered: bool = False,
    ) -> None:
        """Stage and commit ``df``, replacing the given top-level ``folders``, or the whole table if ``None``."""
        self.recover()
        if change and self.has_applied(change):
            return
        attempt_id = uuid.uuid4().hex
        replaced_paths = self._present(folders)
        staging_path = f"{_CHANGES_FOLDER}/{self.name}/{attempt_id}/new"
        _write_parquet(df, definition, self._root / staging_path, clustered)
        if folders is None:
            (self._root / staging_path / _DEFINITION_FILE).write_json(
                definition._asdict()
            )
        # The change is committed once the manifest is written, even if this process fails right after.
        manifest = {
            "change": change or attempt_id,
            "attempt": attempt_id,
            "replaced": replaced_paths,
            "incoming": {staging_path: self.name},
        }
        self._pending.write_json(manifest)
        self.recover()

    def _present(self, folders: list[str] | None) -> list[str]:
        """Return the existing directories to be replaced, as paths relative to the table's parent directory."""
        if folders is not None:
            return [
                f"{self.name}/{folder}"
                for folder in self.location.entries()
                if folder in folders
            ]
        if not self.exists() and self.location.entries():
            raise FileExistsError(f"{self.location} holds files but is not a table")
        return [self.name] if self.location.exists() else []


def recover_tables(
    folder: Location, on_change: Callable[[Table], None] = lambda table: None
) -> None:
    """Complete the interrupted writes of all tables in a directory."""
    for name in (folder / _CHANGES_FOLDER).entries():
        Table(folder / name, on_change).recover()


def _write_parquet(
    df: DataFrame, definition: TableDefinition, target: Location, clustered: bool
) -> None:
    df = df.select(*definition.columns)
    if dict(df.dtypes) != definition.columns:
        raise ValueError(
            f"rows have the types {df.dtypes}, the table has {definition.columns}"
        )
    if partition_col := definition.text_partition:
        is_unsafe = ~F.col(partition_col).rlike(_SAFE_PARTITION_PATTERN)
        df = df.withColumns(
            {
                RAW_PARTITION_COLUMN: F.when(is_unsafe, F.col(partition_col)),
                partition_col: F.when(is_unsafe, FALLBACK_PARTITION).otherwise(
                    F.col(partition_col)
                ),
            }
        )
    if len(definition.partition_by) > 1 and not clustered:
        # Rebalance to limit the files per partition and split skewed partitions across tasks.
        df = df.hint("rebalance", *definition.partition_by)
    writer = df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
    # Without concurrent writers, Spark would sort each input split even though it is already clustered by partition.
    with (
        _CONCURRENT_WRITERS_SETTING.applied_to(df.sparkSession, _MAX_CONCURRENT_WRITERS)
        if clustered
        else nullcontext()
    ):
        writer.parquet(target.uri, partitionBy=definition.partition_by)


def _merge_folders(source: Location, target: Location) -> None:
    """Merge one directory tree into another with as few renames as possible."""
    if not target.exists():
        source.move_to(target)
        return
    for name in source.entries():
        _merge_folders(source / name, target / name)
