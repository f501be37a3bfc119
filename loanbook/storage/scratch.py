"""Shared scratch storage for intermediate results, which survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loanbook.storage.files import Location, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create an empty temporary directory under the cluster's checkpoint directory."""
    return TemporaryFolder(
        Location(spark, _checkpoint_folder(spark)), f"loanbook-{purpose}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back. The files are kept until the application ends.

    This truncates the lineage, prevents nondeterministic steps from being recomputed, and gives the
    optimizer accurate size statistics.
    """
    return _write_and_read_back(rows, scratch_folder(rows.sparkSession, "rows"))


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on exit so that a long-running stream does not accumulate them.

    The data is read back through ``spark``, which detaches a micro-batch from its streaming query's session.
    """
    with scratch_folder(spark, "rows") as folder:
        yield _write_and_read_back(rows, folder)


def _write_and_read_back(rows: DataFrame, folder: Location) -> DataFrame:
    output_path = (folder / "data").uri
    rows.write.parquet(output_path)
    return folder.spark.read.schema(rows.schema).parquet(output_path)


def _checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loanbook-"))
    return sc.getCheckpointDir()
