"""Batch and streaming readers for the input tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanbook.schemas import (
    DOWNLOADS_SCHEMA,
    LAYOUTS,
    LINES_SCHEMA,
    PAGES_SCHEMA,
    Layout,
)
from loanbook.storage.files import Location
from loanbook.storage.table import Table

SCHEMAS = {
    **{layout.production_table: layout.schema for layout in LAYOUTS},
    **{layout.audit_table: layout.schema for layout in LAYOUTS},
    "release_archives": DOWNLOADS_SCHEMA,
    "release_lines": LINES_SCHEMA,
    "download_pages": PAGES_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table of that name if the folder is a warehouse, else its file or folder ``<name>.parquet``."""
    table_location = Location(spark, folder) / name
    if table_location.exists():
        return Table(table_location).read()
    return spark.read.schema(SCHEMAS[name]).parquet(f"{table_location}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = 256 << 30
) -> DataFrame:
    """Read ``<name>.parquet`` as a file stream, with a soft limit of ``batch_bytes`` per micro-batch.

    The source may be a single file or a folder, optionally partitioned. Warehouse tables are rejected because
    publishing rewrites their files, which would make the stream process the same rows twice.
    """
    if (Location(spark, folder) / name).exists():
        raise ValueError(
            f"{folder} is a warehouse, whose files get replaced; stream from where {name} arrives"
        )
    source = Location(spark, folder) / f"{name}.parquet"
    if not source.exists():
        raise FileNotFoundError(f"there is no table at {source}")
    # Spark can stream a single file only if its path is a glob pattern.
    path = source.uri if source.is_folder() else f"{folder}/{{{source.name}}}"
    stream = (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )
    return stream.select(*StructType.fromDDL(SCHEMAS[name]).names)


def read_production_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the published origination and performance tables."""
    return [read_table(spark, folder, layout.production_table) for layout in LAYOUTS]


def read_audit_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the origination and performance audit tables, which hold rows pending validation."""
    return [read_table(spark, folder, layout.audit_table) for layout in LAYOUTS]


def read_production_and_audit(
    spark: SparkSession, folder: str, layout: Layout
) -> list[DataFrame]:
    """Read the production and audit tables for a layout."""
    return [
        read_table(spark, folder, name)
        for name in (layout.production_table, layout.audit_table)
    ]
