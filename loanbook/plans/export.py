"""Export the metric tables to the dashboard's separate data store."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.codes import decode
from loanbook.models.catalog import METRIC_TABLES
from loanbook.operators.rows import union_all
from loanbook.session import run_concurrently
from loanbook.storage.files import Location
from loanbook.storage.table import Table


class Target(Protocol):
    """A destination for exported tables."""

    spark: SparkSession

    def replace(self, table_name: str, rows: DataFrame) -> None:
        """Create the table, or overwrite both its data and its schema."""

    def read(self, table_name: str) -> DataFrame:
        """Read the table from the target."""


class FolderTarget:
    """An export target that writes one Parquet directory per table."""

    def __init__(self, folder: Location) -> None:
        self.spark = folder.spark
        self._folder = folder

    def replace(self, table_name: str, rows: DataFrame) -> None:
        Table(self._folder / table_name).overwrite(rows)

    def read(self, table_name: str) -> DataFrame:
        return Table(self._folder / table_name).read()


class CatalogTarget:
    """An export target that writes to a Spark catalog schema, such as ``dashboard`` or ``reporting.dashboard``."""

    def __init__(self, spark: SparkSession, schema: str) -> None:
        self.spark = spark
        self._schema = schema
        spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)", args={"name": schema}
        )

    def replace(self, table_name: str, rows: DataFrame) -> None:
        rows.write.mode("overwrite").saveAsTable(f"{self._schema}.{table_name}")

    def read(self, table_name: str) -> DataFrame:
        return self.spark.table(f"{self._schema}.{table_name}")


class JdbcTarget:
    """An export target that writes to a database over JDBC. The JDBC driver must be on Spark's classpath."""

    def __init__(
        self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self._url = url
        self._properties = dict(properties or {})

    def replace(self, table_name: str, rows: DataFrame) -> None:
        rows.write.jdbc(
            self._url, table_name, mode="overwrite", properties=self._properties
        )

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.jdbc(self._url, table_name, properties=self._properties)


def export_tables(
    read_table: Callable[[str], DataFrame],
    target: Target,
    table_names: Sequence[str] = METRIC_TABLES,
) -> None:
    """Export the named tables with their schemas. Each is fully overwritten, so no stale months remain."""
    run_concurrently(
        target.spark,
        lambda table: target.replace(*table),
        [(name, read_table(name)) for name in table_names],
    )


def exported_values(
    target: Target, table_names: Sequence[str] = METRIC_TABLES
) -> DataFrame:
    """Read back the exported data as one row per table, month and metric, with the metric's stored data type."""
    return union_all(_unpivot_metrics(name, target.read(name)) for name in table_names)


def _unpivot_metrics(table_name: str, df: DataFrame) -> DataFrame:
    metric_types = {
        column: dtype for column, dtype in df.dtypes if column != "month_reporting"
    }
    return df.unpivot(
        "month_reporting", list(metric_types), "column_name", "metric_value"
    ).select(
        F.lit(table_name).alias("table_name"),
        "month_reporting",
        "column_name",
        decode(F.col("column_name"), metric_types).alias("column_type"),
        F.col("metric_value").cast("double"),
    )
