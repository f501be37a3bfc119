"""Register stored tables in a Spark catalog so that any session sharing it can query them by name.

The tables are external: they point to the warehouse directories, and the catalog does not manage their data.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.descriptions import COLUMN_DESCRIPTIONS, TABLE_DESCRIPTIONS
from loanbook.operators.rows import union_all
from loanbook.storage.files import Location
from loanbook.storage.table import FALLBACK_PARTITION, RAW_PARTITION_COLUMN, Table


def register_table(table: Table, schema: str) -> None:
    """Create the schema and catalog table if they are missing, and sync the partition metadata.

    Only tables in ``TABLE_DESCRIPTIONS`` are registered; internal job state is not. Once a table contains month
    values that are unsafe as directory names, it is exposed as a view that restores the original values.
    """
    if table.name not in TABLE_DESCRIPTIONS:
        return
    spark = table.spark
    name = f"{schema}.{table.name}"
    definition = table.describe()
    _execute_sql(spark, "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)", schema)
    is_view = (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "VIEW"
    )
    if not is_view:
        _register_folder(table, name, definition.columns)
        if not table.has_unfit_text():
            return
        _execute_sql(spark, "DROP TABLE IDENTIFIER(:name)", name)
    _register_folder(
        table, f"{name}_stored", {**definition.columns, RAW_PARTITION_COLUMN: "string"}
    )
    partition_col = definition.text_partition
    base_table = f"IDENTIFIER({_quote_sql_string(f'{name}_stored')})"
    restored_columns = _format_column_list(
        RAW_PARTITION_COLUMN if column == partition_col else column
        for column in definition.columns
    )
    statement = f"""
        CREATE OR REPLACE VIEW IDENTIFIER({_quote_sql_string(name)}) ({", ".join(map(_column_ddl, definition.columns))})
        COMMENT {_quote_sql_string(TABLE_DESCRIPTIONS[table.name])} AS
        SELECT {_format_column_list(definition.columns)} FROM {base_table} WHERE `{partition_col}` IS DISTINCT FROM '{FALLBACK_PARTITION}'
        UNION ALL SELECT {restored_columns} FROM {base_table} WHERE `{partition_col}` = '{FALLBACK_PARTITION}'
    """
    spark.sql(statement)


def data_dictionary(
    spark: SparkSession, schema: str, table_names: Iterable[str]
) -> DataFrame:
    """Return the type, row count, null count and descriptions for each column of the given catalog tables."""

    def profile_table(name: str) -> DataFrame:
        df = spark.table(f"{schema}.{name}")
        description = spark.catalog.getTable(f"{schema}.{name}").description
        column_profiles = (
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(column.name).alias("column_name"),
                F.lit(column.dataType.simpleString()).alias("column_type"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(column.name)).alias("null_count"),
                F.lit(description).alias("table_description"),
                F.lit(column.metadata.get("comment")).alias("column_description"),
            )
            for column in df.schema
        )
        return df.agg(F.array(*column_profiles).alias("columns"))

    return union_all(map(profile_table, table_names)).select(F.inline("columns"))


def _register_folder(table: Table, name: str, columns: dict[str, str]) -> None:
    spark = table.spark
    partition_by = table.describe().partition_by
    uri = table.location.qualified
    statement = f"""
        CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({", ".join(_column_ddl(*column) for column in columns.items())})
        USING parquet {f"PARTITIONED BY ({_format_column_list(partition_by)})" if partition_by else ""}
        COMMENT {_quote_sql_string(TABLE_DESCRIPTIONS[table.name])} LOCATION {_quote_sql_string(uri)}
    """
    _execute_sql(spark, statement, name)
    details = dict(
        row[:2]
        for row in _execute_sql(
            spark, "DESCRIBE EXTENDED IDENTIFIER(:name)", name
        ).collect()
    )
    if details.get("Type") != "EXTERNAL" or Location(
        spark, unquote(details["Location"])
    ).qualified != unquote(uri):
        raise ValueError(f"{name} exists and is not an external table at {uri}")
    if partition_by:
        _execute_sql(spark, "REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", name)
    spark.catalog.refreshTable(name)


def _execute_sql(spark: SparkSession, statement: str, name: str) -> DataFrame:
    return spark.sql(statement, args={"name": name})


def _column_ddl(column: str, kind: str = "") -> str:
    return f"`{column}` {kind} COMMENT {_quote_sql_string(COLUMN_DESCRIPTIONS[column])}"


def _format_column_list(columns: Iterable[str]) -> str:
    return ", ".join(f"`{column}`" for column in columns)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
