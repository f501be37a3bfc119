"""Load release files into tables. Reloading a vintage overwrites its existing rows."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.plans.backfill import planned_vintages
from loanbook.schemas import LAYOUTS, Layout, Vintage
from loanbook.session import run_concurrently, create_local_dataframe
from loanbook.sources.archives import Delivery
from loanbook.sources.delimited import (
    list_file_vintages,
    list_text_files,
    parse_files,
    read_text_files,
)
from loanbook.storage.table import Table
from loanbook.storage.warehouse import Warehouse


def replace_vintages(
    table: Table, df: DataFrame, vintages: Collection[Vintage]
) -> None:
    """Overwrite the given vintages with ``df``. Only their year partitions are rewritten, in a single commit."""
    if not vintages:
        return
    years = {vintage.year for vintage in vintages}
    is_replaced = (F.col("year") * 10 + F.col("quarter")).isin(
        [year * 10 + quarter for year, quarter in vintages]
    )
    table.replace_partitions(
        table.read(years).where(~is_replaced).unionByName(df), years
    )


def load_lines(
    lines_df: DataFrame, layout: Layout, table: Table, run_date: date
) -> list[Vintage]:
    """Load the layout's files from rows of ``file_name`` and ``line``, and return the vintages loaded."""
    vintages = list_file_vintages(lines_df, layout)
    replace_vintages(table, parse_files(lines_df, layout, run_date), vintages)
    return vintages


def load_text_folder(
    folder: str, layout: Layout, table: Table, run_date: date
) -> list[Vintage]:
    """Recursively load the layout's text files from a folder, and return the vintages loaded."""
    vintages = list_file_vintages(list_text_files(table.spark, folder), layout)
    replace_vintages(
        table,
        parse_files(read_text_files(table.spark, folder, layout), layout, run_date),
        vintages,
    )
    return vintages


def load_archives(
    delivery: Delivery,
    tables: Mapping[Layout, Table],
    run_date: date,
    on_written: Callable[[Table], None] = lambda table: None,
) -> None:
    """Load every vintage that has a valid download, and warn about anything missing from the delivery.

    Vintages without a valid download keep their existing rows. ``on_written`` is called after each table is written.
    """
    delivery.log_problems()
    with delivery.rows(tables, run_date) as dfs:
        for layout, table in tables.items():
            replace_vintages(table, dfs[layout], delivery.vintages)
            on_written(table)


def reload_changed_years(
    warehouse: Warehouse, delivery: Delivery, years: Collection[int], run_date: date
) -> list[int]:
    """Sync the given years of both audit tables with a delivery, and return the years that were reloaded.

    A manifest tracks each year's source downloads, and years whose selected downloads are unchanged are skipped.
    The manifest is only valid for the audit table versions it was written for, so all the years are reloaded after
    an interrupted run or a load by another job.
    """
    spark = warehouse.spark
    tables = {layout: warehouse.audit(layout) for layout in LAYOUTS}
    manifest = warehouse.table("audit_downloads").create(
        {"year": "int", "download_id": "bigint", "versions": "string"}
    )

    def get_versions() -> str:
        return "-".join(str(table.version()) for table in tables.values())

    # Add a placeholder row with a null download ID per year, so years without downloads are tracked too.
    placeholders_df = create_local_dataframe(
        spark, [(year, None) for year in years], "year int, download_id bigint"
    )
    expected_df = placeholders_df.union(delivery.chosen())
    loaded_df = (
        manifest.read()
        .where((F.col("versions") == get_versions()) & F.col("year").isin(*years))
        .drop("versions")
    )
    unmatched_df = (
        expected_df.union(loaded_df)
        .groupBy(*expected_df.columns)
        .count()
        .where(F.col("count") == 1)
    )
    changed_years = sorted(
        row.year for row in unmatched_df.select("year").distinct().collect()
    )
    if changed_years:
        with delivery.rows(LAYOUTS, run_date, changed_years) as dfs:
            run_concurrently(
                spark,
                lambda layout: tables[layout].replace_partitions(
                    dfs[layout], changed_years
                ),
                LAYOUTS,
            )
        manifest.overwrite(expected_df.withColumn("versions", F.lit(get_versions())))
    return changed_years


def reload_year(
    downloads_df: DataFrame,
    tables: Mapping[Layout, Table],
    year: int,
    last_quarter: int,
    run_date: date,
    on_written: Callable[[Table], None] = lambda table: None,
) -> Delivery:
    """Load the quarters of one vintage year. Safe to rerun after an interruption at any point.

    The returned delivery reports which quarters and archives could not be loaded.
    """
    delivery = Delivery(downloads_df, planned_vintages([(year, last_quarter)]))
    load_archives(delivery, tables, run_date, on_written)
    return delivery
