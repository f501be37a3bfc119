"""Dry runs of the pipeline jobs against a data folder.

Each dry run copies the tables its job would modify into a scratch warehouse, runs the real job there and returns
the resulting state. The data folder itself is never modified.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Iterable
from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.learning.scorecards import refit_scorecard
from loanbook.models import metrics
from loanbook.models.catalog import DEPENDENCIES, METRIC_TABLES, Models, ScoringSettings
from loanbook.models.portfolio import Portfolio
from loanbook.models.scorecard import STANDARD_SCORECARD, Scorecard
from loanbook.operators.rows import union_all
from loanbook.plans import backfill, build, load, publish, quarantine, refresh
from loanbook.plans.export import FolderTarget, export_tables, exported_values
from loanbook.plans.refresh import RunOutcome
from loanbook.schemas import ARCHIVE_PREFIX, LAYOUTS, ORIGINATION, PERFORMANCE, Layout
from loanbook.session import run_concurrently, create_local_dataframe
from loanbook.settings import (
    SIMULATED_FAILURE_YEAR,
    FINAL_REPAIR_START_YEAR,
    ROLLOUT_START,
    RUN_DATE,
    START_YEAR,
    PENDING_YEARS,
)
from loanbook.sources.archives import Delivery
from loanbook.sources.tables import (
    read_audit_tables,
    read_production_and_audit,
    read_production_tables,
    read_table,
)
from loanbook.storage.registry import data_dictionary
from loanbook.storage.scratch import scratch_folder
from loanbook.storage.table import Table
from loanbook.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_RECOVERY_SCHEMA = (
    "run_date date, year int, outcome string, loaded boolean, bad_archives bigint,"
    "audit_rows bigint, production_rows bigint, audit_date date, production_date date"
)
_BALANCE_COLUMNS = {ORIGINATION: "upb", PERFORMANCE: "current_actual_upb"}


class SimulatedFailure(Exception):
    """Raised to interrupt a job deliberately and exercise its restart logic."""


def loaded_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the contents and freshness of the production tables per vintage."""
    return backfill.loaded_vintages(*read_production_tables(spark, folder))


def backfill_plan(
    spark: SparkSession, folder: str, start_year: int = START_YEAR
) -> DataFrame:
    """Return the years and quarters to reload if a new release is available."""
    origination = read_table(spark, folder, ORIGINATION.production_table)
    return backfill.backfill_plan(
        read_table(spark, folder, "download_pages"), origination, start_year
    )


def load_text_origination(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the extracted origination text files and return the resulting table."""
    return _load_text(spark, folder, ORIGINATION, run_date)


def load_text_performance(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the extracted performance text files and return the resulting table."""
    return _load_text(spark, folder, PERFORMANCE, run_date)


def load_archives_origination(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the origination files from the downloaded archives and return the resulting table."""
    return _load_archives(spark, folder, ORIGINATION, run_date)


def load_archives_performance(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the performance files from the downloaded archives and return the resulting table."""
    return _load_archives(spark, folder, PERFORMANCE, run_date)


def reload_year_after_stop(
    spark: SparkSession,
    folder: str,
    year: int = SIMULATED_FAILURE_YEAR,
    last_quarter: int = 4,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Interrupt a year's load between its two table writes, rerun it and summarize the audit tables."""
    warehouse = _copy(spark, folder, audit=LAYOUTS)
    tables = {layout: warehouse.audit(layout) for layout in LAYOUTS}
    reload_args = (
        read_table(spark, folder, "release_archives"),
        tables,
        year,
        last_quarter,
        run_date,
    )

    def simulate_failure(table: Table) -> None:
        raise SimulatedFailure(f"after {table.name}")

    with suppress(SimulatedFailure):
        load.reload_year(*reload_args, on_written=simulate_failure)
    load.reload_year(*reload_args)
    return union_all(
        _summarize_vintages(
            tables[layout], F.sum(F.col(balance_col).cast("double")).alias("total_upb")
        )
        for layout, balance_col in _BALANCE_COLUMNS.items()
    )


def publish_origination(
    spark: SparkSession, folder: str, years: Collection[int] = PENDING_YEARS
) -> DataFrame:
    """Overwrite the pending years in the production origination table and return the table."""
    return _publish(spark, folder, ORIGINATION, years)


def publish_performance(
    spark: SparkSession, folder: str, years: Collection[int] = PENDING_YEARS
) -> DataFrame:
    """Overwrite the pending years in the production performance table and return the table."""
    return _publish(spark, folder, PERFORMANCE, years)


def publish_checked_years(
    spark: SparkSession, folder: str, years: Collection[int] = PENDING_YEARS
) -> DataFrame:
    """Audit each pending year separately and report how many rows it would lose and whether it was published."""
    warehouse = _copy(spark, folder, production=LAYOUTS)
    audit_dfs = {
        layout: read_table(spark, folder, layout.audit_table) for layout in LAYOUTS
    }
    report_rows = []
    for year in years:
        result = publish.audit_and_publish(warehouse, audit_dfs, [year])
        for problem in result.problems():
            log.warning("Held back: %s", problem)
        report_rows.append((year, *map(result.lost_rows, LAYOUTS), result.passed))
    report = create_local_dataframe(
        spark,
        report_rows,
        "year int, lost_loans bigint, lost_loan_months bigint, published boolean",
    )
    for layout in LAYOUTS:
        df = warehouse.production(layout).read(years)
        report = report.join(
            df.groupBy("year").agg(F.count("*").alias(f"{layout.name}_rows")),
            "year",
            "left",
        )
    return report.fillna(0)


def merge_corrections(
    spark: SparkSession, folder: str, years: Collection[int] = PENDING_YEARS
) -> DataFrame:
    """Upsert the pending years by loan and month and return the production performance table."""
    table = _copy(spark, folder, production=[PERFORMANCE]).production(PERFORMANCE)
    publish.merge_corrections(
        table, read_table(spark, folder, PERFORMANCE.audit_table), PERFORMANCE, years
    )
    return table.read()


def write_audit_publish(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    start_year: int = START_YEAR,
) -> DataFrame:
    """Load and audit a new release, publish it if the audit passes, and summarize the production tables."""
    warehouse = _copy(spark, folder, production=LAYOUTS, audit=LAYOUTS)
    result = refresh.write_audit_publish(
        warehouse, *_read_release_tables(spark, folder), run_date, start_year
    )
    summary = union_all(
        _summarize_vintages(warehouse.production(layout)) for layout in LAYOUTS
    )
    return summary.withColumn("outcome", F.lit(result.outcome.value))


def blocked_release_recovery(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    start_year: int = START_YEAR,
) -> DataFrame:
    """Report what three daily runs load and publish per year as a release's failed downloads are retried."""
    warehouse = _copy(spark, folder, production=LAYOUTS, audit=LAYOUTS)
    pages, downloads = _read_release_tables(spark, folder)
    years = [row.year for row in backfill_plan(spark, folder, start_year).collect()]
    first_attempts = downloads.groupBy("archive_id").agg(
        F.min("download_id").alias("first_attempt")
    )
    downloads = downloads.join(first_attempts, "archive_id")
    is_first_attempt = F.col("download_id") == F.col("first_attempt")
    is_retried_early = F.col("file_name") < f"{ARCHIVE_PREFIX}{FINAL_REPAIR_START_YEAR}"
    rows = []
    for day, download_filter in enumerate(
        [is_first_attempt, is_first_attempt | is_retried_early, F.lit(True)]
    ):
        today = run_date + timedelta(days=day)
        result = refresh.write_audit_publish(
            warehouse, pages, downloads.where(download_filter), today, start_year
        )
        bad_counts = (
            {}
            if result.bad_archives is None
            else dict(result.bad_archives.groupBy("year").count().collect())
        )
        audit_stats, production_stats = (
            _get_yearly_load_stats(get_table, years)
            for get_table in (warehouse.audit, warehouse.production)
        )
        for year in years:
            row_counts, load_dates = zip(
                audit_stats[year], production_stats[year], strict=True
            )
            run_summary = (
                result.outcome.value,
                year in result.loaded_years,
                bad_counts.get(year, 0),
            )
            rows.append((today, year, *run_summary, *row_counts, *load_dates))
    return create_local_dataframe(spark, rows, _RECOVERY_SCHEMA)


def daily_refresh(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    start_year: int = START_YEAR,
) -> DataFrame:
    """Run the daily refresh on the existing tables and return the dashboard series with the run outcome."""
    return _refresh(
        _copy(spark, folder, production=LAYOUTS, audit=LAYOUTS),
        folder,
        run_date,
        start_year,
    )


def initial_load(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    start_year: int = START_YEAR,
) -> DataFrame:
    """Run the daily refresh on an empty warehouse and return the dashboard series with the run outcome."""
    return _refresh(_create_scratch_warehouse(spark), folder, run_date, start_year)


def model_build(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize and test the nine models, then report their row counts and which are usable."""
    return build.build_models(
        _create_scratch_warehouse(spark), *read_production_tables(spark, folder)
    ).report()


def selective_model_rebuild(
    spark: SparkSession,
    folder: str,
    selection: Collection[str] = ("stage_origination",),
    years: Collection[int] = PENDING_YEARS,
) -> DataFrame:
    """Summarize all models after a full build, a publish, and a rebuild of only the selected and downstream models."""
    warehouse = _copy(spark, folder, production=LAYOUTS)
    full_build = build.rebuild_models(warehouse)
    publish.publish_years(
        warehouse,
        dict(zip(LAYOUTS, read_audit_tables(spark, folder), strict=True)),
        years,
    )
    partial_build = build.rebuild_models(warehouse, selection=selection)
    failed_tests = [
        *partial_build.failed_tests,
        *(
            test
            for test in full_build.failed_tests
            if test.model not in partial_build.models
        ),
    ]
    sum_cols = {
        "stage_origination": "credit_score",
        "stage_performance": "current_actual_upb",
    }

    def summarize_model(name: str) -> DataFrame:
        return _control_totals(warehouse.read(name), sum_cols.get(name)).select(
            F.lit(name).alias("model"),
            F.lit(name in partial_build.models).alias("rebuilt"),
            "row_count",
            F.lit(sum(test.model == name for test in failed_tests)).alias(
                "failed_tests"
            ),
            "control_total",
        )

    return union_all(map(summarize_model, DEPENDENCIES))


def quarantine_and_export(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid rows, build from the rest and export. Return control totals per status and metric table."""
    warehouse = _create_scratch_warehouse(spark)
    target = FolderTarget(scratch_folder(spark, "dashboard"))
    build_result = quarantine.build_with_quarantine(
        warehouse, *read_production_tables(spark, folder)
    )
    outcome = refresh.export_if_tests_passed(build_result, target).outcome

    totals = [
        (name, _control_totals(warehouse.read(name)), F.lit(outcome.value))
        for name in METRIC_TABLES
    ]
    for layout, balance_col in _BALANCE_COLUMNS.items():
        valid_totals = _control_totals(
            warehouse.read(f"stage_{layout.name}"), balance_col
        ).where(F.col("row_count") > 0)
        quarantined_totals = _control_totals(
            warehouse.read(layout.quarantine_table), balance_col, "status"
        )
        totals.append(
            (layout.production_table, valid_totals, F.lit(quarantine.STATUS_KEPT))
        )
        totals.append((layout.production_table, quarantined_totals, F.col("status")))
    return union_all(
        df.select(
            F.lit(name).alias("table_name"),
            status.alias("status"),
            "row_count",
            "control_total",
        )
        for name, df, status in totals
    )


def scorecard_rollout(
    spark: SparkSession,
    folder: str,
    model_path: str | None = None,
    since: date = ROLLOUT_START,
) -> DataFrame:
    """Refit and save a scorecard, build the models with it and return the exported default rates."""
    warehouse = _create_scratch_warehouse(spark)
    target = FolderTarget(scratch_folder(spark, "dashboard"))
    refit = refit_scorecard(Portfolio(spark, folder).scoring)
    model_path = model_path or f"{warehouse.root}/scorecard"
    (refit.scorecard if refit else STANDARD_SCORECARD).save(spark, model_path)
    scoring = ScoringSettings(Scorecard.load(spark, model_path), since)
    build.build_models(warehouse, *read_production_tables(spark, folder), scoring)
    export_tables(warehouse.read, target)
    return target.read("portfolio_risk").withColumn(
        "scorecard", F.lit("refitted" if refit else "standard")
    )


def warehouse_catalog(
    spark: SparkSession, folder: str, years: Collection[int] = PENDING_YEARS
) -> DataFrame:
    """Publish and build in a warehouse registered under a catalog schema, then return its data dictionary."""
    schema = f"loanbook_{uuid.uuid4().hex}"
    warehouse = _copy(spark, folder, production=LAYOUTS, audit=LAYOUTS, schema=schema)
    publish.publish_years(
        warehouse,
        {layout: warehouse.audit(layout).read(years) for layout in LAYOUTS},
        years,
    )
    build.rebuild_models(warehouse)
    source_tables = [
        name
        for layout in LAYOUTS
        for name in (layout.production_table, layout.audit_table)
    ]
    return data_dictionary(spark, schema, [*source_tables, *DEPENDENCIES])


def metric_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the five metric tables to the dashboard store and return every stored value."""
    target = FolderTarget(scratch_folder(spark, "dashboard"))
    export_tables(Models(*read_production_tables(spark, folder)).derive, target)
    return exported_values(target)


def incremental_metric_refresh(
    spark: SparkSession, folder: str, years: Collection[int] = PENDING_YEARS
) -> DataFrame:
    """Return monthly metrics per vintage year after a full build and an incremental refresh of the pending years."""
    production, audit = read_production_and_audit(spark, folder, PERFORMANCE)
    table = _create_scratch_warehouse(spark).table("vintage_metrics")
    build.refresh_vintage_metrics(table, production)
    build.refresh_vintage_metrics(table, audit, years)
    return table.read().withColumn("refreshed", F.col("year").isin(*years))


def _create_scratch_warehouse(
    spark: SparkSession, schema: str | None = None
) -> Warehouse:
    return Warehouse(scratch_folder(spark, "warehouse"), schema)


def _copy(
    spark: SparkSession,
    folder: str,
    production: Iterable[Layout] = (),
    audit: Iterable[Layout] = (),
    schema: str | None = None,
) -> Warehouse:
    """Create a scratch warehouse with copies of the folder's production and audit tables for the given layouts."""
    warehouse = _create_scratch_warehouse(spark, schema)
    tables = [*map(warehouse.production, production), *map(warehouse.audit, audit)]
    run_concurrently(
        spark, lambda table: table.append(read_table(spark, folder, table.name)), tables
    )
    return warehouse


def _read_release_tables(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "download_pages"), read_table(
        spark, folder, "release_archives"
    )


def _summarize_vintages(table: Table, *extra_aggs: Column) -> DataFrame:
    return (
        table.read()
        .groupBy(F.lit(table.name).alias("table_name"), "year", "quarter", "date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("loan_num").alias("loans"),
            *extra_aggs,
        )
    )


def _control_totals(rows: DataFrame, sum_col: str | None = None, *by: str) -> DataFrame:
    """Return the row count and the sum of ``sum_col`` (the last column by default) per group."""
    control_total = F.sum(F.col(sum_col or rows.columns[-1]).cast("double")).alias(
        "control_total"
    )
    return rows.groupBy(*by).agg(F.count("*").alias("row_count"), control_total)


def _get_yearly_load_stats(
    get_table: Callable[[Layout], Table], years: list[int]
) -> dict[int, tuple[int, date | None]]:
    """Return the row count and latest load date per year across the tables of both layouts."""
    df = union_all(
        get_table(layout).read(years).select("year", "date") for layout in LAYOUTS
    )
    stats = df.groupBy("year").agg(F.count("*"), F.max("date")).collect()
    return dict.fromkeys(years, (0, None)) | {row.year: row[1:] for row in stats}


def _load_text(
    spark: SparkSession, folder: str, layout: Layout, run_date: date
) -> DataFrame:
    table = _create_scratch_warehouse(spark).audit(layout)
    load.load_lines(read_table(spark, folder, "release_lines"), layout, table, run_date)
    return table.read()


def _load_archives(
    spark: SparkSession, folder: str, layout: Layout, run_date: date
) -> DataFrame:
    table = _create_scratch_warehouse(spark).audit(layout)
    load.load_archives(
        Delivery(read_table(spark, folder, "release_archives")),
        {layout: table},
        run_date,
    )
    return table.read()


def _publish(
    spark: SparkSession, folder: str, layout: Layout, years: Collection[int]
) -> DataFrame:
    warehouse = _copy(spark, folder, production=[layout])
    publish.publish_years(
        warehouse, {layout: read_table(spark, folder, layout.audit_table)}, years
    )
    return warehouse.production(layout).read()


def _refresh(
    warehouse: Warehouse, folder: str, run_date: date, start_year: int
) -> DataFrame:
    spark = warehouse.spark
    target = FolderTarget(scratch_folder(spark, "dashboard"))
    outcome = refresh.daily_refresh(
        warehouse, *_read_release_tables(spark, folder), target, run_date, start_year
    ).outcome
    if outcome in (RunOutcome.SKIPPED, RunOutcome.BLOCKED):
        portfolio = Portfolio(spark, warehouse.root.uri)
        series = metrics.dashboard_series(portfolio.origination, portfolio.performance)
    else:
        series = metrics.combine_metrics(map(warehouse.read, METRIC_TABLES))
    return series.withColumn("outcome", F.lit(outcome.value))
