"""Tests for the load, publish, build and export jobs, including failure recovery. All releases are synthetic."""

from __future__ import annotations

import math
from datetime import date
from fnmatch import fnmatch
from functools import partial
from itertools import product
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from loanbook.models.catalog import DEPENDENCIES, METRIC_TABLES
from loanbook.plans import queries
from loanbook.plans.backfill import backfill_plan
from loanbook.plans.build import rebuild_models
from loanbook.plans.export import CatalogTarget, FolderTarget, JdbcTarget, export_tables
from loanbook.plans.load import reload_changed_years
from loanbook.plans.publish import merge_corrections, audit_and_publish, publish_years
from loanbook.plans.refresh import (
    RunOutcome,
    RunResult,
    daily_refresh,
    write_audit_publish,
)
from loanbook.schemas import LAYOUTS, ORIGINATION, PERFORMANCE
from loanbook.settings import RUN_DATE
from loanbook.sources.archives import Delivery
from loanbook.storage.warehouse import Warehouse
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows, sql_rows
from tests.portfolios import (
    LOAD_DATE,
    make_archive,
    as_tuples,
    download,
    loan,
    monthly_reports,
    page,
    read_rows,
    report,
    to_frame,
    write_tables,
)
from tests.stops import InjectedFailure, stopping

# Production holds vintages 2020Q1 and 2021Q1. Release 2021Q2 corrects and extends loan B, and adds loan C.
PRIOR_YEAR_ROWS = {
    ORIGINATION: [loan("A", year=2020)],
    PERFORMANCE: monthly_reports("A", "0" * 15, year=2020),
}
STALE_ROWS = {ORIGINATION: [loan("B")], PERFORMANCE: monthly_reports("B", "001")}
FIRST_QUARTER_ROWS = {
    ORIGINATION: [loan("B", credit_score=650, date=RUN_DATE)],
    PERFORMANCE: monthly_reports("B", "012300", date=RUN_DATE),
}
SECOND_QUARTER_ROWS = {
    ORIGINATION: [loan("C", quarter=2, date=RUN_DATE)],
    PERFORMANCE: [
        report(
            "C",
            "202106",
            quarter=2,
            zero_balance_code="03",
            actual_loss=-5.0,
            date=RUN_DATE,
        )
    ],
}
PRODUCTION_BEFORE = {
    layout: PRIOR_YEAR_ROWS[layout] + STALE_ROWS[layout] for layout in LAYOUTS
}
PRODUCTION_AFTER = {
    layout: PRIOR_YEAR_ROWS[layout]
    + FIRST_QUARTER_ROWS[layout]
    + SECOND_QUARTER_ROWS[layout]
    for layout in LAYOUTS
}
DOWNLOADS = [
    download(1, 1, "2021Q1", None),
    download(2, 1, "2021Q1", make_archive("2021Q1", *FIRST_QUARTER_ROWS.values())),
    download(3, 2, "2021Q2", make_archive("2021Q2", *SECOND_QUARTER_ROWS.values())),
    download(4, 3, "2021Q3", make_archive("2021Q3", [loan("not planned")], [])),
]


@pytest.fixture
def stocked(spark, warehouse):
    for layout, rows in PRODUCTION_BEFORE.items():
        warehouse.production(layout).append(
            to_frame(spark, layout.production_table, rows)
        )
    return warehouse


def release(spark, downloads=DOWNLOADS, shown="2021Q2"):
    return to_frame(spark, "download_pages", [page(1, shown)]), to_frame(
        spark, "release_archives", downloads
    )


def assert_production(warehouse, expected):
    for layout, rows in expected.items():
        assert_same_rows(warehouse.production(layout).read(), as_tuples(rows, layout))


def versions(warehouse):
    return {name: warehouse.table(name).version() for name in warehouse.root.entries()}


def write_production_tables(folder, rows_by_layout):
    return write_tables(
        folder,
        **{layout.production_table: rows for layout, rows in rows_by_layout.items()},
    )


@pytest.mark.parametrize(
    ("shown", "loaded", "start_year", "plan"),
    [
        (["2024Q2"], [], 2022, [(2022, 4), (2023, 4), (2024, 2)]),
        (["2024Q2", "2024Q1"], [(2024, 1), (2023, 4)], 2023, [(2023, 4), (2024, 2)]),
        (["2024Q2"], [(2024, 2)], 2023, []),
        (["2024Q1"], [(2023, 4)], 2024, [(2024, 1)]),
        (["2021Q1"], [], 2023, []),
        ([], [(2024, 1)], 2023, []),
    ],
)
def test_backfill_plan(spark, shown, loaded, start_year, plan):
    pages_df = to_frame(spark, "download_pages", [page(2, *shown), page(1, "2030Q1")])
    loans_df = to_frame(
        spark,
        "raw_origination",
        [loan("A", year=year, quarter=quarter) for year, quarter in loaded],
    )
    assert_same_rows(backfill_plan(pages_df, loans_df, start_year), plan)


@pytest.mark.parametrize(
    ("downloads", "reason"),
    [
        (DOWNLOADS[:2], "2021Q2 has no archive"),
        (
            [*DOWNLOADS, download(9, 9, "2021Q2", b"")],
            "2021Q2 has 1 archive(s) without a valid download",
        ),
        (
            [
                download(
                    0, 1, "2021Q1", make_archive("2021Q1", [], STALE_ROWS[PERFORMANCE])
                ),
                *DOWNLOADS,
            ],
            "2021 would lose 1 origination row(s)",
        ),
        (
            [
                download(
                    0,
                    1,
                    "2021Q1",
                    make_archive(
                        "2021Q1", STALE_ROWS[ORIGINATION], STALE_ROWS[PERFORMANCE][:1]
                    ),
                ),
                *DOWNLOADS,
            ],
            "2021 would lose 2 performance row(s)",
        ),
    ],
)
def test_invalid_release_is_blocked_with_reason(spark, stocked, downloads, reason):
    result = write_audit_publish(stocked, *release(spark, downloads), RUN_DATE, 2021)
    assert result == RunResult(RunOutcome.BLOCKED, (reason,))
    assert_production(stocked, PRODUCTION_BEFORE)


def test_blocked_release_reloads_only_changed_years_and_publishes_when_complete(
    spark, stocked
):
    def run_on_day(day, downloads):
        return write_audit_publish(
            stocked, *release(spark, downloads), RUN_DATE.replace(day=day), 2020
        )

    downloads_2020 = [
        download(10 + n, 10 + n, f"2020Q{n}", make_archive(f"2020Q{n}", [], []))
        for n in (2, 3, 4)
    ]
    downloads_2020.append(
        download(11, 11, "2020Q1", make_archive("2020Q1", *PRIOR_YEAR_ROWS.values()))
    )
    incomplete_downloads = [
        *downloads_2020,
        *DOWNLOADS[:2],
        download(0, 2, "2021Q2", None),
    ]
    stocked.audit(ORIGINATION).append(
        to_frame(spark, "audit_origination", [loan("left over", quarter=4)])
    )
    assert (
        write_audit_publish(
            stocked, *release(spark, shown="2021Q1"), RUN_DATE, 2020
        ).outcome
        is RunOutcome.SKIPPED
    )

    first_result = run_on_day(3, incomplete_downloads)
    assert (first_result.outcome, first_result.loaded_years) == (
        RunOutcome.BLOCKED,
        (2020, 2021),
    )
    assert_same_rows(first_result.bad_archives, [(2, 2021, 2)])
    blocked_versions = versions(stocked)
    assert (
        run_on_day(4, incomplete_downloads) == first_result
        and versions(stocked) == blocked_versions
    )

    final_result = run_on_day(RUN_DATE.day, [*incomplete_downloads, DOWNLOADS[2]])
    assert (final_result.outcome, final_result.loaded_years) == (
        RunOutcome.PUBLISHED,
        (2021,),
    )
    date_override = {"date": RUN_DATE.replace(day=3)}
    expected = {
        layout: [
            row | date_override if row["year"] == 2020 else row
            for row in PRODUCTION_AFTER[layout]
        ]
        for layout in LAYOUTS
    }
    for layout, rows in expected.items():
        assert_same_rows(stocked.audit(layout).read(), as_tuples(rows, layout))
    assert_production(stocked, expected)
    assert audit_and_publish(
        stocked,
        {layout: stocked.audit(layout).read() for layout in LAYOUTS},
        [2020, 2021],
    ).passed
    assert_production(stocked, expected)


def test_reloads_year_modified_by_another_job(spark, warehouse):
    delivery = Delivery(to_frame(spark, "release_archives", DOWNLOADS[:2]))
    assert reload_changed_years(warehouse, delivery, [2021], RUN_DATE) == [2021]
    warehouse.audit(ORIGINATION).append(
        to_frame(spark, "audit_origination", [loan("not delivered")])
    )
    assert reload_changed_years(warehouse, delivery, [2021], RUN_DATE) == [2021]
    assert_same_rows(warehouse.audit(ORIGINATION).read().select("loan_num"), [("B",)])


def test_daily_refresh_recovers_from_failure_in_every_phase(
    spark, stocked, location, tmp_path
):
    target = FolderTarget(location / "dashboard")
    run_refresh = partial(
        daily_refresh, stocked, *release(spark), target, start_year=2021
    )
    failure_patterns = [
        "*/warehouse/audit_performance/year=2021",
        "*/_changes/raw_*/pending.json",
        "*/_changes/raw_performance/pending.json",
        "*/warehouse/raw_performance/year=2021",
        "*/warehouse/monthly_loss",
        "*/dashboard/portfolio_risk",
    ]
    for day, pattern in enumerate(failure_patterns, RUN_DATE.day):
        with stopping(partial(fnmatch, pat=pattern)), pytest.raises(InjectedFailure):
            run_refresh(run_date=RUN_DATE.replace(day=day))
    assert run_refresh(run_date=date(2025, 1, 1)).outcome is RunOutcome.EXPORTED

    assert_production(stocked, PRODUCTION_AFTER)
    expected_folder = write_production_tables(tmp_path / "expected", PRODUCTION_AFTER)
    for name in METRIC_TABLES:
        assert_matches_sql(target.read(name), expected_folder, name)

    final_versions = versions(stocked)
    assert run_refresh(run_date=date(2025, 1, 2)).outcome is RunOutcome.SKIPPED
    assert versions(stocked) == final_versions


def test_failed_data_quality_test_blocks_dashboard_export(spark, warehouse, location):
    downloads = [
        download(
            1,
            1,
            "2021Q1",
            make_archive("2021Q1", [loan("B", upb=0)], STALE_ROWS[PERFORMANCE]),
        )
    ]
    dashboard = location / "dashboard"
    result = daily_refresh(
        warehouse,
        *release(spark, downloads, "2021Q1"),
        FolderTarget(dashboard),
        RUN_DATE,
        2021,
    )
    assert result == RunResult(
        RunOutcome.TESTS_FAILED, ("stage_origination.upb fails is_positive 1 time(s)",)
    )
    assert not dashboard.exists()
    assert warehouse.root.contains("raw_performance/year=2021/month_reporting=202101")


def test_interrupted_build_resumes_with_unfinished_models(spark, stocked):
    with stopping(
        lambda path: path.endswith("portfolio_risk/pending.json")
    ), pytest.raises(InjectedFailure):
        rebuild_models(stocked)
    assert rebuild_models(stocked).problems() == []
    assert {versions(stocked)[name] for name in DEPENDENCIES} == {1}

    assert set(DEPENDENCIES) < set(stocked.register_views())
    assert spark.sql("SELECT max(total_loans) FROM monthly_loan_count").first()[0] == 2


def test_catalog_tables_reflect_published_partitions(spark, location):
    def read_months():
        return spark.table("book.raw_performance").select("month_reporting")

    def publish_months(*months):
        audit_df = to_frame(
            spark, "audit_performance", [report("A", month) for month in months]
        )
        publish_years(warehouse, {PERFORMANCE: audit_df}, [2021])

    warehouse = Warehouse(location / "ware house", "book")
    warehouse.register_tables()
    assert read_months().isEmpty()
    publish_months("202101", "202102")
    publish_months("202102", "202103", None)
    assert_same_rows(read_months(), [("202102",), ("202103",), (None,)])
    columns = spark.newSession().catalog.listColumns("book.raw_performance")
    assert [column.name for column in columns if column.isPartition] == [
        "year",
        "month_reporting",
    ]
    for published_months in (["", "a/b", "202104"], ["202105"]):
        publish_months(*published_months)
        assert_same_rows(read_months(), zip(published_months))
    with pytest.raises(ValueError, match="not an external table at"):
        Warehouse(location / "another", "book").register_tables()


def test_interrupted_publish_completes_second_table_on_retry(spark, stocked):
    audit_dfs = {
        layout: to_frame(spark, layout.audit_table, rows)
        for layout, rows in PRODUCTION_AFTER.items()
    }
    with stopping(
        lambda path: path.endswith("raw_performance/pending.json")
    ), pytest.raises(InjectedFailure):
        audit_and_publish(stocked, audit_dfs, [2021])
    assert audit_and_publish(stocked, audit_dfs, [2021]).passed
    assert_production(stocked, PRODUCTION_AFTER)


def test_load_after_interrupted_publish_does_not_leak_into_production(spark, stocked):
    stocked.audit(ORIGINATION).append(
        to_frame(spark, "audit_origination", FIRST_QUARTER_ROWS[ORIGINATION])
    )
    with stopping(
        lambda path: path.endswith("warehouse/raw_origination/year=2021")
    ), pytest.raises(InjectedFailure):
        publish_years(stocked, {ORIGINATION: stocked.audit(ORIGINATION).read()}, [2021])
    stocked.audit(ORIGINATION).replace_partitions(
        to_frame(spark, "audit_origination", [loan("unchecked")]), [2021]
    )
    assert_production(
        stocked,
        {ORIGINATION: PRIOR_YEAR_ROWS[ORIGINATION] + FIRST_QUARTER_ROWS[ORIGINATION]},
    )


def test_merge_corrections_is_idempotent(spark, stocked):
    corrections = [report("B", "202103", "2"), report("B", "202104")]
    table = stocked.production(PERFORMANCE)
    corrections_df = to_frame(spark, "audit_performance", corrections)
    for _ in range(2):
        assert merge_corrections(table, corrections_df, PERFORMANCE, [2021]) == [2021]
    assert_production(
        stocked, {PERFORMANCE: PRODUCTION_BEFORE[PERFORMANCE][:-1] + corrections}
    )


@pytest.mark.parametrize("to_catalog", [False, True])
def test_export_overwrites_rows_and_schema(spark, location, to_catalog):
    target = CatalogTarget(spark, "dashboard") if to_catalog else FolderTarget(location)
    for df in (spark.range(5), spark.range(2).selectExpr("double(id) AS share")):
        export_tables({"metric": df}.get, target, ["metric"])
    assert target.read("metric").dtypes == [("share", "double")]
    assert_same_rows(target.read("metric"), [(0.0,), (1.0,)])


def test_jdbc_export_overwrites_each_table(spark):
    with patch.object(DataFrameWriter, "jdbc") as mock_jdbc:
        export_tables(
            {"metric": spark.range(1)}.get,
            JdbcTarget(spark, "jdbc:made-up"),
            ["metric"],
        )
    mock_jdbc.assert_called_once_with(
        "jdbc:made-up", "metric", mode="overwrite", properties={}
    )


def test_restarted_year_load_preserves_quarter_without_valid_download(spark, tmp_path):
    audit_rows = [
        loan("replaced"),
        loan(None, quarter=2, upb=None),
        loan("beyond the last quarter", quarter=3),
    ]
    downloads = [*DOWNLOADS[:2], download(3, 2, "2021Q2", b"PK\x03\x04"), DOWNLOADS[3]]
    folder = write_tables(
        tmp_path, audit_origination=audit_rows, release_archives=downloads
    )
    expected = [
        ("audit_origination", 2021, 1, RUN_DATE, 1, 1, 100_000.0),
        ("audit_origination", 2021, 2, LOAD_DATE, 1, 0, None),
        ("audit_origination", 2021, 3, LOAD_DATE, 1, 1, 100_000.0),
        ("audit_performance", 2021, 1, RUN_DATE, 6, 1, 540_000.0),
    ]
    assert_same_rows(
        queries.reload_year_after_stop(spark, folder, year=2021, last_quarter=2),
        expected,
    )


@pytest.fixture(scope="module")
def reloaded(sample_folder):
    downloads = read_rows(sample_folder, "release_archives")
    planned_downloads = [
        row
        for row in downloads
        if (2015, 1) <= brute_force.vintage_of(row) <= (2024, 2)
    ]
    return {
        layout: brute_force.expected_loaded_rows(planned_downloads, layout, RUN_DATE)
        for layout in LAYOUTS
    }


@pytest.fixture(scope="module")
def published(sample_folder, reloaded):
    return {
        layout: rows
        + [
            row
            for row in read_rows(sample_folder, layout.production_table)
            if row["year"] < 2015
        ]
        for layout, rows in reloaded.items()
    }


class TestDryRuns:
    """Compare dry runs with the pure Python reference loader or hand-calculated values."""

    @pytest.fixture(autouse=True)
    def used(self):
        """Capture the warehouses created by dry runs and verify their year/month partitioning on teardown."""
        warehouses = []
        with patch.object(
            queries,
            "Warehouse",
            lambda *args: warehouses.append(Warehouse(*args)) or warehouses[-1],
        ):
            yield warehouses
        for warehouse, layout in product(warehouses, LAYOUTS):
            for name in (layout.production_table, layout.audit_table):
                files = Path(warehouse.root.uri.removeprefix("file:"), name).rglob(
                    "*.parquet"
                )
                assert all(
                    path.match(f"year=*/{layout.partition_by[1]}=*/*") for path in files
                )

    def test_merge_corrections(self, spark, tmp_path):
        folder = write_tables(tmp_path, raw_performance=STALE_ROWS[PERFORMANCE][:1])
        [path] = queries.merge_corrections(spark, folder).inputFiles()
        assert "/raw_performance/year=2021/month_reporting=202101/" in path

    def test_blocked_release_recovery(self, spark, tmp_path):
        folder = write_tables(
            tmp_path, download_pages=[page(1, "2021Q2")], release_archives=DOWNLOADS
        )
        day1, day2, day3 = (RUN_DATE.replace(day=day) for day in (1, 2, 3))
        expected = [
            (day1, 2021, "blocked", True, 1, 2, 0, day1, None),
            (day2, 2021, "blocked", False, 1, 2, 0, day1, None),
            (day3, 2021, "published", True, 0, 9, 9, day3, day3),
        ]
        assert_same_rows(
            queries.blocked_release_recovery(spark, folder, start_year=2021), expected
        )

    def test_selective_model_rebuild(self, spark, tmp_path, used):
        tables = {layout.production_table: STALE_ROWS[layout] for layout in LAYOUTS}
        tables |= {layout.audit_table: FIRST_QUARTER_ROWS[layout] for layout in LAYOUTS}
        result_df = queries.selective_model_rebuild(
            spark, write_tables(tmp_path, **tables), years=[2021]
        )
        model_stats = {row.model: row[1:] for row in result_df.collect()}
        downstream_models = {"default_predictions", "portfolio_risk"}
        assert (model_stats["stage_origination"], model_stats["stage_performance"]) == (
            (True, 1, 0, 650),
            (False, 3, 0, 270_000),
        )
        assert {name for name in model_stats if model_stats[name][0]} == {
            "stage_origination",
            *downstream_models,
        }
        assert all(
            versions(used[0])[name] == 1 + model_stats[name][0] for name in DEPENDENCIES
        )

    def test_quarantine_and_export(self, spark, tmp_path, used):
        loans = [
            loan("A"),
            loan("A"),
            loan("A", upb=7, date=date(2020, 1, 1)),
            loan("A", upb=-2),
            loan(None, upb=None),
        ]
        reports = [
            *[report("A", "202101")] * 2,
            report("A", "202113"),
            report("A", "202102", actual_loss=1.0),
        ]
        folder = write_tables(tmp_path, raw_origination=loans, raw_performance=reports)
        expected = [
            ("raw_origination", "kept", 1, 100_000),
            ("raw_origination", "superseded", 2, 100_007),
            ("raw_origination", "bad_value", 1, -2),
            ("raw_origination", "missing_key", 1, None),
            ("raw_performance", "kept", 2, 180_000),
            ("raw_performance", "missing_key", 1, 90_000),
            ("raw_performance", "bad_value", 1, 90_000),
            ("monthly_interest", "exported", 1, 900),
            ("monthly_principal", "exported", 1, 180_000),
            ("monthly_loan_count", "exported", 1, 1),
            ("monthly_loss", "exported", 0, None),
            ("portfolio_risk", "exported", 1, 1 / (1 + math.exp(4.941344618314055))),
        ]
        assert_same_rows(queries.quarantine_and_export(spark, folder), expected)
        assert used[0].read("quarantine_origination").columns == [
            *ORIGINATION.columns,
            "status",
        ]

    def test_warehouse_catalog(self, spark, messy_folder):
        rows = queries.warehouse_catalog(spark, messy_folder).collect()
        assert len({row.table_name for row in rows}) == 13
        assert all(row.table_description and row.column_description for row in rows)
        published_rows = sql_rows(messy_folder, "publish_performance")
        expected = [
            (
                name,
                data_type,
                len(published_rows),
                sum(row[name] is None for row in published_rows),
            )
            for name, data_type in PERFORMANCE.columns.items()
        ]
        assert_same_rows(
            [row[1:5] for row in rows if row.table_name == "raw_performance"], expected
        )

    def test_write_audit_publish(self, spark, sample_folder, published):
        expected = [
            (*counts, "published")
            for layout, rows in published.items()
            for counts in brute_force.summarize_vintages(layout.production_table, rows)
        ]
        assert_same_rows(queries.write_audit_publish(spark, sample_folder), expected)

    @pytest.mark.parametrize(
        ("query", "production"),
        [(queries.daily_refresh, "published"), (queries.initial_load, "reloaded")],
    )
    def test_end_to_end_runs(
        self, request, spark, sample_folder, tmp_path, query, production
    ):
        expected_folder = write_production_tables(
            tmp_path, request.getfixturevalue(production)
        )
        outcome = (
            "exported"
            if all(test["passed"] for test in sql_rows(expected_folder, "model_tests"))
            else "tests_failed"
        )
        result_df = query(spark, sample_folder)
        assert_matches_sql(
            result_df.drop("outcome"), expected_folder, "dashboard_series"
        )
        assert_same_rows(result_df.select("outcome").distinct(), [(outcome,)])

    def test_blocked_run_reports_existing_production_data(self, spark, messy_folder):
        result_df = queries.daily_refresh(spark, messy_folder)
        assert_matches_sql(
            result_df.where("outcome = 'blocked'").drop("outcome"),
            messy_folder,
            "dashboard_series",
        )

    def test_initial_load_without_release_is_empty(self, spark, empty_folder):
        assert queries.initial_load(spark, empty_folder).isEmpty()

    def test_reload_year_after_stop(self, spark, sample_folder, reloaded):
        expected = []
        for layout, balance_column in (
            (ORIGINATION, "upb"),
            (PERFORMANCE, "current_actual_upb"),
        ):
            unchanged_rows = [
                row
                for row in read_rows(sample_folder, layout.audit_table)
                if row["year"] != 2023
            ]
            rows = unchanged_rows + [
                row for row in reloaded[layout] if row["year"] == 2023
            ]
            expected += brute_force.summarize_vintages(
                layout.audit_table, rows, balance_column
            )
        assert_same_rows(queries.reload_year_after_stop(spark, sample_folder), expected)

    @pytest.mark.parametrize("data", ["sample_folder", "messy_folder", "empty_folder"])
    def test_publish_checked_years(self, request, spark, data):
        folder = request.getfixturevalue(data)
        audit_results = [
            sql_rows(folder, name)
            for name in ("audit_lost_loans", "audit_lost_loan_months")
        ]
        expected = []
        for year in (2013, 2014):
            missing_counts = [
                sum(row["num_exceptions"] for row in rows if row["year"] == year)
                for rows in audit_results
            ]
            source_tables = [
                layout.production_table if any(missing_counts) else layout.audit_table
                for layout in LAYOUTS
            ]
            row_counts = [
                sum(row["year"] == year for row in read_rows(folder, table))
                for table in source_tables
            ]
            expected.append(
                (year, *missing_counts, not any(missing_counts), *row_counts)
            )
        assert_same_rows(queries.publish_checked_years(spark, folder), expected)
