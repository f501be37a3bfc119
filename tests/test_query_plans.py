"""Tests for the physical plan properties that the core queries need in order to scale."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from loanbook.cli import available_queries
from loanbook.models.portfolio import Portfolio
from loanbook.schemas import ORIGINATION, PERFORMANCE
from tests.portfolios import loan, monthly_reports, to_frame

QUERIES = available_queries()


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with automatic broadcast joins disabled."""

    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("monthly_principal", 1),
        ("actual_defaults", 1),
        ("loan_interest_paid", 1),
        ("delinquency_episodes", 1),
        ("loan_realized_yield", 1),
        ("monthly_interest", 2),
        ("monthly_loan_count", 2),
        ("default_predictions", 2),
        ("whole_book_default_rates", 2),
        ("audit_lost_loan_months", 3),
        ("portfolio_risk", 3),
        ("segment_metrics", 3),
    ],
)
def test_shuffle_count(spark, sample_folder, plan_of, name, shuffles):
    plan = plan_of(QUERIES[name](spark, sample_folder))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Broadcast", plan)


@pytest.mark.parametrize("name", ["dashboard_series", "model_tests"])
def test_models_in_one_query_reuse_scan_and_loan_shuffle(
    spark, sample_folder, plan_of, name
):
    result_df = QUERIES[name](spark, sample_folder)
    result_df.collect()
    plan = plan_of(result_df)
    final_plan = plan.partition("== Initial Plan ==")[0]
    scan_ids = re.findall(
        r"^\((\d+)\) Scan parquet.*\n(?:.+\n)*?Location: .*raw_performance",
        plan,
        re.MULTILINE,
    )
    assert sum(f"Scan parquet  ({scan_id})" in final_plan for scan_id in scan_ids) == 2
    assert final_plan.count("ReusedExchange") >= 2


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, sample_folder, plan_of):
    plan = plan_of(QUERIES["monthly_loss"](spark, sample_folder))
    assert "ReadSchema: struct<month_reporting:string,actual_loss:double>" in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(actual_loss\)", plan)


def test_scoring_prunes_partitions_of_earlier_months(spark, warehouse, plan_of):
    for layout, rows in {
        ORIGINATION: [loan("A")],
        PERFORMANCE: monthly_reports("A", "0" * 14, since=2020),
    }.items():
        warehouse.production(layout).append(
            to_frame(spark, layout.production_table, rows)
        )
    plan = plan_of(Portfolio(spark, warehouse.root.uri).scoring.predictions())
    assert re.search("PartitionFilters: .*month_reporting.*>= 2021-01-31", plan)


def test_scoring_does_not_read_files_of_earlier_months(spark, warehouse):
    reports = monthly_reports("A", "0" * 14, since=2020)
    for layout, rows in {ORIGINATION: [loan("A")], PERFORMANCE: reports}.items():
        warehouse.production(layout).append(
            to_frame(spark, layout.production_table, rows)
        )
    # Corrupt the 2020 files so that any scan of those partitions fails.
    for path in Path(warehouse.root.uri).glob(
        "raw_performance/*/month_reporting=2020*/*.parquet"
    ):
        path.write_bytes(b"damaged")
    assert Portfolio(spark, warehouse.root.uri).scoring.predictions().count() == 2
