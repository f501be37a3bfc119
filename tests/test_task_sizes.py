"""Tests that task count, not task size, grows with the input, even if the session has few shuffle partitions."""

from __future__ import annotations

import io
import re
import threading
from collections.abc import Iterator
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.cli import available_queries
from loanbook.equivalent_sql import has_equivalent_sql
from loanbook.operators import skew
from tests.compare import assert_matches_sql
from tests.portfolios import loan, monthly_reports, write_tables

QUERIES = available_queries()
LOANS, MONTHS, ROWS_PER_TASK = 60, 30, 150

BOUNDED_TASK_QUERIES = [
    "loan_interest_paid",
    "portfolio_loss_distribution",
    "expected_loss",
    "default_model_training",
    "metric_export",
    "model_build",
    "monthly_interest",
    "quarantine_and_export",
    "prepayment_model_training",
    "scorecard_rollout",
    "release_corrections",
]


@pytest.fixture(scope="module")
def book(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write synthetic loans (sold after default, paid off or cured) and a new release that corrects their rates."""
    sale_fields = {
        "zero_balance_code": "09",
        "zero_bal_removal_upb": 90_000.0,
        "actual_loss": -30_000.0,
    }
    outcomes = [("1234", sale_fields), ("0", {"zero_balance_code": "01"}), ("120", {})]
    loans, reports = [loan(f"L{i}") for i in range(LOANS)], []
    for i in range(LOANS):
        statuses, closing_fields = outcomes[i % len(outcomes)]
        *earlier_reports, last_report = monthly_reports(
            f"L{i}", statuses.zfill(MONTHS), year=2013
        )
        reports += [*earlier_reports, last_report | closing_fields]
    corrected_reports = [row | {"current_int_rate": 5.0} for row in reports[1:]]
    tables = {
        "raw_origination": loans,
        "raw_performance": reports,
        "audit_performance": corrected_reports,
    }
    return write_tables(tmp_path_factory.mktemp("book"), **tables)


@pytest.fixture(autouse=True)
def small_tasks(spark) -> Iterator[None]:
    spark.conf.set("spark.loanbook.rowsPerTask", ROWS_PER_TASK)
    yield
    spark.conf.unset("spark.loanbook.rowsPerTask")


@pytest.fixture
def written_plans(spark, monkeypatch) -> io.StringIO:
    """Capture the physical plan of every DataFrame written during the test, from any thread."""
    df_class = type(spark.range(0))
    plans = io.StringIO()
    lock = threading.Lock()
    get_writer = df_class.write.fget

    def explain_and_write(df: DataFrame):
        with lock, redirect_stdout(plans):
            df.explain("formatted")
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(explain_and_write))
    return plans


def loan_month_shuffle_partitions(plans: str) -> list[int]:
    """Return the partition count of each shuffle whose input includes both loan_num and month_reporting."""
    shuffles = re.findall(
        r"Exchange\nInput (.*)\nArguments: hashpartitioning\(.*, (\d+)\), [A-Z]", plans
    )
    return [
        int(num_partitions)
        for columns, num_partitions in shuffles
        if "loan_num" in columns and "month_reporting" in columns
    ]


@pytest.mark.parametrize("name", BOUNDED_TASK_QUERIES)
def test_reports_are_shuffled_into_tasks_of_bounded_size(
    spark, book, written_plans, tmp_path, name
):
    QUERIES[name](spark, book).write.parquet(path := str(tmp_path / "result"))
    assert (
        min(loan_month_shuffle_partitions(written_plans.getvalue()))
        >= LOANS * MONTHS / ROWS_PER_TASK
    )
    result_df = spark.read.parquet(path)
    assert not result_df.isEmpty()
    if has_equivalent_sql(name):
        assert_matches_sql(result_df, book, name)


def test_key_exceeding_task_size_is_hot_despite_small_row_fraction(spark, hot_keys):
    df = spark.range(20_000).select(
        F.greatest("id", F.lit(3 * ROWS_PER_TASK)).alias("key")
    )
    assert len(skew.profile_keys(df, ["key"]).hot_buckets) == 1


def test_filter_by_keys_returns_matching_rows_above_broadcast_threshold(
    spark, hot_keys, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 10)
    df = spark.range(3_000).select(F.greatest("id", F.lit(1_000)).alias("key"), "id")
    profile = skew.profile_keys(df, ["key"])
    matched_df = skew.filter_by_keys(df, spark.range(0, 4_000, 2).toDF("key"), profile)
    assert profile.is_skewed
    assert sorted(row.id for row in matched_df.collect()) == [
        *range(1_000),
        *range(1_000, 3_000, 2),
    ]
