"""Compare every query that has an equivalent SQL statement against that statement's result in DuckDB."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from loanbook.cli import available_queries
from loanbook.equivalent_sql import has_equivalent_sql
from tests.compare import assert_matches_sql

QUERIES = available_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_equivalent_sql(name)]

# Together, these queries cover every code path that handles hot keys separately.
SKEW_HANDLING_QUERIES = [
    "actual_defaults",
    "scorecard_features",
    "loan_interest_paid",
    "dashboard_series",
    "model_build",
    "model_tests",
    "loan_month_panel",
    "loan_lifetime_summary",
    "expected_loss",
    "loss_severity",
    "scorecard_calibration",
    "scorecard_contributions",
    "refinance_chains",
    "origination_test_failures",
    "repeated_loan_months",
    "reporting_gaps",
    "audit_lost_loans",
    "audit_lost_loan_months",
    "release_corrections",
    "origination_field_changes",
    "merge_corrections",
    "stream_state_exposure",
    "stream_default_scores",
]


@pytest.fixture(scope="class")
def comparisons(
    request: pytest.FixtureRequest, spark: SparkSession
) -> dict[str, Future]:
    """Run a test class's selected comparisons concurrently, since no single one saturates the machine."""
    folder = request.getfixturevalue(request.cls.data)
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, folder), folder, name)

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare_with_sql, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
class TestSampleData:
    data = "sample_folder"

    def test_matches(self, comparisons, name):
        comparisons[name].result()


class TestMessyData(TestSampleData):
    data = "messy_folder"


class TestEmptyTables(TestSampleData):
    data = "empty_folder"


@pytest.mark.parametrize("name", SKEW_HANDLING_QUERIES)
class TestHotKeys:
    data = "messy_folder"

    def test_matches(self, hot_keys, comparisons, name):
        comparisons[name].result()
