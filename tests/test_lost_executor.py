"""Check that Spark recomputes the same result after losing an executor and its shuffle output."""

from __future__ import annotations

import pytest

from loanbook.cli import available_queries
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    "name", ["loan_interest_paid", "portfolio_risk", "refinance_chains"]
)
def test_result_is_recomputed_after_shuffle_output_loss(
    spark, messy_folder, hot_keys, name
):
    result_df = available_queries()[name](spark, messy_folder)
    result_df.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_matches_sql(result_df, messy_folder, name)
