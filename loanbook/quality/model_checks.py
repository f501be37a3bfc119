"""Data quality tests that the models must pass before they are exported to the dashboard."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.models.defaults import actual_defaults
from loanbook.models.history import LoanHistory
from loanbook.operators.rows import union_all
from loanbook.quality.column_tests import (
    accepted_values,
    accepted_values_with_null,
    count_failures,
    failing_rows,
    is_negative_or_zero,
    is_not_negative,
    is_positive,
    is_valid_probability,
    not_null,
    unique,
)
from loanbook.quality.gates import require_same_rows
from loanbook.session import create_local_dataframe

MODEL_TESTS = {
    "stage_origination": (
        not_null("loan_num"),
        unique("loan_num"),
        is_not_negative("int_rate"),
        is_positive("credit_score"),
        is_positive("upb"),
    ),
    "stage_performance": (not_null("loan_num"), not_null("month_reporting")),
    "actual_defaults": (
        not_null("loan_num"),
        accepted_values("curr_default", (0, 1)),
        accepted_values_with_null("ever_bad_one_year_default", (0, 1)),
    ),
    "default_predictions": (
        not_null("loan_num"),
        not_null("prediction"),
        is_valid_probability("prediction"),
    ),
    "monthly_interest": (
        not_null("month_reporting"),
        not_null("total_monthly_interest"),
        is_not_negative("total_monthly_interest"),
    ),
    "monthly_principal": (
        not_null("month_reporting"),
        not_null("total_current_upb"),
        is_positive("total_current_upb"),
    ),
    "monthly_loan_count": (
        not_null("month_reporting"),
        not_null("total_loans"),
        is_positive("total_loans"),
    ),
    "monthly_loss": (
        not_null("month_reporting"),
        not_null("total_monthly_loss"),
        is_negative_or_zero("total_monthly_loss"),
    ),
    "portfolio_risk": (
        not_null("current_default_rate"),
        is_valid_probability("current_default_rate"),
        is_valid_probability("ever_bad_one_year_default_rate"),
        not_null("predicted_ever_bad_one_year_default_rate"),
        is_valid_probability("predicted_ever_bad_one_year_default_rate"),
    ),
}

# Synthetic loans starting in January 2020: monthly delinquency statuses, the final zero balance code, and the
# hand-calculated current and one-year default flags. A dot means null. The data ends in March 2021, so only the
# first three months have a one-year outcome.
_DEFAULT_FLAG_TEST_CASES = {
    "defaults 13 rows on": (
        "0 0 0 0 0 0 0 0 0 0 0 1 2 3 RA",
        None,
        "000000000000011",
        "011............",
    ),
    "late but recovers": ("0 1 2 0", "01", "0000", "000."),
    "sold while up to date": ("0 0", "15", "01", "1."),
    "cured": ("4 0 0", None, "100", "00."),
}


def run_model_tests(
    model: Callable[[str], DataFrame], names: Iterable[str] = MODEL_TESTS
) -> DataFrame:
    """Return the failure count for each test of the named models. ``model`` looks up a model's DataFrame by name."""
    counts = (
        count_failures(model(name), MODEL_TESTS[name]).withColumn("model", F.lit(name))
        for name in names
    )
    passed = (F.col("failures") == 0).alias("passed")
    return union_all(counts).select(
        "model", "column_name", "test_name", "failures", passed
    )


def origination_test_failures(origination: DataFrame) -> DataFrame:
    """Return the staged origination rows that fail each test, with the invalid value for numeric columns."""
    tests = MODEL_TESTS["stage_origination"]
    numeric_cols = [test.column for test in tests if test.column != "loan_num"]
    bad_value = F.coalesce(
        *(
            F.when(F.col("column_name") == name, F.col(name).cast("double"))
            for name in numeric_cols
        )
    )
    return failing_rows(origination, tests).select(
        "test_name",
        "column_name",
        "loan_num",
        "year",
        "quarter",
        "date",
        bad_value.alias("bad_value"),
    )


def verify_default_flags(spark: SparkSession) -> None:
    """Raise `QualityError` unless the default flags match the hand-calculated values for the example loans."""
    rows = []
    for loan_num, (
        statuses,
        final_code,
        current_flags,
        one_year_flags,
    ) in _DEFAULT_FLAG_TEST_CASES.items():
        for month, (status, flag, outcome) in enumerate(
            zip(statuses.split(), current_flags, one_year_flags, strict=True), 1
        ):
            month_end = date(2020 + month // 12, month % 12 + 1, 1) - timedelta(days=1)
            zero_balance_code = final_code if month == len(current_flags) else None
            rows.append(
                (
                    loan_num,
                    month_end,
                    status,
                    zero_balance_code,
                    int(flag),
                    None if outcome == "." else int(outcome),
                )
            )
    examples = create_local_dataframe(
        spark,
        rows,
        "loan_num string, month_reporting date, current_delinquency_status string, zero_balance_code string,"
        "curr_default int, ever_bad_one_year_default int",
    )
    actual = actual_defaults(
        LoanHistory(examples.drop("curr_default", "ever_bad_one_year_default"))
    )
    require_same_rows(
        actual, examples.select(*actual.columns), "the worked examples of default flags"
    )
