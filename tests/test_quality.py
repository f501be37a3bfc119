from __future__ import annotations

from functools import partial

import pytest

from loanbook.models.defaults import actual_defaults
from loanbook.operators.rows import count_copies
from loanbook.quality import column_tests, model_checks
from loanbook.quality.audits import require_no_lost_rows, require_valid_vintages
from loanbook.quality.gates import QualityError, require_all_true, require_same_rows
from loanbook.schemas import ORIGINATION, PERFORMANCE
from loanbook.session import create_local_dataframe
from tests.compare import assert_same_rows
from tests.portfolios import loan, report, to_frame

VALUES = [None, None, -3, -2, 0, 1, 2, 2]


@pytest.mark.parametrize(
    ("test", "failing"),
    [
        (column_tests.not_null("x"), [None, None]),
        (column_tests.unique("x"), [2, 2]),
        (column_tests.accepted_values("x", (0, 1, 2)), [-3, -2]),
        (column_tests.accepted_values_with_null("x", (0, 1, 2)), [-3, -2]),
        (column_tests.is_positive("x"), [-3, -2, 0]),
        (column_tests.is_not_negative("x"), [-3, -2]),
        (column_tests.is_negative_or_zero("x"), [1, 2, 2]),
        (column_tests.is_valid_probability("x"), [-3, -2, 2, 2]),
        (column_tests.is_even("x"), [1]),
        (column_tests.is_odd("x"), [-2, 0, 2, 2]),
    ],
    ids=lambda case: getattr(case, "name", "fails"),
)
def test_column_tests(spark, test, failing):
    df = create_local_dataframe(spark, [(value,) for value in VALUES], "x int")
    assert_same_rows(
        column_tests.failing_rows(df, [test]),
        [(test.name, "x", value) for value in failing],
    )
    failure_count = 1 if test.name == "unique" else len(failing)
    assert_same_rows(
        column_tests.count_failures(df, [test]), [(test.name, "x", 6, failure_count)]
    )
    assert_same_rows(
        column_tests.count_failures(count_copies(df), [test]),
        [(test.name, "x", 6, failure_count)],
    )


@pytest.mark.parametrize(
    ("layout", "row"),
    [(ORIGINATION, loan), (PERFORMANCE, partial(report, month="202101"))],
)
def test_lost_rows_check_fails_with_exception_counts(spark, layout, row):
    make_df = partial(to_frame, spark, layout.audit_table)
    production_df = make_df(
        [row("moved", year=2020), row("lost"), row("lost"), row(None)]
    )
    audit_df = make_df([row("moved", year=2019), row(None)])
    require_no_lost_rows(production_df, audit_df, layout, [2020])
    with pytest.raises(QualityError, match="'num_exceptions': 3") as exc_info:
        require_no_lost_rows(production_df, audit_df, layout, [2020, 2021])
    assert_same_rows(exc_info.value.findings, [(2021, 3)])


def test_vintage_check_rejects_unknown_loans_and_empty_input(spark):
    make_loans_df = partial(to_frame, spark, "audit_origination")
    make_reports_df = partial(to_frame, spark, "audit_performance")
    require_valid_vintages(
        make_loans_df([loan("A")]), make_reports_df([report("A", "202101")])
    )
    with pytest.raises(QualityError, match="'loans_known': False"):
        require_valid_vintages(
            make_loans_df([loan("A")]), make_reports_df([report("B", "202101")])
        )
    with pytest.raises(QualityError, match="no rows"):
        require_valid_vintages(make_loans_df([]), make_reports_df([]))


def test_require_all_true_rejects_null(spark):
    with pytest.raises(QualityError):
        require_all_true(
            create_local_dataframe(spark, [(True, None)], "a boolean, b boolean"),
            "a check",
        )


def test_require_same_rows_compares_duplicate_counts(spark):
    single_df, duplicated_df = (
        create_local_dataframe(spark, [(None,)] * row_count, "x int")
        for row_count in (1, 2)
    )
    require_same_rows(duplicated_df, duplicated_df, "a check")
    with pytest.raises(QualityError, match="'surplus': -1"):
        require_same_rows(single_df, duplicated_df, "a check")


def test_default_flag_check_detects_wrong_horizon(spark, monkeypatch):
    model_checks.verify_default_flags(spark)
    monkeypatch.setattr(
        model_checks, "actual_defaults", partial(actual_defaults, horizon=13)
    )
    with pytest.raises(QualityError):
        model_checks.verify_default_flags(spark)
