"""Test the models against hand-calculated results for a few synthetic loans."""

from __future__ import annotations

import math
from datetime import date

import pytest

from loanbook.models.defaults import actual_defaults
from loanbook.models.history import LoanHistory
from loanbook.models.interest import loan_interest_paid
from loanbook.models.metrics import portfolio_risk
from loanbook.models.predictions import Scoring
from loanbook.models.scorecard import (
    STANDARD_SCORECARD,
    Scorecard,
    at_most,
    equals,
    is_null,
)
from loanbook.models.staging import stage_origination, stage_performance
from tests.compare import assert_same_rows
from tests.portfolios import loan, monthly_reports, report, to_frame


def make_history(spark, reports) -> LoanHistory:
    return LoanHistory(stage_performance(to_frame(spark, "raw_performance", reports)))


def make_scoring(spark, loans, reports, **options) -> Scoring:
    return Scoring(
        make_history(spark, reports),
        stage_origination(to_frame(spark, "raw_origination", loans)),
        **options,
    )


def collect_by_loan(df, column: str) -> dict[str, list]:
    values_by_loan = {}
    for row in df.orderBy("month_reporting", column).collect():
        values_by_loan.setdefault(row.loan_num, []).append(row[column])
    return values_by_loan


def test_default_flags(spark):
    # These three loans and their flags are the reference case that specifies the model. Do not change them.
    foreclosed = monthly_reports(
        "1", "0 0 0 0 0 0 0 1 2 3 4 5 6 7 8 9 10 RA".split(), since=2023
    )
    delinquent = monthly_reports("2", "00000000000012", since=2023)
    sold = monthly_reports("3", "001234", since=2023)
    foreclosed[-1]["zero_balance_code"], sold[-1]["zero_balance_code"] = "09", "02"

    flags_df = actual_defaults(make_history(spark, foreclosed + delinquent + sold))
    assert collect_by_loan(flags_df, "curr_default") == {
        "1": [0] * 9 + [1] * 9,
        "2": [0] * 14,
        "3": [0] * 4 + [1] * 2,
    }
    expected_labels = {
        "1": [1] * 6 + [None] * 12,
        "2": [0] * 6 + [None] * 8,
        "3": [1] * 5 + [None],
    }
    assert collect_by_loan(flags_df, "ever_bad_one_year_default") == expected_labels


def test_lookahead_window_is_row_based_and_cutoff_preserves_day_of_month(spark):
    reports = [
        report("A", "201001"),
        report("A", "202401"),
        report("A", "202402"),
        report("A", "202502", "3"),
    ]
    assert collect_by_loan(
        actual_defaults(make_history(spark, reports)), "ever_bad_one_year_default"
    )["A"] == [1, 1, None, None]


def test_arrears_are_settled_oldest_first(spark):
    statuses_by_loan = {
        "cures": "0120",
        "lags": "0110",
        "starts late": "22",
        "skips": ["0", "RA", None, "0"],
    }
    reports = [
        row | {"curr_int_upb": balance, "current_int_rate": 12.0}
        for loan_num, statuses in statuses_by_loan.items()
        for row, balance in zip(
            monthly_reports(loan_num, statuses),
            (1000.0, 2000.0, 4000.0, 8000.0),
            strict=False,
        )
    ]
    expected = {
        "cures": [10, 0, 0, 70],
        "lags": [10, 0, 10, 60],
        "starts late": [0, None],
        "skips": [10, 10],
    }
    assert (
        collect_by_loan(
            loan_interest_paid(make_history(spark, reports)), "interest_paid"
        )
        == expected
    )


def test_interest_falls_back_to_current_row_balance_and_rate(spark):
    balances_and_rates = [(500.0, None), (400.0, 12.0), (None, 12.0), (300.0, 12.0)]
    reports = [
        row | {"curr_int_upb": balance, "current_int_rate": rate}
        for row, (balance, rate) in zip(
            monthly_reports("A", "0000"), balances_and_rates, strict=True
        )
    ]
    assert collect_by_loan(
        loan_interest_paid(make_history(spark, reports)), "interest_paid"
    ) == {"A": [None, 5, 4, 3]}


def test_scoring_with_custom_scorecard_and_start_month(spark):
    weights = {
        at_most("credit_score", 700): 1.0,
        is_null("cltv"): 0.5,
        equals("payment_deferral", "Y"): 2.0,
    }
    loans = [
        loan("weak", credit_score=700, cltv=999.0),
        loan("unscored", credit_score=9999, cltv=80.0),
    ]
    reports = [
        report("weak", "201001", payment_deferral="Y"),
        report("unscored", "201001"),
        report("lone", "201001"),
    ]
    scoring = make_scoring(
        spark,
        loans,
        reports,
        scorecard=Scorecard(-3.5, weights),
        since=date(2010, 1, 1),
    )
    expected = [("weak", 0.5), ("unscored", 1 / (1 + math.exp(3.5)))]
    assert_same_rows(scoring.predictions().drop("month_reporting"), expected)


def test_scorecard_round_trips_through_dataframe(spark):
    assert (
        Scorecard.from_frame(STANDARD_SCORECARD.to_frame(spark)) == STANDARD_SCORECARD
    )


@pytest.mark.usefixtures("hot_keys")
def test_portfolio_risk_counts_duplicates_without_join_explosion(spark):
    reports = (
        [report("A", "202101")] * 15_000
        + [report("A", "202101", "3")] * 5_000
        + [report("A", "202201")]
    )
    risk = (
        portfolio_risk(make_scoring(spark, [loan("A")] * 5_000, reports))
        .orderBy("month_reporting")
        .first()
    )
    # Twelve performing rows and all but the last defaulted row have a default in their lookahead window.
    assert risk[1:3] == pytest.approx((0.25, (12 + 4_999) / 20_000))
