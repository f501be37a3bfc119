"""Test report and profiling queries against hand-calculated results for three small synthetic portfolios."""

from __future__ import annotations

import math
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from loanbook.cli import available_queries
from loanbook.models.scorecard import STANDARD_SCORECARD
from loanbook.session import create_local_dataframe
from tests.compare import assert_same_rows
from tests.portfolios import LOAD_DATE, loan, monthly_reports, report, write_tables

JAN = date(2021, 1, 31)
FEB = date(2021, 2, 28)
MAR = date(2021, 3, 31)
APR = date(2021, 4, 30)
NEXT_JAN = date(2022, 1, 31)
NEXT_FEB = date(2022, 2, 28)
EARLIER = date(2024, 1, 1)


class QueryCase(NamedTuple):
    """Expected rows for a query on a test portfolio, with an optional filter and column selection."""

    book: str
    rows: list[tuple]
    where: str = "true"
    columns: tuple[str, ...] = ("*",)
    arguments: tuple = ()


def report_with_balance(
    loan_num: str,
    month: int,
    status: str | None,
    balance: float | None,
    **overrides: object,
) -> dict:
    defaults = {
        "current_actual_upb": balance,
        "curr_int_upb": balance,
        "current_int_rate": 12.0,
    }
    return report(loan_num, f"2021{month:02d}", status, **defaults | overrides)


def with_modification_flag(month: int, reports: list[dict]) -> list[dict]:
    return [
        row | {"modification_flag": "Y"} if month_num == month else row
        for month_num, row in enumerate(reports, 1)
    ]


PORTFOLIOS = {
    # A prepays and has a duplicate row, B defaults, C has a one-month reporting gap,
    # D has no origination record and E has no performance records.
    "spring": {
        "raw_origination": [
            loan(
                "A",
                upb=1200,
                int_rate=12.0,
                loan_term=2,
                credit_score=700,
                ltv=80.0,
                dti=30.0,
            )
            | {"property_state": "TX", "servicer_name": " acme "},
            loan("B", upb=600, int_rate=0.0, loan_term=6, credit_score=650, ltv=999.0)
            | {"servicer_name": "ACME", "pre_ref_loan_num": "A"},
            loan("C", upb=200, loan_term=0, credit_score=9999, ltv=96.0, quarter=2)
            | {"property_state": "TX", "servicer_name": "Zed", "pre_ref_loan_num": "C"},
            loan(
                "E",
                upb=0,
                int_rate=None,
                credit_score=801,
                ltv=60.0,
                pre_ref_loan_num="gone",
            ),
        ],
        "raw_performance": [
            report_with_balance("A", 1, "0", 1000.0),
            report_with_balance("A", 2, "0", 900.0),
            report_with_balance("A", 2, "0", 900.0),
            report_with_balance("A", 3, "0", 0.0, zero_balance_code="01"),
            report_with_balance("B", 1, "1", 600.0),
            report_with_balance("B", 2, "2", 700.0),
            report_with_balance("B", 3, "3", 700.0),
            report_with_balance(
                "B",
                4,
                "RA",
                0.0,
                zero_balance_code="09",
                actual_loss=-140.0,
                zero_bal_removal_upb=700.0,
            ),
            report_with_balance("C", 1, "0", 200.0),
            report_with_balance("C", 3, "1", None),
            report_with_balance(
                "C",
                4,
                "0",
                100.0,
                current_int_rate=0.0,
                remaining_months_to_legal_maturity=2.9,
            ),
            report_with_balance(
                "D", 4, None, 100.0, remaining_months_to_legal_maturity=1.0
            ),
        ],
    },
    # G stays current. H has the same origination attributes but defaults after twelve months.
    # K is higher risk and defaults in its next report, thirteen months after its first.
    "year": {
        "raw_origination": [
            loan("G"),
            loan("H"),
            loan("K", credit_score=650, prepay_penalty="Y"),
        ],
        "raw_performance": [
            *with_modification_flag(8, monthly_reports("G", "0" * 14)),
            *with_modification_flag(1, monthly_reports("H", "0" * 12 + "33")),
            report("K", "202101"),
            report("K", "202202", "3"),
        ],
    },
    "dirty": {
        "raw_origination": [
            loan("A", loan_term=480, date=EARLIER),
            loan("A", loan_term=180, credit_score=790),
            loan("A", loan_term=360, credit_score=9999, channel="r"),
            loan("A", loan_term=None, credit_score=850),
            loan(None, channel="r"),
        ],
        "raw_performance": [
            report_with_balance("A", 1, "9", 10.0, date=EARLIER),
            report_with_balance("A", 1, "10", 10.0),
            report_with_balance("A", 1, "2", None),
            report_with_balance("A", 1, "2", 5.0),
            report_with_balance("A", 1, "2", 5.0),
            report_with_balance("C", 3, None, 30.0),
            report_with_balance(
                None,
                13,
                "XX",
                0.0,
                zero_balance_code="9",
                actual_loss=-40.0,
                zero_bal_removal_upb=100.0,
            )
            | {"net_sale_proceeds": 70.0, "total_expenses": -10.0, "legal_costs": -4.0},
        ],
        "audit_performance": [
            report_with_balance("A", 1, "0", 7.0),
            report_with_balance("B", 1, "0", 1.0),
            report_with_balance("B", 2, "0", 0, actual_loss=-3),
        ],
    },
}

# Predicted default probabilities for G and H (TWIN) and for K (RISKIER),
# followed by the smoothed population shares of the seven score bands as (2022, 2021) pairs.
TWIN, RISKIER = (
    1 / (1 + math.exp(neg_log_odds))
    for neg_log_odds in (4.941344618314055, 4.354255678247082)
)
SHARES = [
    (1.5 / 4.5, 24.5 / 28.5),
    (0.5 / 4.5, 1.5 / 28.5),
    *[(0.5 / 4.5, 0.5 / 28.5)] * 5,
]

CASES = {
    "origination_profile": QueryCase(
        "spring",
        [
            ("2021Q1", 2, 1800, 900, 8, 2050 / 3, 80, 30),
            ("2021Q2", 1, 200, 200, 6, None, 96, None),
            *(
                (period, 3, 2000, 600, 7.8, 2050 / 3, 115_200 / 1400, 30)
                for period in ("2021", "all")
            ),
        ],
    ),
    "segment_metrics": QueryCase(
        "spring",
        [
            (APR, "property_state", "TX", 1, 100, 0, 0),
            (APR, "property_state", "unknown", 2, 100, -140, 1 / 2),
            (APR, "channel", "unknown", 3, 200, -140, 1 / 3),
        ],
        where="month_reporting = '2021-04-30' AND dimension IN ('property_state', 'channel')",
    ),
    "servicer_ranking": QueryCase(
        "spring",
        [
            (JAN, 1, "ACME", 2, 1600, 8 / 9, 0),
            (JAN, 2, "ZED", 1, 200, 1 / 9, 0),
            (FEB, 1, "ACME", 2, 1600, 1, 0),
            (MAR, 1, "ACME", 1, 700, 1, 1),
            (APR, 1, "UNKNOWN", 1, 100, 1 / 2, 0),
            (APR, 2, "ZED", 1, 100, 1 / 2, 0),
        ],
    ),
    "refinance_chains": QueryCase(
        "spring",
        [
            ("A", "A", 0, "origin"),
            ("B", "A", 1, "origin"),
            ("C", None, None, "cycle"),
            ("E", "E", 0, "unknown_loan"),
        ],
    ),
    "delinquency_buckets": QueryCase(
        "spring",
        [
            (JAN, "current", 2, 1200, 2 / 3, 2 / 3),
            (JAN, "late_30", 1, 600, 1 / 3, 1 / 3),
            (FEB, "current", 1, 900, 1 / 2, 9 / 16),
            (FEB, "late_60", 1, 700, 1 / 2, 7 / 16),
            (MAR, "prepaid", 1, 0, 1 / 3, 0),
            (MAR, "late_90", 1, 700, 1 / 3, 1),
            (MAR, "late_30", 1, 0, 1 / 3, 0),
            (APR, "liquidated", 1, 0, 1 / 3, 0),
            (APR, "current", 1, 100, 1 / 3, 1 / 2),
            (APR, "unknown", 1, 100, 1 / 3, 1 / 2),
        ],
    ),
    "roll_rates": QueryCase(
        "spring",
        [
            (2021, "current", "current", 1, 1000, 1 / 2),
            (2021, "current", "prepaid", 1, 900, 1 / 2),
            (2021, "late_30", "late_60", 1, 600, 1 / 2),
            (2021, "late_30", "current", 1, 0, 1 / 2),
            (2021, "late_60", "late_90", 1, 700, 1),
            (2021, "late_90", "liquidated", 1, 700, 1),
        ],
    ),
    "lifetime_default_probability": QueryCase(
        "spring",
        [
            (2021, state, months, *probabilities)
            for months in (12, 36, 60, 120, 360)
            for state, probabilities in {
                "current": (0, 1 - 0.5**months),
                "late_30": (0.5, 0.5 - 0.5**months),
                "late_60": (1, 0),
            }.items()
        ],
    ),
    "delinquency_episodes": QueryCase(
        "spring", [("B", JAN, APR, 4, 3, "closed"), ("C", MAR, MAR, 1, 1, "cured")]
    ),
    "loan_lifetime_summary": QueryCase(
        "spring",
        [
            ("A", JAN, MAR, 3, None, "prepaid", 0, 10 + 10 + 9 + 9, 1200),
            ("B", JAN, APR, 4, MAR, "liquidated", -140, 0, 600),
            ("C", JAN, APR, 3, None, "current", 0, 2 + 0 + (2 + 1), 200),
            ("D", APR, APR, 1, None, "unknown", 0, 0, None),
        ],
    ),
    "vintage_default_curves": QueryCase(
        "spring",
        [
            (2021, 0, 4, 0, 0, 0),
            (2021, 1, 4, 0, 0, 0),
            (2021, 2, 4, 1, 1 / 4, 0),
            (2021, 3, 4, 0, 1 / 4, -140),
        ],
    ),
    "default_survival_curve": QueryCase(
        "spring", [("to_700", 2, 2, 1, 1, 1 / 2), ("unknown", 3, 1, 0, 1, 1)]
    ),
    "score_ltv_default_grid": QueryCase(
        "spring",
        [
            ("to_700", "to_80", 1, 0, 0, 0),
            ("to_700", "unknown", 1, 1, 1, -140),
            ("to_700", "all", 2, 1, 1 / 2, -140),
            *(("unknown", band, 1, 0, 0, 0) for band in ("above_95", "all")),
            *(("above_800", band, 1, 0, 0, 0) for band in ("to_60", "all")),
            *(("all", band, 1, 0, 0, 0) for band in ("to_60", "to_80", "above_95")),
            ("all", "unknown", 1, 1, 1, -140),
            ("all", "all", 4, 1, 1 / 4, -140),
        ],
    ),
    "scheduled_payment": QueryCase(
        "spring",
        [
            ("A", 0.01, 12, 12 * 1.0201 / 0.0201),
            ("B", 0, 0, 100),
            ("C", 0.005, 1, None),
            ("E", None, None, None),
        ],
    ),
    "cash_flow_projection": QueryCase(
        "spring", [(1, 2, 200, 1, 150), (2, 1, 50, 0, 50)]
    ),
    "prepayment_speeds": QueryCase(
        "spring",
        [
            (2021, FEB, 2, 1600, 0, 0, 0),
            (2021, MAR, 2, 1600, 900, 9 / 16, 1 - (7 / 16) ** 12),
            (2021, APR, 1, 700, 0, 0, 0),
        ],
    ),
    "balance_roll_forward": QueryCase(
        "spring",
        [
            (JAN, 0, 1800, 0, 0, 0, 0, 1800),
            (FEB, 1800, 0, 100, 100, 0, 200, 1600),
            (MAR, 1600, 0, 0, 0, 900, 0, 700),
            (APR, 700, 100, 100, 0, 700, 0, 200),
        ],
    ),
    "loss_severity": QueryCase("spring", [(2021, "09", 1, 700, -140, 0.2, 0.2)]),
    "expected_loss": QueryCase(
        "spring",
        [(JAN, 3, 1800, None), (FEB, 2, 1600, None), (APR, 1, 100, 0.2)],
        columns=("month_reporting", "loans", "exposure", "severity"),
    ),
    "reporting_gaps": QueryCase("spring", [("C", JAN, MAR, 1)]),
    "unmatched_loans": QueryCase(
        "spring", [("D", "no_origination", 1, 2021), ("E", "no_performance", 1, 2021)]
    ),
    "whole_book_default_rates": QueryCase(
        "year",
        [
            (JAN, 3, 0, 3, 1 / 3),
            (FEB, 2, 0, 2, 1 / 2),
            (MAR, 2, 0, 2, None),
            (NEXT_FEB, 3, 2 / 3, 1, None),
        ],
        where="month_reporting NOT BETWEEN '2021-04-01' AND '2022-01-31'",
    ),
    "modification_redefault": QueryCase(
        "year", [(2021, 6, 2, 0, 0), (2021, 12, 1, 1, 1), (2021, 24, 0, 0, None)]
    ),
    "scorecard_calibration": QueryCase(
        "year",
        [
            (2021, 2, 4, TWIN, 1 / 2, (TWIN**2 + (1 - TWIN) ** 2) / 2),
            (2021, 3, 1, RISKIER, 1, (1 - RISKIER) ** 2),
        ],
    ),
    "scorecard_discrimination": QueryCase(
        "year", [(JAN, 2, 1, 3 / 4, 1 / 2), (FEB, 1, 1, 1 / 2, 0)]
    ),
    "score_stability": QueryCase(
        "year",
        [
            (month, 1, sum((a - b) * math.log(a / b) for a, b in SHARES))
            for month in (NEXT_JAN, NEXT_FEB)
        ],
    ),
    "scorecard_contributions": QueryCase(
        "year",
        [
            (JAN, 3, "prepay_penalty = Y", 1, 1 / 3, 0.2445560085700683 / 3),
            (FEB, 3, "prepay_penalty = Y", 0, 0, 0),
        ],
        where="term = 3 AND month_reporting < '2021-03-01'",
    ),
    "loan_master": QueryCase(
        "dirty",
        [("A", 360, None, "r")],
        columns=("loan_num", "loan_term", "credit_score", "channel"),
    ),
    "loan_month_panel": QueryCase(
        "dirty",
        [("A", JAN, 5, 2, 0, "late_60"), ("C", MAR, 30, None, 0, "unknown")],
        columns=(
            "loan_num",
            "month_reporting",
            "current_actual_upb",
            "months_late",
            "curr_default",
            "loan_state",
        ),
    ),
    "code_value_check": QueryCase(
        "dirty",
        [
            ("channel", "r", 2, 1),
            ("zero_balance_code", "9", 1, 0),
            ("current_delinquency_status", "XX", 1, 0),
        ],
    ),
    "missing_value_profile": QueryCase(
        "dirty",
        [
            ("raw_origination", 2021, "credit_score", 5, 0, 1, 1 / 5),
            ("raw_origination", 2021, "loan_term", 5, 1, 0, 1 / 5),
            ("raw_performance", 2021, "month_reporting", 7, 0, 1, 1 / 7),
        ],
        where="column_name IN ('credit_score', 'loan_term', 'month_reporting')",
    ),
    "repeated_loan_months": QueryCase(
        "dirty", [("A", "202101", 5, 4, EARLIER, LOAD_DATE)]
    ),
    "loss_reconciliation": QueryCase("dirty", [(None, None, -40, -40, True, False)]),
    "audit_month_counts": QueryCase(
        "dirty",
        [
            (2021, "202101", 1, 2, True),
            (2021, "202102", 0, 1, True),
            (2021, "202103", 1, 0, False),
            (2021, "202113", 0, 0, True),
        ],
        arguments=([2021],),
    ),
    "release_impact": QueryCase(
        "dirty",
        [
            (2021, JAN, 30, 8, 1, 2, 0, 0),
            (2021, FEB, 0, 0, 0, 1, 0, -3),
            (2021, MAR, 30, 0, 1, 0, 0, 0),
        ],
        arguments=([2021],),
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, Future]:
    """Run the queries concurrently, since no single query uses all available cores."""
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **tables)
        for name, tables in PORTFOLIOS.items()
    }

    def run_query(name: str, case: QueryCase) -> list:
        result_df = available_queries()[name](
            spark, data_dirs[case.book], *case.arguments
        )
        return result_df.where(case.where).select(*case.columns).collect()

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name, case) for name, case in CASES.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name].rows)


def test_standard_scorecard_log_odds_contributions_at_thresholds(spark):
    # Map each feature to a baseline value that matches none of its scorecard conditions,
    # and to the expected log-odds contribution of each test value.
    feature_cases = {
        "assistance_status": ("F", {"R": 1.130074}),
        "payment_deferral": ("P", {"Y": 0.710233}),
        "prepay_penalty": ("N", {"Y": 0.244556}),
        "cltv": (80, {None: 0.624400}),
        "credit_score": (801, {800: 0.675446, 750: 0.975565, 700: 1.318098, None: 0}),
        "payment_ratio": (0.111, {0.11: 0.453544, 0.06: 0.702461, 0.04: 0.929993}),
        "delinquency_status": (2, {1: -1.791030}),
        "num_borrowers": (3, {2: 0.648540}),
        "max_delinquency_status_yoy": (3, {2: -1.862720}),
        "delinquency_status_2_count_yoy": (2, {1: -0.515785}),
    }
    baseline = {name: value for name, (value, _) in feature_cases.items()}
    cases = [
        ({name: value}, delta)
        for name, (_, deltas) in feature_cases.items()
        for value, delta in deltas.items()
    ]
    schema = ", ".join(
        f"{name} {'string' if isinstance(value, str) else 'double'}"
        for name, value in baseline.items()
    )
    df = create_local_dataframe(
        spark, [tuple((baseline | override).values()) for override, _ in cases], schema
    )
    log_odds = [
        math.log(prob / (1 - prob))
        for (prob,) in df.select(STANDARD_SCORECARD.probability).collect()
    ]
    assert log_odds == pytest.approx(
        [-2.825319 + delta for _, delta in cases], abs=1e-6
    )
