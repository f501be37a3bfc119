"""Tests that compare approximate and numerically solved reports against exact values."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import pairwise
from operator import itemgetter
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanbook.models.history import LoanHistory
from loanbook.reports import queries, sketches
from tests.brute_force import group_rows
from tests.compare import assert_same_rows, sql_rows
from tests.portfolios import loan, report, write_tables


@pytest.fixture(params=["sample_folder", "messy_folder", "empty_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def cash_flows(rows: list[dict]) -> list[tuple[int, float]]:
    """Return (months since the first row, amount) pairs from a loan's chronologically sorted panel rows."""

    def elapsed_months(row):
        month = row["month_reporting"]
        first_month = rows[0]["month_reporting"]
        return (month.year - first_month.year) * 12 + month.month - first_month.month

    flows = [(0, -(rows[0]["current_actual_upb"] or 0))]
    for prev_row, row in pairwise(rows):
        accrual_factor = (
            1
            + (elapsed_months(row) - elapsed_months(prev_row))
            * (prev_row["current_int_rate"] or 0)
            / 1200
        )
        payment = (prev_row["current_actual_upb"] or 0) * accrual_factor - (
            row["current_actual_upb"] or 0
        )
        flows.append((elapsed_months(row), payment + (row["actual_loss"] or 0)))
    return flows


def net_present_value(flows: list[tuple[int, float]], rate: float) -> float:
    return sum(amount / (1 + rate) ** months for months, amount in flows)


def test_net_present_value_is_zero_at_realized_yield(spark, folder):
    panel = sorted(
        sql_rows(folder, "loan_month_panel"), key=itemgetter("month_reporting")
    )
    closed_loan_flows = {
        loan_num: cash_flows(rows)
        for loan_num, rows in group_rows(panel, itemgetter("loan_num")).items()
        if len(rows) > 1
        and (rows[0]["current_actual_upb"] or 0) > 0
        and rows[-1]["zero_balance_code"] is not None
    }
    yields = queries.loan_realized_yield(spark, folder).collect()
    assert sorted(row.loan_num for row in yields) == sorted(closed_loan_flows)
    for loan_num, months_held, annual_yield in yields:
        flows = closed_loan_flows[loan_num]
        assert months_held == flows[-1][0]
        assert (annual_yield is not None) == (
            net_present_value(flows, -0.1) > 0 > net_present_value(flows, 0.1)
        )
        assert (
            annual_yield is None
            or net_present_value(flows, annual_yield / 12 - 1e-9)
            * net_present_value(flows, annual_yield / 12 + 1e-9)
            <= 0
        )


def test_approximate_counts_are_within_tolerance(spark, folder):
    rows, rows_by_period = sql_rows(folder, "actual_defaults"), {}
    for pattern in ("%Y-%m", "%Y", "all"):
        rows_by_period |= group_rows(
            rows, lambda row, pattern=pattern: row["month_reporting"].strftime(pattern)
        )
    estimates = queries.approx_loan_counts(spark, folder).collect()
    assert sorted(row.period for row in estimates) == sorted(rows_by_period)
    for period, row_count, *approx_counts in estimates:
        exact_counts = [
            len(
                {
                    row["loan_num"]
                    for row in rows_by_period[period]
                    if row["curr_default"] >= flag
                }
            )
            for flag in (0, 1)
        ]
        assert row_count == len(
            rows_by_period[period]
        ) and approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_high_cardinality_approximate_counts_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    df = spark.range(300_000).selectExpr(
        "string(id) AS loan_num",
        "last_day(make_date(2021, id % 3 + 1, 1)) AS month_reporting",
        "string(id % 4) AS current_delinquency_status",
        "string(NULL) AS zero_balance_code",
    )
    counts, counts_with_duplicates = (
        sketches.approx_loan_counts(LoanHistory(history_df))
        .where(F.col("period") == "all")
        .first()[2:]
        for history_df in (df, df.union(df.where("loan_num LIKE '1%'")).repartition(5))
    )
    assert (
        counts == counts_with_duplicates == pytest.approx((300_000, 75_000), rel=0.05)
    )


def test_approximate_quantile_rank_error_is_at_most_one_percent(spark, folder):
    staged_rows = sql_rows(folder, "stage_performance")
    active_rows = (
        row
        for row in staged_rows
        if row["month_reporting"] and row["zero_balance_code"] is None
    )
    values_by_key = {
        (month, measure): values
        for month, rows in group_rows(
            active_rows, itemgetter("month_reporting")
        ).items()
        for measure in sketches.QUANTILE_MEASURES
        if (values := sorted(row[measure] for row in rows if row[measure] is not None))
    }
    estimates = queries.approx_balance_quantiles(spark, folder).collect()
    assert_same_rows(
        (row[:3] for row in estimates),
        ((*key, pct) for key in values_by_key for pct in (5, 25, 50, 75, 95)),
    )
    for month, measure, pct, observations, estimate in estimates:
        values = values_by_key[month, measure]
        assert observations == len(values) and estimate in values
        assert bisect_right(values, estimate) >= (pct - 1) * len(values) / 100
        assert bisect_left(values, estimate) <= (pct + 1) * len(values) / 100


def test_loss_quantiles_match_loan_level_monte_carlo_simulation(
    spark, tmp_path, empty_folder
):
    # Synthetic portfolio with many similar balances, some varied ones and one dominant exposure.
    balances = {
        f"L{n}": 1e7 if n == 0 else 5e4 + n if n < 30 else 3e3 * n for n in range(50)
    }
    reports = [
        report(loan_num, "202102", "02"[len(loan_num) % 2], current_actual_upb=balance)
        for loan_num, balance in balances.items()
    ]
    sale = report(
        "sold",
        "202101",
        "9",
        zero_balance_code="09",
        actual_loss=-1.0,
        zero_bal_removal_upb=4.0,
    )
    folder = write_tables(
        tmp_path, raw_origination=map(loan, balances), raw_performance=[*reports, sale]
    )
    default_probs = {
        row["loan_num"]: row["prediction"]
        for row in sql_rows(folder, "default_predictions")
    }
    factors = np.random.default_rng(0).standard_normal((600_000, 51), np.float32)
    default_flags = 0.15**0.5 * factors[:, :1] + 0.85**0.5 * factors[:, 1:] < [
        *map(NormalDist().inv_cdf, default_probs.values())
    ]
    defaulted_upb = default_flags @ np.array(
        [balances[loan_num] for loan_num in default_probs]
    )

    rows = queries.portfolio_loss_distribution(spark, folder).collect()
    assert [(row.per_mille, row.loans, row.exposure) for row in rows] == [
        (per_mille, 50, sum(balances.values())) for per_mille in (500, 900, 990, 999)
    ]
    for row in rows:
        quantile = row.per_mille / 1000
        low, high = np.quantile(
            defaulted_upb,
            quantile + np.array([-0.02, 0.02]) * (quantile * (1 - quantile)) ** 0.5,
        )
        assert (
            0.99 * low <= row.default_upb <= 1.01 * high
            and row.loss == row.default_upb / 4
        )
    assert queries.portfolio_loss_distribution(spark, empty_folder).isEmpty()
