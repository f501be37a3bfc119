from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from loanbook.functions.codes import band, decode, null_if_in
from loanbook.functions.loans import (
    is_default,
    level_payment,
    loan_state,
    months_late,
    payment_ratio,
)
from loanbook.functions.months import month_end, month_end_of_index, month_index
from loanbook.functions.text import to_number
from loanbook.session import create_local_dataframe


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against ``(*inputs, expected)`` cases with the given input types."""

    def assert_cases(column_fn, input_types, cases):
        schema = ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(input_types))
        input_df = create_local_dataframe(spark, [case[:-1] for case in cases], schema)
        results = input_df.select(column_fn(*map(F.col, input_df.columns))).collect()
        for (actual,), (*inputs, expected) in zip(results, cases, strict=True):
            assert actual == (
                pytest.approx(expected, rel=1e-12)
                if isinstance(expected, float)
                else expected
            ), inputs

    return assert_cases


def test_month_end(check):
    invalid = [
        "202113",
        "202100",
        "189912",
        "2021-3",
        "+20211",
        " 202101",
        "2021010",
        "2021.1",
        "２０２１０１",
        "",
        None,
    ]
    valid = [
        ("202402", date(2024, 2, 29)),
        ("190002", date(1900, 2, 28)),
        ("999912", date(9999, 12, 31)),
    ]
    check(month_end, ["string"], valid + [(text, None) for text in invalid])


def test_month_index_round_trips(check):
    cases = [
        (date(2023, 12, 1), date(2023, 12, 31)),
        (date(2024, 1, 31), date(2024, 1, 31)),
        (None, None),
    ]
    check(lambda day: month_end_of_index(month_index(day)), ["date"], cases)


def test_is_default(check):
    not_defaulted = [
        (status, code, 0)
        for status in ("0", "1", "2", None)
        for code in (None, "01", "96", "2")
    ]
    delinquent = [(status, None, 1) for status in ("3", "10", "RA", "XX", "", "00")]
    liquidated = [
        (status, code, 1) for status in ("0", None) for code in ("02", "03", "09", "15")
    ]
    check(is_default, ["string", "string"], not_defaulted + delinquent + liquidated)


def test_months_late(check):
    invalid_cases = [(status, None) for status in ("1000", "RA", "-1", "1\n", "", None)]
    check(months_late, ["string"], [("0", 0), ("007", 7), ("999", 999), *invalid_cases])


def test_loan_state(check):
    terminated = [
        ("RA", "09", "liquidated"),
        ("5", "01", "prepaid"),
        ("0", "1", "removed"),
    ]
    state_by_status = {
        "RA": "reo",
        "XX": "unknown",
        None: "unknown",
        "0": "current",
        "2": "late_60",
        "17": "late_90",
    }
    check(
        loan_state,
        ["string", "string"],
        terminated
        + [(status, None, state) for status, state in state_by_status.items()],
    )


def test_level_payment(check):
    cases = [
        (1e5, 6.0, 360, 599.5505251527524),
        (1200.0, 0.0, 12, 100.0),
        (1200.0, 1e-13, 12, 100.0),
    ]
    check(
        level_payment,
        ["double", "double", "int"],
        [*cases, (100.0, 12.0, 1, 101.0), (None, 6.0, 360, None)],
    )


def test_payment_ratio(check):
    check(
        payment_ratio,
        ["bigint", "double"],
        [(200, 150.0, 0.25), (0, 1.0, None), (200, None, None)],
    )


def test_to_number(check):
    invalid_cases = [
        (text, None)
        for text in (
            "",
            ".",
            "abc",
            "NaN",
            "Infinity",
            "1d",
            "0x10",
            "1,5",
            "1e999",
            None,
        )
    ]
    check(
        lambda text: to_number(text, "double"),
        ["string"],
        [(" +.5 ", 0.5), ("-1e2", -100.0), ("5.", 5.0), *invalid_cases],
    )
    int_cases = [
        ("-3.9", -3),
        ("1.55e1", 15),
        (".5", 0),
        ("2147483647.9", 2147483647),
        ("2147483648", None),
    ]
    check(lambda text: to_number(text, "int"), ["string"], int_cases + invalid_cases)


def test_codes(check):
    check(
        lambda code: null_if_in(code, ("7", "9")),
        ["string"],
        [("7", None), ("9 ", "9 "), (None, None)],
    )
    check(
        lambda code: decode(code, {1: "one", 2: "two"}),
        ["int"],
        [(2, "two"), (3, None), (None, None)],
    )
    band_cases = [(60, "to_60"), (61, "to_80"), (81, "above_80"), (None, "unknown")]
    check(lambda value: band(value, (60, 80)), ["int"], band_cases)
