"""Interest paid on a cash basis: arrears are recognized when settled, oldest instalment first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.loans import MAX_MONTHS_LATE, interest_for_month, months_late
from loanbook.models.history import LoanHistory
from loanbook.operators.rows import COPIES
from loanbook.operators.skew import KeyPart
from loanbook.operators.windows import RowWindow, trailing_window
from loanbook.schemas import LOAN_MONTH_KEY

_LATE = "delinquency_status"
_WAS_LATE = "previous_status"


def loan_interest_paid(history: LoanHistory) -> DataFrame:
    """Compute interest due and interest paid for every row whose status is a number of months past due.

    Interest accrues on the previous row's balance and rate, falling back to the current row's where missing.
    A loan that was ``p`` instalments behind and is now ``c`` behind has paid those due from ``p`` rows preceding
    through ``c`` rows preceding. The payment is 0 if delinquency increased, and null if none of those
    instalments is known.
    """

    def compute_payments(part: KeyPart) -> DataFrame:
        settled = _instalments(history, part).with_frame_sum(
            "settled", "interest_due", _WAS_LATE, _LATE
        )
        return part.in_full(
            settled.counted(*LOAN_MONTH_KEY, _LATE, "interest_due", _interest_paid())
        )

    return history.profile.by_part(compute_payments)


def total_interest_paid(history: LoanHistory, group_col: str) -> DataFrame:
    """Sum the ``interest_paid`` of `loan_interest_paid` by ``loan_num`` or by ``month_reporting``.

    Settled instalments are aggregated directly, avoiding the sort needed to assign them to their payment rows.
    """

    def get_settled_instalments(part: KeyPart) -> DataFrame:
        frame_values = _instalments(history, part).with_frame_values(
            "settled", "interest_due", _WAS_LATE, _LATE
        )
        return frame_values.counted(group_col, _interest_paid())

    total_paid = F.sum(F.col("interest_paid") * F.col(COPIES))
    return (
        history.profile.by_part(get_settled_instalments)
        .groupBy(group_col)
        .agg(total_paid.alias("interest_paid"))
    )


def _instalments(history: LoanHistory, part: KeyPart) -> RowWindow:
    months_past_due = months_late(F.col("current_delinquency_status")).alias(_LATE)
    df = part.of(history.rows).select(
        *LOAN_MONTH_KEY, months_past_due, "current_int_rate", "curr_int_upb"
    )
    # Look back one extra row, since the oldest payable instalment uses the preceding row's balance.
    window = trailing_window(
        df.where(F.col(_LATE).isNotNull()), part, df.columns[1:], MAX_MONTHS_LATE + 1
    )
    balance, rate = (
        F.coalesce(F.lag(name).over(window.spec), name)
        for name in ("curr_int_upb", "current_int_rate")
    )
    return window.with_columns(
        interest_due=interest_for_month(balance, rate),
        **{_WAS_LATE: F.lag(_LATE, 1, 0).over(window.spec)},
    )


def _interest_paid() -> Column:
    return (
        F.when(F.col(_LATE) > F.col(_WAS_LATE), 0.0)
        .otherwise(F.col("settled"))
        .alias("interest_paid")
    )
