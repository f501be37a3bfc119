"""Loan status codes and amortization formulas for level-payment loans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delinquency statuses for loans under 90 days past due and for real estate owned (REO) acquisitions.
PERFORMING_STATUSES = ("0", "1", "2")
REO_ACQUISITION_STATUS = "RA"
# Zero-balance codes for loans liquidated after default and for repaid loans.
LIQUIDATION_CODES = ("02", "03", "09", "15")
REPAID_CODE = "01"
# A delinquency status has at most three digits.
MAX_MONTHS_LATE = 999


def is_default(status: Column, zero_balance_code: Column) -> Column:
    """Return 1 if the status is not 0, 1 or 2, or the loan was liquidated; otherwise 0, including for nulls."""
    return F.when(
        ~status.isin(*PERFORMING_STATUSES) | zero_balance_code.isin(*LIQUIDATION_CODES),
        1,
    ).otherwise(0)


def months_late(status: Column) -> Column:
    """Parse the status as months delinquent, returning null unless it is one to three digits."""
    # Fast path: nearly all loans are current, and an equality check is cheaper than a regex match.
    return F.when(status == "0", 0).when(
        status.rlike(r"\A[0-9]{1,3}\z"), status.cast("int")
    )


def loan_state(status: Column, zero_balance_code: Column) -> Column:
    """Classify a loan by its termination reason if closed, or by its delinquency status if active."""
    months_delinquent = months_late(status)
    return (
        F.when(zero_balance_code.isin(*LIQUIDATION_CODES), "liquidated")
        .when(zero_balance_code == REPAID_CODE, "prepaid")
        .when(zero_balance_code.isNotNull(), "removed")
        .when(status == REO_ACQUISITION_STATUS, "reo")
        .when(months_delinquent == 0, "current")
        .when(months_delinquent == 1, "late_30")
        .when(months_delinquent == 2, "late_60")
        .when(months_delinquent >= 3, "late_90")
        .otherwise("unknown")
    )


def monthly_rate(annual_percent: Column) -> Column:
    """Convert an annual rate in percent to a monthly decimal rate."""
    return annual_percent / 100 / 12


def interest_for_month(balance: Column, annual_percent: Column) -> Column:
    """Compute one month's interest on a balance."""
    return balance * annual_percent / 1200


def annuity_factor(rate: Column, months: Column) -> Column:
    """Compute the present value of ``months`` monthly payments of 1, discounted at the monthly ``rate``.

    Uses ``expm1`` and ``log1p`` for numerical stability at rates near zero.
    """
    return F.when(rate == 0, months.cast("double")).otherwise(
        -F.expm1(-months * F.log1p(rate)) / rate
    )


def level_payment(balance: Column, annual_percent: Column, months: Column) -> Column:
    """Compute the fixed monthly principal and interest payment that amortizes a balance over ``months`` months."""
    return balance / annuity_factor(monthly_rate(annual_percent), months)


def has_plausible_terms(annual_percent: Column, months: Column) -> Column:
    """Check that the rate is between 0 and 100 percent and the term is between 1 and 1,200 months."""
    return annual_percent.between(0, 100) & (months >= 1) & (months < 1201)


def payment_ratio(original_balance: Column, balance: Column) -> Column:
    """Return the fraction of the original balance repaid, or null if the original balance is zero."""
    return F.try_divide(original_balance - balance, original_balance)
