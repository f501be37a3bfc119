"""Staging: convert codes in the production tables to nulls, labels and dates, preserving every row."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.codes import decode, null_if_in
from loanbook.functions.months import month_end

# The publisher's "not available" sentinel values for origination columns, in file order.
NOT_AVAILABLE = {
    "credit_score": (9999,),
    "first_time_home_buyer_flag": ("9",),
    "mi_percentage": (999,),
    "num_units": (99,),
    "occupancy_status": ("9",),
    "cltv": (999,),
    "dti": (999,),
    "ltv": (999,),
    "channel": ("9",),
    "property_type": ("99",),
    "zip_code": ("00",),
    "loan_purpose": ("9",),
    "num_borrowers": (99,),
    "mi_canc_indicator": ("7", "9"),
}
# The "not available" sentinel value for the current loan-to-value in a performance file.
ELTV_NOT_AVAILABLE = (999,)
# Property valuation method labels, keyed by the publisher's code.
VALUATION_METHODS = {1: "ACE", 2: "Full Appr.", 3: "Other Appr.", 4: "ACE+PDR"}

# Columns of the two staged tables, in output order.
ORIGINATION_COLUMNS = """
    loan_num first_payment_month year quarter loan_term maturity_date amortization_type int_rate loan_purpose
    credit_score upb ltv cltv dti first_time_home_buyer_flag zip_code metropolitan_area property_state
    property_type occupancy_status num_units prop_val_method num_borrowers channel seller_name servicer_name
    mi_percentage mi_canc_indicator prepay_penalty int_only_indicator sup_conf_flag program_indicator
    ref_indicator pre_ref_loan_num date
""".split()
PERFORMANCE_COLUMNS = """
    loan_num month_reporting year quarter remaining_months_to_legal_maturity loan_age current_actual_upb
    current_delinquency_status ddlpi current_int_rate eltv curr_int_upb current_non_int_upb modification_flag
    step_modification_flag curr_month_modification_cost cum_modification_cost borrower_assistance_status_code
    payment_deferral disaster_delinq_flag zero_balance_code zero_balance_effective_date defect_settlement_date
    zero_bal_removal_upb delinquent_accrued_int actual_loss mi_recoveries non_mi_recoveries net_sale_proceeds
    total_expenses legal_costs maintenance_and_preservation_costs taxes_and_insurance miscellaneous_expenses
    date
""".split()


@cache
def origination_cleaning() -> dict[str, Column]:
    """Return the cleaning expression for each origination column that staging changes."""
    return {
        **{
            name: null_if_in(F.col(name), codes)
            for name, codes in NOT_AVAILABLE.items()
        },
        "prop_val_method": decode(F.col("prop_val_method"), VALUATION_METHODS),
        "sup_conf_flag": _fill_null_flag("sup_conf_flag"),
        "ref_indicator": _fill_null_flag("ref_indicator"),
    }


@cache
def performance_cleaning() -> dict[str, Column]:
    """Return the cleaning expression for each performance column that staging changes."""
    return {
        "month_reporting": month_end(F.col("month_reporting")),
        "modification_flag": _fill_null_flag("modification_flag"),
        "eltv": null_if_in(F.col("eltv"), ELTV_NOT_AVAILABLE),
    }


def stage_origination(raw_df: DataFrame) -> DataFrame:
    """Clean origination rows: replace sentinel values with null, decode the valuation method and fill null flags."""
    return raw_df.withColumns(origination_cleaning()).select(*ORIGINATION_COLUMNS)


def stage_performance(raw_df: DataFrame) -> DataFrame:
    """Clean performance rows: convert the month to a month-end date (null if malformed) and normalize codes."""
    return raw_df.withColumns(performance_cleaning()).select(*PERFORMANCE_COLUMNS)


def _fill_null_flag(flag_col: str) -> Column:
    return F.coalesce(F.col(flag_col), F.lit("N"))
