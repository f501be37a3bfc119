"""Explicit schemas for the release files and their tables. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

# The 32 fields of an origination file, in file order.
ORIGINATION_FIELDS = {
    "credit_score": "int",
    "first_payment_month": "string",
    "first_time_home_buyer_flag": "string",
    "maturity_date": "string",
    "metropolitan_area": "string",
    "mi_percentage": "double",
    "num_units": "int",
    "occupancy_status": "string",
    "cltv": "double",
    "dti": "double",
    "upb": "bigint",
    "ltv": "double",
    "int_rate": "double",
    "channel": "string",
    "prepay_penalty": "string",
    "amortization_type": "string",
    "property_state": "string",
    "property_type": "string",
    "zip_code": "string",
    "loan_num": "string",
    "loan_purpose": "string",
    "loan_term": "int",
    "num_borrowers": "int",
    "seller_name": "string",
    "servicer_name": "string",
    "sup_conf_flag": "string",
    "pre_ref_loan_num": "string",
    "program_indicator": "string",
    "ref_indicator": "string",
    "prop_val_method": "int",
    "int_only_indicator": "string",
    "mi_canc_indicator": "string",
}

# The 32 fields of a performance file, in file order.
PERFORMANCE_FIELDS = {
    "loan_num": "string",
    "month_reporting": "string",
    "current_actual_upb": "double",
    "current_delinquency_status": "string",
    "loan_age": "double",
    "remaining_months_to_legal_maturity": "double",
    "defect_settlement_date": "string",
    "modification_flag": "string",
    "zero_balance_code": "string",
    "zero_balance_effective_date": "string",
    "current_int_rate": "double",
    "current_non_int_upb": "double",
    "ddlpi": "string",
    "mi_recoveries": "double",
    "net_sale_proceeds": "double",
    "non_mi_recoveries": "double",
    "total_expenses": "double",
    "legal_costs": "double",
    "maintenance_and_preservation_costs": "double",
    "taxes_and_insurance": "double",
    "miscellaneous_expenses": "double",
    "actual_loss": "double",
    "cum_modification_cost": "double",
    "step_modification_flag": "string",
    "payment_deferral": "string",
    "eltv": "double",
    "zero_bal_removal_upb": "double",
    "delinquent_accrued_int": "double",
    "disaster_delinq_flag": "string",
    "borrower_assistance_status_code": "string",
    "curr_month_modification_cost": "double",
    "curr_int_upb": "double",
}

# Metadata columns the loader adds to every row: the source file's vintage and the load date.
LOAD_METADATA_FIELDS = {"year": "int", "quarter": "int", "date": "date"}

DOWNLOADS_SCHEMA = "download_id bigint, archive_id bigint, file_name string, fetched_at timestamp, content binary"
LINES_SCHEMA = "line_id bigint, file_name string, line string"
PAGES_SCHEMA = "poll_id bigint, polled_at timestamp, html string"

LOAN_MONTH_KEY = ("loan_num", "month_reporting")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


class Vintage(NamedTuple):
    """The origination year and quarter of a loan cohort. Vintages sort chronologically."""

    year: int
    quarter: int

    def __str__(self) -> str:
        return f"{self.year:04d}Q{self.quarter}"


@dataclass(frozen=True, eq=False)
class Layout:
    """The layout of a release file (origination or performance) and its target table."""

    name: str
    file_prefix: str
    fields: Mapping[str, str]
    key: tuple[str, ...]
    partition_by: tuple[str, str]

    @property
    def columns(self) -> dict[str, str]:
        """The table's column names and types: source fields followed by load metadata."""
        return {**self.fields, **LOAD_METADATA_FIELDS}

    @property
    def schema(self) -> str:
        return to_ddl(self.columns)

    @property
    def production_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def audit_table(self) -> str:
        return f"audit_{self.name}"

    @property
    def quarantine_table(self) -> str:
        return f"quarantine_{self.name}"

    def __repr__(self) -> str:
        return self.name


ORIGINATION = Layout(
    name="origination",
    file_prefix="historical_data_",
    fields=ORIGINATION_FIELDS,
    key=("loan_num",),
    partition_by=("year", "first_payment_month"),
)
PERFORMANCE = Layout(
    name="performance",
    file_prefix="historical_data_time_",
    fields=PERFORMANCE_FIELDS,
    key=LOAN_MONTH_KEY,
    partition_by=("year", "month_reporting"),
)
LAYOUTS = (ORIGINATION, PERFORMANCE)

# Archive file names have the form <prefix><vintage>.zip.
ARCHIVE_PREFIX = "historical_data_"
