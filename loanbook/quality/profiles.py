"""Data quality profiles of the production tables, surfacing issues the models would silently accept."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.loans import REO_ACQUISITION_STATUS, months_late
from loanbook.functions.months import month_end_of_index, month_index
from loanbook.models.history import LoanHistory
from loanbook.models.staging import origination_cleaning, performance_cleaning
from loanbook.operators.rows import distinct_numbers, union_all
from loanbook.operators.skew import salted_join
from loanbook.schemas import LOAN_MONTH_KEY, ORIGINATION, PERFORMANCE, Layout
from loanbook.storage.scratch import materialize

# Accepted codes for each staged column, as documented by the publisher.
ORIGINATION_CODES = {
    "loan_purpose": ("P", "C", "N", "R"),
    "occupancy_status": ("P", "I", "S"),
    "channel": ("R", "B", "C", "T"),
    "property_type": ("SF", "PU", "CO", "MH", "CP"),
    "prepay_penalty": ("Y", "N"),
}
PERFORMANCE_CODES = {
    "zero_balance_code": ("01", "02", "03", "09", "15", "16", "96"),
    "modification_flag": ("Y", "P", "N"),
    "payment_deferral": ("Y", "P"),
    "borrower_assistance_status_code": ("F", "R", "T"),
}

# Components of the gain or loss on a liquidation. Expenses are reported as negative amounts.
_PROCEEDS_COLUMNS = (
    "net_sale_proceeds",
    "mi_recoveries",
    "non_mi_recoveries",
    "total_expenses",
)
_AMOUNT_OWED_COLUMNS = ("zero_bal_removal_upb", "delinquent_accrued_int")
_EXPENSE_COLUMNS = (
    "legal_costs",
    "maintenance_and_preservation_costs",
    "taxes_and_insurance",
    "miscellaneous_expenses",
)
_AMOUNT_TOLERANCE = 0.005


def unknown_codes(origination: DataFrame, performance: DataFrame) -> DataFrame:
    """Count the rows and distinct loans for each undocumented code value in the staged tables."""
    status = F.col("current_delinquency_status")
    invalid_status = {
        "current_delinquency_status": (status != REO_ACQUISITION_STATUS)
        & months_late(status).isNull()
    }
    violation_dfs = [
        _unpivot_matching_values(
            origination, _unknown_code_conditions(ORIGINATION_CODES)
        ),
        _unpivot_matching_values(
            performance, _unknown_code_conditions(PERFORMANCE_CODES) | invalid_status
        ),
    ]
    return (
        union_all(violation_dfs)
        .groupBy("column_name", "bad_value")
        .agg(
            F.count("*").alias("row_count"), F.count_distinct("loan_num").alias("loans")
        )
    )


def missing_values(raw_origination: DataFrame, raw_performance: DataFrame) -> DataFrame:
    """Count source nulls and values set to null by staging, per table, vintage year and field."""
    origination_counts = _count_missing_values(
        raw_origination, ORIGINATION, origination_cleaning()
    )
    return origination_counts.unionByName(
        _count_missing_values(raw_performance, PERFORMANCE, performance_cleaning())
    )


def repeated_loan_months(raw_performance: DataFrame) -> DataFrame:
    """Find duplicate loan-month keys. One version means exact duplicates; more mean conflicting rows.

    The duplicate keys are computed from three columns and materialized first. When there are few, as is usual,
    Spark can then semi-join the wide table to them without shuffling it.
    """
    valid_key_df = raw_performance.dropna(subset=list(LOAN_MONTH_KEY))
    duplicate_keys = materialize(
        valid_key_df.groupBy(*LOAN_MONTH_KEY)
        .count()
        .where(F.col("count") > 1)
        .drop("count")
    )
    return (
        salted_join(valid_key_df, duplicate_keys, LOAN_MONTH_KEY, "left_semi")
        .groupBy(*PERFORMANCE.fields)
        .agg(
            F.count("*").alias("copies"),
            F.min("date").alias("first"),
            F.max("date").alias("last"),
        )
        .groupBy(*LOAN_MONTH_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("versions"),
            F.min("first").alias("first_load_date"),
            F.max("last").alias("last_load_date"),
        )
    )


def unmatched_loans(
    raw_origination: DataFrame, raw_performance: DataFrame
) -> DataFrame:
    """Find loans present in only one of the two tables, which scoring would drop."""
    combined_df = union_all(
        df.select("loan_num", "year", F.lit(is_origination).alias("originated"))
        for df, is_origination in ((raw_origination, True), (raw_performance, False))
    )
    loans = (
        combined_df.where(F.col("loan_num").isNotNull())
        .groupBy("loan_num")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("originated").alias("originations"),
            F.min("year").alias("year"),
        )
    )
    originations = F.col("originations")
    reason = F.when(originations == 0, "no_origination").when(
        originations == F.col("row_count"), "no_performance"
    )
    return loans.select(
        "loan_num", reason.alias("problem"), "row_count", "year"
    ).dropna(subset="problem")


def reporting_gaps(history: LoanHistory) -> DataFrame:
    """Find missing months in each loan's history. Gaps make the models' 12-row windows span more than a year."""
    month = F.col("month")
    next_month = F.col("following")
    indexed_df = history.rows.withColumn("month", month_index("month_reporting"))
    return (
        distinct_numbers(indexed_df, ["loan_num"], "month", by_keys=True)
        .withColumn(
            "following",
            F.lead(month).over(Window.partitionBy("loan_num").orderBy(month)),
        )
        .where(next_month > month + 1)
        .select(
            "loan_num",
            month_end_of_index(month).alias("month_before"),
            month_end_of_index(next_month).alias("month_after"),
            (next_month - month - 1).alias("missing_months"),
        )
    )


def loss_reconciliation(performance: DataFrame) -> DataFrame:
    """Reconcile each reported loss against the loss computed from its components, treating nulls as 0."""
    computed_loss = sum(map(F.zeroifnull, _PROCEEDS_COLUMNS))
    for owed_column in _AMOUNT_OWED_COLUMNS:
        computed_loss -= F.zeroifnull(owed_column)
    unexplained_expenses = F.zeroifnull("total_expenses") - sum(
        map(F.zeroifnull, _EXPENSE_COLUMNS)
    )
    return (
        performance.where(F.col("actual_loss").isNotNull())
        .withColumn("computed_loss", F.round(computed_loss, 2))
        .select(
            *LOAN_MONTH_KEY,
            "actual_loss",
            "computed_loss",
            (
                F.abs(F.col("computed_loss") - F.col("actual_loss")) < _AMOUNT_TOLERANCE
            ).alias("loss_matches"),
            (F.abs(unexplained_expenses) < _AMOUNT_TOLERANCE).alias("expenses_match"),
        )
    )


def _unknown_code_conditions(codes: Mapping[str, tuple[str, ...]]) -> dict[str, Column]:
    return {
        name: ~F.col(name).isin(*accepted_values)
        for name, accepted_values in codes.items()
    }


def _unpivot_matching_values(
    df: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per value matching its column's condition. Rows with no match are dropped before the unpivot."""
    masked_df = df.select(
        "loan_num",
        *(F.when(cond, F.col(name)).alias(name) for name, cond in conditions.items()),
    )
    matched_df = masked_df.dropna(how="all", subset=list(conditions))
    return matched_df.unpivot(
        "loan_num", list(conditions), "column_name", "bad_value"
    ).dropna(subset="bad_value")


def _count_missing_values(
    raw_df: DataFrame, layout: Layout, cleaning_exprs: Mapping[str, Column]
) -> DataFrame:
    def build_field_counts(name: str) -> Column:
        nullified_count = (
            F.count_if(F.col(name).isNotNull() & cleaning_exprs[name].isNull())
            if name in cleaning_exprs
            else F.lit(0)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("filled"),
            nullified_count.cast("bigint").alias("made_null"),
        )

    raw_nulls = F.col("row_count") - F.col("filled")
    return (
        raw_df.groupBy("year")
        .agg(
            F.count("*").alias("row_count"),
            F.array(*map(build_field_counts, layout.fields)).alias("fields"),
        )
        .select("year", "row_count", F.inline("fields"))
        .select(
            F.lit(layout.production_table).alias("table_name"),
            "year",
            "column_name",
            "row_count",
            raw_nulls.alias("raw_nulls"),
            "made_null",
            ((raw_nulls + F.col("made_null")) / F.col("row_count")).alias(
                "missing_share"
            ),
        )
    )
