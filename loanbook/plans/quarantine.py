"""Quarantine production rows that fail the column tests, so that models built from the valid rows can pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.models.catalog import ScoringSettings
from loanbook.models.staging import (
    ORIGINATION_COLUMNS,
    origination_cleaning,
    performance_cleaning,
)
from loanbook.operators.rows import max_row_per_key
from loanbook.plans.build import BuildResult, build_models
from loanbook.schemas import ORIGINATION, PERFORMANCE
from loanbook.storage.scratch import materialize
from loanbook.storage.warehouse import Warehouse

STATUS_KEPT = "kept"


def build_with_quarantine(
    warehouse: Warehouse,
    raw_origination: DataFrame,
    raw_performance: DataFrame,
    scoring: ScoringSettings = ScoringSettings(),
) -> BuildResult:
    """Overwrite the quarantine tables with rejected rows and their ``status``, and build the models from the rest."""
    classified_dfs = {
        ORIGINATION: classify_origination_rows(raw_origination),
        PERFORMANCE: classify_performance_rows(raw_performance),
    }
    tables = [warehouse.table(layout.quarantine_table) for layout in classified_dfs]
    for table, df in zip(tables, classified_dfs.values(), strict=True):
        table.overwrite(df.where(F.col("status") != STATUS_KEPT))
    valid_dfs = (
        df.where(F.col("status") == STATUS_KEPT).drop("status")
        for df in classified_dfs.values()
    )
    return build_models(
        warehouse,
        *valid_dfs,
        scoring,
        source_version=f"quarantine-{tables[-1].version()}",
    )


def classify_origination_rows(raw_df: DataFrame) -> DataFrame:
    """Add a ``status`` to each raw row. Keep each loan's latest valid row, breaking ties by greatest column values."""
    staged_cols = {
        name: origination_cleaning().get(name, F.col(name))
        for name in ORIGINATION_COLUMNS
    }
    has_invalid_value = (
        (staged_cols["credit_score"] <= 0)
        | (staged_cols["upb"] <= 0)
        | (staged_cols["int_rate"] < 0)
    )
    status = _row_status(staged_cols["loan_num"].isNull(), has_invalid_value)
    valid_df = raw_df.where(status == STATUS_KEPT)
    candidates_df = valid_df.withColumn(
        "precedence", F.struct("date", *staged_cols.values())
    )
    value_cols = [name for name in raw_df.columns if name != "loan_num"]
    latest_df = materialize(
        max_row_per_key(
            candidates_df, ["loan_num"], ["precedence", *value_cols]
        ).select(*raw_df.columns)
    )
    return (
        raw_df.withColumn("status", status)
        .where(F.col("status") != STATUS_KEPT)
        .union(valid_df.exceptAll(latest_df).withColumn("status", F.lit("superseded")))
        .union(latest_df.withColumn("status", F.lit(STATUS_KEPT)))
    )


def classify_performance_rows(raw_df: DataFrame) -> DataFrame:
    """Add a ``status`` to each raw row. A malformed month counts as a missing key, and duplicates are kept."""
    has_missing_key = (
        F.col("loan_num").isNull() | performance_cleaning()["month_reporting"].isNull()
    )
    return raw_df.withColumn(
        "status", _row_status(has_missing_key, F.col("actual_loss") > 0)
    )


def _row_status(has_missing_key: Column, has_invalid_value: Column) -> Column:
    return (
        F.when(has_missing_key, "missing_key")
        .when(has_invalid_value, "bad_value")
        .otherwise(STATUS_KEPT)
    )
