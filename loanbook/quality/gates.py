"""Quality gates that stop a job and report the failing rows when a check does not pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

MAX_ROWS_IN_MESSAGE = 50


class QualityError(Exception):
    """Raised when a quality gate fails. The message lists the first failing rows; ``findings`` holds all of them."""

    def __init__(
        self, message: str, findings: DataFrame, sample_rows: list[Row]
    ) -> None:
        super().__init__(
            "\n".join([message, *(str(row.asDict()) for row in sample_rows)])
        )
        self.findings = findings
        self.quoted = sample_rows


def require_no_rows(findings: DataFrame, check_name: str) -> None:
    """Raise `QualityError` if a check returned any failing rows."""
    if sample_rows := findings.take(MAX_ROWS_IN_MESSAGE):
        raise QualityError(f"{check_name} failed", findings, sample_rows)


def require_rows(df: DataFrame, check_name: str) -> None:
    """Raise `QualityError` if the DataFrame is empty."""
    if df.isEmpty():
        raise QualityError(f"{check_name} returned no rows", df, [])


def require_all_true(assertions: DataFrame, check_name: str) -> None:
    """Raise `QualityError` if the DataFrame is empty or any boolean column contains false or null."""
    require_rows(assertions, check_name)
    all_true = F.lit(True)
    for name, dtype in assertions.dtypes:
        if dtype == "boolean":
            all_true &= F.col(name).eqNullSafe(True)
    require_no_rows(assertions.where(~all_true), check_name)


def require_same_rows(actual: DataFrame, expected: DataFrame, check_name: str) -> None:
    """Raise `QualityError` unless both DataFrames contain the same rows, including duplicates.

    A negative ``surplus`` in the findings means the row is missing from ``actual``.
    """
    signed_rows = actual.withColumn("sign", F.lit(1)).unionByName(
        expected.withColumn("sign", F.lit(-1))
    )
    count_diffs = signed_rows.groupBy(*actual.columns).agg(
        F.sum("sign").alias("surplus")
    )
    require_no_rows(count_diffs.where(F.col("surplus") != 0), check_name)
