"""Streaming monthly aggregates over raw performance records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.aggregates import total
from loanbook.models.history import default_flag, loan_master
from loanbook.models.metrics import monthly_amounts
from loanbook.models.staging import stage_performance
from loanbook.operators.rows import union_all
from loanbook.operators.skew import salted_join
from loanbook.schemas import LOAN_MONTH_KEY
from loanbook.storage.files import Location
from loanbook.storage.scratch import materialize
from loanbook.storage.table import Table
from loanbook.streaming.job import StreamJob
from loanbook.streaming.sinks import BucketedLoanTable, add_to_totals


class MonthlyMetrics(StreamJob):
    """Aggregates unpaid principal, exact distinct loan count and loss by month.

    Sums are additive across batches, but loan counts require deduplication by loan and month. That state is as
    large as the full history, so it is kept in a table rather than in the state store, and each batch reads
    only the buckets and month range that it covers.
    """

    def __init__(self, folder: Location, buckets: int | None = None) -> None:
        super().__init__(folder)
        self._metrics = Table(folder / "monthly_metrics").create(
            {
                "month_reporting": "date",
                "total_current_upb": "double",
                "total_loans": "bigint",
                "total_monthly_loss": "double",
            }
        )
        self._seen = BucketedLoanTable(
            folder / "seen_loan_months",
            {"loan_num": "string", "month_reporting": "date", "change": "string"},
            buckets,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _stage_dated_reports(stream_df).select(
            *LOAN_MONTH_KEY, "current_actual_upb", "actual_loss"
        )

    def absorb(self, batch_df: DataFrame, change: str) -> None:
        month = F.col("month_reporting")
        keys_df = batch_df.select(*LOAN_MONTH_KEY).dropna()
        buckets, min_month, max_month = keys_df.agg(
            F.collect_set(self._seen.bucket), F.min(month), F.max(month)
        ).first()
        seen_df = self._seen.read(buckets).where(month.between(min_month, max_month))
        new_keys_df = keys_df.distinct().join(
            seen_df, list(LOAN_MONTH_KEY), "left_anti"
        )
        self._seen.append(new_keys_df.withColumn("change", F.lit(change)), change)

        # Read the keys back from the table: a replayed batch finds no new keys but must produce the same counts.
        inserted_df = self._seen.read(buckets).where(F.col("change") == change)
        loan_counts_df = inserted_df.groupBy(month).agg(
            F.count("*").alias("total_loans")
        )
        amounts_df = monthly_amounts(batch_df).withColumn("total_loans", F.lit(0))
        add_to_totals(
            self._metrics,
            union_all([amounts_df, loan_counts_df]),
            ["month_reporting"],
            change,
        )

    def result(self) -> DataFrame:
        return self._metrics.read()


class StateExposure(StreamJob):
    """Aggregates total and defaulted balance by month and property state, looked up in static origination data."""

    def __init__(self, folder: Location, origination_df: DataFrame) -> None:
        super().__init__(folder)
        self._states = materialize(loan_master(origination_df, "property_state"))
        self._exposure = Table(folder / "state_exposure").create(
            {
                "month_reporting": "date",
                "property_state": "string",
                "row_count": "bigint",
                "total_upb": "double",
                "default_upb": "double",
            }
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _stage_dated_reports(stream_df).select(
            *LOAN_MONTH_KEY, "current_actual_upb", default_flag()
        )

    def absorb(self, batch_df: DataFrame, change: str) -> None:
        keys = ["month_reporting", "property_state"]
        balance = F.col("current_actual_upb")
        amounts_df = (
            salted_join(batch_df, self._states, ["loan_num"], "left")
            .fillna({"property_state": "unknown"})
            .groupBy(*keys)
            .agg(
                F.count("*").alias("row_count"),
                total(balance).alias("total_upb"),
                total(F.when(F.col("curr_default") == 1, balance)).alias("default_upb"),
            )
        )
        add_to_totals(self._exposure, amounts_df, keys, change)

    def result(self) -> DataFrame:
        return self._exposure.read()


def _stage_dated_reports(raw_performance_df: DataFrame) -> DataFrame:
    return stage_performance(raw_performance_df).where(
        F.col("month_reporting").isNotNull()
    )
