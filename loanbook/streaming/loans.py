"""Streaming jobs that maintain one row per loan from raw performance records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.models.history import LoanHistory, default_flag
from loanbook.models.predictions import TRAILING_ROWS, Scoring, scorable_rows
from loanbook.models.scorecard import STANDARD_SCORECARD, Scorecard
from loanbook.models.staging import stage_performance
from loanbook.operators.rows import max_row_per_key
from loanbook.operators.skew import salted_join
from loanbook.schemas import PERFORMANCE
from loanbook.storage.files import Location
from loanbook.storage.scratch import materialized
from loanbook.streaming.job import StreamJob
from loanbook.streaming.sinks import BucketedLoanTable

_LOAN_MONTH_COLUMNS = {"loan_num": "string", "month_reporting": "date"}


class LoanState(StreamJob):
    """Tracks each loan's latest report, ordered by reporting month and then by load date."""

    output_mode = "update"
    _VALUES = (
        "date",
        "current_delinquency_status",
        "zero_balance_code",
        "current_actual_upb",
    )

    def __init__(self, folder: Location, buckets: int | None = None) -> None:
        super().__init__(folder)
        self._loans = BucketedLoanTable(
            folder / "loan_state", _report_columns(self._VALUES), buckets
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return max_row_per_key(
            _reports(stream_df), ["loan_num"], ["month_reporting", *self._VALUES]
        )

    def absorb(self, batch_df: DataFrame, change: str) -> None:
        self._loans.upsert(batch_df, change)

    def result(self) -> DataFrame:
        return self._loans.read()


class DefaultAlerts(StreamJob):
    """Maintains one alert per loan ever reported in default, updated if an earlier default arrives late."""

    output_mode = "update"

    def __init__(self, folder: Location, buckets: int | None = None) -> None:
        super().__init__(folder)
        self._alerts = BucketedLoanTable(
            folder / "default_alerts",
            {
                "loan_num": "string",
                "first_default_month": "date",
                "upb_at_default": "double",
                "default_months": "int",
            },
            buckets,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        month = F.col("month_reporting")
        balance = F.col("current_actual_upb")
        return (
            _reports(stream_df)
            .where(default_flag() == 1)
            .groupBy("loan_num")
            .agg(
                F.min(month).alias("first_default_month"),
                F.max_by(balance, F.struct(-F.unix_date(month), balance)).alias(
                    "upb_at_default"
                ),
                F.size(F.collect_set(month)).alias("default_months"),
            )
        )

    def absorb(self, batch_df: DataFrame, change: str) -> None:
        self._alerts.upsert(batch_df, change)

    def result(self) -> DataFrame:
        return self._alerts.read()


class DefaultScores(StreamJob):
    """Tracks each loan's highest default probability in its latest performing month, using static origination data.

    A late report can change the score's trailing twelve-month window. The scorable rows of each loan's latest
    twelve months are therefore kept in a state table, and the loans in each micro-batch are rescored with the
    batch model. Older rows can be evicted because they can never re-enter that window.
    """

    _VALUES = (
        "current_delinquency_status",
        "zero_balance_code",
        "current_actual_upb",
        "borrower_assistance_status_code",
        "payment_deferral",
    )

    def __init__(
        self,
        folder: Location,
        origination_df: DataFrame,
        buckets: int | None = None,
        scorecard: Scorecard = STANDARD_SCORECARD,
    ) -> None:
        super().__init__(folder)
        self._origination = origination_df
        self._scorecard = scorecard
        self._recent = BucketedLoanTable(
            folder / "recent_reports", _report_columns(self._VALUES), buckets
        )
        self._scores = BucketedLoanTable(
            folder / "default_scores",
            {**_LOAN_MONTH_COLUMNS, "prediction": "double"},
            buckets,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return scorable_rows(_reports(stream_df)).select(
            *_LOAN_MONTH_COLUMNS, *self._VALUES
        )

    def absorb(self, batch_df: DataFrame, change: str) -> None:
        with materialized(
            self.spark, batch_df.select("loan_num").distinct()
        ) as loan_keys_df:
            if not (buckets := self._recent.buckets_of(loan_keys_df)):
                return
            existing_df = self._recent.read(buckets)
            updated_df = _filter_latest_months(
                existing_df.join(loan_keys_df, "loan_num", "left_semi").unionByName(
                    batch_df
                )
            )
            unchanged_df = existing_df.join(loan_keys_df, "loan_num", "left_anti")
            self._recent.replace_buckets(
                unchanged_df.unionByName(updated_df), buckets, change
            )

            recent_df = self._recent.read(buckets).join(
                loan_keys_df, "loan_num", "left_semi"
            )
            origination_df = self._origination.join(
                loan_keys_df, "loan_num", "left_semi"
            )
            predictions_df = Scoring(
                LoanHistory(recent_df), origination_df, self._scorecard
            ).counted_predictions()
            self._scores.upsert(
                max_row_per_key(
                    predictions_df, ["loan_num"], ["month_reporting", "prediction"]
                ),
                change,
            )

    def result(self) -> DataFrame:
        return self._scores.read()


def _reports(raw_performance_df: DataFrame) -> DataFrame:
    return LoanHistory(stage_performance(raw_performance_df)).rows


def _report_columns(value_columns: tuple[str, ...]) -> dict[str, str]:
    return {
        **_LOAN_MONTH_COLUMNS,
        **{name: PERFORMANCE.columns[name] for name in value_columns},
    }


def _filter_latest_months(reports_df: DataFrame) -> DataFrame:
    months_desc = F.sort_array(F.collect_set("month_reporting"), asc=False)
    cutoffs_df = reports_df.groupBy("loan_num").agg(
        F.array_min(F.slice(months_desc, 1, TRAILING_ROWS)).alias("cutoff")
    )
    recent_df = salted_join(reports_df, cutoffs_df, ["loan_num"]).where(
        F.col("month_reporting") >= F.col("cutoff")
    )
    return recent_df.drop("cutoff")
