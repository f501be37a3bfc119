"""Score performing loan-months and label the predictions with observed outcomes."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.aggregates import weighted_mean
from loanbook.functions.loans import payment_ratio
from loanbook.models.defaults import outcome_tallies, with_outcomes
from loanbook.models.history import LoanHistory, default_flag
from loanbook.models.scorecard import STANDARD_SCORECARD, Scorecard
from loanbook.operators.rows import COPIES
from loanbook.operators.skew import KeyPart, KeyProfile, salted_join, profile_keys
from loanbook.operators.windows import trailing_window
from loanbook.schemas import LOAN_MONTH_KEY

FIRST_SCORED_MONTH = date(2021, 1, 31)
TRAILING_ROWS = 12
# Estimated join fan-out: performance rows per origination row.
_REPORTS_PER_LOAN = 50

FEATURES = (
    "assistance_status",
    "payment_deferral",
    "prepay_penalty",
    "cltv",
    "credit_score",
    "delinquency_status",
    "num_borrowers",
    "payment_ratio",
    "max_delinquency_status_yoy",
    "delinquency_status_2_count_yoy",
)
# Feature inputs from the performance table. They also define the sort order of rows within a loan-month.
_PERFORMANCE_FEATURES = (
    "delinquency_status",
    "current_actual_upb",
    "assistance_status",
    "payment_deferral",
)


def scorable_rows(
    performance_df: DataFrame, since: date = FIRST_SCORED_MONTH
) -> DataFrame:
    """Return the staged performance rows eligible for scoring: those not in default, from ``since`` onward."""
    return performance_df.where(
        (F.col("month_reporting") >= since) & (default_flag() == 0)
    )


class Scoring:
    """Scorecard features and predictions for scorable rows, inner-joined to origination rows by loan.

    Duplicates on either side fan out, and loans without an origination row are dropped. The ``counted_``
    methods represent duplicates as a count in the `COPIES` column, which is sufficient for aggregation.
    """

    def __init__(
        self,
        history: LoanHistory,
        origination_df: DataFrame,
        scorecard: Scorecard = STANDARD_SCORECARD,
        since: date = FIRST_SCORED_MONTH,
    ) -> None:
        self.history = history
        self.scorecard = scorecard
        self.since = since
        self.scored_history = history.since(since)
        self._terms = origination_df.where(F.col("loan_num").isNotNull()).select(
            "loan_num", "upb", "prepay_penalty", "cltv", "credit_score", "num_borrowers"
        )
        self._reports = self.scored_history.rows.select(
            *LOAN_MONTH_KEY,
            default_flag(),
            F.col("current_delinquency_status")
            .try_cast("int")
            .alias("delinquency_status"),
            "current_actual_upb",
            F.col("borrower_assistance_status_code").alias("assistance_status"),
            "payment_deferral",
        )

    def features(self) -> DataFrame:
        """Build scorecard features from the loan's terms, the current month and the trailing year of delinquency."""
        return self._profile.by_part(
            lambda part: part.in_full(self._scored(part, *FEATURES))
        )

    def predictions(self) -> DataFrame:
        """Return the one-year probability of default for every row of `features`."""
        return self._profile.by_part(
            lambda part: part.in_full(self._scored(part, self._prediction))
        )

    def counted_features(self) -> DataFrame:
        """Return `features` as rows weighted by `COPIES`."""
        return self._profile.by_part(lambda part: self._scored(part, *FEATURES))

    def counted_predictions(self) -> DataFrame:
        """Return `predictions` as rows weighted by `COPIES`."""
        return self._profile.by_part(lambda part: self._scored(part, self._prediction))

    def pooled_predictions(self) -> DataFrame:
        """Return `counted_predictions` with each hot loan aggregated to one mean prediction per month."""

        def aggregate_part(part: KeyPart) -> DataFrame:
            df = self._scored(part, self._prediction)
            mean = weighted_mean(F.col("prediction"), F.col(COPIES)).alias("prediction")
            return (
                df.groupBy(*LOAN_MONTH_KEY).agg(mean, F.sum(COPIES).alias(COPIES))
                if part.is_hot
                else df
            )

        return self._profile.by_part(aggregate_part)

    def counted_outcomes(self) -> DataFrame:
        """Return features and predictions with their loan-month's `outcome_tallies`, using one shuffle and sort."""

        def score_part(part: KeyPart) -> DataFrame:
            outcomes_df = with_outcomes(
                self.scored_history, part, part.of(self._reports), _PERFORMANCE_FEATURES
            )
            joined_df = self._pair_with_terms(part, outcomes_df)
            return joined_df.select(
                *LOAN_MONTH_KEY, *FEATURES, self._prediction, COPIES, *outcome_tallies()
            )

        return self._profile.by_part(score_part)

    def labelled(self) -> DataFrame:
        """Return features and predictions labelled with the known outcomes of their loan-month.

        ``examples`` counts the prediction-outcome pairs a row represents, and ``defaults`` counts those that defaulted.
        """
        pair_counts = {
            "examples": F.col(COPIES) * F.col("known"),
            "defaults": F.col(COPIES) * F.col("went_bad"),
        }
        labelled_df = self.counted_outcomes().where(F.col("known") > 0)
        return labelled_df.withColumns(pair_counts).select(
            *LOAN_MONTH_KEY, *FEATURES, "prediction", *pair_counts
        )

    @cached_property
    def _prediction(self) -> Column:
        return self.scorecard.probability.alias("prediction")

    @cached_property
    def _terms_profile(self) -> KeyProfile:
        return profile_keys(self._terms, ["loan_num"], weight=_REPORTS_PER_LOAN)

    @property
    def _profile(self) -> KeyProfile:
        """The combined key profile: a loan that is hot in either table is also hot in the join."""
        return self.scored_history.profile.together_with(self._terms_profile)

    def _scored(self, part: KeyPart, *columns: Column | str) -> DataFrame:
        return self._pair_with_terms(part, part.of(self._reports)).select(
            *LOAN_MONTH_KEY, *columns, COPIES
        )

    def _pair_with_terms(self, part: KeyPart, performance_df: DataFrame) -> DataFrame:
        performing_df = _with_trailing_year(
            part, performance_df.where(F.col("curr_default") == 0)
        )
        terms_df = part.counted(part.of(self._terms)).withColumnRenamed(
            COPIES, "originations"
        )
        if part.is_hot:
            profiles = self.scored_history.profile, self._terms_profile
            joined_df = salted_join(
                performing_df, terms_df, ["loan_num"], "inner", *profiles
            )
        else:
            joined_df = performing_df.join(terms_df, "loan_num")
        ratio = payment_ratio(F.col("upb"), F.col("current_actual_upb"))
        return joined_df.withColumns(
            {"payment_ratio": ratio, COPIES: F.col(COPIES) * F.col("originations")}
        )


def _with_trailing_year(part: KeyPart, performing_df: DataFrame) -> DataFrame:
    window = trailing_window(
        performing_df,
        part,
        ["month_reporting", "curr_default", *_PERFORMANCE_FEATURES],
        TRAILING_ROWS - 1,
    )
    trailing_year = window.spec.rowsBetween(1 - TRAILING_ROWS, 0)
    return window.with_columns(
        max_delinquency_status_yoy=F.max("delinquency_status").over(trailing_year),
        delinquency_status_2_count_yoy=F.count_if(
            F.col("delinquency_status") == 2
        ).over(trailing_year),
    ).counted()
