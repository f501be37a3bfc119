"""Logistic regression models for default or prepayment of active, performing loans within twelve calendar months."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.learning.features import loan_month_features
from loanbook.models.history import LoanHistory, within_months
from loanbook.schemas import LOAN_MONTH_KEY

HORIZON_MONTHS = 12
# L2 penalty, in units of examples. It is large because each event labels up to twelve nearly identical examples.
_PENALTY = 30.0


@dataclass(frozen=True)
class EventModel:
    """A binary classifier defined by a target event in the loan panel and the features used to predict it."""

    happens: Callable[[], Column]
    features: tuple[str, ...]

    def examples(self, history: LoanHistory, origination: DataFrame) -> DataFrame:
        """Return active, performing loan-months with features and ``label`` (null until a full year is observed)."""
        horizon_observed = (
            history.months_observed_after("month_reporting") >= HORIZON_MONTHS
        )
        return (
            loan_month_features(history.panel(), origination)
            .withColumn(
                "label",
                F.when(horizon_observed, within_months(self.happens(), HORIZON_MONTHS)),
            )
            .where((F.col("curr_default") == 0) & F.col("zero_balance_code").isNull())
            .select(*LOAN_MONTH_KEY, "label", *self.features)
        )

    def train(self, examples: DataFrame, path: str) -> None:
        """Fit the model on the labelled examples and save it to ``path``, which must not already exist."""
        train_df = examples.where(F.col("label").isNotNull()).select(
            "label", *self.features
        )
        count, *means = train_df.agg(
            F.count("*"), *(F.zeroifnull(F.avg(name)) for name in self.features)
        ).first()
        # Laplace smoothing: one example per class at the feature means keeps the fit defined if a class is absent.
        prior_df = train_df.sparkSession.range(0, 2, 1, 1).select(
            F.col("id").cast("int"), *map(F.lit, means)
        )
        classifier = LogisticRegression(
            family="binomial", regParam=_PENALTY / (count + 2), tol=1e-5
        )
        assembler = VectorAssembler(inputCols=list(self.features), outputCol="features")
        Pipeline(stages=[assembler, classifier]).fit(train_df.union(prior_df)).save(
            path
        )

    def score(self, examples: DataFrame, path: str) -> DataFrame:
        """Return each example's label and the event probability predicted by the saved model."""
        scored = PipelineModel.load(path).transform(examples)
        return scored.select(
            *LOAN_MONTH_KEY,
            "label",
            vector_to_array(F.col("probability"))[1].alias("prediction"),
        )


DEFAULT_MODEL = EventModel(
    happens=lambda: F.col("curr_default") == 1,
    features=(
        "score",
        "first_ltv",
        "debt_to_income",
        "sole_borrower",
        "investment",
        "cash_out",
        "late_30",
        "late_60",
        "modified",
        "log_age",
        "log_recent_late_months",
        "log_default_months",
    ),
)
PREPAYMENT_MODEL = EventModel(
    happens=lambda: F.col("loan_state") == "prepaid",
    features=(
        "rate",
        "incentive",
        "positive_incentive",
        "log_age",
        "log_balance",
        "score",
        "late_30",
        "late_60",
    ),
)
