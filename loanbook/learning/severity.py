"""Linear regression model for loss severity, the fraction of the balance lost when a defaulted loan is sold."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.learning.features import loan_month_features
from loanbook.models.history import LoanHistory
from loanbook.reports.losses import is_measured_sale
from loanbook.schemas import LOAN_MONTH_KEY

# Ridge (L2) penalty in units of examples. Divided by the training set size to get regParam.
_PENALTY = 2.0


@dataclass(frozen=True)
class SeverityModel:
    """Predicts the loss severity of a sale from the given features."""

    features: tuple[str, ...]

    def examples(self, history: LoanHistory, origination: DataFrame) -> DataFrame:
        """Return one example per post-default sale, with its features and ``severity`` clipped to [0, 1]."""
        severity = _clip_to_unit_interval(
            -F.col("actual_loss") / F.col("zero_bal_removal_upb")
        )
        sales = loan_month_features(
            history.panel(loans_with=is_measured_sale()), origination
        ).where(is_measured_sale())
        return sales.select(*LOAN_MONTH_KEY, severity.alias("severity"), *self.features)

    def train(self, examples: DataFrame, path: str) -> None:
        """Fit the model and save it to ``path``, which must not exist. With no examples, the model predicts null."""
        if count := examples.count():
            stages = [
                VectorAssembler(inputCols=list(self.features), outputCol="features"),
                LinearRegression(
                    labelCol="severity", regParam=_PENALTY / count, solver="normal"
                ),
            ]
        else:
            stages = [
                SQLTransformer(
                    statement="SELECT *, CAST(NULL AS double) AS prediction FROM __THIS__"
                )
            ]
        Pipeline(stages=stages).fit(examples).save(path)

    def score(self, examples: DataFrame, path: str) -> DataFrame:
        """Load the saved model and return the actual and predicted severity of each example."""
        predictions = PipelineModel.load(path).transform(examples)
        return predictions.select(
            *LOAN_MONTH_KEY,
            "severity",
            _clip_to_unit_interval(F.col("prediction")).alias("prediction"),
        )


# To avoid target leakage, all features are known before settlement: none uses sale proceeds, recoveries or costs.
SEVERITY_MODEL = SeverityModel(
    (
        "late_sale",
        "insured_percent",
        "log_balance",
        "amortized_ltv",
        "log_default_months",
    )
)


def _clip_to_unit_interval(value: Column) -> Column:
    return F.when(value <= 0, 0.0).when(value > 1, 1.0).otherwise(value)
