"""Training jobs that run on a data folder. Trained models are saved, then reloaded to produce the results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanbook.learning.events import DEFAULT_MODEL, PREPAYMENT_MODEL, EventModel
from loanbook.learning.features import is_holdout
from loanbook.learning.scorecards import refit_scorecard, search_scorecard, walk_forward
from loanbook.learning.severity import SEVERITY_MODEL, SeverityModel
from loanbook.models.portfolio import Portfolio
from loanbook.models.predictions import Scoring
from loanbook.models.scorecard import TERMS_SCHEMA, Scorecard
from loanbook.session import create_local_dataframe
from loanbook.settings import FIRST_VALIDATED_MONTH
from loanbook.storage.scratch import materialize, scratch_folder


def scorecard_refit(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Refit the standard scorecard and return each term's weight, example count and default count."""
    scorecard, examples, defaults = refit_scorecard(
        Portfolio(spark, folder).scoring
    ) or (None, [], [])
    support = [
        (term, *counts)
        for term, counts in enumerate(zip(examples, defaults, strict=True))
    ]
    weights = _save_and_load_terms(spark, scorecard, model_path).select(
        "term", "weight"
    )
    return create_local_dataframe(
        spark, support, "term int, examples bigint, defaults bigint"
    ).join(weights, "term")


def sparse_scorecard_search(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Select and fit a scorecard of at most 14 conditions from the portfolio's default history."""
    return _save_and_load_terms(
        spark, search_scorecard(Portfolio(spark, folder).scoring), model_path
    )


def walk_forward_validation(
    spark: SparkSession, folder: str, since: date = FIRST_VALIDATED_MONTH
) -> DataFrame:
    """Backtest annual retraining by comparing yearly log loss for the standard weights and a refit on earlier data."""
    portfolio = Portfolio(spark, folder)
    return walk_forward(Scoring(portfolio.history, portfolio.origination, since=since))


def default_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train the default model and predict one-year default probabilities for the holdout loans."""
    return _train_and_score(spark, folder, DEFAULT_MODEL)


def prepayment_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train the prepayment model and predict one-year payoff probabilities for the holdout loans."""
    return _train_and_score(spark, folder, PREPAYMENT_MODEL)


def loss_severity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the severity model and return predicted and actual loss severity for sales of holdout loans."""
    return _train_and_score(spark, folder, SEVERITY_MODEL)


def _train_and_score(
    spark: SparkSession, folder: str, model: EventModel | SeverityModel
) -> DataFrame:
    portfolio = Portfolio(spark, folder)
    examples = materialize(model.examples(portfolio.history, portfolio.origination))
    path = (scratch_folder(spark, "learning") / "model").uri
    model.train(examples.where(~is_holdout()), path)
    return model.score(examples.where(is_holdout()), path)


def _save_and_load_terms(
    spark: SparkSession, scorecard: Scorecard | None, path: str | None
) -> DataFrame:
    """Save a scorecard to ``path`` (a scratch folder by default) and read its terms back.

    If the scorecard is ``None``, write nothing and return an empty DataFrame.
    """
    if scorecard is None:
        return create_local_dataframe(spark, [], TERMS_SCHEMA)
    path = path or (scratch_folder(spark, "learning") / "scorecard").uri
    scorecard.save(spark, path)
    return spark.read.parquet(path)
