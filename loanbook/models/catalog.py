"""The nine models materialized by a refresh, and their dependencies."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame

from loanbook.models import metrics
from loanbook.models.defaults import actual_defaults
from loanbook.models.history import LoanHistory
from loanbook.models.predictions import FIRST_SCORED_MONTH, Scoring
from loanbook.models.scorecard import STANDARD_SCORECARD, Scorecard
from loanbook.models.staging import stage_origination, stage_performance
from loanbook.operators.rows import as_counted
from loanbook.storage.scratch import materialize

DEPENDENCIES = {
    "stage_origination": (),
    "stage_performance": (),
    "actual_defaults": ("stage_performance",),
    "default_predictions": ("stage_origination", "stage_performance"),
    "monthly_interest": ("stage_performance",),
    "monthly_principal": ("stage_performance",),
    "monthly_loan_count": ("stage_performance",),
    "monthly_loss": ("stage_performance",),
    "portfolio_risk": ("actual_defaults", "default_predictions"),
}
METRIC_TABLES = (
    "monthly_interest",
    "monthly_principal",
    "monthly_loan_count",
    "monthly_loss",
    "portfolio_risk",
)


class ScoringSettings(NamedTuple):
    """The scorecard used for predictions, and the first month to score."""

    scorecard: Scorecard = STANDARD_SCORECARD
    since: date = FIRST_SCORED_MONTH


class Models:
    """Builds any model by name.

    ``read_table`` reads the table of an already materialized model. If it is omitted, nothing is materialized and
    each model is a view over the production tables.
    """

    def __init__(
        self,
        raw_origination: DataFrame,
        raw_performance: DataFrame,
        read_table: Callable[[str], DataFrame] | None = None,
        settings: ScoringSettings = ScoringSettings(),
    ) -> None:
        self._raw_origination = raw_origination
        self._raw_performance = raw_performance
        self._stored = read_table
        self._settings = settings

    def derive(self, name: str) -> DataFrame:
        """Build the DataFrame for a model in `DEPENDENCIES` from its upstream models."""
        match name:
            case "stage_origination":
                return stage_origination(self._raw_origination)
            case "stage_performance":
                return stage_performance(self._raw_performance)
            case "actual_defaults":
                return actual_defaults(self._history)
            case "default_predictions":
                return self._scoring.predictions()
            case "monthly_interest":
                return metrics.monthly_interest(self._history)
            case "monthly_principal":
                return metrics.monthly_principal(self._performance)
            case "monthly_loan_count":
                return metrics.monthly_loan_count(self._performance)
            case "monthly_loss":
                return metrics.monthly_loss(self._performance)
            case "portfolio_risk" if self._stored:
                return metrics.portfolio_risk_from_tables(
                    *map(self._stored, DEPENDENCIES[name])
                )
            case "portfolio_risk":
                return metrics.portfolio_risk(self._scoring)
        raise ValueError(f"unknown model {name!r}")

    @cached_property
    def _performance(self) -> DataFrame:
        return (self._stored or self.derive)("stage_performance")

    @cached_property
    def _history(self) -> LoanHistory:
        return LoanHistory(self._performance)

    @cached_property
    def _scoring(self) -> Scoring:
        return Scoring(
            self._history,
            (self._stored or self.derive)("stage_origination"),
            *self._settings,
        )


class SharedScanModels(Models):
    """Model views for a single query that reads many of them. They share their scans and their shuffle by loan."""

    def counted(self, name: str) -> DataFrame:
        """Like `derive`, but return rows with counts instead of expanding the duplicates that scoring fans out."""
        match name:
            case "default_predictions":
                return self._scoring.counted_predictions()
            case "monthly_principal":
                return as_counted(self._amounts.drop("total_monthly_loss"))
            case "monthly_loss":
                return as_counted(self._amounts.drop("total_current_upb").dropna())
            case "monthly_loan_count":
                return as_counted(
                    metrics.with_loan_counts(
                        self._history, [self._amounts.select("month_reporting")]
                    )
                )
        return as_counted(self.derive(name))

    @cached_property
    def _history(self) -> LoanHistory:
        return metrics.shared_history(self._performance)

    @cached_property
    def _amounts(self) -> DataFrame:
        return materialize(metrics.monthly_amounts(self._performance))


def lineage(name: str) -> set[str]:
    """Return the model and all of its direct and transitive upstream dependencies."""
    return {name}.union(*map(lineage, DEPENDENCIES[name]))


def with_dependants(names: Collection[str]) -> list[str]:
    """Return the given models and all of their direct and transitive downstream dependants."""
    if unknown := set(names) - set(DEPENDENCIES):
        raise ValueError(f"unknown models: {sorted(unknown)}")
    return [name for name in DEPENDENCIES if not lineage(name).isdisjoint(names)]
