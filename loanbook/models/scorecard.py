"""Scorecard: a small, interpretable logistic model built from weighted boolean conditions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.session import create_local_dataframe
from loanbook.storage.files import Location
from loanbook.storage.table import Table

TERMS_SCHEMA = "term int, feature string, comparison string, threshold double, category string, weight double"


class Condition(NamedTuple):
    """A predicate on one feature: ``<=`` a threshold, ``=`` a category, or ``is_null``."""

    feature: str
    comparison: str
    threshold: float | None = None
    category: str | None = None

    def __str__(self) -> str:
        operand = self.category if self.threshold is None else f"{self.threshold:g}"
        return (
            f"{self.feature} is null"
            if operand is None
            else f"{self.feature} {self.comparison} {operand}"
        )

    def holds(self) -> Column:
        """Return the condition as a boolean column. Comparing a null yields null, which is treated as false."""
        value = F.col(self.feature)
        match self.comparison:
            case "<=":
                return value <= self.threshold
            case "=":
                return value == self.category
            case "is_null":
                return value.isNull()
        raise ValueError(f"unknown comparison {self.comparison!r}")


def at_most(feature: str, threshold: float) -> Condition:
    return Condition(feature, "<=", threshold=float(threshold))


def equals(feature: str, category: str) -> Condition:
    return Condition(feature, "=", category=category)


def is_null(feature: str) -> Condition:
    return Condition(feature, "is_null")


@dataclass(frozen=True)
class Scorecard:
    """A logistic model whose log-odds of default are the intercept plus the weights of all satisfied conditions."""

    intercept: float
    weights: dict[Condition, float]

    @cached_property
    def probability(self) -> Column:
        """The probability of default for a row of scorecard features. Never null."""
        terms = (
            F.when(condition.holds(), weight).otherwise(0.0)
            for condition, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the scorecard to a DataFrame with one row per term. Term 0 is the intercept."""
        terms = [
            (index, *condition, weight)
            for index, (condition, weight) in enumerate(self.weights.items(), 1)
        ]
        return create_local_dataframe(
            spark, [(0, None, None, None, None, self.intercept), *terms], TERMS_SCHEMA
        )

    @classmethod
    def from_frame(cls, terms_df: DataFrame) -> Scorecard:
        """Deserialize a scorecard by collecting the small DataFrame produced by `to_frame`."""
        intercept_row, *term_rows = sorted(terms_df.collect(), key=lambda row: row.term)
        weights = {
            Condition(*(row[field] for field in Condition._fields)): row.weight
            for row in term_rows
        }
        return cls(intercept_row.weight, weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the terms as Parquet, overwriting any existing scorecard at ``path``."""
        Table(Location(spark, path)).overwrite(self.to_frame(spark).coalesce(1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorecard:
        return cls.from_frame(spark.read.parquet(path))


# The intercept and the 14 weighted conditions of the current one-year default scorecard.
STANDARD_SCORECARD = Scorecard(
    intercept=-2.82531915031764,
    weights={
        equals("assistance_status", "R"): 1.1300736179557895,
        equals("payment_deferral", "Y"): 0.7102330370749436,
        equals("prepay_penalty", "Y"): 0.2445560085700683,
        is_null("cltv"): 0.6243996910665761,
        at_most("credit_score", 700): 0.342532931496905,
        at_most("credit_score", 750): 0.30011853258974325,
        at_most("credit_score", 800): 0.6754464719390741,
        at_most("payment_ratio", 0.04): 0.2275324032429015,
        at_most("payment_ratio", 0.06): 0.24891666097736245,
        at_most("payment_ratio", 0.11): 0.453543993793661,
        at_most("delinquency_status", 1): -1.7910298493949692,
        at_most("num_borrowers", 2): 0.6485398699883044,
        at_most("max_delinquency_status_yoy", 2): -1.86271968782344,
        at_most("delinquency_status_2_count_yoy", 1): -0.5157846201670598,
    },
)
