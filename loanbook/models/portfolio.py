"""Entry point for analysing the production tables in a data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loanbook.models.history import LoanHistory
from loanbook.models.predictions import Scoring
from loanbook.models.staging import stage_origination, stage_performance
from loanbook.sources.tables import read_table


class Portfolio:
    """Lazily initialized staged tables, loan history and scoring for one data folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    @cached_property
    def origination(self) -> DataFrame:
        return stage_origination(
            read_table(self._spark, self._folder, "raw_origination")
        )

    @cached_property
    def performance(self) -> DataFrame:
        return stage_performance(
            read_table(self._spark, self._folder, "raw_performance")
        )

    @cached_property
    def history(self) -> LoanHistory:
        return LoanHistory(self.performance)

    @cached_property
    def scoring(self) -> Scoring:
        return Scoring(self.history, self.origination)
