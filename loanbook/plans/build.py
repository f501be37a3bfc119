"""Materialize the models in dependency order and run their tests."""

from __future__ import annotations

import hashlib
import logging
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from loanbook.models.catalog import (
    DEPENDENCIES,
    Models,
    ScoringSettings,
    lineage,
    with_dependants,
)
from loanbook.models.metrics import monthly_totals
from loanbook.models.staging import stage_performance
from loanbook.operators.rows import union_all
from loanbook.quality.model_checks import run_model_tests, verify_default_flags
from loanbook.schemas import LAYOUTS
from loanbook.session import run_concurrently
from loanbook.storage.table import Table
from loanbook.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildResult:
    """The result of a completed build: its warehouse, the models built, and their failed column tests."""

    warehouse: Warehouse
    models: list[str]
    failed_tests: list[Row]

    def problems(self) -> list[str]:
        """Return a message for each failed test. An empty list means the models can be exported."""
        return sorted(
            f"{test.model}.{test.column_name} fails {test.test_name} {test.failures} time(s)"
            for test in self.failed_tests
        )

    def report(self) -> DataFrame:
        """Count rows and failed tests per built model. It is ``cleared`` if it and its built upstream models passed."""
        failure_counts = Counter(test.model for test in self.failed_tests)
        return union_all(
            self.warehouse.read(name).agg(
                F.lit(name).alias("model"),
                F.count("*").alias("row_count"),
                F.lit(failure_counts[name]).alias("failed_tests"),
                F.lit(lineage(name).isdisjoint(failure_counts)).alias("cleared"),
            )
            for name in self.models
        )


def build_models(
    warehouse: Warehouse,
    raw_origination: DataFrame,
    raw_performance: DataFrame,
    scoring: ScoringSettings = ScoringSettings(),
    selection: Collection[str] = (),
    source_version: str = "0",
) -> BuildResult:
    """Build and test all models, or a ``selection`` and its downstream models, reading the rest from the warehouse.

    Independent models are written concurrently. An interrupted build resumes with its unfinished
    models, unless it is restarted with different arguments or a different ``source_version``.
    """
    model_names = with_dependants(selection or DEPENDENCIES)
    runs = warehouse.runs("build")
    run = runs.unfinished() or runs.begin()
    change_id = f"{run.name}-{hashlib.sha256(repr((scoring, model_names, source_version)).encode()).hexdigest()}"
    models = Models(raw_origination, raw_performance, warehouse.read, scoring)

    def write_model(model: tuple[str, DataFrame]) -> None:
        name, df = model
        if name == "actual_defaults":
            verify_default_flags(warehouse.spark)
        warehouse.table(name).overwrite(df, change_id)
        log.info("Stored %s", name)

    sorter = TopologicalSorter(DEPENDENCIES)
    sorter.prepare()
    while ready := sorter.get_ready():
        pending = [
            name
            for name in ready
            if name in model_names and not warehouse.table(name).has_applied(change_id)
        ]
        run_concurrently(
            warehouse.spark,
            write_model,
            [(name, models.derive(name)) for name in pending],
        )
        sorter.done(*ready)

    failed_tests = (
        run_model_tests(warehouse.read, model_names).where(~F.col("passed")).collect()
    )
    runs.finish(run)
    return BuildResult(warehouse, model_names, failed_tests)


def rebuild_models(
    warehouse: Warehouse,
    scoring: ScoringSettings = ScoringSettings(),
    selection: Collection[str] = (),
) -> BuildResult:
    """Run `build_models` on the warehouse's production tables."""
    tables = [warehouse.production(layout) for layout in LAYOUTS]
    source_version = "-".join(str(table.version()) for table in tables)
    return build_models(
        warehouse,
        *(table.read() for table in tables),
        scoring,
        selection,
        source_version,
    )


def refresh_vintage_metrics(
    table: Table, raw_performance: DataFrame, years: Collection[int] | None = None
) -> None:
    """Write principal, loan and loss totals per vintage year and month, for the given years (all by default).

    No metric spans vintage years, so after a backfill only the backfilled years are read and overwritten.
    """
    metrics_df = monthly_totals(stage_performance(raw_performance), "year")
    if years is None:
        table.overwrite(metrics_df, partition_by=["year"])
    else:
        table.create(dict(metrics_df.dtypes), ["year"]).replace_partitions(
            metrics_df, years
        )
