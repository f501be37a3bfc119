"""Daily refresh: detect a new release on the download page, ingest it and update the dashboard tables.

A run records its plan and run date before making any changes, and tags what it publishes with its run name.
If it is interrupted, the next invocation resumes it and skips the completed steps. This matters most once
publishing has started: production already reflects the new release, so a recomputed plan would be empty.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field, replace
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame

from loanbook.models.catalog import ScoringSettings
from loanbook.plans.backfill import backfill_plan, planned_vintages
from loanbook.plans.build import BuildResult, rebuild_models
from loanbook.plans.export import Target, export_tables
from loanbook.plans.load import reload_changed_years
from loanbook.plans.publish import audit_years, publish_years, get_unpublished_layouts
from loanbook.schemas import LAYOUTS, ORIGINATION
from loanbook.sources.archives import Delivery
from loanbook.storage.runs import Run, RunLog
from loanbook.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


class RunOutcome(StrEnum):
    """The final status of a run."""

    SKIPPED = "skipped"
    BLOCKED = "blocked"
    PUBLISHED = "published"
    TESTS_FAILED = "tests_failed"
    EXPORTED = "exported"


@dataclass(frozen=True)
class RunResult:
    """A run's outcome and the reasons for it, the years that it loaded, and the archives without a valid download."""

    outcome: RunOutcome
    reasons: tuple[str, ...] = ()
    loaded_years: tuple[int, ...] = field(default=(), compare=False)
    bad_archives: DataFrame | None = field(default=None, compare=False)


def write_audit_publish(
    warehouse: Warehouse,
    pages: DataFrame,
    downloads: DataFrame,
    run_date: date,
    start_year: int,
) -> RunResult:
    """Load any new release into the audit tables and publish it unless that would lose data.

    While a release remains blocked, each run reloads only the years whose downloads have changed. Publishing copies
    the rows to production without removing them from the audit tables.
    """
    run_log = warehouse.runs("release")
    run = _resume_or_start_run(run_log, warehouse, pages, run_date, start_year)
    if run is None:
        return RunResult(RunOutcome.SKIPPED)
    result = _load_and_publish(run, warehouse, downloads)
    run_log.finish(run)
    return result


def daily_refresh(
    warehouse: Warehouse,
    pages: DataFrame,
    downloads: DataFrame,
    target: Target,
    run_date: date,
    start_year: int,
    scoring: ScoringSettings = ScoringSettings(),
) -> RunResult:
    """Run the `write_audit_publish` steps, rebuild and test the models, and export the metrics if all tests pass.

    On an empty warehouse this is the initial load: the tables are created, and any release is treated as new.
    """
    run_log = warehouse.runs("release")
    run = _resume_or_start_run(run_log, warehouse, pages, run_date, start_year)
    if run is None:
        return RunResult(RunOutcome.SKIPPED)
    result = _load_and_publish(run, warehouse, downloads)
    if result.outcome is RunOutcome.PUBLISHED:
        export_result = export_if_tests_passed(
            rebuild_models(warehouse, scoring), target
        )
        result = replace(
            result, outcome=export_result.outcome, reasons=export_result.reasons
        )
    run_log.finish(run)
    return result


def export_if_tests_passed(build_result: BuildResult, target: Target) -> RunResult:
    """Export a build's metric tables only if all its tests passed."""
    if problems := build_result.problems():
        log.warning("Not exporting: %s", "; ".join(problems))
        return RunResult(RunOutcome.TESTS_FAILED, tuple(problems))
    export_tables(build_result.warehouse.read, target)
    return RunResult(RunOutcome.EXPORTED)


def _resume_or_start_run(
    run_log: RunLog,
    warehouse: Warehouse,
    pages: DataFrame,
    run_date: date,
    start_year: int,
) -> Run | None:
    warehouse.create_tables()
    if run := run_log.unfinished():
        log.info("Resuming run %s", run.name)
        return run
    plan = backfill_plan(
        pages, warehouse.production(ORIGINATION).read(), start_year
    ).collect()
    return (
        run_log.begin(plan=sorted(plan), run_date=run_date.isoformat())
        if plan
        else None
    )


def _load_and_publish(
    run: Run, warehouse: Warehouse, downloads: DataFrame
) -> RunResult:
    years = [year for year, _ in run.details["plan"]]
    pending_layouts = get_unpublished_layouts(warehouse, run.name)
    result = RunResult(RunOutcome.PUBLISHED)
    problems = []
    # Skip the reload once either table is published: both must come from the same load, even if newer downloads exist.
    if len(pending_layouts) == len(LAYOUTS):
        delivery = Delivery(downloads, planned_vintages(run.details["plan"]))
        delivery.log_problems()
        reloaded_years = reload_changed_years(
            warehouse, delivery, years, date.fromisoformat(run.details["run_date"])
        )
        result = replace(
            result,
            loaded_years=tuple(reloaded_years),
            bad_archives=delivery.bad_archives(),
        )
        problems = delivery.problems()
    audit_dfs = {layout: warehouse.audit(layout).read() for layout in pending_layouts}
    problems += audit_years(warehouse, audit_dfs, years).problems()
    if problems:
        log.warning("Not publishing: %s", "; ".join(problems))
        return replace(result, outcome=RunOutcome.BLOCKED, reasons=tuple(problems))
    publish_years(warehouse, audit_dfs, years, run.name, clustered=True)
    return result
