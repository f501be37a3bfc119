"""Command-line interface: ``python -m loanbook COMMAND``. Exits with status 1 if a failed check blocks the job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from loanbook.learning.events import DEFAULT_MODEL, PREPAYMENT_MODEL
from loanbook.learning.scorecards import refit_scorecard, search_scorecard
from loanbook.learning.severity import SEVERITY_MODEL
from loanbook.models.catalog import DEPENDENCIES, METRIC_TABLES, ScoringSettings
from loanbook.models.portfolio import Portfolio
from loanbook.models.predictions import FIRST_SCORED_MONTH, Scoring
from loanbook.models.scorecard import STANDARD_SCORECARD, Scorecard
from loanbook.plans.build import rebuild_models, refresh_vintage_metrics
from loanbook.plans.export import (
    CatalogTarget,
    FolderTarget,
    JdbcTarget,
    Target,
    export_tables,
)
from loanbook.plans.load import load_text_folder, reload_year
from loanbook.plans.publish import merge_corrections, audit_and_publish
from loanbook.plans.quarantine import build_with_quarantine
from loanbook.plans.refresh import daily_refresh, export_if_tests_passed
from loanbook.quality.audits import require_no_lost_rows, require_valid_vintages
from loanbook.quality.gates import QualityError
from loanbook.schemas import LAYOUTS, PERFORMANCE
from loanbook.session import build_session
from loanbook.settings import START_YEAR
from loanbook.sources.archives import read_archive_files
from loanbook.sources.tables import read_table, stream_table
from loanbook.storage.files import Location
from loanbook.storage.scratch import materialize
from loanbook.storage.warehouse import Warehouse
from loanbook.streaming.loans import DefaultAlerts, DefaultScores, LoanState
from loanbook.streaming.releases import ArchiveLoad, ReleaseWatch
from loanbook.streaming.totals import MonthlyMetrics, StateExposure

_QUERY_PACKAGES = (
    "sources",
    "plans",
    "models",
    "quality",
    "reports",
    "learning",
    "streaming",
)

_MODELS = {
    "default": DEFAULT_MODEL,
    "prepayment": PREPAYMENT_MODEL,
    "severity": SEVERITY_MODEL,
}
_SCORECARDS = {
    "scorecard-refit": lambda scoring: (refit := refit_scorecard(scoring))
    and refit.scorecard,
    "scorecard-search": search_scorecard,
}

# Maps each stream to its input table and a job factory taking a state directory, a portfolio and a bucket count.
_STREAMS = {
    "release-watch": ("download_pages", lambda state, *_: ReleaseWatch(state)),
    "archive-load": ("release_archives", lambda state, *_: ArchiveLoad(state)),
    "monthly-metrics": (
        "raw_performance",
        lambda state, _, buckets: MonthlyMetrics(state, buckets),
    ),
    "loan-state": (
        "raw_performance",
        lambda state, _, buckets: LoanState(state, buckets),
    ),
    "default-alerts": (
        "raw_performance",
        lambda state, _, buckets: DefaultAlerts(state, buckets),
    ),
    "state-exposure": (
        "raw_performance",
        lambda state, book, _: StateExposure(state, book.origination),
    ),
    "default-scores": (
        "raw_performance",
        lambda state, book, buckets: DefaultScores(state, book.origination, buckets),
    ),
}


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (
        import_module(f"loanbook.{package}.queries") for package in _QUERY_PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print any failures and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in available_queries().items():
            print(f"{name:30}{inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loanbook").setLevel(logging.INFO)
    try:
        problems = list(options.command(build_session(options.master), options) or ())
    except QualityError as error:
        problems = [str(error)]
    for problem in problems:
        print(problem)
    return 1 if problems else 0


def _refresh(spark: SparkSession, options: Namespace) -> Iterable[str]:
    """Run the initial load or daily refresh: load, audit, publish, build, test and export a new release."""
    pages = read_table(spark, options.data, "download_pages")
    downloads = _downloads(spark, options)
    warehouse = _get_warehouse(spark, options)
    target = _get_export_target(spark, options)
    scoring = _scoring(spark, options)
    result = daily_refresh(
        warehouse,
        pages,
        downloads,
        target,
        options.run_date,
        options.start_year,
        scoring,
    )
    print(result.outcome)
    return result.reasons


def _load_year(spark: SparkSession, options: Namespace) -> Iterable[str]:
    """Load one vintage year's archives into the audit tables."""
    audit_tables = {
        layout: _get_warehouse(spark, options).audit(layout) for layout in LAYOUTS
    }
    downloads = _downloads(spark, options)
    return reload_year(
        downloads, audit_tables, options.year, options.last_quarter, options.run_date
    ).problems()


def _load_text(spark: SparkSession, options: Namespace) -> None:
    """Load a directory of extracted release files into the audit tables."""
    for layout in LAYOUTS:
        result = load_text_folder(
            options.files,
            layout,
            _get_warehouse(spark, options).audit(layout),
            options.run_date,
        )
        print(layout.audit_table, *result)


def _audit(spark: SparkSession, options: Namespace) -> None:
    """Check that loaded vintage years are internally consistent and missing no production rows (read-only)."""
    warehouse = _get_warehouse(spark, options)
    years = options.years
    require_valid_vintages(*(warehouse.audit(layout).read(years) for layout in LAYOUTS))
    for layout in LAYOUTS:
        require_no_lost_rows(
            warehouse.production(layout).read(years),
            warehouse.audit(layout).read(),
            layout,
            years,
        )


def _publish(spark: SparkSession, options: Namespace) -> Iterable[str]:
    """Audit each vintage year separately and publish it if no production rows would be lost."""
    warehouse = _get_warehouse(spark, options)
    audit_dfs = {layout: warehouse.audit(layout).read() for layout in LAYOUTS}
    return [
        problem
        for year in options.years
        for problem in audit_and_publish(warehouse, audit_dfs, [year]).problems()
    ]


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Upsert vintage years from the audit tables into production, keeping unmatched production rows."""
    warehouse = _get_warehouse(spark, options)
    for layout in LAYOUTS:
        source = warehouse.audit(layout).read(options.years)
        print(
            layout.production_table,
            *merge_corrections(
                warehouse.production(layout), source, layout, options.years
            ),
        )


def _build(spark: SparkSession, options: Namespace) -> Iterable[str]:
    """Materialize and test all models, or only the selected models and their downstream dependents."""
    build = rebuild_models(
        _get_warehouse(spark, options), _scoring(spark, options), options.models
    )
    build.report().show(truncate=False)
    return build.problems()


def _quarantine(spark: SparkSession, options: Namespace) -> Iterable[str]:
    """Quarantine production rows that fail the column tests, build from the rest, and export if all tests pass."""
    warehouse = _get_warehouse(spark, options)
    production_dfs = (warehouse.production(layout).read() for layout in LAYOUTS)
    build = build_with_quarantine(warehouse, *production_dfs, _scoring(spark, options))
    return export_if_tests_passed(build, _get_export_target(spark, options)).reasons


def _recover(spark: SparkSession, options: Namespace) -> None:
    """Recover tables from an interrupted directory swap without rerunning the failed job."""
    _get_warehouse(spark, options).recover()


def _register(spark: SparkSession, options: Namespace) -> Iterable[str]:
    """Register the warehouse tables and their descriptions in a catalog schema."""
    if not options.schema:
        return ["name the schema with --schema"]
    _get_warehouse(spark, options).register_tables()
    return []


def _vintage_metrics(spark: SparkSession, options: Namespace) -> None:
    """Refresh the monthly metrics per vintage year, for all years or only the backfilled ones."""
    warehouse = _get_warehouse(spark, options)
    performance = warehouse.production(PERFORMANCE).read(options.years)
    refresh_vintage_metrics(
        warehouse.table("vintage_metrics"), performance, options.years
    )


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export warehouse tables to the dashboard's data store."""
    export_tables(
        _get_warehouse(spark, options).read,
        _get_export_target(spark, options),
        options.tables,
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query and show the first rows or write the full result."""
    _write_or_show(available_queries()[options.name](spark, options.data), options)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL query against the warehouse tables."""
    _get_warehouse(spark, options).register_views()
    _write_or_show(spark.sql(options.statement), options)


def _train(spark: SparkSession, options: Namespace) -> Iterable[str]:
    """Train a model on all loans, or fit a scorecard's weights or conditions, and save the result."""
    portfolio = Portfolio(spark, options.data)
    if model := _MODELS.get(options.name):
        model.train(
            materialize(model.examples(portfolio.history, portfolio.origination)),
            options.model,
        )
    elif scorecard := _SCORECARDS[options.name](portfolio.scoring):
        scorecard.save(spark, options.model)
    else:
        yield "a scorecard needs examples both with and without a default"


def _score(spark: SparkSession, options: Namespace) -> None:
    """Score all loans with a saved model or scorecard."""
    portfolio = Portfolio(spark, options.data)
    if model := _MODELS.get(options.name):
        _write_or_show(
            model.score(
                model.examples(portfolio.history, portfolio.origination), options.model
            ),
            options,
        )
    else:
        scorecard = Scorecard.load(spark, options.model)
        _write_or_show(
            Scoring(portfolio.history, portfolio.origination, scorecard).predictions(),
            options,
        )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    table, job_factory = _STREAMS[options.name]
    job = job_factory(
        Location(spark, options.state), Portfolio(spark, options.data), options.buckets
    )
    job.start(
        stream_table(spark, options.data, table), options.every
    ).awaitTermination()


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(Location(spark, options.warehouse), options.schema)


def _scoring(spark: SparkSession, options: Namespace) -> ScoringSettings:
    scorecard = (
        Scorecard.load(spark, options.scorecard)
        if options.scorecard
        else STANDARD_SCORECARD
    )
    return ScoringSettings(scorecard, options.predict_from)


def _downloads(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.zips:
        return read_archive_files(spark, options.data)
    return read_table(spark, options.data, "release_archives")


def _get_export_target(spark: SparkSession, options: Namespace) -> Target:
    if options.to_schema:
        return CatalogTarget(spark, options.to_schema)
    if options.to_jdbc:
        return JdbcTarget(spark, options.to_jdbc)
    return FolderTarget(Location(spark, options.to_folder))


def _build_parser() -> ArgumentParser:
    parent_parsers = (ArgumentParser(add_help=False) for _ in range(9))
    warehouse, data, zips, run_date, years, model, output, target, scoring = (
        parent_parsers
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    warehouse.add_argument(
        "--schema", help="catalog schema in which to keep the tables readable by name"
    )
    scoring.add_argument(
        "--scorecard", help="folder of a stored scorecard; default the standard one"
    )
    scoring.add_argument(
        "--predict-from",
        type=date.fromisoformat,
        default=FIRST_SCORED_MONTH,
        help="first day scored",
    )
    data.add_argument("--data", required=True, help="folder of the input tables")
    zips.add_argument(
        "--zips",
        action="store_true",
        help="take the downloads from zip files in the data folder",
    )
    run_date.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="load date; default today",
    )
    years.add_argument(
        "--years", type=int, nargs="+", required=True, help="vintage years"
    )
    model.add_argument("--model", required=True, help="folder of the model")
    output.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    destination = target.add_mutually_exclusive_group(required=True)
    destination.add_argument("--to-folder", help="export to Parquet folders here")
    destination.add_argument(
        "--to-schema", help="export to this schema of a Spark catalog"
    )
    destination.add_argument(
        "--to-jdbc", help="export to the database at this JDBC address"
    )

    parser = ArgumentParser(
        prog="loanbook",
        description="Load, audit and analyse loan-level mortgage releases.",
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(name: str, command: Callable, *parents: ArgumentParser) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    refresh = add("refresh", _refresh, warehouse, data, zips, run_date, target, scoring)
    refresh.add_argument(
        "--start-year",
        type=int,
        default=START_YEAR,
        help="first vintage year to reload",
    )
    load_year = add("load-year", _load_year, warehouse, data, zips, run_date)
    load_year.add_argument("--year", type=int, required=True)
    load_year.add_argument("--last-quarter", type=int, choices=(1, 2, 3, 4), default=4)
    add("load-text", _load_text, warehouse, run_date).add_argument(
        "--files", required=True, help="folder of text files"
    )
    add("audit", _audit, warehouse, years)
    add("publish", _publish, warehouse, years)
    add("merge", _merge, warehouse, years)
    add("build", _build, warehouse, scoring).add_argument(
        "--models", nargs="+", choices=DEPENDENCIES, default=()
    )
    add("quarantine", _quarantine, warehouse, scoring, target)
    add("recover", _recover, warehouse)
    add("register", _register, warehouse)
    add("vintage-metrics", _vintage_metrics, warehouse).add_argument(
        "--years", type=int, nargs="+"
    )
    add("export", _export, warehouse, target).add_argument(
        "--tables", nargs="+", default=METRIC_TABLES
    )
    query = add("query", _query, data, output)
    query.add_argument(
        "name",
        choices=available_queries(),
        metavar="NAME",
        help="see the command 'queries'",
    )
    add("sql", _sql, warehouse, output).add_argument("statement")
    add("train", _train, data, model).add_argument(
        "name", choices=[*_MODELS, *_SCORECARDS]
    )
    add("score", _score, data, model, output).add_argument(
        "name", choices=[*_MODELS, "scorecard"]
    )
    stream = add("stream", _stream, data)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--state", required=True, help="folder for the job's checkpoint and tables"
    )
    stream.add_argument(
        "--buckets", type=int, help="for a new state folder, about one per 10,000 loans"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '10 minutes'"
    )
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser
