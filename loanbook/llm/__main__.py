"""Run one corpus query from the command line: ``python -m loanbook.llm QUERY --data FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from loanbook.llm import queries
from loanbook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query and write its full result as Parquet. An existing output folder is never overwritten."""
    args = _build_parser().parse_args(argv)
    args.query(build_session(args.master), args.data).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "python -m loanbook.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(title="queries", metavar="QUERY", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--data",
                required=True,
                help="the folder with documents.parquet and the other tables",
            )
            subparser.add_argument(
                "--output", required=True, help="a new folder for the result"
            )
            subparser.add_argument(
                "--master", help="the Spark master; leave it out under spark-submit"
            )
            subparser.set_defaults(query=query)
    return parser


if __name__ == "__main__":
    main()
