"""Order-insensitive row comparisons, with a tolerance for differences in floating-point summation order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from loanbook.equivalent_sql import equivalent_sql
from loanbook.sources.tables import SCHEMAS


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables present in a data folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def sql_rows(folder: str, query_name: str) -> list[dict]:
    """Run the named reference SQL query and return its rows."""
    return run_sql(folder, equivalent_sql(query_name)).to_pylist()


def assert_matches_sql(result_df: DataFrame, folder: str, query_name: str) -> None:
    """Assert that the result has the same columns, types and rows as the named reference SQL query."""
    actual = result_df.toArrow()
    expected = run_sql(folder, equivalent_sql(query_name))
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(
        table_rows(actual), table_rows(expected.select(actual.column_names))
    )


def table_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def _column_types(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type).partition("[")[0] for field in table.schema}


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    local_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, local_rows), key=lambda row: [_sort_key(value) for value in row]
    )


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0, 0)
    return (1, float(f"{value:.9e}") if isinstance(value, float) else value)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
