"""Pure-Python, line-by-line reference implementation of the loader, for logic that SQL cannot express."""

from __future__ import annotations

import io
import math
import re
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping
from datetime import date
from decimal import Decimal
from operator import itemgetter

from loanbook.schemas import LAYOUTS, Layout

_INTEGER_BITS = {"int": 31, "bigint": 63}


def group_rows(
    rows: Iterable[Mapping], key: Callable[[Mapping], Hashable]
) -> dict[Hashable, list[Mapping]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def vintage_of(download: Mapping) -> tuple[int, int]:
    year, quarter = re.findall("[0-9]+", download["file_name"])
    return int(year), int(quarter)


def verdict(download: Mapping) -> tuple[str, int | None]:
    """Validate a downloaded ZIP archive and return its status and member count."""
    if (download["content"] or b"")[:4] != b"PK\x03\x04":
        return "bad_signature", None
    try:
        archive = zipfile.ZipFile(io.BytesIO(download["content"]))
        is_intact = archive.namelist() and archive.testzip() is None
    except (zipfile.BadZipFile, zlib.error, EOFError):
        is_intact = False
    if not is_intact:
        return "corrupt", None
    is_complete = all(
        _member_name(download, layout) in archive.namelist() for layout in LAYOUTS
    )
    return "valid" if is_complete else "incomplete", len(archive.namelist())


def first_valid_downloads(downloads: Iterable[Mapping]) -> list[Mapping]:
    valid_by_archive = group_rows(
        (row for row in downloads if verdict(row)[0] == "valid"),
        itemgetter("archive_id"),
    )
    return [
        min(attempts, key=itemgetter("download_id"))
        for attempts in valid_by_archive.values()
    ]


def expected_loaded_rows(
    downloads: Iterable[Mapping], layout: Layout, run_date: date
) -> list[dict]:
    rows = []
    for download in first_valid_downloads(downloads):
        text = (
            zipfile.ZipFile(io.BytesIO(download["content"]))
            .read(_member_name(download, layout))
            .decode()
        )
        year, quarter = vintage_of(download)
        for line in filter(None, map(str.strip, text.split("\n"))):
            fields = zip(layout.fields.items(), line.split("|"), strict=False)
            row = {name: _value(field, dtype) for (name, dtype), field in fields}
            rows.append(row | {"year": year, "quarter": quarter, "date": run_date})
    return rows


def summarize_vintages(
    table: str, rows: Iterable[Mapping], balance_col: str | None = None
) -> list[tuple]:
    """Return the row count, distinct loan count and optional total balance for each vintage and load date."""
    summaries = []
    for key, group in group_rows(rows, itemgetter("year", "quarter", "date")).items():
        counts = (
            table,
            *key,
            len(group),
            len({row.get("loan_num") for row in group} - {None}),
        )
        summaries.append(
            (*counts, sum_or_none(group, balance_col)) if balance_col else counts
        )
    return summaries


def sum_or_none(rows: Iterable[Mapping], column: str) -> float | None:
    amounts = [row[column] for row in rows if row.get(column) is not None]
    return math.fsum(amounts) if amounts else None


def _member_name(download: Mapping, layout: Layout) -> str:
    year, quarter = vintage_of(download)
    return f"{layout.file_prefix}{year}Q{quarter}.txt"


def _value(field: str, dtype: str) -> str | int | float | None:
    if dtype == "string":
        return field or None
    if not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", field.strip()
    ):
        return None
    if dtype == "double":
        return float(field) if math.isfinite(float(field)) else None
    int_value = int(Decimal(field))
    limit = 1 << _INTEGER_BITS[dtype]
    return int_value if -limit <= int_value < limit else None
