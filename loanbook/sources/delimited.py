"""Parse pipe-delimited release files permissively: an invalid field becomes null and the row is kept.

Nearly all lines are *plain*: they have the expected field count, simple text and simple numeric formats. These are
matched by one regex and take a fast path through a CSV parser: Spark's for single lines, Arrow's for text blocks.
The remaining lines fall back to field-by-field parsing.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanbook.functions.text import castable, strip
from loanbook.operators.rows import union_all
from loanbook.schemas import LAYOUTS, LOAD_METADATA_FIELDS, Layout, Vintage, to_ddl
from loanbook.sources import plain_lines

# Pickle the plain_lines module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(plain_lines)

_SEPARATOR = "|"
# Regex for a plain field of each type. Strings are printable ASCII excluding the separator, quotes and backslashes.
_PLAIN_FIELD_PATTERNS = {
    "string": r'[ -~&&[^|"\\]]++',
    "int": r"-?[0-9]{1,9}+",
    "bigint": r"-?[0-9]{1,18}+",
    "double": r"-?[0-9]{1,18}+(?:\.[0-9]++)?+",
}
# Variants for Arrow, whose regex engine supports neither possessive quantifiers nor character class intersections.
_PLAIN_ARROW_FIELD_PATTERNS = {
    "string": r"[ !#-\[\]-{}~]+",
    "int": r"-?[0-9]{1,9}",
    "bigint": r"-?[0-9]{1,18}",
    "double": r"-?[0-9]{1,18}(?:\.[0-9]{1,18})?",
}


def with_vintage(files: DataFrame, prefix: str, extension: str) -> DataFrame:
    """Keep rows whose ``file_name`` matches ``<prefix><year>Q<quarter>.<extension>`` and add the year and quarter."""
    file_name = F.col("file_name")
    year_start = len(prefix) + 1
    return files.where(
        file_name.rlike(rf"\A{prefix}[0-9]{{4}}Q[1-4]\.{extension}\z")
    ).withColumns(
        {
            "year": F.substring(file_name, year_start, 4).try_cast("int"),
            "quarter": F.substring(file_name, year_start + 5, 1).try_cast("int"),
        }
    )


def list_file_vintages(files: DataFrame, layout: Layout) -> list[Vintage]:
    """List the vintages with a text file for the layout. Safe to collect: file names allow at most 40,000."""
    vintage_files = with_vintage(
        files.select("file_name").distinct(), layout.file_prefix, "txt"
    )
    return sorted(
        Vintage(*row) for row in vintage_files.select("year", "quarter").collect()
    )


def list_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``file_name`` of every text file in a folder without reading its contents."""
    files = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True, pathGlobFilter="*.txt"
    )
    return files.select("_metadata.file_name")


def read_text_files(spark: SparkSession, folder: str, layout: Layout) -> DataFrame:
    """Recursively read the layout's files as ``file_name`` and ``line`` columns. Large files are read in parallel."""
    pattern = f"{layout.file_prefix}????Q?.txt"
    lines = spark.read.text(
        folder, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return lines.select("_metadata.file_name", F.col("value").alias("line"))


def parse_files(lines: DataFrame, layout: Layout, run_date: date) -> DataFrame:
    """Parse lines from the layout's files into table rows, ignoring lines from other files."""
    return parse_lines(with_vintage(lines, layout.file_prefix, "txt"), layout, run_date)


def parse_lines(lines: DataFrame, layout: Layout, run_date: date) -> DataFrame:
    """Parse each non-blank ``line`` into a table row with its ``year``, ``quarter`` and the run date.

    Empty and missing fields become null. Extra fields and whitespace around the line are ignored.
    """
    return (
        _strip_and_drop_blank_lines(lines)
        .withColumn("row", _row(layout))
        .select("row.*", "year", "quarter", F.lit(run_date).alias("date"))
    )


def parse_blocks(blocks: DataFrame, layout: Layout) -> DataFrame:
    """Like `parse_lines`, but for binary ``text`` blocks of whole lines with a ``year``, ``quarter`` and ``date``."""
    parse_plain_lines = partial(
        plain_lines.type_batches,
        fields=to_arrow_schema(StructType.fromDDL(to_ddl(layout.fields))),
        separator=_SEPARATOR,
        pattern=rf"\A{_build_plain_line_pattern(layout, _PLAIN_ARROW_FIELD_PATTERNS, '?')}\r?\z",
    )
    lines = blocks.select(*LOAD_METADATA_FIELDS, "text").mapInArrow(
        parse_plain_lines, f"{layout.schema}, line binary"
    )
    line = F.col("line")
    return (
        lines.withColumn("line", strip(line.cast("string")))
        .where(line.isNull() | (line != ""))
        .withColumn("row", F.when(line.isNotNull(), _row(layout)))
        .select(
            *(F.coalesce(name, f"row.{name}").alias(name) for name in layout.fields),
            *LOAD_METADATA_FIELDS,
        )
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that `parse_files` would silently pad, truncate, fill with nulls or load without a key."""
    return union_all(_find_malformed_lines(lines, layout) for layout in LAYOUTS)


def _find_malformed_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    fields = _fields()
    cast_failures = F.zip_with(
        fields,
        _extract_castable_fields(layout),
        lambda raw, clean: (raw != "") & clean.isNull(),
    )
    keys = F.array(
        *(F.get(fields, list(layout.fields).index(name)) for name in layout.key)
    )
    diagnostics = F.struct(
        F.size(fields).alias("field_count"),
        F.size(
            F.filter(
                F.slice(cast_failures, 1, len(layout.fields)), lambda failed: failed
            )
        ).alias("bad_numbers"),
        F.exists(keys, lambda key: key.isNull() | (key == "")).alias("missing_key"),
    )
    return (
        _strip_and_drop_blank_lines(with_vintage(lines, layout.file_prefix, "txt"))
        .where(~_is_plain_line(layout))
        .select("line_id", "file_name", F.inline(F.array(diagnostics)))
        .where(
            (F.col("field_count") != len(layout.fields))
            | (F.col("bad_numbers") > 0)
            | F.col("missing_key")
        )
    )


def _strip_and_drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line", strip(F.col("line"))).where(F.col("line") != "")


def _row(layout: Layout) -> Column:
    """Parse a stripped ``line`` into a struct of typed fields."""
    csv_row = F.from_csv("line", to_ddl(layout.fields), {"sep": _SEPARATOR})

    def cast_fields(values: Column) -> Column:
        return F.struct(
            *(
                values[i].cast(dtype).alias(name)
                for i, (name, dtype) in enumerate(layout.fields.items())
            )
        )

    # Binding the array to a transform() argument evaluates it once rather than once per field.
    fallback_row = F.transform(F.array(_extract_castable_fields(layout)), cast_fields)[
        0
    ]
    return F.when(_is_plain_line(layout), csv_row).otherwise(fallback_row)


def _is_plain_line(layout: Layout) -> Column:
    return F.col("line").rlike(
        rf"\A{_build_plain_line_pattern(layout, _PLAIN_FIELD_PATTERNS, '?+')}\z"
    )


def _build_plain_line_pattern(
    layout: Layout, patterns: Mapping[str, str], optional_quantifier: str
) -> str:
    """Join the field patterns into a line regex, applying ``optional_quantifier`` to non-key fields."""
    return re.escape(_SEPARATOR).join(
        (
            patterns[dtype]
            if name in layout.key
            else f"(?:{patterns[dtype]}){optional_quantifier}"
        )
        for name, dtype in layout.fields.items()
    )


def _fields() -> Column:
    return F.split("line", re.escape(_SEPARATOR))


def _extract_castable_fields(layout: Layout) -> Column:
    """Return each field as a string castable to its type, or null. Short lines are padded with nulls."""
    return F.zip_with(_fields(), F.lit(list(layout.fields.values())), castable)
