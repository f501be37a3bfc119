"""Lenient parsing of text fields. Malformed values become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

# Stricter than a cast, which also accepts "NaN", "Infinity", "1d" and hexadecimal numbers.
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_FRACTION_PATTERN = r"\.[0-9]*\z"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def to_number(text: Column, kind: str) -> Column:
    """Parse a decimal string as ``double``, ``int`` or ``bigint``, returning null if invalid or out of range.

    Accepts a sign, an exponent and surrounding whitespace. Integer types truncate the fractional part.
    """
    trimmed = strip(text)
    double_value = trimmed.try_cast("double")
    if kind == "double":
        parsed = F.when(F.abs(double_value) < float("inf"), double_value)
    else:
        # Truncate the string directly so that large integers do not lose precision by being cast to double.
        int_value = F.regexp_replace(trimmed, _FRACTION_PATTERN, "").try_cast(kind)
        parsed = F.coalesce(
            int_value,
            F.when(F.abs(double_value) < 2.0**63, double_value.try_cast(kind)),
        )
    return F.when(trimmed.rlike(_DECIMAL_PATTERN), parsed)


def castable(text: Column, kind: Column) -> Column:
    """Normalize a field for casting to the type named by ``kind``, returning null if it is empty or malformed."""
    normalized = F.when(text == "", None)
    for numeric_type in ("double", "int", "bigint"):
        normalized = normalized.when(
            kind == numeric_type, to_number(text, numeric_type).cast("string")
        )
    return normalized.otherwise(text)
