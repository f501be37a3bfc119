"""Expressions that map coded values to nulls, labels and bands."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_in(value: Column, sentinels: Sequence) -> Column:
    """Replace sentinel values meaning "not available" with null."""
    return F.when(~value.isin(*sentinels), value)


def decode(value: Column, labels: Mapping) -> Column:
    """Map a code to its label, returning null for unmapped codes."""
    return F.coalesce(*(F.when(value == code, label) for code, label in labels.items()))


def band(value: Column, upper_bounds: Sequence[int]) -> Column:
    """Bin a value as ``to_<bound>``, ``above_<last bound>`` or ``unknown``. Bounds are inclusive and ascending."""
    return F.coalesce(
        *(F.when(value <= bound, f"to_{bound}") for bound in upper_bounds),
        F.when(value.isNotNull(), f"above_{upper_bounds[-1]}").otherwise("unknown"),
    )
