"""Bounded row windows that stay exact and parallel under heavy key skew.

Non-hot keys use plain Spark windows, which sort all rows of a key in one task. The task count scales with
the row count, so the size of each sort stays bounded. Hot keys are handled in three steps:

1. Count duplicate rows, keeping only as many copies as a window frame can distinguish.
2. Range partition the ordered rows into slices.
3. Add the rows preceding each slice to it as context rows, with a copy count of zero.

The window then runs per key and slice, and every non-context row gets the same frame as it would without slicing.
All orderings are ascending with nulls first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loanbook.operators.rows import COPIES, as_counted, count_copies
from loanbook.operators.skew import KeyPart, broadcast_if_small
from loanbook.session import create_local_dataframe
from loanbook.storage.scratch import materialize

_SLICE = "_slice"
_COPY = "_copy"
_ROW = "_row"
_ASKED = "_asked"


@dataclass(frozen=True)
class RowWindow:
    """A counted DataFrame prepared for window functions over `spec`. Add columns, then call `counted`."""

    rows: DataFrame
    partition: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def spec(self) -> WindowSpec:
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    def with_columns(self, **columns: Column) -> RowWindow:
        return replace(self, rows=self.rows.withColumns(columns))

    def with_frame_values(
        self, output_col: str, value_col: str, max_lag_col: str, min_lag_col: str
    ) -> RowWindow:
        """Explode each row into one row per ``value_col`` value from ``max_lag_col`` through ``min_lag_col`` rows back.

        Spark requires constant frame bounds, whereas these come from two columns. A row outside its own frame is
        emitted once more with a null value. Each row is exploded into the row numbers in its frame, and a sort within
        the partition looks up their values, with no additional shuffle and no history buffered in memory.
        """
        row_num, lookup_num = F.col(_ROW), F.col(_ASKED)
        frame_start = F.greatest(row_num - F.col(max_lag_col), F.lit(1))
        frame_end = row_num - F.col(min_lag_col)
        preceding_end = F.least(frame_end, row_num - 1)
        lookups = F.when(
            frame_start <= preceding_end,
            F.array_append(F.sequence(frame_start, preceding_end), row_num),
        )
        value = F.max(F.when(lookup_num == row_num, F.col(value_col))).over(
            Window.partitionBy(*self.partition, lookup_num)
        )
        values_df = (
            self.rows.withColumn(_ROW, F.row_number().over(self.spec))
            .withColumn(_ASKED, F.explode_outer(lookups))
            .withColumn(_ASKED, F.coalesce(lookup_num, row_num))
            .withColumn(
                output_col, F.when(lookup_num.between(frame_start, frame_end), value)
            )
        )
        return replace(self, rows=values_df)

    def with_frame_sum(
        self, output_col: str, value_col: str, max_lag_col: str, min_lag_col: str
    ) -> RowWindow:
        """Add the sum of each row's `with_frame_values`, or null if its frame contains no values."""
        values_df = self.with_frame_values(
            output_col, value_col, max_lag_col, min_lag_col
        ).rows
        summed_df = values_df.withColumn(
            output_col,
            F.sum(output_col).over(Window.partitionBy(*self.partition, _ROW)),
        )
        return replace(self, rows=summed_df.where(F.col(_ASKED) == F.col(_ROW)))

    def counted(self, *columns: Column | str) -> DataFrame:
        """Return the given columns (all by default) as a counted DataFrame, excluding context rows."""
        df = self.rows.where(F.col(COPIES) > 0)
        return (
            df.select(*columns, COPIES)
            if columns
            else df.drop(_SLICE, _COPY, _ROW, _ASKED)
        )


def coarse_window(
    df: DataFrame,
    part: KeyPart,
    order_by: Sequence[str],
    behind: int = 0,
    ahead: int = 0,
) -> RowWindow:
    """Build an unsliced window for data with a bounded number of distinct rows per key.

    Results may depend on at most ``behind`` preceding and ``ahead`` following rows.
    """
    if not part.is_hot:
        return RowWindow(as_counted(part.gathered(df)), part.keys, tuple(order_by))
    # The middle copy's frame contains only duplicates, so it can represent all the dropped copies.
    copies = F.col(COPIES)
    retained_copies = F.least(copies, F.lit(behind + 1 + ahead))
    capped_df = (
        count_copies(df)
        .withColumn(_COPY, F.explode(F.sequence(F.lit(1), retained_copies.cast("int"))))
        .withColumn(
            COPIES,
            F.when(F.col(_COPY) == behind + 1, copies - retained_copies + 1).otherwise(
                1
            ),
        )
    )
    return RowWindow(capped_df, part.keys, (*order_by, _COPY))


def trailing_window(
    df: DataFrame, part: KeyPart, order_by: Sequence[str], lookback: int
) -> RowWindow:
    """Build a window for arbitrary data. Results may depend on at most ``lookback`` preceding rows."""
    window = coarse_window(df, part, order_by, behind=lookback)
    if not part.is_hot:
        return window
    sort_cols = (*window.partition, *window.order)
    partitioned_df = window.rows.repartitionByRange(part.pieces, *sort_cols)
    # Materialize because the range boundaries are sampled and could change on recomputation.
    sliced_df = materialize(partitioned_df.withColumn(_SLICE, F.spark_partition_id()))
    return RowWindow(
        sliced_df.unionByName(_context_rows(sliced_df, sort_cols, lookback)),
        (*part.keys, _SLICE),
        window.order,
    )


def _context_rows(
    sliced_df: DataFrame, sort_cols: Sequence[str], lookback: int
) -> DataFrame:
    """Return each slice's context rows: the last rows of enough preceding slices to cover ``lookback`` rows."""
    # Safe to collect: there are only a few slices per shuffle task, regardless of the row count.
    pairs = _context_slice_pairs(
        sorted(sliced_df.groupBy(_SLICE).count().collect()), lookback
    )
    pairs_df = create_local_dataframe(
        sliced_df.sparkSession, pairs, f"{_SLICE} int, _borrower int"
    )
    reverse_row_num = F.row_number().over(
        Window.partitionBy(_SLICE).orderBy(*map(F.desc, sort_cols))
    )
    return (
        sliced_df.withColumn("_from_end", reverse_row_num)
        .where(F.col("_from_end") <= lookback)
        .join(broadcast_if_small(pairs_df, len(pairs)), _SLICE)
        .withColumns({_SLICE: F.col("_borrower"), COPIES: F.lit(0).cast("bigint")})
        .select(*sliced_df.columns)
    )


def _context_slice_pairs(
    slice_sizes: Sequence[tuple[int, int]], lookback: int
) -> list[tuple[int, int]]:
    pairs = []
    for index, (target_slice, _) in enumerate(slice_sizes):
        covered_rows = 0
        while index > 0 and covered_rows < lookback:
            index -= 1
            source_slice, size = slice_sizes[index]
            pairs.append((source_slice, target_slice))
            covered_rows += size
    return pairs
