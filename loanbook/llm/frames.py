"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from loanbook.llm.words import PIECE_BYTES, pieces

TextFunction = Callable[[list[bytes]], Mapping[str, Any]]


def map_texts(
    func: TextFunction, fields: str, piece_bytes: int = PIECE_BYTES
) -> Column:
    """Apply ``func`` to the ``text`` column in size-limited batches and return a struct column of ``fields``.

    ``func`` receives complete texts as bytes, with nulls passed as empty bytes, and returns one array per field.
    """
    schema = StructType.fromDDL(fields)
    arrow_type = to_arrow_type(schema)

    def to_struct_array(columns: Mapping[str, Any]) -> pa.StructArray:
        arrays = [pa.array(columns[field.name], field.type) for field in arrow_type]
        return pa.StructArray.from_arrays(arrays, fields=list(arrow_type))

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        results = [to_struct_array(func(batch)) for batch in pieces(texts, piece_bytes)]
        return pa.concat_arrays([pa.array([], arrow_type), *results])

    # Mark the UDF as nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return F.arrow_udf(apply_in_batches, schema).asNondeterministic()("text")


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column with the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def row_hash(df: DataFrame) -> Column:
    """Return a 64-bit hash of all columns, regardless of their names and types."""
    columns = [
        (F.col(f"`{name.replace('`', '``')}`"), dtype) for name, dtype in df.dtypes
    ]
    hashable = [
        column.cast("string") if "map<" in dtype or "variant" in dtype else column
        for column, dtype in columns
    ]
    return F.xxhash64(*hashable, *(column.isNull() for column, _ in columns))


def exclusive_running_sum(weight: Column, window: WindowSpec) -> Column:
    """Sum ``weight`` over the preceding rows of an ordered window. ``weight`` must not be null."""
    return (
        F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - weight
    )


def with_offsets(
    df: DataFrame,
    weight: Column,
    group_col: str,
    order_cols: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Add each row's starting ``offset``, the exclusive running sum of ``weight`` within its ``group_col`` group.

    Row order is pseudorandom and determined only by ``order_cols``. To avoid processing a whole group in one task,
    rows are hashed into ``num_buckets`` buckets and only the bucket totals are combined. ``group_col`` and ``weight``
    must not contain nulls.
    """
    df = df.withColumn("bucket", F.pmod(F.xxhash64(*order_cols), F.lit(num_buckets)))
    bucket_totals = df.groupBy(group_col, "bucket").agg(F.sum(weight).alias("total"))
    bucket_offset = exclusive_running_sum(
        F.col("total"), Window.partitionBy(group_col).orderBy("bucket")
    )
    offset_in_bucket = exclusive_running_sum(
        weight, Window.partitionBy(group_col, "bucket").orderBy(*order_cols)
    )
    return (
        df.join(
            bucket_totals.select(group_col, "bucket", bucket_offset.alias("offset")),
            [group_col, "bucket"],
        )
        .withColumn("offset", F.col("offset") + offset_in_bucket)
        .drop("bucket")
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with a potentially skewed join key to a lookup table with one row per key.

    Adaptive query execution only splits a skewed partition if both sides come directly from a shuffle, so the lookup
    table is rebalanced to discard any partitioning left by an upstream aggregation.
    """
    return df.join(lookup_df.hint("rebalance"), join_key, how)
