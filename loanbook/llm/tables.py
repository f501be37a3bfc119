"""Corpus table access and settings shared by the queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Weights assigned to the sources round-robin, in name order.
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 24
# Storage overhead per document in bytes, on top of its text.
_RECORD_OVERHEAD = 8


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table from a data folder."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def stored_size() -> Column:
    """Return a document's size in a shard, in bytes."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + _RECORD_OVERHEAD
    )


def text_key() -> Column:
    """Return a sharding key that co-locates identical texts and randomises the rest. Null text is treated as empty."""
    return F.xxhash64(F.coalesce("text", F.lit("")))
