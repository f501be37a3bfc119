"""Token ids stored as a Parquet list column, laid out for single-document lookups and metadata-only reads.

A store is a directory with two tables. ``tokens`` holds the documents in ascending ``doc_id`` order across files,
each with its file number and its offset in that file. ``index`` holds each file's offset in the global token stream.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm.encoding import Encoder
from loanbook.llm.frames import exclusive_running_sum
from loanbook.llm.words import PIECE_BYTES, pieces
from loanbook.operators.skew import broadcast_if_small
from loanbook.session import ScopedSetting
from loanbook.storage.scratch import materialize

_TOKENS_SCHEMA = (
    "doc_id bigint, file int, offset bigint, n_tokens bigint, ids array<int>"
)
_INDEX_SCHEMA = "file int, file_start bigint"
# A task encodes each distinct word once, so large files cost far less per byte than small ones.
_TEXT_BYTES_PER_FILE = 192 << 20
# Both the JVM and Python hold several off-heap copies of each Arrow batch, and retain that memory afterwards.
_BATCH_BYTES = ScopedSetting("spark.sql.execution.arrow.maxBytesPerBatch")


@dataclass(frozen=True)
class TokenLayout:
    """Parquet encoding and sizing options. Readers prune row groups by their statistics and pages by the page index.

    ``dictionary`` encoding bit-packs each id to the width needed for its row group's distinct ids. ``delta`` packs the
    differences between consecutive ids, and avoids reading a dictionary page on single-document lookups.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding is 'dictionary' or 'delta', not {self.encoding!r}"
            )
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Row sizes vary too much for the writer to estimate when a page or row group is full, so check often.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


def write_tokens(
    docs: DataFrame,
    store_path: str,
    tokenizer_path: str,
    end_id: int,
    layout: TokenLayout = TokenLayout(),
    files: int | None = None,
) -> None:
    """Tokenize each row's full ``text``, append ``end_id`` and write a new store, with one range shuffle on ``doc_id``.

    If ``files`` is omitted, each file covers up to about 192 MB of text. Null or empty text yields only ``end_id``.
    Rows with duplicate ids are all written, ordered by a hash of their text, and null ids sort last. Other columns
    are ignored, and empty input produces an empty store.
    """
    encoder = Encoder(Path(tokenizer_path).read_text(encoding="utf-8"), end_id)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in batches:
            row_offset = 0
            for texts in pieces(batch["text"]):
                ids = encoder.encode(texts)
                yield (
                    batch.select(["doc_id", "file"])
                    .slice(row_offset, len(ids))
                    .append_column(
                        "offset",
                        pa.array(
                            ids.offsets.to_numpy()[:-1].astype("int64") + token_offset
                        ),
                    )
                    .append_column("n_tokens", ids.value_lengths().cast(pa.int64()))
                    .append_column("ids", ids)
                )
                row_offset = row_offset + len(ids)
                token_offset = token_offset + len(ids.values)
            pa.default_memory_pool().release_unused()

    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    input_df = docs.select(F.col("doc_id").cast("bigint"), "text")
    sorted_df = input_df.repartitionByRange(
        files or _estimate_file_count(input_df), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    encoded_df = sorted_df.withColumn("file", F.spark_partition_id()).mapInArrow(
        encode_partition, _TOKENS_SCHEMA
    )
    with _BATCH_BYTES.applied_to(docs.sparkSession, 2 * PIECE_BYTES):
        encoded_df.write.options(**layout.options()).parquet(f"{store_path}/tokens")
    file_totals = (
        _stored(docs.sparkSession, store_path)
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    file_start = exclusive_running_sum(F.col("n_tokens"), Window.orderBy("file"))
    file_totals.select("file", file_start.alias("file_start")).write.parquet(
        f"{store_path}/index"
    )


def read_tokens(spark: SparkSession, store_path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the global token stream, ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to page level, and ``ids`` is read only if selected.
    """
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{store_path}/index")
    return (
        _stored(spark, store_path)
        .join(broadcast_if_small(index, index.count()), "file")
        .select(
            "doc_id",
            (F.col("file_start") + F.col("offset")).alias("start"),
            "n_tokens",
            "ids",
        )
    )


def compute_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` in the output of `read_tokens` with ``ids_crc32``, their CRC-32 as little-endian int32 values."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].values.to_numpy().astype("<i4", copy=False)
            checksums = [
                zlib.crc32(ids[start:end])
                for start, end in pairwise(batch["ids"].offsets.to_pylist())
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    with _BATCH_BYTES.applied_to(tokens.sparkSession, 2 * PIECE_BYTES):
        return materialize(
            tokens.mapInArrow(
                hash_batches,
                "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
            )
        )


def _estimate_file_count(docs: DataFrame) -> int:
    """Return the fewest files that meet the target size, but at least one per core that can be given a text chunk."""
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(total_bytes / _TEXT_BYTES_PER_FILE),
        min(cores, math.ceil(total_bytes / PIECE_BYTES)),
    )


def _stored(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{store_path}/tokens")
