"""Vectorized parsing of the plain lines in text blocks. Runs on executors over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv

# Approximate number of bytes parsed at a time, regardless of the input batch size.
_CHUNK_BYTES = 8 << 20


def type_batches(
    batches: Iterator[pa.RecordBatch], fields: pa.Schema, separator: str, pattern: str
) -> Iterator[pa.RecordBatch]:
    """Explode each ``text`` block into one row per line, with the ``fields`` columns first and ``line`` last.

    Lines that match the pattern and have no leading or trailing spaces are parsed into the fields. All other
    lines are passed through unparsed in ``line``.
    """
    for blocks in _split_batches(batches):
        line_lists = pc.split_pattern(blocks["text"], "\n")
        lines = line_lists.flatten()
        metadata = blocks.drop_columns(["text"]).take(
            pc.list_parent_indices(line_lists)
        )
        is_padded = pc.or_(
            pc.starts_with(lines, " "),
            pc.or_(pc.ends_with(lines, " "), pc.ends_with(lines, " \r")),
        )
        is_plain = pc.and_not(pc.match_substring_regex(lines, pattern), is_padded)
        names = [*fields.names, *metadata.schema.names, "line"]
        if count := is_plain.true_count:
            parsed = _parse_columns(lines.filter(is_plain), fields, separator)
            yield pa.record_batch(
                [
                    *parsed,
                    *metadata.filter(is_plain).columns,
                    pa.nulls(count, lines.type),
                ],
                names,
            )
        if count := is_plain.false_count:
            unparsed = metadata.append_column("line", lines).filter(pc.invert(is_plain))
            yield pa.record_batch(
                [
                    *(pa.nulls(count, dtype) for dtype in fields.types),
                    *unparsed.columns,
                ],
                names,
            )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = size = 0
        for end, length in enumerate(pc.binary_length(batch["text"]).to_pylist(), 1):
            size += length
            if size >= _CHUNK_BYTES or end == len(batch):
                yield batch.slice(start, end - start)
                start, size = end, 0


def _parse_columns(
    lines: pa.Array, fields: pa.Schema, separator: str
) -> list[pa.Array]:
    [text] = pc.binary_join(
        pa.ListArray.from_arrays([0, len(lines)], lines), pa.scalar(b"\n", lines.type)
    )
    # The CSV reader fails on a line that is longer than its buffer.
    buffer_bytes = (1 << 20) + pc.max(pc.binary_length(lines)).as_py()
    table = csv.read_csv(
        pa.BufferReader(text.as_buffer()),
        csv.ReadOptions(
            column_names=fields.names, use_threads=False, block_size=buffer_bytes
        ),
        csv.ParseOptions(delimiter=separator, quote_char=False),
        csv.ConvertOptions(
            column_types=fields, null_values=[""], strings_can_be_null=True
        ),
    )
    return [column.combine_chunks() for column in table.columns]
