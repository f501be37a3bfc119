"""Zip validation and extraction, which Spark has no built-in function for. Runs on executors over Arrow batches.

An archive is passed as bytes or as a file URI, which is streamed. Members are decompressed block by block.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem

# Magic bytes at the start of every non-empty zip archive.
ZIP_SIGNATURE = b"PK\x03\x04"
BLOCK_BYTES = 1 << 20

STATUS_VALID = "valid"


def validate_archive(
    source: bytes | str | None, required: Iterable[str]
) -> tuple[str, int | None]:
    """Return a download's validation status and, if it is an intact zip, its member count."""
    with _open(source) as file:
        if file.read(len(ZIP_SIGNATURE)) != ZIP_SIGNATURE:
            return "bad_signature", None
        try:
            member_names = _verify_and_list_members(file)
        except MemoryError:
            raise
        except Exception:
            # Corrupt data raises many exception types, from both the zip container and the decompressors.
            return "corrupt", None
    if not member_names:
        return "corrupt", None
    return (STATUS_VALID if set(required) <= set(member_names) else "incomplete"), len(
        member_names
    )


def judge_batches(
    batches: Iterator[pa.RecordBatch], until_valid: bool
) -> Iterator[pa.RecordBatch]:
    """Validate each archive, replacing the ``zip`` and ``names`` columns with ``status`` and ``members``.

    With ``until_valid``, consecutive rows with the same ``archive_id`` are skipped after the first valid one.
    """
    valid_archive_id = None
    for batch in batches:
        results = {}
        for row_index, archive_id in enumerate(batch["archive_id"].to_pylist()):
            if not (until_valid and archive_id == valid_archive_id):
                results[row_index] = validate_archive(
                    batch["zip"][row_index].as_py(), batch["names"][row_index].as_py()
                )
                valid_archive_id = (
                    archive_id if results[row_index][0] == STATUS_VALID else None
                )
        yield (
            batch.drop_columns(["zip", "names"])
            .take(pa.array(list(results), pa.int32()))
            .append_column(
                "status",
                pa.array([status for status, _ in results.values()], pa.string()),
            )
            .append_column(
                "members",
                pa.array(
                    [member_count for _, member_count in results.values()], pa.int32()
                ),
            )
        )


def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract one row per line-aligned block, replacing ``zip`` and ``names`` with a ``member`` index and ``text``."""
    for batch in batches:
        metadata = batch.drop_columns(["zip", "names"])
        for row_index, (source, member_names) in enumerate(
            zip(batch["zip"], batch["names"], strict=True)
        ):
            for member_index, block in _iter_member_blocks(
                source.as_py(), member_names.as_py()
            ):
                yield (
                    metadata.slice(row_index, 1)
                    .append_column("member", pa.array([member_index], pa.int32()))
                    .append_column("text", pa.array([block], pa.binary()))
                )


def _open(source: bytes | str | None) -> BinaryIO:
    if isinstance(source, str):
        file_system, path = FileSystem.from_uri(source)
        return file_system.open_input_file(path)
    return io.BytesIO(source)


def _verify_and_list_members(file: BinaryIO) -> list[str]:
    with zipfile.ZipFile(file) as archive:
        for entry in archive.infolist():
            with archive.open(entry) as member:
                # The checksum is verified when the end of a member is reached.
                while member.read(BLOCK_BYTES):
                    pass
        return archive.namelist()


def _iter_member_blocks(
    source: bytes | str, member_names: list[str]
) -> Iterator[tuple[int, bytes]]:
    with _open(source) as file, zipfile.ZipFile(file) as archive:
        for member_index, name in enumerate(member_names):
            with archive.open(name) as member:
                while block := member.read(BLOCK_BYTES):
                    yield member_index, block + member.readline()
