"""Bulk reading of Excel workbooks, with errors isolated per file."""

import io
import itertools
import marshal
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, length, posexplode, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyweir.llm.batches import SLICE_BYTES, limit_arrow_batch_size
from tallyweir.operators.frames import spread
from tallyweir.operators.pruning import prefilter_by_paths
from tallyweir.profiles import BankProfile
from tallyweir.sources import xlsx
from tallyweir.sources.decryption import PLAIN, UNREADABLE, decrypt, describe_failure
from tallyweir.sources.files import with_content
from tallyweir.storage.scratch import materialize
from tallyweir.storage.workspace import problems

_ROW_COLUMNS = ("source_file", "row_idx", "cells", "kinds")
_DECODED_SCHEMA = (
    "source_file string, row_idx bigint, cells array<string>, kinds array<string>, "
    "status string, reason string, filled_rows bigint"
)
_BATCH_ROWS = 10_000
_HELD_ROWS = 100_000
_HELD_BYTES = 4 << 20
# Per-cell overhead: even an empty cell occupies a slot in both the cells and kinds lists.
_CELL_BYTES = 16


class OpenedWorkbooks(NamedTuple):
    """The result of opening workbooks.

    ``files`` has each file's metadata columns, ``size_bytes``, ``status``, and either ``filled_rows`` or a failure
    ``reason``. ``rows`` has the rows of each workbook's first sheet, with the path as ``source_file``.
    """

    files: DataFrame
    rows: DataFrame

    @property
    def statements(self) -> DataFrame:
        """The successfully opened files, with ``path`` renamed to ``source_file`` to match ``rows``."""
        return self.files.where("reason is null").withColumnRenamed(
            "path", "source_file"
        )


def open_workbooks(
    files: DataFrame, profiles: Iterable[BankProfile] = ()
) -> OpenedWorkbooks:
    """Decrypt and decode each file once, without a shuffle.

    ``files`` has ``path``, the ``bank`` whose password applies, and ``content`` or a ``location`` to read it from.
    """
    decoded = materialize(_decode_workbooks(files, profiles))
    return OpenedWorkbooks(
        _select_file_outcomes(decoded),
        decoded.where("row_idx is not null").select(*_ROW_COLUMNS),
    )


def open_selected_workbooks(
    files: DataFrame,
    selected_files: DataFrame,
    count: int,
    profiles: Iterable[BankProfile],
) -> OpenedWorkbooks:
    """Open the ``count`` files listed in ``selected_files``, which is materialized without file content.

    Other files are filtered out at scan time. If the prefilter has false positives, the result's ``rows`` may
    include rows with no match in its ``files``.
    """
    if "content" not in files.columns:
        return open_workbooks(selected_files.select(files.columns), profiles)
    candidate_files, is_exact = prefilter_by_paths(
        files, selected_files.select("path"), count
    )
    opened = open_workbooks(spread(candidate_files, files), profiles)
    return (
        opened
        if is_exact
        else opened._replace(
            files=opened.files.join(selected_files, "path", "left_semi")
        )
    )


def check_workbooks(files: DataFrame, profiles: Iterable[BankProfile]) -> DataFrame:
    """Return only the ``files`` result of ``open_workbooks``, discarding the cell data."""
    return _select_file_outcomes(_decode_workbooks(files, profiles, keep_rows=False))


def unopened(files: DataFrame) -> DataFrame:
    """Return quarantine records for the files that failed to open."""
    return problems(
        files.where("reason is not null"),
        "workbook",
        "path",
        col("status"),
        col("reason"),
    )


def explode_sheet_cells(rows: DataFrame) -> DataFrame:
    """Return one row per nonempty cell, with its position and kind."""
    cells = rows.select(
        "source_file", "row_idx", "kinds", posexplode("cells").alias("col_idx", "value")
    )
    return cells.where("value != ''").select(
        col("source_file").alias("path"),
        "row_idx",
        "col_idx",
        get("kinds", "col_idx").alias("kind"),
        "value",
    )


def _select_file_outcomes(decoded: DataFrame) -> DataFrame:
    return decoded.where("status is not null").select(
        "file.*", "status", "reason", "filled_rows"
    )


def _decode_workbooks(
    files: DataFrame, profiles: Iterable[BankProfile], *, keep_rows: bool = True
) -> DataFrame:
    """Return one status row per file, plus its sheet rows if ``keep_rows`` is set. Every cell is parsed either way.

    Arrow batches are limited to a few megabytes, since envelope parsing and decoding each hold several copies of one.
    """
    passwords = {
        profile.bank: profile.password
        for profile in profiles
        if profile.password is not None
    }
    loaded_files = with_content(limit_arrow_batch_size(files)).withColumn(
        "size_bytes", length("content").cast("long")
    )
    file_metadata = struct(
        *(name for name in loaded_files.columns if name != "content")
    )
    decrypted_files = decrypt(loaded_files, passwords).select(
        file_metadata.alias("file"), "status", "reason", "segments", "size"
    )
    schema = (
        StructType.fromDDL(_DECODED_SCHEMA)
        .add("file", decrypted_files.schema["file"].dataType)
        .toNullable()
    )
    arrow_schema = to_arrow_schema(schema)

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.set_memory_pool(pa.system_memory_pool())
        rows = (
            row
            for batch in batches
            for file in _iter_batch_files(batch)
            for row in _decode_file(*file, keep_rows)
        )
        while chunk := _take_row_batch(
            rows, _BATCH_ROWS, SLICE_BYTES, _estimate_row_bytes
        ):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return decrypted_files.mapInArrow(decode_files, schema)


def _take_row_batch(
    rows: Iterator, max_rows: int, max_bytes: int, size_fn: Callable[..., int]
) -> list:
    """Take rows up to and including the one that reaches either limit, leaving the rest in the iterator.

    A row limit alone does not bound memory: each row gets its own copy of a long shared string stored once in the file.
    """
    batch, total_bytes = [], 0
    for row in itertools.islice(rows, max_rows):
        batch.append(row)
        total_bytes += size_fn(row)
        if total_bytes >= max_bytes:
            break
    return batch


def _estimate_row_bytes(row: tuple) -> int:
    """Estimate the size in bytes of a decoded row's cells."""
    cells = row[_ROW_COLUMNS.index("cells")] or ()
    return _CELL_BYTES * len(cells) + sum(map(len, filter(None, cells)))


def _iter_batch_files(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the files in a batch, leaving each file's bytes in Arrow memory until it is decoded."""
    return zip(
        *(batch[name].to_pylist() for name in ("file", "status", "reason", "size")),
        batch["segments"],
    )


def _concat_segments(segments: pa.Array, size: int) -> bytes:
    """Return the first ``size`` bytes of the concatenated segments, copying the data only once."""
    buffer = io.BytesIO()
    buffer.writelines(segment.as_buffer() for segment in segments)
    buffer.truncate(size)
    return buffer.getvalue()


def _decode_file(
    file: dict,
    status: str,
    reason: str | None,
    size: int,
    segments: pa.ListScalar,
    keep_rows: bool,
) -> Iterator[tuple]:
    filled_rows = 0
    if status == PLAIN and not size:
        status = UNREADABLE
        reason = "the file is empty or out of reach"
    elif segments.is_valid:
        content = _concat_segments(segments.values, size)
        # Parsing can fail as late as the last row, in which case the sheet must emit no rows. Rows are buffered in
        # serialized form, which is several times smaller, and a sheet that exceeds the buffer is parsed twice.
        try:
            sheet_rows = xlsx.iter_first_sheet_rows(content)
            buffered_rows = _take_row_batch(
                map(marshal.dumps, sheet_rows),
                _HELD_ROWS if keep_rows else 0,
                _HELD_BYTES,
                len,
            )
            filled_rows = len(buffered_rows) + sum(1 for _ in sheet_rows)
        except Exception as error:
            status, reason = UNREADABLE, describe_failure(error)
        else:
            rows = map(marshal.loads, buffered_rows)
            if keep_rows and filled_rows > len(buffered_rows):
                buffered_rows.clear()
                rows = xlsx.iter_first_sheet_rows(content)
            yield from ((file["path"], *row, None, None, None, None) for row in rows)
    yield None, None, None, None, status, reason, None if reason else filled_rows, file
