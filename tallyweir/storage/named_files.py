"""Write text files with exact names, such as one CSV per statement, which Spark's writers do not support.

Spark renders, groups and sorts the text; each task only streams it to a hidden temporary file and renames that
on completion. A partially written file is therefore never visible at the target path, even if an executor fails.
"""

import itertools
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    sort_array,
    struct,
    xxhash64,
)

from tallyweir.functions.paths import sanitize_path

_LOCATION_PATTERN = re.compile(
    r"(?:(?P<scheme>[A-Za-z][\w+.-]*):(?://(?P<host>[^/]*))?)?(?P<path>/.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Spark path to an Arrow file system and the path within it."""
    scheme, host, path = _LOCATION_PATTERN.fullmatch(location).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host or ''}/"
    if uri not in _filesystem_cache:
        _filesystem_cache[uri] = fs.FileSystem.from_uri(uri)
    filesystem, base_path = _filesystem_cache[uri]
    return filesystem, base_path.rstrip("/") + path


def concat_ordered(order_col: str, text: Column) -> Column:
    """Concatenate a group's strings in ``order_col`` order, so a large file can be rendered in parallel chunks."""
    return array_join(
        sort_array(collect_list(struct(order_col, text.alias("text")))).text, ""
    )


def write_files(chunks: DataFrame, root: str) -> int:
    """Write one file per ``path`` under ``root`` from its ``text`` chunks, ordered by ``position``.

    Return the number of files written. Existing files are skipped, so reruns and task retries are idempotent.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(root)
        num_written = sum(
            _write_if_absent(
                filesystem, f"{base_path}/{path}", map(itemgetter(1), group)
            )
            for path, group in itertools.groupby(
                _iter_file_chunks(batches), itemgetter(0)
            )
        )
        yield pa.record_batch({"written": pa.array([num_written], pa.int64())})

    # Paths share a common prefix, so using a hash as the leading sort key makes the sort much cheaper.
    sorted_chunks = chunks.repartition("path").sortWithinPartitions(
        xxhash64("path"), "path", "position"
    )
    encoded_chunks = sorted_chunks.select(
        sanitize_path("path").alias("path"), col("text").cast("binary")
    )
    return sum(
        row.written
        for row in encoded_chunks.mapInArrow(
            write_partition, "written bigint"
        ).collect()
    )


def _iter_file_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield each path in each batch together with its concatenated text from that batch."""
    for batch in batches:
        paths = pc.run_end_encode(batch["path"])
        texts = pa.ListArray.from_arrays(
            [0, *paths.run_ends.to_pylist()], batch["text"].cast(pa.binary())
        )
        yield from zip(paths.values.to_pylist(), pc.binary_join(texts, b"").to_pylist())


def _write_if_absent(
    filesystem: fs.FileSystem, target_path: str, chunks: Iterable[bytes]
) -> bool:
    if filesystem.get_file_info(target_path).is_file:
        return False
    parent_dir = posixpath.dirname(target_path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.unfinished"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as file:
        file.writelines(chunks)
    filesystem.move(temp_path, target_path)
    return True
