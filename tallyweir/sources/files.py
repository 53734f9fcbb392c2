"""Distributed file listing and reading on the executors.

Spark's file sources skip empty files and names that start with an underscore, and they can't list a file
without also exposing its content. Statement ingestion needs both, so paths are handled as column values here.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, concat, lit, make_valid_utf8
from pyspark.sql.types import BinaryType, StructField, StructType

from tallyweir.functions.paths import sanitize_path
from tallyweir.llm.batches import SLICE_BYTES
from tallyweir.operators.frames import repartition_for_expansion
from tallyweir.storage import folders
from tallyweir.storage.named_files import resolve_filesystem
from tallyweir.storage.scratch import materialize


def list_files(
    spark: SparkSession, root: str, subfolders: Sequence[str] = ("",)
) -> DataFrame:
    """List files in ``subfolders`` of ``root`` non-recursively, with their relative ``path`` and full ``location``.

    Each subfolder is listed in its own task, and a missing one is treated as empty. The listing is materialized
    once, so files that arrive during a run are picked up by the next run.
    """
    root = folders.qualify_path(spark, root)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(root)
        for batch in batches:
            for subfolder in (subfolders[index] for index in batch["id"].to_pylist()):
                file_infos = filesystem.get_file_info(
                    fs.FileSelector(
                        f"{base_path}/{subfolder}".rstrip("/"), allow_not_found=True
                    )
                )
                paths = [
                    f"{subfolder}/{entry.base_name}".lstrip("/")
                    for entry in file_infos
                    if entry.is_file
                ]
                yield from pa.table({"path": pa.array(paths, pa.string())}).to_batches(
                    10_000
                )

    paths = spark.range(0, len(subfolders), 1, max(len(subfolders), 1)).mapInArrow(
        list_folders, "path string"
    )
    return repartition_for_expansion(materialize(paths), "path").withColumn(
        "location", concat(lit(f"{root}/"), "path")
    )


def with_content(files: DataFrame) -> DataFrame:
    """Add ``content`` by reading each file's ``location``, unless the column already exists.

    Missing files and files without read permission are treated as empty. Other errors may be transient, so they
    fail the task and let Spark retry it.
    """

    def read_or_empty(location: str) -> bytes:
        try:
            return _read_file(*resolve_filesystem(location))
        except (FileNotFoundError, PermissionError):
            return b""

    return (
        files
        if "content" in files.columns
        else _with_binary_content(files, "location", read_or_empty).drop("location")
    )


def with_text(files: DataFrame, root: str, path_column: str) -> DataFrame:
    """Add ``content`` with the text of each file, whose path relative to ``root`` is in ``path_column``."""
    files_with_location = files.withColumn(
        "location", resolve_location(root, path_column)
    )
    loaded_files = _with_binary_content(
        files_with_location,
        "location",
        lambda location: _read_file(*resolve_filesystem(location)),
    ).drop("location")
    return loaded_files.withColumn(
        "content", make_valid_utf8(col("content").cast("string"))
    )


def resolve_location(root: str, path_column: str) -> Column:
    """Return the full location under ``root`` of the sanitized path in ``path_column``."""
    return concat(lit(f"{root}/"), sanitize_path(path_column))


def file_exists(root: str, path_column: str) -> Column:
    """Check whether a file exists under ``root``. Each task checks its own paths, with no directory listing."""

    @arrow_udf("boolean")
    def exists(paths: pa.Array) -> pa.Array:
        filesystem, base_path = resolve_filesystem(root)
        file_infos = filesystem.get_file_info(
            [f"{base_path}/{path}" for path in paths.to_pylist()]
        )
        return pa.array([entry.is_file for entry in file_infos], pa.bool_())

    return exists.asNondeterministic()(sanitize_path(path_column))


def _read_file(filesystem: fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_file(path) as file:
        return file.read()


def _with_binary_content(
    files: DataFrame, location_column: str, read_fn: Callable[[str], bytes]
) -> DataFrame:
    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Use the system allocator: Arrow's default pool would retain its peak memory on top of the Python heap.
        pa.set_memory_pool(pa.system_memory_pool())
        for batch in batches:
            contents, buffered_bytes = [], 0
            for files_read, location in enumerate(
                batch[location_column].to_pylist(), start=1
            ):
                contents.append(read_fn(location))
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= SLICE_BYTES or files_read == len(batch):
                    batch_slice = batch.slice(files_read - len(contents), len(contents))
                    yield batch_slice.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    # Repartition first: paths are much smaller than file contents, so each task would otherwise read too many files.
    return repartition_for_expansion(files, location_column).mapInArrow(
        read_files, StructType([*files.schema, StructField("content", BinaryType())])
    )
