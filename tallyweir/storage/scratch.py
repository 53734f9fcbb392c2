"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

import contextlib
import contextvars
import re
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyweir.storage.folders import TemporaryFolder

_PARQUET_OPTIONS = {
    # Dictionary encoding is slow to write, and can make a large table look small enough to broadcast.
    "parquet.enable.dictionary": "false",
    # Small row groups let many tasks read a single task's output, such as the rows of a huge workbook.
    "parquet.block.size": 8 << 20,
}

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scoped_folder: contextvars.ContextVar[TemporaryFolder | None] = contextvars.ContextVar(
    "scratch", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyweir-"))
    return sc.getCheckpointDir()


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, invalidating any DataFrames that still read it.

    Scratch data written outside a scope is retained until the application ends.
    """
    with TemporaryFolder(spark, get_checkpoint_dir(spark)) as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for scratch data."""
    return f"{(_scoped_folder.get() or _get_application_folder(spark)).path}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage.

    The result is written as Parquet, so that downstream queries benefit from column pruning and are planned
    with accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and collect aggregate metrics, which must be bounded in size, in the same pass."""
    observation = Observation()
    materialized = materialize(
        df.observe(
            observation, *(column.alias(name) for name, column in aggregates.items())
        )
    )
    return materialized, observation.get


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryFolder(spark, checkpoint_dir)
    return _application_folders[cache_key]
