"""Hadoop FileSystem helpers that use Spark's configuration. They handle metadata only, not table data."""

import uuid

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically on every executor."""
    filesystem, hadoop_path = _located(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = _located(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    filesystem, hadoop_path = _located(spark, path)
    return (
        filesystem.exists(hadoop_path)
        and filesystem.getFileStatus(hadoop_path).isFile()
    )


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's children, or an empty list if it does not exist."""
    filesystem, hadoop_path = _located(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    # Fetch the paths as a single string, since each Py4J call is a round trip to the JVM.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        filesystem.listStatus(hadoop_path)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(paths)
        .mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a new file. Fails if the file already exists."""
    filesystem, hadoop_path = _located(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a file written by ``write_text_file``, or ``None`` if it does not exist."""
    filesystem, hadoop_path = _located(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class TemporaryFolder:
    """A randomly named temporary directory, deleted when its ``with`` block exits or the JVM shuts down."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/tallyweir-scratch-{uuid.uuid4().hex}"
        self._system, self._made = _located(spark, self.path)
        self._system.mkdirs(self._made)
        self._system.deleteOnExit(self._made)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *_) -> None:
        self._system.delete(self._made, True)
        self._system.cancelDeleteOnExit(self._made)
