"""Parquet tables with atomic writes.

Each write goes to a new numbered subdirectory, a *commit*, which becomes visible once Spark writes its ``_SUCCESS``
marker. A table consists of its latest snapshot and subsequent commits, excluding those superseded by compaction.
Files are never overwritten or deleted, so a failed job leaves the table unchanged. Concurrent writers are not
supported.
"""

import itertools
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from tallyweir.storage import folders

APPEND, SNAPSHOT = "append", "snapshot"
# A compacted commit takes its inputs' kind plus this suffix. Its label is the first commit number it covers.
COMPACTED_SUFFIX = "-merged"


class Commit(NamedTuple):
    """A single write to a table. Commit directory names sort in write order."""

    number: str
    kind: str
    label: str
    attempt: str

    @property
    def folder(self) -> str:
        return "commit=" + ".".join(self)


class StoredTable:
    """A table that supports appends and full replacement.

    Without a ``schema``, the schema is inferred from the data files and the table can't be read before its first write.
    Compaction is tiered: every ``MERGE_AFTER`` appends are compacted into one commit, and likewise at each higher
    tier, so the number of commits to read grows logarithmically with the number of appends.
    """

    MERGE_AFTER = 16

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.partition_by = partition_by
        self._known_finished: set[Commit] = set()

    def read(self) -> DataFrame:
        """Return a point-in-time view of the table, unaffected by later writes."""
        return self._scan(self.live_commits()).drop("commit")

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append rows and return them read back from storage.

        A non-empty ``label`` is an idempotency key: if it is already committed, return that commit's rows instead.
        """
        commits = self._commits()
        if existing := [
            commit
            for commit in commits
            if label and commit.label == label and self._finished(commit)
        ]:
            return self._read_back(existing[0], rows.schema)
        self._merge_latest(self._live(commits))
        return self._read_back(self._write(rows, APPEND, label), rows.schema)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write the rows as a new snapshot and return them read back from storage. They may derive from this table."""
        return self._read_back(self._write(rows, SNAPSHOT, ""), rows.schema)

    def compact(self) -> None:
        """Compact the table into a single commit of well-sized files."""
        self.replace(self._merged(self.live_commits()))

    def live_commits(self) -> list[Commit]:
        """Return the commits that make up the table, oldest first. A retention policy may clean up the others."""
        return self._live(self._commits())

    def _live(self, commits: list[Commit]) -> list[Commit]:
        live, compacted_from = [], None
        for commit in reversed(commits):
            if (
                compacted_from is None or commit.number < compacted_from
            ) and self._finished(commit):
                live.append(commit)
                if commit.kind == SNAPSHOT:
                    break
                if commit.kind.endswith(COMPACTED_SUFFIX):
                    compacted_from = commit.label
        return live[::-1]

    def _merge_latest(self, live: list[Commit]) -> None:
        while live and live[-1].kind.startswith(APPEND):
            tier = list(
                itertools.takewhile(
                    lambda commit: commit.kind == live[-1].kind, reversed(live)
                )
            )[::-1]
            if len(tier) < self.MERGE_AFTER:
                break
            live[-len(tier) :] = [
                self._write(
                    self._merged(tier),
                    tier[0].kind + COMPACTED_SUFFIX,
                    _first_commit_number(tier[0]),
                )
            ]

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        """Combine the rows of several commits for compaction, rebalanced to produce well-sized files."""
        return self._scan(commits).drop("commit").hint("rebalance")

    def _commits(self) -> list[Commit]:
        names = folders.list_child_names(self.spark, self.root)
        return [
            Commit(*name.removeprefix("commit=").split("."))
            for name in names
            if name.startswith("commit=")
        ]

    def _finished(self, commit: Commit) -> bool:
        if commit not in self._known_finished and folders.exists(
            self.spark, f"{self.root}/{commit.folder}/_SUCCESS"
        ):
            self._known_finished.add(commit)
        return commit in self._known_finished

    def _write(self, rows: DataFrame, kind: str, label: str) -> Commit:
        if "." in label or "/" in label:
            raise ValueError(f"a label holds neither dots nor slashes: {label!r}")
        next_number = (
            max((int(commit.number) for commit in self._commits()), default=0) + 1
        )
        commit = Commit(f"{next_number:010d}", kind, label, uuid.uuid4().hex[:8])
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*self.partition_by).parquet(f"{self.root}/{commit.folder}")
        self._known_finished.add(commit)
        return commit

    def _read_back(self, commit: Commit, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.root}/{commit.folder}")
            .select(*schema.names)
        )

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the given commits, exposing each commit's name as the ``commit`` partition column."""
        reader = (
            self.spark.read.schema(f"{self.schema}, commit string")
            if self.schema
            else self.spark.read
        )
        if commits:
            return reader.option("basePath", self.root).parquet(
                *(f"{self.root}/{c.folder}" for c in commits)
            )
        if not self.schema:
            raise FileNotFoundError(f"nothing has been written to {self.root}")
        return reader.parquet()


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key. Upserts write only changed rows, and reads return the latest.

    The latest row is the one with the highest ``version`` column values; by default, the last write wins.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        version: Sequence[str] = ("commit",),
    ):
        super().__init__(spark, root, schema)
        self.key = key
        self.version = version

    def read(self) -> DataFrame:
        return self._newest(self.live_commits())

    def upsert(self, rows: DataFrame) -> None:
        """Idempotently insert or update rows. The input must contain at most one row per key."""
        self.append(rows)

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        return self._newest(commits)

    def _newest(self, commits: Sequence[Commit]) -> DataFrame:
        rows = self._scan(commits)
        columns = [name for name in rows.columns if name != "commit"]
        if len(commits) > 1:
            values = struct(*(name for name in columns if name not in self.key))
            latest = rows.groupBy(*self.key).agg(
                max_by(values, struct(*self.version)).alias("newest")
            )
            rows = latest.select(*self.key, "newest.*")
        return rows.select(*columns)


def _first_commit_number(commit: Commit) -> str:
    return commit.label if commit.kind.endswith(COMPACTED_SUFFIX) else commit.number
