"""The ledger table, stored as Parquet with copy-on-write edits."""

import datetime
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, substring_index

from tallyweir.functions.dates import format_month
from tallyweir.operators.frames import union_all
from tallyweir.operators.pruning import prune_entries_by_rows
from tallyweir.schemas import INPUT_SCHEMAS
from tallyweir.storage import folders
from tallyweir.storage.tables import APPEND, SNAPSHOT, Commit, StoredTable

# Imported entries record their source statement and row index for lineage.
LEDGER_SCHEMA = INPUT_SCHEMAS["ledger_entries"] + ", source string, row_idx bigint"

# Kind of commit that replaces earlier data files. The commit's label names the metadata file that lists them.
_EDIT_LABEL = "edit"


class Ledger(StoredTable):
    """Ledger entries, partitioned by month. Each change is one atomic commit."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark, root, f"{LEDGER_SCHEMA}, month string", partition_by=["month"]
        )
        self._notes: dict[str, str] = {}

    def adopt(self, entries_path: str) -> None:
        """Initialize a new ledger from an existing Parquet table, which is read in place and never modified."""
        if self.live_commits() or self._note("_opening") is not None:
            raise ValueError(f"the ledger at {self.root} has been started already")
        folders.write_text_file(
            self.spark,
            f"{self.root}/_opening",
            folders.qualify_path(self.spark, entries_path),
        )

    def read(
        self,
        account_id: str | None = None,
        since: datetime.date | None = None,
        until: datetime.date | None = None,
    ) -> DataFrame:
        """Return the entries, optionally filtered by account and inclusive date range."""
        entries = self._entries()
        if account_id is not None:
            entries = entries.filter(col("account_id") == account_id)
        if since is not None:
            entries = entries.filter(
                (col("date") >= _date_literal(since))
                & (col("month") >= format_month(_date_literal(since)))
            )
        if until is not None:
            entries = entries.filter(
                (col("date") <= _date_literal(until))
                & (col("month") <= format_month(_date_literal(until)))
            )
        return entries.drop("month", "file")

    def located(self) -> DataFrame:
        """Return the entries with a ``file`` column identifying their data file, as required by ``edit``."""
        return self._entries().drop("month")

    def around(self, rows: DataFrame) -> DataFrame:
        """Return the entries pruned to the accounts and months in ``rows``, which should be materialized.

        This keeps the work proportional to the size of the input rather than the size of the ledger.
        """
        return prune_entries_by_rows(self._entries(), rows).drop("month", "file")

    def append(self, entries: DataFrame, label: str = "") -> DataFrame:
        """Append entries without rewriting existing ones, and return them read back from storage."""
        return super().append(_cluster_by_account(_rebalance_by_month(entries)), label)

    def edit(self, deletes: DataFrame, inserts: DataFrame | None = None) -> None:
        """Apply ``deletes``, identified by ``id`` and ``file``, and ``inserts`` in a single commit.

        Only files containing a deleted entry are rewritten, and an empty edit is a no-op. To update an entry,
        delete it and insert its new version. Both arguments are evaluated twice and should be materialized.
        """
        files = sorted(
            file for (file,) in deletes.select("file").dropna().distinct().collect()
        )
        if not files and (inserts is None or inserts.isEmpty()):
            return
        retained = (
            self._entries()
            .filter(_is_in_files(files))
            .drop("file")
            .join(deletes.select("id"), "id", "left_anti")
        )
        rows = (
            retained
            if inserts is None
            else retained.union(_rebalance_by_month(inserts).select(retained.columns))
        )
        label = uuid.uuid4().hex
        folders.write_text_file(
            self.spark, f"{self.root}/_replaced/{label}", json.dumps(files)
        )
        self._write(_cluster_by_account(rows), _EDIT_LABEL, label)

    def replace(self, entries: DataFrame) -> DataFrame:
        """Write a new snapshot of the whole ledger and return it read back from storage."""
        return super().replace(_cluster_by_account(_rebalance_by_month(entries)))

    def compact(self) -> None:
        """Compact the ledger into a few well-sized files. Recommended after many edits."""
        self.replace(self.read())

    def edition(self) -> int:
        """Return a version number that changes whenever existing entries may have been edited, but not on append."""
        return max(
            (
                int(c.number)
                for c in self.live_commits()
                if not c.kind.startswith(APPEND)
            ),
            default=0,
        )

    def _entries(self) -> DataFrame:
        """Return the entries with ``month`` and ``file`` columns. Spark prunes replaced files during file listing."""
        commits = self.live_commits()
        file_path = col("_metadata.file_path")
        opening_path = (
            None if commits and commits[0].kind == SNAPSHOT else self._note("_opening")
        )
        dfs = []
        if opening_path is not None:
            opening_entries = self.spark.read.schema(LEDGER_SCHEMA).parquet(
                opening_path
            )
            dfs.append(
                opening_entries.withColumns(
                    {"month": format_month("date"), "file": file_path}
                )
            )
        if commits or not dfs:
            # Use paths relative to the table root for the ledger's own files, so that the table can be moved.
            dfs.append(
                self._scan(commits)
                .withColumn("file", substring_index(file_path, "/", -3))
                .drop("commit")
            )
        manifests = (
            self._note(f"_replaced/{commit.label}")
            for commit in commits
            if commit.kind == _EDIT_LABEL
        )
        return union_all(dfs).filter(
            ~_is_in_files(
                [file for manifest in manifests for file in json.loads(manifest)]
            )
        )

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        return _cluster_by_account(
            _rebalance_by_month(self._scan(commits).drop("commit"))
        )

    def _note(self, name: str) -> str | None:
        """Return a metadata file's contents, or ``None`` if missing. The files are immutable, so reads are cached."""
        if (
            name not in self._notes
            and (text := folders.read_text_file(self.spark, f"{self.root}/{name}"))
            is not None
        ):
            self._notes[name] = text
        return self._notes.get(name)


def _is_in_files(files: Sequence[str]) -> Column:
    """Build an ``IN`` predicate on ``file``, passed to the JVM as a single SQL string.

    The paths are URL-encoded, so their Python ``repr`` is also a valid SQL string literal.
    """
    return expr(f"""file in ({", ".join(map(repr, files))})""") if files else lit(False)


def _date_literal(day: datetime.date) -> Column:
    return lit(day.isoformat()).cast("date")


def _rebalance_by_month(entries: DataFrame) -> DataFrame:
    """Add ``month`` and rebalance on it, so small imports write few files and large months are split across tasks."""
    return entries.withColumn("month", format_month("date")).hint("rebalance", "month")


def _cluster_by_account(entries: DataFrame) -> DataFrame:
    """Sort within partitions so that a single-account read can skip most of each file."""
    return entries.sortWithinPartitions("month", "account_id", "date")
