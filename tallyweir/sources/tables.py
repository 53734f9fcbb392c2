"""Readers for the input tables, stored in one folder as ``<name>.parquet`` files or subfolders."""

import functools

from pyspark.sql import DataFrame, SparkSession

from tallyweir.operators.frames import collect_config_table, spread
from tallyweir.operators.rules import Rulebook
from tallyweir.profiles import BankProfile
from tallyweir.schemas import INPUT_SCHEMAS
from tallyweir.storage import folders
from tallyweir.storage.workspace import Workspace

# Large enough to keep a cluster busy, small enough to process a backlog in checkpointed micro-batches.
DEFAULT_BATCH_BYTES = 256 << 30


class InputTables:
    """Reads the input tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return a table's storage path."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    def spread(self, name: str) -> DataFrame:
        """Read a table partitioned across all cores, even if it is small, for expensive per-row processing."""
        return spread(self[name])

    def stream(self, name: str, batch_bytes: int = DEFAULT_BATCH_BYTES) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name]).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # By default, Spark ignores files more than a week older than the newest one.
        reader = reader.option("maxFileAge", "36500d")
        if folders.is_file(self.spark, self.path(name)):
            # The file source requires a folder or a glob, so use a glob that matches only this file.
            return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
        return reader.parquet(self.path(name))

    @functools.cached_property
    def profiles(self) -> list[BankProfile]:
        """The bank profiles."""
        rows = collect_config_table(self["bank_profiles"], "bank profiles")
        return [BankProfile.from_record(row.asDict(recursive=True)) for row in rows]

    def rules(self) -> Rulebook:
        """Load the user's category rules."""
        return Rulebook.from_table(self["category_rules"])

    def rules_with_ids(self) -> Rulebook:
        """Load the user's category rules, resolved to the ledger's category IDs."""
        return self.rules().with_ids(self["categories"])

    def workspace(self, job_name: str) -> Workspace:
        """Create a workspace whose ledger is initialized from ``ledger_entries``."""
        return Workspace.fresh(self.spark, job_name, self.path("ledger_entries"))
