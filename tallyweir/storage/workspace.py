"""The workspace directory, which holds the ledger and all related job state."""

import logging
import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyweir.operators.frames import union_all
from tallyweir.storage import folders
from tallyweir.storage.ledger import Ledger
from tallyweir.storage.scratch import get_checkpoint_dir
from tallyweir.storage.staging import StagingTable
from tallyweir.storage.tables import KeyedTable, StoredTable

log = logging.getLogger(__name__)

IMPORTS_SCHEMA = "import_id bigint, source string, status string, created bigint"
QUARANTINE_SCHEMA = (
    "kind string, item string, row_idx bigint, reason string, detail string"
)
TRANSACTIONS_SCHEMA = (
    "source_file string, row_idx bigint, bank string, date date, date_raw string, amount decimal(18,2), "
    "name string, currency string"
)


def problems(
    df: DataFrame,
    kind: str,
    item_col: str,
    reason: Column,
    detail: Column | None = None,
    row_idx: Column | None = None,
) -> DataFrame:
    """Map rows to the quarantine schema. ``kind`` is the type of item in ``item_col``, such as a file or a page."""
    null = lit(None)
    return df.select(
        lit(kind).alias("kind"),
        col(item_col).cast("string").alias("item"),
        (null if row_idx is None else row_idx).cast("long").alias("row_idx"),
        reason.alias("reason"),
        (null if detail is None else detail).cast("string").alias("detail"),
    )


class Workspace:
    """Provides access to all persisted job state. The object is stateless, so a restart just reopens the directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = folders.qualify_path(spark, root)
        self.ledger = Ledger(spark, self.path("ledger"))
        self.staging = StagingTable(spark, self.path("staging"))
        self.imports = self.keyed_table("imports", IMPORTS_SCHEMA, key=["import_id"])
        self.date_formats = self.keyed_table(
            "date_formats", "import_id bigint, date_format string", key=["import_id"]
        )
        self.transactions = self.table("transactions", TRANSACTIONS_SCHEMA)
        self._quarantine = self.table("quarantine", QUARANTINE_SCHEMA)
        self._one_quarantine_writer = threading.Lock()

    @classmethod
    def fresh(
        cls, spark: SparkSession, job_name: str, opening_ledger: str | None = None
    ) -> "Workspace":
        """Create a workspace in the checkpoint directory, seeding its ledger from ``opening_ledger`` if given."""
        workspace = cls(
            spark,
            f"{get_checkpoint_dir(spark)}/tallyweir-{job_name}-{uuid.uuid4().hex[:12]}",
        )
        if opening_ledger:
            workspace.ledger.adopt(opening_ledger)
        log.info("%s keeps its results in %s", job_name, workspace.root)
        return workspace

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the workspace root."""
        return f"{self.root}/{name}"

    def table(self, name: str, schema: str | None = None) -> StoredTable:
        """Return the named workspace table."""
        return StoredTable(self.spark, self.path(name), schema)

    def keyed_table(
        self,
        name: str,
        schema: str,
        key: Sequence[str],
        version: Sequence[str] = ("commit",),
    ) -> KeyedTable:
        """Return the named workspace table with upsert support."""
        return KeyedTable(self.spark, self.path(name), schema, key, version)

    def write_report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version of a report and return it read back from storage."""
        return self.table(f"reports/{name}").replace(df)

    def report(self, name: str) -> DataFrame:
        """Read the latest version of a report."""
        return self.table(f"reports/{name}").read()

    def quarantine(self, *error_dfs: DataFrame) -> None:
        """Append error records built by ``problems`` to the quarantine table and log their count."""
        observation = Observation()
        errors = (
            union_all(error_dfs)
            .hint("rebalance")
            .observe(observation, F.count("*").alias("problems"))
        )
        with self._one_quarantine_writer:
            self._quarantine.append(errors)
        if count := observation.get["problems"]:
            log.warning("%d problem(s) listed in %s", count, self._quarantine.root)

    def quarantined(self) -> DataFrame:
        """Return all quarantined records, deduplicated across runs."""
        return self._quarantine.read().distinct()

    def compact(self) -> None:
        """Compact the ledger, staging, transactions and quarantine tables into one commit each."""
        for table in (self.ledger, self.staging, self.transactions, self._quarantine):
            table.compact()
