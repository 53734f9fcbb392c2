"""Streaming ingestion of statements and import rows.

Input may arrive months late, so these queries use no watermark. The stored tables serve as state: the ledger
is used to detect duplicates, and the staging table to detect redelivered rows.
"""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    shiftright,
    to_date,
    when,
)

from tallyweir.functions.paths import is_inbox_statement
from tallyweir.operators.dedup import (
    REJECTION_REASONS,
    validate_import_rows,
    validate_rows,
    label_rows,
)
from tallyweir.operators.frames import spread
from tallyweir.operators.inbox import filter_statement_files, with_in_table_flag
from tallyweir.operators.rules import Rulebook
from tallyweir.operators.sheets import to_transactions
from tallyweir.plans.conversion import read_sheets
from tallyweir.plans.importing import (
    Importer,
    exclude_withdrawn,
    build_pending_imports,
    with_categories,
)
from tallyweir.profiles import BankProfile
from tallyweir.sources.files import list_files
from tallyweir.sources.workbooks import (
    open_selected_workbooks,
    open_workbooks,
    unopened,
)
from tallyweir.storage import folders
from tallyweir.storage.scratch import materialize, materialize_with_metrics
from tallyweir.storage.tables import KeyedTable
from tallyweir.storage.workspace import Workspace
from tallyweir.streaming.runner import StreamJob

_MANIFEST_SCHEMA = "path string, location string"
_IMPORTABLE_VERDICT = "importable"


@dataclasses.dataclass(frozen=True)
class InboxStreamSource:
    """A streaming source of the statement workbooks that arrive in ``<root>/inbox/<bank>/``.

    Spark's file source skips empty files and names that begin with an underscore. Instead, ``poll`` lists the
    directories as the batch jobs do and appends new files to a manifest in the workspace, which the stream reads.
    """

    root: str
    profiles: Sequence[BankProfile]
    workspace: Workspace
    account_name: str | None = None

    def poll(self) -> None:
        """Append newly arrived files to the manifest. A running stream picks them up in its next micro-batch."""
        spark = self.workspace.spark
        manifest_path = self.workspace.path("manifest")
        inbox_dirs = [f"inbox/{profile.bank}" for profile in self.profiles]
        files = list_files(spark, self.root, inbox_dirs).filter(
            is_inbox_statement("path")
        )
        if folders.exists(spark, manifest_path):
            files = files.join(
                spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest_path),
                "location",
                "left_anti",
            )
            if files.isEmpty():
                return
        files.hint("rebalance").write.mode("append").parquet(manifest_path)

    def stream(self) -> DataFrame:
        """Poll once, then return a streaming DataFrame of the files in the manifest."""
        self.poll()
        reader = self.workspace.spark.readStream.schema(_MANIFEST_SCHEMA).option(
            "maxFileAge", "36500d"
        )
        manifest = reader.parquet(self.workspace.path("manifest"))
        return manifest.withColumn(
            "account_name", lit(self.account_name).cast("string")
        )


def convert_workbooks(
    workbooks: DataFrame,
    profiles: Sequence[BankProfile],
    workspace: Workspace,
    converted: DataFrame | None = None,
) -> StreamJob:
    """Append records from incoming statements to the transactions table, skipping statements already ``converted``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        unconverted = with_in_table_flag(batch_df, converted).filter("not in_table")
        pending, metrics = materialize_with_metrics(unconverted, count=count("*"))
        parsed = open_selected_workbooks(batch_df, pending, metrics["count"], profiles)
        lines, header_errors = read_sheets(
            parsed.statements, parsed.rows, profiles, redelivered=False
        )
        workspace.quarantine(unopened(parsed.files), header_errors)
        workspace.transactions.append(to_transactions(lines), label=f"batch-{batch_id}")

    return StreamJob(
        workspace,
        "convert_workbooks",
        filter_statement_files(workbooks, profiles),
        process_batch,
    )


def import_workbooks(
    workbooks: DataFrame,
    profiles: Sequence[BankProfile],
    accounts: DataFrame,
    workspace: Workspace,
    rules: Rulebook | None = None,
) -> StreamJob:
    """Import incoming Excel statements. Rows are deduplicated against the ledger, so replays add no entries."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        parsed = open_workbooks(spread(batch_df), profiles)
        workspace.quarantine(unopened(parsed.files))
        importer = Importer(workspace, rules=rules)
        importer.import_sheets(
            parsed.statements, parsed.rows, profiles, accounts, redelivered=False
        )

    return StreamJob(
        workspace,
        "import_workbooks",
        filter_statement_files(workbooks, profiles),
        process_batch,
    )


def import_documents(
    csv_files: DataFrame,
    accounts: DataFrame,
    workspace: Workspace,
    rules: Rulebook | None = None,
) -> StreamJob:
    """Import incoming CSV files. Rows are deduplicated against the ledger, so replays add no entries."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        Importer(workspace, rules=rules).import_documents(spread(batch_df), accounts)

    return StreamJob(workspace, "import_documents", csv_files, process_batch)


def stage_rows(import_rows: DataFrame, workspace: Workspace) -> StreamJob:
    """Label incoming rows and append them to staging exactly once, even if they are redelivered."""
    row_key = ["import_id", "row_idx"]

    def process_batch(batch_df: DataFrame, _: int) -> None:
        incoming = exclude_withdrawn(validate_import_rows(batch_df), workspace)
        new_rows, id_range = materialize_with_metrics(
            incoming, lowest=F.min("import_id"), highest=F.max("import_id")
        )
        if id_range["lowest"] is None:
            return
        if workspace.staging.live_commits():
            staged_keys = workspace.staging.read(
                id_range["lowest"], id_range["highest"]
            ).select(*row_key)
            new_rows = materialize(new_rows.join(staged_keys, row_key, "left_anti"))
        # Upsert the import status first. Otherwise a failure between the two writes would leave it unset permanently.
        workspace.imports.upsert(build_pending_imports(new_rows))
        workspace.staging.extend(
            with_categories(
                label_rows(new_rows, workspace.ledger.around(new_rows)), rules=None
            )
        )

    return StreamJob(workspace, "stage_rows", import_rows, process_batch)


def track_quality(import_rows: DataFrame, workspace: Workspace) -> StreamJob:
    """Record the rows received each day and their validation results. See ``get_daily_quality_metrics``.

    Each row sets one bit in its import's bitmap. A redelivered row sets the same bit, so it is counted once however
    late it arrives, and the state is up to 64 times smaller than a list of row keys.
    """
    verdict = coalesce("reason", lit(_IMPORTABLE_VERDICT)).alias("verdict")
    bitmaps = (
        validate_rows(import_rows)
        .groupBy(
            to_date("received_at").alias("day"),
            verdict,
            "import_id",
            shiftright("row_idx", 6).alias("word"),
        )
        .agg(bit_or(expr("shiftleft(1L, int(row_idx & 63))")).alias("bits"))
    )
    table = _get_arrivals_table(workspace)
    return StreamJob(
        workspace,
        "track_quality",
        bitmaps,
        lambda batch_df, _: table.upsert(batch_df),
        "update",
    )


def get_daily_quality_metrics(workspace: Workspace) -> DataFrame:
    """Return daily counts of received rows, rejected rows by reason, and importable rows."""
    row_count = bit_count("bits")
    verdict_counts = (
        F.sum(when(col("verdict") == verdict, row_count).otherwise(0)).alias(verdict)
        for verdict in (*REJECTION_REASONS, _IMPORTABLE_VERDICT)
    )
    return (
        _get_arrivals_table(workspace)
        .read()
        .groupBy("day")
        .agg(F.sum(row_count).alias("received"), *verdict_counts)
    )


def _get_arrivals_table(workspace: Workspace) -> KeyedTable:
    schema = "day date, verdict string, import_id bigint, word bigint, bits bigint"
    return workspace.keyed_table(
        "arrivals", schema, key=["day", "verdict", "import_id", "word"]
    )
