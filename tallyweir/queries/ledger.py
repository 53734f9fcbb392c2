"""Jobs that maintain and export the stored ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyweir.operators.changes import DELETE, SYNCED_COLUMNS
from tallyweir.operators.dedup import DEDUP_KEY, get_keyed_entries
from tallyweir.plans import exports, maintenance
from tallyweir.sources.tables import InputTables
from tallyweir.storage.workspace import Workspace


def ledger_dedup_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count ledger entries per deduplication key."""
    return (
        get_keyed_entries(InputTables(spark, sf_dir)["ledger_entries"])
        .groupBy(*DEDUP_KEY)
        .agg(count("*").alias("entries"))
    )


def delete_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the change log's deletes, and count deleted and remaining entries per account."""
    tables = InputTables(spark, sf_dir)
    delete_ids_df = (
        tables["ledger_changes"]
        .filter(col("change_type") == DELETE)
        .select(col("entry_id").alias("id"))
    )
    return maintenance.delete_entries(tables.workspace("delete_entries"), delete_ids_df)


def apply_ledger_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the change log's category updates and deletes into the ledger, and return the remaining entries."""
    tables = InputTables(spark, sf_dir)
    merged_df = maintenance.apply_changes(
        tables.workspace("apply_ledger_changes"), tables["ledger_changes"]
    )
    return merged_df.select(
        "id",
        "account_id",
        "date",
        "name",
        "signed_amount_cents",
        "category_id",
        "change_id",
    )


def remove_double_posted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete and return duplicates created by retried or overlapping imports, keeping legitimate repeats."""
    return maintenance.remove_double_posted(
        InputTables(spark, sf_dir).workspace("remove_double_posted")
    )


def sync_ledger_from_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest fetched version of every transaction into the ledger."""
    tables = InputTables(spark, sf_dir)
    synced_df = maintenance.sync_from_pages(
        tables.workspace("sync_ledger_from_pages"), tables["api_pages"]
    )
    return synced_df.select("id", *SYNCED_COLUMNS, "import_id", "action")


def ledger_csv_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the ledger in the standard CSV format, with account and category names, and read it back."""
    tables = InputTables(spark, sf_dir)
    workspace = Workspace.fresh(spark, "ledger_csv_export")
    export_dir = workspace.path("export")
    rejected_df = exports.export_ledger(
        tables["ledger_entries"], tables["accounts"], tables["categories"], export_dir
    )
    workspace.quarantine(rejected_df)
    return exports.read_ledger_export(spark, export_dir)
