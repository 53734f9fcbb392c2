"""Streaming jobs, each run until all available data in its input table has been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyweir.operators.dedup import DEDUP_KEY, NEW, get_keyed_entries
from tallyweir.profiles import RECORDS_LAYOUT, filter_by_layout
from tallyweir.sources.tables import InputTables
from tallyweir.storage.workspace import Workspace
from tallyweir.streaming import intake, views


def stream_convert_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert record-layout statements as they arrive, and return the stored transactions."""
    tables = InputTables(spark, sf_dir)
    workspace = Workspace.fresh(spark, "stream_convert_workbooks")
    profiles = filter_by_layout(tables.profiles, RECORDS_LAYOUT)
    intake.convert_workbooks(
        tables.stream("workbooks"), profiles, workspace, tables["csv_files"]
    ).catch_up()
    return (
        workspace.transactions.read()
        .withColumnRenamed("source_file", "path")
        .drop("bank", "currency")
    )


def stream_import_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert, deduplicate, categorize and book Excel statements as they arrive, and return the booked keys."""
    tables = InputTables(spark, sf_dir)
    workspace = tables.workspace("stream_import_statements")
    profiles = filter_by_layout(tables.profiles, RECORDS_LAYOUT)
    workbook_stream = tables.stream("workbooks")
    intake.import_workbooks(
        workbook_stream,
        profiles,
        tables["accounts"],
        workspace,
        tables.rules_with_ids(),
    ).catch_up()
    return read_booked_keys(workspace)


def stream_import_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import converted CSV files as they arrive, and return the booked keys."""
    tables = InputTables(spark, sf_dir)
    workspace = tables.workspace("stream_import_csv")
    intake.import_documents(
        tables.stream("csv_files"), tables["accounts"], workspace
    ).catch_up()
    return read_booked_keys(workspace).drop("category_id")


def stream_stage_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate and stage import rows as they arrive, and return those not yet in the ledger."""
    tables = InputTables(spark, sf_dir)
    workspace = tables.workspace("stream_stage_rows")
    intake.stage_rows(tables.stream("import_rows"), workspace).catch_up()
    new_rows = workspace.staging.read().filter(col("status") == NEW)
    return new_rows.select(
        "import_id", "row_idx", "account_id", "date", "signed_cents", "name"
    )


def stream_intake_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track daily counts of importable rows and of rejected rows by reason."""
    workspace = Workspace.fresh(spark, "stream_intake_quality")
    intake.track_quality(
        InputTables(spark, sf_dir).stream("import_rows"), workspace
    ).catch_up()
    return intake.get_daily_quality_metrics(workspace)


def stream_category_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify entries as they are booked, and maintain monthly totals per account and category."""
    tables = InputTables(spark, sf_dir)
    workspace = Workspace.fresh(spark, "stream_category_totals")
    views.update_category_totals(
        tables.stream("ledger_entries"), tables.rules(), workspace
    ).catch_up()
    return views.category_totals(workspace).read()


def stream_ledger_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each entry's category and deletion state from an out-of-order change stream."""
    tables = InputTables(spark, sf_dir)
    workspace = tables.workspace("stream_ledger_changes")
    views.update_entry_states(tables.stream("ledger_changes"), workspace).catch_up()
    return views.entry_states(workspace)


def stream_page_mirror(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a mirror of the remote ledger from a stream of JSON pages."""
    workspace = Workspace.fresh(spark, "stream_page_mirror")
    views.update_mirror(
        InputTables(spark, sf_dir).stream("api_pages"), workspace
    ).catch_up()
    return views.mirror(workspace).read().drop("amount_cents", "fetched_at", "item_idx")


def read_booked_keys(workspace: Workspace) -> DataFrame:
    """Return the dedup keys that statement files added to the ledger, with their source file and entry count."""
    booked_entries = get_keyed_entries(
        workspace.ledger.read().filter("source is not null")
    )
    return booked_entries.groupBy(
        *DEDUP_KEY, "category_id", col("source").alias("path")
    ).agg(count("*").alias("entries"))
