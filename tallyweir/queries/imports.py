"""Jobs that import statements and submitted rows into the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, when, zeroifnull

from tallyweir.functions.dates import ISO_FORMAT, format_month
from tallyweir.functions.money import cents_to_amount
from tallyweir.functions.text import null_to_empty
from tallyweir.operators import dedup
from tallyweir.operators.inbox import filter_statement_files
from tallyweir.operators.pruning import prune_entries_by_rows
from tallyweir.operators.rules import Rulebook
from tallyweir.plans import exports, withdrawal
from tallyweir.plans.conversion import ResultsFolder
from tallyweir.plans.importing import Importer, ImportRun, ImportMode
from tallyweir.profiles import RECORDS_LAYOUT, filter_by_layout
from tallyweir.queries.conversion import get_main_bank_profiles
from tallyweir.sources.tables import InputTables
from tallyweir.storage.scratch import materialize
from tallyweir.storage.workspace import Workspace

# Supported date formats for submitted imports. If several match equally well, the first one listed is used.
DATE_FORMATS = (
    ISO_FORMAT,
    "dd/MM/yyyy",
    "MM/dd/yyyy",
    "d MMM yyyy",
    "yyyy-MM-dd HH:mm:ss",
)

_ENTRY_COLUMNS = ("id", "account_id", "date", "name", "signed_amount_cents")


def import_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the main bank's inbox, insert new transactions, and categorize them with the built-in rules."""
    inserted_df = _import_inbox(
        InputTables(spark, sf_dir), "import_statements", ImportMode.PUBLISH
    ).booked
    return inserted_df.selectExpr(
        "source as path", "row_idx as line_no", *_ENTRY_COLUMNS, "category_id"
    )


def dry_run_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the first new and duplicate lines of each statement in the main bank's inbox, as a dry run."""
    rows_df = _import_inbox(
        InputTables(spark, sf_dir), "dry_run_preview", ImportMode.DRY_RUN
    ).rows
    return (
        dedup.build_import_preview(rows_df)
        .drop("import_id")
        .withColumnsRenamed({"source": "path", "row_idx": "line_no"})
    )


def dedup_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the main bank's inbox for review, and count each statement's new, duplicate and categorized lines."""
    statements_df = _import_inbox(
        InputTables(spark, sf_dir), "dedup_summary", ImportMode.STAGE
    ).statements
    return statements_df.withColumnRenamed("source", "path")


def import_sheet_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the ledger from the record-layout banks' archived sheets, categorized by the user's rules."""
    tables = InputTables(spark, sf_dir)
    importer = Importer(
        tables.workspace("import_sheet_archive"), rules=tables.rules_with_ids()
    )
    profiles = filter_by_layout(tables.profiles, RECORDS_LAYOUT)
    run = importer.import_sheets(
        tables["statement_files"], tables["sheet_rows"], profiles, tables["accounts"]
    )
    return run.booked.selectExpr(
        "source as source_file", "row_idx", *_ENTRY_COLUMNS, "category", "category_id"
    )


def import_converted_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import the converted CSV files in path order, and report each file's outcome."""
    tables = InputTables(spark, sf_dir)
    importer = Importer(tables.workspace("import_converted_csv"))
    outcomes_df = importer.import_documents(
        tables.spread("csv_files"), tables["accounts"]
    ).statements
    return outcomes_df.withColumnsRenamed({"source": "path", "new": "created"}).drop(
        "categorized", "missing_categories"
    )


def import_dry_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the first rows that each import would insert or skip, without modifying the ledger."""
    return dedup.build_import_preview(
        build_labelled_rows(InputTables(spark, sf_dir))
    ).drop("source")


def stage_imports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label import rows as new, duplicate or rejected, and stage them for review without publishing."""
    tables = InputTables(spark, sf_dir)
    importer = Importer(tables.workspace("stage_imports"), ImportMode.STAGE)
    staged_df = importer.import_rows(
        dedup.validate_import_rows(tables["import_rows"])
    ).rows
    amount = cents_to_amount(col("signed_cents")).alias("amount")
    return staged_df.select(
        "import_id", "row_idx", "account_id", "date", amount, "name", "status", "reason"
    )


def publish_staged_imports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the submitted imports, then publish them so that each transaction is inserted once."""
    tables = InputTables(spark, sf_dir)
    importer = Importer(tables.workspace("publish_staged_imports"), ImportMode.STAGE)
    importer.import_rows(dedup.validate_import_rows(tables["import_rows"]))
    return importer.publish_staged().booked.select(
        "import_id", "row_idx", *_ENTRY_COLUMNS, "amount_cents"
    )


def resume_publishing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the earlier imports, simulate a restart with all imports, and aggregate by account and month."""
    tables = InputTables(spark, sf_dir)
    initial_workspace = tables.workspace("resume_publishing")
    rows_df = tables["import_rows"]
    first_batch_df = rows_df.filter(
        col("import_id") <= rows_df.agg(avg("import_id")).scalar()
    )
    Importer(initial_workspace).import_rows(dedup.validate_import_rows(first_batch_df))
    resumed_workspace = Workspace(spark, initial_workspace.root)
    Importer(resumed_workspace).import_rows(dedup.validate_import_rows(rows_df))
    return (
        resumed_workspace.ledger.read()
        .groupBy("account_id", null_to_empty(format_month("date")).alias("month"))
        .agg(
            count("*").alias("entries"),
            count_distinct("id").alias("distinct_ids"),
            count("row_idx").alias("added"),
            zeroifnull(F.sum("signed_amount_cents")).alias("net_cents"),
        )
    )


def import_by_date_format(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each submitted import using the date format that parses the most of its rows."""
    tables = InputTables(spark, sf_dir)
    run = Importer(tables.workspace("import_by_date_format")).import_by_date_format(
        tables["import_rows"], DATE_FORMATS
    )
    status = (
        when(col("status") == dedup.NEW, "booked")
        .otherwise(col("status"))
        .alias("status")
    )
    return run.rows.select(
        "import_id",
        "row_idx",
        "account_id",
        "date_format",
        "date",
        "signed_cents",
        status,
    )


def withdraw_imports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete the entries of withdrawn imports, and insert the rows other imports skipped as their duplicates."""
    tables = InputTables(spark, sf_dir)
    validated_df = materialize(dedup.validate_import_rows(tables["import_rows"]))
    return withdrawal.withdraw_imports(
        tables.workspace("withdraw_imports"), tables["import_withdrawals"], validated_df
    )


def import_csv_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each import's new rows as the three-column CSV document that a ledger service accepts."""
    export_dir = Workspace.fresh(spark, "import_csv_export").path("export")
    return exports.assemble_documents(
        exports.export_imports(
            build_labelled_rows(InputTables(spark, sf_dir)), export_dir
        )
    )


def build_labelled_rows(tables: InputTables) -> DataFrame:
    """Validate and label import rows, comparing each import with the ledger but not with other imports."""
    validated_df = materialize(dedup.validate_import_rows(tables["import_rows"]))
    return dedup.label_rows(
        validated_df, prune_entries_by_rows(tables["ledger_entries"], validated_df)
    )


def _import_inbox(tables: InputTables, job_name: str, mode: ImportMode) -> ImportRun:
    workspace = tables.workspace(job_name)
    profiles = get_main_bank_profiles(tables)
    statements_df = filter_statement_files(tables["workbooks"], profiles)
    results_folder = ResultsFolder(workspace.root)
    importer = Importer(workspace, mode, Rulebook().with_ids(tables["categories"]))
    return importer.import_workbooks(
        statements_df, profiles, tables["accounts"], results_folder, tables["csv_files"]
    )
