"""Queries that convert uploaded workbooks and archived sheets to the standard transaction schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tallyweir.operators import inbox, sheets
from tallyweir.plans import conversion
from tallyweir.plans.conversion import CONVERTED, ResultsFolder
from tallyweir.profiles import (
    MAPPED_LAYOUT,
    RECORDS_LAYOUT,
    BankProfile,
    filter_by_layout,
)
from tallyweir.sources import workbooks
from tallyweir.sources.decryption import is_encrypted
from tallyweir.sources.tables import InputTables
from tallyweir.storage.workspace import Workspace

MAIN_BANK = "kavira"


def get_main_bank_profiles(tables: InputTables) -> list[BankProfile]:
    """Return the profile, if any, of the bank that most statements come from."""
    return [profile for profile in tables.profiles if profile.bank == MAIN_BANK]


def statement_file_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the planned conversion action for each inbox file, based only on file paths."""
    tables = InputTables(spark, sf_dir)
    return inbox.plan_conversion(
        tables["workbooks"], tables["csv_files"], tables.profiles
    )


def workbook_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each uploaded file opens, using its bank's password if needed, and quarantine failures."""
    tables = InputTables(spark, sf_dir)
    workspace = Workspace.fresh(spark, "workbook_validation")
    validated_df = workbooks.check_workbooks(
        inbox.with_bank(tables.spread("workbooks")), tables.profiles
    )
    validated_df = workspace.write_report("validation", validated_df)
    workspace.quarantine(workbooks.unopened(validated_df))
    return validated_df.select("path", "status", "size_bytes", "filled_rows")


def workbook_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cells of each unencrypted workbook's first sheet, and quarantine files that were not decoded."""
    decoded = workbooks.open_workbooks(
        inbox.with_bank(InputTables(spark, sf_dir).spread("workbooks"))
    )
    Workspace.fresh(spark, "workbook_cells").quarantine(
        workbooks.unopened(decoded.files)
    )
    return workbooks.explode_sheet_cells(decoded.rows)


def encrypted_workbook_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decrypt workbooks with their bank's password, return each first sheet's cells, and quarantine failures."""
    tables = InputTables(spark, sf_dir)
    encrypted_df = inbox.with_bank(tables.spread("workbooks")).filter(is_encrypted())
    decoded = workbooks.open_workbooks(encrypted_df, tables.profiles)
    Workspace.fresh(spark, "encrypted_workbook_cells").quarantine(
        workbooks.unopened(decoded.files)
    )
    return workbooks.explode_sheet_cells(decoded.rows)


def convert_statement_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the main bank's inbox to one CSV file per new statement, and read the written lines back."""
    tables = InputTables(spark, sf_dir)
    workspace = Workspace.fresh(spark, "convert_statement_folder")
    outcomes = _convert_inbox(tables, get_main_bank_profiles(tables), workspace)
    lines = ResultsFolder(workspace.root).lines(
        outcomes.filter(col("status") == CONVERTED).select("output_path")
    )
    return _with_decimal_amount(lines)


def conversion_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert every bank's inbox, regardless of layout, and count the converted, skipped and failed files."""
    tables = InputTables(spark, sf_dir)
    workspace = Workspace.fresh(spark, "conversion_summary")
    _convert_inbox(tables, tables.profiles, workspace)
    return workspace.report("conversion_summary")


def resume_conversion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the earlier uploads of record-layout banks, resume over all uploads, and return per-file totals."""
    tables = InputTables(spark, sf_dir)
    workspace = Workspace.fresh(spark, "resume_conversion")
    profiles = filter_by_layout(tables.profiles, RECORDS_LAYOUT)
    files = tables["workbooks"]
    midpoint = files.selectExpr(
        "min(arrived_at) + (max(arrived_at) - min(arrived_at)) / 2"
    )
    first_batch = inbox.filter_statement_files(
        files.filter(col("arrived_at") <= midpoint.scalar()), profiles
    )
    conversion.convert_pending(
        first_batch,
        profiles,
        ResultsFolder(workspace.root),
        workspace,
        tables["csv_files"],
    ).store()
    outcomes = _convert_inbox(tables, profiles, Workspace(spark, workspace.root))

    converted_df = outcomes.filter(col("status") == CONVERTED)
    lines = _with_decimal_amount(
        ResultsFolder(workspace.root).lines(converted_df.select("output_path"))
    )
    totals = (
        lines.unionByName(converted_df.select("output_path"), allowMissingColumns=True)
        .groupBy("output_path")
        .agg(
            count("line_no").alias("records"),
            zeroifnull(F.sum("amount")).alias("net_amount"),
        )
    )
    net_amount = col("net_amount").try_cast("decimal(18,2)")
    return outcomes.join(totals, "output_path", "left").select(
        "path", "output_path", "status", "records", net_amount
    )


def stale_conversions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether the existing CSV file of each skipped statement still matches the statement's transactions."""
    tables = InputTables(spark, sf_dir)
    statements = inbox.filter_statement_files(tables["workbooks"], tables.profiles)
    return conversion.compare_with_converted(
        statements, tables.profiles, tables["csv_files"]
    )


def convert_statement_sheets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the main bank's archived sheets to one CSV file each, and return the lines."""
    tables = InputTables(spark, sf_dir)
    return _with_decimal_amount(
        _convert_archive(
            tables, get_main_bank_profiles(tables), "convert_statement_sheets"
        )
    )


def convert_mapped_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the archived sheets of mapped-layout banks, renaming columns and passing cell text through as is."""
    tables = InputTables(spark, sf_dir)
    return _convert_archive(
        tables,
        filter_by_layout(tables.profiles, MAPPED_LAYOUT),
        "convert_mapped_statements",
    )


def convert_by_bank_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the archived statements of all banks to a single typed transactions table."""
    tables = InputTables(spark, sf_dir)
    workspace = Workspace.fresh(spark, "convert_by_bank_profile")
    return conversion.build_transactions(
        tables["statement_files"], tables["sheet_rows"], tables.profiles, workspace
    )


def header_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record-layout statement's header and any missing expected labels, to detect schema drift."""
    tables = InputTables(spark, sf_dir)
    profiles = filter_by_layout(tables.profiles, RECORDS_LAYOUT)
    headers = sheets.find_headers(
        tables["statement_files"], tables["sheet_rows"], profiles
    )
    missing_keywords = sheets.missing_keywords(profiles).alias("missing_keywords")
    return headers.select(
        "source_file", "header_idx", "found", "labels", missing_keywords
    )


def _convert_inbox(
    tables: InputTables, profiles: list[BankProfile], workspace: Workspace
) -> DataFrame:
    statements = inbox.filter_statement_files(
        tables["workbooks"].select("path", "content"), profiles
    )
    return conversion.convert_workbooks(
        statements,
        profiles,
        ResultsFolder(workspace.root),
        workspace,
        tables["csv_files"],
    )


def _convert_archive(
    tables: InputTables, profiles: list[BankProfile], job_name: str
) -> DataFrame:
    workspace = Workspace.fresh(tables.spark, job_name)
    return conversion.convert_archive(
        tables["statement_files"], tables["sheet_rows"], profiles, workspace
    )


def _with_decimal_amount(lines: DataFrame) -> DataFrame:
    return lines.withColumn("amount", col("amount").try_cast("decimal(18,2)"))
