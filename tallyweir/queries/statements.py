"""Audits of the archived statements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, struct, to_json, when

from tallyweir.operators import accounts, bank_balances, statement_audits
from tallyweir.operators.accounts import resolve_accounts
from tallyweir.operators.frames import union_all
from tallyweir.operators.sheets import find_headers
from tallyweir.operators.skew import lookup_join
from tallyweir.plans.importing import UNKNOWN_ACCOUNT
from tallyweir.profiles import RECORDS_LAYOUT, BankProfile, filter_by_layout
from tallyweir.sources.tables import InputTables
from tallyweir.storage.scratch import materialize
from tallyweir.storage.workspace import Workspace, problems


def account_resolve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each statement's ledger account, and quarantine statements with an unmatched account name."""
    tables = InputTables(spark, sf_dir)
    resolved_df = resolve_accounts(
        tables["statement_files"].select("source_file", "account_name"),
        tables["accounts"],
    )
    unresolved_df = resolved_df.filter("account_id is null")
    errors_df = problems(
        unresolved_df,
        "statement",
        "source_file",
        lit(UNKNOWN_ACCOUNT),
        col("account_name"),
    )
    Workspace.fresh(spark, "account_resolve").quarantine(errors_df)
    return resolved_df


def suggest_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest the closest accounts for each unmatched name, and quarantine rejected files with the suggestions."""
    tables = InputTables(spark, sf_dir)
    key_by_table = {
        "workbooks": "path",
        "statement_files": "source_file",
        "csv_files": "path",
    }
    files_df = union_all(
        tables[table].select(col(key).alias("file"), "account_name")
        for table, key in key_by_table.items()
    )
    names_df = files_df.dropna().groupBy("account_name").agg(count("*").alias("files"))
    unresolved_df = materialize(
        resolve_accounts(names_df, tables["accounts"])
        .filter("account_id is null")
        .select(names_df.columns)
    )
    suggestions_df = materialize(
        accounts.suggest_accounts(unresolved_df, tables["accounts"])
    )
    detail = to_json(struct("account_name", col("account_names").alias("nearest")))
    errors_df = problems(
        lookup_join(files_df, suggestions_df, ["account_name"], "inner"),
        "statement",
        "file",
        lit(UNKNOWN_ACCOUNT),
        detail,
    )
    Workspace.fresh(spark, "suggest_accounts").quarantine(errors_df)
    return suggestions_df


def reconcile_bank_balances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each statement's daily balances with the ledger's, and quarantine statements that can't be checked."""
    tables = InputTables(spark, sf_dir)
    profiles = filter_by_layout(tables.profiles, RECORDS_LAYOUT)
    rows_df = tables["sheet_rows"]
    headers_df = materialize(
        find_headers(
            resolve_accounts(tables["statement_files"], tables["accounts"]),
            rows_df,
            profiles,
        )
    )
    records_df = statement_audits.read_records_with_balance(
        headers_df.filter("account_id is not null"), rows_df, profiles
    )
    daily_balances_df = bank_balances.extract_statement_balances(records_df)
    unchecked_df = headers_df.join(
        daily_balances_df.select("source_file").distinct(), "source_file", "left_anti"
    )
    reason = when(isnull("account_id"), UNKNOWN_ACCOUNT).otherwise("no_dated_balance")
    Workspace.fresh(spark, "reconcile_bank_balances").quarantine(
        problems(unchecked_df, "statement", "source_file", reason)
    )
    return bank_balances.compare_with_ledger(
        daily_balances_df, tables["ledger_entries"]
    )


def balance_breaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find records whose amount doesn't match the change in the statement's running balance."""
    return statement_audits.balance_breaks(
        *_load_record_sheets(InputTables(spark, sf_dir))
    )


def statement_continuity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each statement opens with the closing balance of the account's previous statement."""
    tables = InputTables(spark, sf_dir)
    resolved_df = resolve_accounts(tables["statement_files"], tables["accounts"])
    return statement_audits.check_balance_continuity(
        *_load_record_sheets(tables), resolved_df
    )


def lost_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find transactions that conversion drops because an extra row shifted them into a detail row position."""
    return statement_audits.find_lost_records(
        *_load_record_sheets(InputTables(spark, sf_dir))
    )


def cell_parse_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find date and amount cells that conversion can't parse, or parses at the wrong scale."""
    return statement_audits.find_invalid_cells(
        *_load_record_sheets(InputTables(spark, sf_dir))
    )


def record_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record with its counterparty detail lines, which conversion discards."""
    return statement_audits.extract_record_details(
        *_load_record_sheets(InputTables(spark, sf_dir))
    )


def repeated_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate statements archived under different file names, which name-based deduplication misses."""
    tables = InputTables(spark, sf_dir)
    return statement_audits.find_duplicate_statements(
        tables["statement_files"], tables["sheet_rows"]
    )


def _load_record_sheets(
    tables: InputTables,
) -> tuple[DataFrame, DataFrame, list[BankProfile]]:
    """Load the headers, sheet rows and profiles for the record-layout banks."""
    profiles = filter_by_layout(tables.profiles, RECORDS_LAYOUT)
    rows_df = tables["sheet_rows"]
    return (
        materialize(find_headers(tables["statement_files"], rows_df, profiles)),
        rows_df,
        profiles,
    )
