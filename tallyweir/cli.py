"""Command-line interface. Run with ``python -m tallyweir``, or pass the same module to ``spark-submit``."""

import argparse
import dataclasses
import json
import logging
import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tallyweir.operators.accounts import suggest_accounts
from tallyweir.operators.dedup import build_import_preview
from tallyweir.operators.frames import create_small_df
from tallyweir.operators.rules import Rulebook
from tallyweir.plans.conversion import FAILED, convert_folder, summarize_conversion
from tallyweir.plans.importing import (
    MISSING_COLUMNS,
    UNKNOWN_ACCOUNT,
    Importer,
    ImportMode,
)
from tallyweir.plans.withdrawal import withdraw_imports
from tallyweir.profiles import DEFAULT_PROFILE, BankProfile
from tallyweir.queries.catalog import all_queries
from tallyweir.session import build_session
from tallyweir.sources.tables import InputTables
from tallyweir.storage import folders
from tallyweir.storage.workspace import Workspace

# Read passwords from the environment, since command-line arguments are visible to other users.
PASSWORD_ENV_VAR = "TALLYWEIR_PASSWORD"
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if any statement failed to convert or import."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyweir").setLevel(logging.INFO)
    return options.command(SparkSession.getActiveSession() or build_session(), options)


def _run_convert(spark: SparkSession, options: argparse.Namespace) -> int:
    workspace = Workspace(spark, options.workspace) if options.workspace else None
    results_df = convert_folder(
        spark,
        options.source,
        options.results,
        profile=_load_profile(options),
        workspace=workspace,
    )
    _show_rows(summarize_conversion(results_df))
    return _report_failures(
        results_df.filter(col("status") == FAILED).select("path", "reason")
    )


def _run_import(spark: SparkSession, options: argparse.Namespace) -> int:
    if not folders.exists(spark, options.source):
        raise SystemExit(f"no such statement or folder: {options.source}")
    tables = InputTables(spark, options.tables)
    rules = None
    if options.categorize:
        rules = (
            tables.rules() if options.categorize == "own" else Rulebook()
        ).with_ids(tables["categories"])
    importer = Importer(Workspace(spark, options.workspace), options.mode, rules)
    run = importer.import_folder(
        options.source,
        options.results,
        options.account,
        tables["accounts"],
        profile=_load_profile(options),
    )
    _show_rows(run.statements.orderBy("source"))
    if options.mode is ImportMode.DRY_RUN:
        _show_rows(
            build_import_preview(run.rows)
            .drop("import_id")
            .orderBy("source", desc("status"), "row_idx")
        )
    rejected_df = run.statements.filter(
        col("status").isin(FAILED, MISSING_COLUMNS, UNKNOWN_ACCOUNT)
    )
    if not rejected_df.filter(col("status") == UNKNOWN_ACCOUNT).isEmpty():
        print(_format_unknown_account_error(options.account, tables["accounts"]))
    return _report_failures(rejected_df.select("source", "status"))


def _format_unknown_account_error(name: str, accounts_df: DataFrame) -> str:
    requested_df = create_small_df(
        accounts_df.sparkSession, [{"account_name": name}], "account_name string"
    )
    if suggestions := suggest_accounts(requested_df, accounts_df).first().account_names:
        return f"No account is named {name!r}. The nearest names are {suggestions}."
    account_names = [
        account.name
        for account in accounts_df.dropna(subset="name")
        .orderBy("position")
        .take(_MAX_DISPLAY_ROWS)
    ]
    return f"No account is named {name!r} or anything like it. The account list begins with {account_names}."


def _run_adopt(spark: SparkSession, options: argparse.Namespace) -> int:
    Workspace(spark, options.workspace).ledger.adopt(options.entries)
    return 0


def _run_publish(spark: SparkSession, options: argparse.Namespace) -> int:
    run = Importer(Workspace(spark, options.workspace)).publish_staged(
        options.import_ids or None
    )
    _show_rows(run.rows.groupBy("status").count())
    return 0


def _run_withdraw(spark: SparkSession, options: argparse.Namespace) -> int:
    requests_df = create_small_df(
        spark,
        [{"import_id": import_id} for import_id in options.import_ids],
        "import_id bigint",
    )
    _show_rows(
        withdraw_imports(Workspace(spark, options.workspace), requests_df)
        .groupBy("import_id", "action")
        .count()
    )
    return 0


def _run_query(spark: SparkSession, options: argparse.Namespace) -> int:
    result_df = all_queries()[options.name](spark, options.tables)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _show_rows(result_df)
    return 0


def _load_profile(options: argparse.Namespace) -> BankProfile:
    profile = (
        BankProfile(**json.loads(Path(options.profile).read_text()))
        if options.profile
        else DEFAULT_PROFILE
    )
    profile = dataclasses.replace(
        profile, date_format=options.date_format or profile.date_format
    )
    return profile.with_password(os.environ.get(PASSWORD_ENV_VAR))


def _show_rows(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=80)


def _report_failures(failures_df: DataFrame) -> int:
    if failures_df.isEmpty():
        return 0
    _show_rows(failures_df)
    return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallyweir",
        description="Bank statements to a deduplicated, categorized ledger.",
    )
    subparsers = parser.add_subparsers(required=True)

    statement_args = argparse.ArgumentParser(add_help=False)
    statement_args.add_argument(
        "source",
        help=f"an .xlsx file or a folder of them; a password goes in {PASSWORD_ENV_VAR}",
    )
    statement_args.add_argument(
        "--results", required=True, help="the folder for the converted CSV files"
    )
    statement_args.add_argument(
        "--profile", help="a JSON file with the fields of a bank profile"
    )
    statement_args.add_argument(
        "--date-format", help="how the statements write dates, such as dd/MM/yyyy"
    )
    workspace_args = argparse.ArgumentParser(add_help=False)
    workspace_args.add_argument(
        "--workspace", required=True, help="the folder that holds the ledger"
    )

    convert_parser = subparsers.add_parser(
        "convert", parents=[statement_args], help="convert statements to CSV"
    )
    convert_parser.add_argument(
        "--workspace", help="the folder for the quarantine and the reports"
    )
    convert_parser.set_defaults(command=_run_convert)

    import_parser = subparsers.add_parser(
        "import",
        parents=[statement_args, workspace_args],
        help="convert statements and book them",
    )
    import_parser.add_argument(
        "--account", required=True, help="the name of the account to book into"
    )
    import_parser.add_argument(
        "--tables",
        required=True,
        help="the folder with accounts, categories and category_rules",
    )
    import_parser.add_argument(
        "--categorize",
        nargs="?",
        const="builtin",
        choices=["builtin", "own"],
        help="which rules to use",
    )
    mode_group = import_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--dry-run",
        dest="mode",
        action="store_const",
        const=ImportMode.DRY_RUN,
        help="only preview",
    )
    mode_group.add_argument(
        "--no-publish",
        dest="mode",
        action="store_const",
        const=ImportMode.STAGE,
        help="only stage",
    )
    import_parser.set_defaults(command=_run_import, mode=ImportMode.PUBLISH)

    adopt_parser = subparsers.add_parser(
        "adopt", parents=[workspace_args], help="start a ledger from an existing table"
    )
    adopt_parser.add_argument(
        "entries", help="a Parquet table of ledger entries, which is left as it is"
    )
    adopt_parser.set_defaults(command=_run_adopt)

    publish_parser = subparsers.add_parser(
        "publish", parents=[workspace_args], help="book staged imports"
    )
    publish_parser.add_argument(
        "import_ids", nargs="*", type=int, help="by default, all that are waiting"
    )
    publish_parser.set_defaults(command=_run_publish)

    withdraw_parser = subparsers.add_parser(
        "withdraw", parents=[workspace_args], help="take imports back"
    )
    withdraw_parser.add_argument("import_ids", nargs="+", type=int)
    withdraw_parser.set_defaults(command=_run_withdraw)

    query_parser = subparsers.add_parser(
        "query", help="run a named job or report over a folder of tables"
    )
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--tables", required=True, help="the folder with the input tables"
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; by default its first rows are shown",
    )
    query_parser.set_defaults(command=_run_query)
    return parser
