"""Test the side outputs that jobs write: quarantine records and reports."""

import collections
import json

import pytest

from tallyweir.queries.catalog import all_queries
from tests import awkward, plain
from tests.support import to_multiset, read_records


@pytest.fixture
def run(spark, awkward_dir, made_workspaces):
    """Provide a function that runs a query by name and returns its rows and workspace."""
    return lambda name: (
        all_queries()[name](spark, awkward_dir).collect(),
        made_workspaces[-1],
    )


def get_quarantine_reasons(workspace, kind: str) -> collections.Counter:
    return to_multiset(
        workspace.quarantined().filter(f"kind = '{kind}'").select("item", "reason")
    )


def unopened(*paths: str) -> collections.Counter:
    return to_multiset(
        (path, awkward.inbox()[path][0])
        for path in (f"inbox/{path}.xlsx" for path in paths)
    )


LOCKED_WORKBOOKS = ("kavira/locked", "orbela/locked", "unknown/locked")
CORRUPT_WORKBOOKS = ("kavira/empty", "kavira/zip", "kavira/cut", "kavira/torn")


@pytest.mark.parametrize(
    "name, paths",
    [
        ("workbook_validation", (*LOCKED_WORKBOOKS, *CORRUPT_WORKBOOKS, "kavira/html")),
        ("encrypted_workbook_cells", (*LOCKED_WORKBOOKS, "kavira/torn")),
        (
            "stream_import_statements",
            ("kavira/locked", *CORRUPT_WORKBOOKS, "kavira/html"),
        ),
        ("stream_convert_workbooks", ("kavira/locked", *CORRUPT_WORKBOOKS)),
        ("import_statements", ("kavira/locked", *CORRUPT_WORKBOOKS)),
    ],
)
def test_unreadable_workbooks_are_quarantined(run, name, paths):
    assert get_quarantine_reasons(run(name)[1], "workbook") == unopened(*paths)


def test_decoding_without_passwords_quarantines_encrypted_and_invalid_workbooks(run):
    quarantined_paths = {
        path for path, _ in get_quarantine_reasons(run("workbook_cells")[1], "workbook")
    }
    assert quarantined_paths == {
        path for path, (status, _) in awkward.inbox().items() if status != "plain"
    }


@pytest.mark.parametrize("name", ["stream_import_csv"])
def test_rejected_csv_files_are_quarantined(run, awkward_dir, name):
    reference = plain.ReferenceLedger(awkward_dir)
    expected = []
    for file in reference["csv_files"]:
        if plain.parse_csv_records(file["content"]) is None:
            expected.append((file["path"], "missing_columns"))
        elif name == "stream_import_csv" and reference.account_of(file) is None:
            expected.append((file["path"], "unknown_account"))
    assert (
        get_quarantine_reasons(run(name)[1], "statement")
        == to_multiset(expected)
        != to_multiset([])
    )


@pytest.mark.parametrize("name", ["sync_ledger_from_pages", "stream_page_mirror"])
def test_pages_with_invalid_json_are_quarantined(run, awkward_dir, name):
    expected = []
    for page in read_records(awkward_dir, "api_pages"):
        try:
            json.loads(page["body"] or "")
        except ValueError:
            expected += [(str(page["page_id"]), "invalid_json")] * (
                page["endpoint"] == "transactions"
            )
    assert (
        get_quarantine_reasons(run(name)[1], "page")
        == to_multiset(expected)
        != to_multiset([])
    )


def test_unknown_accounts_are_quarantined_with_suggested_names(run):
    rows, workspace = run("account_resolve")
    expected = to_multiset(
        (row.source_file, "unknown_account") for row in rows if row.account_id is None
    )
    assert get_quarantine_reasons(workspace, "statement") == expected != to_multiset([])
    rows, workspace = run("suggest_accounts")
    details = to_multiset(
        json.loads(record.detail).values()
        for record in workspace.quarantined().collect()
    )
    assert details == {
        (row.account_name, tuple(row.account_names)): row.files for row in rows
    }
    assert set(details) == {("Savings ", ("Savings",)), ("Nobody", ())}


def test_statements_that_cannot_be_reconciled_are_quarantined(run, awkward_dir):
    reference, (rows, workspace) = plain.ReferenceLedger(awkward_dir), run(
        "reconcile_bank_balances"
    )
    checked_files = {row.source_file for row in rows}
    assert get_quarantine_reasons(workspace, "statement") == to_multiset(
        (
            file["source_file"],
            "no_dated_balance" if reference.account_of(file) else "unknown_account",
        )
        for file in reference["statement_files"]
        if file["bank"] in awkward.HEADERS_BY_BANK
        and file["source_file"] not in checked_files
    )


def test_categorize_report_matches_result_counts(run):
    rows, workspace = run("categorize_imported_entries")
    counts = to_multiset((row.outcome, row.category) for row in rows)
    assert {
        (row.outcome, row.category): row.entries
        for row in workspace.report("categorize").collect()
    } == counts
    assert "missing_category" in dict(counts.keys())


def test_resumed_conversion_report_counts_both_runs(run):
    rows, workspace = run("resume_conversion")
    counts = to_multiset((row.path.split("/")[1], row.status) for row in rows)
    expected = [
        (bank, *(counts[bank, status] for status in ("converted", "skipped", "failed")))
        for bank in awkward.HEADERS_BY_BANK
    ]
    assert to_multiset(workspace.report("conversion_summary")) == to_multiset(expected)
