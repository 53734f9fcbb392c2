"""Report edge cases with hand-computed expected results. All names and API pages are synthetic."""

import datetime

import pytest

from tallyweir.queries.catalog import all_queries
from tallyweir.sources import workbooks
from tests import awkward
from tests.support import NOON, to_multiset, day, write_tables
from tests.workbook_maker import build_text_workbook


@pytest.fixture
def result_of(spark, tmp_path):
    return lambda name, **tables: to_multiset(
        all_queries()[name](spark, write_tables(tmp_path, **tables))
    )


def build_statement_tables(**statements: list[tuple]) -> dict:
    """Build input tables for one account's statements, each a list of (day offset, debit, balance) records."""
    rows = [(name, 0, awkward.HEADERS_BY_BANK["kavira"], []) for name in statements]
    for name, records in statements.items():
        for idx, (offset, debit, balance) in enumerate(records):
            date = "soon" if offset is None else str(day(offset))
            rows.append(
                (
                    name,
                    1 + 2 * idx,
                    ["", date, "Shop", "", f"{debit}.00", balance and f"{balance}.00"],
                    [],
                )
            )
    return {
        "statement_files": [(name, "kavira", "Savings") for name in statements],
        "sheet_rows": rows * 2,
        "bank_profiles": awkward.profiles(),
        "accounts": [("a0", "Savings", 0)],
    }


def test_balance_breaks_skips_comparisons_with_unparseable_balance(result_of):
    tables = build_statement_tables(
        one=[
            (0, 5, 100),
            (1, 10, 90),
            (None, 10, 81),
            (3, 1, None),
            (4, 1, 50),
            (5, 1, 49),
        ]
    )
    assert result_of("balance_breaks", **tables) == to_multiset(
        [("one", 5, 90, -10, 81, 1)]
    )


def test_matching_balance_is_continuous_despite_overlapping_dates(result_of):
    tables = build_statement_tables(
        a=[(0, 5, 95), (9, 5, 90)],
        b=[(9, 10, 80)],
        c=[(9, 1, 70)],
        d=[(10, 1, 60)],
        e=[(None, 1, 59)],
    )
    assert result_of("statement_continuity", **tables) == to_multiset(
        [
            ("a", "a0", day(0), day(9), 100, 90, None, "first"),
            ("b", "a0", day(9), day(9), 90, 80, "a", "continuous"),
            ("c", "a0", day(9), day(9), 71, 70, "b", "overlap"),
            ("d", "a0", day(10), day(10), 61, 60, "c", "gap"),
        ]
    )


def test_reconciliation_sums_ledger_from_each_statement_start_date(result_of):
    tables = build_statement_tables(
        a=[(1, 5, 95), (1, 5, 90), (70, 10, 80), (71, 1, 79)], b=[(71, 1, 79)]
    )
    entries = [
        (0, -700),
        (1, -1000),
        (40, -300),
        (70, -1000),
        (70, None),
        (71, -100),
        (72, -900),
    ]
    ledger = [
        (str(idx), "a0", day(offset), "Shop", cents)
        for idx, (offset, cents) in enumerate(entries)
    ]
    assert result_of(
        "reconcile_bank_balances", **tables, ledger_entries=ledger
    ) == to_multiset(
        [
            ("a", day(1), "a0", 9000, 9000, 0, 0),
            ("a", day(70), "a0", 8000, 7700, -300, -300),
            ("a", day(71), "a0", 7900, 7600, -300, 0),
            ("b", day(71), "a0", 7900, 7900, 0, 0),
        ]
    )


def test_coverage_gap_requires_28_uncovered_days(result_of):
    spans = [(0, 100), (1, 2), (50, 51), (128, 130), (159, 159)]
    rows = [
        (import_id, row_idx, "a0", str(day(offset)), "1")
        for import_id, span in enumerate(spans)
        for row_idx, offset in enumerate(span)
    ]
    rows.append((9, 0, "a0", str(day(140)), "0"))
    assert result_of("coverage_gaps", import_rows=rows) == to_multiset(
        [("a0", day(131), day(158), 28)]
    )


def test_misfiled_import_requires_two_matches_and_a_majority_of_rows(result_of):
    imports = {1: "AABX", 2: "ABXY", 3: "A", 4: "ASX"}
    rows = [
        (import_id, row_idx, "a0", str(day(0)), "1", name)
        for import_id, names in imports.items()
        for row_idx, name in enumerate(names)
    ]
    ledger = [(name, "a1", day(0), name, -100) for name in "ABS"] + [
        ("shared", "a2", day(0), "S", 100)
    ]
    assert result_of(
        "misfiled_imports", import_rows=rows, ledger_entries=ledger
    ) == to_multiset([(1, "a0", "a1", 3, 2)])


def test_recurring_payment_requires_three_consecutive_months(result_of):
    dates = [
        "2024-11-30",
        "2024-12-01",
        "2024-12-31",
        "2025-01-01",
        "2025-03-01",
        "2025-04-30",
    ]
    payments = [
        (name, datetime.date.fromisoformat(date))
        for name in ("Rent", " ")
        for date in dates
    ]
    ledger = [
        (str(idx), "a0", date, name, -5) for idx, (name, date) in enumerate(payments)
    ]
    ledger.append(("other amount", "a0", datetime.date(2025, 2, 1), "Rent", 5))
    assert result_of("recurring_payments", ledger_entries=ledger) == to_multiset(
        [("a0", "RENT", -5, "2024-11", "2025-01", 3, 4)]
    )


def test_suggest_accounts_applies_similarity_threshold_and_top_five_limit(result_of):
    names = ["abcdx", "abcdxy", " ABCDE", "ab", None, *["pqrs "] * 7]
    accounts = [(f"a{position}", name, position) for position, name in enumerate(names)]
    files = [
        (str(idx), "kavira", name)
        for idx, name in enumerate(["abcde", "abcde", "ab ", "pqrs", "AB", None])
    ]
    assert result_of(
        "suggest_accounts", accounts=accounts, statement_files=files
    ) == to_multiset(
        [
            ("abcde", 2, ["a2", "a0"], [" ABCDE", "abcdx"]),
            ("ab ", 1, [], []),
            ("pqrs", 1, ["a5", "a6", "a7", "a8", "a9"], ["pqrs "] * 5),
        ]
    )


DUPLICATE_KEYS_JSON = """{"data": 1, "note": {"x": 1, "x": 2},
    "pagination": {"total_pages": 9, "total_pages": 1, "total_count": 1},
    "data": [{"id": "old", "id": "t", "name": "Tea", "date": "2025-04-01", "signed_amount_cents": -5}]}"""


@pytest.mark.parametrize(
    "name, expected",
    [
        (
            "sync_ledger_from_pages",
            [("t", "a0", day(0), "Tea", -5, None, None, None, "inserted")],
        ),
        ("stream_page_mirror", [("t", 0, "a0", day(0), "Tea", -5, None)]),
    ],
)
def test_json_parsing_accepts_duplicate_keys_and_rejects_trailing_text(
    result_of, name, expected
):
    trailing_text_bodies = [
        f'[{{"id": "x", "name": "X"}}]{suffix}'
        for suffix in (',"end of body"', ',"end of body"]', " junk")
    ]
    bodies = [
        DUPLICATE_KEYS_JSON,
        *trailing_text_bodies,
        DUPLICATE_KEYS_JSON.replace('"t"', '"x"') + "]",
        DUPLICATE_KEYS_JSON.replace('"t"', "'x'"),
    ]
    responses = [
        (endpoint, body)
        for body in bodies
        for endpoint in ("transactions", "accounts", "categories")
    ]
    pages = [
        (page_id, 0, endpoint, "a0", 1, NOON, body)
        for page_id, (endpoint, body) in enumerate(responses)
    ]
    assert result_of(name, api_pages=pages) == to_multiset(expected)


def test_sheet_exceeding_row_buffer_is_fully_decoded(result_of, monkeypatch):
    monkeypatch.setattr(workbooks, "_HELD_ROWS", 2)
    files = [
        (str(row_count), None, NOON, build_text_workbook([["x"]] * row_count))
        for row_count in (2, 3)
    ]
    expected = [
        (str(row_count), row_idx, 0, "s", "x")
        for row_count in (2, 3)
        for row_idx in range(row_count)
    ]
    assert result_of("workbook_cells", workbooks=files) == to_multiset(expected)
