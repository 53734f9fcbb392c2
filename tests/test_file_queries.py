"""Test the workbook and CSV queries against a pure-Python reference that processes files sequentially."""

import collections
import functools
import io
import re
import zipfile

import pytest

from tallyweir.operators.rules import BUILTIN_RULES
from tallyweir.queries import conversion, imports, streams
from tests import awkward, plain
from tests.support import to_multiset, read_records


@functools.cache
def read_sheet_cells(spark, folder: str) -> dict[str, dict]:
    """Return the cells of each readable workbook. The first tests verify this output; the rest rely on it."""
    validation_rows = conversion.workbook_validation(spark, folder).collect()
    sheets = {
        file.path: {}
        for file in validation_rows
        if file.status in ("plain", "decrypted")
    }
    for query in (conversion.workbook_cells, conversion.encrypted_workbook_cells):
        for cell in query(spark, folder).collect():
            sheets[cell.path][cell.row_idx, cell.col_idx] = (cell.value, cell.kind)
    return sheets


@pytest.fixture
def books(tables_dir) -> plain.ReferenceLedger:
    return plain.ReferenceLedger(tables_dir)


@pytest.fixture
def statements(spark, books) -> list[dict]:
    """Return the listed record-layout statements with their parsed ``records`` (``None`` for unreadable files)."""
    sheets = read_sheet_cells(spark, books.folder)
    statement_files = books.listed()
    for file in statement_files:
        file["records"] = (
            plain.parse_sheet_records(sheets[file["path"]], file["profile"])
            if file["path"] in sheets
            else None
        )
    return statement_files


def test_generated_workbook_cells_round_trip(spark, awkward_dir):
    expected = {
        path: {
            (row_idx, col_idx): cell
            for row_idx, values, kinds in rows
            for col_idx, cell in enumerate(zip(values, kinds))
            if cell[0]
        }
        for path, (status, rows) in awkward.inbox().items()
        if status in ("plain", "decrypted")
    }
    assert read_sheet_cells(spark, awkward_dir) == expected

    file_sizes = {
        file["path"]: len(file["content"])
        for file in read_records(awkward_dir, "workbooks")
    }
    assert to_multiset(
        conversion.workbook_validation(spark, awkward_dir)
    ) == to_multiset(
        (
            path,
            status,
            file_sizes[path],
            (
                len({row_idx for row_idx, _ in expected[path]})
                if path in expected
                else None
            ),
        )
        for path, (status, _) in awkward.inbox().items()
    )
    decrypted_paths = {
        cell.path
        for cell in conversion.encrypted_workbook_cells(spark, awkward_dir).collect()
    }
    assert decrypted_paths == {
        path for path, (status, _) in awkward.inbox().items() if status == "decrypted"
    }


def test_valid_sample_workbooks_decode_all_numeric_cells(spark, sample_dir):
    sheets = read_sheet_cells(spark, sample_dir)
    for file in read_records(sample_dir, "workbooks"):
        if zipfile.is_zipfile(io.BytesIO(file["content"])):
            archive = zipfile.ZipFile(io.BytesIO(file["content"]))
            sheet_xml = "".join(
                archive.read(name).decode()
                for name in archive.namelist()
                if "worksheets/" in name
            )
            assert (file["path"] in sheets) == bool(sheet_xml)
            numeric_count = sum(
                kind != "s" for _, kind in sheets.get(file["path"], {}).values()
            )
            assert numeric_count == len(
                re.findall(r'<c r="\w+"(?: s="\d+")?><v>', sheet_xml)
            )


def test_convert_statement_folder(spark, books, statements):
    expected = [
        (
            file["output_path"],
            line_no,
            str(record.date or record.date_raw),
            plain.amount(record.cents),
            record.name,
        )
        + ("IDR", "", "", "Kavira", "")
        for file in statements
        if file["profile"]["bank"] == "kavira"
        and file["output_path"] not in books.converted
        for line_no, record in enumerate(file["records"] or [], start=1)
    ]
    assert expected
    assert to_multiset(
        conversion.convert_statement_folder(spark, books.folder)
    ) == to_multiset(expected)


def test_resume_conversion(spark, books, statements):
    def get_expected_outcome(file: dict) -> tuple:
        if file["output_path"] in books.converted:
            return "skipped", None, None
        if file["records"] is None:
            return "failed", None, None
        return (
            "converted",
            len(file["records"]),
            plain.amount(sum(record.cents for record in file["records"])),
        )

    expected = [
        (file["path"], file["output_path"], *get_expected_outcome(file))
        for file in statements
    ]
    assert to_multiset(
        conversion.resume_conversion(spark, books.folder)
    ) == to_multiset(expected)


def test_conversion_summary(spark, books):
    counts_by_bank = collections.defaultdict(lambda: [0, 0, 0])
    for file in books.listed(layout=None):
        is_readable = file["path"] in read_sheet_cells(spark, books.folder)
        counts_by_bank[file["profile"]["bank"]][
            1 if file["output_path"] in books.converted else 0 if is_readable else 2
        ] += 1
    assert to_multiset(
        conversion.conversion_summary(spark, books.folder)
    ) == to_multiset((bank, *counts) for bank, counts in counts_by_bank.items())


def test_stream_convert_workbooks(spark, books, statements):
    expected = [
        (
            file["path"],
            record.position,
            record.date,
            record.date_raw,
            plain.amount(record.cents),
            record.name,
        )
        for file in statements
        if file["output_path"] not in books.converted
        for record in file["records"] or []
    ]
    assert to_multiset(
        streams.stream_convert_workbooks(spark, books.folder)
    ) == to_multiset(expected)


def test_stale_conversions(spark, books, statements):
    def count_transaction_keys(
        records: list[plain.StatementRecord],
    ) -> collections.Counter:
        return to_multiset(
            (record.date, record.cents, plain.name_key(record.name))
            for record in records
            if record.date and record.cents
        )

    expected = {}
    for file in statements:
        if file["output_path"] in books.converted and file["records"] is not None:
            workbook_keys = count_transaction_keys(file["records"])
            csv_keys = count_transaction_keys(
                plain.parse_csv_records(
                    books.converted[file["output_path"]], refuse=False
                )
            )
            expected[file["path"]] = (
                (workbook_keys - csv_keys).total(),
                (csv_keys - workbook_keys).total(),
            )
    actual = conversion.stale_conversions(spark, books.folder).collect()
    assert len(actual) == sum(
        file["output_path"] in books.converted for file in books.listed(layout=None)
    )
    assert {
        row.path: (row.missing, row.surplus) for row in actual if row.path in expected
    } == expected
    assert all(
        (row.status in ("current", "unopened")) == (row.missing + row.surplus == 0)
        for row in actual
    )


@pytest.fixture
def imported(books, statements) -> list[tuple]:
    """Return (path, account ID, line-numbered records, new records) for each importable statement of the main bank."""
    outcomes = []
    for file in statements:
        existing_csv, account_id = books.converted.get(
            file["output_path"]
        ), books.account_of(file)
        records = (
            file["records"]
            if existing_csv is None
            else plain.parse_csv_records(existing_csv)
        )
        if file["profile"]["bank"] == "kavira" and account_id and records:
            numbered_records = [
                record._replace(position=line_no)
                for line_no, record in enumerate(records, start=1)
            ]
            outcomes.append(
                (
                    file["path"],
                    account_id,
                    numbered_records,
                    [record for _, record in books.book(account_id, numbered_records)],
                )
            )
    return outcomes


def test_import_statements(spark, books, imported):
    expected = [
        (
            path,
            record.position,
            account_id,
            record.date,
            record.name.strip(),
            record.cents,
            books.category_id(record.name, BUILTIN_RULES),
        )
        for path, account_id, _, new_records in imported
        for record in new_records
    ]
    inserted_df = imports.import_statements(spark, books.folder)
    assert expected
    assert to_multiset(inserted_df.drop("id")) == to_multiset(expected)
    assert len(
        {entry.id for entry in inserted_df.collect()} - books.entry_keys.keys()
    ) == len(expected)


def test_dry_run_preview_and_dedup_summary(spark, books, imported):
    expected_preview, expected_summary = [], []
    for path, _, records, new_records in imported:
        duplicates = [
            record
            for record in records
            if record.date and record.cents and record not in new_records
        ]
        expected_summary.append((path, len(records), len(duplicates), len(new_records)))
        for status, status_records, limit in (
            ("new", new_records, 10),
            ("duplicate", duplicates, 5),
        ):
            expected_preview += [
                (path, record.position, status, len(status_records[limit:]))
                for record in status_records[:limit]
            ]
    preview_df = imports.dry_run_preview(spark, books.folder)
    assert to_multiset(
        preview_df.select("path", "line_no", "status", "not_shown")
    ) == to_multiset(expected_preview)
    summary_df = imports.dedup_summary(spark, books.folder).filter("lines > 0")
    assert to_multiset(
        summary_df.select("path", "lines", "duplicates", "new")
    ) == to_multiset(expected_summary)


def test_stream_import_statements(spark, books, statements):
    rules = [tuple(rule.values()) for rule in books["category_rules"]]
    insert_counts = collections.Counter(
        (*key, books.category_id(record.name, rules), file["path"])
        for file in statements
        if books.account_of(file)
        for key, record in books.book(books.account_of(file), file["records"] or [])
    )
    assert to_multiset(
        streams.stream_import_statements(spark, books.folder)
    ) == to_multiset((*key, n) for key, n in insert_counts.items())


def test_import_converted_csv_batch_and_streaming(spark, books):
    outcomes = []
    insert_counts = collections.Counter()
    for file in sorted(books["csv_files"], key=lambda file: file["path"]):
        records, account_id = plain.parse_csv_records(
            file["content"]
        ), books.account_of(file)
        if records is None or account_id is None:
            status = "missing_columns" if records is None else "unknown_account"
            outcomes.append((file["path"], account_id, status, 0, 0, 0, 0, 0))
            continue
        inserted = books.book(account_id, records)
        insert_counts.update((*key, file["path"]) for key, _ in inserted)
        rejected_count = sum(not (record.date and record.cents) for record in records)
        counts = (
            len(records),
            rejected_count,
            len(records) - rejected_count - len(inserted),
            len(inserted),
        )
        net_cents = sum(record.cents for _, record in inserted)
        outcomes.append(
            (
                file["path"],
                account_id,
                "imported" if inserted else "nothing_new",
                *counts,
                net_cents,
            )
        )
    assert to_multiset(
        imports.import_converted_csv(spark, books.folder)
    ) == to_multiset(outcomes)
    assert to_multiset(streams.stream_import_csv(spark, books.folder)) == to_multiset(
        (*key, n) for key, n in insert_counts.items()
    )
