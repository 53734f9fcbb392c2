"""Tests for reading individual workbooks: cell types, encryption schemes and corrupt files."""

import random

import pytest
from pyspark.sql.functions import col, lit

from tallyweir.profiles import BankProfile
from tallyweir.sources import envelope
from tallyweir.sources.workbooks import check_workbooks, open_workbooks
from tallyweir.sources.xlsx import iter_first_sheet_rows
from tests.support import get_final_plan, create_df
from tests.workbook_maker import (
    build_compound_file,
    encrypt_workbook,
    build_xlsx_package,
    build_text_workbook,
)

# Dummy password used only in tests.
PASSWORD = "made-up secret"
PROFILES = [BankProfile("bank", password=PASSWORD)]


def files(spark, content_by_path: dict):
    return create_df(
        spark, list(content_by_path.items()), "path string, content binary"
    ).withColumn("bank", lit("bank"))


@pytest.mark.parametrize(
    "cell, value, kind",
    [
        ('<c t="s"><v>0</v></c>', "rich text", "s"),
        (
            '<c t="inlineStr"><is><t> a_x000D_b_x005F_x000D_</t></is></c>',
            " a\rb_x000D_",
            "s",
        ),
        ('<c t="str"><f>A1</f><v>result</v></c>', "result", "s"),
        ('<c t="e"><v>#REF!</v></c>', "#REF!", "s"),
        ("<c><v>1.10E+3</v></c>", "1.10E+3", "n"),
        ('<c s="3"><v>45749</v></c>', "45749", "n"),
        ('<c s="4"><v>0.5</v></c>', "0.5", "n"),
        ('<c s="1"><v>45749.99</v></c>', "2025-04-02", "d"),
        ('<c s="2"><v>59</v></c>', "1900-02-28", "d"),
        ('<c s="2"><v>61</v></c>', "1900-03-01", "d"),
        ('<c s="1"><v>1e9</v></c>', "1e9", "n"),
        ('<c t="d"><v>2025-04-02T10:00:00</v></c>', "2025-04-02", "d"),
    ],
)
def test_parses_cell_types(cell, value, kind):
    shared_strings = (
        "<si><r><t>rich </t></r><r><t>text</t></r><rPh><t>reading aid</t></rPh></si>"
    )
    assert list(
        iter_first_sheet_rows(build_xlsx_package(f"<row>{cell}</row>", shared_strings))
    ) == [(0, [value], [kind])]


def test_sparse_sheet_preserves_row_and_column_indices():
    sheet_data = '<row r="3"><c r="AA3"><v>1</v></c><c><v>2</v></c></row><row><c s="1"/></row><row><c/><c><v>3</v></c></row>'
    rows = [
        (row_idx, cells)
        for row_idx, cells, _ in iter_first_sheet_rows(build_xlsx_package(sheet_data))
    ]
    assert rows == [(2, [None] * 26 + ["1", "2"]), (4, [None, "3"])]


def test_supports_1904_date_system():
    content = build_xlsx_package(
        '<row><c s="1"><v>1</v></c></row>', properties='<workbookPr date1904="1"/>'
    )
    assert list(iter_first_sheet_rows(content)) == [(0, ["1904-01-02"], ["d"])]


def test_each_encryption_scheme_decrypts_to_original_rows(spark):
    rng = random.Random(0)
    grid = [[rng.randbytes(40).hex()] for _ in range(2000)]
    content = build_text_workbook(grid)
    schemes = [("SHA512", 256), ("SHA384", 192), ("SHA256", 128), ("SHA1", 256)]
    encrypted_files = {
        name: encrypt_workbook(spark, content, PASSWORD, name, key_bits)
        for name, key_bits in schemes
    }
    opened = open_workbooks(files(spark, encrypted_files), PROFILES)
    for name in encrypted_files:
        rows_df = opened.rows.filter(col("source_file") == name).orderBy("row_idx")
        assert [row.cells for row in rows_df.collect()] == grid


def test_reads_compound_file_with_difat_sector():
    streams = {"small": b"abc", "large": random.Random(0).randbytes(8_000_000)}
    assert envelope._read_streams(build_compound_file(streams), set(streams)) == streams


def test_missing_file_is_unreadable(spark, tmp_path):
    files_df = create_df(
        spark,
        [("gone", "bank", f"{tmp_path}/gone")],
        "path string, bank string, location string",
    )
    assert check_workbooks(files_df, PROFILES).first().status == "unreadable"


def test_corrupt_files_do_not_fail_the_job(spark):
    # These files are corrupted on purpose.
    rng = random.Random(0)
    valid_content = build_text_workbook([["a"], ["b"]])
    corrupt_files = {
        "broken last row": build_xlsx_package("<row><c><v>1</v></c></row><row>"),
        "old format": build_compound_file({"Workbook": b"cells"}),
    }
    for name, content in (
        ("plain", valid_content),
        ("locked", encrypt_workbook(spark, valid_content, PASSWORD)),
    ):
        corrupt_files |= {
            f"{name} cut {size}": content[:size]
            for size in range(0, len(content) - 30, 97)
        }
        for attempt in range(300):
            offset = rng.randrange(len(content))
            corrupt_files[f"{name} flipped {attempt}"] = (
                content[:offset] + rng.randbytes(1) + content[offset + 1 :]
            )
    results = check_workbooks(files(spark, corrupt_files), PROFILES).collect()
    assert len(results) == len(corrupt_files)
    assert {row.status for row in results if "flipped" not in row.path} == {
        "unreadable"
    }
    assert {(row.filled_rows, row.reason is None) for row in results} == {
        (2, True),
        (None, False),
    }


def test_password_does_not_leak_into_plans_repr_or_results(spark):
    result_df = check_workbooks(
        files(
            spark,
            {"a": encrypt_workbook(spark, build_text_workbook([["a"]]), PASSWORD)},
        ),
        PROFILES,
    )
    output = (
        get_final_plan(result_df)
        + result_df._jdf.queryExecution().toString()
        + repr(PROFILES)
        + str(result_df.collect())
    )
    assert "decrypted" in output
    assert PASSWORD not in output
