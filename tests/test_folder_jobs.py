"""End-to-end tests for converting and importing folders on disk, through the library API and the CLI."""

import dataclasses
import itertools
import json
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, split

from tallyweir import cli
from tallyweir.operators.dedup import validate_import_rows, label_rows
from tallyweir.operators.skew import GROUP_ROWS_SETTING
from tallyweir.plans import conversion, exports
from tallyweir.profiles import (
    CUSTOM_LAYOUT,
    DEFAULT_PROFILE,
    MAPPED_LAYOUT,
    BankProfile,
)
from tallyweir.sources.xlsx import MAX_SHEET_ROWS
from tallyweir.storage.tables import StoredTable
from tests.support import (
    NOON,
    to_multiset,
    day,
    create_df,
    override_spark_conf,
    write_tables,
)
from tests.workbook_maker import encrypt_workbook, build_text_workbook

# The statement and its password are synthetic test data.
PASSWORD = "made-up secret"
HEADER = list(DEFAULT_PROFILE.header_keywords)
STATEMENT_ROWS = [
    ["Some Bank"],
    [],
    HEADER,
    ["1", "01 Apr 2025", "Salary Deposit", "5,000,000.00", "", "10,000,000.00"],
    ["", "", "From: a company"],
    ["2", "05 Apr 2025", "ATM Withdrawal", "", "1,000,000.00", "9,000,000.00"],
    [],
    ["3", "10 Mei 2025", 'Transfer, "rent"', "", "2,000,000.00", "7,000,000.00"],
    ["", "10:00", "To: a landlord"],
    ["4", "11 Apr 2025", "Samsat", "", "1.00"],
]
CSV_HEADER = "date*,amount*,name,currency,category,tags,account,notes\n"
CSV_TEXT = CSV_HEADER + (
    "2025-04-01,5000000.00,Salary Deposit,IDR,,,,\n"
    "2025-04-05,-1000000.00,ATM Withdrawal,IDR,,,,\n"
    '10 Mei 2025,-2000000.00,"Transfer, ""rent""",IDR,,,,\n'
    "2025-04-11,-1.00,Samsat,IDR,,,,\n"
)


def read_text_files(folder: Path) -> dict[str, str]:
    files = (
        path
        for path in folder.rglob("*")
        if path.is_file() and not path.name.startswith(".")
    )
    return {str(path.relative_to(folder)): path.read_bytes().decode() for path in files}


@pytest.fixture
def inbox(tmp_path) -> Path:
    folder = tmp_path / "my inbox"
    folder.mkdir()
    (folder / "_april 100%.xlsx").write_bytes(build_text_workbook(STATEMENT_ROWS))
    return folder


def test_convert_folder_rerun_skips_converted_files(spark, inbox, tmp_path, workspace):
    (inbox / "locked.xlsx").write_bytes(
        encrypt_workbook(spark, build_text_workbook(STATEMENT_ROWS), PASSWORD)
    )
    (inbox / "headless.xlsx").write_bytes(build_text_workbook([["just"], ["text"]]))
    for name in ("empty.xlsx", ".hidden.xlsx", "notes.txt"):
        (inbox / name).touch()
    results_dir = tmp_path / "results"

    def run_conversion() -> dict:
        outcomes_df = conversion.convert_folder(
            spark, str(inbox), str(results_dir), password=PASSWORD, workspace=workspace
        )
        return dict(outcomes_df.select("path", "status").collect())

    readable_files = ["_april 100%.xlsx", "locked.xlsx", "headless.xlsx"]
    assert run_conversion() == dict.fromkeys(readable_files, "converted") | {
        "empty.xlsx": "failed"
    }
    expected_files = {
        "_april 100%_converted.csv": CSV_TEXT,
        "locked_converted.csv": CSV_TEXT,
    }
    assert read_text_files(results_dir) == expected_files | {
        "headless_converted.csv": CSV_HEADER
    }

    (results_dir / "headless_converted.csv").write_text("corrected by hand")
    (inbox / "locked.xlsx").write_bytes(b"would fail if it were opened")
    assert run_conversion() == dict.fromkeys(readable_files, "skipped") | {
        "empty.xlsx": "failed"
    }
    assert read_text_files(results_dir) == expected_files | {
        "headless_converted.csv": "corrected by hand"
    }
    assert to_multiset(workspace.report("conversion_summary")) == to_multiset(
        [("default", 0, 3, 1)]
    )
    quarantined_df = workspace.quarantined().select("item", "reason")
    assert to_multiset(quarantined_df) == to_multiset(
        [("empty.xlsx", "unreadable"), ("headless.xlsx", "no_header")]
    )


@pytest.mark.parametrize("writes", range(4))
def test_retry_after_interrupted_write_preserves_quarantine_and_counts(
    spark, inbox, tmp_path, workspace, monkeypatch, writes
):
    (inbox / "headless.xlsx").write_bytes(build_text_workbook([["just"], ["text"]]))
    (inbox / "old.xlsx").touch()
    (tmp_path / "old_converted.csv").touch()
    remaining_writes = iter(range(writes))
    original_write = StoredTable._write

    def write_or_interrupt(*args):
        if next(remaining_writes, None) is None:
            raise InterruptedError
        return original_write(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_write", write_or_interrupt)
        conversion.convert_folder(spark, str(inbox), str(tmp_path), workspace=workspace)
    conversion.convert_folder(spark, str(inbox), str(tmp_path), workspace=workspace)
    assert to_multiset(workspace.report("conversion_summary")) == to_multiset(
        [("default", 2, 1, 0)]
    )
    assert to_multiset(workspace.quarantined().select("item", "reason")) == to_multiset(
        [("headless.xlsx", "no_header")]
    )


def test_overlong_output_name_keeps_suffix_and_reports_location(spark, inbox, tmp_path):
    (inbox / f"{'long' * 62}.xlsx").write_bytes(build_text_workbook(STATEMENT_ROWS))
    for status in ("converted", "skipped"):
        outcomes = conversion.convert_folder(
            spark, str(inbox), str(tmp_path / "results")
        ).collect()
        assert [outcome.status for outcome in outcomes] == [status] * 2
        files = [Path(outcome.location.removeprefix("file:")) for outcome in outcomes]
        assert all(
            file.name.endswith("_converted.csv") and file.read_text() == CSV_TEXT
            for file in files
        )


def test_mapped_layout_supports_custom_date_format(spark, tmp_path, workspace):
    sheet = [
        ["When", "amount*", "name"],
        ["13/04/2025", "-5", "Tea"],
        ["04/13/2025", "1", "Other"],
    ]
    (tmp_path / "one.xlsx").write_bytes(build_text_workbook(sheet))
    (tmp_path / "bank.json").write_text(
        json.dumps(
            {"bank": "b", "layout": MAPPED_LAYOUT, "column_mapping": {"When": "date*"}}
        )
    )
    input_dir = write_tables(tmp_path / "tables", accounts=[("a0", "Savings", 0)])
    options = [
        f"--results={tmp_path}/results",
        f"--profile={tmp_path}/bank.json",
        f"--workspace={workspace.root}",
    ]
    options += [
        f"--tables={input_dir}",
        "--account=Savings",
        "--date-format=dd/MM/yyyy",
    ]
    assert cli.main(["import", f"{tmp_path}/one.xlsx", *options]) == 0
    assert to_multiset(workspace.ledger.read().select("date", "name")) == to_multiset(
        [(day(12), "Tea")]
    )
    assert (
        "2025-04-13,-5,Tea,,,,,\n04/13/2025,1"
        in read_text_files(tmp_path / "results")["one_converted.csv"]
    )


def test_convert_inboxes_for_multiple_banks(spark, tmp_path, workspace):
    sheets = {
        "default": STATEMENT_ROWS,
        "mapped": [["name"], ["Rent"]],
        "unknown": STATEMENT_ROWS,
    }
    for bank, sheet in sheets.items():
        (tmp_path / "inbox" / bank).mkdir(parents=True)
        (tmp_path / "inbox" / bank / "april.xlsx").write_bytes(
            build_text_workbook(sheet)
        )
    profiles = [
        DEFAULT_PROFILE,
        BankProfile("mapped", MAPPED_LAYOUT),
        BankProfile("absent"),
    ]
    conversion.convert_inboxes(str(tmp_path), profiles, workspace)
    assert read_text_files(tmp_path / "results") == {
        "default/april_converted.csv": CSV_TEXT,
        "mapped/april_converted.csv": CSV_HEADER + ",,Rent,,,,,\n",
    }


def test_missing_folder_returns_empty_result(spark, tmp_path):
    assert conversion.convert_folder(
        spark, str(tmp_path / "absent"), str(tmp_path / "results")
    ).isEmpty()


def test_cli_converts_single_file_with_profile(spark, tmp_path, monkeypatch):
    workbook = build_text_workbook(
        [["When", "Other", "name"], ["1 May", "dropped", "Rent"]]
    )
    (tmp_path / "one.xlsm").write_bytes(encrypt_workbook(spark, workbook, PASSWORD))
    profile = {
        "bank": "b",
        "layout": MAPPED_LAYOUT,
        "column_mapping": {"When": "date*"},
    }
    (tmp_path / "bank.json").write_text(json.dumps(profile))
    monkeypatch.setenv(cli.PASSWORD_ENV_VAR, PASSWORD)
    options = [f"--results={tmp_path}/results", f"--profile={tmp_path}/bank.json"]
    assert cli.main(["convert", f"{tmp_path}/one.xlsm", *options]) == 0
    assert read_text_files(tmp_path / "results") == {
        "one_converted.csv": CSV_HEADER + "1 May,,Rent,,,,,\n"
    }


def test_cli_previews_stages_and_publishes_import(
    spark, inbox, tmp_path, workspace, capsys
):
    input_dir = write_tables(
        tmp_path / "tables",
        accounts=[("a0", "Savings", 0)],
        categories=[(0, "pay", "Salary")],
        ledger_entries=[("old", "a0", day(4), "atm  withdrawal", -1_000_000_00)],
    )
    workspace_arg = f"--workspace={workspace.root}"
    import_args = [
        "import",
        str(inbox),
        workspace_arg,
        f"--results={tmp_path}/results",
        f"--tables={input_dir}",
        "--categorize",
    ]
    assert (
        cli.main(["adopt", f"{input_dir}/ledger_entries.parquet", workspace_arg]) == 0
    )

    paths_before = sorted(tmp_path.rglob("*"))
    assert cli.main([*import_args, "--account=SAVINGS", "--dry-run"]) == 0
    assert sorted(tmp_path.rglob("*")) == paths_before
    assert "Salary Deposit" in capsys.readouterr().out

    assert cli.main([*import_args, "--account=SAVINGS", "--no-publish"]) == 0
    assert workspace.ledger.read().count() == 1
    counts = (4, 1, 1, 2, 4_999_999_00, 1, ["Taxes"])
    assert to_multiset(workspace.report("import")) == to_multiset(
        [("_april 100%.xlsx", "a0", "staged", *counts)]
    )

    assert cli.main(["publish", workspace_arg]) == 0
    entries = [("atm  withdrawal", None), ("Salary Deposit", "pay"), ("Samsat", None)]
    assert to_multiset(
        workspace.ledger.read().select("name", "category_id")
    ) == to_multiset(entries)
    assert to_multiset(workspace.imports.read().drop("import_id")) == to_multiset(
        [("_april 100%.xlsx", "complete", 2)]
    )

    assert cli.main([*import_args, "--account=Saving"]) == 1
    assert "The nearest names are ['Savings']" in capsys.readouterr().out
    expected_quarantine = [
        ("row", 3, "bad_date"),
        ("statement", None, "unknown_account"),
    ]
    assert to_multiset(
        workspace.quarantined().select("kind", "row_idx", "reason")
    ) == to_multiset(expected_quarantine)

    assert (
        cli.main(
            ["withdraw", workspace_arg, str(workspace.imports.read().first().import_id)]
        )
        == 0
    )
    assert to_multiset(
        workspace.ledger.read().select("name", "category_id")
    ) == to_multiset(entries[:1])


def test_cli_runs_query(spark, awkward_dir, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "transfer_pairs",
                f"--tables={awkward_dir}",
                f"--output={tmp_path}/out",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 4


def test_convert_archive_prevents_path_traversal_and_keeps_rows_past_sheet_limit(
    spark, tmp_path, workspace
):
    profile = BankProfile("b", MAPPED_LAYOUT)
    statements_df = create_df(
        spark, [("x/long.xlsx", "b"), ("../../escape.xlsx", "b")], "statement_files"
    )
    cells = {
        0: "name",
        2: "second",
        1: "first",
        MAX_SHEET_ROWS + 2: "last",
        MAX_SHEET_ROWS + 1: "beyond",
    }
    rows_df = create_df(
        spark,
        [("x/long.xlsx", row_idx, [cell], ["s"]) for row_idx, cell in cells.items()],
        "sheet_rows",
    )
    conversion.convert_archive(statements_df, rows_df, [profile], workspace)
    output_files = read_text_files(tmp_path / "workspace" / "results")
    assert (
        output_files.pop("x/long_converted.csv")
        == CSV_HEADER + ",,first,,,,,\n,,second,,,,,\n,,beyond,,,,,\n,,last,,,,,\n"
    )
    assert [(Path(path).name, text) for path, text in output_files.items()] == [
        ("escape_converted.csv", CSV_HEADER)
    ]


def test_bank_profile_supports_custom_transform(spark, workspace):
    def parse_delimited_cell(df):
        parts = split(col("cells")[0], ";")
        return df.select(
            "source_file", "row_idx", parts[0].alias("date"), parts[1].alias("amount")
        )

    profiles = [
        BankProfile("own", CUSTOM_LAYOUT, transform=parse_delimited_cell),
        DEFAULT_PROFILE,
    ]
    statements_df = create_df(
        spark, [("one", "own"), ("two", "default")], "statement_files"
    )
    rows = [("one", 0, ["2025-04-02;-7.5"], ["s"])] * 2 + [
        ("two", 0, HEADER, []),
        ("two", 1, STATEMENT_ROWS[-1], []),
    ]
    conversion.build_transactions(
        statements_df, create_df(spark, rows, "sheet_rows"), profiles, workspace
    )
    assert to_multiset(workspace.transactions.read()) == to_multiset(
        [
            ("one", 0, "own", day(1), "2025-04-02", Decimal("-7.50"), "", ""),
            (
                "two",
                1,
                "default",
                day(10),
                "11 Apr 2025",
                Decimal("-1.00"),
                "Samsat",
                "IDR",
            ),
        ]
    )
    with pytest.raises(ValueError, match="go together"):
        dataclasses.replace(DEFAULT_PROFILE, transform=parse_delimited_cell)


def test_ledger_export_round_trips_special_characters(spark, tmp_path):
    # The names are deliberately made of characters that CSV libraries treat specially.
    special_chars = [
        '"',
        ",",
        "\\",
        "\r",
        "\n",
        " ",
        "\t",
        "#",
        "\0",
        "\N{BYTE ORDER MARK}",
        "a",
    ]
    names = [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product(special_chars, repeat=length)
    ]
    entries_df = create_df(
        spark,
        [("id", "a0", day(0), name, 1) for name in names] + [("undated", "a0")],
        "ledger_entries",
    )
    export_dir = str(tmp_path / "export")
    rejected_df = exports.export_ledger(
        entries_df,
        create_df(spark, [], "accounts"),
        create_df(spark, [], "categories"),
        export_dir,
    )
    assert sorted(
        row.name for row in exports.read_ledger_export(spark, export_dir).collect()
    ) == sorted(names)
    assert to_multiset(rejected_df.select("item", "reason")) == to_multiset(
        [("undated", "no_date")]
    )


@pytest.mark.parametrize("group_rows", ["1", "8", "100000"])
def test_import_exports_as_single_csv_regardless_of_group_size(
    spark, tmp_path, group_rows
):
    rows = [
        (7, row_idx, "a/b", "2025-04-01", "-1", name, NOON)
        for row_idx, name in [(1, "x,y"), (0, None), (8, "z")]
    ]
    labelled_df = label_rows(
        validate_import_rows(create_df(spark, rows, "import_rows")),
        create_df(spark, [], "ledger_entries"),
    )
    with override_spark_conf(spark, {GROUP_ROWS_SETTING: group_rows}):
        csv_text = (
            exports.assemble_documents(
                exports.export_imports(labelled_df, str(tmp_path))
            )
            .first()
            .csv_text
        )
    assert (
        csv_text
        == 'date,amount,name\r\n2025-04-01,-1.00,\r\n2025-04-01,-1.00,"x,y"\r\n2025-04-01,-1.00,z\r\n'
    )
    assert read_text_files(tmp_path) == {
        "account_id=a%2Fb/import_id=7/import.csv": csv_text
    }
    with pytest.raises(FileExistsError):
        exports.export_imports(labelled_df, str(tmp_path))
