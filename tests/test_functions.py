"""Test the column functions with fixed examples and with property-based checks against Python's parsers."""

import csv
import datetime
import io
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, sort_array, transform

from tallyweir.functions import dates, money, paths, text
from tallyweir.functions.csv_text import (
    split_csv_fields,
    format_csv_line,
    split_csv_records,
)
from tallyweir.operators.rules import Rule, Rulebook
from tests import plain
from tests.support import create_df

# Each Hypothesis example is a whole DataFrame, so a few examples cover many values.
property_test_settings = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def batches_of(strategy):
    return st.lists(strategy, min_size=60, max_size=120)


def evaluate_expression(spark, expression, values, schema="value string") -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0] for row in create_df(spark, rows, schema).select(expression).collect()
    ]


def assert_expression_results(spark, expression, cases: dict, schema="value string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, list(cases), schema)))
        == cases
    )


def test_name_key(spark):
    cases = {
        "  Shopee   Pay  ": "SHOPEE PAY",
        " a b ": "A B",
        f"a{text.WHITE_SPACE}b{text.WHITE_SPACE}": "A B",
        "stra\N{LATIN SMALL LETTER SHARP S}e": "STRASSE",
        "a\N{ZERO WIDTH SPACE}b": "A\N{ZERO WIDTH SPACE}B",
        None: "",
    }
    assert_expression_results(spark, text.name_key("value"), cases)


def test_payee_phrase_and_transfer_code(spark):
    name = "EDC/Kopi 12 Senja tf1234567890123"
    assert_expression_results(
        spark, text.payee("value"), {name: "EDC/KOPI SENJA TF", "42": "", None: ""}
    )
    assert_expression_results(
        spark, text.phrase(text.name_key("value")), {name: "EDC KOPI SENJA", "4.2": ""}
    )
    assert_expression_results(
        spark,
        text.extract_transfer_code("value"),
        {name: "TF123456789012", "TF12345678901": None},
    )


def test_parse_money_cell(spark):
    cases = {
        (None, None): None,
        ("", "s"): None,
        ("invalid", "s"): None,
        ("(45.99)", "s"): None,
        ("9" * 18, "s"): None,
        ("100", "n"): 100_00,
        ("100.50", "n"): 100_50,
        ("1.015", "n"): 1_02,
        ("1E-2", "n"): 1,
        ("1,000,000.00", "s"): 1_000_000_00,
        ("Rp1,000,000.00", "s"): 1_000_000_00,
        ("Rp -1.000.000,00\t", None): -1_000_000_00,
        ("999,999,999,999,999.99", "s"): 10**17 - 1,
        ("1,000", "s"): 10_00,
        ("12.5", "s"): 1_25,
    }
    assert_expression_results(
        spark,
        money.parse_money_cell(col("value"), col("kind")),
        cases,
        "value string, kind string",
    )


def test_amount_cents_rounds_half_to_even_at_any_precision(spark):
    cases = {
        "150000.0": 150_000_00,
        "-25,000.55": -25_000_55,
        "0.125": 12,
        "0.135": 14,
        "0.125" + "0" * 40: 12,
        "0.125" + "0" * 40 + "1": 13,
        "0.134" + "9" * 40: 13,
        "0" * 50 + "1.5": 1_50,
        "999999999999999.999": 10**17,
        "1e15": None,
        "1e999999999": None,
        "1e-999999999": 0,
        "0e400": 0,
        "5\n5": None,
    }
    assert_expression_results(spark, money.amount_cents("value"), cases)


@property_test_settings
@given(
    values=batches_of(
        st.from_regex(
            r" ?[+-]?[0-9,]{0,5}\.?[05]{0,4}([eE][+-]?[0-9]?)?\t?", fullmatch=True
        )
    )
)
def test_amount_cents_matches_decimal_arithmetic(spark, values):
    assert evaluate_expression(spark, money.amount_cents("value"), values) == list(
        map(plain.amount_cents, values)
    )


def test_entry_abs_cents_falls_back_on_null_or_zero(spark):
    cases = {(-500, 700): 500, (0, 700): 700, (None, 700): 700, (None, None): 0}
    assert_expression_results(
        spark,
        money.entry_abs_cents(),
        cases,
        "signed_amount_cents bigint, amount_cents bigint",
    )
    assert_expression_results(
        spark,
        money.cents_to_amount(col("value")),
        {-5: Decimal("-0.05"), 10**18: None},
        "value bigint",
    )


def test_parse_statement_date(spark):
    april_2 = datetime.date(2025, 4, 2)
    cases = dict.fromkeys(
        ["02 Apr 2025", "2 APR 2025", " 2\n apr  2025 ", "2025-04-02"], april_2
    )
    cases |= {
        "15 Jan 2024": datetime.date(2024, 1, 15),
        "31 Dec 2023": datetime.date(2023, 12, 31),
    }
    cases |= dict.fromkeys(
        [
            "31 Feb 2025",
            "02 Mei 2025",
            "02 April 2025",
            "2 Apr 25",
            "2 Apr +20255",
            "",
            None,
        ]
    )
    cases |= dict.fromkeys(["02/04/2025", "invalid date", "2025-4-2", "0000-01-01"])
    assert_expression_results(
        spark,
        dates.parse_statement_date(
            "value", lit("d MMM yyyy"), ["d MMM yyyy", "dd/MM/yyyy"]
        ),
        cases,
    )
    assert_expression_results(
        spark,
        dates.parse_date(col("value"), "d 'of' MMMM, yyyy"),
        {"2 of April, 2025": april_2},
    )


def test_output_names(spark):
    cases = {
        "statement.xlsx": "statement_converted.csv",
        "/path/to/file.xlsx": "file_converted.csv",
        "multi.part.name.xlsx": "multi.part.name_converted.csv",
        "dotted.folder/bare": "bare_converted.csv",
    }
    assert_expression_results(spark, paths.output_name("value"), cases)


@property_test_settings
@given(documents=batches_of(st.text('a,"\r\n\\ ', max_size=14)))
def test_csv_splitting_matches_stdlib_csv_reader(spark, documents):
    expected = [
        list(filter(None, csv.reader(io.StringIO(document, newline=""))))
        for document in documents
    ]
    assert (
        evaluate_expression(
            spark, transform(split_csv_records("value"), split_csv_fields), documents
        )
        == expected
    )


def test_large_quoted_field_round_trips(spark):
    value = 'x"\r\n,' * 200_000
    line = format_csv_line(col("value"), lit(None))
    assert evaluate_expression(
        spark, transform(split_csv_records(line), split_csv_fields), [value]
    ) == [[[value, ""]]]


def test_trigrams_count_code_points(spark):
    emoji = "\N{WRAPPED PRESENT}"
    assert_expression_results(
        spark,
        sort_array(text.extract_trigrams("value")),
        {f"a{emoji}b c": [f"a{emoji}b", "b c", f"{emoji}b "]},
    )


def test_built_in_rules(spark):
    cases = {
        "Pembayaran BPJS Kesehatan Keluarga": "Insurance",
        "SALARY DEPOSIT": "Salary",
        "TRF GAJI BULANAN": "Salary",
        "Biaya transaksi bank 1000": "Fees",
        "BIAYA ADMINISTRASI BULANAN": "Fees",
        "SHOPEE PAY": "Shopping",
        "Tokopedia - Pembayaran": "Shopping",
        "SAMSAT KENDARAAN": "Taxes",
        "TRAVELOKA HOTEL": "Travel",
        "SEABANK TRANSFER": "Cash Out",
        "BANK RAKYAT INDONESIA": "Loan Payments",
        "MARUGAME BANDUNG": "Food & Drink",
        "Zakat Fitrah": "Gifts & Donations",
        "Ring  Shoes Care": "Shopping",
        "Shopee biaya transfer": "Fees",
        "Indomaret": None,
        "": None,
        None: None,
    }
    classified_df = Rulebook().classify(
        create_df(spark, [(name,) for name in cases], "name string")
    )
    assert dict(classified_df.select("name", "rule_category").collect()) == cases


def test_rulebook_handles_large_and_empty_rule_sets(spark):
    names_df = create_df(spark, [("shop 7",), ("shop 299",), (" ",)], "name string")
    rules = [Rule(idx, f"SHOP {idx}$", f"c{idx}") for idx in range(300)] + [
        Rule(300, "", "anything")
    ]
    assert [
        row.rule_category for row in Rulebook(rules).classify(names_df).collect()
    ] == ["c7", "c299", None]
    assert Rulebook([]).unmatched(names_df).count() == 3
