"""Data quality checks for the completeness and accuracy of statement conversion.

Throughout this module, ``headers`` is the output of ``find_headers`` and ``rows`` holds the sheet rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_set,
    count,
    expr,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
)

from tallyweir.functions.money import cents_to_amount
from tallyweir.functions.text import is_non_empty, null_to_empty, trim_whitespace
from tallyweir.operators.frames import with_columns_once
from tallyweir.operators.sheets import (
    RECORD_FIELDS,
    ROW_KEY,
    is_record,
    parse_cells,
    table_rows,
)
from tallyweir.operators.skew import lookup_join, with_lag
from tallyweir.profiles import BankProfile
from tallyweir.storage.scratch import materialize


def read_records_with_balance(
    headers: DataFrame, rows: DataFrame, profiles: Sequence[BankProfile]
) -> DataFrame:
    """Return the records parsed by ``parse_cells``, including ``balance_cents``."""
    records = table_rows(headers, rows, profiles, (*RECORD_FIELDS, "balance")).filter(
        is_record()
    )
    return parse_cells(records, profiles)


def balance_breaks(
    headers: DataFrame, rows: DataFrame, profiles: Sequence[BankProfile]
) -> DataFrame:
    """Return records whose balance differs from the previous balance plus their amount.

    A record is only checked if both balances can be parsed.
    """
    records = (
        read_records_with_balance(headers, rows, profiles)
        .select(*ROW_KEY, "signed_cents", "balance_cents")
        .distinct()
    )
    with_previous = with_lag(
        records, "previous", ["balance_cents"], group=["source_file"], order=["row_idx"]
    )
    cents_columns = {
        "previous_balance": col("previous.balance_cents"),
        "amount": col("signed_cents"),
        "balance": col("balance_cents"),
        "difference": expr("balance_cents - previous.balance_cents - signed_cents"),
    }
    mismatches = with_previous.filter(cents_columns["difference"] != 0)
    return mismatches.select(
        *ROW_KEY,
        *(cents_to_amount(cents).alias(name) for name, cents in cents_columns.items()),
    )


def check_balance_continuity(
    headers: DataFrame,
    rows: DataFrame,
    profiles: Sequence[BankProfile],
    file_accounts: DataFrame,
) -> DataFrame:
    """Check that each statement's opening balance equals the closing balance of the account's previous statement.

    ``file_accounts`` maps each ``source_file`` to its ``account_id``. Records without a parsable date and
    balance are ignored. The status is ``first``, ``continuous``, ``overlap`` or ``gap``.
    """
    records = read_records_with_balance(headers, rows, profiles).filter(
        "date is not null and balance_cents is not null"
    )
    statements = (
        records.groupBy("source_file")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            min_by(expr("balance_cents - signed_cents"), "row_idx").alias("opening"),
            max_by("balance_cents", "row_idx").alias("closing"),
        )
        .join(
            file_accounts.filter("account_id is not null").select(
                "source_file", "account_id"
            ),
            "source_file",
        )
    )
    with_previous = with_lag(
        statements,
        "previous",
        ["source_file", "last_date", "closing"],
        group=["account_id"],
        order=["first_date", "last_date", "source_file"],
    )
    status = (
        when(isnull("previous"), "first")
        .when(expr("opening = previous.closing"), "continuous")
        .when(expr("first_date <= previous.last_date"), "overlap")
        .otherwise("gap")
    )
    return with_previous.select(
        "source_file",
        "account_id",
        "first_date",
        "last_date",
        cents_to_amount(col("opening")).alias("opening"),
        cents_to_amount(col("closing")).alias("closing"),
        col("previous.source_file").alias("previous_file"),
        status.alias("status"),
    )


def find_lost_records(
    headers: DataFrame, rows: DataFrame, profiles: Sequence[BankProfile]
) -> DataFrame:
    """Return rows with a parsable date in a detail-row position, as happens when an extra row shifts the layout."""
    skipped_rows = table_rows(headers, rows, profiles).filter(
        (col("depth") > 0) & is_non_empty("date_cell")
    )
    dated_rows = parse_cells(skipped_rows, profiles).filter("date is not null")
    return dated_rows.select(
        *ROW_KEY,
        "date",
        cents_to_amount(col("signed_cents")).alias("amount"),
        null_to_empty("name_cell").alias("name"),
    ).distinct()


def find_invalid_cells(
    headers: DataFrame, rows: DataFrame, profiles: Sequence[BankProfile]
) -> DataFrame:
    """Return the records' date and amount cells that are ``unreadable`` or parsed at the ``wrong_scale``.

    Text amounts are assumed to have two decimal places, so ``1,000`` is silently parsed as 10.00.
    """

    def check_amount_cell(field: str) -> Column:
        text = trim_whitespace(f"{field}_cell")
        is_text = ~col(f"{field}_kind").eqNullSafe("n")
        return (
            when(text == "", None)
            .when(isnull(f"{field}_cents"), "unreadable")
            .when(is_text & ~text.rlike(r"[.,][0-9]{2}\z"), "wrong_scale")
        )

    problem_by_field = {
        "date": when(isnull("date"), "unreadable"),
        "incoming": check_amount_cell("incoming"),
        "outgoing": check_amount_cell("outgoing"),
    }
    check_results = [
        struct(
            lit(field).alias("field"),
            col(f"{field}_cell").alias("value"),
            problem.alias("problem"),
        )
        for field, problem in problem_by_field.items()
    ]
    records = parse_cells(
        table_rows(headers, rows, profiles).filter(is_record()), profiles
    )
    return (
        records.select(*ROW_KEY, inline(array(*check_results)))
        .filter("problem is not null")
        .distinct()
    )


def extract_record_details(
    headers: DataFrame, rows: DataFrame, profiles: Sequence[BankProfile]
) -> DataFrame:
    """Return each record's name and ``details``, the text of its detail rows, which conversion discards."""
    table = with_columns_once(
        table_rows(headers, rows, profiles, ("date", "name")),
        text=trim_whitespace("name_cell"),
    )
    is_detail = expr("depth > 0 and text != ''")
    # Each group holds the rows of one record; collect_set deduplicates redelivered rows.
    grouped = (
        table.filter(is_record() | is_detail)
        .groupBy("source_file", expr("row_idx - depth").alias("row_idx"))
        .agg(
            F.max(when(is_record(), null_to_empty("name_cell"))).alias("name"),
            sort_array(
                collect_set(when(is_detail, struct("depth", "text")))
            ).text.alias("details"),
        )
    )
    return grouped.filter("name is not null")


def find_duplicate_statements(statements: DataFrame, rows: DataFrame) -> DataFrame:
    """Return statements whose sheet rows are identical to those of an earlier one, given as ``original_file``.

    A statement's fingerprint is its row count plus an order-independent 128-bit hash. This allows partial
    aggregation within each partition, so a statement's rows never have to be collected in one place.
    """
    # Hash the JSON form so that nulls and array lengths count; hashing the columns directly would ignore them.
    serialized_rows = with_columns_once(
        rows, text=to_json(struct("row_idx", "cells", "kinds"))
    )
    fingerprints = (
        serialized_rows.selectExpr(
            "source_file", "xxhash64(0, text) as low", "xxhash64(1, text) as high"
        )
        .distinct()
        .groupBy("source_file")
        .agg(array(count("*"), bit_xor("low"), bit_xor("high")).alias("fingerprint"))
    )
    fingerprinted = materialize(
        fingerprints.join(statements.select("source_file", "arrived_at"), "source_file")
    )
    groups = fingerprinted.groupBy("fingerprint").agg(
        F.min(struct("arrived_at", "source_file")).source_file.alias("original_file"),
        count("*").alias("copies"),
    )
    duplicates = lookup_join(
        fingerprinted, groups.filter("copies > 1"), ["fingerprint"], "inner"
    )
    return duplicates.filter("source_file != original_file").select(
        "source_file", "original_file", "copies"
    )
