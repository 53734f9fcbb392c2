"""Parse raw sheet rows into transactions according to each bank's profile.

``statements`` has ``source_file``, ``bank`` and optionally ``account_id``. ``rows`` has ``source_file``, ``row_idx``,
``cells`` and ``kinds``. No step needs all of a statement's rows in one task, so statement sizes may be heavily skewed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat_ws,
    contains,
    get,
    lit,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from tallyweir.functions.csv_text import STANDARD_COLUMNS, STANDARD_HEADER
from tallyweir.functions.dates import ISO_FORMAT, parse_iso_date, parse_statement_date
from tallyweir.functions.money import (
    amount_cents,
    cents_to_amount,
    parse_money_cell,
    parse_localized_money_cell,
)
from tallyweir.functions.text import is_non_empty, null_to_empty, trim_whitespace
from tallyweir.operators.frames import union_all, with_columns_once
from tallyweir.operators.skew import lookup_join
from tallyweir.profiles import (
    CUSTOM_LAYOUT,
    MAPPED_LAYOUT,
    RECORDS_LAYOUT,
    BankProfile,
    bank_setting,
    has_profile,
    filter_by_layout,
)

MIN_HEADER_KEYWORDS = 2
MONEY_FIELDS = ("incoming", "outgoing", "balance")
RECORD_FIELDS = ("date", "name", "incoming", "outgoing")
ROW_KEY = ("source_file", "row_idx")


def find_headers(
    statements: DataFrame, rows: DataFrame, profiles: Sequence[BankProfile]
) -> DataFrame:
    """Return the statements that have a profile, with ``header_idx``, a ``found`` flag and the header ``labels``.

    The header is the first row that contains two distinct keywords of a record layout, falling back to row 0.
    """
    record_profiles = filter_by_layout(profiles, RECORDS_LAYOUT)
    statements = statements.filter(has_profile(profiles))
    prefiltered = _find_header_candidates(rows, record_profiles).select(
        *ROW_KEY, transform("cells", trim_whitespace).alias("labels")
    )
    keyword_count = array_size(
        array_intersect("labels", bank_setting(record_profiles, "header_keywords"))
    )
    candidates = (
        lookup_join(
            prefiltered,
            statements.select("source_file", "bank"),
            ["source_file"],
            "inner",
        )
        .withColumn("fallback", zeroifnull(keyword_count) < MIN_HEADER_KEYWORDS)
        .filter("not fallback or row_idx = 0")
    )
    headers = candidates.groupBy("source_file").agg(
        F.min(struct("fallback", "row_idx", "labels")).alias("header")
    )
    return statements.join(headers, "source_file", "left").select(
        *statements.columns,
        zeroifnull("header.row_idx").alias("header_idx"),
        col("header.fallback").eqNullSafe(False).alias("found"),
        coalesce("header.labels", array()).alias("labels"),
    )


def _find_header_candidates(
    rows: DataFrame, profiles: Sequence[BankProfile]
) -> DataFrame:
    """Keep row 0 and rows with enough keywords from any bank. This cheap prefilter leaves few rows to join."""
    keywords = {
        keyword
        for profile in profiles
        for keyword in profile.header_keywords
        if keyword is not None
    }
    if not keywords:
        return rows.filter("row_idx = 0")
    keyword_matches = array(
        *(contains("text", lit(keyword)) for keyword in sorted(keywords))
    )
    has_min_keywords = size(array_remove(keyword_matches, False)) >= MIN_HEADER_KEYWORDS
    return with_columns_once(rows, text=concat_ws(" ", "cells")).filter(
        (col("row_idx") == 0) | has_min_keywords
    )


def missing_keywords(profiles: Sequence[BankProfile]) -> Column:
    """Return the bank's keywords that are missing from a ``find_headers`` row's labels, in profile order."""
    return F.filter(
        bank_setting(profiles, "header_keywords"),
        lambda keyword: ~array_contains("labels", keyword),
    )


def mapped_labels(profiles: Sequence[BankProfile]) -> Column:
    """Return a ``find_headers`` row's labels, renamed by the bank's column mapping."""
    mapping = bank_setting(profiles, "column_mapping")
    return transform(
        "labels", lambda label: coalesce(try_element_at(mapping, label), label)
    )


def _select_rows_below_header(
    headers: DataFrame, rows: DataFrame, labels: Column, field_labels: dict[str, Column]
) -> DataFrame:
    """Return the rows below each header, with each field's cell and kind from the leftmost column with its label."""
    indices = {
        field: (array_position(labels, label) - 1).cast("int")
        for field, label in field_labels.items()
    }
    layouts = headers.select(
        "source_file",
        *_statement_columns(headers),
        "header_idx",
        *(idx.alias(f"{field}_at") for field, idx in indices.items()),
    )
    return (
        lookup_join(rows, layouts, ["source_file"], "inner", salt_by=["row_idx"])
        .filter("row_idx > header_idx")
        .withColumns(
            {f"{field}_cell": get("cells", f"{field}_at") for field in field_labels}
        )
        .withColumns(
            {f"{field}_kind": get("kinds", f"{field}_at") for field in field_labels}
        )
    )


def table_rows(
    headers: DataFrame,
    rows: DataFrame,
    profiles: Sequence[BankProfile],
    fields: Sequence[str] = RECORD_FIELDS,
) -> DataFrame:
    """Return the rows below the header of each record-layout statement, without deduplicating redelivered rows.

    ``depth`` is 0 for the first row of a record and increments through its detail rows. Each of the
    ``fields`` produces ``<field>_cell``, and money fields also produce ``<field>_kind``. If a bank uses signed
    amounts, requesting ``incoming`` also adds the ``amount`` field.
    """
    profiles = filter_by_layout(profiles, RECORDS_LAYOUT)
    if "incoming" in fields and any(profile.amount_label for profile in profiles):
        fields = (*fields, "amount")
    field_labels = {field: bank_setting(profiles, f"{field}_label") for field in fields}
    data_rows = _select_rows_below_header(
        headers.filter(has_profile(profiles)), rows, col("labels"), field_labels
    )
    depth = (col("row_idx") - col("header_idx") - 1) % bank_setting(
        profiles, "rows_per_record"
    )
    return data_rows.select(
        *ROW_KEY,
        *_statement_columns(headers),
        depth.alias("depth"),
        *(f"{field}_cell" for field in fields),
        *(f"{field}_kind" for field in fields if field in (*MONEY_FIELDS, "amount")),
    )


def is_record() -> Column:
    """Return whether a ``table_rows`` row starts a record and has a non-empty date cell."""
    return (col("depth") == 0) & is_non_empty("date_cell")


def parse_cells(table: DataFrame, profiles: Sequence[BankProfile]) -> DataFrame:
    """Add ``date``, each money field's cents, and ``signed_cents`` to the output of ``table_rows``.

    Unparseable cells become null and count as 0 in ``signed_cents``.
    """
    profiles = filter_by_layout(profiles, RECORDS_LAYOUT)
    formats = [profile.date_format for profile in profiles]
    money_cols = {
        f"{field}_cents": parse_money_cell(col(f"{field}_cell"), col(f"{field}_kind"))
        for field in MONEY_FIELDS
        if f"{field}_cell" in table.columns
    }
    signed_cents = zeroifnull("incoming_cents") - zeroifnull("outgoing_cents")
    if "amount_cell" in table.columns:
        decimal_mark = bank_setting(profiles, "decimal_mark")
        money_cols["amount_cents"] = parse_localized_money_cell(
            col("amount_cell"), col("amount_kind"), decimal_mark
        )
        signed_cents += zeroifnull("amount_cents")
    parsed = with_columns_once(
        table,
        date=parse_statement_date(
            "date_cell", bank_setting(profiles, "date_format"), formats
        ),
    )
    return with_columns_once(parsed, **money_cols).withColumn(
        "signed_cents", signed_cents
    )


def build_standard_lines(
    headers: DataFrame,
    rows: DataFrame,
    profiles: Sequence[BankProfile],
    *,
    redelivered: bool = True,
) -> DataFrame:
    """Return one row per transaction across all layouts, with ``source_file``, ``row_idx`` and ``bank``.

    The eight standard columns hold text for CSV output. ``booked_on``, ``date_raw`` and ``signed_cents``
    hold the typed values. Pass ``redelivered=False`` to avoid a shuffle if the input has no duplicate rows.
    """

    def deduplicate(lines: DataFrame) -> DataFrame:
        return lines.distinct() if redelivered else lines

    text_lines = [
        _build_custom_lines(headers, rows, profile, deduplicate)
        for profile in filter_by_layout(profiles, CUSTOM_LAYOUT)
    ]
    if mapped_profiles := filter_by_layout(profiles, MAPPED_LAYOUT):
        text_lines.append(
            deduplicate(_build_mapped_lines(headers, rows, mapped_profiles))
        )
    typed_cols = {
        "booked_on": parse_iso_date("date"),
        "date_raw": col("date"),
        "signed_cents": amount_cents("amount"),
    }
    if formats := {
        profile.date_format for profile in profiles if profile.layout != RECORDS_LAYOUT
    } - {ISO_FORMAT}:
        bank_format = bank_setting(profiles, "date_format")
        non_iso_date = when(
            bank_format != ISO_FORMAT,
            parse_statement_date("date", bank_format, formats),
        )
        typed_cols["booked_on"] = coalesce(non_iso_date, typed_cols["booked_on"])
        typed_cols["date"] = coalesce(non_iso_date.cast("string"), "date")
    dfs = [lines.withColumns(typed_cols) for lines in text_lines]
    if filter_by_layout(profiles, RECORDS_LAYOUT) or not dfs:
        dfs.append(
            _build_record_lines(
                deduplicate(table_rows(headers, rows, profiles).filter(is_record())),
                profiles,
            )
        )
    return union_all(dfs)


def to_transactions(lines: DataFrame) -> DataFrame:
    """Convert the output of ``build_standard_lines`` to the transactions table schema."""
    return lines.select(
        *ROW_KEY,
        "bank",
        col("booked_on").alias("date"),
        "date_raw",
        cents_to_amount(col("signed_cents")).alias("amount"),
        "name",
        "currency",
    )


def _build_record_lines(
    records: DataFrame, profiles: Sequence[BankProfile]
) -> DataFrame:
    values = {
        "date": coalesce(col("date").cast("string"), "date_cell"),
        "amount": cents_to_amount(col("signed_cents")).cast("string"),
        "name": col("name_cell"),
        "currency": bank_setting(profiles, "currency"),
        "account": bank_setting(profiles, "account_label"),
    }
    return parse_cells(records, profiles).select(
        *ROW_KEY,
        *_statement_columns(records),
        *_conform_columns(values),
        col("date").alias("booked_on"),
        col("date_cell").alias("date_raw"),
        "signed_cents",
    )


def _build_mapped_lines(
    headers: DataFrame, rows: DataFrame, profiles: Sequence[BankProfile]
) -> DataFrame:
    field_labels = dict(zip(STANDARD_COLUMNS, map(lit, STANDARD_HEADER)))
    non_empty_rows = rows.filter(array_max("cells") != "")
    data_rows = _select_rows_below_header(
        headers.filter(has_profile(profiles)),
        non_empty_rows,
        mapped_labels(profiles),
        field_labels,
    )
    values = {name: col(f"{name}_cell") for name in STANDARD_COLUMNS}
    return data_rows.select(
        *ROW_KEY, *_statement_columns(headers), *_conform_columns(values)
    )


def _build_custom_lines(
    headers: DataFrame,
    rows: DataFrame,
    profile: BankProfile,
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    statements = headers.filter(has_profile([profile])).select(
        "source_file", *_statement_columns(headers)
    )
    lines = deduplicate(
        lookup_join(rows, statements, ["source_file"], "left_semi")
    ).transform(profile.transform)
    values = {
        name: col(name).cast("string")
        for name in STANDARD_COLUMNS
        if name in lines.columns
    }
    return lookup_join(
        lines.select(*ROW_KEY, *_conform_columns(values)),
        statements,
        ["source_file"],
        "inner",
    )


def _statement_columns(statements: DataFrame) -> list[str]:
    """Return the statement-level columns to propagate to each row."""
    return [name for name in ("bank", "account_id") if name in statements.columns]


def _conform_columns(values: dict[str, Column]) -> list[Column]:
    """Return the standard columns in order, with empty strings for missing or null values."""
    return [
        (null_to_empty(values[name]) if name in values else lit("")).alias(name)
        for name in STANDARD_COLUMNS
    ]
