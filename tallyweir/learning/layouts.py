"""Layout inference from cell contents, for statements that match no bank profile.

The column with the most dates identifies a statement's records, and the last row of labels above them is its
header. Votes are then aggregated across statements with the same bank and labels: the running balance determines
the incoming and outgoing columns, and the spacing between records determines the number of rows per record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    map_from_entries,
    max_by,
    nullif,
    posexplode,
    position,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tallyweir.functions.dates import ISO_FORMAT, parse_date, parse_statement_date
from tallyweir.functions.money import (
    cents_to_amount,
    detect_decimal_mark,
    parse_localized_money_cell,
)
from tallyweir.functions.text import collapse_whitespace, null_to_empty, trim_whitespace
from tallyweir.operators.frames import typed_literal, with_columns_once
from tallyweir.operators.sheets import (
    RECORD_FIELDS,
    ROW_KEY,
    find_headers,
    mapped_labels,
)
from tallyweir.operators.skew import lookup_join, with_lag
from tallyweir.profiles import MAPPED_LAYOUT, RECORDS_LAYOUT, BankProfile, bank_setting
from tallyweir.storage.scratch import materialize

# If dates match several formats, the one listed first takes precedence.
COMMON_DATE_FORMATS = (
    "d MMM yyyy",
    "dd/MM/yyyy",
    "MM/dd/yyyy",
    "dd-MM-yyyy",
    "dd.MM.yyyy",
    "yyyy.MM.dd",
    "yyyy/MM/dd",
    "d-MMM-yyyy",
    "MMM d, yyyy",
)
COLUMN_ROLES = ("date", "name", "incoming", "outgoing", "amount", "balance")

_MONEY_ROLES = ("amount", "incoming", "outgoing")
_MIN_HEADER_LABELS = 3
_DECIMAL_MARKS = ".,"


def find_statements_without_matching_profile(
    statements_df: DataFrame, rows_df: DataFrame, profiles: Sequence[BankProfile]
) -> DataFrame:
    """Return statements whose bank has no profile or that are missing a header label required for conversion."""
    layout = bank_setting(profiles, "layout")
    required_labels = array(
        *(
            bank_setting(profiles, f"{field}_label")
            for field in (*RECORD_FIELDS, "amount")
        )
    )
    missing_labels = when(
        layout == RECORDS_LAYOUT, array_except(array_compact(required_labels), "labels")
    ).when(
        layout == MAPPED_LAYOUT,
        array_except(lit(["date*", "amount*"]), mapped_labels(profiles)),
    )
    matched_df = find_headers(statements_df, rows_df, profiles).filter(
        zeroifnull(array_size(missing_labels)) == 0
    )
    return statements_df.join(
        matched_df.select("source_file"), "source_file", "left_anti"
    )


def infer_layouts(
    statements_df: DataFrame,
    rows_df: DataFrame,
    date_formats: Sequence[str] = COMMON_DATE_FORMATS,
) -> DataFrame:
    """Infer each statement's header, rows per record, date format, decimal mark, and column and label per role.

    The ``amount`` role denotes a single signed amount column. Anything that can't be inferred is null.
    """
    date_formats = list(dict.fromkeys([ISO_FORMAT, *date_formats]))
    statements_df = materialize(statements_df.select("source_file", "bank"))
    classified_df = materialize(
        _classify_cells(
            lookup_join(rows_df, statements_df, ["source_file"], "left_semi"),
            date_formats,
        )
    )
    records_df = _find_record_rows(classified_df)
    headers_df = materialize(_detect_headers(statements_df, classified_df, records_df))
    layout_records_df = lookup_join(
        records_df, headers_df.select("source_file", "layout"), ["source_file"]
    )
    top_votes_df = (
        _build_layout_votes(
            with_lag(
                layout_records_df,
                "previous",
                ["row_idx", "numbers"],
                ["source_file"],
                ["row_idx"],
            )
        )
        .groupBy("layout", "question", "answer")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("layout", "question")
        .agg(max_by("answer", struct("weight", -col("answer"))).alias("answer"))
        .groupBy("layout")
        .agg(
            map_from_entries(collect_list(struct("question", "answer"))).alias(
                "answers"
            )
        )
    )

    def get_inferred(attribute: str) -> Column:
        return try_element_at("answers", lit(attribute)).try_cast("int")

    # If there is no outgoing column, treat a column with negative numbers as the signed amount column.
    signed_column = when(
        get_inferred("outgoing").isNull(),
        coalesce(get_inferred("signed"), get_inferred("negative")),
    )
    columns_by_role = {role: get_inferred(role) for role in COLUMN_ROLES} | {
        "date": col("date_column"),
        "amount": nullif(signed_column, get_inferred("balance")),
        "incoming": nullif(get_inferred("incoming"), signed_column),
    }
    return lookup_join(headers_df, top_votes_df, ["layout"]).select(
        "source_file",
        "bank",
        "header_idx",
        zeroifnull("records").alias("records"),
        get_inferred("rows_per_record").alias("rows_per_record"),
        get(
            typed_literal(date_formats, "array<string>"), get_inferred("date_format")
        ).alias("date_format"),
        substr(lit(_DECIMAL_MARKS), get_inferred("decimal_mark"), lit(1)).alias(
            "decimal_mark"
        ),
        *(column.alias(f"{role}_column") for role, column in columns_by_role.items()),
        *(
            try_element_at("labels", column).alias(f"{role}_label")
            for role, column in columns_by_role.items()
        ),
    )


def read_by_layout(
    layouts_df: DataFrame,
    rows_df: DataFrame,
    date_formats: Sequence[str] = COMMON_DATE_FORMATS,
) -> DataFrame:
    """Parse each statement's records using its layout from ``infer_layouts``.

    A row below the header is a record if it has a valid date, or a non-blank date cell and an amount; other rows
    are ignored. A missing or invalid amount is computed from the change in running balance since the previous
    record and flagged as ``derived``. If the date or amount is still missing, ``problem`` gives the reason.
    """

    def get_cell(role: str, array_col: str = "cells") -> Column:
        return get(array_col, f"{role}_column")

    def parse_cents(role: str) -> Column:
        return parse_localized_money_cell(
            get_cell(role), get_cell(role, array_col="kinds"), col("decimal_mark")
        )

    data_rows_df = lookup_join(
        rows_df, layouts_df, ["source_file"], "inner", salt_by=["row_idx"]
    ).filter("row_idx > nvl(header_idx, -1)")
    parsed_df = with_columns_once(
        data_rows_df.filter(trim_whitespace(get_cell("date")) != ""),
        date=parse_statement_date(get_cell("date"), col("date_format"), date_formats),
        **{role: parse_cents(role) for role in (*_MONEY_ROLES, "balance")},
    )
    signed_cents = (
        zeroifnull("amount") + zeroifnull("incoming") - zeroifnull("outgoing")
    )
    stated_cents = when(coalesce(*_MONEY_ROLES).isNotNull(), signed_cents).alias(
        "stated"
    )
    text_columns = get_cell("date").alias("date_raw"), null_to_empty(
        get_cell("name")
    ).alias("name")
    records_df = parsed_df.select(
        *ROW_KEY, "bank", "date", stated_cents, "balance", *text_columns
    )
    records_df = records_df.filter("date is not null or stated is not null").distinct()
    lagged_df = with_lag(
        records_df, "previous", ["balance"], ["source_file"], ["row_idx"]
    )
    amount = cents_to_amount(
        coalesce("stated", col("balance") - col("previous.balance"))
    )
    problem = when(isnull("date"), "bad_date").when(amount.isNull(), "bad_amount")
    is_derived = isnull("stated") & amount.isNotNull()
    validated_df = lagged_df.withColumns(
        {"amount": amount, "derived": is_derived, "problem": problem}
    )
    return validated_df.select(
        *ROW_KEY, "bank", "date", "amount", "name", "derived", "date_raw", "problem"
    )


def layout_to_profile(layout: Row) -> BankProfile:
    """Build a bank profile from a row of ``infer_layouts``. Raise ``ValueError`` if no header was found."""
    labels = {
        role: layout[f"{role}_label"]
        for role in COLUMN_ROLES
        if layout[f"{role}_label"]
    }
    if "date" not in labels:
        raise ValueError(f"no header was found in {layout.source_file}")
    return BankProfile(
        layout.bank,
        header_keywords=tuple(labels.values()),
        rows_per_record=layout.rows_per_record or 1,
        date_format=layout.date_format,
        decimal_mark=layout.decimal_mark,
        **{f"{role}_label": label for role, label in labels.items()},
    )


def _classify_cells(rows_df: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Classify each row's non-blank cells into ``dates``, ``numbers`` and ``texts``, keeping their ``column`` index."""
    cells_df = rows_df.select(
        *ROW_KEY, "kinds", posexplode("cells").alias("column", "cell")
    )
    cells_df = with_columns_once(cells_df, text=collapse_whitespace("cell")).filter(
        "text != ''"
    )
    text = col("text")
    format_matches = [
        when(parse_date(text, fmt).isNotNull(), format_idx)
        for format_idx, fmt in enumerate(date_formats)
    ]
    parsed_df = with_columns_once(
        cells_df,
        formats=when(text.rlike("[0-9]{4}"), array_compact(array(*format_matches))),
        cents=when(
            text.rlike("[0-9]"),
            parse_localized_money_cell(text, get("kinds", "column"), lit(None)),
        ),
    )
    is_date = zeroifnull(array_size("formats")) > 0
    is_text_number = (
        ~is_date & isnotnull("cents") & ~get("kinds", "column").eqNullSafe("n")
    )

    def collect_cells(condition: Column, value: Column) -> Column:
        return sort_array(
            collect_set(when(condition, struct("column", value.alias("value"))))
        )

    return parsed_df.groupBy(*ROW_KEY).agg(
        collect_cells(is_date, col("formats")).alias("dates"),
        collect_cells(~is_date & isnotnull("cents"), col("cents")).alias("numbers"),
        collect_cells(~is_date & isnull("cents"), trim_whitespace("cell")).alias(
            "texts"
        ),
        F.max(when(is_text_number, detect_decimal_mark(text))).alias("decimal_mark"),
    )


def _find_record_rows(classified_df: DataFrame) -> DataFrame:
    """Return rows that have a number and a date in ``date_column``, the column with the most such rows."""
    candidates_df = classified_df.filter("size(numbers) > 0").select(
        "*", inline("dates").alias("date_column", "formats")
    )
    counts_df = candidates_df.groupBy("source_file", "date_column").count()
    top_date_column = max_by("date_column", struct("count", -col("date_column"))).alias(
        "date_column"
    )
    return lookup_join(
        candidates_df,
        counts_df.groupBy("source_file").agg(top_date_column),
        ["source_file", "date_column"],
        "left_semi",
    )


def _detect_headers(
    statements_df: DataFrame, classified_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Add each statement's ``header_idx``, ``labels`` and a ``layout`` hash of its bank, date column and labels."""
    record_stats_df = records_df.groupBy("source_file", "date_column").agg(
        F.min("row_idx").alias("first_record"), count("*").alias("records")
    )
    label_rows_df = classified_df.filter(
        (size("texts") >= _MIN_HEADER_LABELS) & (size("numbers") == 0)
    )
    headers_df = (
        lookup_join(label_rows_df, record_stats_df, ["source_file"], "inner")
        .filter("row_idx < first_record")
        .groupBy("source_file")
        .agg(
            F.max("row_idx").alias("header_idx"),
            max_by("texts", "row_idx").alias("labels"),
        )
    )
    joined_df = statements_df.join(record_stats_df, "source_file", "left").join(
        headers_df, "source_file", "left"
    )
    # Statements without labels can't be assumed to share a layout, so include the file path in their hash.
    fallback_key = when(isnull("labels"), col("source_file"))
    return joined_df.withColumns(
        {
            "layout": xxhash64("bank", "date_column", "labels", fallback_key),
            "labels": map_from_entries("labels"),
        }
    )


def _build_layout_votes(records_df: DataFrame) -> DataFrame:
    """Emit each record's votes: a layout attribute (``question``), a candidate value (``answer``) and a ``weight``."""

    def make_vote(
        attribute: str | Column, value: Column, weight: int | Column = 1
    ) -> Column:
        return struct(
            lit(attribute).alias("question"),
            value.cast("long").alias("answer"),
            lit(weight).alias("weight"),
        )

    def build_balance_votes(balance: Column) -> Column:
        """Return votes for a candidate balance column if another column matches its change since the previous record."""
        delta = balance.value - try_element_at(
            map_from_entries("previous.numbers"), balance.column
        )
        matching_amounts = F.filter(
            "numbers",
            lambda other: (other.column != balance.column)
            & (delta != 0)
            & (F.abs(other.value) == F.abs(delta)),
        )

        def build_role_votes(amount: Column) -> Column:
            role = (
                when(amount.value < 0, "signed")
                .when(delta > 0, "incoming")
                .otherwise("outgoing")
            )
            return array(
                make_vote(role, amount.column), make_vote("balance", balance.column)
            )

        return flatten(transform(matching_amounts, build_role_votes))

    votes = concat(
        array(make_vote("rows_per_record", expr("row_idx - previous.row_idx"))),
        array(make_vote("decimal_mark", position("decimal_mark", lit(_DECIMAL_MARKS)))),
        # Native date cells use the first format (ISO), which every profile parses, so it wins only if no other matches.
        transform(
            "formats",
            lambda format_idx: make_vote(
                "date_format", format_idx, when(format_idx > 0, 1).otherwise(0)
            ),
        ),
        transform(
            "texts", lambda text: make_vote("name", text.column, length(text.value))
        ),
        transform(
            "numbers",
            lambda number: make_vote("negative", when(number.value < 0, number.column)),
        ),
        flatten(transform("numbers", build_balance_votes)),
    )
    return records_df.select("layout", inline(votes)).filter("answer is not null")
