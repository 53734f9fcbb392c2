"""Parsing of transaction CSV files stored as text in a ``content`` column, each using its own header.

Spark's CSV source is not suitable here: it assumes one column order for all files and provides no line numbers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    get,
    lit,
    posexplode,
    regexp_replace,
    struct,
    transform,
)

from tallyweir.functions.csv_text import (
    IMPORT_COLUMNS,
    STANDARD_COLUMNS,
    split_csv_fields,
    extract_csv_header,
    split_csv_records,
)
from tallyweir.functions.money import amount_cents, cents_to_amount
from tallyweir.functions.text import null_to_empty, trim_whitespace
from tallyweir.operators.frames import with_columns_once


def _header_labels() -> Column:
    fields = split_csv_fields(extract_csv_header("content"))
    return transform(
        fields, lambda label: regexp_replace(label, r"\A(date|amount)\*\z", "$1")
    )


def with_missing_columns(documents: DataFrame) -> DataFrame:
    """Add ``missing_columns``, listing the required columns (date, amount, name) absent from each header."""
    return with_columns_once(
        documents,
        missing_columns=array_except(lit(list(IMPORT_COLUMNS)), _header_labels()),
    )


def read_lines(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per line, with a 1-based ``line_no`` and the standard columns as strings.

    Columns other than ``content`` are passed through. If a header label is duplicated, the leftmost is used.
    Missing columns and fields become empty strings.
    """
    passthrough_columns = [name for name in documents.columns if name != "content"]
    column_positions = struct(
        *(
            array_position("labels", name).cast("int").alias(name)
            for name in STANDARD_COLUMNS
        )
    )
    indexed_documents = with_columns_once(documents, labels=_header_labels()).select(
        *passthrough_columns, "content", column_positions.alias("places")
    )
    records = indexed_documents.select(
        *passthrough_columns,
        "places",
        posexplode(split_csv_records("content")).alias("line_no", "record"),
    )
    lines = with_columns_once(
        records.filter("line_no > 0"), fields=split_csv_fields(col("record"))
    )
    values = (
        null_to_empty(get("fields", col(f"places.{name}") - 1)).alias(name)
        for name in STANDARD_COLUMNS
    )
    return lines.select(*passthrough_columns, col("line_no").cast("long"), *values)


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Normalize lines to a trimmed date and name and a decimal amount, dropping unparseable and zero amounts."""
    nonzero_lines = with_columns_once(lines, cents=amount_cents("amount")).filter(
        "cents != 0"
    )
    return nonzero_lines.select(
        *(name for name in lines.columns if name not in STANDARD_COLUMNS),
        trim_whitespace("date").alias("date"),
        cents_to_amount(col("cents")).alias("amount"),
        trim_whitespace("name").alias("name"),
    )
