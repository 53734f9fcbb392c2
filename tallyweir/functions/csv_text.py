"""Parse and format RFC 4180 CSV text stored in a column, where each document has its own header."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from tallyweir.functions.text import null_to_empty

# Transaction CSV header; an asterisk marks a required column.
STANDARD_HEADER = (
    "date*",
    "amount*",
    "name",
    "currency",
    "category",
    "tags",
    "account",
    "notes",
)
STANDARD_COLUMNS = tuple(label.rstrip("*") for label in STANDARD_HEADER)
IMPORT_COLUMNS = ("date", "amount", "name")

# All quantifiers are possessive, so matching runs in linear time and can't overflow the stack on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\r\n]*+'
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_RECORD = rf"(?!{_BYTE_ORDER_MARK})(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"


def split_csv_records(csv_text: Column | str) -> Column:
    """Split a CSV document into records, header first, skipping empty lines and a leading byte-order mark."""
    return regexp_extract_all(csv_text, lit(_RECORD), 0)


def extract_csv_header(csv_text: Column | str) -> Column:
    """Return the first record of a CSV document without parsing the rest."""
    return regexp_extract(csv_text, _RECORD, 0)


def _unquote_field(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({_QUOTED_TEXT})"?+', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def split_csv_fields(record: Column) -> Column:
    """Split a CSV record into its unquoted field values."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote_field)).otherwise(
        split(record, ",")
    )


def _quote_field(value: Column) -> Column:
    text = null_to_empty(value.cast("string"))
    quote = lit('"')
    return when(
        text.rlike(r'[",\r\n]'), concat(quote, replace(text, quote, lit('""')), quote)
    ).otherwise(text)


def format_csv_line(*values: Column, ending: str = "\n") -> Column:
    """Format values as a CSV record with a line ending, quoting only those that contain a comma, quote, CR or LF."""
    return concat(concat_ws(",", *map(_quote_field, values)), lit(ending))
