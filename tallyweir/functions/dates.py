"""Strict date parsing: anything other than a valid date in the expected format yields null."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    date_sub,
    floor,
    month,
    sequence,
    substring_index,
    trunc,
    try_to_date,
    unix_date,
    when,
    year,
)

from tallyweir.functions.text import collapse_whitespace, null_to_empty, trim_whitespace

ISO_FORMAT = "yyyy-MM-dd"

# Regex for each date format field. Spark's parser alone would also accept ``002`` or ``+20255``.
_FIELD_PATTERNS = {
    "d": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "MM": "[0-9]{2}",
    "MMM": "[A-Za-z]{3}",
    "yy": "[0-9]{2}",
    "yyyy": "(?!0000)[0-9]{4}",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}


def _date_format_to_regex(date_format: str) -> str:
    def token_to_regex(match: re.Match) -> str:
        if match["field"]:
            return _FIELD_PATTERNS.get(match[0], r"\w+")
        return re.escape(match[0].strip("'"))

    return (
        r"\A"
        + re.sub(
            r"'[^']*'|(?P<field>[A-Za-z])(?P=field)*|.", token_to_regex, date_format
        )
        + r"\z"
    )


def parse_date(text: Column, date_format: str) -> Column:
    """Parse already cleaned text using a Spark date format. A regex pre-check avoids most parser failures."""
    parsed = (
        text.try_cast("date")
        if date_format == ISO_FORMAT
        else try_to_date(text, date_format)
    )
    return when(text.rlike(_date_format_to_regex(date_format)), parsed)


def parse_iso_date(text: Column | str) -> Column:
    """Parse text that exactly matches ``yyyy-MM-dd`` after trimming."""
    # Try the untrimmed text first: trimming is the most expensive step and is rarely needed.
    return coalesce(
        parse_date(null_to_empty(text), ISO_FORMAT),
        parse_date(trim_whitespace(text), ISO_FORMAT),
    )


def parse_import_date(text: Column | str, date_format: str = ISO_FORMAT) -> Column:
    """Parse text that exactly matches ``date_format`` after trimming."""
    return (
        parse_iso_date(text)
        if date_format == ISO_FORMAT
        else parse_date(trim_whitespace(text), date_format)
    )


def parse_statement_date(
    cell: Column | str, date_format: Column, known_formats: Iterable[str]
) -> Column:
    """Parse a statement's date cell using the row's ``date_format``, falling back to ``yyyy-MM-dd``.

    ``known_formats`` lists the possible values of ``date_format``, so that each parser is built only once.
    """
    text = collapse_whitespace(cell)
    candidates = [
        when(date_format == fmt, parse_date(text, fmt))
        for fmt in sorted(set(known_formats))
    ]
    return coalesce(*candidates, parse_date(text, ISO_FORMAT))


def format_month(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, independent of the session time zone."""
    return substring_index(trunc(date, "month").cast("string"), "-", 2)


def month_number(date: Column | str) -> Column:
    """Return a sequential month index in which consecutive months differ by one."""
    return year(date) * 12 + month(date)


def date_bucket(date: Column | str, max_days: int) -> Column:
    """Return the date's bucket id. Joining it to ``nearby_date_buckets`` finds all dates within ``max_days``."""
    return floor(unix_date(date) / (2 * max_days + 1))


def nearby_date_buckets(date: Column | str, max_days: int) -> Column:
    """Return the one or two buckets that cover all dates within ``max_days`` of the given date."""
    return sequence(
        date_bucket(date_sub(date, max_days), max_days),
        date_bucket(date_add(date, max_days), max_days),
    )
