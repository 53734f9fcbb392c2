"""Amount parsing. Money is represented as integer cents and never depends on floating-point rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    greatest,
    lit,
    negative,
    nullif,
    regexp_replace,
    regexp_substr,
    replace,
    transform,
    when,
)

from tallyweir.functions.text import null_to_empty, trim_whitespace

_DECIMAL_NUMBER = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_CENTS_PATTERN = r"\A[+-]?[0-9]{1,17}\z"
# Fast paths for common formats that need no cleaning or rounding.
_SIMPLE_AMOUNT_PATTERN = r"\A[+-]?+[0-9]{1,15}+(?:\.[0-9]{1,2}+)?+\z"
_SIMPLE_CELL_PATTERN = r"\A[0-9][0-9.,]{0,16}+\z"


def _parse_decimal_cents(raw: Column, max_digits: int) -> Column:
    """Parse decimal text to cents, rounding half to even. Null unless it is a number of magnitude below ``10 ** max_digits``."""
    text = replace(trim_whitespace(raw), lit(","))
    # Digits past the 20th decimal place only break rounding ties, so collapse them into one sticky digit.
    truncated = regexp_replace(text, r"(?<=\.[0-9]{20})0*+[1-9][0-9]*+\z", "1")
    # The cast overflows to null exactly when the number has too many integer digits.
    decimal_value = truncated.try_cast(f"decimal(38,{38 - max_digits})")
    return (
        when(
            raw.rlike(_SIMPLE_AMOUNT_PATTERN),
            (raw.try_cast("decimal(17,2)") * 100).cast("long"),
        )
        .when(~text.rlike(_DECIMAL_NUMBER), None)
        # Short-circuit tiny values, because a decimal cast would expand every zero of 1e-999999999.
        .when(F.abs(text.try_cast("double")) < 0.001, 0)
        .otherwise((bround(decimal_value, 2) * 100).cast("long"))
    )


def amount_cents(text: Column | str) -> Column:
    """Parse an import amount to signed cents, or null if it is invalid.

    The comma is the thousands separator and the dot is the decimal point, so ``1,000`` is one thousand.
    """
    return _parse_decimal_cents(null_to_empty(text), max_digits=15)


def parse_money_cell(value: Column, cell_type: Column) -> Column:
    """Parse a statement's money cell to signed cents, or null if it is missing or invalid.

    Numeric cells are parsed as plain numbers. Banks print text amounts with two decimals but use different
    separators, so text is stripped of all separators and parsed as cents: ``1.000,00`` equals ``Rp1,000.00``.
    """
    without_separators = replace(replace(value, lit(",")), lit("."))
    digits = trim_whitespace(replace(without_separators, lit("Rp")))
    return (
        when(value.isNull(), None)
        .when(cell_type == "n", _parse_decimal_cents(value, max_digits=16))
        .when(value.rlike(_SIMPLE_CELL_PATTERN), without_separators.try_cast("long"))
        .when(digits.rlike(_CENTS_PATTERN), digits.try_cast("long"))
    )


def detect_decimal_mark(text: Column) -> Column:
    """Return the separator before the last one or two digits, which must be the decimal mark, or null if absent."""
    return regexp_substr(text, lit(r"[.,](?=[0-9]{1,2}\z)"))


def parse_localized_money_cell(
    value: Column, cell_type: Column, decimal_mark: Column
) -> Column:
    """Parse a money cell with any number of decimals to signed cents, or null if it is missing or invalid.

    The decimal mark is detected from values such as ``-45.5`` and ``1.000,00``. Ambiguous values such as ``1.000``
    use the column's ``decimal_mark``; if that is null, every separator is treated as a thousands separator.
    """
    text = trim_whitespace(replace(value, lit("Rp")))
    mark = when(cell_type == "n", ".").otherwise(
        coalesce(detect_decimal_mark(text), decimal_mark)
    )
    normalized = when(mark == ".", text).otherwise(
        replace(replace(text, lit(".")), null_to_empty(mark), lit("."))
    )
    # Bind the normalized value to a lambda variable so it is evaluated once, however often the parser references it.
    return transform(
        array(normalized), lambda x: _parse_decimal_cents(x, max_digits=15)
    )[0]


def entry_abs_cents(
    signed: Column | str = "signed_amount_cents",
    unsigned: Column | str = "amount_cents",
) -> Column:
    """Return an entry's absolute amount. A null or zero signed amount falls back to the unsigned one, then to 0."""
    return F.abs(coalesce(nullif(signed, lit(0)), unsigned, lit(0)))


def outflow_cents(signed: Column | str = "signed_amount_cents") -> Column:
    """Return the absolute value of a negative amount, or 0 otherwise."""
    return greatest(negative(signed), lit(0))


def cents_to_amount(cents: Column) -> Column:
    """Convert cents to a ``decimal(18,2)`` amount, or null on overflow."""
    return (cents.cast("decimal(30,0)") * lit("0.01").cast("decimal(2,2)")).try_cast(
        "decimal(18,2)"
    )
