"""Validate import rows and deduplicate them against the ledger.

Two transactions are duplicates if they have the same *dedup key*: account, date, absolute amount in cents and
name key. The sign is deliberately ignored, since ledgers use different sign conventions. Repeated rows within
one import are treated as separate transactions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnull,
    lit,
    row_number,
    struct,
    upper,
    when,
)

from tallyweir.functions.csv_text import IMPORT_COLUMNS
from tallyweir.functions.dates import ISO_FORMAT, parse_import_date
from tallyweir.functions.money import amount_cents, cents_to_amount, entry_abs_cents
from tallyweir.functions.text import name_key, trim_whitespace
from tallyweir.operators.frames import with_columns_once
from tallyweir.operators.skew import lookup_join

DEDUP_KEY = ("account_id", "date", "cents", "name_key")
NEW = "new"
DUPLICATE = "duplicate"
REJECTED = "rejected"
REJECTION_REASONS = ("blank_date", "bad_date", "bad_amount", "zero_amount")


def validate_rows(rows: DataFrame, date_format: str = ISO_FORMAT) -> DataFrame:
    """Parse the ``date``, ``amount`` and ``name`` strings into ``date``, ``signed_cents`` and a trimmed ``name``.

    An invalid row gets the first applicable rejection ``reason`` and keeps its original values in ``raw``.
    """
    parsed_rows = with_columns_once(
        rows,
        booked_on=parse_import_date("date", date_format),
        signed_cents=amount_cents("amount"),
    )
    return validate_parsed_rows(parsed_rows)


def validate_parsed_rows(parsed_rows: DataFrame) -> DataFrame:
    """Like ``validate_rows``, for rows already parsed into ``booked_on`` and ``signed_cents``."""
    reason = (
        when(
            isnull("booked_on"),
            when(trim_whitespace("date") == "", "blank_date").otherwise("bad_date"),
        )
        .when(col("signed_cents").isNull(), "bad_amount")
        .when(col("signed_cents") == 0, "zero_amount")
    )
    return parsed_rows.withColumn("reason", reason).select(
        *(
            name
            for name in parsed_rows.columns
            if name not in (*IMPORT_COLUMNS, "booked_on", "signed_cents")
        ),
        col("booked_on").alias("date"),
        "signed_cents",
        trim_whitespace("name").alias("name"),
        "reason",
        when(col("reason").isNotNull(), struct(*IMPORT_COLUMNS)).alias("raw"),
    )


def deduplicate_import_rows(import_rows: DataFrame) -> DataFrame:
    """Drop redelivered import rows and add a null ``source``, since submitted rows have no source file."""
    null_source = lit(None).cast("string").alias("source")
    return import_rows.select(
        "import_id", null_source, "row_idx", "account_id", *IMPORT_COLUMNS
    ).distinct()


def validate_import_rows(
    import_rows: DataFrame, date_format: str = ISO_FORMAT
) -> DataFrame:
    """Deduplicate submitted import rows, then apply ``validate_rows``."""
    return validate_rows(deduplicate_import_rows(import_rows), date_format)


def with_dedup_key(validated_rows: DataFrame) -> DataFrame:
    """Add the remaining dedup key columns, ``cents`` and ``name_key``, to validated rows."""
    return with_columns_once(
        validated_rows, cents=F.abs("signed_cents"), name_key=name_key("name")
    )


def importable(import_rows: DataFrame, *, each_once: bool = True) -> DataFrame:
    """Return the valid import rows with their dedup key.

    If redelivered rows can't affect the result, pass ``each_once=False`` to skip the shuffle that removes them.
    """
    validated_rows = (
        validate_import_rows(import_rows) if each_once else validate_rows(import_rows)
    )
    return with_dedup_key(validated_rows.filter("reason is null")).select(
        "import_id", "row_idx", *DEDUP_KEY, "signed_cents", "name"
    )


def filter_entries_with_amount(entries: DataFrame) -> DataFrame:
    """Return the ledger entries with a date and a nonzero amount, adding the absolute amount as ``cents``."""
    return entries.withColumn("cents", entry_abs_cents()).filter(
        "date is not null and cents != 0"
    )


def get_keyed_entries(entries: DataFrame) -> DataFrame:
    """Return the ledger entries with a date and a nonzero amount, adding the key columns ``cents`` and ``name_key``."""
    return with_columns_once(
        filter_entries_with_amount(entries), name_key=name_key("name")
    )


def label_rows(
    validated_rows: DataFrame, entries: DataFrame, *, in_order: bool = False
) -> DataFrame:
    """Add a ``status`` to each validated row: ``rejected``, ``duplicate`` or ``new``.

    By default each import is compared only with the ledger. With ``in_order``, the result is the same as posting
    the imports sequentially by ``source`` and ``import_id``: a key is new only in the first import that has it.

    Both sides are reduced to one row per key before the join, so duplicates cause neither fan-out nor skew.
    The input rows are read more than once, so they should be materialized.
    """
    rows = with_dedup_key(validated_rows)
    import_order = struct("source", "import_id") if in_order else lit(True)
    first_occurrences = rows.groupBy(*DEDUP_KEY).agg(
        F.min(import_order).alias("first_turn")
    )
    new_keys = first_occurrences.join(
        get_keyed_entries(entries).select(*DEDUP_KEY).distinct(),
        list(DEDUP_KEY),
        "left_anti",
    )
    status = (
        when(col("reason").isNotNull(), REJECTED)
        .when(col("first_turn") == import_order, NEW)
        .otherwise(DUPLICATE)
    )
    joined = lookup_join(rows, new_keys, DEDUP_KEY, salt_by=["import_id", "row_idx"])
    return joined.select(*validated_rows.columns, status.alias("status"))


def build_import_preview(
    labelled_rows: DataFrame, max_new_rows: int = 10, max_duplicates: int = 5
) -> DataFrame:
    """Return each import's first new and duplicate rows, with the number omitted per status in ``not_shown``."""
    group_keys = ["import_id", "status"]
    valid_rows = labelled_rows.filter(col("status") != REJECTED)
    row_limit = when(col("status") == NEW, max_new_rows).otherwise(max_duplicates)
    row_rank = row_number().over(Window.partitionBy(*group_keys).orderBy("row_idx"))
    # A constant limit lets Spark keep only each task's top rows before the shuffle.
    top_rows = valid_rows.withColumn("place", row_rank).filter(
        col("place") <= max(max_new_rows, max_duplicates)
    )
    return (
        top_rows.join(valid_rows.groupBy(*group_keys).count(), group_keys)
        .filter(col("place") <= row_limit)
        .select(
            "import_id",
            "source",
            "row_idx",
            "status",
            "date",
            cents_to_amount(col("signed_cents")).alias("amount"),
            "name",
            greatest(col("count") - row_limit, lit(0)).alias("not_shown"),
        )
    )


def double_posted(entries: DataFrame) -> DataFrame:
    """Return the imported entries whose key was also posted by an import with a lower id, ``kept_import_id``."""
    imported_entries = get_keyed_entries(entries.filter("import_id is not null"))
    duplicate_keys = (
        imported_entries.groupBy(*DEDUP_KEY)
        .agg(
            F.min("import_id").alias("kept_import_id"),
            F.max("import_id").alias("last_import_id"),
        )
        .filter("kept_import_id < last_import_id")
    )
    return (
        lookup_join(imported_entries, duplicate_keys, DEDUP_KEY, "inner")
        .filter("import_id > kept_import_id")
        .drop("last_import_id")
    )


def find_imported_entries(entries: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the entries that originate from one of the importable rows.

    Posting preserves a name's internal whitespace, so unlike in the dedup key, it must match exactly here.
    """
    join_keys = ["account_id", "date", "cents", "spelling"]
    normalized_name = upper(trim_whitespace("name"))
    import_keys = (
        rows.withColumn("spelling", normalized_name).select(*join_keys).distinct()
    )
    normalized_entries = with_columns_once(
        entries, cents=entry_abs_cents(), spelling=normalized_name
    )
    return lookup_join(
        normalized_entries, import_keys, join_keys, "left_semi", salt_by=["id"]
    ).select(entries.columns)
