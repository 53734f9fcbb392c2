"""Infer one date format per import, so that an ambiguous ``04/05/2025`` is parsed consistently with ``13/05/2025``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    get,
    try_element_at,
)

from tallyweir.functions.dates import parse_date
from tallyweir.functions.money import amount_cents
from tallyweir.functions.text import trim_whitespace
from tallyweir.operators.dedup import validate_parsed_rows, deduplicate_import_rows
from tallyweir.operators.frames import typed_literal, with_columns_once
from tallyweir.operators.skew import lookup_join
from tallyweir.storage.scratch import materialize


def validate_with_date_formats(
    import_rows: DataFrame,
    formats: Sequence[str],
    overrides: Mapping[int, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows validated with their import's date format, and the ``date_format`` of each ``import_id``.

    An import uses its format in ``overrides`` if it has one, and otherwise the one in ``formats`` that parses
    the most of its rows. Ties go to the earliest format.
    """
    if not formats:
        raise ValueError("expected at least one date format")
    overrides, candidate_formats = overrides or {}, list(dict.fromkeys(formats))
    all_formats = list(dict.fromkeys([*candidate_formats, *overrides.values()]))
    rows = with_columns_once(
        deduplicate_import_rows(import_rows), text=trim_whitespace("date")
    )
    rows = materialize(
        rows.withColumn(
            "readings", array(*(parse_date(col("text"), fmt) for fmt in all_formats))
        )
    )

    parsed_counts = array(
        *(count(col("readings")[index]) for index in range(len(candidate_formats)))
    )
    override_indexes = typed_literal(
        {import_id: all_formats.index(fmt) for import_id, fmt in overrides.items()},
        "map<string,int>",
    )
    format_index = coalesce(
        try_element_at(override_indexes, col("import_id").cast("string")),
        array_position(parsed_counts, array_max(parsed_counts)).cast("int") - 1,
    )
    selected_formats = materialize(
        rows.groupBy("import_id").agg(format_index.alias("choice"))
    )
    parsed_rows = lookup_join(rows, selected_formats, ["import_id"]).withColumn(
        "booked_on", get("readings", "choice")
    )
    validated_rows = validate_parsed_rows(
        with_columns_once(
            parsed_rows.drop("text", "readings", "choice"),
            signed_cents=amount_cents("amount"),
        )
    )
    return validated_rows, selected_formats.select(
        "import_id",
        get(typed_literal(all_formats, "array<string>"), "choice").alias("date_format"),
    )
