"""Date ranges (spans) covered by imports in each account."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    unix_date,
)

from tallyweir.operators.pruning import prune_entries_by_spans
from tallyweir.operators.skew import lookup_join
from tallyweir.storage.scratch import materialize

_BLOCK_DAYS = 32


def compute_import_spans(rows: DataFrame) -> DataFrame:
    """Return the ``first_date`` and ``last_date`` of the importable rows for each import and account."""
    return rows.groupBy("import_id", "account_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def find_entries_covered_by_spans(entries: DataFrame, spans: DataFrame) -> DataFrame:
    """Return entries dated within a span of their account, with the ``imports`` count and ``first_import_id``.

    A range join would pair every entry of a high-volume account with every one of its imports. Instead, spans
    are pre-aggregated into a calendar with one row per account and block of days. Each entry is equi-joined
    to its block and looks up its day by index.
    """
    spans = materialize(spans)
    candidates = prune_entries_by_spans(entries, spans).withColumn(
        "block", _date_block("date")
    )
    joined = lookup_join(
        candidates, _build_coverage_calendar(spans), ["account_id", "block"], "inner"
    )
    day_coverage = get("days", pmod(unix_date("date"), lit(_BLOCK_DAYS)))
    return (
        joined.withColumn("day", day_coverage)
        .select(*entries.columns, "day.*")
        .filter("imports > 0")
    )


def coverage_gaps(spans: DataFrame, min_days: int = 28) -> DataFrame:
    """Return the uncovered date ranges of at least ``min_days`` between each account's spans."""
    # Aggregate to one row per start date, so the window partition size is bounded by the number of days.
    spans_by_start = spans.groupBy("account_id", "first_date").agg(
        F.max("last_date").alias("last_date")
    )
    preceding_window = (
        Window.partitionBy("account_id")
        .orderBy("first_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = spans_by_start.select(
        "account_id",
        date_add(F.max("last_date").over(preceding_window), 1).alias("gap_start"),
        date_sub("first_date", 1).alias("gap_end"),
    )
    return gaps.withColumn("days", datediff("gap_end", "gap_start") + 1).filter(
        col("days") >= min_days
    )


def _date_block(date_col: str) -> Column:
    return floor(unix_date(date_col) / _BLOCK_DAYS)


def _build_coverage_calendar(spans: DataFrame) -> DataFrame:
    block_start = col("block") * _BLOCK_DAYS
    # Clipping spans to a block leaves at most 528 distinct intervals, regardless of the number of imports.
    block_intervals = (
        spans.withColumn(
            "block",
            explode(sequence(_date_block("first_date"), _date_block("last_date"))),
        )
        .groupBy(
            "account_id",
            "block",
            greatest(unix_date("first_date") - block_start, lit(0)).alias("since"),
            least(unix_date("last_date") - block_start, lit(_BLOCK_DAYS - 1)).alias(
                "until"
            ),
        )
        .agg(count("*").alias("imports"), F.min("import_id").alias("first_import_id"))
        .groupBy("account_id", "block")
        .agg(
            collect_list(struct("since", "until", "imports", "first_import_id")).alias(
                "shapes"
            )
        )
    )

    def compute_day_coverage(day_offset: Column) -> Column:
        covering = F.filter(
            "shapes",
            lambda interval: day_offset.between(interval.since, interval.until),
        )
        import_count = aggregate(
            covering.imports, lit(0).cast("long"), lambda acc, x: acc + x
        )
        return struct(
            import_count.alias("imports"),
            array_min(covering.first_import_id).alias("first_import_id"),
        )

    daily_coverage = transform(
        sequence(lit(0), lit(_BLOCK_DAYS - 1)), compute_day_coverage
    )
    return block_intervals.select("account_id", "block", daily_coverage.alias("days"))
