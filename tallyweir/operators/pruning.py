"""Scan-time pruning of large tables, so that jobs read only the data they need."""

import functools
import operator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    bit_or,
    broadcast,
    col,
    date_add,
    date_sub,
    explode,
    expr,
    lit,
    sequence,
)

from tallyweir.functions.dates import month_number
from tallyweir.operators.skew import lookup_join

# Broadcast up to this many short keys (tens of megabytes). This affects only the join strategy, not the results.
MAX_BROADCAST_ROWS = 500_000

_MAX_RANGES = 32
_FILTER_WORDS = 1 << 21
_FILTER_BITS = 4


class MonthStats(NamedTuple):
    """A list of months, as ``month_number`` values, and their total row count."""

    numbers: list[int]
    rows: int

    def hold(self, date: str = "date") -> Column:
        """Return a predicate for dates in these months that supports Parquet row group skipping."""
        gaps = [
            (curr - prev, prev, curr)
            for prev, curr in zip(self.numbers, self.numbers[1:])
        ]
        # Split ranges only at the widest gaps to keep the pushed-down filter small. The isin check makes it exact.
        widest_gaps = sorted(
            gap[1:] for gap in sorted(gaps)[-_MAX_RANGES:] if gap[0] > 1
        )
        bounds = [
            *self.numbers[:1],
            *(number for gap in widest_gaps for number in gap),
            *self.numbers[-1:],
        ]
        range_filters = [
            (col(date) >= _month_start_date(first))
            & (col(date) < _month_start_date(last + 1))
            for first, last in zip(bounds[::2], bounds[1::2])
        ]
        return functools.reduce(operator.or_, range_filters, lit(False)) & month_number(
            date
        ).isin(self.numbers)

    def names(self) -> list[str]:
        """Return the months formatted as ``yyyy-MM``."""
        return [
            f"{(number - 1) // 12:04d}-{(number - 1) % 12 + 1:02d}"
            for number in self.numbers
        ]


def prune_entries_by_rows(
    entries: DataFrame, rows: DataFrame, *, days: int = 0, any_account: bool = False
) -> DataFrame:
    """Filter entries to each row's ``account_id`` and the months within ``days`` of its ``date``.

    Other months are never read, so an outlier date adds only one month. ``rows`` is read twice, so materialize it.
    """
    first_month = month_number(date_sub("date", days))
    last_month = month_number(date_add("date", days))
    account_months = rows.select(
        "account_id", explode(sequence(first_month, last_month)).alias("month_number")
    )
    return prune_entries_by_months(entries, account_months, any_account=any_account)


def prune_entries_by_spans(entries: DataFrame, spans: DataFrame) -> DataFrame:
    """Filter entries to the months that overlap their account's ``first_date`` to ``last_date`` spans."""
    months = explode(sequence(month_number("first_date"), month_number("last_date")))
    return prune_entries_by_months(
        entries, spans.select("account_id", months.alias("month_number"))
    )


def prune_entries_by_months(
    entries: DataFrame, account_months: DataFrame, *, any_account: bool = False
) -> DataFrame:
    """Filter entries to the given ``account_id`` and ``month_number`` pairs, pruning ``month`` partitions if any."""
    month_counts = dict(account_months.groupBy("month_number").count().collect())
    month_stats = MonthStats(sorted(month_counts), sum(month_counts.values()))
    entries = entries.filter(month_stats.hold())
    if "month" in entries.columns:
        entries = entries.filter(col("month").isin(month_stats.names()))
    if any_account:
        return entries
    join_keys = account_months.columns
    keyed_entries = entries.withColumn("month_number", month_number("date"))
    if month_stats.rows <= MAX_BROADCAST_ROWS:
        return keyed_entries.join(
            broadcast(account_months), join_keys, "left_semi"
        ).select(entries.columns)
    candidates = bloom_semi_join(keyed_entries, account_months, join_keys)
    return lookup_join(
        candidates, account_months.distinct(), join_keys, "left_semi"
    ).select(entries.columns)


def prefilter_by_paths(
    files: DataFrame, paths: DataFrame, count: int
) -> tuple[DataFrame, bool]:
    """Filter files by ``count`` materialized paths without a shuffle. Return the result and whether it is exact.

    If there are too many paths to broadcast, a fixed-size Bloom filter is used instead, which allows false positives.
    """
    if count <= MAX_BROADCAST_ROWS:
        return files.join(broadcast(paths.toDF("path")), "path", "left_semi"), True
    return bloom_semi_join(files, paths.toDF("path"), ["path"]), False


def bloom_semi_join(
    rows: DataFrame, keys_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Semi-join ``rows`` to ``keys_df`` with a Bloom filter, without shuffling them. False positives are possible.

    Each key sets a few bits in one of two million words, which bounds the broadcast size.
    """
    hash_sql = f"xxhash64({', '.join(join_keys)})"
    word_idx = expr(
        f"pmod(shiftright({hash_sql}, {6 * _FILTER_BITS}), {_FILTER_WORDS})"
    )
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {6 * i}) & 63))"
            for i in range(_FILTER_BITS)
        )
    )
    bloom_df = broadcast(
        keys_df.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    return rows.join(
        bloom_df,
        (word_idx == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask),
        "left_semi",
    )


def _month_start_date(month: int) -> Column:
    return add_months(lit("1970-01-01").cast("date"), month - 1970 * 12 - 1)
