"""One-to-one reconciliation of statement rows against ledger entries.

A row and an entry can match if they share a *series* key (account, absolute amount and name key) and their dates
are within a few days. Matching is greedy: nearest dates first, then by ``row_idx``, then by entry id. Within a
series, rows on the same day have the same candidate entries and differ only in order, and vice versa. Matches can
therefore be derived from ranks without generating the candidate pairs.
"""

import collections
import dataclasses
import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    sequence,
    unix_date,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyweir.operators.dedup import DEDUP_KEY, get_keyed_entries
from tallyweir.operators.frames import repartition_for_expansion
from tallyweir.operators.near_matches import MAX_DAYS_APART
from tallyweir.operators.pruning import prune_entries_by_rows
from tallyweir.operators.skew import group_rows, lookup_join, with_lag, with_rank
from tallyweir.storage.scratch import materialize

_SERIES_KEY = ["account_id", "cents", "name_key"]
_IMPORT_DAY_KEY = ["import_id", *DEDUP_KEY]
_MATCH_GROUP_KEY = ["import_id", *_SERIES_KEY, "stretch"]
_PAIR_COLUMNS = ("import_id", "row_idx", "entry_id", "days_apart")
# A segment matches `size` consecutive rows of one day, in order, with as many entries of another day,
# starting at `row_rank` and `entry_rank`.
_SEGMENT_SCHEMA = (
    "import_id bigint, account_id string, cents bigint, name_key string, "
    "row_day int, row_rank bigint, entry_day int, entry_rank bigint, size bigint"
)


@dataclasses.dataclass(slots=True)
class _RankRange:
    """A run of same-day rows or entries that are consecutive in their match group's sort order."""

    turn: int
    day: int
    rank: int
    size: int


def match_one_to_one(
    rows: DataFrame, entries: DataFrame, max_days: int = MAX_DAYS_APART
) -> DataFrame:
    """Return the matched pairs as ``import_id``, ``row_idx``, ``entry_id`` and ``days_apart``.

    Each import is matched independently.
    """
    rows = with_rank(
        rows.select(*_IMPORT_DAY_KEY, "row_idx"), "rank", _IMPORT_DAY_KEY, ["row_idx"]
    )
    entries = get_keyed_entries(
        prune_entries_by_rows(entries, rows, days=max_days)
    ).select(*DEDUP_KEY, col("id").alias("entry_id"))
    entries = lookup_join(
        entries,
        rows.select(*_SERIES_KEY).distinct(),
        _SERIES_KEY,
        "left_semi",
        salt_by=["entry_id"],
    )
    entries = materialize(with_rank(entries, "rank", DEDUP_KEY, ["entry_id"]))

    rows = materialize(lookup_join(rows, entries, [*DEDUP_KEY, "rank"]))
    same_day_pairs = rows.where("entry_id is not null").withColumn("days_apart", lit(0))
    unmatched = materialize(
        _select_unmatched(
            rows, entries, materialize(_find_candidate_days(rows, entries, max_days))
        )
    )
    pairs = _explode_ranges(_match_rank_ranges(unmatched, max_days), col("size"))
    for side, id_col in (("row", "row_idx"), ("entry", "entry_id")):
        key_columns = {
            "date": date_from_unix_date(f"{side}_day"),
            "rank": col(f"{side}_rank") + col("step"),
        }
        id_lookup = unmatched.where(isnotnull(id_col)).select(
            *_IMPORT_DAY_KEY, "rank", id_col
        )
        pairs = pairs.withColumns(key_columns).join(
            id_lookup, [*_IMPORT_DAY_KEY, "rank"]
        )
    cross_day_pairs = pairs.withColumn(
        "days_apart", F.abs(col("row_day") - col("entry_day"))
    )
    return same_day_pairs.select(*_PAIR_COLUMNS).union(
        cross_day_pairs.select(*_PAIR_COLUMNS)
    )


def _find_candidate_days(
    rows: DataFrame, entries: DataFrame, max_days: int
) -> DataFrame:
    """Return the days with import rows or ledger entries that are candidates for a cross-day match.

    The candidates are the ranks from ``first_rank`` to ``last_rank``: those left after same-day matching, capped
    at the other side's unmatched count within ``max_days``. Days are sessionized into match groups (``stretch``),
    with a new group starting after a gap of more than ``max_days``.
    """
    row_counts = rows.groupBy(*_IMPORT_DAY_KEY).agg(
        count("*").alias("rows"), count("entry_id").alias("paired")
    )
    max_shift = when(col("rows") > col("paired"), max_days).otherwise(0)
    daily_counts = (
        lookup_join(
            row_counts,
            entries.select(*_SERIES_KEY).distinct(),
            _SERIES_KEY,
            "left_semi",
        )
        .withColumn("shift", explode(sequence(-max_shift, max_shift)))
        .groupBy("import_id", *_SERIES_KEY, date_add("date", "shift").alias("date"))
        .agg(F.sum(when(col("shift") == 0, col("rows")).otherwise(0)).alias("rows"))
    )
    daily_counts = lookup_join(
        daily_counts,
        entries.groupBy(*DEDUP_KEY).agg(count("*").alias("entries")),
        DEDUP_KEY,
    ).fillna({"entries": 0})

    # These window partitions hold one row per day, so their size is bounded by the number of days.
    date_window = Window.partitionBy("import_id", *_SERIES_KEY).orderBy(
        unix_date("date")
    )
    tolerance_window = date_window.rangeBetween(-max_days, max_days)
    matched_count = least("rows", "entries")
    is_row = col("rows") > col("entries")
    unmatched_entry_count, unmatched_row_count = (
        F.sum(col(side) - matched_count).over(tolerance_window)
        for side in ("entries", "rows")
    )
    last_rank = least(
        greatest("rows", "entries"),
        matched_count
        + when(is_row, unmatched_entry_count).otherwise(unmatched_row_count),
    )
    return (
        daily_counts.where("rows != entries")
        .withColumns(
            {"is_row": is_row, "first_rank": matched_count + 1, "last_rank": last_rank}
        )
        .where("first_rank <= last_rank")
        .withColumn(
            "starts_stretch", datediff("date", lag("date").over(date_window)) > max_days
        )
        .withColumn("stretch", count_if("starts_stretch").over(date_window))
        .select(*_MATCH_GROUP_KEY, "date", "is_row", "first_rank", "last_rank")
    )


def _select_unmatched(
    rows: DataFrame, entries: DataFrame, candidate_days: DataFrame
) -> DataFrame:
    """Return the unmatched rows and entries within each candidate day's rank range."""
    columns = [
        *_MATCH_GROUP_KEY,
        "date",
        "is_row",
        "rank",
        "last_rank",
        "row_idx",
        "entry_id",
    ]
    unmatched_rows = lookup_join(
        rows.where("entry_id is null"),
        candidate_days.where("is_row"),
        _IMPORT_DAY_KEY,
        "inner",
    )
    entry_ranks = _explode_ranges(
        candidate_days.where("not is_row"), expr("last_rank - first_rank + 1")
    )
    entry_ranks = entry_ranks.withColumns(
        {"rank": expr("first_rank + step"), "row_idx": lit(None)}
    )
    unmatched_entries = lookup_join(entry_ranks, entries, [*DEDUP_KEY, "rank"], "inner")
    return (
        unmatched_rows.where("rank <= last_rank")
        .select(*columns)
        .union(unmatched_entries.select(*columns))
    )


def _explode_ranges(ranges: DataFrame, size: Column) -> DataFrame:
    """Repeat each row ``size`` times with a zero-based ``step``, chunking and repartitioning long ranges first."""
    chunk_size = group_rows(ranges.sparkSession)
    chunks = ranges.withColumn(
        "step", explode(sequence(lit(0), size - 1, lit(chunk_size)))
    )
    repartitioned = repartition_for_expansion(chunks, *chunks.columns)
    return repartitioned.withColumn(
        "step", explode(sequence("step", least(size, col("step") + chunk_size) - 1))
    )


def _match_rank_ranges(unmatched: DataFrame, max_days: int) -> DataFrame:
    """Match the rows and entries of each match group and return the matches as segments.

    When days compete for the same candidates, each match depends on the previous ones, so a single task must
    process the group sequentially. It receives only the first record of each run, so a run of duplicate keys
    costs the same as a single record.
    """
    order_cols = ["row_idx", "entry_id"]
    schema = StructType.fromDDL(_SEGMENT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
        match_groups = itertools.groupby(records, itemgetter(*_MATCH_GROUP_KEY))
        segments = (
            (*key[:-1], *segment)
            for key, group in match_groups
            for segment in _match_group_greedily(group, max_days)
        )
        while chunk := list(itertools.islice(segments, 10_000)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    with_previous = with_lag(
        unmatched, "previous", ["date"], [*_MATCH_GROUP_KEY, "is_row"], order_cols
    )
    run_starts = with_previous.where("previous.date is distinct from date").withColumn(
        "day", unix_date("date")
    )
    sorted_starts = run_starts.repartition(*_MATCH_GROUP_KEY).sortWithinPartitions(
        *_MATCH_GROUP_KEY, *order_cols
    )
    return sorted_starts.select(
        *_MATCH_GROUP_KEY, "is_row", "day", "rank", "last_rank"
    ).mapInArrow(match_partition, schema)


def _match_group_greedily(run_starts: Iterable[dict], max_days: int) -> Iterator[tuple]:
    row_runs = []
    runs_by_day = collections.defaultdict(collections.deque)
    for position, start in enumerate(run_starts):
        run = _RankRange(
            position,
            start["day"],
            start["rank"],
            size=start["last_rank"] - start["rank"] + 1,
        )
        same_day_runs = runs_by_day[start["is_row"], run.day]
        if same_day_runs:
            same_day_runs[-1].size -= run.size
        same_day_runs.append(run)
        if start["is_row"]:
            row_runs.append(run)
    for days_apart, row_run in itertools.product(range(1, max_days + 1), row_runs):
        entry_queues = [
            runs_by_day[False, row_run.day - days_apart],
            runs_by_day[False, row_run.day + days_apart],
        ]
        while row_run.size and any(entry_queues):
            queue = min(filter(None, entry_queues), key=lambda runs: runs[0].turn)
            entry_run = queue[0]
            match_count = min(row_run.size, entry_run.size)
            yield row_run.day, row_run.rank, entry_run.day, entry_run.rank, match_count
            for run in (row_run, entry_run):
                run.rank += match_count
                run.size -= match_count
            if not entry_run.size:
                queue.popleft()
