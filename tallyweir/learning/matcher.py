"""Unsupervised record linkage: estimate the probability that a statement row matches a ledger entry.

Candidate pairs are grouped by *comparison vector*: name agreement, amount agreement, and whether the entry was
entered manually. Pairs more than a week apart are treated as non-matches (decoys) and give the daily rate of
chance pairs for each vector. At shorter distances, any excess over that rate is attributed to true matches. This
is the target-decoy estimate of Elias and Gygi (2007), applied to the patterns of Fellegi and Sunter (1969).
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    array_remove,
    array_union,
    broadcast,
    col,
    datediff,
    explode,
    expr,
    greatest,
    isnull,
    levenshtein,
    lit,
    min_by,
    posexplode,
    size,
    split,
    struct,
    when,
)

from tallyweir.functions.dates import date_bucket, nearby_date_buckets
from tallyweir.functions.text import phrase
from tallyweir.operators.dedup import DEDUP_KEY, get_keyed_entries
from tallyweir.operators.near_matches import MAX_EDITS
from tallyweir.operators.pruning import prune_entries_by_rows
from tallyweir.operators.skew import group_rows, tiled_join, lookup_join
from tallyweir.storage.scratch import materialize

FEATURE_COLUMNS = ("name_agreement", "amount_agreement", "hand_typed")
MODEL_SCHEMA = "name_agreement string, amount_agreement string, hand_typed boolean, days_apart int, match_probability double"

_NAME_AGREEMENT_LEVELS = (
    "same",
    "typo",
    "same_words",
    "most_words",
    "some_words",
    "different",
)
_MATCH_WINDOW_DAYS = 7
_CANDIDATE_WINDOW_DAYS = 14
_AMOUNT_TOLERANCE = 0.05


def generate_candidate_pairs(
    rows: DataFrame, entries: DataFrame, *, by_evidence: bool = False
) -> DataFrame:
    """Return candidate (row key, ``entry_id``) pairs from the same account within two weeks, with their features.

    An entry is a candidate if it has the same amount or the same words as the row. Duplicate entries count once.
    Candidates with equal words, amount, features and date distance are aggregated into one pair with their minimum
    id and their count in ``entries``, so no candidate masks a better match or is left out of the counts.

    With ``by_evidence``, candidates are aggregated by features and date distance only. This yields the same model
    and best matches, and bounds the number of pairs per key regardless of the account's transaction volume.
    """
    row_keys = materialize(
        rows.select(*DEDUP_KEY).distinct().withColumn("phrase", phrase("name_key"))
    )
    entry_keys = get_keyed_entries(
        prune_entries_by_rows(entries, row_keys, days=_CANDIDATE_WINDOW_DAYS)
    )
    entry_keys = entry_keys.groupBy(
        *DEDUP_KEY, isnull("import_id").alias("hand_typed")
    ).agg(F.min("id").alias("entry_id"))
    candidates = _join_entries_by_block(
        row_keys, materialize(entry_keys.withColumn("phrase", phrase("name_key")))
    )

    intersection_size, union_size = (
        size(set_op(_distinct_words("phrase"), _distinct_words("other_phrase")))
        for set_op in (array_intersect, array_union)
    )
    name_agreement = (
        when(expr("name_key = other_name"), "same")
        .when(levenshtein("name_key", "other_name", MAX_EDITS) >= 0, "typo")
        .when(expr("phrase = other_phrase"), "same_words")
        .when(2 * intersection_size > union_size, "most_words")
        .when(intersection_size > 0, "some_words")
        .otherwise("different")
    )
    amount_diff = F.abs(col("cents") - col("other_cents"))
    is_close = amount_diff <= col("cents") * _AMOUNT_TOLERANCE
    amount_agreement = (
        when(amount_diff == 0, "same").when(is_close, "close").otherwise("different")
    )
    features = (
        name_agreement.alias("name_agreement"),
        amount_agreement.alias("amount_agreement"),
        "hand_typed",
    )
    detail_cols = () if by_evidence else ("other_phrase", "other_cents")
    group_cols = [*DEDUP_KEY, *detail_cols, *FEATURE_COLUMNS, "days_apart"]
    raw_pairs = candidates.select(
        *DEDUP_KEY,
        *detail_cols,
        *features,
        "days_apart",
        "entry_id",
        lit(1).cast("bigint").alias("entries")
    )
    grouped = _pre_aggregate_pairs(raw_pairs, group_cols).groupBy(*group_cols)
    pairs = grouped.agg(
        F.min("entry_id").alias("entry_id"), F.sum("entries").alias("entries")
    )
    return materialize(
        pairs.select(*DEDUP_KEY, "entry_id", *FEATURE_COLUMNS, "days_apart", "entries")
    )


def fit(pairs: DataFrame) -> DataFrame:
    """Estimate the ``match_probability`` for each comparison vector and date distance."""
    counts = pairs.groupBy(*FEATURE_COLUMNS, "days_apart").agg(
        F.sum("entries").alias("count")
    )
    # Each window partition has one row per distance. A nonzero distance covers two days, one in each direction.
    feature_window = Window.partitionBy(*FEATURE_COLUMNS)
    decoy_count = F.sum(
        when(col("days_apart") > _MATCH_WINDOW_DAYS, col("count")).otherwise(0)
    ).over(feature_window)
    expected_by_chance = (
        (decoy_count + 1)
        / (_CANDIDATE_WINDOW_DAYS - _MATCH_WINDOW_DAYS)
        * when(col("days_apart") == 0, 0.5).otherwise(1)
    )
    probability = greatest(col("count") - expected_by_chance, lit(0)) / (
        col("count") + 1
    )
    return (
        counts.withColumn("estimate", probability)
        .filter(col("days_apart") <= _MATCH_WINDOW_DAYS)
        .withColumn(
            "match_probability",
            F.min("estimate").over(feature_window.orderBy("days_apart")),
        )
        .drop("count", "estimate")
    )


def select_best_matches(
    rows: DataFrame, pairs: DataFrame, model: DataFrame
) -> DataFrame:
    """Return the most probable entry, its features and its probability for each row with a candidate within a week."""
    # Safe to broadcast: the model has one row per comparison vector and distance, at most 288.
    scored = pairs.join(broadcast(model), [*FEATURE_COLUMNS, "days_apart"])
    candidate = struct("entry_id", *FEATURE_COLUMNS, "days_apart", "match_probability")
    name_rank = array_position(lit(list(_NAME_AGREEMENT_LEVELS)), col("name_agreement"))
    best_match = min_by(
        candidate,
        struct(-col("match_probability"), name_rank, "days_apart", "entry_id"),
    ).alias("best")
    matched = lookup_join(
        rows, scored.groupBy(*DEDUP_KEY).agg(best_match), DEDUP_KEY, "inner"
    )
    return matched.select("import_id", "row_idx", "best.*").distinct()


def _distinct_words(col_name: str) -> Column:
    return array_remove(array_distinct(split(col_name, " ")), "")


def _pre_aggregate_pairs(pairs: DataFrame, group_cols: list[str]) -> DataFrame:
    """Partially aggregate pairs by ``group_cols`` right after the join, while each tile's pairs are contiguous.

    To compute the minimum of a string column, Spark would otherwise sort all pairs and spill them to disk.
    """
    max_buffered_rows = group_rows(pairs.sparkSession)

    def aggregate_batches(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(buffer).group_by(group_cols, use_threads=False)
        totals = groups.aggregate([("entry_id", "min"), ("entries", "sum")])
        columns = totals.select([*group_cols, "entry_id_min", "entries_sum"]).columns
        return pa.table(columns, schema=buffer[0].schema).to_batches()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > max_buffered_rows:
                buffer = aggregate_batches(buffer)
                if sum(map(len, buffer)) > max_buffered_rows / 2:
                    yield from buffer
                    buffer = []
        if buffer:
            yield from aggregate_batches(buffer)

    return pairs.mapInArrow(aggregate_partition, pairs.schema)


def _add_blocking_keys(keys: DataFrame) -> DataFrame:
    """Emit one row per blocking key (``block``): the amount and, if non-empty, the phrase, which has no digits."""
    blocks = array_remove(array(col("cents").cast("string"), "phrase"), "")
    return keys.select("*", posexplode(blocks).alias("by_words", "block"))


def _join_entries_by_block(row_keys: DataFrame, entry_keys: DataFrame) -> DataFrame:
    """Join each row key exactly once to every entry in the candidate date window that shares a blocking key."""
    renames = {
        "date": "other_date",
        "cents": "other_cents",
        "name_key": "other_name",
        "phrase": "other_phrase",
    }
    entry_blocks = (
        _add_blocking_keys(entry_keys)
        .withColumn("period", date_bucket("date", _CANDIDATE_WINDOW_DAYS))
        .withColumnsRenamed(renames)
    )
    row_blocks = _add_blocking_keys(row_keys).withColumn(
        "period", explode(nearby_date_buckets("date", _CANDIDATE_WINDOW_DAYS))
    )
    # Tile the row keys rather than the entries, so a single task sees all of a key's candidates within a block.
    row_blocks = row_blocks.withColumn("key", F.hash(*DEDUP_KEY))
    pairs = tiled_join(
        entry_blocks, row_blocks, ["account_id", "by_words", "block", "period"], "key"
    )
    unique_pairs = pairs.filter("by_words = 0 or cents != other_cents")
    with_distance = unique_pairs.withColumn(
        "days_apart", F.abs(datediff("date", "other_date"))
    )
    return with_distance.filter(col("days_apart") <= _CANDIDATE_WINDOW_DAYS)
