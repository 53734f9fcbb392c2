"""Skew-resistant joins and window operations that stay parallel when one key has a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    equal_null,
    explode,
    expr,
    lag,
    lit,
    max_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from tallyweir.operators.frames import typed_literal
from tallyweir.storage.scratch import materialize

GROUP_ROWS_SETTING = "spark.tallyweir.groupRows"
_DEFAULT_GROUP_ROWS = 100_000
_MAX_SLICES = 100_000
_SLOTS = 16_384


def group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a group may have before it is split across tasks."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(_DEFAULT_GROUP_ROWS)))


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join possibly skewed facts to a lookup table with one row per key. Keys are null-safe, as in ``groupBy``.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution splits a hot key's
    partition across tasks, but only when both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. An aggregation on the same keys, before or after, would prevent
    that. Adding a hash of the keys to the condition gives the join its own shuffles and a cheap sort key.

    Spark measures skew in compressed bytes, which underestimates partitions of similar rows. If expensive
    per-row work follows, pass columns that distinguish the fact rows as ``salt_by``: the keys are then counted
    in an extra pass, and the hot keys are salted.
    """
    schema = facts.schema
    lookup_keys = [f"_found_{key}" for key in keys]
    facts = facts.withColumn("_hash", xxhash64(*keys))
    table = table.select(
        *(
            col(key).cast(schema[key].dataType).alias(alias)
            for key, alias in zip(keys, lookup_keys)
        ),
        *(name for name in table.columns if name not in keys),
    ).withColumn("_found_hash", xxhash64(*lookup_keys))
    if salt_by and not _is_broadcastable(table):
        facts, table = _salt_hot_keys(facts, table, salt_by)
    join_condition = [
        col("_hash") == col("_found_hash"),
        *map(equal_null, keys, lookup_keys),
    ]
    return facts.join(table, join_condition, how).drop(
        "_hash", "_found_hash", *lookup_keys
    )


def _is_broadcastable(table: DataFrame) -> bool:
    """Return whether Spark's size estimate allows a broadcast join, which needs no salting."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _salt_hot_keys(
    facts: DataFrame, table: DataFrame, salt_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt the join hash of facts with hot keys, and replicate the matching lookup row for each salt.

    Keys are counted in a fixed number of hash slots, so the count needs almost no shuffle and its result is
    bounded. Each salt covers at least twice the average slot's rows, so the table grows by at most 50%.
    """
    max_rows = group_rows(facts.sparkSession)
    slot_counts = facts.groupBy(pmod("_hash", lit(_SLOTS))).count()
    hot_counts = dict(slot_counts.filter(col("count") > max_rows).collect())
    rows_per_salt = max(max_rows / 4, 2 * sum(hot_counts.values()) / _SLOTS)
    salts_per_slot = [
        math.ceil(hot_counts.get(slot, 1) / max(rows_per_salt, 1))
        for slot in range(_SLOTS)
    ]
    if max(salts_per_slot) == 1:
        return facts, table

    def get_salt_count(hash_col: str) -> Column:
        return typed_literal(salts_per_slot, "array<int>")[pmod(hash_col, lit(_SLOTS))]

    salt = pmod(xxhash64(*salt_by), get_salt_count("_hash"))
    replicated = table.withColumn(
        "_salt", explode(sequence(lit(0), get_salt_count("_found_hash") - 1))
    )
    return (
        facts.withColumn("_hash", col("_hash").bitwiseXOR(salt)),
        replicated.withColumn("_found_hash", expr("_found_hash ^ _salt")).drop("_salt"),
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_by: str
) -> DataFrame:
    """Run a many-to-many inner join in which a single key may produce too many pairs for one task.

    Each key's right rows are split into tiles by a hash of ``tile_by``, and its left rows are replicated to every tile.
    """
    rows_per_tile = group_rows(right.sparkSession) ** 0.5
    hot_keys = (
        right.groupBy(*keys)
        .agg(ceil(F.count("*") / rows_per_tile).alias("_tiles"))
        .filter("_tiles > 1")
    )
    hot_keys = materialize(hot_keys)
    num_tiles = coalesce("_tiles", lit(1))
    right = lookup_join(right, hot_keys, keys).withColumn(
        "_tile", pmod(xxhash64(tile_by), num_tiles)
    )
    left = lookup_join(left, hot_keys, keys).withColumn(
        "_tile", explode(sequence(lit(0), num_tiles - 1))
    )
    return left.join(right.hint("merge"), [*keys, "_tile"]).drop("_tile", "_tiles")


def preaggregate_hot_keys(
    rows: DataFrame, keys: Sequence[str], counted: DataFrame
) -> DataFrame:
    """Collapse duplicate rows of hot keys into one row with their ``count``. All other rows get a ``count`` of 1.

    Before a window, this stops a hot key from overloading one task without the full shuffle that ``groupBy`` needs.
    Keys are counted in a fixed number of hash slots over ``counted``: either ``rows`` or a cheaper upstream scan.
    """
    slot = pmod(xxhash64(*keys), lit(_SLOTS))
    slot_counts = dict(counted.groupBy(slot).count().collect())
    # In a large table every slot exceeds the row limit, so a hot slot must also be well above the average.
    threshold = max(
        group_rows(rows.sparkSession), 2 * sum(slot_counts.values()) / _SLOTS
    )
    hot_slots = [slot_id for slot_id, count in slot_counts.items() if count > threshold]
    unaggregated = rows.withColumn("count", lit(1).cast("bigint"))
    if not hot_slots:
        return unaggregated
    return unaggregated.filter(~slot.isin(hot_slots)).union(
        rows.filter(slot.isin(hot_slots)).groupBy(rows.columns).count()
    )


def _split_large_groups(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of groups that fit in a task, and those of any larger groups range-partitioned by ``_slice``."""
    rows = materialize(rows)
    max_rows = group_rows(rows.sparkSession)
    large_groups = (
        rows.groupBy(*group)
        .agg(F.count("*").alias("_rows"))
        .filter(col("_rows") > max_rows)
    )
    large_row_count = large_groups.agg(F.sum("_rows")).first()[0]
    if not large_row_count:
        return rows, None
    large_groups = materialize(large_groups.drop("_rows"))
    num_slices = min(math.ceil(large_row_count / max_rows), _MAX_SLICES)
    partitioned = lookup_join(
        rows, large_groups, group, "left_semi"
    ).repartitionByRange(num_slices, *group, *order)
    # Range bounds come from a sample, so materialize the slice ids to keep them consistent for every reader.
    return lookup_join(rows, large_groups, group, "left_anti"), materialize(
        partitioned.withColumn("_slice", spark_partition_id())
    )


def with_running_total(
    rows: DataFrame,
    name: str,
    value: Column,
    group: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group. ``order`` must be unique within a group.

    Large groups are summed per slice, and each slice is then offset by the total of the preceding slices.
    """

    def cumulative_sum(*keys: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(*order)
        return F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    small, sliced = _split_large_groups(rows, group, order)
    small = small.withColumn(name, cumulative_sum(*group))
    if sliced is None:
        return small
    offset_window = (
        Window.partitionBy(*group)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_totals = sliced.groupBy(*group, "_slice").agg(F.sum(value).alias("_total"))
    offsets = slice_totals.select(
        *group, "_slice", F.sum("_total").over(offset_window).alias("_offset")
    )
    large = lookup_join(
        sliced.withColumn(name, cumulative_sum(*group, "_slice")),
        offsets,
        [*group, "_slice"],
    )
    return small.unionByName(
        large.withColumn(name, col(name) + zeroifnull("_offset")).drop(
            "_slice", "_offset"
        )
    )


def with_rank(
    rows: DataFrame, name: str, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based row number within its group."""
    return with_running_total(rows, name, lit(1), group, order)


def with_lag(
    rows: DataFrame,
    name: str,
    columns: Sequence[str],
    group: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add a struct of the previous row's ``columns``, or null for a group's first row.

    In large groups, the first row of each slice takes its values from the last row of the previous slice.
    """
    value = struct(*columns)

    def lag_over(*keys: str) -> Column:
        return lag(value).over(Window.partitionBy(*keys).orderBy(*order))

    small, sliced = _split_large_groups(rows, group, order)
    small = small.withColumn(name, lag_over(*group))
    if sliced is None:
        return small
    slice_ends = sliced.groupBy(*group, "_slice").agg(
        max_by(value, struct(*order)).alias("_end")
    )
    prev_slice_ends = slice_ends.withColumn(
        "_end", lag("_end").over(Window.partitionBy(*group).orderBy("_slice"))
    )
    large = lookup_join(
        sliced.withColumn(name, lag_over(*group, "_slice")),
        prev_slice_ends,
        [*group, "_slice"],
    )
    return small.unionByName(
        large.withColumn(name, coalesce(name, "_end")).drop("_slice", "_end")
    )
