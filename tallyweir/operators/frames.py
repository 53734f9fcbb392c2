"""Small helpers for shaping DataFrame plans."""

import functools
import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit, struct

# Rules and bank profiles are embedded in the query plan, so their number must be capped.
MAX_CONFIG_ROWS = 10_000


def typed_literal(value: object, data_type: str) -> Column:
    """Encode nested lists and dictionaries as one literal of the given type, which Spark decodes during planning."""
    return from_json(lit(json.dumps(value)), data_type)


def create_small_df(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from a few records. Unlike with ``createDataFrame``, reading it starts no Python worker."""
    return spark.range(0, 1, 1, 1).select(
        inline(typed_literal(records, f"array<struct<{schema}>>"))
    )


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each exactly once per row.

    After ``withColumns``, Catalyst copies an expression into every downstream filter on it. It doesn't push
    filters through a generator, so the columns are produced by inlining an array of one struct.
    """
    computed = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(
        *(name for name in rows.columns if name not in columns), inline(array(computed))
    )


def spread(rows: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition a small scan, or ``rows`` derived from one, across all cores before expensive per-row work.

    A scan that already has more partitions than there are cores is not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if (rows if scan is None else scan).rdd.getNumPartitions() <= num_cores
        else rows
    )


def repartition_for_expansion(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows before a large fan-out. Based on their current size, Spark would use too few partitions."""
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(num_partitions, *keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return functools.reduce(lambda left, right: left.unionByName(right), dfs)


def collect_config_table(table: DataFrame, description: str) -> list[Row]:
    """Collect a configuration table to the driver, raising ``ValueError`` if it exceeds ``MAX_CONFIG_ROWS``."""
    rows = table.take(MAX_CONFIG_ROWS + 1)
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(f"expected at most {MAX_CONFIG_ROWS} {description}")
    return rows
