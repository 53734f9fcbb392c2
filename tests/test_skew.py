"""Test that skew handling distributes hot keys across tasks without changing results."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lag,
    spark_partition_id,
    struct,
    when,
)

from tallyweir.operators import components
from tallyweir.operators.frames import MAX_CONFIG_ROWS, collect_config_table
from tallyweir.operators.pairs import generate_group_pairs
from tallyweir.operators.skew import (
    tiled_join,
    lookup_join,
    with_lag,
    with_running_total,
)
from tests import plain
from tests.support import to_multiset, get_final_plan, create_df, override_spark_conf

pytestmark = pytest.mark.usefixtures("as_if_large")

MANY_PARTITIONS_CONFIG = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_skewed_df(spark, num_rows: int):
    """Create a DataFrame in which one third of the rows have a null key."""
    return spark.range(0, num_rows, 1, 8).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % (num_rows // 5))
    )


def get_max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_aqe_splits_skewed_lookup_join_between_aggregations(spark):
    facts_df = create_skewed_df(spark, 60_000)
    small_partitions_config = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with override_spark_conf(spark, MANY_PARTITIONS_CONFIG | small_partitions_config):
        counts_df = facts_df.groupBy("key").count()
        plans = [
            get_final_plan(
                joined_df.groupBy("key").agg(F.sum(col("id") + col("count")))
            )
            for joined_df in (
                lookup_join(facts_df, counts_df, ["key"]),
                facts_df.join(counts_df, "key", "left"),
            )
        ]
    assert ["skew=true" in plan for plan in plans] == [True, False]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salting_distributes_hot_key_and_preserves_result(spark, how):
    facts_df = create_skewed_df(spark, 6_000)
    lookup_df = facts_df.filter("key is null or key % 2 = 0").groupBy("key").count()
    with override_spark_conf(spark, MANY_PARTITIONS_CONFIG):
        salted_df = lookup_join(facts_df, lookup_df, ["key"], how, salt_by=["id"])
        assert get_max_partition_fraction(salted_df) < 0.1
    assert to_multiset(salted_df) == to_multiset(
        lookup_join(facts_df, lookup_df, ["key"], how)
    )


def test_all_hot_keys_are_salted_regardless_of_count(spark):
    facts_df = spark.range(0, 6_000, 1, 8).withColumn("key", col("id") % 100)
    with override_spark_conf(spark, MANY_PARTITIONS_CONFIG):
        salted_df = lookup_join(
            facts_df, facts_df.groupBy("key").count(), ["key"], salt_by=["id"]
        )
        task_counts_df = (
            salted_df.withColumn("task", spark_partition_id())
            .groupBy("key", "count")
            .agg(count_distinct("task"))
        )
        assert min(count for *_, count in task_counts_df.collect()) > 5


def test_tiled_join_distributes_key_skewed_on_both_sides(spark):
    members_df = create_skewed_df(spark, 600)
    probes_df = members_df.withColumnRenamed("id", "probe").fillna(-1)
    with override_spark_conf(spark, MANY_PARTITIONS_CONFIG):
        tiled_df = tiled_join(probes_df, members_df.fillna(-1), ["key"], "id")
        assert get_max_partition_fraction(tiled_df) < 0.2
    assert to_multiset(tiled_df) == to_multiset(
        probes_df.join(members_df.fillna(-1), "key")
    )


def test_running_total_and_lag_match_native_window_functions(spark):
    df = create_skewed_df(spark, 300)
    window = Window.partitionBy("key").orderBy("id")
    totals_df = with_running_total(df, "total", col("id"), ["key"], ["id"])
    assert to_multiset(totals_df) == to_multiset(
        df.withColumn("total", F.sum("id").over(window))
    )
    lagged_df = with_lag(df, "previous", ["id"], ["key"], ["id"])
    assert to_multiset(lagged_df) == to_multiset(
        df.withColumn("previous", lag(struct("id")).over(window))
    )


def test_generate_group_pairs_emits_each_pair_once(spark):
    groups = {"large": range(30), "small": range(2), "single": range(1)}
    members = [
        (name, member, len(group)) for name, group in groups.items() for member in group
    ]
    pairs_df = generate_group_pairs(
        create_df(spark, members, "name string, member int, size int"),
        "name",
        "member",
        "size",
    )
    expected = [
        (name, *pair)
        for name, group in groups.items()
        for pair in itertools.combinations(group, 2)
    ]
    assert to_multiset(pairs_df.select("name", "a", "b")) == to_multiset(expected)


def test_connected_components_converges_quickly_on_chain_star_and_random_edges(
    spark, monkeypatch
):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(600)] + [
        (1300, node) for node in range(1000, 1300)
    ]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)]
    merge_calls = []
    original_merge = components._merge_within_batches
    monkeypatch.setattr(
        components,
        "_merge_within_batches",
        lambda *args: merge_calls.append(1) or original_merge(*args),
    )
    components_df = components.connected_components(
        create_df(spark, edges, "a bigint, b bigint")
    )
    assert dict(components_df.collect()) == {
        node: min(group)
        for node, group in plain.find_connected_components(edges).items()
    }
    assert 2 < len(merge_calls) < 20


def test_oversized_config_table_is_rejected(spark):
    with pytest.raises(ValueError, match="at most"):
        collect_config_table(spark.range(MAX_CONFIG_ROWS + 1), "rules")
