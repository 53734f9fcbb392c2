"""Connected components of a graph of any size and diameter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyweir.operators.skew import group_rows, lookup_join
from tallyweir.storage.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its ``component``, the lowest node reachable from it.

    Each iteration contracts the graph. Tasks first find the components within their own batches of edges, and a
    node that appears in several batches then links its roots to the one with the lowest hash. The hash is reseeded
    every iteration, so the graph shrinks by a constant factor regardless of id order, as in the randomized
    contraction of Boegeholz, Brand and Todor (2020). No step collects a node's neighbours, so a single
    high-degree node may have most of the edges.
    """
    edges = edges.filter("a != b").select("a", "b")
    levels = []
    while True:
        seed = lit(len(levels))
        batch_roots = materialize(_merge_within_batches(edges, seed))
        leader = min_by("root", struct(xxhash64("root", seed), "root")).alias("leader")
        leaders = batch_roots.groupBy("node").agg(
            leader, expr("min(root) != max(root)").alias("divided")
        )
        levels.append(leaders.select("node", "leader"))
        if leaders.filter("divided").isEmpty():
            break
        links = lookup_join(
            batch_roots, leaders.filter("divided"), ["node"], "inner"
        ).filter("leader != root")
        edges = links.select(
            col("leader").alias("a"), col("root").alias("b")
        ).distinct()

    labels = levels.pop()
    for level in reversed(levels):
        propagated = lookup_join(level, labels.toDF("leader", "final"), ["leader"])
        labels = materialize(
            propagated.select("node", coalesce("final", "leader").alias("leader"))
        )
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return lookup_join(labels, component_ids, ["leader"]).select("node", "component")


def with_component(
    rows: DataFrame, name: str, node: str, components: DataFrame
) -> DataFrame:
    """Add the component of each row's ``node`` as column ``name``. An isolated node is its own component."""
    return lookup_join(rows, components.toDF(node, name), [node]).withColumn(
        name, coalesce(name, node)
    )


def _merge_within_batches(edges: DataFrame, seed: Column) -> DataFrame:
    """Return each ``node`` in each batch of edges, with the ``root`` of its component within that batch."""
    batch_size = group_rows(edges.sparkSession)

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in (
            batch.slice(offset, batch_size)
            for batch in batches
            for offset in range(0, len(batch), batch_size)
        ):
            buffer.append(chunk)
            if sum(map(len, buffer)) >= batch_size:
                yield _find_roots(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _find_roots(pa.Table.from_batches(buffer))

    # The rebalance co-locates a node's edges, unless there are too many for one task. Use fewer partitions as the
    # graph shrinks, since nearly empty batches would merge few nodes and require many more iterations.
    edges, metrics = materialize_with_metrics(edges, count=count("*"))
    num_partitions = metrics["count"] // batch_size + 1
    partitioned = (
        edges.hint("rebalance", "a").coalesce(num_partitions).sortWithinPartitions("a")
    )
    hashed = partitioned.select(
        "a",
        "b",
        xxhash64("a", seed).alias("hash_a"),
        xxhash64("b", seed).alias("hash_b"),
    )
    node_type = edges.schema["a"].dataType
    return hashed.mapInArrow(
        merge_batches, StructType().add("node", node_type).add("root", node_type)
    )


def _find_roots(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[endpoints.indices] = np.concatenate([edges["hash_a"], edges["hash_b"]])
    hash_order = np.argsort(hashes)
    a, b = np.split(np.argsort(hash_order)[endpoints.indices], 2)
    root = np.arange(len(hash_order))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    nodes = endpoints.dictionary.take(hash_order)
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})
