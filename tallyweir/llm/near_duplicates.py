"""Near-duplicate detection using locality-sensitive hashing (LSH) with exact Jaccard verification.

1. Documents with identical shingle sets are collapsed into one *node*, identified by their lowest id.
2. Each band of a node's sketch assigns the node to an LSH bucket.
3. Bucket members are compared with a single *pivot* instead of pairwise. The pivot is the member with the largest
   total bucket size, so it is representative of its cluster and is shared by most of that cluster's buckets.
4. If a bucket still spans several *clusters* (the ``family`` column), prefix filtering finds all edges between
   them, without generating pairs within a cluster or pairs that only share a common passage.
5. The duplicate groups are the connected components of all verified edges.
"""

import dataclasses
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bool_or,
    col,
    count,
    desc,
    equal_null,
    explode,
    expr,
    least,
    row_number,
    struct,
    when,
)

from tallyweir.llm.batches import text_or_empty, apply_arrow_kernel
from tallyweir.llm.sketches import ShingleSets
from tallyweir.llm.tables import broadcast_if_small, semi_join, anti_join
from tallyweir.llm.terms import to_list_array
from tallyweir.operators.components import connected_components, with_component
from tallyweir.operators.skew import lookup_join
from tallyweir.storage.scratch import materialize


@dataclasses.dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters.

    Two texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``
    percent. Each band has ``band_rows`` rows. The number of bands is chosen so that a pair exactly at the threshold
    shares no bucket with probability at most ``miss_rate``. This probability drops steeply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.band_rows) > 0
        ):
            raise ValueError(f"no texts can be compared by {self}")
        if self.bands * self.band_rows > 1 << 14:
            raise ValueError(
                "the sketch would be too large; take fewer band_rows for so low a percentage"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to satisfy ``miss_rate``."""
        collision_prob = (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two shingle sets with the given overlap and sizes meet the Jaccard threshold."""
        return 100 * overlap.cast("bigint") >= self.percent * (
            size + other_size - overlap
        )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    A group is a connected component of matching documents. Its lowest id is the ``component_id`` and is marked as
    kept. Every match is verified on the full shingle sets of the untruncated texts. Bucket and group sizes are not
    capped.

    A text that is null or has no words has no shingles and forms a singleton group. So does a row with a null id,
    which is kept and has a null ``component_id``. Duplicate rows get the same result. If an id has several texts,
    each row is grouped by its own text, and groups identified by that id are merged. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketches = materialize(_compute_sketches(docs, similarity).drop("text"))
    is_comparable = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    by_digest = sketches.filter(is_comparable).groupBy("digest")
    nodes = materialize(
        by_digest.agg(
            F.min("doc_id").alias("node"), any_value("buckets").alias("buckets")
        )
    )

    members = _pair_members_with_pivots(nodes)
    pivot_pairs = materialize(
        members.selectExpr("`pivot`.node as a", "node as b", "`pivot`").distinct()
    )
    texts = materialize(
        _select_texts_for_pairs(pivot_pairs, docs.toDF("node", "text")).distinct()
    )
    pivot_edges = materialize(_verified(pivot_pairs, texts, similarity))
    cross_cluster_pairs = materialize(
        _find_cross_cluster_candidates(
            _find_unresolved_nodes(members, pivot_edges), texts, similarity
        )
    )
    cross_cluster_edges = _verified(
        cross_cluster_pairs,
        _select_texts_for_pairs(cross_cluster_pairs, texts),
        similarity,
    )
    components = connected_components(
        pivot_edges.select("a", "b").union(cross_cluster_edges)
    )

    groups = with_component(nodes.select("digest", "node"), "group", "node", components)
    component = when(is_comparable, col("group")).otherwise(col("doc_id"))
    return lookup_join(sketches, groups, ["digest"]).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        equal_null("doc_id", component).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows whose ids ``find_near_duplicate_groups`` marks as kept, with all their columns.

    Rows with the same non-null ``doc_id`` and the same ``text`` are deduplicated.
    """
    groups = find_near_duplicate_groups(docs, similarity).dropna(subset="doc_id")
    id_stats = groups.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("copies")
    )
    duplicate_ids = materialize(id_stats.filter("not kept or copies > 1"))
    unique_docs = anti_join(docs, docs["doc_id"], duplicate_ids.select("doc_id"))
    repeated_kept_ids = duplicate_ids.filter("kept").select("doc_id")
    if repeated_kept_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join(docs, docs["doc_id"], repeated_kept_ids).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> dict:
        shingle_sets = ShingleSets.of(texts, similarity.shingle_words)
        buckets = shingle_sets.buckets(similarity.bands, similarity.band_rows)
        return {
            "n_shingles": np.diff(shingle_sets.offsets),
            "digest": list(map(xxhash.xxh3_128_digest, shingle_sets.each())),
            "buckets": to_list_array(
                np.arange(len(texts) + 1) * similarity.bands, buckets.ravel()
            ),
        }

    return apply_arrow_kernel(
        docs,
        lambda: sketch_batch,
        "n_shingles bigint, digest binary, buckets array<bigint>",
        text_or_empty(),
    )


def _pair_members_with_pivots(nodes: DataFrame) -> DataFrame:
    """Return each non-pivot ``node`` per ``bucket``, with the bucket's ``pivot`` struct of ``weight`` and ``node``."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket").count().filter("count > 1")
    )
    weight = F.sum("count").over(Window.partitionBy("node")).alias("weight")
    weighted_members = materialize(
        node_buckets.join(broadcast_if_small(shared_buckets), "bucket").select(
            "bucket", "node", weight
        )
    )
    pivots = weighted_members.groupBy("bucket").agg(
        F.max(struct("weight", "node")).alias("pivot")
    )
    members = lookup_join(weighted_members.drop("weight"), pivots, ["bucket"], "inner")
    return materialize(members.filter(col("node") != col("pivot.node")))


def _select_texts_for_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    return semi_join(
        texts,
        texts["node"],
        materialize(pairs.select(explode(array("a", "b"))).distinct()),
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs that meet the similarity threshold.

    The skewed key ``a`` is joined last, so that its skew shows in the partition byte sizes and AQE can split them.
    """

    def compute_overlap(texts_a: pa.Array, texts_b: pa.Array) -> dict:
        sets_a, sets_b = (
            ShingleSets.of(side, similarity.shingle_words)
            for side in (texts_a, texts_b)
        )
        overlap = [
            len(np.intersect1d(a, b, assume_unique=True))
            for a, b in zip(sets_a.each(), sets_b.each())
        ]
        return {
            "overlap": overlap,
            "size_a": np.diff(sets_a.offsets),
            "size_b": np.diff(sets_b.offsets),
        }

    text_pairs = pairs.join(texts.toDF("b", "text_b"), "b").join(
        texts.toDF("a", "text_a"), "a"
    )
    schema = "overlap bigint, size_a bigint, size_b bigint"
    scored_pairs = apply_arrow_kernel(
        text_pairs,
        lambda: compute_overlap,
        schema,
        text_or_empty("text_a"),
        text_or_empty("text_b"),
    )
    is_match = similarity.is_reached(col("overlap"), col("size_a"), col("size_b")) & (
        col("overlap") > 0
    )
    return scored_pairs.filter(is_match).select(pairs.columns)


def _find_unresolved_nodes(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` that shares a bucket with another cluster, along with its own cluster id ``family``.

    A node's cluster id is the highest-weight pivot it matches, or the node itself if it matches none.
    """
    clusters = edges.groupBy(col("b").alias("node")).agg(
        F.max("pivot")["node"].alias("family")
    )
    members = with_component(
        members.select("bucket", "node"), "family", "node", clusters
    )
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(expr("min(family) != max(family)").alias("mixed"))
        .filter("mixed")
    )
    return materialize(
        lookup_join(members, mixed_buckets, ["bucket"], "left_semi")
        .select("node", "family")
        .distinct()
    )


def _find_cross_cluster_candidates(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs ``a``, ``b`` that include every match between nodes in different clusters.

    Uses prefix filtering (Xiao et al., 2008). Each node's shingles that also occur in another cluster are sorted
    rarest first, and ``left`` counts the shingles remaining from each position. The overlap of two nodes is at most
    the smaller ``left`` at their first shared shingle, so a match must share a shingle within both prefixes.
    Shingles from common passages sort last and therefore generate no candidates.
    """

    def shingle_batch(batch: pa.Array) -> dict:
        shingle_sets = ShingleSets.of(batch, similarity.shingle_words)
        return {
            "size": np.diff(shingle_sets.offsets),
            "shingles": to_list_array(
                shingle_sets.offsets, shingle_sets.hashes.view(np.int64)
            ),
        }

    node_texts = texts.join(broadcast_if_small(nodes), "node")
    shingled_nodes = apply_arrow_kernel(
        node_texts,
        lambda: shingle_batch,
        "size bigint, shingles array<bigint>",
        text_or_empty(),
    )
    node_shingles = shingled_nodes.select(
        "node", "family", "size", explode("shingles").alias("shingle")
    )
    shingle_stats = node_shingles.groupBy("shingle").agg(
        count("*").alias("count"), expr("min(family) != max(family)").alias("mixed")
    )
    shared_shingles = materialize(shingle_stats.filter("mixed").drop("mixed"))
    remaining = row_number().over(
        Window.partitionBy("node", "size").orderBy(desc("count"), "shingle")
    )
    ranked = (
        node_shingles.join(broadcast_if_small(shared_shingles), "shingle")
        .withColumn("left", remaining.cast("bigint"))
        .drop("count")
    )
    prefixes = materialize(
        ranked.filter(100 * col("left") >= similarity.percent * col("size"))
    )

    def rename_for_join(df: DataFrame, side: str) -> DataFrame:
        column_mapping = {
            "node": side,
            **{column: f"{column}_{side}" for column in ("family", "size", "left")},
        }
        return df.withColumnsRenamed(column_mapping)

    # The smaller node of a pair has a shorter prefix. Prune against per-cluster bounds before joining node to node.
    short_prefixes = rename_for_join(
        prefixes.filter(similarity.is_reached(col("left"), col("size"), col("size"))),
        "a",
    )
    cluster_bounds = short_prefixes.groupBy("shingle", "family_a").agg(
        F.max("left_a").alias("left_a"), F.min("size_a").alias("size_a")
    )
    is_candidate = similarity.is_reached(
        least("left_a", "left_b"), col("size_a"), col("size_b")
    )
    is_candidate &= (col("size_a") <= col("size_b")) & (
        col("family_a") != col("family_b")
    )
    probe_prefixes = (
        rename_for_join(prefixes, "b")
        .join(cluster_bounds, "shingle")
        .filter(is_candidate)
        .drop("left_a", "size_a")
    )
    pairs = (
        probe_prefixes.join(short_prefixes, ["shingle", "family_a"])
        .filter(is_candidate)
        .filter("size_a < size_b or a < b")
    )
    return pairs.select("a", "b").distinct()
