"""Fuzzy name matching at scale, using MinHash LSH to avoid an all-pairs comparison."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    expr,
    length,
    row_number,
    size,
    struct,
)

from tallyweir.functions.text import extract_trigrams
from tallyweir.operators.frames import repartition_for_expansion, with_columns_once
from tallyweir.operators.pairs import generate_group_pairs
from tallyweir.operators.skew import group_rows, tiled_join, lookup_join
from tallyweir.storage.scratch import materialize

MIN_SIMILARITY = 0.8

# A pair collides in at least one MinHash band with probability 0.988 at the threshold, and 0.9995 at similarity 0.85.
_NUM_BANDS = 24
_HASHES_PER_BAND = 8
_MAX_DIRECT_COMPARE_NAMES = 512
_SKETCH_WORD_COLUMNS = [f"bits_{i}" for i in range(4)]


def find_similar_names(names: DataFrame) -> DataFrame:
    """Return pairs ``a`` and ``b`` of ``name`` values with a trigram Jaccard ``similarity`` of at least 0.8.

    Names that collide in a MinHash band share a bucket. Each pair in a bucket is either pruned by its sketches
    during the join or scored exactly. There are no false positives, and about 0.5% of similar pairs are missed.
    """
    names = names.filter(length("name") >= 3).select("name").distinct()
    bucketed = materialize(
        repartition_for_expansion(names, "name").withColumn(
            "buckets", _lsh_buckets("name")
        )
    )
    members = _filter_shared_buckets(
        bucketed.select("name", explode("buckets").alias("bucket"))
    )
    is_large_bucket = col("names") > min(
        _MAX_DIRECT_COMPARE_NAMES, group_rows(names.sparkSession)
    )
    sketched = members.filter(~is_large_bucket).withColumn(
        "name", struct("name", trigram_sketch("name").alias("sketch"))
    )
    direct_pairs = generate_group_pairs(
        materialize(sketched), "bucket", "name", size="names"
    )
    direct_pairs = direct_pairs.filter(
        may_reach_similarity(MIN_SIMILARITY, "a.sketch", "b.sketch")
    ).selectExpr("a.name as a", "b.name as b")

    candidates = direct_pairs.union(
        _find_pairs_by_prefix_filter(
            members.filter(is_large_bucket).select("name").distinct()
        )
    )
    scored = with_columns_once(
        repartition_for_expansion(candidates, "a", "b").distinct(),
        similarity=trigram_similarity("a", "b"),
    )
    return scored.filter(col("similarity") >= MIN_SIMILARITY)


def trigram_sketch(name: str) -> Column:
    """Return a name's distinct trigram count as ``size``, and a 256-bit bitmap in which each trigram flips one bit."""

    @arrow_udf(
        f"struct<size: bigint, {', '.join(f'{word}: bigint' for word in _SKETCH_WORD_COLUMNS)}>"
    )
    def sketch(names: pa.Array) -> pa.Array:
        encoded = names.fill_null("").dictionary_encode()
        name_indices, hashes = _deduplicate_trigrams(
            *_hash_trigrams(encoded.dictionary)
        )
        bits = np.zeros((len(_SKETCH_WORD_COLUMNS), len(encoded.dictionary)), np.uint64)
        np.bitwise_xor.at(
            bits,
            (hashes % len(_SKETCH_WORD_COLUMNS), name_indices),
            1 << (hashes >> 58),
        )
        fields = [
            np.bincount(name_indices, minlength=len(encoded.dictionary)),
            *bits.view(np.int64),
        ]
        return pa.StructArray.from_arrays(fields, ["size", *_SKETCH_WORD_COLUMNS]).take(
            encoded.indices
        )

    return sketch(name)


def may_reach_similarity(threshold: float, left: str, right: str) -> Column:
    """Return whether two sketches allow a Jaccard similarity of at least ``threshold``, with no false negatives.

    Each differing bit comes from a trigram that only one of the names contains.
    """
    hamming_distance = sum(
        expr(f"bit_count({left}.{word} ^ {right}.{word})")
        for word in _SKETCH_WORD_COLUMNS
    )
    # The epsilon prevents rounding errors from dropping a pair that is exactly at the threshold.
    return hamming_distance <= expr(f"{left}.size + {right}.size") * (
        (1 - threshold) / (1 + threshold) + 1e-9
    )


def trigram_similarity(left: str, right: str) -> Column:
    """Return the exact Jaccard similarity of two names' trigram sets, or zero if they have no trigrams."""

    @arrow_udf("double")
    def similarity(left_names: pa.Array, right_names: pa.Array) -> pa.Array:
        trigram_sets = [
            _deduplicate_trigrams(*_hash_trigrams(names.fill_null("")))
            for names in (left_names, right_names)
        ]
        pair_indices, hashes = map(np.concatenate, zip(*trigram_sets))
        total_sizes, union_sizes = (
            np.bincount(indices, minlength=len(left_names))
            for indices in (
                pair_indices,
                _deduplicate_trigrams(pair_indices, hashes)[0],
            )
        )
        return pa.array((total_sizes - union_sizes) / np.maximum(union_sizes, 1))

    return similarity(left, right)


def _filter_shared_buckets(members: DataFrame) -> DataFrame:
    bucket_sizes = (
        members.groupBy("bucket").agg(count("*").alias("names")).filter("names > 1")
    )
    return materialize(lookup_join(members, bucket_sizes, ["bucket"], "inner"))


def _find_pairs_by_prefix_filter(names: DataFrame) -> DataFrame:
    """Return candidate pairs ``a`` and ``b`` for names in large buckets, which common words cause.

    A name shares all but a fifth of its trigrams with any similar name, and all but a ninth with one that has at
    least as many. With trigrams ordered rarest first, prefixes one longer than those bounds must overlap, so no
    similar pair is missed (Xiao, Wang, Lin and Yu, 2008).
    """
    trigram_sets = materialize(
        with_columns_once(
            repartition_for_expansion(names, "name"), grams=extract_trigrams("name")
        )
    )
    trigrams = trigram_sets.select(
        "name", size("grams").alias("size"), explode("grams").alias("gram")
    )
    rarity_rank = row_number().over(Window.partitionBy("name").orderBy("count", "gram"))
    ranked = lookup_join(
        trigrams, trigrams.groupBy("gram").count(), ["gram"]
    ).withColumn("rarity", rarity_rank)
    prefixes = materialize(
        ranked.filter("rarity <= size div 5 + 1").withColumn(
            "sketch", trigram_sketch("name")
        )
    )
    short_prefixes = prefixes.filter("rarity <= size div 9 + 1").selectExpr(
        "gram", "name as other", "sketch as other_sketch"
    )
    joined = tiled_join(
        short_prefixes, prefixes.select("gram", "name", "sketch"), ["gram"], "name"
    )
    candidates = joined.filter(
        may_reach_similarity(MIN_SIMILARITY, "sketch", "other_sketch")
    )
    ordered_pairs = candidates.filter(
        "other_sketch.size < sketch.size or (other_sketch.size = sketch.size and other < name)"
    )
    return ordered_pairs.selectExpr(
        "least(name, other) as a", "greatest(name, other) as b"
    )


def _hash_trigrams(names: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the name index and a well-mixed, collision-free 64-bit hash for each trigram of each name."""
    texts = names.to_pylist()
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    name_indices = np.repeat(
        np.arange(len(texts)), np.fromiter(map(len, texts), np.int64)
    )
    # Trigrams are extracted from the concatenated names, so exclude those that cross a name boundary.
    is_same_name = name_indices[:-2] == name_indices[2:]
    return name_indices[2:][is_same_name], _splitmix64_mix(
        (code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:])[
            is_same_name
        ]
    )


def _deduplicate_trigrams(
    name_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(hashes).dictionary_encode()
    keys = np.sort(name_indices << 32 | encoded.indices.to_numpy())
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys >> 32, encoded.dictionary.to_numpy()[keys & 0xFFFFFFFF]


def _lsh_buckets(name: str) -> Column:
    @arrow_udf("array<bigint>")
    def band_buckets(names: pa.Array) -> pa.Array:
        name_indices, hashes = _hash_trigrams(names)
        name_starts = np.flatnonzero(np.diff(name_indices, prepend=-1))
        multipliers = (
            _splitmix64_mix(
                np.arange(1, _NUM_BANDS * _HASHES_PER_BAND + 1, dtype=np.uint64)
            )
            | 1
        )
        buckets = np.zeros((_NUM_BANDS, len(names)), np.uint64)
        for hash_idx, multiplier in enumerate(multipliers):
            band = hash_idx % _NUM_BANDS
            buckets[band] = _splitmix64_mix(
                buckets[band] ^ np.minimum.reduceat(hashes * multiplier, name_starts)
            )
        offsets = np.arange(len(names) + 1, dtype=np.int32) * _NUM_BANDS
        return pa.ListArray.from_arrays(offsets, buckets.T.ravel().view(np.int64))

    return band_buckets(name)


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
