"""Benchmark decontamination: detect benchmark items in a corpus using only DataFrame functions.

Every document shingle is looked up among the benchmark shingles. Prefix filtering (Chaudhuri et al., 2006) selects
the items that could reach the similarity threshold, and all passages of the document are scored exactly against them.

``compute_window_simhashes`` and ``join_within_hamming_radius`` implement a separate near-duplicate window search
using SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012). No Hamming radius guarantees a given
similarity, so they are not used to decide matches.
"""

import collections
import dataclasses
import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    length,
    lit,
    lower,
    md5,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    sqrt,
    transform,
    unhex,
    when,
    xxhash64,
)

from tallyweir.llm.batches import text_or_empty
from tallyweir.llm.tables import broadcast_if_small, semi_join, anti_join
from tallyweir.operators.frames import typed_literal, union_all, with_columns_once
from tallyweir.operators.skew import lookup_join
from tallyweir.storage.scratch import materialize

# Scripts written without spaces, plus the length and voicing marks shared by Hiragana and Katakana.
_UNSPACED_SCRIPTS = (
    "Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tai_Le New_Tai_Lue Tai_Tham Tai_Viet Balinese Javanese"
).split()
_UNSPACED = "".join(rf"\p{{Is{script}}}" for script in _UNSPACED_SCRIPTS) + r"ーｰﾞﾟ"
# All of these are above U+0DFF, so the leading ranges let most text skip the script lookup.
_WORD = rf"[a-z0-9[\p{{L}}\p{{N}}\p{{M}}&&[\x00-෿[^{_UNSPACED}]]]]+|[\p{{L}}\p{{N}}\p{{M}}]\p{{M}}*"

_VOTES = 31
_SHORT_WORD_BYTES = 4
_BLOCKS, _BLOCK_BITS = 4, 16
# Approximate number of index entries (eight bytes each) per broadcast.
_INDEX_ENTRIES = 8_000_000


@dataclasses.dataclass(frozen=True)
class MatchConfig:
    """Settings that determine whether a document contains a benchmark item.

    Words are lowercased runs of letters and digits. In scripts written without spaces, such as Chinese, Japanese
    and Thai, each character with its combining marks is a word. Items shorter than ``min_words`` are ignored.

    A passage is longer than the item by about 25% plus four words, to allow for insertions. Its similarity is the
    weighted fraction of the item's shingles that it contains. Shingles are weighted by their rarity across items,
    so boilerplate shared by many items contributes little.
    """

    shingle_words: int = 3
    min_similarity: float = 0.6
    min_words: int = 5


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, the matched ``item_ids`` and the highest ``similarity`` per row.

    ``benchmark`` must have ``item_id`` and ``text``. A copy of an item with at least ``min_words`` words is always
    detected, regardless of case, spacing, punctuation, position or document length. So is any edited copy that
    reaches ``min_similarity``. The threshold is inclusive.

    Null or empty documents and items never match. Clean rows have empty ``item_ids`` and a null similarity.
    Duplicate items are all listed, except those with null ids. Each input row produces one output row, including
    duplicate rows and rows with a null id. Other columns are ignored.
    """
    grouped_matches = find_benchmark_items(docs, benchmark, config).groupBy("digest")
    matches_by_digest = grouped_matches.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    return lookup_join(
        docs.select("doc_id", _text_digest().alias("digest")),
        materialize(matches_by_digest),
        ["digest"],
    ).select(
        "doc_id",
        col("similarity").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        "similarity",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``compute_benchmark_overlap`` flags as contaminated, preserving all columns."""
    contaminated_digests = materialize(
        find_benchmark_items(docs, benchmark, config).select("digest").distinct()
    )
    return anti_join(docs, _text_digest(), contaminated_digests)


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the text ``digest``, ``item_id`` and best passage ``similarity`` for each item found in a document."""
    items = with_columns_once(
        benchmark.select("item_id", "text"), words=_tokenize_text()
    ).drop("text")
    items = items.withColumns({"item": xxhash64("words"), "length": F.size("words")})
    items = materialize(items.filter(col("length") >= max(config.min_words, 2)))
    distinct_items = items.drop("item_id").dropDuplicates(["item"])
    widths = [
        width
        for (width,) in distinct_items.select(_shingle_width(config))
        .distinct()
        .collect()
    ]
    weights = materialize(_compute_shingle_weights(distinct_items, config))

    tokenized_docs = with_columns_once(
        docs.select("text"), words=_tokenize_text(), digest=_text_digest()
    ).drop("text")
    doc_shingles = _explode_shingles(
        tokenized_docs.withColumn(
            "width", explode(typed_literal(widths, "array<int>"))
        ),
        config,
    )
    item_shingles = materialize(
        weights.select(col("shingle").alias("wanted")).distinct()
    )
    hits = materialize(
        semi_join(doc_shingles, col("shingle"), item_shingles)
        .select("digest", "place", "shingle")
        .distinct()
    )

    prefix_shingles = broadcast_if_small(
        materialize(_select_prefix_shingles(weights, config))
    )
    candidates = (
        hits.join(prefix_shingles, "shingle").select("digest", "item").distinct()
    )
    shared_shingles = candidates.join(broadcast_if_small(weights), "item").join(
        hits, ["digest", "shingle"]
    )
    matches = _score_best_passages(shared_shingles).filter(
        col("similarity") >= config.min_similarity
    )
    return matches.join(items.select("item", "item_id"), "item").select(
        "digest", "item_id", "similarity"
    )


def hash_word_features(words: str) -> Column:
    """Return a feature hash for every word except the last.

    Short words are hashed together with the following word. They are frequent, so a few repeats would otherwise
    dominate a window's SimHash and make unrelated windows look similar.
    """

    def hash_word(word: Column, index: Column) -> Column:
        return xxhash64(
            word, when(octet_length(word) <= _SHORT_WORD_BYTES, get(words, index + 1))
        )

    return F.slice(transform(words, hash_word), 1, greatest(F.size(words) - 1, lit(0)))


def compute_window_simhashes(
    rows: DataFrame, window_specs: list[tuple[int, int]]
) -> DataFrame:
    """Explode ``words`` into sliding windows, each with its ``size``, offset (``place``) and SimHash ``fingerprint``.

    Each fingerprint bit is the majority vote of that bit across the window's ``hash_word_features``. All 64 bits
    are counted in parallel by carry-save adders, each of which reduces three operands to a bitwise sum and carry.
    Shorter windows are padded with equal numbers of zero and one votes, so one adder tree handles every size.
    """
    passthrough_cols = [name for name in rows.columns if name != "words"]
    specs_array = typed_literal(
        [{"size": size, "step": step} for size, step in window_specs],
        "array<struct<size int, step int>>",
    )
    rows = rows.select(*passthrough_cols, hash_word_features("words").alias("hashes"))
    rows = rows.select("*", inline(specs_array))
    last_start = F.size("hashes") - col("size")
    rows = rows.select(
        "*",
        explode(when(last_start >= 0, sequence(lit(0), last_start, "step"))).alias(
            "place"
        ),
    )
    output_cols = [*passthrough_cols, "size", "place"]
    rows = rows.select(
        *output_cols, F.slice("hashes", col("place") + 1, col("size")).alias("votes")
    )

    # Maps each exponent to the SQL expressions whose set bits are each worth 2**exponent votes.
    pending = {
        0: [f"coalesce(get(votes, {vote}), {-(vote % 2)}L)" for vote in range(_VOTES)]
    }
    while any(len(exprs) > 1 for exprs in pending.values()):
        aliases = {
            power: [f"count_{power}_{i}" for i in range(len(exprs))]
            for power, exprs in pending.items()
        }
        aliased_exprs = [
            f"{expr} as {alias}"
            for power in pending
            for expr, alias in zip(pending[power], aliases[power])
        ]
        rows, pending = rows.selectExpr(
            *output_cols, *aliased_exprs
        ), collections.defaultdict(list)
        for power, operands in aliases.items():
            while len(operands) >= 3:
                a, b, c, *operands = operands
                pending[power].append(f"{a} ^ {b} ^ {c}")
                pending[power + 1].append(f"({a} & {b}) | ({c} & ({a} | {b}))")
            pending[power] += operands
    return rows.selectExpr(*output_cols, f"{pending[max(pending)][0]} as fingerprint")


def join_within_hamming_radius(
    probes: DataFrame, indexed: DataFrame, radius: int
) -> DataFrame:
    """Join each probe to every indexed fingerprint of the same ``size`` within Hamming distance ``radius``.

    The matching fingerprint is returned as ``near``. A pair may appear more than once.

    Matching fingerprints differ by at most a quarter of the radius in at least one of their four blocks. Each block
    is therefore indexed under all values within that distance, and a probe needs only four lookups. The probe side
    is too large to shuffle, so an index too large for one broadcast is split into shards that are joined in turn.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(radius // _BLOCKS + 1)
        for bits in itertools.combinations(range(_BLOCK_BITS), count)
    ]
    indexed = indexed.select("size", "fingerprint").distinct()
    counts_by_size = dict(indexed.groupBy("size").count().collect())
    num_shards = (
        sum(counts_by_size.values()) * _BLOCKS * len(flip_masks) // _INDEX_ENTRIES + 1
    )
    # Numbering the sizes consecutively keeps the join keys dense, so Spark uses an array lookup instead of hashing.
    size_rank_sql = " + ".join(
        ["0", *(f"int(size > {size})" for size in counts_by_size)]
    )
    block_key_exprs = [
        f"shiftleft(({size_rank_sql}) * {_BLOCKS} + {block}, {_BLOCK_BITS}) | "
        f"(shiftright(fingerprint, {block * _BLOCK_BITS}) & {(1 << _BLOCK_BITS) - 1})"
        for block in range(_BLOCKS)
    ]
    join_key = explode(array(*map(F.expr, block_key_exprs))).alias("key")
    index_entries = indexed.select(col("fingerprint").alias("near"), join_key)
    index_entries = index_entries.select(
        "*", explode(typed_literal(flip_masks, "array<bigint>")).alias("flip")
    )
    keyed_probes = probes.filter(col("size").isin(list(counts_by_size))).select(
        "*", join_key
    )

    def join_shard(shard: int) -> DataFrame:
        shard_entries = index_entries.filter(
            pmod(xxhash64("near"), lit(num_shards)) == shard
        )
        index = materialize(
            shard_entries.groupBy(F.expr("key ^ flip").alias("key")).agg(
                collect_list("near").alias("filed")
            )
        )
        candidates = keyed_probes.join(broadcast(index), "key").select(
            *probes.columns, explode("filed").alias("near")
        )
        return materialize(
            candidates.filter(F.expr("bit_count(fingerprint ^ near)") <= radius)
        )

    return union_all(map(join_shard, range(num_shards)))


def _compute_shingle_weights(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Compute the ``weight`` of each ``shingle`` of each ``item``, and the item's ``total``, as exact integers.

    ``letters`` is the shingle's length in characters, and ``span`` is the number of shingles in a passage for the item.
    """
    shingles = _explode_shingles(
        items.withColumn("width", _shingle_width(config)), config
    )
    char_count = length(
        array_join(F.slice("words", col("place") + 1, col("width")), "")
    )
    slack = floor(col("length") / 8) + 2
    span = col("length") + 2 * slack - col("width") + 1
    shingles = shingles.select(
        "item", "shingle", char_count.alias("letters"), span.alias("span")
    ).distinct()
    idf_weights = shingles.groupBy("shingle").agg(
        ceil(1000 / sqrt(F.count("*"))).alias("weight")
    )
    total_weight = F.sum("weight").over(Window.partitionBy("item"))
    return lookup_join(shingles, idf_weights, ["shingle"], "inner").withColumn(
        "total", total_weight
    )


def _select_prefix_shingles(weights: DataFrame, config: MatchConfig) -> DataFrame:
    """Select enough of each item's rarest and longest shingles that the rest cannot reach ``min_similarity``."""
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("item").orderBy("weight", "letters", "shingle")
    )
    with_share = weights.withColumn("share", cumulative_weight / col("total"))
    return with_share.filter(col("share") >= config.min_similarity).select(
        "item", "shingle"
    )


def _score_best_passages(shared_shingles: DataFrame) -> DataFrame:
    """Compute the maximum passage ``similarity`` for each ``digest`` and ``item`` from their shared shingles.

    A sliding window adds a shingle's weight when the shingle enters and subtracts it when it leaves. A repeated
    shingle enters only after its previous occurrence has left, so each shingle counts once per passage.
    """
    prev_position = lag("place").over(
        Window.partitionBy("digest", "item", "shingle").orderBy("place")
    )
    shared_shingles = shared_shingles.withColumn(
        "enters", greatest(prev_position, col("place") - col("span"))
    )
    weight_deltas = shared_shingles.selectExpr(
        "digest",
        "item",
        "total",
        "stack(2, enters, weight, bigint(place), -weight) as (start, change)",
    )
    running_weight = F.sum("change").over(
        Window.partitionBy("digest", "item").orderBy("start")
    )
    passages = weight_deltas.withColumn("similarity", running_weight / col("total"))
    return passages.groupBy("digest", "item").agg(
        F.max("similarity").alias("similarity")
    )


def _tokenize_text() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(_WORD), 0)


def _text_digest() -> Column:
    return unhex(md5(text_or_empty()))


def _shingle_width(config: MatchConfig) -> Column:
    """Return the number of words per shingle, capped at the item's ``length``."""
    return least(lit(config.shingle_words), "length")


def _explode_shingles(rows: DataFrame, config: MatchConfig) -> DataFrame:
    """Emit one row per run of ``width`` consecutive ``words``, with its offset (``place``) and hash (``shingle``)."""
    last_start = F.size("words") - col("width")
    exploded = rows.withColumn(
        "place", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    words = (
        when(col("width") > i, get("words", col("place") + i))
        for i in range(config.shingle_words)
    )
    return exploded.withColumn("shingle", xxhash64(*words))
