"""Resolve the account name entered with a statement to a ledger account."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    lower,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallyweir.functions.text import name_key, extract_trigrams
from tallyweir.operators.frames import repartition_for_expansion, with_columns_once
from tallyweir.operators.similar_names import (
    may_reach_similarity,
    trigram_similarity,
    trigram_sketch,
)
from tallyweir.operators.skew import tiled_join, lookup_join
from tallyweir.storage.scratch import materialize

# Number of hash buckets for trigram counts. Caps the broadcast at a few megabytes without affecting results.
_GRAM_SLOTS = 1 << 16


def resolve_accounts(statements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the ``account_id`` for each ``account_name`` (null if unmatched) and the number of ``matches``.

    Names are lowercased but not trimmed before comparison. If several accounts match, the first in the
    account list is used.
    """
    account_lookup = (
        accounts.filter("name is not null")
        .groupBy(lower("name").alias("_typed"))
        .agg(
            F.min(struct("position", "id")).id.alias("account_id"),
            count("*").alias("matches"),
        )
    )
    keyed_statements = statements.withColumn("_typed", lower("account_name"))
    return (
        lookup_join(keyed_statements, account_lookup, ["_typed"])
        .withColumn("matches", zeroifnull("matches"))
        .drop("_typed")
    )


def suggest_accounts(
    queries: DataFrame, accounts: DataFrame, max_suggestions: int = 5
) -> DataFrame:
    """Add the ``account_ids`` and ``account_names`` of the accounts most similar to each ``account_name``.

    An account matches if the trigram Jaccard similarity of the two name keys is at least 0.5. Suggestions are
    ordered by descending similarity, then by position in the account list. The search is exact, and a name
    with no match gets empty arrays.
    """
    queries = with_columns_once(queries, typed_key=name_key("account_name"))
    rank_within_key = row_number().over(
        Window.partitionBy("account_key").orderBy("position", "id")
    )
    # Among accounts with the same name key, only the first max_suggestions can ever be suggested.
    ranked_accounts = with_columns_once(
        accounts, account_key=name_key("name")
    ).withColumn("place", rank_within_key)
    candidates = materialize(ranked_accounts.filter(col("place") <= max_suggestions))
    matches = _find_similar_keys(
        queries.select("typed_key"), candidates.select("account_key")
    ).join(candidates, "account_key")
    similarity_rank = row_number().over(
        Window.partitionBy("typed_key").orderBy(desc("similarity"), "position", "id")
    )
    top_matches = matches.withColumn("place", similarity_rank).filter(
        col("place") <= max_suggestions
    )
    sorted_matches = sort_array(collect_list(struct("place", "id", "name"))).alias(
        "nearest"
    )
    suggestions = lookup_join(
        queries, top_matches.groupBy("typed_key").agg(sorted_matches), ["typed_key"]
    )
    suggestion_columns = {
        f"account_{field}s": coalesce(f"nearest.{field}", array())
        for field in ("id", "name")
    }
    return suggestions.withColumns(suggestion_columns).drop("typed_key", "nearest")


def _find_similar_keys(query_keys: DataFrame, account_keys: DataFrame) -> DataFrame:
    """Return the ``typed_key`` and ``account_key`` pairs with a ``similarity`` of at least 0.5.

    Uses prefix filtering. With trigrams ordered rarest first, the overlap of two keys is bounded by the number
    either has remaining (``left``) from their first common trigram on. The join therefore needs only the rarer
    half of each key's trigrams, so a word common to many accounts produces no candidate pairs. Most candidates
    have little other overlap, and their sketches eliminate them within the join, before they are shuffled.
    """
    keys = (
        query_keys.toDF("key")
        .withColumn("is_typed", lit(True))
        .union(account_keys.select("*", lit(False)))
        .distinct()
    )
    prefix_grams = materialize(
        _explode_prefix_trigrams(keys).withColumn("sketch", trigram_sketch("key"))
    )
    query_grams = prefix_grams.filter("is_typed").selectExpr(
        "gram", "key as typed_key", "sketch as typed", "left as typed_left"
    )
    account_grams = prefix_grams.filter("not is_typed").selectExpr(
        "gram", "key as account_key", "sketch", "left"
    )
    has_enough_remaining = expr(
        "3 * least(left, typed_left) >= sketch.size + typed.size"
    )
    candidates = tiled_join(query_grams, account_grams, ["gram"], "account_key")
    pairs = (
        candidates.filter(
            has_enough_remaining & may_reach_similarity(0.5, "typed", "sketch")
        )
        .select("typed_key", "account_key")
        .distinct()
    )
    return with_columns_once(
        pairs, similarity=trigram_similarity("typed_key", "account_key")
    ).filter("similarity >= 0.5")


def _explode_prefix_trigrams(keys: DataFrame) -> DataFrame:
    """Return each prefix ``gram`` of each ``key``, with the number of trigrams remaining from there on (``left``).

    The data is partitioned by key and the counts are broadcast, so trigrams are ranked and filtered without
    another shuffle. Any ordering is valid as long as all keys share it, so hash or slot collisions can only
    add candidate pairs.
    """
    trigram_sets = with_columns_once(
        repartition_for_expansion(keys, "key"), grams=extract_trigrams("key")
    )
    grams = trigram_sets.select(
        "key", "is_typed", size("grams").alias("size"), explode("grams").alias("gram")
    )
    grams = grams.withColumn("gram", F.hash("gram")).withColumn(
        "slot", pmod("gram", lit(_GRAM_SLOTS))
    )
    min_query_size = F.min(when(col("is_typed"), col("size")))
    slot_stats = grams.groupBy("slot").agg(
        count("*").alias("count"), min_query_size.alias("least_typed_size")
    )
    remaining_count = row_number().over(
        Window.partitionBy("key", "is_typed").orderBy(desc("count"), "gram")
    )
    prefix_grams = (
        grams.join(broadcast(slot_stats), "slot", "left")
        .withColumn("left", remaining_count)
        .filter("2 * left >= size")
    )
    # Drop an account's trigram if no query key has it, or if too few remain to match even the shortest one that does.
    return prefix_grams.filter(
        "is_typed or 3 * left >= size + least_typed_size"
    ).select("key", "is_typed", "gram", "left")
