"""Audit reports that compare submitted imports with the ledger and with each other.

``rows`` arguments are valid import rows with their dedup key, as returned by ``dedup.importable``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    signum,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyweir.operators.components import connected_components, with_component
from tallyweir.operators.dedup import (
    DUPLICATE,
    DEDUP_KEY,
    NEW,
    REJECTED,
    get_keyed_entries,
)
from tallyweir.operators.pairs import generate_group_pairs
from tallyweir.operators.pruning import prune_entries_by_rows
from tallyweir.operators.skew import lookup_join
from tallyweir.operators.spans import (
    find_entries_covered_by_spans,
    compute_import_spans,
)
from tallyweir.storage.scratch import materialize


def summarize_imports(labelled_rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each import's row counts, number of entries ``created``, date range and ``status``."""
    is_valid = col("status") != REJECTED
    import_stats = labelled_rows.groupBy("import_id").agg(
        count_if(is_valid).alias("valid_rows"),
        count_if(~is_valid).alias("invalid_rows"),
        count_if(col("status") == NEW).alias("new_rows"),
        count_if(col("status") == DUPLICATE).alias("duplicate_rows"),
        F.min(when(is_valid, col("date"))).alias("first_date"),
        F.max(when(is_valid, col("date"))).alias("last_date"),
    )
    status = (
        when(col("valid_rows") == 0, "failed")
        .when(col("new_rows") == 0, "complete")
        .otherwise("pending")
    )
    return import_stats.join(
        entries.groupBy("import_id").count(), "import_id", "left"
    ).select(
        "import_id",
        "valid_rows",
        "invalid_rows",
        "new_rows",
        "duplicate_rows",
        zeroifnull("count").alias("created"),
        "first_date",
        "last_date",
        status.alias("status"),
    )


def get_latest_import_rows(import_rows: DataFrame) -> DataFrame:
    """Return the unvalidated rows of each account's most recently received import."""
    latest_imports = import_rows.groupBy("account_id").agg(
        F.max(struct("received_at", "import_id")).alias("last")
    )
    rows = lookup_join(
        import_rows,
        latest_imports.select("account_id", "last.import_id"),
        ["account_id", "import_id"],
        "left_semi",
    )
    return rows.drop("received_at").distinct()


def reconcile(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the keys whose counts differ between the statements and the ledger, within the imports' date ranges.

    ``stated`` is the highest count in any single import, so overlapping imports aren't double-counted.
    """
    import_counts = materialize(
        rows.groupBy(*DEDUP_KEY, "import_id").agg(count("*").alias("stated"))
    )
    covered_entries = get_keyed_entries(
        find_entries_covered_by_spans(entries, compute_import_spans(import_counts))
    )
    combined = import_counts.select(*DEDUP_KEY, "stated", lit(0).alias("booked")).union(
        covered_entries.select(*DEDUP_KEY, lit(0), lit(1))
    )
    counts = combined.groupBy(*DEDUP_KEY).agg(
        F.max("stated").alias("stated"), F.sum("booked").alias("booked")
    )
    status = (
        when(col("booked") == 0, "missing")
        .when(col("stated") == 0, "unbacked")
        .when(col("booked") < col("stated"), "too_few")
        .otherwise("too_many")
    )
    return counts.filter("stated != booked").withColumn("status", status)


def find_suppressed_refunds(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the rows treated as duplicates even though every entry with their key has the opposite sign."""
    rows = materialize(rows.drop("name"))
    sign = signum(zeroifnull("signed_amount_cents"))
    ledger_signs = _aggregate_ledger_by_keys(
        rows,
        entries,
        DEDUP_KEY,
        F.min(sign).alias("lowest"),
        F.max(sign).alias("highest"),
        F.min("id").alias("entry_id"),
    )
    matched_rows = lookup_join(
        rows, ledger_signs.filter("lowest = highest"), DEDUP_KEY, "inner"
    )
    opposite_sign_rows = matched_rows.filter(signum("signed_cents") == -col("lowest"))
    return opposite_sign_rows.select(
        "import_id", "row_idx", "signed_cents", "entry_id"
    ).distinct()


def misfiled_imports(
    rows: DataFrame, entries: DataFrame, min_matches: int = 2
) -> DataFrame:
    """Return the imports where most transactions appear exclusively in the ledger of one other account."""
    join_keys = ["date", "cents", "name_key"]
    import_keys = materialize(rows.select("import_id", *DEDUP_KEY).distinct())
    key_accounts = _aggregate_ledger_by_keys(
        import_keys,
        entries,
        join_keys,
        F.min("account_id").alias("owner"),
        F.max("account_id").alias("last_owner"),
    )
    cross_account_matches = lookup_join(
        import_keys, key_accounts.filter("owner = last_owner"), join_keys, "inner"
    ).filter("owner != account_id")
    match_counts = cross_account_matches.groupBy(
        "import_id", "account_id", "owner"
    ).agg(count("*").alias("matches"))
    key_counts = import_keys.groupBy("import_id", "account_id").agg(
        count("*").alias("triples")
    )
    return (
        lookup_join(
            match_counts.filter(col("matches") >= min_matches),
            key_counts,
            ["import_id", "account_id"],
        )
        .filter("2 * matches > triples")
        .select(
            "import_id",
            "account_id",
            col("owner").alias("likely_account_id"),
            "triples",
            "matches",
        )
    )


def find_import_overlaps(rows: DataFrame) -> DataFrame:
    """Return each pair of imports that share keys, with the count and date range of the shared keys.

    Keys that occur in the same set of imports are aggregated first, so a statement that was retried many
    times generates its pairs once rather than once per transaction.
    """
    import_keys = materialize(rows.select(*DEDUP_KEY, "import_id").distinct())
    import_set_hashes = [
        F.sum(xxhash64(lit(seed), "import_id").cast("decimal(20,0)"))
        for seed in range(2)
    ]
    import_sets = (
        import_keys.groupBy(*DEDUP_KEY)
        .agg(count("*").alias("holders"), array(*import_set_hashes).alias("holder_set"))
        .filter("holders > 1")
        .groupBy("holder_set", "holders")
        .agg(
            count("*").alias("keys"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.min(struct(*DEDUP_KEY)).alias("example"),
        )
    )
    members = materialize(
        lookup_join(
            import_keys,
            import_sets.select("*", "example.*").drop("example"),
            DEDUP_KEY,
            "inner",
        ).drop(*DEDUP_KEY)
    )
    pairs = (
        generate_group_pairs(members, "holder_set", "import_id", size="holders")
        .groupBy(col("a").alias("import_a"), col("b").alias("import_b"))
        .agg(
            F.sum("keys").alias("shared_keys"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    key_counts = import_keys.groupBy("import_id").count()
    for side in "ab":
        pairs = lookup_join(
            pairs, key_counts.toDF(f"import_{side}", f"keys_{side}"), [f"import_{side}"]
        )
    return pairs.select(
        "import_a",
        "import_b",
        "shared_keys",
        "keys_a",
        "keys_b",
        "first_date",
        "last_date",
    )


def group_overlapping_imports(rows: DataFrame) -> DataFrame:
    """Assign each import to a group of all the imports it shares keys with, directly or transitively."""
    import_keys = materialize(rows.select(*DEDUP_KEY, "import_id").distinct())
    shared_keys = (
        import_keys.groupBy(*DEDUP_KEY)
        .agg(F.min("import_id").alias("a"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    # Linking every import with a key to the first such import gives the same components as linking all pairs.
    first_import_id = coalesce("a", "import_id").alias("a")
    edges = materialize(
        lookup_join(import_keys, shared_keys, DEDUP_KEY)
        .groupBy(first_import_id, col("import_id").alias("b"))
        .count()
    )
    first_seen_key_count = F.sum(when(expr("a = b"), col("count")).otherwise(0)).alias(
        "keys"
    )
    imports = edges.groupBy(col("b").alias("import_id")).agg(first_seen_key_count)
    grouped_imports = materialize(
        with_component(imports, "group_id", "import_id", connected_components(edges))
    )
    group_stats = grouped_imports.groupBy("group_id").agg(
        count("*").alias("imports"), F.sum("keys").alias("distinct_keys")
    )
    return lookup_join(grouped_imports, group_stats, ["group_id"]).drop("keys")


def _aggregate_ledger_by_keys(
    rows: DataFrame, entries: DataFrame, keys: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Aggregate the ledger by ``keys``, keeping only the key values present in the materialized ``rows``."""
    pruned_entries = prune_entries_by_rows(
        entries, rows, any_account="account_id" not in keys
    )
    distinct_keys = rows.select(*keys).distinct()
    return (
        get_keyed_entries(pruned_entries)
        .groupBy(*keys)
        .agg(*aggregations)
        .join(distinct_keys, list(keys), "left_semi")
    )
