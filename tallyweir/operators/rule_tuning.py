"""Rule coverage metrics for the ledger, and keyword suggestions for new rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    equal_null,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallyweir.functions.money import outflow_cents
from tallyweir.functions.text import is_non_empty, extract_keywords, name_key, payee
from tallyweir.operators.frames import create_small_df, with_columns_once
from tallyweir.operators.rules import Rulebook, rule_outcome
from tallyweir.storage.scratch import materialize


def missing_categories(entries: DataFrame, rules: Rulebook) -> DataFrame:
    """Count the affected entries and accounts for each rule category that has no id in the ledger."""
    skipped = rules.classify(entries).filter(rule_outcome() == "missing_category")
    return skipped.groupBy(col("rule_category").alias("category")).agg(
        count("*").alias("entries"), count_distinct("account_id").alias("accounts")
    )


def count_outcomes_by_import(entries: DataFrame, rules: Rulebook) -> DataFrame:
    """Count each import's entries that are categorized, skipped for a missing category, or unclassified."""
    classified = rules.classify(entries.filter("import_id is not null")).withColumn(
        "outcome", rule_outcome()
    )
    is_skipped = col("outcome") == "missing_category"
    return classified.groupBy("import_id").agg(
        count_if(col("outcome") == "categorized").alias("categorized"),
        count_if(is_skipped).alias("skipped"),
        count_if(col("outcome") == "unclassified").alias("unclassified"),
        sort_array(collect_set(when(is_skipped, col("rule_category")))).alias(
            "missing_categories"
        ),
    )


def compute_rule_coverage(entries: DataFrame, rules: Rulebook) -> DataFrame:
    """Count how often each rule matches, wins, is shadowed by an earlier rule, and agrees with the user's category."""
    keyed = with_columns_once(entries, name_key=name_key("name"))
    matches = keyed.select(
        "category_id",
        posexplode(rules.all_matches(col("name_key"))).alias("hit", "place"),
    )
    counts = matches.groupBy(
        "place", expr("hit = 0").alias("wins"), "category_id"
    ).count()
    rule_rows = [
        {
            **rule._asdict(),
            "place": rule_idx,
            "id": rules.category_ids.get(rule.category),
        }
        for rule_idx, rule in enumerate(rules.rules)
    ]
    rules_df = create_small_df(
        entries.sparkSession,
        rule_rows,
        "place int, priority bigint, category string, id string",
    )
    is_labelled_win = col("wins") & is_non_empty("category_id")
    is_same_category = equal_null("category_id", "id")
    metrics = {
        "matched": lit(True),
        "won": col("wins"),
        "shadowed": ~col("wins"),
        "agreed": is_labelled_win & is_same_category,
        "disagreed": is_labelled_win & ~is_same_category,
    }
    totals = (
        zeroifnull(F.sum(when(condition, col("count")))).alias(name)
        for name, condition in metrics.items()
    )
    return (
        rules_df.join(counts, "place", "left")
        .groupBy("priority", "category")
        .agg(*totals)
    )


def top_unclassified_payees(
    entries: DataFrame, rules: Rulebook, per_account: int = 5
) -> DataFrame:
    """Return each account's most frequent payees among entries categorized by neither a user nor a rule."""
    unclassified = with_columns_once(
        rules.unmatched(entries.filter(~is_non_empty("category_id"))),
        payee=payee("name"),
    )
    payees = (
        unclassified.filter("payee != ''")
        .groupBy("account_id", "payee")
        .agg(count("*").alias("entries"), F.sum(outflow_cents()).alias("outflow_cents"))
    )
    window = Window.partitionBy("account_id").orderBy(
        desc("entries"), desc("outflow_cents"), "payee"
    )
    # Spark applies the rank limit in each task before the shuffle, so a large account doesn't cause skew.
    ranked = payees.select(
        "account_id",
        row_number().over(window).alias("rank"),
        "payee",
        "entries",
        "outflow_cents",
    )
    return ranked.filter(col("rank") <= per_account)


def mine_keywords(
    entries: DataFrame,
    rules: Rulebook,
    min_entries: int = 5,
    min_accounts: int = 2,
    min_agreeing_percent: int = 80,
) -> DataFrame:
    """Find keywords in unmatched entries that users categorize consistently across several accounts."""
    labelled = rules.unmatched(entries.filter(is_non_empty("category_id")))
    occurrences = labelled.select(
        explode(extract_keywords("name_key")).alias("word"), "category_id", "account_id"
    )
    by_category = ["word", "category_id"]
    by_account = ["word", "account_id"]
    counts = occurrences.groupingSets(
        [by_category, by_account], *occurrences.columns
    ).count()
    is_category_row = isnotnull("category_id")
    word_stats = counts.groupBy("word").agg(
        F.max(
            when(is_category_row, struct(col("count").alias("agreeing"), "category_id"))
        ).alias("top"),
        F.sum(when(is_category_row, col("count"))).alias("entries"),
        count_if(~is_category_row).alias("accounts"),
    )
    return word_stats.select(
        "word", "top.category_id", "entries", "accounts", "top.agreeing"
    ).filter(
        (col("entries") >= min_entries)
        & (col("accounts") >= min_accounts)
        & (col("agreeing") * 100 >= col("entries") * min_agreeing_percent)
    )


def select_covering_keywords(
    entries: DataFrame, rules: Rulebook, steps: int = 10
) -> DataFrame:
    """Select the keywords that cover the most unmatched entries, using greedy set cover.

    Entries are pre-aggregated by keyword set. Each step scans those counts and collects one keyword.
    """
    word_sets = rules.unmatched(entries).groupBy(
        sort_array(extract_keywords("name_key")).alias("words")
    )
    uncovered = materialize(word_sets.agg(count("*").alias("entries")))
    remaining = uncovered.agg(F.sum("entries")).first()[0]
    selected = []
    for step in range(1, steps + 1):
        words = uncovered.select(explode("words").alias("word"), "entries")
        best = (
            words.groupBy("word")
            .agg(F.sum("entries").alias("covered"))
            .orderBy(desc("covered"), "word")
            .first()
        )
        if best is None:
            break
        remaining -= best.covered
        selected.append(
            {
                "step": step,
                "word": best.word,
                "covered": best.covered,
                "remaining": remaining,
            }
        )
        uncovered = uncovered.filter(~array_contains("words", best.word))
    return create_small_df(
        entries.sparkSession,
        selected,
        "step int, word string, covered bigint, remaining bigint",
    )
