"""Approximate aggregations using mergeable sketches. Each scans the ledger once and shuffles only the sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    nullif,
    percentile_approx,
    spark_partition_id,
    trunc,
    xxhash64,
)

from tallyweir.functions.dates import format_month
from tallyweir.functions.money import outflow_cents
from tallyweir.operators.cashflow import with_payee

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# With this many counters, the error in a payee's count is at most 0.03% of all entries.
_MAX_TRACKED_PAYEES = 10_000
_NUM_MERGE_GROUPS = 256


def estimate_distinct_payees(entries: DataFrame) -> DataFrame:
    """Count entries and estimate distinct payees and accounts, per month and for the ``all`` period."""
    monthly_sketches = (
        with_payee(entries.filter("date is not null"))
        .groupBy(trunc("date", "month").alias("month"))
        .agg(
            count("*").alias("entries"),
            hll_sketch_agg("payee", _HLL_LG_CONFIG_K).alias("payees"),
            # Hash the id first, because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("account_id"), _HLL_LG_CONFIG_K).alias("accounts"),
        )
    )
    periods = monthly_sketches.withColumn(
        "period", explode(array(format_month("month"), lit("all")))
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("payees", "accounts")
    )
    return periods.groupBy("period").agg(F.sum("entries").alias("entries"), *estimates)


def estimate_amount_quantiles(
    entries: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Return the outflow count and approximate outflow amount percentiles for each category."""
    category = coalesce(nullif("category_id", lit("")), lit("uncategorized"))
    quantiles = percentile_approx(
        outflow_cents(), [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    category_stats = (
        entries.filter("signed_amount_cents < 0")
        .groupBy(category.alias("category_id"))
        .agg(count("*").alias("entries"), quantiles.alias("quantiles"))
    )
    percentile_cols = (
        get("quantiles", idx).alias(f"p{pct}_cents")
        for idx, pct in enumerate(percentiles)
    )
    return category_stats.select("category_id", "entries", *percentile_cols)


def estimate_frequent_payees(
    entries: DataFrame, min_share: float = 0.005, tolerance: float = 0.0005
) -> DataFrame:
    """Return every payee with at least ``min_share`` of all entries, and possibly some up to 2 * ``tolerance`` below."""
    cutoff = min_share - tolerance
    # Merge in two stages so that the final task doesn't have to read a sketch from every task of a large scan.
    partial_sketches = (
        with_payee(entries)
        .withColumn("merge_group", spark_partition_id() % _NUM_MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(payee, {_MAX_TRACKED_PAYEES})").alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
    )
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_PAYEES})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_payees = merged.select(
        inline(expr(f"approx_top_k_estimate(sketch, {int(2 / cutoff)})")), "total"
    )
    return top_payees.toDF("payee", "entries", "total").filter(
        col("entries") >= col("total") * cutoff
    )
