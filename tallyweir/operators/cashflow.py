"""Cash flow reports: totals, balances, recurring payments and amount outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    expr,
    get,
    greatest,
    grouping_id,
    isnotnull,
    lit,
    nullif,
    trunc,
    try_multiply,
    unix_date,
    when,
)

from tallyweir.functions.dates import month_number, format_month
from tallyweir.functions.money import outflow_cents
from tallyweir.functions.text import name_key, payee, split_tags, trim_whitespace
from tallyweir.operators.dedup import validate_rows
from tallyweir.operators.frames import with_columns_once
from tallyweir.operators.rules import Rulebook
from tallyweir.operators.skew import (
    preaggregate_hot_keys,
    lookup_join,
    with_running_total,
)
from tallyweir.storage.scratch import materialize

_SIGNED_AMOUNT_COLUMN = "signed_amount_cents"


def filter_cash_movements(entries: DataFrame) -> DataFrame:
    """Return the entries with a date and a nonzero signed amount."""
    return entries.filter(isnotnull("date") & (col(_SIGNED_AMOUNT_COLUMN) != 0))


def with_payee(entries: DataFrame) -> DataFrame:
    """Add the ``payee`` column and drop entries without one."""
    return with_columns_once(entries, payee=payee("name")).filter("payee != ''")


def monthly_cashflow(entries: DataFrame, rules: Rulebook) -> DataFrame:
    """Sum inflows and outflows by account, month and category, with subtotals. Rules fill in missing categories."""
    dimensions = ["account_id", "month", "category_id"]
    category = coalesce(
        nullif("category_id", lit("")), "rule_category_id", lit("uncategorized")
    )
    category_totals = (
        rules.classify(filter_cash_movements(entries))
        .groupBy(
            "account_id",
            trunc("date", "month").alias("month"),
            category.alias("category_id"),
        )
        .agg(
            count("*").alias("entries"),
            F.sum(greatest(_SIGNED_AMOUNT_COLUMN, lit(0))).alias("inflow_cents"),
            F.sum(outflow_cents()).alias("outflow_cents"),
        )
        .withColumn("month", format_month("month"))
    )
    level = get(
        lit(["category", "month", "account", "total"]), bit_count(grouping_id())
    )
    measures = ["entries", "inflow_cents", "outflow_cents"]
    # Roll up the pre-aggregated totals, since a rollup of the raw entries would expand the whole ledger fourfold.
    totals = category_totals.rollup(*dimensions).agg(
        level.alias("level"), *(F.sum(name).alias(name) for name in measures)
    )
    return totals.fillna("all", dimensions).select("level", *dimensions, *measures)


def rule_category_totals(entries: DataFrame, rules: Rulebook) -> DataFrame:
    """Return the entry count and net amount by account, month and rule category, for batch or streaming input."""
    category = coalesce("rule_category", lit("unclassified"))
    return (
        rules.classify(filter_cash_movements(entries))
        .groupBy(
            "account_id",
            format_month("date").alias("month"),
            category.alias("category"),
        )
        .agg(
            count("*").alias("entries"), F.sum(_SIGNED_AMOUNT_COLUMN).alias("net_cents")
        )
    )


def daily_balances(entries: DataFrame) -> DataFrame:
    """Return the net amount, running balance and rolling 30-day outflow for each account and active day."""
    daily_totals = filter_cash_movements(entries).groupBy("account_id", "date")
    daily_totals = daily_totals.agg(
        F.sum(_SIGNED_AMOUNT_COLUMN).alias("net_cents"),
        F.sum(outflow_cents()).alias("outflow"),
    )
    # With one row per day, the date range bounds the size of each account's window.
    account_window = Window.partitionBy("account_id").orderBy("day")
    return daily_totals.withColumn("day", unix_date("date")).select(
        "account_id",
        "date",
        "net_cents",
        F.sum("net_cents").over(account_window).alias("balance_cents"),
        F.sum("outflow")
        .over(account_window.rangeBetween(-29, 0))
        .alias("outflow_30d_cents"),
    )


def tag_totals(lines: DataFrame) -> DataFrame:
    """Return the count and net amount of valid CSV lines by tag, currency and month. A line counts once per tag."""
    tagged_lines = validate_rows(lines.filter("tags != ''")).filter("reason is null")
    return (
        tagged_lines.withColumn("tag", explode(array_distinct(split_tags("tags"))))
        .groupBy(
            "tag",
            trim_whitespace("currency").alias("currency"),
            format_month("date").alias("month"),
        )
        .agg(count("*").alias("lines"), F.sum("signed_cents").alias("net_cents"))
    )


def recurring_payments(entries: DataFrame, min_months: int = 3) -> DataFrame:
    """Find runs of consecutive months in which an account has an entry with the same name and amount."""
    series_keys = ["account_id", "name_key", _SIGNED_AMOUNT_COLUMN]
    named_entries = with_columns_once(
        filter_cash_movements(entries), name_key=name_key("name")
    ).filter("name_key != ''")
    monthly = named_entries.select(*series_keys, trunc("date", "month").alias("month"))
    # Pre-aggregate hot series to one row per month to bound their window size. All others are shuffled only once.
    monthly = preaggregate_hot_keys(
        monthly,
        ["account_id", _SIGNED_AMOUNT_COLUMN],
        counted=filter_cash_movements(entries),
    )
    series_window = Window.partitionBy(*series_keys).orderBy("month")
    # Gaps and islands: month number minus rank is constant within a run of consecutive months.
    run_id = month_number("month") - dense_rank().over(series_window)
    series_row_count = count("*").over(
        series_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    runs = (
        monthly.withColumns({"run": run_id, "series_rows": series_row_count})
        .filter(col("series_rows") >= min_months)
        .groupBy(*series_keys, "run")
        .agg(
            format_month(F.min("month")).alias("first_month"),
            format_month(F.max("month")).alias("last_month"),
            (month_number(F.max("month")) - month_number(F.min("month")) + 1).alias(
                "months"
            ),
            F.sum("count").alias("entries"),
        )
    )
    return runs.filter(col("months") >= min_months).drop("run")


def find_amount_outliers(
    entries: DataFrame, factor: int = 20, min_entries: int = 10
) -> DataFrame:
    """Return the outflows more than ``factor`` times above or below their payee's exact lower median."""
    outflow_entries = with_payee(entries.filter(col(_SIGNED_AMOUNT_COLUMN) < 0))
    outflows = materialize(
        outflow_entries.select("id", "payee", outflow_cents().alias("cents"))
    )
    payee_counts = (
        outflows.groupBy("payee")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_entries)
    )
    amount_counts = lookup_join(
        outflows.groupBy("payee", "cents").agg(count("*").alias("times")),
        payee_counts,
        ["payee"],
        "inner",
    )
    # Derive the median from cumulative counts so that no task has to hold all the amounts of a frequent payee.
    cumulative_counts = with_running_total(
        amount_counts, "so_far", col("times"), group=["payee"], order=["cents"]
    )
    is_median = expr("(size + 1) div 2 between so_far - times + 1 and so_far")
    medians = cumulative_counts.filter(is_median).select(
        "payee", col("cents").alias("median_cents")
    )
    is_high = col("cents") > try_multiply("median_cents", lit(factor))
    is_low = try_multiply("cents", lit(factor)) < col("median_cents")
    outliers = lookup_join(outflows, medians, ["payee"], "inner").filter(
        is_high | is_low
    )
    return outliers.withColumn("direction", when(is_high, "high").otherwise("low"))
