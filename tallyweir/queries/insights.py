"""Ledger analytics on income, spending, transfers and payees."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.operators import cashflow, near_matches, sketches, transfers
from tallyweir.operators.similar_names import find_similar_names
from tallyweir.sources.tables import InputTables


def monthly_category_cashflow(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up inflows and outflows by account, month and category, filling missing categories from the rules."""
    tables = InputTables(spark, sf_dir)
    return cashflow.monthly_cashflow(tables["ledger_entries"], tables.rules_with_ids())


def daily_account_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each account's running balance and trailing 30-day outflow for every day with an entry."""
    return cashflow.daily_balances(_entries(spark, sf_dir))


def recurring_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find payments with the same name and amount in three or more consecutive months, such as salaries or fees."""
    return cashflow.recurring_payments(_entries(spark, sf_dir))


def amount_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find outflows that differ from their payee's median by more than a factor of 20."""
    return cashflow.find_amount_outliers(_entries(spark, sf_dir))


def transfer_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match the two legs of each transfer between accounts. Transfers are neither income nor spending."""
    return transfers.transfer_pairs(_entries(spark, sf_dir))


def linked_account_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by transfers, for consolidated reports."""
    return transfers.group_linked_accounts(_entries(spark, sf_dir))


def duplicate_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster likely duplicate entries that are linked directly or transitively by fuzzy matches."""
    return near_matches.duplicate_clusters(_entries(spark, sf_dir))


def similar_payees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of payees with similar names."""
    payees_df = (
        cashflow.with_payee(_entries(spark, sf_dir)).select("payee").toDF("name")
    )
    return find_similar_names(payees_df).toDF("payee_a", "payee_b", "similarity")


def approx_distinct_payees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct payees and active accounts, per month and overall."""
    return sketches.estimate_distinct_payees(_entries(spark, sf_dir))


def approx_amount_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of spending amounts per category."""
    return sketches.estimate_amount_quantiles(_entries(spark, sf_dir))


def approx_frequent_payees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find payees with roughly 0.5% or more of all entries, which are the best candidates for category rules."""
    return sketches.estimate_frequent_payees(_entries(spark, sf_dir))


def _entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return InputTables(spark, sf_dir)["ledger_entries"]
