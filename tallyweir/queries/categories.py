"""Queries for rule-based ledger categorization and rule tuning."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.operators import rule_tuning
from tallyweir.operators.dedup import importable
from tallyweir.operators.rules import Rulebook
from tallyweir.plans import maintenance
from tallyweir.sources.tables import InputTables


def classify_builtin_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each ledger entry's name key and the first built-in rule that matches it."""
    classified_df = Rulebook().classify(InputTables(spark, sf_dir)["ledger_entries"])
    return classified_df.selectExpr(
        "id", "name_key", "int(rule_priority) as rule_no", "rule_category as category"
    )


def categorize_imported_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the entries that match ``import_rows`` and categorize them with the built-in rules."""
    tables = InputTables(spark, sf_dir)
    rows = importable(tables["import_rows"], each_once=False)
    rules = Rulebook().with_ids(tables["categories"])
    imported_df = maintenance.categorize_imported(
        tables.workspace("categorize_imported_entries"), rows, rules
    )
    return imported_df.select("id", "category", "outcome", "category_id")


def recategorize_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the user's rules to the whole ledger, overwriting categories wherever a rule assigns one."""
    tables = InputTables(spark, sf_dir)
    entries = maintenance.recategorize(
        tables.workspace("recategorize_ledger"), tables.rules_with_ids()
    )
    return entries.select("id", "category", "category_id", "changed")


def missing_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the categories that the user's rules assign but that don't exist in the ledger."""
    tables = InputTables(spark, sf_dir)
    return rule_tuning.missing_categories(
        tables["ledger_entries"], tables.rules_with_ids()
    )


def categorize_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the entries per import that the user's rules categorize, skip or leave unclassified."""
    tables = InputTables(spark, sf_dir)
    return rule_tuning.count_outcomes_by_import(
        tables["ledger_entries"], tables.rules_with_ids()
    )


def rule_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count how often each user rule matches, wins, is shadowed, and agrees with manually assigned categories."""
    tables = InputTables(spark, sf_dir)
    return rule_tuning.compute_rule_coverage(
        tables["ledger_entries"], tables.rules_with_ids()
    )


def top_unclassified_payees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each account's five most frequent payees among entries with no manual category or matching rule."""
    tables = InputTables(spark, sf_dir)
    return rule_tuning.top_unclassified_payees(tables["ledger_entries"], tables.rules())


def mine_rule_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest keywords for new rules from manually categorized entries that no rule matches."""
    tables = InputTables(spark, sf_dir)
    return rule_tuning.mine_keywords(tables["ledger_entries"], tables.rules())


def rule_keyword_cover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Greedily select the ten keywords that cover the most entries not matched by any rule."""
    tables = InputTables(spark, sf_dir)
    return rule_tuning.select_covering_keywords(
        tables["ledger_entries"], tables.rules()
    )
