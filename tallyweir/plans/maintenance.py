"""Maintenance jobs that modify entries in the stored ledger.

Each job rewrites only the files containing changed entries, in a single commit. An interrupted job therefore leaves
the previous ledger version readable, and rerunning a completed job is a no-op.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, zeroifnull

from tallyweir.operators import changes, dedup
from tallyweir.operators.pruning import prune_entries_by_rows
from tallyweir.operators.rules import Rulebook, rule_outcome
from tallyweir.operators.skew import lookup_join
from tallyweir.sources.pages import invalid_pages, latest_transactions, parse_pages
from tallyweir.storage.scratch import materialize
from tallyweir.storage.workspace import Workspace, problems


def recategorize(workspace: Workspace, rules: Rulebook) -> DataFrame:
    """Overwrite categories wherever a rule assigns one. Return the entries with ``category`` and ``changed``."""
    entries = _apply_category_rules(workspace.ledger.located(), rules)
    changed_df = materialize(entries.filter("changed"))
    workspace.ledger.edit(changed_df, changed_df)
    return entries.drop("file")


def categorize_imported(
    workspace: Workspace, rows: DataFrame, rules: Rulebook
) -> DataFrame:
    """Categorize the entries that match the importable rows, and return them with their ``outcome``."""
    rows = materialize(rows)
    imported_df = dedup.find_imported_entries(
        prune_entries_by_rows(workspace.ledger.located(), rows), rows
    )
    imported_df = materialize(_apply_category_rules(imported_df, rules))
    workspace.ledger.edit(imported_df.filter("changed"), imported_df.filter("changed"))
    workspace.write_report(
        "categorize",
        imported_df.groupBy("outcome", "category").agg(count("*").alias("entries")),
    )
    return imported_df.drop("file")


def delete_entries(workspace: Workspace, ids: DataFrame) -> DataFrame:
    """Delete entries by ``id``, ignoring unknown ids, and return deleted and remaining totals per account."""
    matched_df = (
        workspace.ledger.located()
        .select("id", "account_id", "file")
        .join(ids.select("id").distinct(), "id")
    )
    deleted_df = materialize(matched_df)
    workspace.ledger.edit(deleted_df)
    remaining_df = workspace.ledger.read().select(
        "account_id", lit(False).alias("gone"), "signed_amount_cents"
    )
    return (
        remaining_df.union(deleted_df.select("account_id", lit(True), lit(None)))
        .groupBy("account_id")
        .agg(
            count_if("gone").alias("deleted"),
            count_if(~col("gone")).alias("remaining"),
            zeroifnull(F.sum("signed_amount_cents")).alias("remaining_cents"),
        )
    )


def apply_changes(workspace: Workspace, change_log: DataFrame) -> DataFrame:
    """Merge a log of deletes and category updates, and return the stored entries with the applied ``change_id``.

    Changes that match no entry are quarantined.
    """
    matched_df = materialize(
        changes.get_changed_entries(workspace.ledger.located(), change_log)
    )
    unmatched_df = lookup_join(
        change_log,
        matched_df.select(col("id").alias("entry_id")),
        ["entry_id"],
        "left_anti",
    )
    workspace.quarantine(
        problems(
            unmatched_df, "change", "change_id", lit("unknown_entry"), col("entry_id")
        ).distinct()
    )
    workspace.ledger.edit(
        matched_df.filter("changed"), matched_df.filter("changed and not deleted")
    )
    return workspace.ledger.read().join(
        matched_df.select("id", "change_id"), "id", "left"
    )


def remove_double_posted(workspace: Workspace) -> DataFrame:
    """Delete duplicate entries posted by later imports, and return the deleted entries."""
    duplicates_df = dedup.double_posted(workspace.ledger.located())
    duplicates_df = materialize(
        duplicates_df.select("id", "import_id", "kept_import_id", "file")
    )
    removed_df = workspace.write_report("double_posted", duplicates_df.drop("file"))
    workspace.ledger.edit(duplicates_df)
    return removed_df


def sync_from_pages(workspace: Workspace, pages: DataFrame) -> DataFrame:
    """Upsert the latest fetched version of each transaction, and return the stored entries with their ``action``."""
    parsed_df = materialize(parse_pages(pages, "transactions"))
    workspace.quarantine(invalid_pages(parsed_df))
    latest_df = latest_transactions(parsed_df.filter("account_id is not null"))
    upserts = materialize(
        changes.get_entries_to_upsert(
            workspace.ledger.located(), materialize(latest_df)
        )
    )
    workspace.ledger.edit(upserts, upserts)
    return (
        workspace.ledger.read()
        .join(upserts.select("id", "action"), "id", "left")
        .fillna({"action": "unchanged"})
    )


def _apply_category_rules(entries: DataFrame, rules: Rulebook) -> DataFrame:
    """Set each entry's ``category_id`` from its matching rule, if it provides one, and add audit columns."""
    category_id = coalesce("rule_category_id", "category_id")
    audit_cols = {
        "category": col("rule_category"),
        "outcome": rule_outcome(),
        "changed": ~category_id.eqNullSafe(col("category_id")),
    }
    return (
        rules.classify(entries)
        .withColumns({**audit_cols, "category_id": category_id})
        .select(*entries.columns, *audit_cols)
    )
