"""Apply change requests and fetched transactions to ledger entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

DELETE, SET_CATEGORY = "delete", "set_category"
SYNCED_COLUMNS = (
    "account_id",
    "date",
    "name",
    "signed_amount_cents",
    "amount_cents",
    "category_id",
)


def compact_changes(changes: DataFrame) -> DataFrame:
    """Compact a batch or streaming change log to one net change per ``entry_id``, regardless of arrival order.

    A delete is final. Otherwise the latest request sets ``category_id`` and is identified by ``change_id``.
    The ``changes`` column counts log rows, so deduplicate redelivered rows first if that count is needed.
    """
    category_request = when(
        col("change_type") == SET_CATEGORY,
        struct("requested_at", "change_id", "category_id"),
    )
    per_entry = (
        changes.filter(
            col("change_type").isin(DELETE, SET_CATEGORY) & isnotnull("entry_id")
        )
        .groupBy("entry_id")
        .agg(
            bool_or(col("change_type") == DELETE).alias("deleted"),
            F.max(category_request).alias("latest"),
            count("*").alias("changes"),
        )
    )
    compacted = per_entry.withColumn("latest", when(~col("deleted"), col("latest")))
    return compacted.select(
        "entry_id", "deleted", "latest.category_id", "latest.change_id", "changes"
    )


def get_changed_entries(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the entries targeted by a change, with the category requested by ``change_id`` applied.

    ``deleted`` flags entries to delete, and ``changed`` flags those that are deleted or get a different category.
    """
    net_changes = compact_changes(changes).withColumnsRenamed(
        {"entry_id": "id", "category_id": "wanted"}
    )
    is_changed = col("deleted") | ~equal_null("wanted", "category_id")
    matched_entries = entries.join(net_changes, "id").withColumns(
        {"changed": is_changed, "category_id": col("wanted")}
    )
    return matched_entries.select(*entries.columns, "change_id", "deleted", "changed")


def get_entries_to_upsert(entries: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the entries to upsert for the fetched transactions, with ``action`` set to inserted or updated.

    Expects one transaction per id. The ledger is first filtered to those ids, so a small fetch doesn't shuffle it.
    """
    fetched = transactions.select(
        "id", struct(*SYNCED_COLUMNS).alias("fetched"), "fetched_at"
    )
    existing = entries.join(transactions.select("id"), "id", "left_semi").withColumn(
        "stored", lit(True)
    )
    action = when(isnull("stored"), "inserted").when(
        col("fetched") != struct(*SYNCED_COLUMNS), "updated"
    )
    fetched_values = {name: col(f"fetched.{name}") for name in SYNCED_COLUMNS}
    merged = fetched.join(existing, "id", "left")
    updated = merged.withColumns(
        {
            **fetched_values,
            "created_at": coalesce("created_at", "fetched_at"),
            "action": action,
        }
    )
    return updated.filter("action is not null").select(*entries.columns, "action")
