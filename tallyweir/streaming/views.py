"""Incrementally maintained streaming tables. Each micro-batch upserts only changed rows, and late data is included."""

from pyspark.sql import DataFrame

from tallyweir.operators.cashflow import rule_category_totals
from tallyweir.operators.changes import compact_changes
from tallyweir.operators.frames import spread
from tallyweir.operators.rules import Rulebook
from tallyweir.sources.pages import (
    SIGHTING_ORDER,
    invalid_pages,
    latest_transactions,
    parse_pages,
)
from tallyweir.storage.scratch import materialize
from tallyweir.storage.tables import KeyedTable
from tallyweir.storage.workspace import Workspace
from tallyweir.streaming.runner import StreamJob


def category_totals(workspace: Workspace) -> KeyedTable:
    """Return the table of entry counts and net amounts by account, month and rule category."""
    schema = "account_id string, month string, category string, entries bigint, net_cents bigint"
    return workspace.keyed_table(
        "category_totals", schema, key=["account_id", "month", "category"]
    )


def update_category_totals(
    entries_df: DataFrame, rules: Rulebook, workspace: Workspace
) -> StreamJob:
    """Build the job that updates ``category_totals`` from a stream of booked entries."""
    table = category_totals(workspace)
    totals_df = rule_category_totals(entries_df, rules)
    return StreamJob(
        workspace,
        "category_totals",
        totals_df,
        lambda batch_df, _: table.upsert(batch_df),
        "update",
    )


def entry_states(workspace: Workspace) -> DataFrame:
    """Return the deletion flag, category and change count of each ledger entry referenced by a change."""
    ledger_ids_df = workspace.ledger.read().select("id").toDF("entry_id")
    return ledger_ids_df.join(_get_entry_states_table(workspace).read(), "entry_id")


def update_entry_states(changes_df: DataFrame, workspace: Workspace) -> StreamJob:
    """Build the job that updates ``entry_states`` from an unordered stream of changes to the workspace's ledger.

    Micro-batches never read the ledger. Unknown ids are filtered at read time, so a change may arrive before its entry.
    """
    table = _get_entry_states_table(workspace)
    states_df = compact_changes(changes_df.dropDuplicates(["change_id"])).drop(
        "change_id"
    )
    return StreamJob(
        workspace,
        "entry_states",
        states_df,
        lambda batch_df, _: table.upsert(batch_df),
        "update",
    )


def mirror(workspace: Workspace) -> KeyedTable:
    """Return the table of each remote transaction's latest fetched version. Late pages never overwrite newer data."""
    schema = (
        "id string, page_id bigint, account_id string, date date, name string, signed_amount_cents bigint, "
        "amount_cents bigint, category_id string, fetched_at timestamp_ntz, item_idx int"
    )
    return workspace.keyed_table("mirror", schema, key=["id"], version=SIGHTING_ORDER)


def update_mirror(pages_df: DataFrame, workspace: Workspace) -> StreamJob:
    """Build the job that updates ``mirror`` from a stream of JSON pages."""
    table = mirror(workspace)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        parsed_df = materialize(parse_pages(spread(batch_df), "transactions"))
        workspace.quarantine(invalid_pages(parsed_df))
        table.upsert(latest_transactions(parsed_df))

    return StreamJob(workspace, "mirror", pages_df, process_batch)


def _get_entry_states_table(workspace: Workspace) -> KeyedTable:
    schema = "entry_id string, deleted boolean, category_id string, changes bigint"
    return workspace.keyed_table("entry_states", schema, key=["entry_id"])
