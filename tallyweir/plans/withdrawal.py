"""Roll back imports and backfill the rows that other imports skipped as duplicates of them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, lit

from tallyweir.operators.dedup import (
    DEDUP_KEY,
    NEW,
    get_keyed_entries,
    label_rows,
    with_dedup_key,
)
from tallyweir.operators.rules import Rulebook
from tallyweir.operators.skew import lookup_join
from tallyweir.plans.importing import (
    WITHDRAWN,
    to_ledger_entries,
    exclude_withdrawn,
    with_categories,
)
from tallyweir.storage.scratch import materialize
from tallyweir.storage.workspace import Workspace

REMOVED, BOOKED = "removed", "booked"

_OUTPUT_COLUMNS = (
    "id",
    "import_id",
    "account_id",
    "date",
    "name",
    "signed_amount_cents",
)


def withdraw_imports(
    workspace: Workspace,
    requests: DataFrame,
    validated_df: DataFrame | None = None,
    rules: Rulebook | None = None,
) -> DataFrame:
    """Delete all entries of the requested ``import_id``s, and return them along with their replacements.

    A deleted transaction is reinserted from the first other import that contains it. ``validated_df`` holds those
    imports' rows and defaults to the staged rows. Each returned entry has an ``action`` and a ``source``, which is
    the entry id for a delete or ``import_id:row_idx`` for an insert. Null and unknown ids are ignored.

    The imports are marked as withdrawn first, so they cannot be published again. Deletes and inserts then share a
    single commit, so rerunning the job completes an interrupted run and is a no-op after a successful one.
    """
    ledger = workspace.ledger
    entries = ledger.located()
    validated_df = (
        workspace.staging.read().drop("status")
        if validated_df is None
        else validated_df
    )
    requested_ids = materialize(requests.select("import_id").dropna().distinct())
    removed_df = materialize(
        lookup_join(entries, requested_ids, ["import_id"], "left_semi")
    )
    requested_rows = lookup_join(
        validated_df, requested_ids, ["import_id"], "left_semi"
    )
    import_sources = removed_df.select("import_id", "source").union(
        requested_rows.select("import_id", "source")
    )
    withdrawn_imports = import_sources.groupBy("import_id").agg(
        F.max("source").alias("source")
    )
    workspace.imports.upsert(
        withdrawn_imports.withColumns(
            {"status": lit(WITHDRAWN), "created": lit(0).cast("long")}
        )
    )

    removed_keys = get_keyed_entries(removed_df).select(*DEDUP_KEY).distinct()
    candidates_df = materialize(
        lookup_join(
            with_dedup_key(exclude_withdrawn(validated_df, workspace)),
            removed_keys,
            DEDUP_KEY,
            "left_semi",
        )
    )
    remaining_df = lookup_join(
        ledger.around(candidates_df), requested_ids, ["import_id"], "left_anti"
    )
    new_rows = label_rows(candidates_df, remaining_df, in_order=True).filter(
        col("status") == NEW
    )
    replacements_df = materialize(
        to_ledger_entries(with_categories(new_rows, rules), ledger.edition())
    )

    actions = removed_df.select(
        lit(REMOVED).alias("action"), col("id").alias("source"), *_OUTPUT_COLUMNS
    ).union(
        replacements_df.select(
            lit(BOOKED), concat_ws(":", "import_id", "row_idx"), *_OUTPUT_COLUMNS
        )
    )
    count_cols = (
        count_if(col("action") == action).alias(action) for action in (REMOVED, BOOKED)
    )
    workspace.write_report("withdrawal", actions.groupBy("import_id").agg(*count_cols))
    ledger.edit(removed_df, replacements_df)
    _refresh_import_counts(workspace)
    return actions


def _refresh_import_counts(workspace: Workspace) -> None:
    """Update ``created`` for published imports that now have more ledger entries than recorded."""
    counts = workspace.ledger.read().groupBy("import_id").count()
    stale_imports = (
        workspace.imports.read().join(counts, "import_id").filter("count > created")
    )
    workspace.imports.upsert(
        stale_imports.withColumn("created", col("count")).drop("count")
    )
