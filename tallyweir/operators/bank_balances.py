"""Reconcile the ledger against the balances reported on bank statements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, lag, lit, max_by, struct, zeroifnull

from tallyweir.operators.pruning import prune_entries_by_spans
from tallyweir.operators.skew import lookup_join
from tallyweir.storage.scratch import materialize


def extract_statement_balances(records: DataFrame) -> DataFrame:
    """Return the closing ``bank_cents`` per statement and day, with the statement's ``opening`` balance.

    Records without a valid date and balance are ignored.
    """
    prior_balance = struct(
        "row_idx", expr("balance_cents - signed_cents").alias("cents")
    )
    daily_balances = (
        records.filter("date is not null and balance_cents is not null")
        .groupBy("source_file", "account_id", "date")
        .agg(
            max_by("balance_cents", "row_idx").alias("bank_cents"),
            F.min(prior_balance).alias("opening"),
        )
    )
    return materialize(
        daily_balances.withColumn(
            "opening", F.min("opening").over(Window.partitionBy("source_file"))["cents"]
        )
    )


def compare_with_ledger(statement_balances: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the ledger balance, difference and daily drift for each row of ``extract_statement_balances``.

    Each account's running total is computed once, however many statements overlap, and each statement uses the
    change in that total since its first day. Windows have one row per day, so the date range bounds their size.
    """
    spans = statement_balances.groupBy("source_file", "account_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    ledger_amounts = prune_entries_by_spans(entries, spans).select(
        "account_id", "date", zeroifnull("signed_amount_cents")
    )
    running_totals = (
        statement_balances.select("account_id", "date", lit(0).alias("cents"))
        .union(ledger_amounts)
        .groupBy("account_id", "date")
        .agg(F.sum(col("cents").cast("decimal(28,0)")).alias("that_day"))
        .withColumn(
            "so_far",
            F.sum("that_day").over(Window.partitionBy("account_id").orderBy("date")),
        )
    )
    statement_window = Window.partitionBy("source_file").orderBy("date")
    total_before_statement = first(col("so_far") - col("that_day")).over(
        statement_window
    )
    return (
        lookup_join(statement_balances, running_totals, ["account_id", "date"])
        .withColumn(
            "ledger_cents",
            (col("opening") + col("so_far") - total_before_statement).try_cast(
                "bigint"
            ),
        )
        .withColumn("difference_cents", col("ledger_cents") - col("bank_cents"))
        .withColumn(
            "drift_cents",
            col("difference_cents")
            - lag("difference_cents", 1, 0).over(statement_window),
        )
        .select(
            "source_file",
            "date",
            "account_id",
            "bank_cents",
            "ledger_cents",
            "difference_cents",
            "drift_cents",
        )
    )
