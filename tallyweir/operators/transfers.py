"""Transfers between accounts, matched by the transfer code in the names of both legs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from tallyweir.functions.text import extract_transfer_code
from tallyweir.operators.components import connected_components, with_component
from tallyweir.operators.frames import with_columns_once
from tallyweir.operators.skew import lookup_join
from tallyweir.storage.scratch import materialize


def _extract_transfer_legs(entries: DataFrame) -> DataFrame:
    with_code = with_columns_once(
        entries.filter("signed_amount_cents != 0"), code=extract_transfer_code("name")
    )
    return with_code.filter("code is not null").selectExpr(
        "code", "id", "account_id", "signed_amount_cents as cents"
    )


def transfer_pairs(entries: DataFrame) -> DataFrame:
    """Return the first outgoing and first incoming entry for each transfer code, with a match status.

    The status is ``one_sided`` if a leg is missing, ``mismatch`` if the amounts differ or both legs are in the
    same account, and ``paired`` otherwise.
    """
    leg = struct("id", "account_id", "cents")
    legs_by_code = (
        _extract_transfer_legs(entries)
        .groupBy("code")
        .agg(
            F.min(when(col("cents") < 0, leg)).alias("sent"),
            F.min(when(col("cents") > 0, leg)).alias("received"),
            count("*").alias("entries"),
        )
    )
    status = (
        when(expr("sent is null or received is null"), "one_sided")
        .when(
            expr(
                "sent.account_id != received.account_id and sent.cents + received.cents = 0"
            ),
            "paired",
        )
        .otherwise("mismatch")
    )
    return legs_by_code.select(
        "code",
        col("sent.id").alias("out_id"),
        col("received.id").alias("in_id"),
        status.alias("status"),
        "entries",
    )


def group_linked_accounts(entries: DataFrame) -> DataFrame:
    """Group accounts into connected components, linked directly or transitively by transfers."""
    transfer_key = ["code", "size"]
    legs = materialize(
        _extract_transfer_legs(entries).drop("id").withColumn("size", F.abs("cents"))
    )
    two_sided_transfers = (
        legs.groupBy(*transfer_key)
        .agg(
            F.min("account_id").alias("a"),
            (F.min("cents") < F.max("cents")).alias("has_both_signs"),
        )
        .filter("has_both_signs")
    )
    # Linking each account to the transfer's minimum account_id gives the same components as all sender-receiver pairs.
    edges = (
        lookup_join(legs, two_sided_transfers, transfer_key, "inner")
        .select("a", col("account_id").alias("b"))
        .distinct()
    )
    accounts = entries.select("account_id").distinct()
    account_groups = materialize(
        with_component(accounts, "group_id", "account_id", connected_components(edges))
    )
    return lookup_join(
        account_groups,
        account_groups.groupBy("group_id").agg(count("*").alias("accounts")),
        ["group_id"],
    )
