"""Test that recurring payment detection shuffles the ledger once and handles hot keys. All entries are synthetic."""

import datetime
import re

import pytest
from pyspark.sql.functions import col, lit

from tallyweir.operators import skew
from tallyweir.operators.cashflow import recurring_payments
from tests.support import to_multiset, get_final_plan, create_df, override_spark_conf


def make_payment_entries(
    account_id: str | None,
    name: str | None,
    cents: int | None,
    month_offsets: list[int],
) -> list[tuple]:
    """Build one entry per month offset from January 2024, all with the same ID."""
    return [
        (
            "same",
            account_id,
            datetime.date(2024 + offset // 12, offset % 12 + 1, 9),
            name,
            cents,
        )
        for offset in month_offsets
    ]


def test_shuffles_by_name_key_once(spark):
    entries_df = create_df(
        spark, make_payment_entries("a0", "Rent", -5, [0, 1, 2]), "ledger_entries"
    )
    plan = get_final_plan(recurring_payments(entries_df)).split("== Initial Plan ==")[0]
    assert len(re.findall("Exchange .*name_key", plan)) == 1
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    "group_rows", [100_000, 8], ids=["none is hot", "some are hot"]
)
def test_counts_duplicates_and_groups_null_account_separately(spark, group_rows):
    records = [
        *make_payment_entries("a0", "Rent", -5, [10, 11, 12, 14, 15, 16, 17, 19]) * 20,
        *make_payment_entries("a0", " rent ", -5, [11]),
        *make_payment_entries("a0", "Gym", -5, [0, 1, 2]),
        *make_payment_entries("a0", "Shop", -7, [0, 0, 1, 1, 3]),
        *make_payment_entries(None, "Fee", -1, [0, 1, 2]) * 3,
        *make_payment_entries(None, "Fee", -2, [0, 1, 2]),
        *make_payment_entries("a1", None, -1, [0, 1, 2]),
        *make_payment_entries("a1", "Fee", None, [0, 1, 2]),
        *make_payment_entries("a1", "Fee", 0, [0, 1, 2]),
        ("undated", "a0", None, "Rent", -5),
    ]
    with override_spark_conf(spark, {skew.GROUP_ROWS_SETTING: str(group_rows)}):
        assert recurring_payments(create_df(spark, [], "ledger_entries")).isEmpty()
        assert to_multiset(
            recurring_payments(create_df(spark, records, "ledger_entries"))
        ) == to_multiset(
            [
                ("a0", "RENT", -5, "2024-11", "2025-01", 3, 61),
                ("a0", "RENT", -5, "2025-03", "2025-06", 4, 80),
                ("a0", "GYM", -5, "2024-01", "2024-03", 3, 3),
                (None, "FEE", -1, "2024-01", "2024-03", 3, 9),
                (None, "FEE", -2, "2024-01", "2024-03", 3, 3),
            ]
        )


def test_preaggregates_only_hot_keys_regardless_of_hash_bucket_load(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "_SLOTS", 16)
    uniform_df = spark.range(2_000).select((col("id") % 1_000).alias("key"))
    assert to_multiset(
        skew.preaggregate_hot_keys(uniform_df, ["key"], uniform_df)
    ) == to_multiset([(key, 1) for key in range(1_000)] * 2)
    skewed_df = uniform_df.union(spark.range(500).select(lit(None)))
    preaggregated = to_multiset(
        skew.preaggregate_hot_keys(skewed_df, ["key"], skewed_df)
    )
    assert preaggregated[None, 500] == 1
    assert (
        sum(count * occurrences for (_, count), occurrences in preaggregated.items())
        == 2_500
    )
