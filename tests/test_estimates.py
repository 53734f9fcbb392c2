"""Test that approximate queries stay within their documented error bounds."""

import bisect
import collections

from tallyweir.operators import key_filter
from tallyweir.queries import insights, reconciliation
from tallyweir.sources.tables import InputTables
from tests import plain
from tests.support import read_records


def test_distinct_payees(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    rows_by_period = collections.defaultdict(list)
    for entry in read_records(input_dir, "ledger_entries"):
        if entry["date"] and (payee := plain.payee(entry["name"])):
            for period in (f"{entry['date']:%Y-%m}", "all"):
                rows_by_period[period].append((payee, entry["account_id"]))
    approx_rows = insights.approx_distinct_payees(spark, input_dir).collect()
    assert {row.period: row.entries for row in approx_rows} == {
        period: len(rows) for period, rows in rows_by_period.items()
    }
    for row in approx_rows:
        for estimate, values in zip(
            (row.payees, row.accounts), zip(*rows_by_period[row.period])
        ):
            assert abs(estimate - len(set(values))) <= max(0.05 * len(set(values)), 2)


def test_amount_quantiles(spark, tables_dir):
    amounts_by_category = collections.defaultdict(list)
    for entry in read_records(tables_dir, "ledger_entries"):
        if (entry["signed_amount_cents"] or 0) < 0:
            bisect.insort(
                amounts_by_category[entry["category_id"] or "uncategorized"],
                -entry["signed_amount_cents"],
            )
    approx_rows = insights.approx_amount_quantiles(spark, tables_dir).collect()
    assert {row.category_id: row.entries for row in approx_rows} == {
        category: len(amounts) for category, amounts in amounts_by_category.items()
    }
    for category, count, *estimates in approx_rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in amounts_by_category[category]
            assert (
                bisect.bisect_right(amounts_by_category[category], estimate)
                >= (quantile - 0.005) * count - 1
            )
            assert (
                bisect.bisect_left(amounts_by_category[category], estimate)
                <= (quantile + 0.005) * count + 1
            )


def test_frequent_payees(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    exact_counts = collections.Counter(
        plain.payee(entry["name"])
        for entry in read_records(input_dir, "ledger_entries")
    )
    del exact_counts[""]
    approx_rows = insights.approx_frequent_payees(spark, input_dir).collect()
    frequent_payees = {
        payee
        for payee, count in exact_counts.items()
        if count >= 0.005 * approx_rows[0].total
    }
    assert frequent_payees and frequent_payees <= {row.payee for row in approx_rows}
    for row in approx_rows:
        assert row.total == exact_counts.total()
        assert exact_counts[row.payee] >= 0.004 * row.total
        assert abs(row.entries - exact_counts[row.payee]) <= 0.001 * row.total


def test_duplicate_screen_has_no_false_negatives_and_few_false_positives(
    spark, tables_dir
):
    reference = plain.ReferenceLedger(tables_dir)
    keys = reference.row_keys()
    screened_rows = reconciliation.approx_duplicate_screen(spark, tables_dir).collect()
    assert sorted(row[:2] for row in screened_rows) == sorted(keys)
    positive_keys = {
        keys[row[:2]] for row in screened_rows if row.maybe_duplicate is True
    }
    negative_keys = {
        keys[row[:2]] for row in screened_rows if row.maybe_duplicate is False
    }
    assert positive_keys | negative_keys == set(keys.values())
    assert not negative_keys & (reference.known | positive_keys)
    assert (
        len(positive_keys - reference.known)
        <= 0.02 * len(set(keys.values()) - reference.known) + 5
    )


def test_stored_bloom_filter_uses_under_four_bytes_per_key(spark, sample_dir, tmp_path):
    entries_df = InputTables(spark, sample_dir)["ledger_entries"]
    key_filter.build_bloom_filter(entries_df).write.parquet(str(tmp_path / "filter"))
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        < 4 * entries_df.count()
    )
