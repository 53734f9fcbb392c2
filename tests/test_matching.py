"""Test matching and greedy selection against brute-force reference implementations."""

import collections
import functools
import itertools
import math
import random
import re

import pytest
from tallyweir.operators.similar_names import find_similar_names
from tallyweir.queries import categories, insights, reconciliation
from tests import plain
from tests.support import NOON, to_multiset, day, create_df, write_tables

edit_distance = functools.cache(plain.edit_distance)


def find_candidate_pairs(left_keys: dict, right_keys: dict):
    """Yield the IDs, name keys and day gap of each pair with the same account and amount, at most three days apart."""
    blocks = collections.defaultdict(list)
    for right_id, key in right_keys.items():
        blocks[key.account_id, key.cents].append((right_id, key))
    for left_id, key in left_keys.items():
        for right_id, right_key in blocks[key.account_id, key.cents]:
            if (days_apart := abs((key.date - right_key.date).days)) <= 3:
                yield left_id, right_id, key.name_key, right_key.name_key, days_apart


def find_fuzzy_matches(left_keys: dict, right_keys: dict):
    for left_id, right_id, left_name, right_name, days_apart in find_candidate_pairs(
        left_keys, right_keys
    ):
        if abs(len(left_name) - len(right_name)) <= 2:
            if (
                distance := (
                    0
                    if left_name == right_name
                    else edit_distance(left_name, right_name)
                )
            ) <= 2:
                yield left_id, right_id, distance, days_apart


def match_pairs_greedily(input_dir: str) -> list[tuple]:
    reference = plain.ReferenceLedger(input_dir)
    candidates = find_candidate_pairs(reference.row_keys(), reference.entry_keys)
    sorted_candidates = sorted(
        (days_apart, row, entry)
        for row, entry, row_name, entry_name, days_apart in candidates
        if row_name == entry_name
    )
    matched_keys, pairs = set(), []
    for days_apart, row, entry_id in sorted_candidates:
        if matched_keys.isdisjoint(pair_keys := {row, (row[0], entry_id)}):
            matched_keys |= pair_keys
            pairs.append((*row, entry_id, days_apart))
    return pairs


def test_near_duplicate_rows(spark, tables_dir):
    reference = plain.ReferenceLedger(tables_dir)
    new_row_keys = {
        row: key
        for row, key in reference.row_keys().items()
        if key not in reference.known
    }
    candidates = collections.defaultdict(list)
    for row, entry_id, distance, days_apart in find_fuzzy_matches(
        new_row_keys, reference.entry_keys
    ):
        candidates[row].append((distance, days_apart, entry_id))
    expected = [
        (*row, min(matches)[2], *min(matches)[:2])
        for row, matches in candidates.items()
    ]
    assert expected
    assert to_multiset(
        reconciliation.near_duplicate_rows(spark, tables_dir)
    ) == to_multiset(expected)


def test_duplicate_clusters(spark, tables_dir):
    keys = plain.ReferenceLedger(tables_dir).entry_keys
    clusters = plain.find_connected_components(
        (left, right)
        for left, right, *_ in find_fuzzy_matches(keys, keys)
        if left < right
    )
    expected = [
        (entry_id, min(cluster), len(cluster)) for entry_id, cluster in clusters.items()
    ]
    assert to_multiset(insights.duplicate_clusters(spark, tables_dir)) == to_multiset(
        expected
    )


def test_one_to_one_matching(spark, tables_dir):
    assert to_multiset(
        reconciliation.one_to_one_matching(spark, tables_dir)
    ) == to_multiset(match_pairs_greedily(tables_dir))


def test_one_to_one_matching_with_many_duplicates_on_nearby_dates(
    spark, tmp_path, as_if_large
):
    rng = random.Random(0)
    rows, entries = [], []
    for series in range(60):
        row_days, entry_days = (
            rng.sample(range(14), rng.randint(1, 5)) for _ in range(2)
        )
        for _ in range(rng.choice([3, 12, 50])):
            rows.append(
                (
                    rng.randrange(2),
                    len(rows),
                    "a0",
                    str(day(rng.choice(row_days))),
                    "1",
                    str(series),
                    NOON,
                )
            )
        for _ in range(rng.choice([3, 12, 30])):
            entries.append(
                (
                    f"{rng.random():.12f}",
                    "a0",
                    day(rng.choice(entry_days)),
                    str(series),
                    100,
                )
            )
    input_dir = write_tables(tmp_path, import_rows=rows, ledger_entries=entries)
    expected = match_pairs_greedily(input_dir)
    assert {days_apart for *_, days_apart in expected} == {0, 1, 2, 3}
    assert to_multiset(
        reconciliation.one_to_one_matching(spark, input_dir)
    ) == to_multiset(expected)


def assert_similar_name_recall(actual_df, names: set[str]):
    trigrams = {
        name: {name[i : i + 3] for i in range(len(name) - 2)}
        for name in names
        if len(name) >= 3
    }
    pairs = itertools.combinations(sorted(trigrams), 2)
    scored_pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in pairs
    )
    expected = to_multiset(pair for pair in scored_pairs if pair[2] >= 0.8)
    assert len(expected) > 10
    assert not to_multiset(actual_df) - expected
    assert len(expected - to_multiset(actual_df)) <= math.ceil(len(expected) / 50)


def test_similar_payees(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    payees = {
        plain.payee(entry["name"])
        for entry in plain.ReferenceLedger(input_dir)["ledger_entries"]
    }
    assert_similar_name_recall(insights.similar_payees(spark, input_dir), payees)


def test_find_similar_names_with_skewed_buckets(spark, as_if_large):
    rng = random.Random(0)
    names = {
        "TRANSFER TO THE ACCOUNT OF "
        + "".join(rng.choices("ABCD", k=rng.randint(2, 6)))
        for _ in range(200)
    }
    assert_similar_name_recall(
        find_similar_names(
            create_df(spark, [(name,) for name in [*names, "AB", None]], "name string")
        ),
        names,
    )


def test_rule_keyword_cover(spark, tables_dir):
    reference = plain.ReferenceLedger(tables_dir)
    patterns = [rule["pattern"] for rule in reference["category_rules"]]
    keys = (plain.name_key(entry["name"]) for entry in reference["ledger_entries"])
    unmatched = (
        key
        for key in keys
        if not (key and any(re.search(pattern, key) for pattern in patterns))
    )
    remaining, expected = [set(re.findall("[A-Z]{4,}", key)) for key in unmatched], []
    while len(expected) < 10 and (
        counts := collections.Counter(itertools.chain(*remaining))
    ):
        word = max(sorted(counts), key=counts.get)
        remaining = [words for words in remaining if word not in words]
        expected.append((len(expected) + 1, word, counts[word], len(remaining)))
    assert to_multiset(categories.rule_keyword_cover(spark, tables_dir)) == to_multiset(
        expected
    )
