"""Tests that account suggestions miss no similar account and shuffle few trigrams. All names are synthetic."""

import random

from tallyweir.operators import accounts
from tests.support import to_multiset, create_df
from tests.test_growth import generate_random_words, capture_stage_metrics


def similarity(left: str | None, right: str | None) -> float:
    keys = (" ".join((name or "").upper().split()) for name in (left, right))
    left_trigrams, right_trigrams = (
        {key[i : i + 3] for i in range(len(key) - 2)} for key in keys
    )
    return len(left_trigrams & right_trigrams) / max(
        len(left_trigrams | right_trigrams), 1
    )


def test_account_trigrams_absent_from_input_names_are_not_shuffled(spark):
    names = generate_random_words(400, 24, "ABCDEFG")
    accounts_df = create_df(
        spark,
        [(name, name, position) for position, name in enumerate(names)],
        "accounts",
    )
    with capture_stage_metrics(spark) as stages:
        suggestions = accounts.suggest_accounts(
            create_df(spark, [(names[0] + "X",)], "account_name string"), accounts_df
        ).collect()
    assert [row.account_ids for row in suggestions] == [names[:1]]
    assert max(stage.shuffleWriteRecords() for stage in stages) < 5 * len(names)


def test_suggestions_match_brute_force_with_edge_case_names_and_hash_collisions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(accounts, "_GRAM_SLOTS", 64)
    rng = random.Random(0)
    names = [
        word[: rng.randint(3, 16)]
        for word in generate_random_words(120, 16, "abcdé😀 ")
    ]
    account_rows = [
        (f"a{position}", name, position)
        for position, name in enumerate(
            [*names, None, "", " ", "ab", *["pqrs"] * 7, "uvwxyz"]
        )
    ]
    account_rows += account_rows[:10]
    edited_names = [
        name[rng.randint(0, 4) :] + next_name[: rng.randint(0, 4)]
        for name, next_name in zip(names, names[1:])
    ]
    input_names = [*edited_names, None, "", "ab", "pqr", "pqrstu", "uvwx", "uvwx"]

    def suggest_by_brute_force(name: str | None) -> tuple:
        ranked = sorted(
            (-similarity(name, account_name), position, account_id, account_name)
            for account_id, account_name, position in account_rows
        )
        top_matches = [row for row in ranked if row[0] <= -0.5][:5]
        return name, [row[2] for row in top_matches], [row[3] for row in top_matches]

    input_df = create_df(
        spark, [(name,) for name in input_names], "account_name string"
    )
    assert to_multiset(
        accounts.suggest_accounts(input_df, create_df(spark, account_rows, "accounts"))
    ) == to_multiset(map(suggest_by_brute_force, input_names))
