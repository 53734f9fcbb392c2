"""Test that skewed inputs don't make a job shuffle or retain much more data than its input and output."""

import contextlib
import itertools
import random
import string
import uuid

import pytest
from pyspark.sql import functions as F

from tallyweir.learning import matcher
from tallyweir.operators.accounts import suggest_accounts
from tallyweir.operators.dedup import importable
from tallyweir.operators.similar_names import find_similar_names
from tallyweir.operators.skew import GROUP_ROWS_SETTING
from tests.support import to_multiset, day, create_df


@contextlib.contextmanager
def capture_stage_metrics(spark):
    """Yield a list that is populated on exit with the metrics of each stage run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long session Spark evicts skipped stages immediately. They ran no tasks, so the metrics are unaffected.
    stages += map(
        sc._jsc.sc().statusStore().lastStageAttempt,
        filter(tracker.getStageInfo, stage_ids),
    )


def generate_random_words(
    count: int, length: int, alphabet: str = string.ascii_uppercase
) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def test_similar_names_avoids_pairwise_shuffle_on_common_prefix(spark):
    names = [
        (f"INSTALMENT TO THE BANK AT {word}",) for word in generate_random_words(800, 9)
    ]
    with capture_stage_metrics(spark) as stages:
        similar_pairs = find_similar_names(
            create_df(spark, [*names, (names[0][0] + "S",)], "name string")
        ).collect()
    assert (names[0][0], names[0][0] + "S") in {row[:2] for row in similar_pairs}
    assert max(stage.shuffleWriteRecords() for stage in stages) < 40 * len(names)


def test_suggest_accounts_avoids_pairwise_shuffle_on_shared_trigrams(spark):
    names = generate_random_words(400, 24, "ABCDEFG")
    accounts_df = create_df(
        spark,
        [
            {"id": name, "name": name, "position": position}
            for position, name in enumerate(names)
        ],
        "accounts",
    )
    misspelled_df = create_df(
        spark, [(name + "X",) for name in names], "account_name string"
    )
    with capture_stage_metrics(spark) as stages:
        suggestions = suggest_accounts(misspelled_df, accounts_df).collect()
    assert {row.account_name: row.account_ids for row in suggestions} == {
        name + "X": [name] for name in names
    }
    assert max(stage.shuffleWriteRecords() for stage in stages) <= 2 * 23 * len(names)


def test_aggregated_pairs_bound_shuffle_and_preserve_matches_for_skewed_account(spark):
    import_rows = [
        (1, idx, "a0", str(day(0)), f"-{idx + 1}", "KOPI SENJA") for idx in range(100)
    ]
    ledger_entries = [
        (str(idx), "a0", day(idx % 2), "KOPI SENJA", -50 * idx) for idx in range(1, 301)
    ]
    rows_df = importable(create_df(spark, import_rows, "import_rows"))
    entries_df = create_df(spark, ledger_entries, "ledger_entries")
    with capture_stage_metrics(spark) as stages:
        aggregated_pairs_df = matcher.generate_candidate_pairs(
            rows_df, entries_df, by_evidence=True
        )
    assert max(stage.shuffleWriteRecords() for stage in stages) < 1_000
    pairs_df = matcher.generate_candidate_pairs(rows_df, entries_df)
    model = matcher.fit(aggregated_pairs_df)
    assert to_multiset(model) == to_multiset(matcher.fit(pairs_df))
    assert to_multiset(
        matcher.select_best_matches(rows_df, aggregated_pairs_df, model)
    ) == to_multiset(matcher.select_best_matches(rows_df, pairs_df, model))
