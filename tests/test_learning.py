"""Test the models on data whose ground truth is withheld from them. All test data is synthetic."""

import collections
import datetime
import random
import statistics

import pytest
from pyspark.sql.functions import col

from tallyweir.learning import categories, layouts, matcher
from tallyweir.operators.dedup import importable
from tallyweir.operators.sheets import find_headers
from tallyweir.profiles import RECORDS_LAYOUT, filter_by_layout
from tallyweir.sources.tables import InputTables
from tests.support import to_multiset, day, create_df


def generate_random_word(rng: random.Random) -> str:
    return "".join(
        rng.choice("bdgklmnprstw") + rng.choice("aeiou") for _ in range(4)
    ).title()


def test_stored_category_model_scores_unseen_and_null_entries(spark, workspace):
    training_rows = [
        ("Kopi Senja", -10, "food"),
        ("Kopi Pagi", -10, "food"),
        ("Kopi 1", -10, "food"),
        ("Gaji", 900, "pay"),
    ]
    schema = "name string, signed_amount_cents bigint, category_id string, amount_cents bigint"
    model_table = workspace.table("model", categories.MODEL_SCHEMA)
    unseen_df = create_df(
        spark, [(" kopi\tBARU", 900), ("unheard of", 901), (None, None)], schema
    )
    unseen_df = unseen_df.withColumn("id", col("name"))
    assert {
        row[1:] for row in categories.predict(unseen_df, model_table.read()).collect()
    } == {(None, None)}
    model_table.replace(categories.fit(create_df(spark, training_rows, schema)))
    predictions_df = categories.predict(unseen_df, model_table.read()).drop(
        "confidence"
    )
    assert dict(predictions_df.collect()) == {
        " kopi\tBARU": "food",
        "unheard of": "pay",
        None: "food",
    }


def test_unrelated_entries_do_not_displace_candidates(spark):
    rows_df = importable(
        create_df(
            spark,
            [(1, 0, "a0", str(day(0)), "-25", "QRIS KOPI SENJA 123456")],
            "import_rows",
        )
    )
    related = {
        "words": ("QRIS KOPI SENJA", -2500),
        "part": ("Senja", -2500),
        "tip": ("Qris kopi senja", -2600),
    }
    unrelated = {
        f"{idx}": (name, -2500)
        for idx, name in enumerate(["PARKIR", "QRIS PARKIR", "TOL"])
    }
    unrelated |= {f"0{cents}": ("QRIS KOPI SENJA", -cents) for cents in (100, 90_000)}
    entries = [
        (entry_id, "a0", day(0), *entry)
        for entry_id, entry in (related | unrelated).items()
    ]
    pairs_df = matcher.generate_candidate_pairs(
        rows_df, create_df(spark, entries, "ledger_entries")
    )
    assert {pair.entry_id for pair in pairs_df.collect()} >= set(related)


def test_weaker_candidates_do_not_mask_matches_and_are_all_counted(spark, as_if_large):
    rows_df = importable(
        create_df(
            spark,
            [(1, 0, "a0", str(day(0)), "-1000", "QRIS KOPI SENJA")],
            "import_rows",
        )
    )
    cases = [
        ("QRIS KOPI SENJA", 107_000, 9, "same", "different"),
        ("QRIS KOPI SENJA 4711", 103_000, 9, "same_words", "close"),
        ("QRIS KOPI SENJA", 103_000, 9, "same", "close"),
        ("QRIS KOPI SENJA", 103_000, None, "same", "close"),
        ("KOPI KENANGAN", 100_000, 9, "some_words", "same"),
        ("TOKO SENJA", 100_000, 9, "some_words", "same"),
        ("KOPI SENJA", 100_000, 9, "most_words", "same"),
        ("QRIS KOPI SENJA", 100_000, 9, "same", "same"),
        ("TOKO SENJA 12", 100_000, 9, "some_words", "same"),
    ]
    entries = [
        (str(idx), "a0", day(0), name, -cents, None, None, import_id)
        for idx, (name, cents, import_id, *_) in enumerate(cases)
    ]
    pairs_df = matcher.generate_candidate_pairs(
        rows_df, create_df(spark, entries, "ledger_entries")
    )
    assert to_multiset(
        pairs_df.select("entry_id", *matcher.FEATURE_COLUMNS)
    ) == to_multiset(
        (str(idx), *case[3:], case[2] is None) for idx, case in enumerate(cases[:-1])
    )
    model_row = matcher.fit(pairs_df).filter("name_agreement = 'some_words'").first()
    assert model_row.match_probability == pytest.approx((3 - 0.5 / 7) / (3 + 1))


def test_inferred_layouts_match_held_out_profiles(spark, sample_dir):
    tables = InputTables(spark, sample_dir)
    profiles = {profile.bank: profile for profile in tables.profiles}
    headers_df = find_headers(
        tables["statement_files"], tables["sheet_rows"], tables.profiles
    )
    expected_header_idx = {
        row.source_file: row.header_idx
        for row in headers_df.collect()
        if row.found or row.header_idx == 0
    }
    hits_by_setting = collections.defaultdict(list)
    for inferred in (
        layouts.infer_layouts(tables["statement_files"], tables["sheet_rows"])
        .filter("records > 0")
        .collect()
    ):
        profile = profiles[inferred.bank]
        hits_by_setting["header_idx"].append(
            inferred.header_idx == expected_header_idx[inferred.source_file]
        )
        if filter_by_layout([profile], RECORDS_LAYOUT):
            labels = [
                f"{role}_label" for role in layouts.COLUMN_ROLES if role != "amount"
            ]
            for setting in ("rows_per_record", "date_format", *labels):
                hits_by_setting[setting].append(
                    inferred[setting] == getattr(profile, setting)
                )
        else:
            hits_by_setting["amount_label"].append(
                profile.column_mapping.get(inferred.amount_label) == "amount*"
            )
    assert {
        setting: statistics.mean(hits)
        for setting, hits in hits_by_setting.items()
        if statistics.mean(hits) < 0.9
    } == {}
