"""Test that benchmark items are detected at any position, without false positives. All items are synthetic."""

import collections
import math
import random
import re
import statistics

import pytest

from tallyweir.llm import decontamination, queries
from tallyweir.llm.corpus import SCHEMAS
from tallyweir.llm.decontamination import (
    MatchConfig,
    compute_benchmark_overlap,
    drop_contaminated,
    compute_window_simhashes,
    join_within_hamming_radius,
    hash_word_features,
)
from tests.llm.support import (
    make_document_rows,
    documents,
    create_edge_case_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_final_plan, create_df, read_records


def benchmark(spark, items: list):
    return with_conflicting_columns(
        create_df(spark, list(enumerate(items)), SCHEMAS["benchmark"])
    )


def normalize_and_pad(text: str) -> str:
    return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])


def test_query_matches_substring_search_without_python_udfs(
    spark, sample_dir, stored_plans
):
    items = {
        row["item_id"]: normalize_and_pad(row["text"])
        for row in read_records(sample_dir, "benchmark")
    }
    texts = {
        row["doc_id"]: normalize_and_pad(row["text"])
        for row in read_records(sample_dir, "documents")
    }
    item_ids_by_doc = {
        doc_id: sorted(item_id for item_id, item in items.items() if item in text)
        for doc_id, text in texts.items()
    }
    result_df = queries.benchmark_leaks(spark, sample_dir)
    assert any(item_ids_by_doc.values())
    assert to_multiset(result_df) == to_multiset(
        (doc_id, bool(ids), ids, 1.0 if ids else None)
        for doc_id, ids in item_ids_by_doc.items()
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        "".join([*stored_plans, get_final_plan(result_df)]),
    )


def test_detects_exact_matches_at_any_length_and_offset(spark, either_join):
    items = [generate_text(length, length) for length in [*range(5, 70), 300]]
    texts = {
        10 * item_id
        + offset: " -\n".join(
            [
                generate_text(-1, offset),
                *item.upper().split(),
                generate_text(-2, 9 * (offset % 2)),
            ]
        )
        for item_id, item in enumerate(items)
        for offset in range(4)
    }
    result_df = compute_benchmark_overlap(
        documents(spark, texts), benchmark(spark, items)
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, True, [doc_id // 10], 1.0) for doc_id in texts
    )


def test_detects_near_duplicates_but_not_shuffled_words_or_shared_templates(spark):
    rng = random.Random(0)
    template = generate_text(-1, 40)
    items = [generate_text(seed, rng.randint(25, 80)) for seed in range(100)]
    texts = {}
    for item_id, item in enumerate(items):
        words = item.split()
        texts[1000 + item_id] = " ".join(rng.sample(words, len(words)))
        for _ in range(len(words) // 25):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = rng.choice([[], ["other"], [words[pos], "more"]])
        texts[item_id] = f"{generate_text(-2)} {' '.join(words)} {generate_text(-3)}"
    items += [f"{template} {generate_text(200 + i, 12)}" for i in range(40)]
    texts[2000] = f"{template} {generate_text(-4, 12)}"
    item_ids_by_doc = dict(
        compute_benchmark_overlap(documents(spark, texts), benchmark(spark, items))
        .select("doc_id", "item_ids")
        .collect()
    )
    assert (
        statistics.mean(item_ids_by_doc[doc_id] == [doc_id] for doc_id in range(100))
        >= 0.97
    )
    assert not any(ids for doc_id, ids in item_ids_by_doc.items() if doc_id >= 1000)


def test_near_duplicate_detection_matches_brute_force(spark):
    def get_shingles(words: list[str]) -> set[tuple]:
        return set(zip(words, words[1:], words[2:]))

    rng = random.Random(0)
    items = [
        normalize_and_pad(
            f"{generate_text(-1, 6 * (size % 2))} {generate_text(size, 60)}"
        ).split()[:size]
        for size in range(15, 61)
    ]
    shingle_counts = collections.Counter(
        shingle for item in items for shingle in get_shingles(item)
    )
    weights = {
        shingle: math.ceil(1000 / math.sqrt(count))
        for shingle, count in shingle_counts.items()
    }

    def compute_similarity(item: list[str], words: list[str]) -> float:
        item_shingles = get_shingles(item)
        window_size = len(item) + 2 * (len(item) // 8 + 2)
        overlaps = (
            sum(
                map(
                    weights.get,
                    item_shingles & get_shingles(words[pos : pos + window_size]),
                )
            )
            for pos in range(len(words))
        )
        return (
            max(overlaps) / sum(map(weights.get, item_shingles))
            if item_shingles & get_shingles(words)
            else 0.0
        )

    # Synthetic documents: items that are deliberately split by a gap, partially repeated, or edited.
    texts = [item[:9] + ["gap"] * 40 + item[9:] for item in items[:9]] + [
        item[:8] * 4 for item in items[:9]
    ]
    for item in items * 4:
        words = list(item)
        for _ in range(rng.randint(1, len(item) // 5)):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = rng.choice([[], ["other"], [words[pos], "more"]])
        texts.append(
            ["before"] * rng.randrange(4) + words + ["after"] * rng.randrange(4)
        )
    expected = []
    for doc_id, words in enumerate(texts):
        matches = {
            item_id: score
            for item_id, item in enumerate(items)
            if (score := compute_similarity(item, words)) >= 0.6
        }
        expected.append(
            (doc_id, bool(matches), list(matches), max(matches.values(), default=None))
        )
    docs_df = documents(spark, list(map(" ".join, texts)))
    actual = compute_benchmark_overlap(
        docs_df, benchmark(spark, list(map(" ".join, items)))
    ).collect()
    assert (
        sum(row.contaminated for row in actual) == sum(row[1] for row in expected) > 100
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_detects_items_in_scripts_without_spaces(spark):
    # The questions are synthetic test data.
    items = [
        "小明有3个苹果，他又买了五个，现在一共有几个？",
        "コーヒーを三杯飲むといくらになりますか",
        "แมวตัวนี้มีกี่ขา",
    ]
    texts = [
        f"请看题目{items[0]}答案是八",
        f"では{items[1]}という問題",
        f"ถามว่า{items[2]}ครับ",
    ]
    texts += [items[0].replace("五", "六"), "小明今天没有去学校"]
    actual = (
        compute_benchmark_overlap(documents(spark, texts), benchmark(spark, items))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.item_ids for row in actual] == [[0], [1], [2], [0], []]
    assert [row.similarity for row in actual[:3]] == [1.0] * 3


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(52)]
    docs_df = documents(
        spark, [" ".join(words[:size] + ["other"] * 20) for size in (42, 41)]
    )
    result_df = compute_benchmark_overlap(
        docs_df, benchmark(spark, [" ".join(words)]), MatchConfig(min_similarity=0.8)
    )
    assert to_multiset(result_df) == to_multiset(
        [(0, True, [0], 0.8), (1, False, [], None)]
    )


def test_simhash_is_bitwise_majority_of_word_hashes(spark):
    words_df = create_df(
        spark, [(generate_text(0, 41).split(),)], "words array<string>"
    )
    (hashes,) = words_df.select(hash_word_features("words")).first()

    def bitwise_majority(values: list[int]) -> int:
        return sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in values) > len(values)
        )

    windows = [(1, 1), (13, 1), (31, 4)]
    actual = [
        (size, pos, fingerprint % 2**64)
        for size, pos, fingerprint in compute_window_simhashes(
            words_df, windows
        ).collect()
    ]
    assert actual == [
        (size, pos, bitwise_majority(hashes[pos : pos + size]))
        for size, step in windows
        for pos in range(0, 41 - size, step)
    ]


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_join_returns_exactly_the_pairs_within_radius(
    spark, monkeypatch, radius
):
    monkeypatch.setattr(decontamination, "_INDEX_ENTRIES", 6_000)
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(30)]
    probes = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
        for value in indexed
        for num_flips in range(12)
    ]

    def create_fingerprints_df(values: list[int]):
        return create_df(
            spark,
            [(13, value - 2**63) for value in values],
            "size int, fingerprint bigint",
        )

    actual = join_within_hamming_radius(
        create_fingerprints_df(probes), create_fingerprints_df(indexed), radius
    ).collect()
    expected = {
        (probe, candidate)
        for probe in probes
        for candidate in indexed
        if (probe ^ candidate).bit_count() <= radius
    }
    assert {(row.fingerprint + 2**63, row.near + 2**63) for row in actual} == expected


def test_handles_edge_case_rows_and_empty_tables(spark):
    item = generate_text(0, 20)
    rows = make_edge_case_rows()
    items_df = benchmark(spark, [item, None, "", "one", item.upper()])
    docs_df = create_edge_case_documents_df(
        spark, rows + make_document_rows({99: f"{rows[10][1]} {item}", None: item}) * 2
    )
    expected = [(row[0], False, [], None) for row in rows] + [
        (99, True, [0, 4], 1.0),
        (None, True, [0, 4], 1.0),
    ] * 2
    assert to_multiset(
        compute_benchmark_overlap(docs_df, items_df.union(items_df))
    ) == to_multiset(expected)
    assert to_multiset(drop_contaminated(docs_df, items_df)) == to_multiset(
        create_edge_case_documents_df(spark, rows)
    )
    assert compute_benchmark_overlap(documents(spark, []), items_df).isEmpty()
    assert to_multiset(
        compute_benchmark_overlap(documents(spark, [item]), benchmark(spark, []))
    ) == to_multiset([(0, False, [], None)])
