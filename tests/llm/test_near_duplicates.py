"""Tests that near-duplicate groups match a brute-force comparison of all pairs."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tallyweir.llm import near_duplicates, queries, queries_sql
from tallyweir.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallyweir.llm.sketches import ShingleSets
from tests import plain
from tests.llm.support import (
    documents,
    create_edge_case_documents_df,
    make_edge_case_rows,
    generate_text,
    run_sql,
)
from tests.support import to_multiset


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def group_by_brute_force(texts: list, width: int) -> list[tuple]:
    shingle_sets = [shingles(text, width) for text in texts]
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    components = plain.find_connected_components(
        (a, b)
        for (a, left), (b, right) in pairs
        if left and 5 * len(left & right) >= 4 * len(left | right)
    )
    component_ids = [
        min(components.get(doc_id, [doc_id])) for doc_id in range(len(texts))
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in enumerate(component_ids)
    ]


def edited(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


def test_near_duplicates_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.near_duplicates(spark, sample_dir)
    columns, expected = run_sql(sample_dir, queries_sql.NEAR_DUPLICATES_SQL)
    assert result_df.columns == columns
    assert to_multiset(result_df) == to_multiset(expected)


def test_clusters_chains_and_shared_passages_near_threshold_match_brute_force(
    spark, either_join
):
    rng = random.Random(0)
    texts = [
        edited(generate_text(1, 200), rng.randrange(1, 6), rng) for _ in range(150)
    ]
    texts += [make_numbered_words(start, start + 100) for start in range(0, 600, 10)]
    texts += [
        f"{generate_text(2, 100)} {generate_text(100 + i, rng.randrange(5, 40))}"
        for i in range(150)
    ]
    texts += [
        edited(generate_text(3 + i % 30, 150), rng.randrange(4), rng)
        for i in range(120)
    ]
    texts += [texts[0].upper()] * 100
    rng.shuffle(texts)
    assert to_multiset(
        find_near_duplicate_groups(documents(spark, texts))
    ) == to_multiset(group_by_brute_force(texts, 5))


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        make_numbered_words(0, 84),
        make_numbered_words(0, 104),
        make_numbered_words(1000, 1083),
        make_numbered_words(1000, 1104),
    ]
    texts += ["a b", "A\tb\n", "a b c", "É", "é"]
    rows = (
        find_near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.component_id for row in rows] == [0, 0, 2, 3, 4, 4, 6, 7, 8]


def test_large_clusters_and_shared_passages_produce_few_candidate_pairs(
    spark, monkeypatch
):
    rng = random.Random(0)
    candidate_counts = []
    original_verify = near_duplicates._verified
    monkeypatch.setattr(
        near_duplicates,
        "_verified",
        lambda *args: candidate_counts.append(args[0].count())
        or original_verify(*args),
    )
    texts = [
        generate_text(1, 200),
        *(edited(generate_text(1, 200), rng.randrange(1, 8), rng) for _ in range(1500)),
    ]
    texts += [
        f"{generate_text(2, 100)} {generate_text(100 + i, 40)}" for i in range(1500)
    ]
    find_near_duplicate_groups(documents(spark, texts))
    assert sum(candidate_counts) < 8 * len(texts)


def test_sketches_are_dense_and_estimate_jaccard_similarity():
    sizes = [1, 5, 50, 5000]
    texts = [
        make_numbered_words(0, size * fifths // 5)
        for size in sizes[1:]
        for fifths in (4, 5)
    ] + ["w0"]
    sketches = ShingleSets.of(pa.array(texts), 1).sketches(1024)
    assert (sketches >> 48 < 2048).all()
    assert np.allclose((sketches[0:6:2] == sketches[1:6:2]).mean(1), 0.8, atol=0.05)
    assert (ShingleSets.of(pa.array(texts[2:3]), 1).sketches(1024) == sketches[2]).all()


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = make_edge_case_rows()
    rows.append((99, rows[10][1] + " and a new end", None, None, None))
    docs_df = create_edge_case_documents_df(spark, rows)
    expected = [
        (doc_id, len(shingles(text, 5)), 10 if doc_id == 99 else doc_id, doc_id != 99)
        for doc_id, text, *_ in rows
    ]
    assert to_multiset(find_near_duplicate_groups(docs_df)) == to_multiset(expected)
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        docs_df.filter("doc_id is distinct from 99").distinct()
    )
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="compared"):
        SimilarityConfig(percent=0)
