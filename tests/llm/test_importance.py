"""Test that importance resampling favors the target distribution and draws a correctly weighted sample."""

import collections
import math
import random
import statistics

import numpy as np
import pytest

from tallyweir.llm import queries
from tallyweir.llm.corpus import read_table
from tallyweir.llm.importance import ImportanceModel, resample
from tallyweir.llm.tables import kth_largest, sample_by_id
from tests.llm.support import (
    documents,
    create_edge_case_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_multiset, create_df, read_records


def test_model_separates_held_out_labels(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    docs_df = read_table(spark, corpus_dir, "documents")
    labels_df = read_table(spark, corpus_dir, "labels")
    target_ids_df = labels_df.filter(
        "quality = 1 and toxic = 0 and doc_id % 2 = 0"
    ).select("doc_id")
    model = ImportanceModel.fit(sample_by_id(docs_df, target_ids_df, 10_000), docs_df)
    rows_by_id = {row.doc_id: row for row in resample(docs_df, model, 0.85).collect()}
    held_out = collections.defaultdict(list)
    for label in read_records(corpus_dir, "labels"):
        if label["doc_id"] % 2:
            held_out[label["quality"], label["toxic"]].append(
                rows_by_id[label["doc_id"]]
            )
    assert sum(row.kept for row in rows_by_id.values()) == 8_500
    assert statistics.mean(row.kept for row in held_out[1, 0]) > 0.95
    assert statistics.mean(row.kept for row in held_out[0, 0]) < 0.1
    assert statistics.median(row.key for row in held_out[1, 1]) < statistics.median(
        row.key for row in held_out[1, 0]
    )


def test_query_sample_fraction_matches_high_quality_label_fraction(spark, sample_dir):
    labels = read_records(sample_dir, "labels")
    high_quality_fraction = statistics.mean(label["quality"] == 1 for label in labels)
    rows = queries.importance_sample(spark, sample_dir).collect()
    assert sum(row.kept for row in rows) == round(high_quality_fraction * len(rows))


def test_weights_are_ratios_of_smoothed_counts(spark):
    num_buckets = 1 << 12
    model = ImportanceModel.fit(
        documents(spark, ["a a"]),
        documents(spark, ["a A", "b b b"]),
        buckets=num_buckets,
        orders=(1,),
    )

    def log_ratio(target_count: int, raw_count: int) -> float:
        raw_prob = (raw_count + 1) / (5 + num_buckets)
        return math.log(
            (target_count + num_buckets * raw_prob) / (2 + num_buckets) / raw_prob
        )

    (row,) = model.weigh(documents(spark, ["a b b new"])).collect()
    assert (row.n_grams, row.log_weight) == (
        4,
        pytest.approx(log_ratio(2, 2) + 2 * log_ratio(0, 3) + log_ratio(0, 0)),
    )


def test_documents_are_sampled_in_proportion_to_their_weights(spark):
    model = ImportanceModel(np.full(1, math.log(3)), orders=(1,))
    docs_df = documents(spark, ["one", "two words"] * 10_000)
    sampled_df = resample(docs_df, model, 0.05, example_ngrams=None).filter("kept")
    assert statistics.mean(
        row.n_grams == 2 for row in sampled_df.collect()
    ) == pytest.approx(0.75, abs=0.04)
    assert to_multiset(sampled_df) == to_multiset(
        resample(docs_df.repartition(7), model, 0.05, example_ngrams=None).filter(
            "kept"
        )
    )


def test_kth_largest_is_exact(spark):
    rng = random.Random(0)
    values = [
        rng.randint(-(2**63), 2**63 - 1) >> rng.choice([0, 20, 45, 62])
        for _ in range(300)
    ]
    values_df = create_df(
        spark, [(value,) for value in [*values, None]], "number bigint"
    )
    assert [kth_largest(values_df, "number", k) for k in (1, 150, 300, 301)] == [
        max(values),
        sorted(values)[150],
        min(values),
        None,
    ]


def test_handles_edge_case_rows_ties_and_empty_tables(spark):
    rows = make_edge_case_rows()
    docs_df = create_edge_case_documents_df(spark, rows)
    empty_df = documents(spark, [])
    model = ImportanceModel.fit(empty_df, docs_df)
    assert np.allclose(model.log_ratios, 0)
    full_sample_df = resample(docs_df, model, 1.0)
    assert to_multiset(full_sample_df.select("doc_id", "kept")) == to_multiset(
        (row[0], bool((row[1] or "").strip())) for row in rows
    )
    assert resample(empty_df, model, 0.5).isEmpty()
    single_doc_df = documents(spark, [generate_text(0)])
    assert [
        row.kept
        for row in resample(single_doc_df.union(single_doc_df), model, 0.5).collect()
    ] == [True, True]
    with pytest.raises(ValueError, match="share"):
        resample(docs_df, model, 2)
