"""Test that results are unchanged when tasks flush buffers or evict caches, as they do on large partitions."""

import numpy as np

from tallyweir.llm import batches, encoders, tables, term_sums
from tallyweir.llm.corpus import PIECE_MODEL
from tallyweir.llm.importance import ImportanceModel
from tallyweir.llm.pieces import encode_pieces
from tallyweir.llm.terms import split_lowercase_words
from tests.llm.support import documents, generate_text
from tests.support import to_multiset


def test_low_memory_limits_do_not_change_results(spark, monkeypatch):
    docs_df = documents(spark, [generate_text(seed) for seed in range(40)]).coalesce(1)

    def compute_results() -> tuple:
        return (
            to_multiset(term_sums.count_terms(docs_df, lambda: split_lowercase_words)),
            to_multiset(
                encode_pieces(docs_df, encoders.TokenizerFile.read(PIECE_MODEL))
            ),
            ImportanceModel.fit(
                docs_df.filter("doc_id < 9"), docs_df, buckets=64
            ).log_ratios.tolist(),
        )

    expected = compute_results()
    limits = {
        batches: "SLICE_BYTES",
        encoders: "_MEMO_BYTES",
        tables: "_COUNTED_BYTES",
        term_sums: "_HELD_BYTES",
    }
    for module, name in limits.items():
        monkeypatch.setattr(module, name, 3_000)
    assert compute_results() == expected


def test_sample_by_id_is_bounded_and_deterministic(spark):
    ids_df = spark.range(5_000)
    first, second = (
        tables.sample_by_id(df, df, 100).collect()
        for df in (ids_df, ids_df.repartition(7))
    )
    assert to_multiset(first) == to_multiset(second) and len(first) == 100
    assert 2_000 < np.mean(first) < 3_000
