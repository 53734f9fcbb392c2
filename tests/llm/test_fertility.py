"""Test that the quality filters compute exact counts, keep prose and reject low-quality text."""

import collections
import math
import statistics

import pytest
import sentencepiece

from tallyweir.llm import queries, queries_sql
from tallyweir.llm.corpus import PIECE_MODEL, get_quality_vocabularies
from tallyweir.llm.encoders import TokenizerFile
from tallyweir.llm.fertility import (
    drop_low_quality,
    evaluate_quality,
    compute_text_metrics,
)
from tests.llm.support import (
    make_document_rows,
    documents,
    create_edge_case_documents_df,
    make_edge_case_rows,
    generate_text,
    run_sql,
    write_corpus,
)
from tests.support import to_multiset, read_records

LATIN_TO_CYRILLIC = str.maketrans("abcdefghijklmnopqrstuvw", "абцдефгхийклмнопярстувш")
ENGLISH_SAMPLE = (
    "The village library opens every morning, and children gather there before school to return their books. "
    "Volunteers repair damaged covers, recommend stories about distant countries, and organize reading evenings "
    "throughout the winter. Although funding remains uncertain, the community believes that such places deserve "
    "support, because they connect different generations through shared curiosity and quiet conversation."
)


def assert_counts_match(result_df, corpus_dir: str):
    columns, expected = run_sql(corpus_dir, queries_sql.QUALITY_COUNTS_SQL)
    assert result_df.columns[: len(columns)] == columns
    assert to_multiset(result_df.select(columns)) == to_multiset(expected)


def test_query_matches_reference_counts_and_labels(spark, sample_dir):
    result_df = queries.quality_verdicts(spark, sample_dir)
    assert_counts_match(result_df, sample_dir)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    kept_by_quality = collections.defaultdict(list)
    for label in read_records(sample_dir, "labels"):
        if not rows_by_id[label["doc_id"]].base_failed:
            kept_by_quality[label["quality"]].append(rows_by_id[label["doc_id"]].kept)
    assert (
        statistics.mean(kept_by_quality[1]) > 0.99
        and statistics.mean(kept_by_quality[0]) < 0.1
    )
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())


def test_counts_for_edge_case_texts_and_threshold_boundaries(spark, tmp_path):
    words = [f"w{i}" for i in range(100)]
    texts = [words[:49], words[:50], words[:75] + words[:25], words[:74] + words[:26]]
    rows = make_edge_case_rows(20_000)[:12] + make_document_rows(
        {100 + i: " ".join(text) for i, text in enumerate(texts)}
    )
    result_df = queries.quality_verdicts(spark, write_corpus(tmp_path, documents=rows))
    assert_counts_match(result_df, str(tmp_path))
    assert [
        row.kept
        for row in result_df.filter("doc_id >= 100").orderBy("doc_id").collect()
    ] == [False, True, True, False]


def test_text_metrics_match_reference_formulas(spark):
    text = generate_text(0, 150) + " \N{WRAPPED PRESENT}\n"
    model = TokenizerFile.read(PIECE_MODEL)
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=model.content
    )
    token_ids = reference_tokenizer.encode(text)
    windows = [
        token_ids[start : start + 128] for start in range(0, len(token_ids), 128)
    ]
    entropy = sum(
        -math.log(window.count(token) / len(window))
        for window in windows
        for token in window
    )
    max_entropy = sum(len(window) * math.log(len(window)) for window in windows)
    text_row, null_row = compute_text_metrics(
        documents(spark, [text, None]), [model]
    ).collect()
    expected = [
        len(text) / len(token_ids),
        statistics.mean(map(reference_tokenizer.is_byte, token_ids)),
        entropy / max_entropy,
    ]
    assert (
        text_row.chars_per_token + text_row.fallback_share + text_row.token_entropy
        == pytest.approx(expected)
    )
    assert (
        null_row.chars_per_token,
        null_row.fallback_share,
        null_row.token_entropy,
        null_row.script,
    ) == ([0], [0], [0], "Other")


def test_thresholds_are_computed_per_language_or_script(spark, either_join):
    # Synthetic low-quality texts: symbol noise, and mojibake (UTF-8 decoded as Latin-1).
    noisy_texts = {
        200: generate_text(200).replace(" ", "#%&|~ "),
        201: generate_text(201).translate(LATIN_TO_CYRILLIC).encode().decode("latin-1"),
    }
    docs_df = documents(
        spark,
        {**{doc_id: generate_text(doc_id) for doc_id in range(60)}, **noisy_texts},
    )
    docs_df = docs_df.union(
        documents(
            spark,
            {
                doc_id: generate_text(doc_id).translate(LATIN_TO_CYRILLIC)
                for doc_id in range(60, 120)
            },
            "ru",
        )
    )
    docs_df = docs_df.union(
        documents(
            spark,
            {
                120: generate_text(120),
                121: generate_text(121).translate(LATIN_TO_CYRILLIC),
                202: noisy_texts[200],
            },
            None,
        )
    )
    docs_df = docs_df.union(documents(spark, {122: ENGLISH_SAMPLE}))
    results = evaluate_quality(
        compute_text_metrics(docs_df, get_quality_vocabularies())
    ).collect()
    assert {row.doc_id for row in results if not row.kept} == {200, 201, 202}
    assert all(bool(row.out_of_band) != row.kept for row in results)
    assert {row.script for row in results if row.lang == "ru"} == {"Cyrillic"}


def test_handles_edge_case_rows_and_empty_tables(spark):
    docs_df = create_edge_case_documents_df(spark, make_edge_case_rows())
    assert to_multiset(
        drop_low_quality(docs_df, get_quality_vocabularies())
    ) == to_multiset(docs_df.filter("nvl(doc_id, 10) >= 10 and text > ''"))
    assert drop_low_quality(documents(spark, []), get_quality_vocabularies()).isEmpty()
