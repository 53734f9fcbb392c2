"""Tests that each pipeline stage affects only the data it targets. All injected cases are synthetic."""

import pytest

import corpus_pipeline
from tallyweir.llm.corpus import PIECE_MODEL
from tallyweir.llm.encoders import TokenizerFile
from tallyweir.llm.pieces import decode_pieces
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_document_rows,
    create_edge_case_documents_df,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)
from tests.support import to_multiset


def test_drops_bad_documents_masks_pii_and_keeps_clean_documents(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(50)}
    benchmark_text = generate_text(-1, 30)
    injected_texts = {
        100: "Too short.",
        101: generate_text(101).replace(" ", "#%&|~ "),
        102: clean_texts[7],
        103: clean_texts[8] + " the end",
        104: f"{generate_text(104)} {benchmark_text} {generate_text(-2)}",
        105: f"{generate_text(105, 150)} ann@mail.example",
        106: None,
    }
    corpus_dir = write_corpus(
        tmp_path,
        documents=make_document_rows(clean_texts | injected_texts),
        benchmark=[(0, benchmark_text)],
    )
    decoded_df = decode_pieces(
        corpus_pipeline.run(spark, corpus_dir), TokenizerFile.read(PIECE_MODEL)
    )
    expected = make_document_rows(
        clean_texts | {105: f"{generate_text(105, 150)} <EMAIL>"}
    )
    assert to_multiset(
        decoded_df.select("doc_id", "text", "lang", "source", "n_chars")
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "name, kept", list(zip(dict(corpus_pipeline.PIPELINE_STAGES), [5, 14, 16, 16, 16]))
)
def test_each_stage_handles_edge_case_rows_and_preserves_other_columns(
    spark, tmp_path, name, kept
):
    docs_df = create_edge_case_documents_df(spark, make_edge_case_rows(50_000))
    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](
        spark, docs_df, write_corpus(tmp_path, benchmark=[(0, generate_text(0, 20))])
    )
    rows = result_df.collect()
    assert len(rows) == kept
    assert result_df.dtypes == docs_df.dtypes or name == "sentencepiece"
    assert {
        row[column]
        for row in rows
        for column in set(CONFLICTING_COLUMNS) - {"ids", "n_tokens"}
    } == {"other"}


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
