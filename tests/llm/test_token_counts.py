"""Tests that token counts match encoding each full text with the reference library."""

import base64
import functools

import pyarrow as pa
import pytest
import regex
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyweir.llm import queries
from tallyweir.llm.corpus import BYTE_VOCABULARY, MULTILINGUAL_VOCABULARY, PIECE_MODEL
from tallyweir.llm.encoders import TokenizerFile
from tallyweir.llm.pre_tokens import BYTE_LEVEL_PATTERN
from tallyweir.llm.token_counts import count_tokens
from tests.llm.support import (
    documents,
    create_edge_case_documents_df,
    make_edge_case_rows,
)
from tests.support import to_multiset, read_records

TOKENIZER_FILES = [
    BYTE_VOCABULARY,
    "word_bpe_49k.json",
    PIECE_MODEL,
    MULTILINGUAL_VOCABULARY,
]
TEXT_FRAGMENTS = st.sampled_from(
    [
        *" \n\t\r\x1c\x85\xa0\u2003\u3000a1.'é日",
        "  ",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
)


@functools.cache
def library(name: str):
    content = TokenizerFile.read(name).content
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_proto=content).encode
    if name.endswith(".tiktoken"):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines())
        }
        return tiktoken.Encoding(
            name, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
    tokenizer = Tokenizer.from_buffer(content)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@functools.cache
def encoder(name: str):
    return TokenizerFile.read(name).encoder()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.lists(TEXT_FRAGMENTS | st.characters(codec="utf-8"), max_size=20).map(
            "".join
        ),
        min_size=1,
        max_size=5,
    )
)
def test_pre_token_encoding_matches_full_text_encoding(name, texts):
    assert encoder(name).encode(pa.array(texts)).to_pylist() == list(
        map(library(name), texts)
    )


def test_byte_level_pre_tokens_match_regex():
    text = "It's été,  so\n\nthey'll pay $12.50 (日本)!\tEnd  "
    pre_tokens = encoder(BYTE_VOCABULARY).pre_tokens(pa.array([text, "next"]))
    assert pre_tokens.distinct.take(pre_tokens.codes).to_pylist() == [
        *regex.findall(BYTE_LEVEL_PATTERN, text),
        "next",
    ]


def test_token_counts_query_matches_reference_library(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_records(sample_dir, "documents")
    }
    counts = {
        doc_id: len(library(BYTE_VOCABULARY)(text)) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 512)
        for doc_id, count in counts.items()
    ]
    assert to_multiset(queries.token_counts(spark, sample_dir)) == to_multiset(expected)


@pytest.mark.parametrize(
    "name, frequent",
    [(BYTE_VOCABULARY, 0), (BYTE_VOCABULARY, 500), (PIECE_MODEL, 10**6)],
)
def test_edge_case_counts_are_independent_of_join_split(
    spark, without_broadcasts, name, frequent
):
    rows = make_edge_case_rows()
    counts_df = count_tokens(
        create_edge_case_documents_df(spark, rows),
        TokenizerFile.read(name),
        frequent_pre_tokens=frequent,
    )
    assert to_multiset(counts_df) == to_multiset(
        (row[0], len((row[1] or "").encode()), len(library(name)(row[1] or "")))
        for row in rows
    )


def test_handles_empty_input_and_rejects_unknown_file_type(spark):
    assert count_tokens(
        documents(spark, []), TokenizerFile.read(BYTE_VOCABULARY)
    ).isEmpty()
    with pytest.raises(ValueError, match="expected a"):
        TokenizerFile.read("vocabulary.txt")
