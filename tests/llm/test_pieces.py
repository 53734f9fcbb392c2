"""Tests that the converted SentencePiece tokenizer encodes and decodes like the reference library."""

import functools
import random
import struct

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweir.llm import queries
from tallyweir.llm.corpus import PIECE_MODEL
from tallyweir.llm.encoders import TokenizerFile
from tallyweir.llm.piece_model import PieceType
from tallyweir.llm.pieces import (
    PieceDecoder,
    ConvertedSentencePieceEncoder,
    decode_pieces,
    encode_pieces,
)
from tests.llm.support import (
    documents,
    create_edge_case_documents_df,
    make_edge_case_rows,
)
from tests.support import to_multiset, create_df, read_records


def field(field_number: int, value: int | float | bytes) -> bytes:
    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def build_synthetic_unigram_model(byte_fallback: bool) -> bytes:
    """Build a small serialized unigram model with SentencePiece's default normalization and a user-defined piece."""
    rng = random.Random(0)
    normal_pieces = [
        *"▁abcde<>0x41s",
        "▁a",
        "▁ab",
        "ab",
        "bc",
        "cd",
        "abc",
        "bcd",
        "de",
        "▁cde",
        "ea",
    ]
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        ("[sep]", 0.0, PieceType.USER_DEFINED),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [(piece, -rng.uniform(2, 9), PieceType.NORMAL) for piece in normal_pieces]
    serialized_pieces = b"".join(
        field(1, field(1, text.encode()) + field(2, score) + field(3, piece_type))
        for text, score, piece_type in pieces
    )
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    return (
        normalizer.serialized_model_proto()
        + serialized_pieces
        + field(2, field(3, 1) + field(35, int(byte_fallback)))
    )


@functools.cache
def load_tokenizers(name: str) -> tuple:
    model_proto = (
        TokenizerFile.read(name).content
        if name == PIECE_MODEL
        else build_synthetic_unigram_model(name == "unigram with bytes")
    )
    encoder = ConvertedSentencePieceEncoder(model_proto)
    return (
        sentencepiece.SentencePieceProcessor(model_proto=model_proto),
        encoder,
        PieceDecoder(encoder.model),
    )


TEXT_FRAGMENTS = st.sampled_from(
    [
        *"abcde ",
        "  ",
        " " * 17,
        "\n",
        "\t",
        "é",
        "ａ",
        "日",
        "🙂",
        "<s>",
        "<0x41>",
        "[sep]",
        "the",
        "==",
    ]
)


@pytest.mark.parametrize("name", [PIECE_MODEL, "unigram with bytes", "unigram"])
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.lists(TEXT_FRAGMENTS, max_size=25).map("".join), min_size=1, max_size=5
    )
)
def test_encode_and_decode_match_reference_library(name, texts):
    reference, encoder, decoder = load_tokenizers(name)
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert decoder(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_piece_ids_query_matches_reference_library(spark, sample_dir):
    reference = load_tokenizers(PIECE_MODEL)[0]
    encoded = [
        (row["doc_id"], reference.encode(row["text"]))
        for row in read_records(sample_dir, "documents")
    ]
    assert to_multiset(queries.piece_ids(spark, sample_dir)) == to_multiset(
        (doc_id, ids, len(ids), True, True) for doc_id, ids in encoded
    )


def test_edge_case_rows_round_trip(spark):
    rows = make_edge_case_rows()
    model = TokenizerFile.read(PIECE_MODEL)
    reference = load_tokenizers(PIECE_MODEL)[0]
    decoded_df = decode_pieces(
        encode_pieces(create_edge_case_documents_df(spark, rows), model), model
    )
    expected = [
        (doc_id, reference.encode(text or ""), text or "") for doc_id, text, *_ in rows
    ]
    assert to_multiset(
        decoded_df.select("doc_id", "ids", "text", "round_trip")
    ) == to_multiset(
        (doc_id, ids, text.replace("▁", " "), "▁" not in text)
        for doc_id, ids, text in expected
    )
    assert encode_pieces(documents(spark, []), model).isEmpty()


def test_decodes_edge_case_ids(spark):
    reference = load_tokenizers(PIECE_MODEL)[0]
    truncated_utf8_ids = [
        reference.piece_to_id(piece)
        for piece in ("<s>", "▁a", "<0xE6>", "<0x97>", "▁b", "</s>")
    ]
    ids_df = create_df(
        spark,
        [(None,), ([],), (truncated_utf8_ids,), ([None, -5, 10**6],)],
        "ids array<int>",
    )
    texts = [
        row.text
        for row in decode_pieces(ids_df, TokenizerFile.read(PIECE_MODEL)).collect()
    ]
    assert texts == [
        "",
        "",
        reference.decode(truncated_utf8_ids),
        reference.decode([0, 0, 0]),
    ]


def test_parity_check_flags_segmentation_mismatch():
    encoder = ConvertedSentencePieceEncoder(build_synthetic_unigram_model(False))
    encoder._segmenter.add_tokens(["dd"])
    pre_tokens = encoder.pre_tokens(pa.array(["ab cd", "ab dd", ""]))
    encoder.ids_of(pre_tokens)
    assert encoder.has_parity(pre_tokens).tolist() == [True, False, True]


def test_parity_check_flags_normalization_mismatch(spark):
    reference, encoder, _ = load_tokenizers("unigram with bytes")
    # Synthetic case: the converted character map drops a combining mark that follows a letter it replaces.
    texts = ["ab cd", "ａ\N{COMBINING LOW LINE}b", "ａb", ""]
    assert encoder.normalize(texts)[1] != reference.normalize(texts[1])
    model = TokenizerFile("made_up.model", build_synthetic_unigram_model(True))
    rows = encode_pieces(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [row.parity for row in rows] == [
        row.ids == reference.encode(row.text) for row in rows
    ]
    assert [row.parity for row in rows] == [True, False, True, True]


def test_rejects_truncated_model(spark):
    with pytest.raises(ValueError, match="damaged"):
        encode_pieces(
            documents(spark, []),
            TokenizerFile("cut.model", TokenizerFile.read(PIECE_MODEL).content[:1001]),
        )
