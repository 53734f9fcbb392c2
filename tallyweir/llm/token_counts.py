"""Exact token counts for a corpus, without materializing its token ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from tallyweir.llm.batches import Kernel, text_or_empty, apply_arrow_kernel
from tallyweir.llm.encoders import TokenizerFile, map_strings_in_batches
from tallyweir.llm.term_sums import (
    RARE_TERMS,
    FrequentTerms,
    add_rare_terms,
    count_terms,
    collect_frequent_terms,
)
from tallyweir.llm.terms import segment_sums
from tallyweir.storage.scratch import materialize


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, *, frequent_pre_tokens: int = 400_000
) -> DataFrame:
    """Return each row's ``doc_id`` with the UTF-8 size ``n_bytes`` and token count ``n_tokens`` of its ``text``.

    Each distinct pre-token in the corpus is tokenized once, and its piece count is joined to the per-document
    pre-token frequencies. Up to ``frequent_pre_tokens`` counts are shipped to the tasks for a map-side lookup, which
    covers most of the text and all hot keys; the remaining pre-tokens go through a shuffle join. This limit
    affects performance only, not the result.

    No special tokens are added, and nothing is truncated. Null or empty text has 0 bytes and 0 tokens. Duplicate
    rows and rows with null ids are preserved. Other columns are ignored.
    """
    vocabulary = materialize(count_pre_token_pieces(docs, tokenizer))
    frequent_terms = collect_frequent_terms(vocabulary, frequent_pre_tokens)
    lookup = FrequentTerms(frequent_terms["term"])
    piece_counts = np.append(frequent_terms["n_tokens"].to_numpy(), 0)

    def make_kernel() -> Kernel:
        encoder = tokenizer.encoder()

        def count_batch(texts: pa.Array) -> dict:
            pre_tokens = encoder.pre_tokens(texts)
            indices, rare_terms = lookup.split(pre_tokens)
            return {
                "n_tokens": segment_sums(piece_counts[indices], pre_tokens.offsets),
                "rare": rare_terms,
            }

        return count_batch

    docs_with_size = docs.select(
        "doc_id", "text", octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
    )
    partial_df = apply_arrow_kernel(
        docs_with_size, make_kernel, f"n_tokens bigint, {RARE_TERMS}", text_or_empty()
    ).drop("text")
    return add_rare_terms(partial_df, vocabulary, {"n_tokens": col("n_tokens")})


def count_pre_token_pieces(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return each distinct pre-token as ``term``, with its corpus frequency ``uses`` and piece count ``n_tokens``."""

    def make_kernel() -> Kernel:
        encoder = tokenizer.encoder()

        def count_pieces(pre_tokens: list[str]) -> list[int]:
            return list(map(len, encoder.encode_pre_tokens(pre_tokens)))

        return lambda pre_tokens: {
            "n_tokens": map_strings_in_batches(count_pieces, pre_tokens, pa.int64())
        }

    term_counts_df = count_terms(docs, lambda: tokenizer.encoder().pre_tokens)
    return apply_arrow_kernel(
        term_counts_df, make_kernel, "n_tokens bigint", col("term")
    )
