"""SentencePiece encoding and decoding of a corpus, with the ``tokenizers`` library as the backend."""

import codecs

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyweir.llm.batches import Kernel, text_or_empty, apply_arrow_kernel
from tallyweir.llm.encoders import (
    DEFAULT_THREADS,
    PROBES,
    SentencePieceEncoder,
    TokenizerFile,
    disable_word_cache,
    limit_threads,
)
from tallyweir.llm.piece_model import SPACE_MARKER, PieceType, PieceModel
from tallyweir.llm.pre_tokens import cut
from tallyweir.llm.terms import (
    Terms,
    to_list_array,
    list_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)


def encode_pieces(
    docs: DataFrame, model: TokenizerFile, *, threads: int = DEFAULT_THREADS
) -> DataFrame:
    """Encode ``text`` and add the piece ``ids``, their count ``n_tokens``, and two validation flags.

    Each task encodes its distinct words in batches, using ``threads`` threads. ``parity`` is true if the
    ``sentencepiece`` library produces the same normalized text and the same ids for every word. ``round_trip``
    is true if the ids decode to exactly the input text, which may not hold if the model applies normalization.

    No BOS or EOS ids are added. Null or empty text yields no ids, and long text is never truncated. Duplicate rows
    are preserved, and other columns pass through unless their names collide with an output column.
    """
    PieceModel.parse(model.content)

    def make_kernel() -> Kernel:
        encoder = ConvertedSentencePieceEncoder(model.content, threads)
        decoder = PieceDecoder(encoder.model)

        def encode(texts: pa.Array) -> dict:
            words, normalization_matches = encoder.checked_pre_tokens(texts)
            ids = encoder.ids_of(words)
            return {
                "ids": ids,
                "n_tokens": pc.list_value_length(ids),
                "parity": normalization_matches & encoder.has_parity(words),
                "round_trip": pc.equal(decoder(ids), texts),
            }

        return encode

    return apply_arrow_kernel(
        docs,
        make_kernel,
        "ids array<int>, n_tokens bigint, parity boolean, round_trip boolean",
        text_or_empty(),
    )


def decode_pieces(df: DataFrame, model: TokenizerFile) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, replacing any existing column of that name.

    A null or empty array decodes to an empty string. Null and out-of-vocabulary ids are treated as the unknown
    piece, and each byte piece that is not part of a valid UTF-8 sequence becomes U+FFFD.
    """
    PieceModel.parse(model.content)

    def make_kernel() -> Kernel:
        decoder = PieceDecoder(PieceModel.parse(model.content))
        return lambda ids: {"text": decoder(ids)}

    return apply_arrow_kernel(
        df, make_kernel, "text string", col("ids").try_cast("array<int>")
    )


class ConvertedSentencePieceEncoder(SentencePieceEncoder):
    """Runs a SentencePiece model with ``tokenizers`` and validates the output against the reference library.

    Raises ``ValueError`` if the converted normalizer disagrees with the reference on the probe texts.
    """

    def __init__(self, content: bytes, threads: int = DEFAULT_THREADS):
        super().__init__(content)
        limit_threads(threads)
        self._normalizer, self._segmenter = (
            self.model.normalizer(),
            self.model.segmenter(),
        )
        disable_word_cache(self._segmenter)
        self._differing = set()
        if self.normalize(PROBES) != super().normalize(PROBES):
            raise ValueError(
                "the rebuilt normalizer does not agree with this SentencePiece model"
            )

    def normalize(self, texts: list[str]) -> list[str]:
        return list(map(self._normalizer.normalize_str, texts))

    def checked_pre_tokens(self, texts: pa.Array) -> tuple[Terms, np.ndarray]:
        """Return the pre-tokens and a mask of the texts that both libraries normalize identically."""
        strings = texts.to_pylist()
        actual, expected = (
            pa.array(normalize(strings), pa.string())
            for normalize in (self.normalize, super().normalize)
        )
        return cut(actual, self._rule), pc.equal(actual, expected).to_numpy(
            zero_copy_only=False
        )

    def encode_pre_tokens(self, pre_tokens: list[str]) -> list[list[int]]:
        ids = [
            encoding.ids
            for encoding in self._segmenter.encode_batch_fast(
                pre_tokens, add_special_tokens=False
            )
        ]
        if ids != (expected_ids := super().encode_pre_tokens(pre_tokens)):
            self._differing.update(
                word
                for word, actual, expected in zip(pre_tokens, ids, expected_ids)
                if actual != expected
            )
        return ids

    def has_parity(self, words: Terms) -> np.ndarray:
        """Return a mask of the texts whose words got the same ids from both libraries. Call this after encoding."""
        is_mismatch = pc.is_in(
            words.distinct, pa.array(self._differing, pa.string())
        ).to_numpy(zero_copy_only=False)
        return segment_sums(is_mismatch[words.codes], words.offsets) == 0


class PieceDecoder:
    """Vectorized decoder that looks up and concatenates the bytes of each piece id."""

    def __init__(self, model: PieceModel):
        surfaces = model.surfaces()
        has_prefix = model.add_prefix or model.squeeze_spaces
        leading_surfaces = [
            text[has_prefix and piece.startswith(SPACE_MARKER) :]
            for piece, text in zip(model.pieces, surfaces)
        ]
        # The second half of the lookup table holds each id's surface form at the start of a text.
        self._surfaces = pa.array(surfaces + leading_surfaces, pa.binary())
        self._starts_text = np.array(
            [
                bool(text)
                for text in (leading_surfaces if model.squeeze_spaces else surfaces)
            ]
        )
        self._size = len(surfaces)
        self._unknown = model.kinds.index(PieceType.UNKNOWN)
        codecs.register_error(
            "replace_each_byte", lambda error: ("\ufffd", error.start + 1)
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        offsets = list_offsets(id_lists)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown)
        nonempty_cumsum = lengths_to_offsets(self._starts_text[ids])
        is_leading = (
            nonempty_cumsum[:-1]
            == nonempty_cumsum[offsets[:-1]][offsets_to_segment_ids(offsets)]
        )
        joined = pc.binary_join(
            to_list_array(offsets, self._surfaces.take(ids + self._size * is_leading)),
            b"",
        )
        return pa.array(
            [data.decode(errors="replace_each_byte") for data in joined.to_pylist()],
            pa.string(),
        )
