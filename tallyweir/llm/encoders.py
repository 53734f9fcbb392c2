"""Batch encoders for pretrained tokenizers that split texts into pre-tokens and encode each distinct one once."""

import abc
import base64
import dataclasses
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyweir.llm.piece_model import PieceType, PieceModel, disable_normalizer
from tallyweir.llm.pre_tokens import (
    BYTE_LEVEL_PATTERN,
    ByteLevelSplitRule,
    SplitRule,
    split_after_words,
    split_before_markers,
    cut,
    no_split,
)
from tallyweir.llm.terms import Terms, to_list_array, list_offsets

FOLDER_VARIABLE = "TOKENIZER_DIR"
DEFAULT_THREADS = 2
# Sample texts used to validate an encoder against its underlying library before use.
PROBES = (
    "",
    " ",
    "One two,  three\n\n four. ",
    "  it's 12 345 \t  Größe  日本語 🙂 <s> <0x41>",
    "a" * 40 + " " * 40,
)

_IDS = pa.list_(pa.int32())
_MEMO_BYTES = 24 << 20
_CALL_STRINGS = 8192


@dataclasses.dataclass(frozen=True)
class TokenizerFile:
    """An in-memory tokenizer file. Its content is serialized with the tasks, so only the driver needs the file."""

    name: str
    content: bytes = dataclasses.field(repr=False)

    @classmethod
    def read(cls, path: str, tokenizer_dir: str | None = None) -> "TokenizerFile":
        """Read a tokenizer file. Relative paths resolve against ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
        resolved_path = Path(tokenizer_dir or os.environ.get(FOLDER_VARIABLE, ""), path)
        if resolved_path.suffix not in (".model", ".json", ".tiktoken"):
            raise ValueError(
                f"expected a .model, .json or .tiktoken file, not {resolved_path.name}"
            )
        return cls(resolved_path.name, resolved_path.read_bytes())

    def encoder(self) -> "Encoder":
        """Create an encoder for use within a single task."""
        encoder_cls = {
            ".model": SentencePieceEncoder,
            ".json": HuggingFaceEncoder,
            ".tiktoken": TiktokenEncoder,
        }[Path(self.name).suffix]
        return encoder_cls(self.content)


def map_strings_in_batches(
    batch_fn: Callable[[list[str]], list], strings: pa.Array, kind: pa.DataType
) -> pa.Array:
    """Apply ``batch_fn`` to a few thousand strings at a time to limit the memory used by Python objects."""
    batches = (
        strings.slice(offset, _CALL_STRINGS)
        for offset in range(0, len(strings), _CALL_STRINGS)
    )
    results = [
        pa.array(batch_fn(batch.to_numpy(zero_copy_only=False).tolist()), kind)
        for batch in batches
    ]
    return pa.chunked_array(results, kind).combine_chunks()


def limit_threads(num_threads: int) -> None:
    """Size the ``tokenizers`` thread pool, which is created once per process and uses all cores by default."""
    os.environ.setdefault("RAYON_NUM_THREADS", str(num_threads))


def disable_word_cache(tokenizer: Tokenizer) -> None:
    """Disable the word cache: no word is encoded twice, and per-thread caches would outlive each task's tokenizer."""
    if resize_cache := getattr(tokenizer.model, "_resize_cache", None):
        resize_cache(0)


class Encoder(abc.ABC):
    """Base class for encoding texts without BOS/EOS tokens, truncation or padding."""

    def __init__(self, rule: SplitRule):
        self._rule = rule
        self._forget()

    def pre_tokens(self, texts: pa.Array) -> Terms:
        """Split each text into pre-tokens."""
        return cut(texts, self._rule)

    @abc.abstractmethod
    def encode_pre_tokens(self, pre_tokens: list[str]) -> list[list[int]]:
        """Return the token ids of each pre-token."""

    @abc.abstractmethod
    def is_fallback(self) -> np.ndarray:
        """Return a mask over token ids marking the byte and unknown tokens used for out-of-vocabulary characters."""

    def ids_of(self, terms: Terms) -> pa.ListArray:
        """Return the token ids of pre-tokenized texts. Pre-token ids are cached until the cache exceeds a fixed size."""
        if self._known.nbytes + self._known_ids.nbytes > _MEMO_BYTES:
            self._forget()
        # Arrow builds a hash table on every call, so use the smaller side as the value set.
        cache_hits = pc.index_in(self._known, value_set=terms.distinct)
        cache_indices = np.full(len(terms.distinct), -1)
        cache_indices[cache_hits.drop_null().to_numpy()] = np.flatnonzero(
            cache_hits.is_valid()
        )
        cache_misses = terms.distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._known_ids = pa.concat_arrays(
            [
                self._known_ids,
                map_strings_in_batches(self.encode_pre_tokens, cache_misses, _IDS),
            ]
        )
        id_lists = self._known_ids.take(cache_indices).take(terms.codes)
        return to_list_array(list_offsets(id_lists)[terms.offsets], id_lists.flatten())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return self.ids_of(self.pre_tokens(texts))

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.string()), pa.array([], _IDS)


class SentencePieceEncoder(Encoder):
    """Encoder for a ``sentencepiece`` model. Pre-tokens are words with their whitespace markers."""

    def __init__(self, content: bytes):
        self.model = PieceModel.parse(content)
        super().__init__(
            no_split if self.model.has_pieces_across_words() else split_before_markers
        )
        self._for_texts = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._for_words = sentencepiece.SentencePieceProcessor(
            model_proto=disable_normalizer(content)
        )

    def normalize(self, texts: list[str]) -> list[str]:
        """Apply the model's normalizer, which replaces spaces with whitespace markers."""
        return list(map(self._for_texts.normalize, texts))

    def pre_tokens(self, texts: pa.Array) -> Terms:
        return super().pre_tokens(
            pa.array(self.normalize(texts.to_pylist()), pa.string())
        )

    def encode_pre_tokens(self, pre_tokens: list[str]) -> list[list[int]]:
        return self._for_words.encode(pre_tokens, num_threads=1)

    def is_fallback(self) -> np.ndarray:
        return np.isin(self.model.kinds, [PieceType.BYTE, PieceType.UNKNOWN])


class HuggingFaceEncoder(Encoder):
    """Encoder for a Hugging Face tokenizer. Added tokens are matched in the text, as they are by default.

    For byte-level tokenizers, pre-tokens are the matches of the pre-tokenizer regex. For all others, they are words
    with their leading space. Raises ``ValueError`` if a word's tokens depend on the surrounding words.
    """

    def __init__(self, content: bytes):
        limit_threads(DEFAULT_THREADS)
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        disable_word_cache(self._tokenizer)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        pre_tokenizer = self._tokenizer.pre_tokenizer
        uses_byte_level_regex = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        super().__init__(
            ByteLevelSplitRule(added_tokens)
            if uses_byte_level_regex and not self._tokenizer.normalizer
            else split_after_words
        )
        probes = [
            *PROBES,
            *(f"a {text} b{text}{text.upper()}" for text in added_tokens),
        ]
        expected = [
            self._tokenizer.encode(probe, add_special_tokens=False).ids
            for probe in probes
        ]
        if self.encode(pa.array(probes)).to_pylist() != expected:
            raise ValueError("this tokenizer does not encode text word by word")

    def encode_pre_tokens(self, pre_tokens: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                pre_tokens, add_special_tokens=False
            )
        ]

    def is_fallback(self) -> np.ndarray:
        token_ids = range(self._tokenizer.get_vocab_size())
        fallback_mask = np.array(
            ["\ufffd" in self._tokenizer.decode([token_id]) for token_id in token_ids]
        )
        if unk_token := getattr(self._tokenizer.model, "unk_token", None):
            fallback_mask[self._tokenizer.token_to_id(unk_token)] = True
        return fallback_mask


class TiktokenEncoder(Encoder):
    """Encoder for a byte-level BPE vocabulary in a ``tiktoken`` rank file, which does not store its split regex."""

    def __init__(self, content: bytes):
        super().__init__(ByteLevelSplitRule())
        self._ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "ranks",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def encode_pre_tokens(self, pre_tokens: list[str]) -> list[list[int]]:
        return list(map(self._encoding.encode_ordinary, pre_tokens))

    def is_fallback(self) -> np.ndarray:
        fallback_mask = np.zeros(max(self._ranks.values()) + 1, bool)
        fallback_mask[
            [
                rank
                for token, rank in self._ranks.items()
                if token.decode(errors="ignore").encode() != token
            ]
        ] = True
        return fallback_mask
