"""Vectorized pre-tokenization: splitting texts into spans whose boundaries no token crosses.

Split rules are conservative and skip ambiguous boundaries, leaving the longer span for the tokenizer to split.
"""

import re
import unicodedata
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyweir.functions.text import WHITE_SPACE
from tallyweir.llm.piece_model import SPACE_MARKER
from tallyweir.llm.terms import Terms, to_list_array, lengths_to_offsets

# The pre-tokenization regex of byte-level BPE.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_UNSEEN, _UNSURE, _SPACE, _LETTER, _NUMBER, _OTHER = range(6)

# A rule takes the concatenated UTF-8 bytes of a batch of texts and their offsets, and returns the byte offsets to split at.
SplitRule = Callable[[np.ndarray, np.ndarray], np.ndarray]


def cut(texts: pa.Array, rule: SplitRule) -> Terms:
    """Split each text into pre-tokens using ``rule``."""
    bounds = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    data = pc.binary_join(
        to_list_array(np.array([0, len(texts)]), texts.cast(pa.string())), ""
    )[0].as_buffer()
    is_split = np.zeros(bounds[-1] + 1, bool)
    is_split[bounds] = is_split[rule(np.frombuffer(data, np.uint8), bounds)] = True
    split_offsets = np.flatnonzero(is_split).astype(np.int32)
    pre_tokens = pa.StringArray.from_buffers(
        len(split_offsets) - 1, pa.py_buffer(split_offsets), data
    )
    return Terms.of(to_list_array(np.searchsorted(split_offsets, bounds), pre_tokens))


def no_split(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Keep each text as a single pre-token."""
    return bounds


def split_before_markers(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Split before each run of SentencePiece space markers."""
    first, second, third = SPACE_MARKER.encode()
    markers = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    return markers[np.diff(markers, prepend=-4) > 3]


def split_after_words(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Split before each space whose two preceding bytes show that it follows a non-whitespace character."""
    spaces = np.flatnonzero((data[2:] == ord(" ")) & (data[1:-1] > ord(" "))) + 2
    preceding_bytes = data[spaces - 2].astype(np.int32) << 8 | data[spaces - 1]
    return spaces[
        ~np.isin(
            preceding_bytes,
            [int.from_bytes(space.encode()[-2:], "big") for space in WHITE_SPACE],
        )
    ]


class ByteLevelSplitRule:
    """Splits between matches of ``BYTE_LEVEL_PATTERN`` by comparing the classes of adjacent characters.

    Skips ambiguous boundaries: after an apostrophe, around added tokens, and around characters whose category
    depends on the Unicode version.
    """

    def __init__(self, added_tokens: Sequence[str] = ()):
        self._added = (
            re.compile("|".join(map(re.escape, sorted(added_tokens, reverse=True))))
            if added_tokens
            else None
        )
        self._classes = np.full(0x110000, _UNSEEN, np.uint8)

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        text = data.tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<i4")
        for code_point in np.unique(code_points[self._classes[code_points] == _UNSEEN]):
            self._classes[code_point] = _classify_char(chr(code_point))
        classes = self._classes[code_points]
        for token in self._added.finditer(text) if self._added else ():
            classes[token.start() : token.end()] = _UNSURE

        before = classes[:-1]
        after = classes[1:]
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        run_ends = np.flatnonzero(
            (before != after)
            & (before > _SPACE)
            & (after > _UNSURE)
            & (code_points[:-1] != ord("'"))
        )
        # The last whitespace character before a word is split from its run. If it is U+0020, it prefixes the word.
        last_spaces = np.flatnonzero((before == _SPACE) & (after > _SPACE))
        last_spaces = last_spaces[
            ~np.isin(char_offsets[last_spaces + 1], bounds, kind="table")
        ]
        standalone_spaces = last_spaces[code_points[last_spaces] != ord(" ")]
        return char_offsets[
            np.concatenate([run_ends + 1, last_spaces, standalone_spaces + 1])
        ]


def _classify_char(character: str) -> int:
    if character in WHITE_SPACE:
        return _SPACE
    category = unicodedata.category(character)[0]
    if category == "C" or category != unicodedata.ucd_3_2_0.category(character)[0]:
        return _UNSURE
    return {"L": _LETTER, "N": _NUMBER}.get(category, _OTHER)
