"""Vectorized operations on the words or other terms of a batch of texts, stored as flat NumPy arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on all input bits."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values.dtype, np.int64))
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from segment offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of the lists within their flattened values. Null lists are treated as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


class Terms(NamedTuple):
    """Dictionary-encoded terms. The terms of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    offsets: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, lists: pa.Array) -> "Terms":
        """Dictionary-encode an array with one list of strings per text."""
        encoded = lists.flatten().dictionary_encode()
        return cls(list_offsets(lists), encoded.indices.to_numpy(), encoded.dictionary)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each term, in order."""
        encoded = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )[self.codes]


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts)
    flat_parts = parts.flatten()
    is_word = pc.binary_length(flat_parts).to_numpy() > 0
    return to_list_array(
        lengths_to_offsets(is_word)[list_offsets(parts)], flat_parts.filter(is_word)
    )


def split_lowercase_words(texts: pa.Array) -> Terms:
    """Split each text into words, lowercasing ASCII letters only."""
    return Terms.of(split_words(pc.ascii_lower(texts)))


def hash_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int, *, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every sliding window of ``width`` terms in each text. Return the hashes and their per-text offsets.

    With ``keep_short``, a nonempty text with fewer than ``width`` terms yields one window of all its terms.
    """
    lengths = np.diff(offsets)
    remaining = np.repeat(offsets[1:], lengths) - np.arange(len(hashes))
    window_hashes = hashes.copy()
    for step in range(1, width):
        np.copyto(
            window_hashes[:-step],
            mix64(window_hashes[:-step] + GOLDEN_GAMMA) ^ hashes[step:],
            where=remaining[:-step] > step,
        )
    is_window_start = remaining >= width
    if keep_short:
        is_window_start[offsets[:-1][lengths > 0]] = True
    return (
        mix64(window_hashes[is_window_start]),
        lengths_to_offsets(is_window_start)[offsets],
    )
