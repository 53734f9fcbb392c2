"""Vectorized shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyweir.llm.terms import (
    GOLDEN_GAMMA,
    split_lowercase_words,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    hash_windows,
)

_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 48
_SETS_PER_BATCH = 512


class ShingleSets(NamedTuple):
    """Sorted, distinct 64-bit shingle hashes per text. The set of text ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build sets of ``width``-word shingles, ASCII-lowercased. A shorter text yields one shingle of all its words."""
        words = split_lowercase_words(texts)
        raw_shingles = cls(
            *hash_windows(words.hashes(), words.offsets, width, keep_short=True)
        )
        for hashes in raw_shingles.each():
            hashes.sort()
        is_first = np.ones(len(raw_shingles.hashes) + 1, bool)
        is_first[1:-1] = raw_shingles.hashes[1:] != raw_shingles.hashes[:-1]
        is_first[raw_shingles.offsets] = True
        return cls(
            raw_shingles.hashes[is_first[:-1]],
            lengths_to_offsets(is_first[:-1])[raw_shingles.offsets],
        )

    def each(self) -> list[np.ndarray]:
        """Return one array view per set."""
        return np.split(self.hashes, self.offsets[1:-1])

    def sketches(self, size: int) -> np.ndarray:
        """Compute one sketch of ``size`` coordinates per set.

        Two sets match in a given coordinate with probability equal to their Jaccard similarity.

        Each round hashes every shingle to a bin and a value, and a bin keeps the minimum value from the earliest
        round that hit it. After ``size`` such rounds, round ``size + i`` assigns all shingles to bin ``i``, so every
        bin of a nonempty set is filled. A set stops early once its bins are full, which takes one round for a large set.
        """
        sketches = np.full((len(self.offsets) - 1, size), _EMPTY_BIN, np.uint64)
        for start in range(0, len(sketches), _SETS_PER_BATCH):
            offsets = self.offsets[start : start + _SETS_PER_BATCH + 1]
            _fill_sketches(
                sketches[start : start + _SETS_PER_BATCH],
                self.hashes[offsets[0] : offsets[-1]],
                offsets_to_segment_ids(offsets),
            )
        return sketches

    def buckets(self, bands: int, rows: int) -> np.ndarray:
        """Return the LSH bucket for each set and band: a hash of the band index and its ``rows`` sketch coordinates."""
        coordinates = self.sketches(bands * rows).reshape(-1, rows, bands)
        buckets = np.arange(1, bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
        for row in range(rows):
            buckets = mix64(buckets ^ coordinates[:, row])
        return buckets.view(np.int64)


def _fill_sketches(
    sketches: np.ndarray, shingles: np.ndarray, set_ids: np.ndarray
) -> None:
    """Fill ``sketches`` in place. Later rounds never overwrite earlier ones, so rounds can run in growing batches."""
    size, rounds_done = sketches.shape[1], 0
    while len(shingles):
        rounds = np.arange(
            rounds_done,
            min(rounds_done + 1 + rounds_done // 2, 2 * size),
            dtype=np.uint64,
        )[:, None]
        hashes = mix64(shingles + (rounds + 1) * GOLDEN_GAMMA)
        bins = np.where(
            rounds < size, (hashes & 0xFFFFFFFF) * size >> 32, rounds - size
        ).view(np.int64)
        values = rounds << _VALUE_BITS | hashes >> 64 - _VALUE_BITS
        np.minimum.at(
            sketches.reshape(-1), (set_ids * size + bins).ravel(), values.ravel()
        )
        has_empty_bin = (sketches.max(1) == _EMPTY_BIN)[set_ids]
        shingles = shingles[has_empty_bin]
        set_ids = set_ids[has_empty_bin]
        rounds_done = rounds_done + len(rounds)
