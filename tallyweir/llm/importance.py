"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023)."""

import dataclasses

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    log,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallyweir.llm.batches import text_or_empty, apply_arrow_kernel
from tallyweir.llm.tables import kth_largest, sum_over_texts
from tallyweir.llm.terms import split_lowercase_words, segment_sums, hash_windows
from tallyweir.storage.scratch import materialize

# Fixed-point scale factor for comparing sampling keys as integers.
_KEY_SCALE = 2.0**36


@dataclasses.dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target to raw probability for each bucket of hashed word n-grams."""

    log_ratios: np.ndarray
    orders: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        target: DataFrame,
        raw: DataFrame,
        *,
        buckets: int = 1 << 17,
        orders: tuple[int, ...] = (1, 2),
    ) -> "ImportanceModel":
        """Fit the model from the n-gram counts of all texts in both DataFrames.

        The target distribution is smoothed towards the raw one, with a prior weight of one n-gram per bucket. This
        avoids penalizing a text for buckets that a small target happens to miss, and an empty target gives uniform
        weights.
        """

        def accumulate_counts(texts: pa.Array, counts: np.ndarray) -> None:
            for bucket_ids, _ in _hash_ngrams(texts, orders, buckets):
                counts += np.bincount(bucket_ids, minlength=buckets).astype(
                    counts.dtype
                )

        target_counts, raw_counts = (
            sum_over_texts(docs, accumulate_counts, buckets) for docs in (target, raw)
        )
        raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
        target_probs = (target_counts + buckets * raw_probs) / (
            target_counts.sum() + buckets
        )
        return cls(np.log(target_probs / raw_probs), orders)

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Add each full text's n-gram count as ``n_grams`` and its target-to-raw log ratio as ``log_weight``."""

        def compute_weights(texts: pa.Array) -> dict:
            ngrams = _hash_ngrams(texts, self.orders, len(self.log_ratios))
            return {
                "n_grams": sum(np.diff(offsets) for _, offsets in ngrams),
                "log_weight": sum(
                    segment_sums(self.log_ratios[bucket_ids], offsets)
                    for bucket_ids, offsets in ngrams
                ),
            }

        return apply_arrow_kernel(
            docs,
            lambda: compute_weights,
            "n_grams bigint, log_weight double",
            text_or_empty(),
        )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    share: float,
    *,
    example_ngrams: int | None = 256,
    seed: int = 0,
) -> DataFrame:
    """Sample a fraction ``share`` of the documents without replacement, in proportion to their importance weights.

    Returns ``doc_id``, ``n_grams``, ``log_weight``, the sampling ``key`` and a ``kept`` flag for each row. Uses
    Gumbel top-k sampling: the key is the log weight plus Gumbel noise, and the k largest keys are selected. To
    avoid length bias, the log weight is first normalized to a length of ``example_ngrams``; pass ``None`` to
    disable this. The noise is a hash of ``seed`` and the id, so task retries are deterministic. The k-th largest
    key is computed exactly, without a sort.

    Null texts and texts without words get a null key and are never kept. All rows that tie with the k-th key, such
    as duplicates, are kept. A null id is hashed like any other. Other columns are ignored.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / 2.0**52
    scale = lit(1.0) if example_ngrams is None else example_ngrams / col("n_grams")
    key = when(col("n_grams") > 0, col("log_weight") * scale - log(-log(uniform)))
    keyed_df = materialize(
        model.weigh(docs.select("doc_id", "text")).drop("text").withColumn("key", key)
    )
    quantized_key = floor(col("key") * _KEY_SCALE)
    num_rows, num_keys = keyed_df.agg(count("*"), count("key")).first()
    if not (k := min(round(share * num_rows), num_keys)):
        return keyed_df.withColumn("kept", lit(False))
    threshold = kth_largest(keyed_df.select(quantized_key.alias("steps")), "steps", k)
    return keyed_df.withColumn("kept", coalesce(quantized_key >= threshold, lit(False)))


def _hash_ngrams(
    texts: pa.Array, orders: tuple[int, ...], buckets: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the bucket id of every n-gram and the per-text offsets into those ids, for each n-gram order."""
    words = split_lowercase_words(texts)
    hashes = words.hashes()
    windows = (hash_windows(hashes, words.offsets, order) for order in orders)
    return [
        ((ngram_hashes % buckets).astype(np.int64), offsets)
        for ngram_hashes, offsets in windows
    ]
