"""Per-document sums of term-level values, for a vocabulary of any size."""

import itertools
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from tallyweir.llm.batches import (
    limit_arrow_batch_size,
    iter_text_slices,
    text_or_empty,
)
from tallyweir.llm.terms import (
    Terms,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from tallyweir.operators.skew import lookup_join
from tallyweir.storage.scratch import materialize

RARE_TERMS = "rare array<struct<term string, frequency bigint>>"
_HELD_BYTES = 32 << 20
_FREQUENT_TERM_BYTES = 64


def count_terms(
    docs: DataFrame, start: Callable[[], Callable[[pa.Array], Terms]]
) -> DataFrame:
    """Return each distinct ``term`` with its corpus frequency ``uses``. ``start`` creates each task's text splitter.

    Counts are pre-aggregated map-side, so even the most frequent term shuffles only a few rows per task.
    """

    def combine_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        totals = (
            pa.Table.from_batches(counts)
            .group_by("term", use_threads=False)
            .aggregate([("uses", "sum")])
        )
        return (
            totals.select(["term", "uses_sum"])
            .rename_columns(["term", "uses"])
            .to_batches()
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for terms in map(start(), iter_text_slices(batches)):
            term_counts = np.bincount(terms.codes, minlength=len(terms.distinct))
            buffer.append(
                pa.record_batch({"term": terms.distinct, "uses": term_counts})
            )
            if sum(batch.nbytes for batch in buffer) > _HELD_BYTES:
                yield from combine_counts(buffer)
                buffer = []
        if buffer:
            yield from combine_counts(buffer)

    partial_df = (
        limit_arrow_batch_size(docs)
        .select(text_or_empty())
        .mapInArrow(count_partition, "term string, uses bigint")
    )
    return partial_df.groupBy("term").agg(F.sum("uses").alias("uses"))


def collect_frequent_terms(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect the vocabulary rows of up to ``limit`` short terms, most frequent first. Ties across the cutoff are dropped.

    The frequency histogram is safe to collect: ``n`` total occurrences give fewer than ``sqrt(2n)`` distinct frequencies.
    """
    short_terms = vocabulary.filter(octet_length("term") <= _FREQUENT_TERM_BYTES)
    histogram = (
        short_terms.groupBy("uses").count().toArrow().sort_by([("uses", "descending")])
    )
    excluded_frequencies = histogram["uses"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > limit
    ]
    top_terms = short_terms.filter(
        col("uses") > int(excluded_frequencies.max(initial=0))
    ).toArrow()
    return top_terms.sort_by(
        [("uses", "descending"), ("term", "ascending")]
    ).combine_chunks()


class FrequentTerms:
    """Frequent terms shipped in the task closure. Each task builds its lookup table once, on first use."""

    def __init__(self, terms: pa.ChunkedArray):
        self._terms, self._places = terms, None

    def __len__(self) -> int:
        return len(self._terms)

    def places(self, terms: Terms) -> np.ndarray:
        """Return each term's index among the frequent terms, or ``len(self)`` if it is not one of them."""
        if self._places is None:
            self._places = dict(
                zip(self._terms.cast(pa.binary()).to_numpy(), itertools.count())
            )
        distinct = terms.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(self._places.get, distinct, itertools.repeat(len(self))), np.int32
        )[terms.codes]

    def split(self, terms: Terms) -> tuple[np.ndarray, pa.ListArray]:
        """Return the term indices from ``places``, and each text's rare terms in the ``RARE_TERMS`` schema."""
        indices = self.places(terms)
        is_rare = indices == len(self)
        doc_term_keys, counts = np.unique(
            offsets_to_segment_ids(terms.offsets)[is_rare] << 32 | terms.codes[is_rare],
            return_counts=True,
        )
        rare_terms = pa.StructArray.from_arrays(
            [terms.distinct.take(doc_term_keys & 0xFFFFFFFF), counts],
            ["term", "frequency"],
        )
        return indices, to_list_array(
            lengths_to_offsets(
                np.bincount(doc_term_keys >> 32, minlength=len(terms.offsets) - 1)
            ),
            rare_terms,
        )


def add_rare_terms(
    rows: DataFrame, vocabulary: DataFrame, values: Mapping[str, Column]
) -> DataFrame:
    """Add each row's ``rare`` terms to its partial sums by joining them to a vocabulary with one row per ``term``.

    ``values`` maps column names to expressions over the vocabulary. Each expression is multiplied by the term's
    frequency and added to that column of ``rows``. Out-of-vocabulary terms contribute nothing.
    """
    # Materialize so the surrogate key is stable. It identifies rows even if their own ids are null or duplicated.
    rows = materialize(rows.withColumn("row", monotonically_increasing_id()))
    matched_df = lookup_join(
        rows.select("row", inline("rare")), vocabulary, ["term"], "inner"
    )
    rare_sums = [
        F.sum(col("frequency") * value).alias(f"rare_{name}")
        for name, value in values.items()
    ]
    totals = {name: col(name) + zeroifnull(f"rare_{name}") for name in values}
    result_df = (
        rows.drop("rare")
        .join(matched_df.groupBy("row").agg(*rare_sums), "row", "left")
        .withColumns(totals)
    )
    return result_df.select(rows.drop("rare", "row").columns)
