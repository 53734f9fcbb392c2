"""Joins, aggregations and order statistics for tables that scale with the corpus."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, shiftright, xxhash64

from tallyweir.llm.batches import (
    limit_arrow_batch_size,
    iter_text_slices,
    text_or_empty,
)

BROADCAST_ROWS_SETTING = "spark.tallyweir.llm.broadcastRows"
# Tasks use 32-bit counters so more of the vector fits in the CPU cache, and flush them well before they overflow.
COUNT = np.uint32

_COUNTED_BYTES = 1 << 28
_DEFAULT_BROADCAST_ROWS = 1_000_000
_BLOCK_CELLS = 1 << 14
_DIGIT_BITS = 16


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Run a count and add a broadcast hint if it is within the row limit. Assumes a few fixed-width columns."""
    max_rows = int(
        table.sparkSession.conf.get(
            BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS)
        )
    )
    return broadcast(table) if table.count() <= max_rows else table


def semi_join(rows: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, a materialized single-column table. Shuffles only if it is large."""
    return rows.join(broadcast_if_small(keys_df), key == keys_df[0], "left_semi")


def anti_join(rows: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is not in ``keys_df``, the complement of ``semi_join``."""
    return rows.join(broadcast_if_small(keys_df), key == keys_df[0], "left_anti")


def sample_by_id(rows: DataFrame, ids: DataFrame, max_ids: int) -> DataFrame:
    """Return the rows matching a deterministic sample of at most ``max_ids`` ids from the single-column table ``ids``."""
    # Prefilter by hash so only about twice the sample size reaches the single task that takes the lowest hashes.
    id_hash = xxhash64(ids[0])
    fraction = (2 * max_ids + 100) / (ids.count() + 1)
    sampled_ids = (
        ids.filter(id_hash / 2.0**64 + 0.5 <= fraction).orderBy(id_hash).limit(max_ids)
    )
    return rows.join(broadcast(sampled_ids), ids.columns, "left_semi")


def kth_largest(rows: DataFrame, name: str, k: int) -> int | None:
    """Return the exact ``k``-th largest value (1-based) of a bigint column, or ``None`` if it has fewer values.

    Uses radix selection on 16 bits per pass, which avoids a global sort and collects at most 65,536 counts per pass.
    """
    rows = rows.select(col(name).alias("value")).dropna()
    prefix = None
    for shift in range(64 - _DIGIT_BITS, -1, -_DIGIT_BITS):
        prefix_col = shiftright("value", shift)
        for prefix, count in sorted(
            rows.groupBy(prefix_col).count().collect(), reverse=True
        ):
            if count >= k:
                break
            k -= count
        else:
            return None
        rows = rows.filter(prefix_col == prefix)
    return prefix


def sum_over_texts(
    docs: DataFrame, accumulate: Callable[[pa.Array, np.ndarray], None], size: int
) -> np.ndarray:
    """Aggregate a vector of ``size`` counts over all texts. ``accumulate`` adds one batch's counts in place.

    Each task builds a partial vector. These are split into blocks and summed in parallel, so the driver collects only
    the total, regardless of the number of tasks. Counts are integers, so the result is independent of partitioning.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = np.zeros((-(-size // _BLOCK_CELLS), _BLOCK_CELLS), COUNT)
        bytes_since_flush = 0
        for texts in iter_text_slices(batches):
            if bytes_since_flush > _COUNTED_BYTES:
                yield _pack_blocks(dict(enumerate(blocks)))
                blocks[:], bytes_since_flush = 0, 0
            accumulate(texts, blocks.reshape(-1)[:size])
            bytes_since_flush += texts.nbytes
        yield _pack_blocks(dict(enumerate(blocks)))

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = {}
        for batch in batches:
            for block_id, cells in _unpack_blocks(batch):
                blocks[block_id] = blocks.get(block_id, 0) + cells
        yield _pack_blocks(blocks)

    schema = "block int, cell_type string, cells binary"
    partial_df = (
        limit_arrow_batch_size(docs)
        .select(text_or_empty())
        .mapInArrow(count_partition, schema)
    )
    total = np.zeros((-(-size // _BLOCK_CELLS), _BLOCK_CELLS), np.int64)
    for block_id, cells in _unpack_blocks(
        partial_df.repartition("block").mapInArrow(merge_blocks, schema).toArrow()
    ):
        total[block_id] = cells
    return total.reshape(-1)[:size]


def _pack_blocks(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    blocks = {block_id: cells for block_id, cells in blocks.items() if cells.any()}
    downcast_blocks = [
        cells.astype(np.min_scalar_type(cells.max())) for cells in blocks.values()
    ]
    return pa.record_batch(
        {
            "block": pa.array(list(blocks), pa.int32()),
            "cell_type": pa.array(
                [cells.dtype.str for cells in downcast_blocks], pa.string()
            ),
            "cells": pa.array(
                [
                    pa.compress(cells.tobytes(), "zstd", asbytes=True)
                    for cells in downcast_blocks
                ],
                pa.binary(),
            ),
        }
    )


def _unpack_blocks(
    blocks: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray]]:
    for block in blocks.to_pylist():
        dtype = np.dtype(block["cell_type"])
        cells = pa.decompress(block["cells"], _BLOCK_CELLS * dtype.itemsize, "zstd")
        yield block["block"], np.frombuffer(cells, dtype).astype(np.int64)
