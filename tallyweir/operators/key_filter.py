"""A blocked Bloom filter of the ledger's dedup keys, stored as a table so that it scales with the ledger.

All the bits for a key are in a single 64-bit word (Putze, Sanders and Singler, 2007), so building the filter
takes one aggregation and probing it takes one join. It uses about three bytes per key, has no false negatives,
and has a false positive rate of about 0.5%.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr, lit, pmod, xxhash64, zeroifnull

from tallyweir.operators.dedup import DEDUP_KEY, get_keyed_entries
from tallyweir.operators.frames import with_columns_once
from tallyweir.operators.skew import lookup_join

BLOOM_FILTER_SCHEMA = "word bigint, bits bigint, words bigint"

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6


def build_bloom_filter(entries: DataFrame) -> DataFrame:
    """Build the filter as one row per nonzero word. Each row also stores the total word count in ``words``."""
    num_words = max(math.ceil(entries.count() / _KEYS_PER_WORD), 1)
    nonzero_words = (
        _with_bloom_mask(get_keyed_entries(entries), num_words)
        .groupBy("word")
        .agg(bit_or("mask").alias("bits"))
    )
    return nonzero_words.withColumn(
        "words", lit(num_words).cast("long")
    ).sortWithinPartitions("word")


def flag_possible_duplicates(rows: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_duplicate`` to rows with a dedup key. False means the key is definitely not in the ledger."""
    first_row = bloom_filter.first()
    hashed = _with_bloom_mask(rows, first_row.words if first_row else 1)
    all_bits_set = zeroifnull("bits").bitwiseAND(col("mask")) == col("mask")
    return lookup_join(hashed, bloom_filter, ["word"]).select(
        *rows.columns, all_bits_set.alias("maybe_duplicate")
    )


def _with_bloom_mask(keyed_rows: DataFrame, num_words: int) -> DataFrame:
    hashed = with_columns_once(
        keyed_rows,
        word=pmod(xxhash64(*DEDUP_KEY), lit(num_words)),
        draws=xxhash64(lit(1), *DEDUP_KEY),
    )
    # Each 6-bit slice of the second hash selects one bit of the word.
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(draws, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    return hashed.withColumn("mask", expr(" | ".join(bit_exprs)))
