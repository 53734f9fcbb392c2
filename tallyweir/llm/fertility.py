"""Text quality filtering based on repetition counts and tokenizer fertility.

Prose in a given language has fairly consistent characters per token, byte fallback rate and token entropy. Symbol
noise, all-caps text, lists, encoding errors and repetition each push at least one of these metrics outside the
acceptance band fitted to the corpus.
"""

import dataclasses
import functools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    flatten,
    greatest,
    inline,
    least,
    lit,
    percentile,
    rint,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyweir.llm.batches import Kernel, text_or_empty, apply_arrow_kernel
from tallyweir.llm.encoders import TokenizerFile
from tallyweir.llm.tables import broadcast_if_small
from tallyweir.llm.terms import (
    Terms,
    to_list_array,
    list_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    hash_windows,
    split_words,
)
from tallyweir.storage.scratch import materialize

FERTILITY_METRICS = ("chars_per_token", "fallback_share", "token_entropy")
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Detected Unicode scripts. Texts in any other script, or without letters, are labelled "Other".
SCRIPTS = (
    "Arabic",
    "Armenian",
    "Bengali",
    "Cyrillic",
    "Devanagari",
    "Ethiopic",
    "Georgian",
    "Greek",
    "Han",
    "Hangul",
    "Hebrew",
    "Hiragana",
    "Katakana",
    "Latin",
    "Tamil",
    "Telugu",
    "Thai",
)

_SYMBOL = "[#*$%&|<>]"
_ENTROPY_WINDOW = 128
_QUANTIZATION_STEPS = 1000


@dataclasses.dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting low-quality text.

    Each band is centred on the median for the language and script, or for the script alone if the language has fewer
    than ``min_group_documents`` documents. Its half-width is ``spreads`` robust standard deviations or the metric's
    tolerance, whichever is larger. For texts shorter than ``steady_words``, it widens in proportion to the sampling
    error. Simple prose can tokenize far more efficiently than the rest of its group, so the upper half-width for
    characters per token is multiplied by ``headroom``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_group_documents: int = 30
    spreads: float = 5.0
    steady_words: int = 150
    headroom: float = 8.0
    chars_per_token_tolerance: float = 0.15
    fallback_share_tolerance: float = 0.05
    token_entropy_tolerance: float = 0.045

    def base_failed(self) -> Column:
        """Return whether a text fails the count-based checks by being too short or too repetitive."""
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        return (col("n_words") < self.min_words) | is_repetitive


def compute_text_metrics(
    docs: DataFrame, vocabularies: Sequence[TokenizerFile]
) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, dominant ``script`` and ``FERTILITY_METRICS``, computed over the full ``text``.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` counts words in trigrams that occur more than once. Each metric is an array with one value
    per vocabulary. Token entropy is computed over 128-token windows and normalized by its maximum possible value,
    so it does not grow with text length.

    Null text is treated as empty and gets zero for all counts and metrics. Each input row produces one output row,
    including duplicates. Other columns pass through unless they have the same name as an output column.
    """

    def create_kernel() -> Kernel:
        encoders = [
            (encoder := vocabulary.encoder(), encoder.is_fallback())
            for vocabulary in vocabularies
        ]
        script_table = _build_script_table()

        def compute_metrics(texts: pa.Array) -> dict:
            metric_values = np.stack(
                [
                    _compute_fertility(texts, enc.encode(texts), fallback_mask)
                    for enc, fallback_mask in encoders
                ],
                -1,
            )
            offsets = np.arange(len(texts) + 1) * len(encoders)
            metrics = {
                name: to_list_array(offsets, values.ravel())
                for name, values in zip(FERTILITY_METRICS, metric_values)
            }
            return {
                **_compute_counts(texts),
                "script": _detect_main_scripts(texts, script_table),
                **metrics,
            }

        return compute_metrics

    fields = [
        *(f"{name} bigint" for name in COUNT_COLUMNS),
        "script string",
        *(f"{name} array<double>" for name in FERTILITY_METRICS),
    ]
    return apply_arrow_kernel(docs, create_kernel, ", ".join(fields), text_or_empty())


def evaluate_quality(
    doc_metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, ``out_of_band`` and ``kept`` to rows with ``lang`` and the ``compute_text_metrics`` output.

    Bands are fitted to all rows that pass the count-based checks. ``out_of_band`` lists the metrics that fall
    outside their band, averaged across vocabularies. Two checks are one-sided: only a high fallback share and a
    low entropy are flagged.

    A null language forms its own group. A script with too few documents has no bands, so only the count-based checks
    apply. Band limits are inclusive. Duplicate rows each count towards the fit and get the same result. The input is
    materialized once, so drop the text column first if it isn't needed. Other columns pass through unless they have
    the same name as an output column.
    """
    doc_metrics = materialize(doc_metrics)
    bands = broadcast_if_small(materialize(fit_bands(doc_metrics, rules)))
    width_factor = sqrt(
        greatest(lit(1.0), try_divide(lit(rules.steady_words), "n_words"))
    )

    def is_out_of_band(name: str) -> Column:
        def add_excess(acc: Column, band: Column) -> Column:
            deviation = col(name)[band["vocabulary"]] - band["centre"]
            two_sided_distance = greatest(-deviation, deviation / rules.headroom)
            distance = {"fallback_share": deviation, "token_entropy": -deviation}.get(
                name, two_sided_distance
            )
            return acc + distance / band["reach"] - width_factor

        return (
            aggregate(
                F.filter(bands["bands"], lambda band: band["measure"] == name),
                lit(0.0),
                add_excess,
            )
            > 0
        )

    out_of_band = array_compact(
        array(*(when(is_out_of_band(name), name) for name in FERTILITY_METRICS))
    )
    doc_metrics = doc_metrics.drop("base_failed", "out_of_band", "kept")
    return doc_metrics.join(
        bands, xxhash64("lang", "script") == bands["group"], "left"
    ).select(
        doc_metrics["*"],
        rules.base_failed().alias("base_failed"),
        out_of_band.alias("out_of_band"),
        (~rules.base_failed() & (size(out_of_band) == 0)).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    vocabularies: Sequence[TokenizerFile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their original columns unchanged."""
    packed = docs.select(struct("*").alias("row"), "lang", "text")
    return (
        evaluate_quality(compute_text_metrics(packed, vocabularies).drop("text"), rules)
        .filter("kept")
        .select("row.*")
    )


def fit_bands(doc_metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Fit ``bands`` with a ``centre`` and half-width (``reach``) for each ``group``, a hash of language and script.

    Values are binned into a histogram with a step of 0.001. The quartiles are exact to that step, and even the
    largest language is reduced to a few thousand rows before any shuffle.
    """
    quantized = flatten(
        array(
            *(
                transform(name, functools.partial(_quantize_metric, name))
                for name in FERTILITY_METRICS
            )
        )
    )
    samples = doc_metrics.filter(~rules.base_failed()).select(
        "lang", "script", inline(quantized)
    )
    histogram = materialize(samples.groupBy(samples.columns).count())

    def compute_quartiles(name: str, *group_cols: str) -> DataFrame:
        quartiles = when(
            F.sum("count") >= rules.min_group_documents,
            percentile("value", [0.25, 0.5, 0.75], col("count")),
        )
        return histogram.groupBy(*group_cols, "measure", "vocabulary").agg(
            quartiles.alias(name)
        )

    group_quartiles = compute_quartiles("own", "lang", "script").join(
        compute_quartiles("shared", "script"), ["script", "measure", "vocabulary"]
    )
    q1, median, q3 = (coalesce("own", "shared")[i] for i in range(3))
    tolerance = (
        when(
            col("measure") == "chars_per_token",
            rules.chars_per_token_tolerance * median,
        )
        .when(col("measure") == "fallback_share", rules.fallback_share_tolerance)
        .otherwise(rules.token_entropy_tolerance)
    )
    # Normal quartiles are 0.6745 standard deviations from the median. Outliers can skew one, so use the nearer one.
    half_width = greatest(
        rules.spreads * least(median - q1, q3 - median) / 0.6745, tolerance
    )
    band = struct(
        "measure", "vocabulary", median.alias("centre"), half_width.alias("reach")
    )
    group_key = xxhash64("lang", "script").alias("group")
    return (
        group_quartiles.filter(median.isNotNull())
        .groupBy(group_key)
        .agg(collect_list(band).alias("bands"))
    )


def _quantize_metric(name: str, value: Column, vocabulary: Column) -> Column:
    quantized = rint(value * _QUANTIZATION_STEPS) / _QUANTIZATION_STEPS
    return struct(
        lit(name).alias("measure"),
        vocabulary.alias("vocabulary"),
        quantized.alias("value"),
    )


def _compute_counts(texts: pa.Array) -> dict:
    words = Terms.of(split_words(texts))
    trigram_hashes, trigram_offsets = hash_windows(words.hashes(), words.offsets, 3)
    text_indices = offsets_to_segment_ids(trigram_offsets)
    trigram_codes = (
        pa.array(trigram_hashes + text_indices.astype(np.uint64))
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeated_trigrams = np.flatnonzero(np.bincount(trigram_codes)[trigram_codes] > 1)
    repeat_starts = (
        repeated_trigrams
        + (words.offsets - trigram_offsets)[text_indices[repeated_trigrams]]
    )
    is_repeat = np.zeros(len(words.codes), bool)
    is_repeat[repeat_starts] = is_repeat[repeat_starts + 1] = is_repeat[
        repeat_starts + 2
    ] = True

    lines = Terms.of(pc.split_pattern(texts, "\n"))
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.distinct)).to_numpy() > 0
    )[lines.codes]
    distinct_line_text_indices = (
        np.unique((offsets_to_segment_ids(lines.offsets) << 32 | lines.codes)[has_word])
        >> 32
    )
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": segment_sums(
            pc.utf8_length(words.distinct).to_numpy()[words.codes], words.offsets
        ),
        "n_symbols": pc.count_substring_regex(texts, _SYMBOL),
        "n_dup_lines": segment_sums(has_word, lines.offsets)
        - np.bincount(distinct_line_text_indices, minlength=len(texts)),
        "n_repeat_words": segment_sums(is_repeat, words.offsets),
    }


def _compute_fertility(
    texts: pa.Array, tokens: pa.ListArray, is_fallback: np.ndarray
) -> np.ndarray:
    """Return a matrix with one row per metric in ``FERTILITY_METRICS`` and one column per text."""
    offsets = list_offsets(tokens)
    token_ids = tokens.flatten().to_numpy()
    token_counts = np.maximum(np.diff(offsets), 1)
    char_counts = pc.utf8_length(texts).to_numpy() * (np.diff(offsets) > 0)
    return np.stack(
        [
            char_counts / token_counts,
            segment_sums(is_fallback[token_ids], offsets) / token_counts,
            _compute_windowed_entropy(token_ids, offsets),
        ]
    )


def _compute_windowed_entropy(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the normalized token entropy of each text over fixed-size windows.

    Each window is one row of a matrix padded with -1. Sorting the rows groups equal tokens into runs.
    """
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(
        -(-lengths // _ENTROPY_WINDOW) * _ENTROPY_WINDOW
    )
    padded = np.full(padded_offsets[-1], -1, np.int32)
    padded[
        np.arange(len(token_ids)) + np.repeat((padded_offsets - offsets)[:-1], lengths)
    ] = token_ids
    padded.reshape(-1, _ENTROPY_WINDOW).sort()
    is_run_start = np.diff(padded, prepend=-2) != 0
    is_run_start[::_ENTROPY_WINDOW] = True
    run_starts = np.flatnonzero(is_run_start)
    n_log_n = np.arange(_ENTROPY_WINDOW + 1) * np.log(
        np.maximum(np.arange(_ENTROPY_WINDOW + 1), 1)
    )
    entropy_deficit = segment_sums(
        n_log_n[np.diff(run_starts, append=len(padded)) * (padded[run_starts] >= 0)],
        np.searchsorted(run_starts, padded_offsets),
    )
    max_entropy = (
        lengths // _ENTROPY_WINDOW * n_log_n[-1] + n_log_n[lengths % _ENTROPY_WINDOW]
    )
    return (max_entropy - entropy_deficit) / np.maximum(max_entropy, 1)


def _build_script_table() -> np.ndarray:
    """Build a lookup table from each UTF-16 code unit to its 1-based index in ``SCRIPTS``, or 0 if it has none."""
    bmp_chars = "".join(map(chr, range(1 << 16)))
    script_table = np.zeros(len(bmp_chars), np.uint8)
    for script_id, script in enumerate(SCRIPTS, 1):
        for match in regex.finditer(rf"\p{{Script={script}}}+", bmp_chars):
            script_table[match.start() : match.end()] = script_id
    return script_table


def _detect_main_scripts(texts: pa.Array, script_table: np.ndarray) -> list[str]:
    def detect_script(text: str) -> str:
        script_counts = np.bincount(
            script_table.take(np.frombuffer(text.encode("utf-16-le"), "<u2"))
        )[1:]
        return SCRIPTS[script_counts.argmax()] if script_counts.any() else "Other"

    return list(map(detect_script, texts.to_pylist()))
