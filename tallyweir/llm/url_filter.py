"""URL filtering with allow/block rules and a trained classifier, using only built-in DataFrame functions."""

import dataclasses
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    get,
    greatest,
    inline,
    lit,
    log1p,
    pmod,
    regexp_extract,
    sequence,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tallyweir.llm.batches import expand_struct
from tallyweir.operators.frames import MAX_CONFIG_ROWS, typed_literal, with_columns_once
from tallyweir.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclasses.dataclass(frozen=True)
class UrlClassifier:
    """Logistic regression on hashed character n-grams of host and path. The last weight is the intercept."""

    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        *,
        buckets: int = 1 << 14,
        max_examples: int = 5_000,
        penalty: float = 1e-4,
        passes: int = 20,
    ) -> "UrlClassifier":
        """Train on the ``url`` and ``blocked`` columns, using a deterministic sample of at most ``max_examples`` rows.

        Class weights are balanced. Each pass runs one aggregation that computes the loss and its gradient.
        Rows with a null are dropped. If either class is missing, the model has zero weights and allows all URLs.
        """
        sample = (
            labelled_df.select("url", "blocked")
            .dropna()
            .orderBy(xxhash64("url", "blocked"))
            .limit(max_examples)
        )
        examples = with_url_parts(sample).select(
            "blocked", _extract_url_features(buckets).alias("features")
        )
        examples = materialize(examples).coalesce(1)
        n_blocked, n_allowed = examples.agg(
            count_if("blocked"), count_if(~col("blocked"))
        ).first()
        if not (n_blocked and n_allowed):
            return cls((0.0,) * (buckets + 1))
        sign = when(col("blocked"), 1).otherwise(-1)
        class_weight = when(col("blocked"), 0.5 / n_blocked).otherwise(0.5 / n_allowed)

        def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            scored_df = with_columns_once(
                examples, margin=sign * _margin(col("features"), weights)
            )
            loss = class_weight * (
                log1p(exp(-F.abs("margin"))) + greatest(-col("margin"), lit(0.0))
            )
            slope = -class_weight * sign / (1 + exp("margin"))
            exploded_df = scored_df.select(
                loss.alias("loss"), slope.alias("slope"), inline("features")
            )
            bucket_sums = (
                exploded_df.groupBy("bucket")
                .agg(F.sum(col("slope") * col("value")), F.sum("loss"))
                .collect()
            )
            bucket_ids, bucket_gradients, losses = zip(*sorted(bucket_sums))
            gradient = penalty * weights
            gradient[list(bucket_ids)] += bucket_gradients
            # Every example has the intercept (the last bucket) exactly once, so that bucket holds the total loss.
            return losses[-1] + penalty * weights @ weights / 2, gradient

        return cls(
            tuple(
                _minimize_lbfgs(
                    compute_loss_and_gradient, np.zeros(buckets + 1), passes
                ).tolist()
            )
        )

    def block_probability(self) -> Column:
        """Return the predicted probability that a URL should be blocked. Requires ``host`` and ``path`` columns."""
        return 1 / (
            1
            + exp(-_margin(_extract_url_features(len(self.weights) - 1), self.weights))
        )


def classify_urls(
    df: DataFrame,
    rules: Sequence[UrlRule],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, the matching ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule takes precedence, with ties broken by input order. If no rule matches, a URL is blocked
    when its probability exceeds ``threshold``. A null URL, or one without ``://``, has an empty host and path, matches
    no rule and falls back to the classifier. Duplicate rows are preserved, and other columns pass through unless
    their names collide with an output column.
    """
    if len(rules) > MAX_CONFIG_ROWS or any(
        rule.verdict not in (ALLOW, BLOCK) or not rule.host for rule in rules
    ):
        raise ValueError(
            f"expected at most {MAX_CONFIG_ROWS} rules, each with a host and the verdict {ALLOW} or {BLOCK}"
        )
    sorted_rules = [
        rule._asdict()
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]

    def matches_url(rule: Column) -> Column:
        dotted_host, suffix = (
            concat(lit("."), host) for host in (col("host"), _ascii_lower(rule["host"]))
        )
        return dotted_host.endswith(suffix) & col("path").startswith(rule["path"])

    best_match = get(
        F.filter(
            typed_literal(
                sorted_rules, "array<struct<verdict string, host string, path string>>"
            ),
            matches_url,
        ),
        0,
    )
    scored_df = _add_columns(
        with_url_parts(df),
        rule=best_match,
        block_probability=classifier.block_probability(),
    )
    predicted_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return _add_columns(
        scored_df,
        rule=concat("rule.host", "rule.path"),
        verdict=coalesce("rule.verdict", predicted_verdict),
        block_probability=col("block_probability"),
    )


def with_url_parts(df: DataFrame) -> DataFrame:
    """Parse ``url`` and add the ASCII-lowercased ``host`` after the first ``://`` and the ``path`` up to ``?`` or ``#``."""
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return _add_columns(df, host=_ascii_lower(host), path=path)


def _add_columns(df: DataFrame, **columns: Column) -> DataFrame:
    return expand_struct(
        df, struct(*(column.alias(name) for name, column in columns.items())), columns
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_features(buckets: int) -> Column:
    """Build the ``(bucket, value)`` features. Host and path are normalized separately so the longer doesn't dominate."""

    def make_feature(bucket: Column, value: Column) -> Column:
        return struct(bucket.cast("int").alias("bucket"), value.alias("value"))

    def extract_ngrams(part: str, size: int) -> Column:
        def hash_ngrams(characters: Column) -> Column:
            def hash_ngram_at(start: Column) -> Column:
                bucket = pmod(
                    xxhash64(lit(part), F.slice(characters, start, size)), lit(buckets)
                )
                return make_feature(
                    bucket, 1 / sqrt(F.size(characters) * len(NGRAM_SIZES))
                )

            return transform(
                sequence(lit(1), greatest(F.size(characters) - size + 1, lit(1))),
                hash_ngram_at,
            )

        # Bind the characters to a lambda argument so the text is split once rather than once per n-gram.
        return transform(
            array(split(concat(lit("^"), part, lit("$")), "")), hash_ngrams
        )[0]

    ngram_features = [
        extract_ngrams(part, size) for part in ("host", "path") for size in NGRAM_SIZES
    ]
    return concat(*ngram_features, array(make_feature(lit(buckets), lit(1.0))))


def _margin(features: Column, weights: Sequence[float]) -> Column:
    weight_array = typed_literal(np.round(weights, 6).tolist(), "array<double>")
    return aggregate(
        features,
        lit(0.0),
        lambda acc, feature: acc + weight_array[feature["bucket"]] * feature["value"],
    )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    passes: int,
) -> np.ndarray:
    """Minimize ``objective`` with L-BFGS and backtracking, halving the step size whenever the loss doesn't decrease."""
    loss, gradient = objective(x)
    history, step_size = [], 1.0
    for _ in range(passes - 1):
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction = direction - alphas[-1] * delta_grad
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - delta_grad @ direction / (delta_x @ delta_grad)) * delta_x
            )
        step = step_size * direction
        new_loss, new_gradient = objective(x + step)
        if new_loss >= loss:
            step_size /= 2
            continue
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        x = x + step
        loss = new_loss
        gradient = new_gradient
        step_size = 1.0
    return x
