"""Category classifier trained on manually labelled entries.

The model is a decision list (Yarowsky, 1994). For each feature (``clue``), such as a word or an amount bucket, it
stores the most frequent label and a reliability score. An entry gets the label of its most reliable feature, or the
most frequent label overall if none matches. Training aggregates exact counts, so it is deterministic.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    inline,
    length,
    lit,
    min_by,
    regexp_extract_all,
    signum,
    struct,
    transform,
    when,
)

from tallyweir.functions.money import entry_abs_cents
from tallyweir.functions.text import is_non_empty, name_key, phrase
from tallyweir.operators.frames import with_columns_once
from tallyweir.operators.skew import lookup_join
from tallyweir.storage.scratch import materialize

MODEL_SCHEMA = "kind string, clue string, category_id string, reliability double"


def is_training_entry(cutoff_date: datetime.date) -> Column:
    """Return whether an entry is labelled and dated before ``cutoff_date``. The result is never null."""
    return is_non_empty("category_id") & (col("date") < cutoff_date).eqNullSafe(True)


def fit(labelled_df: DataFrame) -> DataFrame:
    """Train the model on labelled entries, returning one row per feature."""
    entry_features = array(
        *(_feature_struct(kind, col(kind)) for kind in ("name_key", "band", "anything"))
    )
    features_df = _add_feature_columns(labelled_df).select(
        inline(concat(entry_features, _phrase_features())), "category_id"
    )
    # Additive smoothing prevents overconfidence in features seen only once. Full-name features need less of it.
    smoothing = when(col("kind").isin("name_key", "phrase"), 0.25).otherwise(1)
    model_df = (
        features_df.groupBy("kind", "clue", "category_id")
        .count()
        .groupBy("kind", "clue")
        .agg(
            min_by("category_id", struct(-col("count"), "category_id")).alias(
                "category_id"
            ),
            (F.max("count") / (F.sum("count") + smoothing)).alias("reliability"),
        )
    )
    return model_df.sortWithinPartitions("kind")


def predict(entries_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Return each entry's ``predicted_category_id`` and ``confidence``. Both are null if the model is empty."""
    rules_df = model_df.select(
        "kind", "clue", struct("reliability", "category_id").alias("verdict")
    )
    scored_df = materialize(
        _add_feature_columns(entries_df).select(
            "id", "name_key", "phrase", "band", "anything"
        )
    )
    # Many entries share a phrase, so look up word features once per distinct phrase.
    phrase_features_df = (
        scored_df.select("phrase")
        .distinct()
        .select("phrase", inline(_phrase_features()))
    )
    by_phrase = lookup_join(
        phrase_features_df, rules_df, ["kind", "clue"], "inner"
    ).groupBy("phrase")
    scored_df = lookup_join(
        scored_df, by_phrase.agg(F.max("verdict").alias("best")), ["phrase"]
    )
    for kind in ("name_key", "band", "anything"):
        lookup_df = rules_df.filter(col("kind") == kind).select(
            col("clue").alias(kind), "verdict"
        )
        # Safe to broadcast: there are at most 64 amount buckets per sign and a single catch-all feature.
        lookup_df = lookup_df if kind == "name_key" else broadcast(lookup_df)
        merge_fn = coalesce if kind == "anything" else greatest
        scored_df = (
            lookup_join(scored_df, lookup_df, [kind])
            .withColumn("best", merge_fn("best", "verdict"))
            .drop("verdict")
        )
    return scored_df.selectExpr(
        "id",
        "best.category_id as predicted_category_id",
        "best.reliability as confidence",
    )


def _add_feature_columns(entries_df: DataFrame) -> DataFrame:
    amount_bucket = concat_ws(
        " ", signum("signed_amount_cents").cast("int"), length(F.bin(entry_abs_cents()))
    )
    keyed_df = with_columns_once(entries_df, name_key=name_key("name"))
    return with_columns_once(
        keyed_df, phrase=phrase("name_key"), band=amount_bucket, anything=lit("")
    )


def _feature_struct(kind: str, value: Column) -> Column:
    return struct(lit(kind).alias("kind"), value.alias("clue"))


def _phrase_features() -> Column:
    words = array_distinct(regexp_extract_all("phrase", lit("[^ ]{2,}"), 0))
    return array_append(
        transform(words, lambda word: _feature_struct("word", word)),
        _feature_struct("phrase", col("phrase")),
    )
