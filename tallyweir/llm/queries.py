"""Queries that run the corpus operators with production settings on a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    equal_null,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tallyweir.llm import fertility, personal_data
from tallyweir.llm.corpus import (
    BYTE_VOCABULARY,
    PIECE_MODEL,
    get_quality_vocabularies,
    read_table,
)
from tallyweir.llm.decontamination import compute_benchmark_overlap
from tallyweir.llm.encoders import TokenizerFile
from tallyweir.llm.importance import ImportanceModel, resample
from tallyweir.llm.language_model import LanguageModel
from tallyweir.llm.main_text import BlockClassifier, extract_main_text
from tallyweir.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from tallyweir.llm.pieces import encode_pieces
from tallyweir.llm.tables import sample_by_id
from tallyweir.llm.token_counts import count_tokens

CONTEXT_TOKENS = 512
# Maximum sample sizes: labelled documents in the target corpus, and training pages for the block classifier.
TARGET_DOCUMENTS = 100_000
TRAINING_PAGES = 1_000


def importance_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample documents towards those labelled good and non-toxic, at a rate equal to the fraction labelled good."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    target_ids = labels.filter("quality = 1 and toxic is distinct from 1").select(
        "doc_id"
    )
    model = ImportanceModel.fit(sample_by_id(docs, target_ids, TARGET_DOCUMENTS), docs)
    (fraction,) = labels.selectExpr("nvl(avg(int(quality = 1)), 1d)").first()
    return resample(docs, model, fraction)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using four-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, with reference-library parity and round-trip checks."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, TokenizerFile.read(PIECE_MODEL)).drop("text")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a SHA-256 digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return personal_data.find_personal_data(
        read_table(spark, sf_dir, "documents")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in personal_data.BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*personal_data.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag those exceeding a 512-token context window."""
    counts = count_tokens(
        read_table(spark, sf_dir, "documents"), TokenizerFile.read(BYTE_VOCABULARY)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, tokenizer fertility, and quality filter result."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "lang", "text")
    quality_df = fertility.evaluate_quality(
        fertility.compute_text_metrics(docs, get_quality_vocabularies()).drop("text")
    )
    return quality_df.select(
        "doc_id",
        *fertility.COUNT_COLUMNS,
        "base_failed",
        "kept",
        "script",
        *fertility.FERTILITY_METRICS,
        "out_of_band",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus and a unigram baseline."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = equal_null(crc32(col("doc_id").cast("string")) % 7, lit(2))
    model = LanguageModel.fit(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs, is_training=~held_out).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, sf_dir, "pages")
    classifier = BlockClassifier.fit(
        sample_by_id(pages, pages.select("page_id"), TRAINING_PAGES)
    )
    extracted_df = extract_main_text(pages, classifier)
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the matching items."""
    return compute_benchmark_overlap(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
