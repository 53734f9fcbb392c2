"""Pipeline from raw documents to training token ids: filter, deduplicate, decontaminate, mask and encode.

Each stage consumes the output of the previous one. All stages except the last preserve their input columns,
regardless of column names, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyweir.llm.batches import quote_column_name
from tallyweir.llm.corpus import PIECE_MODEL, get_quality_vocabularies, read_table
from tallyweir.llm.decontamination import drop_contaminated
from tallyweir.llm.encoders import TokenizerFile
from tallyweir.llm.fertility import drop_low_quality
from tallyweir.llm.near_duplicates import drop_near_duplicates
from tallyweir.llm.personal_data import mask_personal_data
from tallyweir.llm.pieces import encode_pieces
from tallyweir.storage.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, too repetitive or unlike prose in their language.

    A null language is treated as a separate language. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs, get_quality_vocabularies())


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group that shares 80% of its five-word shingles.

    Exact duplicate rows are reduced to one. Rows with no words or no id never match and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table anywhere in their text.

    Only the text is checked, so null and empty texts are kept, and duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with tags and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    masked_df = mask_personal_data(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    return masked_df.select(*map(quote_column_name, docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each full text with its SentencePiece ``ids``, adding ``n_tokens``, ``parity`` and ``round_trip``.

    All rows are kept. Null or empty text yields no ids. Existing columns with these four names are overwritten.
    """
    return encode_pieces(docs, TokenizerFile.read(PIECE_MODEL)).drop("text")


PIPELINE_STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
