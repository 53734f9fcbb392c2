"""Input table schemas and pretrained tokenizers used by the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.llm.encoders import TokenizerFile

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# File names relative to the tokenizer directory.
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``input_dir`` using its schema in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{str(input_dir).rstrip('/')}/{table_name}.parquet"
    )


def get_quality_vocabularies(tokenizer_dir: str | None = None) -> list[TokenizerFile]:
    """Load the two tokenizer vocabularies used to compute text quality metrics."""
    return [
        TokenizerFile.read(name, tokenizer_dir)
        for name in (PIECE_MODEL, MULTILINGUAL_VOCABULARY)
    ]
