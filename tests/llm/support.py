"""Synthetic texts for the corpus tests, and edge-case rows that every operator must handle."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyweir.llm.corpus import SCHEMAS
from tests.support import create_arrow_table, create_df

_SYLLABLES = (
    "ba be con de di en er fi for ga in is ka la le ma mo na ne on or pa pro ra re sa se ta ter tion un ve"
).split()
_COMMON_WORDS = "the of and to in a is that for it with as on".split()

# Deliberate edge cases: null and blank texts, unusual Unicode, special tokens, duplicate lines and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " One\ttwo  THREE\n",
    "a\N{NO-BREAK SPACE}b\x1cc \x85 d\N{EM SPACE} e \N{IDEOGRAPHIC SPACE}  f",
    "Größe ÉTÉ été İ 日本語のテキスト \N{WRAPPED PRESENT}\N{WRAPPED PRESENT} nul\0byte \ufffd \U000e0100 \U0010ffff",
    "it's I'LL we've 12345 3.14 <|endoftext|>  <|endoftext|>x <s> </s> <unk> <0x41> ▁marked▁ ",
    "same line\nsame line\n\n\n \n \nsame line\r\nsame line",
    "x" * 3000 + " " * 70 + "y",
]
# Names that collide with the operators' output or internal columns.
CONFLICTING_COLUMNS = (
    "a",
    "bands",
    "bucket",
    "count",
    "digest",
    "group",
    "host",
    "ids",
    "item",
    "kept",
    "key",
    "n_tokens",
    "n_words",
    "node",
    "rare",
    "row",
    "rule",
    "score",
    "size",
    "spans",
    "term",
    "words",
    "_hash",
    "dotted.`name`",
)


def generate_text(seed: float, num_words: int = 120) -> str:
    """Generate deterministic sentences of synthetic words from a seed."""
    rng = random.Random(str(seed))

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))

    return " ".join(
        generate_word() + rng.choice([""] * 12 + [",", "."]) for _ in range(num_words)
    ).capitalize()


def documents(spark, texts: list | dict, lang: str | None = "en") -> DataFrame:
    """Create a documents DataFrame from a list of texts (ids start at 0) or a dict of texts keyed by id."""
    return create_df(spark, make_document_rows(texts, lang), SCHEMAS["documents"])


def make_document_rows(texts: list | dict, lang: str | None = "en") -> list[tuple]:
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return [
        (doc_id, text, lang, "made up", None if text is None else len(text))
        for doc_id, text in id_text_pairs
    ]


def make_edge_case_rows(long_text_words: int = 400_000) -> list[tuple]:
    """Return rows for the edge-case texts, a multi-megabyte text, three copies of one row, and rows with null ids."""
    rows = make_document_rows(
        [*EDGE_CASE_TEXTS, generate_text(-1, long_text_words), generate_text(-2)]
    )
    return [
        *rows,
        rows[-1],
        rows[-1],
        (None, generate_text(-3), None, None, None),
        (None,) * 5,
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("other").alias(name) for name in CONFLICTING_COLUMNS))


def create_edge_case_documents_df(spark, rows: list[tuple]) -> DataFrame:
    return with_conflicting_columns(create_df(spark, rows, SCHEMAS["documents"]))


def write_corpus(corpus_dir: Path, **tables: list) -> str:
    """Write every corpus table as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def run_sql(
    corpus_dir: str, statement: str, **extra_tables
) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()
