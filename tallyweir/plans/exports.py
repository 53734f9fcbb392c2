"""CSV exports: import documents for a ledger service, and the ledger in the standard format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    format_string,
    isnull,
    lit,
    max_by,
    url_encode,
    when,
    zeroifnull,
)

from tallyweir.functions.csv_text import (
    IMPORT_COLUMNS,
    STANDARD_COLUMNS,
    STANDARD_HEADER,
    format_csv_line,
)
from tallyweir.functions.money import cents_to_amount
from tallyweir.functions.text import is_non_empty, null_to_empty
from tallyweir.operators.cashflow import filter_cash_movements
from tallyweir.operators.dedup import NEW
from tallyweir.operators.skew import group_rows, lookup_join
from tallyweir.storage import folders
from tallyweir.storage.named_files import concat_ordered, write_files
from tallyweir.storage.scratch import materialize
from tallyweir.storage.workspace import problems

_IMPORT_HEADER = ",".join(IMPORT_COLUMNS) + "\r\n"

# Override Spark's CSV defaults, which escape with a backslash or NUL, trim values, and quote empty strings.
_RFC_4180_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
# Cap the file size, because CSV files with quoted line breaks are not splittable on read.
_LINES_PER_FILE = 1_000_000


def export_imports(labelled_rows: DataFrame, folder: str) -> DataFrame:
    """Write each import's new rows as ``date,amount,name`` CSV to a new folder, and return the document parts.

    Each document is written to ``account_id=<account>/import_id=<import>/import.csv``. Its parts, each covering a
    range of ``row_idx``, are rendered in parallel, so the single task that writes the file only appends them.
    """
    spark = labelled_rows.sparkSession
    if folders.list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    line = format_csv_line(
        col("date"), cents_to_amount(col("signed_cents")), col("name"), ending="\r\n"
    )
    part = floor(col("row_idx") / group_rows(spark)).alias("part")
    parts = materialize(
        labelled_rows.filter(col("status") == NEW)
        .groupBy("import_id", "account_id", part)
        .agg(
            count("*").alias("row_count"),
            concat_ordered("row_idx", line).alias("lines"),
        )
    )
    path = format_string(
        "account_id=%s/import_id=%d/import.csv", url_encode("account_id"), "import_id"
    )
    headers = parts.select(path).distinct().select("*", lit(None), lit(_IMPORT_HEADER))
    chunks = (
        parts.select(path, "part", "lines")
        .union(headers)
        .toDF("path", "position", "text")
    )
    write_files(chunks, folders.qualify_path(spark, folder))
    return parts


def assemble_documents(parts: DataFrame) -> DataFrame:
    """Concatenate each import's parts into one ``csv_text``. Values are limited to 2 GB; above that, use the parts."""
    return parts.groupBy("import_id", "account_id").agg(
        F.sum("row_count").alias("row_count"),
        concat(lit(_IMPORT_HEADER), concat_ordered("part", col("lines"))).alias(
            "csv_text"
        ),
    )


def export_ledger(
    entries: DataFrame,
    accounts: DataFrame,
    categories: DataFrame,
    folder: str,
    currency: str = "IDR",
) -> DataFrame:
    """Write the ledger to a new folder in the standard format, and return problem records for excluded entries."""
    category_names = (
        categories.filter(is_non_empty("id"))
        .groupBy("id")
        .agg(max_by("name", "position"))
    )
    enriched = lookup_join(
        filter_cash_movements(entries),
        category_names.toDF("category_id", "category"),
        ["category_id"],
    )
    enriched = lookup_join(
        enriched,
        accounts.select("id", "name").toDF("account_id", "account"),
        ["account_id"],
    )
    export_rows = enriched.withColumns(
        {
            "amount": cents_to_amount(col("signed_amount_cents")),
            "currency": lit(currency),
            "tags": lit(""),
            "notes": lit(""),
        }
    )
    lines = export_rows.select(*STANDARD_COLUMNS).toDF(*STANDARD_HEADER)
    lines.write.options(**_RFC_4180_OPTIONS, maxRecordsPerFile=_LINES_PER_FILE).csv(
        folder
    )

    reason = when(isnull("date"), "no_date").when(
        zeroifnull("signed_amount_cents") == 0, "no_amount"
    )
    return problems(entries.filter(reason.isNotNull()), "entry", "id", reason)


def read_ledger_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``export_ledger``, with ``amount`` as a decimal and all other columns as non-null strings."""
    schema = ", ".join(f"`{label}` string" for label in STANDARD_HEADER)
    lines = (
        spark.read.schema(schema)
        .options(**_RFC_4180_OPTIONS, multiLine="true")
        .csv(folder)
        .toDF(*STANDARD_COLUMNS)
    )
    filled = lines.select(
        *(null_to_empty(name).alias(name) for name in STANDARD_COLUMNS)
    )
    return filled.withColumn("amount", col("amount").try_cast("decimal(18,2)"))
