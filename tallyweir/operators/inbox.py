"""Determine from paths alone which uploaded files are statements and which of those still need converting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tallyweir.functions.paths import (
    extract_bank,
    inbox_output_path,
    is_inbox_statement,
)
from tallyweir.operators.skew import lookup_join
from tallyweir.profiles import BankProfile, has_profile


def with_bank(files: DataFrame) -> DataFrame:
    """Add the ``bank`` extracted from each ``path``."""
    return files.withColumn("bank", extract_bank("path"))


def filter_statement_files(
    files: DataFrame, profiles: Sequence[BankProfile]
) -> DataFrame:
    """Return the statement files from banks that have a profile, adding ``bank`` and ``output_path``."""
    statements = with_bank(files).filter(
        is_inbox_statement("path") & has_profile(profiles)
    )
    return statements.withColumn("output_path", inbox_output_path("path"))


def with_in_table_flag(statements: DataFrame, converted: DataFrame | None) -> DataFrame:
    """Drop ``content`` and add ``in_table``, which is true if a converted file has the statement's ``output_path``."""
    if converted is None:
        return statements.drop("content").withColumn("in_table", lit(False))
    converted_paths = converted.select(
        col("path").alias("output_path"), lit(True).alias("in_table")
    )
    return (
        statements.drop("content")
        .join(converted_paths, "output_path", "left")
        .fillna({"in_table": False})
    )


def plan_conversion(
    files: DataFrame, converted: DataFrame, profiles: Sequence[BankProfile]
) -> DataFrame:
    """Return the ``action`` a conversion would take for each file: ``convert``, ``skip`` or ``ignore``."""
    is_supported_statement = is_inbox_statement("path") & has_profile(profiles)
    planned = with_bank(files).select(
        "path",
        when(is_supported_statement, col("bank")).alias("bank"),
        when(is_supported_statement, inbox_output_path("path")).alias("output_path"),
    )
    converted_paths = converted.select(
        col("path").alias("output_path"), lit("skip").alias("action")
    )
    action = when(col("bank").isNull(), "ignore").otherwise(
        coalesce("action", lit("convert"))
    )
    return lookup_join(planned, converted_paths, ["output_path"]).withColumn(
        "action", action
    )
