"""Jobs that reconcile submitted imports with the ledger and with each other."""

from pyspark.sql import DataFrame, SparkSession

from tallyweir.functions.money import entry_abs_cents
from tallyweir.operators import import_audits, key_filter, near_matches, spans, ticking
from tallyweir.operators.dedup import importable
from tallyweir.queries.imports import build_labelled_rows
from tallyweir.sources.tables import InputTables
from tallyweir.storage.workspace import Workspace


def import_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each import's valid, invalid, new, duplicate and created counts, date range and status."""
    tables = InputTables(spark, sf_dir)
    return import_audits.summarize_imports(
        build_labelled_rows(tables), tables["ledger_entries"]
    )


def latest_import_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw rows of each account's most recent import."""
    return import_audits.get_latest_import_rows(
        InputTables(spark, sf_dir)["import_rows"]
    )


def ledger_window_fetch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ledger entries needed for deduplication: those in the date range of an import for their account."""
    tables = InputTables(spark, sf_dir)
    entries_df = tables["ledger_entries"].select(
        "id", "account_id", "date", "name", entry_abs_cents().alias("cents")
    )
    return spans.find_entries_covered_by_spans(
        entries_df, spans.compute_import_spans(_get_importable_rows(tables))
    )


def coverage_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps of four weeks or more in an account's import coverage, which suggest a missing statement."""
    return spans.coverage_gaps(
        spans.compute_import_spans(_get_importable_rows(InputTables(spark, sf_dir)))
    )


def import_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of imports that share transactions, such as retries and overlapping statements."""
    return import_audits.find_import_overlaps(
        _get_importable_rows(InputTables(spark, sf_dir))
    )


def overlapping_import_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group imports that overlap directly or transitively and must therefore be withdrawn together."""
    return import_audits.group_overlapping_imports(
        _get_importable_rows(InputTables(spark, sf_dir))
    )


def import_ledger_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find transactions whose counts differ between the ledger and the statements."""
    tables = InputTables(spark, sf_dir)
    return import_audits.reconcile(
        importable(tables["import_rows"]), tables["ledger_entries"]
    )


def suppressed_refunds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find rows skipped only because deduplication ignores the amount's sign, such as same-day refunds."""
    tables = InputTables(spark, sf_dir)
    return import_audits.find_suppressed_refunds(
        _get_importable_rows(tables), tables["ledger_entries"]
    )


def misfiled_imports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find imports that were probably submitted for the wrong account, along with the likely correct account."""
    tables = InputTables(spark, sf_dir)
    return import_audits.misfiled_imports(
        _get_importable_rows(tables), tables["ledger_entries"]
    )


def near_duplicate_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find new rows that likely duplicate a manual ledger entry with a typo or a date that is a few days off."""
    tables = InputTables(spark, sf_dir)
    return near_matches.near_duplicate_rows(
        _get_importable_rows(tables), tables["ledger_entries"]
    )


def one_to_one_matching(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each statement row to at most one ledger entry, with a date tolerance of three days."""
    tables = InputTables(spark, sf_dir)
    return ticking.match_one_to_one(
        importable(tables["import_rows"]), tables["ledger_entries"]
    )


def approx_duplicate_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store a Bloom filter of the ledger's keys, and flag possible duplicates using only that filter."""
    tables = InputTables(spark, sf_dir)
    bloom_table = Workspace.fresh(spark, "approx_duplicate_screen").table(
        "key_filter", key_filter.BLOOM_FILTER_SCHEMA
    )
    bloom_table.replace(key_filter.build_bloom_filter(tables["ledger_entries"]))
    flagged_df = key_filter.flag_possible_duplicates(
        _get_importable_rows(tables), bloom_table.read()
    )
    return flagged_df.select("import_id", "row_idx", "maybe_duplicate").distinct()


def _get_importable_rows(tables: InputTables) -> DataFrame:
    """Return importable rows without deduplicating redeliveries, for operators that tolerate them."""
    return importable(tables["import_rows"], each_once=False)
