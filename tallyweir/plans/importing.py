"""Statement import pipeline: validate, deduplicate, categorize, stage and publish to the ledger.

Each run appends all its entries in a single commit and deduplicates against the current ledger.
Imports are therefore atomic and idempotent, and an interrupted run can be recovered by rerunning it.
"""

import dataclasses
import datetime
import enum
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    left,
    lit,
    row_number,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    to_json,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from tallyweir.functions.csv_text import IMPORT_COLUMNS
from tallyweir.functions.dates import ISO_FORMAT
from tallyweir.operators.accounts import resolve_accounts
from tallyweir.operators.date_formats import validate_with_date_formats
from tallyweir.operators.dedup import (
    DUPLICATE,
    NEW,
    REJECTED,
    validate_parsed_rows,
    validate_rows,
    label_rows,
)
from tallyweir.operators.frames import union_all
from tallyweir.operators.rules import Rulebook
from tallyweir.operators.skew import lookup_join
from tallyweir.plans import conversion
from tallyweir.plans.conversion import (
    FAILED,
    Conversion,
    ResultsFolder,
    find_statements,
    read_sheets,
)
from tallyweir.profiles import DEFAULT_PROFILE, BankProfile, has_profile
from tallyweir.session import run_concurrently
from tallyweir.sources.csv_documents import read_lines, with_missing_columns
from tallyweir.storage import folders
from tallyweir.storage.scratch import materialize, materialize_with_metrics
from tallyweir.storage.workspace import Workspace, problems

PENDING = "pending"
COMPLETE = "complete"
WITHDRAWN = "withdrawn"
MISSING_COLUMNS = "missing_columns"
UNKNOWN_ACCOUNT = "unknown_account"

_VALIDATED_COLUMNS = (
    "source",
    "row_idx",
    "account_id",
    "date",
    "signed_cents",
    "name",
    "reason",
    "raw",
)
_METRIC_COLUMNS = ("lines", "rejected", "duplicates", "new", "net_cents", "categorized")


class ImportMode(enum.Enum):
    """Whether an import is previewed, staged or published."""

    DRY_RUN = "previewed"
    STAGE = "staged"
    PUBLISH = "imported"


@dataclasses.dataclass(frozen=True)
class ImportRun:
    """Result of a run: labelled ``rows``, inserted entries (``booked``) and per-file outcomes (``statements``)."""

    rows: DataFrame
    booked: DataFrame
    statements: DataFrame | None = None


@dataclasses.dataclass(frozen=True)
class Importer:
    """Imports transactions into a workspace's ledger.

    A dry run changes nothing. Staging stores the labelled rows for review, and ``publish_staged`` appends them
    to the ledger later. Publishing stages and appends in one run. If ``rules`` is set, new rows are categorized.
    """

    workspace: Workspace
    mode: ImportMode = ImportMode.PUBLISH
    rules: Rulebook | None = None

    def import_rows(self, validated_df: DataFrame) -> ImportRun:
        """Import the output of ``validate_import_rows``. Imports are independent of each other until published."""
        return self._run(validated_df, in_order=self.mode is ImportMode.PUBLISH)

    def import_by_date_format(
        self,
        import_rows: DataFrame,
        formats: Sequence[str] = (ISO_FORMAT,),
        overrides: Mapping[int, str] | None = None,
    ) -> ImportRun:
        """Validate and import raw rows, using each import's date format in ``overrides`` or the best of ``formats``.

        The selected formats are saved to the workspace's ``date_formats`` and added to the rows as ``date_format``.
        """
        validated_df, selected_formats = validate_with_date_formats(
            import_rows, formats, overrides
        )
        if self.mode is not ImportMode.DRY_RUN:
            self.workspace.date_formats.upsert(selected_formats)
        run = self.import_rows(validated_df)
        return dataclasses.replace(
            run, rows=lookup_join(run.rows, selected_formats, ["import_id"])
        )

    def publish_staged(self, import_ids: Sequence[int] | None = None) -> ImportRun:
        """Publish all pending imports, or only ``import_ids``, deduplicating against the current ledger."""
        pending_ids = (
            self.workspace.imports.read()
            .filter(col("status") == PENDING)
            .select("import_id")
        )
        staged_df = self.workspace.staging.read()
        if import_ids is not None:
            staged_df = staged_df.filter(col("import_id").isin(list(import_ids)))
        rows = lookup_join(staged_df, pending_ids, ["import_id"], "left_semi").drop(
            "status"
        )
        return dataclasses.replace(self, mode=ImportMode.PUBLISH)._run(
            rows, in_order=True
        )

    def import_documents(
        self, documents: DataFrame, accounts: DataFrame, date_format: str = ISO_FORMAT
    ) -> ImportRun:
        """Import converted CSV files (``path``, ``account_name`` and ``content``) in path order."""
        documents = documents.select(
            col("path").alias("source"), "account_name", "content"
        )
        statements = _validate_statements(
            with_missing_columns(documents).drop("content"), accounts
        )
        return self._import_lines(statements, read_lines(documents), date_format)

    def import_sheets(
        self,
        statements: DataFrame,
        rows: DataFrame,
        profiles: Sequence[BankProfile],
        accounts: DataFrame,
        *,
        redelivered: bool = True,
    ) -> ImportRun:
        """Import statements (``source_file``, ``bank`` and ``account_name``) from their sheet rows, in name order."""
        supported_df = statements.filter(has_profile(profiles)).select(
            "source_file", "bank", "account_name"
        )
        metadata_cols = {
            "source": col("source_file"),
            "missing_columns": array().cast("array<string>"),
        }
        statements = _validate_statements(
            supported_df.withColumns(metadata_cols), accounts
        )
        lines, header_errors = read_sheets(
            statements.filter("refusal is null"),
            rows,
            profiles,
            redelivered=redelivered,
        )
        validated_df = validate_parsed_rows(
            lines.withColumnRenamed("source_file", "source")
        )
        return self._import_statements(statements, validated_df, header_errors)

    def import_workbooks(
        self,
        statements: DataFrame,
        profiles: Sequence[BankProfile],
        accounts: DataFrame,
        results: ResultsFolder,
        converted_df: DataFrame | None = None,
    ) -> ImportRun:
        """Convert Excel statements and import their lines.

        A CSV file that already exists in the results folder or in ``converted_df`` is reused as is,
        since it may have been corrected manually.
        """
        batch = conversion.convert_pending(
            statements, profiles, results, self.workspace, converted_df
        )
        steps = [
            lambda: self._import_conversion(batch, results, converted_df, accounts)
        ]
        if self.mode is not ImportMode.DRY_RUN:
            steps.append(lambda: conversion.finish_conversion(batch, self.workspace))
        return run_concurrently(self.workspace.spark, *steps)[0]

    def import_folder(
        self,
        source: str,
        results_folder: str,
        account_name: str,
        accounts: DataFrame,
        *,
        password: str | None = None,
        profile: BankProfile = DEFAULT_PROFILE,
    ) -> ImportRun:
        """Convert a folder of statements, or a single file, and import them into the given account."""
        spark = self.workspace.spark
        profile = profile.with_password(password)
        statements = find_statements(spark, source, profile).withColumn(
            "account_name", lit(account_name)
        )
        results = ResultsFolder(folders.qualify_path(spark, results_folder), flat=True)
        return self.import_workbooks(statements, [profile], accounts, results)

    def _import_conversion(
        self,
        batch: Conversion,
        results: ResultsFolder,
        converted_df: DataFrame | None,
        accounts: DataFrame,
    ) -> ImportRun:
        """Import new statements from their already parsed lines, reading only pre-existing CSV files."""
        outcomes = materialize(batch.outcomes).withColumnRenamed("path", "source")
        counts = batch.counts
        usable_df = outcomes.filter(col("status") != FAILED).select(
            "source", "account_name", "output_path"
        )

        # Each window partition is one worksheet, so its size is bounded by the file format's row limit.
        line_no = (
            row_number()
            .over(Window.partitionBy("source_file").orderBy("row_idx"))
            .cast("long")
        )
        lines = batch.lines.select(
            col("source_file").alias("source"),
            line_no.alias("line_no"),
            *IMPORT_COLUMNS,
        )
        statements = usable_df.withColumn(
            "missing_columns", array().cast("array<string>")
        )
        existing_dfs = (
            [results.read(outcomes.filter("in_folder").select("output_path"))]
            if counts["in_folder"]
            else []
        )
        if counts["in_table"]:
            existing_dfs.append(
                conversion.read_converted_documents(
                    converted_df, outcomes.filter("in_table"), counts["in_table"]
                )
            )
        if existing_dfs:
            statements = lookup_join(
                usable_df,
                with_missing_columns(union_all(existing_dfs)).drop("content"),
                ["output_path"],
            )
            existing_lines = lookup_join(
                read_lines(union_all(existing_dfs)), usable_df, ["output_path"], "inner"
            )
            lines = lines.union(existing_lines.select(lines.columns))

        run = self._import_lines(_validate_statements(statements, accounts), lines)
        failed_df = outcomes.filter(col("status") == FAILED).select("source", "status")
        return dataclasses.replace(
            run,
            statements=run.statements.unionByName(failed_df, allowMissingColumns=True),
        )

    def _import_lines(
        self, statements: DataFrame, lines: DataFrame, date_format: str = ISO_FORMAT
    ) -> ImportRun:
        """Import the text lines of valid statements. Accounts are joined to lines to avoid shuffling documents."""
        lines = lines.select("source", col("line_no").alias("row_idx"), *IMPORT_COLUMNS)
        valid_statements = statements.filter("refusal is null").select(
            "source", "account_id"
        )
        return self._import_statements(
            statements,
            validate_rows(
                lookup_join(lines, valid_statements, ["source"], "inner"), date_format
            ),
        )

    def _import_statements(
        self, statements: DataFrame, validated_df: DataFrame, *error_dfs: DataFrame
    ) -> ImportRun:
        """Import each valid statement's rows as a separate import, and report the outcome of every statement."""
        run = self._run(
            validated_df.select(_import_id().alias("import_id"), *_VALIDATED_COLUMNS),
            in_order=True,
        )
        status = coalesce(
            "refusal", when(col("new") > 0, self.mode.value), lit("nothing_new")
        )
        outcomes = statements.join(
            _compute_source_metrics(run.rows), "source", "left"
        ).select(
            "source",
            "account_id",
            status.alias("status"),
            *(zeroifnull(name).alias(name) for name in _METRIC_COLUMNS),
            coalesce("missing_categories", array()).alias("missing_categories"),
        )
        if self.mode is not ImportMode.DRY_RUN:
            outcomes, _ = run_concurrently(
                self.workspace.spark,
                lambda: self.workspace.write_report("import", outcomes),
                lambda: self.workspace.quarantine(
                    _describe_rejected_statements(statements),
                    _describe_rejected_rows(run.rows),
                    *error_dfs,
                ),
            )
        return dataclasses.replace(run, statements=outcomes)

    def _run(self, validated_df: DataFrame, *, in_order: bool) -> ImportRun:
        workspace = self.workspace
        ledger = self.workspace.ledger
        validated_df, id_range = materialize_with_metrics(
            exclude_withdrawn(validated_df, workspace),
            lowest=F.min("import_id"),
            highest=F.max("import_id"),
        )
        rows = with_categories(
            label_rows(validated_df, ledger.around(validated_df), in_order=in_order),
            self.rules,
        )
        rows = (
            materialize(rows)
            if self.mode is ImportMode.DRY_RUN
            else workspace.staging.stage(rows)
        )
        entries = to_ledger_entries(rows.filter(col("status") == NEW), ledger.edition())
        if self.mode is ImportMode.DRY_RUN:
            return ImportRun(rows, entries.limit(0))
        if self.mode is ImportMode.STAGE:
            # Don't create an import record for a statement file with no new rows.
            workspace.imports.upsert(
                build_pending_imports(
                    rows.filter(isnull("source") | (col("status") == NEW))
                )
            )
            return ImportRun(rows, entries.limit(0))
        inserted_df = ledger.append(entries)
        entries_in_range = ledger.read().filter(
            col("import_id").between(lit(id_range["lowest"]), lit(id_range["highest"]))
        )
        workspace.imports.upsert(
            _build_published_imports(rows, entries_in_range, workspace)
        )
        return ImportRun(rows, inserted_df)


def with_categories(labelled_df: DataFrame, rules: Rulebook | None) -> DataFrame:
    """Add ``category`` and ``category_id`` columns. Without rules, any values from staging are preserved."""
    if rules is not None:
        base_df = labelled_df.drop("category", "category_id")
        category_cols = (
            col("rule_category").alias("category"),
            col("rule_category_id").alias("category_id"),
        )
        return rules.classify(base_df).select(*base_df.columns, *category_cols)
    missing_cols = [
        name for name in ("category", "category_id") if name not in labelled_df.columns
    ]
    return labelled_df.withColumns(
        dict.fromkeys(missing_cols, lit(None).cast("string"))
    )


def build_pending_imports(rows: DataFrame) -> DataFrame:
    """Build a pending import record for each import in ``rows``."""
    imports = rows.select("import_id", "source").distinct()
    return imports.withColumns(
        {"status": lit(PENDING), "created": lit(None).cast("long")}
    )


def exclude_withdrawn(rows: DataFrame, workspace: Workspace) -> DataFrame:
    """Filter out rows that belong to withdrawn imports."""
    if not workspace.imports.live_commits():
        return rows
    withdrawn_ids = (
        workspace.imports.read().filter(col("status") == WITHDRAWN).select("import_id")
    )
    return lookup_join(rows, withdrawn_ids, ["import_id"], "left_anti")


def _build_published_imports(
    rows: DataFrame, entries: DataFrame, workspace: Workspace
) -> DataFrame:
    """Build records for published imports. ``created`` is counted from the ledger, so it stays correct on retry.

    A statement file with no ledger entries gets no import record, unless one already exists and must be finalized.
    """
    imports = rows.groupBy("import_id", "source").agg(
        bool_or(col("status") != REJECTED).alias("valid")
    )
    import_counts = imports.join(
        entries.groupBy("import_id").count(), "import_id", "left"
    )
    should_record = expr("source is null or count > 0")
    if workspace.imports.live_commits():
        import_counts = import_counts.join(
            workspace.imports.read().select("import_id", "status"), "import_id", "left"
        )
        should_record |= isnotnull("status")
    return import_counts.filter(should_record).select(
        "import_id",
        "source",
        when(col("valid"), COMPLETE).otherwise(FAILED).alias("status"),
        zeroifnull("count").alias("created"),
    )


def _validate_statements(statements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add each statement's ``account_id`` and, if it can't be imported, the rejection reason as ``refusal``."""
    reason = when(size("missing_columns") > 0, MISSING_COLUMNS).when(
        isnull("account_id"), UNKNOWN_ACCOUNT
    )
    return materialize(
        resolve_accounts(statements, accounts).withColumn("refusal", reason)
    )


def _import_id() -> Column:
    """Return a deterministic import id for a statement file, well above the range of sequential ids."""
    return shiftrightunsigned(xxhash64("source", "account_id"), 2).bitwiseOR(1 << 62)


def to_ledger_entries(new_rows: DataFrame, ledger_version: int) -> DataFrame:
    """Convert new rows to ledger entries.

    Each id is a hash of the row and its origin, so it is stable across retries. The hash also includes the ledger
    version: if an entry is edited so that it no longer matches its row and the row is reimported, the ids differ.
    """
    id_fields = struct(
        "import_id",
        "source",
        "row_idx",
        "account_id",
        unix_date("date"),
        "signed_cents",
        "name",
    )
    digest = sha2(concat(lit(ledger_version).cast("string"), to_json(id_fields)), 256)
    now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    return new_rows.select(
        concat(lit("tx_"), left(digest, lit(32))).alias("id"),
        "account_id",
        "date",
        "name",
        col("signed_cents").alias("signed_amount_cents"),
        F.abs("signed_cents").alias("amount_cents"),
        "category_id",
        "import_id",
        lit(now.isoformat()).cast("timestamp_ntz").alias("created_at"),
        "source",
        "row_idx",
        "category",
    )


def _compute_source_metrics(rows: DataFrame) -> DataFrame:
    is_new = col("status") == NEW
    missing_category = when(is_new & isnull("category_id"), col("category"))
    return rows.groupBy("source").agg(
        count("*").alias("lines"),
        count_if(col("status") == REJECTED).alias("rejected"),
        count_if(col("status") == DUPLICATE).alias("duplicates"),
        count_if(is_new).alias("new"),
        F.sum(when(is_new, col("signed_cents"))).alias("net_cents"),
        count_if(is_new & isnotnull("category_id")).alias("categorized"),
        sort_array(collect_set(missing_category)).alias("missing_categories"),
    )


def _describe_rejected_statements(statements: DataFrame) -> DataFrame:
    has_missing_columns = col("refusal") == MISSING_COLUMNS
    detail = when(has_missing_columns, array_join("missing_columns", ", ")).otherwise(
        col("account_name")
    )
    return problems(
        statements.filter("refusal is not null"),
        "statement",
        "source",
        col("refusal"),
        detail,
    )


def _describe_rejected_rows(rows: DataFrame) -> DataFrame:
    rejected_df = rows.filter(col("status") == REJECTED)
    return problems(
        rejected_df, "row", "source", col("reason"), to_json("raw"), col("row_idx")
    )
