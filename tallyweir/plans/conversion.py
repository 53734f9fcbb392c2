"""Convert statements to the standard eight-column CSV format and to a typed transactions table."""

import dataclasses
import logging
import posixpath
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallyweir.functions.csv_text import (
    STANDARD_COLUMNS,
    STANDARD_HEADER,
    format_csv_line,
)
from tallyweir.functions.paths import (
    archive_output_path,
    inbox_output_path,
    is_statement_name,
    output_name,
)
from tallyweir.functions.text import name_key
from tallyweir.operators.dedup import validate_parsed_rows, validate_rows
from tallyweir.operators.frames import create_small_df, spread
from tallyweir.operators.inbox import filter_statement_files, with_in_table_flag
from tallyweir.operators.pruning import prefilter_by_paths
from tallyweir.operators.sheets import (
    to_transactions,
    find_headers,
    build_standard_lines,
)
from tallyweir.operators.skew import group_rows, lookup_join
from tallyweir.profiles import (
    DEFAULT_PROFILE,
    RECORDS_LAYOUT,
    BankProfile,
    has_profile,
    filter_by_layout,
)
from tallyweir.sources.csv_documents import read_lines
from tallyweir.sources.files import file_exists, list_files, resolve_location, with_text
from tallyweir.sources.workbooks import open_selected_workbooks, unopened
from tallyweir.storage import folders
from tallyweir.storage.named_files import concat_ordered, write_files
from tallyweir.storage.scratch import materialize, materialize_with_metrics
from tallyweir.storage.tables import StoredTable
from tallyweir.storage.workspace import Workspace, problems

log = logging.getLogger(__name__)

CONVERTED = "converted"
SKIPPED = "skipped"
FAILED = "failed"


@dataclasses.dataclass(frozen=True)
class ResultsFolder:
    """Output folder for converted statements: ``results/<bank>/`` under ``root``, or ``root`` itself if ``flat``."""

    root: str
    flat: bool = False

    def output_path(self, path: Column | str) -> Column:
        """Return the path of a statement's CSV file, relative to ``root``."""
        return output_name(path) if self.flat else inbox_output_path(path)

    def read(self, statements: DataFrame) -> DataFrame:
        """Add a ``content`` column with the text of the CSV file at each statement's ``output_path``."""
        return with_text(statements, self.root, "output_path")

    def lines(self, statements: DataFrame) -> DataFrame:
        """Read the lines of the statements' CSV files."""
        return read_lines(self.read(statements))


class Conversion(NamedTuple):
    """The result of a conversion that has not been written yet.

    ``outcomes`` holds each statement's ``status``, whether its CSV file already exists (``in_table`` or
    ``in_folder``), and the file's resolved ``location``. ``lines`` holds the lines of the new files, and ``counts``
    the number of statements ``in_table``, ``in_folder`` and ``pending``. ``store`` writes the quarantine records
    and the CSV files.
    """

    outcomes: DataFrame
    lines: DataFrame
    counts: dict[str, int]
    store: Callable[[], None]


def read_sheets(
    statements: DataFrame,
    rows: DataFrame,
    profiles: Sequence[BankProfile],
    *,
    redelivered: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Return the standard lines parsed from sheet rows, and quarantine records for statements without a header."""
    headers = materialize(find_headers(statements, rows, profiles))
    headerless = headers.filter(
        ~col("found") & has_profile(filter_by_layout(profiles, RECORDS_LAYOUT))
    )
    header_problems = problems(
        headerless,
        "statement",
        "source_file",
        lit("no_header"),
        lit("row 0 was used for labels"),
    )
    return (
        build_standard_lines(headers, rows, profiles, redelivered=redelivered),
        header_problems,
    )


def convert_workbooks(
    statements: DataFrame,
    profiles: Sequence[BankProfile],
    results: ResultsFolder,
    workspace: Workspace,
    converted: DataFrame | None = None,
) -> DataFrame:
    """Write one CSV file per statement, then report and return each ``status``: converted, skipped or failed.

    A statement is skipped without being opened if its output exists in the results folder or matches a ``path``
    in ``converted``. Files only get their final name once fully written, so an interrupted run can be resumed by
    rerunning it. The report then covers both runs.
    """
    return finish_conversion(
        convert_pending(statements, profiles, results, workspace, converted), workspace
    )


def convert_pending(
    statements: DataFrame,
    profiles: Sequence[BankProfile],
    results: ResultsFolder,
    workspace: Workspace,
    converted: DataFrame | None = None,
) -> Conversion:
    """Open and parse the statements that have no CSV file yet. No output is written until ``store`` is called."""
    statements = statements.withColumn("output_path", results.output_path("path"))
    is_pending = ~col("in_table") & ~col("in_folder")
    planned, counts = materialize_with_metrics(
        with_in_table_flag(statements, converted).withColumn(
            "in_folder", ~col("in_table") & file_exists(results.root, "output_path")
        ),
        in_table=count_if("in_table"),
        in_folder=count_if("in_folder"),
        pending=count_if(is_pending),
    )
    workbooks = open_selected_workbooks(
        statements, planned.filter(is_pending), counts["pending"], profiles
    )
    lines, header_problems = read_sheets(
        workbooks.statements, workbooks.rows, profiles, redelivered=False
    )
    lines = materialize(lines.select("source_file", "row_idx", *STANDARD_COLUMNS))

    status = when(isnull("reason"), CONVERTED).otherwise(FAILED)
    attempted = workbooks.files.select("path", status.alias("status"), "reason")
    started_files = _started_files_table(workspace)
    if started_files.live_commits():
        resumed = planned.filter("in_folder").join(
            started_files.read(), "output_path", "left_semi"
        )
        attempted = attempted.union(resumed.select("path", lit(CONVERTED), lit(None)))

    def store() -> None:
        # Write the CSV files last: a restart skips any statement whose file exists, so all other state must be saved first.
        workspace.quarantine(unopened(workbooks.files), header_problems)
        output_paths = started_files.append(workbooks.statements.select("output_path"))
        _write_statements(
            output_paths,
            _render_csv_lines(lines, results.output_path("source_file")),
            results.root,
        )

    outcomes = planned.join(attempted, "path", "left").fillna({"status": SKIPPED})
    has_file = col("in_folder") | (col("status") == CONVERTED)
    with_location = outcomes.withColumn(
        "location", when(has_file, resolve_location(results.root, "output_path"))
    )
    return Conversion(with_location, lines, counts, store)


def finish_conversion(conversion: Conversion, workspace: Workspace) -> DataFrame:
    """Store a conversion, write the reports that mark the run as complete, and return the stored outcomes."""
    conversion.store()
    outcomes = workspace.write_report("conversion", conversion.outcomes)
    workspace.write_report("conversion_summary", summarize_conversion(outcomes))
    return outcomes


def read_converted_documents(
    converted: DataFrame, statements: DataFrame, statement_count: int
) -> DataFrame:
    """Return the ``output_path`` and ``content`` of the stored CSV files for ``statement_count`` statements.

    The filter is approximate, so the result may also include other files.
    """
    candidates, _ = prefilter_by_paths(
        converted.select("path", "content"),
        statements.select("output_path"),
        statement_count,
    )
    return spread(candidates, converted).toDF("output_path", "content")


def summarize_conversion(outcomes: DataFrame) -> DataFrame:
    """Count the converted, skipped and failed files per bank."""
    counts = (
        count_if(col("status") == status).alias(status)
        for status in (CONVERTED, SKIPPED, FAILED)
    )
    return outcomes.groupBy("bank").agg(*counts)


def find_statements(
    spark: SparkSession, source: str, profile: BankProfile
) -> DataFrame:
    """List one bank's statements: ``source`` itself if it is a file, otherwise the .xlsx files directly in it."""
    if folders.is_file(spark, source):
        location = folders.qualify_path(spark, source)
        file_row = {"path": posixpath.basename(location), "location": location}
        files = create_small_df(spark, [file_row], "path string, location string")
    else:
        files = list_files(spark, source).filter(is_statement_name("path"))
    return files.withColumn("bank", lit(profile.bank))


def convert_folder(
    spark: SparkSession,
    source: str,
    results_folder: str,
    *,
    password: str | None = None,
    profile: BankProfile = DEFAULT_PROFILE,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Convert a folder of one bank's statements, or a single file, to ``<stem>_converted.csv`` files.

    An empty or missing folder returns no rows. ``password`` overrides the profile's password.
    """
    profile = profile.with_password(password)
    results = ResultsFolder(folders.qualify_path(spark, results_folder), flat=True)
    workspace = workspace or Workspace.fresh(spark, "convert")
    return convert_workbooks(
        find_statements(spark, source, profile), [profile], results, workspace
    )


def convert_inboxes(
    root: str, profiles: Sequence[BankProfile], workspace: Workspace
) -> DataFrame:
    """Convert the statements of several banks from ``inbox/<bank>/`` to ``results/<bank>/`` under ``root``."""
    files = list_files(
        workspace.spark, root, [f"inbox/{profile.bank}" for profile in profiles]
    )
    results = ResultsFolder(folders.qualify_path(workspace.spark, root))
    return convert_workbooks(
        filter_statement_files(files, profiles), profiles, results, workspace
    )


def compare_with_converted(
    statements: DataFrame, profiles: Sequence[BankProfile], converted: DataFrame
) -> DataFrame:
    """Compare each statement that conversion would skip with its existing CSV file.

    Statements are skipped by name, so a stale file from an earlier, shorter download can mask a newer statement.
    ``missing`` counts the importable transactions found only in the workbook, and ``surplus`` those only in the CSV.
    """
    skipped, metrics = materialize_with_metrics(
        with_in_table_flag(statements, converted).filter("in_table"), count=count("*")
    )
    workbooks = open_selected_workbooks(statements, skipped, metrics["count"], profiles)
    headers = find_headers(workbooks.statements, workbooks.rows, profiles)
    workbook_rows = validate_parsed_rows(
        build_standard_lines(headers, workbooks.rows, profiles, redelivered=False)
    )
    existing_lines = validate_rows(
        read_lines(read_converted_documents(converted, skipped, metrics["count"]))
    )
    csv_rows = lookup_join(
        existing_lines,
        workbooks.statements.select("source_file", "output_path"),
        ["output_path"],
        "inner",
    )

    def select_weighted_rows(rows: DataFrame, weight: int) -> DataFrame:
        transaction_key = (
            "source_file",
            "date",
            "signed_cents",
            name_key("name").alias("name"),
        )
        return rows.filter("reason is null").select(
            *transaction_key, lit(weight).alias("excess")
        )

    differences = (
        select_weighted_rows(workbook_rows, 1)
        .union(select_weighted_rows(csv_rows, -1))
        .groupBy(col("source_file").alias("path"), "date", "signed_cents", "name")
        .agg(F.sum("excess").alias("excess"))
        .groupBy("path")
        .agg(
            expr("sum(greatest(excess, 0)) as missing"),
            expr("sum(greatest(-excess, 0)) as surplus"),
        )
    )
    status = (
        when(isnotnull("reason"), "unopened")
        .when(col("surplus") > 0, "edited")
        .when(col("missing") > 0, "incomplete")
        .otherwise("current")
    )
    comparison = workbooks.files.join(differences, "path", "left").fillna(
        0, ["missing", "surplus"]
    )
    return comparison.select(
        "path", "output_path", status.alias("status"), "missing", "surplus"
    )


def convert_archive(
    statements: DataFrame,
    rows: DataFrame,
    profiles: Sequence[BankProfile],
    workspace: Workspace,
) -> DataFrame:
    """Write one CSV file per archived statement to the workspace's ``results`` folder, and return the lines."""
    lines, header_problems = read_sheets(statements, rows, profiles)
    workspace.quarantine(header_problems)
    lines = materialize(lines.select("source_file", "row_idx", *STANDARD_COLUMNS))
    output_path = archive_output_path(col("source_file"))
    block_size = group_rows(lines.sparkSession)
    csv_lines = _render_csv_lines(lines, output_path)
    # Archived statements can be arbitrarily long, so lines after the first block are sorted and concatenated in parallel.
    block_start = floor(col("position") / block_size) * block_size
    blocks = (
        csv_lines.filter(col("position") >= block_size)
        .groupBy("path", block_start)
        .agg(concat_ordered("position", col("text")))
    )
    output_paths = statements.filter(has_profile(profiles)).select(output_path)
    _write_statements(
        output_paths,
        csv_lines.filter(col("position") < block_size).union(blocks),
        workspace.root,
    )
    return lines


def build_transactions(
    statements: DataFrame,
    rows: DataFrame,
    profiles: Sequence[BankProfile],
    workspace: Workspace,
) -> DataFrame:
    """Overwrite the workspace's typed transactions table with the archived statements of all banks."""
    lines, header_problems = read_sheets(statements, rows, profiles)
    workspace.quarantine(header_problems)
    return workspace.transactions.replace(to_transactions(lines))


def _started_files_table(workspace: Workspace) -> StoredTable:
    """Return the table that tracks the output files started since the last conversion report."""
    report_commits = workspace.table("reports/conversion_summary").live_commits()
    return workspace.table(
        f"conversions/after-{int(report_commits[-1].number) if report_commits else 0}",
        "output_path string",
    )


def _render_csv_lines(lines: DataFrame, output_path: Column) -> DataFrame:
    return lines.select(
        output_path, "row_idx", format_csv_line(*map(col, STANDARD_COLUMNS))
    ).toDF("path", "position", "text")


def _write_statements(output_paths: DataFrame, chunks: DataFrame, root: str) -> None:
    """Write a CSV header to each output path, followed by that file's text chunks, if any."""
    headers = output_paths.select("*", lit(None), lit(",".join(STANDARD_HEADER) + "\n"))
    log.info(
        "wrote %d CSV file(s) below %s", write_files(chunks.union(headers), root), root
    )
