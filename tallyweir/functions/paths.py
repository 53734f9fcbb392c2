"""Path conventions for statements and their converted files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    get,
    left,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    right,
    rlike,
    split,
    substring_index,
    transform,
    when,
)

# A statement is an .xlsx file that is not hidden.
_STATEMENT_NAME = r"[^/.][^/]*\.xlsx\z"
_SAFE_PATH_PATTERN = r"\A(?:[^/.\x00][^/\x00]*+/?+)++(?<!/)\z"
_MAX_NAME_BYTES = 255


def extract_bank(path: Column | str) -> Column:
    """Extract the bank from the second segment of an inbox path."""
    return get(split(path, "/"), 1)


def is_statement_name(path: Column | str) -> Column:
    """Return whether the path's last segment is a statement file name."""
    return rlike(path, lit(r"(?:\A|/)" + _STATEMENT_NAME))


def is_inbox_statement(path: Column | str) -> Column:
    """Return whether the path matches ``inbox/<bank>/<stem>.xlsx``."""
    return rlike(path, lit(r"\Ainbox/[^/]+/" + _STATEMENT_NAME))


def output_name(path: Column | str) -> Column:
    """Return the file name with its last extension replaced by ``_converted.csv``."""
    stem = regexp_replace(substring_index(path, "/", -1), r"(?<!\A)\.[^.]*\z", "")
    return concat(stem, lit("_converted.csv"))


def inbox_output_path(path: Column | str) -> Column:
    """Return the output path for an inbox statement: ``results/<bank>/<stem>_converted.csv``."""
    return concat_ws("/", lit("results"), extract_bank(path), output_name(path))


def archive_output_path(source_file: Column) -> Column:
    """Return the output path for an archived statement, preserving its directories to avoid name collisions."""
    relative_path = when(
        source_file.endswith(".xlsx"),
        regexp_replace(source_file, r"\.xlsx\z", "_converted.csv"),
    ).otherwise(concat(source_file, lit(".converted.csv")))
    return concat(lit("results/"), relative_path)


def sanitize_path(path_col: str) -> Column:
    """Return a file's physical storage path, rewriting only segments that are not valid file names.

    A segment is invalid if it is empty, is too long, contains a NUL, or allows path traversal. It is replaced by
    its prefix, a hash of the full segment, and its suffix (such as ``_converted.csv``).
    """

    def sanitize_segment(segment: Column) -> Column:
        is_invalid = (
            segment.isin("", ".", "..")
            | segment.contains("\0")
            | (octet_length(segment) > _MAX_NAME_BYTES)
        )
        hashed_name = concat(
            left(segment, lit(40)), lit("~"), md5(segment), right(segment, lit(14))
        )
        return when(is_invalid, replace(hashed_name, lit("\0"))).otherwise(segment)

    is_safe = (octet_length(path_col) <= _MAX_NAME_BYTES) & rlike(
        path_col, lit(_SAFE_PATH_PATTERN)
    )
    return when(is_safe, col(path_col)).otherwise(
        array_join(transform(split(path_col, "/"), sanitize_segment), "/")
    )
