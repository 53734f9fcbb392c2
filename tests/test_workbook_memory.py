"""Workbook jobs limit Arrow batches to a few megabytes and keep peak memory low on large files."""

import contextlib
import tracemalloc

import pyarrow as pa
import pytest

from tallyweir.queries import conversion, streams
from tallyweir.sources import xlsx
from tallyweir.sources.envelope import CFB_SIGNATURE, parse_envelope
from tallyweir.sources.files import with_text
from tests.support import (
    NOON,
    to_multiset,
    create_df,
    read_records,
    override_spark_conf,
    write_tables,
)
from tests.workbook_maker import (
    encrypt_workbook,
    build_xlsx_package,
    build_text_workbook,
)

MAX_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def heavy_dir(spark, sample_dir, tmp_path, monkeypatch):
    """Yield a table directory with 64 MB of workbooks, with mapInArrow patched to fail on input batches over 4 MB."""
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def check_batch_size(batch: pa.RecordBatch) -> pa.RecordBatch:
        if batch.nbytes > 4 << 20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def patched_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", patched_map_in_arrow)
    # Synthetic files: the signature of an encrypted workbook followed by zeros.
    corrupt_file = {"arrived_at": NOON, "content": CFB_SIGNATURE + bytes(1 << 19)}
    files = [
        {"path": f"inbox/{conversion.MAIN_BANK}/{i}.xlsx"} | corrupt_file
        for i in range(128)
    ]
    with override_spark_conf(spark, {MAX_BATCH_BYTES_SETTING: "1"}):
        spark.conf.unset(MAX_BATCH_BYTES_SETTING)
        yield write_tables(
            tmp_path,
            workbooks=files,
            bank_profiles=read_records(sample_dir, "bank_profiles"),
        )


def test_streaming_import_limits_batch_size(spark, heavy_dir):
    assert streams.stream_import_statements(spark, heavy_dir).isEmpty()


def test_validation_limits_batch_size(spark, heavy_dir):
    assert [
        row.status for row in conversion.workbook_validation(spark, heavy_dir).collect()
    ] == ["unreadable"] * 128


def test_folder_conversion_limits_batch_size(spark, heavy_dir):
    assert conversion.convert_statement_folder(spark, heavy_dir).isEmpty()


def test_decryption_limits_batch_size(spark, heavy_dir):
    assert conversion.encrypted_workbook_cells(spark, heavy_dir).isEmpty()


@contextlib.contextmanager
def assert_peak_memory_below(limit: float):
    tracemalloc.start()
    try:
        yield
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < limit


def test_reading_large_sheet_has_low_memory_overhead():
    grid = [[f"caf\N{LATIN SMALL LETTER E WITH ACUTE} {i}"] for i in range(30_000)]
    content = build_text_workbook(grid)
    with assert_peak_memory_below(60 * len(grid)):
        assert all(
            row[1] == cells
            for row, cells in zip(
                xlsx.iter_first_sheet_rows(content), grid, strict=True
            )
        )


def test_reading_converted_files_limits_batch_size(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text("x" * (1 << 19))
    paths_df = create_df(spark, [("a.csv",)] * 32, "path string")
    map_in_arrow = type(paths_df).mapInArrow

    def patched_map_in_arrow(df, func, schema):
        def check_output_batch_sizes(batches):
            for batch in func(batches):
                if batch.nbytes > 4 << 20:
                    raise MemoryError(f"a batch of {batch.nbytes} bytes")
                yield batch

        return map_in_arrow(df, check_output_batch_sizes, schema)

    monkeypatch.setattr(type(paths_df), "mapInArrow", patched_map_in_arrow)
    assert to_multiset(
        with_text(paths_df, str(tmp_path), "path").selectExpr("length(content)")
    ) == to_multiset([(1 << 19,)] * 32)


def test_parse_envelope_keeps_only_stream_and_segments_in_memory(spark):
    # The password and content are dummy test values.
    password, size = "made-up secret", 1000 * 4096
    encrypted = encrypt_workbook(spark, bytes(size), password)
    with assert_peak_memory_below(2.5 * size):
        assert [
            len(segment) for segment in parse_envelope(encrypted, password)["segments"]
        ] == [16 + 4096] * 1000


@pytest.mark.parametrize(
    "count, column, col_idx, length",
    [(3000, "A", 0, 20_000), (300, "XFD", 16_383, 1)],
    ids=["long texts", "wide rows"],
)
def test_decoding_large_rows_limits_peak_memory(
    spark, tmp_path, monkeypatch, count, column, col_idx, length
):
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def patched_map_in_arrow(df, func, schema):
        def check_peak_memory(batches):
            # Arrow loads its converters lazily; load them first so they don't count toward the task's memory.
            pa.array([0])
            with assert_peak_memory_below(16 << 20):
                yield from func(batches)

        return map_in_arrow(df, check_peak_memory, schema)

    monkeypatch.setattr(df_class, "mapInArrow", patched_map_in_arrow)
    # The password and statement are dummy test values.
    password, text = "made-up secret", "x" * length
    sheet_data = "".join(
        f'<row><c r="{column}{i + 1}" t="s"><v>0</v></c></row>' for i in range(count)
    )
    valid_content = encrypt_workbook(
        spark, build_xlsx_package(sheet_data, f"<si><t>{text}</t></si>"), password
    )
    corrupt_content = encrypt_workbook(
        spark,
        build_xlsx_package(f"{sheet_data}<row>", f"<si><t>{text}</t></si>"),
        password,
    )
    data_dir = write_tables(
        tmp_path,
        workbooks=[
            ("inbox/bank/whole.xlsx", None, NOON, valid_content),
            ("inbox/bank/broken.xlsx", None, NOON, corrupt_content),
        ],
        bank_profiles=[
            {
                "bank": "bank",
                "password": password,
                "layout": "mapped",
                "column_mapping": [],
            }
        ],
    )
    expected = (
        ("inbox/bank/whole.xlsx", row_idx, col_idx, "s", text)
        for row_idx in range(count)
    )
    assert to_multiset(
        conversion.encrypted_workbook_cells(spark, data_dir)
    ) == to_multiset(expected)
