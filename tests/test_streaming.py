"""Test that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import dataclasses
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyweir.operators.dedup import DEDUP_KEY
from tallyweir.profiles import RECORDS_LAYOUT, filter_by_layout
from tallyweir.queries import streams
from tallyweir.sources.tables import InputTables
from tallyweir.storage import folders
from tallyweir.streaming import intake, views
from tests.support import create_arrow_table, to_multiset, read_records


def get_record_layout_profiles(tables):
    return filter_by_layout(tables.profiles, RECORDS_LAYOUT)


# Job name -> (source table, function that builds the job, function that reads the output to compare).
JOBS = {
    "convert_workbooks": (
        "workbooks",
        lambda stream, tables, workspace: intake.convert_workbooks(
            stream, get_record_layout_profiles(tables), workspace
        ),
        lambda workspace: workspace.transactions.read(),
    ),
    "import_workbooks": (
        "workbooks",
        lambda stream, tables, workspace: intake.import_workbooks(
            stream, get_record_layout_profiles(tables), tables["accounts"], workspace
        ),
        lambda workspace: streams.read_booked_keys(workspace).select(*DEDUP_KEY),
    ),
    "import_documents": (
        "csv_files",
        lambda stream, tables, workspace: intake.import_documents(
            stream, tables["accounts"], workspace
        ),
        lambda workspace: streams.read_booked_keys(workspace).select(*DEDUP_KEY),
    ),
    "stage_rows": (
        "import_rows",
        lambda stream, _, workspace: intake.stage_rows(stream, workspace),
        lambda workspace: workspace.staging.read(),
    ),
    "track_quality": (
        "import_rows",
        lambda stream, _, workspace: intake.track_quality(stream, workspace),
        intake.get_daily_quality_metrics,
    ),
    "category_totals": (
        "ledger_entries",
        lambda stream, tables, workspace: views.update_category_totals(
            stream, tables.rules(), workspace
        ),
        lambda workspace: views.category_totals(workspace).read(),
    ),
    "entry_states": (
        "ledger_changes",
        lambda stream, _, workspace: views.update_entry_states(stream, workspace),
        views.entry_states,
    ),
    "mirror": (
        "api_pages",
        lambda stream, _, workspace: views.update_mirror(stream, workspace),
        lambda workspace: views.mirror(workspace).read(),
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_interrupted_stream_matches_single_batch(
    spark, awkward_dir, tmp_path, name
):
    table_name, build_job, read_result = JOBS[name]
    tables = InputTables(spark, awkward_dir)
    single_batch_workspace = tables.workspace(name)
    incremental_workspace = tables.workspace(name)
    build_job(tables.stream(table_name), tables, single_batch_workspace).catch_up()

    source_table = pq.read_table(tables.path(table_name))
    shuffled_indices = random.Random(0).sample(
        range(len(source_table)), len(source_table)
    )
    landing_dir = tmp_path / f"{table_name}.parquet"
    landing_dir.mkdir()
    job = build_job(
        InputTables(spark, str(tmp_path)).stream(table_name),
        tables,
        incremental_workspace,
    )
    processed_batch_ids = []

    def fail_after_first_batch(batch_df, batch_id):
        job.process(batch_df, batch_id)
        processed_batch_ids.append(batch_id)
        if len(processed_batch_ids) == 1:
            raise InterruptedError("stopped before the batch was marked as done")

    failing_job = dataclasses.replace(job, process=fail_after_first_batch)
    pq.write_table(
        source_table.take(shuffled_indices[::2]), landing_dir / "early.parquet"
    )
    with pytest.raises(StreamingQueryException, match="stopped before"):
        failing_job.catch_up()
    pq.write_table(
        source_table.take(shuffled_indices[1::2]), landing_dir / "late.parquet"
    )
    failing_job.catch_up()
    failing_job.catch_up()

    assert processed_batch_ids == [0, 0, 1]
    assert (
        to_multiset(read_result(incremental_workspace))
        == to_multiset(read_result(single_batch_workspace))
        != to_multiset([])
    )


def test_inbox_stream_processes_every_statement_file(
    spark, awkward_dir, tmp_path, workspace
):
    contents = {
        file["path"]: file["content"] for file in read_records(awkward_dir, "workbooks")
    }
    *readable_paths, empty_path = paths = [
        f"inbox/kavira/{stem}.xlsx" for stem in ("c 100%", "_b", "empty")
    ]
    inbox = intake.InboxStreamSource(
        str(tmp_path), InputTables(spark, awkward_dir).profiles, workspace
    )
    job = intake.convert_workbooks(inbox.stream(), inbox.profiles, workspace)
    (tmp_path / empty_path).parent.mkdir(parents=True)
    for new_paths in (paths[:1], paths[1:], []):
        for path in new_paths:
            (tmp_path / path).write_bytes(
                b"" if path == empty_path else contents[paths[0]]
            )
        inbox.poll()
        job.catch_up()
    converted = to_multiset(
        workspace.transactions.read().select("source_file", "row_idx")
    )
    assert {path for path, _ in converted} == set(readable_paths) and set(
        converted.values()
    ) == {1}
    assert [
        record.item
        for record in workspace.quarantined().filter("kind = 'workbook'").collect()
    ] == [empty_path]


def test_file_system_calls_per_batch_stay_constant(
    spark, tmp_path, workspace, monkeypatch
):
    calls, original_located = [], folders._located
    monkeypatch.setattr(
        folders, "_located", lambda *args: calls.append(1) or original_located(*args)
    )
    (landing_dir := tmp_path / "import_rows.parquet").mkdir()
    for import_id in range(6):
        arrow_table = create_arrow_table(
            [(import_id, 0, "a0", "2025-04-01", "5", "Tea")], "import_rows"
        )
        pq.write_table(arrow_table, landing_dir / f"{import_id}.parquet")
    job = intake.stage_rows(
        InputTables(spark, str(tmp_path)).stream("import_rows", batch_bytes=1),
        workspace,
    )
    calls_per_batch = []

    def process_and_count_calls(batch_df, batch_id):
        calls.clear()
        job.process(batch_df, batch_id)
        calls_per_batch.append(len(calls))

    dataclasses.replace(job, process=process_and_count_calls).catch_up()
    assert len(calls_per_batch) == 6 and len(set(calls_per_batch[1:])) == 1


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, awkward_dir, workspace
):
    query = intake.track_quality(
        InputTables(spark, awkward_dir).stream("import_rows"), workspace
    ).start()
    query.awaitTermination()
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
