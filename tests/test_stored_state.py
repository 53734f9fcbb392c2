"""Test that the ledger and related tables stay consistent across reruns and interruptions."""

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tallyweir.operators import pruning
from tallyweir.operators.dedup import validate_import_rows
from tallyweir.plans import maintenance
from tallyweir.plans.importing import Importer, ImportMode
from tallyweir.plans.withdrawal import withdraw_imports
from tallyweir.sources.tables import InputTables
from tallyweir.storage import folders
from tallyweir.storage.ledger import Ledger
from tallyweir.storage.named_files import write_files
from tallyweir.storage.scratch import materialize, scratch_scope, get_checkpoint_dir
from tallyweir.storage.tables import KeyedTable, StoredTable
from tallyweir.storage.workspace import Workspace
from tests.support import (
    NOON,
    to_multiset,
    day,
    get_final_plan,
    create_df,
    override_spark_conf,
)


def create_validated_df(spark, *rows):
    """Create validated import rows from ``(import_id, row_idx, amount, name)`` tuples, all with the same account and date."""
    records = [
        (import_id, row_idx, "a0", str(day(0)), amount, name, NOON)
        for import_id, row_idx, amount, name in rows
    ]
    return validate_import_rows(create_df(spark, records, "import_rows"))


def get_ledger_source_keys(workspace) -> list:
    return sorted(
        map(tuple, workspace.ledger.read().select("import_id", "row_idx").collect())
    )


def test_failed_write_leaves_table_unchanged(spark, workspace):
    table = workspace.table("numbers", "id bigint")
    assert table.read().collect() == []
    table.append(spark.range(2))
    failing_df = spark.range(0, 4, 1, 4).select(
        when(col("id") == 3, raise_error("stop")).otherwise(7).alias("id")
    )
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="stop"):
            write(failing_df)
    table.append(spark.range(2, 3), label="once")
    table.append(spark.range(9, 10), label="once")
    assert to_multiset(table.read()) == to_multiset(spark.range(3))
    table.replace(table.read().filter("id > 0"))
    assert to_multiset(table.read()) == to_multiset(spark.range(1, 3))


def test_upserts_are_compacted(spark, workspace, monkeypatch):
    monkeypatch.setattr(KeyedTable, "MERGE_AFTER", 3)
    table = workspace.keyed_table("latest", "key int, value string", key=["key"])
    for rows in ([(1, "a"), (2, "a")], [(1, None)], [(3, "c")], [(2, "d")]):
        table.upsert(create_df(spark, rows, "key int, value string"))
    assert dict(table.read().collect()) == {1: None, 2: "d", 3: "c"}
    assert len(table.live_commits()) == 2


def test_file_writes_are_atomic(spark, tmp_path):
    schema = "path string, position int, text string"
    with pytest.raises(Exception, match="NoneType"):
        write_files(
            create_df(spark, [("out.csv", 0, "first"), ("out.csv", 1, None)], schema),
            str(tmp_path),
        )
    assert not (tmp_path / "out.csv").exists()
    assert (
        write_files(
            create_df(spark, [("out.csv", 1, "b"), ("out.csv", 0, "a")], schema),
            str(tmp_path),
        )
        == 1
    )
    assert (
        write_files(create_df(spark, [("out.csv", 0, "other")], schema), str(tmp_path))
        == 0
    )
    assert (tmp_path / "out.csv").read_text() == "ab"


def test_scratch_data_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(outer_df).inputFiles()
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in outer_df.inputFiles() + scoped_files
    )
    assert not any(folders.exists(spark, path) for path in scoped_files)
    assert outer_df.count() == 3


@pytest.mark.parametrize("broadcast_rows", [10, 0])
def test_import_prunes_ledger_partitions(spark, workspace, monkeypatch, broadcast_rows):
    monkeypatch.setattr(pruning, "MAX_BROADCAST_ROWS", broadcast_rows)
    entries = [
        ("april", "a0", day(0)),
        ("may", "a0", day(40)),
        ("other account", "a1", day(40)),
        ("undated", "a0"),
    ]
    workspace.ledger.append(create_df(spark, entries, "ledger_entries"))
    import_df = create_df(
        spark,
        [("a0", day(40)), ("a0", day(-400)), ("a0", None)],
        "account_id string, date date",
    )
    with override_spark_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        pruned_df = workspace.ledger.around(import_df)
        assert (
            "IN (2024-02,2025-05)"
            in get_final_plan(pruned_df).split("PartitionFilters: ")[1].split("]")[0]
        )
    assert {entry.id for entry in pruned_df.collect()} == {"may"}
    assert [
        entry.id for entry in workspace.ledger.read("a0", until=day(0)).collect()
    ] == ["april"]
    before = to_multiset(workspace.ledger.read())
    workspace.ledger.compact()
    assert to_multiset(workspace.ledger.read()) == before and len(before) == 4
    with pytest.raises(ValueError, match="started already"):
        workspace.ledger.adopt("anywhere")


@pytest.mark.parametrize("broadcast_rows", [10, 0])
def test_created_count_covers_entire_ledger(
    spark, workspace, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(pruning, "MAX_BROADCAST_ROWS", broadcast_rows)
    existing_entries = [
        {"id": "moved", "account_id": "a1", "date": day(90)},
        {"id": "undated", "account_id": "a0"},
    ]
    workspace.ledger.append(
        create_df(
            spark,
            [{**entry, "import_id": 1} for entry in existing_entries],
            "ledger_entries",
        )
    )
    Importer(workspace).import_rows(
        create_validated_df(spark, (1, 0, "5", "Tea"), (2, 0, "5", "Tea"))
    )
    assert dict(workspace.imports.read().select("import_id", "created").collect()) == {
        1: 3,
        2: 0,
    }


def test_publish_marks_file_with_no_new_entries_complete(spark, workspace):
    importer = Importer(workspace, ImportMode.STAGE)
    accounts_df = create_df(spark, [("a0", "Savings", 0)], "accounts")
    for path in ("first.csv", "second.csv"):
        documents_df = create_df(
            spark,
            [(path, "Savings", NOON, "date,amount,name\n01/04/2025,5,Tea")],
            "csv_files",
        )
        importer.import_documents(documents_df, accounts_df, "dd/MM/yyyy")
    importer.publish_staged()
    expected_imports = [("first.csv", "complete", 1), ("second.csv", "complete", 0)]
    assert to_multiset(workspace.imports.read().drop("import_id")) == to_multiset(
        expected_imports
    )


def test_edit_rewrites_only_affected_files(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path / "Ann's 100% books"))
    ledger = workspace.ledger
    entries = [("gone", "a0", day(0)), ("april", "a0", day(1)), ("may", "a0", day(40))]
    ledger.append(create_df(spark, entries, "ledger_entries"))
    before = dict(ledger.located().select("id", "file").collect())
    with pytest.raises(Exception, match="stop"):
        ledger.edit(
            ledger.located(),
            ledger.read().withColumn("name", raise_error("stop").cast("string")),
        )
    assert dict(ledger.located().select("id", "file").collect()) == before

    for _ in range(2):
        maintenance.delete_entries(
            workspace, create_df(spark, [("gone",)], "id string")
        )
        after = dict(ledger.located().select("id", "file").collect())
        assert (
            set(after) == {"april", "may"}
            and after["may"] == before["may"]
            and after["april"] != before["april"]
        )
        assert len(ledger.live_commits()) == 2
    assert to_multiset(
        Workspace(spark, workspace.root).ledger.read().select("id")
    ) == to_multiset([("april",), ("may",)])


def test_small_commits_are_compacted_without_changing_rows(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(StoredTable, "MERGE_AFTER", 2)
    for batch_id in range(6):
        workspace.ledger.append(
            create_df(
                spark, [(str(batch_id), "a0", day(20 * batch_id))], "ledger_entries"
            ),
            f"batch-{batch_id}",
        )
        workspace.staging.stage(
            create_df(
                spark, [(batch_id % 4, batch_id)], "import_id bigint, row_idx bigint"
            )
        )
        if batch_id == 0:
            maintenance.delete_entries(workspace, workspace.ledger.read())
    workspace.ledger.append(
        create_df(spark, [("again", "a0")], "ledger_entries"), "batch-1"
    )
    assert sorted(entry.id for entry in workspace.ledger.read().collect()) == list(
        "12345"
    )
    assert dict(workspace.staging.read().select("import_id", "row_idx").collect()) == {
        0: 4,
        1: 5,
        2: 2,
        3: 3,
    }
    assert (
        workspace.staging.read().count() == 4
        and len(workspace.staging.live_commits()) == 3
    )


@pytest.mark.parametrize(
    "step", [None, (Ledger, "edit")], ids=["undisturbed", "stopped before the commit"]
)
def test_withdrawal_rebooks_duplicates_from_other_imports_and_blocks_reimport(
    spark, workspace, monkeypatch, step
):
    def raise_interrupted(*_):
        raise InterruptedError

    import_df = create_validated_df(
        spark,
        (1, 0, "5", "Tea"),
        (1, 1, "6", "Own"),
        (2, 0, "5", "tea"),
        (2, 1, "5", "TEA"),
        (3, 0, "5", "Tea"),
    )
    requests_df = create_df(spark, [(1,), (1,), (None,), (9,)], "import_id bigint")
    Importer(workspace).import_rows(import_df)
    if step:
        with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
            patcher.setattr(*step, raise_interrupted)
            withdraw_imports(workspace, requests_df)
        assert get_ledger_source_keys(workspace) == [(1, 0), (1, 1)]
    withdraw_imports(workspace, requests_df)
    assert to_multiset(workspace.report("withdrawal")) == to_multiset(
        [(1, 2, 0), (2, 0, 2)]
    )
    assert withdraw_imports(workspace, requests_df).isEmpty()
    expected_imports = to_multiset(
        [(1, "withdrawn", 0), (2, "complete", 2), (3, "complete", 0)]
    )
    assert to_multiset(workspace.imports.read().drop("source")) == expected_imports
    Importer(workspace).import_rows(import_df)
    assert (
        get_ledger_source_keys(workspace) == [(2, 0), (2, 1)]
        and to_multiset(workspace.imports.read().drop("source")) == expected_imports
    )


def test_each_import_is_parsed_with_single_date_format(spark, workspace):
    dates = {
        1: ["04/05/2025", "04/13/2025", "2025-04-01"],
        2: ["04/05/2025"],
        3: ["04/06/2025"],
        4: ["soon"],
    }
    rows = [
        (import_id, *row, "5", "Tea")
        for import_id in dates
        for row in zip(range(3), ["a0"] * 3, dates[import_id])
    ]
    for _ in range(2):
        formats = ["dd/MM/yyyy", "MM/dd/yyyy", "yyyy-MM-dd"]
        Importer(workspace).import_by_date_format(
            create_df(spark, rows, "import_rows"), formats, {3: "MM/dd/yyyy"}
        )
    expected_entries = [(1, day(4)), (1, day(12)), (2, day(33)), (3, day(5))]
    assert to_multiset(
        workspace.ledger.read().select("import_id", "date")
    ) == to_multiset(expected_entries)
    assert dict(workspace.date_formats.read().collect()) == {
        1: formats[1],
        2: formats[0],
        3: formats[1],
        4: formats[0],
    }
    rejected_df = (
        workspace.staging.read()
        .filter("status = 'rejected'")
        .select("raw.date", "reason")
    )
    assert to_multiset(rejected_df) == to_multiset(
        [("2025-04-01", "bad_date"), ("soon", "bad_date")]
    )


def test_restaging_overwrites_rows_and_publish_rechecks_duplicates(spark, workspace):
    importer = Importer(workspace, ImportMode.STAGE)
    importer.import_rows(
        create_validated_df(
            spark,
            (1, 0, "1", "gone"),
            (1, 5, "1", "gone"),
            (2, 0, "5", "Tea"),
            (3, 0, "x", ""),
        )
    )
    importer.import_rows(
        create_validated_df(
            spark, (1, 0, "-5", " tea "), (1, 1, "2", "twice"), (1, 2, "2", "twice")
        )
    )
    assert to_multiset(
        workspace.staging.read(1).select("name", "status")
    ) == to_multiset([("tea", "new")] + [("twice", "new")] * 2)
    assert workspace.staging.read(3).first().raw.amount == "x"
    assert get_ledger_source_keys(workspace) == []

    importer.publish_staged([2])
    workspace.compact()
    importer.publish_staged()
    assert get_ledger_source_keys(workspace) == [(1, 1), (1, 2), (2, 0)]
    expected_imports = [(1, "complete", 2), (2, "complete", 1), (3, "failed", 0)]
    assert to_multiset(workspace.imports.read().drop("source")) == to_multiset(
        expected_imports
    )
    assert importer.publish_staged().rows.isEmpty()


@pytest.mark.parametrize(
    "step",
    [(Ledger, "append"), (KeyedTable, "upsert")],
    ids=["before booking", "after booking"],
)
def test_interrupted_import_completes_on_rerun(spark, workspace, monkeypatch, step):
    def raise_interrupted(*_):
        raise InterruptedError

    import_df = create_validated_df(
        spark,
        (1, 0, "5", None),
        (1, 1, "5", ""),
        (2, 0, "-5", " "),
        (2, 1, "6", "other"),
    )
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(*step, raise_interrupted)
        Importer(workspace).import_rows(import_df)
    restarted_workspace = Workspace(spark, workspace.root)
    Importer(restarted_workspace).import_rows(import_df)
    assert get_ledger_source_keys(restarted_workspace) == [(1, 0), (1, 1), (2, 1)]
    assert dict(
        restarted_workspace.imports.read().select("import_id", "created").collect()
    ) == {1: 2, 2: 1}


def test_ids_are_deterministic_on_retry_and_unique_within_ledger(
    spark, workspace, tmp_path
):
    import_df = create_validated_df(spark, (1, 0, "5", "Tea"))
    first_id = Importer(workspace).import_rows(import_df).booked.first().id
    assert (
        Importer(Workspace(spark, str(tmp_path / "retry")))
        .import_rows(import_df)
        .booked.first()
        .id
        == first_id
    )
    workspace.ledger.replace(workspace.ledger.read().withColumn("name", lit("edited")))
    assert Importer(workspace).import_rows(import_df).booked.first().id != first_id


def test_maintenance_jobs_are_idempotent(spark, awkward_dir):
    tables = InputTables(spark, awkward_dir)
    workspace = tables.workspace("maintenance")
    rules = tables.rules_with_ids()
    jobs = [
        lambda: maintenance.sync_from_pages(workspace, tables["api_pages"]),
        lambda: maintenance.recategorize(workspace, rules),
        lambda: maintenance.remove_double_posted(workspace),
        lambda: maintenance.apply_changes(workspace, tables["ledger_changes"]),
        lambda: maintenance.delete_entries(workspace, workspace.ledger.read()),
    ]
    for job in jobs:
        before = to_multiset(workspace.ledger.read())
        job()
        after = to_multiset(workspace.ledger.read())
        commits = workspace.ledger.live_commits()
        job()
        assert before != after == to_multiset(workspace.ledger.read())
        assert workspace.ledger.live_commits() == commits
    assert not after
    assert {record.reason for record in workspace.quarantined().collect()} == {
        "invalid_json",
        "unknown_entry",
    }
