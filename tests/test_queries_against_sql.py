"""Test that each query with DuckDB reference SQL returns exactly the same result as that SQL."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyweir.queries import imports, imports_sql
from tallyweir.queries.catalog import all_queries
from tests.support import (
    LARGE_INPUT_CONFIG,
    to_multiset,
    read_records,
    run_sql,
    override_spark_conf,
)


def get_reference_sql(name: str) -> str | None:
    module = f"{all_queries()[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


@pytest.fixture(scope="module", params=["sample", "awkward"])
def answers(request, spark):
    """Return the input directory and a future for each selected query. Queries run concurrently to save time."""
    input_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "answers" in item.fixturenames
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["answers"] == request.param
    ]

    def run_query(name: str) -> tuple[list[str], list]:
        result_df = all_queries()[name](spark, input_dir)
        return result_df.columns, result_df.collect()

    with override_spark_conf(
        spark, LARGE_INPUT_CONFIG if request.param == "awkward" else {}
    ), ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(run_query, name) for name in query_names}
    return input_dir, futures


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if get_reference_sql(name)]
)
def test_query_matches_reference_sql(answers, name):
    input_dir, futures = answers
    columns, rows = futures[name].result()
    expected_columns, expected = run_sql(input_dir, get_reference_sql(name))
    assert expected
    assert columns == expected_columns
    assert to_multiset(rows) == to_multiset(expected)


@pytest.mark.parametrize(
    "query, statement",
    [
        (
            imports.publish_staged_imports,
            imports_sql.PUBLISH_STAGED_IMPORTS_WITHOUT_IDS,
        ),
        (imports.import_sheet_archive, imports_sql.IMPORT_SHEET_ARCHIVE_WITHOUT_IDS),
    ],
    ids=["publish_staged_imports", "import_sheet_archive"],
)
def test_booked_entries_match_reference_sql_and_have_new_ids(
    spark, tables_dir, query, statement
):
    booked_df = query(spark, tables_dir)
    columns, expected = run_sql(tables_dir, statement)
    assert expected
    assert booked_df.drop("id").columns == columns
    assert to_multiset(booked_df.drop("id")) == to_multiset(expected)
    existing_ids = {entry["id"] for entry in read_records(tables_dir, "ledger_entries")}
    assert len({row.id for row in booked_df.collect()} - existing_ids) == len(expected)


def test_withdrawals_match_reference_sql_and_book_entries_with_new_ids(
    spark, tables_dir
):
    actions_df = imports.withdraw_imports(spark, tables_dir)
    columns, expected = run_sql(tables_dir, imports_sql.WITHDRAW_IMPORTS_WITHOUT_IDS)
    assert {action for action, *_ in expected} == {"removed", "booked"}
    assert actions_df.drop("id").columns == columns
    assert to_multiset(actions_df.drop("id")) == to_multiset(expected)
    rows = actions_df.collect()
    existing_ids = {entry["id"] for entry in read_records(tables_dir, "ledger_entries")}
    assert len({row.id for row in rows}) == len(rows)
    assert all(
        row.id == row.source if row.action == "removed" else row.id not in existing_ids
        for row in rows
    )
