"""Test that query plans read only the required data and keep processing in the JVM, distributed across tasks."""

import re

import pytest

from tallyweir.operators import pruning
from tallyweir.queries.catalog import all_queries
from tests.support import to_multiset, get_final_plan, override_spark_conf


@pytest.fixture
def plan_of(spark, awkward_dir, as_if_large):
    def get_query_plan(name: str) -> str:
        return get_final_plan(all_queries()[name](spark, awkward_dir)).split(
            "== Initial Plan =="
        )[0]

    with override_spark_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield get_query_plan


def test_conversion_planning_reads_only_path_column(plan_of):
    assert set(re.findall("ReadSchema: (.*)", plan_of("statement_file_plan"))) == {
        "struct<path:string>"
    }


def test_classification_uses_single_scan_and_normalizes_names_once(plan_of):
    plan = plan_of("classify_builtin_rules")
    assert "ReadSchema: struct<id:string,name:string>" in plan
    assert "Exchange" not in plan
    assert plan.count("regexp_replace") == 1


@pytest.mark.parametrize("name", ["import_dry_run", "top_unclassified_payees"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit .*Partial", plan_of(name))


@pytest.mark.parametrize("name", ["import_statements", "stale_conversions"])
def test_file_content_scans_are_filtered_by_broadcast_join_without_shuffle(
    spark, awkward_dir, stored_plans, monkeypatch, name
):
    results = []
    for broadcast_rows in (1000, 0):
        monkeypatch.setattr(pruning, "MAX_BROADCAST_ROWS", broadcast_rows)
        with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            results.append(to_multiset(all_queries()[name](spark, awkward_dir)))
    assert results[0] == results[1]
    nodes = re.findall(
        r"(?m)^[ :+*()\d-]*(Exchange|\w+Join|FileScan parquet \[[^]]*content#)",
        "\n".join(stored_plans),
    )
    scan_parents = {
        parent for parent, node in zip(nodes, nodes[1:]) if node.startswith("FileScan")
    }
    assert scan_parents == {"BroadcastHashJoin"}
