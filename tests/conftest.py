"""Shared fixtures. Set ``TEST_DATA_DIR`` to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tallyweir.session import build_session
from tallyweir.storage.workspace import Workspace
from tests import awkward
from tests.support import LARGE_INPUT_CONFIG, override_spark_conf, write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        # Limit JIT compilation: the inputs are tiny, so optimizing a stage's code would take longer than running it.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(spark))


@pytest.fixture
def as_if_large(spark):
    with override_spark_conf(spark, LARGE_INPUT_CONFIG):
        yield


@pytest.fixture(params=["sample", "awkward"])
def tables_dir(request) -> str:
    """Run a test on the sample tables with the default config, then on the edge-case tables with the large-input one."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def made_workspaces(monkeypatch) -> list[Workspace]:
    """Capture the workspaces that queries create through ``Workspace.fresh`` during the test."""
    workspaces, original_fresh = [], Workspace.fresh
    monkeypatch.setattr(
        Workspace,
        "fresh",
        lambda *args: workspaces.append(original_fresh(*args)) or workspaces[-1],
    )
    return workspaces


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every intermediate result written to Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans
