"""Fixtures for the corpus operators."""

import pytest

from tallyweir.llm.tables import BROADCAST_ROWS_SETTING
from tests.support import override_spark_conf


@pytest.fixture
def without_broadcasts(spark):
    with override_spark_conf(
        spark,
        {BROADCAST_ROWS_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("without_broadcasts")
