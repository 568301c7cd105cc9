from collections.abc import Iterator

import pytest

from skytally.llm.staging import BROADCAST_SETTING
from skytally.session import session_settings


@pytest.fixture(autouse=True, scope="module")
def few_partitions(spark) -> Iterator[None]:
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def without_broadcasts(spark) -> Iterator[None]:
    """Disable broadcast joins so that every join uses the large-table code path."""
    settings = {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, settings):
        yield
