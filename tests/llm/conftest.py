"""Fixtures for the corpus operator tests."""

import pytest

from starmart.llm import tables
from tests.support import settings


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins so small tables are joined as if they exceeded the broadcast threshold."""
    monkeypatch.setattr(tables, "BROADCAST_ROWS", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
