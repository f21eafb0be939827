"""Tests for JDBC reads and writes, using a database embedded in the test JVM."""

import pytest
from starmart.sources.database import (
    SETTING_PREFIX,
    get_configured_database,
    embedded_database,
    session_database,
)
from tests.support import settings

PLACES_SCHEMA = "code bigint, name string"


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


def test_connection_uses_session_config_and_repr_hides_password(spark):
    with pytest.raises(RuntimeError, match="jdbc.url"):
        get_configured_database(spark)
    # Dummy credentials, used only in this test.
    credentials = {"user": "loader", "password": "made-up"}
    jdbc_options = credentials | {
        "url": "jdbc:postgresql://db.example.invalid/star",
        "connections": "3",
    }
    with settings(
        spark, {SETTING_PREFIX + name: value for name, value in jdbc_options.items()}
    ):
        with session_database(spark) as db:
            assert (db.url, db.properties, db.connections) == (
                jdbc_options["url"],
                credentials,
                3,
            )
            assert "made-up" not in repr(db)
