import os
from pathlib import Path

import pytest

from sessionweave import SessionStore, build_session
from sessionweave.schema import SESSION_LOG_SCHEMA
from tests.support.tables import generate_edge_case_tables, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone far from UTC to expose results that depend on the session time zone.
    session = build_session(
        "local[*]",
        {"spark.sql.session.timeZone": "Pacific/Chatham", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def store_path(tmp_path):
    return tmp_path / "processed"


@pytest.fixture
def make_store(spark, store_path):
    """Return a factory that opens the store at ``store_path`` and appends each given batch of rows."""

    def create_store(*batches):
        store = SessionStore(spark, str(store_path))
        for rows in batches:
            store.append(spark.createDataFrame(rows, SESSION_LOG_SCHEMA))
        return store

    return create_store


@pytest.fixture(scope="session")
def small():
    """Return the path to the smallest snapshot of realistic data."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium():
    """Return the path to a snapshot large enough to evaluate estimates and models."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write a synthetic snapshot with many edge cases and return its path."""
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Write a snapshot with no rows and return its path."""
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small", "awkward", "empty"])
def snapshot(request):
    """Parametrize a test over the small, edge-case and empty snapshots."""
    return request.getfixturevalue(request.param)
