"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import seed
from tests.awkward import generate_edge_case_tables
from tests.jobs import SimulatedCrash
from tests.rows import create_df, write_source
from waybill.operators.ordered import MIN_SLICE_ROWS_SETTING
from waybill.session import build_session
from waybill.sources.files import HadoopPath


def pytest_collection_modifyitems(items):
    """Start the slow replays first and check them last, so they overlap with the other tests."""
    replay_tests = [item for item in items if "replays" in item.fixturenames]
    items[:] = [
        *replay_tests[:1],
        *(item for item in items if item not in replay_tests),
        *replay_tests[1:],
    ]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "waybill tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Thousands of tiny jobs run fastest with quick JIT compilation and small buffers.
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
            ),
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session that forces large-data code paths and uses a daylight-saving time zone."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def scattered_spark(spark):
    """Return a session that splits even small groups and never coalesces shuffle partitions."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def tables(spark):
    """Return the seed tables as DataFrames."""
    return {name: create_df(spark, name, rows) for name, rows in seed.TABLES.items()}


@pytest.fixture
def folders(tmp_path):
    """Provide a factory that writes the seed tables with optional overrides.

    The factory returns the source directory and a new warehouse path.
    """

    def make_dirs(**overrides):
        source_dir = write_source(tmp_path / "source", seed.TABLES | overrides)
        return source_dir, str(tmp_path / "warehouse")

    return make_dirs


@pytest.fixture(scope="session")
def doomed_commits():
    """Yield a set of commit file URIs; the first attempt to create each raises SimulatedCrash."""
    failing_uris = set()
    create_text = HadoopPath.create_text

    def create_or_fail(path, text):
        if path.uri in failing_uris:
            failing_uris.remove(path.uri)
            raise SimulatedCrash
        create_text(path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopPath, "create_text", create_or_fail)
        yield failing_uris
