"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.feeds import Feed
from tests.odd_tables import write_edge_case_tables
from tidemill.session import MIN_HOT_KEY_ROWS, session_builder

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("tidemill-tests")
        .master("local[*]")
        .config("spark.driver.memory", "3g")
        # Test inputs are too small to benefit from large memory pages or the optimizing JIT.
        .config("spark.buffer.pageSize", "1m")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.log.level", "ERROR")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a zone with DST and a half-hour offset to catch time-zone-dependent results.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return the directories of the typical, edge-case and empty captured stream datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return {
        "typical": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd"), n_rows=3_000),
        "empty": write_edge_case_tables(tmp_path_factory.mktemp("empty"), n_rows=0),
    }


@pytest.fixture
def feed(spark, configure, tmp_path_factory):
    """Return a factory that creates a :class:`Feed` from a captured stream type or a schema."""
    # Each partition opens and commits its own state store, so use few for these tiny streams.
    configure("spark.sql.shuffle.partitions", 3)
    return lambda kind: Feed(spark, tmp_path_factory.mktemp("feed"), kind)


@pytest.fixture
def fine_slices(configure):
    """Lower the hot-key threshold so that small inputs trigger skew handling."""
    configure(MIN_HOT_KEY_ROWS, 8)
