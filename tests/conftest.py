"""Shared pytest fixtures: a local SparkSession and input feed directories."""

import itertools
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stockwarden.quality.delivery import Delivery
from stockwarden.sources.lake import Lake
from tests import feeds, simulated

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large UTC offset with daylight saving to catch time zone-dependent results.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        # Compilation dominates runtime on small inputs, so use fast JIT and cache generated code.
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def large_scale_spark(spark):
    """Return a session with auto-broadcast disabled to exercise large-table probing and salting."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample feeds {name}."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_feeds() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_feeds() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_feeds(tmp_path_factory) -> str:
    return feeds.write_feeds(
        tmp_path_factory.mktemp("awkward"), **feeds.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def simulated_feeds(tmp_path_factory) -> str:
    return feeds.write_feeds(
        tmp_path_factory.mktemp("simulated"), **simulated.generate_retail_tables()
    )


@pytest.fixture(scope="session")
def empty_feeds(tmp_path_factory) -> str:
    return feeds.write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def raw_zone(tmp_path):
    """Return a factory that writes feeds to a new directory, with valid master data by default."""
    raw_dirs = (tmp_path / f"raw-{index}" for index in itertools.count())
    return lambda **tables: feeds.write_feeds(
        next(raw_dirs), **(feeds.masters() | tables)
    )


@pytest.fixture
def deliver(spark, raw_zone):
    """Return a factory that writes feeds with `raw_zone` and loads them as a `Delivery`."""
    return lambda **tables: Delivery.from_parquet(spark, raw_zone(**tables))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake.under(spark, str(tmp_path / "the lake"))
