"""Shared pytest fixtures for the Spark session, data directories and stores."""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql import SparkSession

from tablewatch.plans.store import Store
from tablewatch.session import build_session
from tests import awkward
from tests.settings import LARGE_SCALE_SETTINGS, changed_settings

hypothesis.settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local session in a time zone with daylight saving, to expose any time zone dependence."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic tables at a small scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the directory of realistic tables with enough rows to measure the accuracy of estimates and models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small multi-file tables with many nulls, ties, duplicates and boundary values."""
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty tables. The allow-list keeps its rows because staging rejects an empty one."""
    tables = awkward.generate_tables(seed=1)
    empty_tables = {
        name: table.slice(0, 0)
        for name, table in tables.items()
        if name != "monitored_schemas"
    }
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), tables | empty_tables)


@pytest.fixture
def store(tmp_path: Path) -> Store:
    """Return an empty store whose path needs quoting in SQL and escaping in a URI."""
    return Store(str(tmp_path / "team's 100% store"), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Provide a function that overrides session settings for one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            changed_settings(spark, {key: value})
        )


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-scale code paths on small test data."""
    with changed_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_route(request: pytest.FixtureRequest) -> None:
    """Run a test on both the small-scale and large-scale code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
