from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from metrikeep.operators import skew
from metrikeep.session import build_session
from metrikeep.sources.database import Database
from metrikeep.sources.location import Location
from tests.awkward_data import generate_edge_case_tables
from tests.building import write_tables


@pytest.fixture(scope="session", autouse=True)
def spark() -> SparkSession:
    # A zone with its own DST transitions exposes results that depend on the session time zone.
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session(local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def database(spark, tmp_path) -> Callable[..., Database]:
    """Return a factory that writes any given tables to the input directory, then (re)opens it."""

    def open_database(**tables: list[dict]) -> Database:
        if tables:
            write_tables(tmp_path / "db", **tables)
        return Database(spark, tmp_path / "db")

    return open_database


@pytest.fixture
def unaided(spark) -> SparkSession:
    """Return a session with adaptive query execution and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    return session


@pytest.fixture
def large_lookups(monkeypatch) -> None:
    """Make every lookup table too large to broadcast in an `unaided` session."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)


@pytest.fixture(scope="class")
def tiny_slices() -> Iterator[None]:
    """Lower the skew thresholds so that hot keys are detected in only a few dozen rows."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "MIN_SLICE_ROWS", 3)
        patch.setattr(skew, "PROBES_PER_SLICE", 3)
        yield


@pytest.fixture
def stopping_at(monkeypatch) -> Callable[..., AbstractContextManager]:
    """Inject and expect a failure just before the `nth` path containing a substring is published."""

    @contextmanager
    def inject_failure(path_substring: str, nth: int = 1) -> Iterator[None]:
        original_publish = Location.publish_as
        attempts = count(1)

        def publish_or_fail(staging: Location, target: Location) -> None:
            if path_substring in target.path and next(attempts) == nth:
                raise OSError("stopped by the test")
            original_publish(staging, target)

        with monkeypatch.context() as patch:
            patch.setattr(Location, "publish_as", publish_or_fail)
            with pytest.raises(Exception, match="stopped by the test"):
                yield

    return inject_failure
