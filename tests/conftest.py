"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tests import awkward
from tests.support import TINY_LIMITS, override_limits, write_tables
from tickloom.jobs.workspace import Workspace
from tickloom.session import build_session
from tickloom.sources.files import Folder

settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m",
            # Results must not depend on the session time zone, so test in one that observes DST.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture
def tiny_limits(spark):
    with override_limits(spark, TINY_LIMITS):
        yield


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def failing_commit(monkeypatch):
    """Return a context manager that makes writes to a given table fail at commit time.

    The failure occurs after the data files are written but before the commit marker is created.
    """
    original_create = Folder.create

    @contextmanager
    def inject_commit_failure(table: str):
        def create_or_fail(folder: Folder, name: str, text: str = "") -> None:
            if f"/workspace/{table}" in folder.path and name.startswith("_commits/"):
                raise OSError("power cut")
            original_create(folder, name, text)

        with monkeypatch.context() as patch:
            patch.setattr(Folder, "create", create_or_fail)
            yield

    return inject_commit_failure
