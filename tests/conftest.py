import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hangarcast.plans.matrix_sql import TRAINING_MATRIX
from hangarcast.sources.filesystem import FileSystem
from tests import awkward_fleet
from tests.compare import run_sql
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Query planning and code generation dominate the runtime on tables this small.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        # Use a zone with a large UTC offset and daylight saving to expose time zone dependencies.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_fleet() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_fleet() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_fleet.generate_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def medium_matrix(medium_fleet):
    return run_sql(medium_fleet, TRAINING_MATRIX)


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_options(options: dict[str, str]) -> None:
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def stopping_at(monkeypatch):
    """Inject a failure just before or after a commit to `table`, and expect the enclosed job to raise it."""

    @contextmanager
    def inject_commit_failure(
        table: str, after_commits: int = 0, once_committed: bool = False
    ):
        original_publish = FileSystem.publish_text
        allowed_commits = iter(range(after_commits))

        def publish_or_fail(self, path, text):
            should_fail = (
                f"/{table}/_commits/" in f"{self.root}/{path}"
                and next(allowed_commits, None) is None
            )
            if once_committed or not should_fail:
                original_publish(self, path, text)
            if should_fail:
                raise OSError("simulated stop")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated stop"
        ):
            patch.setattr(FileSystem, "publish_text", publish_or_fail)
            yield

    return inject_commit_failure
