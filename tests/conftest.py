import os
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fundtally.graphs import in_task
from fundtally.operators import skew
from fundtally.session import build_session
from fundtally.sources.file_system import Folder
from fundtally.sources.store import Store
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    # The tests run many tiny jobs, which the JVM's optimizing compiler only slows down.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{jvm_options} -Dderby.system.home={tmp_dir}",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at each scale."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def with_stops(monkeypatch):
    """Return a runner that injects a failure before each commit and retries the job until done."""
    original_move_to = Folder.move_to
    call_counter = count()

    def flaky_move_to(folder, target):
        if next(call_counter) % 2 == 0:
            raise InterruptedError("stopped by the test")
        original_move_to(folder, target)

    def run_with_retries(job):
        with monkeypatch.context() as patch:
            patch.setattr(Folder, "move_to", flaky_move_to)
            for _ in range(50):
                try:
                    return job()
                except (InterruptedError, StreamingQueryException) as error:
                    if "stopped by the test" not in str(error):
                        raise
        pytest.fail("the job makes no progress between restarts")

    return run_with_retries


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def small_slices(monkeypatch):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling path."""
    monkeypatch.setattr(skew, "DRAW_EVERY", 3)
    monkeypatch.setattr(skew, "HOT_DRAWS", 2)


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the in-task edge limit so that small graphs exercise the join-based path."""
    monkeypatch.setattr(in_task, "MAX_LINKS", 4)
