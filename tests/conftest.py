import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark import Accumulator, TaskContext
from pyspark.sql import SparkSession

from daybars import Market, build_session
from daybars.schemas import TABLE_COLUMNS
from daybars.sources.filesystem import Location
from tests.awkward_market import generate_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={scratch_dir}"
        ),
        "spark.log.level": "ERROR",
    }
    # Four threads, with one retry per failed task.
    session = build_session("local[4,2]", settings)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(scratch_dir))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of a realistic market dataset with about 200 symbols."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small market dataset of edge cases and return its directory."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write every input table with no rows and return the directory."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_COLUMNS, ())
    )


@pytest.fixture
def stop_before_publishing(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[[str], AbstractContextManager]:
    """Provide a context manager that injects and expects a failure between write and commit on a matching path."""
    original_touch = Location.touch

    @contextmanager
    def fail_before_commit(path_part: str) -> Iterator[None]:
        def touch_or_raise(marker: Location) -> None:
            if path_part in marker.path:
                raise InterruptedError("stopped by the test")
            original_touch(marker)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Location, "touch", touch_or_raise)
            yield

    return fail_before_commit


@pytest.fixture
def dying_once(tmp_path_factory):
    """Provide a transform that fails each task's first attempt after emitting half of its first batch."""
    failures_dir = tmp_path_factory.mktemp("deaths")

    def fail_first_attempt(batches):
        task_context = TaskContext.get()
        for batch in batches:
            if task_context.attemptNumber() == 0:
                yield batch.slice(0, batch.num_rows // 2)
                (failures_dir / str(task_context.taskAttemptId())).touch()
                raise RuntimeError("task lost")
            yield batch

    yield lambda df: df.mapInArrow(fail_first_attempt, df.schema)
    assert any(failures_dir.iterdir())


@pytest.fixture
def text_reads(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Accumulator:
    """Return an accumulator that counts rows read through ``Market.files``, including repeated reads."""
    rows_read = spark.sparkContext.accumulator(0)
    read_files = Market.files

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        Market,
        "files",
        lambda *args: read_files(*args).mapInArrow(
            count_rows, read_files(*args).schema
        ),
    )
    return rows_read


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing to simulate query plans for large data."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
