"""Shared fixtures: a Spark session, the sample datasets, and dirty and empty copies."""

import contextlib
import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from dealcast.jobs import run_job
from dealcast.session import session_builder
from dealcast.sources.outputs import OutputFolder
from dealcast.sources.tables import read_table
from dealcast.workspace import checkpoint
from tests.building import override_settings
from tests.roughening import write_empty_copy, write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Start a Spark session outside the repository so its workers cannot import the package."""
    work_dir = tmp_path_factory.mktemp("spark")
    builder = session_builder("tests").master("local[4]")
    spark_conf = {
        "spark.checkpoint.dir": str(work_dir / "shared"),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    with contextlib.chdir(work_dir):
        session = builder.config(map=spark_conf).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def rough_data(small_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dirty_copy(small_data, str(tmp_path_factory.mktemp("rough")))


@pytest.fixture(scope="session")
def empty_data(small_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_copy(small_data, str(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="session")
def catalog(spark: SparkSession, small_data: str) -> DataFrame:
    return read_table(spark, small_data, "stage_catalog")


@pytest.fixture(scope="session")
def aliases(spark: SparkSession, small_data: str) -> DataFrame:
    return read_table(spark, small_data, "stage_aliases")


@pytest.fixture(scope="module")
def outcome_of(
    request, spark, rough_data, tmp_path_factory
) -> Iterator[Callable[[str], tuple]]:
    """Yield a function that returns a job's result and output folder for the dirty dataset.

    All jobs named in the module's ``jobs`` markers are submitted concurrently, since on small
    tables each job spends most of its time waiting for Spark.
    """
    test_items = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = [
        name
        for item in test_items
        for mark in item.iter_markers("jobs")
        for name in mark.args
    ]
    output_folders = {
        name: OutputFolder(spark, str(tmp_path_factory.mktemp(name)))
        for name in job_names
    }

    def run_and_checkpoint(name: str) -> DataFrame:
        return checkpoint(run_job(name, spark, rough_data, output_folders[name].root))

    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(run_and_checkpoint, name) for name in output_folders
        }
        yield lambda name: (futures[name].result(), output_folders[name])


@pytest.fixture
def folder(spark: SparkSession, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones do."""
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "7",
    }
    with override_settings(spark, shuffle_conf):
        yield
