"""Fixtures shared by all tests."""

import os
from collections import Counter
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from routeloom.plans import get_jobs
from routeloom.runtime import session_builder
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_SCALE_CONF, add_rows, to_multiset, settings

# Use a time zone with DST for both Spark and the JVM to expose any reliance on UTC.
_TIME_ZONE = "America/New_York"
# The tests run thousands of tiny queries, so these settings reduce per-query overhead.
_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
_FAST_SPARK_CONF = {
    "spark.buffer.pageSize": "1m",
    "spark.log.level": "ERROR",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("routeloom-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Duser.timezone={_TIME_ZONE} {_FAST_JVM_OPTIONS}",
        )
        .config("spark.sql.session.timeZone", _TIME_ZONE)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config(map=_FAST_SPARK_CONF)
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory with four weeks of sample traffic and the initial tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables: nulls, ties, boundary values and hot keys."""
    tables_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force hot-key splitting and bucketing on small inputs, and disable broadcasts."""
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def with_tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable:
    """Provide a factory that writes input tables and returns a job output assertion helper."""

    def write_tables(**tables: list[dict]) -> Callable[..., None]:
        data_dir = add_rows(tmp_path_factory.mktemp("example"), **tables)

        def assert_job_output(job: str, columns: str, *expected: tuple) -> None:
            assert to_multiset(
                get_jobs()[job](spark, data_dir).select(columns.split())
            ) == Counter(expected)

        return assert_job_output

    return write_tables
