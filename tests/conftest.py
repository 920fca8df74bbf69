"""Shared fixtures for the Spark session and test data extracts."""

import os
import uuid
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from paystrata.catalog import QUERIES
from paystrata.session import overriding
from paystrata.sources.lake import Lake
from tests.feeds import EdgeCaseFeeds, write_extract
from tests.support import LARGE_SCALE_CONF, QueryResult, collect_records

# The tests run thousands of tiny jobs, which gain nothing from a large heap or the optimizing JIT.
# Hadoop also spawns a process for every local file, so checksum files are disabled.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC -Xmn400m"
)
_SMALL_JOB_SPARK_CONF = {
    "spark.buffer.pageSize": "1m",
    "spark.hadoop.fs.AbstractFileSystem.file.impl": "org.apache.hadoop.fs.local.RawLocalFs",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session built outside the library, in a time zone with daylight saving time."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{_JVM_OPTIONS} -Dderby.system.home={base_dir}",
        )
        .config(map=_SMALL_JOB_SPARK_CONF)
        .config("spark.stage.maxConsecutiveAttempts", "100")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class Extracts(dict):
    """Extract directories by name. Skips the test if an external extract it needs is missing."""

    def __missing__(self, name: str) -> Path:
        pytest.skip(f"the {name} tables are in the folder that TEST_DATA_DIR must name")


@pytest.fixture(scope="session")
def extracts(tmp_path_factory: pytest.TempPathFactory) -> dict[str, Path]:
    """Provide edge-case and empty extracts, plus two realistic sizes if TEST_DATA_DIR is set."""
    base_dir = tmp_path_factory.mktemp("extracts")
    extract_dirs = Extracts(
        awkward=write_extract(base_dir / "awkward", EdgeCaseFeeds(seed=1).tables()),
        empty=write_extract(base_dir / "empty", {}),
    )
    if data_dir := os.environ.get("TEST_DATA_DIR"):
        extract_dirs.update(
            realistic=Path(data_dir, "sf0.01"), large=Path(data_dir, "sf0.1")
        )
    return extract_dirs


@pytest.fixture(scope="module")
def started_queries(
    spark: SparkSession, extracts: dict[str, Path], request: pytest.FixtureRequest
) -> Iterator[dict[tuple, Future]]:
    """Run the queries for a module's selected tests concurrently, as one alone leaves cores idle."""

    def run_query(query: str, extract_name: str, scale: str) -> list[dict]:
        session = spark.newSession()
        with overriding(session, LARGE_SCALE_CONF if scale == "as_if_huge" else {}):
            df = QUERIES[query](session, str(extracts[extract_name]))
            return QueryResult(collect_records(df), df.dtypes)

    cases = [
        tuple(test.callspec.params[name] for name in ("query", "data", "scale"))
        for test in request.session.items
        if test.parent is request.node and "result" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in dict.fromkeys(cases)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(
    started_queries: dict[tuple, Future], query: str, data: str, scale: str
) -> list[dict]:
    """Return the rows of the query selected with ``support.parametrize_queries``."""
    return started_queries[query, data, scale].result()


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def landing(tmp_path: Path) -> Path:
    return tmp_path / "landing"


@pytest.fixture
def topic(tmp_path: Path) -> Path:
    return tmp_path / "topic"


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark: SparkSession, request: pytest.FixtureRequest) -> Iterator[None]:
    with overriding(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.fixture(params=[{}, LARGE_SCALE_CONF], ids=["small", "as_if_huge"])
def either_scale(spark: SparkSession, request: pytest.FixtureRequest) -> Iterator[None]:
    with overriding(spark, request.param):
        yield
