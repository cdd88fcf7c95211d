"""Shared pytest fixtures for the Spark session and test data directories."""

import os
import re
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tallyweek.operators import skew
from tallyweek.plans import crawl_loop
from tests.odd_site import generate_edge_case_tables
from tests.support import Site, get_file_scans

# Test runtime is dominated by job startup overhead, not data volume. None of these settings affects query plans.
_SMALL_JOB_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_PARQUET_WRITE_METHODS = ("parquet", "saveAsTable")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the folder in TEST_DATA_DIR that jobs are checked on",
    )
    parser.addoption(
        "--odd-seed",
        type=int,
        default=0,
        help="the seed from which the odd site is made up",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session in a time zone far from UTC, with DST, to expose time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(map=_SMALL_JOB_SPARK_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shared_site(request) -> Site:
    return Site(
        Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def large_site() -> Site:
    """Return a dataset with enough users for meaningful holdout metrics."""
    return Site(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_site(request, tmp_path_factory) -> Site:
    return Site.of(
        tmp_path_factory.mktemp("odd_site"),
        **generate_edge_case_tables(request.config.getoption("--odd-seed")),
    )


@pytest.fixture
def eager_salting(monkeypatch):
    """Lower the hot-key threshold so that even small tables use salted joins."""
    monkeypatch.setattr(skew, "MIN_SLICE_ROWS", 3)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)


@pytest.fixture
def long_log(monkeypatch):
    """Force indexing of the response log regardless of its size."""
    monkeypatch.setattr(crawl_loop, "SHORT_LOG_BYTES", 0)


@pytest.fixture(params=["shared", "odd"])
def site(request) -> Site:
    """Run a test on the shared tables with unsalted joins, then on the edge-case tables with large-table plans."""
    if request.param == "odd":
        request.getfixturevalue("eager_salting")
        request.getfixturevalue("long_log")
    return request.getfixturevalue(f"{request.param}_site")


@pytest.fixture
def make_site(tmp_path_factory):
    """Return a factory that builds a data directory from lists of row tuples; omitted tables are empty."""
    return lambda **tables: Site.of(tmp_path_factory.mktemp("site"), **tables)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def stop_at_write(monkeypatch):
    """Inject a failure at the first Parquet write whose path matches a pattern, and expect the job to raise it.

    Use as ``with stop_at_write(pattern)``. If ``committed`` is true, the job fails right after the write commits.
    Otherwise the files are written without a ``_SUCCESS`` marker, simulating a job killed mid-commit.
    """

    @contextmanager
    def inject_write_failure(pattern: str, committed: bool = False):
        def wrap_write(original_write):
            def write_and_fail(writer, target, *args, **kwargs):
                if not re.search(pattern, kwargs.get("path", target)):
                    return original_write(writer, target, *args, **kwargs)
                writer = writer.option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs", committed
                )
                original_write(writer, target, *args, **kwargs)
                raise InterruptedError("stopped for the test")

            return write_and_fail

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            for method in _PARQUET_WRITE_METHODS:
                patch.setattr(
                    DataFrameWriter,
                    method,
                    wrap_write(getattr(DataFrameWriter, method)),
                )
            yield

    return inject_write_failure


@pytest.fixture
def without_broadcasts(settings):
    """Disable automatic broadcast joins and adaptive query execution so joins get static, large-table plans."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.enabled", False)


@pytest.fixture
def written(monkeypatch) -> list:
    """Record the file scans in the plan of every subsequent Parquet write."""
    scans = []

    def wrap_write(original_write):
        def record_and_write(writer, *args, **kwargs):
            scans.extend(get_file_scans(writer._df))
            return original_write(writer, *args, **kwargs)

        return record_and_write

    for method in _PARQUET_WRITE_METHODS:
        monkeypatch.setattr(
            DataFrameWriter, method, wrap_write(getattr(DataFrameWriter, method))
        )
    return scans
