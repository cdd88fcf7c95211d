"""Working tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A table written there survives the loss of executors, cuts the lineage of iterative jobs and tells the
optimizer its true size.
"""

import functools
import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyweek.runtime.files import get_content_summary, resolve_hadoop_path

log = logging.getLogger(__name__)

# A narrow table with at most this many rows is small enough for a single task.
GATHERED_ROWS = 100_000

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The path of each table written by ``materialize``. Only these tables can be released.
_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_tables: ContextVar[list[DataFrame]] = ContextVar("stored_in_block")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    shared_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not shared_dir and is_local(spark):
        return f"file:{tempfile.gettempdir()}"
    if not (shared_dir := shared_dir or spark.sparkContext.getCheckpointDir()):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return shared_dir


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, defaulting to a new path under the shared directory."""
    if out_dir is None:
        out_dir = f"{shared_folder(spark)}/tallyweek-output-{uuid4().hex}"
        log.info("writing to %s", out_dir)
    return out_dir


def scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path that is deleted when the application exits."""
    return f"{_scratch_folder(spark.sparkContext, shared_folder(spark))}/{uuid4().hex}"


@functools.cache
def _scratch_folder(context, parent: str) -> str:
    scratch_dir = f"{parent}/tallyweek-scratch-{uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(context, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return scratch_dir


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as a write finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def materialize(rows: DataFrame, by: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table, optionally partitioned ``by`` a column, and return a scan of it."""
    spark = rows.sparkSession
    path = scratch_path(spark)
    with freeing_shuffles(spark):
        rows.write.parquet(path, partitionBy=by)
    table = spark.read.schema(rows.schema).parquet(path)
    _paths[table] = path
    _scoped_tables.get([]).append(table)
    return table


def union_materialized(*tables: DataFrame) -> DataFrame:
    """Union same-schema tables returned by ``materialize``, so that Spark plans and compiles only one scan."""
    return (
        tables[0]
        .sparkSession.read.schema(tables[0].schema)
        .parquet(*(_paths[table] for table in tables))
    )


def materialized_bytes(table: DataFrame) -> int:
    """Return the on-disk size in bytes of a table returned by ``materialize``."""
    return get_content_summary(table.sparkSession, _paths[table]).byte_count


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if path := _paths.pop(table, None):
            file_system, hadoop_path = resolve_hadoop_path(table.sparkSession, path)
            file_system.delete(hadoop_path, True)


@contextmanager
def releasing() -> Iterator[None]:
    """On exit, release all tables materialized in the block, including through ``run_concurrently``."""
    token = _scoped_tables.set(tables := [])
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        release(*tables)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory. Unlike ``materialize``, this preserves row order."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(scratch_path(spark))
    result = rows.checkpoint()
    file_system, hadoop_path = resolve_hadoop_path(
        spark, result._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    file_system.deleteOnExit(hadoop_path)
    return result


def materialize_with_metric(
    rows: DataFrame, metric: Column
) -> tuple[DataFrame, object]:
    """Materialize ``rows`` and return the table and an aggregate metric observed during the write."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, metric.alias("figure"))),
        observation.get["figure"],
    )


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the table and its row count."""
    return materialize_with_metric(rows, F.count(F.lit(1)))


def materialize_step(
    rows: DataFrame, metric: Column | None = None
) -> tuple[DataFrame, int, object]:
    """Materialize one iteration over narrow rows and return the table, its row count and an optional metric.

    Small tables are coalesced to one partition so that Spark can join and aggregate them without a shuffle.
    Otherwise, task scheduling overhead would dominate the later iterations.
    """
    metrics = F.struct(F.count(F.lit(1)), F.lit(0) if metric is None else metric)
    table, (row_count, metric_value) = materialize_with_metric(rows, metrics)
    if row_count <= GATHERED_ROWS:
        path, table = _paths.pop(table), table.coalesce(1)
        _paths[table] = path
    return table, row_count, metric_value
