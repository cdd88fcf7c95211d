"""Helpers for reading tables as streams and processing all available micro-batches."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweek.runtime.files import get_content_summary, is_file
from tallyweek.runtime.scratch import is_local, releasing
from tallyweek.sources.lines import dump_files, export_files, read_lines
from tallyweek.sources.tables import SCHEMAS, SiteData
from tallyweek.sources.versioned import AppendTable, KeyedTable
from tallyweek.streaming.landing import LandingZone, with_one_copy

# Target number of micro-batches for a backlog, subject to MAX_FILES_PER_BATCH.
DEFAULT_BATCH_COUNT = 3
MAX_FILES_PER_BATCH = 10_000

# State is unbounded without a watermark, so default to RocksDB to keep it on disk and off the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    out_dir: str,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Read a table in ``data_dir`` as a stream, using its declared schema.

    A directory is read in place, and files added later are picked up by the next run. Spark cannot split one
    file across micro-batches, so a single-file table is first split into multiple files in the landing zone.
    """
    path = SiteData(spark, data_dir).path(table)
    if not is_file(spark, path):
        return _stream_folder(spark, path, SCHEMAS[table], batches)
    landing = LandingZone(spark, out_dir, table, batches)
    landing.add_rows(path)
    return _stream_landed(landing)


def read_dump_stream(
    spark: SparkSession, data_dir: str, dump_table: str, out_dir: str, batches: int
) -> DataFrame:
    """Stream one dump table's lines from the ``dump_lines`` Parquet table, falling back to its XML file.

    When a file is redelivered, the later delivery has higher line_id values.
    """
    data = SiteData(spark, data_dir)
    landing = LandingZone(spark, out_dir, "dump_lines", batches)
    path = data.path("dump_lines")
    table_filter = F.col("dump_table") == dump_table
    if is_file(spark, path):
        landing.add_dump(
            path, data.table("dump_lines").filter(table_filter), dump_table
        )
    elif data.has("dump_lines"):
        return _stream_folder(spark, path, SCHEMAS["dump_lines"], batches).filter(
            table_filter
        )
    else:
        path = dump_files(spark, data_dir, dump_table)[dump_table]
        landing.add_dump(path, read_lines(spark, path), dump_table)
    return _stream_landed(landing).filter(table_filter)


def read_export_stream(
    spark: SparkSession, data_dir: str, out_dir: str, batches: int
) -> DataFrame:
    """Stream event export lines from the ``rep_json_lines`` Parquet table, falling back to the JSON files.

    ``copies`` is the number of times to count a line. It is 0 if an earlier delivery of the file included it.
    """
    data = SiteData(spark, data_dir)
    landing = LandingZone(spark, out_dir, "rep_json_lines", batches)
    path = data.path("rep_json_lines")
    if is_file(spark, path):
        landing.add_exports(path, data.table("rep_json_lines"))
    elif data.has("rep_json_lines"):
        return with_one_copy(
            _stream_folder(spark, path, SCHEMAS["rep_json_lines"], batches)
        )
    else:
        for export_no, path in export_files(spark, data_dir).items():
            landing.add_exports(path, read_lines(spark, path), export_no)
    return _stream_landed(landing)


def _stream_landed(landing: LandingZone) -> DataFrame:
    return _stream_folder(
        landing.spark, landing.folder, landing.schema, landing.batches
    )


def _stream_folder(
    spark: SparkSession, folder: str, schema: str, batches: int
) -> DataFrame:
    files_per_batch = min(
        max(get_content_summary(spark, folder).file_count // batches, 1),
        MAX_FILES_PER_BATCH,
    )
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def process_available_batches(
    stream: DataFrame,
    table: AppendTable | KeyedTable,
    write_batch: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> DataFrame:
    """Call ``write_batch(batch, label)`` for each available micro-batch, then return the contents of ``table``.

    ``write_batch`` must commit to ``table`` under the label as its last step. On restart, Spark replays the
    unfinished batch with the same label and tables skip labels already committed, giving exactly-once
    semantics. The checkpoint is stored in the table's directory so that the two always stay together.
    """

    def write_batch_idempotently(batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if table.has(label):
            # The rows are already committed, but Spark only saves state if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
        else:
            with releasing():
                write_batch(batch, label)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch_idempotently)
        .option("checkpointLocation", f"{table.path}/_checkpoint")
        .trigger(availableNow=True)
    )
    with _apply_state_store_defaults(stream.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()


def upsert_streaming_aggregate(
    aggregate: DataFrame, path: str, key: Sequence[str]
) -> DataFrame:
    """Upsert each micro-batch's updated rows from a streaming aggregate into the table at ``path``."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in aggregate.dtypes)
    table = KeyedTable(aggregate.sparkSession, path, schema, key)
    return process_available_batches(aggregate, table, table.upsert, "update")


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults to unset session configs. A query copies them when it starts."""
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition has its own state store, and Spark's default partition count is sized for a cluster.
        defaults["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
