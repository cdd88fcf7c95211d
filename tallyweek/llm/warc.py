"""Write pages to WARC archives, and read archives with segmented records reassembled.

I/O uses Spark's text source and sink, so archives can live on any file system that Spark supports and writes
use the normal commit protocol. A record's segments may span files, so they are shuffled by origin id for
reassembly. Unsegmented records are never shuffled.
"""

import io
import itertools
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyweek.llm import warc_format
from tallyweek.llm.rows import pack_rows, unpack_rows
from tallyweek.llm.text import null_to_empty
from tallyweek.llm.warc_format import BLANK_LINE, HTTP_HEAD, Record
from tallyweek.operators.skew import estimate_hot_keys, skew_join
from tallyweek.runtime.files import resolve_hadoop_path, glob_paths, run_concurrently
from tallyweek.runtime.scratch import (
    freeing_shuffles,
    materialize,
    materialize_counted,
    release,
)

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 8 << 20
_SPLIT_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.files.openCostInBytes",
)

_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_SERIALIZED_SCHEMA = pa.schema({"content": pa.binary()})
_PARSED_SCHEMA = pa.schema(
    {
        "content": pa.binary(),
        "problem": pa.string(),
        "headers": _HEADERS_TYPE,
        "segments": pa.int32(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    segment_bytes: int = 1 << 26,
    chunk_bytes: int = 4096,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per (page_id, url, html) row to ``*.warc.gz`` files in ``output_dir``, which must not exist.

    The payload is the UTF-8 html (empty if null), wrapped in a chunked HTTP response. Blocks larger than
    ``segment_bytes`` are segmented. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row
    with the largest page_id becomes the response and the rest become revisits. The Page-ID header holds the id.

    Duplicate rows each get a record; if several tie for the largest id, only one is the response. A null page_id
    sorts lowest. A null url is written as about:blank, and spaces and control characters are percent-encoded.
    Other columns are ignored, and an empty DataFrame produces an empty archive.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )
    captures = captures.withColumn("digest", F.sha1("payload"))
    captures = captures.withColumn("name", F.concat_ws("/", "digest", "page_id"))
    candidates, candidate_count = materialize_counted(
        captures.where(F.length("payload") >= min_revisit_bytes).select(
            "page_id", "digest", "name"
        )
    )
    original_name = F.expr("max(struct(page_id, name)).name AS original")
    duplicates = (
        candidates.groupBy("digest")
        .agg(original_name, F.count("*").alias("rows"))
        .where("rows > 1")
    )
    originals = skew_join(
        candidates,
        duplicates,
        ["digest"],
        ["name"],
        hot=estimate_hot_keys(candidates, ["digest"], candidate_count),
    )
    annotated_captures = captures.join(
        originals.select("name", "original").distinct(), "name", "left"
    ).withColumn(
        "repeat", F.row_number().over(Window.partitionBy("name").orderBy("url"))
    )

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_capture_record(row, warc_date, chunk_bytes) for row in _rows(batches)
        )
        segment_rows = (
            (segment,)
            for record in records
            for segment in warc_format.serialize_segments(*record, segment_bytes)
        )
        return _to_record_batches(segment_rows, _SERIALIZED_SCHEMA)

    output_df = annotated_captures.select(
        "page_id", "url", "payload", "name", "repeat", "original"
    )
    output_df = output_df.mapInArrow(
        serialize, from_arrow_schema(_SERIALIZED_SCHEMA)
    ).selectExpr("CAST(content AS string)")
    with freeing_shuffles(pages.sparkSession):
        output_df.write.option("zlib.compress.level", "BEST_SPEED").text(
            output_dir, "gzip", BLANK_LINE.decode()
        )
    release(candidates)
    _rename_part_files(pages.sparkSession, output_dir)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``*.warc.gz`` and ``*.warc`` files at ``path``, returning one row per logical record.

    The columns are record_id, record_type, url, refers_to_id, headers (keyed by lowercase name), segments, payload
    and problem. Continuations are grouped by origin id, ordered by segment number and validated against the total
    length. Chunked transfer encoding is decoded and the payload's SHA-1 is verified; content encoding is preserved.

    Corrupt or incomplete records are returned with a null payload and ``problem`` set. For revisits, both are
    null; see ``with_originals``. Each file, compressed or not, is streamed through one task and parsed once, so
    there is no file size limit. Each payload is stored as a single value and must be under 2 GB.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            map(_parsed, _parse_record_batches(batches)), _PARSED_SCHEMA
        )

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (_reassemble_row(segment_rows) for (segment_rows,) in _rows(batches)),
            _PARSED_SCHEMA,
        )

    schema = from_arrow_schema(_PARSED_SCHEMA)
    with _disable_file_splitting(spark):
        parsed_df = materialize(_pieces(spark, path).mapInArrow(parse, schema))
    origin_id = F.expr(
        "coalesce(headers['warc-segment-origin-id'], headers['warc-record-id'], sha1(content))"
    )
    segment_groups = parsed_df.where("segments IS NULL").groupBy(origin_id)
    segment_groups = segment_groups.agg(
        F.collect_list(F.struct("headers", "content", "problem")).alias("parts")
    ).select("parts")
    return (
        parsed_df.where("segments IS NOT NULL")
        .union(segment_groups.mapInArrow(reassemble, schema))
        .selectExpr(
            "headers['warc-record-id'] AS record_id",
            "headers['warc-type'] AS record_type",
            "headers['warc-target-uri'] AS url",
            "headers['warc-refers-to'] AS refers_to_id",
            "headers",
            "segments",
            "content AS payload",
            "problem",
        )
    )


def with_originals(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record each revisit refers to, if that record exists."""
    is_revisit = F.expr("record_type <=> 'revisit'")
    originals = records.where(~is_revisit).groupBy(F.col("record_id").alias("wanted"))
    originals = originals.agg(F.min(F.struct(*columns)).alias("original"))
    # Non-revisit records join on their own id to avoid the skew that a null join key would cause.
    join_key = F.when(is_revisit, F.col("refers_to_id")).otherwise(F.col("record_id"))
    packed_df = pack_rows(
        records, join_key.alias("wanted"), is_revisit.alias("is_revisit")
    )
    joined_df = skew_join(packed_df, originals, ["wanted"], ["row.record_id"], "left")
    return unpack_rows(
        joined_df, original=F.when(F.col("is_revisit"), F.col("original"))
    )


def _build_capture_record(
    capture_row: tuple, warc_date: str, chunk_bytes: int
) -> tuple[dict[str, object], bytes]:
    """Build a page's headers and block. (name, occurrence) identifies it; original_name identifies its response."""
    page_id, url, payload, name, occurrence, original_name = capture_row
    is_revisit = original_name is not None and (name, occurrence) != (original_name, 1)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": warc_format.record_id(f"{name}#{occurrence}"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": warc_format.digest(payload),
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page_id,
    }
    if is_revisit:
        revisit_headers = {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": warc_format.record_id(f"{original_name}#1"),
        }
        return headers | revisit_headers, HTTP_HEAD
    return headers, HTTP_HEAD + warc_format.encode_chunked(payload, chunk_bytes)


def _rename_part_files(spark: SparkSession, output_dir: str) -> None:
    def rename(part_path: str) -> None:
        file_system, source = resolve_hadoop_path(spark, part_path)
        if not file_system.rename(
            source,
            resolve_hadoop_path(spark, part_path.removesuffix(".txt.gz") + ".warc.gz")[
                1
            ],
        ):
            raise OSError(f"could not name {part_path} as an archive")

    run_concurrently(
        spark,
        [
            partial(rename, part_path)
            for part_path in glob_paths(spark, f"{output_dir}/part-*.txt.gz")
        ],
    )


@contextmanager
def _disable_file_splitting(spark: SparkSession) -> Iterator[None]:
    """Read each file as its own partition. Splitting is unsafe because a payload can look like a record boundary."""
    previous_conf = {key: spark.conf.get(key) for key in _SPLIT_SETTINGS}
    try:
        for key in previous_conf:
            spark.conf.set(key, "4t")
        yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.set(key, value)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as (path, content) rows, splitting its bytes after every blank line."""
    lines = spark.read.text(
        path, lineSep=BLANK_LINE.decode(), pathGlobFilter="*.{warc,warc.gz}"
    )
    content = F.concat(F.col("value").cast("binary"), F.lit(BLANK_LINE))
    return lines.select("_metadata.file_path", content).toDF("path", "content")


class _PieceStream(io.RawIOBase):
    """A readable binary stream over an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces, self._current = chunks, io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while (
            not (bytes_read := self._current.readinto(buffer))
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._current = io.BytesIO(chunk)
        return bytes_read


def _parse_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    for _, file_rows in itertools.groupby(_rows(batches), key=lambda row: row[0]):
        yield from warc_format.parse_records(
            io.BufferedReader(_PieceStream(content for _, content in file_rows))
        )


def _parsed(record: Record) -> tuple:
    """Convert a record to a ``_PARSED_SCHEMA`` row. Segments keep their raw block and a null count until reassembly."""
    if (
        "warc-segment-number" in record.headers
        or record.headers.get("warc-type") == "continuation"
    ):
        return record.block, record.problem, record.headers, None
    return *warc_format.extract_payload(record), record.headers, 1


def _reassemble_row(segment_rows: list[dict]) -> tuple:
    segments = [
        Record(dict(row["headers"]), row["content"], row["problem"])
        for row in segment_rows
    ]
    record = warc_format.reassemble_segments(segments)
    return (
        *warc_format.extract_payload(record),
        record.headers,
        len({segment.number("warc-segment-number") for segment in segments}),
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into size-bounded Arrow batches, estimating each row's size from its first value."""
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += len(row[0] or b"") + 1024
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(map(list, zip(*buffered_rows))), schema=schema)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.record_batch(list(map(list, zip(*buffered_rows))), schema=schema)
