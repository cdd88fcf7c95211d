"""Tests for lossless WARC round trips and for records that other writers might produce. All pages are synthetic."""

import gzip
import hashlib
import random
import re
from pathlib import Path

from tallyweek.llm import queries
from tallyweek.llm.warc import read_warc, with_originals, write_warc
from tallyweek.operators.frames import create_small_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal

SCHEMA = "page_id bigint, url string, html string"
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"4;note=x\r\n\xff\x00\r\n\r\nA\r\n0123456789\r\n0\r\nTrailer: y\r\n\r\n"
)
DECODED_BODY = b"\xff\x00\r\n0123456789"


def make_warc_record(
    record_id: str,
    block: bytes,
    *headers: str,
    kind: str = "response",
    length: int | None = None,
) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {kind}",
        f"WARC-Record-ID:{record_id}",
        "Content-Type: application/http;",
        " msgtype=response",
    ]
    return (
        "\r\n".join(
            [*lines, *headers, f"Content-Length: {length or len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def make_segmented_records(
    record_id: str, total: int = len(CHUNKED_RESPONSE)
) -> list[bytes]:
    """Split the chunked response into 12 segments, enough for numeric and lexicographic order to differ."""
    blocks = [CHUNKED_RESPONSE[start : start + 8] for start in range(0, 88, 8)] + [
        CHUNKED_RESPONSE[88:]
    ]
    segments = [make_warc_record(record_id, blocks[0], "WARC-Segment-Number: 1")]
    for segment_number, block in enumerate(blocks[1:], 2):
        headers = [
            f"WARC-Segment-Origin-ID: {record_id}",
            f"WARC-Segment-Number: {segment_number}",
        ]
        headers += [f"WARC-Segment-Total-Length: {total}"] * (segment_number == 12)
        segments.append(
            make_warc_record(
                f"{record_id}{segment_number}", block, *headers, kind="continuation"
            )
        )
    return segments


def test_reassembles_segments_across_files_and_reports_corrupt_records(spark, tmp_path):
    complete = make_segmented_records("whole")
    gapped = make_segmented_records("gap")
    truncated = make_segmented_records("cut")
    gzip_records = [
        *complete[:4:-1],
        make_warc_record("short", CHUNKED_RESPONSE, length=9),
        b"junk\r\n",
        *gapped[:3],
        *gapped[4:],
        *truncated[:-1],
    ]
    plain_records = [
        *complete[:6],
        *make_segmented_records("long", total=999),
        make_warc_record("chunks", CHUNKED_HEADERS + b"9\r\nab\r\n"),
    ]
    plain_records += [
        make_warc_record(
            "digest", CHUNKED_RESPONSE, "WARC-Payload-Digest: sha1:" + 32 * "A"
        ),
        make_warc_record("single", CHUNKED_RESPONSE),
    ]
    plain_records += [
        make_warc_record("plain", b"HTTP/1.0 200 OK\n\n5\r\nhello"),
        make_warc_record("end", CHUNKED_RESPONSE)[:-20],
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    (tmp_path / "b.warc").write_bytes(b"".join(plain_records))
    assert_rows_equal(
        read_warc(spark, str(tmp_path)).select(
            "record_id", "segments", "payload", "problem"
        ),
        [
            ("whole", 12, DECODED_BODY, None),
            ("single", 1, DECODED_BODY, None),
            ("plain", 1, b"5\r\nhello", None),
            ("gap", 11, None, "missing segments"),
            ("cut", 11, None, "missing segments"),
            ("long", 12, None, "wrong total length"),
            ("short", 1, None, "wrong content length"),
            ("chunks", 1, None, "broken chunks"),
            ("digest", 1, None, "wrong payload digest"),
            ("end", 1, None, "truncated"),
        ],
    )


def test_edge_case_pages_round_trip_byte_for_byte(spark, out_dir, eager_salting):
    embedded_warc = (
        "\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n\x00\r\n\r"
    )
    htmls = [
        None,
        "",
        "\ufeffé😀",
        embedded_warc,
        300_000 * "long é ",
        *("x" * length for length in range(990, 1_010)),
    ]
    rows = [
        (page_id, f"x://{page_id}", html) for page_id, html in enumerate(3 * htmls)
    ] + 2 * [(None, "x://0", 200 * embedded_warc)]
    invalid_url_rows = [(100, None, "a"), (101, "x://a b\r\nWARC-Type: c", "b")]
    write_warc(
        with_conflicting_columns(
            create_small_df(spark, rows + invalid_url_rows, SCHEMA), "digest"
        ),
        out_dir,
        segment_bytes=1_100,
    )
    records_df = with_originals(read_warc(spark, out_dir), ["payload"])
    expected = [
        *rows,
        (100, "about:blank", "a"),
        (101, "x://a%20b%0D%0AWARC-Type:%20c", "b"),
    ]
    assert_rows_equal(
        records_df.selectExpr(
            "bigint(headers['page-id'])",
            "url",
            "coalesce(original.payload, payload)",
            "problem",
        ),
        [
            (page_id, url, (html or "").encode(), None)
            for page_id, url, html in expected
        ],
    )
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(out_dir).glob("*.warc.gz")
    )
    record_ids = re.findall(rb"\r\nWARC-Record-ID: (<urn:uuid:.*?>)", warc_bytes)
    assert (
        warc_bytes.startswith(b"WARC/1.1\r\n")
        and warc_bytes.endswith(b"\r\n\r\n")
        and len(set(record_ids)) == len(record_ids) > 2_000
    )


def test_deduplicates_large_payloads_keeping_max_page_id_as_response(spark, tmp_path):
    large_html, small_html = 500 * "é", 999 * "x"
    cases = [
        (large_html, 1, 7),
        (large_html, None, 7),
        (large_html, 7, None),
        (large_html, 7, 7),
        (small_html, 2, None),
        (small_html, 3, None),
    ]
    cases += [(large_html + "x", 4, None), (None, 5, None)]
    create_small_df(
        spark, [(page_id, "x://", html) for html, page_id, _ in cases], SCHEMA
    ).write.parquet(f"{tmp_path}/pages.parquet")
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for html, page_id, original_id in cases
        for payload in [(html or "").encode()]
    ]
    assert_rows_equal(
        queries.archive_round_trip(spark, str(tmp_path)).drop("segments", "problem"),
        expected,
    )


def test_empty_input_produces_no_records(spark, out_dir):
    write_warc(create_small_df(spark, [], SCHEMA), out_dir)
    assert_rows_equal(read_warc(spark, out_dir), [])


def test_revisits_match_brute_force_deduplication(spark, tmp_path):
    rng = random.Random(0)
    bodies = [
        None,
        "",
        "x" * 999,
        "x" * 1_000,
        "é" * 499,
        "é" * 500,
        *(str(n) * 9_000 * n for n in range(1, 5)),
    ]
    pages = [
        (page_id, "x://a", rng.choice([*bodies, f"{page_id:1000}"]))
        for page_id in rng.sample(range(999), 120)
    ]
    create_small_df(spark, pages, SCHEMA).repartition(3).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        max_page_id = max(page[0] for page in pages if page[2] == html)
        dedup_fields = (
            ("revisit", max_page_id)
            if len(payload) >= 1_000 and page_id < max_page_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *dedup_fields)
        )
    assert_rows_equal(
        queries.archive_round_trip(spark, str(tmp_path)).drop("segments", "problem"),
        expected,
    )


def test_uncompressed_archive_larger_than_split_is_streamed_exactly_once(
    spark, tmp_path, settings
):
    settings("spark.sql.files.maxPartitionBytes", "1000")
    inner_record = make_warc_record("inner", CHUNKED_RESPONSE)
    http_response = b"HTTP/1.1 200 OK\r\n\r\n" + inner_record
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            make_warc_record(str(record_id), http_response) for record_id in range(200)
        )
    )
    records_df = read_warc(spark, str(tmp_path))
    assert_rows_equal(
        records_df.select("record_id", "payload"),
        [(str(record_id), inner_record) for record_id in range(200)],
    )
    assert not any(file.endswith(".warc") for file in records_df.inputFiles())
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1000"
