"""Tests for streaming jobs: late data, incremental files and failure recovery. All rows are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tallyweek.plans.updates import refresh_weekly_reputation
from tallyweek.streaming import (
    aggregates,
    aggregates_sql,
    crawl,
    crawl_sql,
    posts,
    posts_sql,
)
from tests import brute_force as brute
from tests.odd_site import HOST, day_path, detail_path, render_page, render_page_row
from tests.support import assert_matches_sql, assert_rows_equal, write_rows


@pytest.fixture
def deliver(spark, tmp_path, out_dir):
    """Return a function that adds a file of rows to a table directory and runs a streaming job on the new data."""
    data_dir = tmp_path / "data"

    def append_and_run(job, table: str, *rows: tuple):
        table_dir = data_dir / f"{table}.parquet"
        write_rows(table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table, rows)
        return job(spark, str(data_dir), out_dir)

    return append_and_run


def expected_streaming_events(site) -> list[tuple]:
    content_by_url = brute.select_response_bodies(site.rows("crawl_responses"))
    content_by_url |= {
        row.url: row.content
        for row in site.rows("crawl_urls")
        if row.content is not None
    }
    return brute.extract_page_events(
        brute.Url(url, None, True, content, None)
        for url, content in content_by_url.items()
    )


def test_keeps_latest_record_per_vote_across_batches(spark, site, out_dir):
    expected = [
        (
            *brute.integers(fields, "Id PostId VoteTypeId UserId BountyAmount"),
            brute.time(fields.get("CreationDate")),
        )
        for fields in brute.get_latest_records(site, "Votes").values()
    ]
    assert_rows_equal(aggregates.stream_dump_votes(spark, site.path, out_dir), expected)
    assert len(list(Path(out_dir).glob("live_votes/*batch-*"))) == 3


def test_streamed_page_events_match_batch_extraction(spark, shared_site):
    assert_rows_equal(
        crawl.stream_page_events(spark, shared_site.path),
        expected_streaming_events(shared_site),
    )


@pytest.mark.parametrize("batch", [0, 1])
def test_page_events_recover_from_failure_between_table_writes(
    spark, odd_site, out_dir, stop_at_write, eager_salting, batch
):
    with stop_at_write(f"live_events/.*batch-{batch}"):
        crawl.stream_page_events(spark, odd_site.path, out_dir, batches=2)
    assert_rows_equal(
        crawl.stream_page_events(spark, odd_site.path, out_dir, batches=2),
        expected_streaming_events(odd_site),
    )


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (
            aggregates.stream_weekly_metrics,
            "weekly_metrics",
            aggregates_sql.WEEKLY_METRICS_SQL,
        ),
        (
            aggregates.stream_fetch_health,
            "fetch_health",
            aggregates_sql.FETCH_HEALTH_SQL,
        ),
        (crawl.stream_frontier_updates, "crawl_urls", crawl_sql.LIVE_URL_TABLE_SQL),
        (posts.stream_quick_answers, "quick_answers", posts_sql.QUICK_ANSWERS_SQL),
        (
            posts.stream_editing_sessions,
            "editing_sessions",
            posts_sql.EDITING_SESSIONS_SQL,
        ),
    ],
    ids=["metrics", "health", "urls", "answers", "sessions"],
)
def test_input_is_processed_exactly_once_across_restarts(
    spark, odd_site, out_dir, stop_at_write, job, table, statement
):
    with stop_at_write(f"{table}/.*batch-0", committed=True):
        job(spark, odd_site.path, out_dir, batches=2)
    with stop_at_write(f"{table}/.*batch-1", committed=False):
        job(spark, odd_site.path, out_dir, batches=2)
    assert_matches_sql(
        job(spark, odd_site.path, out_dir, batches=2), odd_site, statement
    )


def test_page_events_handle_out_of_order_pages_and_use_earliest_response(deliver):
    def deliver_page(path: str, hour: int, *rows: str):
        response = (
            HOST + path,
            7,
            datetime(2012, 11, 12, hour),
            200,
            render_page(*rows),
        )
        return deliver(crawl.stream_page_events, "crawl_responses", response).select(
            "rep_text"
        )

    assert_rows_equal(deliver_page(detail_path(2), 9, render_page_row("inner")), [])
    assert_rows_equal(
        deliver_page(
            day_path(7, 1), 9, render_page_row("2 events", loads=detail_path(1))
        ),
        [],
    )
    assert_rows_equal(
        deliver_page(detail_path(1), 9, render_page_row("outer", loads=detail_path(2))),
        [("outer",), ("inner",)],
    )
    assert_rows_equal(deliver_page(detail_path(1), 8), [])


def test_stored_pages_emit_events_before_any_response_and_resolve_late_details(
    spark, deliver, tmp_path, out_dir
):
    day_page = render_page(
        render_page_row("own"), render_page_row("1 events", loads=detail_path(1))
    )
    write_rows(
        tmp_path / "data" / "crawl_urls.parquet",
        "crawl_urls",
        [(HOST + day_path(7, 1), 7, True, day_page)],
    )
    (tmp_path / "data" / "crawl_responses.parquet").mkdir()
    assert_rows_equal(
        crawl.stream_page_events(spark, str(tmp_path / "data"), out_dir).select(
            "rep_text"
        ),
        [("own",)],
    )
    detail_response = (
        HOST + detail_path(1),
        7,
        datetime(2012, 11, 12),
        200,
        render_page(render_page_row("member")),
    )
    for _ in range(2):
        events_df = deliver(
            crawl.stream_page_events, "crawl_responses", detail_response
        )
        assert_rows_equal(events_df.select("rep_text"), [("own",), ("member",)])


def test_answers_join_to_late_arriving_question(deliver):
    timestamps = (
        "2009-12-31T23:59:59.999",
        "2010-01-01T00:00:00",
        "2010-01-02T00:00:00",
        "2010-01-02T00:00:00.001",
    )
    answers = [
        (post_id, 2, None, created_at, 9)
        for post_id, created_at in enumerate(timestamps)
    ]
    assert_rows_equal(deliver(posts.stream_quick_answers, "site_posts", *answers), [])
    pairs_df = deliver(
        posts.stream_quick_answers, "site_posts", (9, 1, 5, "2010-01-01")
    )
    assert_rows_equal(
        pairs_df.select("answer_id", "asker_id", "wait_seconds"),
        [(1, 5, 0), (2, 5, 86_400)],
    )


def test_late_edit_merges_two_sessions(deliver):
    def deliver_edits(*edits: tuple[int, str]):
        rows = [(0, 5, post_id, f"2010-01-01T{time}", 7) for post_id, time in edits]
        return deliver(posts.stream_editing_sessions, "post_history", *rows).select(
            "edit_count", "post_count"
        )

    assert_rows_equal(
        deliver_edits((1, "10:00:00"), (2, "11:00:00"), (None, "11:30:00.001")),
        [(1, 1), (1, 1), (1, 0)],
    )
    assert_rows_equal(deliver_edits((1, "10:30:00")), [(3, 2), (1, 0)])


def test_session_can_span_multiple_days(deliver):
    def deliver_edits(*half_hour_offsets: int):
        rows = [
            (
                0,
                5,
                1,
                (datetime(2010, 1, 1) + timedelta(minutes=30 * offset)).isoformat(),
                7,
            )
            for offset in half_hour_offsets
        ]
        return deliver(posts.stream_editing_sessions, "post_history", *rows).select(
            "edit_count", "post_count"
        )

    assert_rows_equal(deliver_edits(*range(47), *range(48, 300)), [(47, 1), (252, 1)])
    assert_rows_equal(deliver_edits(47, 300), [(301, 1)])
    assert_rows_equal(deliver_edits(-1), [(302, 1)])


@pytest.mark.parametrize("name", ["rep_json_lines.parquet", "Reps-1.json"])
def test_redelivered_file_adds_only_new_rows(spark, tmp_path, out_dir, name):
    line = '{"UserId": 1, "Text": "upvote", "Delta": 10}'
    for count in (1, 3):
        if name.endswith(".json"):
            (tmp_path / name).write_text(count * f"{line}\n")
        else:
            write_rows(
                tmp_path / name,
                "rep_json_lines",
                [(line_id, 1, line) for line_id in range(count)],
            )
        totals_df = aggregates.stream_reputation_totals(
            spark, str(tmp_path), out_dir, batches=1
        )
        assert_rows_equal(
            totals_df.select("event_count", "delta_total"), [(count, 10 * count)]
        )


def test_streams_votes_from_growing_xml_file(spark, tmp_path, out_dir):
    lines = [
        '<row Id="1" PostId="5" />',
        '<row Id="2" PostId="6" />',
        '<row Id="1" PostId="7" />',
    ]
    for count, expected in ((2, [(1, 5), (2, 6)]), (3, [(1, 7), (2, 6)])):
        (tmp_path / "Votes.xml").write_text(
            "\n".join(["<votes>", *lines[:count], "</votes>"])
        )
        votes_df = aggregates.stream_dump_votes(
            spark, str(tmp_path), out_dir, batches=2
        )
        assert_rows_equal(votes_df.select("vote_id", "post_id"), expected)


def make_export_line(delta: int, text: str = "upvote", user_id: int = 1) -> str:
    return json.dumps(
        {
            "UserId": user_id,
            "Time": "2012-08-01 10:00:00Z",
            "Text": text,
            "Delta": delta,
        }
    )


def write_lines(path: Path, label: str | int, lines: list[str]) -> None:
    """Write the lines to a text file, or to a Parquet file with line IDs restarting at zero."""
    if path.suffix == ".parquet":
        write_rows(
            path,
            path.stem,
            [(line_id, label, line) for line_id, line in enumerate(lines)],
        )
    else:
        path.write_text("".join(f"{line}\n" for line in lines), newline="")


@pytest.mark.parametrize("name", ["rep_json_lines.parquet", "Reps-1.json"])
def test_inserted_and_reordered_lines_match_full_recompute(
    spark, tmp_path, out_dir, name
):
    edit = make_export_line(2, "edit")
    upvote = make_export_line(10)
    bonus = make_export_line(5, "bonus")
    deliveries = [
        ([upvote, bonus], (2, 15, "bonus")),
        ([edit, upvote, bonus], (3, 17, "bonus")),
        ([f"{bonus}\r", f"{upvote}\r", f"{edit}\r"], (3, 17, "edit")),
        ([upvote, bonus, edit, upvote], (4, 27, "upvote")),
    ]
    for lines, expected in deliveries:
        write_lines(tmp_path / name, 1, lines)
        totals_df = aggregates.stream_reputation_totals(
            spark, str(tmp_path), out_dir, batches=1
        )
        assert_rows_equal(
            totals_df.select("event_count", "delta_total", "last_rep_text"), [expected]
        )


def test_out_of_order_and_redelivered_exports_match_sql(
    spark, tmp_path, make_site, out_dir
):
    rng, exports = random.Random(0), {}
    for file_no in (3, 1, 3, 2):
        new_lines = [
            make_export_line(rng.choice((2, 10)), rng.choice("abc"), rng.randrange(9))
            for _ in range(20)
        ]
        lines = [*exports.get(file_no, ()), *new_lines, "no event"]
        exports[file_no] = rng.sample(lines, len(lines))
        write_lines(tmp_path / f"Reps-{file_no}.json", file_no, exports[file_no])
        totals_df = aggregates.stream_reputation_totals(
            spark, str(tmp_path), out_dir, batches=1
        )
    ordered_lines = [
        (file_no, line) for file_no in sorted(exports) for line in exports[file_no]
    ]
    site = make_site(
        rep_json_lines=[(line_id, *line) for line_id, line in enumerate(ordered_lines)]
    )
    assert_matches_sql(totals_df, site, aggregates_sql.REPUTATION_TOTALS_SQL)


def test_interrupted_landing_or_truncated_file_does_not_lose_or_duplicate_rows(
    spark, tmp_path, out_dir, stop_at_write
):
    def stream_event_counts():
        return aggregates.stream_reputation_totals(
            spark, str(tmp_path), out_dir, batches=1
        ).select("event_count")

    write_lines(tmp_path / "Reps-1.json", 1, 3 * [make_export_line(10)])
    with stop_at_write("landing", committed=True):
        stream_event_counts()
    for count in (3, 1):
        write_lines(tmp_path / "Reps-1.json", 1, count * [make_export_line(10)])
        assert_rows_equal(stream_event_counts(), [(3,)])


@pytest.mark.parametrize("name", ["dump_lines.parquet", "Votes.xml"])
def test_newer_dump_takes_precedence_regardless_of_line_position(
    spark, tmp_path, out_dir, name
):
    deliveries = [
        ([(1, 2), (2, 2), (3, 2)], [(1, 2), (2, 2), (3, 2)]),
        ([(3, 3), (4, 3), (4, 2)], [(1, 2), (2, 2), (3, 3), (4, 2)]),
        ([(4, 2), (4, 3), (3, 2)], [(1, 2), (2, 2), (3, 2), (4, 3)]),
    ]
    for records, expected in deliveries:
        write_lines(
            tmp_path / name,
            "Votes",
            [
                f'<row Id="{vote_id}" VoteTypeId="{vote_type}" />'
                for vote_id, vote_type in records
            ],
        )
        votes_df = aggregates.stream_dump_votes(
            spark, str(tmp_path), out_dir, batches=1
        )
        assert_rows_equal(votes_df.select("vote_id", "vote_type_id"), expected)


@pytest.mark.parametrize(
    "job", [aggregates.stream_weekly_metrics, refresh_weekly_reputation]
)
def test_persisted_weekly_tables_accept_custom_first_week_start_and_reject_changes(
    spark, make_site, out_dir, job
):
    site = make_site(
        site_users=[(1, 1_000)],
        site_posts=[(1, 1, 1, "2012-08-01")],
        rep_events=[(1, "2012-07-31 23:59:59Z", "edit", "2")],
        rep_json_lines=[(1, 1, make_export_line(10))],
    )
    assert_rows_equal(
        job(spark, site.path, out_dir, first_week_start=date(2012, 7, 25)).select(
            "week_id"
        ),
        [(0,), (1,)],
    )
    with pytest.raises(ValueError, match="first_week_start 2012-07-25"):
        job(spark, site.path, out_dir)
