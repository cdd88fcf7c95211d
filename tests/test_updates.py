"""Tests for incremental table updates, including idempotency and recovery from interrupted runs."""

import json
import random
from collections import Counter
from pathlib import Path

import pytest

from tallyweek.plans import checks, dataset, timeseries, updates
from tallyweek.plans.dumps_sql import LOADED_EVENTS_SQL
from tallyweek.plans.timeseries_sql import WEEKLY_SERIES_SQL
from tallyweek.plans.updates_sql import REFRESHED_WEEKLY_REPUTATION_SQL
from tallyweek.sources.tables import SiteData
from tests import brute_force as brute
from tests.odd_site import HOST, day_path, render_page, render_page_row
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_report,
    collect_rows,
    pop_skipped_stages,
    write_rows,
)


def reference_upsert(stored: list, incoming: list[tuple]) -> list[tuple]:
    before = {row[0]: tuple(row) for row in stored}
    after = before | {row[0]: row for row in incoming}
    return [
        (
            *row,
            (
                "inserted"
                if key not in before
                else "unchanged" if before[key] == row else "updated"
            ),
        )
        for key, row in after.items()
    ]


def parse_incoming_users(site) -> list[tuple]:
    string_fields = ("CreationDate", "LastAccessDate", "DisplayName", "Location")
    records = brute.get_latest_records(site, "Users").values()
    return [
        (*brute.integers(fields, "Id Reputation"), *map(fields.get, string_fields))
        for fields in records
    ]


def parse_incoming_posts(site) -> list[tuple]:
    return [
        (
            *brute.integers(fields, "Id PostTypeId OwnerUserId"),
            fields.get("CreationDate"),
            *brute.integers(fields, "ParentId AcceptedAnswerId Score"),
            *map(fields.get, ("Title", "Tags")),
        )
        for fields in brute.get_latest_records(site, "Posts").values()
    ]


def parse_incoming_votes(site) -> list[tuple]:
    return [
        (
            *brute.integers(fields, "Id PostId VoteTypeId"),
            fields.get("CreationDate"),
            *brute.integers(fields, "UserId BountyAmount"),
        )
        for fields in brute.get_latest_records(site, "Votes").values()
    ]


def expected_appended_history(site) -> list[tuple]:
    rows = {
        history_id: (
            *brute.integers(fields, "Id PostHistoryTypeId PostId"),
            fields.get("CreationDate"),
            brute.integer(fields.get("UserId")),
            fields.get("Comment"),
        )
        for history_id, fields in brute.get_latest_records(site, "PostHistory").items()
    }
    rows |= {row.history_id: row for row in site.rows("post_history")}
    return [
        (
            *row,
            f"{created_at:%Y-%m}" if (created_at := brute.time(row[3])) else "unknown",
        )
        for row in rows.values()
    ]


def test_users_are_upserted(spark, site):
    assert_rows_equal(
        updates.upsert_users_dump(spark, site.path),
        reference_upsert(site.rows("site_users"), parse_incoming_users(site)),
    )


def test_posts_are_upserted(spark, site):
    assert_rows_equal(
        updates.upsert_posts_dump(spark, site.path),
        reference_upsert(site.rows("site_posts"), parse_incoming_posts(site)),
    )


def test_votes_are_upserted(spark, site):
    assert_rows_equal(
        updates.upsert_votes_dump(spark, site.path),
        reference_upsert(site.rows("site_votes"), parse_incoming_votes(site)),
    )


def test_update_jobs_bootstrap_tables_from_raw_files_in_place(spark, tmp_path):
    # Synthetic dump records and a crawled page.
    records = {
        "Users": 'Id="7" Reputation="1000"',
        "Posts": 'Id="1" PostTypeId="1" OwnerUserId="7" CreationDate="2008-07-28"',
        "Votes": 'Id="1" PostId="2"',
        "PostHistory": 'Id="1" PostId="1" UserId="8"',
    }
    for table, attributes in records.items():
        (tmp_path / f"{table}.xml").write_text(f"<row {attributes} />")
    write_rows(
        tmp_path / "crawl_urls.parquet",
        "crawl_urls",
        [(HOST + day_path(7, 1), 7, True, render_page(render_page_row()))],
    )
    data_dir = str(tmp_path)
    for job in (
        updates.upsert_users_dump,
        updates.upsert_posts_dump,
        updates.upsert_votes_dump,
        updates.append_post_history_dump,
        updates.merge_recrawled_events,
    ):
        job(spark, data_dir, data_dir)
    series_df = timeseries.read_panel(spark, data_dir).dense()
    assert_rows_equal(
        series_df.select("user_id", "week_id", "question", "repsum"),
        [(7, 0, 1, 0), (7, 1, 0, 10)],
    )
    assert_rows_equal(
        checks.check_references(spark, data_dir),
        [("site_votes.post_id", 2, 1), ("post_history.user_id", 8, 1)],
    )


def test_interrupted_upsert_preserves_existing_users_and_rerun_is_idempotent(
    spark, odd_site, out_dir, stop_at_write
):
    with stop_at_write("site_users/.*changes"):
        updates.upsert_users_dump(spark, odd_site.path, out_dir)
    assert_rows_equal(
        SiteData(spark, out_dir).table("site_users"), odd_site.rows("site_users")
    )

    expected = reference_upsert(
        odd_site.rows("site_users"), parse_incoming_users(odd_site)
    )
    assert_rows_equal(
        updates.upsert_users_dump(spark, odd_site.path, out_dir), expected
    )
    rerun_df = updates.upsert_users_dump(spark, odd_site.path, out_dir)
    assert_rows_equal(rerun_df, [(*row[:-1], "unchanged") for row in expected])


def test_posts_diff_lists_each_changed_field(spark, site):
    stored_posts = {post.post_id: post for post in site.rows("site_posts")}
    expected = [
        (row[0], name, *(None if value is None else str(value) for value in (old, new)))
        for row in parse_incoming_posts(site)
        if (post := stored_posts.get(row[0]))
        for name, old, new in zip(post._fields, post, row, strict=True)
        if name != "creation_date" and old != new
    ]
    assert_rows_equal(updates.diff_posts_dump(spark, site.path), expected)


def test_only_new_history_rows_are_appended(spark, site):
    assert_rows_equal(
        updates.append_post_history_dump(spark, site.path),
        expected_appended_history(site),
    )


def test_rerun_after_interrupted_append_does_not_duplicate_history(
    spark, odd_site, out_dir, stop_at_write
):
    with stop_at_write("post_history"):
        updates.append_post_history_dump(spark, odd_site.path, out_dir)
    assert_rows_equal(
        updates.append_post_history_dump(spark, odd_site.path, out_dir),
        expected_appended_history(odd_site),
    )


def test_history_append_writes_only_to_partitions_with_new_rows(
    spark, make_site, out_dir
):
    history = [
        (1, 4, 1, "2010-01-31T23:59:59.999"),
        (2, 4, 1, "2010-02-01T00:00:00.000"),
    ]
    updates.append_post_history_dump(
        spark, make_site(post_history=history).path, out_dir
    )
    files_before = set(Path(out_dir).glob("post_history/*/part-*"))
    lines = [
        (row_id, "PostHistory", f'<row Id="{row_id}" CreationDate="2010-02-09" />')
        for row_id in (1, 3)
    ]
    updates.append_post_history_dump(spark, make_site(dump_lines=lines).path, out_dir)
    files_after = set(Path(out_dir).glob("post_history/*/part-*"))
    assert files_before < files_after
    assert {file.parent.name for file in files_after - files_before} == {
        "creation_month=2010-02"
    }
    assert_rows_equal(
        SiteData(spark, out_dir).table("post_history").select("history_id"),
        [(1,), (2,), (3,)],
    )


def test_recrawl_merge_keeps_max_occurrence_count_across_sources(spark, site, out_dir):
    stored = Counter(
        tuple(row._replace(rep_delta=brute.integer(row.rep_delta)))
        for row in site.rows("rep_events")
    )
    merged = stored | Counter(brute.extract_page_events(site.rows("crawl_urls")))
    for expected_added in (merged.total() - stored.total(), 0):
        assert_rows_equal(
            updates.merge_recrawled_events(spark, site.path, out_dir), merged.elements()
        )
        assert read_report(out_dir, "merged_events") == {"added_events": expected_added}


def test_restarted_refresh_applies_each_export_exactly_once(
    spark, odd_site, out_dir, stop_at_write
):
    with stop_at_write("export-2"):
        updates.refresh_weekly_reputation(spark, odd_site.path, out_dir)
    for _ in range(2):
        refreshed_df = updates.refresh_weekly_reputation(spark, odd_site.path, out_dir)
        assert_matches_sql(refreshed_df, odd_site, REFRESHED_WEEKLY_REPUTATION_SQL)


def test_incremental_refresh_does_not_require_historical_events(
    spark, make_site, out_dir
):
    users = [(1, 1_000)]
    line = json.dumps(
        {"UserId": 1, "Time": "2008-07-28 00:00:00Z", "Text": "upvote", "Delta": 5}
    )
    initial_site = make_site(
        site_users=users,
        rep_events=[(1, "2008-07-27", "upvote", "10")],
        rep_json_lines=[(1, 2, line)],
    )
    updates.refresh_weekly_reputation(spark, initial_site.path, out_dir)
    updated_site = make_site(
        site_users=users, rep_json_lines=[(1, 2, line), (2, 1, line)]
    )
    assert collect_rows(
        updates.refresh_weekly_reputation(spark, updated_site.path, out_dir)
    ) == [(1, 0, None, "upvote", 3, 20, 2)]


def export_line(delta: int, day: int = 1) -> str:
    return json.dumps(
        {
            "UserId": 1,
            "Time": f"2008-08-{day:02} 10:00:00Z",
            "Text": "upvote",
            "Delta": delta,
        }
    )


@pytest.mark.parametrize("as_text", [True, False], ids=["text", "table"])
def test_refresh_of_extended_and_reordered_exports_matches_full_recompute(
    spark, make_site, tmp_path, out_dir, as_text
):
    rng = random.Random(0)
    exports = {}
    users = [(1, 1_000)]
    write_rows(tmp_path / "site_users.parquet", "site_users", users)
    write_rows(tmp_path / "rep_events.parquet", "rep_events", [])
    for export_id in (2, 1, 2):
        new_lines = [
            export_line(rng.choice((2, 10)), rng.choice((1, 9, 20))) for _ in range(12)
        ]
        exports[export_id] = lines = [
            *exports.get(export_id, ()),
            *new_lines,
            "no event",
        ]
        rng.shuffle(lines)
        if as_text:
            (tmp_path / f"Reps-{export_id}.json").write_text("\n".join(lines))
        else:
            rows = [
                (100 * export_id + index, export_id, line)
                for index, line in enumerate(lines)
            ]
            write_rows(
                tmp_path / "rep_json_lines.parquet" / f"{export_id}.parquet",
                "rep_json_lines",
                rows,
            )
        refreshed_df = updates.refresh_weekly_reputation(spark, str(tmp_path), out_dir)
        assert read_report(out_dir, "weekly_reputation")["applied_now"] == [export_id]
    all_rows = [
        (0, export_id, line) for export_id, lines in exports.items() for line in lines
    ]
    assert_matches_sql(
        refreshed_df,
        make_site(site_users=users, rep_json_lines=all_rows),
        REFRESHED_WEEKLY_REPUTATION_SQL,
    )


def test_interrupted_refresh_loses_no_events_when_export_is_redelivered(
    spark, tmp_path, out_dir, stop_at_write
):
    def refresh(*deltas: int):
        (tmp_path / "Reps-1.json").write_text("\n".join(map(export_line, deltas)))
        return updates.refresh_weekly_reputation(spark, str(tmp_path), out_dir).select(
            "event_count", "delta_sum"
        )

    write_rows(tmp_path / "site_users.parquet", "site_users", [(1, 1_000)])
    write_rows(tmp_path / "rep_events.parquet", "rep_events", [])
    refresh(10, 5)
    with stop_at_write("export-1"):
        refresh(2, 10, 5)
    assert_rows_equal(refresh(10, 2, 10, 5), [(4, 27)])
    assert_rows_equal(refresh(10), [(4, 27)])


def test_refresh_includes_full_history_of_newly_established_user(
    spark, make_site, out_dir
):
    event = json.dumps(
        {"UserId": 1, "Time": "2008-07-27", "Text": "upvote", "Delta": 10}
    )
    stored_events = [(1, "2008-07-27", "upvote", "10")]
    assert_rows_equal(
        updates.refresh_weekly_reputation(
            spark,
            make_site(site_users=[(1, 900)], rep_events=stored_events).path,
            out_dir,
        ),
        [],
    )
    updated_site = make_site(
        site_users=[(1, 1_100)],
        rep_events=stored_events,
        rep_json_lines=[(1, 1, event)],
    )
    assert_rows_equal(
        updates.refresh_weekly_reputation(spark, updated_site.path, out_dir),
        [(1, 0, None, "upvote", 2, 20, 1)],
    )


def test_study_update_merges_all_sources_after_interruption(
    spark, odd_site, make_site, out_dir, stop_at_write
):
    stored = Counter(
        (*event[:3], brute.integer(event.rep_delta), *event[4:])
        for event in odd_site.rows("rep_events")
    )
    exported = [
        (row.user_id, str(row.event_time), *row[4:])
        for row in collect_rows(odd_site.sql(LOADED_EVENTS_SQL))
    ]
    events = [
        *(
            stored | Counter(brute.extract_page_events(odd_site.rows("crawl_urls")))
        ).elements(),
        *exported,
    ]
    merged_site = make_site(
        site_users=reference_upsert(
            odd_site.rows("site_users"), parse_incoming_users(odd_site)
        ),
        site_posts=reference_upsert(
            odd_site.rows("site_posts"), parse_incoming_posts(odd_site)
        ),
        rep_events=[(*event[:3], str(event[3]), *event[4:]) for event in events],
    )
    with stop_at_write("rep_events/v0*3_", committed=True):
        dataset.update_study_dataset(spark, odd_site.path, out_dir)
    assert_matches_sql(
        dataset.update_study_dataset(spark, odd_site.path, out_dir),
        merged_site,
        WEEKLY_SERIES_SQL,
    )


def test_study_update_reruns_only_stages_with_changed_inputs(
    spark, make_site, tmp_path, out_dir, caplog
):
    def run_update():
        return dataset.update_study_dataset(
            spark, site.path, out_dir, users_dump=str(dump_path)
        ).select("user_id", "repsum")

    caplog.set_level("INFO", "tallyweek")
    dump_path = tmp_path / "accounts of June.txt"
    event = (1, "2008-07-27", "upvote", "10")
    line = json.dumps(
        {"UserId": 1, "Time": "2008-07-27", "Text": "upvote", "Delta": 10}
    )
    dump_path.write_text('<row Id="1" Reputation="1000" />')
    site = make_site(
        site_users=[(1, 5)],
        site_posts=[(1, 1, 1)],
        rep_events=[event],
        rep_json_lines=[(1, 1, line)],
    )
    for _ in range(2):
        assert_rows_equal(run_update(), [(1, 20)])
    all_stages = pop_skipped_stages(caplog)
    assert {
        "site_users",
        "site_posts",
        "crawled_events",
        "exported_events",
        "series",
    } < all_stages

    write_rows(
        site.folder / "rep_json_lines.parquet",
        "rep_json_lines",
        [(1, 1, line), (2, 1, line), (3, 2, line)],
    )
    assert_rows_equal(run_update(), [(1, 40)])
    assert all_stages - pop_skipped_stages(caplog) == {"exported_events", "series"}
    write_rows(site.folder / "rep_events.parquet", "rep_events", [])
    assert_rows_equal(run_update(), [(1, 30)])
