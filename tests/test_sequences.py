"""Tests for answer standings at vote time and user timelines, using synthetic rows and hand-computed results."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq

from tallyweek.plans import research
from tallyweek.studies import timelines
from tallyweek.studies.standings import compute_standings_at_votes
from tallyweek.studies.timelines_sql import USER_TIMELINES_SQL
from tests.support import assert_matches_sql, assert_rows_equal, collect_rows


def test_standings_use_scores_from_prior_days_and_answers_through_vote_day(
    spark, make_site, out_dir
):
    creation_times = {
        10: "2010-01-01",
        11: "2010-01-02T23:59:59",
        12: "2010-01-04",
        13: "unknown",
    }
    posts = [
        (answer_id, 2, None, created_at, 1)
        for answer_id, created_at in creation_times.items()
    ]
    vote_specs = [
        (10, 3, 1),
        (10, 3, 1),
        (11, 2, 1),
        (11, 2, 2),
        (10, 1, 2),
        (10, 2, 2),
        (10, 2, 4),
        (12, 3, 4),
        (13, 2, 4),
    ]
    votes = [
        (vote_id, post_id, vote_type, f"2010-01-0{day}")
        for vote_id, (post_id, vote_type, day) in enumerate(vote_specs)
    ]
    result_df = research.answer_standing_at_vote(
        spark, make_site(site_posts=posts, site_votes=votes).path, out_dir
    )
    expected = [
        (0, 10, 1, 3, date(2010, 1, 1), 0, 0, 1, False),
        (1, 10, 1, 3, date(2010, 1, 1), 0, 0, 1, False),
        (3, 11, 1, 2, date(2010, 1, 2), 0, 1, 1, False),
        (5, 10, 1, 2, date(2010, 1, 2), -2, 1, 2, False),
        (6, 10, 1, 2, date(2010, 1, 4), -1, 2, 3, True),
        (7, 12, 1, 3, date(2010, 1, 4), 0, 2, 2, False),
    ]
    assert_rows_equal(result_df, expected)
    assert_rows_equal(spark.read.parquet(f"{out_dir}/vote_standings.parquet"), expected)


def test_standings_rank_many_answers_without_pairwise_join(spark):
    """Joining each vote to every competing answer would produce ten billion rows."""
    answers_df = spark.range(100_000).toDF("post_id")
    posts_df = answers_df.selectExpr(
        "*",
        "2 AS post_type_id",
        "1L AS parent_id",
        "timestamp_seconds(0) AS created_at",
    )
    votes_df = answers_df.selectExpr("*", "explode(array(0, 1)) AS day").selectExpr(
        "2 * post_id + day AS vote_id",
        "post_id",
        "IF(post_id % 4 = 0, 2, 3) AS vote_type_id",
        "timestamp_seconds(86400 * day) AS created_at",
    )
    rank_counts_df = (
        compute_standings_at_votes(posts_df, votes_df)
        .groupBy("prior_score", "place", "rival_count")
        .count()
    )
    assert_rows_equal(
        rank_counts_df,
        [(0, 1, 99_999, 100_000), (1, 1, 99_999, 25_000), (-1, 25_001, 99_999, 75_000)],
    )


def test_timeline_breaks_timestamp_ties_by_kind_and_tracks_previous_and_next_action(
    spark, make_site
):
    day1 = datetime(2010, 1, 1)
    day2 = datetime(2010, 1, 2)
    site = make_site(
        site_users=[(1, 5), (2, 4)],
        site_posts=[
            (8, 2, 1, "2010-01-02"),
            (9, 1, 1, "2010-01-02"),
            (7, 1, 1, "never"),
            (6, 1, 2, "2010-01-02"),
        ],
        post_history=[(1, 5, None, "2010-01-02", 1), (2, 2, 9, "2010-01-02", 1)],
        rep_events=[
            *2 * [(1, "2010-01-01", "bonus", "n/a")],
            (1, "2010-01-02", "upvote", "+5", 1, 9),
        ],
    )
    assert_rows_equal(
        research.export_user_timelines(spark, site.path, min_rep=5).drop("user_id"),
        [
            (1, day1, "reputation", None, "bonus", None, None, day2),
            (2, day1, "reputation", None, "bonus", None, None, day2),
            (3, day2, "question", 9, None, None, None, day2),
            (4, day2, "answer", 8, None, None, day2, day2),
            (5, day2, "edit", None, None, None, day2, None),
            (6, day2, "reputation", 9, "upvote", 5, day2, None),
        ],
    )


def test_chunked_timelines_are_complete_and_written_in_order(
    spark, odd_site, out_dir, monkeypatch, settings
):
    monkeypatch.setattr(timelines, "STRETCH_ITEMS", 3)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    research.export_user_timelines(spark, odd_site.path, out_dir, min_rep=1)
    assert_matches_sql(
        research.export_user_timelines(spark, odd_site.path, out_dir),
        odd_site,
        USER_TIMELINES_SQL,
    )
    part_files = sorted(Path(out_dir).glob("user_timelines.parquet/part-*"))
    sort_keys = [
        row[:2]
        for part_file in part_files
        for row in collect_rows(pq.read_table(part_file))
    ]
    assert len(part_files) > 1 and sort_keys == sorted(sort_keys)
