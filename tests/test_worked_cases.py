"""Test data quality checks and research jobs against hand-computed results for ties, nulls and boundary values."""

from datetime import date, datetime, timedelta

import pytest

from tallyweek.plans import checks, research
from tallyweek.sources.tables import SiteData
from tallyweek.studies import reputation
from tests.support import assert_rows_equal, count_shuffled_rows

WEEK_ZERO = datetime(2008, 7, 27)


def week_to_datetime(week: int, seconds: float = 0) -> datetime:
    return WEEK_ZERO + timedelta(weeks=week, seconds=seconds)


def at(week: int, seconds: float = 0) -> str:
    return week_to_datetime(week, seconds).isoformat()


def gain(user_id: int | None, event_time: str | None, delta: object) -> tuple:
    return (user_id, event_time, "bonus", str(delta))


def make_posts(*weeks: int, owner: int = 1, kind: int = 2) -> list[tuple]:
    return [
        (1_000 * owner + 100 * kind + index, kind, owner, at(week))
        for index, week in enumerate(weeks)
    ]


@pytest.fixture
def run(spark, make_site):
    """Run a job on the given tables. By default, users 1 and 2 are established; user 3 is just below the threshold."""
    return lambda job, **tables: job(
        spark,
        make_site(**{"site_users": [(1, 1_000), (2, 1_000), (3, 999)]} | tables).path,
    )


def test_input_audit_assigns_first_matching_outcome(run):
    posts = [
        (1, 1, None),
        (2, 1, -1),
        (3, 1, 9),
        (4, 1, 3),
        (5, 4, 1, "soon"),
        (6, 4, 1, at(0, -0.001)),
    ]
    posts += [(7, None, 1, at(0)), (8, 2, 1, at(0))]
    result = run(
        checks.audit_timeseries_inputs,
        site_posts=posts,
        rep_events=[(2, None), (1, at(0)), (1, at(0))],
    )
    outcomes = (
        "placeholder",
        "unknown_user",
        "low_reputation",
        "bad_time",
        "before_start",
        "other_type",
        "counted",
    )
    other_rows = [
        ("posts", "no_user", 1, 0),
        ("events", "no_posts", 1, 1),
        ("events", "counted", 2, 1),
    ]
    assert_rows_equal(
        result, [("posts", outcome, 1, 1) for outcome in outcomes] + other_rows
    )


def test_vote_reconciliation_subtracts_retracted_upvotes(run):
    votes = [
        (1, "upvote"),
        (1, "upvote"),
        (1, "unupvote"),
        (2, "Upvote"),
        (3, "unupvote"),
        (None, "downvote"),
    ]
    events = [
        (1, None, event_type, None, None, post_id) for post_id, event_type in votes
    ]
    result = run(
        checks.reconcile_votes_with_events,
        site_votes=[(1, 1, 2), (2, 2, 2), (3, 4, 3), (4, 5, 1)],
        rep_events=events,
    )
    assert_rows_equal(result, [(2, 1, 0, 0, 0), (3, 0, -1, 0, 0), (4, 0, 0, 1, 0)])


def test_reputation_reconciliation_handles_missing_profiles_or_events(run):
    events = [
        gain(1, None, 7),
        gain(1, None, 7),
        gain(1, None, "2.0"),
        gain(4, None, -1),
        gain(-1, None, 5),
    ]
    result = run(
        checks.reconcile_profile_reputation,
        site_users=[(-1, 1), (1, 10), (2, None), (3, 5)],
        rep_events=events,
    )
    expected = [
        (1, True, 10, 3, 1, 14, -4),
        (2, True, None, 0, 0, 0, None),
        (3, True, 5, 0, 0, 0, 5),
    ]
    assert_rows_equal(result, [*expected, (4, False, None, 1, 0, -1, None)])


def test_earners_without_answers_includes_owners_of_other_post_types(run):
    events = [
        (1, None, "upvote", "10", 2, 5),
        (1, None, "downvote", "x", 2, 5),
        (1, None, "accept", "15", 2, 6),
    ]
    events += [
        (2, None, "downvote", "-2", 2, None),
        (2, None, "upvote", "5", 1, 7),
        (3, None, "upvote", "10", 2, 8),
    ]
    result = run(
        checks.earners_without_answers, site_posts=[(9, None, 1)], rep_events=events
    )
    assert_rows_equal(result, [(1, 2, 1, 10, True), (2, 1, 0, -2, False)])


def test_fetch_recovery_time_is_measured_from_first_failure(run):
    attempts = [
        ("a", 0, 200),
        ("a", 1, None),
        ("a", 1, None),
        ("a", 1, 429),
        ("a", 1, 400),
        ("a", 3.9, 404),
    ]
    attempts += [
        ("b", 0, 503),
        ("b", 5, None),
        ("c", 0, 399),
        ("d", 2, 500),
        ("d", 2, 200),
    ]
    result = run(
        checks.failed_fetch_report,
        crawl_responses=[
            (url, 1, week_to_datetime(0, seconds), status)
            for url, seconds, status in attempts
        ],
    )
    expected = [
        ("a", 5, 3, 1, week_to_datetime(0, 1), 429, week_to_datetime(0, 3.9), 2),
        ("b", 2, 2, 1, week_to_datetime(0), None, None, None),
    ]
    assert_rows_equal(
        result,
        [
            *expected,
            ("d", 2, 1, 0, week_to_datetime(0, 2), 500, week_to_datetime(0, 2), 0),
        ],
    )


def test_running_reputation_peak_can_be_negative(run):
    events = [
        gain(1, at(0, -1), 99),
        gain(1, at(1), -5),
        gain(1, at(3, -1), -1),
        gain(2, at(3), "x"),
        gain(3, at(9), 1),
    ]
    result = run(research.running_reputation, rep_events=events)
    assert_rows_equal(
        result,
        [(1, 1, -5, -5, -5), (1, 2, -1, -6, -5), (1, 3, 0, -6, -5), (2, 3, 0, 0, 0)],
    )


def test_milestones_sum_events_with_same_timestamp(run):
    events = [
        gain(1, at(0), 150),
        gain(1, at(0), -51),
        gain(1, at(1), 1),
        gain(1, at(2), -99),
        gain(2, at(-1), 1_000),
    ]
    result = run(
        research.reputation_milestones,
        site_users=[(1, 1, at(1, 1)), (2, None)],
        rep_events=events,
    )
    assert_rows_equal(
        result,
        [
            (1, 100, week_to_datetime(1), 100, -1),
            *((2, level, week_to_datetime(-1), 1_000, None) for level in (100, 1_000)),
        ],
    )


def test_milestone_is_recorded_despite_same_day_reputation_drop(run):
    events = [
        gain(1, at(0), 90),
        gain(1, at(1), 10),
        gain(1, at(1, 1), -60),
        gain(1, at(2), 500),
    ]
    events += [
        gain(2, at(0), -500),
        gain(2, at(1), -50),
        gain(2, at(1, 1), 600),
        gain(2, at(2), 50),
    ]
    result = run(research.reputation_milestones, rep_events=events)
    assert_rows_equal(
        result,
        [
            (1, 100, week_to_datetime(1), 100, None),
            (2, 100, week_to_datetime(2), 100, None),
        ],
    )


def test_milestones_handle_duplicates_malformed_events_and_large_deltas(run):
    events = [
        gain(1, at(0), "x"),
        gain(1, None, 500),
        *2 * [gain(1, at(1), 50)],
        gain(None, at(0), 500),
    ]
    events += [
        gain(2, at(0, second), sign * 2**62) for second, sign in enumerate([1, -1, 1])
    ]
    result = run(
        research.reputation_milestones, site_users=[(1,), (1,), (2,)], rep_events=events
    )
    large_delta_rows = [
        (2, level, week_to_datetime(0), 2**62, None) for level in (100, 1_000, 10_000)
    ]
    assert_rows_equal(
        result, [*2 * [(1, 100, week_to_datetime(1), 100, None)], *large_delta_rows]
    )


def test_first_event_can_reach_non_positive_milestone(spark, make_site):
    data = SiteData(
        spark,
        make_site(
            site_users=[(1,)], rep_events=[gain(1, at(0), -3), gain(1, at(1), 3)]
        ).path,
    )
    result = reputation.find_milestone_crossings(data.users(), data.events(), [-5, 0])
    assert_rows_equal(
        result,
        [(1, -5, week_to_datetime(0), -3, None), (1, 0, week_to_datetime(1), 0, None)],
    )


def test_days_far_from_milestones_are_pruned_to_limit_shuffle(run):
    result = run(
        research.reputation_milestones,
        rep_events=[gain(1, at(week), 10) for week in range(500)],
    )
    # Each event is on its own day and is shuffled three times: to be merged, to group by day, and as a daily total.
    assert count_shuffled_rows(result) < 3 * 500 + 20


def test_reputation_at_post_time_counts_only_strictly_earlier_events(run):
    posts = [
        (1, 1, 9, at(0)),
        (2, 5, 9, at(0, 0.001)),
        (3, 1, -1, at(1)),
        (4, 1, 9, None),
    ]
    result = run(
        research.reputation_at_post_time,
        site_posts=posts,
        rep_events=[gain(9, at(0), 5), gain(9, at(0), "x")],
    )
    assert_rows_equal(result, [(1, 9, 0, 0, None), (2, 9, 2, 5, week_to_datetime(0))])


def test_reputation_at_post_time_counts_only_events_and_keeps_duplicate_posts(run):
    posts = [
        (1, 1, 9, at(0)),
        (2, 1, 9, at(0, 1)),
        (3, 1, 9, at(2)),
        *2 * [(4, 1, 9, at(3))],
        (5, 1, None, at(3)),
    ]
    events = [
        gain(9, at(1), 5),
        gain(9, at(1, 0.5), None),
        gain(9, None, 7),
        gain(None, at(0), 7),
    ]
    result = run(research.reputation_at_post_time, site_posts=posts, rep_events=events)
    assert_rows_equal(
        result,
        [
            (1, 9, 0, 0, None),
            (2, 9, 0, 0, None),
            *((post_id, 9, 2, 5, week_to_datetime(1, 0.5)) for post_id in (3, 4, 4)),
        ],
    )


def test_leaderboard_breaks_ties_by_user_id_and_keeps_previous_rank_outside_top_ten(
    run,
):
    events = [gain(user_id, at(0), 0) for user_id in (-1, *range(1, 12))] + [
        gain(11, at(1), -3),
        gain(1, at(2), 4),
    ]
    expected = [(0, user_id, user_id, 0, None) for user_id in range(1, 11)] + [
        (1, 1, 11, -3, 11),
        (2, 1, 1, 4, None),
    ]
    assert_rows_equal(run(research.weekly_leaderboard, rep_events=events), expected)


def test_concentration_aggregates_positive_gains_by_utc_year(run):
    events = [
        gain(user_id, "2010-01-01T00:30:00+01:00", delta)
        for user_id, delta in enumerate([1, 1, 2, 4, 0, -3])
    ]
    result = run(
        research.reputation_concentration,
        rep_events=[*events, gain(1, "2010-01-01", 7)],
    )
    assert_rows_equal(
        result, [(2009, 4, 8, 10 / 32, 0.5, 1), (2010, 1, 7, 0.0, 1.0, 7)]
    )


def test_post_age_week_boundary_has_millisecond_precision(run):
    user_times = [
        (1, at(0)),
        (1, at(0, 0.5)),
        (1, at(1, 0.499)),
        (1, at(1, 0.5)),
        (2, at(1)),
    ]
    events = [
        (user_id, event_time, "upvote", "10", 1, 5)
        for user_id, event_time in user_times
    ]
    result = run(
        research.reputation_by_post_age,
        site_posts=[(5, 2, 1, at(0, 0.5))],
        rep_events=events,
    )
    assert_rows_equal(result, [(2, 0, 2, 1, 20, 2 / 3), (2, 1, 1, 1, 10, 1.0)])


def test_rollup_distinguishes_null_groups_from_subtotals(run):
    result = run(
        research.reputation_source_rollup,
        rep_events=[(1, None, "a", "5"), (1, None, "A", "-2"), (2, None, "a", "x")],
    )
    subtotals = [(level, None, None, None, 3, 2, 5, 2) for level in (0, 1, 2)]
    assert_rows_equal(
        result,
        [
            *subtotals,
            (3, None, None, "a", 2, 2, 5, 0),
            (3, None, None, "A", 1, 1, 0, 2),
        ],
    )


def test_inactive_week_is_spike_after_large_losses_despite_smaller_last_loss(run):
    events = [gain(1, at(week), -60) for week in range(7)] + [gain(1, at(7), -45)]
    events += [gain(2, at(7), 500), gain(2, at(20), 49), gain(2, at(30), 50)]
    assert_rows_equal(
        run(research.reputation_spikes, rep_events=events),
        [(1, 8, 0, -58.125, 24.609375), (2, 30, 50, 0.0, 0.0)],
    )


def test_retention_extends_to_month_of_latest_post(run):
    users = [
        (1, 1, "2009-12-31T23:59:59"),
        (2, None, "2009-12-01"),
        (3, 1, "2010-03-01"),
        (-1, 1, "2009-12-01"),
    ]
    posts = [
        (1, 4, 1, "2010-01-01"),
        (2, 1, 1, "2010-01-31"),
        (3, 1, 2, "2009-11-30"),
        (4, 1, None, "2010-02-01"),
    ]
    result = run(research.signup_cohort_retention, site_users=users, site_posts=posts)
    assert_rows_equal(
        result,
        [
            (date(2009, 12, 1), month, 2, active, active / 2)
            for month, active in enumerate([0, 1, 0])
        ],
    )


def test_tenure_ignores_activity_before_sign_up(run):
    users = [
        (1, 1_000, at(0)),
        (2, 1_000, at(1)),
        (3, 1_000, at(-1)),
        (4, 1_000, at(2)),
    ]
    posts = make_posts(0, 0) + make_posts(0, 1, owner=2, kind=1)
    result = run(
        research.tenure_activity_curve,
        site_users=users,
        site_posts=posts,
        rep_events=[gain(1, at(1), 6)],
    )
    assert_rows_equal(result, [(0, 2, 0.5, 1.0, 0.0), (1, 1, 0.0, 0.0, 6.0)])


def test_site_totals_keep_ownerless_posts_and_empty_weeks(run):
    posts = make_posts(-1, 0, 2) + [
        (1, 1, None, at(0)),
        (2, 5, 9, at(2)),
        (3, 1, -1, at(7)),
    ]
    result = run(
        research.site_weekly_totals,
        site_users=[(1, 1, at(0))],
        site_posts=posts,
        rep_events=[gain(9, at(2), -4)],
    )
    assert_rows_equal(
        result, [(0, 1, 1, 1, 1, 1, 0), (1, 0, 0, 0, 0, 0, 0), (2, 0, 0, 1, 2, 1, -4)]
    )


def test_wiki_post_does_not_extend_activity_streak(run):
    result = run(
        research.activity_streaks,
        site_posts=make_posts(-1, 0, 1, 1, 3)
        + make_posts(2, kind=4)
        + make_posts(0, owner=3),
    )
    assert_rows_equal(result, [(1, 0, 1, 3, None), (1, 3, 3, 1, 1)])


def test_churn_requires_more_than_twelve_inactive_weeks(run):
    users = [
        (1, 1_000, at(0), at(7)),
        (2, 1_000, at(1), at(8)),
        (3, 1_000, at(0), at(20)),
    ]
    users += [(4, None, at(0), at(0)), (5, 1, at(40, 1), at(40))]
    result = run(research.user_survival_curve, site_users=users)
    assert_rows_equal(
        result,
        [
            ("established", 7, 3, 1, 1, 2 / 3),
            ("established", 20, 1, 0, 1, 2 / 3),
            ("other", 0, 1, 1, 0, 0.0),
        ],
    )


def test_event_study_counts_users_only_within_calendar_range(run):
    events = [gain(1, at(0), 1_000), gain(2, at(0), 999), gain(2, at(1), 1)]
    result = run(
        research.milestone_event_study,
        site_posts=make_posts(0, 0, 1),
        rep_events=events,
    )
    expected_answers = [
        ("answer", -1, 1, 0.0, None),
        ("answer", 0, 2, 1.0, 1.0),
        ("answer", 1, 1, 1.0, None),
    ]
    assert_rows_equal(
        result,
        [
            *expected_answers,
            ("question", -1, 1, 0.0, None),
            ("question", 0, 2, 0.0, 0.0),
            ("question", 1, 1, 0.0, None),
        ],
    )


def test_controls_match_on_capped_counts_within_a_quarter(run):
    posts = make_posts(4, 4, 4, 13) + make_posts(5, 5, 5, 5, 9, 17, owner=2)
    events = [(1, at(week), "downvote", "-2", 2) for week in (4, 4, 13)] + [
        (2, at(5), "downvote", "-2", 1)
    ]
    result = run(
        research.downvote_matched_comparison, site_posts=posts, rep_events=events
    )
    assert_rows_equal(result, [(1, 4, 0, 1, 1.0), (1, 13, 0, 0, None)])


def test_moving_average_uses_partial_window_for_initial_weeks(run):
    result = run(
        research.smoothed_weekly_series,
        site_posts=make_posts(0),
        rep_events=[gain(1, at(4), 8)],
    )
    means = [(1.0, 0.0), (1 / 2, 0.0), (1 / 3, 0.0), (1 / 4, 0.0), (0.0, 2.0)]
    assert_rows_equal(
        result, [(1, week, *pair, 0.5 ** (week / 4)) for week, pair in enumerate(means)]
    )


def test_correlation_is_null_for_constant_series_or_single_pair(run):
    result = run(research.lagged_metric_correlations, site_posts=make_posts(0, 2, 4))
    autocorrelation_df = result.filter(
        "lead_metric = 'answer' AND follow_metric = 'answer'"
    ).drop("lead_metric", "follow_metric")
    assert_rows_equal(
        autocorrelation_df, [(1, 4, -1.0), (2, 3, 1.0), (3, 2, -1.0), (4, 1, None)]
    )
    assert result.filter("correlation IS NULL").count() == 61


def test_question_outcomes_break_timestamp_ties_for_first_answer_and_closure(run):
    posts = [(1, 1, 1, at(0, 0.5), None, 9), (2, 1, 1, None, None, 6), (3, 1, 1, at(0))]
    posts += [
        (5, 2, 1, at(0), 1),
        (4, 2, 1, at(0), 1),
        (6, 2, 1, None, 2),
        (9, 2, 1, at(1), 2),
    ]
    history = [
        (1, 11, 1, at(1)),
        (2, 10, 1, at(1)),
        (3, 11, 1, None),
        (4, 5, 1, None),
        (5, 2, 1, at(0)),
        (6, 10, 2, None),
    ]
    result = run(research.question_outcomes, site_posts=posts, post_history=history)
    assert_rows_equal(
        result,
        [
            (1, 2, 4, -1, False, 1, True),
            (2, 2, 9, None, True, 0, False),
            (3, 0, None, None, False, 0, False),
        ],
    )


def test_answers_inherit_tags_from_question_with_null_creation_date(run):
    posts = [
        (1, 1, None, None, None, None, None, None, "<a><a><A><>"),
        (2, 2, None, at(1), 1),
        (3, 2, 1, at(1), 99),
    ]
    result = run(
        research.tag_weekly_activity,
        site_posts=posts,
        rep_events=[(9, at(2), "upvote", "10", None, 2)],
    )
    assert_rows_equal(
        result,
        [
            (tag, *week_row)
            for tag in "aA"
            for week_row in ((1, 0, 1, 0), (2, 0, 0, 10))
        ],
    )


def test_vote_at_edit_timestamp_is_attributed_to_new_version(run):
    history = [
        (2, 1, 7, at(0), 5),
        (1, 2, 7, at(0), None),
        (3, 5, 7, at(1), 6),
        (4, 10, 7, at(2), 6),
        (5, 4, 8, at(0), 6),
    ]
    votes = [
        (at(0, -1), "upvote"),
        (at(1, -0.001), "upvote"),
        (at(1), "upvote"),
        (at(1), "upvote"),
        (at(3), "downvote"),
    ]
    events = [
        (1, event_time, event_type, None, None, post_id)
        for event_time, event_type in [*votes, (None, "upvote")]
        for post_id in (7, 9)
    ]
    result = run(
        research.post_version_feedback, post_history=history, rep_events=events
    )
    expected = [
        (7, 1, None, week_to_datetime(0), week_to_datetime(1), 1, 0),
        (7, 2, 6, week_to_datetime(1), None, 2, 1),
    ]
    assert_rows_equal(result, [*expected, (8, 1, 6, week_to_datetime(0), None, 0, 0)])
