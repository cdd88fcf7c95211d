"""Check that every job with a SQL equivalent returns the same rows as its SQL statement."""

import pytest

from tallyweek.plans import (
    checks,
    crawl,
    crawl_sql,
    dumps,
    dumps_sql,
    purge,
    purge_sql,
    research,
    timeseries,
    timeseries_sql,
    updates,
    updates_sql,
)
from tallyweek.streaming import aggregates, aggregates_sql, posts, posts_sql
from tallyweek.streaming import crawl as live_crawl
from tallyweek.streaming import crawl_sql as live_crawl_sql
from tallyweek.studies import (
    audits_sql,
    cohorts_sql,
    content_sql,
    crawl_health_sql,
    effects_sql,
    reputation_sql,
    series_sql,
    standings_sql,
    timelines_sql,
    versions_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    crawl.enqueue_start_urls: crawl_sql.QUEUED_START_URLS_SQL,
    crawl.crawl_round: crawl_sql.NEXT_URL_TABLE_SQL,
    crawl.frontier_progress: crawl_sql.PROGRESS_SQL,
    crawl.frontier_next_batch: crawl_sql.NEXT_BATCH_SQL,
    crawl.discover_links: crawl_sql.LINK_GRAPH_SQL,
    dumps.load_reputation_json: dumps_sql.LOADED_EVENTS_SQL,
    updates.refresh_weekly_reputation: updates_sql.REFRESHED_WEEKLY_REPUTATION_SQL,
    timeseries.build_weekly_timeseries: timeseries_sql.WEEKLY_SERIES_SQL,
    timeseries.export_eligible_users: timeseries_sql.ELIGIBLE_USERS_SQL,
    timeseries.export_weekly_posts: timeseries_sql.WEEKLY_POSTS_SQL,
    timeseries.export_weekly_reputation: timeseries_sql.WEEKLY_REPUTATION_SQL,
    timeseries.export_week_matrices: timeseries_sql.WEEK_MATRICES_SQL,
    timeseries.join_posts_users_votes: timeseries_sql.POSTS_USERS_VOTES_SQL,
    timeseries.reputation_from_votes: timeseries_sql.VOTE_EVENTS_SQL,
    timeseries.timeseries_from_votes: timeseries_sql.SERIES_FROM_VOTES_SQL,
    checks.check_references: audits_sql.ORPHANED_FOREIGN_KEYS_SQL,
    checks.audit_timeseries_inputs: audits_sql.INPUT_OUTCOMES_SQL,
    checks.reconcile_votes_with_events: audits_sql.VOTE_MISMATCHES_SQL,
    checks.reconcile_profile_reputation: audits_sql.REPUTATION_RECONCILIATION_SQL,
    checks.earners_without_answers: audits_sql.USERS_WITH_MISSING_ANSWERS_SQL,
    checks.failed_fetch_report: crawl_health_sql.FAILED_FETCHES_SQL,
    research.running_reputation: reputation_sql.WEEKLY_REPUTATION_SQL,
    research.reputation_milestones: reputation_sql.MILESTONE_CROSSINGS_SQL,
    research.reputation_at_post_time: reputation_sql.REPUTATION_BEFORE_POSTS_SQL,
    research.weekly_leaderboard: reputation_sql.WEEKLY_LEADERBOARD_SQL,
    research.reputation_concentration: reputation_sql.GAIN_CONCENTRATION_SQL,
    research.reputation_by_post_age: reputation_sql.EARNINGS_BY_POST_AGE_SQL,
    research.reputation_source_rollup: reputation_sql.REPUTATION_SOURCES_SQL,
    research.reputation_spikes: reputation_sql.SPIKES_SQL,
    research.signup_cohort_retention: cohorts_sql.COHORT_RETENTION_SQL,
    research.tenure_activity_curve: cohorts_sql.TENURE_CURVE_SQL,
    research.site_weekly_totals: cohorts_sql.WEEKLY_SITE_TOTALS_SQL,
    research.activity_streaks: cohorts_sql.POSTING_STREAKS_SQL,
    research.user_survival_curve: cohorts_sql.SURVIVAL_CURVES_SQL,
    research.milestone_event_study: effects_sql.MILESTONE_PROFILE_SQL,
    research.downvote_matched_comparison: effects_sql.DOWNVOTE_MATCHES_SQL,
    research.smoothed_weekly_series: series_sql.SMOOTHED_METRICS_SQL,
    research.lagged_metric_correlations: series_sql.LAGGED_CORRELATIONS_SQL,
    research.question_outcomes: content_sql.QUESTION_OUTCOMES_SQL,
    research.post_version_feedback: versions_sql.VOTES_BY_VERSION_SQL,
    research.answer_standing_at_vote: standings_sql.STANDINGS_AT_VOTES_SQL,
    research.export_user_timelines: timelines_sql.USER_TIMELINES_SQL,
    purge.purge_closed_accounts: purge_sql.PURGE_COUNTS_SQL,
    research.tag_weekly_activity: content_sql.WEEKLY_TAG_METRICS_SQL,
    research.approx_frequent_tag_pairs: content_sql.FREQUENT_TAG_PAIRS_SQL,
    aggregates.stream_weekly_metrics: aggregates_sql.WEEKLY_METRICS_SQL,
    aggregates.stream_reputation_totals: aggregates_sql.REPUTATION_TOTALS_SQL,
    aggregates.stream_fetch_health: aggregates_sql.FETCH_HEALTH_SQL,
    live_crawl.stream_frontier_updates: live_crawl_sql.LIVE_URL_TABLE_SQL,
    posts.stream_quick_answers: posts_sql.QUICK_ANSWERS_SQL,
    posts.stream_editing_sessions: posts_sql.EDITING_SESSIONS_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_QUERY, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, site, job):
    assert_matches_sql(job(spark, site.path), site, SQL_BY_QUERY[job])
