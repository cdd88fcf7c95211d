"""Job registry, keyed by name. Each job takes ``(spark, data_dir)`` and its own options, and returns a DataFrame."""

from tallyweek.plans import (
    checks,
    crawl,
    dataset,
    dumps,
    learning,
    network,
    purge,
    research,
    timeseries,
    updates,
)
from tallyweek.streaming import aggregates
from tallyweek.streaming import crawl as crawl_streams
from tallyweek.streaming import posts as post_streams

JOBS = {
    job.__name__: job
    for job in (
        dumps.convert_dump,
        dumps.load_posts_dump,
        dumps.infer_dump_schema,
        dumps.load_inferred_dump,
        dumps.quarantine_dump_lines,
        dumps.load_reputation_json,
        updates.upsert_users_dump,
        updates.diff_posts_dump,
        updates.append_post_history_dump,
        updates.merge_recrawled_events,
        updates.refresh_weekly_reputation,
        updates.upsert_posts_dump,
        updates.upsert_votes_dump,
        dataset.update_study_dataset,
        purge.purge_closed_accounts,
        crawl.enqueue_start_urls,
        crawl.enqueue_user_range,
        crawl.reopen_changed_users,
        crawl.crawl_round,
        crawl.crawl_until_done,
        crawl.export_reputation_events,
        crawl.crawl_and_export_events,
        crawl.requeue_unusable_pages,
        crawl.frontier_progress,
        crawl.frontier_next_batch,
        crawl.discover_links,
        crawl.parse_page_rows,
        timeseries.build_weekly_timeseries,
        timeseries.export_eligible_users,
        timeseries.export_weekly_posts,
        timeseries.export_weekly_reputation,
        timeseries.export_week_matrices,
        timeseries.raw_sources_to_timeseries,
        timeseries.join_posts_users_votes,
        timeseries.reputation_from_votes,
        timeseries.timeseries_from_votes,
        checks.check_references,
        checks.audit_timeseries_inputs,
        checks.missing_detail_pages,
        checks.check_group_totals,
        checks.user_crawl_coverage,
        checks.failed_fetch_report,
        checks.reconcile_votes_with_events,
        checks.reconcile_profile_reputation,
        checks.earners_without_answers,
        research.running_reputation,
        research.reputation_milestones,
        research.reputation_at_post_time,
        research.weekly_leaderboard,
        research.reputation_concentration,
        research.reputation_by_post_age,
        research.reputation_source_rollup,
        research.milestone_event_study,
        research.downvote_matched_comparison,
        research.signup_cohort_retention,
        research.tenure_activity_curve,
        research.site_weekly_totals,
        research.activity_streaks,
        research.smoothed_weekly_series,
        research.reputation_spikes,
        research.lagged_metric_correlations,
        research.user_survival_curve,
        research.question_outcomes,
        research.post_version_feedback,
        research.answer_standing_at_vote,
        research.export_user_timelines,
        research.tag_weekly_activity,
        research.approx_active_users,
        research.approx_weekly_gain_quantiles,
        research.approx_frequent_tag_pairs,
        research.sample_users_by_reputation,
        research.bootstrap_milestone_effect,
        research.feedback_effect_regression,
        network.expertise_rank,
        network.answer_network_components,
        network.answer_network_communities,
        network.similar_answerers,
        learning.predict_user_dropout,
        learning.forecast_user_answers,
        learning.cluster_user_roles,
        learning.factor_answer_matrix,
        learning.predict_accepted_answer,
        learning.activity_state_model,
        aggregates.stream_dump_votes,
        aggregates.stream_weekly_metrics,
        aggregates.stream_reputation_totals,
        aggregates.stream_fetch_health,
        crawl_streams.stream_frontier_updates,
        crawl_streams.stream_page_events,
        post_streams.stream_quick_answers,
        post_streams.stream_editing_sessions,
    )
}
