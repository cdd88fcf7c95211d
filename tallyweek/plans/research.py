"""Jobs that run the studies on a data directory. See ``tallyweek.studies`` for details of each."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweek.operators.facts import established
from tallyweek.operators.skew import skew_join
from tallyweek.plans.timeseries import read_panel
from tallyweek.runtime.files import run_concurrently
from tallyweek.runtime.scratch import output_folder
from tallyweek.site import MIN_REPUTATION
from tallyweek.sources.tables import SiteData, write_table
from tallyweek.studies import (
    cohorts,
    content,
    effects,
    estimates,
    reputation,
    series,
    standings,
    timelines,
    versions,
)


def running_reputation(
    spark: SparkSession, data_dir: str, min_rep: int = MIN_REPUTATION
) -> DataFrame:
    """Compute each established user's cumulative reputation and its running maximum by week."""
    data = SiteData(spark, data_dir)
    return reputation.compute_weekly_reputation(
        data.established(min_rep), data.events()
    )


def reputation_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each user's earned points first reached 100, 1,000 and 10,000."""
    data = SiteData(spark, data_dir)
    return reputation.find_milestone_crossings(data.users(), data.events())


def reputation_at_post_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each post with its owner's earned reputation as of the post's creation time."""
    data = SiteData(spark, data_dir)
    return reputation.compute_reputation_before_posts(data.posts(), data.events())


def weekly_leaderboard(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank the top users by weekly reputation gain, including their rank in the previous week."""
    return reputation.build_weekly_leaderboard(
        SiteData(spark, data_dir).events(), places
    )


def reputation_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of reputation gains across users per year."""
    return reputation.compute_gain_concentration(SiteData(spark, data_dir).events())


def reputation_by_post_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the reputation earned by questions and answers by post age in weeks."""
    data = SiteData(spark, data_dir)
    return reputation.aggregate_earnings_by_post_age(data.posts(), data.events())


def reputation_source_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up event counts and points by year, post type and event text, with subtotals."""
    return reputation.rollup_reputation_sources(SiteData(spark, data_dir).events())


def reputation_spikes(
    spark: SparkSession, data_dir: str, min_rep: int = MIN_REPUTATION
) -> DataFrame:
    """Detect weeks in which an established user's reputation gain spikes above their own baseline."""
    data = SiteData(spark, data_dir)
    return reputation.detect_spikes(data.established(min_rep), data.events())


def milestone_event_study(
    spark: SparkSession, data_dir: str, min_rep: int = MIN_REPUTATION
) -> DataFrame:
    """Average weekly question and answer counts around the 1,000-point milestone, for an event study plot."""
    data = SiteData(spark, data_dir)
    return effects.compute_milestone_profile(
        data.established(min_rep), data.posts(), data.events()
    )


def bootstrap_milestone_effect(
    spark: SparkSession, data_dir: str, min_rep: int = MIN_REPUTATION, seed: int = 0
) -> DataFrame:
    """Estimate a bootstrap confidence interval for the change in posting after the 1,000-point milestone."""
    data = SiteData(spark, data_dir)
    return effects.estimate_milestone_effect(
        data.established(min_rep), data.posts(), data.events(), seed=seed
    )


def downvote_matched_comparison(
    spark: SparkSession, data_dir: str, min_rep: int = MIN_REPUTATION
) -> DataFrame:
    """Compare answer activity after a downvote against matched control user-weeks with no downvote."""
    data = SiteData(spark, data_dir)
    return effects.match_downvoted_weeks(
        data.established(min_rep), data.posts(), data.events()
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly sign-up cohort that posts in each subsequent month."""
    data = SiteData(spark, data_dir)
    return cohorts.compute_cohort_retention(data.users(), data.posts())


def tenure_activity_curve(
    spark: SparkSession, data_dir: str, min_rep: int = MIN_REPUTATION
) -> DataFrame:
    """Average established users' post counts and reputation gains by account age."""
    data = SiteData(spark, data_dir)
    return cohorts.compute_tenure_curve(
        established(data.users(), min_rep), data.posts(), data.events()
    )


def site_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute site-wide weekly totals of sign-ups, posts, posters and points."""
    data = SiteData(spark, data_dir)
    return cohorts.compute_weekly_site_totals(data.users(), data.posts(), data.events())


def activity_streaks(
    spark: SparkSession, data_dir: str, min_rep: int = MIN_REPUTATION
) -> DataFrame:
    """Split each established user's history into streaks of consecutive posting weeks."""
    data = SiteData(spark, data_dir)
    return cohorts.find_posting_streaks(data.established(min_rep), data.posts())


def user_survival_curve(
    spark: SparkSession, data_dir: str, min_rep: int = MIN_REPUTATION
) -> DataFrame:
    """Estimate account survival curves, treating still-active accounts as right-censored."""
    return cohorts.compute_survival_curves(SiteData(spark, data_dir).users(), min_rep)


def smoothed_weekly_series(
    spark: SparkSession, data_dir: str, min_rep: int = MIN_REPUTATION
) -> DataFrame:
    """Smooth each established poster's weekly answer count and reputation gain."""
    return series.smooth_weekly_metrics(read_panel(spark, data_dir, min_rep))


def lagged_metric_correlations(
    spark: SparkSession, data_dir: str, min_rep: int = MIN_REPUTATION
) -> DataFrame:
    """Correlate each weekly metric with the same user's question and answer counts one to four weeks later."""
    return series.compute_lagged_correlations(read_panel(spark, data_dir, min_rep))


def feedback_effect_regression(
    spark: SparkSession, data_dir: str, min_rep: int = MIN_REPUTATION
) -> DataFrame:
    """Regress next week's answer count on this week's answers and feedback, with user fixed effects."""
    return series.fit_feedback_regression(read_panel(spark, data_dir, min_rep))


def question_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each question's answers, time to first answer, acceptance, edits and closure."""
    data = SiteData(spark, data_dir)
    return content.compute_question_outcomes(data.posts(), data.history())


def post_version_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each post's versions from its edit history, and count the votes per version."""
    data = SiteData(spark, data_dir)
    return versions.count_votes_by_version(data.history(), data.events())


def answer_standing_at_vote(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``vote_standings``: each vote with the answer's score and rank within its question at vote time."""
    data = SiteData(spark, data_dir)
    ranked_df = standings.compute_standings_at_votes(data.posts(), data.votes())
    return write_table(ranked_df, output_folder(spark, out_dir), "vote_standings")


def export_user_timelines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_rep: int = MIN_REPUTATION,
) -> DataFrame:
    """Write ``user_timelines``: each established user's posts, edits and reputation events in chronological order."""
    data = SiteData(spark, data_dir)
    items = timelines.user_timelines(
        data.established(min_rep), data.posts(), data.history(), data.events()
    )
    return write_table(
        items.orderBy("user_id", "item_no"),
        output_folder(spark, out_dir),
        "user_timelines",
    )


def tag_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly series of questions, answers and points per tag."""
    data = SiteData(spark, data_dir)
    return content.compute_weekly_tag_metrics(data.posts(), data.events())


def approx_frequent_tag_pairs(
    spark: SparkSession, data_dir: str, min_share: float = content.MIN_PAIR_SUPPORT
) -> DataFrame:
    """Find the tag pairs that co-occur most frequently on questions."""
    return content.find_frequent_tag_pairs(
        SiteData(spark, data_dir).table("site_posts"), min_share
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active users per week, over trailing 4- and 52-week windows, and to date."""
    data = SiteData(spark, data_dir)
    return estimates.estimate_active_users(data.posts(), data.events())


def approx_weekly_gain_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of users' reputation gains per week."""
    return estimates.estimate_gain_quantiles(SiteData(spark, data_dir).events())


def sample_users_by_reputation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted sample of users stratified by reputation band, with all their posts and events.

    The three tables are written to ``sample``, which other jobs accept as their data directory.
    """
    sample_dir = f"{output_folder(spark, out_dir)}/sample"
    data = SiteData(spark, data_dir)
    sample_df = write_table(
        estimates.sample_users_stratified(data.table("site_users"), seed),
        sample_dir,
        "site_users",
    )

    def copy_sampled_rows(table: str, user_col: str, count_col: str) -> DataFrame:
        df = data.table(table)
        matched_df = skew_join(
            df,
            sample_df.selectExpr(f"user_id AS {user_col}"),
            [user_col],
            df.columns,
            "left_semi",
        )
        output_df = write_table(matched_df.select(*df.columns), sample_dir, table)
        return output_df.groupBy(F.col(user_col).alias("user_id")).agg(
            F.count("*").alias(count_col)
        )

    copy_actions = [
        partial(copy_sampled_rows, "site_posts", "owner_user_id", "post_count"),
        partial(copy_sampled_rows, "rep_events", "user_id", "event_count"),
    ]
    post_counts, event_counts = run_concurrently(spark, copy_actions)
    users = sample_df.select("user_id", "rep_band", "sample_weight")
    return (
        users.join(post_counts, "user_id", "left")
        .join(event_counts, "user_id", "left")
        .fillna(0)
    )
