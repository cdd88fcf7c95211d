"""Tests comparing sketches, sampling and bootstrap estimates with exact counts."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyweek.operators.facts_sql import FACTS
from tallyweek.operators.frames import create_small_df
from tallyweek.plans import research
from tallyweek.plans.timeseries_sql import WEEKLY_SERIES_SQL
from tallyweek.sources.tables import SiteData
from tallyweek.studies import effects, estimates
from tallyweek.studies.effects_sql import POSTS_BEFORE_AND_AFTER_SQL
from tests.support import assert_rows_equal, collect_rows


def test_active_users_are_estimated_within_five_percent(spark, site):
    users_by_week = defaultdict(set)
    activity_sql = "SELECT user_id, week_id FROM post_facts UNION SELECT user_id, week_id FROM event_facts"
    for user, week in collect_rows(
        site.sql(f"{FACTS} FROM ({activity_sql}) WHERE user_id <> -1 AND week_id >= 0")
    ):
        users_by_week[week].add(user)
    weekly_rows = sorted(collect_rows(research.approx_active_users(spark, site.path)))
    assert [row.week_id for row in weekly_rows] == list(range(max(users_by_week) + 1))
    for week, *approx_counts in weekly_rows:
        for window_size, estimate in zip(
            (1, 4, 52, week + 1), approx_counts, strict=True
        ):
            exact = len(
                set().union(*(users_by_week[week - lag] for lag in range(window_size)))
            )
            assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_gain_quantiles_are_within_rank_error_bound(spark, site):
    gains_sql = f"{FACTS} SELECT week_id, list(repsum ORDER BY repsum) FROM gains WHERE user_id <> -1 GROUP BY ALL"
    gains = dict(collect_rows(site.sql(gains_sql)))
    weekly_rows = collect_rows(research.approx_weekly_gain_quantiles(spark, site.path))
    assert sorted(row[:2] for row in weekly_rows) == sorted(
        (week, len(values)) for week, values in gains.items()
    )
    for week, count, *quantiles in weekly_rows:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [
                rank for rank, gain in enumerate(gains[week], start=1) if gain == value
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )


def test_sample_includes_full_history_of_sampled_users(spark, site, out_dir):
    sampled = {
        user.user_id: user
        for user in collect_rows(
            research.sample_users_by_reputation(spark, site.path, out_dir)
        )
    }
    high_rep_ids = {
        user.user_id
        for user in site.rows("site_users")
        if (user.reputation or 0) >= 10_000
    } - {-1}
    assert {
        user.user_id for user in sampled.values() if user.rep_band == "high"
    } == high_rep_ids
    posts = [post for post in site.rows("site_posts") if post.owner_user_id in sampled]
    events = [event for event in site.rows("rep_events") if event.user_id in sampled]
    post_counts = Counter(post.owner_user_id for post in posts)
    event_counts = Counter(row.user_id for row in events)
    assert all(
        row[3:] == (post_counts[user], event_counts[user])
        for user, row in sampled.items()
    )
    sample = SiteData(spark, f"{out_dir}/sample")
    assert_rows_equal(sample.table("site_posts"), posts)
    assert_rows_equal(sample.table("rep_events"), events)


def test_stratified_sample_matches_band_rates_and_selects_users_independently(spark):
    users_df = spark.range(-1, 40_000).selectExpr(
        "id AS user_id", "array(999, 1000, 10000, NULL)[pmod(id, 4)] reputation"
    )
    sampled = collect_rows(estimates.sample_users_stratified(users_df))
    counts = Counter((user.rep_band, user.sample_weight) for user in sampled)
    assert counts.keys() == {("low", 20), ("middle", 4), ("high", 1)}
    for (_, weight), count in counts.items():
        assert (
            abs(count - 10_000 / weight)
            <= 4 * (10_000 / weight * (1 - 1 / weight)) ** 0.5
        )
    subset_df = users_df.where("user_id < 900").repartition(3)
    assert_rows_equal(
        estimates.sample_users_stratified(subset_df),
        [user for user in sampled if user.user_id < 900],
    )
    assert set(
        collect_rows(estimates.sample_users_stratified(users_df, seed=1))
    ) != set(sampled)


def test_bootstrap_interval_is_deterministic_and_matches_naive_resampling(
    spark, site, settings
):
    actual = sorted(collect_rows(research.bootstrap_milestone_effect(spark, site.path)))
    assert [row.metric for row in actual] == ["answer", "question"]
    users = collect_rows(site.sql(POSTS_BEFORE_AND_AFTER_SQL))
    for row in actual:
        post_counts = np.array(
            sorted(user[2:] for user in users if user.metric == row.metric)
        )
        assert row[1:4] == (len(post_counts), *post_counts.sum(axis=0))
        if not post_counts.any():
            assert row[4:] == (None, None, None)
            continue
        assert row.after_share == pytest.approx(
            post_counts[:, 1].sum() / post_counts.sum()
        )
        replicate_totals = (
            np.random.default_rng(1)
            .choice(post_counts, (20_000, len(post_counts)))
            .sum(axis=1)
        )
        shares = [
            after / (before + after)
            for before, after in replicate_totals
            if before + after
        ]
        p01, p05, p95, p99 = np.quantile(
            shares, [0.01, 0.05, 0.95, 0.99], method="inverted_cdf"
        )
        assert p01 <= row.ci_low <= p05 and p95 <= row.ci_high <= p99
    settings("spark.sql.adaptive.enabled", False)
    assert (
        sorted(collect_rows(research.bootstrap_milestone_effect(spark, site.path)))
        == actual
    )


def test_bootstrap_replicates_preserve_sample_size(spark):
    rows = [("answer", 1, after, 3) for after in range(200)]
    outcomes_df = create_small_df(
        spark, rows, "metric string, before bigint, after bigint, users bigint"
    )
    assert_rows_equal(
        effects.compute_bootstrap_totals(outcomes_df, seed=3, replicates=50).select(
            "before"
        ),
        50 * [(600,)],
    )


def test_feedback_slopes_match_least_squares_on_dense_panel(spark, site):
    terms = ["answer", "a_upvote", "a_downvote", "a_accept"]
    panel = site.sql(WEEKLY_SERIES_SQL).to_pandas().sort_values(["user_id", "week_id"])
    panel = panel.assign(outcome=panel.groupby("user_id")["answer"].shift(-1)).dropna()
    demeaned = panel - panel.groupby("user_id").transform("mean")
    slopes = np.linalg.lstsq(demeaned[terms], demeaned["outcome"])[0]
    assert_rows_equal(
        research.feedback_effect_regression(spark, site.path),
        [
            (term, slope, len(panel), panel["user_id"].nunique())
            for term, slope in zip(terms, slopes, strict=True)
        ],
    )


def test_feedback_slopes_are_null_for_collinear_terms(spark, make_site):
    days = ("2008-07-28", "2008-08-12", "2008-09-01", "2008-11-01")
    feedback = [*[(days[1], "upvote")] * 3, (days[1], "accept"), (days[2], "downvote")]
    site = make_site(
        site_users=[(1, 1_000)],
        site_posts=[(post_id, 2, 1, day) for post_id, day in enumerate(days)],
        rep_events=[(1, day, text, "1", 2) for day, text in feedback],
    )
    assert_rows_equal(
        research.feedback_effect_regression(spark, site.path).drop("term"),
        4 * [(None, 13, 1)],
    )
