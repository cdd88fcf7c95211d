"""Estimate changes in posting activity around a reputation milestone or after a downvote."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweek.functions.values import total
from tallyweek.operators.facts import answers, filter_by_users
from tallyweek.operators.weekly import (
    POST_METRICS,
    latest_week,
    materialize_weeks,
    user_week_window,
    weekly_activity,
)
from tallyweek.runtime.scratch import materialize
from tallyweek.site import ANSWER

DEFAULT_MILESTONE = 1_000
MILESTONE_WINDOW_WEEKS = 12

# Matching parameters: window size on each side of a user-week, period length, and caps on answer counts.
MATCH_WEEKS = 4
PERIOD_WEEKS = 13
CURRENT_ANSWERS_CAP = 3
PRIOR_ANSWERS_CAP = 5

BOOTSTRAP_REPLICATES = 4_000
_RESAMPLING_BLOCKS = 16


def with_week_offset(activity: DataFrame, milestone: int) -> DataFrame:
    """Filter to users whose cumulative gain reaches ``milestone`` and add week_offset relative to that week."""
    cumulative = activity.withColumn("earned", F.sum("repsum").over(user_week_window()))
    milestone_week = F.expr(f"min(IF(earned >= {milestone}, week_id, NULL))").over(
        Window.partitionBy("user_id")
    )
    aligned = cumulative.withColumn("milestone_week", milestone_week).where(
        "milestone_week IS NOT NULL"
    )
    return aligned.selectExpr("*", "int(week_id - milestone_week) AS week_offset")


def compute_milestone_profile(
    established_users: DataFrame,
    posts: DataFrame,
    events: DataFrame,
    milestone: int = DEFAULT_MILESTONE,
) -> DataFrame:
    """Compute mean question and answer counts, with standard errors, by week offset from the milestone."""
    activity = filter_by_users(weekly_activity(posts, events), established_users)
    activity, last_week = materialize_weeks(
        activity.select("user_id", "week_id", "repsum", *POST_METRICS)
    )
    in_window = with_week_offset(activity, milestone).where(
        f"abs(week_offset) <= {MILESTONE_WINDOW_WEEKS}"
    )
    per_user = in_window.groupBy("user_id", "milestone_week").agg(
        F.expr(
            "map_from_entries(collect_list(struct(week_offset, struct(question, answer)))) AS weeks"
        )
    )
    observed = (
        per_user.selectExpr(
            "*",
            f"explode(sequence(-{MILESTONE_WINDOW_WEEKS}, {MILESTONE_WINDOW_WEEKS})) AS week_offset",
        )
        .where(f"milestone_week + week_offset BETWEEN 0 AND {last_week}")
        .selectExpr(
            "week_offset",
            *(
                f"coalesce(weeks[week_offset].{name}, 0) AS {name}"
                for name in POST_METRICS
            ),
        )
    )
    return (
        observed.unpivot("week_offset", list(POST_METRICS), "metric", "posts")
        .groupBy("metric", "week_offset")
        .agg(
            F.expr("count(*) AS user_count"),
            F.expr("avg(posts) AS mean_value"),
            F.expr("stddev_samp(posts) / sqrt(count(*)) AS std_error"),
        )
    )


def estimate_milestone_effect(
    established_users: DataFrame,
    posts: DataFrame,
    events: DataFrame,
    milestone: int = DEFAULT_MILESTONE,
    seed: int = 0,
) -> DataFrame:
    """Estimate the post-milestone share of posts in the window, with a 95% bootstrap confidence interval.

    Only users observed for ``MILESTONE_WINDOW_WEEKS`` weeks on both sides are included. Resampling is by user.
    """
    aligned = with_week_offset(
        filter_by_users(weekly_activity(posts, events), established_users), milestone
    )
    observed = aligned.where(
        f"milestone_week BETWEEN {MILESTONE_WINDOW_WEEKS} AND {latest_week(posts) - MILESTONE_WINDOW_WEEKS}"
    )
    per_user = (
        observed.where(f"abs(week_offset) <= {MILESTONE_WINDOW_WEEKS}")
        .unpivot(["user_id", "week_offset"], list(POST_METRICS), "metric", "posts")
        .groupBy("user_id", "metric")
        .agg(
            F.expr("sum(IF(week_offset < 0, posts, 0)) AS before"),
            F.expr("sum(IF(week_offset > 0, posts, 0)) AS after"),
        )
    )
    outcome_counts = materialize(
        per_user.groupBy("metric", "before", "after").agg(F.count("*").alias("users"))
    )
    metrics = posts.sparkSession.range(1).select(
        F.explode(F.lit(list(POST_METRICS))).alias("metric")
    )
    totals = (
        metrics.join(outcome_counts, "metric", "left")
        .groupBy("metric")
        .agg(
            total("users").alias("user_count"),
            total(F.expr("users * before")).alias("posts_before"),
            total(F.expr("users * after")).alias("posts_after"),
        )
    )
    intervals = (
        compute_bootstrap_totals(outcome_counts, seed)
        .groupBy("metric")
        .agg(
            F.expr(
                "percentile_disc(0.025) WITHIN GROUP (ORDER BY try_divide(after, before + after)) AS ci_low"
            ),
            F.expr(
                "percentile_disc(0.975) WITHIN GROUP (ORDER BY try_divide(after, before + after)) AS ci_high"
            ),
        )
    )
    shares = totals.selectExpr(
        "*", "try_divide(posts_after, posts_before + posts_after) AS after_share"
    )
    return shares.join(intervals, "metric", "left")


def compute_bootstrap_totals(
    outcome_counts: DataFrame, seed: int, replicates: int = BOOTSTRAP_REPLICATES
) -> DataFrame:
    """Resample each metric's users with replacement and return (metric, replicate, before, after) totals.

    ``outcome_counts`` holds the number of ``users`` per (before, after) pair. Resampling users is a multinomial
    draw over those pairs, which factors exactly into two stages. Every task first derives the same per-block
    draw counts from the shared seed and the block sizes, then samples within its own block.
    """
    with_blocks = outcome_counts.withColumn(
        "block", F.pmod(F.hash("before", "after"), F.lit(_RESAMPLING_BLOCKS))
    )
    sizes = {}
    for metric, block, user_count in (
        with_blocks.groupBy("metric", "block").agg(F.sum("users")).collect()
    ):
        sizes.setdefault(metric, np.zeros(_RESAMPLING_BLOCKS, np.int64))[
            block
        ] = user_count

    def resample_block(key: tuple, pairs: pd.DataFrame) -> pd.DataFrame:
        metric, block = key
        pairs = pairs.sort_values(["before", "after"])
        num_users = sizes[metric].sum()
        draws = np.random.default_rng([seed]).multinomial(
            num_users, sizes[metric] / num_users, replicates
        )[:, block]
        block_rng = np.random.default_rng([seed, block + 1])
        probabilities = pairs["users"].to_numpy() / sizes[metric][block]
        values = pairs[["before", "after"]].to_numpy()
        sums = np.vstack(
            [
                block_rng.multinomial(batch, probabilities) @ values
                for batch in np.array_split(draws, 20)
            ]
        )
        return pd.DataFrame(sums, columns=["before", "after"]).assign(
            metric=metric, replicate=range(replicates)
        )

    # The input is small but compute-heavy, so set the partition count to stop Spark coalescing it into one task.
    partials = (
        with_blocks.repartition(_RESAMPLING_BLOCKS, "metric", "block")
        .groupBy("metric", "block")
        .applyInPandas(
            resample_block,
            "metric string, replicate bigint, before bigint, after bigint",
        )
    )
    return partials.groupBy("metric", "replicate").agg(
        F.sum("before").alias("before"), F.sum("after").alias("after")
    )


def match_downvoted_weeks(
    established_users: DataFrame, posts: DataFrame, events: DataFrame
) -> DataFrame:
    """Compare subsequent answer counts for each downvoted user-week against matched controls with no downvote.

    Only weeks with an answer are included. Matching is on period and capped current and prior answer counts.
    Controls are averaged per stratum (18 per period), which avoids a pairwise join.
    """
    downvotes = events.where(f"post_type_id = {ANSWER} AND rep_text = 'downvote'")
    answer_weeks = filter_by_users(
        weekly_activity(answers(posts), downvotes).where("answer > 0"),
        established_users,
    )

    def sum_answers(start: int, end: int) -> Column:
        return F.coalesce(
            F.sum("answer").over(user_week_window().rangeBetween(start, end)), F.lit(0)
        )

    window_sums = {
        "answers_before": sum_answers(-MATCH_WEEKS, -1),
        "answers_after": sum_answers(1, MATCH_WEEKS),
    }
    user_weeks = materialize(
        answer_weeks.withColumns(window_sums)
        .where(f"week_id BETWEEN {MATCH_WEEKS} AND {latest_week(posts) - MATCH_WEEKS}")
        .selectExpr(
            "user_id",
            "week_id",
            "answers_after",
            "a_downvote > 0 AS treated",
            f"week_id div {PERIOD_WEEKS} AS period",
            f"least(answer, {CURRENT_ANSWERS_CAP}) AS level_now",
            f"least(answers_before, {PRIOR_ANSWERS_CAP}) AS level_before",
        )
    )
    stratum_keys = ["period", "level_now", "level_before"]
    controls = (
        user_weeks.where("NOT treated")
        .groupBy(*stratum_keys)
        .agg(
            F.count("*").alias("control_count"),
            F.avg("answers_after").alias("control_mean"),
        )
    )
    matched = (
        user_weeks.where("treated")
        .join(F.broadcast(controls), stratum_keys, "left")
        .fillna(0, "control_count")
    )
    return matched.select(
        "user_id", "week_id", "answers_after", "control_count", "control_mean"
    )
