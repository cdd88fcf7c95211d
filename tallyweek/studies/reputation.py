"""Reputation metrics over time, across users and by source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweek.functions.times import DAY, WEEK, periods_between, utc_date
from tallyweek.functions.values import total
from tallyweek.operators.facts import (
    filter_real_users,
    filter_by_users,
    filter_valid_time,
)
from tallyweek.operators.ordering import running_totals, join_totals_as_of
from tallyweek.operators.skew import estimate_hot_keys, skew_join
from tallyweek.operators.weekly import (
    fill_weeks,
    materialize_weeks,
    user_week_window,
    weekly_gains,
)
from tallyweek.runtime.scratch import materialize
from tallyweek.site import ANSWER, QUESTION

MILESTONES = (100, 1_000, 10_000)

# A spike exceeds its baseline by at least SPIKE_MIN_POINTS and by over SPIKE_STDDEV_THRESHOLD standard deviations.
BASELINE_WEEKS = 8
SPIKE_MIN_POINTS = 50
SPIKE_STDDEV_THRESHOLD = 3


def compute_weekly_reputation(
    established_users: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute each user's gain, running_total and peak_total for every week from their first event to the last week."""
    gains, last_week = materialize_weeks(
        filter_by_users(weekly_gains(events), established_users)
    )
    cumulative = gains.withColumn(
        "running_total", F.sum("repsum").over(user_week_window())
    )
    with_peak = cumulative.withColumn(
        "peak_total", F.max("running_total").over(user_week_window())
    )
    return fill_weeks(with_peak, last_week, ["repsum"], from_week_zero=False).drop(
        "idle_weeks"
    )


def find_milestone_crossings(
    users: DataFrame, events: DataFrame, milestones: Sequence[int] = MILESTONES
) -> DataFrame:
    """Find when each real user's cumulative reputation first reached each milestone.

    Events with the same timestamp are applied together. A first crossing requires a day that starts below the
    milestone and has enough gains, ignoring losses, to reach it. Per-timestamp totals are computed only for those days.
    """
    valid_events = filter_valid_time(filter_real_users(events), "event_time")
    gains_sql = "try_sum(greatest(rep_delta, 0)) AS gains"
    # A null condition (no prior total, or a 64-bit overflow in the upper bound) must not prune the day.
    prune_conditions = [
        f"(rep_delta >= {m} OR try_add(coalesce(rep_delta, 0), gains) < {m})"
        for m in milestones
    ]
    day_filter = f"({' AND '.join(['true', *prune_conditions])}) IS NOT TRUE"
    totals = running_totals(
        valid_events,
        "event_time",
        {"rep_delta": F.sum},
        day_figures=[gains_sql],
        wanted_days=day_filter,
    )
    first_crossings = (
        totals.withColumn(
            "milestone", F.explode(F.lit(list(milestones)).cast("array<bigint>"))
        )
        .filter("rep_delta >= milestone")
        .groupBy("user_id", "milestone")
        .agg(
            F.min("event_time").alias("reached_at"),
            F.min_by("rep_delta", "event_time").alias("total_then"),
        )
    )
    days_since_signup = periods_between("creation_time", "reached_at", DAY).alias(
        "days_since_signup"
    )
    return first_crossings.join(users, "user_id").select(
        *first_crossings.columns, days_since_signup
    )


def compute_reputation_before_posts(posts: DataFrame, events: DataFrame) -> DataFrame:
    """Return the owner's prior event count, reputation and last event time for each dated post by a real user."""
    valid_posts = filter_valid_time(filter_real_users(posts), "created_at").selectExpr(
        "post_id", "user_id", "created_at AS at"
    )
    valid_events = filter_valid_time(events, "event_time").selectExpr(
        "user_id",
        "event_time AS at",
        "1 AS prior_events",
        "rep_delta AS prior_rep",
        "event_time AS last_event_at",
    )
    aggregations = {"prior_events": F.sum, "prior_rep": F.sum, "last_event_at": F.max}
    joined = join_totals_as_of(valid_posts, valid_events, "at", aggregations).fillna(
        0, ["prior_events", "prior_rep"]
    )
    return joined.selectExpr("post_id", "user_id AS owner_user_id", *aggregations)


def build_weekly_leaderboard(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's ``top_n`` real users by gain, with their previous week's rank even if outside the top N.

    Avoids a full sort of each week: tasks emit only their top rows, and the previous rank is computed by counting
    users ranked at or above the user. Each broadcast has at most ``top_n`` rows per calendar week.
    """
    gains = materialize(weekly_gains(filter_real_users(events)))
    rank_window = Window.partitionBy("week_id").orderBy(F.desc("repsum"), "user_id")
    leaders = gains.withColumn("place", F.row_number().over(rank_window)).filter(
        f"place <= {top_n}"
    )
    previous_gains = gains.selectExpr(
        "week_id + 1 AS week_id", "user_id", "repsum AS earlier_gain"
    )
    leader_previous_gains = previous_gains.join(
        F.broadcast(leaders), ["week_id", "user_id"], "left_semi"
    )
    competitors = previous_gains.selectExpr(
        "week_id", "user_id AS rival_id", "earlier_gain AS rival_gain"
    )
    previous_ranks = (
        competitors.join(F.broadcast(leader_previous_gains), "week_id")
        .filter(
            "rival_gain > earlier_gain OR (rival_gain = earlier_gain AND rival_id <= user_id)"
        )
        .groupBy("week_id", "user_id")
        .agg(F.count("*").alias("previous_place"))
    )
    return leaders.join(previous_ranks, ["week_id", "user_id"], "left").selectExpr(
        "week_id", "bigint(place) AS place", "user_id", "repsum", "previous_place"
    )


def compute_gain_concentration(events: DataFrame) -> DataFrame:
    """Compute the yearly Gini coefficient, top 1% share and median of real users' positive gains.

    The metrics are derived from a histogram of gains, whose cardinality is below the square root of twice
    the year's total. Users with the same gain occupy ranks ``below + 1`` to ``below + users``.
    """
    valid_events = filter_valid_time(filter_real_users(events), "event_time")
    gains = valid_events.groupBy(
        F.year(utc_date("event_time")).alias("event_year"), "user_id"
    ).agg(F.sum("rep_delta").alias("gain"))
    histogram = (
        gains.filter("gain > 0")
        .groupBy("event_year", "gain")
        .agg(F.count("*").alias("users"))
    )
    ranked = histogram.selectExpr(
        "*",
        "sum(users) OVER (PARTITION BY event_year ORDER BY gain) - users AS below",
        "sum(users) OVER (PARTITION BY event_year) AS n",
    )
    top_percent_count = (
        "greatest(0, least(users, below + users - n + (n + 99) div 100))"
    )
    return ranked.groupBy("event_year").agg(
        F.expr("sum(users) AS earners"),
        F.expr("sum(users * gain) AS total_gain"),
        F.expr(
            "sum(double(2 * below + users - n) * users * gain) / sum(users) / sum(users * gain) AS gini"
        ),
        F.expr(
            f"sum({top_percent_count} * gain) / sum(users * gain) AS top_percent_share"
        ),
        F.expr("max(gain) FILTER (WHERE 2 * below < n) AS median_gain"),
    )


def aggregate_earnings_by_post_age(posts: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate owners' reputation events on their questions and answers by post type and post age in weeks."""
    join_keys = ["post_id", "user_id"]
    valid_posts = posts.filter(f"post_type_id IN ({QUESTION}, {ANSWER})")
    valid_posts = filter_valid_time(valid_posts, "created_at").select(
        *join_keys, "post_type_id", "created_at"
    )
    post_events = events.filter("post_id IS NOT NULL")
    valid_events = filter_valid_time(post_events, "event_time").select(
        *join_keys, "event_time", "rep_delta"
    )
    by_age = (
        skew_join(
            valid_events,
            valid_posts,
            join_keys,
            spread_by=["event_time"],
            hot=estimate_hot_keys(post_events, join_keys),
        )
        .filter("event_time >= created_at")
        .groupBy(
            "post_type_id",
            periods_between("created_at", "event_time", WEEK).alias("age_weeks"),
        )
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("post_id").alias("post_count"),
            total("rep_delta").alias("delta_total"),
        )
    )
    return by_age.selectExpr(
        "*",
        """sum(event_count) OVER (PARTITION BY post_type_id ORDER BY age_weeks)
           / sum(event_count) OVER (PARTITION BY post_type_id) AS cumulative_share""",
    )


def rollup_reputation_sources(events: DataFrame) -> DataFrame:
    """Roll up events, users and points by year, post type and rep_text, with detail_level identifying subtotals."""
    dimensions = ["event_year", "post_type_id", "rep_text"]
    by_user = (
        events.withColumn("event_year", F.year(utc_date("event_time")))
        .groupBy(*dimensions, "user_id")
        .agg(
            F.expr("count(*) AS event_count"),
            F.expr("sum(greatest(rep_delta, 0)) AS points_gained"),
            F.expr("sum(greatest(-rep_delta, 0)) AS points_lost"),
        )
    )
    rolled_up = by_user.rollup(*dimensions).agg(
        F.expr(f"{len(dimensions)} - bit_count(grouping_id()) AS detail_level"),
        F.expr("count(DISTINCT user_id) AS user_count"),
        *(
            F.sum(name).alias(name)
            for name in ("event_count", "points_gained", "points_lost")
        ),
    )
    return rolled_up.select(
        "detail_level",
        *dimensions,
        "event_count",
        "user_count",
        "points_gained",
        "points_lost",
    )


def detect_spikes(established_users: DataFrame, events: DataFrame) -> DataFrame:
    """Detect weeks where a user's gain far exceeds their prior eight-week baseline, including inactive weeks.

    An inactive week can only be a spike if its baseline contains a large loss, so gaps are zero-filled only while
    the latest such loss is in the baseline window. The threshold check is scaled to compare whole numbers, so
    rounding cannot affect the result.
    """
    gains = filter_by_users(weekly_gains(events), established_users)
    last_loss_week = F.expr(
        f"max(IF(repsum <= -{SPIKE_MIN_POINTS}, week_id, NULL))"
    ).over(user_week_window())
    max_fill_weeks = f"greatest(last_loss + {BASELINE_WEEKS} - week_id, 0)"
    filled = (
        gains.withColumns(
            {
                "next_week": F.lead("week_id").over(user_week_window()),
                "last_loss": last_loss_week,
            }
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, least({max_fill_weeks}, next_week - week_id - 1))) AS idle",
        )
        .selectExpr(
            "user_id", "week_id + idle AS week_id", "IF(idle = 0, repsum, 0) AS repsum"
        )
    )
    baseline_window = user_week_window().rangeBetween(-BASELINE_WEEKS, -1)
    sums = {
        "points": F.expr("sum(double(repsum))"),
        "squares": F.expr("sum(double(repsum) * repsum)"),
    }
    scaled = (
        filled.withColumns(
            {
                name: F.coalesce(expr.over(baseline_window), F.lit(0))
                for name, expr in sums.items()
            }
        )
        .withColumn("excess", F.expr(f"{BASELINE_WEEKS} * double(repsum) - points"))
        .withColumn("spread", F.expr(f"{BASELINE_WEEKS} * squares - points * points"))
    )
    return scaled.filter(
        f"""week_id >= {BASELINE_WEEKS} AND excess >= {BASELINE_WEEKS * SPIKE_MIN_POINTS}
            AND excess * excess > {SPIKE_STDDEV_THRESHOLD**2} * spread"""
    ).selectExpr(
        "user_id",
        "week_id",
        "repsum",
        f"points / {BASELINE_WEEKS} AS baseline_mean",
        f"spread / {BASELINE_WEEKS**2} AS baseline_variance",
    )
