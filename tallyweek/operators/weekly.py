"""Sparse aggregates by user and week.

Partial aggregation reduces each task's output to a few rows per user and week, so even a heavily skewed
user reaches joins and windows with at most one row per calendar week.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyweek.functions.values import total
from tallyweek.operators.facts import filter_valid_weeks
from tallyweek.operators.frames import union_by_name
from tallyweek.runtime.scratch import materialize_with_metric
from tallyweek.site import ANSWER, QUESTION

# Post metrics count posts by type; vote metrics count events by post type and exact text.
POST_METRICS = {"question": QUESTION, "answer": ANSWER}
VOTE_METRICS = {
    "q_upvote": (QUESTION, "upvote"),
    "q_downvote": (QUESTION, "downvote"),
    "a_upvote": (ANSWER, "upvote"),
    "a_downvote": (ANSWER, "downvote"),
    "a_accept": (ANSWER, "accept"),
}
METRICS = (*POST_METRICS, *VOTE_METRICS, "repsum")

POST_KEY = ("user_id", "week_id", "post_type_id")
EVENT_KEY = (*POST_KEY, "rep_text")


def post_counts(posts: DataFrame) -> DataFrame:
    """Compute post_count by user, week and post type. A null week or type forms its own group."""
    return posts.groupBy(*POST_KEY).agg(F.count("*").alias("post_count"))


def event_counts(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute event_count and delta_sum by user, week, post type and text. The sum is null if all deltas are null."""
    grouped = events.groupBy(*EVENT_KEY, *extra_keys)
    return grouped.agg(
        F.count("*").alias("event_count"), F.sum("rep_delta").alias("delta_sum")
    )


def metrics_from_counts(
    post_counts_df: DataFrame,
    event_counts_df: DataFrame,
    by: Sequence[str | Column] = ("user_id", "week_id"),
) -> DataFrame:
    """Compute the eight ``METRICS`` and the total ``posts`` and ``events`` from the two count tables."""
    return metrics_from_combined_counts(
        union_by_name(post_counts_df, event_counts_df), by
    )


def metrics_from_combined_counts(
    counts: DataFrame, by: Sequence[str | Column]
) -> DataFrame:
    """Compute the same metrics as ``metrics_from_counts`` from the union of the two count tables."""
    metric_exprs = {
        **{
            name: f"IF(post_type_id = {post_type}, post_count, 0)"
            for name, post_type in POST_METRICS.items()
        },
        **{
            name: f"IF(post_type_id = {post_type} AND rep_text = '{rep_text}', event_count, 0)"
            for name, (post_type, rep_text) in VOTE_METRICS.items()
        },
        "repsum": "delta_sum",
        "posts": "post_count",
        "events": "event_count",
    }
    grouped = counts.groupBy(*by)
    return grouped.agg(
        *(
            F.expr(f"coalesce(sum({expr}), 0) AS {name}")
            for name, expr in metric_exprs.items()
        )
    )


def activity_metrics(
    posts: DataFrame,
    events: DataFrame,
    by: Sequence[str | Column] = ("user_id", "week_id"),
) -> DataFrame:
    """Compute ``metrics_from_counts`` directly from posts and events in one shuffle. Also supports streaming."""
    return metrics_from_counts(
        posts.selectExpr(*POST_KEY, "1 AS post_count"),
        events.selectExpr(*EVENT_KEY, "1 AS event_count", "rep_delta AS delta_sum"),
        by,
    )


def weekly_activity(posts: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the metrics for each user and week with a post or an event, from week 0 onward."""
    return activity_metrics(filter_valid_weeks(posts), filter_valid_weeks(events))


def weekly_gains(events: DataFrame) -> DataFrame:
    """Compute repsum for each user and week with an event, from week 0 onward."""
    return (
        filter_valid_weeks(events)
        .groupBy("user_id", "week_id")
        .agg(total("rep_delta").alias("repsum"))
    )


def latest_week(df: DataFrame) -> int:
    """Return the maximum week_id, or -1 if there are no rows in week 0 or later."""
    return df.agg(_latest_week_expr()).first()[0]


def materialize_weeks(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a weekly table and return it with its ``latest_week``."""
    return materialize_with_metric(df, _latest_week_expr())


def _latest_week_expr() -> Column:
    return F.expr("greatest(max(week_id), -1)")


def user_week_window() -> WindowSpec:
    """Return a window partitioned by user and ordered by week."""
    return Window.partitionBy("user_id").orderBy("week_id")


def fill_weeks(
    df: DataFrame,
    last_week: int,
    zero_fill_columns: Sequence[str],
    from_week_zero: bool,
) -> DataFrame:
    """Fill in each user's missing weeks up to ``last_week``, starting from week 0 or from their first row.

    Each sparse row is exploded over the idle weeks that follow it, so dense rows are never shuffled. In
    those weeks ``zero_fill_columns`` are 0 and the other columns are forward-filled. idle_weeks is the offset
    from the sparse row, and is negative before a user's first row.
    """
    start = F.col("week_id")
    if from_week_zero:
        start = F.when(
            F.row_number().over(user_week_window()) == 1, F.least(start, F.lit(0))
        ).otherwise(start)
    week_ranges = df.withColumns(
        {
            "_from": start,
            "_to": F.lead("week_id", 1, last_week + 1).over(user_week_window()),
        }
    )
    exploded = week_ranges.selectExpr(
        *df.columns,
        "explode(sequence(_from - week_id, _to - week_id - 1)) AS idle_weeks",
    )
    zero_fill_exprs = {
        name: F.expr(f"IF(idle_weeks = 0, {name}, 0)") for name in zero_fill_columns
    }
    return exploded.withColumns(
        {"week_id": F.expr("week_id + idle_weeks"), **zero_fill_exprs}
    )
