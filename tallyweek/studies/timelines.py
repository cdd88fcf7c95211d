"""Combine each user's posts, edits and reputation events into a chronological timeline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweek.operators.facts import filter_valid_time
from tallyweek.operators.frames import union_by_name
from tallyweek.operators.ordering import with_global_index
from tallyweek.operators.skew import estimate_hot_keys, skew_join
from tallyweek.runtime.scratch import materialize, release
from tallyweek.site import ANSWER, EDIT_TYPES, QUESTION

# Listed in tie-break order for items with the same timestamp. All but the last are the user's own actions.
ITEM_KINDS = ("question", "answer", "edit", "reputation")

# Maximum rows per window partition, regardless of how many items share a user or timestamp.
STRETCH_ITEMS = 1 << 16

_SORT_COLUMNS = ["user_id", "item_time", "kind_no", "post_id", "rep_text", "rep_delta"]


def user_timelines(
    users: DataFrame, posts: DataFrame, history: DataFrame, events: DataFrame
) -> DataFrame:
    """Return timeline items for ``users``, numbered from 1 per user, with the previous and next action timestamps.

    Items with invalid timestamps are dropped and duplicates are preserved. Items are sorted once and split into
    bounded partitions (``stretch``). Each is processed independently, using one boundary row that summarizes
    the user's other partitions.
    """
    items = materialize(_build_timeline_items(users, posts, history, events))
    ordered = with_global_index(
        items.withColumn("copy", F.monotonically_increasing_id()),
        [*_SORT_COLUMNS, "copy"],
        "position",
    )
    release(items)
    ordered = ordered.selectExpr(
        *_SORT_COLUMNS,
        "position",
        f"position div {STRETCH_ITEMS} AS stretch",
        f"IF(kind_no < {len(ITEM_KINDS)}, item_time, NULL) AS action_at",
    )
    over_clause = "OVER (PARTITION BY user_id, stretch ORDER BY position)"
    return ordered.join(
        _compute_partition_boundaries(ordered), ["user_id", "stretch"]
    ).selectExpr(
        "user_id",
        "position - first_position + 1 AS item_no",
        "item_time",
        f"elt(kind_no, {', '.join(map(repr, ITEM_KINDS))}) AS item_kind",
        "post_id",
        "rep_text",
        "rep_delta",
        f"coalesce(lag(action_at) IGNORE NULLS {over_clause}, earlier_action_at) AS previous_action_at",
        f"coalesce(lead(action_at) IGNORE NULLS {over_clause}, later_action_at) AS next_action_at",
    )


def _build_timeline_items(
    users: DataFrame, posts: DataFrame, history: DataFrame, events: DataFrame
) -> DataFrame:
    """Union the users' posts, edits and events into ``_SORT_COLUMNS`` rows; kind_no indexes ``ITEM_KINDS`` from 1."""
    action_cols = ("user_id", "post_id", "created_at AS item_time")
    qa_posts = posts.filter(F.col("post_type_id").isin(QUESTION, ANSWER))
    items = union_by_name(
        qa_posts.selectExpr(
            *action_cols, f"IF(post_type_id = {QUESTION}, 1, 2) AS kind_no"
        ),
        history.filter(F.col("history_type_id").isin(*EDIT_TYPES)).selectExpr(
            *action_cols, "3 AS kind_no"
        ),
        events.selectExpr(
            "user_id",
            "post_id",
            "event_time AS item_time",
            "4 AS kind_no",
            "rep_text",
            "rep_delta",
        ),
    ).filter("user_id IS NOT NULL")
    valid_items = filter_valid_time(items, "item_time")
    hot_keys = estimate_hot_keys(items, ["user_id"])
    return skew_join(
        valid_items,
        users.select("user_id"),
        ["user_id"],
        ["item_time", "post_id"],
        "left_semi",
        hot_keys,
    )


def _compute_partition_boundaries(ordered: DataFrame) -> DataFrame:
    """Return, per user and partition, the user's first position and nearest action times before and after it."""
    partition_stats = ordered.groupBy("user_id", "stretch").agg(
        F.min("position").alias("start"),
        F.min("action_at").alias("first"),
        F.max("action_at").alias("last"),
    )
    user_window = Window.partitionBy("user_id")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    return partition_stats.select(
        "user_id",
        "stretch",
        F.min("start").over(user_window).alias("first_position"),
        F.max("last")
        .over(preceding_window.orderBy("stretch"))
        .alias("earlier_action_at"),
        F.min("first")
        .over(preceding_window.orderBy(F.desc("stretch")))
        .alias("later_action_at"),
    )
