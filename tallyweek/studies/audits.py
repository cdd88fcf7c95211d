"""Data quality and reconciliation checks between the dump and the crawled events."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweek.functions.values import total
from tallyweek.operators.facts import filter_real_users, filter_by_users
from tallyweek.operators.frames import with_optimizer_barrier, union_by_name
from tallyweek.site import (
    ANSWER,
    DOWN_VOTE,
    MIN_REPUTATION,
    PLACEHOLDER_USER_ID,
    QUESTION,
    UP_VOTE,
)

# Maps each primary key to the foreign key columns that reference it.
FOREIGN_KEYS = {
    "site_users.user_id": (
        "site_posts.owner_user_id",
        "site_votes.user_id",
        "post_history.user_id",
        "rep_events.user_id",
    ),
    "site_posts.post_id": (
        "site_posts.parent_id",
        "site_posts.accepted_answer_id",
        "site_votes.post_id",
        "post_history.post_id",
        "rep_events.post_id",
    ),
}


def find_orphaned_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return (child_column, missing_id, row_count) for each orphaned value in the ``FOREIGN_KEYS`` columns."""

    def select_ids(qualified_column: str) -> DataFrame:
        table, column = qualified_column.split(".")
        non_null_rows = tables[table].filter(f"{column} IS NOT NULL")
        return non_null_rows.selectExpr(
            f"'{qualified_column}' AS child_column", f"{column} AS missing_id"
        )

    def find_orphans(parent_column: str, child_columns: tuple[str, ...]) -> DataFrame:
        grouped_ids = union_by_name(*map(select_ids, child_columns)).groupBy(
            "child_column", "missing_id"
        )
        return grouped_ids.agg(F.count("*").alias("row_count")).join(
            select_ids(parent_column), "missing_id", "left_anti"
        )

    orphans = union_by_name(
        *(
            find_orphans(parent_column, child_columns)
            for parent_column, child_columns in FOREIGN_KEYS.items()
        )
    )
    return orphans.select("child_column", "missing_id", "row_count")


def count_input_outcomes(
    users: DataFrame, posts: DataFrame, events: DataFrame, min_rep: int = MIN_REPUTATION
) -> DataFrame:
    """Count the posts, events and distinct users included in the weekly matrices or excluded for each reason.

    Row-level outcomes are aggregated first, so only a few rows per user are joined to the user table.
    """
    input_rows = union_by_name(
        posts.selectExpr(
            "'posts' AS source",
            "user_id",
            "week_id",
            f"post_type_id IN ({QUESTION}, {ANSWER}) AS has_metric",
        ),
        events.selectExpr(
            "'events' AS source", "user_id", "week_id", "true AS has_metric"
        ),
    )
    row_outcome = """CASE WHEN week_id IS NULL THEN 'bad_time'
                          WHEN week_id < 0 THEN 'before_start'
                          WHEN has_metric THEN 'counted'
                          ELSE 'other_type' END AS own_outcome"""
    outcome_counts = (
        with_optimizer_barrier(input_rows, "week_id")
        .groupBy("user_id", "source", F.expr(row_outcome))
        .count()
    )
    owns_post = F.expr("bool_or(source = 'posts')").over(Window.partitionBy("user_id"))
    profiles = users.selectExpr("user_id", "reputation", "true AS has_profile")
    outcome = f"""CASE WHEN user_id IS NULL THEN 'no_user'
                       WHEN user_id = {PLACEHOLDER_USER_ID} THEN 'placeholder'
                       WHEN has_profile IS NULL THEN 'unknown_user'
                       WHEN reputation IS NULL OR reputation < {min_rep} THEN 'low_reputation'
                       WHEN NOT owns_post THEN 'no_posts'
                       ELSE own_outcome END AS outcome"""
    return (
        outcome_counts.withColumn("owns_post", owns_post)
        .join(profiles, "user_id", "left")
        .groupBy("source", F.expr(outcome))
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )


def find_vote_mismatches(votes: DataFrame, events: DataFrame) -> DataFrame:
    """Return posts whose upvote or downvote counts differ between dump and events. An unupvote cancels an upvote."""
    dump_votes = votes.filter(f"vote_type_id IN ({UP_VOTE}, {DOWN_VOTE})").selectExpr(
        "post_id",
        f"int(vote_type_id = {UP_VOTE}) AS vote_ups",
        f"int(vote_type_id = {DOWN_VOTE}) AS vote_downs",
    )
    event_votes = events.filter(
        "rep_text IN ('upvote', 'unupvote', 'downvote')"
    ).selectExpr(
        "post_id",
        "int(rep_text = 'upvote') - int(rep_text = 'unupvote') AS event_ups",
        "int(rep_text = 'downvote') AS event_downs",
    )
    agg_exprs = [
        total(name).alias(name)
        for name in ("vote_ups", "event_ups", "vote_downs", "event_downs")
    ]
    vote_counts = (
        union_by_name(dump_votes, event_votes)
        .filter("post_id IS NOT NULL")
        .groupBy("post_id")
        .agg(*agg_exprs)
    )
    return vote_counts.filter("vote_ups <> event_ups OR vote_downs <> event_downs")


def reconcile_reputation(users: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each user's profile reputation with their event total, including users found in only one source."""
    events_by_user = filter_real_users(events).groupBy("user_id")
    event_totals = events_by_user.agg(
        F.count("*").alias("event_count"),
        F.expr("count_if(rep_delta IS NULL) AS unread_deltas"),
        total("rep_delta").alias("event_total"),
    )
    profiles = filter_real_users(users).selectExpr(
        "user_id", "true AS has_profile", "reputation AS profile_rep"
    )
    fill_values = {
        "has_profile": False,
        "event_count": 0,
        "unread_deltas": 0,
        "event_total": 0,
    }
    joined = profiles.join(event_totals, "user_id", "full").fillna(fill_values)
    return joined.selectExpr("*", "profile_rep - event_total AS unexplained_rep")


def find_users_with_missing_answers(
    established: DataFrame, posts: DataFrame, events: DataFrame
) -> DataFrame:
    """Return users with votes on answers but no answers in the dump, e.g. because the answers were deleted."""
    answer_votes = events.filter(
        f"post_type_id = {ANSWER} AND rep_text IN ('upvote', 'downvote')"
    )
    vote_totals = answer_votes.groupBy("user_id").agg(
        F.count("*").alias("vote_events"),
        F.count_distinct("post_id").alias("voted_posts"),
        total("rep_delta").alias("delta_total"),
    )
    posters = posts.groupBy("user_id").agg(
        F.expr(f"bool_or(post_type_id <=> {ANSWER}) AS has_answer")
    )
    users_without_answers = (
        filter_by_users(vote_totals, established)
        .join(posters, "user_id", "left")
        .filter("has_answer IS NOT TRUE")
    )
    return users_without_answers.selectExpr(
        *vote_totals.columns, "has_answer IS NOT NULL AS in_matrices"
    )
