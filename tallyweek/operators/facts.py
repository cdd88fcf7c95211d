"""Typed views of users, posts and events, and filters shared across studies.

Functions that take ``users``, ``posts`` or ``events`` expect the views defined here. Derived columns
that a query does not use are pruned from its plan and cost nothing.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweek.functions.times import parse_time, week_index
from tallyweek.functions.values import parse_integer
from tallyweek.operators.frames import with_optimizer_barrier
from tallyweek.operators.skew import skew_join
from tallyweek.site import (
    ANSWER,
    FIRST_WEEK_START,
    MIN_REPUTATION,
    PLACEHOLDER_USER_ID,
    QUESTION,
)


def user_facts(
    users: DataFrame, first_week_start: date = FIRST_WEEK_START
) -> DataFrame:
    """Add creation_time, last_access_time, creation_week and last_access_week."""
    time_columns = {
        "creation_time": parse_time("creation_date"),
        "last_access_time": parse_time("last_access_date"),
    }
    week_columns = {
        "creation_week": week_index("creation_time", first_week_start),
        "last_access_week": week_index("last_access_time", first_week_start),
    }
    return users.withColumns(time_columns).withColumns(week_columns)


def with_creation_time(df: DataFrame) -> DataFrame:
    """Add created_at, the timestamp parsed from creation_date."""
    return df.withColumn("created_at", parse_time("creation_date"))


def post_facts(
    posts: DataFrame, first_week_start: date = FIRST_WEEK_START
) -> DataFrame:
    """Add created_at and week_id, and rename owner_user_id to user_id to match the other tables."""
    with_week = with_creation_time(posts).withColumn(
        "week_id", week_index("created_at", first_week_start)
    )
    return with_week.withColumnRenamed("owner_user_id", "user_id")


def with_integer_delta(events: DataFrame) -> DataFrame:
    """Cast rep_delta to bigint. Stored events keep it as a string, which may be an error message."""
    if dict(events.dtypes)["rep_delta"] != "string":
        return events
    return events.withColumn("rep_delta", parse_integer("rep_delta"))


def event_facts(
    events: DataFrame, first_week_start: date = FIRST_WEEK_START
) -> DataFrame:
    """Add event_time and week_id, and cast rep_delta to bigint."""
    with_time = with_integer_delta(events).withColumn(
        "event_time", parse_time("rep_time")
    )
    return with_time.withColumn("week_id", week_index("event_time", first_week_start))


def filter_real_users(df: DataFrame) -> DataFrame:
    """Keep rows whose user_id is neither null nor the site's placeholder."""
    return df.filter(f"user_id <> {PLACEHOLDER_USER_ID}")


def established(users: DataFrame, min_rep: int = MIN_REPUTATION) -> DataFrame:
    """Keep real users with a reputation of at least ``min_rep``."""
    return filter_real_users(users).filter(F.col("reputation") >= min_rep)


def filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Keep rows whose user_id is in ``users``. Aggregate first to avoid skew on the join key."""
    return df.join(users.select("user_id"), "user_id", "left_semi")


def questions(posts: DataFrame) -> DataFrame:
    return posts.filter(f"post_type_id = {QUESTION}")


def answers(posts: DataFrame) -> DataFrame:
    return posts.filter(f"post_type_id = {ANSWER}")


def answers_with_question(
    posts: DataFrame, *question_columns: str, how: str = "inner"
) -> DataFrame:
    """Join each answer to the given SQL expressions over its question, handling skew from popular questions."""
    parent_questions = questions(posts).selectExpr(
        "post_id AS parent_id", *question_columns
    )
    return skew_join(
        answers(posts), parent_questions, ["parent_id"], spread_by=["post_id"], how=how
    )


def filter_valid_time(df: DataFrame, time_col: str) -> DataFrame:
    """Keep rows where the parsed timestamp in ``time_col`` is not null."""
    return with_optimizer_barrier(df, time_col).filter(f"{time_col} IS NOT NULL")


def filter_valid_weeks(df: DataFrame) -> DataFrame:
    """Keep rows with a valid timestamp in week 0 or later."""
    return with_optimizer_barrier(df, "week_id").filter("week_id >= 0")
