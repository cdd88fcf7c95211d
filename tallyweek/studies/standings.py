"""Rank each answer among the answers to its question as of each vote.

Joining every vote to every competing answer would be a cross product on popular questions. Instead, note that
scores change in unit steps, and each step only affects the number of answers above the score level it crosses.
Keeping a daily running count per question and score level therefore needs no more rows than there are votes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweek.functions.times import utc_date
from tallyweek.operators import facts
from tallyweek.operators.frames import repeated, union_by_name
from tallyweek.operators.skew import estimate_hot_keys, skew_join
from tallyweek.runtime.scratch import materialize, materialize_counted
from tallyweek.site import ACCEPT_VOTE, DOWN_VOTE, UP_VOTE

_ANSWER_DAY_KEYS = ["post_id", "vote_day"]


def compute_standings_at_votes(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Return each answer upvote or downvote with the answer's prior_score, rival_count, place and was_accepted.

    Votes have daily granularity, so only votes from earlier days contribute. Competing answers are the question's
    other answers posted on or before the vote day, and tied scores share a rank. Excludes answers without a
    question ID or valid date, and votes that have an invalid date or predate their answer.
    """
    answers = facts.answers(posts).filter("parent_id IS NOT NULL")
    answers = answers.select(
        "post_id",
        F.col("parent_id").alias("question_id"),
        utc_date("created_at").alias("day"),
    )
    answers = materialize(facts.filter_valid_time(answers, "day"))
    votes = votes.filter(
        F.col("vote_type_id").isin(ACCEPT_VOTE, UP_VOTE, DOWN_VOTE)
    ).filter("post_id IS NOT NULL")
    votes = votes.select(
        "vote_id", "post_id", "vote_type_id", utc_date("created_at").alias("vote_day")
    )
    votes, vote_count = materialize_counted(facts.filter_valid_time(votes, "vote_day"))
    answer_days, answer_day_count = materialize_counted(
        _aggregate_daily_answer_votes(answers, votes)
    )

    new_answers = answers.selectExpr("question_id", "day AS vote_day", "1 AS change")
    score_crossings = repeated(
        answer_days.selectExpr("*", "abs(net) AS steps"), "steps"
    ).selectExpr(
        "question_id",
        "least(prior_score, prior_score + net) + copy_no AS prior_score",
        "vote_day + 1 AS vote_day",
        "IF(net > 0, 1, -1) AS change",
    )
    standings = answer_days
    for output_col, deltas in {
        "present": new_answers,
        "risen": score_crossings,
    }.items():
        join_keys = deltas.columns[:-1]
        counts = _lookup_running_total(
            deltas, answer_days.select(*join_keys), output_col
        )
        standings = skew_join(
            standings,
            counts,
            join_keys,
            ["post_id"],
            hot=estimate_hot_keys(answer_days, join_keys, answer_day_count),
        )

    score_votes = votes.filter(f"vote_type_id <> {ACCEPT_VOTE}")
    hot_keys = estimate_hot_keys(votes, _ANSWER_DAY_KEYS, vote_count)
    # Answers start at score 0, so they are above every negative score level without a recorded crossing.
    return skew_join(
        score_votes, standings, _ANSWER_DAY_KEYS, ["vote_id"], hot=hot_keys
    ).selectExpr(
        *(
            "vote_id",
            "post_id",
            "question_id",
            "vote_type_id",
            "vote_day",
            "prior_score",
        ),
        "present - 1 AS rival_count",
        "1 + risen + IF(prior_score < 0, present, 0) AS place",
        "was_accepted",
    )


def _aggregate_daily_answer_votes(answers: DataFrame, votes: DataFrame) -> DataFrame:
    """Aggregate net votes per answer and vote day, with the answer's score and accepted status before that day."""
    daily_votes = votes.groupBy(*_ANSWER_DAY_KEYS).agg(
        F.expr(
            f"count_if(vote_type_id = {UP_VOTE}) - count_if(vote_type_id = {DOWN_VOTE}) AS net"
        ),
        F.expr(f"bool_or(vote_type_id = {ACCEPT_VOTE}) AS accepted"),
    )
    prior_window = (
        Window.partitionBy("post_id")
        .orderBy("vote_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    valid_daily_votes = daily_votes.join(answers, "post_id").filter("vote_day >= day")
    return valid_daily_votes.select(
        *_ANSWER_DAY_KEYS,
        "question_id",
        "net",
        F.coalesce(F.sum("net").over(prior_window), F.lit(0)).alias("prior_score"),
        F.coalesce(F.bool_or("accepted").over(prior_window), F.lit(False)).alias(
            "was_accepted"
        ),
    )


def _lookup_running_total(
    deltas: DataFrame, lookup_keys: DataFrame, output_col: str
) -> DataFrame:
    """Return the running total of ``deltas`` as of each distinct row of ``lookup_keys``.

    The last column of ``lookup_keys`` is the day (inclusive), and the others are the grouping keys.
    """
    *group_cols, day_col = lookup_keys.columns
    daily = union_by_name(deltas, lookup_keys).groupBy(*group_cols, day_col)
    daily = daily.agg(
        F.expr("coalesce(sum(change), 0) AS net"),
        F.expr("bool_or(change IS NULL) AS is_asked"),
    )
    cumulative = daily.withColumn(
        output_col, F.sum("net").over(Window.partitionBy(*group_cols).orderBy(day_col))
    )
    return cumulative.filter("is_asked").select(*group_cols, day_col, output_col)
