"""Operators that join the dump's votes to their posts and users."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweek.operators.facts import (
    answers_with_question,
    filter_real_users,
    questions,
)
from tallyweek.operators.frames import union_by_name
from tallyweek.operators.skew import skew_join
from tallyweek.site import ACCEPT_VOTE, ANSWER, DOWN_VOTE, QUESTION, UP_VOTE


@dataclass(frozen=True)
class VotePoints:
    """Reputation points awarded to the post owner for each vote type."""

    question_upvote: int = 5
    answer_upvote: int = 10
    downvote: int = -2
    accepted_answer: int = 15
    accepting_asker: int = 2


SITE_POINTS = VotePoints()


def posts_with_owner_and_votes(
    posts: DataFrame, users: DataFrame, votes: DataFrame
) -> DataFrame:
    """Enrich each post with its owner's reputation and sign-up time, its vote counts and its latest vote time."""
    owners = users.selectExpr(
        "user_id", "reputation AS owner_rep", "creation_time AS owner_created_at"
    )
    posts_with_owner = skew_join(
        posts, owners, ["user_id"], spread_by=["post_id"], how="left"
    )
    vote_types = {
        "up_votes": UP_VOTE,
        "down_votes": DOWN_VOTE,
        "accept_votes": ACCEPT_VOTE,
    }
    vote_counts = votes.groupBy("post_id").agg(
        *(
            F.expr(f"count_if(vote_type_id = {vote_type}) AS {name}")
            for name, vote_type in vote_types.items()
        ),
        F.count("*").alias("all_votes"),
        F.max("created_at").alias("last_vote_at"),
    )
    return (
        posts_with_owner.join(vote_counts, "post_id", "left")
        .fillna(0, [*vote_types, "all_votes"])
        .selectExpr(
            "post_id",
            "post_type_id",
            "user_id AS owner_user_id",
            "week_id",
            "owner_rep",
            "owner_created_at",
            *vote_types,
            "all_votes - up_votes - down_votes - accept_votes AS other_votes",
            "last_vote_at",
        )
    )


def vote_events(
    votes: DataFrame, posts: DataFrame, points: VotePoints = SITE_POINTS
) -> DataFrame:
    """Derive reputation events from votes, without applying daily caps or floors.

    Upvotes and downvotes apply to the post's owner. Accepting an answer rewards both its owner and the asker, so
    one vote yields up to two events. rep_time is the vote's raw date string and event_time its parsed timestamp.
    """
    answers_with_asker = answers_with_question(posts, "user_id AS asker_id", how="left")
    post_lookup = union_by_name(questions(posts), answers_with_asker).selectExpr(
        "post_id", "post_type_id", "user_id AS owner_id", "parent_id", "asker_id"
    )
    relevant_votes = votes.filter(
        f"vote_type_id IN ({ACCEPT_VOTE}, {UP_VOTE}, {DOWN_VOTE})"
    ).drop("user_id")
    matched_votes = skew_join(
        relevant_votes, post_lookup, ["post_id"], spread_by=["vote_id"]
    )
    valid_votes = matched_votes.filter(
        f"vote_type_id <> {ACCEPT_VOTE} OR post_type_id = {ANSWER}"
    )
    rep_text = f"CASE vote_type_id WHEN {UP_VOTE} THEN 'upvote' WHEN {DOWN_VOTE} THEN 'downvote' ELSE 'accept' END"
    owner_points = f"""CASE WHEN vote_type_id = {ACCEPT_VOTE} THEN {points.accepted_answer}
                            WHEN vote_type_id = {DOWN_VOTE} THEN {points.downvote}
                            WHEN post_type_id = {QUESTION} THEN {points.question_upvote}
                            ELSE {points.answer_upvote} END"""
    owner_event = f"post_type_id, owner_id, post_id, {rep_text}, bigint({owner_points})"
    asker_id = f"IF(vote_type_id = {ACCEPT_VOTE}, asker_id, NULL)"
    asker_event = f"bigint({QUESTION}), {asker_id}, parent_id, {rep_text}, bigint({points.accepting_asker})"
    return filter_real_users(
        valid_votes.selectExpr(
            "vote_id",
            f"stack(2, {owner_event}, {asker_event}) AS (post_type_id, user_id, post_id, rep_text, rep_delta)",
            "created_at AS event_time",
            "creation_date AS rep_time",
        )
    )
