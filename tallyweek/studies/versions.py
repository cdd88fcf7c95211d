"""Post versions and the votes received by each version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweek.operators.facts import filter_valid_time
from tallyweek.operators.frames import union_by_name
from tallyweek.operators.ordering import running_totals
from tallyweek.runtime.scratch import materialize
from tallyweek.site import EDIT_TYPES, INITIAL_REVISION_TYPES

_VOTE_TEXT_BY_COLUMN = {"up_votes": "upvote", "down_votes": "downvote"}


def count_votes_by_version(history_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return (post_id, version_no, editor_id, valid_from, valid_to, up_votes, down_votes) for each post version.

    Revisions with the same timestamp form one version, attributed to the user with the lowest ``history_id``.
    Each version is valid until the next one starts, and the latest is open-ended. Vote counts are the difference
    between the post's running totals at ``valid_to`` and ``valid_from``, which avoids both a range join of votes
    to versions and a window partition over an entire post.
    """
    revisions_df = history_df.filter(
        F.col("history_type_id").isin(*INITIAL_REVISION_TYPES, *EDIT_TYPES)
    ).filter("post_id IS NOT NULL")
    versions_df = filter_valid_time(revisions_df, "created_at").groupBy(
        "post_id", F.expr("created_at AS time")
    )
    versions_df = materialize(
        versions_df.agg(F.expr("min(struct(history_id, user_id)).user_id AS editor_id"))
    )
    votes_df = events_df.filter(
        F.col("rep_text").isin(*_VOTE_TEXT_BY_COLUMN.values())
    ).filter("post_id IS NOT NULL")
    vote_flag_exprs = [
        f"int(rep_text = '{text}') AS {name}"
        for name, text in _VOTE_TEXT_BY_COLUMN.items()
    ]
    timeline_df = union_by_name(
        versions_df.selectExpr("post_id", "time", "1 AS versions"),
        filter_valid_time(votes_df, "event_time").selectExpr(
            "post_id", "event_time AS time", *vote_flag_exprs
        ),
    )

    aggregations = dict.fromkeys(["versions", *_VOTE_TEXT_BY_COLUMN], F.sum)
    start_totals_df = running_totals(
        timeline_df,
        "time",
        aggregations,
        inclusive=False,
        wanted="versions IS NOT NULL",
        key="post_id",
    )
    final_totals_df = (
        timeline_df.groupBy("post_id")
        .agg(*(F.sum(name).alias(name) for name in aggregations))
        .filter("versions > 0")
    )
    boundaries_df = materialize(
        union_by_name(start_totals_df, final_totals_df).fillna(0, list(aggregations))
    )
    version_starts_df = boundaries_df.join(versions_df, ["post_id", "time"]).withColumn(
        "version_no", F.col("versions") + 1
    )
    version_ends_df = boundaries_df.selectExpr(
        "post_id",
        "versions AS version_no",
        f"struct(time, {', '.join(_VOTE_TEXT_BY_COLUMN)}) AS end",
    )
    return version_starts_df.join(
        version_ends_df, ["post_id", "version_no"]
    ).selectExpr(
        "post_id",
        "int(version_no) AS version_no",
        "editor_id",
        "time AS valid_from",
        "end.time AS valid_to",
        *(f"end.{name} - {name} AS {name}" for name in _VOTE_TEXT_BY_COLUMN),
    )
