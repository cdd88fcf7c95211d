"""Streaming jobs for posts and post edits.

Spark's stream-stream joins and session windows keep all rows for a key in one state partition and need a
watermark to evict them. These jobs keep state in tables instead, so hot keys (questions or editors) are
distributed across tasks and rows can arrive arbitrarily late. The tables are sharded by day, and each
micro-batch reads only the shards around its own dates.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyweek.functions.times import (
    DAY,
    SECOND,
    to_microseconds,
    microseconds_between,
    periods_between,
)
from tallyweek.operators import facts
from tallyweek.operators.frames import union_by_name
from tallyweek.operators.skew import skew_join
from tallyweek.runtime.scratch import materialize, output_folder
from tallyweek.site import ANSWER, EDIT_TYPES, QUESTION
from tallyweek.sources.versioned import AppendTable, KeyedTable
from tallyweek.streaming.runner import (
    DEFAULT_BATCH_COUNT,
    process_available_batches,
    read_stream,
)

QUICK_ANSWER_WINDOW = timedelta(hours=24)
SESSION_GAP = timedelta(minutes=30)

_POST_SCHEMA = "post_id bigint, post_type_id bigint, parent_id bigint, user_id bigint, created_at timestamp_ltz"
_PAIR_SCHEMA = (
    "answer_id bigint, question_id bigint, answerer_id bigint, asker_id bigint, answered_at timestamp_ltz, "
    "wait_seconds bigint"
)
_SPAN_SCHEMA = "user_id bigint, first_edit_at timestamp_ltz, last_edit_at timestamp_ltz, edit_count bigint"


def stream_quick_answers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Join questions to answers posted within 24 hours, emitting each pair once both posts have arrived."""
    out_dir = output_folder(spark, out_dir)
    seen_posts = AppendTable(
        spark,
        f"{out_dir}/seen_posts",
        f"{_POST_SCHEMA}, batch string",
        _epoch_day("created_at"),
    )
    pairs = AppendTable(spark, f"{out_dir}/quick_answers", _PAIR_SCHEMA)

    def write_batch(batch: DataFrame, label: str) -> None:
        new_posts = seen_posts.append(batch.withColumn("batch", F.lit(label)), label)
        candidate_posts = seen_posts.near(
            new_posts, *(_epoch_day("created_at") + offset for offset in (-1, 0, 1))
        )
        previous_posts = candidate_posts.filter(F.col("batch") != label)
        pairs.append(
            union_by_name(
                join_quick_answers(asking=candidate_posts, answering=new_posts),
                join_quick_answers(asking=new_posts, answering=previous_posts),
            ),
            label,
        )

    posts = facts.post_facts(
        read_stream(spark, data_dir, "site_posts", out_dir, batches)
    )
    valid_posts = facts.filter_valid_time(
        posts.filter(f"post_type_id IN ({QUESTION}, {ANSWER})"), "created_at"
    )
    return process_available_batches(valid_posts, pairs, write_batch)


def join_quick_answers(asking: DataFrame, answering: DataFrame) -> DataFrame:
    """Join questions in ``asking`` to answers in ``answering`` posted at most ``QUICK_ANSWER_WINDOW`` later."""
    questions = facts.questions(asking).selectExpr(
        "post_id AS parent_id", "user_id AS asker_id", "created_at AS asked_at"
    )
    joined = skew_join(
        facts.answers(answering), questions, ["parent_id"], spread_by=["post_id"]
    )
    return (
        joined.filter(
            microseconds_between("asked_at", "created_at").between(
                0, to_microseconds(QUICK_ANSWER_WINDOW)
            )
        )
        .withColumn("wait_seconds", periods_between("asked_at", "created_at", SECOND))
        .selectExpr(
            "post_id AS answer_id",
            "parent_id AS question_id",
            "user_id AS answerer_id",
            "asker_id",
            "created_at AS answered_at",
            "wait_seconds",
        )
    )


def stream_editing_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Sessionize each user's edits, splitting on gaps over 30 minutes. A late edit can merge two sessions."""
    out_dir = output_folder(spark, out_dir)
    first_day = _epoch_day("first_edit_at")
    last_day = _epoch_day("last_edit_at")
    spans = AppendTable(
        spark,
        f"{out_dir}/edit_spans",
        f"{_SPAN_SCHEMA}, slot bigint, post_id bigint",
        first_day,
    )
    # Deletions and the rare sessions spanning more than two calendar days go to the null shard, which every batch reads.
    shard = F.when(last_day - first_day <= 1, first_day)
    key = ["user_id", "first_edit_at"]
    sessions = KeyedTable(
        spark,
        f"{out_dir}/editing_sessions",
        f"{_SPAN_SCHEMA}, post_count bigint",
        key,
        shard,
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        new_spans = spans.append(
            _merge_spans(batch, "user_id", "slot", "post_id"), label
        )
        candidate_sessions = sessions.near(
            new_spans, F.lit(None), *(first_day + offset for offset in (-2, -1, 0, 1))
        )
        session_spans = materialize(
            _sessionize_changed_spans(candidate_sessions, new_spans)
        )
        affected_days = session_spans.select(
            F.explode(F.sequence(first_day, last_day)).alias("day")
        )
        updated_sessions = _with_post_count(
            _merge_spans(session_spans, "user_id", "session"),
            spans.near(affected_days, F.col("day")),
        )
        sessions.upsert(
            updated_sessions, label, removed=session_spans.filter("NOT is_new")
        )

    history = read_stream(spark, data_dir, "post_history", out_dir, batches)
    edits = facts.with_creation_time(
        facts.filter_real_users(history).filter(
            F.col("history_type_id").isin(*EDIT_TYPES)
        )
    )
    edits = facts.filter_valid_time(edits, "created_at").selectExpr(
        "user_id",
        "post_id",
        f"{_time_slot_sql('created_at')} AS slot",
        "created_at AS first_edit_at",
        "created_at AS last_edit_at",
        "1 AS edit_count",
    )
    return process_available_batches(edits, sessions, write_batch)


def _epoch_day(timestamp_col: str) -> Column:
    return F.floor(F.unix_seconds(timestamp_col) / (DAY // SECOND))


def _time_slot_sql(timestamp_col: str) -> str:
    """Return a SQL expression that buckets ``timestamp_col`` into slots of length ``SESSION_GAP``.

    A user's edits within one slot always share a session, so they can be pre-aggregated before sorting.
    This bounds each user's window partition by the number of slots, however many edits they make.
    """
    return f"floor(unix_seconds({timestamp_col}) / {SESSION_GAP // SECOND})"


def _merge_spans(spans: DataFrame, *key: str) -> DataFrame:
    return spans.groupBy(*key).agg(
        F.expr("min(first_edit_at) AS first_edit_at"),
        F.expr("max(last_edit_at) AS last_edit_at"),
        F.expr("sum(edit_count) AS edit_count"),
    )


def _sessionize_changed_spans(
    existing_sessions: DataFrame, new_spans: DataFrame
) -> DataFrame:
    """Return the new spans and the existing sessions they merge with, each assigned a session number."""
    combined_spans = union_by_name(
        facts.filter_by_users(
            existing_sessions, new_spans.select("user_id").distinct()
        ).selectExpr("*", "false AS is_new"),
        _merge_spans(new_spans, "user_id", "slot").selectExpr("*", "true AS is_new"),
    )
    user_window = Window.partitionBy("user_id").orderBy("first_edit_at", "is_new")
    max_previous_end = F.max("last_edit_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        combined_spans.withColumn(
            "after_pause",
            microseconds_between(max_previous_end, "first_edit_at")
            > to_microseconds(SESSION_GAP),
        )
        .withColumn("session", F.count_if("after_pause").over(user_window))
        .withColumn(
            "has_changed",
            F.bool_or("is_new").over(Window.partitionBy("user_id", "session")),
        )
        .filter("has_changed")
    )


def _with_post_count(sessions: DataFrame, spans: DataFrame) -> DataFrame:
    """Count the distinct posts in the slots that each session covers."""
    session_slots = sessions.selectExpr(
        "*",
        f"explode(sequence({_time_slot_sql('first_edit_at')}, {_time_slot_sql('last_edit_at')})) AS slot",
    )
    session_posts = skew_join(
        spans.select("user_id", "slot", "post_id"),
        session_slots,
        ["user_id", "slot"],
        ["post_id"],
    )
    return session_posts.groupBy(*sessions.columns).agg(
        F.count_distinct("post_id").alias("post_count")
    )
