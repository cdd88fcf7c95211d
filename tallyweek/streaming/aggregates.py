"""Streaming jobs that maintain running aggregates.

Spark keeps each aggregate in the state store, partially aggregates each micro-batch before updating it, and
emits only the changed rows. The cost of a micro-batch therefore depends on its size, not on the history.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweek.functions.links import is_accepted
from tallyweek.functions.values import total
from tallyweek.operators import dump, facts, frontier, merge, weekly
from tallyweek.operators.exports import exported_events
from tallyweek.runtime.scratch import materialize, output_folder
from tallyweek.runtime.stages import pin_setting
from tallyweek.site import FIRST_WEEK_START, MIN_REPUTATION
from tallyweek.sources.tables import SiteData
from tallyweek.sources.versioned import KeyedTable
from tallyweek.streaming.runner import (
    DEFAULT_BATCH_COUNT,
    process_available_batches,
    upsert_streaming_aggregate,
    read_dump_stream,
    read_export_stream,
    read_stream,
)

HTTP_TOO_MANY_REQUESTS = 429

_HEALTH_COUNTS = (
    "attempt_count",
    "accepted_count",
    "throttled_count",
    "transport_failures",
    "other_errors",
)
_HEALTH_SCHEMA = ", ".join(
    ["window_start timestamp_ltz", *(f"{name} bigint" for name in _HEALTH_COUNTS)]
)


def stream_dump_votes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Ingest the Votes dump into a typed table with the latest record for each vote.

    Records in a redelivered dump take precedence regardless of line position. Votes missing from it are retained.
    """
    out_dir = output_folder(spark, out_dir)
    lines = read_dump_stream(spark, data_dir, "Votes", out_dir, batches)
    votes = facts.with_creation_time(dump.latest_records(lines, "Votes")).drop(
        "creation_date"
    )
    return upsert_streaming_aggregate(votes, f"{out_dir}/live_votes", ["vote_id"])


def stream_weekly_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
    min_rep: int = MIN_REPUTATION,
    first_week_start: date = FIRST_WEEK_START,
) -> DataFrame:
    """Maintain the eight weekly metrics from the post and event streams, and return them for established users.

    The table stores all users, so a user who becomes established later appears with their full history.
    ``first_week_start`` is pinned on the first run.
    """
    out_dir = output_folder(spark, out_dir)
    pin_setting(
        spark, f"{out_dir}/weekly_metrics", "first_week_start", first_week_start
    )
    posts = facts.post_facts(
        read_stream(spark, data_dir, "site_posts", out_dir, batches), first_week_start
    )
    events = facts.event_facts(
        read_stream(spark, data_dir, "rep_events", out_dir, batches), first_week_start
    )
    metrics = weekly.weekly_activity(
        facts.filter_real_users(posts), facts.filter_real_users(events)
    ).drop("posts", "events")
    stored_metrics = upsert_streaming_aggregate(
        metrics, f"{out_dir}/weekly_metrics", ["user_id", "week_id"]
    )
    return facts.filter_by_users(
        stored_metrics, SiteData(spark, data_dir).established(min_rep)
    )


def stream_reputation_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Maintain each user's event count, reputation total and latest event from exported JSON lines.

    Redelivering an export with inserted or reordered lines gives the same result as processing it from scratch.
    """
    out_dir = output_folder(spark, out_dir)
    events = exported_events(read_export_stream(spark, data_dir, out_dir, batches))
    user_aggregates = events.groupBy("user_id").agg(
        F.sum("copies").alias("event_count"),
        total(F.expr("copies * rep_delta")).alias("delta_total"),
        F.expr(
            "max(IF(event_time IS NULL, NULL, struct(event_time, line_id, rep_text))) AS latest"
        ),
    )
    totals = user_aggregates.selectExpr(
        "*", "latest.event_time AS last_event_at", "latest.rep_text AS last_rep_text"
    )
    return upsert_streaming_aggregate(
        totals.drop("latest"), f"{out_dir}/reputation_totals", ["user_id"]
    )


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Count distinct fetch attempts by outcome in one-hour windows that slide every 15 minutes."""
    out_dir = output_folder(spark, out_dir)
    table = KeyedTable(
        spark, f"{out_dir}/fetch_health", _HEALTH_SCHEMA, ["window_start"]
    )

    def upsert_batch(attempts: DataFrame, label: str) -> None:
        increments = materialize(fetch_health(attempts))
        table.upsert(
            merge.accumulate_totals(
                table.read(),
                increments,
                table.key,
                dict.fromkeys(_HEALTH_COUNTS, F.sum),
            ),
            label,
        )

    responses = read_stream(spark, data_dir, "crawl_responses", out_dir, batches)
    return process_available_batches(
        _deduplicate_stream(frontier.with_body_digest(responses)),
        table,
        upsert_batch,
        "update",
    )


def fetch_health(attempts: DataFrame) -> DataFrame:
    """Count fetch attempts by outcome in each non-empty sliding window."""
    window_counts = attempts.groupBy(
        F.window("fetched_at", "1 hour", "15 minutes")
    ).agg(
        F.count("*").alias("attempt_count"),
        F.count_if(is_accepted("status")).alias("accepted_count"),
        F.expr(f"count_if(status = {HTTP_TOO_MANY_REQUESTS}) AS throttled_count"),
        F.expr("count_if(status IS NULL) AS transport_failures"),
    )
    return window_counts.selectExpr(
        "window.start AS window_start",
        *window_counts.columns[1:],
        "attempt_count - accepted_count - throttled_count - transport_failures AS other_errors",
    )


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregate combines them map-side.
    In a streaming query, ``current_timestamp()`` is the batch timestamp and stays the same when a batch is replayed.
    """
    timestamped_df = stream.selectExpr("*", "current_timestamp() AS batch_time")
    distinct_rows = timestamped_df.groupBy(*stream.columns).agg(
        F.expr("min(batch_time) = max(batch_time) AS in_one_batch")
    )
    return distinct_rows.filter("in_one_batch").drop("in_one_batch")
