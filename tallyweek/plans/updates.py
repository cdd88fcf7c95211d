"""Jobs that incrementally update stored tables from new dumps, crawls and exports.

Each job stores its table in ``out_dir``. The first run initializes it from the table in ``data_dir``, or as empty
if there is none; later runs write only the changes. If ``out_dir`` is ``data_dir`` itself, the other batch jobs
read the updated table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweek.functions.times import parse_time, utc_date
from tallyweek.operators import dump, merge, pages, weekly
from tallyweek.operators.exports import exported_events
from tallyweek.operators.facts import (
    filter_real_users,
    filter_by_users,
    with_integer_delta,
)
from tallyweek.operators.frames import union_by_name
from tallyweek.runtime.files import exists, write_report
from tallyweek.runtime.scratch import materialize, output_folder, release
from tallyweek.runtime.stages import pin_setting
from tallyweek.site import BASE_URL, FIRST_WEEK_START, MIN_REPUTATION
from tallyweek.sources.export_ledger import ExportLedger
from tallyweek.sources.lines import (
    fingerprints_by_export,
    read_dump_lines,
    read_export_lines,
)
from tallyweek.sources.tables import SCHEMAS, SiteData
from tallyweek.sources.versioned import AppendTable, KeyedTable

_COMPARED_POST_FIELDS = (
    "post_type_id",
    "owner_user_id",
    "parent_id",
    "accepted_answer_id",
    "score",
    "title",
    "tags",
)

WEEKLY_REPUTATION_SCHEMA = (
    "user_id bigint, week_id bigint, post_type_id bigint, rep_text string, event_count bigint, "
    "delta_sum bigint, last_export int"
)


def upsert_users_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert users from a newer dump and label each row as inserted, updated or unchanged."""
    return _upsert_dump(
        spark, data_dir, output_folder(spark, out_dir), "Users", "site_users"
    )


def upsert_posts_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert posts from a newer dump and label each row as inserted, updated or unchanged."""
    return _upsert_dump(
        spark, data_dir, output_folder(spark, out_dir), "Posts", "site_posts"
    )


def upsert_votes_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert votes from a newer dump and label each row as inserted, updated or unchanged."""
    return _upsert_dump(
        spark, data_dir, output_folder(spark, out_dir), "Votes", "site_votes"
    )


def _upsert_dump(
    spark: SparkSession, data_dir: str, out_dir: str, dump_table: str, table_name: str
) -> DataFrame:
    table = SiteData(spark, out_dir).kept(table_name)
    if not table.exists():
        table.start_from(SiteData(spark, data_dir).table_or_empty(table_name))
    return merge_dump(table, read_dump_lines(spark, data_dir, dump_table), dump_table)


def merge_dump(table: KeyedTable, lines: DataFrame, dump_table: str) -> DataFrame:
    """Upsert the latest record per id, overwriting every column even with nulls. Return all rows with change_type."""
    existing = table.read()
    diff = merge.with_change_type(
        existing,
        dump.latest_records(lines, dump_table).select(*table.columns),
        *table.key,
    )
    changed = materialize(diff.filter("change_type <> 'unchanged'"))
    table.upsert(changed)
    return merge.with_unchanged(changed, existing, *table.key)


def merge_events(table: AppendTable, found: DataFrame) -> DataFrame:
    """Append and return the events in ``found`` that are missing from the table, as a multiset difference.

    Events are compared per export_no, so an export is not deduplicated against identical events from other sources.
    """
    return table.append(merge.missing_copies(table.read(), found))


def crawled_events(data: SiteData, base_url: str = BASE_URL) -> DataFrame:
    """Extract events from a data directory's crawled pages, as input for ``merge_events``."""
    events = pages.page_events(
        pages.stored_pages(data.table_or_empty("crawl_urls")), base_url
    )
    return events.selectExpr("*", "int(NULL) AS export_no")


def diff_posts_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields of each stored post that a newer dump changes, with their old and new values."""
    existing = SiteData(spark, data_dir).table("site_posts")
    incoming = dump.latest_records(read_dump_lines(spark, data_dir, "Posts"), "Posts")
    return merge.field_changes(existing, incoming, "post_id", _COMPARED_POST_FIELDS)


def append_post_history_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new records from a PostHistory dump to the history table, which is partitioned by month.

    Only ids missing from the table are written, so a rerun completes an interrupted load without duplicates.
    """
    path = SiteData(spark, output_folder(spark, out_dir)).kept_path("post_history")
    reader = spark.read.schema(f"{SCHEMAS['post_history']}, creation_month string")
    new_rows = dump.latest_records(
        read_dump_lines(spark, data_dir, "PostHistory"), "PostHistory"
    )
    if not exists(spark, f"{path}/_SUCCESS"):
        initial_rows = SiteData(spark, data_dir).table_or_empty("post_history")
        new_rows = union_by_name(
            initial_rows, new_rows.join(initial_rows, "history_id", "left_anti")
        )
    if exists(spark, path):
        new_rows = new_rows.join(reader.parquet(path), "history_id", "left_anti")
    month = F.coalesce(
        F.substring(utc_date(parse_time("creation_date")).cast("string"), 1, 7),
        F.lit("unknown"),
    )
    # Rebalance to write a few well-sized files per month and split skewed months across tasks.
    by_month = new_rows.withColumn("creation_month", month).hint(
        "rebalance", "creation_month"
    )
    by_month.write.mode("append").partitionBy("creation_month").parquet(path)
    return reader.parquet(path)


def merge_recrawled_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Merge crawled events into the stored events, keeping the higher of each event's two occurrence counts.

    Events have no key: identical rows within a source are separate events, but the two sources overlap.
    """
    out_dir = output_folder(spark, out_dir)
    data = SiteData(spark, data_dir)
    table = SiteData(spark, out_dir).kept("rep_events")
    if not table.exists():
        table.start_from(with_integer_delta(data.table_or_empty("rep_events")))
    new_events = merge_events(table, crawled_events(data, base_url))
    write_report(spark, out_dir, "merged_events", {"added_events": new_events.count()})
    return table.read().drop("export_no")


def refresh_weekly_reputation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_rep: int = MIN_REPUTATION,
    first_week_start: date = FIRST_WEEK_START,
) -> DataFrame:
    """Merge each new event export, including late-arriving events, into the weekly reputation table.

    Each export is one commit labeled with its number, so it is applied exactly once. If its files change later,
    only the new events are added; unchanged exports are not reread. The table stores all users and the result is
    filtered to currently established users, so a newly established user has their full history.
    ``first_week_start`` cannot change once the table is created.
    """
    out_dir = output_folder(spark, out_dir)
    data = SiteData(spark, data_dir, first_week_start)
    table = KeyedTable(
        spark,
        f"{out_dir}/weekly_reputation",
        WEEKLY_REPUTATION_SCHEMA,
        weekly.EVENT_KEY,
    )
    pin_setting(spark, table.path, "first_week_start", first_week_start)
    if not table.exists():
        table.start_from(weekly.event_counts(filter_real_users(data.events())))

    ledger = ExportLedger(table, f"{pages.EVENT_SCHEMA}, week_id bigint")
    applied_nos = sorted({delivery.export_no for delivery in ledger.applied()})
    pending = ledger.waiting(fingerprints := fingerprints_by_export(spark, data_dir))
    pending_nos = [delivery.export_no for delivery in pending]
    if pending:
        lines = read_export_lines(
            spark, data_dir, without=fingerprints.keys() - pending_nos
        )
        new_events = ledger.take_in(
            filter_real_users(exported_events(lines, first_week_start)), pending
        )
        counts = materialize(
            weekly.event_counts(new_events, "export_no").withColumnRenamed(
                "export_no", "last_export"
            )
        )
        aggregations = {"event_count": F.sum, "delta_sum": F.sum, "last_export": F.max}
        for delivery in pending:
            export_counts = counts.filter(f"last_export = {delivery.export_no}")
            table.upsert(
                merge.accumulate_totals(
                    table.read(), export_counts, table.key, aggregations
                ),
                delivery.label,
            )
        release(counts)
    write_report(
        spark,
        out_dir,
        "weekly_reputation",
        {"applied_before": applied_nos, "applied_now": pending_nos},
    )
    return filter_by_users(table.read(), data.established(min_rep))
