"""Jobs that run a reputation crawl over logged responses and export the events it finds.

The URL table is stored in ``<out_dir>/crawl_urls``. It is initialized from the data directory's table, or empty
if there is none. Each later step is committed as a delta containing only the changed rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweek.functions.links import is_event_page
from tallyweek.operators import dump, facts, frontier, pages
from tallyweek.operators.frames import union_by_name
from tallyweek.operators.merge import with_unchanged
from tallyweek.operators.responses import PENDING_RESPONSE_SCHEMA, with_arrival
from tallyweek.operators.skew import skew_join
from tallyweek.plans.crawl_loop import crawl, process_pending_responses, is_small_log
from tallyweek.runtime.files import (
    exists,
    run_concurrently,
    get_size_bytes,
    write_report,
)
from tallyweek.runtime.scratch import materialize, output_folder, releasing
from tallyweek.runtime.stages import Bookmark, run_once
from tallyweek.site import BASE_URL, MAX_USER_ID, MIN_REPUTATION
from tallyweek.sources.bucketed import BucketedTable
from tallyweek.sources.json_lines import read_json_table, write_json_table
from tallyweek.sources.lines import (
    read_dump_lines,
    read_start_lines,
    start_input_bytes,
    start_fingerprint,
)
from tallyweek.sources.tables import SCHEMAS, SiteData, write_table
from tallyweek.studies.crawl_health import find_unusable_detail_pages

# Estimated on-disk size of one pending URL in the URL table.
_PENDING_BYTES = 16

_LOG = "crawl_responses"
_REFUSED = "refused_responses"
_WAITING = "waiting_responses"


def started_url_table(
    spark: SparkSession, data_dir: str, out_dir: str, more_bytes: int = 0
) -> BucketedTable:
    """Get or create the URL table in ``out_dir``, sized for ``more_bytes`` of additional data."""
    table = SiteData(spark, out_dir).kept_urls()
    data = SiteData(spark, data_dir)
    if table.exists():
        table.make_room(more_bytes)
    else:
        table.make_room(data.byte_count("crawl_urls") + more_bytes)
        table.start_from(
            data.table_or_empty("crawl_urls").selectExpr(
                "*", "IF(downloaded, 0, NULL) AS fetch_round"
            )
        )
    return table


def enqueue_start_urls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Enqueue the start URL of every listed user id, leave existing URLs unchanged, and return the URL table.

    Lines that are not valid integers are written to ``rejected_lines``.
    """
    out_dir = output_folder(spark, out_dir)
    lines = read_start_lines(spark, data_dir)
    write_rejected = partial(
        write_table, frontier.rejected_start_lines(lines), out_dir, "rejected_lines"
    )
    init_table = partial(
        started_url_table, spark, data_dir, out_dir, start_input_bytes(spark, data_dir)
    )
    table, _ = run_concurrently(spark, [init_table, write_rejected])
    table.append(
        table.unknown(
            frontier.deduplicate_candidate_urls(frontier.start_urls(lines, base_url))
        )
    )
    return table.read().select(*frontier.URL_COLUMNS)


def enqueue_user_range(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_user: int = 1,
    last_user: int = MAX_USER_ID,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Enqueue the start URL of every id in an inclusive range, and return the contiguous ranges of new ids.

    Ids are compared numerically, so no URL is generated for a user who already has one.
    """
    if first_user > last_user:
        raise ValueError("the first user must not lie after the last")
    more_bytes = (last_user - first_user + 1) * _PENDING_BYTES
    table = started_url_table(
        spark, data_dir, output_folder(spark, out_dir), more_bytes
    )
    existing_users = frontier.started_users(table.keys(), base_url)
    existing_users = materialize(
        existing_users.filter(F.col("user_id").between(first_user, last_user))
    )
    new_users = (
        spark.range(first_user, last_user + 1)
        .toDF("user_id")
        .join(existing_users, "user_id", "left_anti")
    )
    table.append(frontier.user_start_urls(new_users, base_url))
    return frontier.id_ranges_between_gaps(existing_users, first_user, last_user)


def reopen_changed_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_rep: int = MIN_REPUTATION,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Reopen the crawl for established users who are new in a dump or whose reputation has changed.

    Their start and pagination pages are reset to pending; day and detail pages are unchanged. Returns the URL table
    with each row marked as added, reopened or unchanged. Run this before merging the dump into the stored users.
    """
    data = SiteData(spark, data_dir)
    table = started_url_table(spark, data_dir, output_folder(spark, out_dir))
    dump_users = facts.established(
        dump.latest_records(read_dump_lines(spark, data_dir, "Users"), "Users"), min_rep
    )
    changed_users = dump_users.join(
        data.table_or_empty("site_users"), ["user_id", "reputation"], "left_anti"
    )
    changed_users = materialize(changed_users.select("user_id"))
    urls = table.read()

    added = table.unknown(frontier.user_start_urls(changed_users, base_url))
    listing_pages = urls.filter("downloaded").filter(~is_event_page("url"))
    reopened = frontier.as_pending(
        skew_join(listing_pages, changed_users, ["user_id"], spread_by=["url"])
    )
    changed_urls = materialize(
        union_by_name(
            added.selectExpr("*", "'added' AS change_type"),
            reopened.selectExpr("*", "'reopened' AS change_type"),
        )
    )
    table.upsert(
        frontier.with_stale_until(
            changed_urls, urls, data.table_or_empty("crawl_responses")
        )
    )
    return with_unchanged(
        table.aligned(changed_urls), urls.select(*frontier.URL_COLUMNS), "url"
    )


def crawl_round(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Run one crawl round: match responses to pending URLs, store their pages and enqueue their links.

    Rejected responses are written to ``refused_responses``. With a large log, consecutive rounds in the same
    ``out_dir`` share a persisted index, so each reads only the files added since the previous round.
    """
    out_dir = output_folder(spark, out_dir)
    data = SiteData(spark, data_dir)
    log_bytes = data.byte_count(_LOG)
    if (
        log_bytes
        and not is_small_log(log_bytes)
        and exists(spark, SiteData(spark, out_dir).path(_REFUSED))
    ):
        return _run_incremental_round(
            data,
            started_url_table(spark, data_dir, out_dir, log_bytes),
            out_dir,
            base_url,
        )
    responses = data.table(_LOG)

    def run_round() -> DataFrame:
        table = started_url_table(spark, data_dir, out_dir, log_bytes)
        crawl(
            table,
            with_arrival(responses),
            out_dir,
            base_url,
            max_rounds=1,
            log_bytes=log_bytes,
        )
        return table.read().select(*frontier.URL_COLUMNS)

    write_rejected = partial(
        write_table, frontier.count_rejected_responses(responses), out_dir, _REFUSED
    )
    return run_concurrently(spark, [run_round, write_rejected])[0]


def _run_incremental_round(
    data: SiteData, table: BucketedTable, out_dir: str, base_url: str
) -> DataFrame:
    """Resume from the log bookmark. It is invalidated if another job changes the URLs, as that may requeue some."""
    spark = data.spark
    output = SiteData(data.spark, out_dir)
    bookmark = Bookmark(spark, out_dir, _WAITING, data.path(_LOG), data.kept_path(_LOG))
    log = with_arrival(data.table(_LOG)).filter(f"arrived <= {bookmark.until}")
    high_water_mark = bookmark.take(table.version)
    pending = (
        log if high_water_mark is None else log.filter(f"arrived > {high_water_mark}")
    )
    rejected = frontier.count_rejected_responses(pending)
    if high_water_mark is not None:
        pending = union_by_name(
            pending,
            spark.read.schema(PENDING_RESPONSE_SCHEMA).parquet(output.path(_WAITING)),
        )
        all_rejected = rejected.union(
            spark.read.schema(rejected.schema).parquet(output.path(_REFUSED))
        )
        rejected = all_rejected.groupBy("url", "status").agg(
            F.sum("response_count").alias("response_count")
        )

    def run_round() -> None:
        write_table(
            process_pending_responses(table, log, pending, out_dir, base_url),
            out_dir,
            _WAITING,
        )

    with releasing():
        run_concurrently(
            spark,
            [run_round, lambda: write_table(materialize(rejected), out_dir, _REFUSED)],
        )
    bookmark.place(table.version)
    return table.read().select(*frontier.URL_COLUMNS)


def crawl_until_done(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    responses_path: str | None = None,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Run crawl rounds until no pending URL has a usable response, and return the URL table.

    Responses are read from the Parquet table at ``responses_path``, which defaults to the data directory's table.
    """
    out_dir = output_folder(spark, out_dir)
    responses_path = responses_path or SiteData(spark, data_dir).path("crawl_responses")
    log_bytes = get_size_bytes(spark, responses_path)
    table = started_url_table(spark, data_dir, out_dir, log_bytes)
    responses = spark.read.schema(SCHEMAS["crawl_responses"]).parquet(responses_path)
    crawl(table, with_arrival(responses), out_dir, base_url, log_bytes=log_bytes)
    return table.read().select(*frontier.URL_COLUMNS, "fetch_round")


def write_page_events(
    stored: DataFrame, out_dir: str, base_url: str = BASE_URL
) -> None:
    """Extract the events from the ``stored`` pages and write them to ``Reps.json``."""
    write_json_table(pages.page_events(stored, base_url), out_dir, "Reps")


def export_reputation_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_user: int | None = None,
    last_user: int | None = None,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Write one JSON line per reputation event in the stored pages, expanding groups from their detail pages.

    ``first_user`` and ``last_user`` limit the export to pages discovered by crawling that range of users.
    """
    out_dir = output_folder(spark, out_dir)
    urls = SiteData(spark, data_dir).urls_of_users(first_user, last_user)
    write_page_events(pages.stored_pages(urls), out_dir, base_url)
    return read_json_table(spark, out_dir, "Reps")


def crawl_and_export_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Enqueue the listed users, crawl until done and export their events, skipping completed stages.

    New ids or responses rerun the dependent stages, which continue from the existing URL table. URLs without
    a usable response are written to ``pending_urls``.
    """
    out_dir = output_folder(spark, out_dir)

    def export() -> None:
        urls = started_url_table(spark, data_dir, out_dir).read()
        write_page_events(pages.stored_pages(urls), out_dir, base_url)
        write_table(
            urls.filter("NOT downloaded").select("url", "user_id"),
            out_dir,
            "pending_urls",
        )

    run_stage = partial(run_once, spark, out_dir)
    get_urls_fp = partial(SiteData(spark, out_dir).fingerprint, "crawl_urls")
    ids_fp = start_fingerprint(spark, data_dir)
    responses_fp = SiteData(spark, data_dir).fingerprint("crawl_responses")
    run_stage(
        "enqueue",
        partial(enqueue_start_urls, spark, data_dir, out_dir, base_url),
        [ids_fp, base_url],
    )
    run_crawl = partial(crawl_until_done, spark, data_dir, out_dir, base_url=base_url)
    run_stage("crawl", run_crawl, [responses_fp, base_url], get_urls_fp)
    run_stage("export", export, [get_urls_fp(), base_url])
    return read_json_table(spark, out_dir, "Reps")


def requeue_unusable_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Requeue the missing, malformed or empty detail pages that event groups require, and return the URL table.

    For these pages, the crawl then accepts only responses newer than the last one that served the bad content.
    """
    table = started_url_table(spark, data_dir, output_folder(spark, out_dir))
    urls = table.read()
    queued = materialize(
        frontier.requeue_urls(find_unusable_detail_pages(urls, base_url), urls)
    )
    table.upsert(
        frontier.with_stale_until(
            queued, urls, SiteData(spark, data_dir).table_or_empty("crawl_responses")
        )
    )
    return table.read().select(*frontier.URL_COLUMNS)


def frontier_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending and downloaded URLs."""
    return frontier.summarize_progress(SiteData(spark, data_dir).table("crawl_urls"))


def frontier_next_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int = frontier.BATCH_SIZE,
) -> DataFrame:
    """Write the next batch of pending URLs to fetch, ordered by user id, and report its user id range."""
    out_dir = output_folder(spark, out_dir)
    urls = SiteData(spark, data_dir).table("crawl_urls")
    batch = write_table(frontier.next_batch(urls, batch_size), out_dir, "next_batch")
    summary = batch.selectExpr(
        "count(*) AS urls",
        "min_by(user_id, batch_position) AS first_user",
        "max_by(user_id, batch_position) AS last_user",
    )
    write_report(spark, out_dir, "next_batch", summary.first().asDict())
    return batch


def discover_links(
    spark: SparkSession, data_dir: str, base_url: str = BASE_URL
) -> DataFrame:
    """Extract the link graph from the response bodies and flag the targets already in the URL table."""
    data = SiteData(spark, data_dir)
    return frontier.link_graph(
        data.table("crawl_responses"), data.table("crawl_urls"), base_url
    )


def parse_page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored day and detail pages into a table of raw rows."""
    return pages.page_rows(
        pages.stored_pages(SiteData(spark, data_dir).table("crawl_urls"))
    )
