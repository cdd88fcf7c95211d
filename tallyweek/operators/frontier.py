"""The crawl frontier: seed the URL table, update it with fetched responses and query its state.

``urls`` has url (unique), user_id, downloaded and content. ``responses`` is the log of fetch attempts:
url, user_id, fetched_at, status and body.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweek.functions.links import find_links, is_event_page, is_accepted, start_url
from tallyweek.functions.values import parse_integer, trim_whitespace
from tallyweek.operators.frames import create_small_df
from tallyweek.operators.ordering import with_global_index
from tallyweek.operators.screen import screened
from tallyweek.operators.skew import estimate_hot_keys, skew_join
from tallyweek.runtime.scratch import materialize_counted
from tallyweek.site import BASE_URL

URL_COLUMNS = ("url", "user_id", "downloaded", "content")
PROGRESS_AGGREGATES = (
    "count_if(NOT downloaded) AS pending_count",
    "count_if(downloaded) AS downloaded_count",
)

BATCH_SIZE = 10_000


def start_urls(lines: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Return (url, user_id) for each line that parses as an integer. The URL keeps the id's original formatting."""
    seeds = lines.select(
        start_url(trim_whitespace("line_text"), base_url).alias("url"),
        parse_integer("line_text").alias("user_id"),
    )
    return seeds.filter("user_id IS NOT NULL")


def user_start_urls(users: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Return a pending start URL for each user_id."""
    return as_pending(
        users.withColumn("url", start_url(F.col("user_id").cast("string"), base_url))
    )


def started_users(known_urls: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Return the user_id values whose start URL, with the id in canonical decimal form, is in ``known_urls``."""
    parsed_urls = known_urls.withColumn(
        "user_id", F.expr("try_cast(split_part(url, '/', -2) AS bigint)")
    )
    is_start_url = F.col("url") == start_url(F.col("user_id").cast("string"), base_url)
    return parsed_urls.filter(is_start_url).select("user_id").distinct()


def id_ranges_between_gaps(
    gaps: DataFrame, first_user_id: int, last_user_id: int
) -> DataFrame:
    """Return (first_user_id, last_user_id, url_count) for the contiguous id ranges between the distinct ``gaps``.

    Each range is derived from two adjacent gaps, so the full id range is never enumerated or sorted.
    """
    sentinels = create_small_df(
        gaps.sparkSession, [(first_user_id - 1,), (last_user_id + 1,)], "user_id bigint"
    )
    indexed_gaps = with_global_index(gaps.union(sentinels), ["user_id"], "place")
    ranges = indexed_gaps.selectExpr("user_id + 1 AS first_user_id", "place").join(
        indexed_gaps.selectExpr("user_id - 1 AS last_user_id", "place - 1 AS place"),
        "place",
    )
    return (
        ranges.drop("place")
        .withColumn("url_count", F.expr("last_user_id - first_user_id + 1"))
        .filter("url_count > 0")
    )


def rejected_start_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that do not parse as an integer, including blank lines."""
    return lines.filter(parse_integer("line_text").isNull())


def deduplicate_candidate_urls(candidates: DataFrame) -> DataFrame:
    """Return one pending row per candidate URL, keeping the lowest user_id."""
    return as_pending(candidates.groupBy("url").agg(F.min("user_id").alias("user_id")))


def linked_urls(fetched_pages: DataFrame) -> DataFrame:
    """Return one pending row per distinct URL in the ``links`` of the fetched pages."""
    return deduplicate_candidate_urls(
        fetched_pages.selectExpr("explode(links) AS url", "user_id")
    )


def requeue_urls(unusable_pages: DataFrame, urls: DataFrame) -> DataFrame:
    """Return pending rows for unusable detail pages. Known URLs keep their user_id; new ones inherit first_source's."""
    sources = urls.selectExpr("url AS first_source", "user_id AS source_user")
    targets = urls.selectExpr("url AS detail_url", "user_id")
    to_requeue = unusable_pages.join(sources, "first_source").join(
        targets, "detail_url", "left"
    )
    user_id_expr = "IF(problem = 'unknown', source_user, user_id) AS user_id"
    return as_pending(to_requeue.selectExpr("detail_url AS url", user_id_expr))


def as_pending(urls: DataFrame) -> DataFrame:
    return urls.selectExpr(
        "url", "user_id", "false AS downloaded", "string(NULL) AS content"
    )


def with_stale_until(
    queued: DataFrame, urls: DataFrame, responses: DataFrame
) -> DataFrame:
    """Add a stale_until watermark to pending rows: the last time the content stored in ``urls`` was fetched.

    Only later responses are used. Otherwise the stale page would be restored from the append-only log.
    """
    prefilter = partial(screened, wanted=queued, key="url", key_count=queued.count())
    stored = prefilter(urls).selectExpr(
        "url", "sha2(content, 256) AS digest", "stale_until AS noted"
    )
    fetched = prefilter(accepted_responses(responses)).withColumn(
        "digest", F.sha2("content", 256)
    )
    last_fetched = fetched.groupBy("url", "digest").agg(
        F.max("fetched_at").alias("served_at")
    )
    joined = stored.join(last_fetched, ["url", "digest"], "left")
    return queued.join(
        joined.selectExpr("url", "greatest(noted, served_at) AS stale_until"),
        "url",
        "left",
    )


def accepted_responses(responses: DataFrame) -> DataFrame:
    """Filter to responses with an accepted status and add the content to store. A null body is treated as empty."""
    accepted = responses.filter(is_accepted("status")).fillna({"body": ""})
    return with_content(accepted)


def with_content(responses: DataFrame) -> DataFrame:
    """Add the URL table's content column: the full body for day and detail pages, otherwise an empty string."""
    return responses.withColumn(
        "content", F.when(is_event_page("url"), F.col("body")).otherwise("")
    )


def first_accepted_responses(responses: DataFrame) -> DataFrame:
    """Return the earliest accepted response per URL. Status and body break ties, so arrival order has no effect."""
    by_url = accepted_responses(responses).groupBy("url")
    earliest = by_url.agg(
        F.min(F.struct("fetched_at", "status", "body")).alias("winner")
    )
    return with_content(earliest.select("url", "winner.*"))


def count_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return (url, status, response_count) for rejected responses. Connection failures have a null status."""
    rejected = responses.filter(~is_accepted("status"))
    return rejected.groupBy("url", "status").agg(F.count("*").alias("response_count"))


def with_body_digest(responses: DataFrame) -> DataFrame:
    """Replace each body with its SHA-256 digest, so duplicates can be detected without shuffling full pages."""
    return responses.withColumn("body", F.unhex(F.sha2("body", 256)))


def summarize_progress(urls: DataFrame) -> DataFrame:
    """Return a single row with the pending and downloaded URL counts."""
    return urls.selectExpr(*PROGRESS_AGGREGATES)


def next_batch(urls: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Return the first ``batch_size`` pending URLs by user and URL, numbered from 1. Each task emits only its top N."""
    order_by = ["user_id", "url"]
    batch = (
        urls.filter("NOT downloaded")
        .select("url", "user_id")
        .orderBy(*order_by)
        .limit(batch_size)
    )
    return batch.withColumn(
        "batch_position", F.row_number().over(Window.orderBy(*order_by))
    )


def link_graph(
    responses: DataFrame, urls: DataFrame, base_url: str = BASE_URL
) -> DataFrame:
    """Count links in accepted responses by source and target URL, and flag the targets that exist in ``urls``."""
    links = accepted_responses(responses).select(
        "url", F.inline(find_links("body", base_url))
    )
    edges, edge_count = materialize_counted(
        links.groupBy("url", "link_url", "link_kind").agg(
            F.count("*").alias("match_count")
        )
    )
    known_urls = urls.selectExpr("url AS link_url", "true AS is_known")
    hot_keys = estimate_hot_keys(edges, ["link_url"], edge_count)
    joined = skew_join(
        edges, known_urls, ["link_url"], spread_by=["url"], how="left", hot=hot_keys
    )
    return joined.selectExpr(*edges.columns, "is_known IS NOT NULL AS is_known")
