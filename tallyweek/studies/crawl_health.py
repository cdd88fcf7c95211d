"""Crawl health checks for missing pages, mismatched totals and failed fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweek.functions.links import is_event_page, is_accepted
from tallyweek.functions.markup import is_well_formed_page, parse_change
from tallyweek.functions.times import SECOND, periods_between
from tallyweek.functions.values import matches, parse_integer
from tallyweek.operators import frontier, pages
from tallyweek.operators.skew import estimate_hot_keys, skew_join
from tallyweek.runtime.scratch import materialize, materialize_counted
from tallyweek.site import BASE_URL

_EVENT_COUNT_PATTERN = rf"\A(\d+){pages.GROUP_SUFFIX}\z"


def find_unusable_detail_pages(urls: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Return referenced detail pages that are unknown, pending, malformed or empty (no_rows)."""
    parsed_pages = materialize(
        pages.with_parsed_rows(urls).selectExpr(
            "url", "content IS NULL AS is_pending", "rows.load_url AS load_urls"
        )
    )
    detail_links = parsed_pages.filter(is_event_page("url")).selectExpr(
        "url", "explode(array_compact(load_urls)) AS load_url"
    )
    referenced_pages = detail_links.groupBy(
        F.concat(F.lit(base_url), "load_url").alias("detail_url")
    ).agg(F.count("*").alias("reference_count"), F.min("url").alias("first_source"))
    problem = """CASE WHEN is_pending IS NULL THEN 'unknown'
                      WHEN is_pending THEN 'pending'
                      WHEN load_urls IS NULL THEN 'malformed'
                      WHEN size(load_urls) = 0 THEN 'no_rows' END AS problem"""
    joined = referenced_pages.join(
        parsed_pages.withColumnRenamed("url", "detail_url"), "detail_url", "left"
    )
    return joined.selectExpr(
        "detail_url", problem, "reference_count", "first_source"
    ).filter("problem IS NOT NULL")


def reconcile_group_totals(urls: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Compare each day-page group's stated event count and reputation change with totals from its detail pages."""
    rows = materialize(pages.page_rows(pages.stored_pages(urls)))
    groups = (
        pages.day_rows(rows)
        .filter("load_url IS NOT NULL")
        .filter(matches("rep_text", _EVENT_COUNT_PATTERN))
    )
    expected_totals = groups.select(
        "url",
        "row_no",
        parse_integer(F.regexp_extract("rep_text", _EVENT_COUNT_PATTERN, 1)).alias(
            "stated_events"
        ),
        parse_change("change_text").alias("stated_delta"),
    )
    traversal = pages.GroupWalk.of(
        pages.loading_rows(groups, base_url),
        pages.Loaders(pages.loading_rows(rows, base_url)),
    )
    actual_totals = traversal.event_totals(rows).toDF(
        "url", "row_no", "found_events", "found_delta"
    )
    joined = expected_totals.join(actual_totals, ["url", "row_no"], "left").fillna(
        0, ["found_events", "found_delta"]
    )
    return joined.selectExpr(
        "*", "stated_events <=> found_events AND stated_delta <=> found_delta AS agrees"
    )


def compute_crawl_coverage(established: DataFrame, urls: DataFrame) -> DataFrame:
    """Return each user's crawl state: not_queued, in_progress, damaged or complete."""
    page_content = F.when(
        F.col("downloaded") & is_event_page("url"), F.coalesce("content", F.lit(""))
    )
    checked_urls = urls.withColumn("is_readable", is_well_formed_page(page_content))
    url_counts = checked_urls.groupBy("user_id").agg(
        F.count("*").alias("url_count"),
        F.expr("count_if(NOT downloaded) AS pending_count"),
        F.expr("count_if(NOT is_readable) AS malformed_count"),
    )
    state = """CASE WHEN url_count = 0 THEN 'not_queued'
                    WHEN pending_count > 0 THEN 'in_progress'
                    WHEN malformed_count > 0 THEN 'damaged'
                    ELSE 'complete' END AS crawl_state"""
    return (
        established.select("user_id")
        .join(url_counts, "user_id", "left")
        .fillna(0)
        .selectExpr("*", state)
    )


def summarize_failed_fetches(responses: DataFrame) -> DataFrame:
    """Return failure counts and the time of the first subsequent success for each URL with a failed fetch."""
    attempts, attempt_count = materialize_counted(
        frontier.with_body_digest(responses)
        .distinct()
        .drop("body")
        .withColumn("failed", ~is_accepted("status"))
    )
    failure_stats = (
        attempts.groupBy("url")
        .agg(
            F.expr("count(*) AS attempt_count"),
            F.expr("count_if(failed) AS failure_count"),
            F.expr("count_if(status IS NULL) AS transport_failures"),
            F.expr("min(fetched_at) FILTER (WHERE failed) AS first_failed_at"),
            F.expr(
                "(max(struct(fetched_at, status)) FILTER (WHERE failed)).status AS last_failure_status"
            ),
        )
        .filter("failure_count > 0")
    )
    successes = attempts.filter("NOT failed").select("url", "fetched_at")
    hot_keys = estimate_hot_keys(successes, ["url"], attempt_count)
    recoveries = (
        skew_join(
            successes,
            failure_stats.select("url", "first_failed_at"),
            ["url"],
            ["fetched_at"],
            hot=hot_keys,
        )
        .filter("fetched_at >= first_failed_at")
        .groupBy("url")
        .agg(F.min("fetched_at").alias("recovered_at"))
    )
    recovery_seconds = periods_between("first_failed_at", "recovered_at", SECOND)
    return failure_stats.join(recoveries, "url", "left").withColumn(
        "recovery_seconds", recovery_seconds
    )
