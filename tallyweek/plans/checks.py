"""Data quality jobs that validate a study's inputs."""

from pyspark.sql import DataFrame, SparkSession

from tallyweek.site import BASE_URL, MIN_REPUTATION
from tallyweek.sources.tables import SiteData
from tallyweek.studies import audits, crawl_health


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in posts, votes, history and events that reference a missing user or post."""
    data = SiteData(spark, data_dir)
    table_names = (
        "site_users",
        "site_posts",
        "site_votes",
        "post_history",
        "rep_events",
    )
    return audits.find_orphaned_foreign_keys(
        {name: data.table(name) for name in table_names}
    )


def audit_timeseries_inputs(
    spark: SparkSession, data_dir: str, min_rep: int = MIN_REPUTATION
) -> DataFrame:
    """Count the posts and events included in the weekly matrices, and the excluded ones by reason."""
    data = SiteData(spark, data_dir)
    return audits.count_input_outcomes(
        data.table("site_users"), data.posts(), data.events(), min_rep
    )


def reconcile_votes_with_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the posts whose votes in the dump do not match the crawled events."""
    data = SiteData(spark, data_dir)
    return audits.find_vote_mismatches(
        data.table("site_votes"), data.table("rep_events")
    )


def reconcile_profile_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's profile reputation with the total of their events."""
    data = SiteData(spark, data_dir)
    return audits.reconcile_reputation(data.table("site_users"), data.events())


def earners_without_answers(
    spark: SparkSession, data_dir: str, min_rep: int = MIN_REPUTATION
) -> DataFrame:
    """List the established users who received answer votes but have no answers."""
    data = SiteData(spark, data_dir)
    return audits.find_users_with_missing_answers(
        data.established(min_rep), data.posts(), data.events()
    )


def missing_detail_pages(
    spark: SparkSession, data_dir: str, base_url: str = BASE_URL
) -> DataFrame:
    """List the missing or unusable detail pages that event groups require, so they can be refetched."""
    return crawl_health.find_unusable_detail_pages(
        SiteData(spark, data_dir).table("crawl_urls"), base_url
    )


def check_group_totals(
    spark: SparkSession, data_dir: str, base_url: str = BASE_URL
) -> DataFrame:
    """Reconcile each event group's reported event count and points with its detail pages."""
    return crawl_health.reconcile_group_totals(
        SiteData(spark, data_dir).table("crawl_urls"), base_url
    )


def user_crawl_coverage(
    spark: SparkSession, data_dir: str, min_rep: int = MIN_REPUTATION
) -> DataFrame:
    """Report whether each established user's reputation pages are fully crawled."""
    data = SiteData(spark, data_dir)
    return crawl_health.compute_crawl_coverage(
        data.established(min_rep), data.table("crawl_urls")
    )


def failed_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the URLs with failed fetches, along with their failure counts and recovery times."""
    return crawl_health.summarize_failed_fetches(
        SiteData(spark, data_dir).table("crawl_responses")
    )
