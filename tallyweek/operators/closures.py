"""Detect closed accounts and purge their data from tables."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweek.functions.links import is_accepted
from tallyweek.operators.frames import union_by_name
from tallyweek.operators.skew import skew_join
from tallyweek.site import BASE_URL

# The user id column of each table that has one.
USER_COLUMNS = {
    "site_users": "user_id",
    "site_posts": "owner_user_id",
    "site_votes": "user_id",
    "post_history": "user_id",
    "rep_events": "user_id",
    "crawl_urls": "user_id",
    "crawl_responses": "user_id",
}

# Other users' data depends on these tables, so their rows are kept and only the user id is set to null.
_ANONYMIZED_TABLES = ("site_posts", "site_votes", "post_history")

# Here user_id is the user through whom the crawl discovered a page; only the URL identifies the page's owner.
_PAGE_TABLES = ("crawl_urls", "crawl_responses")

# Broadcast up to this many account ids to avoid shuffling the tables. Above it, use a shuffle join.
BROADCAST_ACCOUNTS = 2_000_000


def closed_accounts(responses: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Return the user_id of each account whose start page returned 404 in its latest accepted response.

    Ties on fetched_at go to the lowest status, so an account with a simultaneous successful response is still open.
    """
    user_id = _extract_user_id(base_url, r"/users/([1-9]\d*)/\?tab=reputation\z").alias(
        "user_id"
    )
    start_pages = (
        responses.filter(is_accepted("status"))
        .select(user_id, "fetched_at", "status")
        .filter("user_id IS NOT NULL")
    )
    latest = start_pages.groupBy("user_id").agg(
        F.expr("max_by(status, struct(fetched_at, -bigint(status))) AS status")
    )
    return latest.filter("status = 404").select("user_id")


@dataclass(frozen=True)
class AccountPurger:
    """Purges closed accounts from tables. ``closed`` is a materialized DataFrame of distinct user_id values."""

    closed: DataFrame
    closed_count: int
    base_url: str = BASE_URL

    def apply(self, name: str, rows: DataFrame) -> DataFrame:
        """Purge table ``name``: drop closed accounts' profiles, events and pages, and anonymize their other rows."""
        user_col = USER_COLUMNS[name]
        account_id = (
            _extract_user_id(self.base_url, r"/ajax/users/([1-9]\d*)/")
            if name in _PAGE_TABLES
            else F.col(user_col)
        )
        flagged = self._marked(rows, account_id)
        if name in _ANONYMIZED_TABLES:
            return flagged.withColumn(
                user_col, F.when(~F.col("is_closed"), F.col(user_col))
            ).select(*rows.columns)
        return flagged.filter("NOT is_closed").select(*rows.columns)

    def tally(
        self, before: dict[str, DataFrame], after: dict[str, DataFrame]
    ) -> DataFrame:
        """Return (table_name, user_id, is_closed, rows_before, rows_after). Null user ids form their own group."""
        snapshots = (
            rows.selectExpr(
                f"'{name}' AS table_name",
                f"{USER_COLUMNS[name]} AS user_id",
                f"{is_after} AS is_after",
            )
            for tables, is_after in ((before, "false"), (after, "true"))
            for name, rows in tables.items()
        )
        counts = (
            union_by_name(*snapshots)
            .groupBy("table_name", "user_id")
            .agg(
                F.expr("count_if(NOT is_after) AS rows_before"),
                F.expr("count_if(is_after) AS rows_after"),
            )
        )
        return counts.join(
            self.closed.selectExpr("user_id", "true AS listed"), "user_id", "left"
        ).selectExpr(
            "table_name",
            "user_id",
            "listed IS NOT NULL AS is_closed",
            "rows_before",
            "rows_after",
        )

    def _marked(self, rows: DataFrame, account_id: Column) -> DataFrame:
        keyed = rows.withColumn("account", account_id)
        closed = self.closed.selectExpr("user_id AS account", "true AS is_closed")
        if self.closed_count <= BROADCAST_ACCOUNTS:
            joined = keyed.join(F.broadcast(closed), "account", "left")
        else:
            joined = skew_join(keyed, closed, ["account"], rows.columns[:3], "left")
        return joined.fillna(False, "is_closed")


def _extract_user_id(base_url: str, path_pattern: str) -> Column:
    return F.regexp_extract(
        "url", rf"\A{re.escape(base_url)}{path_pattern}", 1
    ).try_cast("bigint")
