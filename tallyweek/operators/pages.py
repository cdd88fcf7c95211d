"""Extract events from stored reputation pages.

A day page lists a user's events. A row with a load URL represents a group whose members are on a detail
page, which may contain nested groups. Pages are parsed once; groups are then traversed breadth-first with
joins over only the rows that have a load URL, and the events are attached in a final join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweek.functions.links import (
    is_event_page,
    is_detail_page,
    extract_post_id,
    extract_post_type,
    extract_user_id,
)
from tallyweek.functions.markup import parse_change, parse_page_rows
from tallyweek.operators.cycles import find_cycle_edges
from tallyweek.operators.frames import repeated, union_by_name
from tallyweek.operators.skew import estimate_hot_keys, skew_join
from tallyweek.runtime.scratch import (
    materialize_step,
    materialize_with_metric,
    union_materialized,
)
from tallyweek.site import BASE_URL

EVENT_SCHEMA = "user_id bigint, rep_time string, rep_text string, rep_delta bigint, post_type_id bigint, post_id bigint"

# A group's own row, with text such as "3 events", only summarizes its members.
GROUP_SUFFIX = " events"
_IS_EVENT = f"NOT endswith(rep_text, '{GROUP_SUFFIX}')"

_START_COLUMNS = ["page_url", "page_row"]
_VISIT_COLUMNS = [*_START_COLUMNS, "url", "parent_link"]


def stored_pages(urls: DataFrame) -> DataFrame:
    """Return (url, content) for the downloaded day and detail pages."""
    return (
        urls.filter(is_event_page("url"))
        .filter("content IS NOT NULL")
        .select("url", "content")
    )


def with_parsed_rows(pages: DataFrame) -> DataFrame:
    """Add ``rows``, the array of a page's rows, which is null if the page is malformed."""
    return pages.withColumn("rows", parse_page_rows("content"))


def explode_page_rows(parsed_pages: DataFrame) -> DataFrame:
    """Explode pages into rows of url, row_no (1-based), change_text, rep_time, rep_text, link and load_url."""
    exploded = parsed_pages.selectExpr("url", "posexplode(rows) AS (position, fields)")
    return exploded.selectExpr("url", "position + 1 AS row_no", "fields.*")


def page_rows(pages: DataFrame) -> DataFrame:
    """Parse (url, content) into the rows described in ``explode_page_rows``. Malformed pages produce no rows."""
    return explode_page_rows(with_parsed_rows(pages))


def materialize_page_rows(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize page rows and return them with the maximum row count of any page."""
    return materialize_with_metric(rows, F.expr("coalesce(max(row_no), 0)"))


def day_rows(rows: DataFrame) -> DataFrame:
    """Return the rows where event extraction starts: those of all pages except detail pages."""
    return rows.filter(~is_detail_page("url"))


def loading_rows(rows: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Return (url, row_no, link, detail_url) for the rows that load another page."""
    detail_url = F.concat(F.lit(base_url), "load_url").alias("detail_url")
    return rows.filter("load_url IS NOT NULL").select(
        "url", "row_no", "link", detail_url
    )


class Loaders:
    """The ``loading_rows`` of all pages, which are the edges that a ``GroupWalk`` traverses."""

    def __init__(self, rows: DataFrame):
        self.rows = rows

    def whereabouts(self) -> Column:
        """Return an aggregate over the visited URLs that ``of`` can use as a hint to locate their pages."""
        return F.lit(0)

    def of(self, visits: DataFrame, location_hint: object) -> DataFrame:
        """Return a superset of the loading rows on the visited pages."""
        return self.rows


@dataclass(frozen=True)
class GroupWalk:
    """The pages reachable from a set of start rows through load URLs, with the number of paths to each.

    ``visits`` has page_url and page_row (the start row), url (the page reached, which may be missing), parent_link
    (the link of the row that loads it) and ways (the path count). A path never revisits a page, so the
    traversal terminates on cycles and needs no depth limit.

    Pages with shared descendants multiply the paths at every level. Once this is detected, paths are counted
    instead of enumerated. Two paths can be merged only if they exclude the same pages, so the cycle edges are
    computed, and a path resets its visited set whenever it follows an edge that is not part of a cycle.
    """

    visits: DataFrame
    visit_count: int
    way_count: int
    whereabouts: list

    @classmethod
    def of(cls, start: DataFrame, loaders: Loaders) -> "GroupWalk":
        """Traverse breadth-first from the ``loading_rows`` in ``start``, keeping each level's location hint."""
        count_exprs = (
            "coalesce(sum(ways), 0)",
            f"approx_count_distinct(xxhash64({', '.join(_VISIT_COLUMNS)}), 0.1)",
        )
        metrics = F.struct(*map(F.expr, count_exprs), loaders.whereabouts())
        seed_exprs = (
            "url AS page_url",
            "row_no AS page_row",
            "array(url) AS chain",
            "1L AS ways",
            "true AS may_return",
        )
        frontier = _build_visits(start.selectExpr("*", *seed_exprs))
        levels = []
        cycle_edges = None
        while True:
            level, size, (path_count, distinct_count, location_hint) = materialize_step(
                frontier, metrics
            )
            levels.append((level, size, path_count, location_hint))
            if not size:
                level_dfs, sizes, path_counts, hints = zip(*levels)
                return cls(
                    union_materialized(*level_dfs).drop("chain"),
                    sum(sizes),
                    sum(path_counts),
                    list(hints),
                )
            if cycle_edges is None and size > 2 * distinct_count:
                cycle_edges = find_cycle_edges(
                    loaders.rows.selectExpr("url AS source", "detail_url AS target")
                )
            edges = _with_cycle_flag(loaders.of(level, location_hint), cycle_edges)
            frontier = _build_visits(
                skew_join(
                    level,
                    edges,
                    ["url"],
                    _START_COLUMNS,
                    hot=estimate_hot_keys(level, ["url"], size),
                )
            )
            if cycle_edges is not None:
                frontier = frontier.groupBy(*_VISIT_COLUMNS, "chain").agg(
                    F.sum("ways").alias("ways")
                )

    def event_rows(self, rows: DataFrame, max_page_rows: int) -> DataFrame:
        """Return the event rows of the visited pages, once per path. A parent's link overrides the row's own.

        Pages are salted according to path count times row count. ``max_page_rows`` is the largest page's row count.
        """
        events = rows.filter(_IS_EVENT).selectExpr(
            "url", "change_text", "rep_time", "rep_text", "link"
        )
        event_counts = events.groupBy("url").agg(F.count("*").alias("length"))
        page_weights = (
            self.visits.groupBy("url")
            .agg(F.sum("ways").alias("ways"))
            .join(event_counts, "url")
        )
        hot_keys = estimate_hot_keys(
            page_weights,
            ["url"],
            self.way_count * max_page_rows,
            weight="ways * length",
        )
        paths, salt_cols = self.visits, _START_COLUMNS
        if self.way_count > self.visit_count:
            paths_with_events = skew_join(
                paths, event_counts.select("url"), ["url"], _START_COLUMNS, hot=hot_keys
            )
            paths = repeated(paths_with_events, "ways")
            salt_cols = [*_START_COLUMNS, "copy_no"]
        return skew_join(
            paths,
            events,
            ["url"],
            [*salt_cols, "parent_link"],
            hot=hot_keys,
            expands=True,
        ).selectExpr(
            *_START_COLUMNS,
            "change_text",
            "rep_time",
            "rep_text",
            "coalesce(nullif(parent_link, ''), link) AS link",
        )

    def event_totals(self, rows: DataFrame) -> DataFrame:
        """Return (page_url, page_row, events, points) totals of ``event_rows``, pre-aggregating per page before the join."""
        by_page = rows.filter(_IS_EVENT).groupBy("url")
        page_totals = by_page.agg(
            F.count("*").alias("events"),
            F.sum(parse_change("change_text")).alias("points"),
        )
        hot_keys = estimate_hot_keys(self.visits, ["url"], self.visit_count)
        by_start = skew_join(
            self.visits, page_totals, ["url"], _START_COLUMNS, hot=hot_keys
        ).groupBy(*_START_COLUMNS)
        return by_start.agg(
            F.expr("sum(ways * events) AS events"),
            F.expr("sum(ways * points) AS points"),
        )


def _with_cycle_flag(edges: DataFrame, cycle_edges: DataFrame | None) -> DataFrame:
    """Add may_return to flag edges that may be part of a cycle. All edges are flagged if ``cycle_edges`` is None."""
    if cycle_edges is None:
        return edges.selectExpr("*", "true AS may_return")
    cycle_flags = cycle_edges.selectExpr(
        "source AS url", "target AS detail_url", "true AS may_return"
    )
    return edges.join(cycle_flags, ["url", "detail_url"], "left")


def _build_visits(edges: DataFrame) -> DataFrame:
    """Build the next level of visits from loading rows, skipping pages already in the path's visited set (``chain``)."""
    return edges.filter("NOT array_contains(chain, detail_url)").selectExpr(
        *_START_COLUMNS,
        "detail_url AS url",
        "link AS parent_link",
        "IF(may_return, sort_array(array_append(chain, detail_url)), array(detail_url)) AS chain",
        "ways",
    )


def extract_events(start: DataFrame, nested_events: DataFrame) -> DataFrame:
    """Return the events in the ``start`` rows and in the ``event_rows`` reached from them, each with its page_url."""
    direct_events = start.filter(_IS_EVENT).selectExpr(
        "url AS page_url", "change_text", "rep_time", "rep_text", "link"
    )
    return union_by_name(direct_events, nested_events).select(
        "page_url",
        extract_user_id("page_url").alias("user_id"),
        "rep_time",
        "rep_text",
        parse_change("change_text").alias("rep_delta"),
        extract_post_type("link").alias("post_type_id"),
        extract_post_id("link").alias("post_id"),
    )


def page_events(pages: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Return one ``EVENT_SCHEMA`` row per event in ``pages``. Duplicates are kept: identical votes are separate events."""
    rows, max_page_rows = materialize_page_rows(page_rows(pages))
    start = day_rows(rows)
    traversal = GroupWalk.of(
        loading_rows(start, base_url), Loaders(loading_rows(rows, base_url))
    )
    return extract_events(start, traversal.event_rows(rows, max_page_rows)).drop(
        "page_url"
    )
