"""Streaming jobs that update the URL and event tables from fetch responses.

Both jobs record each page's source response. A later batch replaces it only with a response that sorts earlier,
so the result is unaffected by arrival order or duplicate deliveries. State is bucketed by URL, so only the
incoming batch is shuffled, and sharded by the user in the URL, so a batch reads only the shards it touches.
"""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweek.functions.links import (
    find_links,
    is_event_page,
    is_detail_page,
    url_shard,
)
from tallyweek.functions.markup import PAGE_ROW_FIELDS
from tallyweek.operators import frontier, pages
from tallyweek.operators.frames import union_by_name
from tallyweek.operators.skew import skew_join
from tallyweek.plans.crawl import started_url_table
from tallyweek.runtime.files import run_concurrently
from tallyweek.runtime.scratch import (
    materialize,
    materialize_step,
    materialize_with_metric,
    output_folder,
    releasing,
)
from tallyweek.site import BASE_URL
from tallyweek.sources.bucketed import BucketedTable
from tallyweek.sources.tables import SiteData
from tallyweek.sources.versioned import (
    AppendTable,
    KeyedTable,
    shard_predicate,
    materialize_sharded,
    collect_shard_ids,
)
from tallyweek.streaming.runner import (
    DEFAULT_BATCH_COUNT,
    process_available_batches,
    read_stream,
)

_PAGE_SCHEMA = (
    "url string, fetched_at timestamp_ltz, status int, content string, "
    f"rows array<struct<{', '.join(f'{name}: string' for name in PAGE_ROW_FIELDS)}>>"
)

_RESPONSE_STRUCT = "struct(fetched_at, status, content)"


def stream_frontier_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Mark URLs as downloaded and enqueue their outgoing links as responses arrive. Return the URL table."""
    out_dir = output_folder(spark, out_dir)
    table = started_url_table(
        spark,
        data_dir,
        out_dir,
        SiteData(spark, data_dir).byte_count("crawl_responses"),
    )

    def upsert_batch(responses: DataFrame, label: str) -> None:
        table.upsert(url_changes(table, responses, base_url), label, "replaced")

    stream = read_stream(spark, data_dir, "crawl_responses", out_dir, batches)
    return process_available_batches(stream, table, upsert_batch).select(
        *frontier.URL_COLUMNS
    )


def url_changes(
    table: BucketedTable, responses: DataFrame, base_url: str = BASE_URL
) -> DataFrame:
    """Return the URL table inserts and updates for a batch of responses. ``replaced`` identifies any previous row.

    Responses are ignored for URLs that were downloaded outside a streaming job and therefore have no fetched_at.
    """
    # Each response references its own URL, at position 0, followed by every URL it links to.
    referenced_urls = F.array_prepend(
        find_links("body", base_url).getField("link_url"), F.col("url")
    )
    url_refs = frontier.accepted_responses(responses).select(
        "*", F.posexplode(referenced_urls).alias("place", "about")
    )
    response_expr = f"IF(place = 0, {_RESPONSE_STRUCT}, NULL) AS response"
    url_refs = url_refs.selectExpr(
        "url", "about", "fetched_at", "user_id AS finder", response_expr
    )
    url_refs, shard_filter = materialize_sharded(url_refs, url_shard("about"))
    existing_urls = materialize(
        table.lookup(url_refs.selectExpr("about AS url"), shard_filter)
    )
    url_constraints = existing_urls.selectExpr(
        "url", "stale_until", "downloaded AND fetched_at IS NULL AS is_closed"
    )
    updates = (
        skew_join(url_refs, url_constraints, ["url"], ["about", "fetched_at"], "left")
        .filter(
            "is_closed IS NOT TRUE AND (stale_until IS NULL OR fetched_at > stale_until)"
        )
        .groupBy(F.expr("about AS url"))
        .agg(F.expr("min(finder) AS finder"), F.expr("min(response) AS response"))
    )

    previous_state = existing_urls.selectExpr(
        "url",
        "user_id",
        "discovered",
        "stale_until",
        "downloaded AS was_downloaded",
        f"{_RESPONSE_STRUCT} AS held",
    )
    merged_df = updates.join(previous_state, "url", "left").selectExpr(
        "*",
        "was_downloaded IS NULL AS is_new",
        "IF(is_new OR discovered, least(user_id, finder), user_id) AS credited",
        "IF(was_downloaded, least(held, response), coalesce(response, held)) AS best",
    )
    return merged_df.filter(
        "is_new OR NOT (credited <=> user_id AND best <=> held)"
    ).selectExpr(
        "url",
        "credited AS user_id",
        "was_downloaded IS TRUE OR response IS NOT NULL AS downloaded",
        "best.*",
        "is_new OR discovered AS discovered",
        "stale_until",
        "IF(is_new, NULL, struct(url, user_id)) AS replaced",
    )


def stream_page_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Extract events as pages arrive. A detail page may arrive before or after the page that loads it."""
    out_dir = output_folder(spark, out_dir)
    live_events = LiveEvents(spark, out_dir, base_url)
    site_data = SiteData(spark, data_dir)
    live_events.parsed.make_room(
        site_data.byte_count("crawl_urls") + site_data.byte_count("crawl_responses")
    )
    initialize_pages = partial(
        live_events.start_from,
        pages.stored_pages(site_data.table_or_empty("crawl_urls")),
    )
    read_responses = partial(
        read_stream, spark, data_dir, "crawl_responses", out_dir, batches
    )
    _, responses = run_concurrently(spark, [initialize_pages, read_responses])
    process_available_batches(
        responses.filter(is_event_page("url")),
        live_events.events,
        live_events.add_responses,
    )
    return live_events.read()


class LiveEvents:
    """Incrementally maintained events for a growing set of pages.

    ``parsed`` stores each page with its parsed rows, ``events`` stores events keyed by day page, and ``needs``
    tracks dependencies: the pages that each day page has tried to load, whether or not they are available.
    Each batch recomputes only the day pages that changed or that depend on a changed page.

    Extraction from previously downloaded pages is deferred to the first batch, which often has their missing detail pages.
    """

    def __init__(self, spark: SparkSession, folder: str, base_url: str = BASE_URL):
        self.base_url, shard = base_url, url_shard("url")
        self.parsed = BucketedTable(
            spark,
            f"{folder}/live_pages",
            _PAGE_SCHEMA,
            "url",
            order=[shard],
            shard=shard,
        )
        self.needs = AppendTable(
            spark, f"{folder}/live_needs", "page_url string, url string", shard
        )
        self.events = KeyedTable(
            spark,
            f"{folder}/live_events",
            f"page_url string, {pages.EVENT_SCHEMA}",
            ["page_url"],
        )

    def start_from(self, downloaded_pages: DataFrame) -> None:
        """Initialize from previously downloaded pages. They have no fetched_at, so they sort before any response."""
        if not self.parsed.exists():
            self.parsed.start_from(
                pages.with_parsed_rows(downloaded_pages).drop("content")
            )

    def read(self) -> DataFrame:
        """Return the events of all stored pages, even if no batch has been processed yet."""
        if not self.events.exists():
            with releasing():
                self._start_events("start")
        return self.events.read().drop("page_url")

    def add_responses(self, responses: DataFrame, label: str) -> None:
        first_responses, shard_filter = materialize_sharded(
            frontier.first_accepted_responses(responses).drop("body"), url_shard("url")
        )
        upsert_pages = partial(self._store_pages, first_responses, shard_filter, label)
        if self.events.exists():
            changed_pages, dependencies_and_shards = run_concurrently(
                self.parsed.spark,
                [upsert_pages, partial(self._needing, first_responses, shard_filter)],
            )
            self._renew_events(changed_pages, *dependencies_and_shards, label)
        else:
            upsert_pages()
            self._start_events(label)

    def _store_pages(
        self, first_responses: DataFrame, shard_filter: str, label: str
    ) -> DataFrame:
        """Parse, upsert and return the pages that are new or whose response sorts before the stored one."""
        existing_pages = self.parsed.lookup(first_responses, shard_filter).selectExpr(
            "url", f"{_RESPONSE_STRUCT} AS held"
        )
        changed_pages = (
            self.parsed.aligned(first_responses)
            .join(existing_pages, "url", "left")
            .filter(f"held IS NULL OR {_RESPONSE_STRUCT} < held")
        )
        return self.parsed.upsert(
            pages.with_parsed_rows(changed_pages),
            label,
            "IF(held IS NULL, NULL, struct(url))",
        )

    def _needing(
        self, first_responses: DataFrame, shard_filter: str
    ) -> tuple[DataFrame, list[int]]:
        """Return materialized (page_url, url) pairs and shard IDs for day pages that are in or depend on the batch."""
        self_dependencies = first_responses.filter(~is_detail_page("url")).selectExpr(
            "url AS page_url", "url"
        )
        dependencies = union_by_name(
            self_dependencies,
            self.needs.read(shard_filter).join(first_responses, "url", "left_semi"),
        )
        return materialize_with_metric(
            dependencies, collect_shard_ids(url_shard("page_url"))
        )

    def _start_events(self, label: str) -> None:
        """Initialize the event table from all day pages, using the same logic as the export."""
        page_rows, max_page_length = pages.materialize_page_rows(
            pages.explode_page_rows(self.parsed.read())
        )
        day_rows = pages.day_rows(page_rows)
        get_loading_rows = partial(pages.loading_rows, base_url=self.base_url)
        traversal = pages.GroupWalk.of(
            get_loading_rows(day_rows), pages.Loaders(get_loading_rows(page_rows))
        )
        self.events.start_from(
            self._events(
                day_rows, traversal, lambda: (page_rows, max_page_length), label
            ),
            label=label,
        )

    def _renew_events(
        self,
        changed_pages: DataFrame,
        dependencies: DataFrame,
        shard_ids: list[int],
        label: str,
    ) -> None:
        """Recompute events for the day pages in ``dependencies`` that are affected by ``changed_pages``."""
        stale_urls = (
            dependencies.join(changed_pages, "url", "left_semi")
            .selectExpr("page_url AS url")
            .distinct()
        )
        loaders = _StoredLoaders(self.parsed, self.base_url)
        read_tasks = [
            lambda: materialize(self._rows_of(stale_urls, shard_ids)),
            partial(loaders.fetch, shard_ids),
        ]
        day_rows, _ = run_concurrently(self.parsed.spark, read_tasks)
        traversal = pages.GroupWalk.of(
            pages.loading_rows(day_rows, self.base_url), loaders
        )
        visited_shards = {
            shard_id
            for level in traversal.whereabouts
            for page_type_shards in level
            for shard_id in page_type_shards
        }
        events = self._events(
            day_rows,
            traversal,
            lambda: pages.materialize_page_rows(
                self._rows_of(traversal.visits, visited_shards)
            ),
            label,
        )
        self.events.upsert(events, label, removed=stale_urls.toDF("page_url"))

    def _rows_of(self, wanted: DataFrame, shard_ids: Collection[int]) -> DataFrame:
        return pages.explode_page_rows(
            self.parsed.lookup(wanted, shard_predicate(shard_ids))
        )

    def _events(
        self,
        day_rows: DataFrame,
        traversal: pages.GroupWalk,
        get_page_rows: Callable[[], tuple[DataFrame, int]],
        label: str,
    ) -> DataFrame:
        """Extract events for the day pages in ``day_rows`` while concurrently recording their dependencies.

        ``get_page_rows`` must return a ``materialize_page_rows`` result covering every page the traversal visits.
        """
        record_dependencies = partial(self.needs.append, traversal.visits, label)
        nested_event_rows, _ = run_concurrently(
            self.parsed.spark,
            [lambda: traversal.event_rows(*get_page_rows()), record_dependencies],
        )
        return pages.extract_events(day_rows, nested_event_rows)


class _StoredLoaders(pages.Loaders):
    """Reads the rows that load other pages. Few detail pages have any, so theirs are cached per shard across levels.

    Most day pages load other pages but are rarely loaded themselves, so they are looked up by URL instead.
    """

    def __init__(self, page_table: BucketedTable, base_url: str):
        self._parsed = page_table
        self._base_url = base_url
        self._shards = set()
        self._fetched = []
        super().__init__(self._loading_rows(page_table.read()))

    def whereabouts(self) -> Column:
        is_detail = is_detail_page("url")
        shard = url_shard("url")
        return F.struct(
            collect_shard_ids(shard, is_detail), collect_shard_ids(shard, ~is_detail)
        )

    def fetch(self, shard_ids: Collection[int]) -> None:
        """Read and cache any uncached shards. A day page almost always loads detail pages from its own shard."""
        if missing_shards := set(shard_ids) - self._shards:
            detail_pages = self._parsed.read(
                F.expr(shard_predicate(missing_shards)) & is_detail_page("url")
            )
            self._fetched.append(materialize_step(self._loading_rows(detail_pages))[0])
            self._shards |= missing_shards

    def of(
        self, visits: DataFrame, shards_by_page_type: tuple[list[int], list[int]]
    ) -> DataFrame:
        detail_shards, day_shards = shards_by_page_type
        self.fetch(detail_shards)
        if not day_shards:
            return union_by_name(*self._fetched)
        day_pages = self._parsed.lookup(
            visits.filter(~is_detail_page("url")), shard_predicate(day_shards)
        )
        return union_by_name(*self._fetched, self._loading_rows(day_pages))

    def _loading_rows(self, parsed_pages: DataFrame) -> DataFrame:
        return pages.loading_rows(pages.explode_page_rows(parsed_pages), self._base_url)
