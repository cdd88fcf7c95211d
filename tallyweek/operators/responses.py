"""Find the pages that a crawl can still use in the append-only log of fetch attempts.

Bodies make up most of the log, and most belong to URLs that are already downloaded. The log is therefore first
reduced to a narrow index with one response per open (not yet downloaded) URL. Bodies are then read once, and only
from the files that contain those responses. For a small log, skipping the index gives the same pages faster.

``log`` has the response columns plus ``arrived``, a number that increases with file arrival time.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweek.functions.links import find_links
from tallyweek.operators.frontier import accepted_responses, with_content
from tallyweek.operators.screen import screened
from tallyweek.operators.skew import skew_join
from tallyweek.runtime.scratch import materialize, materialize_with_metric
from tallyweek.site import BASE_URL

PENDING_RESPONSE_SCHEMA = (
    "url string, fetched_at timestamp_ltz, status int, arrived bigint"
)

_RESPONSE_COLUMNS = ["url", "fetched_at", "status"]
_URL_STATE_COLUMNS = ["user_id", "stale_until", "is_queued"]
_IS_STALE = "fetched_at <= stale_until"

# Responses that tie on time and status may be in any file between their first and last arrival.
_ARRIVALS_AGGREGATE = """struct(
    collect_set(arrived),
    min(IF(arrived < last_arrived, arrived, NULL)),
    max(IF(arrived < last_arrived, last_arrived, NULL))
)"""


def with_arrival(responses: DataFrame) -> DataFrame:
    """Add ``arrived`` to a scan of response files to form a ``log``. Filtering on it prunes whole files."""
    return responses.selectExpr(
        "*", "unix_micros(_metadata.file_modification_time) AS arrived"
    )


@dataclass(frozen=True)
class ResponseIndex:
    """An index of open URLs, with the time and status of each one's selected response and its URL table state.

    ``has_body`` is a predicate selecting the log files that contain those responses, with at most one term per file.
    """

    entries: DataFrame
    entry_count: int
    has_body: Column

    @classmethod
    def of(
        cls, log: DataFrame, with_state: Callable[[DataFrame], DataFrame]
    ) -> "ResponseIndex":
        """Index the log without reading any bodies. ``with_state`` joins rows, one per url, with the URL table."""
        accepted = accepted_responses(log).select(*_RESPONSE_COLUMNS, "arrived")
        entries = _filter_open_url_responses(
            _first_responses(accepted, ["url"]), with_state
        )
        metrics = F.expr(
            f"struct(count(1), {_ARRIVALS_AGGREGATE}, count_if({_IS_STALE}))"
        )
        entries, (count, arrivals, stale_count) = materialize_with_metric(
            entries, metrics
        )
        if stale_count:
            # These URLs were requeued and their earliest response is stale, so use their first fresh response instead.
            requeued = entries.filter(_IS_STALE).select("url", *_URL_STATE_COLUMNS)
            fresh = skew_join(
                accepted, requeued, ["url"], spread_by=["fetched_at"]
            ).filter(f"NOT {_IS_STALE}")
            entries = entries.filter(f"({_IS_STALE}) IS NOT TRUE").unionByName(
                _first_responses(fresh, requeued.columns)
            )
            entries, (count, arrivals, _) = materialize_with_metric(entries, metrics)
        return cls(entries, count, _arrival_filter(*arrivals))

    def queued(self) -> "ResponseIndex":
        """Return the index restricted to pending URLs, pruning the files that only other URLs need."""
        entries = self.entries.filter("is_queued")
        count, arrivals = entries.selectExpr("count(1)", _ARRIVALS_AGGREGATE).first()
        return ResponseIndex(entries, count, _arrival_filter(*arrivals))

    def waiting(self) -> DataFrame:
        """Return one or two ``PENDING_RESPONSE_SCHEMA`` rows for each URL that is not queued yet.

        Once the pending URLs are downloaded, a later index can use these rows in place of the whole indexed log.
        """
        arrived_expr = (
            "explode(array_distinct(array(arrived, last_arrived))) AS arrived"
        )
        return self.entries.filter("NOT is_queued").selectExpr(
            *_RESPONSE_COLUMNS, arrived_expr
        )

    def bodies(self, log: DataFrame) -> DataFrame:
        """Join the entries with their bodies. Ties on time and status are broken by taking the minimum body.

        Nearly all other bodies are filtered out at the scan, and duplicates are combined before the shuffle.
        """
        candidates = screened(
            accepted_responses(log.filter(self.has_body)),
            self.entries,
            _RESPONSE_COLUMNS,
            self.entry_count,
        )
        return (
            candidates.groupBy(*_RESPONSE_COLUMNS)
            .agg(F.min("body").alias("body"))
            .join(self.entries, _RESPONSE_COLUMNS)
        )

    def pages(self, log: DataFrame, base_url: str = BASE_URL) -> DataFrame:
        """Materialize each entry's url, user_id, stale_until, is_queued, content and distinct links."""
        return _materialize_pages(self.bodies(log), base_url)


def unindexed_pages(
    log: DataFrame,
    with_state: Callable[[DataFrame], DataFrame],
    base_url: str = BASE_URL,
) -> DataFrame:
    """Compute ``ResponseIndex.pages`` without an index. This shuffles every body by URL, so the log must be small."""
    responses = _filter_open_url_responses(
        accepted_responses(log).select(*_RESPONSE_COLUMNS, "body"), with_state
    )
    by_url = responses.filter(f"({_IS_STALE}) IS NOT TRUE").groupBy(
        "url", *_URL_STATE_COLUMNS
    )
    return _materialize_pages(
        by_url.agg(F.expr("min(struct(fetched_at, status, body)).body AS body")),
        base_url,
    )


def _arrival_filter(
    arrivals: list[int], min_tied_arrival: int | None, max_tied_arrival: int | None
) -> Column:
    """Build the file-pruning predicate. The IN list is written as SQL because ``isin`` makes one JVM call per value."""
    in_arrivals = F.expr(
        f"arrived IN ({', '.join(map(str, arrivals))})" if arrivals else "false"
    )
    return in_arrivals | F.col("arrived").between(min_tied_arrival, max_tied_arrival)


def _filter_open_url_responses(
    responses: DataFrame, with_state: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    not_downloaded = with_state(responses).filter("downloaded IS NOT TRUE")
    return not_downloaded.withColumn("is_queued", F.isnotnull("downloaded")).select(
        *responses.columns, *_URL_STATE_COLUMNS
    )


def _materialize_pages(responses: DataFrame, base_url: str) -> DataFrame:
    links = F.array_distinct(find_links("body", base_url).getField("link_url")).alias(
        "links"
    )
    return materialize(
        with_content(responses).select("url", *_URL_STATE_COLUMNS, "content", links)
    )


def _first_responses(responses: DataFrame, group_by: list[str]) -> DataFrame:
    first_response = F.expr("min(struct(fetched_at, status, arrived)) AS first")
    last_arrived = F.expr(
        "-min(struct(fetched_at, status, -arrived AS negated)).negated AS last_arrived"
    )
    return (
        responses.groupBy(*group_by)
        .agg(first_response, last_arrived)
        .select(*group_by, "first.*", "last_arrived")
    )
