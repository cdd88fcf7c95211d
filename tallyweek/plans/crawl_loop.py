"""The crawl loop, which updates a URL table from a response log.

A crawl round downloads the pending URLs that have a page and enqueues their new links. Long pagination chains
require many rounds, so rounds after the first must avoid a full scan of the pages. They are precomputed from the
link graph alone, pages are assigned to rounds in a single pass, and each round is then committed separately.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweek.operators import frontier
from tallyweek.operators.frames import union_by_name
from tallyweek.operators.responses import ResponseIndex, unindexed_pages
from tallyweek.operators.screen import screened
from tallyweek.runtime.files import run_concurrently, write_report
from tallyweek.runtime.scratch import (
    materialize,
    release,
    scratch_path,
    materialized_bytes,
)
from tallyweek.site import BASE_URL
from tallyweek.sources.bucketed import BucketedTable

# Up to this size, rescanning the pages is faster than launching the jobs that precompute the rounds.
REREAD_BYTES = 64 << 20

# A log up to this size fits in a single task and is faster to shuffle than to index.
SHORT_LOG_BYTES = 16 << 20


@dataclass
class _Progress:
    table: BucketedTable
    report_dir: str
    pending: int
    downloaded: int
    last_round: int

    @classmethod
    def of(cls, table: BucketedTable, report_dir: str) -> "_Progress":
        metrics = (
            table.read()
            .selectExpr(*frontier.PROGRESS_AGGREGATES, "coalesce(max(fetch_round), 0)")
            .first()
        )
        return cls(table, report_dir, *metrics)

    def store(self, fetched: DataFrame, queued: DataFrame) -> tuple[DataFrame, int]:
        """Commit the next crawl round and write its report. Return the newly queued rows and their count."""
        self.last_round += 1
        state_exprs = ("true AS downloaded", f"{self.last_round} AS fetch_round")
        changes = union_by_name(
            fetched.selectExpr(
                "url", "user_id", "content", "stale_until", *state_exprs
            ),
            queued,
        )
        upserted = self.table.upsert(
            changes, replaced="IF(downloaded, struct(url, user_id), NULL)"
        )
        queued_count, fetched_count = frontier.summarize_progress(upserted).first()
        self.pending, self.downloaded = (
            self.pending + queued_count - fetched_count,
            self.downloaded + fetched_count,
        )
        metrics = {"pending": self.pending, "downloaded": self.downloaded}
        write_report(
            self.table.spark, self.report_dir, f"crawl_round_{self.last_round}", metrics
        )
        return upserted.filter("NOT downloaded"), queued_count


def crawl(
    table: BucketedTable,
    log: DataFrame,
    report_dir: str,
    base_url: str = BASE_URL,
    max_rounds: int | None = None,
    log_bytes: int = 0,
) -> None:
    """Run crawl rounds until no pending URL has a response in ``log`` or ``max_rounds`` is reached.

    Each round is committed and reported before the next, so a restart resumes from the last committed round.
    ``log_bytes`` is the log's size on disk, or 0 if unknown. It selects the plan and does not affect the result.
    """
    if max_rounds is not None and max_rounds < 1:
        raise ValueError("a crawl takes at least one crawl round")
    urls = table.read()
    with_state = partial(_with_url_state, table, "inner" if max_rounds == 1 else "left")
    load_progress = partial(_Progress.of, table, report_dir)
    if is_small_log(log_bytes):
        progress, pages = run_concurrently(
            table.spark,
            [load_progress, partial(unindexed_pages, log, with_state, base_url)],
        )
    else:
        progress, candidates = load_progress(), log
        if max_rounds == 1 and progress.downloaded > progress.pending:
            # Most of the log is already processed, so apply a Bloom filter to avoid reshuffling it every round.
            candidates = screened(
                log, urls.filter("NOT downloaded"), "url", progress.pending
            )
        pages = ResponseIndex.of(candidates, with_state).pages(log, base_url)
    fetched = pages.filter("is_queued")
    queued, queued_count = progress.store(
        fetched, table.unknown(frontier.linked_urls(fetched))
    )
    remaining = math.inf if max_rounds is None else max_rounds - 1
    if queued_count and remaining:
        unvisited = pages.filter("NOT is_queued").drop("user_id")
        run_rounds = (
            _run_precomputed_rounds
            if materialized_bytes(pages) > REREAD_BYTES
            else _run_rounds_iteratively
        )
        run_rounds(progress, queued, unvisited, remaining)
    release(pages)


def is_small_log(log_bytes: int) -> bool:
    return 0 < log_bytes <= SHORT_LOG_BYTES


def process_pending_responses(
    table: BucketedTable,
    log: DataFrame,
    pending: DataFrame,
    report_dir: str,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Run one crawl round over only the ``pending`` rows of ``log``, and return those that are still pending.

    The rows do not need response bodies. The next round only has to read the returned rows and any newer log
    files, provided no downloaded URL is requeued.
    """
    build_index = partial(
        ResponseIndex.of, pending, partial(_with_url_state, table, "left")
    )
    progress, index = run_concurrently(
        table.spark, [partial(_Progress.of, table, report_dir), build_index]
    )
    fetched = index.queued().pages(log, base_url)
    progress.store(fetched, table.unknown(frontier.linked_urls(fetched)))
    release(fetched)
    return index.waiting()


def _with_url_state(table: BucketedTable, how: str, responses: DataFrame) -> DataFrame:
    return table.aligned(responses).join(
        table.read().select("url", "user_id", "downloaded", "stale_until"), "url", how
    )


def _run_rounds_iteratively(
    progress: _Progress, queued: DataFrame, pages: DataFrame, remaining: float
) -> None:
    table, queued_count = progress.table, None
    while remaining and queued_count != 0:
        fetched = queued.select("url", "user_id").join(pages, "url")
        remaining = remaining - 1
        queued, queued_count = progress.store(
            fetched, table.unknown(frontier.linked_urls(fetched))
        )


def _run_precomputed_rounds(
    progress: _Progress, queued: DataFrame, pages: DataFrame, remaining: float
) -> None:
    visited, num_steps = _follow_links(progress.table, queued, pages, remaining)
    reachable = materialize(
        visited.aligned(pages.drop("links")).join(visited.read(), "url"), by="step"
    )
    for step in range(1, num_steps + 1):
        progress.store(
            reachable.filter(f"step = {step}"),
            frontier.as_pending(visited.read(f"step = {step + 1}")),
        )
    release(reachable)


def _follow_links(
    table: BucketedTable, queued: DataFrame, pages: DataFrame, max_steps: float
) -> tuple[BucketedTable, int]:
    """Traverse links breadth-first from ``queued``, and return the visited URLs and the number of steps taken.

    Each URL carries the 1-based step at which it is pending. All join inputs are bucketed like the URL table, so
    each step shuffles only its new links.
    """

    def create_temp_table(schema: str) -> BucketedTable:
        return BucketedTable(
            table.spark, scratch_path(table.spark), schema, "url", buckets=table.buckets
        )

    links = create_temp_table("url string, links array<string>").append(
        pages.filter("size(links) > 0")
    )
    visited = create_temp_table("url string, user_id bigint, step int")
    pending = visited.append(queued.withColumn("step", F.lit(1)))
    steps = 0
    while steps < max_steps and pending.inputFiles():
        new_urls = visited.unknown(
            table.unknown(frontier.linked_urls(pending.join(links, "url")))
        )
        steps = steps + 1
        pending = visited.append(new_urls.withColumn("step", F.lit(steps + 1)))
    return visited, steps
