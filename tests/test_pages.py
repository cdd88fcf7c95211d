"""Tests for row parsing, event extraction and validation of stored pages. All markup is synthetic."""

import json
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tallyweek.operators import pages as page_operators
from tallyweek.operators.frames import create_small_df
from tallyweek.plans import checks, crawl
from tests import brute_force as brute
from tests.odd_site import HOST, day_path, detail_path, render_page, render_page_row
from tests.support import assert_rows_equal, read_output_lines, collect_rows


def make_downloaded_url_rows(pages: dict[str, str], user_id: int = 7) -> list[tuple]:
    return [(HOST + path, user_id, True, content) for path, content in pages.items()]


def test_parses_all_page_rows(spark, site):
    pages = brute.parse_pages(site.rows("crawl_urls"))
    expected = [
        (url, row_no, *row)
        for url, rows in pages.items()
        for row_no, row in enumerate(rows, start=1)
    ]
    assert_rows_equal(crawl.parse_page_rows(spark, site.path), expected)


def test_parser_selects_rows_by_depth_and_uses_last_matching_cell(spark, make_site):
    content = """<a><b><c>
        <d><e class="rep-desc">first</e><e class="rep-desc"> last<!-- note --> </e><e class="rep-desc x">no</e></d>
        <d><e class="rep-link async-load" data-load-url=""><f href="/x"/></e><e class="rep-linked"/></d>
        <d><deeper><e class="rep-desc">too deep</e></deeper></d>
    </c></b></a>"""
    parsed_df = crawl.parse_page_rows(
        spark, make_site(crawl_urls=make_downloaded_url_rows({"/ajax/": content})).path
    )
    assert_rows_equal(
        parsed_df.select("row_no", "rep_text", "link", "load_url"),
        [(1, " last ", None, None), (2, None, None, ""), (3, None, None, None)],
    )


def test_export_expands_grouped_events(spark, site):
    assert_rows_equal(
        crawl.export_reputation_events(spark, site.path),
        brute.extract_page_events(site.rows("crawl_urls")),
    )


def test_export_omits_null_fields_filters_by_user_range_and_overwrites_output(
    spark, make_site, out_dir
):
    pages = {
        day_path(7, 1): render_page(
            render_page_row("upvote", "&#x2B;5", "T1", "/questions/11/x"),
            render_page_row(
                "1 events", "-2", None, "/questions/12/y/22#22", loads=detail_path(1)
            ),
            render_page_row("bonus", "n/a", None),
            render_page_row(None),
        ),
        detail_path(1): render_page(
            render_page_row("downvote", "-2", "T2", "/questions/99/z")
        ),
        day_path(7, 2): "<div><table>",
    }
    out_of_range_rows = [
        *make_downloaded_url_rows(
            {day_path(6, 1): render_page(render_page_row())}, 40_006
        ),
        *make_downloaded_url_rows(
            {day_path(8, 1): render_page(render_page_row())}, 40_008
        ),
    ]
    site = make_site(
        crawl_urls=[*make_downloaded_url_rows(pages, 40_007), *out_of_range_rows]
    )
    crawl.export_reputation_events(spark, site.path, out_dir)
    crawl.export_reputation_events(
        spark, site.path, out_dir, first_user=40_007, last_user=40_007
    )
    assert sorted(
        map(json.loads, read_output_lines(f"{out_dir}/Reps.json")),
        key=lambda event: event["Text"],
    ) == [
        {"UserId": 7, "Text": "bonus"},
        {
            "UserId": 7,
            "Time": "T2",
            "Text": "downvote",
            "Delta": -2,
            "PostTypeId": 2,
            "PostId": 22,
        },
        {
            "UserId": 7,
            "Time": "T1",
            "Text": "upvote",
            "Delta": 5,
            "PostTypeId": 1,
            "PostId": 11,
        },
    ]


def test_group_expansion_handles_deep_nesting_and_terminates_on_cycles(
    spark, make_site
):
    depth = 12
    pages = {
        detail_path(level): render_page(
            render_page_row(
                link=f"/questions/{level}", loads=detail_path((level + 1) % depth)
            )
        )
        for level in range(depth)
    }
    pages[day_path(7, 1)] = render_page(
        *[render_page_row("12 events", link="", loads=detail_path(0))] * 2
    )
    events_df = crawl.export_reputation_events(
        spark, make_site(crawl_urls=make_downloaded_url_rows(pages)).path
    )
    assert_rows_equal(
        events_df.select("post_id"),
        2 * [(0,), *((level,) for level in range(depth - 1))],
    )


def expected_unusable_pages(site) -> list[tuple]:
    content_by_url = {row.url: row.content for row in site.rows("crawl_urls")}
    sources_by_url = defaultdict(list)
    for url, rows in brute.parse_pages(site.rows("crawl_urls")).items():
        for row in rows:
            if row.load_url is not None:
                sources_by_url[HOST + row.load_url].append(url)

    def detect_problem(url: str) -> str | None:
        if content_by_url.get(url) is None:
            return "pending" if url in content_by_url else "unknown"
        rows = brute.parse_page_rows(content_by_url[url])
        return "malformed" if rows is None else None if rows else "no_rows"

    return [
        (url, detect_problem(url), len(sources), min(sources))
        for url, sources in sources_by_url.items()
        if detect_problem(url)
    ]


def test_unusable_detail_pages_are_reported_with_reason(spark, site):
    assert_rows_equal(
        checks.missing_detail_pages(spark, site.path), expected_unusable_pages(site)
    )


def test_unusable_detail_pages_are_requeued(spark, site):
    existing = {row.url: row for row in site.rows("crawl_urls")}
    requeued = {
        url: (url, existing.get(url, existing[source]).user_id, False, None)
        for url, *_, source in expected_unusable_pages(site)
    }
    assert_rows_equal(
        crawl.requeue_unusable_pages(spark, site.path), (existing | requeued).values()
    )


def test_stated_group_totals_are_reconciled_with_detail_events(spark, site):
    pages = brute.parse_pages(site.rows("crawl_urls"))
    expected = []
    for url in (url for url in pages if "/expand/" not in url):
        for row_no, row in enumerate(pages[url], start=1):
            if row.load_url is not None and (
                count_match := re.fullmatch("([0-9]+) events", row.rep_text or "")
            ):
                events = list(
                    filter(brute.is_event, brute.resolve_detail_rows(pages, url, row))
                )
                stated_totals = (int(count_match[1]), brute.parse_rep_delta(row))
                computed_totals = (
                    len(events),
                    sum(brute.parse_rep_delta(event) or 0 for event in events),
                )
                expected.append(
                    (
                        url,
                        row_no,
                        *stated_totals,
                        *computed_totals,
                        stated_totals == computed_totals,
                    )
                )
    assert_rows_equal(checks.check_group_totals(spark, site.path), expected)


def test_crawl_coverage_reports_state_per_established_user(spark, site):
    urls_by_user, expected = defaultdict(list), []
    for row in site.rows("crawl_urls"):
        urls_by_user[row.user_id].append(row)
    for user_id in brute.established(site):
        pending_count = sum(not row.downloaded for row in urls_by_user[user_id])
        pages = [
            row.content or ""
            for row in urls_by_user[user_id]
            if row.downloaded and "/ajax/" in row.url
        ]
        malformed_count = sum(
            brute.parse_page_rows(content) is None for content in pages
        )
        states = {
            "not_queued": not urls_by_user[user_id],
            "in_progress": pending_count,
            "damaged": malformed_count,
            "complete": True,
        }
        expected.append(
            (
                user_id,
                len(urls_by_user[user_id]),
                pending_count,
                malformed_count,
                next(filter(states.get, states)),
            )
        )
    assert_rows_equal(checks.user_crawl_coverage(spark, site.path), expected)


def test_undeclared_namespace_prefix_makes_page_malformed_for_all_jobs(
    spark, make_site
):
    site = make_site(
        site_users=[(7, 1_000)],
        crawl_urls=make_downloaded_url_rows(
            {day_path(7, 1): render_page(render_page_row(), "<fb:like/>")}
        ),
    )
    assert_rows_equal(
        checks.user_crawl_coverage(spark, site.path), [(7, 1, 0, 1, "damaged")]
    )
    assert_rows_equal(crawl.parse_page_rows(spark, site.path), [])
    assert_rows_equal(crawl.export_reputation_events(spark, site.path), [])


def test_heavily_referenced_large_page_is_expanded_across_partitions(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    pages = {
        day_path(7, 1): render_page(
            1_500 * render_page_row("9 events", loads=detail_path(1))
        ),
        detail_path(1): render_page(1_000 * render_page_row()),
    }
    events_df = page_operators.page_events(
        create_small_df(
            spark,
            make_downloaded_url_rows(pages),
            "url string, a int, b boolean, content string",
        )
    )
    partition_sizes = [
        size
        for _, size in collect_rows(events_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 1_500_000 and max(partition_sizes) < 500_000


def group(*detail_ids: int) -> str:
    """Render a page with one ten-point event and a group row for each given detail page."""
    return render_page(
        render_page_row(),
        *(
            render_page_row("1 events", loads=detail_path(detail_id))
            for detail_id in detail_ids
        ),
    )


def test_group_totals_handle_exponential_fan_out(spark, make_site):
    """Pages before level 15 load the same child twice; later ones load two children. The last two form a cycle."""
    pages = {
        day_path(7, 1): group(0),
        detail_path(60): group(61),
        detail_path(61): group(60),
    }
    for level in range(30):
        child_ids = (2 * level + 2, 2 * level + 2 + (level >= 15))
        pages |= dict.fromkeys(
            (detail_path(2 * level), detail_path(2 * level + 1)), group(*child_ids)
        )
    totals_df = checks.check_group_totals(
        spark, make_site(crawl_urls=make_downloaded_url_rows(pages)).path
    )
    event_count = 2**31 - 1 + 2**30
    assert_rows_equal(
        totals_df.select("found_events", "found_delta"),
        [(event_count, 10 * event_count)],
    )


def test_path_counts_through_overlapping_cycles_match_brute_force(
    spark, make_site, eager_salting
):
    adjacency = {
        0: (1, 1, 2),
        1: (2, 3, 3, 0),
        2: (1, 3, 3, 2),
        3: (4, 5, 4, 5, 99),
        4: (5, 6),
        5: (4, 6),
        6: (),
    }
    pages = {day_path(7, 1): group(0, 1)} | {
        detail_path(detail_id): group(*child_ids)
        for detail_id, child_ids in adjacency.items()
    }
    site = make_site(crawl_urls=make_downloaded_url_rows(pages))
    assert_rows_equal(
        crawl.export_reputation_events(spark, site.path),
        brute.extract_page_events(site.rows("crawl_urls")),
    )
