"""Tests for purging closed accounts. All accounts and responses are synthetic."""

from dataclasses import replace
from datetime import datetime

import pytest

from tallyweek.operators import closures
from tallyweek.plans.purge import purge_closed_accounts, latest_purged_folder
from tallyweek.plans.purge_sql import PURGE_COUNTS_SQL, PURGED_TABLES_SQL
from tallyweek.sources.tables import SiteData
from tests.odd_site import HOST, generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_report,
    collect_rows,
    write_rows,
)


def fetch(account_id, hour: int, status: int | None) -> tuple:
    return (
        f"{HOST}/users/{account_id}/?tab=reputation",
        5,
        datetime(2013, 1, 1, hour),
        status,
        "",
    )


RESPONSES = [
    *(fetch(17, 1, 200), fetch(17, 2, 404), fetch(17, 3, 503), fetch(17, 4, None)),
    *(fetch(1, 1, 404), fetch(1, 2, 200)),
    *(fetch(2, 1, 404), fetch(2, 1, 302)),
    *(fetch(account_id, 1, 404) for account_id in (3, 777, 0, -1, "04", "+5", 2**63)),
]


@pytest.fixture
def closing_site(make_site):
    tables = generate_edge_case_tables(0)
    similar_urls = [
        (f"{HOST}/ajax/users/{path}", 17, True, "")
        for path in ("170/rep", "017/rep", "17")
    ]
    extra_rows = {"crawl_responses": RESPONSES, "crawl_urls": similar_urls}
    return make_site(
        **tables | {name: [*tables[name], *rows] for name, rows in extra_rows.items()}
    )


@pytest.mark.parametrize("most_broadcast", [1_000, 0], ids=["broadcast", "shuffled"])
def test_purged_tables_exclude_closed_accounts(
    spark, closing_site, out_dir, monkeypatch, eager_salting, most_broadcast
):
    monkeypatch.setattr(closures, "BROADCAST_ACCOUNTS", most_broadcast)
    original_files = {path: path.read_bytes() for path in closing_site.folder.iterdir()}
    assert_matches_sql(
        purge_closed_accounts(spark, closing_site.path, out_dir),
        closing_site,
        PURGE_COUNTS_SQL,
    )
    snapshot = SiteData(spark, latest_purged_folder(spark, out_dir))
    assert_rows_equal(
        spark.read.parquet(snapshot.path("closed_accounts")), [(3,), (17,), (777,)]
    )
    for name, statement in PURGED_TABLES_SQL.items():
        assert_matches_sql(snapshot.table(name), closing_site, statement)
    assert original_files == {
        path: path.read_bytes() for path in closing_site.folder.iterdir()
    }


def test_purge_keeps_previous_snapshot_on_failure_and_is_idempotent(
    spark, closing_site, out_dir, stop_at_write
):
    purge_closed_accounts(spark, closing_site.path, out_dir)
    first_snapshot_dir = latest_purged_folder(spark, out_dir)
    responses = [*closing_site.rows("crawl_responses"), fetch(1, 9, 404)]
    write_rows(
        closing_site.folder / "crawl_responses.parquet", "crawl_responses", responses
    )
    with stop_at_write("site_votes"):
        purge_closed_accounts(spark, closing_site.path, out_dir)
    assert latest_purged_folder(spark, out_dir) == first_snapshot_dir
    assert_matches_sql(
        purge_closed_accounts(spark, closing_site.path, out_dir),
        closing_site,
        PURGE_COUNTS_SQL,
    )
    assert read_report(out_dir, "purge")["closed_accounts"] == 4

    purged_once = SiteData(spark, latest_purged_folder(spark, out_dir))
    purge_closed_accounts(spark, purged_once.data_dir, out_dir)
    purged_twice = replace(purged_once, data_dir=latest_purged_folder(spark, out_dir))
    assert len({first_snapshot_dir, purged_once.data_dir, purged_twice.data_dir}) == 3
    for name in closures.USER_COLUMNS:
        assert_rows_equal(
            purged_twice.table(name), collect_rows(purged_once.table(name))
        )
