"""Job that writes a snapshot of the data with closed accounts purged.

Each snapshot is a standalone data directory under ``out_dir`` that any other job can read. It is committed only after
all its tables are written, so readers see either all seven purged tables or the previous snapshot.
"""

import hashlib
import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyweek.operators.closures import USER_COLUMNS, AccountPurger, closed_accounts
from tallyweek.runtime.files import (
    glob_paths,
    run_concurrently,
    write_report,
    write_text,
)
from tallyweek.runtime.scratch import output_folder
from tallyweek.runtime.stages import run_once
from tallyweek.site import BASE_URL
from tallyweek.sources.tables import SiteData, write_table

_COMPLETE_MARKER = "_COMPLETE"


def purge_closed_accounts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Purge the accounts that the crawl found closed, and return per-user row counts before and after.

    Their profiles, events and pages are deleted; their posts, votes and edits are kept with a null user ID. The seven
    tables and ``closed_accounts`` are written to the ``<out_dir>/purged-*`` directory named in the report. The input
    is not modified. A rerun writes only the missing tables; changed input creates a new snapshot alongside the old one.
    """
    out_dir = output_folder(spark, out_dir)
    data = SiteData(spark, data_dir)
    fingerprints = run_concurrently(
        spark, [partial(data.fingerprint, name) for name in USER_COLUMNS]
    )
    snapshot_dir = _resolve_snapshot_path(
        spark,
        out_dir,
        hashlib.sha256(json.dumps([fingerprints, base_url]).encode()).hexdigest()[:16],
    )
    source_dfs = {name: data.table(name) for name in USER_COLUMNS}

    def write_once(name: str, df: DataFrame) -> DataFrame:
        run_once(
            spark,
            snapshot_dir,
            name,
            partial(write_table, df, snapshot_dir, name),
            fingerprints,
        )
        return spark.read.schema(df.schema).parquet(
            SiteData(spark, snapshot_dir).path(name)
        )

    closed_df = write_once(
        "closed_accounts", closed_accounts(source_dfs["crawl_responses"], base_url)
    )
    purger = AccountPurger(closed_df, closed_df.count(), base_url)
    purged_dfs = run_concurrently(
        spark,
        [
            partial(write_once, name, purger.apply(name, df))
            for name, df in source_dfs.items()
        ],
    )
    write_text(spark, f"{snapshot_dir}/{_COMPLETE_MARKER}", "")
    write_report(
        spark,
        out_dir,
        "purge",
        {"closed_accounts": purger.closed_count, "folder": snapshot_dir},
    )
    return purger.tally(source_dfs, dict(zip(source_dfs, purged_dfs, strict=True)))


def latest_purged_folder(spark: SparkSession, out_dir: str) -> str | None:
    """Return the latest complete snapshot in ``out_dir``, if any, for use as another job's data directory."""
    snapshots = _list_snapshots(spark, out_dir)
    return snapshots[-1] if snapshots else None


def _list_snapshots(spark: SparkSession, out_dir: str) -> list[str]:
    return [
        marker.removesuffix(f"/{_COMPLETE_MARKER}")
        for marker in glob_paths(spark, f"{out_dir}/purged-*/{_COMPLETE_MARKER}")
    ]


def _resolve_snapshot_path(spark: SparkSession, out_dir: str, digest: str) -> str:
    snapshots = _list_snapshots(spark, out_dir)
    if snapshots and snapshots[-1].endswith(digest):
        return snapshots[-1]
    return f"{out_dir}/purged-{len(snapshots) + 1:06d}-{digest}"
