"""Table schemas and accessors for a data directory.

Source tables are delivered as ``<name>.parquet`` and are never modified. Jobs that update a table write to a
managed copy in the directory ``<name>``. Batch jobs read the managed copy when one exists.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyweek.functions.links import url_shard, user_shard
from tallyweek.operators import facts
from tallyweek.operators.frames import create_small_df
from tallyweek.runtime.files import exists, get_size_bytes
from tallyweek.runtime.stages import fingerprint
from tallyweek.site import FIRST_WEEK_START
from tallyweek.sources.bucketed import BucketedTable
from tallyweek.sources.versioned import AppendTable, KeyedTable

SCHEMAS = {
    "site_users": (
        "user_id bigint, reputation bigint, creation_date string, last_access_date string, "
        "display_name string, user_location string"
    ),
    "site_posts": (
        "post_id bigint, post_type_id bigint, owner_user_id bigint, creation_date string, parent_id bigint, "
        "accepted_answer_id bigint, score bigint, title string, tags string"
    ),
    "site_votes": (
        "vote_id bigint, post_id bigint, vote_type_id bigint, creation_date string, user_id bigint, "
        "bounty_amount bigint"
    ),
    "post_history": (
        "history_id bigint, history_type_id bigint, post_id bigint, creation_date string, user_id bigint, "
        "edit_comment string"
    ),
    "rep_events": (
        "user_id bigint, rep_time string, rep_text string, rep_delta string, post_type_id bigint, post_id bigint"
    ),
    "dump_lines": "line_id bigint, dump_table string, line_text string",
    "rep_json_lines": "line_id bigint, export_no int, line_text string",
    "start_lines": "line_id bigint, line_text string",
    "crawl_urls": "url string, user_id bigint, downloaded boolean, content string",
    # fetched_at is stored in UTC without a time zone; timestamp_ltz reads it as that UTC instant.
    "crawl_responses": "url string, user_id bigint, fetched_at timestamp_ltz, status int, body string",
}

# Extra columns of the managed URL table. fetch_round is the crawl round that downloaded the URL, or 0 if it was
# downloaded beforehand. Streaming jobs record each page's source response and flag the URLs they discover.
# For a requeued URL, responses fetched at or before stale_until are ignored.
_URL_METADATA_SCHEMA = "fetch_round int, fetched_at timestamp_ltz, status int, discovered boolean, stale_until timestamp_ltz"

# Schema and key of each versioned table. Events are append-only and have no key; those loaded from a
# numbered export carry its export_no.
_VERSIONED_TABLES = {
    "site_users": (SCHEMAS["site_users"], ["user_id"]),
    "site_posts": (SCHEMAS["site_posts"], ["post_id"]),
    "site_votes": (SCHEMAS["site_votes"], ["vote_id"]),
    "crawl_urls": (f"{SCHEMAS['crawl_urls']}, {_URL_METADATA_SCHEMA}", ["url"]),
    "rep_events": (
        SCHEMAS["rep_events"].replace("rep_delta string", "rep_delta bigint")
        + ", export_no int",
        None,
    ),
}


def write_table(rows: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Overwrite ``<out_dir>/<name>.parquet`` and return a DataFrame that reads it back."""
    path = f"{out_dir}/{name}.parquet"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class SiteData:
    """A data directory. ``table`` returns a table as stored; the per-table accessors add parsed timestamps and weeks."""

    spark: SparkSession
    data_dir: str
    first_week_start: date = FIRST_WEEK_START

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def kept_path(self, name: str) -> str:
        return f"{self.data_dir}/{name}"

    def kept(self, name: str) -> KeyedTable | AppendTable | BucketedTable:
        """Return the managed, writable copy of a table, which may not exist yet."""
        if name == "crawl_urls":
            return self.kept_urls()
        schema, key = _VERSIONED_TABLES[name]
        if key is None:
            return AppendTable(self.spark, self.kept_path(name), schema)
        return KeyedTable(
            self.spark, self.kept_path(name), schema, key, null_keys=False
        )

    def kept_urls(self) -> BucketedTable:
        """Return the managed URL table, bucketed by URL for the crawl and sorted by user within buckets for the export.

        The few URLs that refer to a user other than their ``user_id`` sort last, so they do not widen the other rows' shard ranges.
        """
        schema, (key,) = _VERSIONED_TABLES["crawl_urls"]
        shard = url_shard(key)
        sort_order = [shard != user_shard("user_id"), F.col("user_id")]
        return BucketedTable(
            self.spark,
            self.kept_path("crawl_urls"),
            schema,
            key,
            ["user_id"],
            sort_order,
            shard,
        )

    def fingerprint(self, name: str) -> str:
        """Return a fingerprint that changes whenever the source table or its managed copy changes."""
        return fingerprint(self.spark, self.path(name), self.kept_path(name))

    def byte_count(self, name: str) -> int:
        """Return the size in bytes of the source table or its managed copy, whichever is larger."""
        return max(
            get_size_bytes(self.spark, path)
            for path in (self.path(name), self.kept_path(name))
        )

    def has(self, name: str) -> bool:
        return exists(self.spark, self.path(name)) or self._kept_rows(name) is not None

    def table(self, name: str) -> DataFrame:
        return self._rows(name)

    def urls_of_users(
        self, first_user: int | None = None, last_user: int | None = None
    ) -> DataFrame:
        """Return the URLs for an inclusive range of user IDs. Reads of a managed table skip most other rows."""
        conditions = [
            f"user_id {op} {bound:d}"
            for op, bound in ((">=", first_user), ("<=", last_user))
            if bound is not None
        ]
        predicate = " AND ".join(conditions) or "true"
        return self._rows("crawl_urls", predicate).filter(predicate)

    def table_or_empty(self, name: str) -> DataFrame:
        """Return the table, or an empty DataFrame if it is missing, so that update jobs can also create it."""
        return (
            self.table(name)
            if self.has(name)
            else create_small_df(self.spark, [], SCHEMAS[name])
        )

    def _rows(self, name: str, wanted: str = "true") -> DataFrame:
        managed_df = self._kept_rows(name, wanted)
        if managed_df is None:
            return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        return managed_df.to(StructType.fromDDL(SCHEMAS[name]))

    def _kept_rows(self, name: str, wanted: str = "true") -> DataFrame | None:
        path = self.kept_path(name)
        if name not in _VERSIONED_TABLES:
            is_committed = exists(self.spark, f"{path}/_SUCCESS")
            return (
                self.spark.read.schema(SCHEMAS[name]).parquet(path)
                if is_committed
                else None
            )
        if exists(self.spark, path) and (table := self.kept(name)).exists():
            return table.read(wanted)
        return None

    def users(self) -> DataFrame:
        return facts.user_facts(self.table("site_users"), self.first_week_start)

    def established(self, min_rep: int) -> DataFrame:
        """Return the IDs of established users, the cohort used by the studies."""
        return facts.established(self.table("site_users"), min_rep).select("user_id")

    def posts(self) -> DataFrame:
        return facts.post_facts(self.table("site_posts"), self.first_week_start)

    def votes(self) -> DataFrame:
        return facts.with_creation_time(self.table("site_votes"))

    def history(self) -> DataFrame:
        return facts.with_creation_time(self.table("post_history"))

    def events(self) -> DataFrame:
        return facts.event_facts(self.table("rep_events"), self.first_week_start)
