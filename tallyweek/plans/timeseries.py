"""Jobs that build the weekly time series and related tables.

The full output is eleven CSV tables: ``users``, the sparse ``posts`` and ``reps``, and one
``weekly_<metric>`` user-by-week matrix for each of the eight metrics.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyweek.operators import facts, pages, weekly
from tallyweek.operators.frames import union_by_name
from tallyweek.operators.layouts import LARGE_TEXT_ATTRIBUTES
from tallyweek.operators.ordering import with_global_index
from tallyweek.operators.panel import Panel
from tallyweek.operators.votes import (
    SITE_POINTS,
    VotePoints,
    posts_with_owner_and_votes,
    vote_events,
)
from tallyweek.plans.crawl import write_page_events
from tallyweek.plans.dumps import convert_dump_table
from tallyweek.runtime.files import run_concurrently
from tallyweek.runtime.scratch import (
    checkpoint,
    materialize,
    materialize_counted,
    output_folder,
)
from tallyweek.runtime.stages import run_once
from tallyweek.site import BASE_URL, FIRST_WEEK_START, MIN_REPUTATION
from tallyweek.sources.csv_files import read_csv, read_matrix, write_csv, write_matrix
from tallyweek.sources.json_lines import read_json_table, write_json_table
from tallyweek.sources.lines import dump_fingerprint
from tallyweek.sources.tables import SiteData, write_table

POSTS_CSV_SCHEMA = (
    "user_id bigint, week_id bigint, post_type_id bigint, post_count bigint"
)
REPS_CSV_SCHEMA = "user_id bigint, week_id bigint, post_type_id bigint, rep_text string, event_count bigint, delta_sum bigint"

# Matrix file names use hyphens instead of underscores in the metric name.
MATRIX_NAMES = {metric: metric.replace("_", "-") for metric in weekly.METRICS}


def write_users(users: DataFrame, out_dir: str) -> DataFrame:
    """Write ``users.csv`` sorted by sign-up time, nulls first, and return a DataFrame that reads it back."""
    df = users.selectExpr(
        "user_id",
        "reputation AS user_rep",
        "creation_time",
        "last_access_time",
        "creation_week",
        "last_access_week",
    )
    return write_csv(
        with_global_index(df, ["creation_time", "user_id"], "signup_position"),
        out_dir,
        "users",
    )


def write_matrices(panel: Panel, out_dir: str) -> None:
    """Write the eight matrices in ascending user order. Only sparse cells are sorted; zeros are filled on write."""
    users = checkpoint(panel.by_user())
    writes = [
        partial(
            write_matrix,
            users,
            panel.line(metric),
            panel.week_count,
            out_dir,
            f"weekly_{name}",
        )
        for metric, name in MATRIX_NAMES.items()
    ]
    run_concurrently(users.sparkSession, writes)


def write_study_files(
    established_users: DataFrame, posts: DataFrame, events: DataFrame, out_dir: str
) -> DataFrame:
    """Write the eleven CSV outputs and return the zero-filled series. Each input is read once."""
    spark = established_users.sparkSession
    users = materialize(established_users.drop("display_name", "user_location"))
    counts = {"posts": weekly.post_counts(posts), "reps": weekly.event_counts(events)}
    materialize_actions = [
        partial(materialize_counted, facts.filter_by_users(df, users))
        for df in counts.values()
    ]
    materialized_dfs, row_counts = zip(
        *run_concurrently(spark, materialize_actions), strict=True
    )

    def write_panel() -> Panel:
        panel = Panel.from_counts(*materialized_dfs, row_count=sum(row_counts))
        write_matrices(panel, out_dir)
        return panel

    csv_writes = [
        partial(write_csv, df, out_dir, name)
        for name, df in zip(counts, materialized_dfs, strict=True)
    ]
    panel, *_ = run_concurrently(
        spark, [write_panel, partial(write_users, users, out_dir), *csv_writes]
    )
    return panel.dense()


def write_timeseries(
    spark: SparkSession,
    in_dir: str,
    out_dir: str,
    min_rep: int = MIN_REPUTATION,
    events_from_votes: bool = False,
    first_week_start: date = FIRST_WEEK_START,
) -> DataFrame:
    """Write the eleven CSV outputs from Users.json, Posts.json and Reps.json; return the zero-filled series.

    With ``events_from_votes``, Votes.json is read instead of Reps.json, so no crawl is needed.
    """
    users = facts.user_facts(read_json_table(spark, in_dir, "Users"), first_week_start)
    posts = facts.post_facts(read_json_table(spark, in_dir, "Posts"), first_week_start)
    if events_from_votes:
        posts = materialize(
            posts.select("post_id", "post_type_id", "user_id", "parent_id", "week_id")
        )
        events = vote_events(
            facts.with_creation_time(read_json_table(spark, in_dir, "Votes")), posts
        )
    else:
        events = read_json_table(spark, in_dir, "Reps")
    events = facts.event_facts(events, first_week_start)
    return write_study_files(facts.established(users, min_rep), posts, events, out_dir)


def build_weekly_timeseries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_rep: int = MIN_REPUTATION,
    skip_json: bool = False,
    first_week_start: date = FIRST_WEEK_START,
) -> DataFrame:
    """Build the zero-filled weekly series of eight metrics per established poster, with all eleven CSV outputs.

    The source tables are first exported as JSON Lines to the ``inputs`` directory and the series is built from
    those files, so a study can be shared with its inputs and reproduced with ``write_timeseries``. With
    ``skip_json``, the tables are read directly, which avoids the copy.
    """
    out_dir = output_folder(spark, out_dir)
    data = SiteData(spark, data_dir, first_week_start)
    if skip_json:
        return write_study_files(
            facts.established(data.users(), min_rep),
            data.posts(),
            data.events(),
            out_dir,
        )
    inputs = {
        "Users": data.table("site_users").select(
            "user_id", "reputation", "creation_date", "last_access_date"
        ),
        "Posts": data.table("site_posts").select(
            "post_id", "post_type_id", "owner_user_id", "creation_date"
        ),
        "Reps": facts.with_integer_delta(data.table("rep_events")),
    }
    in_dir = f"{out_dir}/inputs"
    run_concurrently(
        spark,
        [partial(write_json_table, df, in_dir, name) for name, df in inputs.items()],
    )
    return write_timeseries(
        spark, in_dir, out_dir, min_rep, first_week_start=first_week_start
    )


def raw_sources_to_timeseries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_rep: int = MIN_REPUTATION,
    base_url: str = BASE_URL,
    first_week_start: date = FIRST_WEEK_START,
) -> DataFrame:
    """Build the weekly series end to end from dump lines and stored pages, skipping completed stages.

    Users are deduplicated by keeping their last record in the dump; posts are not deduplicated.
    Changing an input or setting reruns the stages that depend on it.
    """
    out_dir = output_folder(spark, out_dir)
    data = SiteData(spark, data_dir)

    def convert(table: str, latest_only: bool) -> object:
        fingerprint = dump_fingerprint(spark, data_dir, table)
        action = partial(
            convert_dump_table,
            spark,
            data_dir,
            table,
            out_dir,
            LARGE_TEXT_ATTRIBUTES[table],
            latest_only,
        )
        run_once(spark, out_dir, table.lower(), action, fingerprint)
        return fingerprint

    def export() -> object:
        fingerprint = [data.fingerprint("crawl_urls"), base_url]
        pages_df = pages.stored_pages(data.table("crawl_urls"))
        run_once(
            spark,
            out_dir,
            "events",
            partial(write_page_events, pages_df, out_dir, base_url),
            fingerprint,
        )
        return fingerprint

    fingerprints = run_concurrently(
        spark,
        [partial(convert, "Users", True), partial(convert, "Posts", False), export],
    )
    build_series = partial(
        write_timeseries,
        spark,
        out_dir,
        out_dir,
        min_rep,
        first_week_start=first_week_start,
    )
    series = run_once(
        spark,
        out_dir,
        "series",
        build_series,
        [fingerprints, min_rep, first_week_start],
    )
    return read_timeseries(spark, out_dir) if series is None else series


def read_timeseries(spark: SparkSession, in_dir: str) -> DataFrame:
    """Rebuild the zero-filled weekly series from the sparse tables that a previous run wrote to ``in_dir``."""
    post_counts = read_csv(spark, in_dir, "posts", POSTS_CSV_SCHEMA)
    event_counts = read_csv(spark, in_dir, "reps", REPS_CSV_SCHEMA)
    return Panel.from_counts(post_counts, event_counts).dense()


def export_eligible_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_rep: int = MIN_REPUTATION,
    first_week_start: date = FIRST_WEEK_START,
) -> DataFrame:
    """Write ``users.csv``: the established users in sign-up order, with their creation and last access weeks."""
    users = facts.established(
        SiteData(spark, data_dir, first_week_start).users(), min_rep
    )
    return write_users(users, output_folder(spark, out_dir))


def export_weekly_posts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_rep: int = MIN_REPUTATION,
    first_week_start: date = FIRST_WEEK_START,
) -> DataFrame:
    """Write ``posts.csv``: post counts per established user, week and post type."""
    data = SiteData(spark, data_dir, first_week_start)
    post_counts = facts.filter_by_users(
        weekly.post_counts(data.posts()), data.established(min_rep)
    )
    return write_csv(post_counts, output_folder(spark, out_dir), "posts")


def export_weekly_reputation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_rep: int = MIN_REPUTATION,
    first_week_start: date = FIRST_WEEK_START,
) -> DataFrame:
    """Write ``reps.csv``: event counts and point sums per established user, week, post type and event text."""
    data = SiteData(spark, data_dir, first_week_start)
    event_counts = facts.filter_by_users(
        weekly.event_counts(data.events()), data.established(min_rep)
    )
    return write_csv(event_counts, output_folder(spark, out_dir), "reps")


def export_week_matrices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_rep: int = MIN_REPUTATION,
    first_week_start: date = FIRST_WEEK_START,
) -> DataFrame:
    """Write a user-by-week matrix per metric for established posters, and return the matrix rows as arrays."""
    out_dir = output_folder(spark, out_dir)
    write_matrices(read_panel(spark, data_dir, min_rep, first_week_start), out_dir)
    matrices = [
        read_matrix(spark, out_dir, f"weekly_{name}").selectExpr(
            f"'{name}' AS metric", "*"
        )
        for name in MATRIX_NAMES.values()
    ]
    return union_by_name(*matrices)


def timeseries_from_votes(
    spark: SparkSession,
    data_dir: str,
    min_rep: int = MIN_REPUTATION,
    points: VotePoints = SITE_POINTS,
    first_week_start: date = FIRST_WEEK_START,
) -> DataFrame:
    """Build the zero-filled weekly series from the dump alone, using votes instead of crawled events."""
    data = SiteData(spark, data_dir, first_week_start)
    events = facts.event_facts(vote_events(data.votes(), data.posts(), points))
    return Panel.of(data.established(min_rep), data.posts(), events).dense()


def read_panel(
    spark: SparkSession,
    data_dir: str,
    min_rep: int = MIN_REPUTATION,
    first_week_start: date = FIRST_WEEK_START,
) -> Panel:
    """Build the weekly panel of established posters from ``data_dir``."""
    data = SiteData(spark, data_dir, first_week_start)
    return Panel.of(data.established(min_rep), data.posts(), data.events())


def join_posts_users_votes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a denormalized research table that joins each post to its owner's profile and its vote counts."""
    data = SiteData(spark, data_dir)
    joined_df = posts_with_owner_and_votes(data.posts(), data.users(), data.votes())
    return write_table(joined_df, output_folder(spark, out_dir), "posts_users_votes")


def reputation_from_votes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    points: VotePoints = SITE_POINTS,
) -> DataFrame:
    """Derive reputation events from votes; write a table and a ``Reps.json`` that can replace the crawled one."""
    out_dir = output_folder(spark, out_dir)
    data = SiteData(spark, data_dir)
    events = write_table(
        vote_events(data.votes(), data.posts(), points), out_dir, "vote_events"
    )
    write_json_table(events, out_dir, "Reps")
    return events.drop("rep_time")
