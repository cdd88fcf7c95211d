"""The job that refreshes a study's dataset: it updates the stored tables, then rebuilds the weekly series."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyweek.operators import facts
from tallyweek.operators.exports import exported_events
from tallyweek.plans.timeseries import read_timeseries, write_study_files
from tallyweek.plans.updates import crawled_events, merge_dump, merge_events
from tallyweek.runtime.files import run_concurrently
from tallyweek.runtime.scratch import output_folder
from tallyweek.runtime.stages import run_once, is_stage_started
from tallyweek.site import BASE_URL, FIRST_WEEK_START, MIN_REPUTATION
from tallyweek.sources.lines import (
    dump_fingerprint,
    export_fingerprint,
    read_dump_lines,
    read_export_lines,
)
from tallyweek.sources.tables import SiteData


def update_study_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    users_dump: str | None = None,
    posts_dump: str | None = None,
    min_rep: int = MIN_REPUTATION,
    first_week_start: date = FIRST_WEEK_START,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Merge a newer dump, crawled pages and later exports into the stored tables, and rebuild the weekly series.

    ``users_dump`` and ``posts_dump`` accept any file name and default to the data directory's dump. The merged
    tables and the eleven CSV outputs are written to ``out_dir``. Only stages whose inputs or settings have changed
    are rerun, and the merges are idempotent.
    """
    out_dir = output_folder(spark, out_dir)
    data = SiteData(spark, data_dir)
    study = SiteData(spark, out_dir, first_week_start)
    run_stage = partial(run_once, spark, out_dir)

    def update_from_dump(name: str, dump_table: str, path: str) -> None:
        inputs = [_start(data, study, name), dump_fingerprint(spark, path, dump_table)]
        run_stage(
            name,
            lambda: merge_dump(
                study.kept(name), read_dump_lines(spark, path, dump_table), dump_table
            ),
            inputs,
        )

    def update_events() -> None:
        init_count = _start(data, study, "rep_events")
        events = study.kept("rep_events")
        inputs = [init_count, data.fingerprint("crawl_urls"), base_url]
        run_stage(
            "crawled_events",
            lambda: merge_events(events, crawled_events(data, base_url)),
            inputs,
        )
        exported = exported_events(read_export_lines(spark, data_dir))
        run_stage(
            "exported_events",
            partial(merge_events, events, exported),
            [init_count, export_fingerprint(spark, data_dir)],
        )

    def write_series() -> DataFrame:
        return write_study_files(
            facts.established(study.users(), min_rep),
            study.posts(),
            study.events(),
            out_dir,
        )

    updates = [
        partial(update_from_dump, "site_users", "Users", users_dump or data_dir),
        partial(update_from_dump, "site_posts", "Posts", posts_dump or data_dir),
        update_events,
    ]
    run_concurrently(spark, updates)
    fingerprints = [
        study.fingerprint(name) for name in ("site_users", "site_posts", "rep_events")
    ]
    series = run_stage(
        "series", write_series, [fingerprints, min_rep, first_week_start]
    )
    return read_timeseries(spark, out_dir) if series is None else series


def _start(data: SiteData, study: SiteData, name: str) -> int:
    """Initialize a study table from the data directory, and return how many times it has been initialized.

    The table is reinitialized when its source changes. A table that is updated in place, or that is missing from
    the data directory, always continues from its stored state.
    """
    table = study.kept(name)
    stage_name = f"start-{name}"

    def initialize(overwrite: bool) -> None:
        if overwrite or not table.exists():
            source = data.table_or_empty(name)
            table.start_from(
                facts.with_integer_delta(source) if name == "rep_events" else source,
                overwrite,
            )

    if data.data_dir == study.data_dir or not data.has(name):
        initialize(overwrite=False)
    else:
        init_table = partial(
            initialize,
            overwrite=is_stage_started(data.spark, study.data_dir, stage_name),
        )
        run_once(
            data.spark, study.data_dir, stage_name, init_table, data.fingerprint(name)
        )
    return len(table.labels("start"))
