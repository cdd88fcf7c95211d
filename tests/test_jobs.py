"""Cross-job tests for empty input handling, physical plans and the CLI."""

import re

import pytest

from tallyweek import cli
from tallyweek.jobs import JOBS
from tests.support import assert_rows_equal, read_output_lines, collect_rows

EMPTY_INPUT_ROW_COUNTS = {
    "frontier_progress": 1,
    "bootstrap_milestone_effect": 2,
    "feedback_effect_regression": 4,
    "lagged_metric_correlations": 64,
}


@pytest.fixture
def plan_of(spark, shared_site, capsys):
    def explain(name: str) -> str:
        JOBS[name](spark, shared_site.path).explain("formatted")
        return capsys.readouterr().out

    return explain


# Skip enqueue_user_range: it populates an empty table from an ID range, which the crawl tests cover.
@pytest.mark.parametrize(
    "name", [name for name in JOBS if name != "enqueue_user_range"]
)
def test_job_handles_empty_tables(spark, make_site, name):
    rows = collect_rows(JOBS[name](spark, make_site().path))
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert all(
        value == 0
        for row in rows
        for column, value in row._asdict().items()
        if column.endswith("_count")
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("reconcile_votes_with_events")
    assert "In(vote_type_id, [2,3])" in plan
    assert "ReadSchema: struct<rep_text:string,post_id:bigint>" in plan


def test_timestamps_are_parsed_once_despite_week_filter(plan_of):
    assert plan_of("approx_weekly_gain_quantiles").count("substring_index(") == 1


@pytest.mark.parametrize(
    "name",
    ["diff_posts_dump", "infer_dump_schema", "parse_page_rows", "user_crawl_coverage"],
)
def test_markup_is_parsed_once(plan_of, name):
    assert len(re.findall(r"\) ArrowEvalPython", plan_of(name))) == 1


@pytest.mark.parametrize("name", ["smoothed_weekly_series", "running_reputation"])
def test_zero_filled_weeks_are_never_shuffled(plan_of, name):
    downstream_plan, generate_node, _ = plan_of(name).partition("Generate")
    assert generate_node and "Exchange" not in downstream_plan


@pytest.mark.parametrize("name", ["reputation_at_post_time", "reputation_milestones"])
def test_running_totals_scan_events_once(spark, shared_site, capsys, name):
    result_df = JOBS[name](spark, shared_site.path)
    result_df.collect()
    result_df.explain()
    executed_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^]]*rep_time", executed_plan)) == 1


def test_upsert_result_shuffles_target_table_once(plan_of, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of("upsert_users_dump")
    assert (
        len(re.findall(r"\) Exchange", plan)) == 2 and plan.count("_whole_start") == 1
    )


def test_group_totals_join_one_row_per_page(plan_of, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    assert re.search(
        r"Keys \[1]: \[url#\d+]\nFunctions \[2]: \[partial_count\(1\), partial_sum",
        plan_of("check_group_totals"),
    )


def test_cli_passes_options_and_saves_result(spark, make_site, out_dir):
    site = make_site(
        site_users=[(1, 5), (2, 4)],
        site_posts=[(1, 1, 1, "2008-08-03"), (2, 1, 2, "2008-08-03")],
    )
    cli.main(
        [
            "export_weekly_posts",
            site.path,
            "--out-dir",
            out_dir,
            "--min-rep",
            "5",
            "--save",
            f"{out_dir}/result",
        ]
    )
    assert_rows_equal(spark.read.parquet(f"{out_dir}/result"), [(1, 1, 1, 1)])
    assert read_output_lines(f"{out_dir}/posts.csv") == [
        "user_id,week_id,post_type_id,post_count",
        "1,1,1,1",
    ]


def test_cli_converts_single_table(spark, tmp_path):
    (tmp_path / "Badges.xml").write_text('<row Id="1" Name="a" Class="3" />')
    cli.main(
        ["convert_dump_table", str(tmp_path), "Badges", "--without", "Name", "Class"]
    )
    assert read_output_lines(tmp_path / "Badges.json") == ['{"Id":1}']


def test_cli_disables_spark_ui():
    assert cli.SESSION_SETTINGS["spark.ui.enabled"] == "false"


def test_cli_help_lists_every_job():
    assert set(JOBS) <= set(cli.build_parser().format_help().split())
