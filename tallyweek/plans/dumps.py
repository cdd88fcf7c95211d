"""Jobs that convert, load and validate raw source data: XML dumps and exported events."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyweek.operators import dump, exports
from tallyweek.operators.facts import with_creation_time
from tallyweek.operators.frames import union_by_name
from tallyweek.operators.layouts import LARGE_TEXT_ATTRIBUTES
from tallyweek.runtime.files import run_concurrently, write_report
from tallyweek.runtime.scratch import output_folder
from tallyweek.sources.json_lines import json_path
from tallyweek.sources.lines import (
    read_dump_lines,
    read_export_lines,
    read_lines,
    materialize_dump_lines,
)
from tallyweek.sources.tables import write_table


def convert_dump_file(
    spark: SparkSession,
    in_path: str,
    out_path: str,
    without: Iterable[str] = (),
    latest_only: bool = False,
) -> None:
    """Convert the dump file ``in_path``, regardless of its name, to JSON Lines in the new directory ``out_path``."""
    _json_lines(read_lines(spark, in_path), without, latest_only).write.text(out_path)


def convert_dump_table(
    spark: SparkSession,
    in_dir: str,
    table: str,
    out_dir: str | None = None,
    without: Iterable[str] = (),
    latest_only: bool = False,
) -> None:
    """Convert one dump table to ``<table>.json`` in ``out_dir``, which defaults to ``in_dir``.

    Attributes listed in ``without`` are dropped; unknown attributes are preserved. With ``latest_only``, records
    are deduplicated by integer Id, keeping the last one. This is the only case that requires a shuffle.
    """
    json_df = _json_lines(read_dump_lines(spark, in_dir, table), without, latest_only)
    json_df.write.mode("overwrite").text(json_path(out_dir or in_dir, table))


def _json_lines(
    lines: DataFrame, without: Iterable[str], latest_only: bool
) -> DataFrame:
    records = dump.json_records(lines, without)
    return (
        dump.deduplicate_by_id(records, "record_id") if latest_only else records
    ).select("json")


def convert_dump_folder(
    spark: SparkSession, in_dir: str, out_dir: str | None = None
) -> None:
    """Convert the four dump tables, dropping large text attributes. ``out_dir`` defaults to ``in_dir``."""
    conversions = [
        partial(convert_dump_table, spark, in_dir, table, out_dir, without)
        for table, without in LARGE_TEXT_ATTRIBUTES.items()
    ]
    run_concurrently(spark, conversions)


def convert_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the XML dump to JSON Lines with typed integers, and return one row per written attribute."""
    out_dir = output_folder(spark, out_dir)
    convert_dump_folder(spark, data_dir, out_dir)
    json_dfs = [
        spark.read.text(json_path(out_dir, table)).selectExpr(
            f"'{table}' AS dump_table", "value AS json"
        )
        for table in LARGE_TEXT_ATTRIBUTES
    ]
    return dump.explode_json_attributes(union_by_name(*json_dfs))


def load_posts_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the Posts dump, without bodies, into the typed table ``dump_posts`` and report the skipped line count."""
    out_dir = output_folder(spark, out_dir)
    observation = Observation()
    parsed_df = dump.with_record(
        read_dump_lines(spark, data_dir, "Posts"), "Posts"
    ).observe(
        observation,
        F.expr("count(record) AS records"),
        F.expr("count_if(record IS NULL) AS skipped_lines"),
    )
    posts = with_creation_time(dump.typed_records(parsed_df, "Posts")).selectExpr(
        "line_id",
        "post_id",
        "post_type_id",
        "parent_id",
        "accepted_answer_id",
        "owner_user_id",
        "score",
        "view_count",
        "created_at",
        "title",
        "tags",
    )
    output_df = write_table(posts, out_dir, "dump_posts")
    write_report(spark, out_dir, "posts_dump", observation.get)
    return output_df


def infer_dump_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the attributes of each dump table and flag those that can be stored as integers."""
    return dump.profile_attributes(read_dump_lines(spark, data_dir))


def load_inferred_dump(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "Votes",
    own_columns: int | None = None,
) -> DataFrame:
    """Load any dump table into Parquet with an inferred schema: one column per attribute, excluding large text.

    If ``own_columns`` is set, only that many of the most frequent attributes become columns; the rest go into a map.
    """
    lines = read_dump_lines(spark, data_dir, table)
    records = dump.infer_typed_records(
        lines, LARGE_TEXT_ATTRIBUTES.get(table, ()), own_columns
    )
    return write_table(records, output_folder(spark, out_dir), f"inferred_{table}")


def quarantine_dump_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write dump lines that are malformed, missing an ID or superseded to ``quarantine`` and return them.

    Valid records are partitioned by dump table and written to ``clean``, which other jobs accept as their data
    directory. Only line numbers are compared across lines, so the text of nearly all valid lines is never shuffled.
    """
    out_dir = output_folder(spark, out_dir)
    lines = materialize_dump_lines(spark, data_dir)
    inspected_df = dump.inspect_lines(lines)
    invalid_df, valid_df = dump.split_by_validity(
        lines, dump.find_invalid_lines(inspected_df)
    )
    invalid_df = invalid_df.select("line_id", "dump_table", "reason", "line_text")

    status_df = union_by_name(
        inspected_df.select("dump_table", "harmless"),
        invalid_df.select("dump_table", "reason"),
    )
    counts = status_df.groupBy("dump_table").agg(
        F.expr("count_if(harmless) AS harmless"),
        F.expr("count(reason) AS quarantined"),
        F.expr("count_if(NOT harmless) - count(reason) AS clean"),
    )
    actions = [
        partial(write_table, invalid_df, f"{out_dir}/quarantine", "dump_lines"),
        partial(
            valid_df.write.parquet,
            f"{out_dir}/clean/dump_lines.parquet",
            "overwrite",
            "dump_table",
        ),
        counts.collect,
    ]
    quarantined_df, _, table_counts = run_concurrently(spark, actions)
    write_report(
        spark,
        out_dir,
        "dump_lines",
        {"tables": [row.asDict() for row in sorted(table_counts)]},
    )
    return quarantined_df


def load_reputation_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load exported JSON events into the typed table ``exported_events``; quarantine all other lines unchanged."""
    out_dir = output_folder(spark, out_dir)
    lines = read_export_lines(spark, data_dir)
    parsed_df = exports.parse_export_lines(lines)
    events = parsed_df.filter(exports.IS_EVENT).selectExpr(
        "line_id",
        "export_no",
        "user_id",
        "event_time",
        "rep_text",
        "rep_delta",
        "post_type_id",
        "post_id",
    )
    invalid_df = parsed_df.filter(f"NOT ({exports.IS_EVENT})").select(*lines.columns)
    writes = [
        partial(write_table, events, out_dir, "exported_events"),
        partial(write_table, invalid_df, f"{out_dir}/quarantine", "rep_json_lines"),
    ]
    return run_concurrently(spark, writes)[0]
