"""Tests for CSV files, versioned tables and the shared scratch directory."""

import csv
from datetime import UTC, datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyweek.operators.frames import create_small_df
from tallyweek.runtime import scratch
from tallyweek.runtime.files import run_concurrently
from tallyweek.sources import versioned
from tallyweek.sources.csv_files import write_csv
from tallyweek.sources.versioned import AppendTable, KeyedTable
from tests.support import assert_rows_equal, collect_rows, count_scanned_rows

KEY_VALUE_SCHEMA = "key bigint, value string"


def test_csv_round_trips_special_characters_with_spark_and_python_readers(
    spark, out_dir
):
    texts = [
        None,
        *map(
            "".join,
            product(("", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "é"), repeat=3),
        ),
    ]
    timestamp = datetime(2012, 10, 6, 16, 45, 0, 123_456, UTC)
    df = create_small_df(
        spark,
        [(text, timestamp, None) for text in texts],
        "text string, at timestamp, number bigint",
    )
    assert_rows_equal(write_csv(df.coalesce(1), out_dir, "texts"), collect_rows(df))
    with next(Path(out_dir).glob("texts.csv/part-*")).open(newline="") as file:
        assert [row["text"] for row in csv.DictReader(file)] == [
            text or "" for text in texts
        ]


def test_upsert_replaces_all_existing_rows_for_key(spark, out_dir, monkeypatch):
    monkeypatch.setattr(versioned, "COMPACT_AFTER", 3)
    table = KeyedTable(spark, out_dir, KEY_VALUE_SCHEMA, ["key"])
    initial_rows = [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    table.start_from(create_small_df(spark, initial_rows, KEY_VALUE_SCHEMA))
    initial_df = table.read()
    steps = [
        ([(1, "e")], [], [(1, "e"), (2, "c"), (None, "d")]),
        ([(None, "f"), (3, "g")], [(1,), (3,)], [(2, "c"), (None, "f"), (3, "g")]),
        ([(1, "h"), (1, "h")], [(2,)], [(1, "h"), (1, "h"), (None, "f"), (3, "g")]),
        ([], [(None,), (1,)], [(3, "g")]),
    ]
    for rows, deleted_keys, expected in steps:
        table.upsert(
            create_small_df(spark, rows, KEY_VALUE_SCHEMA),
            removed=create_small_df(spark, deleted_keys, "key bigint"),
        )
        assert_rows_equal(
            KeyedTable(spark, out_dir, KEY_VALUE_SCHEMA, ["key"]).read(), expected
        )
    assert not any("_start" in file for file in table.read().inputFiles())
    assert_rows_equal(initial_df, initial_rows)


def test_append_is_atomic_and_idempotent_per_label(spark, out_dir, stop_at_write):
    def append(value: str, label: str):
        return AppendTable(spark, out_dir, KEY_VALUE_SCHEMA).append(
            create_small_df(spark, [(1, value)], KEY_VALUE_SCHEMA), label
        )

    with stop_at_write("first"):
        append("lost", "first")
    assert_rows_equal(AppendTable(spark, out_dir, KEY_VALUE_SCHEMA).read(), [])
    append("kept", "first")
    assert_rows_equal(append("repeated", "first"), [(1, "kept")])
    append("added", "second")
    assert_rows_equal(
        AppendTable(spark, out_dir, KEY_VALUE_SCHEMA).read(),
        [(1, "kept"), (1, "added")],
    )


def test_compaction_merges_small_deltas_without_rewriting_large_base(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACT_AFTER", 3)
    base_df = spark.range(20_000).selectExpr("id AS key", "sha1(string(id)) AS value")
    keyed_table = KeyedTable(spark, f"{out_dir}/a", KEY_VALUE_SCHEMA, ["key"])
    append_table = AppendTable(spark, f"{out_dir}/b", KEY_VALUE_SCHEMA, F.col("key"))
    for table in (keyed_table, append_table):
        table.start_from(base_df)
    for i in range(5):
        delta_df = create_small_df(spark, [(0, str(i))], KEY_VALUE_SCHEMA)
        keyed_table.upsert(
            delta_df, removed=create_small_df(spark, [(i + 1,)], "key bigint")
        )
        append_table.append(delta_df)
    assert_rows_equal(keyed_table.read().filter("key <= 5"), [(0, "4")])
    assert append_table.read().count() == 20_005
    for table in (keyed_table, append_table):
        assert {
            Path(file).parent.name.split("_")[1] for file in table.read().inputFiles()
        } == {"whole", "merged"}
        assert not table.has("compacted")


def test_shard_pruning_bounds_scanned_rows_as_table_grows(spark, out_dir, settings):
    settings("spark.sql.adaptive.enabled", False)
    scanned_counts = []
    for size in (40_000, 400_000):
        table = KeyedTable(
            spark,
            f"{out_dir}/{size}",
            KEY_VALUE_SCHEMA,
            ["key"],
            shard=F.expr("key div 1000"),
        )
        table.start_from(
            spark.range(size).selectExpr("id AS key", "'old' AS value").repartition(2)
        )
        table.upsert(
            create_small_df(spark, [(7_001, "new"), (9_001, "new")], KEY_VALUE_SCHEMA)
        )
        shard_df = table.near(spark.range(7_500, 7_510).toDF("key"))
        scanned_counts.append(count_scanned_rows(shard_df))
        assert_rows_equal(shard_df.groupBy("value").count(), [("old", 999), ("new", 1)])
    assert max(scanned_counts) < 6_000


def test_only_scratch_tables_are_released(spark, out_dir):
    spark.range(1).write.parquet(out_dir)
    with scratch.releasing():
        materialized_df = scratch.materialize(spark.range(1))
        scratch.release(spark.read.parquet(out_dir), materialized_df.select("id"))
        files = [
            Path(file.removeprefix("file://")) for file in materialized_df.inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert Path(out_dir).exists() and not any(file.exists() for file in files)


def test_concurrently_written_scratch_tables_are_released_on_context_exit(spark):
    with scratch.releasing():
        tables = run_concurrently(
            spark, 2 * [lambda: scratch.materialize(spark.range(1))]
        )
        files = [
            Path(file.removeprefix("file://"))
            for table in tables
            for file in table.inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_scratch_tables_use_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    materialized_df, count = scratch.materialize_counted(session.range(5))
    assert count == materialized_df.count() == 5
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
