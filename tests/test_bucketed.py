"""Bucketed tables provide key-value upsert semantics without shuffling stored rows."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyweek.operators.frames import create_small_df
from tallyweek.sources import bucketed, versioned
from tallyweek.sources.bucketed import BucketedTable
from tests.support import assert_rows_equal, get_executed_plan, get_file_scans

SCHEMA = "key string, owner int, value string"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: BucketedTable(
        spark, f"{tmp_path}/it's 100% kept", SCHEMA, "key", ["owner"], [F.col("owner")]
    )


def make_sequential_df(spark, num_rows: int, value: str):
    return spark.range(num_rows).selectExpr(
        "string(id) AS key", "int(id) AS owner", f"'{value}' AS value"
    )


def get_input_file_kinds(table: BucketedTable) -> set[str]:
    return {
        Path(file).parents[2].name.split("_")[1] for file in table.read().inputFiles()
    }


def test_random_upserts_match_reference_dict(spark, open_table, monkeypatch):
    monkeypatch.setattr(versioned, "COMPACT_AFTER", 3)
    rng, expected = random.Random(0), {
        str(key): (str(key), key, "first") for key in range(5_000)
    }
    open_table().start_from(create_small_df(spark, expected.values(), SCHEMA))
    for step in range(6):
        rows = [
            (str(key), rng.randrange(4), str(step))
            for key in rng.sample(range(-6, 6), 5)
        ]
        changes = [(*row, expected.get(row[0], (None, None))[1]) for row in rows]
        replaced_expr = "IF(old_owner IS NULL, NULL, struct(key, old_owner AS owner))"
        upserted_df = open_table().upsert(
            create_small_df(spark, changes, f"{SCHEMA}, old_owner int"),
            replaced=replaced_expr,
        )
        assert_rows_equal(upserted_df, rows)
        expected |= {row[0]: row for row in rows}
        assert_rows_equal(
            open_table().read("owner < 2"),
            [row for row in expected.values() if row[1] < 2],
        )
    assert_rows_equal(open_table().read(), expected.values())
    assert "merged" in get_input_file_kinds(open_table())
    assert spark.catalog.listTables() == []


def test_reads_lookups_and_merges_do_not_shuffle_stored_rows(
    spark, open_table, without_broadcasts
):
    table = open_table()
    table.start_from(make_sequential_df(spark, 100, "old"))
    table.upsert(make_sequential_df(spark, 50, "new"))
    lookup_keys_df = spark.range(40, 110).groupBy(F.expr("string(id) AS key")).count()
    assert "Exchange" not in get_executed_plan(table.read()) + get_executed_plan(
        table.aligned(table.read())
    )
    for df, expected_count in (
        (table.lookup(lookup_keys_df), 60),
        (table.unknown(lookup_keys_df), 10),
    ):
        assert get_file_scans(df) and not any(
            scan.is_shuffled for scan in get_file_scans(df)
        )
        assert df.count() == expected_count


def test_read_after_append_requires_no_join(spark, open_table):
    table = open_table()
    table.start_from(make_sequential_df(spark, 0, "none"))
    table.append(make_sequential_df(spark, 10, "new"))
    assert "Join" not in get_executed_plan(table.read()) and table.read().count() == 10


def test_excess_tombstones_trigger_compaction_without_shuffle(
    spark, open_table, monkeypatch, request
):
    monkeypatch.setattr(bucketed, "MARK_BYTES", 100)
    open_table().start_from(make_sequential_df(spark, 100, "old"))
    request.getfixturevalue("without_broadcasts")
    scans = request.getfixturevalue("written")
    open_table().upsert(make_sequential_df(spark, 60, "new"))
    assert scans and not any(scan.is_shuffled for scan in scans)
    assert get_input_file_kinds(open_table()) == {"whole"}
    assert_rows_equal(
        open_table().read().groupBy("value").count(), [("old", 40), ("new", 60)]
    )


def test_bucket_count_grows_with_table_size(spark, open_table, monkeypatch):
    monkeypatch.setattr(bucketed, "BUCKET_BYTES", 50_000)
    table = open_table()
    table.start_from(make_sequential_df(spark, 10, "old"))
    snapshot_df = table.read()
    table.make_room(100_000)
    assert open_table().buckets == 2
    table.make_room(200_000)
    assert open_table().buckets == 5
    table.upsert(make_sequential_df(spark, 60_000, "new"))
    assert open_table().buckets > 10
    assert_rows_equal(open_table().read().groupBy("value").count(), [("new", 60_000)])
    assert snapshot_df.count() == 10


def test_uncommitted_upsert_is_ignored_and_labelled_upsert_is_idempotent(
    spark, open_table, stop_at_write
):
    open_table().start_from(make_sequential_df(spark, 1, "old"))
    with stop_at_write("first"):
        open_table().upsert(make_sequential_df(spark, 1, "lost"), "first")
    assert_rows_equal(open_table().read(), [("0", 0, "old")])
    for value in ("kept", "repeated"):
        open_table().upsert(make_sequential_df(spark, 1, value), "first")
    assert_rows_equal(open_table().read(), [("0", 0, "kept")])
