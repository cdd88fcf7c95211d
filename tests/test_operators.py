"""Tests for the generic operators: skew joins, row indexing, running totals and multiset merges."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallyweek.operators import frames, frontier, merge, screen
from tallyweek.operators.cycles import find_cycle_edges
from tallyweek.operators.frames import create_small_df
from tallyweek.operators.ordering import (
    running_totals,
    with_group_index,
    with_global_index,
)
from tallyweek.operators.skew import estimate_hot_keys, skew_join
from tallyweek.site import MAX_USER_ID
from tests.support import (
    get_max_aggregate_rows,
    assert_rows_equal,
    get_executed_plan,
    collect_rows,
    count_shuffled_rows,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_unsalted_join(spark, eager_salting, how):
    df = spark.range(300).selectExpr("array(1, 2, NULL, id)[id % 4] AS key", "id")
    lookup_df = create_small_df(
        spark, [(1, "a"), (1, "b"), (None, "c"), (7, "d")], "key bigint, value string"
    )
    assert len(estimate_hot_keys(df, ["key"])) == 3
    assert_rows_equal(
        skew_join(df, lookup_df, ["key"], ["id"], how),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_skew_join_handles_thousands_of_hot_keys(spark):
    hot_keys = dict(spark.range(5_000).selectExpr("xxhash64(id)", "3").collect())
    df = spark.range(30_000).selectExpr("id", "id % 10000 AS key")
    assert (
        skew_join(
            df, spark.range(10_000).toDF("key"), ["key"], ["id"], hot=hot_keys
        ).count()
        == 30_000
    )


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(spark.range(1), spark.range(1), ["id"], ["id"], "full")


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_skew_join_spreads_hot_key_across_partitions(spark, settings, hot_key):
    settings("spark.sql.adaptive.enabled", False)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.shuffle.partitions", 32)
    df = spark.range(3_000_000).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key}, id % 1000) AS key"
    )
    joined_df = skew_join(df, spark.range(1_000).toDF("key"), ["key"], ["id"], "left")
    partition_sizes = [
        size
        for _, size in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 3_000_000 and max(partition_sizes) < 300_000


@pytest.mark.parametrize(
    ("blocks_per_part", "broadcasts", "most"),
    [(1 << 18, 1, 3_000), (8, 3, 3_000), (1, 0, 100_000)],
    ids=["whole", "split", "too large"],
)
def test_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, blocks_per_part, broadcasts, most
):
    monkeypatch.setattr(screen, "BLOCKS_PER_PART", blocks_per_part)
    filtered_df = screen.screened(
        spark.range(100_000), spark.range(0, 100_000, 100), "id"
    )
    assert get_executed_plan(filtered_df).count("BroadcastExchange") == broadcasts
    passed_ids = [row.id for row in collect_rows(filtered_df)]
    assert (
        set(range(0, 100_000, 100)) <= set(passed_ids)
        and len(set(passed_ids)) == len(passed_ids) <= most
    )


@pytest.mark.parametrize(
    "blocks_per_part", [1 << 18, 8, 1], ids=["whole", "split", "too large"]
)
def test_bloom_filter_flag_keeps_all_rows_and_matches_filter(
    spark, monkeypatch, blocks_per_part
):
    monkeypatch.setattr(screen, "BLOCKS_PER_PART", blocks_per_part)
    df = spark.range(10_000)
    keys_df = spark.range(0, 10_000, 10)
    passed_ids = {row.id for row in collect_rows(screen.screened(df, keys_df, "id"))}
    assert_rows_equal(
        screen.with_bloom_filter_flag(df, keys_df, "id"),
        [(row_id, row_id in passed_ids) for row_id in range(10_000)],
    )


def test_bloom_filter_handles_composite_keys_nulls_and_empty_key_set(spark):
    df = create_small_df(
        spark,
        [(1, "a"), (1, "b"), (None, "a"), (None, None)],
        "number int, text string",
    )
    keys_df = df.filter("text IS DISTINCT FROM 'b'")
    assert_rows_equal(
        screen.screened(df, keys_df, ["number", "text"]), collect_rows(keys_df)
    )
    assert_rows_equal(screen.screened(df, df.limit(0), "text"), [])


def test_bloom_filter_stays_selective_when_all_users_are_pending(spark):
    def make_start_urls(first_user: int, last_user: int):
        return frontier.user_start_urls(
            spark.range(first_user, last_user + 1).toDF("user_id")
        )

    responses_df = make_start_urls(MAX_USER_ID - 99_999, MAX_USER_ID + 100_000)
    filtered_df = screen.screened(
        responses_df, make_start_urls(1, MAX_USER_ID), "url", MAX_USER_ID
    )
    counts = dict(
        collect_rows(filtered_df.groupBy(F.col("user_id") <= MAX_USER_ID).count())
    )
    assert counts[True] == 100_000 and counts[False] < 2_000


def test_global_index_is_contiguous_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(1_000).selectExpr("IF(id % 3 = 0, 5, hash(id) % 9) AS rank", "id")
    expected = [
        (*row, position) for position, row in enumerate(sorted(collect_rows(df)))
    ]
    assert collect_rows(with_global_index(df, ["rank", "id"], "position")) == expected


def test_running_totals_accumulate_across_days_and_merge_equal_timestamps(spark):
    entries_df = spark.range(100).selectExpr(
        "7 AS user_id", "timestamp_seconds(id div 2 * 30000) AS at", "id AS points"
    )
    totals = list(accumulate(range(100)))[1::2]
    for inclusive, expected in ((True, totals), (False, [None, *totals[:-1]])):
        actual = sorted(
            collect_rows(running_totals(entries_df, "at", {"points": F.sum}, inclusive))
        )
        assert [row.points for row in actual] == expected


@pytest.mark.parametrize("adaptive", [True, False])
def test_running_totals_shuffle_by_day_once_and_carry_forward_only_to_selected_days(
    spark, settings, adaptive
):
    settings("spark.sql.adaptive.enabled", adaptive)
    entries_df = spark.range(5_000).selectExpr(
        "id % 50 AS user_id", "timestamp_seconds(id * 2000) AS at", "id AS points"
    )
    totals_df = running_totals(
        entries_df, "at", {"points": F.sum}, wanted="points % 100 = 0"
    )
    # With one entry per user-day, each is shuffled three times: to aggregate, to partition by day and as a daily total.
    assert count_shuffled_rows(totals_df) == 3 * 5_000 + 50


def test_filtered_out_days_emit_no_rows_but_count_toward_running_totals(spark):
    entries_df = spark.range(10).selectExpr(
        "7 AS user_id", "timestamp_seconds(id * 43200) AS at", "id AS points"
    )
    day_aggs = ["max(points) AS most"]
    day_filter = "points = 1 OR most = 7"
    totals_df = running_totals(
        entries_df,
        "at",
        {"points": F.sum},
        day_figures=day_aggs,
        wanted_days=day_filter,
    )
    assert_rows_equal(totals_df.select("points"), [(3,), (6,), (21,), (28,)])


def test_running_totals_aggregate_duplicates_before_shuffle(spark):
    entries_df = spark.range(0, 100_000, 1, 4).selectExpr(
        "7 AS user_id", "timestamp_seconds(id % 2) AS at", "1 AS points"
    )
    assert count_shuffled_rows(running_totals(entries_df, "at", {"points": F.sum})) < 20


@pytest.mark.parametrize(
    ("inclusive", "expected"),
    [
        (True, [(None, 0, 2), (None, 90_000, 6), (1, -1, 8), (1, 0, 24), (2, 5, None)]),
        (
            False,
            [(None, 0, None), (None, 90_000, 2), (1, -1, 8), (1, 0, 8), (2, 5, None)],
        ),
    ],
)
def test_running_totals_handle_nulls_and_empty_input(spark, inclusive, expected):
    rows = [
        (None, 0, 1),
        (None, 0, 1),
        (None, 90_000, 4),
        (1, None, 8),
        (1, -1, None),
        (1, 0, 16),
        (2, 5, None),
    ]
    entries_df = create_small_df(spark, rows, "user_id bigint, at bigint, points int")
    entries_df = entries_df.withColumn("at", F.timestamp_seconds("at"))
    totals_df = running_totals(entries_df, "at", {"points": F.sum}, inclusive)
    assert_rows_equal(totals_df.withColumn("at", F.unix_seconds("at")), expected)
    assert_rows_equal(
        running_totals(
            entries_df, "at", {"points": F.sum}, inclusive, wanted="points > 99"
        ),
        [],
    )
    assert_rows_equal(
        running_totals(entries_df.limit(0), "at", {"points": F.sum}, inclusive), []
    )


def test_missing_copies_are_generated_in_chunks(spark):
    incoming_df = spark.range(250_003).selectExpr("IF(id < 2, id, NULL) AS value")
    existing_df = create_small_df(spark, [(0,), (0,), (None,), (9,)], "value bigint")
    assert_rows_equal(
        merge.missing_copies(existing_df, incoming_df).groupBy("value").count(),
        [(1, 1), (None, 250_000)],
    )


def test_missing_copies_prunes_most_unmatched_existing_rows_before_aggregation(
    spark, without_broadcasts
):
    existing_df = spark.range(200_000).selectExpr("id AS value", "string(NULL) AS note")
    incoming_df = spark.range(199_000, 200_005).selectExpr(
        "string(NULL) AS note", "int(id) AS value"
    )
    missing_df = merge.missing_copies(existing_df, incoming_df)
    assert get_max_aggregate_rows(missing_df) < 10_000
    assert_rows_equal(missing_df, [(value, None) for value in range(200_000, 200_005)])


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_PART", 1_000)
    counts_df = (
        frames.repartition_by_row_count(spark.range(40_000), 40_000, "id")
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 1_200


def test_find_cycle_edges_excludes_acyclic_edges_and_self_loops(spark):
    cycle_edges = [(1, 2), (2, 3), (3, 1), (2, 1), (6, 7), (7, 6)]
    other_edges = [(0, 1), (3, 4), (3, 5), (4, 6), (5, 6), (4, 4), (7, 8), (8, 9)]
    for edges, expected in (
        (cycle_edges + other_edges + cycle_edges, cycle_edges),
        (other_edges, []),
        ([], []),
    ):
        assert_rows_equal(
            find_cycle_edges(create_small_df(spark, edges, "source int, target int")),
            expected,
        )


def test_group_index_is_contiguous_even_for_duplicate_rows(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(6_000).selectExpr(
        "array('a', NULL, 'b')[id % 3] AS name", "IF(id % 3 = 0, -id, 0) AS rank"
    )
    ranks = {"a": range(-5_997, 1, 3), None: 2_000 * [0], "b": 2_000 * [0]}
    expected = [
        (name, rank, index, 2_000)
        for name in ranks
        for index, rank in enumerate(ranks[name])
    ]
    assert_rows_equal(with_group_index(df, ["name"], ["rank"]), expected)
