"""Tests that packed keys find every posting in a shared bucket without shuffling one row per posting."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyweek.llm import line_dedup, repeats
from tallyweek.operators.frames import create_small_df
from tests.support import collect_rows, count_shuffled_rows


def postings_of(nodes):
    return nodes.withColumn("bucket", F.explode("buckets")).drop("buckets")


def test_finds_shared_postings_within_level_gap_with_few_false_positives(
    spark, monkeypatch
):
    rng = random.Random(0)
    shuffled_row_counts = []
    original_materialize_counted = repeats.materialize_counted

    def record_shuffled_rows(df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return original_materialize_counted(df)

    monkeypatch.setattr(repeats, "materialize_counted", record_shuffled_rows)
    monkeypatch.setattr(repeats, "KEYS_PER_SHARD", 10_000)
    hashes = [rng.randrange(-(2**63), 2**63) for _ in range(200_000)]
    rows = [
        (node, rng.randrange(40), [-(2**63), 2**63 - 1, *rng.sample(hashes, 48)])
        for node in range(1_000)
    ]
    levels_by_bucket = defaultdict(list)
    for _, level, buckets in rows:
        for bucket in buckets:
            levels_by_bucket[bucket].append(level)
    expected = {
        (node, bucket)
        for node, level, buckets in rows
        for bucket in buckets
        if sum(
            abs(level - other_level) <= 4 for other_level in levels_by_bucket[bucket]
        )
        > 1
    }
    nodes_df = create_small_df(
        spark, rows, "node bigint, level bigint, buckets array<bigint>"
    )
    actual = {
        tuple(row)
        for row in collect_rows(repeats.likely_shared(nodes_df, postings_of, 50_000, 4))
    }
    assert expected <= actual and len(actual - expected) < 1_000
    assert sum(shuffled_row_counts) < 5_000


def four_in_a_row(nodes):
    return nodes.withColumns(
        {f"bucket_{i}": F.col("buckets")[i] for i in range(4)}
    ).drop("buckets")


def test_searches_all_bucket_columns_across_shard_and_run_boundaries(
    spark, monkeypatch
):
    """Nodes n and n + 500 are four levels apart and share their second bucket. Those keys cluster at a shard boundary."""
    monkeypatch.setattr(repeats, "KEYS_PER_SHARD", 2_001)
    monkeypatch.setattr(repeats, "_RUN", 3)
    rng = random.Random(1)

    def generate_buckets(node: int) -> list[int]:
        shared_bucket = ((node % 500 - 250) * 10 - 2) * 2**40 % 2**64 - 2**63
        return [
            rng.randrange(2**62),
            shared_bucket,
            rng.randrange(2**62),
            rng.randrange(2**62),
        ]

    rows = [(node, 4 * (node // 500), generate_buckets(node)) for node in range(1_000)]
    nodes_df = create_small_df(
        spark, rows, "node bigint, level bigint, buckets array<bigint>"
    )
    actual = {
        (row.node, row.bucket)
        for row in collect_rows(
            repeats.likely_shared(nodes_df, four_in_a_row, 4_000, 4)
        )
    }
    expected = {(node, buckets[1]) for node, _, buckets in rows}
    assert expected <= actual and len(actual - expected) < 100


def test_skewed_bucket_keeps_all_postings_without_exceeding_shard_size(
    spark, monkeypatch
):
    shard_sizes = []
    original_with_neighbours = repeats._with_neighbours

    def record_shard_sizes(shards, gap):
        shard_sizes.extend(len(row["keys"]) for row in shards.collect())
        return original_with_neighbours(shards, gap)

    monkeypatch.setattr(repeats, "_with_neighbours", record_shard_sizes)
    monkeypatch.setattr(repeats, "KEYS_PER_SHARD", 10_000)
    nodes_df = spark.range(30_000).selectExpr(
        "id AS node", "0L AS level", "array(1L, -1L, xxhash64(id), 2L) AS buckets"
    )
    assert (
        repeats.likely_shared(nodes_df, four_in_a_row, 120_000, 4)
        .filter("bucket IN (-1, 1, 2)")
        .count()
        == 90_000
    )
    assert max(shard_sizes) <= 10_000


@pytest.mark.parametrize("min_similarity", [1e-9, 0.5, 0.8, 0.9, 0.9000004, 0.999, 1])
def test_shortest_similar_line_is_within_level_gap(spark, min_similarity):
    min_length = F.expr(
        f"greatest(id - floor(id * (1 - CAST({min_similarity} AS decimal(7, 6)))), 1)"
    )
    longer_level, shorter_level = (
        line_dedup._length_level(length, min_similarity)
        for length in (F.col("id"), min_length)
    )
    assert (
        spark.range(1, 3_000_000)
        .filter(longer_level - shorter_level > line_dedup._LEVEL_GAP)
        .isEmpty()
    )
