"""Tests that bucket-based connected components match the all-pairs result with far fewer comparisons."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from tallyweek.llm import linking
from tallyweek.operators.frames import create_small_df
from tests.llm.support import find_connected_components
from tests.support import assert_rows_equal


def make_shared_postings(spark, buckets: list[list[int]]):
    rows = [
        (bucket_id, node, node % 2)
        for bucket_id, bucket in enumerate(buckets)
        for node in bucket
    ]
    return linking.find_shared_postings(
        create_small_df(spark, rows, "bucket bigint, node bigint, traits bigint")
    )


def test_finds_all_components_when_pivots_match_few_nodes(spark, eager_salting):
    rng = random.Random(0)
    buckets = [rng.sample(range(300), size) for size in (1, 2, 3, 5, 8, 40, 90)]
    edges = {
        pair
        for bucket in buckets
        for pair in combinations(sorted(bucket), 2)
        if pair[1] - pair[0] in (2, 4)
    }
    components_df = linking.connected_groups(
        *make_shared_postings(spark, buckets),
        lambda left, right: left == right,
        lambda pairs: pairs.filter("other - node <= 4"),
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows_equal(
        components_df, [(node, min(component)) for node, component in expected.items()]
    )


def test_finds_all_components_when_pairs_are_split_from_larger_buckets(
    spark, eager_salting
):
    rng = random.Random(1)
    buckets = [rng.sample(range(300), size) for size in (1, 3, 5, *100 * [2])] + [
        [300, 300]
    ]
    edges = {
        pair
        for bucket in buckets
        for pair in combinations(set(bucket), 2)
        if sum(pair) % 2 == 0
    }
    rows = [
        (bucket_id, node, node % 2)
        for bucket_id, bucket in enumerate(buckets)
        for node in bucket
    ]
    postings_df = create_small_df(
        spark, rows, "bucket bigint, node bigint, traits bigint"
    )
    large_buckets_df, pairs_df, posting_count = linking.split_shared_postings(
        postings_df
    )
    assert (large_buckets_df.count(), pairs_df.count(), posting_count) == (8, 100, 210)
    components_df = linking.connected_groups(
        large_buckets_df,
        posting_count,
        F.equal_null,
        lambda pairs: pairs,
        couples=pairs_df,
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows_equal(
        components_df, [(node, min(component)) for node, component in expected.items()]
    )


def test_large_component_needs_one_comparison_per_node(spark):
    comparison_counts = []

    def verify(pairs):
        comparison_counts.append(pairs.count())
        return pairs

    components_df = linking.connected_groups(
        *make_shared_postings(spark, 3 * [range(2_000)]), lambda *_: F.lit(True), verify
    )
    assert_rows_equal(components_df, [(node, 0) for node in range(2_000)])
    assert sum(comparison_counts) == 1_999


def test_variants_matching_only_the_original_need_one_comparison_each(spark):
    """The original (node 0) is in every bucket, while each variant is in only a few."""
    rng, comparison_counts = random.Random(1), []
    buckets = [[0, *rng.sample(range(1, 1_000), 250)] for _ in range(20)]
    nodes = {node for bucket in buckets for node in bucket}

    def verify(pairs):
        comparison_counts.append(pairs.count())
        return pairs.filter("node = 0")

    components_df = linking.connected_groups(
        *make_shared_postings(spark, buckets), lambda *_: F.lit(True), verify
    )
    assert_rows_equal(components_df, [(node, 0) for node in nodes])
    assert sum(comparison_counts) == len(nodes) - 1


def track_joined_posting_counts(monkeypatch) -> list[int]:
    """Patch ``linking._unsettled`` to record how many postings are joined to their components on each call."""
    counts = []
    original_unsettled = linking._unsettled

    def count_postings(members, *args):
        counts.append(members.count())
        return original_unsettled(members, *args)

    monkeypatch.setattr(linking, "_unsettled", count_postings)
    return counts


def test_small_buckets_skip_extra_iterations_needed_by_large_bucket(spark, monkeypatch):
    """Only the large bucket and the first small one contain consecutive node IDs, which form a chain."""
    joined_counts = track_joined_posting_counts(monkeypatch)
    buckets = [
        range(300),
        [299, 300, 900],
        *(range(start, start + 6, 2) for start in range(1_000, 3_000, 10)),
    ]
    components_df = linking.connected_groups(
        *make_shared_postings(spark, buckets),
        lambda *_: F.lit(True),
        lambda pairs: pairs.filter("other - node = 1"),
    )
    assert_rows_equal(components_df, [(node, 0) for node in range(301)])
    assert joined_counts[0] == 903 and set(joined_counts[1:]) == {300}


def test_nodes_compatible_with_one_member_are_not_paired_with_the_rest(
    spark, monkeypatch
):
    """Traits are compatible if they sum to at least 2, so nodes with traits 0 only need to be paired with node 0."""
    joined_counts = track_joined_posting_counts(monkeypatch)
    predicate_calls = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def are_compatible(left, right):
        predicate_calls.add(1)
        return left + right >= 2

    rows = [(0, 0, 2), *((0, node, int(node < 1_000)) for node in range(1, 2_000))]
    postings = linking.find_shared_postings(
        create_small_df(spark, rows, "bucket bigint, node bigint, traits bigint")
    )
    components_df = linking.connected_groups(
        *postings,
        are_compatible,
        lambda pairs: pairs.filter("other <= 1000"),
        lambda traits: (traits == 1).cast("int"),
    )
    assert_rows_equal(components_df, [(node, 0) for node in range(1_001)])
    assert joined_counts == [2_000] and predicate_calls.value < 20 * len(rows)


def test_non_anchor_nodes_are_compared_only_with_anchors(spark):
    """The odd nodes are the anchors. Pairing all the even ones would take twenty billion comparisons."""
    buckets = [[*range(0, 400_000, 2), 1, 11], range(0, 400_000, 2)]
    components_df = linking.connected_groups(
        *make_shared_postings(spark, buckets),
        lambda left, right: left + right > 0,
        lambda pairs: pairs.filter("other - node <= 2"),
    )
    assert_rows_equal(
        components_df, [(0, 0), (1, 0), (2, 0), (10, 10), (11, 10), (12, 10)]
    )
