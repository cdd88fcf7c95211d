"""Connected components of similar items, using shared buckets without comparing all pairs in each bucket.

A bucket with a million near-duplicates has half a trillion pairs, but a million edges are enough to connect it. Each
item is therefore first compared with the most representative members of its buckets (pivots). Members outside a
bucket's largest group (outsiders) are then compared with a growing sample of the bucket until they are merged. Only
pairs still in different groups can change the result, and a final pass checks all of them, so the result is exact.

Small buckets have few pairs and skip the sampling rounds. In large buckets, members with equal traits form a trait
class. Classes are matched first, so pairs ruled out by their traits are never generated. In the worst case, a member
with compatible traits that narrowly fails verification against the rest of its bucket is compared with all of them.
"""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweek.functions.values import total
from tallyweek.network.components import connected_components
from tallyweek.operators.frames import create_small_df, union_by_name
from tallyweek.operators.screen import screened
from tallyweek.operators.skew import estimate_hot_keys, skew_join
from tallyweek.runtime.scratch import (
    materialize,
    materialize_counted,
    materialize_step,
    materialize_with_metric,
    release,
)

# Maximum number of members in a small bucket.
_SMALL_BUCKET_SIZE = 16

# Check all remaining candidate pairs in one pass once there are at most this many per outsider posting.
_PAIRS_PER_POSTING = 16

# Until then, the sample of members compared with each outsider grows by this factor per round.
_GROWTH_FACTOR = 4

_BUCKET_TRAITS_KEY = ["bucket", "traits"]
_PARTNER_COLUMNS = ("node", "group_id", "traits", "merit")
_ORDERED_PAIR_EXPRS = (
    "least(node, partner.node) AS node",
    "greatest(node, partner.node) AS other",
)


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return (node, group_id) for each endpoint of the (node, other) links. group_id is the group's smallest node."""
    edges = links.selectExpr("node AS source", "other AS target", "1 AS weight")
    return connected_components(edges).toDF("node", "group_id", "size").drop("size")


def assign_component_ids(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Add group_id and component_id (the group's smallest first_id) to (node, first_id, ...) rows."""
    grouped = nodes.join(groups, "node", "left").withColumn(
        "group_id", F.coalesce("group_id", "node")
    )
    grouped, count = materialize_counted(grouped)
    component_ids = grouped.groupBy("group_id").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_join(
        grouped,
        component_ids,
        ["group_id"],
        ["node"],
        hot=estimate_hot_keys(grouped, ["group_id"], count),
    )


def find_shared_postings(
    postings: DataFrame, *aggregates: Column
) -> tuple[DataFrame, int]:
    """Return the (bucket, node, ...) postings that share a bucket, and their count.

    The result is materialized and includes each bucket's ``size`` and ``aggregates``.
    """
    shared_buckets = (
        postings.groupBy("bucket")
        .agg(F.count("*").alias("size"), *aggregates)
        .filter("size > 1")
    )
    shared_buckets, (bucket_count, count) = materialize_with_metric(
        shared_buckets, F.struct(F.count("*"), total("size"))
    )
    members = _join_bucket_members(postings, shared_buckets, bucket_count, count)
    release(shared_buckets)
    return members, count


def split_shared_postings(postings: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Like ``find_shared_postings``, but return buckets of size two in a separate DataFrame.

    Each becomes one (node, other, traits, other_traits) row, computed by the same aggregation as the bucket sizes, so
    its postings need no join. Traits must be numeric scalars.
    """
    endpoint_exprs = ("min(node) AS node", "max(node) AS other")
    trait_exprs = (
        "min_by(traits, node) AS traits",
        "max_by(traits, node) AS other_traits",
    )
    shared_buckets = (
        postings.groupBy("bucket")
        .agg(*map(F.expr, ("count(1) AS size", *endpoint_exprs, *trait_exprs)))
        .filter("size > 1")
    )
    shared_buckets, (multi_pair_bucket_count, count) = materialize_with_metric(
        shared_buckets, F.struct(F.expr("count_if(size > 2)"), total("size"))
    )
    multi_pair_postings = _join_bucket_members(
        postings,
        shared_buckets.filter("size > 2").select("bucket", "size"),
        multi_pair_bucket_count,
        count,
    )
    size_two_pairs = materialize(
        shared_buckets.filter("size = 2 AND node < other").drop("bucket", "size")
    )
    release(shared_buckets)
    return multi_pair_postings, size_two_pairs, count


def _join_bucket_members(
    postings: DataFrame, buckets: DataFrame, bucket_count: int, max_members: int
) -> DataFrame:
    hot_keys = estimate_hot_keys(buckets, ["bucket"], max_members, weight="size")
    prefiltered = screened(postings, buckets, "bucket", bucket_count)
    return materialize(
        skew_join(prefiltered, buckets, ["bucket"], ["node"], hot=hot_keys)
    )


def connected_groups(
    postings: DataFrame,
    posting_count: int,
    may_link: Callable[[Column, Column], Column],
    verify: Callable[[DataFrame], DataFrame],
    typicality: Callable[[Column], Column] | None = None,
    couples: DataFrame | None = None,
) -> DataFrame:
    """Return (node, group_id) for every node that is linked to another.

    ``postings`` holds (bucket, node, traits) rows from ``find_shared_postings``. Two nodes are linked if ``may_link``
    accepts their traits in a shared bucket and they pass ``verify``, which filters (node, other) pairs. ``may_link``
    must also accept at least one of the two paired with itself. Such a member is an anchor, and buckets without one
    need no comparisons. When using ``split_shared_postings``, pass its size-two bucket pairs as ``couples``.

    The initial pivots are the members with the highest ``typicality``, since variants are more similar to their
    original than to each other. By default, a node's score is the total size of its buckets.
    """
    groups, checked_pairs = (
        create_small_df(postings.sparkSession, [], "node bigint, group_id bigint"),
        [],
    )

    def verify_and_merge(pairs: DataFrame) -> DataFrame:
        pairs, count = materialize_counted(_exclude_checked_pairs(pairs, checked_pairs))
        checked_pairs.append(pairs)
        return (
            _merge_linked_groups(groups, verify(pairs), posting_count)
            if count
            else groups
        )

    def generate_outsider_candidates(fraction: float = 1.0) -> DataFrame:
        """Pair outsiders with a sample of members, using the same sampling ``fraction`` for every bucket."""
        sampled = members.filter(
            F.pmod(F.xxhash64("node"), F.lit(1 << 32)) < fraction * (1 << 32)
        )
        matches, count = materialize_with_metric(
            _match_outsider_traits(sampled, members, pair_count, may_link),
            total("pairs"),
        )
        to_release.append(matches)
        return _pair_with_outsiders(sampled, members, matches, count)

    pivot_score = (
        typicality(F.col("traits"))
        if typicality
        else F.sum("size").over(Window.partitionBy("node"))
    )
    multi_pair_postings = postings.filter("size > 2").selectExpr(
        "*", "node AS group_id", "false AS is_outsider"
    )
    multi_pair_postings, multi_pair_posting_count = materialize_counted(
        multi_pair_postings.withColumn("merit", pivot_score)
    )
    groups = verify_and_merge(
        _select_best_pivot_pairs(
            _open(_with_pivots(multi_pair_postings, multi_pair_posting_count), may_link)
        ).selectExpr(*_ORDERED_PAIR_EXPRS)
    )
    (
        unresolved,
        member_count,
        outsider_count,
        pair_count,
        small_bucket_outsider_count,
    ) = _unsettled(multi_pair_postings, multi_pair_posting_count, groups, may_link)
    release(multi_pair_postings)

    members, to_release = unresolved.filter("is_large"), [unresolved]
    for iteration in itertools.count():
        previous_groups = groups
        sample_size = _GROWTH_FACTOR**iteration
        total_outsiders = outsider_count + small_bucket_outsider_count
        if pair_count <= max(_PAIRS_PER_POSTING, 2 * sample_size) * total_outsiders:
            break
        if iteration:
            candidates = generate_outsider_candidates(
                sample_size * total_outsiders / pair_count
            )
        else:
            candidates = _open(_with_pivots(members, member_count), may_link)
        groups = verify_and_merge(candidates.selectExpr(*_ORDERED_PAIR_EXPRS))
        if groups is not previous_groups:
            previous_members = members
            members, member_count, outsider_count, pair_count, _ = _unsettled(
                previous_members, member_count, groups, may_link
            )
            release(previous_members)

    small_bucket_pairs = (
        _size_two_bucket_pairs(postings) if couples is None else couples
    ).filter(may_link(F.col("traits"), F.col("other_traits")))
    small_bucket_pairs = small_bucket_pairs.select("node", "other").union(
        _cross_group_pairs(unresolved.filter("NOT is_large"), may_link)
    )
    small_bucket_pairs, small_bucket_pair_count = materialize_counted(
        small_bucket_pairs.distinct()
    )
    remaining_pairs = _exclude_connected_pairs(
        small_bucket_pairs, groups, small_bucket_pair_count
    )
    groups = verify_and_merge(
        remaining_pairs.union(
            generate_outsider_candidates().selectExpr(*_ORDERED_PAIR_EXPRS)
        )
        if member_count
        else remaining_pairs
    )
    release(members, small_bucket_pairs, *to_release, *checked_pairs)
    return groups


def with_both_ends(
    pairs: DataFrame, nodes: DataFrame, columns: Sequence[str], weight: int = 1
) -> DataFrame:
    """Join ``columns`` from ``nodes`` onto both endpoints of each pair, as <name> for node and other_<name> for other.

    Pivots appear in many pairs and skew the join, so they are salted, with each pair counting as ``weight`` rows.
    """
    pairs, count = materialize_counted(pairs)
    joined = pairs
    for endpoint, opposite, prefix in (
        ("node", "other", ""),
        ("other", "node", "other_"),
    ):
        attributes = nodes.selectExpr(
            f"node AS {endpoint}", *(f"{name} AS {prefix}{name}" for name in columns)
        )
        hot_keys = estimate_hot_keys(
            pairs, [endpoint], count * weight, str(weight) if weight > 1 else None
        )
        joined = skew_join(
            joined,
            screened(attributes, pairs, endpoint, count),
            [endpoint],
            [opposite],
            hot=hot_keys,
        )
    return joined


def _with_pivots(members: DataFrame, count: int) -> DataFrame:
    """Pair each member with its bucket's pivot, the highest-ranked non-outsider.

    All buckets use the same ranking, so they tend to select the same pivots.
    """
    rank = F.struct("merit", F.xxhash64("node"))
    top_member = F.struct(
        *(F.max_by(name, rank).alias(name) for name in _PARTNER_COLUMNS)
    )
    pivots = (
        members.filter("NOT is_outsider")
        .groupBy("bucket")
        .agg(top_member.alias("partner"))
    )
    return skew_join(
        members,
        pivots,
        ["bucket"],
        ["node"],
        hot=estimate_hot_keys(members, ["bucket"], count),
    )


def _match_outsider_traits(
    sampled: DataFrame,
    members: DataFrame,
    max_pairs: int,
    may_link: Callable[[Column, Column], Column],
) -> DataFrame:
    """Match trait classes in ``sampled`` to compatible outsider classes and count the pairs for each match."""
    sampled_classes = sampled.groupBy(*_BUCKET_TRAITS_KEY).agg(
        F.count("*").alias("size")
    )
    outsider_classes = (
        members.filter("is_outsider")
        .groupBy(*_BUCKET_TRAITS_KEY)
        .count()
        .toDF("bucket", "outsider_traits", "outsiders")
    )
    hot_keys = estimate_hot_keys(sampled, ["bucket"], max_pairs, weight="partners")
    matches = skew_join(
        sampled_classes,
        outsider_classes,
        ["bucket"],
        ["traits"],
        hot=hot_keys,
        expands=True,
    )
    matches = matches.filter(may_link(F.col("traits"), F.col("outsider_traits")))
    return matches.selectExpr(
        *_BUCKET_TRAITS_KEY, "outsider_traits", "outsiders", "size * outsiders AS pairs"
    )


def _pair_with_outsiders(
    sampled: DataFrame, members: DataFrame, matches: DataFrame, pair_count: int
) -> DataFrame:
    """Pair ``sampled`` members with matching outsiders from other groups. Trait classes are salted by pair count."""
    join_keys = ["bucket", "outsider_traits"]
    outsiders = (
        members.filter("is_outsider")
        .select(*_BUCKET_TRAITS_KEY, F.struct(*_PARTNER_COLUMNS))
        .toDF(*join_keys, "partner")
    )
    hot_keys = estimate_hot_keys(matches, join_keys, pair_count, weight="outsiders")
    matched_outsiders = skew_join(
        outsiders,
        matches.select(*join_keys, "traits"),
        join_keys,
        ["partner"],
        hot=hot_keys,
        expands=True,
    )
    hot_keys = estimate_hot_keys(
        matches, _BUCKET_TRAITS_KEY, pair_count, weight="pairs"
    )
    candidates = skew_join(
        sampled,
        matched_outsiders,
        _BUCKET_TRAITS_KEY,
        ["node"],
        hot=hot_keys,
        expands=True,
    )
    return candidates.filter(
        "group_id <> partner.group_id AND (NOT is_outsider OR node < partner.node)"
    )


def _cross_group_pairs(
    members: DataFrame, may_link: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return all candidate pairs in small buckets whose nodes are in different groups."""
    outsiders = members.filter("is_outsider").select(
        "bucket", F.struct(*_PARTNER_COLUMNS).alias("partner")
    )
    candidates = members.join(outsiders, "bucket").filter(
        "NOT is_outsider OR node < partner.node"
    )
    return _open(candidates, may_link).selectExpr(*_ORDERED_PAIR_EXPRS)


def _open(
    candidates: DataFrame, may_link: Callable[[Column, Column], Column]
) -> DataFrame:
    return candidates.filter("group_id <> partner.group_id").filter(
        may_link(F.col("traits"), F.col("partner.traits"))
    )


def _select_best_pivot_pairs(candidates: DataFrame) -> DataFrame:
    """Keep each node's highest-scoring pivot and its largest bucket's pivot, as one link is enough to join a group."""
    orderings = (("partner.merit", "size"), ("size", "partner.merit"))
    partners = F.array(
        *(
            F.max_by("partner.node", F.struct(*ordering, "partner.node"))
            for ordering in orderings
        )
    )
    best_pivots = candidates.groupBy("node").agg(
        F.array_distinct(partners).alias("pivots")
    )
    return best_pivots.selectExpr("node", "explode(pivots) AS pivot").selectExpr(
        "node", "struct(pivot AS node) AS partner"
    )


def _size_two_bucket_pairs(postings: DataFrame) -> DataFrame:
    """Return the pairs from buckets of size two, which are common and need no pivot."""
    members = postings.filter("size = 2").select("bucket", "node", "traits")
    return members.join(
        members.toDF("bucket", "other", "other_traits"), "bucket"
    ).filter("node < other")


def _exclude_checked_pairs(
    pairs: DataFrame, checked_pairs: Sequence[DataFrame]
) -> DataFrame:
    flagged = union_by_name(
        pairs.selectExpr("*", "true AS is_new"),
        *(df.selectExpr("*", "false AS is_new") for df in checked_pairs),
    )
    return (
        flagged.groupBy("node", "other")
        .agg(F.bool_and("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _exclude_connected_pairs(
    pairs: DataFrame, groups: DataFrame, count: int
) -> DataFrame:
    labeled = pairs.selectExpr(
        "node", "other", "node AS own_group", "other AS other_group"
    )
    labeled = _replace_nodes_with_groups(
        _replace_nodes_with_groups(labeled, "own_group", groups, count),
        "other_group",
        groups,
        count,
    )
    return labeled.filter("own_group <> other_group").select("node", "other")


def _merge_linked_groups(
    groups: DataFrame, links: DataFrame, max_nodes: int
) -> DataFrame:
    """Merge the groups connected by new ``links``, running connected components only on the affected groups."""
    edges, count = materialize_counted(links.select("node", "other"))
    if not count:
        return groups
    group_edges = _replace_nodes_with_groups(
        _replace_nodes_with_groups(edges, "node", groups, count), "other", groups, count
    )
    components, _, _ = materialize_step(find_connected_components(group_edges))
    merged, _, _ = materialize_step(
        _replace_nodes_with_groups(groups, "group_id", components, max_nodes)
        .union(components)
        .distinct()
    )
    release(edges, components, groups)
    return merged


def _replace_nodes_with_groups(
    rows: DataFrame, column: str, groups: DataFrame, max_rows: int
) -> DataFrame:
    """Replace each node in ``column`` with its group ID, leaving ungrouped nodes unchanged."""
    hot_keys = estimate_hot_keys(rows, [column], max_rows)
    joined = skew_join(
        rows, groups.toDF(column, "new_name"), [column], rows.columns, "left", hot_keys
    )
    return joined.withColumn(column, F.coalesce("new_name", column)).select(
        *rows.columns
    )


def _unsettled(
    members: DataFrame,
    count: int,
    groups: DataFrame,
    may_link: Callable[[Column, Column], Column],
) -> tuple[DataFrame, int, int, int, int]:
    """Return the members of buckets that can still merge groups, followed by four counts.

    An outsider is a member that is not in its bucket's largest group. The first three counts cover large buckets:
    members, outsiders and an upper bound on remaining candidate pairs. The fourth counts outsiders in small buckets.
    """
    grouped = members.select("bucket", "node", "traits", "merit").join(
        groups, "node", "left"
    )
    traits = F.col("traits")
    grouped = grouped.withColumns(
        {
            "group_id": F.coalesce("group_id", "node"),
            "is_anchor": may_link(traits, traits),
        }
    )
    group_stats = grouped.groupBy("bucket", "group_id").agg(
        F.expr("count(1) AS size"), F.expr("count_if(is_anchor) AS anchors")
    )
    bucket_stats = group_stats.groupBy("bucket").agg(
        F.expr("max(struct(size, group_id, anchors)) AS largest"),
        F.expr("sum(size) AS size"),
        F.expr("sum(anchors) AS anchors"),
    )
    buckets = bucket_stats.filter("anchors > 0 AND size > largest.size")
    unresolved = skew_join(
        grouped,
        buckets,
        ["bucket"],
        ["node"],
        hot=estimate_hot_keys(members, ["bucket"], count),
    ).selectExpr(
        "bucket",
        *_PARTNER_COLUMNS,
        "group_id <> largest.group_id AS is_outsider",
        "IF(is_anchor, size - largest.size, anchors - largest.anchors) AS partners",
        f"size > {_SMALL_BUCKET_SIZE} AS is_large",
    )
    large_bucket_metrics = "count_if(is_large), count_if(is_large AND is_outsider), sum(IF(is_large, double(partners), 0))"
    metrics = F.expr(
        f"struct({large_bucket_metrics}, count_if(is_outsider AND NOT is_large))"
    )
    materialized, (
        member_count,
        outsider_count,
        pair_count,
        small_bucket_outsider_count,
    ) = materialize_with_metric(unresolved, metrics)
    return (
        materialized,
        member_count,
        outsider_count,
        int(pair_count or 0),
        small_bucket_outsider_count,
    )
