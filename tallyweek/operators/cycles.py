"""Find the edges of a directed graph that lie on a cycle, by trimming and colouring.

Nodes on the same cycle have the same ancestors and descendants, so an edge whose endpoints differ in their
minimum-hash ancestor or descendant cannot be on a cycle. Once all such edges are removed, every remaining
component is strongly connected, so all its edges lie on cycles. The result does not depend on the hashes.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweek.operators.skew import estimate_hot_keys, skew_join
from tallyweek.runtime.scratch import materialize_step, release

_EDGE_COLUMNS = ["source", "target"]
_BIDIRECTIONAL_EDGES_EXPR = "stack(2, source, target, true, target, source, false) AS (node, neighbour, forward)"


def find_cycle_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct (source, target) edges that lie on a cycle, excluding self-loops."""
    edges, edge_count, _ = materialize_step(edges.filter("source <> target").distinct())
    for seed in itertools.count():
        previous_count = None
        while edge_count and edge_count != previous_count:
            previous_count, (edges, edge_count) = edge_count, _filter_same_colour_edges(
                edges, edge_count, _nodes_with_in_and_out_edges(edges)
            )
        if edge_count:
            previous_count, (edges, edge_count) = edge_count, _filter_same_colour_edges(
                edges, edge_count, _propagate_colours(edges, edge_count, seed)
            )
        if edge_count in (0, previous_count):
            return edges


def _nodes_with_in_and_out_edges(edges: DataFrame) -> DataFrame:
    """Return (node, colour) for nodes with both incoming and outgoing edges, all with the same colour."""
    by_node = edges.selectExpr(_BIDIRECTIONAL_EDGES_EXPR).groupBy("node")
    return by_node.agg(F.expr("min(forward) <> max(forward) AS colour")).filter(
        "colour"
    )


def _propagate_colours(edges: DataFrame, edge_count: int, seed: int) -> DataFrame:
    """Return (node, colour), where colour is the node's minimum-hash ancestor and descendant, itself included."""
    adjacency = edges.selectExpr(_BIDIRECTIONAL_EDGES_EXPR)
    hot_keys = estimate_hot_keys(adjacency, ["node", "forward"], 2 * edge_count)
    labels = adjacency.selectExpr(
        "node", "forward", f"struct(xxhash64({seed}, node), node) AS first"
    ).distinct()
    changed_count = edge_count
    while changed_count:
        messages = skew_join(
            adjacency, labels, ["node", "forward"], ["neighbour"], hot=hot_keys
        )
        current = labels.selectExpr("node", "forward", "first", "first AS before")
        updated = current.union(
            messages.selectExpr("neighbour", "forward", "first", "NULL")
        ).groupBy("node", "forward")
        updated = updated.agg(
            F.min("first").alias("first"), F.min("before").alias("before")
        )
        previous_labels = labels
        labels, _, changed_count = materialize_step(
            updated, F.expr("count_if(first < before)")
        )
        release(previous_labels)
    colour_expr = "array(min(first) FILTER (WHERE forward), min(first) FILTER (WHERE NOT forward)) AS colour"
    return labels.groupBy("node").agg(F.expr(colour_expr))


def _filter_same_colour_edges(
    edges: DataFrame, edge_count: int, colours: DataFrame
) -> tuple[DataFrame, int]:
    """Keep edges whose endpoints both have the same colour, returning the materialized result and its row count."""
    joined = edges
    for endpoint in _EDGE_COLUMNS:
        joined = skew_join(
            joined,
            colours.toDF(endpoint, f"{endpoint}_colour"),
            [endpoint],
            _EDGE_COLUMNS,
            hot=estimate_hot_keys(edges, [endpoint], edge_count),
        )
    filtered, edge_count, _ = materialize_step(
        joined.filter("source_colour = target_colour").select(*_EDGE_COLUMNS)
    )
    release(edges)
    return filtered, edge_count
