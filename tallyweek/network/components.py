"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweek.network.graph import Graph, flatten_levels, build_memberships
from tallyweek.runtime.scratch import materialize_step, release

# Contraction steps per hash order. Reusing an order lets a hub's group merge with all its neighbours.
_STEPS_PER_ORDER = 4


def connected_components(links: DataFrame) -> DataFrame:
    """Return (user_id, component_id, component_size) for every linked user.

    Each step assigns every node to the node with the smallest hash among itself and its neighbours, then
    contracts the graph. Each new hash order shrinks the graph by a constant factor, so the number of steps is
    logarithmic even for a long chain of users. The result does not depend on the hashes.
    """
    graph, levels = Graph.of(links), []
    while graph.edge_count or not levels:
        groups, node_count, _ = materialize_step(
            _min_hash_neighbours(graph, order=len(levels) // _STEPS_PER_ORDER)
        )
        levels.append((groups, node_count))
        previous_graph = graph
        graph = graph.contract(groups)
        release(previous_graph.edges)
    return build_memberships(*flatten_levels(levels), "component")


def _min_hash_neighbours(graph: Graph, order: int) -> DataFrame:
    node_key, neighbour_key = (
        f"struct(xxhash64({order}, {column}) AS lot, {column} AS id)"
        for column in ("source", "target")
    )
    group_id = F.expr(f"min(least({node_key}, {neighbour_key})).id AS group_id")
    return graph.edges.groupBy(F.expr("source AS node")).agg(group_id)
