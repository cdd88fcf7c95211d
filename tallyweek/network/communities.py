"""Community detection by modularity optimisation, based on the Louvain method (Blondel et al., 2008).

At each level, nodes move to the neighbouring community with the highest modularity gain; the communities then
become the nodes of the next, much smaller level. A final refinement pass over individual users reassigns
those that an early merge placed in the wrong community.
"""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweek.network.graph import Graph, flatten_levels, build_memberships
from tallyweek.operators.frames import union_by_name
from tallyweek.operators.skew import estimate_hot_keys, skew_join
from tallyweek.runtime.scratch import materialize_step, release

# Minimum modularity gain that justifies another sweep, level or restart.
MIN_GAIN = 0.002

# Sweeps and restarts are randomised, so they count as stalled only after this many consecutive gains below MIN_GAIN.
MAX_STALLED_SWEEPS = 2

# Below this modularity the result is sensitive to a few early moves, so the search is restarted.
STRONG_MODULARITY = 0.3

# Nodes move in parallel, so only a subset may move per sweep or two neighbours would swap indefinitely.
_MOVING_PERCENT = 50


def find_communities(links: DataFrame, seed: int = 0) -> tuple[DataFrame, float]:
    """Return (user_id, community_id, community_size) for every linked user, and the resulting modularity.

    Links are treated as undirected, and the weights of duplicate links are summed.
    """
    graph = Graph.of(links)
    users, user_count = _groups_to_nodes(
        graph.edges.selectExpr("source AS group_id", "weight AS degree")
    )
    if not user_count:
        return build_memberships(users, user_count, "community"), 0.0
    total_weight, squared_degree_sum = users.selectExpr(
        "sum(degree)", "sum(double(degree) * degree)"
    ).first()

    best = _BestMovesTracker()
    for attempt in count():
        best.offer(
            *_run_louvain(graph, users, user_count, total_weight, f"{seed}, {attempt}")
        )
        modularity = best.gain - squared_degree_sum / total_weight**2
        if modularity >= STRONG_MODULARITY or best.has_stalled:
            return (
                build_memberships(
                    _current_assignment(best.moves), user_count, "community"
                ),
                modularity,
            )


class _BestMovesTracker:
    """Tracks the materialized ``_best_moves`` result with the highest gain and releases the others."""

    def __init__(self):
        self.moves = None
        self.gain = -math.inf
        self._misses = 0

    def offer(self, moves: DataFrame, gain: float) -> None:
        self._misses = 0 if gain >= self.gain + MIN_GAIN else self._misses + 1
        if gain > self.gain:
            moves, self.moves, self.gain = self.moves, moves, gain
        if moves is not None:
            release(moves)

    @property
    def has_stalled(self) -> bool:
        return self._misses >= MAX_STALLED_SWEEPS


def _run_louvain(
    full_graph: Graph, users: DataFrame, node_count: int, total_weight: int, seed: str
) -> tuple[DataFrame, float]:
    """Merge communities level by level until the gain is below ``MIN_GAIN``, then refine at the user level."""
    graph = full_graph
    nodes = users
    levels = []
    intermediates = []
    while True:
        moves, gain = _run_local_moving(
            graph, nodes, total_weight, f"{seed}, {len(levels)}"
        )
        levels.append((_current_assignment(moves), node_count))
        intermediates.append(moves)
        if gain < MIN_GAIN:
            break
        graph = graph.contract(_current_assignment(moves))
        nodes, node_count = _groups_to_nodes(_current_assignment(moves))
        intermediates += [graph.edges, nodes]
    users, _ = flatten_levels(levels)
    refined = _run_local_moving(
        full_graph, users, total_weight, f"{seed}, {len(levels)}"
    )
    release(users, *intermediates)
    return refined


def _groups_to_nodes(members: DataFrame) -> tuple[DataFrame, int]:
    """Aggregate each group into one node in a singleton community."""
    nodes = members.groupBy("group_id").agg(F.expr("sum(degree) AS degree"))
    return materialize_step(nodes.selectExpr("group_id AS node", "group_id", "degree"))[
        :2
    ]


def _current_assignment(moves: DataFrame) -> DataFrame:
    """Return the community assignment that ``_best_moves`` evaluated."""
    return moves.selectExpr("node", "own_id AS group_id", "degree")


def _run_local_moving(
    graph: Graph, nodes: DataFrame, total_weight: int, seed: str
) -> tuple[DataFrame, float]:
    """Run local-moving sweeps until the gain stalls, starting each from the best assignment so far.

    Returns that assignment's ``_best_moves`` and its modularity gain over singleton communities.
    """
    metrics = F.expr(
        f"array(sum(own_gain) / {total_weight}, 2 * sum(best.gain - own_gain) / {total_weight})"
    )
    best = _BestMovesTracker()
    for sweep in count():
        moves, _, (gain, potential_gain) = materialize_step(
            _best_moves(graph, nodes, total_weight), metrics
        )
        best.offer(moves, gain)
        if potential_gain < MIN_GAIN or best.has_stalled:
            return best.moves, best.gain
        is_moving = f"pmod(xxhash64({seed}, {sweep}, node), 100) < {_MOVING_PERCENT}"
        nodes = best.moves.selectExpr(
            "node", f"IF({is_moving}, best.group_id, own_id) AS group_id", "degree"
        )


def _best_moves(graph: Graph, nodes: DataFrame, total_weight: int) -> DataFrame:
    """Compute each node's gain in its current community and its ``best`` candidate (gain, stays, group_id)."""
    # Sum the edge weights from each node to each community. A zero-weight row keeps its current one a candidate.
    neighbours = graph.with_group(graph.edges, nodes, "target")
    community_weights = union_by_name(
        neighbours.selectExpr("source AS node", "target_group AS group_id", "weight"),
        nodes.selectExpr("node", "group_id", "0L AS weight"),
    )
    community_weights = community_weights.groupBy("node", "group_id").agg(
        F.expr("sum(weight) AS tie")
    )
    volumes = nodes.groupBy("group_id").agg(F.expr("sum(degree) AS volume"))
    hot_groups = estimate_hot_keys(
        nodes, ["group_id"], graph.edge_count, weight="degree"
    )
    candidates = skew_join(
        community_weights, volumes, ["group_id"], ["node"], hot=hot_groups
    )
    assignment = nodes.selectExpr("node", "degree", "group_id AS own_id")
    gains = skew_join(
        candidates, assignment, ["node"], ["group_id"], hot=graph.hubs
    ).selectExpr(
        "*",
        "group_id = own_id AS stays",
        f"tie - degree * double(volume - IF(stays, degree, 0)) / {total_weight} AS gain",
    )
    return gains.groupBy("node", "degree", "own_id").agg(
        F.expr("max(IF(stays, gain, NULL)) AS own_gain"),
        F.expr("max(struct(gain, stays, group_id)) AS best"),
    )
