"""The answer network and helpers shared by the graph algorithms."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweek.operators.facts import answers_with_question, filter_real_users
from tallyweek.operators.skew import HotKeys, estimate_hot_keys, skew_join
from tallyweek.runtime.scratch import materialize_step, release


def answer_links(posts: DataFrame) -> DataFrame:
    """Build (source, target, weight) edges from asker to answerer, weighted by answer count, excluding self-answers."""
    pairs = answers_with_question(
        filter_real_users(posts), "user_id AS source"
    ).withColumnRenamed("user_id", "target")
    return (
        pairs.filter("source <> target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


@dataclass(frozen=True)
class Graph:
    """A materialized undirected graph without self-loops. ``edges`` has (source, target, weight) in both directions."""

    edges: DataFrame
    edge_count: int
    hubs: HotKeys

    @classmethod
    def of(cls, links: DataFrame) -> "Graph":
        """Build an undirected graph from ``links``, summing the weights of parallel edges."""
        bidirectional = links.filter("source <> target").selectExpr(
            "stack(2, source, target, target, source) AS (source, target)", "weight"
        )
        edges, edge_count, _ = materialize_step(
            bidirectional.groupBy("source", "target").agg(
                F.expr("sum(weight) AS weight")
            )
        )
        return cls(edges, edge_count, estimate_hot_keys(edges, ["source"], edge_count))

    def with_group(
        self, edges: DataFrame, groups: DataFrame, endpoint: str
    ) -> DataFrame:
        """Add ``<endpoint>_group`` to a subset of this graph's edges from a (node, group_id) lookup table."""
        lookup = groups.selectExpr(
            f"node AS {endpoint}", f"group_id AS {endpoint}_group"
        )
        return skew_join(
            edges, lookup, [endpoint], spread_by=["source", "target"], hot=self.hubs
        )

    def contract(self, groups: DataFrame) -> "Graph":
        """Contract each group into a single node, dropping intra-group edges."""
        canonical_edges = self.edges.filter("source < target")
        labelled_edges = self.with_group(
            self.with_group(canonical_edges, groups, "source"), groups, "target"
        )
        return Graph.of(
            labelled_edges.selectExpr(
                "source_group AS source", "target_group AS target", "weight"
            )
        )


def flatten_levels(levels: list[tuple[DataFrame, int]]) -> tuple[DataFrame, int]:
    """Map each first-level node to its final group_id, returning the materialized result and its row count.

    Each level is a DataFrame with node and group_id, paired with its row count; its groups are the next level's
    nodes. Levels are joined starting from the last and smallest, so the full user table is joined only once.
    The input levels are released afterwards.
    """
    groups, _ = levels[-1]
    for finer, node_count in reversed(levels[:-1]):
        coarser = groups.selectExpr("node AS group_id", "group_id AS final_id")
        joined = skew_join(
            finer,
            coarser,
            ["group_id"],
            ["node"],
            "left",
            estimate_hot_keys(finer, ["group_id"], node_count),
        )
        groups = joined.withColumn(
            "group_id", F.expr("coalesce(final_id, group_id)")
        ).drop("final_id")
    flattened, node_count, _ = materialize_step(groups)
    release(*(level for level, _ in levels))
    return flattened, node_count


def build_memberships(groups: DataFrame, user_count: int, prefix: str) -> DataFrame:
    """Return (user_id, <prefix>_id, <prefix>_size), using each group's smallest user_id as its id."""
    summaries = groups.groupBy("group_id").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    members = skew_join(
        groups,
        summaries,
        ["group_id"],
        ["node"],
        hot=estimate_hot_keys(groups, ["group_id"], user_count),
    )
    return members.selectExpr(
        "node AS user_id", f"first AS {prefix}_id", f"size AS {prefix}_size"
    )
