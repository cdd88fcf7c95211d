"""Embedding deduplication with Euclidean p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

For unit vectors, cosine similarity maps directly to Euclidean distance. Each hash table buckets vectors by randomly
offset, quantized Gaussian projections. Candidate pairs that share a bucket are verified by exact cosine similarity.

Counting each vector's links requires all pairs in a bucket. These pairs are only evaluated within matrix products:
each bucket is split into bounded-size tiles, and a tile emits one row per vector with a count and one spanning edge.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweek.llm.linking import find_connected_components, assign_component_ids
from tallyweek.llm.rows import pack_rows, unpack_rows
from tallyweek.operators.skew import estimate_hot_keys, skew_join
from tallyweek.runtime.scratch import materialize, materialize_counted

# Average number of vectors per tile side. Bounds memory usage without affecting results.
VECTORS_PER_TILE = 512

# 128-bit hash key identifying a (label, vector) pair.
_VECTOR_KEY = ["vector_hash", "vector_check"]

# Bucket width as a multiple of the Euclidean distance at the similarity threshold.
_BUCKET_WIDTH_RATIO = 5.0

# Expected number of collisions with unrelated vectors, per vector and table. Vectors that collide by chance tend to
# be slightly similar, so they are not modeled as orthogonal.
_TARGET_RANDOM_COLLISIONS = 0.2
_RANDOM_PAIR_COSINE = 0.25


@dataclass(frozen=True)
class StableHashes:
    """LSH family with ``tables`` keys per vector, each from ``projections`` projections of bucket width ``step``."""

    tables: int
    projections: int
    step: float
    seed: int

    @classmethod
    def for_recall(
        cls,
        threshold: float,
        recall: float,
        vector_count: int,
        projections: int | None = None,
        seed: int = 0,
    ) -> "StableHashes":
        """Configure enough tables for a pair exactly at the threshold to collide with probability ``recall``.

        By default, each table uses enough projections that most of ``vector_count`` unrelated vectors do not collide.
        """
        bucket_width = _BUCKET_WIDTH_RATIO * math.sqrt(max(2 - 2 * threshold, 1e-12))
        if projections is None:
            random_collision_prob = _collision_probability(
                bucket_width / math.sqrt(2 - 2 * _RANDOM_PAIR_COSINE)
            )
            projections = math.ceil(
                math.log(
                    _TARGET_RANDOM_COLLISIONS / max(vector_count, 1),
                    random_collision_prob,
                )
            )
        tables = math.ceil(
            math.log1p(-recall)
            / math.log1p(-(_collision_probability(_BUCKET_WIDTH_RATIO) ** projections))
        )
        return cls(tables, projections, bucket_width, seed)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        rng = np.random.RandomState(self.seed)
        count = self.tables * self.projections
        directions = rng.standard_normal((vectors.shape[1], count))
        offsets = rng.uniform(size=count)
        quantized = np.floor(
            _l2_normalize(vectors) @ directions / self.step + offsets
        ).astype(np.int64)
        return quantized.reshape(len(vectors), self.tables, -1) @ rng.randint(
            2**62, size=self.projections
        )


def _collision_probability(ratio: float) -> float:
    """Return the per-projection collision probability when the bucket width is ``ratio`` times the pair's distance."""
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -(ratio**2) / 2
    )


def dedup_embeddings(
    df: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    recall: float = 0.98,
    projections: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Flag near-duplicates by adding n_links, component_id and kept to every (vec_id, embedding) row.

    Vectors with the same dimension and ``within`` value are linked if they share a bucket and their double-precision
    cosine similarity is at least ``threshold``. Pairs below the threshold are never linked. Pairs exactly at it are
    found with probability ``recall``, closer pairs with higher probability, and identical vectors always. By default,
    ``projections`` is derived from the largest group of comparable vectors, so random collisions grow only with the
    number of tables. n_links is the number of other rows directly linked, component_id is the minimum vec_id in the
    connected component, and kept is true if that is the row's own vec_id. Existing columns with these names are
    overwritten. Empty input produces empty output.

    A row has no links and is kept if its vec_id, ``within`` value or vector is null, or if the vector is empty, all
    zeros or contains a null or non-finite element. Rows with a duplicate vec_id are treated as separate vectors.
    """
    label = F.lit(0) if within is None else F.col(within)
    max_group_size = (
        df.filter(label.isNotNull())
        .groupBy(F.hash(label))
        .count()
        .select(F.max("count"))
        .first()[0]
    )
    lsh = StableHashes.for_recall(
        threshold, recall, max_group_size or 0, projections, seed
    )
    is_valid = F.coalesce(
        F.col("vec_id").isNotNull()
        & label.isNotNull()
        & _is_finite_nonzero("embedding"),
        F.lit(False),
    )
    # Give invalid rows a join key that matches nothing and is evenly distributed to avoid skew.
    key_cols = [
        F.when(is_valid, F.xxhash64(F.lit(salt), label, "embedding"))
        .otherwise(F.xxhash64("vec_id"))
        .alias(name)
        for salt, name in enumerate(_VECTOR_KEY)
    ]
    distinct_vectors = (
        df.filter(is_valid)
        .groupBy(*key_cols)
        .agg(
            F.first(label).alias("label"),
            F.first("embedding").alias("embedding"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
    )
    vectors, vector_count = materialize_counted(
        distinct_vectors.withColumns(
            {"keys": _lsh_bucket_keys(lsh), "node": F.monotonically_increasing_id()}
        )
    )

    def verify_partition(tiles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_verify_tiles(batch, threshold) for batch in tiles)

    edges = materialize(
        _build_tiles(vectors, vector_count * lsh.tables).mapInArrow(
            verify_partition, "node long, other long, links long"
        )
    )
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = vectors.select(*_VECTOR_KEY, "node", "first_id", "copies").join(
        link_counts, "node", "left"
    )
    components = assign_component_ids(nodes, find_connected_components(edges))
    joined = skew_join(
        pack_rows(df, *key_cols), components, _VECTOR_KEY, ["row.vec_id"], "left"
    )
    component_id = F.coalesce("component_id", "row.vec_id")
    return unpack_rows(
        joined,
        n_links=F.expr("coalesce(copies - 1, 0) + coalesce(links, 0)"),
        component_id=component_id,
        kept=component_id.eqNullSafe(F.col("row.vec_id")),
    )


def _is_finite_nonzero(vector_col: str) -> Column:
    return F.forall(vector_col, lambda value: F.abs(value) < math.inf) & F.exists(
        vector_col, lambda value: value != 0
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Return double-precision unit vectors. Scaling first prevents overflow and underflow when squaring."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _lsh_bucket_keys(lsh: StableHashes) -> Column:
    def compute_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), 4 * VECTORS_PER_TILE):
                vectors = batch.slice(start, 4 * VECTORS_PER_TILE)
                dims = vectors.value_lengths().to_numpy()
                result = np.empty((len(vectors), lsh.tables), np.int64)
                for dim in np.unique(dims):
                    result[dims == dim] = lsh.keys(
                        _to_matrix(vectors.filter(dims == dim))
                    )
                yield pa.array(list(result))

    return F.arrow_udf(compute_keys, "array<bigint>")("embedding")


def _build_tiles(vectors: DataFrame, posting_count: int) -> DataFrame:
    """Return (table, members) for each pair of slices in a bucket. Singleton buckets are skipped to reduce shuffle."""
    postings = vectors.select(
        "node", "label", F.posexplode("keys").alias("table", "key")
    )
    postings = postings.selectExpr(
        "node", "table", "xxhash64(label, table, key) AS bucket"
    )
    shared_buckets = postings.groupBy("bucket").count().filter("count > 1")
    shared_buckets = shared_buckets.select(
        "bucket", F.ceil(F.col("count") / VECTORS_PER_TILE).alias("slices")
    )
    members = skew_join(
        postings,
        shared_buckets,
        ["bucket"],
        ["node"],
        hot=estimate_hot_keys(postings, ["bucket"], posting_count),
    )
    replicated = members.join(vectors, "node").selectExpr(
        "*",
        "pmod(xxhash64(node), slices) AS slice",
        "explode(sequence(0, slices - 1)) AS facing",
    )
    tiles = replicated.groupBy(
        "bucket",
        "table",
        "label",
        F.size("embedding"),
        F.least("slice", "facing"),
        F.greatest("slice", "facing"),
    )
    member = F.struct(
        "node",
        "copies",
        "embedding",
        "keys",
        F.expr("int(sign(slice - facing)) AS side"),
    )
    return tiles.agg(F.collect_list(member).alias("members")).select("table", "members")


def _verify_tiles(tiles: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    edges = [np.empty((3, 0), np.int64)]
    for table_index, members in zip(
        tiles["table"].to_pylist(), tiles["members"], strict=True
    ):
        edges.append(_verify_tile(members.values, table_index, threshold))
    return pa.record_batch(
        list(np.concatenate(edges, axis=1)), ["node", "other", "links"]
    )


def _verify_tile(
    members: pa.StructArray, table_index: int, threshold: float
) -> np.ndarray:
    """Return the node, component root and linked row count of each member that has links in this tile.

    ``side`` is 0 if a slice is compared with itself, else -1 or 1. A pair counts only in its first colliding table.
    """
    nodes, copies, sides = (
        members.field(name).to_numpy() for name in ("node", "copies", "side")
    )
    unit_vectors = _l2_normalize(_to_matrix(members.field("embedding")))
    keys = _to_matrix(members.field("keys"))
    rows = np.flatnonzero(sides <= 0)
    columns = np.flatnonzero(sides >= 0)
    is_similar = unit_vectors[rows] @ unit_vectors[columns].T >= threshold
    row_indices, column_indices = np.nonzero(
        is_similar if sides[0] else np.triu(is_similar, 1)
    )
    left = rows[row_indices]
    right = columns[column_indices]
    for previous_keys in keys.T[:table_index]:
        if len(left) == 0:
            break
        is_new = previous_keys[left] != previous_keys[right]
        left, right = left[is_new], right[is_new]

    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    link_counts = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    return np.stack(
        [nodes, nodes[_find_component_roots(len(nodes), src, dst)], link_counts]
    )[:, link_counts > 0]


def _find_component_roots(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest index in each member's connected component within the tile."""
    roots = np.arange(node_count)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
