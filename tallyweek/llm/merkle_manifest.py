"""Merkle manifest for a dataset: a root hash covering every row, and a short inclusion proof for each.

Each row is a leaf. Within a logical partition (``part``), such as a language, leaves are sorted by doc_id and hashed
up to a subroot, and the subroots are hashed up to the root. Nodes are batched into tiles of about a thousand, each
built by a single task (see ``midstate_tree``). Tile roots become the nodes of the next tier, so a trillion rows need
four tiers. Proof paths are then propagated down the tiers, once per tile rather than once per row.

Text is hashed map-side, so only IDs and digests are shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyweek.llm.midstate_tree import Slot, Tile, fold_path
from tallyweek.operators.frames import null_safe_join, union_by_name
from tallyweek.operators.ordering import with_group_index
from tallyweek.runtime.files import read_text, write_text
from tallyweek.runtime.scratch import materialize, materialize_with_metric, release

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Tile width is the largest power of the fanout within this limit. It bounds memory use and does not affect results.
NODES_PER_TILE = 1024

# ``origin`` identifies the row or tile that a node represents.
_NODE_COLUMNS = ["part", "place", "group_size", "digest", "origin"]

_TILE_ID_TYPE = pa.struct({"part": pa.string(), "number": pa.int64()})
_PROOF_TYPE = pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))
_ROOT_FIELDS = {"subroot": pa.string(), "root": pa.string()}
_PROPAGATED_PROOF_SCHEMA = pa.schema(
    {"tile": _TILE_ID_TYPE, **_ROOT_FIELDS, "above": _PROOF_TYPE}
)
_AUDIT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "leaf": pa.string(),
        **_ROOT_FIELDS,
        "proof": _PROOF_TYPE,
        "folded_root": pa.string(),
    }
)


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of the fields as strings, each encoded as ``<byte length>:<value>``, or ``-`` if null."""
    values = (F.col(name).cast("string") for name in fields)
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )
        for value in values
    )
    return F.sha2(F.concat(*encoded), 256)


def root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root from a leaf and its proof, so recipients can verify individual rows without the manifest."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256),
    )


@dataclass(frozen=True)
class Manifest:
    """Merkle manifest. ``tiles`` has one row per leaf tile, with its IDs and path to the root, but no source data."""

    tiles: DataFrame
    fields: tuple[str, ...]

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        fields: Sequence[str] = FIELDS,
        by: str = "lang",
        fanout: int = 2,
    ) -> "Manifest":
        """Build a manifest over ``fields``, partitioned by the ``by`` column, with ``fanout`` children per parent.

        Partitions are sorted bytewise by their string value, nulls first. A partition's only leaf is its subroot, and
        a single subroot is the root. Null IDs sort first, ties on ID are broken by leaf digest, and duplicate rows
        each get a leaf. Null and empty fields hash differently, and text is never truncated. Other columns are
        ignored regardless of their names. An empty DataFrame has no root.
        """
        if fanout < 2:
            raise ValueError("a parent must have room for at least two children")
        leaves = materialize(
            _build_leaves(docs, fields, F.col(by).cast("string").alias("part"))
        )
        partition_tiers = _build_tiers(
            with_group_index(leaves, ["part"], ["origin", "digest"]), fanout
        )
        subroots = partition_tiers[-1].selectExpr(
            "'' AS part", "tile AS origin", "digest"
        )
        tiers = partition_tiers + _build_tiers(
            with_group_index(subroots, ["part"], ["origin"]), fanout
        )

        tiles = tiers[-1].selectExpr("*", "string(NULL) AS subroot", "digest AS root")
        for tier in reversed(tiers[:-1]):
            tiles = tier.join(
                tiles.mapInArrow(
                    _propagate_proofs, from_arrow_schema(_PROPAGATED_PROOF_SCHEMA)
                ),
                "tile",
            )
            if tier is partition_tiers[-1]:
                tiles = tiles.withColumn("subroot", F.col("digest"))
        tiles = materialize(tiles)
        release(leaves, *tiers)
        return cls(tiles, tuple(fields))

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Manifest":
        return cls(
            spark.read.parquet(folder),
            tuple(read_text(spark, f"{folder}/_fields").splitlines()),
        )

    def write(self, folder: str) -> None:
        """Write the manifest to a new folder."""
        self.tiles.write.parquet(folder)
        write_text(self.tiles.sparkSession, f"{folder}/_fields", "\n".join(self.fields))

    def root(self) -> str | None:
        return next((tile.root for tile in self.tiles.select("root").take(1)), None)

    def proofs(self, ids: DataFrame | None = None) -> DataFrame:
        """Return (doc_id, leaf, subroot, root, proof) per leaf. A proof lists the left and right siblings per level.

        If ``ids`` is given, only leaves with a matching doc_id are returned, and only their tiles are rebuilt.
        Matching is null-safe. Duplicates in ``ids`` and IDs missing from the manifest are ignored.
        """
        tiles = self.tiles
        if ids is not None:
            manifest_ids = tiles.selectExpr(
                "tile", "explode(array_distinct(nodes.origin)) AS doc_id"
            )
            matched_ids = null_safe_join(
                manifest_ids,
                ids.select(F.col("doc_id").cast("bigint")).distinct(),
                ["doc_id"],
                "semi",
            )
            tiles = tiles.join(
                matched_ids.groupBy("tile").agg(
                    F.expr("collect_list(struct(doc_id)).doc_id AS ids")
                ),
                "tile",
            )
        return tiles.mapInArrow(_audit_batches, from_arrow_schema(_AUDIT_SCHEMA)).drop(
            "folded_root"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return ``proofs`` plus folded_root (the root recomputed from the matching row in ``docs``) and verified.

        All rows are verified if and only if ``docs`` has the same multiset of rows as the manifest. Rows are matched
        on doc_id, with duplicate or null IDs matched in leaf digest order. A row missing from ``docs`` has no
        folded_root, and a row missing from the manifest has only its doc_id; neither is verified.
        """
        expected_leaves = self.tiles.selectExpr(
            "tile", "inline(nodes)"
        ).withColumnRenamed("place", "seat")
        actual_leaves = materialize(_build_leaves(docs, self.fields))
        pairs = (
            _with_unique_id(expected_leaves)
            .drop("digest")
            .join(_with_unique_id(actual_leaves), "id", "full")
        )
        pairs = materialize(
            pairs.selectExpr("id.origin AS doc_id", "tile", "seat", "digest")
        )
        release(actual_leaves)
        actual_digests = F.expr(
            "sort_array(collect_list(struct(seat, digest))).digest AS claims"
        )
        tiles_to_audit = self.tiles.join(
            pairs.where("tile IS NOT NULL").groupBy("tile").agg(actual_digests), "tile"
        )
        audited = tiles_to_audit.mapInArrow(
            _audit_batches, from_arrow_schema(_AUDIT_SCHEMA)
        )
        unmatched_ids = pairs.where("tile IS NULL").select("doc_id")
        return union_by_name(audited, unmatched_ids).selectExpr(
            "*", "(folded_root = root) IS TRUE AS verified"
        )

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Return (doc_id, change, rows_removed, rows_added) for IDs whose rows differ, using only the two manifests.

        ``change`` is "added" if an ID only gained rows, "removed" if it only lost rows, and "changed" if both.
        Duplicate rows are counted individually, null is a valid ID, and either manifest may be empty. Tiles with equal
        digests are skipped, so in-place updates and appends only expand the tiles they affect.
        """
        if self.fields != previous.fields or "doc_id" not in self.fields:
            raise ValueError(
                "both manifests must cover the same fields, and doc_id among them"
            )

        def explode_changed_tiles(
            tiles: DataFrame, other_tiles: DataFrame, sign: int
        ) -> DataFrame:
            changed_tiles = tiles.join(other_tiles, ["tile", "digest"], "left_anti")
            return changed_tiles.selectExpr("inline(nodes)", f"{sign} AS sign")

        leaves = union_by_name(
            explode_changed_tiles(self.tiles, previous.tiles, 1),
            explode_changed_tiles(previous.tiles, self.tiles, -1),
        )
        deltas = (
            leaves.groupBy("origin", "digest")
            .agg(F.expr("sum(sign) AS gain"))
            .where("gain <> 0")
        )
        counts = deltas.groupBy(F.expr("origin AS doc_id")).agg(
            F.expr("sum(greatest(-gain, 0)) AS rows_removed"),
            F.expr("sum(greatest(gain, 0)) AS rows_added"),
        )
        change_expr = "CASE WHEN rows_removed = 0 THEN 'added' WHEN rows_added = 0 THEN 'removed' ELSE 'changed' END"
        return counts.selectExpr(
            "doc_id", f"{change_expr} AS change", "rows_removed", "rows_added"
        )


def _build_leaves(
    docs: DataFrame, fields: Sequence[str], *extra_columns: Column
) -> DataFrame:
    return docs.select(
        *extra_columns,
        F.col("doc_id").cast("bigint").alias("origin"),
        leaf_digest(fields).alias("digest"),
    )


def _with_unique_id(leaves: DataFrame) -> DataFrame:
    """Add a unique ``id`` join key to each leaf. It is a struct, so it matches even when its doc_id is null."""
    indexed = with_group_index(leaves, ["origin"], ["digest"])
    return indexed.withColumn("id", F.struct("origin", "place")).drop(
        "origin", "place", "group_size"
    )


def _build_tiers(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """Build and materialize tiers of tiles bottom-up from ``_NODE_COLUMNS`` rows until each partition has one tile."""
    height = max(int(math.log(NODES_PER_TILE + 0.5, fanout)), 1)
    width, tiers = fanout**height, []
    # A tile adds levels while its partition still has multiple nodes, even if the tile itself has only one.
    height_expr = " + ".join(
        f"int(group_size > {fanout**level})" for level in range(height)
    )
    while True:
        grouped = nodes.groupBy(
            "part", "group_size", F.expr(f"place div {width} AS number")
        )
        tiles = grouped.agg(
            F.expr("sort_array(collect_list(struct(place, origin, digest))) AS nodes")
        ).selectExpr(
            "struct(part, number) AS tile",
            f"(group_size + {width - 1}) div {width} AS tile_count",
            f"{fanout} AS fanout",
            f"{height_expr} AS height",
            "nodes",
        )
        tile_digest = F.arrow_udf(_compute_tile_digests, "string")(
            "nodes.digest", "fanout", "height"
        )
        tiles, max_tile_count = materialize_with_metric(
            tiles.withColumn("digest", tile_digest), F.max("tile_count")
        )
        tiers.append(tiles)
        if max_tile_count in (None, 1):
            return tiers
        nodes = tiles.select("tile.*", "tile_count", "digest", "tile").toDF(
            *_NODE_COLUMNS
        )


def _compute_tile_digests(
    digests: pa.Array, fanouts: pa.Array, heights: pa.Array
) -> pa.Array:
    tiles = zip(digests.cast(pa.list_(pa.binary())), fanouts, heights)
    return pa.array(
        [Tile(*(value.as_py() for value in tile)).digest for tile in tiles], pa.string()
    )


def _iter_proof_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, list[list[Slot]]]]:
    """Yield each tile row with the full proof path of each node. The paths share the hash states above the tile.

    If the row has ``ids``, only nodes with those IDs are included.
    """
    for batch in batches:
        for row_index in range(len(batch)):
            (row,) = batch.slice(row_index, 1).to_pylist()
            tile = Tile(
                [node["digest"].encode() for node in row["nodes"]],
                row["fanout"],
                row["height"],
            )
            ancestor_path = [
                Slot.between(step["before"].encode(), step["after"].encode())
                for step in row.get("above", ())
            ]
            ids = set(row.get("ids", ()))
            nodes = {
                index: node
                for index, node in enumerate(row["nodes"])
                if not ids or node["origin"] in ids
            }
            yield row | {"nodes": list(nodes.values())}, [
                tile.path(index) + ancestor_path for index in nodes
            ]


def _build_proof_columns(row: dict, paths: list[list[Slot]]) -> list[list]:
    """Build the origin, subroot, root and proof columns for a tile's nodes."""
    roots = ([row[name]] * len(paths) for name in _ROOT_FIELDS)
    return [
        [node["origin"] for node in row["nodes"]],
        *roots,
        [[slot[:2] for slot in path] for path in paths],
    ]


def _propagate_proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(
            _build_proof_columns(row, paths), schema=_PROPAGATED_PROOF_SCHEMA
        )
        for row, paths in _iter_proof_paths(batches)
    )


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, paths in _iter_proof_paths(batches):
        (ids, *proof_columns), leaves = _build_proof_columns(row, paths), [
            node["digest"] for node in row["nodes"]
        ]
        actual_digests = row.get("claims", [None] * len(paths))
        recomputed_roots = [
            digest and fold_path(digest.encode(), path)
            for digest, path in zip(actual_digests, paths, strict=True)
        ]
        yield pa.record_batch(
            [ids, leaves, *proof_columns, recomputed_roots], schema=_AUDIT_SCHEMA
        )
