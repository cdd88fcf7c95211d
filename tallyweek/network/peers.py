"""Approximate nearest neighbours among answerers, by cosine similarity of their tag profiles.

Comparing all users who share a tag would be quadratic in a popular tag's user count. Instead, each pass sorts
the users by a locality-sensitive hashing (LSH) signature and searches within consecutive blocks, which is linear
and as balanced as a range shuffle. Passes are added until an exact search on a random sample of users shows, at
the configured confidence, that the peers found for all users are nearly as similar as the true ones. The number
of passes therefore adapts to the data.
"""

import logging
import math
from collections.abc import Iterator
from itertools import count
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweek.functions.values import parse_tags
from tallyweek.operators.facts import answers_with_question, filter_by_users
from tallyweek.operators.frames import create_small_df, union_by_name
from tallyweek.runtime.scratch import materialize, materialize_counted, release

log = logging.getLogger(__name__)

PEER_COUNT = 5

# Required ratio of approximate to exact peer similarity, summed over all users, and its confidence level.
TARGET_QUALITY = 0.97
CONFIDENCE = 0.999

# The audit sample is sized to estimate a proportion within this margin of error, even at worst-case variance.
AUDIT_ERROR = 0.04

BLOCK_SIZE = 512
_PASSES_PER_STAGE = 8
_TAGS_PER_CHUNK = 2_048

_PAIR_SCHEMA = "user_id bigint, peer_id bigint, similarity double"


def tag_profiles(established_users: DataFrame, posts: DataFrame) -> DataFrame:
    """Return (user_id, tags, weights) with each user's L2-normalised answer counts per tag."""
    answer_tags = answers_with_question(posts, "tags AS asked_tags").select(
        "user_id", F.explode(parse_tags("asked_tags")).alias("tag")
    )
    by_user = filter_by_users(
        answer_tags.groupBy("user_id", "tag").count(), established_users
    ).groupBy("user_id")
    profiles = by_user.agg(
        F.expr("sort_array(collect_list(struct(tag, count))) AS entries"),
        F.expr("sqrt(sum(pow(count, 2))) AS length"),
    )
    return profiles.selectExpr(
        "user_id",
        "entries.tag AS tags",
        "transform(entries.count, n -> n / length) AS weights",
    )


def find_nearest_peers(
    profiles: DataFrame,
    peer_count: int = PEER_COUNT,
    quality: float = TARGET_QUALITY,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return (user_id, peer_id, peer_rank, similarity) for up to ``peer_count`` peers per user.

    The search is approximate, but the reported cosine similarities are exact and positive.
    """
    if not 0 < quality < 1:
        raise ValueError("quality must lie strictly between 0 and 1")
    profiles, user_count = materialize_counted(profiles)
    sample_size = min(
        math.ceil((NormalDist().inv_cdf(CONFIDENCE) / (2 * AUDIT_ERROR)) ** 2),
        user_count,
    )
    sample = profiles.orderBy(F.xxhash64("user_id"), "user_id").limit(sample_size)
    exact_scores = _similarity_by_user(
        _top_k_peers(_search_exact(profiles, sample, peer_count), peer_count)
    )

    peers = create_small_df(profiles.sparkSession, [], _PAIR_SCHEMA)
    for stage in count():
        passes = range(_PASSES_PER_STAGE * stage, _PASSES_PER_STAGE * (stage + 1))
        # Later stages also use larger blocks, capped to fit comfortably in task memory.
        candidates = _search_blocks(
            profiles, passes, peer_count, block_size * min(2**stage, 4)
        )
        previous_peers = peers
        peers = materialize(_top_k_peers(union_by_name(peers, candidates), peer_count))
        release(previous_peers)
        approx_scores = _similarity_by_user(filter_by_users(peers, F.broadcast(sample)))
        lower_bound = quality_lower_bound(
            approx_scores, exact_scores, sample_size, user_count
        )
        log.info(
            "peers after %d passes: at least %.3f of the attainable similarity",
            passes.stop,
            lower_bound,
        )
        if lower_bound >= quality:
            return peers


def quality_lower_bound(
    approx_scores: dict[int, float],
    exact_scores: dict[int, float],
    sample_size: int,
    user_count: int,
) -> float:
    """Return the lower ``CONFIDENCE`` bound on overall approximate-to-exact similarity, using the ratio estimator."""
    exact_total = sum(exact_scores.values())
    if not exact_total:
        return 1.0
    ratio = sum(approx_scores.values()) / exact_total
    squared_error_sum = sum(
        (approx_scores.get(user_id, 0) - ratio * exact) ** 2
        for user_id, exact in exact_scores.items()
    )
    variance = (
        (1 - sample_size / user_count)
        * squared_error_sum
        * sample_size
        / max(sample_size - 1, 1)
    )
    return ratio - NormalDist().inv_cdf(CONFIDENCE) * math.sqrt(variance) / exact_total


def _top_k_peers(pairs: DataFrame, peer_count: int) -> DataFrame:
    deduplicated = pairs.groupBy("user_id", "peer_id").agg(
        F.max("similarity").alias("similarity")
    )
    window = Window.partitionBy("user_id").orderBy(F.desc("similarity"), "peer_id")
    ranked = deduplicated.select(
        "user_id",
        "peer_id",
        F.row_number().over(window).alias("peer_rank"),
        "similarity",
    )
    return ranked.filter(f"peer_rank <= {peer_count}")


def _similarity_by_user(sample_pairs: DataFrame) -> dict[int, float]:
    return dict(sample_pairs.groupBy("user_id").sum("similarity").collect())


def _search_exact(
    profiles: DataFrame, query_profiles: DataFrame, peer_count: int
) -> DataFrame:
    """Find exact candidates for a small set of ``query_profiles``: their top matches in every block of ``profiles``."""
    query_block = _Block.of(query_profiles.toArrow())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            query_block.best_in(block, peer_count)
            for block in _iter_blocks(batches, 4 * BLOCK_SIZE)
        )

    return profiles.mapInArrow(search, _PAIR_SCHEMA)


def _search_blocks(
    profiles: DataFrame, passes: range, peer_count: int, block_size: int
) -> DataFrame:
    """Find each user's top matches within their block in each pass.

    A signature lists all of a user's tags, sampled with probability proportional to their squared weight. All users
    share the same random numbers, so the more similar two profiles are, the more likely they sort next to each other.
    """
    uniform = "(pmod(xxhash64(pass, tag), 1000000) + 0.5D) / 1000000"
    draws = f"zip_with(tags, weights, (tag, weight) -> struct(-ln({uniform}) / pow(weight, 2) AS turn, tag))"
    signature = f"concat_ws('<', string(pass), sort_array({draws}).tag)"
    replicated = profiles.selectExpr(
        "*", f"explode(sequence({passes.start}, {passes.stop - 1})) AS pass"
    )
    with_signature = replicated.withColumn("signature", F.expr(signature))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            block.best_in(block, peer_count)
            for block in _iter_blocks(batches, block_size)
        )

    ordered = with_signature.orderBy("signature", F.xxhash64("pass", "user_id"))
    return ordered.select(*profiles.columns).mapInArrow(search, _PAIR_SCHEMA)


def _iter_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator["_Block"]:
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield _Block.of(pa.table(batch.slice(start, size)))


class _Block(NamedTuple):
    """A block of user profiles as a sparse COO matrix: ``weights[i]`` is the value at ``rows[i]``, ``tags[i]``."""

    users: np.ndarray
    rows: np.ndarray
    tags: pa.Array
    weights: np.ndarray

    @classmethod
    def of(cls, profiles: pa.Table) -> "_Block":
        # Deduplicate users, since a block that spans two passes can contain the same user twice.
        users, first_indices = np.unique(
            profiles["user_id"].to_numpy(), return_index=True
        )
        tags, weights = (
            profiles[name].take(first_indices).combine_chunks()
            for name in ("tags", "weights")
        )
        return cls(
            users,
            tags.value_parent_indices().to_numpy(),
            tags.flatten(),
            weights.flatten().to_numpy(),
        )

    def matrix(self, vocabulary: pa.Array) -> np.ndarray:
        columns = (
            pc.index_in(self.tags, vocabulary).fill_null(len(vocabulary)).to_numpy()
        )
        dense = np.zeros((len(self.users), len(vocabulary) + 1))
        dense[self.rows, columns] = self.weights
        return dense[:, :-1]

    def best_in(self, candidates: "_Block", peer_count: int) -> pa.RecordBatch:
        """Return up to ``peer_count`` of the most similar ``candidates`` for each user in this block."""
        vocabulary = self.tags.unique()
        similarities = np.zeros((len(self.users), len(candidates.users)))
        for start in range(0, len(vocabulary), _TAGS_PER_CHUNK):
            tag_chunk = vocabulary.slice(start, _TAGS_PER_CHUNK)
            similarities += self.matrix(tag_chunk) @ candidates.matrix(tag_chunk).T
        similarities[self.users[:, None] == candidates.users] = 0
        k = min(peer_count, len(candidates.users))
        top_indices = np.argpartition(-similarities, k - 1, axis=1)[:, :k]
        top_scores = np.take_along_axis(similarities, top_indices, axis=1)
        rows, positions = np.nonzero(top_scores > 0)
        columns = [
            self.users[rows],
            candidates.users[top_indices[rows, positions]],
            np.minimum(top_scores[rows, positions], 1),
        ]
        return pa.record_batch(columns, names=["user_id", "peer_id", "similarity"])
