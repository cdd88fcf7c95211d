"""Prefilter for postings that share a bucket, for inputs where almost all buckets are singletons.

Counting by bucket would shuffle one row per posting. Instead, each task sorts a single array with one key per posting
(a prefix of the bucket hash plus the posting's level) and range-partitions it across shards. Each shard merges its
ranges and emits the keys that have a nearby neighbour. Keys from different buckets may be close by chance, so false
positives are possible but false negatives are not.

Keys stay in primitive arrays. A lambda or an aggregate over individual keys would box each one.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweek.operators.frames import with_optimizer_barrier
from tallyweek.operators.screen import screened
from tallyweek.runtime.scratch import materialize, materialize_counted, release

# Target number of keys collected per task and sorted per shard. Bounds memory use without affecting results.
KEYS_PER_SHARD = 1 << 20

# Extra key bits beyond those needed to index the postings, to keep accidental collisions rare.
_RESERVED_BITS = 12

# Sorted keys are compared in runs of this length, so an exploded row never carries an entire shard's array.
_RUN = 1 << 10


def likely_shared(
    nodes: DataFrame,
    postings_of: Callable[[DataFrame], DataFrame],
    most_postings: int,
    gap: int,
) -> DataFrame:
    """Materialize all postings that share a bucket with another within ``gap`` levels, plus about 1% of the rest.

    ``nodes`` has rows (node, level, ...) with zero-based levels. ``postings_of`` must expand each node into roughly the
    same number of rows and preserve extra columns. Each column it adds is a bucket (a 64-bit hash); several buckets per
    row are much cheaper than one row per bucket. The result has one row per posting, with its ``bucket``.
    """
    postings_df = postings_of(nodes)
    bucket_columns = [name for name in postings_df.columns if name not in nodes.columns]
    num_shards = most_postings // KEYS_PER_SHARD + 1
    key_bits = most_postings.bit_length() + _RESERVED_BITS
    num_partitions = max(num_shards, nodes.sparkSession.sparkContext.defaultParallelism)

    def build_key(bucket: str) -> Column:
        # Spark only uses a primitive sort when the array's element type is non-nullable.
        return F.coalesce(
            F.shiftrightunsigned(bucket, 64 - key_bits) + F.col("level"), F.lit(0)
        )

    partitioned_df = nodes.withColumn(
        "part", F.expr(f"int(pmod(xxhash64(node), {num_partitions}))")
    ).repartitionById(num_partitions, "part")
    sorted_keys_df = _collect_sorted_keys(
        postings_of(partitioned_df).select(
            "part", F.array(*map(build_key, bucket_columns)).alias("keys")
        ),
        "part",
    )
    ranges_df = _split_into_shards(
        sorted_keys_df, num_shards, (1 << key_bits) // num_shards, gap
    )
    ranges_df = ranges_df.withColumn(
        "keys", _cap_duplicate_keys(F.col("keys"), 2 * KEYS_PER_SHARD // num_partitions)
    )
    merged_df = _collect_sorted_keys(
        ranges_df.repartitionById(num_shards, "shard"), "shard"
    )
    shared_keys_df, key_count = materialize_counted(_with_neighbours(merged_df, gap))

    exploded_df = postings_df.select(
        *postings_df.drop(*bucket_columns).columns,
        F.explode(F.array(*bucket_columns)).alias("bucket"),
    )
    candidates_df = screened(
        exploded_df.withColumn("key", build_key("bucket")),
        shared_keys_df,
        "key",
        key_count,
    )
    candidates_df = materialize(candidates_df.drop("level", "key"))
    release(shared_keys_df)
    return candidates_df


def _collect_sorted_keys(rows: DataFrame, group: str) -> DataFrame:
    """Collect each group's ``keys`` into one array in ascending order."""
    return (
        rows.groupBy(group)
        .agg(F.sort_array(F.flatten(F.collect_list("keys"))).alias("keys"))
        .drop(group)
    )


def _split_into_shards(
    sorted_keys_df: DataFrame, num_shards: int, shard_width: int, gap: int
) -> DataFrame:
    """Split sorted ``keys`` into one row per shard.

    Ranges overlap by ``gap`` so that nearby keys are colocated. The last range has no upper bound.
    """
    keys = F.col("keys")

    def get_shard_bounds(shard: Column) -> Column:
        min_key = shard.cast("bigint") * shard_width
        end = F.when(
            shard < num_shards - 1, _count_below(keys, min_key + shard_width + gap)
        ).otherwise(F.size(keys))
        return F.struct(
            shard.alias("shard"),
            _count_below(keys, min_key).alias("start"),
            end.alias("end"),
        )

    bounds_df = sorted_keys_df.withColumn(
        "bounds",
        F.transform(F.sequence(F.lit(0), F.lit(num_shards - 1)), get_shard_bounds),
    )
    ranges_df = bounds_df.selectExpr("keys", "inline(bounds)")
    return with_optimizer_barrier(
        ranges_df.selectExpr("shard", "slice(keys, start + 1, end - start) AS keys"),
        "keys",
    )


def _count_below(keys: Column, limit: Column) -> Column:
    """Count the sorted keys less than ``limit`` using binary search."""

    def advance_if_below(count: Column, step: Column) -> Column:
        return F.when(F.get(keys, count + step - 1) < limit, count + step).otherwise(
            count
        )

    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(31))]), F.lit(0), advance_if_below
    )


def _cap_duplicate_keys(keys: Column, size_threshold: int) -> Column:
    """Keep at most two copies of each key in sorted arrays longer than ``size_threshold``.

    Two copies are enough to detect a duplicate, and the cap stops a hot bucket from overloading a shard.
    """
    capped_keys = F.filter(keys, lambda key, i: ~key.eqNullSafe(F.get(keys, i - 2)))
    return F.when(F.size(keys) > size_threshold, capped_keys).otherwise(keys)


def _with_neighbours(merged: DataFrame, gap: int) -> DataFrame:
    """Return each ``key`` in the sorted ``keys`` that has a duplicate or a neighbour within ``gap``, once per run."""
    runs_df = merged.selectExpr(
        "keys", f"explode(sequence(0, size(keys), {_RUN})) AS start"
    )
    runs_df = with_optimizer_barrier(
        runs_df.selectExpr(f"slice(keys, start + 1, {_RUN + 1}) AS run"), "run"
    )
    keys_df = runs_df.selectExpr("run", "posexplode(run) AS (at, key)")
    deltas_df = keys_df.selectExpr(
        "key", "key - get(run, at - 1) AS down", "get(run, at + 1) - key AS up"
    )
    return deltas_df.filter(f"NOT down <=> 0 AND least(down, up) <= {gap}").select(
        "key"
    )
