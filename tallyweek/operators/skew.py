"""Salted joins that keep partitions balanced when the join key is skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweek.operators.frames import partition_count

# Lower bound on the target number of rows per salt bucket.
MIN_SLICE_ROWS = 50_000

SAMPLE_FRACTION = 0.002
_SLICES_PER_PARTITION = 4

# Maps a key's hash to its number of salt buckets, largest first.
HotKeys = dict[int, int]


def estimate_hot_keys(
    rows: DataFrame,
    key: Sequence[str],
    row_count: int | None = None,
    weight: str | None = None,
) -> HotKeys:
    """Estimate from a sample which keys would skew a shuffle partition and how many salt buckets each needs.

    A hot key holds more than a quarter of an average partition, so there are fewer than four per shuffle
    partition regardless of data size. Passing a small ``row_count`` skips the Spark job. With ``weight``,
    each row counts as that many rows of the join and all rows are read instead of sampled.
    """
    if row_count is not None and row_count <= MIN_SLICE_ROWS:
        return {}
    max_keys = _SLICES_PER_PARTITION * partition_count(rows)
    if weight is None:
        rows = rows.sample(SAMPLE_FRACTION, seed=0)
        weight = str(round(1 / SAMPLE_FRACTION))
    hashed = rows.select(F.xxhash64(*key).alias("hash"), F.expr(f"{weight} AS size"))
    sizes = dict(
        hashed.rollup("hash")
        .agg(F.sum("size").alias("size"))
        .orderBy(F.desc("size"))
        .take(max_keys + 1)
    )
    rows_per_salt = max(sizes.pop(None, 0) / max_keys, MIN_SLICE_ROWS)
    return {
        key_hash: math.ceil(size / rows_per_salt)
        for key_hash, size in sizes.items()
        if size > rows_per_salt
    }


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    expands: bool = False,
) -> DataFrame:
    """Compute ``rows.join(lookup, key, how)`` for an inner or left join where ``rows`` may have hot keys.

    Rows with a hot key are salted, and the matching lookup rows are replicated for every salt. The salt hashes
    the ``spread_by`` columns and the input partition id, which also spreads exact duplicates. It is deterministic,
    so a retried task sends each row to the same partition. The choice of hot keys affects only the balance, never
    the result. Set ``expands`` for a fan-out join, so salt buckets are not coalesced even if the input is small.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched lookup rows of hot keys"
        )
    hot = estimate_hot_keys(rows, key) if hot is None else hot
    if not hot:
        return rows.join(lookup, list(key), how)
    num_salts = _salt_count(key, hot)
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by, F.spark_partition_id()), num_salts)
    )
    if expands:
        salted = salted.repartition(partition_count(rows), *key, "_salt")
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def _salt_count(key: Sequence[str], hot: HotKeys) -> Column:
    """Return the salt count for a row's key. Spark's map lookup is a linear scan, so check set membership first."""
    hash_expr = f"xxhash64({', '.join(key)})"
    hot_hashes = ", ".join(f"{key_hash}L" for key_hash in hot)
    map_entries = ", ".join(
        f"{key_hash}L, {num_salts}L" for key_hash, num_salts in hot.items()
    )
    return F.expr(
        f"IF({hash_expr} IN ({hot_hashes}), map({map_entries})[{hash_expr}], 1L)"
    )
