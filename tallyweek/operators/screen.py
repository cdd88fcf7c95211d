"""A Bloom filter that drops most non-matching rows before a join shuffles them.

This is a split-block Bloom filter (Putze, Sanders and Singler, 2007) stored as a table: a key's hash selects one row
and one bit in each of its words. It is built with a regular aggregation and applied at the scan by a broadcast join.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweek.runtime.scratch import materialize

# This many keys per eight-word block gives a false positive rate of about 1%.
_KEYS_PER_BLOCK = 48
_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]

# Maximum number of blocks (about 100 bytes each) per broadcast. Larger filters are split into multiple parts.
BLOCKS_PER_PART = 1 << 18

# Executors hold all parts in memory at once. A filter that needs more parts (over 200 million keys) is skipped.
MAX_FILTER_PARTS = 16


def screened(
    rows: DataFrame,
    wanted: DataFrame,
    key: str | Sequence[str],
    key_count: int | None = None,
) -> DataFrame:
    """Return the rows whose ``key`` is in ``wanted``, plus about 1% of the rest, without shuffling ``rows``.

    The filter is sized for ``key_count`` keys; passing an upper bound avoids a job to count ``wanted``. Key types must
    match on both sides. Always follow with an exact join, which does all the filtering if there are too many keys.
    """
    if not (filter_parts := _build_filter_parts(wanted, key, key_count)):
        return rows
    filtered = rows.select("*", _key_hash(key))
    for part, join_condition in filter_parts:
        filtered = filtered.join(F.broadcast(part), join_condition, "left_semi")
    return filtered.drop("_key_hash")


def with_bloom_filter_flag(
    rows: DataFrame,
    wanted: DataFrame,
    key: str | Sequence[str],
    key_count: int | None = None,
) -> DataFrame:
    """Add an is_likely flag that is true for rows ``screened`` would keep. Other rows can bypass an outer join."""
    flagged = rows.select("*", _key_hash(key), F.lit(True).alias("is_likely"))
    for part, join_condition in _build_filter_parts(wanted, key, key_count):
        flagged = flagged.join(F.broadcast(part), join_condition, "left")
        flagged = flagged.withColumn(
            "is_likely", F.expr("is_likely AND _block IS NOT NULL")
        ).drop(*part.columns)
    return flagged.drop("_key_hash")


def _key_hash(key: str | Sequence[str]) -> Column:
    return F.xxhash64(*[key] if isinstance(key, str) else key).alias("_key_hash")


def _build_filter_parts(
    wanted: DataFrame, key: str | Sequence[str], key_count: int | None
) -> list[tuple[DataFrame, Column]]:
    """Build the Bloom filter's parts, each paired with the join condition that tests a row for membership."""
    num_blocks = (
        math.ceil(
            (wanted.count() if key_count is None else key_count) / _KEYS_PER_BLOCK
        )
        or 1
    )
    if num_blocks > MAX_FILTER_PARTS * BLOCKS_PER_PART:
        return []
    block_id = F.expr(f"pmod(xxhash64(_key_hash), {num_blocks})")
    masks = {
        word: f"shiftleft(1L, int(shiftright(_key_hash, {6 * i}) & 63))"
        for i, word in enumerate(_WORD_COLUMNS)
    }
    word_aggs = (F.expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items())
    all_bits_set = F.expr(
        " AND ".join(f"({word} & {mask}) <> 0" for word, mask in masks.items())
    )

    blocks = (
        wanted.select(_key_hash(key)).groupBy(block_id.alias("_block")).agg(*word_aggs)
    )
    if num_blocks <= BLOCKS_PER_PART:
        return [(blocks, (block_id == F.col("_block")) & all_bits_set)]

    # Each part routes rows that belong to other parts to a sentinel block with all bits set, so they pass through.
    blocks, sentinel_block = materialize(blocks), wanted.sparkSession.range(
        -1, 0
    ).select(["id"] * len(blocks.columns))
    filter_parts = []
    for first_block in range(0, num_blocks, BLOCKS_PER_PART):
        block_range = (first_block, first_block + BLOCKS_PER_PART - 1)
        part = blocks.filter(F.col("_block").between(*block_range)).union(
            sentinel_block
        )
        probe_block_id = F.when(block_id.between(*block_range), block_id).otherwise(-1)
        filter_parts.append((part, (probe_block_id == F.col("_block")) & all_bits_set))
    return filter_parts
