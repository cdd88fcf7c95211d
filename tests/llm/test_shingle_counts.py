"""Butterfly aggregation matches direct shingle counts, and its message count scales with the number of blocks."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tallyweek.llm.shingle_counts import MAX_FAN_OUT, Butterfly, compute_responses


@pytest.mark.parametrize(
    "butterfly",
    [Butterfly(1, 1), Butterfly(7, 1), Butterfly(4, 2), Butterfly(3, 3)],
    ids=str,
)
def test_each_block_receives_global_shingle_counts(spark, butterfly):
    rng = np.random.default_rng(0)
    shingles = rng.integers(2**64, size=3_000, dtype=np.uint64)
    blocks = [
        rng.choice(shingles, size=300 * (block_id % 5 != 1))
        for block_id in range(butterfly.width)
    ]
    expected_counts = Counter(np.concatenate(blocks).tolist())
    messages = pa.concat_tables(
        [butterfly.counts_of(block_id, block) for block_id, block in enumerate(blocks)]
    )
    responses = compute_responses(
        spark.createDataFrame(messages.combine_chunks()), butterfly
    ).toArrow()
    for block_id, block in enumerate(blocks):
        actual_counts = butterfly.totals_of(
            block, responses.filter(pc.field("sender") == block_id)
        )
        assert actual_counts.tolist() == [
            expected_counts[shingle] for shingle in block.tolist()
        ]


@pytest.mark.parametrize("block_count", [1, 200, 257, 20_000, 25_000_000])
def test_fan_out_is_bounded_for_any_block_count(block_count):
    butterfly = Butterfly.for_blocks(block_count)
    messages = butterfly.counts_of(
        block_count - 1,
        np.random.default_rng(0).integers(2**64, size=50_000, dtype="u8"),
    )
    assert block_count <= butterfly.width <= 1.2 * block_count
    assert (
        len(messages) <= MAX_FAN_OUT
        and pc.max(messages["receiver"]).as_py() < butterfly.width
    )
