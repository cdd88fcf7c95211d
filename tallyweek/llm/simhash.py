"""SimHash signatures for lines (Charikar, 2002), with pigeonhole blocking to find near-duplicates.

A line's features are its distinct words, or the distinct character n-grams within them. Each bit of the hash is a
majority vote over the feature hashes, so the normalized Hamming distance between two lines estimates the angle between
their feature sets divided by pi: about 0.1 if one feature in twenty differs, and 0.5 if all do.

The bits are partitioned into blocks. Hashes that differ in fewer bits than there are blocks must agree on a whole
block, so an equi-join on the blocks finds all such pairs. Several independent bit permutations cover larger distances.
"""

import math
import random
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One 64-bit sum counts the votes for six bits at once, in 10-bit lanes. Ten such sums produce one word of the hash.
# With a fifth word, Spark's generated code would be too large for the JVM to compile.
_LANES, _LANE_BITS, _WORDS = 6, 10, 4
_LANE_LOW_BITS_MASK = sum(1 << lane * _LANE_BITS for lane in range(_LANES))
_LANE_HIGH_BITS_MASK = _LANE_LOW_BITS_MASK << _LANE_BITS - 1
_EVEN_BITS_MASK = sum(1 << bit for bit in range(0, _LANES * _LANE_BITS, 2))

WORD_BITS = _LANES * _LANE_BITS
HASH_BITS = _WORDS * WORD_BITS

_MAX_CUTS = 1 << 20

# Per-row overhead exceeds the cost of hashing a block, so each row holds several blocks.
# Many more would also make the generated code too large to compile.
_BLOCKS_PER_ROW = 12


@dataclass(frozen=True)
class SimHashSearch:
    """Finds line pairs at normalized Hamming distance ``differing`` with probability ``recall``, at any corpus size.

    Recall is higher for closer pairs. The defaults suit lines in which a few words were changed. Typos in most words
    require n-grams of ``gram`` characters as features and a larger distance, which needs many times more blocks.
    Blocks are ``spare_bits`` wider than the bit length of the line count, so random collisions per block stay equally
    rare as the corpus grows.
    """

    gram: int | None = None
    differing: float = 0.11
    recall: float = 0.9
    spare_bits: int = 6

    def __post_init__(self):
        if (
            (self.gram or 3) < 3
            or self.spare_bits < 0
            or not (0 < self.differing < 0.5 and 0 < self.recall < 1)
        ):
            raise ValueError(
                "grams need 3 characters, the differing share must be below 0.5 and the recall below 1"
            )

    def sign(self, lines: DataFrame) -> DataFrame:
        """Replace the normalized ``line`` with ``simhash``, an array of words. The other columns form the row key.

        Every second feature also subtracts one from each lane. A lane therefore holds the count of set bits minus half
        the votes, which stays small for any line. Input already partitioned by a key column is not shuffled.
        """
        key = [name for name in lines.columns if name != "line"]
        votes = _count_votes_per_triple(
            lines.select(*key, F.array_distinct(self._features()).alias("features")),
            key,
        )

        def majority_bits_sql(word: int, shift: int) -> str:
            margins = f"sum((shiftright(ones_{word}_{shift % 2}, {shift - shift % 2}) & {3 * _LANE_LOW_BITS_MASK}L) - toll)"
            return f"shiftright(({margins} + {_LANE_HIGH_BITS_MASK - _LANE_LOW_BITS_MASK}L) & {_LANE_HIGH_BITS_MASK}L, {_LANE_BITS - 1 - shift})"

        word_exprs = (
            " | ".join(majority_bits_sql(word, shift) for shift in range(_LANE_BITS))
            for word in range(_WORDS)
        )
        return votes.groupBy(*key).agg(
            F.expr(f"array({', '.join(word_exprs)}) AS simhash")
        )

    def blocks(self, line_count: int) -> list[int]:
        """Return the bit mask of each block for a corpus of ``line_count`` distinct lines."""
        width = max(line_count.bit_length() + self.spare_bits, 1)
        rng = random.Random(0)
        blocks_per_perm = HASH_BITS // width
        num_perms = bisect_left(
            range(_MAX_CUTS),
            self.recall,
            key=lambda n: self._found(width, n * blocks_per_perm),
        )
        if num_perms == _MAX_CUTS:
            raise ValueError(
                f"{self} would take millions of blocks for {line_count} lines"
            )
        permutations = (
            rng.sample(range(HASH_BITS), blocks_per_perm * width)
            for _ in range(num_perms)
        )
        return [
            sum(1 << bit for bit in block)
            for perm in permutations
            for block in batched(perm, width)
        ]

    def are_close(self, left_col: str, right_col: str) -> Column:
        """Check whether the Hamming distance between two hashes is small enough to rule out a random collision."""
        distance = " + ".join(
            f"bit_count({left_col}[{word}] ^ {right_col}[{word}])"
            for word in range(_WORDS)
        )
        return F.expr(distance) <= HASH_BITS * min(
            2 * self.differing, (self.differing + 0.5) / 2
        )

    def _features(self) -> Column:
        """Extract words or n-grams. For n-grams, words are space-padded on both sides and short ones are kept whole."""
        if self.gram is None:
            return F.split("line", " ")
        inner_length = self.gram - 2
        ngram_pattern = F.lit(
            f"(?=( [^ ]{{1,{inner_length}}} |.[^ ]{{{inner_length}}}.))"
        )
        return F.regexp_extract_all(F.expr("concat(' ', line, ' ')"), ngram_pattern, 1)

    def _found(self, width: int, block_count: int) -> float:
        """Return the probability that at least one block matches, averaged over the Hamming distance distribution."""

        def weighted_recall(distance: int) -> float:
            weight = (
                math.comb(HASH_BITS, distance)
                * self.differing**distance
                * (1 - self.differing) ** (HASH_BITS - distance)
            )
            return weight * (
                1
                - (
                    1
                    - math.comb(HASH_BITS - distance, width)
                    / math.comb(HASH_BITS, width)
                )
                ** block_count
            )

        return sum(map(weighted_recall, range(HASH_BITS + 1)))


def _count_votes_per_triple(lines: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per three ``features``, with the lane offset (``toll``) and each word's even and odd bit counts.

    Three votes fit in two bits, so one addition covers thirty bit positions and only a third of the rows are aggregated.
    """
    words, slots = range(_WORDS), range(3)
    triples = lines.selectExpr(
        "*", "explode(sequence(0, size(features), 3)) AS turn"
    ).filter("turn < size(features)")
    hash_exprs = (
        f"xxhash64(get(features, turn + {slot})) AS hash_{slot}" for slot in slots
    )
    hashed = triples.selectExpr(
        *key, "turn", "least(size(features) - turn, 3) AS voters", *hash_exprs
    )
    vote_exprs = (
        f"IF(voters > {slot}, xxhash64({word}, hash_{slot}), 0L) AS vote_{word}_{slot}"
        for word in words
        for slot in slots
    )
    votes = hashed.selectExpr(
        *key,
        f"shiftright(voters + (turn & 1), 1) * {_LANE_LOW_BITS_MASK}L AS toll",
        *vote_exprs,
    )

    def bit_counts_sql(word: int, shift: int) -> str:
        return " + ".join(
            f"(shiftright(vote_{word}_{slot}, {shift}) & {_EVEN_BITS_MASK}L)"
            for slot in slots
        )

    count_exprs = (
        f"{bit_counts_sql(word, shift)} AS ones_{word}_{shift}"
        for word in words
        for shift in range(2)
    )
    return votes.selectExpr(*key, "toll", *count_exprs)


def bundle_blocks(blocks: Sequence[int]) -> list[tuple[int, ...]]:
    """Split the blocks into equal bundles of the largest size that divides the block count and fits in a row."""
    return list(
        batched(
            blocks,
            max(
                size
                for size in range(1, _BLOCKS_PER_ROW + 1)
                if len(blocks) % size == 0
            ),
        )
    )


def with_buckets(signed: DataFrame, bundles: Sequence[Sequence[int]]) -> DataFrame:
    """Emit each row once per bundle, replacing ``simhash`` with one bucket per block: a hash of its mask and bits."""
    words = range(_WORDS)
    slots = range(len(bundles[0]))

    def mask_struct_sql(bundle: Sequence[int]) -> str:
        masks = (
            f"{block >> WORD_BITS * word & (1 << WORD_BITS) - 1}L"
            for block in bundle
            for word in words
        )
        return f"struct({', '.join(masks)})"

    def bucket_sql(slot: int) -> str:
        block_id = " ^ ".join(f"mask_{slot}_{word}" for word in words)
        masked_bits = ", ".join(f"word_{word} & mask_{slot}_{word}" for word in words)
        return f"xxhash64({block_id}, {masked_bits}) AS bucket_{slot}"

    other_cols = [name for name in signed.columns if name != "simhash"]
    mask_aliases = ", ".join(f"mask_{slot}_{word}" for slot in slots for word in words)
    df = signed.selectExpr(
        *other_cols, *(f"simhash[{word}] AS word_{word}" for word in words)
    )
    df = df.selectExpr(
        "*",
        f"inline(array({', '.join(map(mask_struct_sql, bundles))})) AS ({mask_aliases})",
    )
    return df.selectExpr(*map(bucket_sql, slots), *other_cols)
