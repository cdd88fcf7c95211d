"""Document fingerprints: the k smallest hashes of a text's word shingles (a bottom-k sketch).

A sketch is an ascending array of distinct 64-bit hashes. The sketch of a union is the bottom k of the combined
sketches, so chunks of a text, or all documents from a source, can be merged without rescanning. A sketch with fewer
than k hashes contains its entire set, and estimates from such sketches are exact. Use the same k for all functions
in an analysis. Everything is implemented with native Spark expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweek.llm.text import bind, words

SKETCH_SIZE = 256

# Long texts are sketched in chunks of this many shingles to bound the number of hashes sorted at once.
_PART_SHINGLES = 4096

# Groups are merged by tree aggregation, with a fan-in of up to 2 ** 8 branches per level.
_BRANCH_BITS = 8
_MERGE_TREE_DEPTH = 4


def sketch(text: Column | str, k: int = SKETCH_SIZE, width: int = 5) -> Column:
    """Sketch the lowercased ``width``-word shingles. Shorter texts yield one shingle, or none if they have no words."""

    def sketch_tokens(tokens: Column) -> Column:
        shingle_count = F.greatest(F.size(tokens) - width + 1, F.lit(1))

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = F.sequence(
                chunk_start, F.least(chunk_start + _PART_SHINGLES - 1, shingle_count)
            )
            return merge(
                acc,
                F.transform(
                    starts, lambda start: F.xxhash64(F.slice(tokens, start, width))
                ),
                k,
            )

        chunk_starts = F.sequence(F.lit(1), shingle_count, F.lit(_PART_SHINGLES))
        return F.when(
            F.size(tokens) > 0, F.aggregate(chunk_starts, _empty_sketch(), merge_chunk)
        ).otherwise(_empty_sketch())

    return bind(words(F.lower(text)), sketch_tokens)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into a sketch of the union of their sets."""
    return _bottom_k(F.concat(left, right), k)


def estimate_distinct_count(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles, with a relative standard error of about 1 / sqrt(k)."""
    hash_space_fraction = (F.get(hashes, k - 1).cast("double") + 2.0**63) / 2.0**64
    return F.coalesce(
        F.try_divide(F.lit(k - 1), hash_space_fraction), F.size(hashes).cast("double")
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two sets. Two empty sets are equal, so their similarity is 1."""
    union_sample = F.array_union(
        _comparable_hashes(left, right, k), _comparable_hashes(right, left, k)
    )
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(left, right)), F.size(union_sample)),
        F.lit(1.0),
    )


def estimate_containment(
    part: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in ``part`` that are also in ``reference``, or 1 if ``part`` is empty.

    Returns null if ``reference`` is so much larger that no hash of ``part`` falls within its sketch's range.
    """
    containment = F.try_divide(
        F.size(F.array_intersect(part, reference)),
        F.size(_comparable_hashes(part, reference, k)),
    )
    return F.when(F.size(part) == 0, 1.0).otherwise(containment)


def as_text(hashes: Column) -> Column:
    """Encode a sketch as a lowercase hex string with 16 digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, width: int = 5
) -> DataFrame:
    """Add sketch and distinct_shingles columns computed from each row's full ``text``, without a shuffle.

    Null, empty and blank texts have an empty sketch and 0 shingles. Identical texts have identical sketches. Empty
    input produces empty output. Existing columns with these names are overwritten.
    """
    sketched = docs.withColumn("sketch", sketch("text", k, width))
    return sketched.withColumn(
        "distinct_shingles", estimate_distinct_count(F.col("sketch"), k)
    )


def merge_sketches_by_group(
    rows: DataFrame, group: str, k: int = SKETCH_SIZE
) -> DataFrame:
    """Return one merged (group, sketch) row per group. Null keys form a group, and null sketches count as empty.

    Tree aggregation collects at most a few hundred sketches at a time, even for groups with billions of rows.
    """
    branch = F.shiftrightunsigned(
        F.xxhash64("sketch"), 64 - _MERGE_TREE_DEPTH * _BRANCH_BITS
    )
    merged = rows.select(F.col(group).alias("key"), branch.alias("branch"), "sketch")
    for _ in range(_MERGE_TREE_DEPTH):
        parents = merged.groupBy(
            "key", F.shiftright("branch", _BRANCH_BITS).alias("branch")
        )
        merged = parents.agg(
            _bottom_k(F.flatten(F.collect_set("sketch")), k).alias("sketch")
        )
    return merged.select(F.col("key").alias(group), "sketch")


def _empty_sketch() -> Column:
    return F.array().cast("array<bigint>")


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def _comparable_hashes(hashes: Column, other: Column, k: int) -> Column:
    """Filter ``hashes`` to the range in which the ``other`` sketch contains every hash of its set."""
    upper_bound = F.coalesce(F.get(other, k - 1), F.lit(2**63 - 1))
    return bind(
        upper_bound, lambda limit: F.filter(hashes, lambda value: value <= limit)
    )
