"""Mix sources to target weights by systematic sampling, using native Spark operators.

Each document in a source is assigned a consecutive interval whose length is its expected copy count. The intervals
are shifted by a single random offset, and a document is emitted once for every integer in its interval. Documents
are sorted by size, so a source's sampled word count differs from its target by less than its longest document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweek.llm.rows import select_with_columns
from tallyweek.llm.text import word_count
from tallyweek.operators.frames import null_safe_join, create_small_df
from tallyweek.operators.ordering import with_global_index
from tallyweek.runtime.scratch import materialize

# Takes a DataFrame with one row per ``source`` and adds a ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]

# Documents with the same source and size are hashed into bands, which are subdivided into slices. Each window
# partition holds the bands of one size, the slices of one band or the documents of one slice.
_SLICES, _SLICES_PER_BAND = 1 << 16, 1 << 8
_CELL_KEY = ["source_key", "size", "band", "slice"]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source by name, falling back to ``default``."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        weights_df = create_small_df(
            sources_df.sparkSession, weights.items(), "source string, weight double"
        )
        return null_safe_join(sources_df, weights_df, ["source"], "left").fillna(
            default, "weight"
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        indexed_df = with_global_index(
            sources_df.withColumn("unnamed", F.isnull("source")),
            ["unnamed", "source"],
            "place",
        )
        weight = F.lit([float(weight) for weight in weights])[
            F.col("place") % len(weights)
        ]
        return indexed_df.withColumn("weight", weight).drop("unnamed", "place")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add size (word count), source_size, target (the source's target word count) and copies to every row.

    A budget of ``share`` times the total word count is allocated to sources by weight. Each target is capped at
    ``max_repeats`` times its source's size; the excess is redistributed by weight to the other sources, up to their
    caps. Copy counts are deterministic for the same rows and ``seed``, regardless of partitioning.

    Null is treated as a regular source, and null or negative weights count as 0. Null and empty texts have size 0
    and get no copies. Duplicate rows and rows with a null doc_id count as separate documents. Empty input produces
    empty output, and existing columns with the same names as the added ones are overwritten.
    """
    # Top-level columns can be pruned, unlike a struct, so text is shuffled only if the caller uses it downstream.
    input_aliases = [f"own_{i}" for i in range(len(docs.columns))]
    keyed_df = docs.select("*", "doc_id", "source", *_cell_columns(seed))
    keyed_df = keyed_df.toDF(
        *input_aliases, "doc_id", "source", *_CELL_KEY, "text_hash"
    )
    cell_counts = materialize(keyed_df.groupBy("source", *_CELL_KEY).count())
    size_counts = cell_counts.groupBy("source", "source_key", "size").agg(
        F.sum("count").alias("count")
    )
    sources_df = size_counts.groupBy("source", "source_key").agg(
        F.expr("sum(size * count) AS source_size")
    )
    targets_df = _with_targets(weighting(sources_df), share, max_repeats).select(
        "source_key", "source_size", "target"
    )

    size_offsets = size_counts.select(
        *_CELL_KEY[:2], _count_before(*_CELL_KEY[:2]).alias("smaller")
    ).join(targets_df, "source_key")
    bands_df = cell_counts.groupBy(*_CELL_KEY[:3]).agg(F.sum("count").alias("count"))
    bands_df = bands_df.select(
        *_CELL_KEY[:3], _count_before(*_CELL_KEY[:3]).alias("in_size")
    ).join(size_offsets, _CELL_KEY[:2])
    cell_offsets = cell_counts.select(
        *_CELL_KEY, _count_before(*_CELL_KEY).alias("in_band")
    ).join(bands_df, _CELL_KEY[:3])
    cell_row_number = F.row_number().over(
        Window.partitionBy(*_CELL_KEY).orderBy("doc_id", "text_hash")
    )
    indexed_df = keyed_df.join(cell_offsets, _CELL_KEY).withColumn(
        "place", F.expr("smaller + in_size + in_band") + cell_row_number
    )
    metric_cols = {name: F.col(name) for name in ("size", "source_size", "target")}
    return select_with_columns(
        indexed_df,
        zip(docs.columns, map(F.col, input_aliases)),
        **metric_cols,
        copies=_copy_count(seed),
    )


def mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus by exploding ``plan_mix`` into one row per copy, with a zero-based copy_no."""
    plan_df = plan_mix(docs, weighting, share, max_repeats, seed).filter("copies > 0")
    return plan_df.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _cell_columns(seed: int) -> list[Column]:
    """Build the cell key and text hash. source_key is never null, so a join and a window on it share one shuffle."""
    hash_bucket = F.xxhash64("doc_id", "text", F.lit(seed)).bitwiseAND(_SLICES - 1)
    return [
        F.coalesce(F.concat(F.lit("+"), "source"), F.lit("-")).alias("source_key"),
        F.coalesce(word_count("text"), F.lit(0)).alias("size"),
        hash_bucket.bitwiseAND(-_SLICES_PER_BAND).alias("band"),
        hash_bucket.alias("slice"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _count_before(*col_names: str) -> Column:
    """Return the exclusive running document count, ordered by the last column and partitioned by the others."""
    *partition_cols, order_col = col_names
    return F.sum("count").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    ) - F.col("count")


def _with_targets(sources_df: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add targets by increasing the words per unit of weight until uncapped sources absorb the remaining budget."""
    sources_df = materialize(
        sources_df.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
    )
    max_words = F.col("source_size") * max_repeats
    rate, prev_capped_count = 0.0, None
    while True:
        is_capped = F.col("weight") * rate >= max_words
        total_words, capped_count, capped_words, uncapped_weight = sources_df.select(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_words)),
            _deterministic_sum(~is_capped, "weight"),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources_df.withColumn(
                "target", F.least(F.col("weight") * rate, max_words)
            )
        rate = max(
            rate, (total_words * share - (capped_words or 0)) / float(uncapped_weight)
        )
        prev_capped_count = capped_count


def _deterministic_sum(wanted: Column, col_name: str) -> Column:
    """Sum ``col_name`` where ``wanted`` is true, using decimals because a sum of doubles depends on row order."""
    return F.sum(F.when(wanted, F.col(col_name).cast("decimal(38, 18)")))


def _copy_count(seed: int) -> Column:
    """Compute a document's copy count as the number of integers in its sampling interval.

    All documents in a source have the same expected copy count, so the prefix sum reduces to a product.
    The integer part is handled separately so that rounding error can never add an extra copy.
    """
    expected_copies = F.try_divide("target", "source_size")
    base_copies = F.floor(expected_copies)
    offset = F.shiftrightunsigned(F.xxhash64("source_key", F.lit(seed)), 11) / float(
        1 << 53
    )

    def count_integers_up_to(position: Column) -> Column:
        return F.floor(offset + position * (expected_copies - base_copies))

    extra_copies = count_integers_up_to(F.col("place")) - count_integers_up_to(
        F.col("place") - 1
    )
    return (
        F.when(F.col("size") > 0, base_copies + F.least(extra_copies, F.lit(1)))
        .otherwise(0)
        .cast("int")
    )
