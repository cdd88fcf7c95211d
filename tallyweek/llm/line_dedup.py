"""Corpus-wide fuzzy line deduplication using SimHash blocking, exact edit distance and connected components.

Each distinct line is normalized and materialized once with a unique ``node`` id. Lines with the same normalized form
are grouped up front. One representative per form gets a signature (``simhash``), and lines that share a block are
verified and linked (``linking``). Occurrences join to their line on a 128-bit hash. Uses only native Spark operators.
"""

import math
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweek.llm.edit_distance import within_edit_distance
from tallyweek.llm.linking import (
    connected_groups,
    split_shared_postings,
    with_both_ends,
)
from tallyweek.llm.repeats import likely_shared
from tallyweek.llm.rows import DOCUMENT_KEY, document_key, pack_rows, unpack_rows
from tallyweek.llm.simhash import SimHashSearch, bundle_blocks, with_buckets
from tallyweek.llm.text import bind, normalize_text
from tallyweek.operators.frames import with_optimizer_barrier, partition_count
from tallyweek.operators.screen import screened
from tallyweek.operators.skew import estimate_hot_keys, skew_join
from tallyweek.runtime.scratch import (
    materialize,
    materialize_counted,
    materialize_with_metric,
    release,
    union_materialized,
)

# All blocks are searched, but large corpora are processed in multiple passes to bound shuffle disk usage.
_BLOCKS_PER_PASS = 33
_POSTINGS_PER_PASS = 1 << 24

# Verifying one pair of lines costs at least as much as joining this many rows.
_CHECK_ROWS = 200

# Lengths are binned so that similar lines are at most this many levels apart. More levels only cost key space.
_LEVEL_GAP = 4

_RAW_LINE_KEY = ["spelling_hash", "spelling_check"]
_NORMALIZED_LINE_KEY = ["form_hash", "form_check"]


def dedup_lines(
    docs: DataFrame,
    min_similarity: float = 0.9,
    search: SimHashSearch = SimHashSearch(),
) -> DataFrame:
    """Remove lines from each ``text`` that are exact or near duplicates of an earlier line in the corpus.

    Lines are split on line feeds and normalized to ignore case and punctuation. Two lines are linked if and only if
    1 - edit distance / longer length >= ``min_similarity`` and ``search`` yields them as a candidate pair, which is
    guaranteed if they have the same words. The first occurrence in each connected component, ordered by doc_id and
    position, is kept verbatim.

    Returns every row with its updated text, n_lines (before removal) and removed_lines (ascending 0-based positions),
    overwriting existing columns with those names. Lines without a letter or digit are always kept. Null text stays
    null and has no lines. Empty input produces empty output. Null doc_ids sort last. Rows with the same doc_id and
    text are treated as one document and get the same result; other ties on doc_id are broken by text hash.

    Very long lines are compared in full. Common prefixes and suffixes are nearly free, as are scattered edits within
    the limit; a pair that just exceeds the limit takes time quadratic in the length of the differing section.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    removals = _find_lines_to_remove(docs, min_similarity, search).hint("shuffle_hash")
    packed = pack_rows(docs, *document_key()).join(removals, DOCUMENT_KEY, "left")
    lines = F.col("lines")
    removed_positions = F.coalesce("removed", F.array().cast("array<int>"))
    return unpack_rows(
        packed.withColumn("lines", F.split("row.text", "\n")),
        text=F.when(
            F.size(removed_positions) > 0,
            _join_remaining_lines(lines, removed_positions),
        ).otherwise(F.col("row.text")),
        n_lines=F.coalesce(F.array_size(lines), F.lit(0)),
        removed_lines=removed_positions,
    )


def _find_lines_to_remove(
    docs: DataFrame, min_similarity: float, search: SimHashSearch
) -> DataFrame:
    """Return the line positions to remove for each document that has a line in a duplicate group."""
    texts = docs.select(*document_key(), "text")
    occurrences = texts.select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    lines, line_count = materialize_counted(_distinct_lines(occurrences))
    variants = _find_line_variants(lines)
    groups = _group_similar_lines(lines, line_count, variants, min_similarity, search)

    canonicalized = lines.join(variants, "node", "left").selectExpr(
        *_RAW_LINE_KEY,
        "copies",
        "copies > 1 OR first_node IS NOT NULL AS repeats",
        "coalesce(first_node, node) AS node"
    )
    joined = skew_join(
        canonicalized,
        groups,
        ["node"],
        _RAW_LINE_KEY,
        "left",
        estimate_hot_keys(variants, ["first_node"], line_count),
    )
    duplicates = joined.filter("repeats OR group_id IS NOT NULL")
    duplicates = duplicates.selectExpr(
        *_RAW_LINE_KEY, "copies", "coalesce(group_id, node) AS group_id"
    )
    duplicates, (key_count, occurrence_count) = materialize_with_metric(
        duplicates, F.expr("struct(count(1), coalesce(sum(copies), 0))")
    )
    release(lines, variants, groups)

    candidates = screened(
        occurrences.withColumns(_line_hash_columns(_RAW_LINE_KEY)).drop("line"),
        duplicates,
        _RAW_LINE_KEY,
        key_count,
    )
    hot_keys = estimate_hot_keys(
        duplicates, _RAW_LINE_KEY, occurrence_count, weight="copies"
    )
    members = skew_join(
        candidates, duplicates, _RAW_LINE_KEY, [*DOCUMENT_KEY, "position"], hot=hot_keys
    )
    members = materialize(members.select("group_id", *DOCUMENT_KEY, "position"))
    release(duplicates)

    first_occurrences = members.groupBy("group_id").agg(
        F.min(F.struct(*DOCUMENT_KEY, "position")).alias("first")
    )
    keep_flags = members.selectExpr(*DOCUMENT_KEY, "position", "false AS stays").union(
        first_occurrences.selectExpr("first.*", "true")
    )
    removed_positions = F.array_except(
        F.collect_set("position"),
        F.collect_set(F.when(F.col("stays"), F.col("position"))),
    )
    return keep_flags.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(removed_positions).alias("removed")
    )


def _line_hash_columns(names: list[str]) -> dict[str, Column]:
    return {name: F.xxhash64(F.lit(seed), "line") for seed, name in enumerate(names)}


def _distinct_lines(occurrences: DataFrame) -> DataFrame:
    """Return each distinct raw line's occurrence count, normalized ``line`` and node id (stable once materialized)."""
    raw_lines = (
        occurrences.groupBy("line")
        .agg(F.count("*").alias("copies"))
        .withColumns(_line_hash_columns(_RAW_LINE_KEY))
    )
    normalized = with_optimizer_barrier(
        raw_lines.withColumn("line", normalize_text("line")), "line"
    ).filter("line <> ''")
    return normalized.withColumns(
        {
            **_line_hash_columns(_NORMALIZED_LINE_KEY),
            "length": F.length("line"),
            "node": F.monotonically_increasing_id(),
        }
    )


def _find_line_variants(lines: DataFrame) -> DataFrame:
    """Return a materialized (node, first_node) mapping for lines whose normalized form has multiple raw variants."""
    forms = (
        lines.groupBy(*_NORMALIZED_LINE_KEY)
        .agg(F.min("node").alias("first_node"), F.count("*").alias("ways"))
        .filter("ways > 1")
    )
    forms, (form_count, variant_count) = materialize_with_metric(
        forms, F.expr("struct(count(1), coalesce(sum(ways), 0))")
    )
    candidates = screened(
        lines.select(*_NORMALIZED_LINE_KEY, "node"),
        forms,
        _NORMALIZED_LINE_KEY,
        form_count,
    )
    hot_keys = estimate_hot_keys(forms, _NORMALIZED_LINE_KEY, variant_count, "ways")
    variants = materialize(
        skew_join(
            candidates, forms, _NORMALIZED_LINE_KEY, ["node"], hot=hot_keys
        ).select("node", "first_node")
    )
    release(forms)
    return variants


def _group_similar_lines(
    lines: DataFrame,
    line_count: int,
    variants: DataFrame,
    min_similarity: float,
    search: SimHashSearch,
) -> DataFrame:
    """Return (node, group_id) for the representative line of each normalized form that has a near-duplicate."""

    def max_edit_distance(*lengths: Column) -> Column:
        return F.floor(
            F.greatest(*lengths, F.lit(0))
            * (1 - F.lit(min_similarity).cast("decimal(7, 6)"))
        ).cast("int")

    def passes_length_filter(length: Column, other_length: Column) -> Column:
        return F.abs(length - other_length) <= max_edit_distance(length, other_length)

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        candidates = with_both_ends(pairs, signatures, ["simhash"]).filter(
            search.are_close("simhash", "other_simhash")
        )
        line_pairs = with_both_ends(
            candidates.select("node", "other"), lines, ["line"], _CHECK_ROWS
        )
        is_link = within_edit_distance(
            F.col("line"),
            F.col("other_line"),
            max_edit_distance(F.length("line"), F.length("other_line")),
        )
        # Repartition explicitly: Spark would size these tasks by their small input rather than their CPU cost.
        checked = line_pairs.repartition(
            partition_count(line_pairs), "node", "other"
        ).withColumn("is_link", is_link)
        return with_optimizer_barrier(checked, "is_link").filter("is_link")

    eligible_lines = lines.filter(max_edit_distance(F.col("length")) > 0).selectExpr(
        "node", "length AS traits", "line"
    )
    signatures = search.sign(eligible_lines.repartition(partition_count(lines), "node"))
    signatures = materialize(
        signatures.join(variants.filter("node <> first_node"), "node", "left_anti")
    )
    bundles = bundle_blocks(search.blocks(line_count))
    bundle_batches = batched(
        bundles,
        max(_BLOCKS_PER_PASS, _POSTINGS_PER_PASS // (line_count + 1))
        // len(bundles[0]),
    )
    length_binned = signatures.withColumn(
        "level", _length_level(F.col("traits"), min_similarity)
    )
    posting_batches = [
        likely_shared(
            length_binned,
            partial(with_buckets, bundles=batch),
            line_count * sum(map(len, batch)),
            _LEVEL_GAP,
        )
        for batch in bundle_batches
    ]
    large_bucket_postings, direct_pairs, posting_count = split_shared_postings(
        union_materialized(*posting_batches)
    )
    release(*posting_batches)
    groups = connected_groups(
        large_bucket_postings,
        posting_count,
        passes_length_filter,
        verify_pairs,
        couples=direct_pairs,
    )
    release(signatures, large_bucket_postings, direct_pairs)
    return groups


def _length_level(length: Column, min_similarity: float) -> Column:
    """Bin lengths on a log scale. Similar lines have a length ratio of at least ``min_similarity``, up to rounding."""
    min_ratio = max(min_similarity - 1e-6, 1e-12)
    return F.floor(F.log(length) * (_LEVEL_GAP / -math.log(min_ratio)))


def _join_remaining_lines(lines: Column, removed_positions: Column) -> Column:
    def join_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return bind(lines, join_lines)
