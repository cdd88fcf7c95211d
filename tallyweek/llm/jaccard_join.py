"""Exact Jaccard similarity self-join on word shingle sets, using prefix filtering on token combinations.

1. Hash-partition documents into blocks. Each block counts its shingles and receives their global frequencies
   (``shingle_counts``). Shingles are then recomputed, because storing the hashes would take twice the corpus size.
2. Use the frequencies to generate signatures (``prefix_filter``). Most documents have too many unique shingles to
   match anything and are pruned here. Documents with identical sets collapse into one node.
3. Verify nodes that share a signature on their shared shingles, and group them into components (``linking``).

Shingles are identified by a 64-bit hash but counted under a shorter key. A collision on that key can only inflate a
count, which affects prefix ordering but never the result.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyweek.llm.linking import (
    find_connected_components,
    connected_groups,
    find_shared_postings,
    assign_component_ids,
    with_both_ends,
)
from tallyweek.llm.prefix_filter import generate_signatures
from tallyweek.llm.rows import DOCUMENT_KEY, document_key, pack_rows, unpack_rows
from tallyweek.llm.shingle_counts import MESSAGE_SCHEMA, Butterfly, compute_responses
from tallyweek.llm.text import null_to_empty
from tallyweek.operators.frames import union_by_name
from tallyweek.operators.screen import screened, with_bloom_filter_flag
from tallyweek.operators.skew import estimate_hot_keys, skew_join
from tallyweek.runtime.scratch import (
    freeing_shuffles,
    materialize,
    materialize_counted,
    materialize_with_metric,
    release,
)

# Target bytes of text per Python UDF call. Bounds memory usage without affecting results.
BLOCK_BYTES = 4 << 20

# Document frequencies above which shingles are combined into pairs and triples, respectively.
CLASS_BOUNDS = (32, 1024)

_PROFILE_SCHEMA = pa.schema(
    {
        "lacks_id": pa.bool_(),
        "known_id": pa.int64(),
        "text_hash": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "shared": pa.list_(pa.int64()),
        "buckets": pa.list_(pa.int64()),
        "reaches": pa.list_(pa.int32()),
    }
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    class_bounds: Sequence[int] = CLASS_BOUNDS,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every (doc_id, text) row.

    Each document is represented by its distinct ``width``-word shingles, with A-Z lowercased; shorter texts yield one
    shingle. Documents are linked if the Jaccard similarity of their sets is at least ``threshold``, and component_id
    is the minimum doc_id in the connected component. ``class_bounds`` only affects performance.

    Null, empty and blank texts have an empty set and no links. Each row is a separate document, even if its doc_id is
    duplicated or null; component_id is null only if all ids in the component are null. Other columns are ignored
    regardless of name. Empty input produces empty output.
    """
    members = _assign_components(docs, width, threshold, class_bounds)
    return members.selectExpr(
        "IF(lacks_id, NULL, known_id) AS doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    class_bounds: Sequence[int] = CLASS_BOUNDS,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep the full row with the smallest doc_id (nulls last) from each ``jaccard_components`` component.

    Rows without words are always kept. Ties on doc_id are broken by text hash. Empty input produces empty output.

    Rows are always compared on their current text, but line deduplication removes the overlap that identifies
    duplicates. After that step, pass the unmodified documents as ``originals`` to also link rows whose original texts
    were similar. A row matches an original if its id identifies exactly one and all its lines appear in it; otherwise
    its current text is used. Originals with no matching row in ``docs`` are ignored.
    """

    def find_group_members(texts: DataFrame) -> DataFrame:
        return _assign_components(texts, width, threshold, class_bounds).where(
            "group_id IS NOT NULL"
        )

    members = (
        find_group_members(docs)
        .groupBy(*DOCUMENT_KEY, "group_id")
        .agg(F.count("*").alias("rows"))
    )
    if originals is not None:
        originals = originals.select("doc_id", "text")
        lineage, modified_count = materialize_with_metric(
            _match_to_originals(docs, originals),
            F.expr("count_if(earlier <> text_hash)"),
        )
        if modified_count:
            members = _merge_groupings(
                members,
                _group_by_originals(docs, originals, lineage, find_group_members),
            )
        release(lineage)
    representatives = members.groupBy("group_id").agg(
        F.min(F.struct(*DOCUMENT_KEY)).alias("first")
    )
    keep_flags = members.selectExpr(*DOCUMENT_KEY, "rows", "false AS stays")
    keep_flags = keep_flags.union(representatives.selectExpr("first.*", "0", "true"))
    decisions = keep_flags.groupBy(*DOCUMENT_KEY).agg(
        F.sum("rows").alias("rows"), F.bool_or("stays").alias("stays")
    )
    packed = pack_rows(docs, *document_key()).join(
        materialize(decisions).hint("shuffle_hash"), DOCUMENT_KEY, "left"
    )
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy(
            F.expr("IF(rows > 1, to_json(row), '')")
        )
    )
    return unpack_rows(
        packed.withColumn("repeat", row_number).where(
            "stays IS NULL OR (stays AND repeat = 1)"
        )
    )


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
    )
    end_offsets = np.searchsorted(
        pc.list_parent_indices(tokens).filter(is_word),
        np.arange(len(texts)),
        side="right",
    )
    return [
        _hash_shingles(word_hashes, width)
        for word_hashes in np.split(hashes[words.indices.to_numpy()], end_offsets)[:-1]
    ]


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    shingle_count = max(len(word_hashes) - width + 1, min(len(word_hashes), 1))
    hashes = np.zeros(shingle_count, np.uint64)
    for offset in range(min(width, len(word_hashes))):
        hashes = (
            hashes ^ word_hashes[offset : offset + shingle_count]
        ) * _ODD_MULTIPLIER
        hashes ^= hashes >> 32
    hashes.sort()
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _assign_components(
    docs: DataFrame, width: int, threshold: float, class_bounds: Sequence[int]
) -> DataFrame:
    """Return each row's document key, n_shingles, component_id and group_id (null for known singletons)."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the width at least 1"
        )
    exact_threshold = Fraction(str(threshold))
    profiles, profile_count = materialize_counted(
        _build_profiles(docs, width, exact_threshold, sorted(class_bounds))
    )
    shingle_sets = profiles.where("digest IS NOT NULL").groupBy("digest")
    shingle_sets = materialize(
        shingle_sets.agg(
            F.expr("min(node) FILTER (WHERE is_signed) AS node"),
            F.expr("min(known_id) FILTER (WHERE NOT lacks_id) AS first_id"),
        )
    )
    components = assign_component_ids(
        shingle_sets,
        _group_similar_sets(profiles.where("is_signed"), shingle_sets, exact_threshold),
    )
    # Known singletons have a null digest. Use their node id as the join key to avoid skew.
    keyed = profiles.withColumn(
        "digest", F.expr("coalesce(digest, binary(string(node)))")
    )
    lookup = components.select("digest", "group_id", "component_id")
    joined = skew_join(
        keyed,
        lookup,
        ["digest"],
        ["node"],
        "left",
        estimate_hot_keys(keyed, ["digest"], profile_count),
    )
    component_id_expr = (
        "coalesce(component_id, IF(lacks_id, NULL, known_id)) AS component_id"
    )
    return joined.selectExpr(*DOCUMENT_KEY, "n_shingles", "group_id", component_id_expr)


def _match_to_originals(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return each document key's row count, whether it derives from an original, and that text's hash (or its own)."""
    line_hashes = F.transform(
        F.split("text", "\n"), lambda line: F.xxhash64(line)
    ).alias("lines")
    originals_by_id = (
        originals.select(*document_key(), line_hashes)
        .where("NOT lacks_id")
        .groupBy("lacks_id", "known_id")
    )
    is_unique = F.expr("min(text_hash) = max(text_hash) AS is_unique")
    originals_by_id = originals_by_id.agg(
        F.expr("first(struct(text_hash, lines)) AS original"), is_unique
    )
    is_derived_expr = "(is_unique AND size(array_except(lines, original.lines)) = 0) IS TRUE AS is_remnant"
    lineage = (
        docs.groupBy(*document_key(), line_hashes)
        .count()
        .join(originals_by_id, ["lacks_id", "known_id"], "left")
    )
    original_hash_expr = "IF(is_remnant, original.text_hash, text_hash) AS earlier"
    return lineage.selectExpr("*", is_derived_expr).selectExpr(
        *DOCUMENT_KEY, "count AS rows", "is_remnant", original_hash_expr
    )


def _group_by_originals(
    docs: DataFrame,
    originals: DataFrame,
    lineage: DataFrame,
    find_group_members: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the ``lineage`` keys whose original text may have a near-duplicate, with that text's group_id."""
    keyed = originals.select("*", *document_key())
    join_keys = ["lacks_id", "known_id", "earlier"]
    dropped_keys, dropped_count = materialize_counted(
        keyed.select(*DOCUMENT_KEY).subtract(
            lineage.where("is_remnant").select(*join_keys)
        )
    )
    # Most originals still have a matching row, so the Bloom filter lets their texts bypass the join shuffle.
    flagged = with_bloom_filter_flag(keyed, dropped_keys, DOCUMENT_KEY, dropped_count)
    # Use an outer join because Spark would push an anti join below the Bloom filter.
    maybe_dropped = flagged.where("is_likely").join(
        dropped_keys.withColumn("is_gone", F.lit(True)), DOCUMENT_KEY, "left"
    )
    texts = union_by_name(
        flagged.where("NOT is_likely"), maybe_dropped.where("is_gone IS NULL")
    ).select("doc_id", "text")
    unmatched = lineage.where("NOT is_remnant")
    if unmatched_count := unmatched.count():
        candidates = screened(
            docs.select("doc_id", "text", *document_key()),
            unmatched,
            DOCUMENT_KEY,
            unmatched_count,
        )
        texts = texts.union(
            candidates.join(unmatched, DOCUMENT_KEY, "semi").select("doc_id", "text")
        )
    groups = find_group_members(texts).select(*DOCUMENT_KEY, "group_id").distinct()
    release(dropped_keys)
    return lineage.join(groups.toDF(*join_keys, "group_id"), join_keys)


def _merge_groupings(members: DataFrame, other_members: DataFrame) -> DataFrame:
    """Combine two groupings of document keys with their row counts, merging groups that share a key."""
    join_keys = [*DOCUMENT_KEY, "rows"]
    edges = members.join(
        other_members.selectExpr(*join_keys, "-1 - group_id AS other"),
        join_keys,
        "full",
    )
    edges, edge_count = materialize_counted(
        edges.selectExpr(*join_keys, "coalesce(group_id, other) AS node", "other")
    )
    groups = find_connected_components(edges.where("node <> other"))
    joined = skew_join(
        edges,
        groups,
        ["node"],
        DOCUMENT_KEY,
        "left",
        estimate_hot_keys(edges, ["node"], edge_count),
    )
    return joined.selectExpr(*join_keys, "coalesce(group_id, node) AS group_id")


def _group_similar_sets(
    signatures: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    def meets_threshold(overlap: Column, size: Column, other_size: Column) -> Column:
        return threshold.denominator * overlap.cast("bigint") >= threshold.numerator * (
            size + other_size - overlap
        )

    def passes_positional_filter(left: Column, right: Column) -> Column:
        return meets_threshold(F.least(left.reach, right.reach), left.size, right.size)

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        overlap = F.size(F.array_intersect("shared", "other_shared"))
        enriched_pairs = with_both_ends(pairs, signatures, ["shared", "n_shingles"])
        return enriched_pairs.where(
            meets_threshold(overlap, F.col("n_shingles"), F.col("other_n_shingles"))
        )

    distinct_signatures = materialize(
        signatures.join(shingle_sets.select("node"), "node").select(
            "node", "n_shingles", "buckets", "reaches"
        )
    )
    entries = distinct_signatures.select(
        "node", "n_shingles", F.inline(F.arrays_zip("buckets", "reaches"))
    )
    entries = entries.selectExpr(
        "buckets AS bucket",
        "node",
        "struct(n_shingles AS size, reaches AS reach) AS traits",
    )
    # Prune against each bucket's best-case match: its minimum set size and maximum possible overlap (reach).
    best_case = F.expr(
        "struct(min(traits.size) AS size, max(traits.reach) AS reach) AS ideal"
    )
    postings, posting_count = find_shared_postings(entries, best_case)
    candidates = postings.where(
        passes_positional_filter(F.col("traits"), F.col("ideal"))
    ).drop("ideal")
    groups = connected_groups(
        candidates,
        posting_count,
        passes_positional_filter,
        verify_pairs,
        lambda stats: stats.reach / stats.size,
    )
    release(distinct_signatures, postings)
    return groups


def _build_profiles(
    docs: DataFrame, width: int, threshold: Fraction, class_bounds: Sequence[int]
) -> DataFrame:
    """Build a ``_PROFILE_SCHEMA`` row per document. ``node`` ids are arbitrary and only stable once materialized."""
    texts = docs.select(*document_key(), null_to_empty("text").alias("text"))
    with freeing_shuffles(docs.sparkSession):
        byte_count = texts.select(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    block_count = max(
        math.ceil(byte_count / BLOCK_BYTES),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    butterfly = Butterfly.for_blocks(block_count)
    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(butterfly.width))
    ).groupBy("block")

    def count_shingles(block: pa.Table) -> pa.Table:
        shingle_sets = build_shingle_sets(block["text"].combine_chunks(), width)
        return butterfly.counts_of(
            block["block"][0].as_py(), np.concatenate(shingle_sets)
        )

    def profile_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        shingle_sets = build_shingle_sets(block["text"].combine_chunks(), width)
        doc_frequencies = np.split(
            butterfly.totals_of(np.concatenate(shingle_sets), responses),
            np.cumsum(list(map(len, shingle_sets)))[:-1],
        )
        return _build_block_profiles(
            block, shingle_sets, doc_frequencies, threshold, class_bounds
        )

    responses = compute_responses(
        blocks.applyInArrow(count_shingles, from_arrow_schema(MESSAGE_SCHEMA)),
        butterfly,
    )
    profiles = blocks.cogroup(responses.groupBy("sender")).applyInArrow(
        profile_block, from_arrow_schema(_PROFILE_SCHEMA)
    )
    return profiles.selectExpr(
        "*", "shared IS NOT NULL AS is_signed", "monotonically_increasing_id() AS node"
    )


def _build_block_profiles(
    block: pa.Table,
    shingle_sets: list[np.ndarray],
    doc_frequencies: list[np.ndarray],
    threshold: Fraction,
    class_bounds: Sequence[int],
) -> pa.Table:
    """Profile a block, adding a set digest to each potential duplicate and signatures to the first per digest."""
    profiles = block.select(DOCUMENT_KEY).to_pylist()
    seen_digests = set()
    for profile, tokens, frequencies in zip(
        profiles, shingle_sets, doc_frequencies, strict=True
    ):
        profile["n_shingles"] = len(tokens)
        shared = tokens[frequencies > 1]
        if len(shared) == 0 or len(shared) < threshold * len(tokens):
            continue
        profile["digest"] = digest = xxhash.xxh3_128_digest(tokens)
        if digest not in seen_digests:
            seen_digests.add(digest)
            overlap_bounds = dict(
                sorted(
                    generate_signatures(tokens, frequencies, threshold, class_bounds)
                )
            )
            profile.update(
                shared=shared.view(np.int64),
                buckets=list(overlap_bounds),
                reaches=list(overlap_bounds.values()),
            )
    return pa.Table.from_pylist(profiles, _PROFILE_SCHEMA)
