"""Test the Jaccard similarity join against a brute-force comparison of all document pairs."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyweek.llm import jaccard_join, queries
from tallyweek.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tallyweek.llm.prefix_filter import generate_signatures
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    apply_random_edits,
    find_connected_components,
    generate_random_words,
    build_shingles,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, count_shuffled_rows


def brute_force_jaccard_clusters(
    docs: list[tuple], width: int, threshold: str
) -> list[tuple]:
    shingles = [build_shingles(text, width) for _, text in docs]
    candidate_pairs = (
        (left, right)
        for left, right in combinations(range(len(docs)), 2)
        if not shingles[left].isdisjoint(shingles[right])
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if len(shingles[a] & shingles[b])
        >= Fraction(threshold) * len(shingles[a] | shingles[b])
    ]
    return [
        (
            docs[i][0],
            len(shingles[i]),
            min({docs[member][0] for member in component} - {None}, default=None),
        )
        for i, component in find_connected_components(range(len(docs)), edges).items()
    ]


@settings(deadline=None, max_examples=600)
@given(
    st.integers(1, 300),
    st.sampled_from(["0.1", "0.5", "0.8", "0.85", "1"]),
    st.booleans(),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_signature_with_sufficient_overlap_bound(
    overlap, threshold, unshared_are_rarest, seed
):
    rng, threshold = np.random.default_rng(seed), Fraction(threshold)
    union_size = int(overlap / threshold)
    tokens = rng.integers(0, 2**64, union_size, dtype=np.uint64)
    frequencies = rng.choice([2, 3, 5, 20, 21], union_size, p=rng.dirichlet(5 * [0.3]))
    if unshared_are_rarest:
        frequencies = -np.sort(-frequencies)
    split_index = rng.integers(overlap, union_size + 1)
    left, right = (
        dict(
            sorted(
                generate_signatures(
                    tokens[indices], frequencies[indices], threshold, (2, 10)
                )
            )
        )
        for indices in (np.r_[:split_index], np.r_[:overlap, split_index:union_size])
    )
    assert any(
        min(left[signature], right[signature]) >= overlap
        for signature in left.keys() & right.keys()
    )


def test_frequent_tokens_yield_linear_number_of_composite_signatures():
    tokens = np.random.default_rng(0).integers(0, 2**63, 20_000, dtype=np.uint64)
    rare_signatures, frequent_signatures = (
        dict(
            generate_signatures(
                tokens, np.full(20_000, frequency), Fraction("0.85"), (2, 10)
            )
        )
        for frequency in (2, 99)
    )
    assert len(rare_signatures) == 3_001 and rare_signatures.keys() <= set(
        tokens.tolist()
    )
    assert len(frequent_signatures) < 2 * len(
        tokens
    ) and frequent_signatures.keys().isdisjoint(tokens.tolist())


def test_query_matches_brute_force(spark, shared_site):
    docs = [doc[:2] for doc in shared_site.rows("documents")]
    assert_rows_equal(
        queries.near_duplicate_documents(spark, shared_site.path),
        brute_force_jaccard_clusters(docs, 4, "0.85"),
    )


@pytest.mark.parametrize(("width", "threshold"), [(4, "0.85"), (1, "0.5")])
def test_matches_brute_force_on_transitive_duplicates_shared_passages_and_edge_cases(
    spark, monkeypatch, eager_salting, width, threshold
):
    monkeypatch.setattr(jaccard_join, "BLOCK_BYTES", 30_000)
    rng = random.Random(width)
    base_words = generate_random_words(rng, 120)
    long_doc_words = generate_random_words(rng, 20_000)
    passages = [generate_random_words(rng, 25) for _ in range(4)]
    word_lists = [
        apply_random_edits(rng, base_words, num_edits)
        for num_edits in rng.choices(range(6), k=80)
    ] + [long_doc_words, apply_random_edits(rng, long_doc_words, 99)]
    word_lists += [long_doc_words[start : start + 60] for start in range(0, 120, 4)] + [
        long_doc_words[500:520],
        long_doc_words[500:523],
        long_doc_words[500:524],
    ]
    word_lists += [
        sum(rng.choices(passages, k=3), generate_random_words(rng, rng.randint(0, 9)))
        for _ in range(60)
    ]
    docs = [
        *enumerate(map(" ".join, word_lists)),
        (7, " ".join(passages[0])),
        (None, " ".join(base_words)),
        (None, "alone here"),
    ]
    edge_case_texts = [
        None,
        None,
        "",
        " \t\x0b\r\n",
        "a b",
        " A\x0c\nB ",
        "b a",
        "É",
        "é",
        "a\xa0b",
        "a\x1cb",
        "x x x x x x",
        "x x x x",
    ]
    docs += [*enumerate(edge_case_texts, -20), *2 * [(900, "one repeated row")]]
    result_df = jaccard_components(
        with_conflicting_columns(make_documents_df(spark, docs)),
        width,
        float(threshold),
        class_bounds=(3, 20),
    )
    assert_rows_equal(result_df, brute_force_jaccard_clusters(docs, width, threshold))


def test_keeps_one_row_per_duplicate_cluster(spark):
    rng = random.Random(0)
    words = generate_random_words(rng, 200)
    original = " ".join(words)
    near_duplicate = " ".join(apply_random_edits(rng, words, 2))
    expected = [
        (1, near_duplicate),
        (3, "twice"),
        (None, "no id"),
        (5, None),
        (5, None),
        (6, ""),
        (1, "same id, other text"),
    ]
    docs_df = make_documents_df(
        spark,
        [(2, original), (None, original), (3, "twice"), (None, "no id"), *expected],
    )
    result_df = drop_near_duplicates(
        with_conflicting_columns(docs_df, "stays", "repeat")
    )
    assert_conflicting_columns_preserved(result_df, "stays", "repeat")
    assert_rows_equal(result_df.select("doc_id", "text"), expected)


def test_prunes_dissimilar_variants_before_search(spark, monkeypatch):
    """A one-word edit stays above the similarity threshold; five edits fall below it despite sharing most shingles."""
    rng = random.Random(0)
    candidate_counts = []
    original_connected_groups = jaccard_join.connected_groups
    base_words = generate_random_words(rng, 150)

    def make_variant(num_edits: int) -> list[str]:
        edit_indices = rng.sample(range(4, 146, 4), num_edits)
        return [
            generate_random_words(rng, 1)[0] if index in edit_indices else word
            for index, word in enumerate(base_words)
        ]

    def spy_connected_groups(postings_df, *args):
        candidate_counts.append(postings_df.select("node").distinct().count())
        return original_connected_groups(postings_df, *args)

    monkeypatch.setattr(jaccard_join, "connected_groups", spy_connected_groups)
    docs = list(
        enumerate(map(" ".join, [base_words, *map(make_variant, 50 * [1] + 200 * [5])]))
    )
    assert_rows_equal(
        jaccard_components(make_documents_df(spark, docs), 4, 0.85),
        brute_force_jaccard_clusters(docs, 4, "0.85"),
    )
    assert candidate_counts == [51]


def test_single_unmatched_row_does_not_shuffle_all_texts(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    originals_df = spark.range(2_000).selectExpr(
        "id AS doc_id", "concat('text ', id) AS text"
    )
    docs_df = originals_df.withColumn(
        "text", F.expr("IF(doc_id = 7, 'rewritten', text)")
    )
    recorded_counts = []

    def fake_assign_groups(texts_df):
        recorded_counts.append((texts_df.count(), count_shuffled_rows(texts_df)))
        return texts_df.select(*jaccard_join.document_key(), F.lit(0).alias("group_id"))

    matches_df = jaccard_join.materialize(
        jaccard_join._match_to_originals(docs_df, originals_df)
    )
    jaccard_join._group_by_originals(
        docs_df, originals_df, matches_df, fake_assign_groups
    )
    ((row_count, shuffled_row_count),) = recorded_counts
    assert row_count == 2_000 and shuffled_row_count < 100


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(jaccard_components(make_documents_df(spark, [])), [])
