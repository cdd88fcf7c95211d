"""Test bottom-k sketches against exact shingle sets. All texts are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tallyweek.llm import fingerprints
from tallyweek.llm.fingerprints import (
    estimate_containment,
    estimate_distinct_count,
    fingerprint_documents,
    merge_sketches_by_group,
    estimate_jaccard,
    sketch,
)
from tallyweek.operators.frames import create_small_df
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    get_executed_plan,
    generate_random_words,
    build_shingles,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows


def estimates(spark, pairs: list[tuple]) -> list:
    pairs_df = create_small_df(spark, pairs, "left string, right string")
    sketches_df = pairs_df.select(
        "*", sketch("left").alias("a"), sketch("right").alias("b")
    )
    left, right = F.col("a"), F.col("b")
    return collect_rows(
        sketches_df.select(
            "left",
            "right",
            estimate_jaccard(left, right),
            estimate_containment(left, right),
            estimate_distinct_count(left),
        )
    )


@pytest.mark.parametrize(
    ("length", "error"), [(120, 1e-12), (10_000, 0.17)], ids=["whole sets", "sampled"]
)
def test_estimates_match_exact_values_within_tolerance(spark, length, error):
    words = generate_random_words(random.Random(0), 3 * length)
    offsets = range(0, length + 1, length // 5)
    pairs = [
        (" ".join(words[:length]), " ".join(words[start : start + size]))
        for start in offsets
        for size in (length, 2 * length)
    ]
    for left, right, jaccard, containment, distinct_count in estimates(spark, pairs):
        left = build_shingles(left, 5)
        right = build_shingles(right, 5)
        assert jaccard == pytest.approx(
            len(left & right) / len(left | right), abs=error / 2
        )
        assert containment == pytest.approx(len(left & right) / len(left), abs=error)
        assert distinct_count == pytest.approx(len(left), rel=error)


def test_chunked_sketch_equals_global_bottom_k_hashes(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "_PART_SHINGLES", 7)
    text = " ".join(3 * generate_random_words(random.Random(1), 400))
    shingles_df = create_small_df(
        spark,
        [(shingle,) for shingle in build_shingles(text, 5)],
        "words array<string>",
    )
    hashes = sorted(
        row[0] for row in collect_rows(shingles_df.select(F.xxhash64("words")))
    )
    sketches_df = make_documents_df(spark, [(1, text)]).select(
        sketch("text"), sketch("text", k=1_000)
    )
    assert_rows_equal(sketches_df, [(tuple(hashes[:256]), tuple(hashes))])


def test_merged_sketches_equal_sketch_of_union(spark):
    words = generate_random_words(random.Random(2), 3_000)
    chunks = [
        (None, " ".join(words[start : start + 14])) for start in range(0, 2_996, 10)
    ] + [(1, "a"), (1, None), (2, "")]
    expected_df = fingerprint_documents(
        make_documents_df(spark, [(None, " ".join(words)), (1, "a"), (2, None)])
    )
    assert_rows_equal(
        merge_sketches_by_group(
            fingerprint_documents(make_documents_df(spark, chunks)), "doc_id"
        ),
        collect_rows(expected_df.select("doc_id", "sketch")),
    )


def test_handles_short_and_empty_texts(spark):
    cases = [
        (None, " ", 1.0, 1.0, 0.0),
        ("", "a", 0.0, 1.0, 0.0),
        ("a", "", 0.0, 0.0, 1.0),
        ("É b", "é\nB ", 1.0, 1.0, 1.0),
    ]
    cases += [
        ("a b", "b a", 0.0, 0.0, 1.0),
        ("x " * 300_000, "x x x x x", 1.0, 1.0, 1.0),
    ]
    assert set(estimates(spark, [case[:2] for case in cases])) == set(cases)


def test_fingerprinting_preserves_columns_without_shuffle_or_python_udf(spark):
    docs_df = with_conflicting_columns(
        spark.range(2).selectExpr(
            "NULL AS doc_id", "repeat('a ', int(id < 9)) AS text"
        ),
        "sketch",
    )
    result_df = fingerprint_documents(docs_df)
    assert_conflicting_columns_preserved(result_df)
    assert_rows_equal(
        result_df.select(
            "distinct_shingles", F.length(fingerprints.as_text(F.col("sketch")))
        ),
        2 * [(1.0, 16)],
    )
    assert "Exchange" not in get_executed_plan(
        result_df
    ) and "Python" not in get_executed_plan(result_df)
    assert_rows_equal(fingerprint_documents(make_documents_df(spark, [])), [])
