"""Tests for text statistics and robust estimates against reference implementations. Texts and points are synthetic."""

import random
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweek.llm import quality_rules, robust_covariance
from tallyweek.llm.quality_rules import (
    STATISTICS,
    QualityModel,
    evaluate_quality,
    add_text_statistics,
    text_statistics,
)
from tallyweek.llm.queries import quality_verdicts
from tallyweek.llm.robust_covariance import (
    RobustCovariance,
    chi_square_quantile,
    chi_square_cdf,
    fit_groups,
)
from tallyweek.operators.frames import create_small_df
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, collect_rows

SCHEMA = "doc_id bigint, text string, lang string, source string"


def reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    duplicate_line_count = sum(line in lines[:i] for i, line in enumerate(lines))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        duplicate_line_count,
        len(repeated_positions),
        len(set(words)),
        len(lines),
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(["a a a a ", "a b ", "é😀#", "<|", *"\n\r\x0b\x1c\xa0\x85"]),
        max_size=30,
    )
)
def test_text_statistics_match_reference(fragments):
    assert text_statistics("".join(fragments).encode()) == reference_statistics(
        "".join(fragments)
    )


def test_chi_square_quantiles_match_published_tables():
    for probability, degrees_of_freedom, expected in (
        (0.95, 1, 3.841),
        (0.5, 2, 1.386),
        (0.975, 6, 14.449),
        (0.999, 7, 24.322),
    ):
        assert chi_square_quantile(probability, degrees_of_freedom) == pytest.approx(
            expected, abs=1e-3
        )


def fitted(
    spark, estimator: RobustCovariance, groups: dict[str, np.ndarray]
) -> dict[str, tuple]:
    """Fit the estimator and return the center and covariance of each group."""
    rows = [
        (name, point.tolist()) for name, points in groups.items() for point in points
    ]
    points_df = create_small_df(
        spark, rows, "group string, point array<double>"
    ).selectExpr("*", "xxhash64(point) AS lot")
    estimates = {}
    for name, center, whitening in collect_rows(
        fit_groups(points_df.repartition(3), estimator)
    ):
        whitening = np.reshape(whitening, (estimator.dimensions, -1))
        estimates[name] = np.array(center), np.linalg.inv(whitening.T @ whitening)
    return estimates


def test_small_group_estimates_match_exhaustive_subset_search(spark):
    rng, ridge = np.random.default_rng(0), 1e-3

    def compute_covariance(
        points: np.ndarray, support_fraction: float | None = None
    ) -> np.ndarray:
        consistency_factor = (
            1
            if support_fraction is None
            else support_fraction
            / chi_square_cdf(chi_square_quantile(support_fraction, 2), 4)
        )
        return consistency_factor * np.cov(points.T, bias=True) + ridge * np.eye(2)

    groups = {
        str(n): np.vstack([rng.normal(size=(11, 2)), rng.normal(n, 3, size=(3, 2))])
        for n in range(8)
    }
    for name, (center, covariance) in fitted(
        spark, RobustCovariance(2, ridge=ridge), groups
    ).items():
        points = groups[name]
        best_subset = min(
            map(np.array, combinations(points, 11)),
            key=lambda subset: np.linalg.det(compute_covariance(subset)),
        )
        offsets = points - best_subset.mean(axis=0)
        squared_distances = (
            offsets @ np.linalg.inv(compute_covariance(best_subset, 0.75)) * offsets
        ).sum(axis=1)
        inliers = points[squared_distances <= chi_square_quantile(0.975, 2)]
        assert np.allclose(center, inliers.mean(axis=0)) and np.allclose(
            covariance, compute_covariance(inliers, 0.975)
        )


def test_multi_block_estimate_is_robust_to_20_percent_outliers(
    spark, monkeypatch, eager_salting
):
    monkeypatch.setattr(robust_covariance, "BLOCK_POINTS", 150)
    rng = np.random.default_rng(1)
    true_covariance = np.array([[4, 1.8, 0], [1.8, 1, 0], [0, 0, 2]])
    points = np.vstack(
        [
            rng.multivariate_normal([5, 0, -1], true_covariance, 16_000),
            rng.normal(8, 1, size=(4_000, 3)),
        ]
    )
    center, covariance = fitted(
        spark, RobustCovariance(3, ridge=1e-6), {"large": points}
    )["large"]
    assert np.allclose(center, [5, 0, -1], atol=0.05) and np.allclose(
        covariance, true_covariance, rtol=0.1, atol=0.05
    )


def test_shapley_values_equal_mean_marginal_contribution_over_permutations(spark):
    rng = np.random.default_rng(2)
    (point, center), whitening = rng.normal(size=(2, 4)), np.tril(
        rng.normal(size=(4, 4))
    )

    def compute_squared_distance(features: tuple[int, ...]) -> float:
        return np.square(
            whitening @ ((point - center) * np.isin(range(4), features))
        ).sum()

    def compute_marginal_contribution(feature: int, order: tuple[int, ...]) -> float:
        return compute_squared_distance(
            order[: order.index(feature) + 1]
        ) - compute_squared_distance(order[: order.index(feature)])

    schema = "point array<double>, center array<double>, whitening array<double>"
    point_df = create_small_df(spark, [(point, center, whitening.ravel())], schema)
    expected = [
        np.mean(
            [
                compute_marginal_contribution(feature, order)
                for order in permutations(range(4))
            ]
        )
        for feature in range(4)
    ]
    assert np.allclose(
        point_df.select(robust_covariance.shapley_contributions("point", 4)).first()[0],
        expected,
    )


@pytest.mark.parametrize("most_broadcast", [1_000, 0], ids=["broadcast", "shuffled"])
def test_evaluates_quality_per_source_with_fallback_to_broader_groups(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(quality_rules, "BROADCAST_GROUPS", most_broadcast)
    rng = random.Random(0)

    def generate_texts(separator: str, count: int) -> list[str]:
        return [
            separator.join(generate_random_words(rng, rng.randint(40, 200)))
            for _ in range(count)
        ]

    cases = [
        (generate_texts(" ", 300), "en", "news", True, '{"lang":"en","source":"news"}'),
        (
            500 * generate_texts(" | ", 1),
            "en",
            "news",
            False,
            '{"lang":"en","source":"news"}',
        ),
        (generate_texts(" | ", 60), "en", None, True, '{"lang":"en","source":null}'),
        (generate_texts(" ", 2), "en", None, False, '{"lang":"en","source":null}'),
        (generate_texts(" | ", 3), "en", "tiny", False, '{"lang":"en"}'),
        (generate_texts(" ", 3), None, None, True, "{}"),
    ]
    rows = [
        (case_id, text, *case[1:3])
        for case_id, case in enumerate(cases)
        for text in case[0]
    ]
    result_df = evaluate_quality(
        add_text_statistics(create_small_df(spark, rows, SCHEMA))
    )
    expected = [
        (case_id, *case[3:], len(case[0])) for case_id, case in enumerate(cases)
    ]
    assert_rows_equal(
        result_df.groupBy("doc_id", "kept", "peer_group").count(), expected
    )
    assert_rows_equal(
        result_df.select("kept", "stands_out_by").distinct(),
        [(True, None), (False, "symbols")],
    )


def test_saved_model_filters_mostly_low_quality_batch(spark, out_dir, monkeypatch):
    def make_statistics_df(*cases: tuple[int, str, str | None, str]):
        rows = [
            (
                case_id,
                separator.join(generate_random_words(rng, rng.randint(40, 200))),
                lang,
                source,
            )
            for case_id, (count, separator, lang, source) in enumerate(cases)
            for _ in range(count)
        ]
        return add_text_statistics(
            create_small_df(spark, [*rows, (None, None, None, None)], SCHEMA)
        )

    rng = random.Random(2)
    QualityModel.fit(make_statistics_df((200, " ", "en", "news"))).write(out_dir)
    batch_df = make_statistics_df(
        (100, " | ", "en", "news"),
        (3, " ", "en", "news"),
        (1, " | ", "en", "new"),
        (1, " ", None, ""),
    )
    assert_rows_equal(
        QualityModel.read(spark, out_dir)
        .judge(batch_df)
        .groupBy("doc_id", "kept", "peer_group")
        .count(),
        [
            (0, False, '{"lang":"en","source":"news"}', 100),
            (1, True, '{"lang":"en","source":"news"}', 3),
            (2, False, '{"lang":"en"}', 1),
            (3, True, "{}", 1),
            (None, False, None, 1),
        ],
    )
    monkeypatch.setitem(quality_rules.COORDINATES, "length", ("ln(n_words)", 1.0))
    with pytest.raises(ValueError, match="other coordinates"):
        QualityModel.read(spark, out_dir)


def test_handles_edge_case_rows_boundary_values_and_conflicting_columns(spark):
    rng = random.Random(1)
    repeated_phrase = generate_random_words(rng, 15)
    long_text = " ".join(generate_random_words(rng, 200_000))
    cases = {
        None: False,
        "": False,
        " \n\n ": False,
        " ".join(generate_random_words(rng, 19)): False,
        " ".join(generate_random_words(rng, 20)): True,
        " ".join(
            [*repeated_phrase, *generate_random_words(rng, 70), *repeated_phrase]
        ): True,
        " ".join(
            [*repeated_phrase, *generate_random_words(rng, 69), *repeated_phrase]
        ): False,
        long_text: True,
        "spam " * 200_000: False,
    }
    docs_df = with_conflicting_columns(
        create_small_df(
            spark, 2 * [(None, text, None, None) for text in cases], SCHEMA
        ),
        "KEPT",
        "point",
    )
    result_df = evaluate_quality(add_text_statistics(docs_df))
    assert_conflicting_columns_preserved(result_df, "point")
    assert_rows_equal(
        result_df.select(*STATISTICS, "base_failed", "kept", "distance"),
        2
        * [
            (*reference_statistics(text), not should_keep, should_keep, None)
            for text, should_keep in cases.items()
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        evaluate_quality(add_text_statistics(create_small_df(spark, [], SCHEMA))), []
    )


def test_quality_verdicts_agree_with_held_out_labels(spark, large_site):
    verdicts = {
        row.doc_id: row
        for row in collect_rows(quality_verdicts(spark, large_site.path))
    }
    assert {doc_id: row[1:6] for doc_id, row in verdicts.items()} == {
        doc.doc_id: reference_statistics(doc.text)[:5]
        for doc in large_site.rows("documents")
    }
    labeled_verdicts = [
        (label.quality, verdicts[label.doc_id]) for label in large_site.rows("labels")
    ]
    confusion_matrix = Counter(
        (quality, row.kept) for quality, row in labeled_verdicts if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.002 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.03 * confusion_matrix[0, False]
    )
