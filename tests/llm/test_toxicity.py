"""Tests for the compression-based toxicity classifier: held-out accuracy and edge cases."""

import math
import random

import numpy as np
import pytest

from tallyweek.llm import queries, toxicity
from tallyweek.llm.toxicity import fit_toxicity, score_toxicity
from tallyweek.operators.frames import create_small_df
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    get_executed_plan,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

# Synthetic insults, and a benign word that shares a prefix with one of them.
INSULTS = ("grumblewort", "snarkface", "dölpelkopf")
BENIGN_LOOKALIKE = "grumbles"


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(0)
    keyword_lists = [
        [rng.choice(INSULTS)] * (doc_id % 4 == 0) + [BENIGN_LOOKALIKE]
        for doc_id in range(400)
    ]
    texts = [
        " ".join(
            generate_random_words(rng, rng.randint(5, 99))
            + keywords
            + generate_random_words(rng, 9)
        )
        for keywords in keyword_lists
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(402)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
    ]
    return make_documents_df(
        spark, [*enumerate(texts), (400, None), (401, ""), (None, "x")]
    ), make_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples)


def test_classifies_held_out_documents_accurately(spark, large_site):
    label_by_doc_id = {row.doc_id: row.toxic for row in large_site.rows("labels")}
    scores = collect_rows(queries.toxicity_scores(spark, large_site.path))
    assert len(scores) == len(large_site.rows("documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    outcomes = [
        (label_by_doc_id[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in label_by_doc_id
    ]
    true_positives = outcomes.count((1, 1))
    # About 1 in 15 documents labelled toxic is junk text with no toxic words left, so expect some false negatives.
    assert (
        outcomes.count((1, 0)) <= 0.15 * true_positives
        and outcomes.count((0, 1)) <= 0.05 * true_positives
    )


def test_detects_insults_at_any_position_and_ignores_lookalike(spark, model):
    rng = random.Random(1)
    toxic_texts = [
        " ".join(
            [
                *generate_random_words(rng, length),
                "SnarkFace!",
                *generate_random_words(rng, 30),
            ]
        )
        for length in range(60)
    ]
    toxic_texts.append(
        " ".join([*10_000 * generate_random_words(rng, 20), *toxic_texts[:8]])
    )
    clean_texts = [
        " ".join([*generate_random_words(rng, length), BENIGN_LOOKALIKE])
        for length in range(60)
    ]
    scored_df = score_toxicity(
        make_documents_df(
            spark,
            [(1, text) for text in toxic_texts] + [(0, text) for text in clean_texts],
        ),
        model,
    )
    assert_rows_equal(
        scored_df.select("doc_id", "predicted"), 61 * [(1, 1)] + 60 * [(0, 0)]
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [(1, None), (2, ""), (3, " ?! "), *2 * [(None, "you snarkface")]]
    scored_df = score_toxicity(
        with_conflicting_columns(make_documents_df(spark, rows), "score", "plain"),
        model,
    )
    assert_conflicting_columns_preserved(scored_df, "plain")
    assert_rows_equal(
        scored_df.filter("predicted = 0").select("doc_id", "score"),
        [(1, 0.0), (2, 0.0), (3, 0.0)],
    )
    assert_rows_equal(score_toxicity(make_documents_df(spark, []), model), [])


def test_scoring_does_not_shuffle(spark, model):
    assert "Exchange" not in get_executed_plan(
        score_toxicity(spark.range(3).selectExpr("string(id) AS text"), model)
    )


def test_training_does_not_depend_on_partitioning(examples, model):
    assert fit_toxicity(*(df.repartition(5) for df in examples)) == model


@pytest.mark.parametrize("labels", [[], [(0, 1)]], ids=["no labels", "one class"])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, labels):
    docs_df = make_documents_df(spark, [(0, "you snarkface")])
    assert_rows_equal(
        score_toxicity(
            docs_df, fit_toxicity(docs_df, make_labels_df(spark, labels))
        ).select("score"),
        [(0.0,)],
    )


def reference_score(text: str, model) -> float:
    """Score by brute force: recode each byte, compress each window with both dictionaries, try all 48-window passages."""
    byte_permutation = np.random.RandomState(0).permutation(256).tolist()
    checksum = 0
    recoded = bytearray()
    for byte in f" {text} ".encode():
        checksum = 0 if byte == ord(" ") else (checksum + byte_permutation[byte]) % 256
        recoded.append(checksum)
    compress_toxic, compress_ordinary = map(
        toxicity._build_compressor, (model.toxic_dictionary, model.ordinary_dictionary)
    )
    windows = [
        bytes(recoded[start : start + 128] + bytes(32))
        for start in range(0, max(len(recoded) - 16, 1), 112)
    ]
    log_odds = [
        model.evidence[
            min(
                max(len(compress_ordinary(window)) - len(compress_toxic(window)), 0), 12
            )
        ]
        for window in windows
    ]
    passages = [
        log_odds[start : start + 48] for start in range(max(len(log_odds) - 47, 1))
    ]
    top_passage = max(passages, key=math.fsum)
    features = (
        1,
        math.asinh(sum(top_passage)),
        math.log1p(sum(max(x, 0) for x in top_passage)),
        math.log1p(len(top_passage)),
    )
    return 1 / (1 + math.exp(-math.sumprod(features, model.weights)))


def test_scores_match_reference_implementation(spark, examples):
    rng = random.Random(5)
    model = fit_toxicity(*examples)
    keyword_lists = [[], [BENIGN_LOOKALIKE], [INSULTS[0]], list(INSULTS)]
    texts = [
        " ".join(
            generate_random_words(rng, length)
            + keywords
            + generate_random_words(rng, 3)
        )
        for length in (0, 14, 2_000)
        for keywords in keyword_lists
    ]
    scored_df = score_toxicity(make_documents_df(spark, enumerate(texts)), model)
    assert_rows_equal(
        scored_df.select("doc_id", "score"),
        [(doc_id, reference_score(text, model)) for doc_id, text in enumerate(texts)],
    )
