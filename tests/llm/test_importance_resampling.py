"""Test importance resampling against a reference implementation that builds every n-gram. All texts are synthetic."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweek.llm.importance_resampling import (
    HashedNgrams,
    ImportanceModel,
    draw,
    resample,
)
from tallyweek.llm.queries import importance_sample
from tallyweek.operators.frames import create_small_df
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

WEIGHTED_SCHEMA = "doc_id bigint, n_words bigint, weight bigint"


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def hash_ngrams(text: str | None) -> list[int]:
    words = tokenize(text)
    ngrams = (words[i : i + n] for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return [zlib.crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]


def compute_gumbel_noise(doc_id: int | None) -> int:
    id_hash = int(
        hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[
            :8
        ],
        16,
    )
    return math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 4294967296)))


def reference_resample(
    docs: list[tuple], target_texts: list[str | None], percent: int = 5
) -> list[tuple]:
    features = [hash_ngrams(text) for _, text in docs]
    source_counts = Counter(bucket for buckets in features for bucket in buckets)
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    source_total = source_counts.total() + 10_000.0
    target_total = target_counts.total() + 10_000.0
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1)
                * source_total
                / ((count + 1) * target_total)
            )
        )
        for bucket, count in source_counts.items()
    }
    weights = [sum(map(log_ratios.get, buckets)) for buckets in features]
    scores = [
        weight + compute_gumbel_noise(doc_id)
        for (doc_id, _), weight in zip(docs, weights)
    ]
    eligible_indices = [
        i for i, (_, text) in enumerate(docs) if len(tokenize(text)) >= 20
    ]
    eligible_indices.sort(
        key=lambda i: (-scores[i], docs[i][0] is None, docs[i][0] or 0)
    )
    ranks = {
        i: rank
        for rank, i in enumerate(
            eligible_indices[: percent * len(eligible_indices) // 100], 1
        )
    }
    return [
        (docs[i][0], len(features[i]), weights[i], scores[i], ranks.get(i))
        for i in range(len(docs))
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text(st.characters(max_codepoint=0xFF) | st.sampled_from("İ😀  ")))
def test_incremental_checksums_match_joined_ngram_checksums(text):
    featurizer = HashedNgrams()
    assert list(featurizer.of(featurizer.words(text.encode()))) == hash_ngrams(text)


def test_query_matches_reference(spark, shared_site):
    docs = [(doc.doc_id, doc.text) for doc in shared_site.rows("documents")]
    expected = reference_resample(
        docs, [item.text for item in shared_site.rows("benchmark")]
    )
    assert any(row[-1] for row in expected)
    assert_rows_equal(importance_sample(spark, shared_site.path), expected)


@pytest.mark.parametrize(
    "target", [[], [None, "", "Ein kurzer Text, ÄÖ"]], ids=["no target", "odd target"]
)
def test_handles_edge_case_rows_and_conflicting_columns(spark, target):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "?!",
        "a",
        *(
            " ".join(generate_random_words(rng, length))
            for length in (2, 19, 20, 30, 40, 100_000)
        ),
    ]
    docs = [*enumerate(texts), *2 * [(None, texts[7]), (-4, texts[8])]]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, docs), "Weight", "RANK", "shortfall", "figures"
    )
    ranked_df = draw(
        ImportanceModel.fit(docs_df, make_documents_df(spark, enumerate(target))).weigh(
            docs_df
        ),
        share=0.7,
    )
    assert_conflicting_columns_preserved(ranked_df, "shortfall", "figures")
    assert_rows_equal(
        ranked_df.select("doc_id", "n_features", "weight", "score", "rank"),
        reference_resample(docs, target, 70),
    )


def test_breaks_score_ties_by_lowest_doc_id(spark):
    weighted_df = create_small_df(
        spark,
        [(doc_id, 20, -compute_gumbel_noise(doc_id)) for doc_id in [None, *range(99)]],
        WEIGHTED_SCHEMA,
    )
    sampled_df = draw(weighted_df.repartition(4), share=0.29).filter("rank IS NOT NULL")
    assert_rows_equal(
        sampled_df.select("doc_id", "score", "rank"),
        [(doc_id, 0, doc_id + 1) for doc_id in range(29)],
    )


def test_samples_documents_in_proportion_to_importance(spark):
    weighted_df = spark.range(200_000).selectExpr(
        "id AS doc_id", "20 AS n_words", "id % 2 * floor(1000 * ln(3)) AS weight"
    )
    counts = dict(
        collect_rows(
            draw(weighted_df, share=0.02)
            .filter("rank IS NOT NULL")
            .groupBy("weight")
            .count()
        )
    )
    assert sum(counts.values()) == 4_000 and 2.7 < counts[1_098] / counts[0] < 3.3


def test_resample_selects_documents_with_target_vocabulary(spark):
    rng = random.Random(1)
    common_vocab = generate_random_words(rng, 200)
    target_vocab = generate_random_words(rng, 200)
    docs = [
        (
            doc_id,
            " ".join(rng.choices(common_vocab if doc_id % 10 else target_vocab, k=80)),
        )
        for doc_id in range(400)
    ]
    target_docs = [
        (doc_id, " ".join(rng.choices(target_vocab, k=400))) for doc_id in range(50)
    ]
    sampled_df = resample(
        make_documents_df(spark, docs), make_documents_df(spark, target_docs), share=0.1
    )
    assert_rows_equal(sampled_df.select("doc_id", "text"), docs[::10])


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        resample(make_documents_df(spark, []), make_documents_df(spark, [])), []
    )


def test_reloaded_model_matches_fitted_model_on_new_batch(spark, tmp_path):
    texts = ["one two three", "two three four", None, ""]
    featurizer = HashedNgrams(longest=2, buckets=97)
    path = str(tmp_path / "model.json")
    fitted_model = ImportanceModel.fit(
        make_documents_df(spark, enumerate(texts)),
        make_documents_df(spark, [(0, "one two")]),
        featurizer,
    )
    fitted_model.write(spark, path)
    assert (loaded_model := ImportanceModel.read(spark, path)) == fitted_model
    expected_weight = sum(
        fitted_model.gains[zlib.crc32(ngram) % 97]
        for ngram in (b"one", b"five", b"one five")
    )
    assert_rows_equal(
        loaded_model.weigh(make_documents_df(spark, [(9, "One, five")])),
        [(9, "One, five", 2, 3, expected_weight)],
    )
