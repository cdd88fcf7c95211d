"""Tests that each corpus pipeline stage applies its filtering and handles edge-case rows."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tallyweek.operators.frames import create_small_df
from tallyweek.runtime.scratch import materialize
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    apply_random_edits,
    generate_random_words,
    build_shingles,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_removes_expected_documents(spark, large_site):
    rng = random.Random(0)
    body, other_body, footer = (
        " ".join(generate_random_words(rng, length)) for length in (300, 300, 60)
    )
    toxic_ids = {row.doc_id for row in large_site.rows("labels") if row.toxic}
    toxic_text = max(
        (doc.text for doc in large_site.rows("documents") if doc.doc_id in toxic_ids),
        key=len,
    )
    rewrapped = body.replace(" a", "\na")
    texts = [
        f"{body}\n{footer}",
        f"{other_body}\n{footer.upper()}",
        f"{body}\n{footer}",
        f"{rewrapped} {footer}",
        toxic_text,
        None,
        "",
    ]
    rows = [
        (doc_id, text, None, [None, "a"][doc_id % 2], text and len(text) or None)
        for doc_id, text in enumerate(texts)
    ]
    docs_df = with_conflicting_columns(
        create_small_df(spark, rows, SCHEMA), "score", "copies", "size", "n_lines"
    )

    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, large_site.path))
        assert result_df.dtypes == docs_df.dtypes
        assert_conflicting_columns_preserved(
            result_df, "score", "copies", "size", "n_lines"
        )
        docs_df, rows_by_stage[name] = result_df, sorted(
            collect_rows(result_df.select("doc_id", "text", "n_chars"))
        )
    ids_by_stage = [[row.doc_id for row in rows] for rows in rows_by_stage.values()]
    assert ids_by_stage[:3] == [[0, 1, 2, 3, 5, 6], [0, 1, 3, 5, 6], [0, 1, 5, 6]]
    assert rows_by_stage["line_dedup"][1] == (1, other_body, len(other_body))
    copy_counts = Counter(row.doc_id for row in rows_by_stage["source_mixing"])
    assert (
        copy_counts.keys() <= {0, 1}
        and copy_counts[0] in (1, 2)
        and copy_counts[1] in (0, 1)
    )
    tokens_df = corpus_pipeline.tokenize(spark, docs_df, large_site.path)
    assert_rows_equal(
        tokens_df.select("doc_id", "is_lossless"),
        [(doc_id, True) for doc_id in copy_counts.elements()],
    )


def test_dedup_stages_remove_near_duplicates_with_several_edited_lines(spark, tmp_path):
    # The documents and their near-duplicates are synthetic.
    rng = random.Random(1)
    edits_per_line = (0, 1, 0, 2, 0, 1, 0, 0, 1, 0)
    base_docs = [
        [generate_random_words(rng, 40) for _ in edits_per_line] for _ in range(20)
    ]
    originals = ["\n".join(map(" ".join, doc)) for doc in base_docs]
    near_duplicates = [
        "\n".join(
            " ".join(apply_random_edits(rng, *pair))
            for pair in zip(doc, edits_per_line)
        )
        for doc in base_docs
    ]
    for pair in zip(originals, near_duplicates):
        left, right = (build_shingles(text, 5) for text in pair)
        assert 0.8 <= len(left & right) / len(left | right) < 1

    rows = [
        (doc_id, text, "en", "a", len(text))
        for doc_id, text in enumerate(originals + near_duplicates)
    ]
    docs_df = create_small_df(spark, rows, SCHEMA)
    for stage in (
        corpus_pipeline.drop_repeated_lines,
        corpus_pipeline.drop_similar_documents,
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
    assert_rows_equal(docs_df, rows[: len(originals)])


def test_near_duplicate_with_rewritten_line_is_removed_entirely(spark, tmp_path):
    # The documents and their near-duplicates are synthetic. Each version rewrites one more line.
    rng = random.Random(2)
    lines, replacements = (
        [" ".join(generate_random_words(rng, 30)) for _ in range(14)] for _ in range(2)
    )
    versions = ["\n".join(replacements[:count] + lines[count:]) for count in range(3)]
    text_with_quote = "\n".join([lines[5], *replacements[5:]])
    long_text = " ".join(generate_random_words(rng, 60_000))
    rows = [
        (doc_id, text, "en", "a", len(text))
        for doc_id, text in enumerate([*versions, text_with_quote, long_text])
    ]
    create_small_df(spark, [*rows, rows[4], (5, *rows[4][1:])], SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    docs_df, ids_by_stage = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for stage in (
        corpus_pipeline.drop_repeated_lines,
        corpus_pipeline.drop_similar_documents,
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        ids_by_stage.append(sorted(row.doc_id for row in collect_rows(docs_df)))
    assert ids_by_stage == [[0, 1, 2, 3, 4, 4], [0, 3, 4]]
    assert_rows_equal(
        docs_df.select("text"),
        [(versions[0],), ("\n".join(replacements[5:]),), (long_text,)],
    )


def make_parquet_documents(spark, data_dir, texts: list[str]):
    rows = [(doc_id, text, "en", "a", len(text)) for doc_id, text in enumerate(texts)]
    create_small_df(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_removes_duplicates_detectable_only_after_line_dedup(spark, tmp_path):
    # The texts are synthetic. The third is the second with different line breaks, masked by a long footer.
    rng = random.Random(3)
    words = generate_random_words(rng, 120)
    footer = " ".join(generate_random_words(rng, 100))
    rewrapped = "\n".join(
        " ".join(words[start : start + 30]) for start in range(0, 120, 30)
    )
    docs_df = make_parquet_documents(
        spark, tmp_path, [footer, " ".join(words), f"{rewrapped}\n{footer}"]
    )
    line_deduped_df = materialize(
        corpus_pipeline.drop_repeated_lines(spark, docs_df, str(tmp_path))
    )
    assert_rows_equal(
        line_deduped_df.select("text"), [(footer,), (" ".join(words),), (rewrapped,)]
    )
    assert_rows_equal(
        corpus_pipeline.drop_similar_documents(
            spark, line_deduped_df, str(tmp_path)
        ).select("doc_id"),
        [(0,), (1,)],
    )


def test_previously_dropped_document_creates_no_transitive_matches(spark, tmp_path):
    # The texts are synthetic. Only the middle one is similar to both of the others.
    words = generate_random_words(random.Random(4), 240)
    texts = [" ".join(words[start : start + 200]) + "\nfooter" for start in (0, 15, 30)]
    first, middle, last = (build_shingles(text, 5) for text in texts)
    is_similar = [
        len(left & right) >= 0.8 * len(left | right)
        for left, right in ((first, middle), (middle, last), (first, last))
    ]
    assert is_similar == [True, True, False]

    filtered_df = make_parquet_documents(spark, tmp_path, texts).filter("doc_id <> 1")
    filtered_df = filtered_df.selectExpr("doc_id", "replace(text, '\\nfooter') AS text")
    assert_rows_equal(
        corpus_pipeline.drop_similar_documents(spark, filtered_df, str(tmp_path)),
        collect_rows(filtered_df),
    )


def test_end_to_end_run_produces_lossless_tokens(spark, shared_site):
    token_rows = collect_rows(corpus_pipeline.run(spark, shared_site.path))
    copy_counts = Counter(row.doc_id for row in token_rows)
    assert all(
        row.is_lossless and row.n_tokens == len(row.token_ids) > 0 for row in token_rows
    )
    assert (
        1 < max(copy_counts.values()) <= 3
        and 0.4 < len(copy_counts) / len(shared_site.rows("documents")) < 0.9
    )


@pytest.mark.parametrize(
    "rows", [[], 2 * [(None, None, None, None, None)]], ids=["empty", "nulls"]
)
def test_empty_or_null_input_produces_no_tokens(spark, tmp_path, rows):
    create_small_df(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    create_small_df(spark, [], "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
