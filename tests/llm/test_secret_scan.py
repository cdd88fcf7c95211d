"""Tests for indexed secret scanning against a full scan with every rule. All credentials are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweek.llm import queries
from tallyweek.llm.secret_scan import (
    DEFAULT_RULES,
    SecretRule,
    find_candidate_rules,
    scan_secrets,
    build_trigram_postings,
)
from tallyweek.llm.trigram_query import MATCH_ALL, Query, build_trigram_query
from tallyweek.runtime.scratch import materialize
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

# An equivalent formulation of the base rules: match the entire run, then check its length.
REFERENCE_RULES = (
    DEFAULT_RULES[0],
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", "[0-9a-f]+", min_length=24),
    *DEFAULT_RULES[3:],
)

REGEX_STRATEGY = st.recursive(
    st.sampled_from(["a", "B", "abc", "caB", "[ab]", "[^a]", "[a-c]", ".", r"\d", "é"]),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.builds("(?:{}|{})".format, inner, inner),
        st.builds(
            "({}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "{4,}"]),
        ),
    ),
    max_leaves=8,
)


def find_secret_spans(text: str | None, rules=REFERENCE_RULES) -> list[tuple]:
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [
        (rules[rule_index].kind, start, end)
        for start, rule_index, end in sorted(matches)
    ]


def format_spans(spans) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)


def format_spans_column(scanned_df):
    return scanned_df.selectExpr(
        "doc_id",
        "array_join(transform(spans, s -> concat_ws(':', s.kind, s.start, s.end)), ',')",
    )


def matches_term(term: Query | str, text: str) -> bool:
    if isinstance(term, str):
        return term in text.lower()
    return (all if term.needs_all else any)(
        matches_term(subterm, text) for subterm in term.terms
    )


@settings(deadline=None, max_examples=400)
@given(REGEX_STRATEGY, st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    assert matches_term(
        build_trigram_query(pattern),
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcBé1 ")),
    )


def test_trigram_query_contains_required_trigrams():
    assert build_trigram_query("AKIA[A-Z0-9]{16,}") == Query(True, ("aki", "kia"))
    assert build_trigram_query(r"\bab[cd]e?").trigrams() == {"abc", "abd", "bce", "bde"}
    assignment_query = build_trigram_query(DEFAULT_RULES[0].pattern)
    assert matches_term(assignment_query, "API_KEY") and not matches_term(
        assignment_query, "api"
    )


@pytest.mark.parametrize(
    "pattern",
    [
        "[0-9a-f]{24,}",
        "ab",
        "abc|d",
        "(abc)*",
        r"\p{Lu}abc",
        "[a[b]cde]",
        r"\Qabc\E",
        r"a\vb",
    ],
)
def test_patterns_with_no_required_trigrams_or_unsupported_syntax_use_full_scan(
    pattern,
):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_secret_findings_match_full_scan(spark, large_site):
    expected = []
    for doc in large_site.rows("documents"):
        base_spans = find_secret_spans(doc.text, REFERENCE_RULES[:3])
        counts = [
            sum(span[0] == rule.kind for span in base_spans)
            for rule in REFERENCE_RULES[:3]
        ]
        expected.append(
            (
                doc.doc_id,
                *counts,
                hashlib.sha256(format_spans(base_spans).encode()).hexdigest(),
                format_spans(find_secret_spans(doc.text)),
            )
        )
    assert any(row[1] for row in expected)
    assert_rows_equal(queries.secret_findings(spark, large_site.path), expected)


def test_edge_case_rows_match_full_scan_with_fresh_or_materialized_index(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "SeCreT",
        "apikey",
        "toKen",
        "to\u212aen",
        "AKIA",
        "ABCD1234",
        "0123456789ab",
        ": ",
        "=",
        '"',
        " ",
        "😀İ",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)] + [
        None,
        "",
        "ab",
        "secret: token: abcdefgh",
    ]
    texts += [
        "ghp_" + 36 * "x",
        "ftp://me:made-up@host -----BEGIN TEST PRIVATE KEY-----",
        500_000 * "f",
        20_000 * "é token=abcdef",
    ]
    rows = [
        (None if i % 9 == 0 else i // 2, text) for i, text in enumerate(texts)
    ] + 2 * [(1, texts[-4])]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "spans", "rule")
    for postings_df in (None, materialize(build_trigram_postings(docs_df))):
        result_df = scan_secrets(docs_df, postings=postings_df)
        assert_rows_equal(
            format_spans_column(result_df),
            [(doc_id, format_spans(find_secret_spans(text))) for doc_id, text in rows],
        )
    assert_conflicting_columns_preserved(result_df, "rule")


def test_only_documents_with_all_trigrams_of_an_alternative_are_candidates(spark):
    docs_df = make_documents_df(
        spark,
        enumerate(["TOKEN", "tok oke ken", "toke", "secret", "kia aki", "nothing"]),
    )
    candidates_df = find_candidate_rules(
        build_trigram_postings(docs_df),
        {0: build_trigram_query("token|secret"), 1: build_trigram_query("AKIA")},
    )
    assert_rows_equal(
        candidates_df.select("known_id", "rules"),
        [(0, (0,)), (1, (0,)), (3, (0,)), (4, (1,))],
    )


@pytest.mark.parametrize(
    "rules",
    [REFERENCE_RULES[:0], REFERENCE_RULES[:1], REFERENCE_RULES[2:3]],
    ids=["none", "indexed", "full"],
)
def test_handles_any_rule_set_and_empty_input(spark, rules):
    text = "token=" + 24 * "a"
    assert_rows_equal(
        format_spans_column(scan_secrets(make_documents_df(spark, [(1, text)]), rules)),
        [(1, format_spans(find_secret_spans(text, rules)))],
    )
    assert_rows_equal(scan_secrets(make_documents_df(spark, []), rules), [])


def test_semi_join_filters_documents_before_candidate_join_shuffle(
    spark, without_broadcasts
):
    docs_df = materialize(
        make_documents_df(spark, enumerate(["token=abcdef", "nothing"]))
    )
    plan_segments = (
        get_executed_plan(scan_secrets(docs_df, REFERENCE_RULES[:1]))
        .partition("ShuffledHashJoin")[2]
        .split("FileScan")
    )
    assert "LeftSemi" in plan_segments[0].rpartition("Exchange hashpartitioning")[2]
