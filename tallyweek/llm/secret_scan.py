"""Secret scanning with a trigram inverted index, using native Spark operators.

Each rule's regex is compiled to a Boolean trigram query. Intersections and unions of the posting lists give the
candidate documents, and the regex runs only on those. A rule with no required trigrams falls back to a full scan.
Nearly all non-candidate texts are filtered out map-side, before any shuffle.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweek.llm.rows import DOCUMENT_KEY, document_key, pack_rows, unpack_rows
from tallyweek.llm.trigram_query import MATCH_ALL, Query, build_trigram_query
from tallyweek.operators.frames import with_optimizer_barrier
from tallyweek.operators.screen import screened
from tallyweek.runtime.scratch import materialize_counted


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regex, which must not match the empty string.

    Each leftmost non-overlapping match is a finding, unless its capture ``group`` is shorter than ``min_length``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Password and key assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus the documented formats of some common credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("repository_token", r"\bgh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule(
        "web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]+@"),
)

_EMPTY_SPANS_SQL = (
    "CAST(array() AS array<struct<kind: string, start: bigint, end: bigint>>)"
)


def build_trigram_postings(docs_df: DataFrame) -> DataFrame:
    """Build the inverted index, with one row per document and distinct byte trigram of its lowercased text.

    The index can be persisted and passed to ``scan_secrets`` with any rules. If it is not persisted, Spark pushes
    the trigram filter down, so only the postings that the rules need are shuffled.
    """
    texts_df = docs_df.select(
        *document_key(), F.lower("text").cast("binary").alias("bytes")
    )
    offsets_df = texts_df.withColumn(
        "start", F.expr("explode(sequence(1, greatest(length(bytes) - 2, 1)))")
    )
    trigrams_df = offsets_df.select(
        F.expr("CAST(substring(bytes, start, 3) AS string) AS trigram"), *DOCUMENT_KEY
    )
    return trigrams_df.distinct()


def find_candidate_rules(postings: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """Return each document that satisfies at least one query, with the ids of those queries in ``rules``."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    filtered_df = postings.filter(F.col("trigram").isin(query_trigrams))
    doc_trigrams_df = filtered_df.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set("trigram").alias("held")
    )
    rule_ids = F.array_compact(
        F.array(
            *(
                F.when(_build_query_predicate(query), rule_id)
                for rule_id, query in queries.items()
            )
        )
    )
    return doc_trigrams_df.select(*DOCUMENT_KEY, rule_ids.alias("rules")).filter(
        "size(rules) > 0"
    )


def scan_secrets(
    docs_df: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add ``spans`` to each (doc_id, text) row, listing all findings (kind, start, end) sorted by start, then rule.

    Offsets are zero-based code point positions with an exclusive end. Findings from different rules may overlap. Null
    and empty texts have no findings. Rows with duplicate or null ids each get the findings for their own text.
    Empty input gives empty output, and an existing spans column is replaced.
    """
    if not rules:
        return docs_df.withColumn("spans", F.expr(_EMPTY_SPANS_SQL))
    queries = dict(enumerate(build_trigram_query(rule.pattern) for rule in rules))
    indexed_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    texts_df = docs_df.select(*document_key(), "text")
    doc_rules_df = texts_df.withColumn(
        "rule",
        F.explode(F.lit(sorted(queries.keys() - indexed_queries)).cast("array<int>")),
    )
    if indexed_queries:
        candidates_df = find_candidate_rules(
            build_trigram_postings(docs_df) if postings is None else postings,
            indexed_queries,
        )
        candidates_df, count = materialize_counted(candidates_df)
        candidate_texts_df = screened(
            texts_df, candidates_df, DOCUMENT_KEY, count
        ).join(candidates_df.hint("shuffle_hash"), DOCUMENT_KEY)
        doc_rules_df = doc_rules_df.union(
            candidate_texts_df.select(*texts_df.columns, F.explode("rules"))
        )

    kinds = F.lit([rule.kind for rule in rules])
    spans = F.transform(
        F.sort_array(F.collect_list(F.struct("start", "rule", "end"))),
        lambda span: F.struct(
            kinds[span.rule].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    spans_df = (
        _extract_findings(doc_rules_df, rules)
        .groupBy(*DOCUMENT_KEY)
        .agg(spans.alias("spans"))
    )
    packed_df = pack_rows(docs_df, *document_key()).join(spans_df, DOCUMENT_KEY, "left")
    return unpack_rows(packed_df, spans=F.coalesce("spans", F.expr(_EMPTY_SPANS_SQL)))


def _build_query_predicate(term: Query | str) -> Column:
    if isinstance(term, str):
        return F.array_contains("held", term)
    return reduce(
        operator.and_ if term.needs_all else operator.or_,
        map(_build_query_predicate, term.terms),
    )


def _extract_findings(
    doc_rules_df: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Apply each row's rule to its text and return one row per finding.

    Spark returns matches without offsets, so these are derived from a running sum of match and gap lengths.
    """

    def dispatch_by_rule(build_expr) -> Column:
        cases = (
            F.when(F.col("rule") == rule_id, build_expr(rule))
            for rule_id, rule in enumerate(rules)
        )
        return F.coalesce(*cases)

    def get_match_lengths(rule: SecretRule, group: int = 0) -> Column:
        return F.transform(
            F.regexp_extract_all("text", F.lit(rule.pattern), group), F.length
        )

    matched_docs_df = with_optimizer_barrier(
        doc_rules_df.withColumn("length", dispatch_by_rule(get_match_lengths)), "length"
    ).filter("size(length) > 0")
    gap_lengths = dispatch_by_rule(
        lambda rule: F.transform(F.split("text", rule.pattern), F.length)
    )
    meets_min_length = dispatch_by_rule(
        lambda rule: F.transform(
            get_match_lengths(rule, rule.group),
            lambda length: length >= rule.min_length,
        )
    )
    exploded_matches = F.posexplode(
        F.arrays_zip(
            "length", gap_lengths.alias("gap"), meets_min_length.alias("passes")
        )
    ).alias("number", "step")
    matches_df = (
        matched_docs_df.select(*DOCUMENT_KEY, "rule", exploded_matches)
        .select(*DOCUMENT_KEY, "rule", "number", "step.*")
        .distinct()
    )
    running_window = Window.partitionBy(*DOCUMENT_KEY, "rule").orderBy("number")
    offsets_df = matches_df.withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(running_window)
    )
    return offsets_df.filter("passes").withColumn(
        "start", F.col("end") - F.col("length")
    )
