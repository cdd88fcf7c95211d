"""Derive the trigrams that a text must contain to match a regular expression (based on Cox, 2012).

A query is a predicate on the trigrams of the lowercased text. It is conservative: unsupported syntax adds no
constraints, so a text that fails the query cannot match the pattern.
"""

import itertools
import re
from collections.abc import Iterable
from re import _constants as syntax
from re import _parser
from typing import NamedTuple

# If part of a pattern matches more distinct strings than this, it is split and each side is required separately.
_MAX_EXACT_SET_SIZE = 16

# Syntax that Python accepts but interprets differently from the Java regex engine used by Spark: nested character
# classes, class intersections, \v, octal escapes, comment mode and non-ASCII case folding.
_INCOMPATIBLE_SYNTAX_PATTERN = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*\[|&&|\\[v0]|\(\?[a-zA-Z-]*[xu]"
)

_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


class Query(NamedTuple):
    """An AND (if ``needs_all``) or OR of terms, each a trigram or a nested query."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        return {
            gram
            for term in self.terms
            for gram in ({term} if isinstance(term, str) else term.trigrams())
        }


MATCH_ALL = Query(True, ())


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query for a pattern, or return ``MATCH_ALL`` if no trigram is required."""
    if _INCOMPATIBLE_SYNTAX_PATTERN.search(pattern):
        return MATCH_ALL
    try:
        return _query_from_sequence(_parser.parse(pattern))
    except re.error:
        return MATCH_ALL


def _all_of(queries: Iterable[Query]) -> Query:
    terms = (
        term
        for query in queries
        for term in (query.terms if query.needs_all else [query])
    )
    return Query(True, tuple(dict.fromkeys(terms)))


def _any_of(queries: Iterable[Query]) -> Query:
    terms = tuple(dict.fromkeys(queries))
    if MATCH_ALL in terms:
        return MATCH_ALL
    return terms[0] if len(terms) == 1 else Query(False, terms)


def _query_from_exact_set(exact_set: set[str]) -> Query:
    return _any_of(
        Query(True, tuple(text[i : i + 3] for i in range(len(text) - 2)))
        for text in sorted(exact_set)
    )


def _query_from_sequence(items: Iterable[tuple]) -> Query:
    """Build a sequence's query, concatenating small adjacent exact sets to include trigrams that span items."""
    clauses, current_set = [], {""}
    for item in items:
        item_set = _item_exact_set(*item)
        if (extended_set := _concat_exact_sets(current_set, item_set)) is not None:
            current_set = extended_set
        else:
            clauses += [
                _query_from_exact_set(current_set),
                _query_from_item(*item) if item_set is None else MATCH_ALL,
            ]
            current_set = item_set or {""}
    return _all_of([*clauses, _query_from_exact_set(current_set)])


def _query_from_item(opcode, value) -> Query:
    if opcode is syntax.SUBPATTERN:
        return _query_from_sequence(value[-1])
    if opcode is syntax.BRANCH:
        return _any_of(map(_query_from_sequence, value[1]))
    if opcode in _REPEAT_OPCODES:
        return _query_from_sequence(list(value[2]) * min(value[0], 3))
    return MATCH_ALL


def _item_exact_set(opcode, value) -> set[str] | None:
    """Return all lowercased strings that an item matches, or None unless they form a small, known ASCII set."""
    if opcode is syntax.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if opcode is syntax.RANGE:
        return _union_exact_sets(
            _item_exact_set(syntax.LITERAL, code)
            for code in range(value[0], value[1] + 1)
        )
    if opcode is syntax.IN:
        return _union_exact_sets(_item_exact_set(*member) for member in value)
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.SUBPATTERN:
        return _sequence_exact_set(value[-1])
    if opcode is syntax.BRANCH:
        return _union_exact_sets(map(_sequence_exact_set, value[1]))
    if opcode in _REPEAT_OPCODES and value[1] <= _MAX_EXACT_SET_SIZE:
        return _union_exact_sets(
            _sequence_exact_set(list(value[2]) * count)
            for count in range(value[0], value[1] + 1)
        )
    return None


def _sequence_exact_set(items: Iterable[tuple]) -> set[str] | None:
    exact_set = {""}
    for item in items:
        exact_set = _concat_exact_sets(exact_set, _item_exact_set(*item))
    return exact_set


def _concat_exact_sets(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if (
        prefixes is None
        or suffixes is None
        or len(prefixes) * len(suffixes) > _MAX_EXACT_SET_SIZE
    ):
        return None
    return set(map("".join, itertools.product(prefixes, suffixes)))


def _union_exact_sets(exact_sets: Iterable[set[str] | None]) -> set[str] | None:
    union = set()
    for exact_set in exact_sets:
        if exact_set is None or len(union := union | exact_set) > _MAX_EXACT_SET_SIZE:
            return None
    return union
