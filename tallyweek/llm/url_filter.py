"""Allow and block rules for URLs, indexed by their rarest literal token.

A token is a maximal run of ASCII letters and digits. Each rule is indexed by whichever of its tokens appears in
the fewest URLs. URLs are joined to this index on their tokens, and only the candidate rules' regexes are evaluated,
so the cost barely grows with the number of rules. Rules without a token are evaluated against every URL.
"""

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweek.llm.rows import pack_rows, unpack_rows
from tallyweek.llm.text import null_to_empty
from tallyweek.operators.frames import create_small_df
from tallyweek.operators.skew import skew_join
from tallyweek.runtime.scratch import materialize

# If the rules' total text length exceeds this, a salted shuffle join is used instead of a broadcast join.
BROADCAST_CHARACTERS = 8_000_000

_TOKEN_PATTERN = "[A-Za-z0-9]+"

# Captures the host, path and query of a URL.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


class UrlRule(NamedTuple):
    """A rule that searches a URL's address (lowercased host, path and query) for the regex ``expression``.

    ``tokens`` must appear as whole tokens in every matching address. A higher ``rank`` takes precedence.
    """

    action: str
    name: str
    expression: str
    rank: int
    tokens: list[str]


def site_rule(action: str, host: str, path: str = "") -> UrlRule:
    """Build a rule for a host and all its subdomains, with ``path`` as a path prefix. A port is part of the host."""
    name = host.translate(_ASCII_LOWER) + path
    if path[:1] not in ("", "/") or re.search("[?#]", name) or "/" in host:
        raise ValueError(f"{name!r} is not a host and a path")
    expression = rf"^(?:[^/?]*\.)?{re.escape(name)}" + ("" if path else "(?![^/?])")
    return UrlRule(
        action,
        name,
        expression,
        1,
        _interior_tokens(f"/{name}" if path else f"/{name}/"),
    )


def pattern_rule(action: str, pattern: str) -> UrlRule:
    """Build a rule for addresses that contain ``pattern``.

    ``*`` matches any text, ``^`` matches the end or any character other than an ASCII letter or digit, and a leading
    or trailing ``|`` anchors the pattern to that end of the address.
    """
    body = pattern.removeprefix("|").removesuffix("|")
    wildcard_regexes = {"*": ".*", "^": r"(?:[^A-Za-z0-9]|\z)"}
    expression = "".join(
        wildcard_regexes.get(character) or re.escape(character) for character in body
    )
    start_anchor = "^" * pattern.startswith("|")
    end_anchor = r"\z" * pattern.endswith("|")
    tokens = [
        token for literal in pattern.split("*") for token in _interior_tokens(literal)
    ]
    return UrlRule(
        action, pattern, f"(?s){start_anchor}{expression}{end_anchor}", 0, tokens
    )


def _interior_tokens(literal: str) -> list[str]:
    """Return a literal's tokens, excluding those at either end because they may be part of longer tokens."""
    return [
        match[0]
        for match in re.finditer(_TOKEN_PATTERN, literal)
        if 0 < match.start() and match.end() < len(literal)
    ]


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow"
) -> DataFrame:
    """Add host, path, rule and verdict columns based on each row's ``url``.

    Among matching rules, site rules take precedence over patterns; ties are broken by longest name, then block
    before allow, then name in code point order. If no rule matches, rule is null and the verdict is ``default``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased; nothing is decoded. A
    URL that is null or has no ``://`` has an empty host and path. Duplicate URLs are evaluated once, and every row
    is returned. Empty input yields empty output, and existing columns with the added names are overwritten.
    """
    if invalid_actions := {default, *(rule.action for rule in rules)} - {
        "allow",
        "block",
    }:
        raise ValueError(f"an action is allow or block, not {invalid_actions.pop()!r}")
    host, path, query = (
        F.regexp_extract(null_to_empty("url"), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    host = F.translate(host, ascii_uppercase, ascii_lowercase)
    packed = pack_rows(
        pages,
        host.alias("host"),
        path.alias("path"),
        F.concat(host, path, query).alias("address"),
    )

    matches = find_candidate_rules(packed.select("address").distinct(), rules).filter(
        F.rlike("address", "expression")
    )
    precedence = F.struct(
        -F.col("rank"), -F.length("name"), F.col("action") == "allow", "name", "action"
    )
    best_matches = matches.groupBy("address").agg(F.min(precedence).alias("winner"))
    return unpack_rows(
        skew_join(packed, best_matches, ["address"], ["row.url"], "left"),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("winner.name"),
        verdict=F.coalesce("winner.action", F.lit(default)),
    )


def find_candidate_rules(addresses: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return (address, action, name, expression, rank) for each rule indexed by one of the address's tokens."""
    can_broadcast = (
        sum(len(rule.name) + len(rule.expression) for rule in rules)
        <= BROADCAST_CHARACTERS
    )
    url_tokens = materialize(addresses).select(
        "address", F.explode(_tokenize_address("address")).alias("token")
    )

    def join_on_token(df: DataFrame) -> DataFrame:
        return (
            url_tokens.join(F.broadcast(df), "token")
            if can_broadcast
            else skew_join(url_tokens, df, ["token"], ["address"])
        )

    rows = [
        (*fields, token) for *fields, tokens in rules for token in set(tokens) or [""]
    ]
    schema = "action string, name string, expression string, rank int, token string"
    rule_tokens = create_small_df(addresses.sparkSession, rows, schema)
    token_counts = (
        join_on_token(rule_tokens.select("token").distinct()).groupBy("token").count()
    )
    rarest_token = F.expr("min(struct(coalesce(count, 0), token)).token AS token")
    index = (
        rule_tokens.join(token_counts, "token", "left")
        .groupBy("action", "name", "expression", "rank")
        .agg(rarest_token)
    )
    return join_on_token(materialize(index)).drop("token")


def _tokenize_address(address: str) -> Column:
    """Return the address's distinct tokens, plus the empty token used to index rules that have no tokens."""
    return F.array_union(
        F.regexp_extract_all(address, F.lit(_TOKEN_PATTERN), 0), F.array(F.lit(""))
    )
