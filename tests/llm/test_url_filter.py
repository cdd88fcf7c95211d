"""Compare indexed URL rule matching with brute-force matching. All URLs are synthetic."""

import random
import re
from itertools import product

import pytest

from tallyweek.llm import queries, url_filter
from tallyweek.llm.url_filter import (
    find_candidate_rules,
    filter_urls,
    pattern_rule,
    site_rule,
)
from tallyweek.operators.frames import create_small_df
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def make_pages_df(spark, urls):
    return create_small_df(spark, [(url,) for url in urls], "url string")


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("https://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("x://net/", "net", "/", "net/", "block"),
        ("https://a.net", "a.net", "", None, "allow"),
        ("https://a.net?/", "a.net", "", None, "allow"),
        ("https://a.net:80/", "a.net:80", "/", None, "allow"),
        ("https://planet/a.net/", "planet", "/a.net/", None, "allow"),
        (
            "https://É\n.example.com/de/\n",
            "É\n.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        ("https://a.org/ads/?to=https://b.net/", "a.org", "/ads/", "/ads/", "block"),
        ("https://a.org/fr/adserver/", "a.org", "/fr/adserver/", "org/fr/", "allow"),
        *2
        * [
            ("a.net/", "", "", None, "allow"),
            ("", "", "", None, "allow"),
            (None, "", "", None, "allow"),
        ],
        (f"https://{'a.' * 50_000}net/", "a." * 50_000 + "net", "/", "net/", "block"),
    ]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [case[0] for case in cases]), "host", "name"
    )
    result_df = filter_urls(pages_df, queries.SITE_RULES + queries.PATTERN_RULES)
    assert_conflicting_columns_preserved(result_df, "name")
    assert_rows_equal(result_df.select("url", "host", "path", "rule", "verdict"), cases)


def test_site_rules_match_on_domain_suffix_and_path_prefix(spark):
    rules = {
        ("net", "/"): "block",
        ("example.net", "/en/"): "allow",
        ("example.com", "/de/"): "block",
    }
    rules["org", "/fr/"] = "allow"
    hosts = product(
        ["", "www.", "a.b.", "not"],
        ["", "example.", "EXAMPLE."],
        ["net", "com", "org", "net.uk", "Org"],
    )
    expected = []
    for host, path, delimiter in product(
        map("".join, hosts), ["", "/", "/en", "/en/", "/de/x", "/x/fr/", "/fr/"], "?#"
    ):
        matching_rules = [
            rule
            for rule in rules
            if f".{host.lower()}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules, key=lambda rule: len("".join(rule)), default=None
        )
        url = f"https://{host}{path}{delimiter}/en/"
        expected.append(
            (
                url,
                host.lower(),
                path,
                best_rule and "".join(best_rule),
                rules.get(best_rule, "allow"),
            )
        )
    result_df = filter_urls(
        make_pages_df(spark, [row[0] for row in expected]), queries.SITE_RULES
    )
    assert_rows_equal(
        result_df.select("url", "host", "path", "rule", "verdict"), expected
    )


@pytest.mark.parametrize(
    "broadcast_characters", [0, 1_000_000], ids=["shuffled", "broadcast"]
)
def test_indexed_lookup_matches_brute_force(
    spark, monkeypatch, eager_salting, broadcast_characters
):
    monkeypatch.setattr(url_filter, "BROADCAST_CHARACTERS", broadcast_characters)
    rng = random.Random(0)

    def generate_text(tokens: str, max_tokens: int) -> str:
        return "".join(rng.choices(tokens.split(), k=rng.randint(2, max_tokens)))

    patterns = {
        rng.choice(["", "|"])
        + generate_text("ad s x . / / * ^", 6)
        + rng.choice(["", "|"])
        for _ in range(80)
    }
    rules = [
        pattern_rule(rng.choice(["allow", "block"]), pattern)
        for pattern in sorted(patterns)
    ]
    addresses = [generate_text("ad s x . / / ?", 12) for _ in range(400)]
    expected = []
    for address in addresses:
        matching_rules = [
            rule
            for rule in rules
            if re.search(rule.expression.replace(r"\z", r"\Z"), address)
        ]
        best_rule = min(
            matching_rules,
            key=lambda rule: (-len(rule.name), rule.action == "allow", rule.name),
            default=None,
        )
        expected.append(
            (
                f"x://{address}",
                best_rule and best_rule.name,
                best_rule.action if best_rule else "block",
            )
        )
    result_df = filter_urls(
        make_pages_df(spark, [row[0] for row in expected]), rules, default="block"
    )
    assert_rows_equal(result_df.select("url", "rule", "verdict"), expected)


def test_rules_are_indexed_by_rarest_token_only(spark):
    addresses = [(f"site{n}.example.com/a",) for n in range(50)]
    rules = [site_rule("block", f"site{n}.example.com") for n in (3, 4, 99)]
    candidates_df = find_candidate_rules(
        create_small_df(spark, addresses, "address string"), rules
    )
    assert_rows_equal(
        candidates_df.select("address", "name"),
        [(f"site{n}.example.com/a", f"site{n}.example.com") for n in (3, 4)],
    )


def test_prefers_block_on_ties_and_handles_empty_inputs(spark):
    pages_df = make_pages_df(spark, ["x://a.org", "x://a.org.uk/"])
    tied_rules = [site_rule(action, "A.org") for action in ("allow", "block", "block")]
    assert_rows_equal(
        filter_urls(pages_df, tied_rules).select("rule", "verdict"),
        [("a.org", "block"), (None, "allow")],
    )
    assert_rows_equal(filter_urls(pages_df, []).select("verdict"), 2 * [("allow",)])
    assert_rows_equal(filter_urls(make_pages_df(spark, []), tied_rules), [])
