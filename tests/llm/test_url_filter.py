"""Test the wildcard automaton against an equivalent regular expression for each rule. All URLs are synthetic."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from account_pulse.llm.queries import SITE_RULES
from account_pulse.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    WildcardAutomaton,
    url_verdict,
)
from tests.llm.samples import evaluate_column, make_documents_df

RULES = st.builds(
    UrlRule, st.just(BLOCK), st.text("aé.*?", max_size=4), st.text("a/𝄞*?", max_size=4)
)


def matches_rule(rule, host, path):
    def glob_to_regex(glob):
        return "".join(
            {"*": ".*", "?": "."}.get(char, re.escape(char)) for char in glob
        )

    return re.fullmatch(rf"(.*\.)?{glob_to_regex(rule.host)}", host) and re.match(
        glob_to_regex(rule.path), path
    )


@given(
    st.lists(RULES, max_size=20),
    st.integers(0, 70),
    st.lists(
        st.tuples(st.text("abé.*", max_size=6), st.text("a/𝄞.", max_size=6)),
        min_size=1,
        max_size=20,
    ),
)
def test_finds_first_matching_rule_across_bitset_word_boundaries(rules, padding, urls):
    rules = [UrlRule(BLOCK, "z" * (padding + 1)), *rules]
    expected = [
        next(
            (n for n, rule in enumerate(rules) if matches_rule(rule, *url)), len(rules)
        )
        for url in urls
    ]
    assert WildcardAutomaton(rules).first_fits(*zip(*urls)).tolist() == expected


def test_handles_thousands_of_rules_without_catastrophic_backtracking():
    rules = [
        UrlRule(BLOCK, "a.org", "/" + "*a" * 30 + "b"),
        *(UrlRule(BLOCK, f"site{n}.org") for n in range(3000)),
    ]
    rule_indices = WildcardAutomaton(rules).first_fits(
        ["a.org", "www.site2999.org", "site3000.org"], ["/" + "a" * 3000, "", ""]
    )
    assert rule_indices.tolist() == [3001, 3000, 3001]


EXPECTED_VERDICTS = {
    None: ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    "example.net/de/": ("", "", None, ALLOW),
    "http://a.net": ("a.net", "", None, ALLOW),
    "http://net/": ("net", "/", "net/", BLOCK),
    "http://internet/x": ("internet", "/x", None, ALLOW),
    "HTTPS://WWW.Example.NET/en/a?b=/de/#c": (
        "www.example.net",
        "/en/a",
        "example.net/en/",
        ALLOW,
    ),
    "https://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "https://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
    "https://example.com/de": ("example.com", "/de", None, ALLOW),
    "https://example.com:8080/de/": ("example.com:8080", "/de/", None, ALLOW),
    "https://a.io?next=http://a.net/": ("a.io", "", None, ALLOW),
    "https://a.io/.net/\n": ("a.io", "/.net/\n", None, ALLOW),
    "x://É.ORG/fr/é#": ("É.org", "/fr/é", "org/fr/", ALLOW),
    "x://"
    + "a." * 10_000
    + "example.com/de/": (
        "a." * 10_000 + "example.com",
        "/de/",
        "example.com/de/",
        BLOCK,
    ),
}


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    results = evaluate_column(
        spark, url_verdict(SITE_RULES, "text"), [*EXPECTED_VERDICTS] * 2
    )
    assert [(row.host, row.path, row.rule, row.verdict) for row in results] == [
        *EXPECTED_VERDICTS.values()
    ] * 2


def test_priority_overrides_length_and_ties_resolve_to_block(spark):
    rules = [
        UrlRule(ALLOW, "a.org"),
        UrlRule(BLOCK, "A.org*"),
        UrlRule(BLOCK, "long.b.org"),
        UrlRule(ALLOW, "b.org", "", 1),
    ]
    urls = ["x://a.org", "x://long.b.org", "x://c.org"]
    assert evaluate_column(
        spark, url_verdict(rules, "text", default=BLOCK)["verdict"], urls
    ) == [BLOCK, ALLOW, BLOCK]


def test_handles_empty_inputs_and_rejects_invalid_rules(spark):
    assert evaluate_column(spark, url_verdict([], "text"), ["x://a/b"]) == [
        ("a", "/b", None, None, ALLOW)
    ]
    assert (
        make_documents_df(spark, []).select(url_verdict(SITE_RULES, "text")).collect()
        == []
    )
    with pytest.raises(ValueError, match="at most"):
        url_verdict([UrlRule(BLOCK, "a" * 600_000)])
    with pytest.raises(ValueError, match="deny"):
        UrlRule("deny", "a.org")
