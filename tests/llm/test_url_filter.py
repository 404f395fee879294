from __future__ import annotations

import pytest

from salescast.llm.url_filter import Rule, judge_urls

SCHEMA = "page_id long, url string, host string, verdict string"


def judged(spark, urls, **options):
    pages = spark.createDataFrame([(i, u, "h", "v") for i, u in enumerate(urls)], SCHEMA)
    found = judge_urls(pages, **options).collect()
    assert len(found) == len(urls)
    return {r.row.url: r for r in found}


def test_longest_rule_wins_and_odd_addresses(spark):
    cases = {
        "http://shop.EXAMPLE.com/en/1?x#y": ("shop.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "x://a.com/fr?q=://b.net/es/": ("a.com", "/fr", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://a.net/es/x": ("a.net", "/es/x", "net/es/", "block"),
        "http://a.net/ES/x": ("a.net", "/ES/x", None, "allow"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    found = judged(spark, list(cases) + [None])
    for url, expected in cases.items():
        row = found[url]
        assert (row.host, row.path, row.rule, row.verdict) == expected


def test_templates_learn_from_labelled_addresses(spark):
    rules = (Rule("a.org", "/spam/x", "block"), Rule("a.org", "/news/x", "allow"))
    urls = [f"http://a.org/{kind}/{word}{i}" for kind in ("spam", "news") for i in range(30)
            for word in ("x", "y")]
    found = judged(spark, urls, rules=rules)
    assert found["http://a.org/spam/y3"].rule is None
    assert found["http://a.org/spam/y3"].verdict == "block"
    assert found["http://a.org/news/y3"].verdict == "allow"


def test_nodes_with_many_children_become_wildcards(spark):
    words = [a + b + c for a in "abcde" for b in "fghij" for c in "klmno"]
    rules = (Rule("b.org", "/tag/a", "block"), Rule("b.org", "/tag/b", "block"))
    found = judged(spark, [f"http://b.org/tag/{w}/" for w in words], rules=rules)
    assert {r.verdict for r in found.values()} == {"block"}


@pytest.mark.parametrize("folders", [40, 60])
def test_many_folders_dont_spread_a_rule_to_their_neighbours(spark, folders):
    names = ["en", "es", "fr", *(a + b for a in "ghijklmn" for b in "abcdefgh")][:folders]
    found = judged(spark, [f"http://a.net/{name}/{i}" for name in names for i in range(5)])
    blocked = {url for url, r in found.items() if r.verdict == "block"}
    assert blocked == {f"http://a.net/{name}/{i}" for name in ("es", "fr") for i in range(5)}


@pytest.mark.parametrize("folders", [40, 60])
def test_blocked_folders_alone_say_nothing_of_others(spark, folders):
    names = [a + b for a in "abcdefgh" for b in "abcdefgh"][:folders]
    found = judged(spark, [f"http://c.org/{n}/x" for n in names], rules=[Rule("c.org", "/a", "block")])
    assert {url for url, r in found.items() if r.verdict == "block"} == {
        f"http://c.org/{n}/x" for n in names if n[0] == "a"}


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA)).count() == 0
