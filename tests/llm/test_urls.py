"""Test that URL rules take precedence over learned templates. All URLs are synthetic."""

import pytest

from hitmill.llm import queries
from hitmill.llm.urls import TemplateSettings, UrlRule, classify_urls
from tests.llm import corpus

PAGES_SCHEMA = "page_id LONG, url STRING, bad BOOLEAN"

# Each case is a URL followed by its expected host, path, rule and verdict.
URL_RULE_CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/en/1", "", "", None, "allow"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://a.net", "a.net", "", None, "allow"),
    ("http://a.net?x=/y", "a.net", "", None, "allow"),
    ("http://planet/x", "planet", "/x", None, "allow"),
    ("http://a.net:80/x", "a.net:80", "/x", None, "allow"),
    (
        "HTTP://WWW.Ä.Example.NET/en/A#b?c",
        "www.Ä.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    (
        "x?u=a://example.com/de/b://c",
        "example.com",
        "/de/b://c",
        "example.com/de/",
        "block",
    ),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    ("://b.org/fr/\nx", "b.org", "/fr/\nx", "org/fr/", "allow"),
    ("http://long.com" + "/ab" * 100_000, "long.com", "/ab" * 100_000, None, "allow"),
]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    rows = [(i, case[0], None) for i, case in enumerate(URL_RULE_CASES)] * 2
    pages = corpus.with_conflicting_columns(
        corpus.table(spark, PAGES_SCHEMA, rows), "Host", "shape", "segment"
    )
    classified = classify_urls(
        pages, queries.URL_RULES, TemplateSettings(levels=2)
    ).collect()
    classified.sort(key=lambda row: row.page_id)
    actual = [
        (row.url, row.host, row.path, row.rule, row.verdict) for row in classified
    ]
    assert actual[::2] == actual[1::2] == URL_RULE_CASES
    corpus.assert_conflicting_columns_preserved(classified, "shape", "segment")


def test_learns_templates_per_host_and_classifies_unlabelled_urls(spark):
    users = ["ann", "bob", "cy", "di", "ed", "flo"]
    labelled = [(f"shop.com/tag/{i}", i % 20 != 0) for i in range(60)]
    for section in ("news", "help"):
        labelled += [(f"shop.com/{section}/{i}", i % 15 == 0) for i in range(60)]
    labelled += [(f"blog.com/tag/{i}", False) for i in range(30)]
    for page in ("print", "posts"):
        labelled += [
            (f"home.com/{u}/{page}/{i}", page == "print")
            for u in users
            for i in range(3)
        ]
    labelled += [("tiny.com/once", True)]
    unlabelled = {
        "shop.com/tag/777": ("/tag/{n}", "block"),
        "shop.com/tag/1000": ("/tag/{n}", "allow"),
        "blog.com/tag/777": ("/tag/{n}", "allow"),
        "shop.com/news/777": ("/news/{n}", "allow"),
        "home.com/newcomer/print/9": ("/*/print/{n}", "block"),
        "home.com/ann/posts/9": ("/*/posts/{n}", "allow"),
        "tiny.com/twice": ("/*", "allow"),
        **{f"new.com/{i:016x}abc/": ("/{id}/", "allow") for i in range(5)},
    }
    urls = [*labelled, *((url, None) for url in unlabelled)]
    pages = corpus.table(
        spark, PAGES_SCHEMA, [(None, f"http://{url}", is_bad) for url, is_bad in urls]
    )
    classified = classify_urls(
        pages, [UrlRule("allow", "shop.com", "/tag/1000")]
    ).collect()
    by_url = {row.host + row.path: row for row in classified}
    assert {
        url: (by_url[url].template, by_url[url].verdict) for url in unlabelled
    } == unlabelled
    overall_bad_rate = sum(is_bad for _, is_bad in labelled) / len(labelled)
    assert by_url["tiny.com/once"].purity == pytest.approx(
        (1 + 2 * overall_bad_rate) / 3
    )
    assert by_url["new.com/0000000000000000abc/"].purity is None


def test_empty_input(spark):
    assert classify_urls(corpus.table(spark, PAGES_SCHEMA, [])).collect() == []


def test_query_classifies_every_page(spark, medium_tables):
    url_by_id = {
        row["page_id"]: row["url"]
        for row in corpus.read_table_rows(medium_tables, "pages")
    }
    classified = queries.url_verdicts(spark, medium_tables).collect()
    assert sorted(row.page_id for row in classified) == sorted(url_by_id)
    assert all(
        f"://{row.host}{row.path}" in url_by_id[row.page_id] for row in classified
    )
    assert {(row.rule, row.verdict) for row in classified if row.rule} == {
        (rule.host + rule.path, rule.verdict) for rule in queries.URL_RULES
    }
    assert 0.05 < sum(row.purity for row in classified) / len(classified) < 0.35
