"""URL filter tests. All URLs are synthetic and are never fetched."""

import re

import pytest

from tests.rows import assert_rows, read_input_rows
from tidemark.llm.queries import url_verdicts
from tidemark.llm.recipe import URL_RULES
from tidemark.llm.url_filter import evaluate_url_rules
from tidemark.llm.url_rules import ALLOW, BLOCK, UrlRule

PAGES_SCHEMA = "page_id bigint, url string, html string"
BLOCKED_URL = "http://spam.example.net/es/1"


def ruled(url: str | None) -> tuple:
    host, path = (
        url_match.groups()
        if (url_match := re.search(r"://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return host, path, rule and rule.name, rule.verdict if rule else ALLOW


def test_longest_matching_rule_applies_to_edge_case_urls(table):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://example.com",
        "http://example.com?x=/en/",
        "http://com/",
    ]
    urls += [
        "HTTP://WWW.Example.COM/en/a#b",
        "http://a.www.example.com/en/",
        "http://awww.example.com/en/?q=://x/",
    ]
    urls += [
        "http://example.com/EN/",
        "http://example.com/en",
        "http://notexample.com/en/",
        "http://É.net/fr/é\n",
    ]
    urls += ["http://cabinet/es/", "http://example.org/" + "x" * 100_000]
    rows = [
        (page_id, url, None if page_id % 2 else "") for page_id, url in enumerate(urls)
    ]
    rows += [(None, BLOCKED_URL, "<link " * 50_000), rows[9]]
    pages = table(PAGES_SCHEMA, rows).selectExpr(
        "*", "'mine' AS host", "'mine' AS rule", "'mine' AS address"
    )
    assert_rows(
        evaluate_url_rules(pages, URL_RULES).drop("blocked_alias"),
        [(page_id, *ruled(url)) for page_id, url, _ in rows],
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(table, either_path):
    def make_canonical_link(target: str) -> str:
        return f'<head><LINK href="{target}" REL=canonical></head>'

    verdicts = {
        ("http://a.example.org/1?a=1&copy=2", make_canonical_link(BLOCKED_URL)): BLOCK,
        (
            "http://a.example.org/dir/2",
            make_canonical_link("../1?a=1&amp;copy=2"),
        ): BLOCK,
        (
            "http://b.example.org/",
            """<meta content="0; URL='//a.example.org/dir/2'" http-equiv='Refresh'>""",
        ): BLOCK,
        ("https://B.example.org:443?utm_source=feed#top", None): BLOCK,
        ("http://shop.example.com/de/", make_canonical_link(BLOCKED_URL)): ALLOW,
        (
            "http://c.example.org/",
            make_canonical_link("http://shop.example.com/de/"),
        ): BLOCK,
        ("http://hop.example.org/0", None): BLOCK,
        ("https://user@spam.example.net.:443/es/1", None): BLOCK,
        (
            "http://d.example.org/",
            f"<!-- {make_canonical_link(BLOCKED_URL)} --><script>'{make_canonical_link(BLOCKED_URL)}'</script>",
        ): ALLOW,
        (
            "http://e.example.org/",
            f'<link rel="next" href="{BLOCKED_URL}"><a href="{BLOCKED_URL}">',
        ): ALLOW,
        (
            "http://f.example.org/",
            make_canonical_link("http://e.example.org/")
            + make_canonical_link("http://[broken"),
        ): ALLOW,
        (None, make_canonical_link(BLOCKED_URL)): ALLOW,
        **{
            (f"http://fan.example.org/{i}", make_canonical_link(BLOCKED_URL)): BLOCK
            for i in range(60)
        },
    }
    hops = [
        (f"http://hop.example.org/{n}", f"http://hop.example.org/{(n + 1) % 6}")
        for n in range(6)
    ]
    redirects = table(
        "url string, target string",
        [*hops, (BLOCKED_URL, "http://hop.example.org/3"), (None, None)],
    )
    pages = table(
        PAGES_SCHEMA, [(page_id, *page) for page_id, page in enumerate(verdicts)]
    )
    actual = evaluate_url_rules(pages, URL_RULES, redirects).select(
        "page_id", "verdict", "blocked_alias"
    )
    aliases = {BLOCK: BLOCKED_URL, ALLOW: None}
    assert_rows(
        actual,
        [
            (page_id, verdict, aliases[verdict])
            for page_id, verdict in enumerate(verdicts.values())
        ],
    )


def test_allow_takes_precedence_when_rules_tie(table):
    rules = [UrlRule(BLOCK, "example.org"), UrlRule(ALLOW, "example.org")]
    assert (
        evaluate_url_rules(table(PAGES_SCHEMA, [(1, "http://example.org/", "")]), rules)
        .first()
        .verdict
        == ALLOW
    )
    with pytest.raises(ValueError, match="lower case"):
        UrlRule(BLOCK, "Example.org")


def test_handles_large_rule_table_with_edge_cases(spark, table, either_path):
    blocklist = spark.range(100_000).selectExpr(
        "'block' AS verdict", "'site' || id || '.test' AS host", "'/' AS path"
    )
    edge_cases = [
        ("ALLOW", "Site7.test", "/open/"),
        ("allow", "test", None),
        ("block", "site8.test", "/"),
        (None,) * 3,
    ]
    edge_cases += [
        ("block", "", ""),
        ("maybe", "site9.test", "/x"),
        ("block", "a.b.c.site7.test", ""),
    ]
    rules = blocklist.union(
        table("verdict string, host string, path string", edge_cases)
    )
    expected = {
        "http://www.site7.test/open/1": ("site7.test/open/", ALLOW),
        "http://site7.test/ope": ("site7.test/", BLOCK),
        "http://a.b.c.site7.test": ("a.b.c.site7.test", BLOCK),
        "http://site9.test/x": ("site9.test/", BLOCK),
        "http://site100000.test/": ("test/", ALLOW),
        "http://" + "a." * 50_000 + "site99999.test/": ("site99999.test/", BLOCK),
        None: (None, ALLOW),
        **{f"http://site8.test/{i}": ("site8.test/", BLOCK) for i in range(100)},
    }
    pages = table(
        PAGES_SCHEMA, [(page_id, url, None) for page_id, url in enumerate(expected)]
    )
    actual = evaluate_url_rules(pages, rules).select("page_id", "rule", "verdict")
    assert_rows(
        actual,
        [(page_id, *outcome) for page_id, outcome in enumerate(expected.values())],
    )


def test_empty_input_returns_no_verdicts(table):
    assert evaluate_url_rules(table(PAGES_SCHEMA, []), []).collect() == []


def test_query_matches_brute_force(spark, medium_dir):
    expected = [
        (row["page_id"], *ruled(row["url"]), None)
        for row in read_input_rows(medium_dir, "pages")
    ]
    assert_rows(url_verdicts(spark, medium_dir), expected)
