import random
import re
import string

from sessionweave.llm import queries
from sessionweave.llm.urls import (
    find_candidate_rules,
    classify_urls,
    compile_pattern_rules,
    compile_site_rules,
)
from tests.llm.support import has_clashing_columns, with_conflicting_columns

SITE_SCHEMA = "verdict string, host string, path string"


def brute_force(url):
    host, path = (
        match.groups()
        if (match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = host.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    matching_rules = [
        (len(site + prefix), site + prefix, verdict)
        for verdict, site, prefix in queries.SITE_RULES
        if f".{host}".endswith(f".{site}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def test_site_rules_match_brute_force(spark):
    rng = random.Random(0)
    url_parts = [
        ["https://", "://", "", "a?b=x://", "HTTP://u@"],
        ["", "www.", "WWW.", "xwww.", "a.www.", ".", "É\n."],
        [
            "example.com",
            "notexample.com",
            "EXAMPLE.Com",
            "com",
            "net",
            "x.net",
            "xnet",
            "example.com:80",
            "net.",
            "",
        ],
        [
            "",
            "/",
            "/en",
            "/en/",
            "/EN/1",
            "/es/x",
            "/fr/",
            "/a/en/",
            "?/en/",
            "#/es/",
            "/example.com/en/",
        ],
        ["", "?u=http://example.com/en/", "#top\n"],
    ]
    urls = [None, "", *("".join(map(rng.choice, url_parts)) for _ in range(3000))]
    pages = with_conflicting_columns(
        spark.createDataFrame(enumerate(urls), "page_id bigint, url string")
    )
    rows = sorted(
        classify_urls(
            pages,
            compile_site_rules(spark.createDataFrame(queries.SITE_RULES, SITE_SCHEMA)),
        ).collect()
    )
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == list(
        map(brute_force, urls)
    )
    assert all(map(has_clashing_columns, rows))


def test_exceptions_and_site_rules_take_precedence_over_patterns(spark):
    patterns = [
        "^casino^",
        "||ads.",
        "/cart/*checkout",
        ".exe|",
        "poke",
        "@@^casino-history^",
        None,
        "",
        "^casino^",
    ]
    sites = [
        ("allow", "Trusted.example", None),
        ("block", "tie.example", "/"),
        ("allow", "tie.example", "/"),
    ]
    rules = compile_pattern_rules(
        spark.createDataFrame(zip(patterns), "pattern string")
    ).unionByName(
        compile_site_rules(
            spark.createDataFrame([*sites, ("block", None, "/")], SITE_SCHEMA)
        )
    )
    expected = {
        "http://CASINO.example/": "block",
        "http://a.example/?q=Casino": "block",
        "http://casinos.example/": "allow",
        "http://a.example/casino-history": "allow",
        "http://trusted.example/casino": "allow",
        "http://m.ads.example/": "block",
        "http://roads.example/ads.": "allow",
        "http://a.example/cart/x-quickcheckouts": "block",
        "http://a.example/setup.exe": "block",
        "http://a.example/setup.exe.txt": "allow",
        "http://a.example/setupxexe": "allow",
        "http://a.example/spoken": "block",
        "http://tie.example/": "block",
    }
    pages = spark.createDataFrame(zip(expected), "url string")
    assert (
        dict(classify_urls(pages, rules).select("url", "verdict").collect()) == expected
    )
    assert classify_urls(pages.limit(0), rules).isEmpty()
    assert {
        row.verdict
        for row in classify_urls(pages, rules.limit(0), default="block").collect()
    } == {"block"}


def test_candidate_rules_are_looked_up_by_rare_tokens_only(spark):
    rules = compile_site_rules(
        spark.createDataFrame(
            [("block", f"s{i}.example.com", "/en/") for i in range(500)], SITE_SCHEMA
        )
    )
    addresses = spark.createDataFrame(
        [(f"s{i}.example.com/en/",) for i in range(400, 900)], "address string"
    )
    assert find_candidate_rules(addresses, rules).count() == 100


def test_report_falls_back_to_patterns_when_no_site_rule_matches(spark, medium):
    urls = dict(
        queries.read_table(spark, medium, "pages").select("page_id", "url").collect()
    )
    rows = queries.url_verdicts(spark, medium).collect()
    assert len(rows) == len(urls)
    for row in rows:
        host, path, rule, verdict = brute_force(urls[row.page_id])
        assert (row.host, row.path, row.rule, row.verdict) == (
            host,
            path,
            rule,
            "block" if row.pattern else verdict,
        )
