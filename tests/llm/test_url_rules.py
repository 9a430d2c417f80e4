"""Address rules against a plain loop over all rules."""

from linetally.llm.url_rules import RULES, judge_urls, rule_table

URLS = [
    None, "", "no scheme", "http://", "://Example.ORG/es/x", "http://a.example.org/en/12?x=/es/", "HTTP://B.org",
    "http://b.org/", "http://b.org?/x", "https://x.com/fr/1#top", "https://x.com/de/1", "https://com/de/", "x://y.net/de/",
    "http://badexample.org/es/", "http://example.org./es/", "http://u://v.org/es/", "http://..org/", "http://é.example.org/es/é",
    "http://example.org/es/\nline", "http://b.org/", "a\nb://example.org/es/",
]


def _expected(url):
    rest = (url or "").partition("://")[2]
    cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_matches_loop(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, rule string")
    found = {r[0]: tuple(r)[1:] for r in judge_urls(pages, rule_table(spark, RULES)).collect()}
    assert found == {i: _expected(u) for i, u in enumerate(URLS)}


def test_no_rules_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert [r["verdict"] for r in judge_urls(pages, rule_table(spark, []), default="block").collect()] == ["block"]
    assert judge_urls(pages.limit(0), rule_table(spark, RULES)).count() == 0
