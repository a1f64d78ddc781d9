"""URL rules against a plain reading of every rule for every URL."""

from starforge.llm.url_rules import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/fr", "block")]
URLS = [
    "https://www.Example.com/en/1?x", "http://a.example.com/en/", "http://example.com/en", "http://example.com", "http://notexample.com/en/",
    "https://b.net/french", "https://b.net/Fr/", "http://x.org/en/", "no scheme", "", None, "http://", "ftp://net/fr#a", "x://a..com/ü/ö",
]


def _expected(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_every_url_gets_its_longest_rule(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = [(n, url, "mine") for n, url in enumerate(URLS + URLS[:2])]
    judged = judge_urls(spark.createDataFrame(rows, "page_id long, url string, rule string"), rules)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert got == {n: _expected(url) for n, url, _ in rows}


def test_without_rules_every_url_gets_the_default(spark):
    pages = spark.createDataFrame([("http://a.com/",)], "url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert judge_urls(pages, rules, default="block").first().verdict == "block"
    assert judge_urls(pages.limit(0), rules).count() == 0
