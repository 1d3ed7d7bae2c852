import os

from shoplens.llm.url_rules import match_urls, run_page_verdicts
from tests.helpers import data_dir

URLS = [None, "", "no scheme", "http://", "http://COM/", "http://com", "https://a.example.com/en/x?q#f",
        "https://www.example.com/en/", "https://www.example.com/en", "http://x.www.example.com/en/1",
        "http://notexample.com/en/", "http://a.net/es/1", "http://net/es", "http://a.net/fr/#x",
        "http://u:p@a.com:80/en/", "a://b://c.com/en/", "http://example.com/en/\n/2", "ftp://ÄÖ.com/é",
        "http://example.com/en/deep/er", "http://example.com/en/deep/", "http://..com/", "http://com./"]
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"), ("example.com", "/en/deep/", "allow"),
         ("example.com", "/en/deep/", "block"), ("a.example.com", "/", "allow"), ("com", "", "block")]


def judge(url, rules, default="allow"):
    """The same rules, tried one by one."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = lambda s, stops: s[:min([i for i in (s.find(c) for c in stops) if i >= 0] or [len(s)])]
    host = cut(rest, "/?#")
    path = cut(rest[len(host):], "?#")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h) + len(p), len(h), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, default))
    return host, path, best[2], best[3]


def test_matches_trying_every_rule(spark):
    pages = spark.createDataFrame([(i % 20, u, "old") for i, u in enumerate(URLS * 2)],
                                  "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES + [(None, "/", "block")],
                                  "host string, path string, verdict string")
    got = match_urls(pages, rules).collect()
    assert len(got) == len(URLS) * 2
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == judge(r.url, RULES), r.url


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert match_urls(pages, rules, default="block").first().verdict == "block"
    assert match_urls(pages.limit(0), rules).count() == 0


def test_whole_pages_table(spark):
    pages = spark.read.parquet(os.path.join(data_dir("sf0.01"), "pages.parquet"))
    urls = {r.page_id: r.url for r in pages.collect()}
    got = run_page_verdicts(spark, data_dir("sf0.01")).collect()
    assert len(got) == len(urls)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == judge(urls[r.page_id], RULES[:5])
