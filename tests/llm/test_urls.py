"""URL rules and the aliases that blocks reach. All addresses are made up."""

from __future__ import annotations

from ledgerline.llm.urls import RULES, judge_urls

PAGES = "page_id bigint, url string, html string, host string, verdict string"
RULE_ROWS = [("bad.org", "/", "block"), ("bad.org", "/fine/", "allow"), ("org", "/", "allow"), ("a.b.net", "/x", "block"), ("net", "/", "allow"), ("net", "/", "block"), (None, "/", "block")]


def judged(spark, pages, redirects=()):
    links = spark.createDataFrame(list(redirects), "source string, target string")
    rows = [(i, *(p if isinstance(p, tuple) else (p, None)), "h", "v") for i, p in enumerate(pages)]
    found = judge_urls(spark.createDataFrame(rows, PAGES), spark.createDataFrame(RULE_ROWS, RULES), links).collect()
    assert len(found) == len(pages)
    return [tuple(r)[1:] for r in sorted(found, key=lambda r: r["page_id"])]


def test_longest_rule_wins(spark):
    urls = ["http://WWW.Bad.ORG/a?q#f", "https://bad.org/fine/x", "http://notbad.org/", "x://c.a.b.net/xy", "http://a.b.net/y", "http://bad.org", "ftp://É.Com:80/P#?/", None, "no url", "http://a.com/b://c"]
    assert judged(spark, urls) == [
        ("www.bad.org", "/a", "bad.org/", "block"),
        ("bad.org", "/fine/x", "bad.org/fine/", "allow"),
        ("notbad.org", "/", "org/", "allow"),
        ("c.a.b.net", "/xy", "a.b.net/x", "block"),
        ("a.b.net", "/y", "net/", "allow"),
        ("bad.org", "", None, "allow"),
        ("É.com:80", "/P", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("a.com", "/b://c", None, "allow"),
    ]


def test_blocks_reach_aliases_but_not_allowed_ones(spark):
    pages = [
        "http://one.com/", "http://two.com/#x", "http://good.org/", "http://three.com/", "http://alone.com/", None, "http://one.com/",
        ("http://four.com/a/b?c", '<head><LINK href="http://BAD.org/z?a=1&amp;b=2" rel=canonical><p>'),
        ("http://five.com/a/b", "<meta http-equiv='Refresh' content='0; URL=../b/next'><link rel='stylesheet' href='http://bad.org/'>"),
        ("http://six.com/a/b", "<link rel='canonical' href='c'>"), "https://six.com/a/c", "<link rel=canonical " * 5000,
    ]
    redirects = [("http://one.com/", "https://two.com/"), ("http://two.com/", "http://good.org/"), ("http://good.org/", "http://bad.org/q"), ("http://five.com/a/../b/next", "http://bad.org/fine/"), ("http://six.com/a/c", "http://bad.org/"), (None, "http://bad.org/"), ("http://bad.org/", None)]
    verdicts = [r[3] for r in judged(spark, pages, redirects)]
    assert verdicts == ["block", "block", "allow", "allow", "allow", "allow", "block", "block", "allow", "block", "block", "allow"]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], PAGES)
    assert judge_urls(empty, spark.createDataFrame([], RULES)).collect() == []
    one = spark.createDataFrame([(1, "http://a.com/", None, "h", "v")] * 2, PAGES)
    assert [tuple(r) for r in judge_urls(one, spark.createDataFrame([], RULES)).collect()] == [(1, "a.com", "/", None, "allow")] * 2
