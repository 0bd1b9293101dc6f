"""Verdicts against SQL over real pages, and odd addresses by hand."""

from __future__ import annotations

from conftest import data_dir, rows_of_spark

from quarry.llm.url_filter import JUDGED_PAGES_SQL, RULES, judge_urls, judged_pages
from llm_data import duck_tables


def test_pages_match_sql(spark):
    want = duck_tables(data_dir(), "pages").sql(JUDGED_PAGES_SQL).fetchall()
    assert sorted(map(str, rows_of_spark(judged_pages(spark, data_dir())))) == sorted(map(str, want))


def test_odd_addresses(spark):
    rules = spark.createDataFrame(RULES + [("a.b/", "block"), ("b/x/", "allow"), ("b/x/y/", "block")], "rule string, verdict string")
    want = {None: ("", "", None, "allow"), "example.net/en/": ("", "", None, "allow"), "": ("", "", None, "allow"),
            "HTTP://WWW.Example.NET/en/1?q=://x": ("www.example.net", "/en/1", "example.net/en/", "allow"),
            "x://net/": ("net", "/", "net/", "block"), "x://a.net": ("a.net", "", None, "allow"),
            "x://a.net:80/": ("a.net:80", "/", None, "allow"), "x://anet/": ("anet", "/", None, "allow"),
            "x://example.net/en": ("example.net", "/en", "net/", "block"), "x://É.Org/fr/#/": ("É.org", "/fr/", "org/fr/", "allow"),
            "x://a.b/x/": ("a.b", "/x/", "a.b/", "block"), "x://a.b/x/y/z": ("a.b", "/x/y/z", "b/x/y/", "block"),
            "x://" + "a." * 3000 + "org" + "/fr" * 3000: ("a." * 3000 + "org", "/fr" * 3000, "org/fr/", "allow")}
    pages = spark.createDataFrame([(u, "own") for u in want] * 2, "url string, host string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(want)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == want[r.url], r.url
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
