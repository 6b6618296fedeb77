"""URL verdicts against a plain reading of the rules; URLs are made up for the test."""

import re

import pytest

from campusflow.llm import url_filter
from campusflow.llm.url_filter import ALLOW, BLOCK, DEFAULT_RULES, UrlRule

URLS = [None, "", "nonsense", "://", "http://", "http://net", "http://net/", "HTTP://A.NET/x", "http://anet/",
        "http://www.example.net/en/1", "http://www.example.net/EN/1", "http://example.net/en", "x://example.net?/en/",
        "http://example.com/de/2#a", "http://badexample.com/de/2", "http://a.b.example.com/de/", "http://org/fr/",
        "http://a.org/fr?x", "http://a.org/frx/", "http://a..net/", "http://a.net:80/", "http://É.NET/é\n/z",
        "http://x.org/a://b.net/", "http://example.com/de/2#a"]


def expected(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fitting, key=lambda r: (len(r.key), r.verdict == BLOCK), default=None)
    return host, path, best and best.key, best.verdict if best else ALLOW


@pytest.mark.parametrize("key_bits", [1, 12])
def test_verdicts(spark, key_bits):
    many = [UrlRule(f"h{i}.example.org", "/", BLOCK if i % 2 else ALLOW) for i in range(0, 300, 3)]
    rules = [*DEFAULT_RULES, *many]
    urls = URLS + [f"https://h{i}.example.org/p" for i in range(300)]
    frame = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    for r in url_filter.judge_urls(frame, rules, key_bits=key_bits).collect():
        assert (r.host, r.path, r.rule, r.verdict) == expected(r.url, rules), r.url


def test_a_small_filter_needs_several_levels_and_stays_exact(spark):
    listed = spark.range(0, 2000, 10).selectExpr("cast(id as string) key")
    universe = spark.range(2000).selectExpr("cast(id as string) key")
    cascade = url_filter.build_cascade(listed, universe, key_bits=2)
    assert len(cascade) > 2
    found = universe.where(url_filter.is_listed(url_filter.F.col("key"), cascade))
    assert sorted(found.collect()) == sorted(listed.collect())


def test_pages_and_empty_table(spark, sf_dir):
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    urls = {r.page_id: r.url for r in pages.collect()}
    rows = url_filter.judge_pages(spark, sf_dir).collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == expected(urls[r.page_id], DEFAULT_RULES)
    assert url_filter.judge_urls(pages.limit(0)).collect() == []
    assert url_filter.judge_urls(pages, rules=()).where("verdict = 'block'").count() == 0


def test_no_python_on_the_executors(spark, sf_dir):
    plan = url_filter.judge_pages(spark, sf_dir)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Join" not in plan
