"""URL filtering against a plain walk through all rules."""

from __future__ import annotations

import itertools
import re

import pytest

from shopstar.llm import url_filter

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def _plain(url: str | None) -> tuple[str, str, str | None]:
    """Host, path and the longest fitting rule, found by trying each."""
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [h + p for _, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits, key=len, default=None)


@pytest.mark.parametrize("in_plan", [len(RULES), len(RULES) - 1])
def test_host_rules_match_a_plain_walk(spark, monkeypatch, in_plan):
    monkeypatch.setattr(url_filter, "MAX_RULES", in_plan)
    hosts = ["net", "a.net", "example.net", "www.Example.NET", "badexample.net", "example.com", "x.example.com", "org", "a.b.org", "xorg", "org.de", ""]
    paths = ["", "/", "/en/", "/en", "/de/x", "/fr/?q=/en/", "//fr/", "/FR/", "/fr/a b\nc"]
    urls = [f"https://{h}{p}" for h, p in itertools.product(hosts, paths)]
    urls += [None, "", "example.net/en/", "a://b://net/", "http://org#/fr/", "http://user@org/fr/", "http://org:80/fr/", "http://net/" + "x" * 50_000]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    rules = [url_filter.host_rule(v, h, p) for v, h, p in RULES]
    verdicts = {h + p: v for v, h, p in RULES}
    found = url_filter.filter_urls(pages.union(pages.limit(3)), rules, page_rules=()).collect()
    assert len(found) == len(urls) + 3
    for r in found:
        host, path, rule = _plain(urls[r.page_id])
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdicts.get(rule, "allow")), urls[r.page_id]


def test_page_rules_decide_where_no_host_rule_fits(spark):
    pages = spark.createDataFrame([("http://a.com/login/x",), ("http://a.com/mylogin/",), ("http://org/fr/login/",)], "url string")
    found = url_filter.filter_urls(pages, [url_filter.host_rule("allow", "org", "/fr/")]).orderBy("url").collect()
    assert [(r.verdict, r.rule, r.page_rule) for r in found] == [("block", None, "/login/"), ("allow", None, None), ("allow", "org/fr/", None)]


def test_a_list_too_long_for_a_plan_is_joined(spark):
    rules = [url_filter.host_rule("block", f"shop{i}.example") for i in range(url_filter.MAX_RULES + 1)]
    pages = spark.createDataFrame([(f"http://www.shop{i}.example/a", i) for i in (0, 7, 20_000, 20_001)], "url string, token int")
    found = url_filter.filter_urls(pages, rules).orderBy("token").collect()
    assert [(r.token, r.verdict) for r in found] == [(0, "block"), (7, "block"), (20_000, "block"), (20_001, "allow")]


def test_the_plan_has_no_python_and_no_shuffle(spark):
    pages = spark.createDataFrame([("http://a.com/",)], "url string")
    plan = url_filter.filter_urls(pages, [url_filter.host_rule("block", "net")])._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)


def test_a_rule_without_a_literal_token_is_refused(spark):
    with pytest.raises(ValueError, match="no literal token"):
        url_filter.filter_urls(spark.createDataFrame([("x",)], "url string"), [url_filter.path_rule("block", "*")])
