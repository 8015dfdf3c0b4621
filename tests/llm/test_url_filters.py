from __future__ import annotations

import re

from farebox.llm.url_filters import judge_urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow"), ("b.org", "/x/half", "block")]
URLS = [
    "http://a.example.net/en/1", "http://example.net/en", "https://EXAMPLE.net/en/?q=/de/", "http://net",
    "http://x.net/", "http://notnet/", "http://example.com/de/x#y", "http://example.com/DE/x", "http://a.org/fr/",
    "ftp://q.b.org/x/halfway", "http://b.org/x/hal", "no scheme", "", None, "://net/", "http://a..net/",
    "http://u@h.net:80/en/", "x http://y.net/ http://b.org/fr/", "http://" + "a." * 3000 + "net/" + "d/" * 3000,
]


def expected(url):
    found = re.match(r"[\s\S]*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fitting = [(len(h + p), h + p, v) for h, p, v in RULES
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fitting, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_verdicts_equal_a_direct_comparison_with_every_rule(spark):
    urls = spark.createDataFrame([(n, u, "clash") for n, u in enumerate(URLS + URLS[:3])], "page_id int, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = judge_urls(urls, rules, keep=("page_id",)).collect()
    assert len(rows) == len(URLS) + 3
    for row in rows:
        assert tuple(row)[1:] == expected((URLS + URLS)[row.page_id])


def test_without_rules_or_urls(spark):
    urls = spark.createDataFrame([("http://a.net/",)], "url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert [r.verdict for r in judge_urls(urls, rules, default="block").collect()] == ["block"]
    assert judge_urls(urls.limit(0), rules).count() == 0
