"""Rule verdicts against a direct search of the rules."""

from __future__ import annotations

import random
import re

from surgecast.llm.url_filter import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr", "block"), ("org", "", "block")]


def expected(url, rules):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [(len(h), len(p), h + p, v) for h, p, v in rules if host and f".{host}".endswith(f".{h}") and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_equals_direct_search(spark):
    rng = random.Random(3)
    hosts = ["example.com", "WWW.Example.com", "a.www.example.com", "notexample.com", "x.net", "net", "y.org", "com.de", "exampleÉ.com", "a..com"]
    paths = ["", "/", "/en", "/en/", "/en/a?x=/es/", "/es/1", "/fr", "/france#top", "?q", "#f", "/EN/"]
    urls = [f"{rng.choice(['http', 'https'])}://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(400)]
    urls += [None, "", "no scheme", "://", "http://", "http:///en/", "http://h.com/http://x.net/es/"]
    pages = spark.createDataFrame([(i, u, "other") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    for rules in (RULES, RULES[:1], []):
        got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
        assert got == {i: expected(u, rules) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), RULES).count() == 0
    assert judge_urls(pages.union(pages), RULES).count() == 2 * len(urls)
