"""URL verdicts against a scan of all rules for each URL."""

import re

from posy.llm.url_filter import judge_urls

RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"), ("a.com", "/x", "allow"), ("com", "/x/yz", "block"), ("b", "", "block"),
]
URLS = [
    None, "", "no scheme", "http://", "HTTP://WWW.Example.ORG/es/1", "x://example.org", "x://example.org/en/12?q#f",
    "x://m.example.org/en/2", "x://badexample.org/es/", "x://a.com/fr/x://b.org/", "x://c.com/FR/", "x://c.com/de/\n/é?", "x://a.com/x/yz",
    "x://q.a.com/x/y", "x://b?/", "x://É.b#", "x://..b./", "x://c.com/de/" + "long/" * 5000, "x://c.com:80/de/", "x://c.com/de/", "x://c.com/de/",
]


def expected(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in RULES if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_verdicts(spark):
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    rules = spark.createDataFrame([*RULES, (None, "/", "block"), RULES[0]], "host string, path string, verdict string")
    got = {r[0]: tuple(r[2:]) for r in judge_urls(pages, rules).collect()}
    assert got == {i: expected(u) for i, u in enumerate(URLS)}
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}
    assert judge_urls(pages.limit(0), rules).count() == 0
