"""URL rules against trying every rule on every URL."""

import random
import re

from keyfold.llm.jobs import URL_RULES
from keyfold.llm.urls import judge_urls


def judged(url, rules):
    parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = "".join(c.lower() if c.isascii() else c for c in parts[1]) if parts else ""
    path = parts[2] if parts else ""
    fit = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fit, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]), default=None)
    return (url, host, path, best and best[0] + best[1], best[2] if best else "allow")


def test_longest_rule_wins(spark):
    pick = random.Random(9)
    hosts = ["com", "Example.com", "www.example.com", "a.www.example.com", "notexample.com", "x.net", "net", "com:80", "", "É.net"]
    paths = ["", "/", "/en/", "/en", "/es/1", "/fr/?q=/es/", "/EN/", "/en/a#b", "?x=/en/", "/es/\n"]
    urls = [pick.choice(["http", "https", ""]) + "://" + pick.choice(hosts) + pick.choice(paths) for _ in range(300)]
    urls += [None, "", "no scheme", "http://a.com/b://net/es/", "http://" + "a." * 20_000 + "com/", urls[0]]
    more = [(f"site{i}.org", pick.choice(["", "/", "/a", "/a/b"]), "block") for i in range(300)]
    urls += [f"http://{pick.choice(['', 'm.'])}site{i}.org/a/bc" for i in range(0, 400, 7)]
    pages = spark.createDataFrame([(u, 1) for u in urls], "url string, rule int")
    for listed in (URL_RULES, URL_RULES + more):
        rules = spark.createDataFrame(listed, "host string, path string, verdict string")
        found = judge_urls(pages, rules).collect()
        assert sorted(map(tuple, found), key=str) == sorted((judged(u, listed) for u in urls), key=str)
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), rules).collect() == []
