import itertools
import random

import pytest

from wayline.llm.url_filter import Rule, build_cascade, in_cascade, judge_urls

RULES = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/"), Rule("block", "a.b.net", "/es")]


def judged(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = lambda s, marks: s[: min([s.find(m) for m in marks if m in s], default=len(s))]
        host = cut(rest, "/?#")
        path = cut(rest[len(host) :], "?#")
        host = host.lower()
    fitting = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fitting, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_the_longest_rule_decides(spark):
    hosts = ["com", "example.com", "www.example.com", "WWW.Example.com", "notexample.com", "x.a.b.net", "net", "b.net", "", "..com", "com."]
    paths = ["", "/", "/en", "/en/", "/en/x?a=/es/", "/es/#top", "/es", "?q=/en/", "/EN/"]
    urls = [f"http://{h}{p}" for h, p in itertools.product(hosts, paths)] + [None, "", "example.com/en/", "a://b://com/"]
    rows = spark.createDataFrame([(u, 1) for u in urls], "url string, rule int")
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(rows, RULES).collect()}
    assert got == {u: judged(u) for u in urls}
    assert judge_urls(rows.limit(0), RULES).count() == 0
    assert {r["verdict"] for r in judge_urls(rows, [], default="block").collect()} == {"block"}


@pytest.mark.parametrize("listed", [1, 40, 700])
def test_cascades_answer_exactly_for_their_corpus(spark, listed):
    draw = random.Random(listed)
    keys = [f"host{draw.random()}" for _ in range(3000)]
    universe = spark.createDataFrame([(k,) for k in keys + keys[:100]], "key string")
    cascade = build_cascade(keys[:listed], universe)
    got = {r["key"] for r in universe.where(in_cascade(universe["key"], cascade)).collect()}
    assert got == set(keys[:listed])
