"""URL rules by hand, and the character model on URLs that the test makes up."""

import math
import random
from collections import Counter

from warchest.llm import url_filter
from warchest.llm.url_filter import judge_urls

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]


def test_hosts_paths_and_rules(spark):
    want = {
        "http://a.Example.COM/en/1?x=/": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://x.com/EN/": ("x.com", "/EN/", "com/", "allow"),
        "https://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://b.net/es/1#a": ("b.net", "/es/1", "net/es/", "block"),
        "http://b.com?x": ("b.com", "", None, None),
        "b.com/en/": ("", "", None, None),
        "x://": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    df = spark.createDataFrame([(u, "h", 1.5) for u in [*want, "x://"]], "url string, host string, _score double")
    out = judge_urls(df, RULES).collect()
    assert len(out) == len(want) + 1
    for row in out:
        host, path, rule, verdict = want[row.url]
        assert (row.judged.host, row.judged.path, row.judged.rule) == (host, path, rule)
        assert row.judged.verdict == verdict or verdict is None and row.judged.verdict in ("allow", "block")
        assert (row.host, row._score) == ("h", 1.5)
    assert judge_urls(df.limit(0), RULES).count() == 0


def test_model_tells_unjudged_urls_apart(spark):
    rng = random.Random(4)
    name = lambda letters: "".join(rng.choices(letters, k=9))
    good = [f"http://{name('abcde')}.com/" for _ in range(300)]
    bad = [f"http://{name('vwxyz')}.net/es/" for _ in range(300)]
    new = [f"http://{name('abcde')}.org/" for _ in range(50)] + [f"http://{name('vwxyz')}.org/" for _ in range(50)]
    df = spark.createDataFrame([(u,) for u in good + bad + new], "url string")
    got = {r.url: r.judged.verdict for r in judge_urls(df, RULES).collect()}
    assert [got[u] for u in new] == ["allow"] * 50 + ["block"] * 50


def test_smoothed_probabilities(spark):
    urls = ["ab", "abb", "ba"]
    order, smoothing = url_filter.ORDER, url_filter._SMOOTHING
    padded = [url_filter._START * order + u + url_filter._END for u in urls]
    grams = Counter(p[k : k + order + 1] for p in padded for k in range(len(p) - order))

    def chance(gram, length=order):
        if length < 0:
            return 1 / 256
        tail = sum(n for g, n in grams.items() if g.endswith(gram[-length - 1 :]))
        context = sum(n for g, n in grams.items() if g[:-1].endswith(gram[order - length : order]))
        return (tail + smoothing * chance(gram, length - 1)) / (context + smoothing)

    table = spark.createDataFrame([(g, n, 0) for g, n in grams.items()], "gram string, accepted long, rejected long")
    for row in url_filter._character_model(table).collect():
        assert math.isclose(row.gain, math.log(chance(row.gram) * 256), rel_tol=1e-9)


def test_very_long_url(spark):
    long = "http://a.com/" + "ab/" * 300_000
    df = spark.createDataFrame([(long,), ("http://a.com/ab/",), ("http://b.net/es/",)], "url string")
    got = {len(r.url): r.judged for r in judge_urls(df, RULES).collect()}
    assert got[len(long)].verdict == "allow" and math.isfinite(got[len(long)].score)
