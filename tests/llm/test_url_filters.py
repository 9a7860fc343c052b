"""Wildcard rules over URLs, against regular expressions."""

import random
import re

from pyspark.sql import functions as F

from tidemark.llm import url_filters as uf


def as_regex(pattern):
    parts = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
    return re.compile("".join(parts.get(t) or re.escape(t) for t in re.findall(r"\*\*|.", pattern)), re.DOTALL)


def test_automaton_equals_regular_expressions(monkeypatch):
    monkeypatch.setattr(uf, "STATE_WORDS", 5000)
    rng = random.Random(1)
    word = lambda letters, n: "".join(rng.choice(letters) for _ in range(rng.randint(0, n)))
    patterns = [word(["a", "b", "/", ".", "?", "*", "**", "é"], 9) for _ in range(60)]
    texts = [word("ab/.é\n😀", 12) for _ in range(3000)] + ["", "a" * 900, "a/" * 900]
    want = [next((k for k, p in enumerate(patterns) if as_regex(p).fullmatch(t)), -1) for t in texts]
    assert uf.ShiftAnd(patterns).first_match(texts).tolist() == want
    assert len(set(want)) > 20
    # every single pattern on its own, as the first one hides the later ones
    for p in patterns[:25]:
        assert uf.ShiftAnd([p]).first_match(texts).tolist() == [0 if as_regex(p).fullmatch(t) else -1 for t in texts]


def test_urls_are_judged_by_the_most_specific_site(spark):
    rules = uf.site_rules({"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}) + uf.host_part_rules(["ads"])
    cases = {
        "https://www.Example.ORG/es/5?x=/en/": ("example.org/es/", "block"),
        "http://example.org/en/12": ("example.org/en/1", "block"),
        "http://example.org/en/21#/es/": ("org/", "allow"),
        "http://notexample.org/es/": ("org/", "allow"),
        "http://ads.example.org/fr/": ("org/", "allow"),
        "http://example.org": (None, "allow"),
        "http://my-ads.example.com": (None, "block"),
        "http://loads.example.com/a.ads.b/x.org/": (None, "allow"),
        "ftp:/example.org/es/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
        "http://example.org/es/" + "é/" * 50000: ("example.org/es/", "block"),
    }
    df = spark.createDataFrame([(u, "clash") for u in [*cases, ""]], "url string, verdict string")
    got = df.select("url", uf.judge_url(F.col("url"), rules).alias("j")).collect()
    assert len(got) == len(cases) + 1
    assert {r.url: (r.j.site, r.j.verdict) for r in got} == cases
    assert df.limit(0).select(uf.judge_url(F.col("url"), rules)).count() == 0


def test_host_and_path(spark):
    rows = [("HTTP://A.b:80/C?d", "a.b:80", "/C"), ("x://h?/p", "h", ""), ("x:///p://q", "", "/p://q"), ("none", "", ""), (None, "", ""), ("a\n://É/\nb#", "É", "/\nb")]
    df = spark.createDataFrame(rows, "url string, host string, path string")
    for r in df.select("*", uf.url_host(F.col("url")).alias("h"), uf.url_path(F.col("url")).alias("p")).collect():
        assert (r.h, r.p) == (r.host, r.path)
