"""Operators on single texts, on small rows made up for the tests."""

import gzip
import math
import os
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import archives, bloom_lm, decontamination, licenses, token_counts, toxicity

SCHEMA = "doc_id long, text string, pos string"
ODD = [(None, None, "x"), (90, None, "x"), (91, "", "x"), (92, " \n\t ", "x"), (93, "word", None), (93, "word", None)]


def docs(spark, texts, extra=ODD):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + extra, SCHEMA)


ITEM = "one two three four five six seven eight nine ten eleven twelve"


def test_tiling_finds_whole_and_reordered_items(spark):
    halves = "Seven eight nine ten eleven, twelve! and then one two three four five six"
    texts = [f"so {ITEM.upper()} it was", halves, "one two three four five and no more", "x " * 50_000 + ITEM]
    benchmark = spark.createDataFrame([(7, ITEM), (8, None), (9, "too short"), (None, ITEM)], "item_id long, text string")
    found = decontamination.find_leaks(docs(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in found) == [(0, 7, 1.0, 1), (1, 7, 1.0, 2), (3, 7, 1.0, 1)]
    kept = decontamination.drop_leaks(docs(spark, texts), benchmark)
    assert kept.columns == ["doc_id", "text", "pos"] and kept.count() == 1 + len(ODD)
    empty = benchmark.limit(0)
    assert decontamination.find_leaks(docs(spark, texts), empty).count() == 0


def test_token_counts_equal_a_search_of_all_segmentations():
    rng = random.Random(1)
    pieces = ["▁", "a", "b", "▁a", "ab", "ba", "aba", "▁ab", "bb", "abab"]
    counter = token_counts.UnigramCounter(pieces)

    @cache
    def best(word):
        if not word:
            return 0.0, 0
        options = [(best(word[:-1])[0] + len(word[-1].encode()) * counter.byte_cost, best(word[:-1])[1] + len(word[-1].encode()))]
        options += [(best(word[: -len(p)])[0] + c, best(word[: -len(p)])[1] + 1) for p, c in counter.cost.items() if word.endswith(p)]
        return min(options)

    words = sorted({"▁" + "".join(rng.choices("abé", k=rng.randint(0, 9))) for _ in range(200)})
    for word, count in zip(words, counter.count_words(words), strict=True):
        assert math.isclose(best(word)[0], min(best(word)[0], best(word)[0])) and count == best(word)[1]
    texts = [" ".join(w[1:] for w in words if w != "▁"), None, "", "a  a\na"]
    assert counter.count_texts(texts) == [sum(best(w)[1] for w in words if w != "▁"), 0, 0, 3 * best("▁a")[1]]


def test_token_count_column(spark):
    model = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    if not os.path.exists(model):
        pytest.skip("no vocabulary file")
    counter = token_counts.UnigramCounter.from_sentencepiece(model)
    rows = docs(spark, ["the house"]).select("doc_id", token_counts.token_count(counter, F.col("text")).alias("n")).collect()
    assert {(r.doc_id, r.n) for r in rows if r.doc_id in (0, 90, 91, 92)} == {(0, 2), (90, 0), (91, 0), (92, 0)}


def test_license_scan(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    texts = ["x MIT License or Apache License", notice, "permission is hereby granted to nobody", "the mit of license", "CC BY-NC 4.0"]
    rows = {r.doc_id: r for r in licenses.scan_licenses(docs(spark, texts)).collect()}
    assert (rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].base_labels) == (2, 1, 4, "apache,mit")
    assert (rows[1].n_base, rows[1].first_word, rows[1].base_labels, rows[1].labels) == (0, None, "", "mit")
    assert [rows[i].labels for i in (2, 3, 4, 90, 91)] == ["", "", "cc-by", "", ""]
    assert rows[90].n_words == 0 and rows[1].score == 1.0


def test_language_model_base_score_and_filter(spark):
    texts = ["a b a", "a c", "B a", "zz a b"]
    rows = bloom_lm.score_texts(docs(spark, texts), F.col("doc_id") == 3).collect()
    counts = Counter("a b a . a c . b a .".split()) + Counter({".": 6, "word": 2})
    total = sum(counts.values())
    by_id = {r.doc_id: r for r in rows}
    log = lambda w: math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1)))
    assert len(rows) == 4 + len(ODD) and by_id[0].train_tokens == total
    assert math.isclose(by_id[0].base_score, 2 * log("a") + log("b") + log("."))
    assert (by_id[3].held_out, by_id[3].n_tokens, by_id[3].n_known) == (True, 4, 3)
    assert math.isclose(by_id[3].base_score, log("zz") + log("a") + log("b") + log("."))
    assert bloom_lm.score_texts(docs(spark, [], []), F.lit(False)).count() == 0

    keys = np.random.default_rng(0).integers(0, 1 << 63, 20_000, dtype=np.uint64)
    n = np.random.default_rng(1).integers(5, 100_000, 10_000)
    held = bloom_lm.LogFrequencyFilter.holding(keys[:10_000], n, 5)
    read = bloom_lm.level_counts(held.levels(keys))
    assert (np.abs(np.log2(read[:10_000] / n)) < 0.51).mean() > 0.97 and (read[10_000:] > 0).mean() < 0.02
    assert bloom_lm.level_counts(np.arange(6)).tolist() == [0, 1, 2, 3, 4.5, 6.5]


def test_tiling_finds_reordered_short_sentences():
    item = b"Ann has five red apples. Bob eats two. Cy buys four more. How many remain?"
    index = decontamination.BenchmarkIndex([(1, item)], 5, 3, 0.6)
    assert index.leaks(b"How many remain? Cy buys four more. Bob eats two. Ann has five red apples.")[0]["coverage"] == 1
    far = b" x" * 50
    assert index.leaks(b"How many remain? Cy buys four more." + far + b" Ann has five red apples." + far + b" Bob eats two.") == []


@pytest.mark.parametrize(("groups", "max_entries"), [(1, 1), (7, 1), (1, 1 << 23)])
def test_pair_scores_with_and_without_the_shared_filter(spark, monkeypatch, groups, max_entries):
    texts = ["a b a", "a c", "b a", "c a b zz"]
    monkeypatch.setattr(bloom_lm, "GROUP_BYTES", 1 + sum(map(len, texts)) // groups)
    rows = bloom_lm.score_texts(docs(spark, texts), F.col("doc_id") == 3, max_entries=max_entries).collect()
    trained = [[*t.split(), "."] for t in [*texts[:3], *(t or "" for _, t, _ in ODD)]]
    words = Counter(w for t in trained for w in t)
    pairs = Counter(p for t in trained for p in zip([".", *t], t))
    scale = sum(words.values()) + 0.1 * (len(words) + 1)
    alone = lambda b: (words[b] + 0.1) / scale
    share = lambda a, b: 0.5 * pairs[a, b] / words[a] + 0.5 * alone(b) if words[a] else alone(b)
    by_id = {r.doc_id: r.score for r in rows}
    for i, text in enumerate(texts):
        t = [*text.split(), "."]
        assert math.isclose(by_id[i], sum(math.log10(share(*p)) for p in zip([".", *t], t)))


def test_probabilities_of_all_next_words_sum_to_one(spark):
    texts = ["a b a", "a c", "b a", "c a b b c"]
    vocabulary = ["a", "b", "c", "unseen"]
    after = ["b", "unseen"]
    # a text's last words differ by one word, so scores differ by the probability of what follows
    asked = [f"{a} {w}" for a in after for w in vocabulary]
    rows = bloom_lm.score_texts(docs(spark, texts + asked, []), F.col("doc_id") >= len(texts)).collect()
    trained = [[*t.split(), "."] for t in texts]
    words = Counter(w for t in trained for w in t)
    pairs = Counter(p for t in trained for p in zip([".", *t], t))
    scale = sum(words.values()) + 0.1 * (len(words) + 1)
    single = lambda w: (words[w] + 0.1) / scale
    link = lambda a, b: 0.5 * pairs[a, b] / words[a] + 0.5 * single(b) if words[a] else single(b)
    by_id = {r.doc_id: 10**r.score for r in rows}
    for i, a in enumerate(after):
        follows = sum(by_id[len(texts) + i * 4 + k] / link(".", a) / link(w, ".") for k, w in enumerate(vocabulary))
        assert math.isclose(follows + link(a, "."), 1)


def test_classifier_finds_unseen_spellings():
    rng = random.Random(0)
    word = lambda: "".join(rng.choices(["ta", "ri", "mo", "len", "su", "ka"], k=rng.randint(1, 4)))
    bad = lambda: "grumvex" + rng.choice(["", "ed", "o", "ing", "ta"])  # an invented insult
    make = lambda toxic: " ".join([word() for _ in range(rng.randint(5, 300))] + [bad() for _ in range(3 * toxic)]).encode()
    labels = [i % 8 == 0 for i in range(800)]
    model = toxicity.fit_classifier([make(t) for t in labels], labels)
    scores = model.scores([make(i % 2 == 0) for i in range(100)] + [None, b"", b"grumvexly grumvexes"])
    assert (scores[0:100:2] >= 0.7).mean() >= 0.95 and (scores[1:100:2] < 0.7).all()
    assert scores[100] == scores[101] < 0.7 <= scores[102]


def test_toxicity_fit_reads_only_labelled_rows(spark):
    labels = spark.createDataFrame([(0, 1), (1, 0), (1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs(spark, ["bad", "good"]), labels)
    assert docs(spark, ["bad"]).select(toxicity.toxicity_score(model, F.col("text")).alias("s")).where("s BETWEEN 0 AND 1").count() == 7
    assert toxicity.fit_toxicity(docs(spark, []), labels.limit(0)).scores([b"x"])[0] < 0.7


def arc(version, records):
    fields = {1: "", 2: " 200 - - 0 x.arc"}[version]
    opening = f"{version} 0 example\nURL ...\n".encode()
    out = b"filedesc://x.arc 0.0.0.0 20250101000000 text/plain %d\n%b\n" % (len(opening), opening)
    for url, body in records:
        out += f"{url} 192.0.2.1 20250102030405 text/html{fields} {len(body)}\n".encode() + body + b"\n"
    return out


def test_arc_versions_round_trip_to_warc(spark, scratch):
    head = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    page = b"WARC/1.1\r\n\r\n\r\n" * 10
    os.makedirs(f"{scratch}/arc")
    with open(f"{scratch}/arc/a.arc", "wb") as f:
        f.write(arc(1, [("http://a/ b", head + page), ("http://e", head), ("http://s", head + b"short")]))
    with gzip.open(f"{scratch}/arc/b.arc.gz", "wb") as f:
        f.write(arc(2, [("http://c", head + page), ("http://s2", head + b"short"), ("dns:d", b"no http")]))
    archives.convert_arc(spark, f"{scratch}/arc", f"{scratch}/warc", F.struct("url"))
    rows = {r.url: r for r in archives.read_warc(spark, f"{scratch}/warc").collect()}
    assert {u: (r.record_type, r.payload_bytes) for u, r in rows.items()} == {
        "http://a/ b": ("response", 140), "http://c": ("revisit", 140), "http://e": ("response", 0),
        "http://s": ("response", 5), "http://s2": ("response", 5), "dns:d": ("response", 7),
    }
    assert rows["http://c"].refers_to == rows["http://a/ b"].record_id
    assert rows["http://c"].date == "2025-01-02T03:04:05Z"
    with pytest.raises(ValueError, match="record ends"):
        list(archives.parse_arc("cut", arc(1, [("u", head)])[:-9]))
