"""Operators that compare or weigh all rows, against brute force on made-up rows."""

import hashlib
import math
import random

import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import chosen_path, cover_tree, graph, line_dedup, mixing
from tidemark.llm.workspace import Workspace

SCHEMA = "doc_id long, text string, source string, id string"


def roots(n, pairs):
    root = list(range(n))
    for _ in range(n):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(chosen_path, "SMALL_BUCKET", 8)
    monkeypatch.setattr(chosen_path, "BLOCK_ROWS", 10)
    rng = random.Random(3)
    base = [[f"w{rng.randrange(500)}" for _ in range(80)] for _ in range(12)]
    texts = [None, "", "one two", "one  TWO"]
    for k in range(120):
        words = list(base[min(k % 24, 11)])
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(80)] = "changed"
        texts.append(" ".join(words))
    rows = [(i, t, None, None) for i, t in enumerate(texts)]
    sets = [frozenset(zip(*[(t or "").lower().split()[k:] for k in range(5)])) or frozenset([tuple((t or "").lower().split())]) for t in texts]
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    want = roots(len(sets), pairs)
    got = {r.doc_id: r for r in chosen_path.near_duplicates(spark.createDataFrame(rows + [(None, "x", None, None)], SCHEMA), recall=0.9999).collect()}
    assert {i: r.class_id for i, r in got.items() if i is not None} == dict(enumerate(want))
    assert all(got[i].n_links == sum(i in p for p in pairs) for i in range(len(sets)))
    assert got[None].class_id is None
    assert chosen_path.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "LEAF_ROWS", 20)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(15, 6))
    x = centres[rng.integers(0, 15, 300)] + rng.normal(scale=0.25, size=(300, 6))
    x[250:] = x[7]
    odd = [None, [], [0.0] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)] + [(None, [1.0] * 6)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = np.argwhere(np.triu(unit @ unit.T >= 0.95, 1)).tolist()
    want = roots(300, linked)
    got = {r.vec_id: r for r in cover_tree.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(rows)
    assert [got[i].component_id for i in range(300)] == want
    degree = np.bincount(np.array(linked).ravel(), minlength=300)
    assert [got[i].n_links for i in range(300)] == degree.tolist()
    assert all(got[1000 + i].kept and got[1000 + i].n_links == 0 for i in range(len(odd)))


def test_cover_tree_keeps_every_close_pair():
    rng = np.random.default_rng(2)
    x = cover_tree.unit_rows((rng.normal(size=(20, 3))[rng.integers(0, 20, 400)] + rng.normal(scale=0.1, size=(400, 3))).tolist())
    tree = cover_tree.CoverTree.build(x[:100], 30)
    gap = cover_tree.distances(x, tree.centres)
    leaf = gap.argmin(1)
    radius = np.array([gap[leaf == k, k].max(initial=0) for k in range(len(tree.centres))])
    pairs = set(tree.close_leaves(radius, 0.3))
    close = np.argwhere(cover_tree.distances(x, x) <= 0.3)
    assert {(min(leaf[a], leaf[b]), max(leaf[a], leaf[b])) for a, b in close} <= pairs
    assert len(pairs) < len(tree.centres) * (len(tree.centres) + 1) // 2


def test_vectors_travel_once_per_region_whatever_the_number_of_leaves():
    rng = np.random.default_rng(4)
    size = rng.integers(0, 40, 300)
    size[7] = 2500
    close = rng.random((300, 300)) < 0.3
    close |= close.T | np.eye(300, dtype=bool)
    regions = cover_tree.Regions(8, np.cumsum(size) - size, size, close)
    sent = {}
    for leaf, region, task, second in regions.tasks():
        assert second == (task // 8 < region)
        sent.setdefault((leaf, region), []).append(task)
    assert max(map(len, sent.values())) <= 8 and all(len(set(t)) == len(t) for t in sent.values())
    of_leaf = {}
    for leaf, region in sent:
        of_leaf.setdefault(leaf, []).append(region)
    assert len(of_leaf[7]) > 2
    meet = [set(sent[a, r]) & set(sent[b, q]) for a, b in np.argwhere(close) if size[a] and size[b] for r in of_leaf[a] for q in of_leaf[b]]
    assert meet and all(meet)


def test_near_vectors_in_regions_of_split_leaves_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "LEAF_ROWS", 30)
    monkeypatch.setattr(cover_tree, "REGION_NUMBERS", 400)
    rng = np.random.default_rng(6)
    x = (rng.normal(size=(9, 8))[rng.integers(0, 9, 400)] + rng.normal(scale=0.3, size=(400, 8))).astype(np.float32)
    x[:150] = x[0] + rng.normal(scale=0.01, size=(150, 8))
    x[390:] = x[380:390]
    unit = cover_tree.unit_rows(x)
    linked = np.argwhere(np.triu(unit @ unit.T >= 0.95, 1)).tolist()
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in cover_tree.near_vectors(vectors).collect()}
    assert [got[i].component_id for i in range(400)] == roots(400, linked)
    assert [got[i].n_links for i in range(400)] == np.bincount(np.array(linked).ravel(), minlength=400).tolist()


def test_components_of_a_long_chain(spark):
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = graph.components(edges.unionByName(spark.createDataFrame([(500, 400)], "a long, b long")), Workspace(spark))
    assert {(r.id, r.component) for r in found.collect()} == {(i, 0) for i in range(1, 201)} | {(500, 400)}


def test_lines_stay_only_in_the_first_document(spark):
    long = "a line of some length"
    rows = [(5, f"{long}\nshort\n{long}"), (3, f" {long.upper()}\t\nother words here\n"), (9, "other words here"), (4, None), (6, ""), (None, long), (3, f" {long.upper()}\t\nother words here\n"), (8, "\n".join([long] * 3000))]
    df = spark.createDataFrame([(i, t, "s", "clash") for i, t in rows], SCHEMA)
    got = {(r.row.doc_id, r.row.text): (r.n_lines, r.n_dropped) for r in line_dedup.dedup_lines(df, batches=3).collect()}
    assert got == {
        (5, "short"): (3, 2), (3, rows[1][1]): (3, 0), (9, ""): (1, 1), (4, None): (1, 0), (6, ""): (1, 0), (None, long): (1, 0), (8, ""): (3000, 3000),
    }
    assert line_dedup.dedup_lines(df.limit(0)).count() == 0


def test_mix_reaches_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "b", "b", "b", "b", "", None]), "clash") for i in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_sources(df).select("row.*", "size", "source_size", "target", "copies").collect()
    assert len(got) == 3000 and all(0 <= r.copies <= 2 and r.size == len((r.text or "").split()) for r in got)
    sizes = {s: sum(r.size for r in got if r.source == s) for s in ("", "a", "b", None)}
    # in name order the weights are 3, 1, 2, 3; sources below their share are taken twice
    level, weights = 0.0, dict(zip(sizes, (3, 1, 2, 3), strict=True))
    for _ in range(5):
        full = {s for s in sizes if weights[s] * level > 2 * sizes[s]}
        level = (1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)) / sum(weights[s] for s in sizes if s not in full)
    for s in sizes:
        target = min(2 * sizes[s], weights[s] * level)
        assert {round(r.target, 3) for r in got if r.source == s} == {round(target, 3)}
        assert abs(sum(r.copies * r.size for r in got if r.source == s) - target) <= 60
    again = mixing.mix_sources(df.repartition(5)).select("row.doc_id", "copies").collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in got}
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_tilts_equal_a_plain_search(spark):
    rng = random.Random(6)
    goal = {"grow": 1.4, "shrink": 0.3, "full": 2.0, "none": 0.0, "same": 1.0, "nearly": 1.999}
    cells = [(k, rng.choice([0.5, 1.0, 1.5]), size, float(size * rng.randint(1, 9))) for k in goal for size in rng.sample(range(1, 20_000), 40)]
    tokens = {k: sum(c[3] for c in cells if c[0] == k) for k in goal}
    targets = spark.createDataFrame([(k, tokens[k], share * tokens[k]) for k, share in goal.items()], "key string, tokens double, target double")
    found = mixing.balance(spark.createDataFrame(cells, "key string, base double, size long, tokens double"), targets, Workspace(spark), 2.0)
    tilts = {r.key: r.tilt for r in found.collect()}
    rate = lambda tilt, base, size: min(2.0, base * math.exp(min(700.0, tilt * size)))
    for k, share in goal.items():
        mine, low, high = [c[1:] for c in cells if c[0] == k], -700.0, 700.0
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if sum(t * rate(middle, b, s) for b, s, t in mine) < share * tokens[k] else (low, middle)
        assert all(abs(rate(tilts[k], b, s) - rate(high, b, s)) < 1e-5 for b, s, _ in mine), k


def test_pipeline_stages_keep_the_columns(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    work, columns = Workspace(spark), docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, work.save(stage(spark, docs, tables), name.replace(" ", "-"))
        assert 0 < docs.count() <= before.count()
        assert docs.columns[:5] == columns
    digest = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    texts = [digest(r.text) for r in docs.collect() if r.text]
    assert len(texts) == len(set(texts))
