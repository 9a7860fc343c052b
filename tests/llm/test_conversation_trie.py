"""Prefix trees of made-up conversations, against plain Python."""

import hashlib
import random

import pytest

from tidemark.llm import conversation_trie as ct

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def plain_nodes(sequences):
    """(smallest member, depth, parent's, members, children, leaves, saved words, digest) of every node."""
    members = {}
    for conv_id, turns in sequences.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    out = []
    for node, ids in members.items():
        subtree = [m for m in members if m[: len(node)] == node]
        children = [m for m in subtree if len(m) == len(node) + 1]
        leaves = [m for m in subtree if not any(o[:-1] == m for o in members if o)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in subtree if m)
        ends = ",".join(str(i) for i in sorted(ids) if len(sequences[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def nodes(spark, sequences, extra=()):
    rows = [(i, k, role, text, "clash") for i, turns in sequences.items() for k, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in [*sequences, None]], "conv_id long")
    df = spark.createDataFrame([*rows, *extra], SCHEMA).repartition(4)
    return sorted((tuple(r) for r in ct.conversation_nodes(df, ids).collect()), key=str)


@pytest.mark.parametrize("shard_turns", [1, 7, 100_000])
def test_nodes_equal_plain_python(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(ct, "SHARD_TURNS", shard_turns)
    rng = random.Random(shard_turns)
    texts = ["one", "one two", "", "a\u00a0b c", "x " * 50]
    sequences = {i: [(rng.choice("us"), rng.choice(texts)) for _ in range(rng.randint(0, 5))] for i in range(150)}
    # a no-break space parts no words; many equal conversations over several ranges of ids, also as the start of others
    sequences |= {i: [("u", "one"), ("s", "one two")] for i in range(5000, 25000, 150)}
    assert nodes(spark, sequences) == plain_nodes({i: [(r, t.replace("\u00a0", "_")) for r, t in s] for i, s in sequences.items()})


def test_odd_rows(spark):
    one = {3: [("", "x y"), ("u", "")]}
    # a NULL turn comes first, NULL roles and texts are empty, rows without a conversation are ignored
    extra = [(4, 1, "u", None, None), (4, None, None, "x y", None), (None, 0, "u", "x", None)]
    got = nodes(spark, one | {9: []}, extra[:0])
    assert got == plain_nodes(one | {9: []})
    df = spark.createDataFrame([(3, 0, "", "x y", ""), (3, 1, "u", "", ""), *extra], SCHEMA)
    assert sorted((tuple(r) for r in ct.conversation_nodes(df).collect()), key=str) == plain_nodes(one | {4: one[3]})
    assert ct.conversation_nodes(df.limit(0)).count() == 0


def test_a_long_conversation(spark):
    long = {1: [("u", f"t{k}") for k in range(3000)], 2: [("u", f"t{k}") for k in range(2990)]}
    got = nodes(spark, long)
    assert len(got) == 3001
    assert {r[3:7] for r in got if r[1] == 0} == {(2, 1, 1, 2990)}


def test_double_array_finds_every_path():
    rng = random.Random(5)
    turns = [bytes([k]) * ct.TURN_BYTES for k in range(40)]
    paths = sorted({b"".join(rng.choices(turns, k=rng.randint(0, 6))) for _ in range(800)})
    trie = ct.DoubleArray.build(paths)
    slots = [trie.find(p) for p in paths]
    assert len(set(slots)) == len(paths)
    assert len(trie.order) == len({p[:k] for p in paths for k in range(0, len(p) + 1, ct.TURN_BYTES)})
