"""Prefix tree of conversations: what they share from their first turn on.

A conversation becomes a path of fixed-size turn digests, and equal paths become one
row.  Sorted paths are cut into shards; neighbours in that order share prefixes, so all
nodes of a shard but those at its two edges are whole.  Each shard packs its nodes into
a double array over dense turn numbers and adds up their subtrees.  Nodes that several
shards hold are then merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.workspace import Workspace

# a turn in a path: 16 bytes of digest, 4 bytes for its number of words
TURN_BYTES = 20
SHARD_TURNS = 100_000
NO_MEMBERS = hashlib.sha256(b"").digest()
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = (
    "key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends binary, part int, shard int, head binary, tail binary"
)


def turn_code(role: Column, text: Column) -> Column:
    """Hexadecimal digest of a turn with its number of words."""
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.concat(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(words), 8, "0"))


def next_key(key: bytes, turn: bytes) -> bytes:
    """Name of the node that ``turn`` leads to from the node ``key``, the same in every shard."""
    return hashlib.md5(key + turn).digest()


def turns_of(path: bytes) -> Iterator[bytes]:
    return (path[k : k + TURN_BYTES] for k in range(0, len(path), TURN_BYTES))


@dataclass
class DoubleArray:
    """Trie of sorted, distinct paths: turn ``t`` leads from slot ``s`` to ``base[s] + t`` if ``check`` names ``s`` there."""

    turn_id: dict[bytes, int] = field(default_factory=dict)
    base: list[int] = field(default_factory=lambda: [0])
    check: list[int] = field(default_factory=lambda: [-1])
    order: list[tuple[int, bytes]] = field(default_factory=lambda: [(0, b"")])
    free: int = 1

    @classmethod
    def build(cls, paths: list[bytes]) -> DoubleArray:
        trie = cls()
        level = [(0, 0, len(paths))]
        at = 0
        while level:
            below = []
            for slot, low, high in level:
                # the path that ends here, if any, is the first of its range
                low += len(paths[low]) == at
                turns, starts = [], []
                for k in range(low, high):
                    turn = paths[k][at : at + TURN_BYTES]
                    if not turns or turn != turns[-1]:
                        turns.append(turn)
                        starts.append(k)
                if turns:
                    children = trie._place(slot, turns)
                    below += zip(children, starts, [*starts[1:], high], strict=True)
            level, at = below, at + TURN_BYTES
        return trie

    def _place(self, slot: int, turns: list[bytes]) -> list[int]:
        """Find a base under which the slots of all ``turns`` are free, and take them."""
        ids = [self.turn_id.setdefault(t, len(self.turn_id)) for t in turns]
        lowest = min(ids)
        while self.free < len(self.check) and self.check[self.free] != -1:
            self.free += 1
        base, tries = self.free - lowest, 0
        while any(base + i < len(self.check) and self.check[base + i] != -1 for i in ids):
            tries += 1
            base = base + 1 if tries < 16 else len(self.check) - lowest
        grow = base + max(ids) + 1 - len(self.check)
        if grow > 0:
            self.base += [0] * grow
            self.check += [-1] * grow
        self.base[slot] = base
        for i in ids:
            self.check[base + i] = slot
        self.order += [(base + i, t) for i, t in zip(ids, turns, strict=True)]
        return [base + i for i in ids]

    def find(self, path: bytes) -> int:
        """Slot of the node at the end of ``path``."""
        slot = 0
        for turn in turns_of(path):
            below = self.base[slot] + self.turn_id[turn]
            if self.check[below] != slot:
                raise KeyError(path)
            slot = below
        return slot


def shard_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """Nodes of one shard.  Those on its first or last path may continue in another shard and carry a key."""
    paths = rows["path"].tolist()
    trie = DoubleArray.build(paths)
    size = len(trie.check)
    count, saved, leaves, children, depth = ([0] * size for _ in range(5))
    first, ends, key = ([None] * size for _ in range(3))
    for path, n, conv_id, digest in zip(paths, rows["n"].tolist(), rows["conv_id"].tolist(), rows["ends"].tolist(), strict=True):
        slot = trie.find(path)
        count[slot], first[slot], ends[slot] = n, conv_id, digest
    key[0] = b""
    for path in (paths[0], paths[-1]):
        slot = 0
        for turn in turns_of(path):
            below = trie.base[slot] + trie.turn_id[turn]
            key[below] = next_key(key[slot], turn)
            slot = below
    for slot, _ in trie.order[1:]:
        depth[slot] = depth[trie.check[slot]] + 1
    for slot, turn in reversed(trie.order):
        leaves[slot] = leaves[slot] or 1
        saved[slot] += (count[slot] - 1) * int.from_bytes(turn[16:], "big")
        if slot:
            above = trie.check[slot]
            count[above] += count[slot]
            saved[above] += saved[slot]
            leaves[above] += leaves[slot]
            children[above] += 1
            first[above] = first[slot] if first[above] is None else min(first[above], first[slot])
    nodes = []
    for slot, _ in trie.order:
        above = trie.check[slot]
        # the parent's smallest member is known here unless other shards may hold it too
        parent = (None, None) if slot == 0 else (key[above], first[above] if key[above] is None else None)
        nodes.append((key[slot], parent[0], depth[slot], first[slot], parent[1], count[slot], children[slot], leaves[slot], saved[slot], ends[slot]))
    out = pd.DataFrame(nodes, columns=["key", "parent_key", "depth", "conv_id", "parent_conv_id", *SUMS, "ends"])
    out["parent_conv_id"] = out["parent_conv_id"].astype("Int64")
    return out.assign(head=[paths[0], *[None] * (len(out) - 1)], tail=[paths[-1], *[None] * (len(out) - 1)])


def build_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut one task's sorted paths into shards and return their nodes."""
    part, shard, held, turns = TaskContext.get().partitionId(), 0, [], 0
    for batch in batches:
        # a shard ends with the path that fills it
        filled = (turns + batch["path"].str.len().cumsum() // TURN_BYTES) // SHARD_TURNS
        for _, rows in batch.groupby(filled):
            if held and turns >= SHARD_TURNS:
                yield shard_nodes(pd.concat(held)).assign(part=part, shard=shard)
                shard, held, turns = shard + 1, [], 0
            held.append(rows)
            turns += int(rows["path"].str.len().sum()) // TURN_BYTES
    if held:
        yield shard_nodes(pd.concat(held)).assign(part=part, shard=shard)


def overlaps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What two neighbouring shards both counted for the nodes they share."""
    for batch in batches:
        rows = []
        for tail, head in zip(batch["before"], batch["head"], strict=True):
            key, shared = b"", [(b"", 0)]
            for left, right in zip(turns_of(tail), turns_of(head), strict=False):
                if left != right:
                    break
                key = next_key(key, left)
                shared.append((key, int.from_bytes(left[16:], "big")))
            # the earlier shard took the end of its last path for a leaf; it is none if the next path goes on from there
            leaf = len(tail) == (len(shared) - 1) * TURN_BYTES
            words = 0
            for depth in range(len(shared) - 1, -1, -1):
                words += shared[depth][1]
                rows.append((shared[depth][0], 0, -int(depth < len(shared) - 1), -int(leaf), words))
        yield pd.DataFrame(rows, columns=["key", *SUMS])


def distinct_paths(paths: DataFrame) -> DataFrame:
    """One row per distinct path: members, the smallest one, and the digest of their ids in order.

    Ids are joined to texts in ranges first, so that the copies of a very common
    conversation reach the task that digests them as few rows.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    ranges = paths.groupBy(F.md5("path").alias("name"), F.shiftright("conv_id", 12).alias("range")).agg(
        F.first("path").alias("path"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), ids.alias("ids")
    )

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, row, sha = None, None, None
        for batch in batches:
            done = []
            for new, path, n, conv_id, ids in batch.itertuples(index=False):
                if new == name:
                    sha.update(f",{ids}".encode())
                    row[1] += n
                    continue
                if row:
                    done.append((*row, sha.digest()))
                name, row, sha = new, [path, n, conv_id], hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["path", "n", "conv_id", "ends"])
        if row:
            yield pd.DataFrame([(*row, sha.digest())], columns=["path", "n", "conv_id", "ends"])

    ordered = ranges.repartition("name").sortWithinPartitions("name", "range").select("name", "path", "n", "conv_id", "ids")
    return ordered.mapInPandas(digest, "path binary, n long, conv_id long, ends binary")


def conversation_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the prefix tree over ``turns`` (columns conv_id, turn, role, text).

    Turns follow their number, NULL first, and equal numbers the order of their digests.
    NULL roles and texts are empty.  ``conversations`` (conv_id) adds those without any
    turn.  Rows with a NULL conv_id belong to no conversation; no conversations give no
    nodes.  A conversation's turns meet in one task as 40 characters each.

    Returns one row per node, that is per distinct sequence of first turns, the empty
    one included: conv_id (smallest member, a conversation that begins so), depth,
    parent_conv_id, n_convs, n_children, n_leaves (childless nodes of the subtree),
    saved_tokens (words of the subtree that need not be stored again when members share
    them) and ends_sha256 (digest of the ids of conversations that end here).
    """
    work = Workspace(turns.sparkSession)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    coded = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", turn_code(role, text).alias("code"))
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("turn", "code"))), lambda t: t.code)
    paths = coded.groupBy("conv_id").agg(F.unhex(F.array_join(in_order, "")).alias("path"))
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
        paths = ids.join(paths, "conv_id", "left").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))
    sequences = work.save(distinct_paths(paths), "sequences")
    nodes = work.save(sequences.repartitionByRange("path").sortWithinPartitions("path").mapInPandas(build_shards, NODE), "nodes")

    neighbours = nodes.where("head IS NOT NULL").withColumn("before", F.lag("tail").over(Window.orderBy("part", "shard")))
    counted_twice = neighbours.where("before IS NOT NULL").select("before", "head").mapInPandas(
        overlaps, "key binary, n_convs long, n_children long, n_leaves long, saved_tokens long"
    )
    parts = nodes.where("key IS NOT NULL").unionByName(counted_twice, allowMissingColumns=True)
    merged = parts.groupBy("key").agg(
        *[F.min(c).alias(c) for c in ("parent_key", "depth", "conv_id", "ends")], *[F.sum(c).alias(c) for c in SUMS]
    )
    merged = work.save(merged, "merged")
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, F.lower(F.hex(F.coalesce("ends", F.lit(NO_MEMBERS)))).alias("ends_sha256")]
    whole = nodes.where("key IS NULL")
    below_merged = whole.where("parent_key IS NOT NULL").drop("parent_conv_id").unionByName(merged, allowMissingColumns=True)
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return whole.where("parent_key IS NULL").select(*columns).unionByName(below_merged.join(parents, "parent_key", "left").select(*columns))
