"""Near-duplicate texts by a chosen-path join on word n-grams.

A run splits all texts by a token (an n-gram of words) that a shared hash function
samples from each; buckets that are still large split again, one token per level.
Small buckets are compared pair by pair with exact Jaccard similarity.  Similar texts
sample the same token with a probability equal to their similarity, so a few runs
find any wanted share of the similar pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.graph import components, sorted_groups, summarise_links
from tidemark.llm.workspace import Workspace

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SMALL_BUCKET = 400
BLOCK_ROWS = 1000
COLUMNS_AT_ONCE = 4096


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(words: list[bytes], hashes: WordHashes, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, each once; shorter texts are one run."""
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(h) - size + 1)
    value = np.zeros(n, np.uint64)
    for k in range(min(size, len(h))):
        value = (value ^ (value >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + h[k : k + n]
    return np.unique((value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9))


def _jaccard_links(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Matrix of the pairs of sets with at least the given similarity."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    tokens, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [first, first + COLUMNS_AT_ONCE])
        part = np.zeros((len(sets), min(COLUMNS_AT_ONCE, int(shared.sum()) - first)), np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        common += part @ part.T
    linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(linked, False)
    return linked


def near_duplicates(
    docs: DataFrame, threshold: float = 0.8, words: int = 5, recall: float = 0.99, levels: int = 3
) -> DataFrame:
    """Classes of similar texts (columns doc_id, text): doc_id, class_id and n_links.

    Two texts are linked if the sets of their ``words``-word runs (A-Z lower-cased,
    split at white space) have a Jaccard similarity of at least ``threshold``.
    ``class_id`` is the smallest doc_id reached through links; ``n_links`` counts the
    documents linked directly, exact copies included.  ``recall`` is the share of
    linked pairs found where buckets split ``levels`` times; elsewhere it is higher.

    Texts without words, NULL included, are copies of each other.  Rows with a NULL
    doc_id are in no class and have no links.  Rows that share an id share a class.
    """
    work = Workspace(docs.sparkSession)
    runs = math.ceil(math.log(1 - recall) / math.log(1 - threshold**levels))
    factors = np.random.default_rng(7).integers(1, 1 << 63, runs * levels, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A text's identity, and the token it samples for each run and level."""
        hashes = WordHashes()
        for batch in batches:
            keys, chosen = [], []
            for text in batch["text"]:
                w = (text or b"").translate(LOWER).split()
                digest = xxhash.xxh3_128_intdigest(b" ".join(w))
                keys.append((digest >> 64, digest & (1 << 64) - 1))
                if w:
                    tokens = shingles(w, hashes, words)
                    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
                    for k in range(0, len(tokens), 4096):
                        low = np.minimum(low, (tokens[k : k + 4096, None] * factors).min(axis=0))
                    chosen.append(low.view(np.int64))
                else:
                    chosen.append(None)
            keys = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "k1": keys[:, 0], "k2": keys[:, 1], "chosen": chosen})

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    sampled = rows.where("doc_id IS NOT NULL").mapInPandas(sample, "doc_id long, k1 long, k2 long, chosen array<long>")
    sampled = work.save(sampled, "sampled")
    texts = sampled.groupBy("k1", "k2").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    texts = work.save(texts, "texts")

    # one row per text and run; a path is the hash of the tokens chosen so far
    path = sampled.join(texts.select("k1", "k2", "id"), ["k1", "k2"]).where("doc_id = id AND chosen IS NOT NULL")
    path = path.dropDuplicates(["id"]).select("id", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.slice("chosen", r * levels + 1, levels))))
    path = path.select("id", F.col("pos").alias("run"), F.col("col").alias("chosen"), F.lit(0).cast("long").alias("path"))
    leaves = None
    for level in range(levels):
        path = path.withColumn("path", F.xxhash64("run", "path", F.get("chosen", F.lit(level))))
        path = work.save(path, "paths")
        sizes = work.save(path.groupBy("path").agg(F.count("*").alias("size")).where("size > 1"), "sizes")
        path = path.join(sizes, "path")
        done = F.lit(True) if level == levels - 1 else F.col("size") <= SMALL_BUCKET
        found = path.where(done).select("id", "run", "path", "size")
        leaves = found if leaves is None else leaves.unionByName(found)
        path = path.where(~done).drop("size")
    leaves = work.save(leaves, "leaves")

    # each text carries all its buckets, so that a pair counts only in the first one it shares
    met = leaves.groupBy("id").agg(F.collect_list(F.struct("run", "path", "size")).alias("buckets"))

    @F.pandas_udf("array<int>")
    def tokens(texts: pd.Series) -> pd.Series:
        hashes = WordHashes()
        return pd.Series(
            [np.unique((shingles((t or b"").translate(LOWER).split(), hashes, words) >> np.uint64(32)).astype(np.uint32)).view(np.int32) for t in texts]
        )

    members = rows.join(met.withColumnRenamed("id", "doc_id"), "doc_id").join(
        texts.select(F.col("id").alias("doc_id"), "copies"), "doc_id"
    )
    blocks = F.ceil(F.col("bucket.size") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    members = (
        members.select("doc_id", "copies", "buckets", tokens("text").alias("tokens"))
        .select("*", F.explode("buckets").alias("bucket"))
        .select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select(
            F.col("bucket.path").alias("path"),
            F.least("own", "other").alias("i"),
            F.greatest("own", "other").alias("j"),
            "own",
            F.col("bucket.run").alias("run"),
            "doc_id",
            "copies",
            F.transform("buckets", lambda b: b["run"]).alias("runs"),
            F.transform("buckets", lambda b: b["path"]).alias("paths"),
            "tokens",
        )
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for group in sorted_groups(batches, ["path", "i", "j"]):
            group = group.drop_duplicates("doc_id")
            if len(group) < 2:
                continue
            linked = _jaccard_links(group["tokens"].tolist(), threshold)
            own = group["own"].to_numpy()
            if group["i"].iat[0] != group["j"].iat[0]:
                linked &= own[:, None] != own[None, :]
            if linked.any():
                seen = np.zeros((len(group), runs), np.int64)
                for k, (r, p) in enumerate(zip(group["runs"], group["paths"], strict=True)):
                    seen[k, r] = p
                for run in range(int(group["run"].iat[0])):
                    linked &= (seen[:, run][:, None] != seen[:, run][None, :]) | (seen[:, run] == 0)[:, None]
                out.append(summarise_links(group["doc_id"].to_numpy(), group["copies"].to_numpy(), linked))
            if len(out) >= 200:
                yield pd.concat(out)
                out = []
        if out:
            yield pd.concat(out)

    links = members.repartition("path", "i", "j").sortWithinPartitions("path", "i", "j")
    links = work.save(links.mapInPandas(compare, "id long, links long, root long"), "links")
    classes = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")), work)
    texts = (
        texts.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(classes, "id", "left")
        .select("k1", "k2", F.coalesce("component", "id").alias("class_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )
    known = sampled.select("doc_id", "k1", "k2").join(work.save(texts, "classes"), ["k1", "k2"]).select("doc_id", "class_id", "n_links")
    missing = rows.where("doc_id IS NULL").select("doc_id", F.lit(None).cast("long").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return known.unionByName(missing)
