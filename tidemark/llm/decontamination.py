"""Find benchmark items inside documents by greedy string tiling.

Documents and items that share a run of ``min_tile`` words are compared: the longest
run that both still have unmarked becomes a tile, again and again, so an item is
found even when its sentences were reordered.  Near a tile, runs of ``near_tile`` words
count too, for short sentences.  Runs are compared by Karp-Rabin
hashes, taken from running prefix hashes for any length at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Upper-case letters become lower-case, other ASCII signs than letters and digits a space.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class RunningHash:
    """Karp-Rabin hashes of all runs of any one length, for a sequence of word numbers."""

    def __init__(self, words: np.ndarray, powers: np.ndarray):
        self.words, self.powers = words, powers
        # prefix[i] sums word * multiplier^position, so runs compare after scaling by their position
        self.prefix = np.concatenate([[np.uint64(0)], np.cumsum((words.astype(np.uint64) + np.uint64(1)) * powers[: len(words)])])
        self.marked = np.zeros(len(words), bool)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of the runs without a marked word."""
        taken = np.concatenate([[0], np.cumsum(self.marked)])
        start = np.flatnonzero(taken[length:] == taken[: len(taken) - length])
        value = self.prefix[start + length] - self.prefix[start]
        return start, value * self.powers[len(self.powers) - 1 - start]


def tile(doc: np.ndarray, item: np.ndarray, min_tile: int, near_tile: int) -> tuple[int, int]:
    """Words of the item that tiles cover, and the number of tiles."""
    powers = np.concatenate([[np.uint64(1)], np.cumprod(np.full(len(doc) + len(item), MULTIPLIER))])
    a, b = RunningHash(doc, powers), RunningHash(item, powers)

    def shared(length: int) -> list[tuple[int, int]]:
        (at, x), (start, y) = a.runs(length), b.runs(length)
        hit = np.flatnonzero(np.isin(x, y))
        places = dict(zip(y.tolist()[::-1], start.tolist()[::-1], strict=True))
        return [(int(at[i]), places[int(x[i])]) for i in hit]

    tiles, top = 0, min(len(doc), len(item))
    for least in (min_tile, near_tile):
        while top >= least:
            low, high = least - 1, top
            while low < high:  # the longest length that is still shared
                middle = (low + high + 1) // 2
                low, high = (middle, high) if shared(middle) else (low, middle - 1)
            if low < least:
                break
            top = low - 1  # unless a run was equal, not only its hash
            for i, j in shared(low):
                if not (a.marked[i : i + low].any() or b.marked[j : j + low].any()):
                    if (doc[i : i + low] == item[j : j + low]).all():
                        a.marked[i : i + low] = b.marked[j : j + low] = True
                        tiles, top = tiles + 1, low
        # shorter runs count no further from a tile than the item is long
        near = np.zeros(len(doc), bool)
        for i in np.flatnonzero(a.marked).tolist():
            near[max(0, i - len(item)) : i + len(item) + 1] = True
        a.marked |= ~near
        top = min(least - 1, len(doc), len(item))
    return int(b.marked.sum()), tiles


class BenchmarkIndex:
    """One block of benchmark items and the places of their word runs."""

    def __init__(self, items: list[tuple[int, bytes]], min_tile: int, near_tile: int, min_coverage: float):
        self.min_tile, self.near_tile, self.min_coverage = min_tile, near_tile, min_coverage
        self.numbers: dict[bytes, int] = {}
        self.items = [
            (item, np.array([self.numbers.setdefault(w, len(self.numbers)) for w in words], np.int64))
            for item, text in items
            if len(words := words_of(text)) >= min_tile
        ]
        seeds = [(s, n) for n, (_, words) in enumerate(self.items) for s in self._seeds(words).tolist()]
        seeds = np.array(sorted(set(seeds)), dtype="u8,i8") if seeds else np.zeros(0, dtype="u8,i8")
        self.seeds, self.owners = seeds["f0"].copy(), seeds["f1"].copy()

    def _seeds(self, words: np.ndarray) -> np.ndarray:
        n = len(words) - self.min_tile + 1
        value = np.zeros(max(0, n), np.uint64)
        for k in range(self.min_tile):
            value = (value + words[k : k + n].astype(np.uint64) + np.uint64(1)) * MULTIPLIER
        return value

    def leaks(self, text: bytes | None) -> list[dict]:
        words = words_of(text)
        doc = np.fromiter((self.numbers.get(w, -1) for w in words), np.int64, len(words))
        if len(doc) < self.min_tile or not len(self.seeds):
            return []
        known = np.concatenate([[0], np.cumsum(doc < 0)])
        inside = np.flatnonzero(known[self.min_tile :] == known[: -self.min_tile])  # runs of known words only
        if not len(inside):
            return []
        seeds = np.unique(self._seeds(doc)[inside])
        left, right = np.searchsorted(self.seeds, seeds), np.searchsorted(self.seeds, seeds, "right")
        found = []
        for n in sorted({int(o) for i, j in zip(left, right, strict=True) for o in self.owners[i:j]}):
            item, item_words = self.items[n]
            covered, tiles = tile(doc, item_words, self.min_tile, self.near_tile)
            if covered >= self.min_coverage * len(item_words):
                found.append({"item_id": item, "coverage": covered / len(item_words), "n_tiles": tiles})
        return found


def benchmark_blocks(
    benchmark: DataFrame, min_tile: int = 5, near_tile: int = 3, min_coverage: float = 0.6, block_chars: int = 20_000_000
) -> Iterator[BenchmarkIndex]:
    """The benchmark in blocks of about ``block_chars`` characters, each small enough to broadcast.

    Items without an id or with fewer than ``min_tile`` words match nothing.
    """
    items = benchmark.where("item_id IS NOT NULL").select("item_id", F.col("text").cast("binary").alias("text"))
    chars = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + chars // block_chars
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        yield BenchmarkIndex([(r.item_id, bytes(r.text or b"")) for r in rows], min_tile, near_tile, min_coverage)


def leaks(index: BenchmarkIndex, text: Column) -> Column:
    """Items of the block that the text holds: array of item_id, coverage and n_tiles; empty for NULL texts."""

    @F.pandas_udf("array<struct<item_id: long, coverage: double, n_tiles: int>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([index.leaks(t) for t in texts], dtype=object)

    return find(text.cast("binary"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """One row (doc_id, item_id, coverage, n_tiles) per document and benchmark item found in it."""
    found = None
    for index in benchmark_blocks(benchmark, **settings):
        rows = docs.select("doc_id", F.explode(leaks(index, F.col("text"))).alias("leak")).select("doc_id", "leak.*")
        found = rows if found is None else found.unionByName(rows)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents that hold no benchmark item; columns and texts stay as they are."""
    for index in benchmark_blocks(benchmark, **settings):
        docs = docs.where(F.size(leaks(index, F.col("text"))) == 0)
    return docs
