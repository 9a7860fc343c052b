"""Language-model scores from n-gram counts in log-frequency Bloom filters.

A filter entry is a word pair together with a level of its count on a log scale, so a
count is read by probing level after level until one is missing.  Every pair's count is
rounded to such a level, whatever the corpus size.  Frequent pairs are in a filter that
every worker has; as each makes up at least one part in ``max_entries`` of the corpus,
there are no more than ``max_entries``.  The others are in one filter for each range of
hashes, and texts send their probes there.  Words keep exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.workspace import Workspace

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
END = 0x5851F42D4C957F2D
CHUNK_TOKENS = 1_000_000
GROUP_BYTES = 4_000_000
CACHED_WORDS = 250_000
LEVELS = np.unique(np.round(2.0 ** (np.arange(126) / 2)))  # the smallest count of each level


class WordHashes(dict):
    """64-bit hashes of words, computed mostly once per distinct word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def tokens(self, text: bytes | None) -> np.ndarray:
        """Hashes of the text's words, then of the end token."""
        words = (text or b"").translate(LOWER).split()
        out = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        return np.append(out, np.uint64(END))


def preceding(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each token's value in a row of texts that of the token before; the end token precedes the first."""
    before, ends = np.roll(values, 1), np.cumsum(sizes)
    before[ends - sizes] = values[ends - 1]
    return before


def pairs(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash for each token and the one before it."""
    before = preceding(tokens, sizes)
    mixed = (before ^ (before >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + tokens
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _look_up(keys: np.ndarray, ordered: np.ndarray, counts: np.ndarray, missing: int) -> np.ndarray:
    """Counts of the keys, or ``missing`` for those that ``ordered`` lacks."""
    if not len(ordered):
        return np.full(len(keys), missing, np.int64)
    place = np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)
    return np.where(ordered[place] == keys, counts[place], missing)


def pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed with all first bytes together, then all second ones and so on."""
    planes = numbers.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(packed: bytes, kind: type = np.int64) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(kind).ravel()


def pack_hashes(ordered: np.ndarray) -> bytes:
    """Hashes in order, as differences."""
    return pack(np.diff(ordered, prepend=np.uint64(0)))


def unpack_hashes(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint64), dtype=np.uint64)


def _joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *parts])


def group_edges(groups: int) -> np.ndarray:
    """Hashes at which all but the first of ``groups`` equal ranges begin."""
    return np.array([i * 2**64 // groups for i in range(1, groups)], np.uint64)


def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
    """Rows with the tokens of their texts, about a million tokens at a time."""
    hashes = WordHashes()
    for batch in batches:
        start, size, tokens = 0, 0, []
        for i, text in enumerate(batch["text"]):
            tokens.append(hashes.tokens(text))
            size += len(tokens[-1])
            if size >= CHUNK_TOKENS or i == len(batch) - 1:
                yield batch.iloc[start : i + 1], tokens
                start, size, tokens = i + 1, 0, []


def count_ngrams(texts: DataFrame, edges: np.ndarray, least: int) -> DataFrame:
    """Counts of all words (size 1) and word pairs (size 2).

    One row per size and group of hashes: the hashes in order and their counts, both
    packed, and how many there are (distinct, total).  Pairs that occur fewer than
    ``least`` times are in ``rare``, a filter, instead.
    """

    def summed(parts: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        tokens, sizes = np.concatenate(parts), np.array([len(t) for t in parts])
        for size, found in ((1, tokens), (2, pairs(tokens, sizes))):
            keys, n = np.unique(found, return_counts=True)
            cuts = np.searchsorted(keys, edges)
            cut = enumerate(zip(np.split(keys, cuts), np.split(n, cuts), strict=True))
            yield pd.DataFrame([(i, size, pack_hashes(k), pack(m)) for i, (k, m) in cut if len(k)], columns=["part", "size", "keys", "n"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, size = [], 0
        for _, tokens in chunks(batches):
            parts += tokens
            size += sum(map(len, tokens))
            if size >= 2 * CHUNK_TOKENS:
                yield from summed(parts)
                parts, size = [], 0
        if size:
            yield from summed(parts)

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        keys, place = np.unique(np.concatenate([unpack_hashes(k) for k in rows["keys"]]), return_inverse=True)
        n = np.bincount(place, np.concatenate([unpack(n) for n in rows["n"]])).astype(np.int64)
        part, size = rows.iloc[0][["part", "size"]]
        row = {"part": part, "size": size, "rare": None, "distinct": len(n), "total": n.sum()}
        if size == 2:
            often = n >= least
            row["rare"] = LogFrequencyFilter.holding(keys[~often], n[~often]).bits.tobytes()
            keys, n = keys[often], n[often]
        return pd.DataFrame([row | {"keys": pack_hashes(keys), "n": pack(n)}])

    schema = "part int, size int, keys binary, n binary"
    counted = texts.mapInPandas(count, schema).groupBy("part", "size")
    return counted.applyInPandas(add, f"{schema}, rare binary, distinct long, total long")


def level_counts(levels: np.ndarray) -> np.ndarray:
    """The middle of the counts that share a level; 0 for level 0."""
    middle = np.append(0.0, (LEVELS[:-1] + LEVELS[1:] - 1) / 2)
    return middle[levels]


class LogFrequencyFilter:
    """Bloom filter of (n-gram, level) entries: each n-gram with the levels from that of ``least`` to its own."""

    bits_per_entry, probes = 12, 6

    def __init__(self, bits: np.ndarray, least: int = 1):
        self.bits, self.size = bits, np.uint64(8 * len(bits))
        self.below = int(np.searchsorted(LEVELS, least, "right")) - 1

    @classmethod
    def holding(cls, keys: np.ndarray, counts: np.ndarray, least: int = 1) -> LogFrequencyFilter:
        """A filter of n-grams that all occur at least ``least`` times."""
        levels, empty = np.searchsorted(LEVELS, counts, "right"), cls(np.zeros(0, np.uint8), least)
        entries = int((levels - empty.below).sum())
        new = cls(np.zeros(8 + cls.bits_per_entry * entries // 8, np.uint8), least)
        flags = np.zeros(int(new.size), bool)
        for level in range(new.below + 1, int(levels.max(initial=0)) + 1):
            held = keys[levels >= level]
            for probe in range(cls.probes):
                flags[new._place(held, level, probe)] = True
        new.bits = np.packbits(flags)
        return new

    def _place(self, keys: np.ndarray, level: int, probe: int) -> np.ndarray:
        a = (keys + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
        a ^= a >> np.uint64(32)
        b = (a * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)
        return ((a + np.uint64(probe) * b) >> np.uint64(7)) % self.size

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Levels of the n-grams' counts; 0 for those not held."""
        found, alive = np.zeros(len(keys), int), np.arange(len(keys))
        for level in range(self.below + 1, len(LEVELS)):
            for probe in range(self.probes):
                place = self._place(keys[alive], level, probe)
                bit = (place & np.uint64(7)).astype(np.uint8)
                alive = alive[(self.bits[place >> np.uint64(3)] << bit) & 128 > 0]
            if not len(alive):
                break
            found[alive] = level
        return found


def score_texts(docs: DataFrame, held_out, max_entries: int = 1 << 23, pair_weight: float = 0.5) -> DataFrame:
    """Score every text (columns doc_id, text) by a model of the rows where ``held_out`` is false.

    Words are runs without white space, A-Z lower-cased; one end token closes each
    text, so NULL and empty texts have one token.  Returns one row per input row:
    doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability under smoothed word counts) and score (the same,
    interpolated half and half with the share of the pair among those that begin with
    the word before; words alone count where that one was never seen in training).
    """
    spark, work = docs.sparkSession, Workspace(docs.sparkSession)
    rows = docs.select(
        F.col("doc_id").cast("string").alias("doc_id"),  # ids beside a NULL would become floating-point numbers
        F.col("text").cast("binary").alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    size = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0  # there are fewer tokens
    edges, least = group_edges(1 + size // GROUP_BYTES), -(-size // max_entries) or 1
    ngrams = work.save(count_ngrams(rows.where(~F.col("held_out")).select("text"), edges, least), "ngrams")
    total, distinct = ngrams.where("size = 1").agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "distinct"))).first()
    scale = total + 0.1 * (distinct + 1)

    def frequent(size: int) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams that occur at least ``least`` times, in key order."""

        def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for keys, n in zip(batch["keys"], batch["n"], strict=True):
                    found = pd.DataFrame({"key": unpack_hashes(keys).view(np.int64), "n": unpack(n)})
                    yield found[found["n"] >= least]

        found = ngrams.where(F.col("size") == size).select("keys", "n").mapInPandas(select, "key long, n long").toPandas()
        keys = found["key"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        return keys[order], found["n"].to_numpy(np.int64)[order]

    shared = spark.sparkContext.broadcast((*frequent(1), LogFrequencyFilter.holding(*frequent(2), least)))

    def at_hand(words: np.ndarray, ids: np.ndarray, sizes: np.ndarray):
        """Counts of the words; the distinct pairs, the levels of their counts and their places.  -1: not at hand."""
        keys, counts, held = shared.value
        n_words = _look_up(words, keys, counts, -1)
        found, place = np.unique(pairs(words[ids], sizes), return_inverse=True)
        # a pair is no more frequent than its words
        alone, likely = n_words[ids], np.zeros(len(found), bool)
        likely[place] = (alone > 0) & (preceding(alone, sizes) > 0)
        levels = np.full(len(found), -1)
        levels[likely] = held.levels(found[likely])
        levels[levels == 0] = -1
        return n_words, found, levels, place

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each chunk one row with its tokens, and one for each group of hashes that it asks for."""
        for number, (batch, tokens) in enumerate(chunks(batches)):
            chunk = f"{TaskContext.get().partitionId()}-{number}"
            sizes = np.array([len(t) for t in tokens])
            words, ids = np.unique(np.concatenate(tokens), return_inverse=True)
            n_words, found, levels, _ = at_hand(words, ids, sizes)
            asked = [np.split(a, np.searchsorted(a, edges)) for a in (words[n_words < 0], found[levels < 0])]
            questions = [
                {"part": i, "keys": pack_hashes(w), "pairs": pack_hashes(p)} for i, (w, p) in enumerate(zip(*asked, strict=True)) if len(w) + len(p)
            ]
            state = {
                "part": xxhash.xxh3_64_intdigest(chunk) % (len(edges) + 1),  # any will do; they spread evenly
                "doc_ids": batch["doc_id"].tolist(),
                "held_out": batch["held_out"].tolist(),
                "sizes": pack(sizes),
                "words": pack_hashes(words),
                "ids": pack(ids),
            }
            yield pd.DataFrame([dict.fromkeys(columns) | {"chunk": chunk} | row for row in (state, *questions)], dtype=object)

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        """Replace the words that chunks ask for by their counts, and the pairs by their counts' levels."""
        stored = rows["chunk"] == ""
        keys = _joined([unpack_hashes(k) for k in rows["keys"][stored].dropna()], np.uint64)
        n = _joined([unpack(n) for n in rows["n"][stored].dropna()], np.int64)
        rare = [LogFrequencyFilter(np.frombuffer(bits, np.uint8)) for bits in rows["pairs"][stored].dropna()]
        rows = rows[~stored].copy()
        rows["n"] = [None if k is None else pack(_look_up(unpack_hashes(k), keys, n, 0)) for k in rows["keys"]]
        # chunks ask for many pairs in common; each is probed once
        asked = [unpack_hashes(p) for p in rows["pairs"].dropna()]
        found, place = np.unique(_joined(asked, np.uint64), return_inverse=True)
        levels = (rare[0].levels(found) if rare else np.zeros(len(found), int)).astype(np.int8)[place]
        told = iter(np.split(levels, np.cumsum([len(a) for a in asked])))
        rows["pairs"] = [None if p is None else pack(next(told).astype(np.int64)) for p in rows["pairs"]]
        return rows.assign(keys=None)

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        state = rows[rows["words"].notna()].iloc[0]
        words, ids, sizes = unpack_hashes(state["words"]), unpack(state["ids"]), unpack(state["sizes"])
        n_words, _, levels, place = at_hand(words, ids, sizes)
        told = rows[rows["words"].isna()].sort_values("part")
        n_words[n_words < 0] = _joined([unpack(n) for n in told["n"]], np.int64)
        levels[levels < 0] = _joined([unpack(n) for n in told["pairs"]], np.int64)
        alone = n_words[ids]
        before = preceding(alone, sizes)
        both = np.minimum(level_counts(levels)[place], np.minimum(before, alone))
        base = (alone + 0.1) / scale
        mixed = np.where(before > 0, pair_weight * both / np.maximum(before, 1) + (1 - pair_weight) * base, base)
        starts = np.cumsum(sizes) - sizes
        return pd.DataFrame(
            {
                "doc_id": state["doc_ids"],
                "held_out": state["held_out"],
                "n_tokens": sizes,
                "n_known": np.add.reduceat((alone > 0).astype(int), starts),
                "base_score": np.add.reduceat(np.log10(base), starts),
                "score": np.add.reduceat(np.log10(mixed), starts),
            }
        )

    schema = "chunk string, part int, keys binary, n binary, pairs binary, doc_ids array<string>, held_out array<boolean>, sizes binary, words binary, ids binary"
    columns = [c.split()[0] for c in schema.split(", ")]
    words_only = (F.when(F.col("size") == 1, F.col(c)).alias(c) for c in ("keys", "n"))
    stored = ngrams.select(F.lit("").alias("chunk"), "part", *words_only, F.col("rare").alias("pairs"))
    answers = rows.mapInPandas(ask, schema).unionByName(stored, allowMissingColumns=True).groupBy("part").applyInPandas(answer, schema)
    scored = answers.groupBy("chunk").applyInPandas(
        score, "doc_id string, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
