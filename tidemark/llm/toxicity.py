"""Toxicity scores from subword embeddings.

A word is the average of its character n-gram vectors, a passage the average of its
words, and a linear softmax on that average tells how toxic the passage is.  Vectors
and softmax are trained jointly on short passages.  Misspelt and unseen words share
n-grams with known ones.  A text is judged by its most toxic passage, so that a long
harmless remainder does not dilute it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# distinct words held at once while texts are scored, and those whose n-grams are
CACHED_WORDS = 100_000
SLICE_WORDS = 20_000
NGRAM_BYTES = (4, 6)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LOWER, b".,;:!?\"'()[]{}|").split()


def ngrams(words: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the words, their ends marked: index of the word, hash bucket of the n-gram."""
    joined = np.frombuffer(b"".join(b"<%b>" % w for w in words), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word = np.repeat(np.arange(len(words)), sizes)
    found = []
    for n in NGRAM_BYTES:
        within = np.flatnonzero(word[: max(0, len(word) - n + 1)] == word[n - 1 :])
        value = np.full(len(within), n, np.uint64)
        for k in range(n):
            value = value * np.uint64(0x100000001B3) + joined[within + k]
        value ^= value >> np.uint64(29)
        found.append((word[within], (value * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(buckets)))
    return np.concatenate([w for w, _ in found]), np.concatenate([b for _, b in found]).astype(np.int64)


class Vocabulary(dict):
    """Numbers words in the order in which they appear."""

    def __missing__(self, word):
        self[word] = n = len(self)
        return n

    def ids(self, text: bytes | None) -> np.ndarray:
        words = words_of(text)
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


@dataclass
class SubwordClassifier:
    """Per n-gram bucket its pull towards the toxic class: embedding times softmax weights."""

    pull: np.ndarray
    passage: int
    slope: float = 1.0
    bias: float = 0.0

    def word_pulls(self, words: list[bytes]) -> np.ndarray:
        """Mean pull of each word's n-grams."""
        out = np.zeros(len(words))
        for k in range(0, len(words), SLICE_WORDS):
            part = words[k : k + SLICE_WORDS]
            word, bucket = ngrams(part, len(self.pull))
            out[k : k + len(part)] = np.bincount(word, self.pull[bucket], len(part)) / np.maximum(1, np.bincount(word, minlength=len(part)))
        return out

    def worst_passages(self, texts: list[bytes | None]) -> np.ndarray:
        """For each text the greatest mean pull of ``passage`` words in a row; 0 without words."""
        out, vocabulary, waiting = np.zeros(len(texts)), Vocabulary(), []
        for i, text in enumerate(texts):
            waiting.append((i, vocabulary.ids(text)))
            if len(vocabulary) > CACHED_WORDS or i == len(texts) - 1:
                pulls = self.word_pulls(list(vocabulary))
                for j, ids in waiting:
                    if len(ids):
                        total = np.concatenate([[0.0], np.cumsum(pulls[ids])])
                        size = min(self.passage, len(ids))
                        out[j] = (total[size:] - total[:-size]).max() / size
                vocabulary, waiting = Vocabulary(), []
        return out

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """From 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.worst_passages(texts) + self.bias, -50, 50)))


class _Averages:
    """Averages columns over groups of them, and carries gradients back."""

    def __init__(self, group: np.ndarray, member: np.ndarray, n_groups: int, n_members: int):
        self.shape = n_groups, n_members
        self.group, self.member = group, member
        self.share = (1 / np.maximum(1, np.bincount(group, minlength=n_groups)))[group]

    def forward(self, columns: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(self.group, c[self.member] * self.share, self.shape[0]) for c in columns])

    def backward(self, grad: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(self.member, g[self.group] * self.share, self.shape[1]) for g in grad])


def fit_classifier(
    texts: list[bytes | None], labels: list[int], passage: int = 3, dim: int = 2, buckets: int = 1 << 17, most: int = 150_000
) -> SubwordClassifier:
    """Train on all texts; slope and bias come from a quarter of them, scored by a model of the others.

    ``passage`` is the number of words judged at a time, ``most`` bounds the passages of
    either class.
    """
    labels = np.array(labels, bool)
    if labels.all() or not labels.any():
        return SubwordClassifier(np.zeros(buckets), passage, bias=6.0 if len(labels) and labels.all() else -6.0)
    fold = np.random.default_rng(0).permutation(len(texts)) % 4 > 0
    rest = np.flatnonzero(~fold)
    probe = SubwordClassifier(_fit_pulls(texts, labels, np.flatnonzero(fold), passage, dim, buckets, most), passage)
    slope, bias = _calibrate(probe.worst_passages([texts[i] for i in rest]), labels[rest])
    return SubwordClassifier(_fit_pulls(texts, labels, np.arange(len(texts)), passage, dim, buckets, most), passage, slope, bias)


def _fit_pulls(
    texts: list[bytes | None], labels: np.ndarray, chosen: np.ndarray, passage: int, dim: int, buckets: int, most: int
) -> np.ndarray:
    """Pull of each n-gram bucket, trained on the passages of the chosen texts.

    Passages first get the label of their text.  Most passages of a toxic text are
    harmless, so further fits keep its most toxic ones alone.  Against them stand the
    most toxic passages of harmless texts, which decide how those are judged, and a
    share of all others.
    """
    random, vocabulary = np.random.default_rng(0), Vocabulary()
    runs = [(i, ids[k : k + passage]) for i in chosen for ids in [vocabulary.ids(texts[i])] for k in range(0, len(ids), passage)]
    owner = np.array([i for i, _ in runs], int)
    pool = np.concatenate([random.permutation(np.flatnonzero(labels[owner] == label))[:most] for label in (True, False)])
    # only words of these passages are trained; they are numbered anew
    owner, runs = owner[pool], [runs[i][1] for i in pool.tolist()]
    used, member = np.unique(np.concatenate([*runs, np.zeros(0, np.int32)]), return_inverse=True)
    names = list(vocabulary)
    by_word = _Averages(*ngrams([names[u] for u in used.tolist()], buckets), len(used), buckets)
    sizes = np.array([len(r) for r in runs], int)
    group, toxic = np.repeat(np.arange(len(runs)), sizes), labels[owner]
    by_passage = _Averages(group, member, len(runs), len(used))
    some = np.arange(len(runs)) % max(1, len(runs) // 20_000) == 0
    chosen, pull = np.ones(len(runs), bool), np.zeros(buckets)
    for _ in range(4 if toxic.any() and not toxic.all() else 0):
        kept = chosen[group]
        number = np.cumsum(chosen) - 1
        part = _Averages(number[group[kept]], member[kept], int(chosen.sum()), len(used))
        pull = _fit(by_word, part, toxic[chosen], dim, random)
        odds = by_passage.forward(by_word.forward(pull[None]))[0]
        chosen = np.where(toxic, _first_of_each(owner, odds, 3), _first_of_each(owner, odds, 4) | some)
    return pull


def _first_of_each(owner: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """Marks the ``n`` greatest values of each owner."""
    order = np.lexsort((-value, owner))
    starts = np.flatnonzero(np.diff(owner[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return rank[np.argsort(order)] < n


def _fit(
    by_word: _Averages, by_passage: _Averages, toxic: np.ndarray, dim: int, random, steps: int = 40, rate: float = 30.0
) -> np.ndarray:
    """Embeddings and softmax, trained jointly by gradient descent; both classes weigh the same.

    The step of an n-gram shrinks with the square root of its share of the text, so
    that neither chance differences of frequent n-grams nor rare ones prevail.
    """
    embedding = random.normal(0, 1e-3, (dim, by_word.shape[1]))
    softmax = np.stack([-np.ones(dim), np.ones(dim)]) + random.normal(0, 0.1, (2, dim))
    bias, speed = np.zeros((2, 1)), np.zeros_like(embedding)
    wanted = np.stack([~toxic, toxic])
    weight = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    step_size = rate / np.sqrt(by_word.backward(by_passage.backward(weight[None])) + 1 / len(weight))
    for _ in range(steps):
        hidden = by_passage.forward(by_word.forward(embedding))
        logits = softmax @ hidden + bias
        p = np.exp(logits - logits.max(0))
        error = (p / p.sum(0) - wanted) * weight
        speed = 0.9 * speed - step_size * by_word.backward(by_passage.backward(softmax.T @ error))
        embedding += speed
        softmax -= 0.1 * error @ hidden.T
        bias -= 0.1 * error.sum(1, keepdims=True)
    return (softmax[1] - softmax[0]) @ embedding


def _calibrate(odds: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the odds."""
    if toxic.all() or not toxic.any():
        return 1.0, 0.0
    scale = odds.std() or 1.0
    x = np.stack([odds / scale, np.ones(len(odds))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -50, 50)))
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-9)) @ x.T + 1e-2 * np.eye(2), x @ (p - toxic) + 1e-2 * w)
    return float(w[0] / scale), float(w[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 4000, longest: int = 50_000) -> SubwordClassifier:
    """Train on at most ``sample`` labelled documents of up to ``longest`` bytes, chosen by a hash of their id.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1).  Rows without
    an id or label are left out; an id labelled more than once is toxic if any label
    says so.
    """
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    docs = docs.select("doc_id", "text").where(F.coalesce(F.octet_length("text"), F.lit(0)) <= longest)
    ids = docs.select("doc_id").distinct().join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(ids), "doc_id").toPandas()
    rows = rows.sort_values("doc_id", kind="stable").drop_duplicates("doc_id")
    return fit_classifier(rows["text"].tolist(), rows["toxic"].tolist())


def toxicity_score(model: SubwordClassifier, text: Column) -> Column:
    """Score from 0 to 1 of the whole text; NULL and empty texts count as texts without toxic words."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.tolist()))

    return score(text.cast("binary"))
