"""Token counts of a subword vocabulary by dynamic programming over a shared trie.

The best segmentation of a word's prefix is the same for all words that begin with
it.  Distinct words are therefore walked in sorted order, which is the order of their
trie, and each prefix is solved once.  Pieces cost their information under Zipf's law
for their rank in the vocabulary (a unigram model without training).
"""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"
CACHED_WORDS = 1_000_000


class UnigramCounter:
    """Number of pieces in the cheapest segmentation; characters without a piece become bytes."""

    def __init__(self, pieces: list[str]):
        self.cost = {p: math.log(rank + 2) for rank, p in reversed(list(enumerate(pieces)))}
        self.byte_cost = math.log(len(pieces) + 2) + 1
        lengths = defaultdict(set)
        for p in self.cost:
            lengths[p[-1]].add(len(p))
        self.lengths = {last: sorted(found) for last, found in lengths.items()}

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> UnigramCounter:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(len(model))]
        return cls([model.id_to_piece(i) for i in range(len(model)) if not special[i]])

    def count_words(self, words: list[str]) -> list[int]:
        """Pieces of each word; ``words`` must be sorted to share their prefixes."""
        costs, counts, before, out = [0.0], [0], "", []
        for word in words:
            shared = len(os.path.commonprefix([before, word]))
            del costs[shared + 1 :], counts[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                last = word[end - 1]
                size = len(last.encode("utf-8", "replace"))
                best, count = costs[end - 1] + size * self.byte_cost, counts[end - 1] + size
                for length in self.lengths.get(last, ()):
                    if length > end:
                        break
                    cost = self.cost.get(word[end - length : end])
                    if cost is not None and costs[end - length] + cost < best:
                        best, count = costs[end - length] + cost, counts[end - length] + 1
                costs.append(best)
                counts.append(count)
            before = word
            out.append(counts[-1])
        return out

    def count_texts(self, texts: list[str | None]) -> list[int]:
        out, numbers, waiting = [], {}, []
        for i, text in enumerate(texts):
            waiting.append(np.array([numbers.setdefault(w, len(numbers)) for w in (text or "").split()], np.int64))
            if len(numbers) > CACHED_WORDS or i == len(texts) - 1:
                words = list(numbers)
                order = sorted(range(len(words)), key=words.__getitem__)
                counts = np.zeros(len(words), np.int64)
                counts[order] = self.count_words([MARK + words[k] for k in order])
                out += [int(counts[ids].sum()) for ids in waiting]
                numbers, waiting = {}, []
        return out


def token_count(counter: UnigramCounter, text: Column) -> Column:
    """Number of tokens in the whole text; 0 for NULL, empty and blank texts."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(counter.count_texts(texts.tolist()), dtype="int64")

    return count(text)
