"""Scan texts for licence notices with a positional index of rare words.

Each licence template is indexed under its words that are rarest in the corpus.  A
text's rare words vote for the place where a template would begin; places with enough
votes are compared word by word and must hold the template's key phrase.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.decontamination import words_of

#: Phrases that name a licence outright, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Label, key phrase and opening words of common licence notices.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "licensed under the apache license", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("gpl", "gnu general public license", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "gnu lesser general public license", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("bsd", "source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("isc", "with or without fee is hereby granted", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "mozilla public license", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "creative commons attribution", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc0", "creative commons zero", "to the extent possible under law the author has dedicated this work under creative commons zero to the public domain"),
    ("unlicense", "released into the public domain", "this is free and unencumbered software released into the public domain"),
]


def find_run(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Places where the phrase begins."""
    n = len(words) - len(phrase) + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    at = np.flatnonzero(words[:n] == phrase[0])
    for k in range(1, len(phrase)):
        at = at[words[at + k] == phrase[k]]
    return at


class LicenseIndex:
    """Templates, and the places of their ``rare`` rarest words."""

    def __init__(self, document_counts: dict[bytes, int], rare: int = 6, votes: int = 3, least: float = 0.6):
        self.numbers: dict[bytes, int] = {}
        self.votes, self.least = votes, least
        self.phrases = [(self._numbered(p), label) for p, label in PHRASES.items()]
        self.templates = [(label, self._numbered(key), self._numbered(t)) for label, key, t in TEMPLATES]
        total = 1 + max(document_counts.values(), default=0)
        names = list(self.numbers)
        self.weight = np.log([1 + total / (1 + document_counts.get(w, 0)) for w in names])
        self.postings: dict[int, list[tuple[int, int]]] = {}
        for n, (_, _, words) in enumerate(self.templates):
            chosen = sorted({int(w) for w in words}, key=lambda w: (-self.weight[w], names[w]))[:rare]
            for at, word in enumerate(words):
                if word in chosen:
                    self.postings.setdefault(int(word), []).append((n, at))

    def _numbered(self, phrase: str) -> np.ndarray:
        return np.array([self.numbers.setdefault(w, len(self.numbers)) for w in phrase.encode().split()])

    def scan(self, text: bytes | None) -> dict:
        words = words_of(text)
        doc = np.fromiter((self.numbers.get(w, -1) for w in words), np.int64, len(words))
        found = [(at, label) for phrase, label in self.phrases for at in find_run(doc, phrase).tolist()]
        base = {label for _, label in found}
        votes: Counter = Counter()
        for at in np.flatnonzero(np.isin(doc, list(self.postings))).tolist():
            votes.update((n, at - k) for n, k in self.postings[int(doc[at])])
        labels, score = set(base), float(bool(base))
        for (n, start), count in votes.items():
            if count < self.votes:
                continue
            label, key, template = self.templates[n]
            aligned = doc[max(0, start) : start + len(template)]
            wanted = template[max(0, -start) :][: len(aligned)]
            weight = self.weight[template].sum()
            share = float(self.weight[wanted[aligned == wanted]].sum() / weight)
            if share >= self.least and len(find_run(aligned, key)):
                labels.add(label)
                score = max(score, min(1.0, share))
        return {
            "n_words": len(words),
            "n_base": len(found),
            "first_word": min((at for at, _ in found), default=None),
            "last_word": max((at for at, _ in found), default=None),
            "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(labels)),
            "score": score,
        }


def license_word_counts(docs: DataFrame) -> dict[bytes, int]:
    """In how many documents each word of the templates and phrases occurs."""
    wanted = {w.encode() for text in [*PHRASES, *(t for _, _, t in TEMPLATES)] for w in text.split()}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(wanted.intersection(words_of(text)))
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())}, columns=["word", "n"])

    counted = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "word binary, n long")
    return {bytes(r.word): r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices of each whole text (columns doc_id, text), one row per input row.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of phrases that
    name a licence outright; ``labels`` adds licences whose notice was recognised.
    ``score`` is 1 for a named licence, else the share of the best notice by weight
    of its words.  NULL and empty texts have no words and no labels.
    """
    index = LicenseIndex(license_word_counts(docs))
    schema = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"

    @F.pandas_udf(schema)
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = pd.DataFrame([index.scan(t) for t in texts], columns=[c.split()[0] for c in schema.split(", ")])
        return rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select("doc_id", scan(F.col("text").cast("binary")).alias("found")).select("doc_id", "found.*")
