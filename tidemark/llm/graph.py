"""Groups of linked rows: comparison of large groups in blocks, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.workspace import Workspace


def sorted_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Groups of equal integer ``keys`` from rows sorted by them."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pd.concat([rest, batch], ignore_index=True)
        if len(batch):
            key = batch[keys].to_numpy()
            cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1).tolist(), len(batch)]
            for start, end in zip(cuts[:-2], cuts[1:-1], strict=True):
                yield batch.iloc[start:end]
            rest = batch.iloc[cuts[-2] :]
    if rest is not None:
        yield rest


def link_roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row the smallest id it reaches through a symmetric matrix of links."""
    roots = ids.copy()
    near = [np.flatnonzero(row) for row in linked]
    while True:
        before = roots.copy()
        for i, others in enumerate(near):
            if len(others):
                low = min(roots[i], roots[others].min())
                roots[i] = low
                roots[others] = np.minimum(roots[others], low)
        if (before == roots).all():
            return roots


def summarise_links(ids: np.ndarray, copies: np.ndarray, linked: np.ndarray) -> pd.DataFrame:
    """Per row with links: how many rows it links with, copies counted, and the smallest id it reaches."""
    some = np.flatnonzero(linked.any(axis=1))
    linked, ids = linked[np.ix_(some, some)], ids[some]
    return pd.DataFrame({"id": ids, "links": linked @ copies[some], "root": link_roots(linked, ids)})


def components(edges: DataFrame, work: Workspace) -> DataFrame:
    """Connected components of ``edges`` (a, b): the smallest id reached from each other id.

    Returns (id, component) without the components' smallest ids themselves.  Every
    round links each id's neighbours to the smallest one, first the larger neighbours,
    then the others, until only stars are left (a logarithmic number of rounds in
    practice).  Saved minima let adaptive execution split ids with many neighbours.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("low")).distinct()
    edges, before = work.save(edges, "edges"), None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("id"), F.col("id").alias("low")))
        least = work.save(both.groupBy("id").agg(F.min("low").alias("least")), "least")
        large = both.join(least, "id").where("low > id").select(F.col("low").alias("id"), F.least("id", "least").alias("low"))
        edges = work.save(large.distinct(), "edges")
        least = work.save(edges.groupBy("id").agg(F.min("low").alias("least")), "least")
        small = edges.join(least, "id").where("low > least").select(F.col("low").alias("id"), F.col("least").alias("low"))
        edges = work.save(small.unionByName(least.withColumnRenamed("least", "low")).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.withColumnRenamed("low", "component")
        before = now
