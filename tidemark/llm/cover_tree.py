"""All pairs of vectors above a cosine, by dual traversal of a cover tree.

The tree's levels are nested sets of centres whose covering radii halve.  A pair of
nodes is dropped, with everything below, when the distance of their centres exceeds
both radii plus the search distance; pairs of leaves that remain are compared exactly.

Neighbouring leaves are packed into a few regions of equal size, and one task compares
two regions.  Each vector thus travels once per region, not once per leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from tidemark.llm.graph import components
from tidemark.llm.workspace import Workspace

LEAF_ROWS = 2000
MAX_LEAVES = 1024
SAMPLE_PER_LEAF = 8
# regions of smaller tables; larger ones get more, so that no region outgrows a task's memory
REGIONS = 16
REGION_NUMBERS = 3_200_000


def unit_rows(vectors: list | np.ndarray) -> np.ndarray:
    x = np.asarray(vectors, np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2 - 2 * (a @ b.T)))


@dataclass
class CoverTree:
    """Leaf centres in farthest-first order: each prefix is a level of the tree."""

    centres: np.ndarray
    levels: list[int]

    @classmethod
    def build(cls, sample: np.ndarray, leaves: int) -> CoverTree:
        chosen, gap, levels, radius = [0], distances(sample, sample[:1])[:, 0], [1], 2.0
        while len(chosen) < min(leaves, len(sample)) and gap.max() > 1e-6:
            far = int(gap.argmax())
            while gap[far] <= radius / 2:
                radius /= 2
                levels.append(len(chosen))
            chosen.append(far)
            gap = np.minimum(gap, distances(sample, sample[far : far + 1])[:, 0])
        return cls(sample[chosen], sorted({*levels, len(chosen)}))

    def close_leaves(self, leaf_radius: np.ndarray, reach: float) -> list[tuple[int, int]]:
        """Pairs of leaves (a <= b) that may hold vectors within ``reach`` of each other."""
        radius, children = leaf_radius, []
        radii = [radius]
        for low, high in zip(self.levels[-2::-1], self.levels[:0:-1], strict=True):
            gap = distances(self.centres[:high], self.centres[:low])
            parent = gap.argmin(axis=1)
            upper = np.zeros(low)
            np.maximum.at(upper, parent, gap[np.arange(high), parent] + radius)
            children.append([np.flatnonzero(parent == p) for p in range(low)])
            radius = upper
            radii.append(radius)
        pairs = {(a, b) for a in range(self.levels[0]) for b in range(a, self.levels[0])}
        pairs = self._near(pairs, radii[-1], reach)
        for below, radius in zip(children[::-1], radii[-2::-1], strict=True):
            pairs = self._near(
                {(min(x, y), max(x, y)) for a, b in pairs for x in below[a].tolist() for y in below[b].tolist()}, radius, reach
            )
        return sorted(pairs)

    def leaf_order(self) -> np.ndarray:
        """The leaves so that those below one node stand together."""
        above = [np.arange(len(self.centres))]
        for low, high in zip(self.levels[-2::-1], self.levels[:0:-1], strict=True):
            above.append(distances(self.centres[:high], self.centres[:low]).argmin(axis=1)[above[-1]])
        return np.lexsort(above)

    def _near(self, pairs: set, radius: np.ndarray, reach: float) -> set:
        if not pairs:
            return pairs
        a, b = np.array(sorted(pairs)).T
        gap = np.linalg.norm(self.centres[a] - self.centres[b], axis=1)
        near = gap <= radius[a] + radius[b] + reach + 1e-9
        return set(zip(a[near].tolist(), b[near].tolist(), strict=True))


@dataclass
class Regions:
    """Runs of leaves with equally many rows; a large leaf may span several."""

    count: int
    start: np.ndarray
    size: np.ndarray
    close: np.ndarray

    def bounds(self) -> list[tuple[int, int, int]]:
        """Each leaf that holds rows, the number of rows in front of it and its own."""
        return [(leaf, int(self.start[leaf]), int(self.size[leaf])) for leaf in np.flatnonzero(self.size).tolist()]

    def tasks(self) -> list[tuple[int, int, int, bool]]:
        """Where the rows of each leaf and region go: task, and whether as its second region.

        Task ``a * count + b`` compares the regions a <= b.
        """
        total, spans = int(self.size.sum()), {}
        member = np.zeros((len(self.size), self.count), np.float32)
        for leaf, start, size in self.bounds():
            spans[leaf] = range(start * self.count // total, (start + size - 1) * self.count // total + 1)
            member[leaf, spans[leaf]] = 1
        wanted = self.close.astype(np.float32) @ member > 0
        return [
            (leaf, own, min(own, other) * self.count + max(own, other), own > other)
            for leaf, span in spans.items()
            for own in span
            for other in np.flatnonzero(wanted[leaf]).tolist()
        ]


class Links:
    """Links found so far among the rows of one task."""

    def __init__(self, copies: np.ndarray):
        self.copies, self.count, self.root = copies, np.zeros(len(copies), np.int64), np.arange(len(copies))

    def add(self, i: np.ndarray, j: np.ndarray) -> None:
        np.add.at(self.count, i, self.copies[j])
        np.add.at(self.count, j, self.copies[i])
        while True:
            a, b = self.root[i], self.root[j]
            apart = a != b
            if not apart.any():
                return
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def linked_rows(x: np.ndarray, leaf: np.ndarray, split: int | None, close: np.ndarray, threshold: float) -> Iterator[tuple]:
    """Pairs of rows (i < j) with a cosine of at least ``threshold``, each once, in parts.

    Rows before ``split`` are compared with those from there on, or all with each other
    without one.  Both sides are sorted by ``leaf``; only leaves that are ``close`` are
    compared.  Single precision finds candidates, double precision decides.
    """
    unit = unit_rows(x).astype(np.float32)
    # no rounding error of a product in single precision is larger
    low = threshold - (x.shape[1] + 4) * 1.2e-7
    first, others = (len(x), np.arange(len(x))) if split is None else (split, np.arange(split, len(x)))
    cuts = [0, *(np.flatnonzero(np.diff(leaf[:first])) + 1).tolist(), first]
    for start, end in ((s, min(s + LEAF_ROWS, b)) for a, b in zip(cuts, cuts[1:]) for s in range(a, b, LEAF_ROWS)):
        partners = others[close[leaf[start]][leaf[others]] & (others > start)]
        for at in range(0, len(partners), LEAF_ROWS):
            part = partners[at : at + LEAF_ROWS]
            near = unit[start:end] @ unit[part].T >= low
            if part[0] < end:
                near &= part > np.arange(start, end)[:, None]
            a, b = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
            if len(a):
                linked = unit_rows(x[start + a]) @ unit_rows(x[part[b]]).T >= threshold
                i, j = np.nonzero(linked & near[np.ix_(a, b)])
                yield start + a[i], part[b[j]]


def task_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each task, from rows sorted by ``task``."""
    held, last = [], None
    for batch in batches:
        task = batch.column("task").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(task)) + 1).tolist(), len(task)]
        for start, end in zip(cuts, cuts[1:]):
            if start < end:
                if held and task[start] != last:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(start, end - start))
                last = task[start]
    if held:
        yield pa.Table.from_batches(held)


def near_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Groups of vectors (columns vec_id, embedding) linked by their cosine.

    Returns one row per input row: vec_id, n_links (other vectors with a cosine of at
    least ``threshold``), component_id (smallest vec_id reachable through links) and
    kept (whether the vector is its component's smallest).  The result is exact.

    Vectors that are NULL, empty, zero or hold a NULL or non-finite component link
    with nothing, and vectors of different length never link.  A NULL vec_id links
    with nothing and has no component.
    """
    work = Workspace(vectors.sparkSession)
    norm = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    single_precision = vectors.schema["embedding"].dataType in (ArrayType(FloatType(), True), ArrayType(FloatType(), False))
    numbers = "array<float>" if single_precision else "array<double>"
    rows = vectors.select("vec_id", F.col("embedding").cast(numbers).alias("embedding"))
    usable = F.coalesce((norm > 0) & (norm < float("inf")) & ~F.isnan(norm) & F.col("vec_id").isNotNull(), F.lit(False))
    rows = rows.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"), F.size("embedding").alias("dim"))
    key = [F.xxhash64("embedding").alias("k1"), F.xxhash64(F.lit(1), "embedding").alias("k2")]
    # equal vectors are compared once
    single = work.save(
        rows.where("embedding IS NOT NULL")
        .groupBy(*key)
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"), F.first("dim").alias("dim")),
        "vectors",
    )
    summaries = None
    for dim, count in sorted((r["dim"], r["count"]) for r in single.groupBy("dim").count().collect()):
        part = _links(single.where(F.col("dim") == dim), count, threshold, work)
        summaries = part if summaries is None else summaries.unionByName(part)
    if summaries is None:
        links = single.select("k1", "k2", F.col("id").alias("component_id"), F.lit(0).cast("long").alias("n_links"))
    else:
        groups = components(summaries.select(F.col("id").alias("a"), F.col("root").alias("b")), work)
        links = (
            single.join(summaries.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
            .join(groups, "id", "left")
            .select("k1", "k2", F.coalesce("component", "id").alias("component_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
        )
    links = work.save(links, "linked")
    found = rows.where("embedding IS NOT NULL").select("vec_id", *key).join(links, ["k1", "k2"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("embedding IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _links(single: DataFrame, count: int, threshold: float, work: Workspace) -> DataFrame:
    """Links among distinct vectors of one length: id, links and root, in parts."""
    leaves = min(MAX_LEAVES, -(-count // LEAF_ROWS))
    sample = single.orderBy("k1", "k2").select("embedding").limit(SAMPLE_PER_LEAF * leaves).toPandas()
    tree = CoverTree.build(unit_rows(sample["embedding"].tolist()), leaves)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                gap = distances(unit_rows(batch["embedding"].tolist()), tree.centres)
                leaf = gap.argmin(axis=1)
                yield batch.assign(leaf=leaf, gap=gap[np.arange(len(batch)), leaf])

    numbers = single.schema["embedding"].dataType.simpleString()
    placed = single.select("id", "copies", "embedding").mapInPandas(
        assign, f"id long, copies long, embedding {numbers}, leaf int, gap double"
    )
    placed = work.save(placed, "placed")
    size, radius = np.zeros(len(tree.centres), np.int64), np.zeros(len(tree.centres))
    for r in placed.groupBy("leaf").agg(F.count("*").alias("n"), F.max("gap").alias("radius")).collect():
        size[r.leaf], radius[r.leaf] = r.n, r.radius
    close = np.zeros((len(size), len(size)), bool)
    for a, b in tree.close_leaves(radius, np.sqrt(2 - 2 * threshold)):
        close[a, b] = close[b, a] = True

    order = tree.leaf_order()
    start = np.zeros_like(size)
    start[order] = np.cumsum(size[order]) - size[order]
    dim = len(sample["embedding"].iloc[0])
    regions = Regions(max(min(REGIONS, leaves), -(-count * dim // REGION_NUMBERS)), start, size, close)
    bounds = work.spark.createDataFrame(regions.bounds(), "leaf int, start long, size long")
    tasks = regions.tasks()
    partners = work.spark.createDataFrame(tasks, "leaf int, region long, task int, second boolean")
    region = F.expr(f"(start + pmod(xxhash64(id), size)) * {regions.count} div {count}")
    spread = (
        placed.join(F.broadcast(bounds), "leaf")
        .withColumn("region", region)
        .join(F.broadcast(partners), ["leaf", "region"])
        .select("task", "second", "leaf", "id", "copies", "embedding")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in task_rows(batches):
            task, second, leaf, ids, copies = (rows[c].to_numpy() for c in ("task", "second", "leaf", "id", "copies"))
            x = np.concatenate([c.flatten().to_numpy() for c in rows["embedding"].chunks]).reshape(len(ids), -1)
            order = np.lexsort((leaf, second))
            one, other = divmod(int(task[0]), regions.count)
            split = None if one == other else int((~second).sum())
            links, ids = Links(copies[order]), ids[order]
            for i, j in linked_rows(x[order], leaf[order], split, close, threshold):
                links.add(i, j)
            some = np.flatnonzero(links.count)
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in (ids[some], links.count[some], ids[links.root[some]])], ["id", "links", "root"])

    # twice as many partitions as tasks, as hashing puts some tasks together
    spread = spread.repartition(2 * len({t[2] for t in tasks}), "task").sortWithinPartitions("task")
    return work.save(spread.mapInArrow(compare, "id long, links long, root long"), "links")
