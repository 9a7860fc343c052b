"""Keep each line of a corpus only in the first document that holds it.

Line hashes live in sorted runs, arranged in levels like a log-structured merge
tree: every batch of documents is merge-anti-joined with the runs, what is left
becomes a new run, and full levels are compacted into the next one.  Documents
are processed in id order, so a run always names the smallest id of a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.workspace import Workspace

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_keys(text: Column) -> Column:
    """The lines of a text, stripped at both ends and with A-Z lower-cased."""
    lines = F.split(F.translate(text, UPPER, LOWER), "\n")
    return F.transform(lines, lambda line: F.btrim(line, F.lit(WHITE_SPACE)))


class LineRuns:
    """Sorted runs of (h1, h2, owner): the 128-bit hash of a line and the first id holding it."""

    def __init__(self, work: Workspace, fanout: int = 3):
        self.work, self.fanout = work, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def _write(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        run = run.sortWithinPartitions("h1", "h2")
        self.levels[level].append(self.work.save(run, f"run-level{level}"))

    def all(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return _union(runs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Store the lines of one batch (h1, h2, id) that no earlier batch has."""
        fresh = lines.groupBy("h1", "h2").agg(F.min("id").alias("owner"))
        known = self.all()
        if known is not None:
            fresh = fresh.join(known.hint("merge"), ["h1", "h2"], "left_anti")
        self._write(fresh, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(_union(full).repartition("h1", "h2"), level + 1)
            level += 1


def _union(runs: list[DataFrame]) -> DataFrame:
    out = runs[0]
    for run in runs[1:]:
        out = out.unionByName(run)
    return out


def dedup_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10, batches: int = 4
) -> DataFrame:
    """Drop lines of at least ``min_chars`` characters that a smaller id also holds.

    Returns one row per input row: ``row`` (the input columns, the text without
    its dropped lines), ``n_lines`` (before dropping) and ``n_dropped``.  Lines
    count as equal without outer white space and with A-Z lower-cased.  Repeats
    inside the owning document stay.  A NULL or empty text is one empty line and
    returns unchanged; rows with a NULL id return unchanged and own no line; rows
    that share an id count as one document.
    """
    work = Workspace(docs.sparkSession)
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    shares = [i / batches for i in range(1, batches)]
    bounds = keyed.agg(F.percentile_approx("id", shares)).first()[0] if shares else []
    batch = sum((F.when(F.col("id") > b, 1).otherwise(0) for b in bounds or []), F.lit(0))
    lines = (
        keyed.select("id", F.xxhash64("text").alias("version"), F.posexplode(line_keys(F.col("text"))))
        .where(F.char_length("col") >= min_chars)
        .select(
            "id", "version", "pos", F.xxhash64("col").alias("h1"), F.xxhash64(F.lit(1), "col").alias("h2"), batch.alias("batch")
        )
    )
    lines = work.save(lines, "lines", "batch")
    runs = LineRuns(work)
    for b in range(len(bounds or []) + 1):
        runs.add(lines.where(F.col("batch") == b))

    # The id is part of the key, so a line that many documents share is no hot key.
    owned = runs.all().withColumnRenamed("owner", "id")
    dropped = (
        lines.join(owned, ["h1", "h2", "id"], "left_anti")
        .groupBy("id", "version")
        .agg(F.collect_set("pos").alias("dropped"))
        .withColumnsRenamed({"id": "d_id", "version": "d_version"})
    )
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    rows = docs.select(
        F.struct(F.lit(0).alias("__none"), *others).alias("others"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("version"),
        F.split(text_col, "\n").alias("lines"),
    ).join(dropped, (F.col("id") == F.col("d_id")) & (F.col("version") == F.col("d_version")), "left")
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    text = F.when(F.col("dropped").isNull(), F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")
    )
    columns = [text.alias(c) if c == text_col else F.col("others").getField(c).alias(c) for c in docs.columns]
    return rows.select(
        F.struct(*columns).alias("row"),
        F.when(F.col("lines").isNull(), 1).otherwise(F.size("lines")).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
    )
