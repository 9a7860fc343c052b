"""Mix the sources of a corpus to target shares by entropy balancing.

Among all document rates that give each source its target number of tokens, the
balanced ones stay closest, in relative entropy, to the documents' base rates.
They are exponentially tilted by size, ``min(max_copies, base * exp(tilt[source] * size))``,
where the tilts solve the convex dual problem: sources that must grow repeat their long
documents first, those that must shrink drop them first.  Rates are then rounded to
whole copies so that each source's sum stays at its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.workspace import Workspace

WORD = r"[^\x20\x09-\x0D]+"
BINS_PER_UNIT, MAX_BIN = 1024, 8191


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A join key for sources that keeps NULL and the empty name apart."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def share_targets(sources: DataFrame, work: Workspace, weights: list[float], total: float, ceiling: float) -> DataFrame:
    """Add ``target`` to a table with one row per source (source, tokens).

    Sources in name order (NULL last) take ``weights`` in turn and share ``total``
    times all tokens by weight.  A target stops at ``ceiling`` times the tokens of
    its source; the excess goes to the others by weight until none is above.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int") + 1)
    sources = work.save(sources.withColumn("weight", weight), "sources")
    most = ceiling * F.col("tokens")
    budget, level = total * (sources.agg(F.sum("tokens")).first()[0] or 0), 0.0
    while True:
        full = F.col("weight") * level > most
        free, taken = sources.agg(
            F.sum(F.when(~full, F.col("weight"))), F.sum(F.when(full, most).otherwise(0.0))
        ).first()
        raised = (budget - taken) / free if free else level
        if raised <= level:
            return sources.withColumn("target", F.least(F.col("weight") * level, most))
        level = raised


def tilted_rate(max_copies: float) -> Column:
    """Copies that a document of ``size`` words and rate ``base`` gets under its source's ``tilt``."""
    return F.least(F.col("base") * F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies)))


def balance(cells: DataFrame, targets: DataFrame, work: Workspace, max_copies: float, tolerance: float = 1e-9) -> DataFrame:
    """Newton iterations on the dual: add ``tilt`` to ``targets`` (key, tokens, target).

    ``cells`` (key, base, size, tokens) sums the documents of equal source, base rate and
    size.  The words reached grow with the tilt, so each step also narrows the range
    that holds the solution; a Newton step that leaves it is replaced by its middle.
    """
    smallest = F.min("size")
    ranges = cells.groupBy("key").agg(
        (F.greatest(F.max(F.log(max_copies / F.col("base")) / F.col("size")), F.lit(0.0)) * 1.000001).alias("high"),
        smallest.alias("smallest"),
        F.sum(F.col("tokens") * F.col("base")).alias("start"),
    )
    low = F.least(F.log(F.greatest("target", F.lit(1e-300)) / F.col("start")) / F.col("smallest"), F.lit(0.0))
    full = F.col("target") >= max_copies * F.col("tokens") * (1 - tolerance)
    duals = targets.join(ranges, "key", "left").select(
        *targets.columns, low.alias("low"), "high", F.when(full, F.col("high")).otherwise(0.0).alias("tilt")
    )
    duals = work.save(duals, "duals")
    rate = tilted_rate(max_copies)
    while True:
        sums = (
            cells.join(duals.select("key", "tilt"), "key")
            .groupBy("key")
            .agg(
                F.sum(F.col("tokens") * rate).alias("reached"),
                F.sum(F.when(rate < max_copies, F.col("tokens") * F.col("size") * rate).otherwise(0.0)).alias("slope"),
            )
        )
        gap = F.col("target") - F.col("reached")
        newton, middle = F.col("tilt") + F.try_divide(gap, F.col("slope")), (F.col("low") + F.col("high")) / 2
        stepped = (
            duals.join(sums, "key", "left")
            .withColumns({"low": F.when(gap > 0, F.col("tilt")).otherwise(F.col("low")), "high": F.when(gap < 0, F.col("tilt")).otherwise(F.col("high"))})
            .withColumn("next", F.when((newton > F.col("low")) & (newton < F.col("high")), newton).otherwise(middle))
            .withColumn("moved", F.coalesce((F.abs(gap) > tolerance * F.col("tokens")) & (F.col("next") != F.col("tilt")), F.lit(False)))
            .withColumn("tilt", F.when(F.col("moved"), F.col("next")).otherwise(F.coalesce("tilt", F.lit(0.0))))
            .select(*duals.columns, "moved")
        )
        stepped = work.save(stepped, "duals")
        duals = stepped.drop("moved")
        if not stepped.agg(F.max("moved")).first()[0]:
            return duals.drop("low", "high")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    base_rate: Column | None = None,
    weights: tuple[float, ...] = (3, 1, 2),
    total: float = 1.5,
    max_copies: int = 2,
    rounds: int = 5,
) -> DataFrame:
    """How many copies of each document a mix of ``total`` times the corpus takes.

    Returns one row per input row: ``row`` (the input columns), ``size`` (words of
    the text), ``source_size``, ``target`` (words wanted of its source) and
    ``copies``, 0 to ``max_copies``.  ``base_rate`` favours documents inside their
    source (1 by default and for NULL; anything under 0.001 counts as that).

    Copies depend on ids and sizes alone, so reruns agree, and rows that share an
    id and a text share their copies.  NULL and empty texts have size 0 and get
    the copies of their source's rate; a NULL source is a source of its own.
    """
    work = Workspace(docs.sparkSession)
    base = F.lit(1.0) if base_rate is None else F.greatest(F.coalesce(base_rate.cast("double"), F.lit(1.0)), F.lit(0.001))
    rows = docs.select(
        F.struct("*").alias("row"),
        source_key(F.col(source_col)).alias("key"),
        word_count(F.col(text_col)).alias("size"),
        base.alias("base"),
        F.xxhash64(id_col).alias("seed"),
    )
    sizes = work.save(rows.select("key", "size", "base", "seed", F.col("row").getField(source_col).alias("source")), "sizes")
    sources = sizes.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("tokens"))
    targets = share_targets(sources, work, list(weights), total, float(max_copies))
    cells = sizes.groupBy("key", "base", "size").agg(F.sum("size").alias("tokens")).where("tokens > 0")
    plan = balance(work.save(cells, "cells"), targets, work, float(max_copies))

    # Whole copies first; then one more for documents in a random order that favours
    # large remainders, as long as the source stays within its target.  Each further
    # round fills what the last one left, with documents small enough to fit.
    rate = tilted_rate(max_copies)
    whole = F.floor(rate + 1e-9)
    extra = F.lit(False)
    plan = plan.join(
        sizes.join(plan.select("key", "tilt"), "key").groupBy("key").agg(F.sum(whole * F.col("size")).alias("whole")), "key"
    ).withColumn("left0", F.col("target") - F.col("whole"))
    plan = work.save(plan.drop("whole", "weight"), "plan")
    for n in range(rounds):
        fits = ~extra & (rate - whole > 1e-9) & (F.col("size") <= F.col(f"left{n}"))
        order = _bin(n, rate - whole)
        bins = (
            sizes.where("size > 0")
            .join(plan.drop("source", "tokens", "target"), "key")
            .where(fits)
            .groupBy("key", order.alias("bin"))
            .agg(F.sum("size").alias("tokens"))
        )
        filled = F.sum("tokens").over(Window.partitionBy("key").orderBy("bin"))
        last = (
            bins.withColumn("filled", filled)
            .join(plan.select("key", f"left{n}"), "key")
            .where(F.col("filled") <= F.col(f"left{n}"))
            .groupBy("key")
            .agg(F.max("bin").alias(f"bin{n}"), F.max("filled").alias("filled"))
        )
        plan = plan.join(last, "key", "left").withColumns(
            {
                f"bin{n}": F.coalesce(f"bin{n}", F.lit(-1)),
                f"left{n + 1}": F.col(f"left{n}") - F.coalesce("filled", F.lit(0)),
            }
        )
        plan = work.save(plan.drop("filled"), "plan")
        extra = extra | (fits & (order <= F.col(f"bin{n}")))
    return rows.join(plan.drop("source"), "key").select(
        "row",
        "size",
        F.col("tokens").alias("source_size"),
        "target",
        (whole + F.when(extra, 1).otherwise(0)).cast("int").alias("copies"),
    )


def _bin(n: int, remainder: Column) -> Column:
    """Place of a document in the order of round ``n``: a random number over its remainder."""
    random = (F.xxhash64(F.lit(n), "seed", "size").bitwiseAND(F.lit((1 << 52) - 1))) / float(1 << 52)
    return F.least(F.floor(F.try_divide(BINS_PER_UNIT * random, remainder)), F.lit(MAX_BIN)).cast("int")


