"""Clean a document table for training: filter, deduplicate, decontaminate and mix.

``run(spark, tables_dir)`` applies the stages to the ``documents`` table.  Each stage
takes (spark, docs, tables_dir) and works on all that its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import chosen_path, decontamination, line_dedup, mixing, toxicity
from tidemark.llm.workspace import Workspace
from tidemark.sources.tables import read_table

TOXIC_SCORE = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones does not find toxic."""
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < TOXIC_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier document holds."""
    docs_out = line_dedup.dedup_lines(docs).select("row.*")
    return docs_out.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each class of similar texts."""
    classes = chosen_path.near_duplicates(docs.select("doc_id", "text"))
    return docs.join(classes.where("doc_id <> class_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the mix takes, each with its number of ``copies``."""
    return mixing.mix_sources(docs).where("copies > 0").select("row.*", "copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix; every stage's result is written and read again."""
    work, docs = Workspace(spark), read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
