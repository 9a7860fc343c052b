"""Corpus queries over a tables folder: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    bloom_lm,
    chosen_path,
    cover_tree,
    decontamination,
    licenses,
    line_dedup,
    mixing,
    token_counts,
    toxicity,
    url_filters,
    whitening,
)
from tidemark.sources.tables import read_table


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half corpora takes of each document, sources weighted 3, 1, 2 in turn."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def dedup_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from each document because a smaller doc_id holds them, and the digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("row.text", F.lit("")), 256).alias("kept_sha256")
    )


def _id_remainder(n: int):
    """Remainder of a document's hashed id, by which rows are held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each whole document; a third of them, by hashed id, never trains the model."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(_id_remainder(3) != 1)
    model = toxicity.fit_toxicity(docs, labels)
    scored = docs.select(
        "doc_id", F.coalesce(_id_remainder(3) == 1, F.lit(False)).alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def score_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each whole document under a model of nine tenths of them."""
    return bloom_lm.score_texts(read_table(spark, tables_dir, "documents"), _id_remainder(10) == 0)


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, in order or rearranged."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return decontamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each whole document under a public vocabulary of 32,000 pieces.

    The environment variable TOKENIZER_DIR names the folder of the vocabulary.
    """
    counter = token_counts.UnigramCounter.from_sentencepiece(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", token_counts.token_count(counter, F.col("text")).alias("n_tokens"))


def scan_document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in each whole document."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def find_near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicate texts of each document, and how many documents it links with."""
    return chosen_path.near_duplicates(read_table(spark, tables_dir, "documents"))


def find_near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-equal vectors of each embedding, whatever their labels."""
    return cover_tree.near_vectors(read_table(spark, tables_dir, "embeddings"))


# A longer site overrides a shorter one.
SITE_VERDICTS = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's site may be used, by site rules and else by telling parts of its host."""
    url = F.col("url")
    rules = url_filters.site_rules(SITE_VERDICTS) + url_filters.host_part_rules()
    judged = read_table(spark, tables_dir, "pages").select(
        "page_id", url_filters.url_host(url).alias("host"), url_filters.url_path(url).alias("path"), url_filters.judge_url(url, rules).alias("judged")
    )
    return judged.select("page_id", "host", "path", F.col("judged.site").alias("rule"), "judged.verdict", "judged.pattern")


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of each embedding on the eight main components, in units of their standard deviation.

    Entries are first put on a whole-number grid, so that each vector's distance from
    the mean can be stated exactly.
    """
    vectors = read_table(spark, tables_dir, "embeddings").where(whitening.is_usable(F.col("embedding")))
    on_grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100000)
    vectors = vectors.select("vec_id", on_grid.alias("x"))
    model = whitening.fit_whitening(vectors.select("x"), components=8)
    off_mean = F.zip_with("x", F.lit([int(s) for s in model.sums]).cast("array<long>"), lambda x, s: (x * model.n - s).cast("decimal(19,0)"))
    # decimals, as squares of many vectors' sums may pass the range of a long on the way
    square_sum = F.aggregate(off_mean, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    return vectors.select(
        "vec_id", square_sum.cast("long").alias("deviation"), F.posexplode(model.transform(F.col("x"))).alias("at", "whitened")
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(model.identity_error(vectors.select("x"))).alias("identity_error"),
    )
