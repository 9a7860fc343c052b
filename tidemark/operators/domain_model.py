"""A text classifier for support domains, trained on the desk's own reviews."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.mailbox import first_landings_of, project_triage_input
from tidemark.schemas import DOMAIN_LABELS
from tidemark.sources.parts import path_exists


def plain_words(body: Column) -> Column:
    """A body without markup; every word that holds a digit becomes the same word."""
    text = F.regexp_replace(F.lower(F.coalesce(body, F.lit(""))), r"<[^>]*>|&[a-z#0-9]+;", " ")
    return F.regexp_replace(text, r"[\p{L}\p{N}]*\p{N}[\p{L}\p{N}]*", "0")


def fit_domain_model(reviewed: DataFrame, features: int = 1 << 14) -> PipelineModel | None:
    """Train on ``reviewed`` (body, domain); None if no row has one of the five domains.

    Words and word pairs are hashed into ``features`` columns, so the model's size does
    not grow with the mail.
    """
    label = F.array_position(F.array(*map(F.lit, DOMAIN_LABELS)), F.col("domain")) - 1
    rows = reviewed.where(F.col("domain").isin(DOMAIN_LABELS)).select(
        plain_words(F.col("body")).alias("text"), label.cast("double").alias("label")
    )
    if rows.isEmpty():
        return None
    stages = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="word_counts", numFeatures=features, binary=True),
        HashingTF(inputCol="pairs", outputCol="pair_counts", numFeatures=features, binary=True),
        VectorAssembler(inputCols=["word_counts", "pair_counts"], outputCol="features"),
        LogisticRegression(family="multinomial", regParam=0.001, maxIter=50, standardization=False),
    ]
    return Pipeline(stages=stages).fit(rows)


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """The domain that the desk last gave to each message."""
    latest = F.max_by("domain", F.struct("reviewed_at", "review_id")).alias("domain")
    return reviews.groupBy(F.col("message_id").alias("id")).agg(latest)


def reviewed_bodies(landed: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviewed messages with the body of their first landing that has one."""
    bodies = landed.where(F.col("body.content").isNotNull())
    return project_triage_input(first_landings_of(bodies, reviews)).select("id", "body").join(reviews, "id")


def save_domain_model(model: PipelineModel | None, folder: str) -> None:
    if model is not None:
        model.write().save(folder)


def load_domain_model(spark: SparkSession, folder: str) -> PipelineModel | None:
    """The stored classifier; None if there was nothing to learn from."""
    return PipelineModel.load(folder) if path_exists(spark, folder) else None


def label_domains(messages: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``domain``, always one of the five labels; ``Other`` without a model."""
    if model is None:
        return messages.withColumn("domain", F.lit(DOMAIN_LABELS[-1]))
    labelled = model.transform(messages.withColumn("text", plain_words(F.col("body"))))
    names = F.array(*map(F.lit, DOMAIN_LABELS))
    return labelled.select(*messages.columns, F.get(names, F.col("prediction").cast("int")).alias("domain"))


def accuracy(labelled: DataFrame, truth: str) -> DataFrame:
    """Share of rows whose ``domain`` equals ``truth``, per true domain and overall (NULL)."""
    return (
        labelled.where(F.col(truth).isNotNull())
        .rollup(F.col(truth).alias("true_domain"))
        .agg(F.count(F.lit(1)).alias("messages"), F.avg((F.col("domain") == F.col(truth)).cast("double")).alias("accuracy"))
        .select(F.lit(truth).alias("compared_with"), "true_domain", "messages", "accuracy")
    )
