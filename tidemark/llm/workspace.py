"""Intermediate tables of one run, written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import shared_work_dir


class Workspace:
    """A fresh shared folder; saving a table there cuts its lineage.

    The files outlive the executors that wrote them, so later stages recompute
    nothing when one is lost.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = shared_work_dir(spark)
        self._saved = 0

    def save(self, df: DataFrame, name: str, *partition_by: str) -> DataFrame:
        self._saved += 1
        path = f"{self.path}/{self._saved:03d}-{name}"
        df.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
