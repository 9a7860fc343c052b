"""Session settings the operators rely on."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Interpret and render timestamps in UTC.

    Dates derived from instants (weekday, hour, the UTC date of a decision)
    are defined in UTC, so every job pins the session time zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_work_dir(spark: SparkSession) -> str:
    """A fresh folder for one run under the cluster's shared checkpoint folder.

    The location comes from ``spark.checkpoint.dir`` (set on the session or
    through ``SparkContext.setCheckpointDir``); it must be storage that every
    executor can reach.  Only a single-process session, whose executor is the
    driver itself, falls back to a temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not is_single_process(spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "before running jobs that write tables"
            )
        base = tempfile.mkdtemp(prefix="tidemark-")
    return f"{base.rstrip('/')}/tidemark-run-{uuid.uuid4().hex}"


def is_single_process(master: str) -> bool:
    """True for ``local`` and ``local[...]``, but not for ``local-cluster[...]``."""
    return re.fullmatch(r"local(\[.*\])?", master) is not None
