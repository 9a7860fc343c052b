"""Tables kept as parts: folders that are written once and never changed.

Plain Parquet has no transactions, so a part may name earlier ones that it replaces.
The names are stored before the part itself: once it is complete, readers go over to it
in one step, and a stopped write changes nothing.  What others added meanwhile is not
named and stays.  Nothing is deleted; ``replaced_parts`` lists the folders that new
readers no longer open.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster's file system."""
    fs, p = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (none if it is missing)."""
    fs, p = _jvm_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def unique_name(kind: str, run_id: str = "") -> str:
    """A folder name that no other write shares; names of one kind sort by time."""
    return f"{kind}={time.time_ns():020d}-{uuid.uuid4().hex[:8]}{run_id and '-'}{run_id}"


def written_by(spark: SparkSession, table: str, run_id: str) -> list[str]:
    """Finished folders of ``table`` that the run wrote."""
    paths = [f"{table}/{n}" for n in list_children(spark, table) if n.endswith(f"-{run_id}")]
    return [p for p in paths if committed(spark, p)]


def write_compact(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to a new folder; ids and addresses take far less room under zstd than under Spark's default."""
    df.write.mode("errorifexists").option("compression", "zstd").partitionBy(*partition_by).parquet(path)


def add_part(
    df: DataFrame, table: str, replaces: Sequence[str] = (), partition_by: Sequence[str] = (), run_id: str = ""
) -> str:
    """Write ``df`` as a new part of ``table``, in place of the parts (paths) in ``replaces``."""
    name = unique_name("part", run_id)
    if replaces:
        rows = [(name, path.rpartition("/")[2]) for path in replaces]
        df.sparkSession.createDataFrame(rows, "part string, replaced string").coalesce(1).write.parquet(f"{table}_replaced/{name}")
    write_compact(df, f"{table}/{name}", partition_by)
    return f"{table}/{name}"


def _parts(spark: SparkSession, table: str) -> tuple[list[str], list[str]]:
    """Finished parts in use, those that replaced others first, and the ones out of use."""
    names = [n for n in sorted(list_children(spark, table)) if n.startswith("part=")]
    lists: dict[str, set[str]] = {}
    notes = [f"{table}_replaced/{n}" for n in list_children(spark, f"{table}_replaced") if n in names]
    if notes:
        for row in spark.read.schema("part string, replaced string").parquet(*notes).collect():
            lists.setdefault(row["part"], set()).add(row["replaced"])
    gone: set[str] = set()
    for name in sorted(lists):
        if committed(spark, f"{table}/{name}"):
            # of two that replace the same part, the later one never came into use
            gone |= {name} if lists[name] & gone else lists[name]
    used = [n for n in names if n not in gone and committed(spark, f"{table}/{n}")]
    used.sort(key=lambda n: (n not in lists, n))
    return [f"{table}/{n}" for n in used], [f"{table}/{n}" for n in names if n in gone]


def current_parts(spark: SparkSession, table: str) -> list[str]:
    """Paths of the parts that make up ``table`` now: those that replaced others first, then by age."""
    return _parts(spark, table)[0]


def replaced_parts(spark: SparkSession, table: str) -> list[str]:
    """Paths of parts that new readers no longer open."""
    return _parts(spark, table)[1]
