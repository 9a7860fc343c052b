"""Resolution of configured folder names to mailbox folder ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tidemark.functions.text import normalised_name
from tidemark.schemas import FOLDER_MAP

INBOX_KEY = "inbox"


class UnknownFolderError(ValueError):
    """A configured folder name matches no folder of the mailbox."""


def resolve_folders(directory: DataFrame, watched: DataFrame) -> DataFrame:
    """Map each configured folder name to its folder id.

    Names match ``displayName`` after both lose outer white space and are
    lower-cased.  ``inbox`` is the root folder; any other name is the matching
    direct child of the root with the lowest listing position.  Output:
    ``folder`` (the name exactly as configured), ``folder_id`` (NULL when no
    folder matches) and ``folder_rank`` (the configured position).
    """
    root = directory.where(F.col("is_root")).agg(
        F.min(F.struct("position", "id"))["id"].alias("root_id")
    )
    children = directory.join(
        root.select(F.col("root_id").alias("parentFolderId")), "parentFolderId"
    )
    child_by_key = children.groupBy(normalised_name(F.col("displayName")).alias("key")).agg(
        F.min(F.struct("position", "id"))["id"].alias("child_id")
    )
    names = watched.select(
        F.col("name").alias("folder"),
        F.col("position").cast("int").alias("folder_rank"),
        normalised_name(F.col("name")).alias("key"),
    )
    root_keyed = root.select(F.lit(INBOX_KEY).alias("key"), "root_id")
    return (
        names.join(child_by_key, "key", "left")
        .join(root_keyed, "key", "left")
        .select(
            "folder",
            F.when(F.col("key") == INBOX_KEY, F.col("root_id"))
            .otherwise(F.col("child_id"))
            .alias("folder_id"),
            "folder_rank",
        )
    )


def require_resolved(resolved: DataFrame) -> list[Row]:
    """Collect the (configuration-sized) folder map; raise on any unmatched name."""
    rows = resolved.collect()
    missing = [r.folder for r in rows if r.folder_id is None]
    if missing:
        raise UnknownFolderError(f"configured folder(s) not found in the mailbox: {missing!r}")
    return sorted(rows, key=lambda r: (r.folder_rank, r.folder))


def folder_map_frame(spark, rows: list[Row]) -> DataFrame:
    """The resolved folder map as a small DataFrame (one row per configured name)."""
    return spark.createDataFrame(
        [(r.folder, r.folder_id, r.folder_rank) for r in rows], FOLDER_MAP
    )


def root_folder_id(directory: DataFrame) -> str:
    """The id of the mailbox's root folder (the Inbox)."""
    row = directory.where(F.col("is_root")).agg(F.min(F.struct("position", "id"))["id"].alias("id")).first()
    if row is None or row.id is None:
        raise UnknownFolderError("the folder directory has no root (Inbox) folder")
    return row.id
