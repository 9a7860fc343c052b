import datetime as dt

import pytest
from pyspark.sql import functions as F
from rows import ROOT, SUPPORT, directory_df, watched_df

from tidemark.functions.received import received_date, received_instant, received_time
from tidemark.operators.folders import UnknownFolderError, require_resolved, resolve_folders


def parse(spark, text):
    row = (
        spark.createDataFrame([(text,)], "t string")
        .select(
            received_instant(F.col("t")).alias("i"),
            received_date(F.col("t")).alias("d"),
            received_time(F.col("t")).alias("c"),
        )
        .first()
    )
    return row.i, row.d, row.c


def test_offset_text_keeps_its_own_date_and_converts_the_instant(spark):
    i, d, c = parse(spark, "2024-03-01T23:30:00-05:00")
    assert d == dt.date(2024, 3, 1)
    assert c == "23:30:00"
    assert i == dt.datetime(2024, 3, 2, 4, 30)


def test_long_fraction_is_cut_to_microseconds(spark):
    i, _, _ = parse(spark, "2025-01-06T10:00:00.1234567Z")
    assert i == dt.datetime(2025, 1, 6, 10, 0, 0, 123456)


def test_short_fraction_and_positive_offset(spark):
    i, _, c = parse(spark, "2025-01-06T10:00:00.5+01:30")
    assert i == dt.datetime(2025, 1, 6, 8, 30, 0, 500000)
    assert c == "10:00:00"


@pytest.mark.parametrize("text", ["soon", "31/03/2025 10:00", "", None, "2025-02-30T10:00:00Z", "2025-01-06T10:00:00"])
def test_unparseable_text_gives_null(spark, text):
    assert parse(spark, text) == (None, None, None)


def test_watched_names_resolve_by_trimmed_lower_case(spark):
    resolved = resolve_folders(directory_df(spark), watched_df(spark, [" INBOX\t", " support ", "billing"]))
    rows = {r.folder: (r.folder_id, r.folder_rank) for r in require_resolved(resolved)}
    assert rows == {" INBOX\t": (ROOT, 1), " support ": (SUPPORT, 2), "billing": ("F-BILL", 3)}


def test_grandchildren_and_other_trees_are_never_chosen(spark):
    with pytest.raises(UnknownFolderError, match="Claims"):
        require_resolved(resolve_folders(directory_df(spark), watched_df(spark, ["Inbox", "Claims"])))
    with pytest.raises(UnknownFolderError, match="Sent Items"):
        require_resolved(resolve_folders(directory_df(spark), watched_df(spark, ["Sent Items"])))
