from pyspark.sql import functions as F
from rows import email, emails_df

from tidemark.operators import threads as th
from tidemark.operators.keys import keep_keys


def test_touched_refresh_covers_the_named_threads(spark):
    emails = emails_df(
        spark,
        [email(f"m{i}", f"T{i % 3}", f"2025-03-01T10:{i:02d}:00") for i in range(12)]
        + [email("n", None, "2025-03-01T10:00:00")],
    )
    touched = spark.createDataFrame([("T0",), ("T2",), ("T2",), (None,)], "thread_id string")
    times = th.touched_thread_times(emails, touched)
    assert sorted((r.thread_id, r.response_time_seconds) for r in times.collect()) == [("T0", 180.0), ("T2", 180.0)]


def test_keep_keys_matches_a_plain_semi_join(spark):
    df = spark.range(100).withColumn("k", (F.col("id") % 7).cast("string"))
    keys = spark.createDataFrame([("1",), ("3",), ("3",)], "k string")
    assert keep_keys(df, keys, "k").count() == 29
