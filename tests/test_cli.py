import datetime as dt

import pytest

from tidemark.__main__ import available, main
from tidemark.plans import report


def test_cli_writes_the_query_result(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    main(["report.folder_summary", d, "--out", f"{scratch}/out"])
    written = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert written == sorted(tuple(r) for r in report.folder_summary(spark, d).collect())


def test_cli_passes_window_and_folders(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    main(["report.volume_by_date", d, "--start", "2025-01-20", "--end", "2025-01-31", "--folder", "Inbox", "--out", f"{scratch}/out"])
    want = report.volume_by_date(spark, d, start=dt.date(2025, 1, 20), end=dt.date(2025, 1, 31), folders=["Inbox"])
    assert sorted(spark.read.parquet(f"{scratch}/out").collect()) == sorted(want.collect())
    for wrong in (["report.top_senders", d, "--folder", "Inbox"], ["report.volume_by_date", d, "--max-messages", "3"]):
        with pytest.raises(SystemExit):
            main(wrong)


def test_cli_lists_queries_and_rejects_unknown_names():
    names = {name for name, _ in available()}
    assert {"report.folder_summary", "triage.route_messages", "ingest.resolve_folders"} <= names
    with pytest.raises(SystemExit):
        main(["report.no_such_query", "/nowhere"])
