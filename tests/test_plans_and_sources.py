"""Physical-plan properties the engine relies on at scale, and the JSON page connector."""

import contextlib
import io
import json
import os

from rows import ROOT

from tidemark.operators import landing as ld
from tidemark.plans import ingest, report, triage
from tidemark.sources.tables import read_message_page_files


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_thread_times_limit_each_thread_before_the_shuffle(spark, data_root):
    text = plan(ingest.thread_response_times(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_report_window_reaches_the_scan(spark, data_root):
    text = plan(report.folder_summary(spark, f"{data_root}/sf0.001"))
    assert "GreaterThanOrEqual(received_date" in text and "LessThanOrEqual(received_date" in text


def test_unread_filter_reaches_the_scan_and_rules_stay_in_the_jvm(spark, data_root):
    text = plan(triage.route_messages(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(folder_id," in text
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert python_node not in text


def test_bodies_cross_one_shuffle_without_broadcasts(spark, data_root):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(triage.route_messages(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffles = [node for node in text.split("\n\n") if ") Exchange" in node.split("\n")[0]]
    assert len(shuffles) > 1 and sum("_extract_content#" in node for node in shuffles) == 1


def test_watched_folders_reach_the_scan(spark, data_root):
    text = plan(ingest.read_message_pages(spark, f"{data_root}/sf0.001"))
    assert "In(folder_id" in text


def test_json_page_files_load_as_landings(spark, scratch):
    # made-up mailbox pages in the mail service's export format
    pages = {
        ("F-ROOT", 0): [
            {
                "id": "e1",
                "conversationId": "A",
                "subject": "Where is ABCU1234567?",
                "receivedDateTime": "2024-03-10T09:00:00Z",
                "isRead": False,
                "from": {"emailAddress": {"name": "Ann", "address": "ann@example.com"}},
                "body": {"contentType": "text", "content": "Please track container ABCU1234567."},
            },
            {"id": "e2", "conversationId": "A", "receivedDateTime": "2024-03-10T10:00:00+01:00",
             "from": None, "body": {"contentType": "html", "content": "<p>hi</p>"}},
        ],
        ("F-ROOT", 1): [
            {"id": "e3", "receivedDateTime": "soon", "from": {"emailAddress": {"address": "bob@example.com"}}},
            {"id": "e4", "subject": None, "receivedDateTime": "2024-03-10T11:00:00Z",
             "from": {"emailAddress": {"address": "cy@example.com"}}},
        ],
    }
    base = f"{scratch}/pages/fetched_at=2024-03-11 02%3A00%3A00"
    for (folder, page), msgs in pages.items():
        d = f"{base}/folder_id={folder}/page_no={page}"
        os.makedirs(d)
        with open(f"{d}/page.json", "w") as fh:
            json.dump({"value": msgs, "@odata.nextLink": None}, fh)
    landed = read_message_page_files(spark, f"{scratch}/pages")
    rows = {r.id: r for r in landed.collect()}
    assert set(rows) == {"e1", "e2", "e3", "e4"}
    # an absent subject is empty text, an explicit null stays NULL
    assert (rows["e2"].subject, rows["e4"].subject) == ("", None)
    assert (rows["e2"].page_no, rows["e2"].pos, rows["e2"].folder_id) == (0, 1, ROOT)
    assert rows["e1"]["from"].emailAddress.address == "ann@example.com"
    assert str(rows["e1"].fetched_at) == "2024-03-11 02:00:00"
    from pyspark.sql import Row

    folder_rows = [Row(folder="Inbox", folder_id=ROOT, folder_rank=1)]
    validated = ld.validate(ld.read_message_pages(landed, folder_rows))
    reasons = {r.id: r.reject_reason for r in validated.collect()}
    assert reasons == {"e1": None, "e2": "missing_sender", "e3": "bad_received", "e4": None}


def test_sheet_csv_keeps_ids_as_text_and_numbers_rows_in_order(spark, scratch):
    from tidemark.sources.tables import read_sheet_csv

    # a made-up sheet export: digits-only and padded IDs, a quoted multi-line note
    with open(f"{scratch}/sheet.csv", "w") as fh:
        fh.write('ID,status,notes\n00123,Delivered,\nABCU1234567 ,In transit,"two\nlines"\n,Empty id,x\n')
    sheet = read_sheet_csv(spark, f"{scratch}/sheet.csv")
    rows = [tuple(r) for r in sheet.orderBy("row_no").collect()]
    assert rows == [
        (1, "00123", "Delivered", None),
        (2, "ABCU1234567 ", "In transit", "two\nlines"),
        (3, None, "Empty id", "x"),
    ]
    assert dict(sheet.dtypes)["ID"] == "string"


def test_sheet_csv_numbering_spans_splits(spark, scratch):
    from tidemark.sources.tables import read_sheet_csv

    with open(f"{scratch}/big.csv", "w") as fh:
        fh.write("ID,status\n")
        for i in range(3000):
            fh.write(f"C{i:07d},s{i}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        sheet = read_sheet_csv(spark, f"{scratch}/big.csv", multi_line=False)
        assert sheet.rdd.getNumPartitions() > 1
        rows = sheet.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.row_no, r.ID) for r in rows) == [(i + 1, f"C{i:07d}") for i in range(3000)]
