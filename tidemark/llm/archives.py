"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file opens with a record that names its format version; the version decides
which fields the later header lines have.  Record bodies are cut by their declared
length, never by content.  WARC identifiers are derived from a record's place, so a
repeated conversion yields the same ones.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.workspace import Workspace

#: Fields of an ARC header line, by format version.
ARC_FIELDS = {
    b"1": ["url", "ip", "date", "mime", "length"],
    b"2": ["url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"],
}
ARC_SCHEMA = "archive string, place long, url string, ip string, date string, head binary, payload binary"
WARC_SCHEMA = (
    "record_id string, record_type string, date string, url string, refers_to string, "
    "head string, payload_bytes long, payload_digest string"
)
ROWS_AT_ONCE = 500


def _open(content: bytes) -> io.BufferedIOBase:
    stream = io.BytesIO(content)
    return gzip.open(stream) if content[:2] == b"\x1f\x8b" else stream


def _exactly(stream: io.BufferedIOBase, length: int, where: str) -> bytes:
    body = stream.read(length)
    if len(body) != length:
        raise ValueError(f"{where}: record ends after {len(body)} of {length} bytes")
    return body


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Head (with its closing blank line) and payload; a block that is no HTTP message is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, blank, payload = block.partition(b"\r\n\r\n")
    return head + blank, payload


def parse_arc(name: str, content: bytes) -> Iterator[tuple]:
    """Records after the opening one, as in ARC_SCHEMA."""
    stream, fields, place = _open(content), None, 0
    while line := stream.readline():
        if line in (b"\n", b"\r\n"):
            continue
        parts = line.rstrip(b"\r\n").rsplit(b" ", len(fields or ARC_FIELDS[b"1"]) - 1)
        if fields is None and not line.startswith(b"filedesc:"):
            raise ValueError(f"{name}: not an ARC file")
        body = _exactly(stream, int(parts[-1]), name)
        if fields is None:
            version = body.split(b" ", 1)[0]
            if version not in ARC_FIELDS:
                raise ValueError(f"{name}: unknown ARC version {version!r}")
            fields = ARC_FIELDS[version]
            continue
        record = dict(zip(fields, parts, strict=True))
        head, payload = split_http(body)
        yield name, place, *(record[f].decode("utf-8", "replace") for f in ("url", "ip", "date")), head, payload
        place += 1


def parse_warc(name: str, content: bytes) -> Iterator[tuple]:
    """Records as in WARC_SCHEMA; raises if a stored payload does not match its digest."""
    stream = _open(content)
    while line := stream.readline():
        if line == b"\r\n":
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: expected a WARC record, found {line[:40]!r}")
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.lower()] = value.strip()
        head, payload = split_http(_exactly(stream, int(fields["content-length"]), name))
        digest = fields["warc-payload-digest"].removeprefix("sha256:")
        size = len(payload)
        if fields["warc-type"] == "revisit":
            size = int(http_field(head, b"content-length") or 0)
        elif hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"{name}: payload of {fields['warc-record-id']} does not match its digest")
        yield (
            fields["warc-record-id"],
            fields["warc-type"],
            fields["warc-date"],
            fields["warc-target-uri"],
            fields.get("warc-refers-to"),
            head.decode("utf-8", "replace"),
            size,
            digest,
        )


def http_field(head: bytes, name: bytes) -> bytes | None:
    for line in head.split(b"\r\n"):
        key, colon, value = line.partition(b":")
        if colon and key.strip().lower() == name:
            return value.strip()
    return None


def _read(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    """Parsed records of all archives under ``path``; a file is read by one task and unpacked as a stream."""
    columns = [c.split()[0] for c in schema.split(", ")]

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                rows = []
                for record in parse(name, content):
                    rows.append(record)
                    if len(rows) == ROWS_AT_ONCE:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                yield pd.DataFrame(rows, columns=columns)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(records, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, parse_arc, ARC_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, parse_warc, WARC_SCHEMA)


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, order: Column | None = None, revisit_bytes: int = 100) -> None:
    """Write the records of ARC archives as compressed WARC archives, one per task.

    Of records with equal payloads of at least ``revisit_bytes``, the smallest by
    ``order`` (by default the earliest) keeps its payload; the others become revisit
    records that refer to it.  Empty payloads and missing HTTP heads are kept as such.
    """
    work = Workspace(spark)
    digest = F.sha2("payload", 256)
    name = F.md5(F.concat_ws(" ", F.regexp_extract("archive", "[^/]*$", 0), "place", "date", "url"))
    uuid = F.regexp_replace(name, "^(.{8})(.{4}).(.{3})(.{4})(.{12}).*$", "$1-$2-4$3-$4-$5")
    records = read_arc(spark, arc_path).select(
        "*",
        F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">")).alias("record_id"),
        digest.alias("digest"),
        (F.struct("date") if order is None else order).alias("order"),
    )
    # small payloads get a key of their own, so they neither match nor meet in one task
    key = F.when(F.octet_length("payload") >= revisit_bytes, F.col("digest")).otherwise(F.col("record_id"))
    records = records.withColumn("key", key)
    first = (
        records.groupBy("key")
        .agg(F.min(F.struct("order", "record_id"))["record_id"].alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .select("key", "original")
    )
    records = records.join(work.save(first, "originals"), "key", "left")
    revisit = F.coalesce(F.col("original") != F.col("record_id"), F.lit(False))

    def line(field: str, value: Column | str) -> Column:
        return F.concat(F.lit(field + ": "), F.col(value) if isinstance(value, str) else value, F.lit("\r\n"))

    size = F.octet_length("payload").cast("string")
    head = F.col("head").cast("string")
    sized = F.when(F.lower(head).contains("\r\ncontent-length:"), head).otherwise(
        F.concat(
            F.when(F.length(head) > 0, F.expr("left(cast(head as string), length(cast(head as string)) - 2)")).otherwise(F.lit("HTTP/1.1 200 OK\r\n")),
            line("Content-Length", size),
            F.lit("\r\n"),
        )
    )
    block = F.when(revisit, sized.cast("binary")).otherwise(F.concat("head", "payload"))
    when = F.date_format(F.coalesce(F.try_to_timestamp("date", F.lit("yyyyMMddHHmmss")), F.lit("1970-01-01").cast("timestamp")), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", "record_id"),
        line("WARC-Date", when),
        line("WARC-Target-URI", "url"),
        line("WARC-IP-Address", "ip"),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(
            revisit,
            F.concat(
                line("WARC-Refers-To", "original"),
                line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            ),
        ).otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
    )
    text = records.withColumn("block", block).select(F.concat(header.cast("binary"), "block").cast("string").alias("value"))
    text.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(warc_path)
