"""WARC archives in which repeated payloads are revisits of one response.

Only headers (id, address, payload digest and length) are shuffled by digest to find,
for each payload, the record that keeps it.  Revisit records are joined to that
response and name it in their own, fresh headers; they hold no payload.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewguard.llm.frames import pieces

_END = "\r\n\r\n"  # what ends a record; as the sink's line separator, it follows each of them
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a payload in upper-case base32."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    id_col: str,
    uri_col: str,
    payload_col: str,
    min_bytes: int = 0,
    id_prefix: str = "urn:page:",
    at: dt.datetime | None = None,
    records_per_file: int = 20_000,
) -> None:
    """Writes a record per row into gzip WARC files, each payload once.

    Of rows with equal payloads of at least ``min_bytes`` bytes, that with the smallest
    id is the response and the others revisit it.  A null payload is empty.  A row
    without an id never keeps a payload for others; rows that repeat the keeping id are
    all responses.  Columns other than the three named are not read.
    """
    page = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.regexp_replace(F.col(uri_col), r"[\r\n]", "").alias("uri"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumns({"digest": payload_digest(F.col("payload")), "size": F.octet_length("payload")})
    header = page.select("id", "uri", "digest", "size").where(F.col("size") >= min_bytes)
    kept = header.where("id IS NOT NULL").groupBy("digest").agg(F.min(F.struct("id", "uri")).alias("kept"))
    revisit = (
        header.join(kept, "digest")
        .where(~F.col("id").eqNullSafe(F.col("kept.id")))
        .select(F.col("id").alias("own"), F.col("digest").alias("same"), "kept")
        .distinct()
    )
    record = page.join(revisit, F.col("id").eqNullSafe(F.col("own")) & (F.col("digest") == F.col("same")), "left")

    again = F.col("kept").isNotNull()
    when = (at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("size").cast("string"),
        F.lit("\r\n\r\n"),
    )
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    name = lambda number: F.concat(F.lit(f"<{id_prefix}"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", name(F.col("id"))),
        line("WARC-Date", F.lit(when)),
        line("WARC-Target-URI", F.col("uri")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Profile", F.when(again, F.lit(_PROFILE))),
        line("WARC-Refers-To", F.when(again, name(F.col("kept.id")))),
        line("WARC-Refers-To-Target-URI", F.when(again, F.col("kept.uri"))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.octet_length(http) + F.when(again, 0).otherwise(F.col("size"))).cast("string")),
        F.lit("\r\n"),
    )
    body = F.when(again, F.lit(b"")).otherwise(F.col("payload"))
    whole = F.concat(head.cast("binary"), http.cast("binary"), body)
    (
        record.select(whole.cast("string").alias("value"))
        .write.option("lineSep", _END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


_COLUMNS = {
    "record_id": pa.string(),
    "record_type": pa.string(),
    "target_uri": pa.string(),
    "payload_digest": pa.string(),
    "payload_bytes": pa.int64(),
    "refers_to": pa.string(),
    "payload": pa.binary(),
}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of WARC files: ids, type, digest, payload length, what they revisit, payload.

    Each response's payload is checked against its digest.  A revisit's payload is null,
    as is every payload without ``payloads``.
    """

    def records(batches):
        for batch in pieces(batches, 1):
            data = gzip.GzipFile(fileobj=io.BytesIO(batch.column(0)[0].as_buffer()))
            rows, held = [], 0
            while row := _record(data, payloads):
                rows.append(row)
                held += len(row["payload"] or b"") + 1000
                if held > 1 << 24:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema(_COLUMNS))
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, pa.schema(_COLUMNS))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(
        records,
        "record_id string, record_type string, target_uri string, payload_digest string, "
        "payload_bytes long, refers_to string, payload binary",
    )


def _headers(data) -> dict[str, str]:
    found = {}
    while (line := data.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(": ")
        found[name.lower()] = value
    return found


def _record(data, payloads: bool) -> dict | None:
    if not data.readline():
        return None
    head = _headers(data)
    block = io.BytesIO(data.read(int(head["content-length"])))
    data.read(len(_END))
    block.readline()
    size = int(_headers(block)["content-length"])
    payload = block.read() if head["warc-type"] == "response" else None
    digest = head["warc-payload-digest"].removeprefix("sha1:")
    if payload is not None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {head['warc-record-id']} does not match its digest")
    return {
        "record_id": head["warc-record-id"].strip("<>"),
        "record_type": head["warc-type"],
        "target_uri": head.get("warc-target-uri"),
        "payload_digest": digest,
        "payload_bytes": size,
        "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
        "payload": payload if payloads else None,
    }
