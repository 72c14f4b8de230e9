"""Web archives (WARC): write pages as transactions, read archives back and put the transactions together.

A capture is spread over several records: the response (or a revisit, which stands for a payload that another
capture already has), the request and metadata. They name each other by record ids. Reading cuts the archives
into records and joins them through these ids into one nested row for each capture.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solarframe.llm.stage import broadcast_up_to, stored

BREAK = "\r\n"
#: Ends the headers of a record and, once more, the record.
GAP = b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = pa.schema(
    [
        ("record_id", pa.string()),
        ("type", pa.string()),
        ("concurrent_to", pa.string()),
        ("refers_to", pa.string()),
        ("target_uri", pa.string()),
        ("date", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
        ("content", pa.string()),
    ]
)


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest in upper-case base 32: five hexadecimal digits make four of these."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record(kind: str, date: str, headers: dict[str, Column], content: Column) -> Column:
    """The bytes of one record as a string, without the gap that ends it. Null headers are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(content).cast("string"))
    return F.concat(
        F.concat_ws(BREAK, F.lit(f"WARC/1.1{BREAK}WARC-Type: {kind}{BREAK}WARC-Date: {date}"), *lines, length),
        F.lit(2 * BREAK),
        content,
    )


def write_archive(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_revisited: int = 0,
    issuer: str = "localhost,2024",
    captured_at: datetime | None = None,
) -> None:
    """Write ``pages`` as gzipped archives into the new folder ``path``: a request, a response and metadata each.

    Of pages with equal payloads of at least ``least_revisited`` bytes, the one with the largest id is a
    response and the others are revisits that refer to it; if rows share that id, all of them are responses.
    A null id is smaller than any other. A null payload is empty. Blanks and control characters in a URL are
    left out, and a null one is empty; the metadata hold all columns but the payload as JSON, as they were.
    Record ids are tag URIs of ``issuer`` that start with the page's id, see :func:`page_of`.
    """
    date = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    row = F.col("row")
    rows = pages.select(F.struct("*").alias("row")).select(
        row[id_col].alias("id"),
        F.regexp_replace(F.coalesce(row[url_col], F.lit("")), r"[\x00-\x20\x7F]", "").alias("url"),
        F.coalesce(row[payload_col].cast("binary"), F.lit(b"")).alias("payload"),
        F.to_json(row.dropFields(payload_col)).alias("metadata"),
    )
    rows = rows.withColumn("size", F.octet_length("payload")).withColumn("digest", base32_sha1(F.col("payload")))
    repeated = stored(
        rows.where(F.col("size") >= least_revisited)
        .groupBy(F.col("digest").alias("same"))
        .agg(F.max("id").alias("original"), F.count("*").alias("n"))
        .where("n > 1 and original is not null")
        .drop("n"),
        "repeated_payloads",
    )
    rows = rows.join(
        broadcast_up_to(repeated, 1_000_000),
        (F.col("digest") == F.col("same")) & (F.col("size") >= least_revisited) & ~F.col("id").eqNullSafe(F.col("original")),
        "left",
    )

    name = lambda page, kind: F.concat(
        F.lit(f"<tag:{issuer}:"), F.coalesce(page.cast("string"), F.lit("")), F.lit("/"), "digest", F.lit(f"/{kind}>")
    )
    capture, uri = name(F.col("id"), "capture"), F.col("url")
    digest = F.concat(F.lit("sha1:"), "digest")
    reply = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
        F.col("size").cast("string"),
        F.lit(2 * BREAK),
    )
    kind = F.lit("application/http; msgtype=response")
    response = {"WARC-Record-ID": capture, "WARC-Target-URI": uri, "WARC-Payload-Digest": digest, "Content-Type": kind}
    revisit = response | {"WARC-Profile": F.lit(SAME_PAYLOAD), "WARC-Refers-To": name(F.col("original"), "capture")}
    asked = F.concat(
        F.lit("GET "), uri, F.lit(f" HTTP/1.1{BREAK}Host: "), F.regexp_extract(uri, "^[^:/]+://([^/?#]*)", 1), F.lit(2 * BREAK)
    )
    about = lambda what, content_type: {
        "WARC-Record-ID": name(F.col("id"), what),
        "WARC-Target-URI": uri,
        "WARC-Concurrent-To": capture,
        "Content-Type": F.lit(content_type),
    }
    records = F.array(
        record("request", date, about("request", "application/http; msgtype=request"), asked),
        F.when(F.col("same").isNotNull(), record("revisit", date, revisit, reply)).otherwise(
            record("response", date, response, F.concat(reply, F.col("payload").cast("string")))
        ),
        record("metadata", date, about("metadata", "application/json"), F.col("metadata")),
    )
    lines = rows.select(F.explode(records).alias("value"))
    lines.write.option("compression", "gzip").option("lineSep", GAP.decode()).text(path)


def headers_in(data: bytes) -> dict[str, str]:
    """Header fields by lower-case name, without the first line."""
    fields = (line.partition(":") for line in data.decode("utf-8", "replace").split(BREAK)[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def records_in(chunks: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Cut a stream of archives into records: headers and content."""
    data = bytearray()
    for chunk in chunks:
        data += chunk
        at = 0
        while (end := data.find(GAP, at)) >= 0:
            if not data.startswith(b"WARC/", at):
                raise ValueError("not the start of a record; archives have to be whole and compressed with gzip")
            headers = headers_in(data[at:end])
            stop = end + len(GAP) + int(headers["content-length"])
            if len(data) < stop + len(GAP):
                break
            yield headers, bytes(data[end + len(GAP) : stop])
            at = stop + len(GAP)
        del data[:at]
    if data:
        raise ValueError("an archive ends within a record")


def describe(headers: dict[str, str], content: bytes, payloads: bool) -> dict:
    """A record's row, see :data:`RECORD`."""
    found = {name: headers.get(f"warc-{name.replace('_', '-')}") for name in ("type", "concurrent_to", "refers_to", "target_uri", "date")}
    found |= {"record_id": headers.get("warc-record-id")}
    if found["type"] not in ("response", "revisit"):
        return found | {"content": content.decode("utf-8", "replace")}
    http, _, payload = content.partition(GAP)
    if found["type"] == "response":
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return found | {"payload_digest": digest, "payload_bytes": len(payload), "payload": payload if payloads else None}
    size = headers_in(http).get("content-length", "")
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    return found | {"payload_digest": digest, "payload_bytes": int(size) if size.isdecimal() else None}


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives under ``path``, which have to be compressed with gzip, by record or whole.

    Spark streams each archive to one task line by line, so a record of any length may hold anything.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        lines = (b"\n".join(batch["value"].to_pylist()) + b"\n" for batch in batches if batch.num_rows)
        for headers, content in records_in(lines):
            rows.append(describe(headers, content, payloads))
            size += len(content)
            if len(rows) == 5000 or size > 1 << 24:
                yield pa.RecordBatch.from_pylist(rows, RECORD)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD)

    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(
        parse,
        "record_id string, type string, concurrent_to string, refers_to string, target_uri string, date string, "
        "payload_digest string, payload_bytes long, payload binary, content string",
    )


def read_captures(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row for each response and revisit: ``record_id``, ``target_uri``, ``date``, the struct ``response``
    (``type``, ``refers_to``, ``payload_digest``, ``payload_bytes``, ``payload``), ``request`` and ``metadata``.

    A request or metadata belong to a capture if either record names the other as concurrent; of several, the
    first in alphabetical order counts, and a capture without any has null there. Digest and size are those of
    the full payload, for revisits by their headers. Without ``payloads``, the payloads themselves are null.
    """
    records = stored(read_records(spark, path, payloads), "archive_records")
    is_capture = F.col("type").isin("response", "revisit")
    names = F.explode(F.array_distinct(F.array_compact(F.array("record_id", "concurrent_to")))).alias("name")
    captures = records.where(is_capture)
    others = records.where(F.col("type").isin("request", "metadata")).select("type", "content", names)
    content_of = lambda kind: F.min(F.when(F.col("type") == kind, F.col("content"))).alias(kind)
    companions = (
        captures.select("record_id", names)
        .distinct()
        .join(others, "name")
        .groupBy("record_id")
        .agg(content_of("request"), content_of("metadata"))
    )
    response = F.struct("type", "refers_to", "payload_digest", "payload_bytes", "payload").alias("response")
    return captures.join(companions, "record_id", "left").select(
        "record_id", "target_uri", "date", response, "request", "metadata"
    )


def page_of(record_id: Column) -> Column:
    """The id of the page in a record id that :func:`write_archive` gave; null for others."""
    return F.regexp_extract(record_id, "^<tag:[^:]*:(-?[0-9]+)/", 1).try_cast("long")
