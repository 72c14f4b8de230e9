"""Archives written and read back. All pages and records are made up for the test."""

import gzip

import pytest
from pyspark.sql import functions as F

from solarframe.llm.web_archive import page_of, read_captures, read_records, write_archive
from solarframe.sources.storage import scratch_path

GAP = "\r\n\r\n"
PAGES = [
    (1, "http://a.example/x y\n", f"{GAP}WARC/1.1{GAP}{GAP}\r\n"),
    (2, None, None),
    (3, "http://a.example/", ""),
    (None, "http://a.example/", ""),
    (4, "http://b.example/?q", "same\r\n"),
    (5, "http://b.example/", "same\r\n"),
    (5, "http://b.example/", "same\r\n"),
    (6, "http://c.example/", "é\n" * 200_000),
]


def captures(spark, pages, **options):
    path = scratch_path(spark, "test_archive")
    write_archive(pages, path, **options)
    return read_captures(spark, path).withColumn("page", page_of(F.col("record_id"))).collect()


def test_pages_come_back(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "7 AS digest", "'é' AS row")
    found = captures(spark, pages)
    assert len(found) == len(PAGES)
    assert all(r.request.startswith("GET ") and '"digest":7' in r.metadata for r in found)
    kinds = sorted((r.page or 0, r.response.type) for r in found)
    assert kinds == [(0, "revisit"), (1, "response"), (2, "revisit"), (3, "response"), (4, "revisit"), (5, "response"), (5, "response"), (6, "response")]
    texts = {i: (html or "").encode() for i, _, html in PAGES}
    assert all(bytes(r.response.payload) == texts[r.page] for r in found if r.response.type == "response")
    assert all(r.response.payload_bytes == len(texts[r.page]) for r in found)
    assert {r.page: r.target_uri for r in found}[1] == "http://a.example/xy"


def test_small_payloads_are_not_revisited(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    assert {r.response.type for r in captures(spark, pages, least_revisited=7)} == {"response"}


def test_any_bytes(spark):
    data = bytes(range(256)) * 300
    pages = spark.createDataFrame([(1, "u", bytearray(data))], "page_id long, url string, html binary")
    assert bytes(captures(spark, pages)[0].response.payload) == data


def test_no_pages(spark):
    assert captures(spark, spark.createDataFrame([], "page_id long, url string, html string")) == []


def written(tmp_path, records):
    with gzip.open(tmp_path / "crawl.warc.gz", "wb") as out:
        for headers, content in records:
            lines = "".join(f"\r\n{name}: {value}" for name, value in headers.items())
            out.write(f"WARC/1.0{lines}\r\nContent-Length: {len(content)}{GAP}{content}{GAP}".encode())
    return str(tmp_path)


def test_response_names_its_request(spark, tmp_path):
    records = [
        ({"WARC-Type": "warcinfo", "WARC-Record-ID": "<i>"}, "software: none"),
        ({"WARC-Type": "request", "WARC-Record-ID": "<q>"}, f"GET / HTTP/1.1{GAP}"),
        ({"WARC-Type": "response", "WARC-Record-ID": "<r>", "WARC-Concurrent-To": "<q>"}, f"HTTP/1.1 200 OK{GAP}text"),
        ({"WARC-Type": "metadata", "WARC-Record-ID": "<m>", "WARC-Concurrent-To": "<r>"}, "fetchTimeMs: 5"),
        ({"WARC-Type": "response", "WARC-Record-ID": "<s>"}, f"HTTP/1.1 200 OK{GAP}"),
    ]
    found = {r.record_id: r for r in read_captures(spark, written(tmp_path, records)).collect()}
    assert found.keys() == {"<r>", "<s>"}
    assert found["<r>"].request.startswith("GET") and found["<r>"].metadata == "fetchTimeMs: 5"
    assert found["<s>"].request is None and found["<s>"].response.payload_bytes == 0


def test_cut_archive_is_an_error(spark, tmp_path):
    with gzip.open(tmp_path / "cut.warc.gz", "wb") as out:
        out.write(f"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 99{GAP}short".encode())
    with pytest.raises(Exception, match="ends within a record"):
        read_records(spark, str(tmp_path)).collect()
