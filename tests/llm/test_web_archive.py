"""Archives written by other programs; all records here are made up for the test."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import tempfile

import pytest

from eventlens.llm.web_archive import decode_record, page_archive, read_archives

HTTP = b"HTTP/1.1 200 OK\r\ncontent-length:5\r\nX-Odd\r\n\r\n"
SHA1 = hashlib.sha1(b"hello").hexdigest()


def record(kind: str, block: bytes, *fields: str) -> bytes:
    return "\r\n".join(["WARC/1.0", f"WARC-Type: {kind}", *fields, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def test_only_http_messages_have_their_headers_cut_off():
    text = b"first part\r\n\r\nsecond part"
    assert decode_record(record("conversion", text, "Content-Type: text/plain"))[5:] == (len(text), text)
    assert decode_record(record("warcinfo", b"a: b\r\n"))[1:] == ("warcinfo", None, None, None, 6, b"a: b\r\n")
    assert decode_record(record("response", HTTP + b"hello", "Content-Type: application/http; msgtype=response"))[5:] == (5, b"hello")
    assert decode_record(record("revisit", HTTP, "Content-Type: application/http"))[5:] == (5, None)


def test_header_names_in_any_case():
    content = b"WARC/1.1\r\nwarc-type:response\r\nWARC-TARGET-URI:  http://a.example/x:y \r\ncontent-length:2\r\n\r\nhi\r\n\r\n"
    assert decode_record(content) == (None, "response", None, "http://a.example/x:y", None, 2, b"hi")


@pytest.mark.parametrize("stated,digest", [
    (f"sha1:{SHA1}", SHA1), (f"SHA-1:{SHA1.upper()}", SHA1), ("sha1:" + base64.b32encode(bytes.fromhex(SHA1)).decode().lower(), SHA1), (SHA1, SHA1),
    ("md5:" + hashlib.md5(b"hello").hexdigest(), "md5:" + hashlib.md5(b"hello").hexdigest()), ("sha1:?", None), ("other:00", None), ("", None),
])
def test_digests_in_any_form(stated, digest):
    assert decode_record(record("response", b"", f"WARC-Payload-Digest: {stated}"))[4] == digest


def test_foreign_file_in_any_ranges(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="warc-"), "foreign.warc.gz")
    with open(path, "wb") as file:
        for i in range(30):
            file.write(gzip.compress(record("conversion", f"text {i}".encode() * i, f"WARC-Record-ID: <{i}>", "Content-Type: text/plain")))
    files = spark.createDataFrame([(path, os.path.getsize(path))], "path string, length bigint")
    for size in (100, 1 << 20):
        got = {r.record_id: bytes(r.payload) for r in read_archives(files, size).collect()}
        assert got == {f"<{i}>": f"text {i}".encode() * i for i in range(30)}


def test_pages_without_rows_and_with_clashing_columns(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    pages = spark.createDataFrame([(1, None, "x" * 1000, "a", 2), (2, "u", "x" * 1000, None, 3), (3, "", None, "", 4)], "page_id long, url string, html string, payload string, keeper int")
    pages.write.parquet(f"{folder}/full/pages.parquet")
    pages.limit(0).write.parquet(f"{folder}/empty/pages.parquet")
    assert page_archive(spark, f"{folder}/empty").collect() == []
    got = sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in page_archive(spark, f"{folder}/full").collect())
    assert got == [(1, 1000, "revisit", 2), (2, 1000, "response", None), (3, 0, "response", None)]
