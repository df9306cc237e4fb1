"""Write web pages as WARC files and read such files in parallel.

Each record is a gzip member of its own, so a file can be read from any
member on.  Readers share a file by byte ranges: a task looks for the gzip magic
number from the start of its range, decodes what follows to see whether a
WARC header comes out, and then reads every record that starts inside its
range, beyond the range's end if need be.

Pages with the same payload are stored once; the others become revisit records
that name it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.tables import read_corpus, written
from eventlens.session import scratch_dir

MAGIC = b"\x1f\x8b\x08"
BLOCK = 1 << 18
RECORDS = "record_id string, record_type string, refers_to string, uri string, payload_digest string, payload_bytes bigint, payload binary"


def _header(fields: list[tuple[str, str | None]], first: str) -> bytes:
    lines = [first, *(f"{name}: {value.translate({13: '%0D', 10: '%0A'})}" for name, value in fields if value is not None)]
    return "\r\n".join([*lines, "", ""]).encode()


def encode_record(page_id: int | None, url: str | None, payload: bytes, keeper: int | None, date: str) -> bytes:
    """One gzip member; with a ``keeper``, a revisit record that refers to that page's response."""
    revisit = keeper is not None and keeper != page_id
    http = _header([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(payload)))], "HTTP/1.1 200 OK")
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()),
        ("WARC-Refers-To", f"<urn:page:{keeper}>" if revisit else None),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(_header(fields, "WARC/1.1") + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 1000, captured: dt.datetime | None = None) -> DataFrame:
    """Write ``page_id, url, html`` as WARC files below a folder that all executors share.

    Returns ``path`` and ``length`` of the files.  Equal payloads of at least
    ``least_revisit_bytes`` are stored with their largest ``page_id``.  A null
    ``html`` is an empty payload.  Files that a lost or repeated task has left are
    not among those returned.
    """
    date = (captured or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("payload"), F.sha1(html).alias("digest"))
    keepers = (
        rows.filter(F.octet_length("payload") >= least_revisit_bytes)
        .groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n"))
        .filter("n > 1").drop("n")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, path, length = None, f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        for batch in batches:
            for page_id, url, payload, keeper in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "keeper"))):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                length += out.write(record := encode_record(page_id, url, payload, keeper, date)) or len(record)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path.removeprefix(root)]), pa.array([store.get_file_info(path).size])], ["path", "length"])

    files = rows.join(keepers, "digest", "left").select("page_id", "url", "payload", "keeper").mapInArrow(write, "path string, length bigint")
    return written(files.select(F.concat(F.lit(folder), "path").alias("path"), "length"), "archive-files")


class _Member:
    """Reads gzip members of an open file one after the other."""

    def __init__(self, file, size: int) -> None:
        self.file, self.size = file, size

    def decode(self, at: int, enough: int | None = None) -> tuple[bytes, int]:
        """Content of the member at an offset and where it ends; or its first bytes only."""
        unpacker, parts, total, position = zlib.decompressobj(31), [], 0, at
        while not unpacker.eof and position < self.size:
            block = self.file.read_at(min(BLOCK, self.size - position), position)
            position += len(block)
            parts.append(unpacker.decompress(block, enough or 0))
            total += len(parts[-1])
            if enough and total:
                return b"".join(parts), position
        if not unpacker.eof:
            raise EOFError(f"the member at byte {at} breaks off")
        return b"".join(parts), position - len(unpacker.unused_data)

    def starts_record(self, at: int) -> bool:
        try:
            return self.decode(at, 16)[0].startswith(b"WARC/1.")
        except (zlib.error, EOFError):
            return False

    def next_record(self, at: int, end: int) -> int | None:
        """Offset of the first record that starts in ``at:end``."""
        while at < end:
            block = self.file.read_at(min(BLOCK, self.size - at, end + len(MAGIC) - 1 - at), at)
            found = block.find(MAGIC)
            while found >= 0:
                if self.starts_record(at + found):
                    return at + found
                found = block.find(MAGIC, found + 1)
            at += max(1, len(block) - len(MAGIC) + 1)
        return None


def _hex_digest(stated: str | None) -> str | None:
    """A stated digest (``sha1:...``) in bare lower-case hex, whether it is written in hex or in base 32.

    Digests of other kinds than SHA-1 keep their kind in front; one that can't be read is null.
    """
    kind, _, text = (stated or "").strip().rpartition(":")
    kind = kind.lower().replace("-", "") or "sha1"
    try:
        size = hashlib.new(kind).digest_size
        value = bytes.fromhex(text) if len(text) == 2 * size else base64.b32decode(text.upper() + "=" * (-len(text) % 8))
    except ValueError:
        return None
    if len(value) != size:
        return None
    return value.hex() if kind == "sha1" else f"{kind}:{value.hex()}"


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line is not one."""
    lines = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in lines if colon}


def decode_record(content: bytes) -> tuple:
    """A row of ``RECORDS`` from the content of a member.

    HTTP headers are cut off only where the record is an HTTP message; any
    other block (extracted text, metadata) is the payload as it stands.
    """
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[: int(fields["content-length"])]
    kind = fields.get("warc-type", "").lower()
    http, payload = {}, block
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = block.partition(b"\r\n\r\n")
        http = _fields(http_head)
    stated = http.get("content-length", "")
    return (
        fields.get("warc-record-id"), kind, fields.get("warc-refers-to"), fields.get("warc-target-uri"),
        _hex_digest(fields.get("warc-payload-digest")),
        int(stated) if kind == "revisit" and stated.isdecimal() else len(payload),
        None if kind == "revisit" else payload,
    )


def read_archives(files: DataFrame, range_bytes: int = 32 << 20) -> DataFrame:
    """All records of gzip-compressed WARC files given by ``path`` and ``length``, read in byte ranges.

    A revisit record has no payload; its length is the one the server had stated.
    """
    ranges = files.select("path", "length", F.explode(F.sequence(F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes))).alias("begin"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        names = ["record_id", "record_type", "refers_to", "uri", "payload_digest", "payload_bytes", "payload"]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for part in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(part["path"])
                end = min(part["begin"] + range_bytes, part["length"])
                with store.open_input_file(path) as file:
                    members, rows, held = _Member(file, part["length"]), [], 0
                    at = members.next_record(part["begin"], end)
                    while at is not None and at < end:
                        content, after = members.decode(at)
                        rows.append(decode_record(content))
                        held += len(content)
                        if held > 4 << 20:
                            yield batch_of(rows)
                            rows, held = [], 0
                        at = after if after >= end or members.starts_record(after) else members.next_record(after, end)
                    if rows:
                        yield batch_of(rows)

    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, RECORDS)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written as WARC files and read back: each page's record and payload digest."""
    files = write_archives(read_corpus(spark, data_dir, "pages"), scratch_dir(spark, "archives"))
    number = lambda column: F.regexp_extract(column, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    response = F.col("record_type") == "response"
    return read_archives(files, 4 << 20).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        F.when(response, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )
