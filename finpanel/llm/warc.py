"""Web pages written to WARC archives, and archives read back record by record.

Every record is a gzip member of its own. Pages of equal content are kept once; the others become
revisit records that name it. The reader goes through a file from front to back: it decompresses a
member piece by piece, takes as many bytes as the record's Content-Length tells, and compares the
payload's digest with the stated one. Neither side holds more than a page.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpanel.sources.store import new_run_dir, stored

LEAST_REVISIT_BYTES = 1000  # smaller payloads are stored again each time
ARCHIVE_BYTES = 1 << 30  # an archive is closed when it is larger
CHUNK = 1 << 18
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"


class WarcError(ValueError):
    """An archive that doesn't hold what its records state."""


# ---------------------------------------------------------------- writing

def digest_text(payload_sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(payload_sha1).decode()


def record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """The gzip member of one page; with `original` it is a revisit of that page, without the payload.

    Pages without an id get a random record id. Bytes that a header can't hold are escaped in the address.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_URN}{page_id}>" if page_id is not None else f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": digest_text(hashlib.sha1(payload).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if original is not None:
        headers |= {"WARC-Refers-To": f"<{PAGE_URN}{original}>", "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def with_originals(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """`pages` (page_id, url, html) with `original`: the largest page_id of equal html, where that is another page."""
    # SHA-1 alone can be forged; a second hash and the length tell such pages apart.
    content = {"sha1": F.sha1(F.col("html").cast("binary")), "hash": F.xxhash64("html"), "size": F.octet_length("html")}
    known = pages.withColumns(content)
    repeated = known.where(F.col("size") >= least_bytes).groupBy(*content).agg(
        F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    other = F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original"))
    return known.join(repeated, list(content), "left").select("page_id", "url", "html", other.alias("original"))


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write all pages to archives in `folder`, which every executor reaches; returns their `path` and `records`.

    A null html is an empty payload. Page ids are whole numbers. Repeated rows give repeated records. A
    task that runs again writes new files; only files of the returned table count, which is computed once.
    """
    rows = pages.select(F.col(f"`{page_id}`").cast("long").alias("page_id"), F.col(f"`{url}`").cast("string").alias("url"),
                        F.coalesce(F.col(f"`{html}`").cast("string"), F.lit("")).alias("html"))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(folder)
        filesystem.create_dir(root, recursive=True)
        rows = (row for batch in batches for row in zip(*(batch[c] for c in ("page_id", "url", "html", "original"))))
        row = next(rows, None)
        while row is not None:
            name, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
            with filesystem.open_output_stream(f"{root}/{name}", compression=None) as out:
                while row is not None and size < ARCHIVE_BYTES:
                    number, address, text, original = row
                    member = record(number.as_py(), address.as_py(), text.as_buffer().to_pybytes(), original.as_py(), date)
                    out.write(member)
                    size, count, row = size + len(member), count + 1, next(rows, None)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

    return stored(with_originals(rows).mapInArrow(write, "path string, records long"), "warc-files")


# ---------------------------------------------------------------- reading

@dataclass
class Record:
    """What one record states, and what its payload turned out to be."""

    headers: dict[str, str]
    http: dict[str, str] = field(default_factory=dict)
    payload_bytes: int = 0
    payload_sha1: bytes = b""


class _Member:
    """The decompressed bytes of one gzip member, a piece at a time."""

    def __init__(self, source: BinaryIO, waiting: bytes) -> None:
        self._source, self._packed, self._zip = source, waiting, zlib.decompressobj(wbits=31)
        self._ready, self._full = b"", False

    def _more(self) -> bool:
        """Decompress a piece; False at the end of the member."""
        if self._zip.eof:
            return False
        if not self._packed and not self._full:
            self._packed = self._source.read(CHUNK)
            if not self._packed:
                raise WarcError("the archive ends within a record")
        piece = self._zip.decompress(self._packed, CHUNK)
        self._ready += piece
        self._full = len(piece) == CHUNK  # then more may be ready without further input
        self._packed = self._zip.unused_data if self._zip.eof else self._zip.unconsumed_tail
        return True

    def lines(self) -> list[str]:
        """The lines up to an empty one."""
        while (end := self._ready.find(b"\r\n\r\n")) < 0:
            if not self._more():
                raise WarcError("a record ends within its headers")
        head, self._ready = self._ready[:end], self._ready[end + 4 :]
        return head.decode().split("\r\n")

    def take(self, size: int) -> Iterator[bytes]:
        """The next `size` bytes, in pieces."""
        while size:
            if not self._ready and not self._more():
                raise WarcError("a record is shorter than its Content-Length")
            piece, self._ready = self._ready[:size], self._ready[size:]
            size -= len(piece)
            yield piece

    def rest(self) -> tuple[bytes, bytes]:
        """What is left of the member, and the packed bytes read beyond it."""
        while self._more():
            pass
        return self._ready, self._packed


def _fields(lines: list[str]) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_records(source: BinaryIO) -> Iterator[Record]:
    """All records of an archive, in order. Raises WarcError where framing or a digest doesn't fit."""
    waiting = source.read(CHUNK)
    while waiting:
        member = _Member(source, waiting)
        version, *lines = member.lines()
        found = Record(_fields(lines))
        if not version.startswith("WARC/"):
            raise WarcError("not a WARC record")
        size, digest = int(found.headers["content-length"]), hashlib.sha1()
        if found.headers["content-type"].startswith("application/http"):
            status = member.lines()
            found.http = _fields(status[1:])
            size -= len("\r\n".join(status).encode()) + 4
        for piece in member.take(size):
            digest.update(piece)
            found.payload_bytes += len(piece)
        found.payload_sha1 = digest.digest()
        end, waiting = member.rest()
        if end != b"\r\n\r\n":
            raise WarcError("a record is longer than its Content-Length")
        stated = found.headers.get("warc-payload-digest")
        if found.headers["warc-type"] == "response" and stated not in (None, digest_text(found.payload_sha1)):
            raise WarcError(f"the payload of {found.headers['warc-record-id']} doesn't have its digest")
        yield found
        waiting = waiting or source.read(CHUNK)


def _page(urn: str | None) -> int | None:
    """The page id in a record id, if there is one."""
    name = (urn or "").strip("<>")
    return int(name.removeprefix(PAGE_URN)) if name.startswith(PAGE_URN) else None


def read_archives(files: DataFrame) -> DataFrame:
    """One row per record of the archives whose `path` is given.

    `page_id`, `url`, `payload_bytes` and `payload_digest` (hexadecimal SHA-1) of the full payload,
    `record_type` and `refers_to`, the page that a revisit names. A task reads one archive at a time.
    """
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def row(found: Record) -> tuple:
        stated, http_size = found.headers.get("warc-payload-digest", ""), found.http.get("content-length")
        revisit = found.headers["warc-type"] == "revisit"
        digest = base64.b32decode(stated.removeprefix("sha1:")) if revisit else found.payload_sha1
        size = int(http_size) if revisit and http_size else found.payload_bytes
        return (_page(found.headers["warc-record-id"]), found.headers.get("warc-target-uri"), size, digest.hex(),
                found.headers["warc-type"], _page(found.headers.get("warc-refers-to")))

    schema = pa.schema(list(zip(names, [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()])))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            filesystem, place = FileSystem.from_uri(path)
            with filesystem.open_input_stream(place, compression=None) as source:
                rows: list[tuple] = []
                for found in read_records(source):
                    rows.append(row(found))
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    fields = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return files.select("path").repartition(max(files.count(), 1)).mapInArrow(read, fields)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of the folder, written to archives and read back from them."""
    files = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), new_run_dir(spark, "warc"))
    return read_archives(files).drop("url")
