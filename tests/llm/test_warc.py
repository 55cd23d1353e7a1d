"""Pages written to archives and read back. Pages are made up for the tests, and some archives are damaged on purpose."""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib

import pytest

from finpanel.llm import warc

PAGES = "page_id long, url string, html string, path string, original string"  # the last two clash with own columns
LONG = "<p>é" * 400


def pages() -> list[tuple]:
    rows = [
        (1, "http://a.example/1", LONG), (5, "http://a.example/2", LONG), (3, None, LONG), (2, "http://a.example/\r\nX: y", "short"),
        (4, "http://b.example/é", "short"), (6, "", ""), (7, "http://b.example/7", None), (8, "http://b.example/8", "\r\n\r\nWARC/1.1\r\n\r\n" * 90),
        (9, "http://c.example", "".join(chr(0x4E00 + k * k % 20_000) for k in range(300_000))), (10, "http://c.example", "x" * 3_000_000),
        (None, "http://d.example", "y" * 2000), (None, "http://d.example", LONG), (11, "http://e.example", "z" * 999), (12, "http://e.example", "z" * 999),
    ]
    return [(*r, "own", "own") for r in rows] + [(1, "http://a.example/1", LONG, "own", "own")]


@pytest.mark.parametrize("archive_bytes", [1 << 30, 500])
def test_round_trip(spark, tmp_path, monkeypatch, archive_bytes):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", archive_bytes)
    table = spark.createDataFrame(pages(), PAGES).repartition(3)
    files = warc.write_archives(table, f"file://{tmp_path}/new folder".replace(" ", "-"))
    assert files.agg({"records": "sum"}).first()[0] == len(pages())
    got = sorted((tuple(r) for r in warc.read_archives(files).drop("url").collect()), key=repr)
    want = []
    for page_id, _, html, *_ in pages():
        payload = (html or "").encode()
        original = 5 if html == LONG and page_id != 5 else None
        want.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if original else "response", original))
    assert got == sorted(want, key=repr)
    names = {r.page_id: r.url for r in warc.read_archives(files).collect()}
    assert names[1] == "http://a.example/1" and names[2] == "http://a.example/%0D%0AX:%20y" and names[3] == ""


def test_every_record_is_a_gzip_member(spark, tmp_path):
    table = spark.createDataFrame(pages(), PAGES).coalesce(1)
    warc.write_archives(table, str(tmp_path)).collect()
    members = 0
    for path in tmp_path.glob("*.warc.gz"):
        rest = path.read_bytes()
        assert gzip.decompress(rest).startswith(b"WARC/1.1\r\n")
        while rest:
            member = zlib.decompressobj(wbits=31)
            text = member.decompress(rest)
            assert text.startswith(b"WARC/1.1\r\nWARC-Type: re") and text.endswith(b"\r\n\r\n") and member.eof
            rest, members = member.unused_data, members + 1
    assert members == len(pages())


def test_empty_table(spark, tmp_path):
    files = warc.write_archives(spark.createDataFrame([], PAGES), str(tmp_path / "none"))
    assert files.count() == 0 and warc.read_archives(files).count() == 0


def test_damaged_archives_are_refused():
    whole = [warc.record(k, "http://a.example", bytes([65 + k]) * 5000, None, "2024-01-01T00:00:00Z") for k in range(3)]
    assert [r.payload_bytes for r in warc.read_records(io.BytesIO(b"".join(whole)))] == [5000] * 3
    plain = gzip.decompress(whole[1])
    damaged = {
        "doesn't have its digest": gzip.compress(plain.replace(b"BB", b"BC", 1)),
        "shorter than its Content-Length": gzip.compress(plain[:-100]),
        "longer than its Content-Length": gzip.compress(plain[:-4] + b"B\r\n\r\n"),
        "ends within a record": whole[1][:-20],
        "ends within its headers": gzip.compress(b"WARC/1.1\r\nWARC-Type: response"),
    }
    for message, member in damaged.items():
        with pytest.raises(warc.WarcError, match=message):
            list(warc.read_records(io.BytesIO(whole[0] + member)))
