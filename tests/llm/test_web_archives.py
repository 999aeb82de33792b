"""Archives written and read back, whole and damaged."""

import glob
import hashlib
import os
import struct

import pytest
import zstandard

from fleetcycles.llm import web_archives
from fleetcycles.llm.web_archives import DICTIONARY_FRAME, archived_pages, read_archives, record, write_archives

LONG = "<p>the same page, long enough to be shared between records</p>" * 3
SCHEMA = "page_id long, url string, html string, digest string, first int, refers_to string"


def pages(spark, rows):
    return spark.createDataFrame([(i, url, html, "d", 1, "r") for i, url, html in rows], SCHEMA)


def rows():
    varied = [(i, f"http://a.example/{i}", f"<h1>Page {i}</h1>" + "".join(f"<p>{hashlib.md5(f'{i} {k}'.encode()).hexdigest()}</p>"
                                                                         for k in range(i % 50))) for i in range(100, 400)]
    return varied + [(7, "http://b.example/", LONG), (3, None, LONG), (9, "odd\r\nWARC-Type: x", LONG), (1, "u", None), (2, "u", ""),
                     (4, "u", "short"), (5, "u", "short"), (6, "é", "é\r\n\r\nWARC/1.1\r\n\x00" * 40_000)]


def expected(rows):
    payloads = [(i, (html or "").encode()) for i, _, html in rows]
    first = {}
    for i, p in payloads:
        if len(p) >= 100:
            first[p] = min(i, first.get(p, i))
    return sorted((i, len(p), hashlib.sha256(p).hexdigest(), "response" if first.get(p, i) == i else "revisit",
                   None if first.get(p, i) == i else first[p]) for i, p in payloads)


def test_round_trip(spark, scratch):
    table = pages(spark, rows())
    table.write.parquet(f"{scratch}/pages.parquet")
    got = sorted(tuple(r) for r in archived_pages(spark, scratch).collect())
    assert got == expected(rows())
    assert [g[0] for g in got if g[3] == "revisit"] == [7, 9]


def test_payloads_come_back_exactly_from_several_archives(spark, scratch, monkeypatch):
    monkeypatch.setattr(web_archives, "ARCHIVE_BYTES", 2_000)
    count = write_archives(pages(spark, rows()).coalesce(1), f"{scratch}/out")
    assert count > 3
    got = read_archives(spark, f"{scratch}/out").collect()
    assert {r["problem"] for r in got} == {None}
    stored = {r["record_id"]: r["payload"] for r in got if r["record_type"] == "response"}
    assert stored == {f"<urn:page:{i}>": (html or "").encode() for i, _, html in rows() if i not in (7, 9)}
    assert {r["target_uri"] for r in got if r["record_id"] == "<urn:page:9>"} == {"odd%0D%0AWARC-Type: x"}


def test_repeated_and_missing_ids(spark, scratch):
    write_archives(pages(spark, [(None, "u", LONG), (4, "u", LONG), (4, "u", LONG), (None, "u", "x" * 200)]), f"{scratch}/out")
    got = sorted((r["record_id"], r["record_type"], r["refers_to"]) for r in read_archives(spark, f"{scratch}/out").collect())
    assert got == [("<urn:page:4>", "response", None), ("<urn:page:4>", "response", None),
                   ("<urn:page:>", "response", None), ("<urn:page:>", "revisit", "<urn:page:4>")]


def test_no_pages(spark, scratch):
    pages(spark, []).write.parquet(f"{scratch}/pages.parquet")
    assert archived_pages(spark, scratch).collect() == []


@pytest.mark.parametrize("compressed", [True, False])
def test_dictionary_frame_and_damaged_records(spark, scratch, compressed):
    """The archive is made up for the test, with records that do not keep what their headers say."""
    samples = [f"WARC/1.1 record {i} of the test with common words {i * i}".encode() * 3 for i in range(2000)]
    dictionary = zstandard.train_dictionary(4096, samples)
    raw = dictionary.as_bytes()
    stored = zstandard.ZstdCompressor().compress(raw) if compressed else raw
    head = {"WARC-Type": "resource", "WARC-Record-ID": "<urn:x:1>", "WARC-Date": "2026-03-02T00:00:00Z"}
    good = record(head, b"payload")
    broken = [good.replace(b"Length: 7", b"Length: 9"), good.replace(b"WARC/1.1", b"HTTP/1.1"),
              record({"WARC-Type": "resource"}, b""), record(head | {"WARC-Payload-Digest": "sha256:00"}, b"payload")]
    pack = zstandard.ZstdCompressor(dict_data=dictionary).compress
    frames = [pack(r) for r in [good, *broken]]
    damaged = bytearray(pack(record(head, os.urandom(300))))
    damaged[4] ^= 0xFF
    with open(f"{scratch}/one.warc.zst", "wb") as out:
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(stored)) + stored)
        out.write(b"".join([*frames, bytes(damaged), pack(good), pack(good)[:-5]]))
    got = read_archives(spark, f"{glob.escape(scratch)}/one.warc.zst").orderBy("position").collect()
    assert [r["problem"] for r in got] == [
        None, "record is not as long as its header says", "no WARC header",
        "missing header: warc-record-id, warc-date", "payload does not match its digest",
        "frame cannot be decompressed", None, "frame cannot be decompressed"]
    assert [bytes(r["payload"]) for r in got if r["problem"] is None] == [b"payload"] * 2
