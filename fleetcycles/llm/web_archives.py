"""Web archives (WARC 1.1) compressed with Zstandard and a shared dictionary.

An archive starts with a skippable frame that holds the dictionary; one frame
per record follows, so a damaged record costs no other one.  Payloads that came
before are not stored again: a revisit record names the record that has them.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import run_folder
from .words import pieces

SUFFIX = ".warc.zst"
#: First four bytes of the frame that holds the dictionary, and of a compressed frame.
DICTIONARY_FRAME, ZSTD_FRAME = 0x184D2A5D, b"\x28\xb5\x2f\xfd"
#: Payloads of fewer bytes are always stored.
LEAST_SHARED = 100
#: The dictionary is trained on so many pages at most, on so many characters of each; it only affects the archives' size.
SAMPLE_PAGES, SAMPLE_CHARS, DICTIONARY_BYTES = 300, 20_000, 1 << 16
#: An archive is closed once it has so many bytes, as each is read whole by one task.
ARCHIVE_BYTES = 64 << 20
#: Bytes of an archive that are decompressed at a time.
STEP = 1 << 14
#: Records that a task hands back to Spark at a time, in bytes of payload.
PIECE = 16 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("file string, position long, record_type string, record_id string, target_uri string, date string, "
          "refers_to string, payload_digest string, payload_bytes long, payload binary, problem string")


def train_dictionary(pages: DataFrame, payload: str) -> bytes:
    """A compression dictionary from some of the pages; empty if they are too few or too short for one."""
    rows = pages.select(F.substring(payload, 1, SAMPLE_CHARS)).where(F.length(payload) > 0).limit(SAMPLE_PAGES).collect()
    samples = [r[0].encode() for r in rows]
    if len(samples) < 10 or sum(map(len, samples)) < 10 * DICTIONARY_BYTES:
        return b""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:   # the samples have too little in common, or are all alike
        return b""


def http_head(length: int) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()


def record(headers: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def one_line(text: str) -> str:
    """Text as a header value: line breaks would end the header, so they are percent-encoded."""
    return text.replace("\r", "%0D").replace("\n", "%0A")


def storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The store that holds a folder and the folder's path there."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))


def write_archives(pages: DataFrame, folder: str, id_: str = "page_id", url: str = "url", payload: str = "html") -> int:
    """Write one record per page into archives in the new folder ``folder``; returns the number of archives.

    Tasks write under hidden names and report them; only archives of tasks that
    finished then get their final names, so lost executors and repeated tasks
    leave no page out and none twice.  Executors must be able to write to the
    folder: a shared path, or a store that pyarrow knows, such as hdfs:// or s3://.

    Of pages with equal payloads of at least ``LEAST_SHARED`` bytes, the one with
    the smallest id is a response; the others are revisits that refer to it.
    Rows that repeat that smallest id are responses too, and so are all rows if
    every id is NULL.  A NULL payload counts as empty.  Record ids are made from
    the pages' ids.
    """
    text = F.coalesce(payload, F.lit(""))
    rows = pages.select(F.col(id_).alias("id"), F.col(url).cast("string").alias("url"), text.alias("payload"),
                        F.sha2(text.cast("binary"), 256).alias("digest"))
    shared = rows.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    other = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first").cast("string"))
    marked = rows.join(shared, "digest", "left").select(F.col("id").cast("string"), "url", "payload", "digest",
                                                       other.alias("refers_to"))
    dictionary = train_dictionary(pages, payload)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    store, root = storage(folder)
    store.create_dir(root, recursive=True)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = storage(folder)
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        out, names = None, []
        for batch in pieces(batches, "payload"):
            for row in batch.to_pylist():
                if out is None:
                    names.append(f"_{uuid.uuid4().hex}")
                    out = store.open_output_stream(f"{root}/{names[-1]}")
                    if dictionary:
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                out.write(packer.compress(page_record(row, date)))
                if out.tell() > ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pydict({"name": pa.array(names, pa.string())})

    names = sorted(r[0] for r in marked.mapInArrow(write, "name string").collect())
    for i, name in enumerate(names):
        store.move(f"{root}/{name}", f"{root}/pages-{i:06d}{SUFFIX}")
    return len(names)


def page_record(row: dict, date: str) -> bytes:
    """A response record, or a revisit that refers to the response with the same payload."""
    payload = row["payload"].encode()
    headers = {"WARC-Type": "revisit" if row["refers_to"] is not None else "response",
               "WARC-Record-ID": f"<urn:page:{row['id'] if row['id'] is not None else ''}>", "WARC-Date": date,
               "WARC-Target-URI": one_line(row["url"] or ""), "WARC-Payload-Digest": f"sha256:{row['digest']}",
               "Content-Type": "application/http;msgtype=response"}
    if row["refers_to"] is None:
        return record(headers, http_head(len(payload)) + payload)
    return record(headers | {"WARC-Refers-To": f"<urn:page:{row['refers_to']}>", "WARC-Profile": SAME_PAYLOAD},
                  http_head(len(payload)))


def leading_dictionary(data: memoryview) -> tuple[zstandard.ZstdCompressionDict | None, int]:
    """The dictionary in the first frame, itself compressed or not, and where the records begin."""
    if len(data) < 8 or struct.unpack_from("<I", data)[0] != DICTIONARY_FRAME:
        return None, 0
    end = 8 + struct.unpack_from("<I", data, 4)[0]
    raw = bytes(data[8:end])
    if len(raw) < end - 8:
        raise ValueError("the dictionary is cut short")
    if raw[:4] == ZSTD_FRAME:
        raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
    return zstandard.ZstdCompressionDict(raw), end


def frames(data: memoryview) -> Iterator[tuple[int, bytes | None]]:
    """Start and content of every frame after the dictionary; None for one that cannot be decompressed.

    After such a frame, reading goes on at the next one that begins like a record.
    """
    dictionary, start = leading_dictionary(data)
    unpacker = zstandard.ZstdDecompressor(dict_data=dictionary)
    while start < len(data):
        frame, parts, at = unpacker.decompressobj(), [], start
        try:
            while not frame.eof:
                if at >= len(data):
                    raise zstandard.ZstdError("the frame is cut short")
                parts.append(frame.decompress(data[at:at + STEP]))
                at += STEP
        except zstandard.ZstdError:
            yield start, None
            start = next_frame(data, start + 1, unpacker)
            continue
        yield start, b"".join(parts)
        start = min(at, len(data)) - len(frame.unused_data)


def next_frame(data: memoryview, start: int, unpacker: zstandard.ZstdDecompressor) -> int:
    """The next place from ``start`` on where a frame decompresses to the beginning of a record."""
    whole = data.obj
    while (start := whole.find(ZSTD_FRAME, start)) >= 0:
        try:
            if unpacker.decompressobj().decompress(data[start:start + STEP]).startswith(b"WARC/"):
                return start
        except zstandard.ZstdError:
            pass
        start += 1
    return len(data)


@dataclass
class Head:
    """Header lines up to the first empty one: the first line, the fields, and where the rest begins."""

    first: str
    fields: dict[str, str]
    end: int

    @classmethod
    def of(cls, data: bytes) -> Head | None:
        end = data.find(b"\r\n\r\n")
        if end < 0:
            return None
        first, *lines = data[:end].decode("utf-8", "replace").split("\r\n")
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        return cls(first, fields, end + 4)

    def length(self) -> int:
        text = self.fields.get("content-length", "")
        return int(text) if re.fullmatch("[0-9]+", text) else -1


def parse(data: bytes | None, with_payload: bool) -> dict:
    """The fields of one record, with a ``problem`` where it is not as its headers say."""
    if data is None:
        return {"problem": "frame cannot be decompressed"}
    head = Head.of(data)
    if head is None or not re.fullmatch(r"WARC/[0-9]+\.[0-9]+", head.first):
        return {"problem": "no WARC header"}
    get = head.fields.get
    out = {"record_type": get("warc-type"), "record_id": get("warc-record-id"), "target_uri": get("warc-target-uri"),
           "date": get("warc-date"), "refers_to": get("warc-refers-to"),
           "payload_digest": get("warc-payload-digest", "").removeprefix("sha256:") or None}
    missing = [n for n in ("warc-type", "warc-record-id", "warc-date", "content-length") if not get(n)]
    if missing:
        return out | {"problem": f"missing header: {', '.join(missing)}"}
    if len(data) != head.end + head.length() + 4 or not data.endswith(b"\r\n\r\n"):
        return out | {"problem": "record is not as long as its header says"}
    payload, length = data[head.end:-4], head.length()
    if get("content-type", "").startswith("application/http"):
        http = Head.of(payload)
        if http is None:
            return out | {"problem": "no HTTP header"}
        payload = payload[http.end:]
        length = http.length() if "content-length" in http.fields else len(payload)
        if length < 0 or (out["record_type"] != "revisit" and length != len(payload)):
            return out | {"problem": "payload is not as long as its header says"}
    if out["record_type"] == "revisit":
        return out | {"payload_bytes": length}
    if get("warc-payload-digest", "").startswith("sha256:") and hashlib.sha256(payload).hexdigest() != out["payload_digest"]:
        return out | {"problem": "payload does not match its digest"}
    return out | {"payload_bytes": length, "payload": payload if with_payload else None}


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives under ``path``, with its file and position there.

    Archives may have a dictionary in a leading skippable frame or none; each
    must fit into a task's memory.  Headers, lengths and SHA-256 digests are
    checked.  A damaged record has a ``problem`` and no payload; the others have
    none.  A revisit has the length that its HTTP header states and no payload.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{SUFFIX}").load(path).select("path", "content")
    names = [field.split()[0] for field in RECORD.split(", ")]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64() if n in ("position", "payload_bytes") else pa.binary() if n == "payload"
                             else pa.string()) for n in names])
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                rows, size = [], 0
                for position, data in frames(memoryview(content.as_py())):
                    rows.append({"file": file, "position": position} | parse(data, with_payload))
                    size += len(data or b"") if with_payload else 1000
                    if size > PIECE:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.mapInArrow(read, RECORD)


def page_id(record_id: str) -> Column:
    return F.regexp_extract(record_id, "^<urn:page:(.+)>$", 1).try_cast("long")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, then list them from the archives: payload size and digest, and which repeat another page."""
    folder = run_folder(spark, "web_archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    records = read_archives(spark, folder, with_payload=False)
    damage = F.concat(F.lit("damaged record in "), "file", F.lit(": "), "problem")
    sound = F.when(F.col("problem").isNull(), True).otherwise(F.raise_error(damage).cast("boolean"))
    return records.where(sound).select(page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                       "record_type", page_id("refers_to").alias("refers_to"))
