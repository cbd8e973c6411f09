"""WARC archives of web pages as seekable Zstandard bundles.

Records are grouped into independent compressed frames.  A seek table at the end of each file
lists the frames' sizes, and an index maps every record to file, frame and offset inside the
frame, so one record can be read without unpacking the rest.

Of pages with equal payloads of at least ``MIN_SHARED`` bytes, the one with the smallest id is
stored; the others become revisit records that refer to it.  Null payloads count as empty.
Pages without an id are kept, but nothing refers to them.

Each task writes files under names of its own and reports them in the index.  Files of a task
that failed are in no index and are never read.
"""

from __future__ import annotations

import datetime
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.session import dimension, work_dir

MIN_SHARED = 100  # smaller payloads are always stored
FRAME_BYTES = 1 << 18  # records a frame holds, before compression
FILE_BYTES = 1 << 26  # after compression
SEEK_TABLE, SEEK_FOOTER = 0x184D2A5E, 0x8F92EAB1  # numbers that mark the seek table's ends
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id bigint, file string, frame int, offset bigint"
RECORDS = "page_id bigint, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which has no payload of its own."""
    block = HTTP_HEAD if refers_to is not None else HTTP_HEAD + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Payload-Length": len(payload),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else REVISIT,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes, offset: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Header fields and payload of the record at ``offset``, and where the next one starts."""
    body = data.index(b"\r\n\r\n", offset) + 4
    lines = data[offset:body - 4].decode().split("\r\n")
    if lines[0] != "WARC/1.1":
        raise ValueError(f"no WARC record at offset {offset}")
    head = dict(line.split(": ", 1) for line in lines[1:])
    end = body + int(head["Content-Length"])
    return head, data[data.index(b"\r\n\r\n", body) + 4:end], end + 4


class Bundle:
    """Writes frames to one file and the seek table when closed."""

    def __init__(self, folder: str):
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.out = store.open_output_stream(f"{path}/{self.name}", compression=None)
        self.sizes: list[tuple[int, int]] = []
        self.records: list[bytes] = []
        self.filled = self.written = 0

    def add(self, data: bytes) -> tuple[int, int]:
        """Append a record; returns its frame and offset there."""
        if self.filled >= FRAME_BYTES:
            self.flush()
        at = len(self.sizes), self.filled
        self.records.append(data)
        self.filled += len(data)
        return at

    def flush(self) -> None:
        if self.records:
            frame = zstandard.ZstdCompressor(level=3).compress(b"".join(self.records))
            self.out.write(frame)
            self.sizes.append((len(frame), self.filled))
            self.written += len(frame)
            self.records, self.filled = [], 0

    def close(self) -> None:
        self.flush()
        entries = b"".join(struct.pack("<II", *s) for s in self.sizes)
        self.out.write(struct.pack("<II", SEEK_TABLE, len(entries) + 9) + entries
                       + struct.pack("<IBI", len(self.sizes), 0, SEEK_FOOTER))
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, folder: str, name: str):
        store, path = fs.FileSystem.from_uri(folder)
        self.file = store.open_input_file(f"{path}/{name}")
        size = self.file.size()
        count, _, mark = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if mark != SEEK_FOOTER:
            raise ValueError(f"{name} has no seek table")
        table = self.file.read_at(8 * count, size - 9 - 8 * count)
        self.frames, start = [], 0
        for packed, _ in struct.iter_unpack("<II", table):
            self.frames.append((start, packed))
            start += packed

    def frame(self, k: int) -> bytes:
        start, packed = self.frames[k]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, start))

    def record(self, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
        return parse(self.frame(frame), offset)[:2]


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) to bundles in ``folder``, which every executor must
    reach; returns the index of records, itself a table beside them."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    plain = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    sums = (plain.where(F.octet_length("payload") >= MIN_SHARED)
            .select("page_id", F.sha2("payload", 256).alias("digest")))
    shared = sums.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where(
        "n > 1 and refers_to is not null")
    # Only pages that repeat another are looked up.
    repeats = (sums.join(shared, "digest").where("page_id != refers_to").select("page_id", "refers_to").distinct())
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            places = []
            for page_id, url, data, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if bundle is None:
                    bundle = Bundle(f"{folder}/bundles")
                places.append((page_id, bundle.name, *bundle.add(record(page_id, url, data, refers_to, date))))
                if bundle.written >= FILE_BYTES:
                    bundle.close()
                    bundle = None
            columns = list(zip(*places)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int32(), pa.int64()))],
                ["page_id", "file", "frame", "offset"])
        if bundle is not None:
            bundle.close()

    (plain.join(dimension(repeats), "page_id", "left").select("page_id", "url", "payload", "refers_to")
     .mapInArrow(write, INDEX).write.parquet(f"{folder}/index"))
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """All records of an archive.  A stored payload that doesn't match its digest is an error."""
    def number(urn: str | None) -> int | None:
        digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, frame in zip(*(c.to_pylist() for c in batch.columns)):
                data, at, rows = BundleReader(f"{folder}/bundles", name).frame(frame), 0, []
                while at < len(data):
                    head, payload, at = parse(data, at)
                    digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
                    stored = head["WARC-Type"] == "response"
                    if stored and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged payload in {name}, frame {frame}")
                    rows.append({"page_id": number(head["WARC-Record-ID"]), "record_type": head["WARC-Type"],
                                 "refers_to": number(head.get("WARC-Refers-To")),
                                 "payload_bytes": int(head["WARC-Payload-Length"]), "payload_digest": digest,
                                 "payload": payload if stored else None})
                yield pa.RecordBatch.from_pylist(rows, pa.schema(
                    [("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]))

    return index.select("file", "frame").distinct().mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and report each page's record."""
    folder = work_dir(spark, "archive")
    index = write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_archive(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
