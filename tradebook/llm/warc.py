"""Web pages in seekable Zstandard bundles of WARC records.

A bundle is a row of independent Zstandard frames, each holding whole records, and ends in a seek
table (the public seekable format, a skippable frame that plain decoders pass over). An index maps
each record to its bundle, frame and offset in the frame, so that one record costs one small read.
A page whose payload is already stored is written as a revisit that refers to it.
"""

from __future__ import annotations

import base64
import datetime as _dt
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.llm.text import whole_text
from tradebook.operators.ordering import global_positions
from tradebook.session import shared_dir

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
REVISIT_BYTES = 1000
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_TAIL = struct.Struct("<IBI")  # number of frames, descriptor, magic number
_FRAME = struct.Struct("<II")  # compressed and plain size
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, bundle string, frame int, offset long, length long"


def _opened(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path)


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(record: str) -> int | None:
    return int(number) if (number := record.strip("<>").rpartition(":")[2]) else None


def warc_record(page: dict, written_at: str) -> bytes:
    """One response or revisit record; a revisit has the HTTP header but no payload."""
    payload, revisit = page["payload"], page["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": page["record_type"], "WARC-Record-ID": record_id(page["page_id"]), "WARC-Date": written_at,
        "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in page["url"] or "about:blank"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    if revisit:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": record_id(page["refers_to"])}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parsed_record(data: bytes, start: int = 0) -> tuple[dict, int]:
    """The record at ``start`` as a page row, and where the next one begins."""
    head_end = data.index(b"\r\n\r\n", start)
    fields = _fields(data[start:head_end])
    end = head_end + 4 + int(fields["Content-Length"])
    http_end = data.index(b"\r\n\r\n", head_end + 4)
    payload = data[http_end + 4:end]
    revisit = fields["WARC-Type"] == "revisit"
    stored = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    return {
        "page_id": page_of(fields["WARC-Record-ID"]),
        "payload_bytes": int(_fields(data[head_end + 4:http_end])["Content-Length"]) if revisit else len(payload),
        "payload_digest": stored if revisit else hashlib.sha1(payload).hexdigest(),
        "record_type": fields["WARC-Type"],
        "refers_to": page_of(fields["WARC-Refers-To"]) if revisit else None,
        "url": fields["WARC-Target-URI"], "payload": None if revisit else payload,
    }, end + 4


class BundleWriter:
    """Writes one bundle; :meth:`close` returns the index rows of its records."""

    def __init__(self, path: str):
        self.path, (files, name) = path, _opened(path)
        self.file, self.frames, self.rows = files.open_output_stream(name, compression=None), [], []
        self.buffer, self.size = bytearray(), 0

    def add(self, page_id: int | None, record: bytes) -> None:
        self.rows.append((page_id, self.path, len(self.frames), len(self.buffer), len(record)))
        self.buffer += record
        if len(self.buffer) >= FRAME_BYTES:
            self._end_frame()

    def _end_frame(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.buffer))
        self.file.write(packed)
        self.frames.append((len(packed), len(self.buffer)))
        self.buffer, self.size = bytearray(), self.size + len(packed)

    def close(self) -> list[tuple]:
        if self.buffer:
            self._end_frame()
        table = b"".join(_FRAME.pack(*sizes) for sizes in self.frames) + _TAIL.pack(len(self.frames), 0, _SEEKABLE)
        self.file.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.file.close()
        return self.rows


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, path: str):
        files, name = _opened(path)
        self.file = files.open_input_file(name)
        size = self.file.size()
        count, _, magic = _TAIL.unpack(self.file.read_at(_TAIL.size, size - _TAIL.size))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(count * _FRAME.size, size - _TAIL.size - count * _FRAME.size)
        self.frames, start = [], 0
        for packed, plain in _FRAME.iter_unpack(table):
            self.frames.append((start, packed, plain))
            start += packed

    def frame(self, number: int) -> bytes:
        start, packed, plain = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, start), max_output_size=plain)

    def record(self, frame: int, offset: int) -> dict:
        return parsed_record(self.frame(frame), offset)[0]


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload, record_type, refers_to``: of equal payloads of ``REVISIT_BYTES`` or
    more, the page with the largest id is the response and the others revisit it."""
    rows = pages.select(F.col("page_id").cast("long"), "url", whole_text(pages["html"]).cast("binary").alias("payload"))
    digest = F.sha1("payload")
    large = F.octet_length("payload") >= REVISIT_BYTES
    stored = (rows.where(large).groupBy(digest.alias("digest"))
              .agg(F.max("page_id").alias("stored"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    revisit = F.col("stored").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored"))
    return (rows.join(stored, digest == F.col("digest"), "left")
            .select("page_id", "url", "payload", F.when(revisit, "revisit").otherwise("response").alias("record_type"),
                    F.when(revisit, F.col("stored")).alias("refers_to")))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes all pages as bundles under ``folder``; returns the index of the records.

    Every attempt of a task writes files of its own, and the index names only those of attempts
    that ended well. It is checkpointed, so that reading it never writes again.
    """
    written_at = _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    files, name = _opened(folder)
    files.create_dir(name, recursive=True)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        names, bundle = [field.split()[0] for field in INDEX.split(", ")], None
        for batch in batches:
            for row in range(batch.num_rows):
                page = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                bundle = bundle or BundleWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst")
                bundle.add(page["page_id"], warc_record(page, written_at))
                if bundle.size >= BUNDLE_BYTES:
                    yield _batch(bundle.close(), names)
                    bundle = None
        if bundle:
            yield _batch(bundle.close(), names)

    shared_dir(pages.sparkSession)
    return with_revisits(pages).mapInArrow(written, INDEX).checkpoint()


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64())
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def read_archives(index: DataFrame) -> DataFrame:
    """Reads every bundle of ``index`` back, one row for each record: ``page_id, payload_bytes,
    payload_digest, record_type, refers_to``.

    A NULL ``html`` was stored as an empty payload. Pages that share the largest id of a group of
    equal payloads are all responses.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        for batch in batches:
            for path in batch["bundle"]:
                bundle = BundleReader(path)
                for number in range(len(bundle.frames)):
                    data, start, rows = bundle.frame(number), 0, []
                    while start < len(data):
                        row, start = parsed_record(data, start)
                        rows.append([row[name] for name in names])
                    yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    numbered = global_positions(index.select("bundle").distinct(), [F.col("bundle")], "number")
    each = numbered.repartitionById(max(1, numbered.count()), F.col("number").cast("int"))  # a task for each bundle
    return each.select("bundle").mapInPandas(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
