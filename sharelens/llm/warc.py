"""Web archives in seekable Zstandard bundles.

Pages become WARC records. A bundle is a file of independent Zstandard frames with
some records each, and ends with a seek table in a frame that decoders skip, so that
``zstd -d`` restores the plain archive while a reader can go straight to one frame. The
index maps each record to its bundle, its frame and its offset within that frame.

Tasks write bundles to a shared folder under names of their own. Only those
of tasks that end well are in the index, so a lost executor leaves at most a file that nobody reads.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.llm.rows import staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Uncompressed bytes after which a frame or a bundle is closed. A longer record has a frame of its own.
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 1 << 28
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = pa.schema([
    ("record", pa.string()), ("bundle", pa.string()), ("frame", pa.int32()), ("frame_start", pa.int64()),
    ("frame_bytes", pa.int64()), ("offset", pa.int64()), ("length", pa.int64()),
])
RECORDS = pa.schema([
    ("record", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("url", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])
INDEX_DDL = "record string, bundle string, frame int, frame_start long, frame_bytes long, offset long, length long"
RECORDS_DDL = "record string, record_type string, refers_to string, url string, payload_bytes long, payload_digest string, payload binary"


def _urn(record: str | None) -> str:
    return f"<urn:page:{quote(record or '', safe='')}>"


def _record_of(urn: str) -> str | None:
    return unquote(urn[len("<urn:page:") : -1]) or None


def warc_record(record: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record. With ``refers_to`` it is a revisit, which keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_urn(record)}", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    head.append(f"WARC-Payload-Digest: sha256:{digest}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_urn(refers_to)}", f"WARC-Profile: {REVISIT}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(frame: bytes) -> Iterator[dict]:
    """The records of an uncompressed frame. A payload that does not match its digest is an error."""
    from hashlib import sha256

    at = 0
    while at < len(frame):
        stop = frame.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in frame[at:stop].decode().split("\r\n")[1:])
        block = frame[stop + 4 : stop + 4 + int(head["Content-Length"])]
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
        whole = head["WARC-Type"] == "response"
        if whole and sha256(payload).hexdigest() != digest:
            raise ValueError(f"The payload of {head['WARC-Record-ID']} does not match its digest.")
        yield {
            "record": _record_of(head["WARC-Record-ID"]), "record_type": head["WARC-Type"],
            "refers_to": None if whole else _record_of(head["WARC-Refers-To"]),
            "url": head.get("WARC-Target-URI"),
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload_digest": digest, "payload": payload if whole else None,
        }
        at = stop + 4 + len(block) + 4


class Bundle:
    """A file that is written frame by frame."""

    def __init__(self, folder: str):
        from uuid import uuid4

        from pyarrow import fs

        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path)
        self.name = f"{folder.rstrip('/')}/{uuid4().hex}.warc.zst"
        self.file = system.open_output_stream(f"{path}/{self.name.rpartition('/')[2]}", compression=None)
        self.sizes: list[tuple[int, int]] = []
        self.start = self.raw = 0

    def add(self, names: list[str | None], records: list[bytes]) -> pa.RecordBatch:
        """Write records as one frame; returns their index rows."""
        from zstandard import ZstdCompressor

        raw = b"".join(records)
        packed = ZstdCompressor().compress(raw)
        self.file.write(packed)
        rows, offset = [], 0
        for name, record in zip(names, records, strict=True):
            rows.append((name, self.name, len(self.sizes), self.start, len(packed), offset, len(record)))
            offset += len(record)
        self.sizes.append((len(packed), len(raw)))
        self.start, self.raw = self.start + len(packed), self.raw + len(raw)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), INDEX.types, strict=True)], schema=INDEX)

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *size) for size in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()


def seek_table(file, size: int) -> list[tuple[int, int]]:
    """Start and compressed size of each frame of an open bundle of ``size`` bytes."""
    file.seek(size - 9)
    count, flags, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("The file has no seek table.")
    width = 12 if flags & 128 else 8
    file.seek(size - 9 - count * width)
    table, start, frames = file.read(count * width), 0, []
    for at in range(0, len(table), width):
        packed = struct.unpack_from("<I", table, at)[0]
        frames.append((start, packed))
        start += packed
    return frames


def _unpacked(file, start: int, size: int) -> bytes:
    from zstandard import ZstdDecompressor

    file.seek(start)
    return ZstdDecompressor().decompress(file.read(size))


def _opened(name: str):
    from pyarrow import fs

    system, path = fs.FileSystem.from_uri(name)
    return system.open_input_file(path)


def write_archive(pages: DataFrame, folder: str, date: str, id: str = "page_id", url: str = "url", payload: str = "html",
                  shortest: int = 100) -> DataFrame:
    """Write a record for each row of ``pages`` to bundles in ``folder`` and return their index.

    ``folder`` is a path or URI that all executors reach; ``date`` the ``WARC-Date`` of the records, as in
    ``2024-05-01T00:00:00Z``. Payloads are stored in UTF-8. Of equal payloads of ``shortest`` bytes or more,
    the one with the smallest ``id`` is stored and the others refer to it.

    A null payload is an empty one; a null url is left out; line breaks in one are
    percent-encoded. A null ``id`` sorts last. Rows that share an
    ``id`` become records of the same name. Other columns are ignored. No rows make no bundle.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(F.col(id).alias("id"), F.col(url).cast("string").alias("url"), body.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    long_enough = rows.where(F.octet_length("payload") >= shortest)
    repeats = staged(long_enough.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.col("first").cast("string"))
    marked = rows.join(repeats, "digest", "left").select(F.col("id").cast("string").alias("record"), "url", "payload", "digest", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, names, records, size = None, [], [], 0
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                record, link, content, digest, first = (value.as_py() for value in row)
                bundle = bundle or Bundle(folder)
                names.append(record)
                records.append(warc_record(record, link, content, digest, first, date))
                size += len(records[-1])
                if size >= FRAME_BYTES:
                    yield bundle.add(names, records)
                    names, records, size = [], [], 0
                    if bundle.raw >= BUNDLE_BYTES:
                        bundle.close()
                        bundle = None
        if records:
            yield bundle.add(names, records)
        if bundle:
            bundle.close()

    return staged(marked.mapInArrow(write, INDEX_DDL))


def read_archive(index: DataFrame) -> DataFrame:
    """All records of the bundles in ``index``, read frame by frame.

    Returns ``record, record_type, refers_to, url, payload_bytes, payload_digest, payload``; the payload
    of a revisit is null, its size and digest are those of the full payload.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("bundle").to_pylist():
                with _opened(name) as file:
                    for start, size in seek_table(file, file.size()):
                        yield pa.RecordBatch.from_pylist(list(parse_records(_unpacked(file, start, size))), RECORDS)

    bundles = staged(index.select("bundle").distinct())
    # A task for each bundle: by their size in bytes, all names would go to one.
    return bundles.repartition(max(1, bundles.count())).mapInArrow(read, RECORDS_DDL)


def fetch_records(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """The records named in ``wanted (record)``, without reading other frames than theirs."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, frame = None, b""
        for batch in batches:
            for row in batch.to_pylist():
                if held != (row["bundle"], row["frame_start"]):
                    held = row["bundle"], row["frame_start"]
                    with _opened(row["bundle"]) as file:
                        frame = _unpacked(file, row["frame_start"], row["frame_bytes"])
                yield pa.RecordBatch.from_pylist(list(parse_records(frame[row["offset"] : row["offset"] + row["length"]])), RECORDS)

    found = index.join(wanted.select(F.col("record").cast("string")).distinct(), "record", "left_semi")
    return found.repartitionByRange("bundle", "frame").sortWithinPartitions("bundle", "frame", "offset").mapInArrow(fetch, RECORDS_DDL)
