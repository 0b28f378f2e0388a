"""Web pages kept as WARC records in seekable Zstandard archives.

Records are gathered into frames that are compressed on their own, and every
archive ends with a seek table of its frames (Zstandard's seekable format, which
plain decompressors skip). The index maps each record to its archive, frame and
place within the frame, so one record is read without unpacking the rest.

Executors write archives under names of their own, and only the index, which
Spark commits, says which of them count: files of a lost or repeated task stay
unlisted. Payloads stored more than once become revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.text import whole
from gatehouse.plans.runtime import materialize

#: Shortest payload for which a repeat is stored as a revisit.
REVISIT_BYTES = 1000
#: Uncompressed bytes after which a frame ends, and compressed bytes after which an archive does.
FRAME_BYTES, ARCHIVE_BYTES = 1 << 20, 1 << 28
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = "page_id long, record_type string, archive string, frame int, frame_offset long, length long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def record(page_id: int, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit has the digest and size of its payload, not the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    sha1 = base64.b32encode(bytes.fromhex(digest)).decode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {' '.join(url.split())}", f"WARC-Payload-Digest: sha1:{sha1}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def fields(head: bytes) -> dict[str, str]:
    """Named fields of a header, by lower-case name."""
    pairs = (line.split(":", 1) for line in head.decode().split("\r\n")[1:] if ":" in line)
    return {k.strip().lower(): v.strip() for k, v in pairs}


def parse(frame: bytes, at: int = 0) -> Iterator[tuple]:
    """The records of an uncompressed frame from ``at`` on, as rows of ``RECORDS``."""
    number = lambda value: None if value in (None, "<urn:page:None>") else int(value.strip("<>").rpartition(":")[2])
    while at < len(frame):
        start = frame.index(b"\r\n\r\n", at) + 4
        warc = fields(frame[at:start])
        end = start + int(warc["content-length"])
        body = frame.index(b"\r\n\r\n", start) + 4
        payload, kind = frame[body:end], warc["warc-type"]
        if kind == "revisit":
            size = int(fields(frame[start:body])["content-length"])
            digest = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
        else:
            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        yield (number(warc["warc-record-id"]), warc["warc-target-uri"], kind, number(warc.get("warc-refers-to")),
               size, digest, None if kind == "revisit" else payload)
        at = end + 4


class Archive:
    """Writes records into one archive and remembers where each one lies."""

    def __init__(self, folder: str, level: int = 3):
        import zstandard
        self.path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.zst"
        system, inner = file_system(self.path)
        system.create_dir(inner.rpartition("/")[0], recursive=True)
        self.file = system.open_output_stream(inner, compression=None)
        self.compress = zstandard.ZstdCompressor(level=level).compress
        self.frame, self.size, self.frames, self.written = [], 0, [], 0

    def add(self, data: bytes) -> tuple[str, int, int, int]:
        if self.size >= FRAME_BYTES:
            self.end_frame()
        place = (self.path, len(self.frames), self.size, len(data))
        self.frame.append(data)
        self.size += len(data)
        return place

    def end_frame(self) -> None:
        if self.frame:
            packed = self.compress(b"".join(self.frame))
            self.file.write(packed)
            self.frames.append((len(packed), self.size))
            self.written += len(packed)
            self.frame, self.size = [], 0

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()


def seek_table(file, size: int) -> list[tuple[int, int]]:
    """Offset and compressed size of each frame, from the archive's last bytes."""
    file.seek(size - 9)
    n, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("no seek table at the end of the archive")
    file.seek(size - 9 - 8 * n)
    at, out = 0, []
    for packed, _ in struct.iter_unpack("<II", file.read(8 * n)):
        out.append((at, packed))
        at += packed
    return out


def read_frames(path: str, only: int | None = None) -> Iterator[bytes]:
    """The archive's frames one after another, or frame ``only``."""
    import zstandard
    system, inner = file_system(path)
    with system.open_input_file(inner) as file:
        table = seek_table(file, file.size())
        for at, packed in table if only is None else table[only:only + 1]:
            file.seek(at)
            yield zstandard.ZstdDecompressor().decompress(file.read(packed))


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``); return the index.

    Of equal payloads of at least ``REVISIT_BYTES`` bytes the one with the largest
    page id is stored, as a response, and the others revisit it. Repeated rows of
    that page are stored again as responses. Null html is an empty payload, a null
    url an empty one, and a page without an id is always a response. Save the
    index before using it: it writes the archives each time it is computed.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), whole(F.col("url")).alias("url"),
                        whole(F.col("html")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    # Only payloads that occur more than once are looked up. Once their digests are stored, Spark
    # knows their size and leaves the pages where they are while it is small.
    repeated = materialize(rows.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
                .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    rows = rows.join(repeated, "digest", "left").withColumn(
        "refers_to", F.when(F.col("kept") != F.col("page_id"), F.col("kept")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive = None
        for batch in batches:
            index = []
            for page, url, payload, digest, refers in zip(*(batch[c] for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                archive = archive or Archive(folder)
                page, refers = (None if pd.isna(x) else int(x) for x in (page, refers))
                place = archive.add(record(page, url, payload, digest, refers, date))
                index.append((page, "response" if refers is None else "revisit", *place))
                if archive.written >= ARCHIVE_BYTES:
                    archive = archive.close()
            yield pd.DataFrame(index, columns=["page_id", "record_type", "archive", "frame", "frame_offset", "length"])
        if archive:
            archive.close()

    return rows.mapInPandas(write, INDEX)


def read_archives(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives that ``index`` lists, with size and digest of its payload.

    Responses are measured anew from the stored bytes. ``payloads=False`` leaves
    the payloads themselves behind.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for path in batch["archive"]:
                for frame in read_frames(path):
                    rows = [r if payloads else (*r[:-1], None) for r in parse(frame)]
                    yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    archives = index.select("archive").distinct()
    # A few names would end up in one task, so each archive gets a partition of its own.
    return archives.repartition(max(1, archives.count())).mapInPandas(read, RECORDS)


def read_record(archive: str, frame: int, frame_offset: int) -> tuple:
    """One record by its place in the index; only its frame is unpacked."""
    return next(parse(next(read_frames(archive, frame)), frame_offset))
