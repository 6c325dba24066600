"""Web archives packed into ZIP files, written and read in place.

An archive is a ZIP file of stored (uncompressed) members: ``archive/data.warc.gz``
with one gzip member per WARC record, and ``indexes/index.cdxj`` with one line per
record that names its offset and length.  A reader parses the ZIP's end record,
its ZIP64 counterparts where sizes need them, and the central directory, reads the
index, and then fetches single records by byte range.  Nothing is extracted.

Executors write and read the files through ``pyarrow.fs``, so the folder may be any
store that it reaches by URI.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import os
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.shared import stored

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
ARCHIVE_BYTES = 32 << 20
MOST_TASKS = 10_000
# Signatures and layouts of the ZIP records that the reader needs.
_END, _END_SIZE = b"PK\x05\x06", 22
_LOCATOR, _LOCATOR_SIZE = b"PK\x06\x07", 20
_END64, _END64_SIZE = b"PK\x06\x06", 56
_ENTRY, _ENTRY_SIZE = b"PK\x01\x02", 46
_LOCAL, _LOCAL_SIZE = b"PK\x03\x04", 30
_FULL16, _FULL32 = 0xFFFF, 0xFFFFFFFF


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page: int, url: str | None, payload: bytes, digest: str, first: int) -> bytes:
    """One gzip member: a response with its payload, or a revisit that names page ``first``."""
    revisit = first != page
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Target-URI": (url or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Payload-Length": str(len(payload)),
    }
    if revisit:
        headers["WARC-Refers-To"] = f"<urn:page:{first}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    body = b"" if revisit else payload
    headers["Content-Length"] = str(len(body))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + body + b"\r\n\r\n") + packer.flush()


def parse_record(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and body of one gzip-packed WARC record."""
    head, _, rest = zlib.decompress(raw, 31).partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError("not a WARC record")
    headers = dict(line.split(": ", 1) for line in lines[1:])
    return headers, rest[: int(headers["Content-Length"])]


def write_archive(target: str, records: list[tuple[int, bytes]]) -> None:
    """Write (page, record) pairs as one archive.

    The file appears under its name only when it is complete, and a repeated task
    writes the same name again, so a lost executor leaves no half archive behind.
    """
    store, path = fs.FileSystem.from_uri(target)
    lines, offset = [], 0
    for page, record in records:
        lines.append(json.dumps({"page": page, "offset": offset, "length": len(record)}))
        offset += len(record)
    part = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out, zipfile.ZipFile(out, "w", allowZip64=True) as pack:
        with pack.open(zipfile.ZipInfo(DATA), "w", force_zip64=True) as member:
            for _, record in records:
                member.write(record)
        pack.writestr(zipfile.ZipInfo(INDEX), "\n".join(lines))
    store.move(part, path)


class ZippedArchive:
    """Reads members of a ZIP file by byte range. ``source``: an open, seekable file."""

    def __init__(self, source: io.IOBase) -> None:
        self.source = source
        self.size = source.seek(0, 2)
        self.members = self._directory()

    def read(self, offset: int, length: int) -> bytes:
        self.source.seek(offset)
        got = self.source.read(length)
        if len(got) != length:
            raise ValueError("the archive ends early")
        return got

    def _directory(self) -> dict[str, tuple[int, int]]:
        """Offset of the local header and size of every stored member."""
        start = max(0, self.size - _END_SIZE - _FULL16)
        tail = self.read(start, self.size - start)
        at = tail.rfind(_END)
        if at < 0:
            raise ValueError("not a ZIP file: it has no end record")
        count, length, offset = struct.unpack_from("<HII", tail, at + 10)
        locator = start + at - _LOCATOR_SIZE
        if locator >= 0 and (raw := self.read(locator, _LOCATOR_SIZE)).startswith(_LOCATOR):
            wide = self.read(struct.unpack_from("<Q", raw, 8)[0], _END64_SIZE)
            if not wide.startswith(_END64):
                raise ValueError("damaged ZIP64 end record")
            count, length, offset = struct.unpack_from("<QQQ", wide, 32)
        entries, at, members = self.read(offset, length), 0, {}
        for _ in range(count):
            if entries[at : at + 4] != _ENTRY:
                raise ValueError("damaged central directory")
            method = struct.unpack_from("<H", entries, at + 10)[0]
            packed, plain, name, extra, comment = struct.unpack_from("<IIHHH", entries, at + 20)
            header = struct.unpack_from("<I", entries, at + 42)[0]
            name_end = at + _ENTRY_SIZE + name
            extras = entries[name_end : name_end + extra]
            while len(extras) >= 4:
                kind, size = struct.unpack_from("<HH", extras)
                if kind == 1:  # ZIP64: only the fields that are full in the entry, in this order
                    wide = iter(struct.unpack_from(f"<{size // 8}Q", extras, 4))
                    plain = next(wide) if plain == _FULL32 else plain
                    packed = next(wide) if packed == _FULL32 else packed
                    header = next(wide) if header == _FULL32 else header
                extras = extras[4 + size :]
            if method == 0:
                members[entries[at + _ENTRY_SIZE : name_end].decode()] = (header, packed)
            at = name_end + extra + comment
        return members

    def member(self, name: str) -> tuple[int, int]:
        """Where a stored member's bytes begin, and their number."""
        header, size = self.members[name]
        local = self.read(header, _LOCAL_SIZE)
        if not local.startswith(_LOCAL):
            raise ValueError("damaged local header")
        name_size, extra = struct.unpack_from("<HH", local, 26)
        return header + _LOCAL_SIZE + name_size + extra, size

    def records(self) -> Iterator[tuple[dict[str, str], bytes]]:
        """Every record that the index lists, each fetched by its own byte range."""
        start, _ = self.member(DATA)
        for line in self.read(*self.member(INDEX)).decode().splitlines():
            entry = json.loads(line)
            yield parse_record(self.read(start + entry["offset"], entry["length"]))


def _uri(folder: str) -> str:
    if "://" in folder:
        return folder
    return "file://" + os.path.abspath(folder.removeprefix("file:"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) as archives in ``folder``; list them.

    Returns ``archive`` (URI) and ``records``.  Of pages with equal payloads the one
    with the smallest id is stored as a response and the others as revisits of it.
    Null html is an empty payload.  Rows without an id are left out.  Ids are
    expected to be unique; of rows that share one, a single row is written.
    """
    pages = pages.where("page_id is not null").select(
        "page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    )
    keys = pages.select("page_id", F.sha1("payload").alias("digest"))
    shared = stored(
        keys.groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .where("first < last")
        .select("digest", "first"),
        "payloads",
    )
    revisits = (
        keys.join(shared, "digest").where("page_id > first").groupBy("page_id").agg(F.min("first").alias("first"))
    )
    base = _uri(folder)
    store, path = fs.FileSystem.from_uri(base)
    store.create_dir(path, recursive=True)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, listed, size, last = TaskContext.get().partitionId(), [], 0, None
        records: list[tuple[int, bytes]] = []

        def close() -> None:
            name = f"{base}/part-{part:06d}-{len(listed):04d}.wacz"
            write_archive(name, records)
            listed.append((name, len(records)))
            records.clear()

        for batch in batches:
            for page, url, payload, first in batch.itertuples(index=False):
                if page == last:
                    continue
                record = warc_record(page, url, payload, payload_digest(payload), first)
                records.append((page, record))
                size, last = size + len(record), page
                if size >= ARCHIVE_BYTES:
                    close()
                    size = 0
        if records:
            close()
        yield pd.DataFrame(listed, columns=["archive", "records"])

    dealt = (
        pages.repartition("page_id")
        .join(revisits, "page_id", "left")
        .select("page_id", "url", "payload", F.coalesce("first", "page_id").alias("first"))
        .sortWithinPartitions("page_id", "url", "payload")
    )
    return stored(dealt.mapInPandas(pack, "archive string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives that column ``archive`` names, one row each.

    Columns: page_id, url, record_type, payload_digest (as declared), payload_bytes,
    refers_to (page id, for revisits) and payload (null for revisits).  A response
    whose payload does not match its declared digest raises an error.
    """

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri in batch["archive"]:
                store, path = fs.FileSystem.from_uri(uri)
                rows = []
                with store.open_input_file(path) as source:
                    for headers, body in ZippedArchive(source).records():
                        revisit = headers["WARC-Type"] == "revisit"
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        if not revisit and payload_digest(body) != digest:
                            raise ValueError(f"damaged payload in {uri}: {headers['WARC-Record-ID']}")
                        number = lambda key: int(headers[key].rstrip(">").rpartition(":")[2])
                        rows.append((
                            number("WARC-Record-ID"), headers["WARC-Target-URI"], headers["WARC-Type"],
                            digest, int(headers["X-Payload-Length"]),
                            number("WARC-Refers-To") if revisit else None, None if revisit else body,
                        ))
                        if len(rows) == 500:
                            yield _record_frame(rows)
                            rows = []
                yield _record_frame(rows)

    # One short row stands for a whole archive, so the number of tasks is set and not left to
    # row sizes; it stays in bounds for any number of archives.
    tasks = min(max(1, archives.count()), MOST_TASKS)
    return archives.select("archive").repartition(tasks).mapInPandas(
        unpack,
        "page_id long, url string, record_type string, payload_digest string, payload_bytes long,"
        " refers_to long, payload binary",
    )


def _record_frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[
        "page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload",
    ])
    return frame.astype({"refers_to": "Int64"})
