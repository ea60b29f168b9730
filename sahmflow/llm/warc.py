"""Keep web pages as WARC records in seekable Zstandard archives.

An archive is a row of independent Zstandard frames with about a megabyte of
whole records each, so any ordinary decompressor gives the plain WARC file. Two
skippable frames follow. The first maps every record's id to its frame, and to
its place within the frame. The last is the seek table of the public seekable
format, from which a reader finds each frame without the ones before it.

A payload that occurs several times is stored once, as the response with the
largest id. The other records are revisits that refer to it.

Spark's own writer stores the archives, one row for each file. So they can lie
in any store that Spark reaches, and files of failed tasks are never left
behind. The four bytes that must end a seek table serve as the writer's line
separator.
"""

from __future__ import annotations

import re
import struct
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from hashlib import sha1

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Records of about this size together make a frame.
FRAME_BYTES = 1 << 20
#: An archive ends with the frame that takes it to this compressed size.
ARCHIVE_BYTES = 32 << 20
#: Magic numbers of the seekable format, and the frame that holds the record map.
_SKIP_MAP, _SKIP_TABLE, _TABLE_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_ENDING = struct.pack("<I", _TABLE_END)
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NAME = "<urn:page:{}>"
_RECORDS = (
    "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def _record(page: dict, date: str) -> bytes:
    """One page as a WARC record."""

    def name(number: int | None) -> str:
        return _NAME.format("" if number is None else number)

    revisit = page["body"] is None
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name(page['id'])}", f"WARC-Date: {date}"]
    if page["url"] is not None:
        url = re.sub(r"[\x00-\x20\x7F]", lambda found: f"%{ord(found[0]):02X}", page["url"])
        head.append(f"WARC-Target-URI: {url}")
    if revisit:
        head += [f"WARC-Refers-To: {name(page['refers_to'])}", f"WARC-Profile: {_SAME_PAYLOAD}"]
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['n_bytes']}\r\n\r\n".encode()
    block = answer + (page["body"] or b"")
    digest = b32encode(bytes.fromhex(page["digest"])).decode()
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Archive:
    """Frames of one archive, and where each record lies."""

    def __init__(self, frame_bytes: int) -> None:
        self.frame_bytes = frame_bytes
        self.compressor = zstandard.ZstdCompressor()
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.places: list[str] = []
        self.open = bytearray()
        self.stored = 0

    def add(self, number: int | None, record: bytes) -> None:
        self.places.append(f"{'' if number is None else number} {len(self.frames)} {len(self.open)} {len(record)}")
        self.open += record
        if len(self.open) >= self.frame_bytes:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            self._append(self.compressor.compress(bytes(self.open)), len(self.open))
            self.open = bytearray()

    def _append(self, frame: bytes, size: int) -> None:
        self.frames.append(frame)
        self.sizes.append((len(frame), size))
        self.stored += len(frame)

    def content(self) -> bytes:
        """The whole archive but for the four bytes that end it."""
        self.close_frame()
        places = self.compressor.compress("\n".join(self.places).encode())
        self._append(struct.pack("<II", _SKIP_MAP, len(places)) + places, 0)
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes) + struct.pack("<IB", len(self.sizes), 0)
        return b"".join([*self.frames, struct.pack("<II", _SKIP_TABLE, len(table) + len(_ENDING)), table])


def _archives(batches: Iterator[pa.RecordBatch], date: str, frame_bytes: int, archive_bytes: int) -> Iterator[pa.RecordBatch]:
    def made() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([archive.content()], pa.binary())], names=["archive"])

    archive = _Archive(frame_bytes)
    for batch in batches:
        for row in range(batch.num_rows):
            page = {name: column[row].as_py() for name, column in zip(batch.schema.names, batch.columns, strict=True)}
            archive.add(page["id"], _record(page, date))
            if archive.stored >= archive_bytes:
                yield made()
                archive = _Archive(frame_bytes)
    if archive.places:
        yield made()


def write_archives(
    pages: DataFrame,
    folder: str,
    least_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    body_col: str = "html",
    frame_bytes: int = FRAME_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write a WARC record for every page to archives in a new ``folder``.

    The payload is the page's body in UTF-8; a null body counts as empty. Of equal
    payloads of at least ``least_bytes`` bytes, the one with the largest id is stored and
    the others refer to it; smaller ones are all stored. Rows that share both payload and
    largest id are stored each. A page without an id or a URL is stored without it, and
    an empty table gives no archives. Blanks and control characters in URLs are escaped.
    """
    body = F.coalesce(F.col(body_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), body.alias("body"))
    rows = rows.withColumns(
        {"n_bytes": F.octet_length("body").cast("long"), "digest": F.sha1("body"), "payload": F.unhex(F.sha2("body", 256))}
    )
    # Only digests and ids are grouped, and the pages aren't sorted to meet the result.
    largest = rows.groupBy("payload").agg(F.max("id").alias("refers_to")).hint("shuffle_hash")
    stored = F.col("id").eqNullSafe(F.col("refers_to")) | (F.col("n_bytes") < least_bytes)
    records = rows.join(largest, "payload").select("id", "url", F.when(stored, F.col("body")).alias("body"), "n_bytes", "digest", "refers_to")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pack = partial(_archives, date=date, frame_bytes=frame_bytes, archive_bytes=archive_bytes)
    archives = records.mapInArrow(pack, "archive binary").select(F.col("archive").cast("string"))
    latin = {"encoding": "ISO-8859-1", "lineSep": _ENDING.decode("ISO-8859-1"), "compression": "none"}
    archives.write.options(maxRecordsPerFile=1, **latin).text(folder)


def _frames(archive: bytes) -> list[tuple[int, int]]:
    """Start and end of every frame, the record map last."""
    count, _, ending = struct.unpack("<IBI", archive[-9:])
    if ending != _TABLE_END:
        raise ValueError("the archive has no seek table")
    at, found = 0, []
    for size, _ in struct.iter_unpack("<II", archive[-9 - 8 * count : -9]):
        found.append((at, at + size))
        at += size
    return found


def _parsed(record: bytes) -> dict:
    """The fields of one record. A stored payload that doesn't fit its digest is an error."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    answer, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", answer)[1])
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != size or b32encode(sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def number(field: str) -> int | None:
        return int(found[1]) if (found := re.search(r"(-?\d+)>$", fields.get(field, ""))) else None

    return {
        "id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": kind,
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if kind == "response" else None,
    }


def _places(archive: bytes) -> list[tuple[int | None, int, int, int]]:
    """Id, frame, offset in the frame and length of every record."""
    start, end = _frames(archive)[-1]
    lines = zstandard.decompress(archive[start + 8 : end]).decode().split("\n")
    return [tuple(int(value) if value else None for value in line.split(" ")) for line in lines]


def _read(batches: Iterator[pa.RecordBatch], payloads: bool, ids: frozenset | None) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
         ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )
    for batch in batches:
        for content in batch.column(0):
            archive = content.as_py()
            frames, wanted = _frames(archive), {}
            for number, frame, offset, length in _places(archive):
                if ids is None or number in ids:
                    wanted.setdefault(frame, []).append((offset, length))
            for frame, places in wanted.items():
                data = zstandard.decompress(archive[slice(*frames[frame])])
                records = [_parsed(data[offset : offset + length]) for offset, length in places]
                if not payloads:
                    records = [record | {"payload": None} for record in records]
                yield pa.RecordBatch.from_pylist(records, schema)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(*batch.columns, strict=True):
            columns = [pa.array(column, pa.int64()) for column in zip(*_places(content.as_py()), strict=True)]
            paths = pa.array([path.as_py()] * len(columns[0]))
            yield pa.RecordBatch.from_arrays([columns[0], paths, *columns[1:]], names=["id", "path", "frame", "offset", "length"])


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder).where("length > 0")


def record_places(spark: SparkSession, folder: str) -> DataFrame:
    """Where each record lies: id, path, frame, and offset and length in the frame's plain bytes.

    Only the archives' record maps are decompressed."""
    return _stored(spark, folder).select("path", "content").mapInArrow(_index, "id long, path string, frame long, offset long, length long")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True, ids: list[int] | None = None) -> DataFrame:
    """The records of all archives in ``folder``, or only those with the given ``ids``.

    Columns are id, url, record_type (response or revisit), refers_to (the id of the
    response that a revisit repeats), payload_bytes, payload_digest (SHA-1 in base32) and
    payload, which is null for revisits and where ``payloads`` is false. Size and digest
    are always those of the full payload. Only frames that hold wanted records are
    decompressed, and every payload is checked against its digest.
    """
    read = partial(_read, payloads=payloads, ids=None if ids is None else frozenset(ids))
    return _stored(spark, folder).select("content").mapInArrow(read, _RECORDS)
