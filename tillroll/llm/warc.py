"""WARC archives in Zstandard form: one frame per record, with a dictionary in front.

An archive begins with a skippable frame that holds the dictionary with which its records are
compressed. The reader loads it, decodes the archive frame by frame, and checks the version line,
the declared lengths and the payload digest of every record. Archives are rows of (``path``,
``content``), which is also what Spark's ``binaryFile`` source gives for stored ``.warc.zst`` files.

Pages with equal payloads are stored once: the page with the smallest id is a ``response``, the
others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import urllib.parse
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The magic number of the skippable frame that holds the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
#: An archive is closed once it holds so many compressed bytes.
ARCHIVE_BYTES = 4 << 20
DICTIONARY_BYTES = 32 << 10
#: The dictionary is trained on the first records of its archive, so many bytes of them.
TRAINING_BYTES = 2 << 20
CAPTURE_DATE = "2024-01-01T00:00:00Z"

RECORD_SCHEMA = (
    "path string, record_type string, record_id string, target_uri string, refers_to string, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


class WarcError(ValueError):
    """An archive that breaks its format."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: str | None, url: str | None, payload: bytes, original: str | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    headers = [
        "WARC/1.1", f"WARC-Type: {'revisit' if original is not None else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else urllib.parse.quote(page_id)}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {urllib.parse.quote(url or '', safe=':/?#[]@!$&()*+,;=%')}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if original is not None:
        headers += [
            f"WARC-Refers-To: <urn:page:{urllib.parse.quote(original)}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> bytes:
    """A dictionary for the records; records too few or too alike for training give a plain one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:".ljust(64)


def write_archive(records: Iterator[bytes], limit: int = ARCHIVE_BYTES) -> Iterator[bytes]:
    """Compress records into archives of about ``limit`` bytes; a longer record has its own archive."""
    waiting: list[bytes] = []
    compressor, parts, size = None, [], 0

    def begin() -> None:
        nonlocal compressor, parts, size
        own = _dictionary(waiting)
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(own))
        parts = [struct.pack("<II", DICTIONARY_MAGIC, len(own)) + own]
        parts += map(compressor.compress, waiting)
        size = sum(map(len, parts))
        waiting.clear()

    sampled = 0
    for record in records:
        if compressor is None:
            waiting.append(record)
            sampled += len(record)
            if sampled >= TRAINING_BYTES:
                begin()
        else:
            parts.append(compressor.compress(record))
            size += len(parts[-1])
        if compressor is not None and size >= limit:
            yield b"".join(parts)
            compressor, sampled = None, 0
    if waiting:
        begin()
    if compressor is not None:
        yield b"".join(parts)


def read_archive(content: bytes) -> Iterator[bytes]:
    """The records of one archive, each from a frame of its own."""
    if len(content) < 8:
        raise WarcError("no dictionary frame")
    magic, size = struct.unpack_from("<II", content)
    if magic != DICTIONARY_MAGIC or 8 + size > len(content):
        raise WarcError("no dictionary frame")
    own = content[8 : 8 + size]
    if own[:4] == zstandard.FRAME_HEADER:  # the dictionary may be compressed itself
        own = zstandard.ZstdDecompressor().decompress(own)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(own))
    view, at = memoryview(content), 8 + size
    while at < len(content):
        frame, record, step = reader.decompressobj(), [], 16 << 10
        while not frame.eof:
            if at >= len(content):
                raise WarcError("an incomplete frame")
            record.append(frame.decompress(view[at : at + step]))
            at += min(step, len(content) - at) - len(frame.unused_data)
            step = min(step * 2, 1 << 20)
        yield b"".join(record)


def _headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> tuple[str, str | None, str, str | None, int, str, bytes]:
    """Type, id, URI, id it refers to, payload length, payload digest and payload of a valid record."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    headers = _headers(lines)
    length = int(headers.get("content-length", -1))
    if not found or not version.startswith(b"WARC/1.") or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise WarcError("a record whose header or length is wrong")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(_headers(http.split(b"\r\n")[1:])["content-length"])
    kind, digest = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise WarcError("a payload that differs from its length or digest")

    def page(name: str) -> str | None:
        return urllib.parse.unquote(headers.get(name, "").removeprefix("<urn:page:").removesuffix(">")) or None

    uri = urllib.parse.unquote(headers["warc-target-uri"])
    return kind, page("warc-record-id"), uri, page("warc-refers-to"), size, digest, payload


def mark_revisits(pages: DataFrame, id_column: str = "page_id", payload_column: str = "html", least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the smallest id with an equal payload, null where that is the page's own.

    Payloads of under ``least_bytes`` refer to none. A null payload equals the empty one. Pages are
    joined by id, so many copies of one payload do not meet in one task.
    """
    payload = F.coalesce(F.col(payload_column).cast("string"), F.lit(""))
    digests = pages.select(F.col(id_column).alias("_id"), F.sha2(payload, 256).alias("_digest"), F.octet_length(payload).alias("_size"))
    digests = digests.filter(F.col("_size") >= least_bytes)
    firsts = digests.groupBy(F.col("_digest").alias("_same")).agg(F.min("_id").alias("refers_to"), F.count(F.lit(1)).alias("_n"))
    later = digests.join(firsts.filter("_n > 1"), F.col("_digest") == F.col("_same")).filter(~F.col("_id").eqNullSafe(F.col("refers_to")))
    later = later.select("_id", "_digest", "refers_to").distinct()
    same = F.col(id_column).eqNullSafe(F.col("_id")) & (F.sha2(payload, 256) == F.col("_digest"))
    return pages.join(later, same, "left").select(*(pages[c] for c in pages.columns), "refers_to")


def write_archives(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html",
    least_bytes: int = 0, date: str = CAPTURE_DATE,
) -> DataFrame:
    """Archives of one record per page, as rows of (``path``, ``content``).

    Null ids and URLs leave their headers empty; a null payload is empty; repeated rows are repeated
    records. An empty table gives no archives.
    """
    rows = mark_revisits(pages.select(id_column, url_column, payload_column), id_column, payload_column, least_bytes).select(
        F.col(id_column).cast("string").alias("id"), F.col(url_column).cast("string").alias("url"),
        F.coalesce(F.col(payload_column).cast("string"), F.lit("")).alias("payload"), F.col("refers_to").cast("string").alias("original"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _record(page, url, payload.encode(), original, date)
            for batch in batches
            for page, url, payload, original in zip(
                *(batch[c] .to_pylist() for c in ("id", "url", "payload", "original")), strict=True
            )
        )
        for n, archive in enumerate(write_archive(records)):
            path = f"pages-{TaskContext.get().partitionId():05d}-{n:05d}.warc.zst"
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([archive], pa.binary())], ["path", "content"])

    return rows.mapInArrow(run, "path string, content binary")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the archives; see ``RECORD_SCHEMA``.

    A record or archive that breaks the format raises ``WarcError``. ``payloads=False`` checks the
    payloads but leaves them null. Revisits have no payload; their length and digest are those of
    the page they refer to.
    """
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                found, size = [], 0
                for record in read_archive(content.as_py() or b""):
                    *fields, payload = parse_record(record)
                    found.append((path.as_py(), *fields, payload if payloads and fields[0] == "response" else None))
                    size += len(payload) if payloads else 0
                    if size >= ARCHIVE_BYTES or len(found) >= 10_000:
                        yield _table(found, names)
                        found, size = [], 0
                if found:
                    yield _table(found, names)

    return archives.select("path", "content").mapInArrow(run, RECORD_SCHEMA)


def _table(found: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names)
