"""Web-archive files as bytes: their records and HTTP messages, and files made of records again.

Serves stores that keep whole archive files as rows (``file_id``, ``content``), plain or compressed
with gzip. A record's block ends where its ``Content-Length`` says, whatever the block holds.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLANK = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_CHUNK = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def unpacked(content: bytes) -> bytes:
    """The content of all gzip members as far as they can be read; other bytes as they are."""
    if content[:2] != b"\x1f\x8b":
        return content
    out = []
    while content:
        member = zlib.decompressobj(31)
        try:
            out.append(member.decompress(content))
        except zlib.error:
            break
        content = member.unused_data
    return b"".join(out)


def header_values(head: bytes) -> dict[str, str]:
    """Header values by lower-case name, trimmed; of a repeated name the first. Raises ``ValueError`` on other lines."""
    found: dict[str, str] = {}
    name = ""
    for line in head.decode("utf-8", "replace").split("\r\n"):
        if line[:1] in (" ", "\t") and name:
            found[name] += " " + line.strip()  # a folded line
            continue
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"not a header: {line[:80]}")
        name = name.strip().lower()
        if name not in found:
            found[name] = value.strip()
    return found


def split_records(content: bytes) -> tuple[list[tuple[bytes, bytes]], bool]:
    """Head (with the version line) and block of each record up to the first that is cut off or
    malformed, and whether that was the whole file."""
    data, at, records = unpacked(content), 0, []
    while at < len(data):
        end = data.find(_BLANK, at)
        version = _VERSION.match(data, at)
        if end < 0 or not version:
            return records, False
        try:
            size = int(header_values(data[version.end() : end])["content-length"])
        except (KeyError, ValueError):
            return records, False
        start = end + len(_BLANK)
        if size < 0 or data[start + size : start + size + len(_BLANK)] != _BLANK:
            return records, False
        records.append((data[at:end], data[start : start + size]))
        at = start + size + len(_BLANK)
    return records, True


def joined_chunks(body: bytes) -> bytes:
    """Undo chunked transfer coding; a body that isn't chunked to its end stays as it is."""
    parts, at = [], 0
    while chunk := _CHUNK.match(body, at):
        size, at = int(chunk[1], 16), chunk.end()
        if size == 0:
            return b"".join(parts)
        parts.append(body[at : at + size])
        if body[at + size : at + size + 2] != b"\r\n":
            return body
        at += size + 2
    return body


def http_message(block: bytes) -> tuple[str, list[str], bytes]:
    """Status line, header lines and body of an HTTP response, its codings undone where the bytes have them."""
    head, _, body = block.partition(_BLANK)
    try:
        text = head.decode("utf-8")
    except UnicodeDecodeError:
        text = head.decode("latin-1")
    status, *lines = text.split("\r\n")
    lines = [x for x in lines if x]
    coded = lambda name: " ".join(x.partition(":")[2] for x in lines if x.partition(":")[0].strip().lower() == name).lower()
    if "chunked" in coded("transfer-encoding"):
        body = joined_chunks(body)
    if "gzip" in coded("content-encoding"):
        try:
            body = gzip.decompress(body)
        except (OSError, EOFError, zlib.error):
            pass
    return status, lines, body


_RAW = pa.schema([("file_id", pa.int64()), ("record_number", pa.int32()), ("head", pa.binary()), ("block", pa.binary())])


def read_files(files: DataFrame) -> DataFrame:
    """``file_id``, ``record_number`` (from 1), ``head`` and ``block`` of each record of ``file_id, content``.

    A file that can't be read to its end has one more row, with a null ``head``, after its last good
    record. Null and empty files have no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                records, whole = split_records(batch.column(1)[i].as_py() or b"")
                records += [] if whole else [(None, None)]
                for at in range(0, len(records), 64):
                    heads, blocks = zip(*records[at : at + 64])
                    n = len(heads)
                    numbers = pa.array(range(at + 1, at + n + 1), pa.int32())
                    columns = [pa.array([batch.column(0)[i].as_py()] * n, pa.int64()), numbers, pa.array(heads, pa.binary()), pa.array(blocks, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, schema=_RAW)

    return files.select(F.col("file_id").cast("long"), "content").mapInArrow(run, "file_id long, record_number int, head binary, block binary")


def write_files(records: DataFrame) -> DataFrame:
    """Archive files (``file_id, content``) of ``read_files`` rows, heads and blocks unchanged, one gzip member a record.

    A file is one row, as in the store it came from, so a task holds one file at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, rows in zip(*(c.to_pylist() for c in batch.columns)):
                content = b"".join(gzip.compress(r["head"] + _BLANK + r["block"] + _BLANK, 6, mtime=0) for r in rows)
                yield pa.RecordBatch.from_arrays([pa.array([file_id], pa.int64()), pa.array([content], pa.binary())], ["file_id", "content"])

    good = records.where("head IS NOT NULL").groupBy("file_id")
    return good.agg(F.sort_array(F.collect_list(F.struct("record_number", "head", "block"))).alias("rows")).mapInArrow(run, "file_id long, content binary")


_READ = pa.schema([
    ("file_id", pa.int64()), ("record_number", pa.int32()), ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
    ("record_date", pa.string()), ("http_status", pa.int32()), ("http_headers", pa.list_(pa.string())), ("body", pa.binary()),
])


def describe(records: DataFrame) -> DataFrame:
    """What ``read_files`` rows say: identifier, type, address, date, and a response's status, headers and decoded body.

    Other records have their whole block as ``body``, and so have responses that aren't HTTP messages.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                said = header_values(row["head"].partition(b"\r\n")[2])
                new = {"file_id": row["file_id"], "record_number": row["record_number"], "body": row["block"]}
                new |= {c: said.get(h) for c, h in (("record_id", "warc-record-id"), ("record_type", "warc-type"), ("target_uri", "warc-target-uri"), ("record_date", "warc-date"))}
                if new["record_type"] == "response" and row["block"].startswith(b"HTTP/"):
                    status, new["http_headers"], new["body"] = http_message(row["block"])
                    number = status.split(" ")[1:2]
                    new["http_status"] = int(number[0]) if number and re.fullmatch("[0-9]{1,9}", number[0]) else None
                out.append(new)
            yield pa.RecordBatch.from_pylist(out, schema=_READ)

    schema = (
        "file_id long, record_number int, record_id string, record_type string, target_uri string, record_date string, "
        "http_status int, http_headers array<string>, body binary"
    )
    return records.where("head IS NOT NULL").mapInArrow(run, schema)
