"""Web-archive records, and the metadata and plain-text records derived from responses.

Archives are read and written by Spark's text source, cut where a record begins, so they may
lie in any store and be gzip-compressed. Each ``response`` gives a ``metadata`` record (JSON: the
source's headers and digests, title and links) and a ``conversion`` record (the page's plain
text); both name the response they refer to.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.archive_files import http_message

VERSION = "WARC/1.0\r\n"
_ANY_VERSION = "WARC/1."
RECORD_SCHEMA = "headers map<string,string>, content binary"
DERIVED_SCHEMA = "record_type string, record_id string, refers_to string, target_uri string, headers map<string,string>, content string"

#: What a page doesn't show; without an end it reaches to the end of the page.
_UNSEEN = re.compile(r"(?is)<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)")
_INLINE_TAG = re.compile(r"(?i)</?(?:a|abbr|b|big|cite|code|em|font|i|mark|q|s|small|span|strong|sub|sup|time|u)\b[^>]*>")
_TAG = re.compile(r"</?[A-Za-z!][^>]*>")
_TITLE = re.compile(r"(?is)<title[^>]*>(.*?)</title")
_LINK = re.compile(r"""(?i)<a\b[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)""")
_CHARSET = re.compile(r"(?i)charset=[\"']?([\w-]+)")


def plain_text(page: str) -> str:
    """All visible text of a page, one line a block."""
    text = html.unescape(_TAG.sub("\n", _INLINE_TAG.sub("", _UNSEEN.sub("\n", page))))
    return "\n".join(line for x in text.split("\n") if (line := " ".join(x.split())))


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _http(message: bytes) -> tuple[list[str], str]:
    """Status and header lines and decoded text of an HTTP response."""
    status, lines, body = http_message(message)
    charset = _CHARSET.search(" ".join(x for x in lines if x.lower().startswith("content-type:"))) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return [status, *lines], body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return [status, *lines], body.decode("utf-8", "replace")


def _derived(kind: str, source: dict[str, str], media: str, content: str) -> dict:
    refers_to = source.get("WARC-Record-ID")
    raw = content.encode("utf-8", "replace")
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers_to}')}>",
        "WARC-Refers-To": refers_to,
        "WARC-Target-URI": source.get("WARC-Target-URI"),
        "WARC-Date": source.get("WARC-Date"),
        "WARC-Block-Digest": _digest(raw),
        "Content-Type": media,
        "Content-Length": str(len(raw)),
    }
    named = {"record_type": kind, "record_id": headers["WARC-Record-ID"], "refers_to": refers_to, "target_uri": headers["WARC-Target-URI"]}
    return named | {"headers": [(k, v) for k, v in headers.items() if v is not None], "content": content}


def derive(records: DataFrame) -> DataFrame:
    """The metadata and conversion records of every response in ``records`` (``headers``, ``content``).

    Identifiers are made from the response's own, so reruns agree. Records of other types give
    nothing; a response without content gives an empty text, and one without an identifier
    records that refer to null. Further columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for source, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                source = dict(source)
                lines, page = _http(content or b"")
                title = _TITLE.search(page)
                facts = {
                    "source-headers": source,
                    "http-status": lines[0],
                    "http-headers": lines[1:],
                    "title": " ".join(html.unescape(title[1]).split()) if title else None,
                    "links": [html.unescape(x) for x in _LINK.findall(page)],
                }
                out.append(_derived("metadata", source, "application/json", json.dumps(facts, ensure_ascii=False)))
                out.append(_derived("conversion", source, "text/plain", plain_text(page)))
            yield pa.RecordBatch.from_pylist(out, schema=_ARROW_DERIVED)

    responses = records.where(F.col("headers")["WARC-Type"] == "response").select("headers", "content")
    return responses.mapInArrow(run, DERIVED_SCHEMA)


_ARROW_DERIVED = pa.schema(
    [*((c, pa.string()) for c in ("record_type", "record_id", "refers_to", "target_uri")), ("headers", pa.map_(pa.string(), pa.string())), ("content", pa.string())]
)


def write_archive(records: DataFrame, path: str) -> None:
    """Write records (``headers``, text or UTF-8 ``content``) as gzip-compressed archive files in a new folder."""
    lines = F.array_join(F.transform(F.map_entries("headers"), lambda x: F.concat(x["key"], F.lit(": "), x["value"])), "\r\n")
    record = F.concat(F.lit(VERSION), lines, F.lit("\r\n\r\n"), F.coalesce(F.col("content").cast("string"), F.lit("")))
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of archive files of version 1.0 or 1.1: ``headers`` and ``content``.

    Files are read as a stream, cut at what looks like a version line; pieces are put together until
    a record has its stated length. Raises ``ValueError`` where one stays shorter (a damaged file, or a
    plain file that Spark split within such a record) or is followed by anything but blank lines.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, missing = b"", 0
        for batch in batches:
            out = []
            for raw in batch.column(0).to_pylist():
                held = held + _ANY_VERSION.encode() + raw if held else raw
                head, _, content = held.partition(b"\r\n\r\n")
                pairs = [x.split(":", 1) for x in head.decode("utf-8", "replace").split("\r\n") if ":" in x]
                headers = {k.strip(): v.strip() for k, v in pairs}
                size = int(next((v for k, v in headers.items() if k.lower() == "content-length"), 0))
                missing = size - len(content)
                if missing > 0:
                    continue
                if content[size:].strip(b"\r\n"):
                    raise ValueError(f"record {headers.get('WARC-Record-ID')} goes on after its {size} bytes")
                out.append({"headers": list(headers.items()), "content": content[:size]})
                held = b""
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([("headers", pa.map_(pa.string(), pa.string())), ("content", pa.binary())]))
        if held:
            raise ValueError(f"the last record lacks {missing} bytes")

    raw = spark.read.option("lineSep", _ANY_VERSION).text(path).select(F.col("value").cast("binary").alias("raw"))
    return raw.where(F.length("raw") > 0).mapInArrow(run, RECORD_SCHEMA)
