"""Metadata and plain-text records derived from archived web responses.

For each WARC response, a ``metadata`` record carries the source's own headers,
its title and links as JSON, and a ``conversion`` record its plain text. Both
name the response they come from (``WARC-Refers-To``) and keep its address and
date; their ids follow from the response's id, so a rerun writes the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HIDDEN = re.compile(r"<!--.*?-->|<(script|style|noscript|template)\b[^>]*>.*?</\1\s*>", re.S | re.I)
_INLINE = re.compile(r"</?(?:a|abbr|b|code|em|i|mark|q|s|small|span|strong|sub|sup|u)\b[^>]*>", re.I)
_TAG = re.compile(r"<[^>]*>")
_TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.S | re.I)
_LINK = re.compile(r"<a\b[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


def read_headers(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """(first line, named fields in order, what follows the empty line)."""
    head, _, rest = block.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = [(name.strip(), value.strip()) for name, colon, value in (x.partition(":") for x in lines) if colon]
    return first, fields, rest


def _named(fields: list[tuple[str, str]], name: str) -> str | None:
    return next((v for n, v in fields if n.lower() == name.lower()), None)


def _unchunk(body: bytes) -> bytes:
    parts = []
    while body:
        size, _, body = body.partition(b"\r\n")
        n = int(size.split(b";")[0], 16)
        if not n:
            break
        parts.append(body[:n])
        body = body[n + 2:]
    return b"".join(parts)


def payload_text(fields: list[tuple[str, str]], body: bytes) -> str:
    """The decoded page; a body that contradicts its own headers is read as it is."""
    try:
        if (_named(fields, "Transfer-Encoding") or "").lower() == "chunked":
            body = _unchunk(body)
        coding = (_named(fields, "Content-Encoding") or "").lower()
        body = gzip.decompress(body) if coding == "gzip" else zlib.decompress(body) if coding == "deflate" else body
    except (ValueError, OSError, EOFError, zlib.error):
        pass
    charset = _CHARSET.search(_named(fields, "Content-Type") or "") or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def plain_text(page: str) -> str:
    """Visible text, one line per block."""
    text = _TAG.sub("\n", _INLINE.sub("", _HIDDEN.sub("\n", page)))
    return "\n".join(filter(None, (" ".join(line.split()) for line in html.unescape(text).split("\n"))))


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_record(kind: str, source: list[tuple[str, str]], mime: str, block: bytes) -> tuple[str, bytes]:
    """(record id, whole record) of a record derived from the one with the ``source`` fields."""
    refers = _named(source, "WARC-Record-ID") or ""
    own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers}')}>"
    fields = [("WARC-Type", kind), ("WARC-Record-ID", own), ("WARC-Refers-To", refers),
              *((n, v) for n in ("WARC-Target-URI", "WARC-Date") if (v := _named(source, n)) is not None),
              ("WARC-Block-Digest", _digest(block)), ("Content-Type", mime), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{n}: {v}\r\n" for n, v in fields) + "\r\n"
    return own, head.encode() + block + b"\r\n\r\n"


def derive(record: bytes | None) -> list[dict]:
    """The two derived records of a response; none for anything else."""
    version, source, rest = read_headers(record or b"")
    if not version.startswith("WARC/") or (_named(source, "WARC-Type") or "").lower() != "response":
        return []
    length = _named(source, "Content-Length") or ""
    status, fields, body = read_headers(rest[:int(length)] if length.isdigit() else rest)
    page = payload_text(fields, body)
    title = _TITLE.search(page)
    about = {"source": source, "status": status, "headers": fields, "payload-digest":
             _named(source, "WARC-Payload-Digest") or _digest(body),
             "title": " ".join(html.unescape(title[1]).split()) if title else None,
             "links": [html.unescape(next(filter(None, m.groups()), "")) for m in _LINK.finditer(page)]}
    out = []
    for kind, mime, block in (("metadata", "application/json", json.dumps(about, ensure_ascii=False).encode()),
                              ("conversion", "text/plain", plain_text(page).encode("utf-8", "replace"))):
        own, whole = write_record(kind, source, mime, block)
        out.append({"record_type": kind, "record_id": own, "refers_to": _named(source, "WARC-Record-ID"),
                    "target_uri": _named(source, "WARC-Target-URI"), "payload_digest": about["payload-digest"],
                    "block_digest": _digest(block), "record": whole})
    return out


_FIELDS = ("record_type", "record_id", "refers_to", "target_uri", "payload_digest", "block_digest")


def derived_records(archive: DataFrame, record: str = "record") -> DataFrame:
    """Two rows per WARC response in the binary column ``record``: its metadata and its conversion.

    Each has the derived record as it belongs into a file, and its main fields as
    columns. Other record types, nulls and bytes that are no WARC record give no
    rows; repeated rows give repeated records with equal ids; other columns are
    ignored, and an empty table gives an empty result.
    """
    schema = pa.schema([*((f, pa.string()) for f in _FIELDS), ("record", pa.binary())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = [d for r in batch.column(0).slice(at, 500).to_pylist() for d in derive(r)]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archive.select(F.col(record)).mapInArrow(
        convert, ", ".join(f"{f} string" for f in _FIELDS) + ", record binary")
