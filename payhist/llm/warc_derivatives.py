"""Derivatives of WARC response records: a metadata record and a plain-text conversion record for each.

Both refer to the response by its record id and keep its target, date and
digests, so a text can be traced to the bytes that it came from.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payhist.llm.markup import text_lines
from payhist.session import ship_package

VERSION = "WARC/1.1"
_CHARSET = re.compile(rb"charset\s*=\s*[\"']?\s*([\w.:-]+)", re.I)
_TEXT_TYPES = ("text/", "application/xhtml+xml", "application/xml", "application/json")
#: Bytes that a compressed body may grow to for each of its own, and at least.
_GROWTH, _LEAST = 1000, 1 << 20
#: Compressed bytes that are read at a time.
_BLOCK = 1 << 16
_CHUNK_SIZE = re.compile(rb"[0-9a-fA-F]+[ \t]*(;[^\r\n]*)?\r\n")
OUTPUT = ("record_type string, record_id string, refers_to string, target_uri string, warc_date string, "
          "source_payload_digest string, source_block_digest string, digest_ok boolean, block_digest string, "
          "content_length long, text string, record binary, problem string")
_COLUMNS = [c.split()[0] for c in OUTPUT.split(", ")]


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as WARC files label it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def header_fields(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, fields in order and what follows the empty line; folded lines continue their field."""
    head, _, rest = block.partition(b"\r\n\r\n")
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    fields = [(name.strip(), value.strip()) for name, colon, value in (line.partition(":") for line in lines[1:]) if colon]
    return lines[0], fields, rest


def _first(fields: list[tuple[str, str]], name: str) -> str | None:
    return next((v for k, v in fields if k.lower() == name.lower()), None)


def _unchunked(body: bytes) -> bytes:
    """The joined chunks; a body that does not begin with a chunk's size was joined before it was stored."""
    if not _CHUNK_SIZE.match(body):
        return body
    out, at = [], 0
    while head := _CHUNK_SIZE.match(body, at):
        size = int(head[0].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[head.end():head.end() + size])
        at = head.end() + size + 2
    raise ValueError("chunked body is broken or ends early")


def _inflated(body: bytes, coding: str) -> bytes:
    """All members of a compressed body; what follows them and is no member is left out."""
    out, at, left = [], 0, max(_LEAST, _GROWTH * len(body))
    while at < len(body) and (not at or ("gzip" in coding and body.startswith(b"\x1f\x8b", at))):
        reader = zlib.decompressobj(47 if "gzip" in coding or body[:1] == b"\x78" else -15)
        while not reader.eof and at < len(body):
            block = body[at:at + _BLOCK]
            out.append(reader.decompress(block, max(left, 1)))
            left -= len(out[-1])
            if left < 0 or reader.unconsumed_tail:
                raise ValueError(f"{coding} body grows too large")
            at += len(block) - len(reader.unused_data)
        if not reader.eof:
            raise ValueError(f"{coding} body ends early")
    return b"".join(out)


def decoded_body(fields: list[tuple[str, str]], body: bytes) -> bytes:
    """The body without transfer and content encodings; raises ValueError for one that cannot be undone."""
    if "chunked" in (_first(fields, "Transfer-Encoding") or "").lower():
        body = _unchunked(body)
    coding = (_first(fields, "Content-Encoding") or "identity").lower()
    if coding in ("gzip", "x-gzip", "deflate"):
        try:
            body = _inflated(body, coding)
        except zlib.error as e:
            raise ValueError(f"{coding} body: {e}") from e
    elif coding != "identity":
        raise ValueError(f"unsupported encoding {coding}")
    return body


def body_text(kind: str, body: bytes) -> str:
    """Plain text of a decoded body: one line for each block of a page, other text as it is."""
    named = _CHARSET.search(kind.encode()) or _CHARSET.search(body[:2048])
    try:
        page = body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        page = body.decode("utf-8", "replace")
    if "html" not in kind.lower():
        return page
    return "\n".join(text_lines(page))


def build_record(kind: str, source_id: str, content_type: str, block: bytes, fields: list[tuple[str, str | None]]) -> tuple[str, bytes]:
    """Id and bytes of a new record; the id follows from the source's id and the kind, so reruns agree."""
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {kind}')}>"
    head = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", source_id), *fields,
            ("WARC-Block-Digest", digest(block)), ("Content-Type", content_type), ("Content-Length", str(len(block)))]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head if v is not None)
    return record_id, f"{VERSION}\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def derive(record: bytes | None) -> list[dict]:
    """The derivatives of one record."""
    version, fields, rest = header_fields(record or b"")
    source_id = _first(fields, "WARC-Record-ID")
    if not version.startswith("WARC/") or not source_id:
        return [{"problem": "not a WARC record"}]
    if (_first(fields, "WARC-Type") or "").lower() != "response":
        return []
    size = _first(fields, "Content-Length")
    block = rest[:int(size)] if size and size.isdecimal() else rest.removesuffix(b"\r\n\r\n")
    status, headers, body = header_fields(block)
    target, date = _first(fields, "WARC-Target-URI"), _first(fields, "WARC-Date")
    payload_digest, block_digest = _first(fields, "WARC-Payload-Digest"), _first(fields, "WARC-Block-Digest")
    checks = [said == digest(data) for said, data in ((payload_digest, body), (block_digest, block))
              if said and said.lower().startswith("sha1:")]
    shared = {"refers_to": source_id, "target_uri": target, "warc_date": date, "source_payload_digest": payload_digest,
              "source_block_digest": block_digest, "digest_ok": all(checks) if checks else None}
    kind, problem, text = _first(headers, "Content-Type") or "", None, None
    if not kind or kind.lower().startswith(_TEXT_TYPES):
        try:
            text = body_text(kind or "text/html", decoded_body(headers, body))
        except ValueError as e:
            problem = str(e)
    about = [("source-status", status), ("source-payload-digest", payload_digest), ("source-block-digest", block_digest),
             ("conversion-problem", problem), *((f"source-header-{k.lower()}", v) for k, v in headers)]
    links = [("WARC-Target-URI", target), ("WARC-Date", date)]
    out = []
    for name, content_type, data in (
            ("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in about if v is not None)),
            ("conversion", "text/plain; charset=utf-8", text)):
        if data is not None:
            block = data.encode("utf-8", "replace")
            record_id, whole = build_record(name, source_id, content_type, block, links)
            out.append(shared | {"record_type": name, "record_id": record_id, "block_digest": digest(block), "text": data,
                                 "content_length": len(block), "record": whole, "problem": problem})
    return out


def derive_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Derivative records of a table of whole WARC records (bytes, not compressed).

    Each response gives a ``metadata`` record with its HTTP status, headers and
    digests, and, if its content is text that can be decoded, a ``conversion``
    record with the plain text.  ``record`` holds the new record's bytes, which
    can be written to a WARC file as they are; ``digest_ok`` tells whether the
    source's SHA-1 digests are right (null if it has none).  Records of other
    types give nothing.  Null values and bytes that are no WARC record give one row
    with a ``problem`` and nulls, so they can be counted.  Repeated records give
    repeated derivatives.  Other columns are ignored.
    """
    ship_package(records.sparkSession)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i in range(0, len(frame), 500):
                rows = [r for record in frame["record"].iloc[i:i + 500] for r in derive(record)]
                yield pd.DataFrame(rows, columns=_COLUMNS, dtype=object)

    return records.select(F.col(record_col).alias("record")).mapInPandas(run, OUTPUT)
