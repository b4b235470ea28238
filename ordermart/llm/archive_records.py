"""Derived web archive records: metadata and plain text for archived responses.

Every response record gives two records that refer to it by its identifier: a
``metadata`` record with all its headers and what its page says, and a ``conversion``
record with the page as plain text.  Identifiers are computed from the source's,
so a repeated run or a retried task writes the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.main_text import visible_text

_LINK = re.compile(r"""<a\s[^>]*?href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
_TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.IGNORECASE | re.DOTALL)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.IGNORECASE)
_BREAK = re.compile(r"\s*[\r\n]\s*")

_TEXT_TYPE = re.compile(r"text/|application/(?:[a-z.+-]*\+)?(?:xhtml|xml|json|javascript)\b")

SHAPE = (
    "record_id string, warc_type string, refers_to string, target_uri string, warc_date string, content_type string, "
    "block_digest string, content_length long, block binary, record binary"
)

_ARROW = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
_COLUMNS = pa.schema([(name, _ARROW[kind]) for name, kind in (c.split() for c in SHAPE.split(", "))])


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as archives label digests."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def last(headers: list[tuple[str, str]], name: str) -> str:
    """The value of the last header called ``name``; empty if there is none."""
    return next((v for k, v in reversed(headers) if k == name), "")


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, all headers in order with lower-case names, and the payload: the body without its transfer coding."""
    head, _, body = block.partition(b"\r\n\r\n")
    # A line that starts with white space goes on with the header before it.
    status, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("latin-1")).split("\r\n")
    headers = [(k.strip().lower(), v.strip()) for k, colon, v in (line.partition(":") for line in lines) if colon]
    if "chunked" in last(headers, "transfer-encoding").lower():
        parts, rest = [], body
        while match := re.match(rb"\s*([0-9a-fA-F]+)[^\r\n]*\r\n", rest):
            n = int(match[1], 16)
            parts.append(rest[match.end() : match.end() + n])
            rest = rest[match.end() + n :] if n else b""
        body = b"".join(parts) if parts else body
    return status, headers, body


def unpacked(headers: list[tuple[str, str]], payload: bytes) -> bytes:
    """The payload with its content coding undone."""
    if last(headers, "content-encoding").lower() in ("gzip", "x-gzip"):
        try:
            return gzip.decompress(payload)
        except (OSError, EOFError, zlib.error):
            pass  # servers mislabel plain bodies
    return payload


def is_text(headers: list[tuple[str, str]], body: bytes) -> bool:
    """Whether a body can be read as text: by its content type, or if it names none by having no zero bytes."""
    kind = last(headers, "content-type").partition(";")[0].strip().lower()
    return bool(_TEXT_TYPE.match(kind)) if kind else b"\0" not in body[:1024]


def decoded(headers: list[tuple[str, str]], body: bytes) -> str:
    """The body as text, in the charset that its header or first lines name, else UTF-8."""
    named = _CHARSET.search(last(headers, "content-type")) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _record(kind: str, source: dict, block: bytes, content_type: str) -> dict:
    number = uuid.uuid5(uuid.NAMESPACE_URL, f"{source['record_id']} {kind}")
    row = {
        "record_id": f"<urn:uuid:{number}>",
        "warc_type": kind,
        "refers_to": source["record_id"],
        "target_uri": source["target_uri"],
        "warc_date": source["warc_date"],
        "content_type": content_type,
        "block_digest": digest(block),
        "content_length": len(block),
        "block": block,
    }
    named = (
        ("WARC-Type", kind),
        ("WARC-Record-ID", row["record_id"]),
        ("WARC-Refers-To", row["refers_to"]),
        ("WARC-Target-URI", row["target_uri"]),
        ("WARC-Date", row["warc_date"]),
        ("WARC-Block-Digest", row["block_digest"]),
        ("Content-Type", content_type),
        ("Content-Length", str(len(block))),
    )
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in named if v is not None)
    return row | {"record": head.encode() + b"\r\n" + block + b"\r\n\r\n"}


def derived(source: dict) -> list[dict]:
    """The metadata record of one response, and the conversion record if its body is text."""
    block = source["block"] or b""
    status, headers, payload = split_response(block)
    body = unpacked(headers, payload)
    readable = is_text(headers, body)
    page = decoded(headers, body) if readable else ""
    title = _TITLE.search(page)
    fields = [("http-status", status), ("source-block-digest", source["block_digest"] or digest(block)), ("source-payload-digest", digest(payload))]
    fields += [(f"http-{k}", v) for k, v in headers]
    fields += [("title", " ".join(title[1].split()))] if title else []
    links = dict.fromkeys(a or b or c for a, b, c in _LINK.findall(page))
    for link in links:
        try:
            fields.append(("outlink", urljoin(source["target_uri"] or "", link)))
        except ValueError:
            fields.append(("outlink", link))
    about = "".join(f"{k}: {_BREAK.sub(' ', v.strip())}\r\n" for k, v in fields).encode("utf-8", "replace")
    records = [_record("metadata", source, about, "application/warc-fields")]
    if readable:
        text = visible_text(page).encode("utf-8", "replace")
        records.append(_record("conversion", source, text, "text/plain; charset=utf-8"))
    return records


def _derive(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = [r for source in batch.slice(at, 500).to_pylist() for r in derived(source)]
            yield pa.RecordBatch.from_pylist(rows, _COLUMNS)


def derive_records(responses: DataFrame) -> DataFrame:
    """A ``metadata`` record for every response record, and a ``conversion`` record for each with a text.

    ``responses`` has ``record_id``, ``target_uri``, ``warc_date``,
    ``block_digest`` and ``block`` (the HTTP message); other columns are not
    read.  ``record`` holds a finished record: joined end to end they make a
    file.  A NULL or empty block gives an empty text; NULL headers are left out.
    Repeated responses give repeated records with equal identifiers.
    """
    columns = [F.col(c).cast("string") for c in ("record_id", "target_uri", "warc_date", "block_digest")]
    return responses.select(*columns, F.col("block").cast("binary")).mapInArrow(_derive, SHAPE)
