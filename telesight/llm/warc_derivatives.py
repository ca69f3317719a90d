"""Derive metadata and plain-text records from the HTTP responses of a web archive.

Each response gives two WARC records: ``metadata`` with its headers, title and
links as JSON, and ``conversion`` with its text. Both name the response they
come from in WARC-Refers-To, each names the other in WARC-Concurrent-To, and
they keep the response's date, target and digests. Record ids are derived from
the response's id, so a rerun writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from email.message import Message

import pyarrow as pa
from pyspark.sql import DataFrame

RECORDS = "record_id string, refers_to string, target_uri string, warc_type string, block_digest string, text string, record binary"

#: Elements whose content is not text, and tags that end a line.
HIDDEN = {"script", "style", "noscript", "template", "title"}
BREAKS = set("p div br li ul ol h1 h2 h3 h4 h5 h6 tr table article section nav header footer blockquote pre title".split())

#: What begins a comment, a tag or a declaration, and where an anchor leads.
OPENING = re.compile(r"<(?:!--|(/?)([a-z][a-z0-9]*)|[!?/])", re.I | re.A)
HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^"'\s]+))""", re.I)

#: Bytes that a compressed payload may unpack to.
MOST_PAYLOAD = 256 << 20


def digest(content: bytes) -> str:
    """SHA-1 in base 32, as web archives label blocks and payloads."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def write_record(headers: dict[str, str], block: bytes) -> bytes:
    """A WARC/1.0 record."""
    named = {**headers, "Content-Length": str(len(block))}
    return "".join(["WARC/1.0\r\n", *(f"{k}: {v}\r\n" for k, v in named.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def read_headers(lines: list[str]) -> Message:
    """Header lines as a message: names in any case, repeated ones kept, continued lines joined."""
    headers: list[list[str]] = []
    for line in lines:
        name, colon, value = line.partition(":")
        if line[:1] in (" ", "\t") and headers:
            headers[-1][1] += f" {line.strip()}"
        elif colon:
            headers.append([name.strip(), value.strip()])
    message = Message()
    for name, value in headers:
        message[name] = value
    return message


def read_record(record: bytes) -> tuple[Message, bytes]:
    """The headers and block of a WARC record; ValueError if it is not a whole one."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("no WARC version line")
    headers = read_headers(lines)
    length = headers.get("Content-Length", "")
    if not (length.isascii() and length.isdigit()):
        raise ValueError("Content-Length is no number")
    if len(length) > 18 or int(length) > len(rest):
        raise ValueError("shorter than its Content-Length")
    return headers, rest[: int(length)]


def without_chunks(body: bytes) -> bytes:
    """A chunked body's content. Archives often keep the header but store the content itself, which stays as it is."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n").match(body, at):
        n = int(size[1], 16)
        parts.append(body[size.end() : size.end() + n])
        at = size.end() + n + 2
        if not n:
            break
    return b"".join(parts) if parts else body


def unpacked(body: bytes, encoding: str) -> bytes:
    """A payload without its content encoding; ValueError if that can't be undone."""
    for name in reversed([e.strip().lower() for e in encoding.split(",")]):
        if name in ("", "identity", "utf-8"):
            continue
        if name not in ("gzip", "x-gzip", "deflate"):
            raise ValueError(f"unknown Content-Encoding {name}")
        packed = body[:2] == b"\x1f\x8b" or (body[:1] == b"\x78" and int.from_bytes(body[:2]) % 31 == 0)
        if not packed and name != "deflate":
            continue  # stored without its compression
        unpack = zlib.decompressobj(47 if packed else -15)
        try:
            body = unpack.decompress(body, MOST_PAYLOAD)
        except zlib.error as damaged:
            raise ValueError("damaged compressed payload") from damaged
        if unpack.unconsumed_tail:
            raise ValueError("payload unpacks to too many bytes")
    return body


def read_page(page: str) -> tuple[str | None, list[str], str]:
    """A page's title, links and visible text, one line per block, without empty lines.

    One forward pass: what has no end in the rest of the page is not looked for
    again, so the time grows with the page's length only.
    """
    title, links, parts, at, endless = None, [], [], 0, set()
    while mark := OPENING.search(page, at):
        parts.append(page[at : mark.start()])
        stop = page.find(">", mark.end())
        if stop < 0:  # no tag ends any more
            at = mark.start()
            break
        name, at = (mark[2] or "").lower(), stop + 1
        if mark[0] == "<!--" and "<!--" not in endless:
            end = page.find("-->", mark.end())
            if end < 0:
                endless.add("<!--")
            else:
                at = end + 3
        elif name == "a" and not mark[1] and (link := HREF.search(page, mark.end(), stop)):
            links.append(html.unescape(next(x for x in link.groups() if x is not None)))
        elif name in HIDDEN and not mark[1] and name not in endless:
            end = re.compile(rf"</{name}\s*>", re.I | re.A).search(page, at)
            if end is None:
                endless.add(name)
            else:
                if name == "title" and title is None:
                    title = html.unescape(page[at : end.start()]).strip()
                at = end.end()
                parts.append(" ")
        if name in BREAKS:
            parts.append("\n")
    parts.append(page[at:])
    lines = (" ".join(line.split()) for line in html.unescape("".join(parts)).split("\n"))
    return title, links, "\n".join(filter(None, lines))


def derive(record: bytes) -> list[tuple]:
    """The metadata and conversion records of a response record; none of other records; ValueError if it can't be read."""
    source, block = read_record(record)
    if source.get("WARC-Type", "").lower() != "response":
        return []
    head, _, payload = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("utf-8", "replace").split("\r\n")
    http = read_headers(lines)
    if "chunked" in http.get("Transfer-Encoding", "").lower():
        payload = without_chunks(payload)
    content = unpacked(payload, ",".join(http.get_all("Content-Encoding", [])))
    charset = re.search(r"charset=[\"']?([\w-]+)", http.get("Content-Type", ""), re.I)
    try:
        page = content.decode(charset[1] if charset else "utf-8", "replace")
    except (LookupError, UnicodeError):  # a charset that does not exist or is no text encoding
        page = content.decode("utf-8", "replace")
    source_id = source.get("WARC-Record-ID", "")
    ids = {t: uuid.uuid5(uuid.NAMESPACE_URL, f"{source_id} {t}").urn for t in ("metadata", "conversion")}
    title, links, text = read_page(page)
    about = {
        "Source-Headers": source.items(),
        "HTTP-Status": status,
        "HTTP-Headers": http.items(),
        "Title": title,
        "Links": links,
    }
    contents = {
        "metadata": ("application/json", json.dumps(about, ensure_ascii=False)),
        "conversion": ("text/plain; charset=utf-8", text),
    }
    out = []
    for warc_type, (content_type, text) in contents.items():
        content = text.encode("utf-8", "replace")
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": f"<{ids[warc_type]}>",
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": f"<{ids['conversion' if warc_type == 'metadata' else 'metadata']}>",
            **{k: source[k] for k in ("WARC-Target-URI", "WARC-Date") if k in source},
            "WARC-Payload-Digest": source.get("WARC-Payload-Digest") or digest(payload),
            "WARC-Block-Digest": digest(content),
            "Content-Type": content_type,
        }
        out.append(
            (headers["WARC-Record-ID"], source_id, source.get("WARC-Target-URI"), warc_type, headers["WARC-Block-Digest"], text, write_record(headers, content))
        )
    return out


def _rows(responses: DataFrame, rows_of: Callable[[bytes], list[tuple]], schema: str) -> DataFrame:
    """The rows that ``rows_of`` gives for every record that is neither null nor empty."""
    fields = [field.split() for field in schema.split(", ")]
    names, types = [name for name, _ in fields], [pa.binary() if kind == "binary" else pa.string() for _, kind in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for record in batch.column(0) if record.as_py() for row in rows_of(record.as_py())]
            columns = list(zip(*rows, strict=True)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return responses.select("record").mapInArrow(run, schema)


def derived_records(responses: DataFrame) -> DataFrame:
    """The metadata and conversion record of every response record.

    Needs ``record``, a whole WARC record as bytes; other columns are ignored.
    Null and empty records, records of other types and an empty table give
    nothing, nor do records that can't be read: ``unreadable_records`` lists
    those. Repeated records give repeated results. WARC-Payload-Digest is the
    source's; if it has none, it is computed from the source's payload, without
    chunks but compressed as it was sent.
    """

    def derived(record: bytes) -> list[tuple]:
        try:
            return derive(record)
        except ValueError:
            return []

    return _rows(responses, derived, RECORDS)


def unreadable_records(responses: DataFrame) -> DataFrame:
    """record and problem of every record from which nothing could be derived because it can't be read."""

    def problem(record: bytes) -> list[tuple]:
        try:
            derive(record)
        except ValueError as found:
            return [(record, str(found))]
        return []

    return _rows(responses, problem, "record binary, problem string")
