"""Find secrets in documents: by how they are written, and by what they decode to.

Three patterns find assigned passwords and tokens, access keys and long hex
numbers. Text in base64 or hex is also decoded, and counts as a secret only if
its structure holds: a private key whose nested lengths fit exactly, or a
signed token whose header names its algorithm. That finds keys that no pattern
names and leaves random letters alone.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of findings, in the order in which those that start together are listed.
KINDS = ("assign", "access", "hex", "private_key", "signed_token")

ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGNED_WORDS = ("passw", "secret", "token", "api")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_NUMBER = re.compile(r"[0-9a-f]{16,}")

#: Base64 or hex, also broken into lines as in key files, or with the two characters ``\n`` as in JSON. It starts
#: where a run of such characters starts, so a long run is read once.
ENCODED = re.compile(r"(?<![A-Za-z0-9+/])(?:(?<=\\)n)?([A-Za-z0-9+/]{40,}+(?:(?:\\n|\r?\n)[A-Za-z0-9+/]++)*+)")
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(ey[A-Za-z0-9_-]{10,}+)\.([A-Za-z0-9_-]{2,}+)\.[A-Za-z0-9_-]*+")

INTEGER, BITS, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x03, 0x04, 0x06, 0x30
OPENSSH = b"openssh-key-v1\0"


def _element(data: bytes, at: int, stop: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the content of the DER element at ``at``, or None if it doesn't fit before ``stop``."""
    if at + 2 > stop:
        return None
    tag, length, start = data[at], data[at + 1], at + 2
    if length & 0x80:
        width = length & 0x7F
        if not 1 <= width <= 4 or start + width > stop:
            return None
        length, start = int.from_bytes(data[start : start + width]), start + width
    return (tag, start, start + length) if start + length <= stop else None


def _elements(data: bytes, start: int, stop: int) -> list[tuple[int, int, int]] | None:
    """The elements that fill ``start`` to ``stop`` exactly, or None."""
    found = []
    while start < stop:
        element = _element(data, start, stop)
        if element is None:
            return None
        found.append(element)
        start = element[2]
    return found


def der_private_key(data: bytes) -> int | None:
    """Length in bytes of the private key that ``data`` starts with: RSA, DSA, EC or PKCS #8, encrypted or not."""
    whole = _element(data, 0, len(data))
    if whole is None or whole[0] != SEQUENCE:
        return None
    parts = _elements(data, whole[1], whole[2])
    if not parts:
        return None
    tags = [tag for tag, _, _ in parts]
    algorithm = next((p for p in parts[:2] if p[0] == SEQUENCE), None)
    named = algorithm and (_elements(data, algorithm[1], algorithm[2]) or [(0, 0, 0)])[0][0] == OBJECT_ID
    version = tags[0] == INTEGER and parts[0][2] - parts[0][1] == 1 and data[parts[0][1]] <= 1
    is_key = (
        (version and tags[1:3] == [SEQUENCE, OCTETS] and named)  # PKCS #8
        or (tags == [SEQUENCE, OCTETS] and named)  # PKCS #8, encrypted
        or (version and len(tags) >= 6 and set(tags[:9]) == {INTEGER})  # RSA and DSA
        or (version and tags[1:2] == [OCTETS] and parts[1][2] - parts[1][1] >= 16 and all(t in (0xA0, 0xA1) for t in tags[2:]))  # EC
    )
    return whole[2] if is_key else None


def openssh_private_key(data: bytes) -> int | None:
    """Length in bytes of the OpenSSH private key that ``data`` starts with."""
    if not data.startswith(OPENSSH):
        return None

    def after_text(at: int) -> int:
        return at + 4 + int.from_bytes(data[at : at + 4]) if at + 4 <= len(data) else len(data) + 1

    at = after_text(after_text(after_text(len(OPENSSH))))  # cipher, key derivation and its options
    keys = int.from_bytes(data[at : at + 4])
    if at + 4 > len(data) or not 1 <= keys <= 16:
        return None
    at += 4
    for _ in range(keys + 1):  # the public keys and the private part
        at = after_text(at)
    return at if at <= len(data) else None


def _key_end(encoded: str) -> int | None:
    """Characters of ``encoded`` that hold a private key, or None."""
    places = [i for i, c in enumerate(encoded) if c not in "\r\n\\"] if "\n" in encoded or "\\" in encoded else None
    if places is not None:  # in "\n" as two characters, the n is no letter of the code either
        places = [i for i in places if not (encoded[i] == "n" and i and encoded[i - 1] == "\\")]
        plain = "".join(encoded[i] for i in places)
    else:
        plain = encoded
    is_hex = re.fullmatch(r"[0-9a-fA-F]+", plain) is not None
    try:
        data = bytes.fromhex(plain[: len(plain) // 2 * 2]) if is_hex else base64.b64decode(plain + "A" * (-len(plain) % 4))
    except (ValueError, binascii.Error):
        return None
    size = der_private_key(data) or openssh_private_key(data)
    if size is None:
        return None
    letters = 2 * size if is_hex else -(-4 * size // 3)
    if letters > len(plain):
        return None
    return letters if places is None else places[letters - 1] + 1


def _names_algorithm(header: str) -> bool:
    try:
        read = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(read, dict) and isinstance(read.get("alg"), str)


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Start, end (excluded) and kind of every finding, sorted by start, then in the order of ``KINDS``."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGNED_WORDS):
        found += [(*m.span(), "assign") for m in ASSIGNED.finditer(text) if len(m[1]) >= 12]
    found += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX_NUMBER.finditer(text)]
    for m in ENCODED.finditer(text):
        end = _key_end(m[1])
        if end is not None:
            found.append((m.start(1), m.start(1) + end, "private_key"))
    if "ey" in text:
        found += [(*m.span(), "signed_token") for m in SIGNED_TOKEN.finditer(text) if _names_algorithm(m[1])]
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[2])))


def scan_secrets(documents: DataFrame) -> DataFrame:
    """doc_id and the ``secrets`` of every document: kind, start and stop in characters, stop excluded.

    Needs doc_id and text; other columns are ignored. A null or empty text has
    none, an empty table gives an empty result, and repeated rows are scanned
    each on their own.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": k, "start": a, "stop": b} for a, b, k in find_secrets(t.as_py() or "")] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)], names=["doc_id", "secrets"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, secrets array<struct<kind:string,start:long,stop:long>>"
    )
