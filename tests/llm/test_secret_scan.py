"""Secrets by pattern and by structure. All keys and tokens here are made up for the tests and open nothing."""

from __future__ import annotations

import base64
import json
import random
import re

import pytest

from telesight.llm.secret_scan import der_private_key, find_secrets, scan_secrets


def der(tag, *content):
    body = b"".join(content)
    size = len(body)
    head = bytes([size]) if size < 128 else bytes([0x82, size >> 8, size & 255])
    return bytes([tag]) + head + body


def number(size, seed=1):
    return der(0x02, b"\1" + random.Random(seed).randbytes(size - 1))


VERSION = der(0x02, b"\0")
NAMED = der(0x30, der(0x06, b"\x2a\x86\x48"), b"\x05\x00")
RSA = der(0x30, VERSION, *(number(n, n) for n in (128, 3, 127, 64, 63, 62, 61, 60)))
PKCS8 = der(0x30, VERSION, NAMED, der(0x04, RSA))
ENCRYPTED = der(0x30, NAMED, der(0x04, b"x" * 99))
EC = der(0x30, der(0x02, b"\1"), der(0x04, b"k" * 32), der(0xA0, b"\x06\x01\x2a"))
PUBLIC = der(0x30, NAMED, der(0x03, b"\0" + RSA))


def text_of(x):
    return len(x).to_bytes(4) + x


OPENSSH = b"openssh-key-v1\0" + text_of(b"none") * 2 + text_of(b"") + (1).to_bytes(4) + text_of(b"p" * 51) + text_of(b"s" * 136)
KEYS = {"rsa": RSA, "pkcs8": PKCS8, "encrypted": ENCRYPTED, "ec": EC, "openssh": OPENSSH}


def wrapped(data, line_end="\n"):
    code = base64.b64encode(data).decode()
    return line_end.join(code[i : i + 64] for i in range(0, len(code), 64))


def keys_in(text):
    return [text[a:b] for a, b, kind in find_secrets(text) if kind == "private_key"]


@pytest.mark.parametrize("name", KEYS)
def test_private_keys_are_found_in_every_writing(name):
    data = KEYS[name]
    plain = base64.b64encode(data).decode().rstrip("=")
    assert keys_in(f"é {plain} end") == [plain]
    for line_end in ("\n", "\r\n", "\\n"):
        lines = wrapped(data, line_end).rstrip("=")
        assert keys_in(f"-----BEGIN PRIVATE KEY-----{line_end}{lines}{line_end}-----END PRIVATE KEY-----") == [lines]
    assert keys_in(f"x={data.hex()}") == [data.hex()]


def test_other_codes_are_left_alone():
    rng = random.Random(2)
    assert keys_in(base64.b64encode(PUBLIC).decode()) == []
    assert keys_in(wrapped(RSA[:-1])) == []  # cut short, so the lengths don't fit
    assert der_private_key(RSA[:5] + b"\x7f" + RSA[6:]) is None
    for _ in range(300):
        data = rng.randbytes(rng.randint(30, 200))
        assert keys_in(base64.b64encode(data).decode()) == keys_in(base64.b64encode(b"\x30\x82" + data).decode()) == []


def test_signed_tokens_need_a_header_that_names_an_algorithm():
    code = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    good, bad = f"{code({'alg': 'HS256'})}.{code({'sub': 'a'})}.c2ln", f"{code({'kid': 'HS256'})}.{code({'sub': 'a'})}.c2ln"
    found = find_secrets(f"漢 {good} and {bad}")
    assert found == [(2, 2 + len(good), "signed_token")]


def by_definition(text):
    """The three patterns as they are defined: all matches are taken, then short ones go."""
    either = lambda word: "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)
    names = "|".join(either(w) for w in ("password", "passwd", "secret", "token", "api_?key"))
    assign = re.compile("(" + names + r""")["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(*m.span(), "assign") for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return set(found)


def test_patterns_follow_their_definition():
    rng = random.Random(4)
    parts = ["token", "Secret", "PASSWD", "api_key", "ApiKey", "password", ":", "=", " ", '"', "'", "ab12", "abcdef012345", "AKIA", "Z9", "ZZZZZZZZZZZZZZ", "ſecret", "toKen", "é", "\n", "-"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert {f for f in find_secrets(text) if f[2] in ("assign", "access", "hex")} == by_definition(text)


def test_long_texts_are_read_once():
    for text in ("ey" * 500_000, "M" * 1_000_000, "A\n" * 400_000, "a" * 1_000_000 + "!", ("Q" * 50 + "\n") * 20_000, "token" * 200_000):
        assert len(find_secrets(text)) <= 1


def test_scan_of_odd_rows(spark):
    schema = "doc_id long, text string, secrets string, kind string"
    rows = [(1, None, "", ""), (2, "", "", ""), (3, "token=abcdefghijkl", "", ""), (3, "token=abcdefghijkl", "", ""), (None, "x", None, None)]
    got = sorted((r.doc_id or 0, [tuple(s) for s in r.secrets]) for r in scan_secrets(spark.createDataFrame(rows, schema)).collect())
    assert got == [(0, []), (1, []), (2, []), (3, [("assign", 0, 18)]), (3, [("assign", 0, 18)])]
    assert scan_secrets(spark.createDataFrame([], schema)).collect() == []
