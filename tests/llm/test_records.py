"""Formatted conversations and web-archive records read back exactly."""

from __future__ import annotations

import gzip
import json
import random
import time
import zlib

from telesight.llm import chat_format, warc_derivatives


def test_marks_inside_texts_are_read_back():
    rng = random.Random(1)
    # Made-up turns built from the template's own marks.
    parts = ["\\", "#", "##", "<", "/turn>", "</turn>", "### ", ":", " ", "\n", "a", ": "]
    make = lambda k: "".join(rng.choices(parts, k=rng.randint(0, k)))
    for _ in range(5000):
        turns = [(make(5), make(9)) for _ in range(3)]
        assert chat_format.read_turns(chat_format.format_turns(turns)[0]) == turns


def test_the_best_branch_is_formatted(spark):
    # A made-up reply tree: 1 has the replies 2 and 3, and 3 has the reply 4.
    rows = [(1, 1, None, "user", "q", 1.0), (1, 2, 1, "assistant", "bad", 0.0), (1, 3, 1, "assistant", "good", 2.0), (1, 4, 3, "user", None, 2.0), (2, 1, 9, None, "alone", None), (3, 1, 2, "user", "x", 0.0), (3, 2, 1, "user", "y", 0.0)]
    messages = spark.createDataFrame(rows, "conv_id long, node long, parent long, role string, text string, score double")
    got = {(r.conv_id, r.branch): (chat_format.read_turns(r.formatted), [r.formatted[s.start : s.stop] for s in r.loss_spans]) for r in chat_format.format_conversations(messages, branches=2).collect()}
    assert got == {
        (1, 1): ([("user", "q"), ("assistant", "good"), ("user", "")], ["good"]),
        (1, 2): ([("user", "q"), ("assistant", "bad")], ["bad"]),
        (2, 1): ([("", "alone")], []),
    }


def test_long_conversations_keep_every_turn_in_order(spark):
    turns = spark.createDataFrame([(5, i, "user" if i % 2 else "assistant", str(i)) for i in range(70)], "conv_id long, turn long, role string, text string")
    row = chat_format.format_conversations(chat_format.turns_as_replies(turns)).first()
    assert [t for _, t in chat_format.read_turns(row.formatted)] == [str(i) for i in range(70)]


def test_derived_records_refer_to_their_response(spark):
    page = "<html><head><title>A &amp; B</title></head><body><p>One</p><script>no()</script><a href='/x'>two</a></body></html>".encode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=none-such\r\n\r\n" + page
    headers = {"WARC-Type": "response", "WARC-Record-ID": "<urn:a>", "WARC-Target-URI": "http://a.example/", "WARC-Payload-Digest": "sha1:X"}
    records = spark.createDataFrame([(warc_derivatives.write_record(headers, block),), (None,), (b"",)], "record binary")
    rows = {r.warc_type: r for r in warc_derivatives.derived_records(records).collect()}
    assert rows["conversion"].text == "One\ntwo" and len(rows) == 2
    for r in rows.values():
        named, content = warc_derivatives.read_record(bytes(r.record))
        assert named["WARC-Refers-To"] == "<urn:a>" and named["WARC-Payload-Digest"] == "sha1:X"
        assert content == r.text.encode() and named["WARC-Block-Digest"] == warc_derivatives.digest(content)
    assert warc_derivatives.read_record(bytes(rows["metadata"].record))[0]["WARC-Concurrent-To"] == rows["conversion"].record_id


def response(http: str, body: bytes, name: str = "WARC-Record-ID") -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{http}\r\n".encode() + body
    return warc_derivatives.write_record({"WARC-Type": "response", name: "<urn:a>"}, block)


def test_payloads_are_unpacked_and_repeated_headers_kept():
    page = "<title>T</title><p>Grüße</p><a class=x href='/y?a=1&amp;b=2'>z</a>".encode()
    chunked = b"5;x=1\r\n" + page[:5] + b"\r\n" + f"{len(page) - 5:x}\r\n".encode() + page[5:] + b"\r\n0\r\n\r\n"
    cases = [
        ("", page),
        ("content-encoding: gzip\r\n", gzip.compress(page)),
        ("Content-Encoding: gzip\r\n", page),  # stored without its compression
        ("Content-Encoding: deflate\r\n", zlib.compress(page)),
        ("Content-Encoding: deflate\r\n", zlib.compress(page, wbits=-15)),
        ("Transfer-Encoding: chunked\r\n", chunked),
        ("Transfer-Encoding: chunked\r\n", page),
    ]
    for http, body in cases:
        metadata, conversion = warc_derivatives.derive(response(f"Set-Cookie: a\r\nSet-Cookie: b\r\n{http}", body, "warc-record-id"))
        about = json.loads(metadata[5])
        assert conversion[5] == "Grüße\nz" and about["Title"] == "T" and about["Links"] == ["/y?a=1&b=2"]
        assert metadata[1] == "<urn:a>" and about["HTTP-Headers"][:2] == [["Set-Cookie", "a"], ["Set-Cookie", "b"]]


def test_unreadable_records_are_set_apart(spark):
    good = response("", b"<p>x</p>")
    damaged = response("Content-Encoding: gzip\r\n", b"\x1f\x8b" + b"\xff" * 20)
    bad = {
        b"no archive": "no WARC version line",
        good.replace(b"Content-Length: ", b"Content-Length: x"): "Content-Length is no number",
        good[:-9]: "shorter than its Content-Length",
        damaged: "damaged compressed payload",
        response("Content-Encoding: br\r\n", b"x"): "unknown Content-Encoding br",
    }
    other = warc_derivatives.write_record({"WARC-Type": "request"}, b"GET / HTTP/1.1\r\n\r\n")
    records = spark.createDataFrame([(r, 1) for r in (*bad, good, other, None, b"")], "record binary, text int")
    assert warc_derivatives.derived_records(records).count() == 2
    assert {bytes(r.record): r.problem for r in warc_derivatives.unreadable_records(records).collect()} == bad
    assert warc_derivatives.derived_records(records.limit(0)).count() == 0


def test_pages_without_ends_take_linear_time():
    began = time.monotonic()
    for part in ("<title>", "<script>", "<!--", "<a ", "<a href='", "<", "</script", "<a href="):
        warc_derivatives.read_page(part * 200_000)
    assert time.monotonic() - began < 20
    assert warc_derivatives.read_page("a < b<br>c<script>x</SCRIPT >d<!-- <p> -->e<style>f")[2] == "a < b\nc d" + "ef"
