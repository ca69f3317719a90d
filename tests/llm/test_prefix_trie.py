"""The conversation trie against a plain Python count of all openings."""

from __future__ import annotations

import hashlib
import random

import pytest

from telesight.llm import prefix_trie
from telesight.llm.prefix_trie import two_fattest

SCHEMA = "conv_id long, turn long, role string, text string, first string, depth string"


def expected(conversations):
    """All openings of conversations given as lists of (role, text)."""
    members, ends = {}, {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    children, leaves, saved = {}, {}, {}
    for opening in sorted(members, key=len, reverse=True):
        under = children.get(opening, [])
        leaves[opening] = sum(leaves[c] for c in under) or 1
        size = len(opening[-1][1].encode()) if opening else 0
        saved[opening] = (len(members[opening]) - 1) * size + sum(saved[c] for c in under)
        if opening:
            children.setdefault(opening[:-1], []).append(opening)
    return sorted(
        (
            min(convs), len(o), min(members[o[:-1]]) if o else -1, len(convs), len(children.get(o, [])), leaves[o], saved[o],
            hashlib.sha256(",".join(map(str, sorted(ends.get(o, [])))).encode()).hexdigest(),
        )
        for o, convs in members.items()
    )


def as_rows(df):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *tuple(r)[3:]) for r in df.collect())


def check(spark, conversations, **names):
    rows = [(c, i, r, t, "own", "own") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert as_rows(prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)) == expected(conversations)


def test_two_fattest_numbers(spark):
    pairs = [(a, b) for a in range(40) for b in range(a + 1, 41)]
    got = spark.createDataFrame(pairs, "a long, b long").select("a", "b", two_fattest(*map(prefix_trie.F.col, "ab")).alias("f")).collect()
    assert all(r.f == max(range(r.a + 1, r.b + 1), key=lambda x: x & -x) for r in got)


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_of_random_conversations(spark, seed):
    # Made-up turns of few kinds, so that openings are shared, split and ended at every depth.
    rng = random.Random(seed)
    kinds = [("user", "a"), ("user", "éé"), ("assistant", "a"), ("", "")]
    conversations = {0: []} | {i: rng.choices(kinds, weights=[9, 2, 1, 1], k=rng.randint(0, 14)) for i in range(1, 250)}
    conversations |= {1000 + i: conversations[5] for i in range(1200)}  # a large group of copies
    check(spark, conversations)


def test_chains_and_single_conversations(spark):
    long = [("user", str(i % 7)) for i in range(40)]
    check(spark, {i: long[:i] for i in range(41)})
    check(spark, {7: []})
    check(spark, {7: long, 9: long[:20] + [("x", "y")], 8: long[:20] + [("x", "y"), ("x", "z")]})


def test_odd_rows(spark):
    rows = [(1, None, None, "x", "", ""), (1, 2, "user", None, "", ""), (1, 2, "user", None, "", ""), (2, 0, "", "x", "", ""), (None, 0, "a", "b", "", "")]
    got = as_rows(prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)))
    assert got == expected({1: [("", "x"), ("user", ""), ("user", "")], 2: [("", "x")]})
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
