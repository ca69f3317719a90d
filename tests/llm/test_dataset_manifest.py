"""The manifest against a plain Python tree."""

from __future__ import annotations

import hashlib

import pytest

from telesight.llm import dataset_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, low string, digest string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    """The root's digest and, for every leaf, its siblings from the leaf up."""
    proofs, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, merged = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at : at + 16]
            for k, leaves in enumerate(groups[at : at + 16]):
                for leaf in leaves:
                    proofs[leaf] += run[:k] + run[k + 1 :]
            parents.append(h(*run))
            merged.append(sum(groups[at : at + 16], []))
        nodes, groups = parents, merged
    return nodes[0], proofs


def expected(rows):
    sources = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0], h(*map(written, r[:5])))):
        sources.setdefault(row[1], []).append((row[0], h(*map(written, row[:5]))))
    subtrees = [tree([leaf for _, leaf in leaves]) for leaves in sources.values()]
    root, top_proofs = tree([subroot for subroot, _ in subtrees])
    return sorted(
        (doc_id, leaf, subroot, root, h(*proof, *top))
        for leaves, (subroot, proofs), top in zip(sources.values(), subtrees, top_proofs, strict=True)
        for (doc_id, leaf), proof in zip(leaves, proofs, strict=True)
    )


def made_rows(sizes):
    """Made-up documents, ``sizes`` of them for each source, with nulls and odd texts among them."""
    rows, texts = [], ["Some Text", None, "", "é漢\\n", "x" * 5000]
    for source, size in sizes.items():
        rows += [(len(rows) + i, source, None if i % 3 else "en", i, texts[i % 5], "own", "own") for i in range(size)]
    return rows


@pytest.mark.parametrize(
    "sizes",
    [
        {None: 1}, {"a": 2}, {"a": 16}, {"b": 17, None: 1, "a": 300, "É": 16, "": 33},
        {f"s{i}": 1 + i % 3 for i in range(40)} | {"hot": 4200},
    ],
    ids=["one", "two", "run", "mixed", "many-sources"],
)
def test_manifest_matches_a_plain_tree(spark, sizes):
    rows = made_rows(sizes)
    documents = spark.createDataFrame(rows[::-1], SCHEMA)
    got = dataset_manifest.verify(dataset_manifest.record(documents), documents).collect()
    assert sorted(tuple(r)[:5] for r in got) == expected(rows)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_changed_missing_and_new_documents(spark):
    rows = made_rows({"a": 40, "b": 3})
    manifest = dataset_manifest.record(spark.createDataFrame(rows, SCHEMA))
    now = [(*r[:4], "changed" if r[0] == 7 else r[4], *r[5:]) for r in rows if r[0] != 8] + [(999, "a", None, None, "new", "", "")]
    got = {r.doc_id: r for r in dataset_manifest.verify(manifest, spark.createDataFrame(now, SCHEMA)).collect()}
    assert {i for i, r in got.items() if not r.verified} == {7, 8} and len(got) == 43
    assert got[8].folded_root is None and got[7].folded_root not in (None, got[7].root)


def test_repeated_ids_and_empty_tables(spark):
    rows = [(1, "a", None, None, "x", "", ""), (1, "a", None, None, "x", "", ""), (1, "b", None, None, "y", "", ""), (None, "b", None, None, "z", "", "")]
    documents = spark.createDataFrame(rows, SCHEMA)
    got = dataset_manifest.verify(dataset_manifest.record(documents), documents).collect()
    assert sorted(tuple(r)[:5] for r in got) == expected(rows[:3]) and all(r.verified for r in got)
    empty = spark.createDataFrame([], SCHEMA)
    assert dataset_manifest.verify(dataset_manifest.record(empty), empty).collect() == []
