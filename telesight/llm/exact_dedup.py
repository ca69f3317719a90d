"""Find documents with equal texts by composable fingerprints, then by comparing the texts.

A fingerprint is a polynomial in the text's bytes, modulo two primes. That of
a long text is the sum of its chunks' fingerprints, each multiplied by the
base to the power of the chunk's place, so chunks can be hashed by different
tasks and summed in any order. Fingerprints only nominate: rows that share one
are compared chunk by chunk with one row of their group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesight.llm.tables import settled

PRIMES, BASE = (2147483647, 2147483629), 1_000_003

#: Bytes hashed at a time, and characters from which a text is spread over several tasks.
BLOCK, SPREAD = 1 << 16, 1 << 24


@lru_cache(maxsize=2)
def _powers(prime: int) -> np.ndarray:
    """BASE to the powers 0 to BLOCK - 1, modulo ``prime``."""
    powers = np.ones(1, np.uint64)
    while len(powers) < BLOCK:
        step = np.uint64(pow(BASE, len(powers), prime))
        powers = np.concatenate([powers, powers * step % np.uint64(prime)])
    return powers[:BLOCK]


def fingerprint(content: bytes, place: int = 0) -> tuple[int, int]:
    """The two sums of byte + 1 times BASE to the power of the byte's place, for bytes from ``place`` on."""
    sums = [0, 0]
    for start in range(0, len(content), BLOCK):
        block = np.frombuffer(content, np.uint8, min(BLOCK, len(content) - start), start).astype(np.uint64) + np.uint64(1)
        for i, prime in enumerate(PRIMES):
            part = int(np.dot(block, _powers(prime)[: len(block)])) % prime
            sums[i] = (sums[i] + part * pow(BASE, place + start, prime)) % prime
    return sums[0], sums[1]


def _batch(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _fingerprints(documents: DataFrame, spread: int) -> DataFrame:
    """n_bytes, text_sha256, hash_1 and hash_2 per document; texts over ``spread`` characters are hashed by several tasks."""
    whole_schema = pa.schema(
        [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("text_sha256", pa.string()), ("hash_1", pa.int64()), ("hash_2", pa.int64())]
    )
    chunk_schema = pa.schema([("doc_id", pa.int64()), ("part_1", pa.int64()), ("part_2", pa.int64())])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(*batch.columns, strict=True):
                text = text.as_py()
                content = text.encode().lower()  # lower() of bytes changes A to Z only
                sums = fingerprint(content) if len(text) <= spread else (0, 0)
                rows.append((doc_id.as_py(), len(content), hashlib.sha256(content).hexdigest(), *sums))
            yield _batch(whole_schema, rows)

    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            yield _batch(chunk_schema, [(i, *fingerprint(content.lower(), place)) for i, place, content in rows])

    chunks = (
        documents.where(F.length("text") > spread)
        .withColumn("content", F.encode("text", "UTF-8"))
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.octet_length("content") - 1, F.lit(spread))))
        .select("doc_id", F.col("place").cast("long"), F.substring("content", F.col("place") + 1, F.lit(spread)))
        .repartition("doc_id", "place")
        .mapInArrow(chunk, "doc_id long, part_1 long, part_2 long")
        .groupBy("doc_id")
        .agg(F.sum("part_1").alias("part_1"), F.sum("part_2").alias("part_2"))
    )
    joined = documents.mapInArrow(
        whole, "doc_id long, n_bytes long, text_sha256 string, hash_1 long, hash_2 long"
    ).join(chunks, "doc_id", "left")
    for i, prime in enumerate(PRIMES, 1):
        joined = joined.withColumn(f"hash_{i}", F.coalesce(F.pmod(f"part_{i}", F.lit(prime)), f"hash_{i}"))
    return joined.drop("part_1", "part_2")


def _differing(documents: DataFrame, proposed: DataFrame, chunk: int) -> DataFrame:
    """The doc_ids whose text is not that of the ``keep_id`` proposed for them, compared in chunks."""
    schema = pa.schema([("doc_id", pa.int64()), ("keep_id", pa.int64()), ("place", pa.int64()), ("chunk", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, keep_id, text in zip(*batch.columns, strict=True):
                content, ids = text.as_py().encode().lower(), (doc_id.as_py(), keep_id.as_py())
                places = range(0, max(len(content), 1), chunk)
                yield _batch(schema, [(*ids, place, content[place : place + chunk]) for place in places])

    members = proposed.where("doc_id != keep_id").select("doc_id", "keep_id")
    keepers = members.select(F.col("keep_id").alias("doc_id"), "keep_id").distinct()
    chunks = (
        documents.join(members.unionByName(keepers), "doc_id")
        .select("doc_id", "keep_id", "text")
        .mapInArrow(cut, "doc_id long, keep_id long, place long, chunk binary")
    )
    kept = chunks.where("doc_id = keep_id").select("keep_id", "place", F.col("chunk").alias("kept_chunk"))
    return (
        chunks.where("doc_id != keep_id")
        .join(kept, ["keep_id", "place"], "left")
        .where(~F.col("chunk").eqNullSafe(F.col("kept_chunk")))
        .select("doc_id")
        .distinct()
    )


def equal_documents(documents: DataFrame, spread: int = SPREAD, chunk: int = 1 << 20) -> DataFrame:
    """Group documents whose texts are identical after lower-casing A to Z.

    Needs doc_id and text; other columns are ignored. A null text counts as
    empty. Rows without a doc_id are left out. Returns one row per document:
    doc_id, keep_id (the group's largest doc_id), group_size and text_sha256
    (of the lower-cased text in UTF-8).
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).where(
        "doc_id IS NOT NULL"
    )
    prints = settled(_fingerprints(documents, spread), "fingerprints")
    key, undecided, agreed = ["hash_1", "hash_2", "n_bytes"], prints, None
    while True:
        keepers = undecided.groupBy(*key).agg(F.max("doc_id").alias("keep_id"))
        proposed = undecided.join(keepers, key).select("doc_id", "keep_id", "text_sha256")
        differing = settled(_differing(documents, proposed, chunk), "differing")
        if done := differing.isEmpty():
            settled_now = proposed
        else:  # texts that only share a fingerprint; they are grouped among themselves
            settled_now = proposed.join(differing, "doc_id", "left_anti")
            undecided = undecided.join(differing, "doc_id", "left_semi")
        agreed = settled_now if agreed is None else agreed.unionByName(settled_now)
        if done:
            break
    sizes = agreed.groupBy("keep_id").agg(F.count("*").alias("group_size"))
    return agreed.join(sizes, "keep_id").select("doc_id", "keep_id", "group_size", "text_sha256")
