"""Count tokens with a cache of counts by content, so that no content is encoded twice.

The cache is a Parquet table of (content digest, tokenizer digest, count).
Documents are joined with it by digest; of the contents that it lacks, one
document each is encoded, and the new counts are appended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesight.llm.tables import settled
from telesight.llm.tokenizing import tokenizer_definition, word_encoder

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"


def content_digest(text: str | None, squeeze: bool) -> bytes:
    """The digest that a text's count is kept under; ``squeeze``: white space only separates words."""
    content = (text or "").encode()
    if squeeze:
        content = b" ".join(filter(None, content.replace(b"\n", b" ").split(b" ")))
    return hashlib.blake2b(content, digest_size=16).digest()


def _digests(documents: DataFrame, squeeze: bool) -> DataFrame:
    """doc_id, n_bytes and the digest of each text."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            lengths, digests = [len((t or "").encode()) for t in texts], [content_digest(t, squeeze) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(digests, pa.binary())], names=["doc_id", "n_bytes", "digest"]
            )

    return documents.mapInArrow(digest, "doc_id long, n_bytes long, digest binary")


def _encode(texts: DataFrame, definition: str, squeeze: bool) -> DataFrame:
    """digest and n_tokens of each row's text, if the text has the row's digest: rows that repeat a doc_id may hold another."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            counts = [(d, len(encoder.encode(t or "")) // 4) for d, t in rows if content_digest(t, squeeze) == d]
            digests, tokens = zip(*counts, strict=True) if counts else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(tokens, pa.int64())], names=["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(encode, "digest binary, n_tokens long")


def count_tokens(documents: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every document; a null text counts as empty.

    Needs doc_id and text; other columns are ignored. Rows without a doc_id are
    left out, rows that repeat one are counted each by its own text, and an
    empty table gives an empty result. ``cache_path``
    is a folder that all executors reach; it may not exist yet. One writer at
    a time: two runs at once may both append the same content, which costs
    space but changes no count.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    definition = tokenizer_definition(tokenizer_path)
    version = hashlib.sha256(definition.encode()).hexdigest()
    squeeze = not word_encoder(definition).keeps_spaces
    digests = settled(_digests(documents, squeeze), "content-digests")

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)  # so that it can be read
    cached = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
    misses = (
        digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).join(cached, "digest", "left_anti")
    )
    found = documents.join(misses, "doc_id")
    (
        _encode(found, definition, squeeze)
        .select("digest", F.lit(version).alias("tokenizer"), "n_tokens")
        .write.mode("append")
        .parquet(cache_path)
    )
    counts = (
        spark.read.schema(CACHE_SCHEMA)
        .parquet(cache_path)
        .where(F.col("tokenizer") == version)
        .groupBy("digest")
        .agg(F.max("n_tokens").alias("n_tokens"))
    )
    return digests.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
