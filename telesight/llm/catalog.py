"""Ready-made corpus queries: each takes a session and the folder holding the tables as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telesight.llm import exact_dedup, license_scan, line_dedup, minhash_dedup, quality_rules, secret_scan, sequence_packing, source_mixing, token_counts
from telesight.llm.tables import read_table
from telesight.sources.scratch import new_scratch_dir


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of at most 1024 tokens."""
    return sequence_packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json")).drop("ids")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it has over 2048; starts with an empty cache."""
    counts = token_counts.count_tokens(
        read_table(spark, folder, "documents"),
        tokenizer_file("word_bpe_49k.json"),
        new_scratch_dir(spark, "token-count-cache"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, of which the largest doc_id stays."""
    groups = exact_dedup.equal_documents(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    assessed = quality_rules.assess(read_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return assessed.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), "kept"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.summarise(*license_scan.find_licenses(read_table(spark, folder, "documents"))).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs, of which the smallest doc_id stays."""
    groups = minhash_dedup.near_duplicates(read_table(spark, folder, "documents"), words=2, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines and which of them repeat a line that stays elsewhere."""
    documents = read_table(spark, folder, "documents")
    lines = documents.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    return (
        lines.join(line_dedup.removals(documents), "doc_id", "left")
        .withColumn("n_removed", F.coalesce("n_removed", F.lit(0)))
        .withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>")))
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document."""
    documents, spans = source_mixing.mix_sources(read_table(spark, folder, "documents"))
    taken = spans.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return documents.join(taken, "doc_id", "left").fillna(0, ["taken"])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """What looks like a secret in every document, with a digest of the findings that patterns alone give."""
    scanned = secret_scan.scan_secrets(read_table(spark, folder, "documents"))
    patterns = ("assign", "access", "hex")
    written = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")
    of = lambda *kinds: F.filter("secrets", lambda s: s.kind.isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in patterns]
    return scanned.select("doc_id", *counts, F.sha2(written(of(*patterns)), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
