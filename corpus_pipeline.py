"""Prepare a document table for training: clean, remove repeats, mix the sources and pack.

Each stage takes the session, the documents that the stage before it kept and
the folder of the source tables. All but the last return documents with the
columns they were given. ``run`` writes each stage's result to the shared
checkpoint folder and reads it again, so a lost executor repeats one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telesight.llm import catalog, line_dedup, minhash_dedup, quality_rules, sequence_packing, source_mixing
from telesight.llm.tables import read_table, settled


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a quality rule rejects."""
    return quality_rules.good_documents(docs)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each repeated line."""
    return _with_length(line_dedup.without_repeated_lines(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    groups = minhash_dedup.near_duplicates(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share of words; a document may appear in part or up to three times."""
    return _with_length(source_mixing.mixed_documents(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into sequences of at most 1024 tokens, written out piece by piece with their token ids."""
    return sequence_packing.in_sequence_order(sequence_packing.pack_documents(docs, catalog.tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", unrepeated_lines),
    ("near-duplicate removal", distinct_documents),
    ("source mix", weighted_mix),
    ("packing", packed_sequences),
]


def _with_length(docs: DataFrame) -> DataFrame:
    """n_chars, where there is such a column, made to fit the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
