"""Find licence texts in documents, also altered ones, along diagonals.

A copy of a template puts its words on one diagonal (place in the document
minus place in the template). All neighbouring word pairs of the documents are
joined with those of the templates and counted by diagonal. A phrase must stand
whole on one. In an altered notice, an inserted or missing word moves the rest
to a neighbouring diagonal, so neighbouring diagonals are merged to spans. Such
a span counts if its words, in order, hold enough of the template and those
that name the licence.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesight.llm.license_texts import BSD_TEXT, ISC_TEXT, MIT_TEXT
from telesight.llm.tables import settled

#: Phrases that must stand word for word, and their labels.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

#: Licence wording that may be altered, its label, and the words that no copy may lack, as they tell it from other licences.
NOTICES = (
    ("licensed under the apache license version 2 0", "apache-2.0", "apache 2"),
    ("released under the mit license", "mit", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit", ""),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd", ""),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu", "gpl", "gnu"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl", "mozilla"),
    ("licensed under a creative commons attribution", "cc", "creative commons"),
    (MIT_TEXT, "mit", "permission merge sublicense"),
    (ISC_TEXT, "isc", "permission purpose fee"),
    (BSD_TEXT, "bsd", "redistributions binary disclaimer"),
)

#: Share of a notice's words that a span must hold.
COVERAGE = 0.7

#: Diagonals between one part of a copy and the next: this many, or one for each so many words of a longer template.
DRIFT, WORDS_PER_DRIFT = 2, 20

#: ASCII bytes other than digits and letters separate words.
SEPARATE = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))


def _codes(ids: np.ndarray, base: int) -> np.ndarray:
    """One number for each two neighbouring words; those with a word outside the vocabulary (0) give 0."""
    return np.where((ids[:-1] > 0) & (ids[1:] > 0), ids[:-1] * base + ids[1:], 0)


def drift(size: int) -> int:
    """How many diagonals may lie between the parts of a copy of a template of ``size`` words."""
    return max(DRIFT, size // WORDS_PER_DRIFT)


def least_pairs(size: int) -> int:
    """Word pairs of a template that any copy with enough words holds, if each other word is missing on its own."""
    missing = size - int(np.ceil(COVERAGE * size - 1e-9))
    return max(1, size - 1 - 2 * missing)


def words_in_order(ids: list[int], template: list[int]) -> tuple[int, int]:
    """The most words that both hold in the same order, and the place in ``ids`` of the first of them."""
    places = defaultdict(list)
    for at, word in enumerate(template):
        places[word].append(at)
    ends: list[int] = []  # the smallest template place that ends a chain of each length
    firsts: list[int] = []  # and where that chain begins in ids
    for place, word in enumerate(ids):
        for at in reversed(places.get(word, ())):
            length = bisect_left(ends, at)
            first = firsts[length - 1] if length else place
            if length == len(ends):
                ends.append(at)
                firsts.append(first)
            elif at < ends[length] or first > firsts[length]:
                ends[length], firsts[length] = at, first
    return len(ends), firsts[-1] if firsts else 0


def _confirmed(spans: DataFrame, templates: list[list[int]], named: list[set[int]]) -> DataFrame:
    """doc_id, template, first_word and coverage of the spans (doc_id, template, start, words) that hold enough of their template."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                template, words = templates[row["template"]], row["words"]
                if named[row["template"]].issubset(words):
                    matching, first = words_in_order(words, template)
                    if matching >= COVERAGE * len(template) - 1e-9:
                        found.append((row["doc_id"], row["template"], row["start"] + first, matching / len(template)))
            columns = list(zip(*found, strict=True)) or [()] * 4
            types = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "template", "first_word", "coverage"]
            )

    return spans.mapInArrow(confirm, "doc_id long, template int, first_word long, coverage double")


def find_licenses(documents: DataFrame, phrases: tuple = PHRASES, notices: tuple = NOTICES) -> tuple[DataFrame, DataFrame]:
    """Count words and find licence wording in every text.

    Needs doc_id and text; a null text counts as empty and other columns are
    ignored. Returns two tables: doc_id and n_words of every row, and the
    spans found: doc_id, label, exact (a phrase, not a notice), first_word,
    coverage (share of the template's words found). Rows that repeat a doc_id are
    searched as one document; an empty table gives empty ones.
    """
    spark = documents.sparkSession
    texts = [text.lower().encode().translate(SEPARATE).split() for text, *_ in (*phrases, *notices)]
    vocabulary = {w: i for i, w in enumerate(sorted({w for t in texts for w in t}), 1)}
    base, templates = len(vocabulary) + 1, [[vocabulary[w] for w in t] for t in texts]
    named = [set() for _ in phrases] + [{vocabulary[w] for w in names.encode().split()} for *_, names in notices]
    pairs = [(t, at, code) for t, ids in enumerate(templates) for at, code in enumerate(_codes(np.array(ids), base).tolist())]
    joined = np.unique([code for *_, code in pairs])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's words by their number in the vocabulary, and the places and codes of the word pairs that a template has."""
        known = vocabulary.get
        for batch in batches:
            counts, numbers, places, codes = [], [], [], []
            for text in batch.column(1):
                words = (text.as_py() or "").encode().lower().translate(SEPARATE).split()
                ids = np.array([known(w, 0) for w in words], np.int64)
                all_codes = _codes(ids, base)
                at = all_codes.nonzero()[0]
                at = at[np.isin(all_codes[at], joined)] if len(at) else at
                counts.append(len(words))
                numbers.append(ids if len(at) else [])
                places.append(at)
                codes.append(all_codes[at])
            types = (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()))
            columns = [pa.array(c, t) for c, t in zip((counts, numbers, places, codes), types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_words", "words", "places", "codes"])

    scanned = settled(
        documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            scan, "doc_id long, n_words long, words array<int>, places array<long>, codes array<long>"
        ),
        "word-pairs",
    )
    about = [
        (i, label, i < len(phrases), len(ids), drift(len(ids)), least_pairs(len(ids)))
        for i, ((_, label, *_), ids) in enumerate(zip((*phrases, *notices), templates, strict=True))
    ]
    about = F.broadcast(spark.createDataFrame(about, "template int, label string, exact boolean, size int, drift int, least int"))
    pairs = F.broadcast(spark.createDataFrame(pairs, "template int, at long, code long"))  # as large as the templates
    diagonals = (
        scanned.select("doc_id", F.explode(F.arrays_zip("places", "codes")).alias("pair"))
        .select("doc_id", F.col("pair.places").alias("place"), F.col("pair.codes").alias("code"))
        .join(pairs, "code")
        .groupBy("doc_id", "template", (F.col("place") - F.col("at")).alias("diagonal"))
        .agg(F.count_distinct("at").alias("votes"))
        .join(about, "template")
    )
    phrase_spans = diagonals.where("exact AND votes = size - 1").select(
        "doc_id", "label", "exact", F.col("diagonal").alias("first_word"), F.lit(1.0).alias("coverage")
    )

    along = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    begins = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.col("drift"), F.lit(True)).cast("int")
    merged = (
        diagonals.where("NOT exact")
        .withColumn("begins", begins)
        .withColumn("span", F.sum("begins").over(along))
        .groupBy("doc_id", "template", "span", "size", "drift", "least")
        .agg(F.sum("votes").alias("votes"), F.min("diagonal").alias("low"), F.max("diagonal").alias("high"))
        .where("votes >= least")
        # The first and last words may stand alone, on a further diagonal.
        .withColumn("start", F.greatest(F.col("low") - F.col("drift"), F.lit(0)))
        .withColumn("length", F.col("high") + F.col("size") + F.col("drift") - F.col("start"))
    )
    words = F.slice("words", (F.col("start") + 1).cast("int"), F.col("length").cast("int"))
    spans = merged.join(scanned.where("size(places) > 0").select("doc_id", "words"), "doc_id").select("doc_id", "template", "start", words.alias("words"))
    notice_spans = (
        _confirmed(spans, templates, named)
        .groupBy("doc_id", "template", "first_word")
        .agg(F.max("coverage").alias("coverage"))
        .join(about, "template")
        .select("doc_id", "label", "exact", "first_word", "coverage")
    )
    return scanned.select("doc_id", "n_words"), phrase_spans.unionByName(notice_spans)


def summarise(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, n_words): places of exact phrases, labels and the best coverage."""
    exact = F.col("exact")
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    found = spans.groupBy("doc_id").agg(
        F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("first_word"))).alias("first_word"),
        F.max(F.when(exact, F.col("first_word"))).alias("last_word"),
        joined(F.collect_set(F.when(exact, F.col("label")))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"),
        F.max("coverage").alias("score"),
    )
    none = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return documents.join(found, "doc_id", "left").fillna(none)
