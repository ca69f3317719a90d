"""Mix the sources of a corpus to target weights, in fixed-length blocks of words.

The words of each source are numbered through and cut into blocks. Every
output shard draws how many blocks it takes from each source; the n-th block
drawn from a source is found by a pseudorandom permutation of that source's
blocks, a new one for each pass over the source. Joining drawn and existing
blocks by number then gives the spans of text to take. How much a source
yields is what the shards drew; only where that misses its target by more than
a set share does a last shard take more, or the last draws count less.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telesight.llm.tables import running_start, settled

#: Words in a block, and blocks in an output shard.
BLOCK_WORDS, SHARD_BLOCKS = 512, 4096

#: Number of the shard that takes what the draws left open.
LAST_SHARD = 1 << 40

#: Share by which the words that a source yields may miss its target.
MOST_OFF = 0.01

#: Sources that a mix may have: their totals and draws are sent to every task, about 100 bytes each.
MOST_SOURCES = 100_000

#: Weights by the sources' order, repeating, and passes over a source at most.
WEIGHTS, MOST_PASSES = (5, 2, 1), 3


def targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES) -> list[float]:
    """Words to take from each source: all sizes shared by weight, none above ``most_passes`` times its source.

    What a full source cannot take is shared by weight among the others.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    open_sources, result = [i for i, n in enumerate(sizes) if n], [0.0] * len(sizes)
    left = float(sum(sizes))
    while open_sources:
        share = left / sum(weight[i] for i in open_sources)
        full = [i for i in open_sources if share * weight[i] > most_passes * sizes[i]]
        for i in full or open_sources:
            result[i] = float(most_passes * sizes[i]) if full else share * weight[i]
        if not full:
            break
        left -= sum(result[i] for i in full)
        open_sources = [i for i in open_sources if i not in full]
    return result


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Each index's place in the permutation of 0 to size - 1 that ``key`` stands for.

    A Feistel network permutes the next power of four; what falls outside the
    range is permuted again until it is inside.
    """
    half = np.maximum(np.ceil(np.log2(np.maximum(size, 2)) / 2), 1).astype(np.uint64)
    low, one = (np.uint64(1) << half) - np.uint64(1), np.uint64(0x9E3779B97F4A7C15)
    out, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        left, right = out[todo] >> half[todo], out[todo] & low[todo]
        for turn in range(4):
            mixed = (right + key[todo].astype(np.uint64) * np.uint64(31) + np.uint64(turn)) * one
            mixed = (mixed ^ (mixed >> np.uint64(29))) * one
            left, right = right, left ^ ((mixed >> np.uint64(32)) & low[todo])
        out[todo] = (left << half[todo]) | right
        todo = out >= size.astype(np.uint64)
    return out.astype(np.int64)


@F.pandas_udf(T.LongType())
def drawn_block(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
    return pd.Series(permuted(index.to_numpy(), size.to_numpy(), key.to_numpy()))


def drawn_counts(shard: int, blocks: int, chances: np.ndarray, seed: int) -> np.ndarray:
    """How many of a shard's blocks come from each source."""
    return np.random.default_rng([seed, shard]).multinomial(blocks, chances)


def _draws(spark: SparkSession, wanted: list[float], block_words: int, seed: int) -> DataFrame:
    """shard, source_no and the number of blocks that the shard draws from the source."""
    n_blocks = round(sum(wanted) / block_words)
    chances = np.array(wanted, float) / max(1.0, sum(wanted))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                counts = drawn_counts(shard, min(SHARD_BLOCKS, n_blocks - shard * SHARD_BLOCKS), chances, seed)
                drawn = counts.nonzero()[0]
                columns = [pa.array(np.full(len(drawn), shard)), pa.array(drawn), pa.array(counts[drawn].astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["shard", "source_no", "blocks"])

    return settled(spark.range(-(-n_blocks // SHARD_BLOCKS)).mapInArrow(draw, "shard long, source_no long, blocks long"), "shard-draws")


def words_to_take(drawn: int, target: float, size: int) -> int:
    """The words that a source yields: those drawn, brought near its target, and not beyond what its passes hold."""
    least, most = math.ceil((1 - MOST_OFF) * target), math.floor((1 + MOST_OFF) * target)
    return min(max(min(drawn, most), least), MOST_PASSES * size)


def _slots(sources: DataFrame, drawn: DataFrame) -> DataFrame:
    """One row for each block to take: shard, source and slot (the how-manieth block taken from the source)."""
    drawn = running_start(drawn, "source_no", ["shard"], F.col("blocks"), "first")
    ends = drawn.groupBy("source_no").agg(F.sum("blocks").alias("first"))
    # What the draws leave open, short blocks at a source's end included, goes to one more shard.
    rest = F.broadcast(sources).join(ends, "source_no", "left").select(
        F.lit(LAST_SHARD).alias("shard"), "source_no", F.lit(1 << 60).alias("blocks"), F.coalesce("first", F.lit(0)).alias("first"),
    )
    return (
        drawn.select(rest.columns)
        .unionByName(rest)
        .join(F.broadcast(sources), "source_no")  # MOST_SOURCES rows at most
        .withColumn("last", F.least(F.col("first") + F.col("blocks"), F.col("slots")) - 1)
        .where("last >= first")
        .withColumn("slot", F.explode(F.sequence("first", "last")))
        .drop("first", "last", "blocks")
    )


def mix_sources(documents: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Draw a mix of all documents' words in which each source has its target share.

    Needs doc_id, text and source; other columns are ignored. Words are runs of
    characters other than ASCII white space; a null text has none. Sources are
    weighed in code-point order, a null source last. Returns the documents
    (doc_id, size, source_size, target) and the spans taken (shard, slot,
    doc_id, first_word, n_words). The same input and seed give the same mix. The
    sources' totals pass through the driver, one row each; ValueError if there
    are more than MOST_SOURCES. Rows that repeat a doc_id are documents of their
    own in the sizes, but reruns may swap their words. An empty table gives empty ones.
    """
    spark = documents.sparkSession
    size = F.coalesce(F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")), F.lit(0)).cast("long")
    sized = settled(documents.select(F.col("doc_id").cast("long"), "source", size.alias("size")), "document-sizes")
    totals = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("size").alias("n")).limit(MOST_SOURCES + 1).collect()}
    if len(totals) > MOST_SOURCES:
        raise ValueError(f"over {MOST_SOURCES} sources; group them into fewer before mixing")
    names = sorted(s for s in totals if s is not None) + [None] * (None in totals)
    sizes = [totals[s] for s in names]
    wanted = targets(sizes)
    draws = _draws(spark, wanted, block_words, seed)
    blocks = {r["source_no"]: r["n"] for r in draws.groupBy("source_no").agg(F.sum("blocks").alias("n")).collect()}
    words = [words_to_take(blocks.get(i, 0) * block_words, t, n) for i, (t, n) in enumerate(zip(wanted, sizes, strict=True))]
    rows = []
    for i, (name, n, target, take) in enumerate(zip(names, sizes, wanted, words, strict=True)):
        passes, rest = divmod(take, n) if n else (0, 0)
        # A pass takes all whole blocks in drawn order, then the short block at the source's end.
        slots = passes * (n // block_words + 1) + (rest // block_words + 1 if rest else 0)
        rows.append((i, name, n, target, n // block_words, passes, rest, slots))
    sources = spark.createDataFrame(
        rows, "source_no long, source string, source_size long, target double, whole long, passes long, rest long, slots long"
    )
    numbered = sized.join(F.broadcast(sources), sized["source"].eqNullSafe(sources["source"])).select(
        "doc_id", "size", "source_size", "target", "source_no"
    )

    starts = running_start(numbered.where("size > 0"), "source_no", ["doc_id"], F.col("size"), "start")
    b = F.lit(block_words)
    held = starts.select(
        "doc_id", "source_no", "start", "size",
        F.explode(F.sequence(F.floor(F.col("start") / b), F.floor((F.col("start") + F.col("size") - 1) / b))).alias("block"),
    )
    turn = F.floor(F.col("slot") / (F.col("whole") + 1))
    drawn = (
        _slots(sources, draws)
        .withColumns({"turn": turn, "index": F.col("slot") % (F.col("whole") + 1)})
        .withColumn("block", drawn_block(F.least("index", F.greatest(F.col("whole") - 1, F.lit(0))), F.greatest("whole", F.lit(1)), F.col("source_no") * 1009 + F.col("turn") + seed))
        .withColumn("block", F.when(F.col("index") == F.col("whole"), F.col("whole")).otherwise(F.col("block")))
        # The last, incomplete pass ends within a block.
        .withColumn("length", F.when(F.col("turn") < F.col("passes"), b).otherwise(F.least(b, F.col("rest") - F.col("index") * b)))
        .select("shard", "slot", "source_no", "block", "length")
    )
    first, block_start = F.greatest("start", F.col("block") * b), F.col("block") * b
    stop = F.least(F.col("start") + F.col("size"), block_start + F.col("length"))
    spans = (
        drawn.join(held, ["source_no", "block"])
        .select("shard", "slot", "doc_id", (first - F.col("start")).alias("first_word"), (stop - first).alias("n_words"))
        .where("n_words > 0")
    )
    return numbered.drop("source_no"), settled(spans, "mixed-spans")


@F.pandas_udf(T.ArrayType(T.StringType()))
def taken_texts(text: pd.Series, spans: pd.Series) -> pd.Series:
    """The texts to keep of each document: spans that follow each other are joined, repeats stay apart."""
    import re

    def cut(text: str, spans: list[dict]) -> list[str]:
        runs: list[list[int]] = []
        for first, n in sorted((s["first_word"], s["n_words"]) for s in spans):
            run = next((r for r in runs if r[1] == first), None)
            if run:
                run[1] += n
            else:
                runs.append([first, first + n])
        words = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
        return [text if (a, b) == (0, len(words)) else text[words[a][0] : words[b - 1][1]] for a, b in runs]

    return pd.Series([cut(t, s) for t, s in zip(text, spans, strict=True)])


def mixed_documents(documents: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as documents: each run of words taken is a row with its document's other columns."""
    spans = mix_sources(documents, block_words)[1].groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "n_words")).alias("spans"))
    taken = documents.alias("d").join(spans.alias("s"), "doc_id")
    text = F.explode(taken_texts("d.text", "s.spans")).alias("text")
    return taken.select(*(text if c == "text" else F.col(f"d.`{c}`") for c in documents.columns))
