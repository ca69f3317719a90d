"""Turn reply trees into training conversations.

A conversation is a tree of messages. Repeated self-joins double the distance
between a message and the ancestor it knows, so paths of any length are found
in a few rounds. Branches are ranked by their mean score, and each chosen path
is written as one text with a loss mask over the assistant's words.

Each turn is written as ``### role: text</turn>`` and a line feed. A backslash
keeps text from looking like a mark and is itself doubled, so the text can be
read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesight.llm.tables import settled

OPEN, CLOSE, TRAINED_ROLE = "### ", "</turn>", "assistant"

#: In a role, a space after a colon would end it.
ROLE_MARKS = r"\\|(?<=:) "

FORMATTED = "conv_id long, branch int, score double, formatted string, loss_spans array<struct<start:long,stop:long>>"


def escape(text: str, marks: str = r"\\|(?<=#)#|(?<=<)/(?=turn>)") -> str:
    """Put a backslash before each backslash, and inside whatever looks like a mark."""
    return re.sub(marks, lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text, and where the assistant's texts lie in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{OPEN}{escape(role, ROLE_MARKS)}: ", escape(text)
        if role == TRAINED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, CLOSE, "\n"]
        at += len(head) + len(body) + len(CLOSE) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    turns, at = [], 0
    while at < len(formatted):
        colon = formatted.index(": ", at)
        stop = formatted.index(CLOSE, colon + 2)
        turns.append((unescape(formatted[at + len(OPEN) : colon]), unescape(formatted[colon + 2 : stop])))
        at = stop + len(CLOSE) + 1
    return turns


def ranked_paths(messages: DataFrame, branches: int) -> DataFrame:
    """conv_id, branch (1 is the best), score, node and depth of the messages on the best root-to-leaf paths."""
    nodes = settled(messages.select("conv_id", "node", "parent", "score"), "messages")
    known = nodes.select("conv_id", F.col("node").alias("parent"), F.col("node").alias("up"))
    # A message whose parent is missing starts a tree of its own.
    jump = settled(
        nodes.join(known, ["conv_id", "parent"], "left").select("conv_id", "node", "up", F.col("score").alias("total"), F.lit(1).alias("depth")),
        "ancestors",
    )
    # Messages that have met their root are set aside, so a round costs what the longer paths need.
    rooted, open_jumps = jump.where("up IS NULL"), []
    jump, most_rounds = jump.where("up IS NOT NULL"), nodes.count().bit_length()  # only circles, which have no root, need more
    while len(open_jumps) < most_rounds and not jump.isEmpty():
        open_jumps.append(jump)
        above = rooted.unionByName(jump).select("conv_id", F.col("node").alias("up"), F.col("up").alias("up_2"), F.col("total").alias("total_2"), F.col("depth").alias("depth_2"))
        further = settled(
            jump.join(above, ["conv_id", "up"]).select(
                "conv_id", "node", F.col("up_2").alias("up"),
                (F.col("total") + F.col("total_2")).alias("total"),
                (F.col("depth") + F.col("depth_2")).alias("depth"),
            ),
            "ancestors",
        )
        rooted, jump = rooted.unionByName(further.where("up IS NULL")), further.where("up IS NOT NULL")
    leaves = rooted.join(nodes.select("conv_id", F.col("parent").alias("node")), ["conv_id", "node"], "left_anti")
    best = Window.partitionBy("conv_id").orderBy(F.desc("score"), F.desc("depth"), "node")
    path = (
        leaves.select("conv_id", "node", "depth", (F.col("total") / F.col("depth")).alias("score"))
        .withColumn("branch", F.row_number().over(best))
        .where(F.col("branch") <= branches)
        .select("conv_id", "branch", "score", "node")
    )
    for known_jump in open_jumps:  # each round adds the ancestors twice as far away
        further = path.join(known_jump.select("conv_id", "node", "up"), ["conv_id", "node"])
        path = settled(path.unionByName(further.select("conv_id", "branch", "score", F.col("up").alias("node"))), "paths")
    return path.join(rooted.select("conv_id", "node", "depth"), ["conv_id", "node"])


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the best ``branches`` paths of every reply tree, one row each.

    Needs conv_id, node (unique in its conversation), parent (null for a
    root), role, text and score; other columns are ignored. A null role or text counts as
    empty, a null score as 0. Equal scores prefer the longer path, then the
    smaller leaf. Messages whose parents form a circle are left out. Returns
    conv_id, branch, score, formatted and loss_spans (code points, stop
    excluded). A conversation must fit into one row.
    """
    messages = messages.select(
        "conv_id", "node", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"),
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")),
    )
    turns = (
        ranked_paths(messages, branches)
        .join(messages.select("conv_id", "node", "role", "text"), ["conv_id", "node"])
        .groupBy("conv_id", "branch", "score")
        .agg(F.array_sort(F.collect_list(F.struct("depth", "role", "text"))).alias("turns"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        for batch in batches:
            done = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch.column(3).to_pylist()]
            spans = [[{"start": a, "stop": b} for a, b in s] for _, s in done]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([t for t, _ in done], pa.string()), pa.array(spans, spans_type)],
                names=["conv_id", "branch", "score", "formatted", "loss_spans"],
            )

    return turns.mapInArrow(write, FORMATTED)


def turns_as_replies(turns: DataFrame) -> DataFrame:
    """Reply trees of conversations given as numbered turns: each row answers the one before it.

    Rows that share a turn number follow each other, ordered by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("node"))
    return node.withColumns({"parent": F.when(F.col("node") > 1, F.col("node") - 1), "score": F.lit(0.0)})


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, taken from their texts alone, to compare with the source."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                turns = read_turns(text)
                loss = "".join(unescape(text[s["start"] : s["stop"]]) for s in spans)
                digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
                rows.append((len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), digest(loss), len(text)))
            types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
            )

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
