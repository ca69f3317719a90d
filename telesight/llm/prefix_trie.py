"""A trie of the openings that conversations share, to see what need be computed or stored only once.

The trie is a z-fast trie kept in tables. A compacted node stands for a run of
turns without a branch or an end. It is found by the hash of one prefix in that
run, whose length is the run's two-fattest number: the one that most powers of
two divide. A conversation finds the node where it leaves the trie by a binary
search over such lengths, so its number of lookups grows with the logarithm of
its length. Conversations are inserted in batches: of those that leave the trie
at one place by the same turn, the longest goes in, and the others search on from there
in the next batch. At last the runs are expanded into one node per turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telesight.llm.tables import settled

#: The prefix without turns.
ROOT = bytes(16)

#: Conversation numbers that are put into one piece of text before they are hashed.
IDS_TOGETHER = 500

SEQUENCE = "conv_id long, prefixes array<binary>, bytes array<long>"


def _sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """conv_id, the hash of each of its prefixes, and the bytes of text in each."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    hashed = turns.select("conv_id", F.struct(F.col("turn").isNotNull(), "turn", content.alias("content"), F.octet_length(text).alias("bytes")).alias("said"))
    ordered = hashed.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    whole = conversations.join(ordered, "conv_id", "left").select("conv_id", F.col("said.content").alias("content"), F.col("said.bytes").alias("bytes"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes, totals = [], []
            for contents, sizes in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                known, total, hashes, sums = ROOT, 0, [], []
                for content, size in zip(contents or [], sizes or [], strict=True):
                    known, total = hashlib.blake2b(known + content.encode(), digest_size=16).digest(), total + size
                    hashes.append(known)
                    sums.append(total)
                prefixes.append(hashes)
                totals.append(sums)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prefixes, pa.list_(pa.binary())), pa.array(totals, pa.list_(pa.int64()))], names=["conv_id", "prefixes", "bytes"]
            )

    return whole.mapInArrow(chain, SEQUENCE)


def two_fattest(low: Column, high: Column) -> Column:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    same = F.length(F.bin(low.bitwiseXOR(high))) - 1  # bits below the first one in which they differ
    return F.call_function("shiftleft", F.lit(-1).cast("long"), same).bitwiseAND(high)


def _prefix(length: Column) -> Column:
    """The hash of the prefix of the given length."""
    return F.when(length == 0, F.lit(ROOT)).otherwise(F.get("prefixes", length.cast("int") - 1))


def _with_handle(nodes: DataFrame) -> DataFrame:
    """Nodes, which cover the turns after ``start`` up to ``stop``, with their key and two-fattest handle."""
    fat = two_fattest(F.col("start"), F.col("stop"))
    return nodes.withColumns({
        "first": F.get("prefixes", F.lit(0)), "extent": F.element_at("prefixes", -1), "handle": F.get("prefixes", (fat - F.col("start") - 1).cast("int")),
    })


def _located(sequences: DataFrame, nodes: DataFrame, steps: int) -> DataFrame:
    """Where each sequence leaves the trie: after ``at`` turns, in the node ``first`` that ends at ``stop`` (null if none).

    ``low`` turns are known to lead to the end of a node.
    """
    handles = nodes.select("handle", F.col("stop").alias("_stop"), F.col("extent").alias("_extent"), F.col("first").alias("_first"))
    found = sequences.withColumns({"high": F.col("n"), "exit": F.lit(None).cast("binary")})
    for _ in range(steps):
        searching = F.col("low") < F.col("high")
        fat = two_fattest(F.col("low"), F.col("high"))
        asked = found.withColumn("_fat", F.when(searching, fat)).withColumn("_asked", F.when(searching, _prefix(F.col("_fat"))))
        met = asked.join(handles, F.col("_asked") == F.col("handle"), "left")
        # The node's whole run is passed, or the sequence leaves within it; without a node it leaves further up.
        passed = (F.col("_stop") <= F.col("n")) & (_prefix(F.col("_stop")) == F.col("_extent"))
        found = met.select(
            *sequences.drop("low").columns,
            F.when(passed, F.col("_stop")).otherwise(F.col("low")).alias("low"),
            F.when(~searching | passed, F.col("high")).when(F.col("handle").isNull(), F.col("_fat") - 1).otherwise(F.col("low")).alias("high"),
            F.when(F.col("handle").isNotNull() & ~passed, F.col("_first")).otherwise(F.col("exit")).alias("exit"),
        )
    # A run may be left before its handle; then the next turn leads into it.
    asked = found.withColumn("_first", F.coalesce("exit", F.when(F.col("low") < F.col("n"), _prefix(F.col("low") + 1))))
    runs = nodes.select("first", "start", "stop", F.col("prefixes").alias("_run"))
    shared = F.size(F.array_intersect("_run", "prefixes"))
    return asked.join(runs, F.col("_first") == F.col("first"), "left").select(
        *sequences.drop("low").columns, "first", "stop", F.when(F.col("first").isNull(), F.col("low")).otherwise(F.col("start") + shared).alias("at")
    )


def _split(nodes: DataFrame, cuts: DataFrame) -> DataFrame:
    """Cut each node's run after the given numbers of turns (first, cuts)."""
    ends = F.array_sort(F.concat(F.coalesce("cuts", F.array().cast("array<long>")), F.array("stop")))
    pieces = nodes.join(cuts, "first", "left").withColumn("_ends", ends).select("*", F.posexplode("_ends").alias("_i", "_to"))
    begin = F.when(F.col("_i") == 0, F.col("start")).otherwise(F.get("_ends", F.col("_i") - 1))
    pieces = pieces.withColumn("_from", begin)
    offset, length = (F.col("_from") - F.col("start") + 1).cast("int"), (F.col("_to") - F.col("_from")).cast("int")
    inside = F.col("_i") > 0
    return pieces.select(
        F.col("_from").alias("start"), F.col("_to").alias("stop"),
        F.when(inside, F.get("prefixes", offset - 2)).otherwise(F.col("above")).alias("above"),
        F.when(inside, F.get("bytes", offset - 2)).otherwise(F.col("before")).alias("before"),
        F.slice("prefixes", offset, length).alias("prefixes"), F.slice("bytes", offset, length).alias("bytes"),
    )


def _compacted(sequences: DataFrame) -> DataFrame:
    """The compacted nodes of the trie over distinct ``sequences`` (conv_id, prefixes, bytes).

    A node has start, stop, the prefixes and bytes of its turns, ``above``
    (the hash of the prefix before it), the bytes ``before`` it, and the keys
    first, extent and handle.
    """
    left = settled(sequences.where(F.size("prefixes") > 0).withColumns({"n": F.size("prefixes").cast("long"), "low": F.lit(0).cast("long")}), "to-insert")
    steps = (left.agg(F.max("n")).first()[0] or 0).bit_length() + 1
    empty = "start long, stop long, above binary, before long, prefixes array<binary>, bytes array<long>"
    nodes = settled(_with_handle(sequences.sparkSession.createDataFrame([], empty)), "trie-nodes")
    while not left.isEmpty():
        located = settled(_located(left, nodes, steps), "located")
        next_turn = _prefix(F.col("at") + 1)
        # The longest goes in, since those that it continues then end within its run.
        chosen = located.where("at < n").groupBy(next_turn.alias("_next")).agg(F.max(F.struct("n", "conv_id"))["conv_id"].alias("_chosen"))
        waiting = settled(located.where("at < n").withColumn("_next", next_turn).join(chosen, "_next").drop("_next"), "batch")
        start, length = (F.col("at") + 1).cast("int"), (F.col("n") - F.col("at")).cast("int")
        added = waiting.where("conv_id = _chosen").select(
            F.col("at").alias("start"), F.col("n").alias("stop"), _prefix(F.col("at")).alias("above"),
            F.coalesce(F.get("bytes", F.col("at").cast("int") - 1), F.lit(0)).alias("before"),
            F.slice("prefixes", start, length).alias("prefixes"), F.slice("bytes", start, length).alias("bytes"),
        )
        cuts = located.where("at < stop").groupBy("first").agg(F.collect_set("at").alias("cuts"))
        nodes = settled(_with_handle(_split(nodes, cuts).unionByName(added)), "trie-nodes")
        left = waiting.where("conv_id != _chosen").select(*sequences.columns, "n", F.col("at").alias("low"))
    return nodes


def _with_ancestors(nodes: DataFrame) -> DataFrame:
    """Add ``path``: the extents of the node and all compacted nodes above it; each round doubles how far it reaches."""
    known = settled(nodes.select("extent", F.array("extent").alias("path"), F.col("above").alias("next")), "trie-paths")
    while not known.where(F.col("next") != F.lit(ROOT)).isEmpty():
        further = known.select(F.col("extent").alias("next"), F.col("path").alias("_path"), F.col("next").alias("_next"))
        known = settled(
            known.join(further, "next", "left").select(
                "extent", F.concat("path", F.coalesce("_path", F.array().cast("array<binary>"))).alias("path"), F.coalesce("_next", "next").alias("next")
            ),
            "trie-paths",
        )
    return nodes.join(known.select("extent", "path"), "extent")


def _id_digests(members: DataFrame) -> DataFrame:
    """last and ends_sha256: the digest of the conv_ids that share ``last``, ascending and joined by commas.

    All tasks sort and write the numbers; what remains for the one task that
    hashes a group is a stream of short texts, however many members it has.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces: list[tuple[bytes, int, list[str]]] = []
            for last, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if not pieces or pieces[-1][0] != last or len(pieces[-1][2]) == IDS_TOGETHER:
                    pieces.append((last, conv_id, []))
                pieces[-1][2].append(str(conv_id))
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[0] for p in pieces], pa.binary()), pa.array([p[1] for p in pieces], pa.int64()), pa.array([",".join(p[2]) for p in pieces], pa.string())],
                names=["last", "from_id", "ids"],
            )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], names=["last", "ends_sha256"])
        current, hashing = None, hashlib.sha256()
        for batch in batches:
            done = []
            for last, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if last == current:
                    hashing.update(b"," + ids.encode())
                    continue
                if current is not None:
                    done.append((current, hashing.hexdigest()))
                current, hashing = last, hashlib.sha256(ids.encode())
            yield result(done)
        if current is not None:
            yield result([(current, hashing.hexdigest())])

    pieces = members.repartitionByRange("last", "conv_id").sortWithinPartitions("last", "conv_id").mapInArrow(write, "last binary, from_id long, ids string")
    return pieces.repartition("last").sortWithinPartitions("last", "from_id").mapInArrow(digest, "last binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening (the first turns) of the conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; other columns are ignored,
    rows without a conv_id are left out, and a null role or text counts as
    empty. A conversation's rows are ordered by turn, nulls first; rows that
    share a turn follow each other in an order set by their content.
    ``conversations`` may list all conv_ids, those without turns included.
    Without any conversation the result is empty. The hashes of a
    conversation's turns must fit into one row.

    Returns conv_id (the smallest that starts this way), depth (turns),
    parent_conv_id, n_convs, n_children, n_leaves (in the subtree),
    saved_tokens (bytes of text that need not be repeated in the subtree) and
    ends_sha256, the digest of the conv_ids that end here.
    """
    turns = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    listed = turns if conversations is None else conversations.where("conv_id IS NOT NULL")
    known = settled(_sequences(turns, listed.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()), "sequences")
    members = known.select("conv_id", F.coalesce(F.try_element_at("prefixes", F.lit(-1)), F.lit(ROOT)).alias("last"), F.coalesce(F.try_element_at("bytes", F.lit(-1)), F.lit(0)).alias("size"))
    # Equal conversations are inserted once.
    classes = settled(members.groupBy("last").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.sum("size").alias("size")), "conversation-classes")
    nodes = _compacted(known.join(classes.select("conv_id"), "conv_id", "left_semi"))

    children = nodes.groupBy(F.col("above").alias("extent")).agg(F.count("*").alias("n_children"))
    ends = classes.select(F.col("last").alias("extent"), F.col("conv_id").alias("own_id"), F.col("n").alias("own_n"), F.col("size").alias("own_size"))
    own = settled(
        _with_ancestors(nodes).join(children, "extent", "left").join(ends, "extent", "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
        .withColumn("new_bytes", F.element_at("bytes", -1) - F.col("before")),
        "trie-nodes",
    )
    totals = [
        F.min("own_id").alias("conv_id"), F.coalesce(F.sum("own_n"), F.lit(0)).alias("n_convs"), F.count_if(F.col("n_children") == 0).alias("n_leaves"),
        F.coalesce(F.sum("own_size"), F.lit(0)).alias("all_bytes"), F.coalesce(F.sum("new_bytes"), F.lit(0)).alias("distinct_bytes"),
    ]
    below = own.select(F.explode("path").alias("extent"), "own_id", "own_n", "n_children", "own_size", "new_bytes").groupBy("extent").agg(*totals)
    counted = settled(own.drop("own_id", "own_n", "own_size", "new_bytes", "path").join(below, "extent"), "trie-totals")

    # The root: every conversation starts with it.
    convs = classes.agg(F.min("conv_id").alias("conv_id"), F.sum("n").alias("n"), F.coalesce(F.sum("size"), F.lit(0)).alias("size")).first()
    trie = own.agg(F.count_if(F.col("above") == F.lit(ROOT)).alias("n_children"), F.count_if(F.col("n_children") == 0).alias("n_leaves"), F.coalesce(F.sum("new_bytes"), F.lit(0)).alias("new_bytes")).first()
    root = [] if convs.conv_id is None else [(convs.conv_id, 0, None, convs.n, trie.n_children, trie.n_leaves or 1, convs.size - trie.new_bytes, ROOT)]
    schema = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, extent binary"

    parents = counted.select(F.col("extent").alias("above"), F.col("conv_id").alias("above_id"))
    runs = counted.join(parents, "above", "left").withColumn("above_id", F.coalesce("above_id", F.lit(convs.conv_id)))
    turn = runs.select("*", F.posexplode("prefixes").alias("_i", "_prefix"))
    is_last, earlier = F.col("_i") == F.size("prefixes") - 1, F.coalesce(F.get("bytes", F.col("_i") - 1), F.col("before"))
    expanded = turn.select(
        "conv_id", (F.col("start") + F.col("_i") + 1).alias("depth"),
        F.when(F.col("_i") == 0, F.col("above_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"), "n_convs",
        F.when(is_last, F.col("n_children")).otherwise(1).cast("long").alias("n_children"), "n_leaves",
        (F.col("all_bytes") - F.col("n_convs") * earlier - F.col("distinct_bytes") - F.col("before") + earlier).alias("saved_tokens"),
        F.when(is_last, F.col("extent")).alias("extent"),
    )
    whole = expanded.unionByName(turns.sparkSession.createDataFrame(root, schema))
    return whole.join(_id_digests(members.select("last", "conv_id")), F.col("extent") == F.col("last"), "left").select(
        *whole.drop("extent").columns, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
