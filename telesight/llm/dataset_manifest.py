"""A Merkle manifest of a document table: proof that each document is the one that was recorded.

Every document is a leaf. The leaves of a source, in order, form a tree, and
the trees' roots form one above them. Each node is labelled with the interval
of leaf ranks that it covers. A node's parent covers its interval, so nodes
meet their parents by level and interval, and the siblings that a proof needs
are what the parent covers beside it. Trees are built from the leaves up and
proofs from the root down, one level at a time, and at most ``WIDTH`` nodes
share a parent, so no source is too large for one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telesight.llm.tables import settled

#: Consecutive nodes under one parent.
WIDTH = 16

#: What a leaf covers, in this order.
RECORDED = ("doc_id", "source", "lang", "n_chars", "text")


CHILDREN = "array<struct<low:bigint,digest:string>>"
STEPS = f"array<struct<low:bigint,children:{CHILDREN}>>"


@dataclass(frozen=True)
class Manifest:
    """What was recorded.

    ``leaves``: doc_id, the ``tree`` of its source, the number of leaves in
    it (``size``), the leaf's rank in it (``low``) and its ``digest``.
    ``runs``: for every run of leaves under one parent, its ``children``, the
    ``steps`` from there to the root, and the digests ``subroot`` and ``root``.
    """

    leaves: DataFrame
    runs: DataFrame


def leaf_digest(columns: tuple[str, ...] = RECORDED) -> Column:
    """SHA-256 of the columns, each written as its length in bytes, a colon and its value, or ``-`` for null."""
    values = [F.col(c).cast("string") for c in columns]
    written = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*written), 256)


def _ranked(df: DataFrame, order: list[str], purpose: str) -> DataFrame:
    """Add ``rank``, each row's place (from 0) in the order of the columns, nulls first.

    The rows are sorted over all tasks; one count per task then tells where
    its rows begin.
    """
    place = F.monotonically_increasing_id()  # the task's number, then the row's in the task
    kept = settled(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place), purpose)
    task = F.shiftright("_place", 33)
    counts = kept.groupBy(task.alias("_task")).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    row = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return kept.withColumn("_task", task).join(starts, "_task").withColumn("rank", F.col("_start") + row).drop("_task", "_start", "_place")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The levels of all trees above their leaves, lowest first; a tree ends with the level that has one node.

    Leaves and nodes have tree, its size, the interval of leaf ranks from low
    to high (excluded) and a digest; nodes also have the low and digest of
    each of their children.
    """
    levels, nodes, width = [], leaves.withColumn("high", F.col("low") + 1), 1
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while width < largest:
        parents = (
            nodes.where(F.col("size") > width)
            .groupBy("tree", "size", F.floor(F.col("low") / (width * WIDTH)).alias("bucket"))
            .agg(F.array_sort(F.collect_list(F.struct("low", "digest"))).alias("children"), F.max("high").alias("high"))
        )
        digest = F.sha2(F.array_join("children.digest", ""), 256)
        nodes = settled(parents.select("tree", "size", F.col("children")[0]["low"].alias("low"), "high", "children", digest.alias("digest")), "manifest-level")
        levels.append(nodes)
        width *= WIDTH
    return levels


def _roots(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """tree and digest of every tree's root; a lone leaf is its own."""
    roots = leaves.where("size = 1").select("tree", "digest")
    for nodes in levels:
        roots = roots.unionByName(nodes.where("low = 0 AND high = size").select("tree", "digest"))
    return roots


def _runs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """tree, bucket, children and steps of every run of leaves.

    ``above`` has the steps that lead on from each tree's root. From the top
    level down, each node takes its parent's steps after its own: the parent is
    the node of the next level whose interval holds the node's.
    """
    known = None
    for level in range(len(levels), 0, -1):
        nodes, width = levels[level - 1], WIDTH ** (level + 1)
        roots = nodes.where("low = 0 AND high = size").join(above.select("tree", "steps"), "tree")
        if known is not None:
            parent = known.select(
                "tree", F.floor(F.col("low") / width).alias("bucket"), F.col("low").alias("from"), F.col("high").alias("to"),
                F.col("children").alias("beside"), "steps",
            )
            under = nodes.withColumn("bucket", F.floor(F.col("low") / width)).join(parent, ["tree", "bucket"]).where("from <= low AND high <= to")
            steps = F.concat(F.array(F.struct("low", F.col("beside").alias("children"))), "steps")
            roots = roots.unionByName(under.withColumn("steps", steps).select(*roots.columns))
        known = settled(roots, "manifest-steps") if level > 1 else roots
    return known.select("tree", F.floor(F.col("low") / WIDTH).alias("bucket"), "children", "steps")


def _whole_steps() -> Column:
    """The steps of one leaf from its run's: those of a lone leaf start at its tree's root."""
    own = F.array(F.struct("low", "children"))
    return F.when(F.col("children").isNull(), F.col("steps")).otherwise(F.concat(own, "steps"))


def record(documents: DataFrame, columns: tuple[str, ...] = RECORDED) -> Manifest:
    """The manifest of a document table.

    Needs doc_id, source and the ``columns`` that a leaf covers; others are
    ignored, and rows without a doc_id are left out. Leaves are ordered by
    source, then doc_id, nulls first; rows that repeat a doc_id are leaves of
    their own. An empty table has an empty manifest.
    """
    digests = documents.where("doc_id IS NOT NULL").select("source", F.col("doc_id").cast("long").alias("doc_id"), leaf_digest(columns).alias("digest"))
    ranked = settled(_ranked(digests, ["source", "doc_id", "digest"], "sorted-leaves"), "ranked-leaves")
    sources = ranked.groupBy("source").agg(F.min("rank").alias("tree"), F.count("*").alias("size"))
    leaves = settled(
        ranked.withColumnRenamed("source", "of")
        .join(sources, F.col("of").eqNullSafe(F.col("source")))
        .select("doc_id", "tree", "size", (F.col("rank") - F.col("tree")).alias("low"), "digest"),
        "manifest-leaves",
    )
    levels = _levels(leaves)
    subroots = _ranked(_roots(leaves, levels), ["tree"], "sorted-subroots")

    # The subroots are the leaves of one more tree.
    tree, size = F.lit(0).cast("long").alias("tree"), F.lit(subroots.count()).cast("long").alias("size")
    tops = settled(subroots.select(tree, size, F.col("rank").alias("low"), "digest", F.col("tree").alias("source_tree")), "subroots")
    top_levels = _levels(tops)
    top = _roots(tops, top_levels).first()
    ends = tops.where("low = 0").select("tree", F.array().cast(STEPS).alias("steps"))
    if top_levels:
        shared = _runs(top_levels, ends).drop("tree")
        placed = tops.join(shared, F.floor(F.col("low") / WIDTH) == F.col("bucket"))
    else:
        placed = tops.withColumns({"children": F.lit(None).cast(CHILDREN), "steps": F.array().cast(STEPS)})
    placed = placed.withColumn("root", F.lit(top.digest if top else None).cast("string"))
    above = settled(
        placed.select(F.col("source_tree").alias("tree"), "size", F.col("digest").alias("subroot"), "root", _whole_steps().alias("steps")),
        "manifest-tops",
    )
    lone = leaves.where("size = 1").select("tree").join(above, "tree").select(
        "tree", F.lit(0).cast("long").alias("bucket"), F.lit(None).cast(CHILDREN).alias("children"), "steps"
    )
    runs = lone if not levels else lone.unionByName(_runs(levels, above))
    return Manifest(leaves, settled(runs.join(above.select("tree", "subroot", "root"), "tree"), "manifest-runs"))


def _numbered(leaves: DataFrame) -> DataFrame:
    """Tell rows that repeat a doc_id apart, in the order of their digests."""
    return leaves.withColumn("nth", F.row_number().over(Window.partitionBy("doc_id").orderBy("digest")))


def verify(manifest: Manifest, documents: DataFrame, columns: tuple[str, ...] = RECORDED) -> DataFrame:
    """Check ``documents`` against what was recorded, each with its own proof.

    Returns per recorded document: doc_id, its recorded ``leaf``, ``subroot``
    and ``root``; ``proof_sha256``, the digest of its proof, which is the
    siblings' digests from the leaf up; ``folded_root``, the root that its
    present content and the proof give; and ``verified``, whether that is the
    recorded one. A document that is gone has no folded root and is not
    verified; documents that were never recorded are left out.
    """
    present = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), leaf_digest(columns).alias("digest"))
    found = _numbered(present).select("doc_id", "nth", F.col("digest").alias("found"))
    leaves = _numbered(manifest.leaves).join(found, ["doc_id", "nth"], "left")
    placed = leaves.withColumn("bucket", F.floor(F.col("low") / WIDTH)).join(manifest.runs, ["tree", "bucket"])
    proved = placed.withColumn("steps", _whole_steps())
    siblings = F.flatten(F.transform("steps", lambda s: F.filter(s.children, lambda c: c.low != s.low).digest))
    folded = F.aggregate(
        "steps", F.col("found"),
        lambda d, s: F.sha2(F.array_join(F.transform(s.children, lambda c: F.when(c.low == s.low, d).otherwise(c.digest)), ""), 256),
    )
    return proved.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        F.when(F.col("found").isNotNull(), folded).alias("folded_root"),
    ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
