"""Remove lines that repeat across a corpus, exactly or with small changes.

Lines are compared in lower case and without outer spaces. Equal lines form a
class. Classes that agree in enough of four blocks are candidates. The blocks of
a long line are those of its SimHash, the majority of its words' hash bits. In a
shorter line one changed word flips too many of those bits, so there the text
itself is cut into blocks, two counted from its start and two from its end.
Candidates are confirmed by their edit distance, and of each connected group the
first occurrence stays. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telesight.llm.linking import linked_components, shared_buckets
from telesight.llm.tables import settled

#: Least edit similarity in percent: 100 minus the edits per 100 characters of the longer line.
SIMILAR = 90

#: Shorter lines are only compared as a whole.
LEAST_CHARS = 16

#: Candidates agree in two of four blocks, or in three if the blocks are shorter than this.
LONG_BLOCK = 8

#: Characters from which on a line is compared by its SimHash.
LONG_LINE = 512

#: Edits that are looked for first.
FEW_EDITS = 8

#: Anything but white space.
HOLDS_WORD = r"[^\x20\x09-\x0D]"

#: Bits of the SimHash and of each of its blocks. Candidates differ in at most MOST_BITS, shorter ones in MOST_BITS_SHORT.
BITS, BLOCK, MOST_BITS, MOST_BITS_SHORT = 64, 16, 12, 26


def _lines(documents: DataFrame) -> DataFrame:
    """doc_id, line_no and the normalised line of every line that holds a word, with a hash of 128 bits (h1, h2)."""
    return (
        documents.select("doc_id", F.posexplode(F.split(F.lower("text"), "\n")).alias("line_no", "line"))
        .withColumn("line", F.trim("line"))
        .where(F.col("line").rlike(HOLDS_WORD))
        .withColumns({"h1": F.xxhash64("line"), "h2": F.xxhash64(F.lit(1), "line")})
    )


def _block_size(size: Column) -> Column:
    """The largest power of two that goes four times into ``size``."""
    return F.call_function("shiftleft", F.lit(1), F.length(F.bin(F.floor(size / 4))) - 1)


def _blocks(lines: DataFrame) -> DataFrame:
    """Add size, and the hashes of the line's four blocks (b0 to b3), or the simhash of a long line.

    Lines that are alike may be cut into blocks of different sizes if one is
    just long enough for the next power of two. The longer one then also gets
    the blocks of the smaller size (s0 to s3, else null).
    """
    long_enough = F.col("size").between(LEAST_CHARS, LONG_LINE - 1)
    lines = lines.withColumn("size", F.length("line"))
    lines = lines.withColumn("_b", _block_size(F.col("size"))).withColumn("_s", _block_size(F.ceil(F.col("size") * SIMILAR / 100)))
    columns = {}
    for name, width, condition in (("b", "_b", long_enough), ("s", "_s", long_enough & (F.col("_s") != F.col("_b")))):
        size = F.col(width)
        starts = (F.lit(1), size + 1, F.col("size") - 2 * size + 1, F.col("size") - size + 1)
        columns |= {f"{name}{i}": F.when(condition, F.xxhash64(F.lit(i), F.substring("line", start, size))) for i, start in enumerate(starts)}
    return _with_simhash(lines.withColumns(columns).drop("_b", "_s"), F.col("size") >= LONG_LINE)


def _buckets(name: str, width: Column) -> Column:
    """Keys of a line's combinations of blocks."""
    joined = lambda n: F.array(*(F.xxhash64(width, *(F.col(f"{name}{i}") for i in some)) for some in combinations(range(4), n)))
    return F.when(F.col(f"{name}0").isNull(), F.array().cast("array<long>")).when(width < LONG_BLOCK, joined(3)).otherwise(joined(2))


def _majority(hashes: Column, n: Column, width: int) -> Column:
    """The bits that most of the ``n`` hashes have, for n below 2 ** (width - 2).

    One 64-bit sum holds a counter of ``width`` bits for every ``width``-th bit
    of the hashes, so ``width`` sums count them all. Each counter is raised so
    that its second highest bit tells whether it stands for more than half.
    """
    one_each, line = F.lit(sum(1 << k for k in range(0, BITS, width))), width - 2

    def every(first: int) -> Column:
        total = F.aggregate(hashes, F.lit(0).cast("long"), lambda s, h: s + F.shiftrightunsigned(h, first).bitwiseAND(one_each))
        raised = total + (F.lit((1 << line) - 1) - F.shiftright(n, 1)) * one_each
        return F.shiftleft(F.shiftrightunsigned(raised, line).bitwiseAND(one_each), first)

    return reduce(Column.bitwiseOR, map(every, range(width)))


def _with_simhash(lines: DataFrame, where: Column) -> DataFrame:
    """Add simhash, null unless ``where``. A word counts once in a line, else a repeated word would decide all bits."""
    hashes = F.when(where, F.transform(F.array_distinct(F.split("line", " ")), lambda w: F.xxhash64(w)))
    n = F.size("_hashes").cast("long")
    # Narrow counters suffice for most lines and need fewer sums.
    simhash = (
        F.when(n < 1 << 6, _majority(F.col("_hashes"), n, 8))
        .when(n < 1 << 14, _majority(F.col("_hashes"), n, 16))
        .otherwise(_majority(F.col("_hashes"), n, 32))
    )
    return lines.withColumn("_hashes", hashes).withColumn("simhash", simhash).drop("_hashes")


def _distance(most: Column, size: Column) -> Column:
    """The edit distance of line_a and line_b, the shorter one of ``size`` characters; -1 if it is above ``most``.

    Equal beginnings and ends change nothing about it, so they are cut first, in
    pieces of a half, a quarter and so on of the shorter line. The time that the
    rest takes grows with the limit, and most copies have few edits.
    """
    pair = lambda cut, p: F.struct(cut(p["a"]).alias("a"), cut(p["b"]).alias("b"))

    def cut(p: Column, part: Column) -> Column:
        n = F.floor(size / F.abs(part)).cast("int")
        start = (part > 0) & (F.left(p["a"], n) == F.left(p["b"], n))
        end = (part < 0) & (F.right(p["a"], n) == F.right(p["b"], n))
        after, before = (lambda x: F.substring(x, n + 1, F.length(x))), (lambda x: F.left(x, F.length(x) - n))
        return F.when(start, pair(after, p)).when(end, pair(before, p)).otherwise(p)

    def edits(p: Column) -> Column:
        few = F.levenshtein(p["a"], p["b"], FEW_EDITS)
        return F.when((few >= 0) & (few <= most), few).when(most <= FEW_EDITS, -1).otherwise(F.call_function("levenshtein", p["a"], p["b"], most))

    parts = F.array(*(F.lit(part) for part in (2, 4, 8, 16, -2, -4, -8, -16)))
    return F.aggregate(parts, F.struct(F.col("line_a").alias("a"), F.col("line_b").alias("b")), cut, edits)


def repeated_lines(documents: DataFrame) -> DataFrame:
    """doc_id and line_no (from 0) of every line to remove: all but the first occurrence of each group.

    Needs a unique doc_id and text; other columns are ignored. Null and empty
    texts have no lines to remove, nor has an empty table. The first occurrence
    is that of the smallest doc_id, then the smallest line number. Lines of
    under 16 characters are only compared as a whole, and edits that reach into
    three of a line's four blocks may keep it from being found.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    blocks = [f"{name}{i}" for name in "bs" for i in range(4)]
    places = settled(_blocks(_lines(documents)).drop("line"), "lines")
    classes = places.groupBy("h1", "h2").agg(
        F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n"), *(F.min(c).alias(c) for c in ("size", "simhash", *blocks))
    )
    classes = settled(classes.withColumn("id", F.monotonically_increasing_id()), "line-classes")

    smaller = _block_size(F.ceil(F.col("size") * SIMILAR / 100))
    of_text = F.concat(_buckets("b", _block_size(F.col("size"))), _buckets("s", smaller))
    parts = [F.shiftrightunsigned("simhash", BLOCK * i).bitwiseAND(F.lit((1 << BLOCK) - 1)) for i in range(BITS // BLOCK)]
    of_simhash = F.array(*(F.xxhash64(F.lit(4 * i + j), parts[i], parts[j]) for i, j in combinations(range(len(parts)), 2)))
    keys = F.when(F.col("simhash").isNotNull(), of_simhash).otherwise(of_text)
    shared = shared_buckets(classes.select(F.explode(keys).alias("bucket"), "id"))

    # The candidates' texts are read again from the documents that hold them first.
    candidates = classes.join(shared.select("id").distinct(), "id").select("id", "first.*")
    in_documents = documents.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    lines = _lines(in_documents).join(candidates, ["doc_id", "line_no"]).dropDuplicates(["id"])
    texts = settled(_with_simhash(lines, F.lit(True)).select("id", "line", "simhash"), "line-texts")

    def confirm(pairs: DataFrame) -> DataFrame:
        one, other = (texts.select(F.col("id").alias(i), F.col("line").alias(f"line_{i}")) for i in ("a", "b"))
        sizes = F.length("line_a"), F.length("line_b")
        shorter, longer = F.least(*sizes), F.greatest(*sizes)
        most = F.floor(longer * (100 - SIMILAR) / 100).cast("int")
        alike = F.when(longer - shorter > most, False).otherwise(_distance(most, shorter) >= 0)
        return pairs.join(one, "a").join(other, "b").where(alike).select("a", "b")

    likely = (
        f"100 * least(size, size_2) >= {SIMILAR} * greatest(size, size_2) AND bit_count(simhash ^ simhash_2) <= IF(size < {LONG_LINE}, {MOST_BITS_SHORT}, {MOST_BITS})"
    )
    found, _ = linked_components(shared, texts.select("id", F.length("line").alias("size"), "simhash"), likely, confirm)
    grouped = classes.select("h1", "h2", "id", "first", "n").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    groups = grouped.groupBy("component").agg(F.min("first").alias("kept"), F.sum("n").alias("total")).where("total > 1")
    copied = grouped.join(groups, "component").select("h1", "h2", "kept")
    return places.join(copied, ["h1", "h2"]).where("doc_id != kept.doc_id OR line_no != kept.line_no").select("doc_id", "line_no")


def removals(documents: DataFrame) -> DataFrame:
    """doc_id, n_removed and removed_lines (their numbers, from 0) of every document that loses lines."""
    gone = F.array_sort(F.collect_list("line_no"))
    return repeated_lines(documents).groupBy("doc_id").agg(F.count("*").alias("n_removed"), gone.alias("removed_lines"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without repeated lines. Those of which no word is left go; other columns stay as they are."""
    gone = removals(documents).select(F.col("doc_id").alias("_of"), F.col("removed_lines").alias("_gone"))
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_gone", i))
    return (
        documents.join(gone, F.col("doc_id") == F.col("_of"), "left")
        .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
        .where(F.col("_gone").isNull() | F.col("text").rlike(HOLDS_WORD))
        .select(*documents.columns)
    )
