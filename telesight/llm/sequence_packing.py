"""Pack tokenised documents into as few fixed-length training sequences as possible.

A document longer than a sequence is cut into full-length pieces, the first
piece taking the remainder. What is left to pack are pieces of at most
``capacity`` tokens, so the whole problem is described by how many pieces
have each length: a table of at most ``capacity`` numbers, however large the
corpus. The plan is made on that table by linear grouping:

1. Large lengths are put into groups of about equal cardinality and rounded
   up to the longest of their group.
2. With so few sizes, column generation finds the best mix of configurations
   (which sizes share a sequence).
3. Real lengths take the places of the rounded ones.
4. What is left, mostly small pieces, goes by best fit into the space that
   remains.

The plan says for each length which ranks go where, so assigning the pieces
is one join with a small table. Pieces of one length are ranked in parallel.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesight.llm.tables import running_start, settled
from telesight.llm.tokenizing import tokenizer_definition, word_encoder

#: Groups of large lengths, and the share of a sequence beyond which a length is large.
GROUPS, LARGE = 100, 1 / 3

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"


def cut_documents(documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces of every document: its token ids and ``end_id``, cut to ``capacity``.

    A null text counts as empty and gives one piece holding only ``end_id``.
    Returns doc_id, piece, start, length, ids_crc32 (of the piece's ids as
    little-endian unsigned 32-bit numbers) and the ids themselves.
    """
    definition = tokenizer_definition(tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(definition), int(end_id).to_bytes(4, "little")
        for batch in batches:
            rows, held = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = memoryview(encoder.encode(text.as_py() or "") + end)
                stop, total, piece = (len(ids) // 4 - 1) % capacity + 1, len(ids) // 4, 0
                start = 0
                while start < total:
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop, piece = stop, stop + capacity, piece + 1
                held.append(ids)
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 5, ARROW_TYPES, strict=True)]
            # The pieces follow each other as their documents do, so their lengths cut the joined ids.
            ends = np.cumsum([0, *(row[3] for row in rows)], dtype=np.int32)
            columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(held), "<i4"))))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


ARROW_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


def best_configurations(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[list[int], float]]:
    """How often to use each configuration so that few sequences hold all of ``demand``.

    A configuration says how many pieces of each size share a sequence. Column
    generation: start with one size per configuration, and let the
    configuration that saves most by the current prices replace another,
    until none saves anything.
    """
    n = len(sizes)
    basis = np.diag([float(capacity // s) for s in sizes])
    times = np.array(demand, float) / np.diag(basis)
    for _ in range(40 * n):
        prices = np.linalg.solve(basis.T, np.ones(n))
        value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(1, capacity + 1):
            fitting = bisect.bisect_right(sizes, room)
            value[room] = value[room - 1]
            if fitting:
                gains = value[room - np.array(sizes[:fitting])] + prices[:fitting]
                if gains.max() > value[room] + 1e-12:
                    last[room], value[room] = int(gains.argmax()), gains.max()
        if value[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(n), capacity
        while room > 0:
            if last[room] < 0:
                room -= 1
            else:
                column[last[room]] += 1
                room -= sizes[last[room]]
        change = np.linalg.solve(basis, column)
        ratios = np.where(change > 1e-9, times / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(ratios.argmin())
        times = np.maximum(times - ratios[leaving] * change, 0)
        times[leaving], basis[:, leaving] = ratios[leaving], column
    return [([round(x) for x in basis[:, i]], float(times[i])) for i in range(n)]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces, given how many there are of each length.

    Returns (length, first rank, count, first sequence, offset): pieces of
    ``length`` with ranks from ``first rank`` on go one each to sequences from
    ``first sequence`` on, at ``offset``.
    """
    left = {length: n for length, n in counts.items() if n}
    used: dict[int, int] = defaultdict(int)
    places: list[tuple[int, int, int, int, int]] = []
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free space: runs of sequences
    next_sequence = 0

    def put(length: int, n: int, sequence: int, offset: int) -> None:
        places.append((length, used[length], n, sequence, offset))
        used[length] += n
        left[length] -= n

    large = sorted(length for length in left if capacity * LARGE < length < capacity)
    groups: list[list[int]] = []
    share, held = sum(left[x] for x in large) / GROUPS, 0
    for length in large:
        if not groups or held >= share * len(groups):
            groups.append([])
        groups[-1].append(length)
        held += left[length]
    if groups:
        sizes, demand = [g[-1] for g in groups], [sum(left[x] for x in g) for g in groups]
        for configuration, times in best_configurations(sizes, demand, capacity):
            if (whole := int(times + 1e-6)) == 0:
                continue
            if sum(configuration) > 1:
                # Its smallest piece is left for the best fit, which knows the space that real lengths leave.
                configuration[next(i for i, copies in enumerate(configuration) if copies)] -= 1
            runs, next_sequence = [(next_sequence, whole, 0)], next_sequence + whole
            for group, copies in reversed(list(zip(groups, configuration, strict=True))):
                for copy in range(copies):
                    # The longest of a group meet the shortest of the next copy.
                    order, filled = sorted(group, reverse=copy % 2 == 0), []
                    for sequence, n, offset in runs:
                        while n and (length := next((x for x in order if left[x]), None)) is not None:
                            k = min(n, left[length])
                            put(length, k, sequence, offset)
                            filled.append((sequence, k, offset + length))
                            sequence, n = sequence + k, n - k
                        if n:
                            filled.append((sequence, n, offset))
                    runs = filled
            for sequence, n, offset in runs:
                room[capacity - offset].append((sequence, n))

    spaces = sorted(x for x in room if x)
    for length in sorted(left, reverse=True):
        while left[length]:
            at = bisect.bisect_left(spaces, length)
            if at == len(spaces):
                copies = capacity // length
                n = max(1, left[length] // copies)
                space, run = capacity, (next_sequence, n)
                next_sequence += n
            else:
                space = spaces[at]
                run = room[space].pop()
                if not room[space]:
                    spaces.pop(at)
            sequence, n = run
            copies = min(space // length, -(-left[length] // n)) if left[length] >= n else 1
            k = min(n, left[length] // copies)
            for copy in range(copies):
                put(length, k, sequence, capacity - space + copy * length)
            for free, first, many in ((space - copies * length, sequence, k), (space, sequence + k, n - k)):
                if free and many:
                    if not room[free]:
                        bisect.insort(spaces, free)
                    room[free].append((first, many))
    return places


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to pieces that have a doc_id, a piece number and a length.

    Sequences are filled from offset 0 without gaps. Every row is placed;
    equal rows get places of their own, in no stated order.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row per length
    places = spark.createDataFrame(
        plan_sequences(counts, capacity), "length long, _first long, _many long, _sequence long, offset long"
    )
    ranked = running_start(pieces, "length", ["doc_id", "piece"], F.lit(1), "_rank")
    # The plan's size depends on the number of lengths, not on the number of documents.
    return (
        ranked.join(F.broadcast(places), "length")
        .where((F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_first") + F.col("_many")))
        .withColumn("sequence_id", F.col("_sequence") + F.col("_rank") - F.col("_first"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Needs doc_id and text; other columns are ignored. Returns one row per
    piece: doc_id, piece, start, length, ids_crc32, ids (its tokens),
    sequence_id and offset. An empty table gives no rows. Rows that repeat a
    doc_id are packed like others. ``in_sequence_order`` puts the pieces of
    each sequence together.
    """
    return pack_pieces(settled(cut_documents(documents, tokenizer_path, capacity, end_id), "pieces"), capacity)


def in_sequence_order(packed: DataFrame) -> DataFrame:
    """Packed pieces with those of each sequence next to each other, in order, so that a reader only appends their ids."""
    return packed.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")
