"""Find near-duplicate documents by sketches of their word shingles.

The sketch has a fixed number of coordinates. In each round every shingle is
thrown into one coordinate by a hash, and a coordinate keeps the smallest value
of the first round that reaches it; after as many rounds as there are
coordinates, each further round fills one coordinate for certain. So every
coordinate is filled, two sketches agree in a coordinate with the probability
of their sets' similarity, and a large set costs about one hash per shingle.
Bands of coordinates nominate pairs, which are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesight.llm.linking import linked_components, shared_buckets
from telesight.llm.tables import settled

#: Bands and coordinates in each: pairs of similarity 0.8 share a band with probability 0.99994.
BANDS, ROWS = 32, 6

#: Two bits of each coordinate are kept. Of 192 such pairs, those of sets with similarity 0.8 differ in 29 on
#: average; more than 58 differences have a probability near one in a billion.
MOST_DIFFERENT = 58

#: Bits of a set's map. Each shingle flips one, so two maps differ in no more bits than there are shingles in only
#: one of the sets. That rules most pairs just below the threshold out for certain, without comparing them.
MAP_BITS = 512

#: Every second bit of a 64-bit number.
EVEN_BITS = 0x5555555555555555

#: Values thrown at once; enough to fill all coordinates with high probability.
THROWN = 1400

U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; each number has its own result."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, after lower-casing A to Z.

    A text with fewer words gives one run holding all of them; a text without
    words gives none.
    """
    found = (text or "").encode().lower().split()  # splits at ASCII white space
    if not found:
        return np.zeros(0, U)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), U, len(found))
    words = min(words, len(hashes))
    shingles = np.full(len(hashes) - words + 1, words, U)
    for k in range(words):
        shingles = mix(shingles * U(3) + hashes[k : len(hashes) - words + 1 + k])
    return np.unique(shingles)


def sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` coordinates of a set that is not empty."""
    filled, done = np.zeros(size, bool), 0
    out = np.zeros(size, U)
    while not filled.all():
        rounds = np.arange(done, min(2 * size, done + max(1, THROWN // len(shingles))), dtype=U)
        thrown = mix(shingles[None, :] ^ mix(rounds + U(1))[:, None])
        places = (thrown % U(size)).astype(np.int64)
        certain = rounds >= size
        places[certain] = (rounds[certain] - U(size)).astype(np.int64)[:, None]
        values = ((rounds[:, None] << U(48)) | (thrown >> U(16))).ravel()
        order = np.argsort(values)[::-1]
        new = np.zeros(size, U)
        new[places.ravel()[order]] = values[order]  # the smallest is written last
        reached = np.zeros(size, bool)
        reached[places.ravel()] = True
        out = np.where(~filled & reached, new, out)
        filled |= reached
        done = int(rounds[-1]) + 1
    return out


def parity_map(shingles: np.ndarray) -> np.ndarray:
    """MAP_BITS bits in 64-bit numbers; a bit tells whether an odd number of shingles falls on it."""
    odd = np.bincount((mix(shingles ^ U(13)) % U(MAP_BITS)).astype(np.int64), minlength=MAP_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _sketches(documents: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, two hashes of the whole set, the bands' hashes, two bits of each coordinate and the set's map."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, pairs = np.arange(BANDS * ROWS, dtype=U), U(2) * np.arange(32, dtype=U)
        for batch in batches:
            sizes, first, second, bands, bits, maps = [], [], [], [], [], []
            for text in batch.column(1):
                found = shingle_set(text.as_py(), words)
                sizes.append(len(found))
                first.append(int(np.bitwise_xor.reduce(mix(found ^ U(7)))) if len(found) else 0)
                second.append(int(mix(found ^ U(11)).sum()) if len(found) else 0)
                if not len(found):
                    bands.append([])
                    bits.append([])
                    maps.append([])
                    continue
                coordinates = mix(sketch(found, BANDS * ROWS) + mix(number))
                bands.append(mix(coordinates.reshape(BANDS, ROWS).sum(axis=1)).view(np.int64))
                bits.append(((coordinates & U(3)).reshape(-1, 32) << pairs).sum(axis=1).view(np.int64))
                maps.append(parity_map(found))
            signed = lambda x: pa.array(np.array(x, U).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), signed(first), signed(second)]
                + [pa.array(x, pa.list_(pa.int64())) for x in (bands, bits, maps)],
                names=["doc_id", "n_shingles", "hash_1", "hash_2", "bands", "bits", "map"],
            )

    return documents.mapInArrow(run, "doc_id long, n_shingles long, hash_1 long, hash_2 long, bands array<long>, bits array<long>, map array<long>")


def _sets(documents: DataFrame, words: int) -> DataFrame:
    """doc_id and the sorted shingle hashes as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])

    return documents.mapInArrow(run, "doc_id long, shingles binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) with 100 * intersection >= percent * union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), U) for s in (one, other))
                common = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("other"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents connected by links of at least ``percent`` similarity between their sets of word runs.

    Needs doc_id and text; other columns are ignored, rows without a doc_id
    are left out, and rows that repeat a doc_id get one result each. Texts
    without words are linked with nothing. Returns doc_id, n_shingles and
    component_id, the smallest doc_id of the group.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    sketches = settled(_sketches(documents, words), "sketches")
    key = ["hash_1", "hash_2", "n_shingles"]
    # Equal sets form a class; only the class's smallest doc_id is compared further.
    classes = sketches.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("class_id"))
    classed = settled(
        sketches.join(classes, key, "left").withColumn("class_id", F.coalesce("class_id", "doc_id")), "classes"
    )
    compared = classed.where("doc_id = class_id").withColumnsRenamed({"doc_id": "id", "n_shingles": "size"})
    banded = compared.select("id", F.posexplode("bands")).select("id", F.xxhash64("pos", "col").alias("bucket"))
    shared = shared_buckets(banded)
    candidates = shared.select(F.col("id").alias("doc_id")).distinct()
    sets = settled(_sets(documents.join(candidates, "doc_id"), words).dropDuplicates(["doc_id"]), "sets")
    differ = " + ".join(
        f"bit_count(((bits[{i}] ^ bits_2[{i}]) | shiftrightunsigned(bits[{i}] ^ bits_2[{i}], 1)) & {EVEN_BITS})"
        for i in range(BANDS * ROWS // 32)
    )
    in_one_only = " + ".join(f"bit_count(map[{i}] ^ map_2[{i}])" for i in range(MAP_BITS // 64))
    likely = (
        f"100 * least(size, size_2) >= {percent} * greatest(size, size_2) AND {differ} <= {MOST_DIFFERENT}"
        f" AND {100 + percent} * ({in_one_only}) <= {100 - percent} * (size + size_2)"
    )
    traits = compared.select("id", "size", "bits", "map").dropDuplicates(["id"])
    found, _ = linked_components(shared, traits, likely, lambda pairs: _confirmed(pairs, sets, percent))
    return (
        classed.select("doc_id", "n_shingles", "class_id")
        .join(found.select(F.col("id").alias("class_id"), "component"), "class_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))
    )
