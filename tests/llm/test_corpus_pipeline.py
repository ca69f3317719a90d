"""All stages in order, on made-up documents with odd rows and column names that the stages use themselves."""

from __future__ import annotations

import random
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from telesight.llm import catalog

#: Columns beside those that the stages need.
EXTRA = ("spans", "removed_lines", "n_removed", "size", "component_id", "kept")


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnoprstu", k=rng.randint(2, 9))) for _ in range(4000)]
    clean = [" ".join(rng.choices(words, k=120)) + " and that is the end of it." for _ in range(40)]
    texts = [*clean, clean[0], f"{clean[1]} more", None, "", "one two", "spam " * 300]
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 2}", len(t or ""), *("own" for _ in EXTRA)) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == ["quality rules", "line dedup", "near-duplicate removal", "source mix", "packing"]
    kept = docs
    for name in list(stages)[:4]:
        kept = corpus_pipeline.settled(stages[name](spark, kept, str(tmp_path)), name.replace(" ", "-"))
        assert kept.columns == docs.columns
        found = {r.doc_id for r in kept.select("doc_id").collect()}
        assert found <= set(range(42)) and kept.where("kept != 'own' OR spans != 'own'").isEmpty()
        if name != "source mix":  # which may leave a source's blocks out
            assert set(range(2, 40)) <= found
        if name == "near-duplicate removal":
            assert len(found & {0, 40}) == len(found & {1, 41}) == 1
    packed = stages["packing"](spark, kept, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == found
    assert packed.where("length > 1024 OR offset + length > 1024").isEmpty()
    # Read as written, the pieces of each sequence follow each other without gaps and hold the tokens of the mixed texts.
    written = corpus_pipeline.settled(packed, "packing")
    sequences: dict[int, int] = {}
    for row in written.select("sequence_id", "offset", "length", "ids").collect():
        assert row.offset == sequences.get(row.sequence_id, 0) and len(row.ids) == row.length
        sequences[row.sequence_id] = row.offset + row.length
    tokenizer = Tokenizer.from_file(catalog.tokenizer_file("byte_bpe_50k.json"))
    ids = Counter(i for r in kept.select("text").collect() for i in [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2])
    assert Counter(i for r in written.select("ids").collect() for i in r.ids) == ids
