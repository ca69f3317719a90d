"""Filter documents by quality rules, cheapest and most selective rule first.

A rule rejects a document by counts taken from its text. A small sample shows
how long each rule takes and how much it rejects. The rules then run in order
of rejections per second, and the counts of the later ones are only taken for
documents that the earlier ones passed. The order changes the speed, never the
verdict. Everything is built from Spark's own functions.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in the windows whose repetition is counted.
WINDOW = 5

#: Documents on which the rules are timed; they decide the order of the rules only.
SAMPLE = 300


def _add(df: DataFrame, need: Column, **columns: Column) -> DataFrame:
    """Add columns that are evaluated only where ``need`` is true, and null elsewhere."""
    return df.withColumns({name: F.when(need, column) for name, column in columns.items()})


def count_words(df: DataFrame, need: Column) -> DataFrame:
    """n_words, and the words' hashes as _words. Words are runs of characters other than ASCII white space."""
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    df = _add(df, need, _words=F.transform(words, lambda w: F.xxhash64(w)))
    return df.withColumn("n_words", F.size("_words").cast("long"))


def count_word_chars(df: DataFrame, need: Column) -> DataFrame:
    """word_chars: code points in words."""
    return _add(df, need, word_chars=F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")).cast("long"))


def count_symbols(df: DataFrame, need: Column) -> DataFrame:
    """n_symbols: characters of #*$%&|<>."""
    return _add(df, need, n_symbols=F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long"))


def count_lines(df: DataFrame, need: Column) -> DataFrame:
    """n_lines: lines with a word; n_dup_lines: those that equal an earlier line."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    df = _add(df, need, _lines=lines)
    return df.withColumns(
        {
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        }
    )


def count_repeats(df: DataFrame, need: Column) -> DataFrame:
    """n_repeat_words: words in five-word windows that occur at least twice in the text, each word once."""
    size = F.size("_words")
    window = F.transform(
        F.sequence(F.lit(0), size - WINDOW), lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(WINDOW)))
    )
    df = _add(df, need & (size > WINDOW), _windows=window)
    # Only texts in which a window repeats pay for finding the places.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    df = df.withColumn(
        "_sorted", F.when(repeats, F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    )
    same = lambda x, j: x["h"] == F.get("_sorted", j)["h"]
    places = F.transform("_sorted", lambda x, j: F.when(same(x, j + 1) | ((j > 0) & same(x, F.greatest(j - 1, F.lit(0)))), x["i"]))
    df = df.withColumn("_places", F.array_sort(F.filter(places, lambda i: i.isNotNull())))
    covered = F.transform("_places", lambda p, j: F.least(F.coalesce(F.get("_places", j + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, n: a + n)
    return _add(df, need, n_repeat_words=F.coalesce(total, F.lit(0).cast("long")))


def count_capitals(df: DataFrame, need: Column) -> DataFrame:
    """_capitals: capital letters; _letters: all letters."""
    letters = F.length(F.regexp_replace("text", r"[^\p{L}]+", ""))
    return _add(df, need, _letters=letters, _capitals=F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")))


@dataclass(frozen=True)
class Rule:
    """Rejects documents for which ``rejects`` is true, given the columns that ``counts`` add."""

    name: str
    counts: tuple[Callable[[DataFrame, Column], DataFrame], ...]
    rejects: str


#: A text is rejected if it is very short, repeats itself, or consists of symbols, copied lines, odd words or capitals.
RULES = (
    Rule("few_words", (count_words,), "n_words < 10"),
    Rule("repetition", (count_words, count_repeats), "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols", (count_words, count_symbols), "10 * n_symbols > n_words"),
    Rule("copied_lines", (count_lines,), "2 * n_dup_lines > n_lines"),
    Rule("word_length", (count_words, count_word_chars), "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule("capitals", (count_capitals,), "2 * _capitals > _letters"),
)

#: The counts that describe a document, in the order in which they build on each other.
COUNTS = (count_words, count_word_chars, count_symbols, count_lines, count_repeats)


def _cascade(df: DataFrame, rules: list[Rule], taken: set) -> DataFrame:
    """Add kept: no rule rejects the document. Counts in ``taken`` are there already."""
    alive, taken = F.lit(True), set(taken)
    for i, rule in enumerate(rules):
        for count in rule.counts:
            if count not in taken:
                df = count(df, alive)
                taken.add(count)
        df = df.withColumn(f"_alive_{i}", alive & ~F.coalesce(F.expr(rule.rejects), F.lit(False)))
        alive = F.col(f"_alive_{i}")
    return df.withColumn("kept", alive)


def order_rules(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> list[Rule]:
    """The rules by rejections per second on a few documents, most first."""
    spark = documents.sparkSession
    sample = documents.select("text").limit(SAMPLE).collect()
    texts = spark.createDataFrame(sample, "text string").coalesce(1).cache()
    texts.count()
    gain = {}
    for rule in rules:
        began = time.perf_counter()
        # A filter would be pushed below the counts, which would then be taken again and again.
        passed = _cascade(texts, [rule], set()).agg(F.count_if("kept")).first()[0]
        gain[rule] = (len(sample) - passed + 0.5) / (time.perf_counter() - began)
    texts.unpersist()
    return sorted(rules, key=lambda r: -gain[r])


def assess(documents: DataFrame, rules: tuple[Rule, ...] = RULES, all_counts: bool = True) -> DataFrame:
    """Add kept, and with ``all_counts`` the counts of every document, rejected ones included.

    Needs text; a null text counts as empty. A column of the input that is
    named like one of the added columns is replaced. Repeated rows are judged
    alike, and an empty table stays empty.
    """
    names = [c for c in documents.columns if c != "text"]
    wanted = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"] if all_counts else []
    own = [c for c in names if c not in {*wanted, "kept"}]
    df = documents.select(F.struct(*own, F.col("text").alias("_given")).alias("_row"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = order_rules(df, rules)
    if all_counts:
        for count in COUNTS:
            df = count(df, F.lit(True))
    df = _cascade(df, ordered, set(COUNTS) if all_counts else set())
    return df.select(*(F.col("_row")[c].alias(c) for c in own), F.col("_row._given").alias("text"), *wanted, "kept")


def good_documents(documents: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with their columns as they were."""
    columns = documents.columns
    judged = assess(documents.select("text", F.struct(*columns).alias("_document")), all_counts=False)
    # An exploded array keeps Spark from moving the filter below the counts.
    kept = F.explode(F.when(F.col("kept"), F.array("_document")).otherwise(F.slice(F.array("_document"), 1, 0)))
    return judged.select(kept.alias("_document")).select("_document.*")
