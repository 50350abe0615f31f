"""Group rare spellings of a word with the common one, at one edit's distance.

Every text is read whole and its words are counted. Two words are near if one
inserted, deleted or replaced letter turns one into the other. They are found by
asymmetric q-chunks: the shorter word gives two disjoint chunks, its two ends of half
its length, and an edit leaves one of them whole. The other word gives its positional
grams of that length. The kept chunk has moved by one place at most, and only if it is
the last one and a letter came in before it, so that it is still at the word's end:
of the grams within one place, those at the two ends suffice. Words that meet in a
chunk are verified within the join, which hands on near words alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.common import stored

# Letters of a word: ASCII and the accented part of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"

# Only A-Z are lower-cased. In UTF-8 no other character contains their bytes.
ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

# Distinct words that one task counts before it hands on what it has.
HELD_WORDS = 500_000


def word_counts(docs: DataFrame, min_length: int) -> DataFrame:
    """word and n, its occurrences in all texts, for words of ``min_length`` letters or more."""
    pattern = re.compile(f"[{LETTERS}]{{{min_length},}}")
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                          schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                if text.is_valid:
                    counts.update(pattern.findall(text.as_buffer().to_pybytes().translate(ASCII_LOWER).decode()))
                if len(counts) >= HELD_WORDS:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``words`` (distinct, at least two letters) one edit apart, each pair once."""
    size = F.length("word")

    def ends(length):
        half = F.floor(length / 2).cast("int")
        return F.array(*[F.struct(length.alias("length"), F.lit(part).alias("part"), end.alias("gram"))
                         for part, end in enumerate((F.left("word", half), F.right("word", half)))])

    chunks = words.select(F.col("word").alias("a"), F.inline(ends(size)))
    grams = words.select(F.col("word").alias("b"), F.inline(F.concat(ends(size), ends(size - 1))))
    half = F.floor(F.col("length") / 2).cast("int")
    return (chunks.join(grams, ["length", "part", "gram"])
            .where((F.length("b") > F.col("length")) | (F.col("a") < F.col("b")))
            # Words that share both ends meet in the first.
            .where((F.col("part") == 0) | (F.left("a", half) != F.left("b", half)))
            .where(F.levenshtein("a", "b", 1) == 1)
            .select("a", "b"))


def follow(forms: DataFrame) -> DataFrame:
    """word and root for ``forms`` (word, form): the last word reached by going from form to form.

    Every step doubles the reach of all words, until none moves. Forms must not lead in a circle."""
    now = stored(forms.select("word", F.col("form").alias("root")).where("form is not null"), "roots")
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(now.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                             F.col("next").isNotNull().alias("moved")), "roots")
        now = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return now


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """One row per word of ``docs`` (text) with at least ``min_length`` letters and ``min_count`` occurrences:

    n, its occurrences; n_near, the number of words one edit away; form, the most frequent
    of those (ties: the first by code point) if it occurs ``ratio`` times as often or more,
    else null; form_n, that form's occurrences; root, the last word reached from form to form,
    the word itself if it has none.

    Null and empty texts have no words; repeated rows count again. Texts of any length are
    read whole, one at a time. ``ratio`` must be above 1, so that forms never lead in a circle.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    words = stored(word_counts(docs, min_length).where(F.col("n") >= min_count), "words")
    pairs = stored(near_words(words.select("word")), "near_words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    best = (both.join(words.select(F.col("word").alias("b"), F.col("n").alias("near_n")), "b").groupBy("a")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "b")).alias("top")))
    is_form = -F.col("top.rank") >= ratio * F.col("n")
    formed = stored(words.join(best, F.col("word") == F.col("a"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("top.b")).alias("form"),
        F.when(is_form, -F.col("top.rank")).alias("form_n")), "word_forms")
    return formed.join(follow(formed), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
