"""Remove passages of several lines that the corpus has more than once.

Every line is paired with the next one; white lines between them belong to the pair.
A passage that occurs again is a row of pairs that occur again, whatever stands
around it, so it is found whole from two lines on. The rows of pairs hold hashes only;
the texts of those that occur again are then compared by bytes, and where unequal
pairs share a hash, they all stay.

Of equal pairs the first stays (lowest doc_id, null first, then place in the text).
The lines of all others go, in the same document too, except those that another
pair's first occurrence needs: every repeated pair is left whole in one place. Rows
that agree in doc_id and text count as one document, and each keeps what that keeps.
Texts of one line and null texts stay as they are. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.common import documents, let, stored


def line_pairs(text: Column) -> Column:
    """Each line that isn't white with the next such line: their indexes (at, end) and a hash from one to the other."""

    def pair(lines: Column) -> Column:
        written = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: F.get(lines, i).rlike(r"\S"))
        return let(written, lambda w: F.transform(
            F.slice(w, F.lit(1), F.greatest(F.size(w) - 1, F.lit(0))),
            lambda at, k: let(F.get(w, k + 1), lambda end: F.struct(
                at.alias("at"), end.alias("end"), F.xxhash64(F.slice(lines, at + 1, end - at + 1)).alias("hash")))))

    return let(F.split(text, "\n"), pair)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` packed as ``doc``, with kept_text and n_removed (lines)."""
    keyed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"))
    pairs = stored(keyed.where(F.contains("doc.text", F.lit("\n")))
                   .select("_id", "_hash", F.explode(line_pairs(F.col("doc.text"))).alias("pair"))
                   .select(F.struct("_id", "_hash", "pair.at").alias("place"), "pair.end", "pair.hash"), "line_pairs")
    # Equal rows have equal places, so they can't make a pair a repeated one.
    repeated = stored(pairs.groupBy("hash").agg(F.min("place").alias("first"), F.max("place").alias("last"))
                      .where("first != last").select("hash", "first"), "line_repeats")
    found = stored(pairs.join(repeated, "hash").select("place", "end", "hash", F.expr("place = first").alias("stays")), "line_found")

    def with_pairs(found: DataFrame, how: str) -> DataFrame:
        by_text = found.groupBy(F.col("place._id").alias("doc_id"), F.col("place._hash").alias("text_hash")).agg(
            F.collect_set(F.struct("place.at", "end", "hash", "stays")).alias("pairs"))
        return keyed.join(by_text, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_hash") == F.col("text_hash")), how)

    passages = let(F.split("doc.text", "\n"), lambda lines: F.transform("pairs", lambda p: F.struct(
        p.hash.alias("hash"), F.array_join(F.slice(lines, p.at + 1, p.end - p.at + 1), "\n").alias("passage"))))
    unequal = stored(with_pairs(found, "inner").select(F.inline(passages)).groupBy("hash")
                     .agg(F.min("passage").alias("low"), F.max("passage").alias("high")).where("low != high").select("hash"),
                     "line_unequal")
    covered = lambda keep: F.flatten(F.transform(F.filter("pairs", lambda p: p.stays == F.lit(keep)),
                                                 lambda p: F.sequence(p.at, p.end)))
    gone = F.array_except(covered(False), covered(True))
    left = lambda lines: F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone")), lambda i: F.get(lines, i))
    return with_pairs(found.join(unequal, "hash", "left_anti"), "left").select("doc", gone.alias("gone")).select(
        "doc", F.when(F.coalesce(F.size("gone"), F.lit(0)) <= 0, F.col("doc.text"))
        .otherwise(let(F.split("doc.text", "\n"), lambda lines: F.array_join(left(lines), "\n"))).alias("kept_text"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_removed"))


def corpus_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what removing repeated passages takes away and leaves."""
    return remove_repeats(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc.doc_id", "n_removed", (F.octet_length("doc.text") - F.octet_length("kept_text")).alias("removed_bytes"),
        F.sha2("kept_text", 256).alias("kept_sha256"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with their repeated passages removed; one of which nothing is left goes."""
    kept = remove_repeats(docs).where((F.col("n_removed") == 0) | F.col("kept_text").rlike(r"\S"))
    columns = [F.col("kept_text").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns]
    return kept.select(*columns)
