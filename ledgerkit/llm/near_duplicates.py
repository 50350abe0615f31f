"""Link texts whose sets of word shingles are nearly equal, by parity sketches.

Every shingle flips one bit of a wide sketch, so two sketches differ in at most as
many bits as the sets differ in shingles. A similarity threshold bounds that
difference for sets of a given size; a sketch cut into more parts than the bound
must agree in one of them. Documents are grouped into bands of similar size, each
with its number of parts, and meet where a part agrees. A part is kept as the XOR
of 64-bit codes of its flipped bits, since the sketch itself would be mostly empty.

Parts without any shingle agree by chance and don't count. A document with too few
others for the bound to hold (a rare, small one) also meets its like in empty parts.

Documents that meet are verified on their whole sets. In a group of copies each is
first compared with the group's best connected member, not with all others. Only
pairs that still lie in different components are then compared one by one, so no
link is lost that could join components. A short sketch of the whole set goes with
each document and rules out most pairs that merely share a common passage. In long texts
it is full and rules out nothing, so a second one follows whose width grows with the set.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkit.llm.common import documents, stored
from ledgerkit.llm.components import connected_components
from ledgerkit.llm.shingles import distinct_shingles, mix

# Largest set that bands are laid out for; a text can't have more words.
MAX_SIZE = 1 << 31

SKETCH = ("s0", "s1", "s2", "s3")
# Bits of the wide sketch for each shingle, rounded up to a power of two in all.
BITS_A_SHINGLE = 1
# Pairs whose sets are held at once while they are verified.
PAIRS_AT_ONCE = 64


def size_bands(percent: int) -> np.ndarray:
    """First size of each band: a set and one similar to it lie at most one band apart."""
    firsts = [1]
    while firsts[-1] < MAX_SIZE:
        firsts.append(firsts[-1] * 10_000 // (percent * percent) + 1)
    return np.array(firsts)


def _segments(owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row and the number of rows of each owner."""
    first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1]))) if len(owner) else np.zeros(0, np.int64)
    return first, np.diff(np.concatenate((first, [len(owner)])))


def _wide_words(n: int) -> int:
    """64-bit words of the wide sketch of a set of n: a power of two."""
    return 1 << ((n * BITS_A_SHINGLE - 1) // 64).bit_length()


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit signature (low, high), a 256-bit parity sketch and a wide one of each row's set."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("low", pa.int64()), ("high", pa.int64()),
                        *[(c, pa.int64()) for c in SKETCH], ("wide", pa.list_(pa.int64()))])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, low, high = (np.zeros(batch.num_rows, t) for t in (np.int64, np.uint64, np.uint64))
            sketch = np.zeros((len(SKETCH), batch.num_rows), np.uint64)
            wide: list[np.ndarray] = [np.zeros(0, np.int64)] * batch.num_rows
            for begin, owner, hashes in distinct_shingles(batch.column("text"), width):
                first, count = _segments(owner)
                if len(first):
                    at = begin + owner[first]
                    n[at] = count
                    low[at] = np.bitwise_xor.reduceat(hashes, first)
                    high[at] = np.add.reduceat(mix(hashes + np.uint64(1)), first)
                    bit, part = np.uint64(1) << (hashes & np.uint64(63)), (hashes >> np.uint64(6)) % np.uint64(len(SKETCH))
                    for k in range(len(SKETCH)):
                        sketch[k, at] = np.bitwise_xor.reduceat(np.where(part == k, bit, np.uint64(0)), first)
                    words = np.array([_wide_words(k) for k in count.tolist()])
                    start = np.cumsum(words) - words
                    flat = np.zeros(words.sum(), np.uint64)
                    # A word for each range of hashes, so that a text's words come in order.
                    place = np.repeat(start, count) + (((hashes >> np.uint64(32)) * np.repeat(words, count).astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
                    turn, _ = _segments(place)
                    flat[place[turn]] = np.bitwise_xor.reduceat(bit, turn)
                    for k, row in zip(at.tolist(), np.split(flat.view(np.int64), start[1:]), strict=True):
                        wide[k] = row
            offsets = np.concatenate(([0], np.cumsum([len(w) for w in wide]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), pa.array(low.view(np.int64)),
                                              pa.array(high.view(np.int64)), *map(pa.array, sketch.view(np.int64)),
                                              pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int64), *wide]))], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, n_shingles long, low long, high long, "
                                                  + ", ".join(f"{c} long" for c in SKETCH) + ", wide array<long>")


def sketch_parts(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One row per document and part of its sketches: key and doc_id."""
    firsts = size_bands(percent)
    # Sets of at most this size differ by at most that many shingles when similar.
    bound = 2 * (firsts[1:] - 1) * (100 - percent) // (100 + percent)
    n_parts = bound + 1 + (bound + 1) // 8 + 2
    schema = pa.schema([("doc_id", pa.int64()), ("keys", pa.list_(pa.int64()))])

    def keys_of(hashes: np.ndarray, band: int) -> np.ndarray:
        parts = int(n_parts[band])
        part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)  # ascending, as the hashes are
        first, _ = _segments(part)
        codes = np.bitwise_xor.reduceat(mix(hashes), first)
        there = part[first]
        if len(first) <= bound[band]:
            there = np.concatenate((there, np.setdiff1d(np.arange(parts, dtype=np.uint64), there)))
            codes = np.concatenate((codes, np.zeros(len(there) - len(codes), np.uint64)))
        return mix(codes + mix(there * np.uint64(64) + np.uint64(band)))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for begin, owner, hashes in distinct_shingles(batch.column("text"), width):
                first, count = _segments(owner)
                keys, at = [], []
                for f, n in zip(first.tolist(), count.tolist(), strict=True):
                    band = int(np.searchsorted(firsts, n, side="right")) - 1
                    own = hashes[f:f + n]
                    bands = [band] + [band + 1] * bool(100 * n >= percent * firsts[band + 1])
                    found = [keys_of(own, b).view(np.int64) for b in bands if bound[b]]
                    if found:
                        keys.append(np.concatenate(found))
                        at.append(begin + int(owner[f]))
                if keys:
                    offsets = np.concatenate(([0], np.cumsum([len(k) for k in keys]))).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(at)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys)))],
                        schema=schema)

    return (docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, keys array<long>")
            .select(F.explode("keys").alias("key"), "doc_id"))


def verify(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of doc_ids whose sets are similar enough."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part.slice(k, PAIRS_AT_ONCE) for part in batches for k in range(0, part.num_rows, PAIRS_AT_ONCE)):
            sides = []
            for side in ("x", "y"):
                sets: list[np.ndarray] = [np.zeros(0, np.uint64)] * batch.num_rows
                for begin, owner, hashes in distinct_shingles(batch.column(side), width):
                    first, count = _segments(owner)
                    for f, n in zip(first.tolist(), count.tolist(), strict=True):
                        sets[begin + int(owner[f])] = hashes[f:f + n]
                sides.append(sets)
            shared = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sides, strict=True)]
            keep = [n > 0 and 100 * n >= percent * (len(x) + len(y) - n) for n, x, y in zip(shared, *sides, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], schema=schema).filter(pa.array(keep, pa.bool_()))

    texts = docs.select("doc_id", "text")
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select(F.col("b").alias("doc_id"))).distinct()
    needed = stored(texts.join(wanted, "doc_id", "left_semi"), "near_texts")
    both = (pairs.join(needed.select(F.col("doc_id").alias("a"), F.col("text").alias("x")), "a")
            .join(needed.select(F.col("doc_id").alias("b"), F.col("text").alias("y")), "b"))
    return both.select("a", "b", "x", "y").mapInArrow(similar, "a long, b long").distinct()


def may_be_similar(a: str, b: str, percent: int) -> Column:
    """False only where the sizes or sketches of two sets (struct columns) rule it out."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    apart = reduce(add, [F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in SKETCH])
    return F.coalesce((100 * F.least(n, m) >= percent * F.greatest(n, m))
                      & ((100 + percent) * apart <= (100 - percent) * (n + m)), F.lit(True))


def wide_may_be_similar(a: str, b: str, percent: int) -> Column:
    """The same by the wide sketches (structs of n and wide). The wider one is folded onto
    the other; those of sets of similar size are one fold apart at most."""
    n, x, m, y = (F.col(c) for c in (f"{a}.n", f"{a}.wide", f"{b}.n", f"{b}.wide"))
    words = F.least(F.size(x), F.size(y))

    def folded(sketch: Column) -> Column:
        pairs = F.zip_with(F.filter(sketch, lambda _, k: k % 2 == 0), F.filter(sketch, lambda _, k: k % 2 == 1), lambda p, q: p.bitwiseXOR(q))
        return F.when(F.size(sketch) == words, sketch).when(F.size(sketch) == 2 * words, pairs)

    apart = F.aggregate(F.zip_with(folded(x), folded(y), lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda p, q: p + q)
    return F.coalesce((100 + percent) * apart <= (100 - percent) * (n + m), F.lit(True))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    Two documents are linked when their sets share at least ``percent`` of their
    union; component_id is the smallest doc_id reachable by links. Texts without words
    are linked with nothing. Rows with one doc_id count as one document with several
    texts. A row without doc_id is linked with nothing and has no component_id.
    """
    named = docs.where("doc_id is not null")
    sets = stored(shingle_sets(docs, width), "near_sets")
    equal = stored(sets.where("n_shingles > 0 and doc_id is not null").groupBy("low", "high", "n_shingles")
                   .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last"), "near_equal")
    copies = stored(sets.join(equal.drop("n_shingles", "last"), ["low", "high"]).where("doc_id != first")
                    .select("doc_id", "low", "high", "first").distinct(), "near_same")
    same = copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct()
    # Of equal sets one stands for all. A document that also has a text of its own still takes part.
    own = sets.where("n_shingles > 0").join(copies, ["doc_id", "low", "high"], "left_anti")
    copied = stored(copies.select("doc_id").distinct().join(own, "doc_id", "left_anti"), "near_copied")
    by_key = Window.partitionBy("key")
    # Near copies meet in most of their parts: parts with the same members count as one,
    # named by a hash of those members.
    members = F.struct(F.count("*").over(by_key).alias("n"), F.bit_xor(F.xxhash64("doc_id")).over(by_key).alias("x"),
                       F.bit_xor(F.xxhash64("doc_id", F.lit(1))).over(by_key).alias("y"))
    met = stored(sketch_parts(named, width, percent)
                 .select("doc_id", members.alias("m")).where("m.n > 1")
                 .select(F.xxhash64("m.n", "m.x", "m.y").alias("key"), "doc_id", "m.n").distinct()
                 .join(copied, "doc_id", "left_anti"), "near_met")
    # Rows that share a doc_id have no sketch in common: theirs is null and rules out nothing.
    alone = F.count("*") == 1
    wide = sets.groupBy("doc_id").agg(F.when(alone, F.first(F.struct(F.col("n_shingles").alias("n"), "wide"))).alias("whole"))
    sketches = sets.groupBy("doc_id").agg(F.when(alone, F.first("n_shingles")).alias("n"),
                                          *[F.when(alone, F.first(c)).alias(c) for c in SKETCH])
    about = stored(met.groupBy("doc_id").agg(F.sum("n").alias("degree")).join(sketches, "doc_id")
                   .select("doc_id", F.struct("degree", F.col("doc_id").alias("id"), "n", *SKETCH).alias("set")), "near_about")
    centred = met.select("key", "doc_id").join(about, "doc_id").withColumn("centre", F.max("set").over(by_key))
    first_pairs = stored(centred.where("doc_id != centre.id").where(may_be_similar("set", "centre", percent))
                         .select(F.greatest("doc_id", "centre.id").alias("a"), F.least("doc_id", "centre.id").alias("b"))
                         .distinct().join(wide.withColumnsRenamed({"doc_id": "a", "whole": "whole_a"}), "a")
                         .join(wide.withColumnsRenamed({"doc_id": "b", "whole": "whole_b"}), "b")
                         .where(wide_may_be_similar("whole_a", "whole_b", percent)).select("a", "b"), "near_pairs")
    links = stored(verify(named, first_pairs, width, percent), "near_links")
    joined = stored(connected_components(links), "near_components")
    placed = met.select("key", "doc_id").join(joined, F.col("doc_id") == F.col("node"), "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    apart = stored(placed.withColumn("low", F.min("component").over(by_key)).withColumn("high", F.max("component").over(by_key))
                   .where("low != high").select("key", "doc_id", "component").join(about, "doc_id").join(wide, "doc_id"), "near_apart")
    rest = (apart.alias("p").join(apart.alias("q"), (F.col("p.key") == F.col("q.key"))
                                  & (F.col("p.component") < F.col("q.component")) & may_be_similar("p.set", "q.set", percent)
                                  & wide_may_be_similar("p.whole", "q.whole", percent))
            .select(F.greatest("p.doc_id", "q.doc_id").alias("a"), F.least("p.doc_id", "q.doc_id").alias("b")).distinct()
            .join(first_pairs, ["a", "b"], "left_anti"))
    rest = stored(rest, "near_rest")
    more = verify(named, rest, width, percent) if not rest.isEmpty() else links.limit(0)
    components = connected_components(links.unionByName(more).unionByName(same))
    return sets.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def corpus_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return near_duplicates(documents(spark, data_dir), width=4, percent=85)


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest
    doc_id. Rows without doc_id stay; of equal doc_ids one row stays."""
    groups = near_duplicates(docs)
    firsts = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null")).select(*[F.col(f"`{c}`") for c in docs.columns])
