"""Remove every byte inside a string of 200 bytes that the corpus has elsewhere too.

Ranks of strings are refined at growing lengths, as in prefix doubling, and what is
unique drops out early. One rank per byte would be many times the corpus, so positions
take part in runs. Each 200-byte window has an anchor, its 32-byte string with the
smallest hash; equal windows have equal anchors at equal places, and neighbouring
windows mostly share theirs. Three rounds of grouping follow:

1. by the anchor's 32 bytes: most occur once, and all windows around them are unique;
2. by the whole stretch that the windows of an anchor cover: where it occurs again,
   as inside copies, all of them are repeated;
3. by each single 200-byte window, where an anchor has several different stretches,
   as at the edges of copied passages; of equal stretches one stands for all.

Strings are compared by 64-bit hashes. Matches never cross documents. A null text is
empty. Rows that agree in doc_id and text are copies of each other. A text is held
whole by its task, with a few numbers for each of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkit.llm.common import documents, stored
from ledgerkit.llm.shingles import mix

LENGTH = 200
ANCHOR = 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE = np.random.default_rng(20240301).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Hashes:
    """Hashes of any substrings of a text, from running sums."""

    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, text: bytes):
        data = np.frombuffer(text, np.uint8)
        if len(Hashes.powers) <= len(data):
            for name, base in (("powers", _BASE), ("inverses", pow(_BASE, -1, 1 << 64))):
                table = np.full(2 * len(data) + 1, base, np.uint64)
                table[0] = 1
                setattr(Hashes, name, np.multiply.accumulate(table))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * Hashes.powers[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * Hashes.inverses[start] + (stop - start).astype(np.uint64))


def smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours, from running minima of blocks in both directions."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def runs(text: bytes, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """For each anchor: its hash, the hash of its stretch, first and last window start."""
    hashes = Hashes(text)
    at = np.arange(len(text) - anchor + 1)
    own = hashes.of(at, at + anchor)
    # The place in the low bits lets the first of equal anchors win, and tells it.
    bits = np.uint64(len(text).bit_length())
    least = smallest_in_window(own >> bits << bits | at.astype(np.uint64), length - anchor + 1)
    chosen = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    last = np.append(first[1:], len(chosen)) - 1
    place = chosen[first]
    stretch = mix(hashes.of(first, last + length) + mix((place - first).astype(np.uint64)))
    return own[place].view(np.int64), stretch.view(np.int64), first, last


def _by_row(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)


def remove_repeated(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes) for each row of ``docs`` (doc_id, text)."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    longs, key = pa.list_(pa.int64()), [("doc_id", pa.int64()), ("version", pa.int64())]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([*key, ("anchor", longs), ("stretch", longs), ("first", longs), ("last", longs)])
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                yield _by_row([(d, v, *runs(t, length, anchor)) for d, v, t in
                               zip(*(c.to_pylist() for c in part.columns), strict=True)], schema)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([*key, ("window", longs), ("start", longs), ("open", pa.list_(pa.bool_()))])
        for batch in batches:
            for lo in range(0, batch.num_rows, 64):
                out = []
                for d, v, t, wanted in zip(*(c.to_pylist() for c in batch.slice(lo, 64).columns), strict=True):
                    start = np.concatenate([np.arange(w["first"], w["last"] + 1) for w in wanted])
                    is_open = np.repeat([w["open"] for w in wanted], [w["last"] - w["first"] + 1 for w in wanted])
                    out.append((d, v, Hashes(t).of(start, start + length).view(np.int64), start, is_open))
                yield _by_row(out, schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                            ("kept", pa.binary())])
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                out = []
                for d, t, spans in zip(*(c.to_pylist() for c in batch.slice(lo, 256).columns), strict=True):
                    edge = np.zeros(len(t) + 1, np.int64)
                    for s in spans or ():
                        edge[s["start"]] += 1
                        edge[s["stop"]] -= 1
                    gone = np.cumsum(edge[:-1]) > 0
                    n_spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                    out.append((d, len(t), int(gone.sum()), n_spans, np.frombuffer(t, np.uint8)[~gone].tobytes()))
                yield _by_row(out, schema)

    named = ["doc_id", "version"]
    found = (texts.where(F.length("text") >= length)
             .mapInArrow(find, "doc_id long, version long, anchor array<long>, stretch array<long>, first array<long>, last array<long>")
             .select(*named, F.inline(F.arrays_zip("anchor", "stretch", "first", "last"))))
    by_anchor, by_stretch = Window.partitionBy("anchor"), Window.partitionBy("anchor", "stretch")
    again = stored(found.withColumn("n", F.count("*").over(by_anchor)).where("n > 1")
                   .withColumn("same", F.count("*").over(by_stretch))
                   .withColumn("nth", F.row_number().over(by_stretch.orderBy("doc_id", "version", "first"))), "repeat_anchors")
    copied = again.where("same > 1").select(*named, F.col("first").alias("start"), (F.col("last") + length).alias("stop"))
    edges = (again.where("same < n and nth = 1").groupBy(*named)
             .agg(F.collect_set(F.struct("first", "last", (F.col("same") == 1).alias("open"))).alias("wanted")))
    same_text = F.col("t.doc_id").eqNullSafe(F.col("e.doc_id")) & (F.col("t.version") == F.col("e.version"))
    single = texts.alias("t").join(edges.alias("e"), same_text)
    tested = (single.select("t.doc_id", "t.version", "t.text", "e.wanted")
              .mapInArrow(windows, "doc_id long, version long, window array<long>, start array<long>, open array<boolean>")
              .select(*named, F.inline(F.arrays_zip("window", "start", "open"))))
    matched = (tested.withColumn("n", F.count("*").over(Window.partitionBy("window"))).where("n > 1 and open")
               .select(*named, "start", (F.col("start") + length).alias("stop")))
    spans = copied.unionByName(matched).groupBy(*named).agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    return (texts.alias("t").join(spans.alias("e"), same_text, "left").select("t.doc_id", "t.text", "e.spans")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def corpus_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the bytes removed as repeated and a digest of those that stay."""
    return remove_repeated(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
