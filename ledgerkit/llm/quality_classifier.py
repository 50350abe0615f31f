"""Score text quality with naive-Bayes support vectors.

Features are indicators of byte 4-grams, plus one for the text's length and one for
how much of it repeats (both in steps). Each indicator is scaled by the logarithm of
its share among good texts over its share among bad ones, and a linear model with
hinge loss is fitted on them by dual coordinate descent. Logistic calibration on
texts that the fit has not seen turns its margin into a probability.

The model is fitted on a bounded sample of labelled texts on the driver; every text
is scored, whole, where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.common import documents
from ledgerkit.llm.shingles import mix

HASH_BITS = 18
GRAMS = 1 << HASH_BITS
# After the 4-grams: steps of the length, then steps of the repeated share.
LENGTHS, REPEATS = 32, 21
N_FEATURES = GRAMS + LENGTHS + REPEATS
REPEAT_BYTES = 24

# Most labelled texts that the model is fitted on; more hardly improve it.
MAX_SAMPLE = 8_000
# Scores from here on are predicted good.
CUT = 0.3


class Features:
    """Finds the features of a text; keeps its working table between texts."""

    def __init__(self):
        self.last = np.zeros(GRAMS, dtype=np.int64)

    def of(self, text: bytes) -> np.ndarray:
        data = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
        n = max(len(data) - 3, 0)
        grams = data[:n] | data[1:n + 1] << 8 | data[2:n + 2] << 16 | data[3:n + 3] << 24
        slots = (grams * np.uint32(2654435761)) >> np.uint32(32 - HASH_BITS)
        places = np.arange(n)
        self.last[slots] = places  # each slot keeps its last place, which counts it once
        found = slots[self.last[slots] == places].astype(np.int64)
        windows = max(n - REPEAT_BYTES + 4, 0)
        whole = np.zeros(windows, dtype=np.uint64)
        for k in range(0, REPEAT_BYTES, 4):
            whole = mix(whole + grams[k:k + windows])
        repeated = 1 - len(np.unique(whole)) / windows if windows else 0.0
        return np.append(found, [GRAMS + len(text).bit_length(), GRAMS + LENGTHS + int(repeated * (REPEATS - 1))])


@dataclass
class Model:
    weights: np.ndarray
    slope: float
    offset: float

    def score(self, features: np.ndarray) -> float:
        margin = self.weights[features].sum() / np.sqrt(len(features))
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def fit_hinge(rows: list[np.ndarray], signs: np.ndarray, scale: np.ndarray, cost: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Dual coordinate descent for the linear hinge loss; both classes weigh the same."""
    weights = np.zeros(len(scale))
    values = [scale[r] / np.sqrt(len(r)) for r in rows]
    squares = np.array([max(v @ v, 1e-12) for v in values])
    limit = np.where(signs > 0, cost * len(signs) / (2 * max((signs > 0).sum(), 1)), cost * len(signs) / (2 * max((signs < 0).sum(), 1)))
    alpha, order = np.zeros(len(rows)), np.random.default_rng(7)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            slack = signs[i] * (weights[rows[i]] @ values[i]) - 1
            new = min(max(alpha[i] - slack / squares[i], 0.0), limit[i])
            if new != alpha[i]:
                weights[rows[i]] += (new - alpha[i]) * signs[i] * values[i]
                alpha[i] = new
    return weights * scale


def calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the margins, by Newton's method."""
    x = np.stack((margins, np.ones(len(margins))), axis=1)
    # Targets short of 0 and 1 keep the curve finite when the classes part cleanly.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (target - p))
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0]), float(w[1])


def fit(rows: list[np.ndarray], good: np.ndarray) -> Model:
    """Fit on four fifths of the rows and calibrate on the rest. With one class, or
    hardly any rows, every text gets that class's smoothed share as its score."""
    held = np.arange(len(rows)) % 5 == 0
    if min((good & ~held).sum(), (~good & ~held).sum(), (good & held).sum(), (~good & held).sum()) == 0:
        share = (good.sum() + 1) / (len(good) + 2)
        return Model(np.zeros(N_FEATURES), 0.0, float(np.log(share / (1 - share))))
    counts = np.ones((2, N_FEATURES))
    for row, is_good in zip([r for r, h in zip(rows, held, strict=True) if not h], good[~held], strict=True):
        counts[int(is_good), row] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights = fit_hinge([r for r, h in zip(rows, held, strict=True) if not h], np.where(good[~held], 1.0, -1.0), ratio)
    margins = np.array([weights[r].sum() / np.sqrt(len(r)) for r, h in zip(rows, held, strict=True) if h])
    return Model(weights, *calibrate(margins, good[held]))


def sampled_features(docs: DataFrame, labels: DataFrame, max_rows: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and labels of at most ``max_rows`` labelled documents, chosen by a hash of doc_id."""
    chosen = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Features()
        for batch in batches:
            found = [finder.of((t or "").encode()).astype("<i4").tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality").cast(pa.int64()), pa.array(found, pa.binary())],
                                             names=["doc_id", "quality", "found"])

    # At most max_rows ids and labels are sent to the tasks.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(features, "doc_id long, quality long, found binary").toArrow().sort_by([("doc_id", "ascending"), ("found", "ascending")]))
    order = np.random.default_rng(11).permutation(rows.num_rows)
    found = rows.column("found").to_pylist()
    return [np.frombuffer(found[i], "<i4") for i in order], rows.column("quality").to_numpy()[order] == 1


def scores(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score of every row; a null text counts as empty."""
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Features()
        for batch in batches:
            found = [model.score(finder.of(t.as_buffer() if t.is_valid else b"")) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by id, takes no part in fitting; nor do rows without one."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def corpus_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, by a model fitted on the labelled ones."""
    docs, labels = documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    model = fit(*sampled_features(docs, labels.where(~held_out(F.col("doc_id"))), MAX_SAMPLE))
    return scores(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                      (F.col("score") >= CUT).cast("int").alias("predicted"))
