"""Exact ranked search of all documents for a set of query texts, by trees of balls.

A document is a sparse vector over the terms that the queries hold, with a whole number
for each that grows with the term's share of the document; a query is one of term
weights. The score is their inner product. Each task puts its documents, some thousands
at a time, into a binary tree of similar ones. A node keeps the mean of its documents
and, for each of some groups of terms, the radius of the ball around it that holds
them. Mean and radii bound what any document below can score. Per query, the node with
the highest bound is opened first; a subtree whose bound lies below the worst match kept
so far is left out. Bounds are rounded up by more than their arithmetic can be off, and
documents are scored in whole numbers, so the matches are exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkit.llm.common import documents, stored

# Queries and their terms searched for in one pass over the documents; a longer query has its own.
QUERIES_AT_ONCE = 256
TERMS_AT_ONCE = 16_384
# Documents in a tree and, at most, in a leaf.
TREE_SIZE = 8192
LEAF_SIZE = 64
# Numbers in all means of a tree level: with very many terms the tree gets fewer levels.
MEAN_VALUES = 4_000_000
TERM_GROUPS = 256

# Bytes that belong to a term, A-Z in lower case: ASCII letters and digits and all of other characters.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    return text.translate(_TERM_BYTES).split()


def query_batches(queries: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """(item_id, terms) of the queries, as many at a time as one pass takes."""
    held, size = [], 0
    for row in queries.groupBy("item_id").agg(F.min("text").alias("text")).toLocalIterator():
        found = terms((row.text or "").encode())
        if held and (len(held) == QUERIES_AT_ONCE or size + len(found) > TERMS_AT_ONCE):
            yield held
            held, size = [], 0
        held.append((row.item_id, found))
        size += len(found)
    if held:
        yield held


def term_counts(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """doc_id, n (all terms of the text), terms (places of those asked for) and their counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, found, counts = [], [], []
            for text in batch.column("text"):
                own = terms(text.as_buffer().to_pybytes()) if text.is_valid else []
                at, times = np.unique(np.fromiter(map(places.get, own, repeat(-1)), np.int32, len(own)), return_counts=True)
                n.append(len(own))
                found.append(at[at >= 0])
                counts.append(times[at >= 0].astype(np.int32))
            offsets = pa.array(np.concatenate(([0], np.cumsum([len(f) for f in found]))).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int32), *x]).astype(np.int32)))
                     for x in (found, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), *lists],
                                             names=["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


class BallTree:
    """Documents as sparse rows: ``first`` (start of each row), ``column`` and ``value`` of the entries."""

    def __init__(self, ids: np.ndarray, first: np.ndarray, column: np.ndarray, value: np.ndarray, width: int):
        n = len(ids)
        leaves = min(n / LEAF_SIZE, MEAN_VALUES / width)
        self.depth = max(math.ceil(math.log2(leaves)), 0) if leaves > 1 else 0
        edges = [np.arange((1 << level) + 1) * n >> level for level in range(self.depth + 1)]
        size = np.diff(np.append(first, len(column)))
        owner = np.repeat(np.arange(n), size)
        squares = np.add.reduceat(value.astype(float) ** 2, first)
        order = np.arange(n)
        for level in range(self.depth):
            # Each node is cut in the middle between its first document and the one farthest from it.
            start = edges[level][:-1]
            node = np.empty(n, np.int64)
            node[order] = np.repeat(np.arange(len(start)), np.diff(edges[level]))
            pivot = self._rows(order[start], first, size, column, value, width)
            far = squares - 2 * self._dots(pivot, node, owner, column, value, n)
            order = order[np.lexsort((-far[order], node[order]))]
            apart = self._rows(order[start], first, size, column, value, width) - pivot
            along = self._dots(apart, node, owner, column, value, n)
            order = order[np.lexsort((along[order], node[order]))]
        place = np.argsort(order)
        moved = np.argsort(place[owner], kind="stable")
        self.ids, self.column, self.value = ids[order], column[moved], value[moved]
        self.first = np.cumsum(size[order]) - size[order]
        self.edges = edges
        self.balls = [self._balls(e, place[owner][moved], width) for e in edges]

    @staticmethod
    def _rows(which: np.ndarray, first: np.ndarray, size: np.ndarray, column: np.ndarray, value: np.ndarray, width: int) -> np.ndarray:
        dense = np.zeros((len(which), width))
        for k, row in enumerate(which.tolist()):
            entries = slice(first[row], first[row] + size[row])
            dense[k, column[entries]] = value[entries]
        return dense

    @staticmethod
    def _dots(dense: np.ndarray, node: np.ndarray, owner: np.ndarray, column: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
        return np.bincount(owner, dense[node[owner], column] * value, n)

    def _balls(self, edges: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The means of a level's nodes and their radii by group of terms."""
        n, nodes, members = len(self.ids), len(edges) - 1, np.diff(edges)
        node = np.repeat(np.arange(nodes), members)
        at = node[owner] * width + self.column
        mean = np.bincount(at, self.value, nodes * width).reshape(nodes, width) / members[:, None]
        group = np.arange(width) % TERM_GROUPS
        own = np.zeros((TERM_GROUPS, nodes))
        np.add.at(own, group, mean.T ** 2)
        cell, value = owner * TERM_GROUPS + group[self.column], self.value.astype(float)
        squares = np.bincount(cell, value ** 2, n * TERM_GROUPS).reshape(n, -1)
        across = np.bincount(cell, value * mean.ravel()[at], n * TERM_GROUPS).reshape(n, -1)
        total = squares + own.T[node]
        # The last part is more than rounding can take off the distance.
        apart = np.maximum(total - 2 * across, 0) + 1e-11 * total
        return mean, np.sqrt(np.maximum.reduceat(apart, edges[:-1]))

    def search(self, weights: np.ndarray, best: list[tuple[np.ndarray, np.ndarray]], top: int) -> None:
        """Renew each query's best (scores, ids) by the tree's documents; ``weights`` has a row per query."""
        lengths = np.zeros((len(weights), TERM_GROUPS))
        np.add.at(lengths.T, np.arange(weights.shape[1]) % TERM_GROUPS, weights.T.astype(float) ** 2)
        lengths, dense = np.sqrt(lengths), weights.astype(float)
        bounds = [(dense @ mean.T + lengths @ radius.T) * (1 + 1e-9) + 1 for mean, radius in self.balls]
        for k, weight in enumerate(weights):
            scores, ids = best[k]
            open_nodes = [(-bounds[0][k, 0], 0, 0)]
            while open_nodes:
                bound, level, node = heapq.heappop(open_nodes)
                if len(scores) == top and -bound < scores[-1]:
                    break
                if level < self.depth:
                    for child in (2 * node, 2 * node + 1):
                        heapq.heappush(open_nodes, (-bounds[level + 1][k, child], level + 1, child))
                    continue
                scores, ids = self._with_leaf(node, weight, scores, ids, top)
            best[k] = scores, ids

    def _with_leaf(self, node: int, weight: np.ndarray, scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        begin, end = self.edges[-1][node:node + 2]
        first = self.first[begin:end]
        entries = slice(first[0], self.first[end] if end < len(self.first) else None)
        found = np.add.reduceat(weight[self.column[entries]] * self.value[entries], first - first[0])
        good = found >= max(scores[-1], 1) if len(scores) == top else found > 0
        if not good.any():
            return scores, ids
        scores, ids = np.append(scores, found[good]), np.append(ids, self.ids[begin:end][good])
        order = np.lexsort((ids, -scores))[:top]
        return scores[order], ids[order]


def _search_pass(docs: DataFrame, queries: list[tuple[int, list[bytes]]], top: int) -> DataFrame:
    """The best matches of a batch of queries within each task: item_id, doc_id, score."""
    places = {term: k for k, term in enumerate(sorted({t for _, found in queries for t in found}))}
    counted = stored(term_counts(docs, places), "term_counts")
    total = counted.agg(F.count(F.when(F.col("n") > 0, 1)).alias("docs"), F.sum("n").alias("terms")).first()
    weights = np.zeros((len(queries), max(len(places), 1)), np.int64)
    for k, (_, found) in enumerate(queries):
        np.add.at(weights[k], [places[t] for t in found], 1)
    # At most one row per term of the batch.
    for place, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[:, place] *= math.floor(1000 * math.log((2 * total.docs + 2) / (2 * df + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            for begin in range(0, batch.num_rows, TREE_SIZE):
                BallTree(*_vectors(batch.slice(begin, TREE_SIZE), total), weights.shape[1]).search(weights, best, top)
        items = [item for (item, _), (scores, _) in zip(queries, best, strict=True) for _ in scores]
        scores, ids = (np.concatenate(x) for x in zip(*best, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), pa.array(ids), pa.array(scores)], names=["item_id", "doc_id", "score"])

    return (counted.where("doc_id is not null and size(terms) > 0")
            .mapInArrow(search, "item_id long, doc_id long, score long"))


def _vectors(batch: pa.RecordBatch, total: Row) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids and sparse rows of documents: a term's count against the document's length."""
    ids, n = (batch.column(c).to_numpy() for c in ("doc_id", "n"))
    size = batch.column("terms").value_lengths().to_numpy()
    column, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
    length = 75 + np.array([25 * k * total.docs // total.terms for k in n.tolist()], np.int64)
    return ids, np.cumsum(size) - size, column, 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(length, size))


def search(docs: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents (doc_id, text) for each query (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of ASCII letters and digits and of all other characters than ASCII ones,
    A-Z in lower case. Rarer terms weigh more; a term's repeats count less and less, and
    less in long documents. Equal scores rank by doc_id; documents without any of a
    query's terms aren't returned. Null and empty texts have no terms. Repeated rows of
    ``docs`` are documents of their own; rows without doc_id count in the statistics alone.
    Of several texts under one item_id the first in code-point order is searched for.
    """
    passes = [stored(_search_pass(docs, batch, top), "matches") for batch in query_batches(queries)]
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for part in passes:
        found = found.unionByName(part)
    by_item = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(by_item)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def corpus_item_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents nearest to each benchmark item."""
    return search(documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
