"""Link embeddings whose cosine reaches a threshold, comparing all of them tile by tile.

Vectors are turned so that their first dimensions hold as much of their length as
possible (principal components). A tile of pairs is compared on these alone: the rest
adds at most the product of what remains of both lengths, so most pairs are ruled out
there. The pairs left go on to more dimensions and at last to the whole vectors in
double precision, so the result doesn't depend on the turning.

The vectors are dealt into groups, and each pair of groups is one task's work. A task
hands on how many links each vector has in it and one vector that it hangs together
with, not the links themselves: a large group of near copies stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.common import stored
from ledgerkit.llm.components import connected_components

# Numbers in a group of vectors: what a task holds of each of its two groups.
GROUP_VALUES = 4_000_000
# Groups made of few vectors too, to keep all cores busy.
LEAST_GROUPS = 8
# Numbers in the sample that the turning is fitted on. It sets the speed, never the result.
FIT_VALUES = 1_000_000
TILE = 1024
# More than single precision can be off by in a sum of products of unit vectors.
MARGIN = 1e-4


def units(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    flat = pa.concat_arrays([c.flatten() for c in vectors.chunks]).to_numpy().astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Orthogonal axes as columns, the one with most of the vectors' length first."""
    width = vectors.first()["width"]
    sample = (vectors.where(F.col("width") == width).orderBy(F.xxhash64("vec_id"), "vec_id")
              .limit(max(FIT_VALUES // width, 1)).select("embedding").toArrow())
    rows = units(sample.column("embedding"))
    return np.linalg.eigh(rows.T @ rows)[1][:, ::-1]


def _lead(rows: np.ndarray, depth: int) -> np.ndarray:
    """The first dimensions and the length of the rest: a product of two such rows bounds the whole."""
    rest = np.sqrt(np.maximum(1 - (rows[:, :depth].astype(np.float64) ** 2).sum(axis=1), 0))
    return np.column_stack((rows[:, :depth], rest)).astype(np.float32)


def tile_links(x: np.ndarray, y: np.ndarray, axes: np.ndarray, threshold: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (in x, in y) of the pairs that reach the threshold, tile by tile; ``same``: y is x, each pair once."""
    turned_x, turned_y = (x @ axes).astype(np.float32), (y @ axes).astype(np.float32)
    # Enough dimensions to leave two thirds of the threshold to the others, on average.
    left = 1 - np.cumsum((turned_x.astype(np.float64) ** 2).mean(axis=0))
    depth = int(np.argmax(left <= threshold * 2 / 3)) + 1 if threshold > 0 else x.shape[1]
    depths = [depth, (depth + x.shape[1]) // 2]
    leads = [(_lead(turned_x, d), _lead(turned_y, d)) for d in depths]
    for r in range(0, len(x), TILE):
        for c in range(r if same else 0, len(y), TILE):
            bound = leads[0][0][r:r + TILE] @ leads[0][1][c:c + TILE].T
            a, b = np.divmod(np.flatnonzero(bound >= threshold - MARGIN), bound.shape[1])
            if same and r == c:
                a, b = a[a < b], b[a < b]
            if 8 * len(a) > bound.size:
                near = (x[r:r + TILE] @ y[c:c + TILE].T)[a, b] >= threshold
                yield a[near] + r, b[near] + c
                continue
            a, b = a + r, b + c
            near = np.einsum("ij,ij->i", leads[1][0][a], leads[1][1][b]) >= threshold - MARGIN
            a, b = a[near], b[near]
            near = np.einsum("ij,ij->i", x[a], y[b]) >= threshold
            yield a[near], b[near]


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked places one root, the smallest of their roots."""
    while True:
        p, q = root[a], root[b]
        apart = p != q
        if not apart.any():
            return root
        a, b, p, q = a[apart], b[apart], p[apart], q[apart]
        np.minimum.at(root, np.maximum(p, q), np.minimum(p, q))
        while (root[root] != root).any():
            root = root[root]


def embedding_duplicates(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """One row per vec_id of ``vectors`` (vec_id long, embedding array of numbers):

    n_links, the other vectors whose cosine with it reaches ``threshold``; component_id, the
    smallest vec_id reachable by links, itself included; kept, whether that is itself.

    A vector that is null, empty or zero or has a null or non-finite number is linked with
    nothing, and so are vectors of different lengths. Of several vectors under one vec_id the
    smallest counts. A null vec_id comes back without component_id and isn't kept.
    """
    rows = stored(vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    finite = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    usable = (rows.where("vec_id is not null").where(finite & F.exists("embedding", lambda v: v != 0))
              .withColumn("width", F.size("embedding")))
    total = usable.agg(F.count("*"), F.max("width")).first()
    if not total[0]:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.col("vec_id").isNotNull().alias("kept"))
    axes = principal_axes(usable)
    groups = max(LEAST_GROUPS, -(-total[0] * total[1] // GROUP_VALUES))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        width, low, high = (k.as_py() for k in key)
        ids, rows_of = table.column("vec_id").to_numpy(), units(table.column("embedding"))
        first = table.column("own").to_numpy() == low
        turning = axes if len(axes) == width else np.eye(width)
        left = np.flatnonzero(first)
        right = left if low == high else np.flatnonzero(~first)
        n_links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a, b in tile_links(rows_of[left], rows_of[right], turning, threshold, low == high):
            a, b = left[a], right[b]
            n_links += np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
            root = merge(root, a, b)
        linked = n_links > 0
        return pa.table({"vec_id": ids[linked], "n_links": n_links[linked], "other": ids[root[linked]]})

    own = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")
    dealt = usable.select("vec_id", "embedding", "width", own.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("other"))
    found = stored(dealt.select("vec_id", "embedding", "own", "width", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
                   .groupBy("width", "low", "high").applyInArrow(compare, "vec_id long, n_links long, other long"), "vector_links")
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    component = F.coalesce("component", "vec_id")
    return (rows.select("vec_id").join(counts, "vec_id", "left").join(components, F.col("vec_id") == F.col("node"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept")))


def corpus_embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return embedding_duplicates(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
