"""Count the tokens of documents in flat token files that have no index.

Such a file is nothing but ids of a fixed width, each document followed by an
end-of-document id. Tasks search blocks of a file for that id in parallel. A
document may begin blocks before it ends, so each block also needs the last end
before it: a running maximum over one small row per block (a prefix scan).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkit.llm.common import stored

BLOCK_BYTES = 4 << 20
FOUND = "file string, block long, first_id long, n_ids long, ends array<int>"


def token_counts(spark: SparkSession, path: str, end_id: int = 0, id_bytes: int = 2,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document of the token files in the folder ``path``.

    file, doc_no (from 0 within the file), start (its first id's place in the
    file), n_tokens with the end id, and ended: false for ids after a file's last
    end id, which count as a document that was cut off. Ids are little-endian,
    unsigned and ``id_bytes`` (1, 2, 4 or 8) wide; bytes after the last whole id are
    ignored. An empty file has no documents.
    """
    block_ids = block_bytes // id_bytes
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select(F.col("path").alias("file"), F.floor(F.col("length") / id_bytes).alias("total")))
    blocks = (files.where("total > 0")
              .select("file", "total", F.explode(F.sequence(F.lit(0), F.floor((F.col("total") - 1) / block_ids))).alias("block"))
              .select("file", "block", (F.col("block") * block_ids).alias("first_id"),
                      F.least(F.lit(block_ids), F.col("total") - F.col("block") * block_ids).alias("n_ids")))
    schema = pa.schema([("file", pa.string()), ("block", pa.int64()), ("first_id", pa.int64()), ("n_ids", pa.int64()),
                        ("ends", pa.list_(pa.int32()))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            for b in batch.to_pylist():
                store, name = fs.FileSystem.from_uri(b["file"])
                with store.open_input_file(name) as source:
                    ids = np.frombuffer(source.read_at(b["n_ids"] * id_bytes, b["first_id"] * id_bytes), f"<u{id_bytes}")
                yield pa.RecordBatch.from_pylist([b | {"ends": np.flatnonzero(ids == end_id).astype(np.int32)}], schema=schema)

    found = stored(blocks.repartition("file", "block").mapInArrow(search, FOUND), "separators")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last_end = F.col("first_id") + F.element_at("ends", -1)
    scan = (found.select("file", "block", "first_id", "n_ids", F.size("ends").alias("n"),
                         F.when(F.size("ends") > 0, last_end).alias("last"))
            .withColumn("open", F.coalesce(F.max("last").over(before) + 1, F.lit(0)))
            .withColumn("docs_before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    ended = (found.where(F.size("ends") > 0).select("file", "block", "ends")
             .join(scan.select("file", "block", "first_id", "open", "docs_before"), ["file", "block"])
             .select("file", "docs_before", "open", "first_id", "ends", F.posexplode("ends").alias("k", "end"))
             .select("file", (F.col("docs_before") + F.col("k")).alias("doc_no"),
                     F.when(F.col("k") == 0, F.col("open"))
                     .otherwise(F.col("first_id") + F.element_at("ends", F.greatest("k", F.lit(1))) + 1).alias("start"),
                     (F.col("first_id") + F.col("end") + 1).alias("stop"), F.lit(True).alias("ended")))
    tails = (scan.groupBy("file").agg(F.sum("n").alias("doc_no"), F.coalesce(F.max("last") + 1, F.lit(0)).alias("start"),
                                      F.sum("n_ids").alias("stop")).where("stop > start").withColumn("ended", F.lit(False)))
    return ended.unionByName(tails).select("file", "doc_no", "start", (F.col("stop") - F.col("start")).alias("n_tokens"), "ended")
