"""Token ids in compressed byte planes.

The ids of all documents, in ascending doc_id order and each followed by an end
id, are cut into blocks of a fixed number of ids. A block is transposed into byte
planes (all lowest bytes, then all second bytes, ...), and each plane is compressed
with Zstandard: high bytes hardly vary, so they nearly vanish.

The container is a Parquet table with one row per block, so that Spark's commit
protocol covers lost and repeated tasks and any store that Spark reaches will do.
Its columns beside the planes are the index:

    shard, block     ascending shards hold ascending documents, blocks count from 0
    first_id, n_ids  the block's place among the shard's ids, and its length
    docs             documents with ids in the block: doc_id, start in the shard,
                     n_tokens with the end id

Equal doc_ids are ordered by text, null ones come first. A null text is empty, and a
text of any length is encoded whole. The string of a special token becomes that token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkit.llm.common import documents
from ledgerkit.llm.encoding import default_tokenizer, encoder
from ledgerkit.session import new_run_dir

BLOCK_IDS = 1 << 18
ID_BYTES = 4
# Texts encoded at a time.
BATCH = 512

BLOCKS = ("shard int, block int, first_id long, n_ids int, planes array<binary>, "
          "docs array<struct<doc_id: long, start: long, n_tokens: long>>")
PIECES = "shard int, doc_id long, start long, n_tokens long, at long, ids binary"


def to_planes(ids: bytes) -> list[bytes]:
    import zstandard

    table = np.frombuffer(ids, dtype=np.uint8).reshape(-1, ID_BYTES)
    packer = zstandard.ZstdCompressor(level=3)
    return [packer.compress(np.ascontiguousarray(table[:, k]).tobytes()) for k in range(ID_BYTES)]


def from_planes(planes: list[bytes], n_ids: int) -> bytes:
    import zstandard

    table = np.empty((n_ids, ID_BYTES), dtype=np.uint8)
    reader = zstandard.ZstdDecompressor()
    for k, plane in enumerate(planes):
        table[:, k] = np.frombuffer(reader.decompress(plane, max_output_size=n_ids), dtype=np.uint8)
    return table.tobytes()


def write_token_blocks(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                       block_ids: int = BLOCK_IDS) -> None:
    """Encode the texts of ``docs`` (doc_id, text) and write them to ``path``."""
    end = int(end_id).to_bytes(ID_BYTES, "little")
    schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int32()),
                        ("planes", pa.list_(pa.binary())),
                        ("docs", pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()),
                                                     ("n_tokens", pa.int64())])))])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, inside, block, total, shard = bytearray(), [], 0, 0, None

        def row(n: int) -> pa.RecordBatch:
            first = block * block_ids
            ids = bytes(held[:n * ID_BYTES])
            there = [d for d in inside if d["start"] < first + n]
            return pa.RecordBatch.from_pylist([{"shard": shard, "block": block, "first_id": first, "n_ids": n,
                                                "planes": to_planes(ids), "docs": there}], schema=schema)

        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                shard = part.column("shard")[0].as_py()
                encoded = encoder(tokenizer, find_special=True).texts(part.column("text").to_pylist())
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoded, strict=True):
                    n = len(ids) // ID_BYTES + 1
                    inside.append({"doc_id": doc_id, "start": total, "n_tokens": n})
                    held += ids
                    held += end
                    total += n
                    while len(held) >= block_ids * ID_BYTES:
                        yield row(block_ids)
                        block += 1
                        del held[:block_ids * ID_BYTES]
                        inside = [d for d in inside if d["start"] + d["n_tokens"] > block * block_ids]
        if held:
            yield row(len(held) // ID_BYTES)

    (docs.select("doc_id", "text").repartitionByRange(F.col("doc_id").asc_nulls_first())
     .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
     .select(F.spark_partition_id().alias("shard"), "doc_id", "text")
     .mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(path))


def read_token_pieces(spark: SparkSession, path: str) -> DataFrame:
    """The ids of each document, as little-endian unsigned 32-bit bytes: one row per
    document and block, with the piece's place ``at`` within the document."""
    schema = pa.schema([("shard", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("at", pa.int64()), ("ids", pa.binary())])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                b = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                ids, first = from_planes(b["planes"], b["n_ids"]), b["first_id"]
                out = []
                for d in b["docs"]:
                    begin, end = max(d["start"], first), min(d["start"] + d["n_tokens"], first + b["n_ids"])
                    out.append(d | {"shard": b["shard"], "at": begin - d["start"],
                                    "ids": ids[(begin - first) * ID_BYTES:(end - first) * ID_BYTES]})
                yield pa.RecordBatch.from_pylist(out, schema=schema)

    return spark.read.schema(BLOCKS).parquet(path).mapInArrow(pieces, PIECES)


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document: its place among all ids, its length and the CRC-32 of its ids.

    Only documents that cross a block's edge have their ids moved to be joined."""
    whole = F.octet_length("ids") == F.col("n_tokens") * ID_BYTES
    joined = F.aggregate(F.sort_array(F.collect_list(F.when(~whole, F.struct("at", "ids")))),
                         F.unhex(F.lit("")), lambda ids, piece: F.concat(ids, piece["ids"]))
    docs = (read_token_pieces(spark, path).groupBy("shard", "start")
            .agg(F.first("doc_id").alias("doc_id"), F.first("n_tokens").alias("n_tokens"),
                 F.coalesce(F.max(F.when(whole, F.crc32("ids"))), F.crc32(joined)).alias("ids_crc32")))
    # One row per shard: the ids of all shards before it.
    shards = spark.read.schema(BLOCKS).parquet(path).groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return docs.join(bases, "shard").select(
        "doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def tokenized_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole corpus as token blocks, read them back and describe each document."""
    path = new_run_dir(spark, "token_blocks")
    write_token_blocks(documents(spark, data_dir), path, default_tokenizer())
    return token_digests(spark, path)
