"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerkit.session import storage_path


def file_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Parquet files read as a stream of newly arriving files. ``path`` is a
    folder (whatever its name), or a file name (a glob allowed) within the folder to watch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    folder, _, name = path.rstrip("/").rpartition("/")
    fs, where = storage_path(spark, path)
    if "*" in name or fs.exists(where) and fs.getFileStatus(where).isFile():
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink storing each micro-batch under its batch id; a
    replayed batch replaces its own earlier output."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("batch_id").parquet(path)
    return write


def run_to_end(query: StreamingQuery) -> None:
    """Wait until the stream has processed everything available, then stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str], schema_of: DataFrame | None = None
                   ) -> DataFrame:
    """The current view of a batch-keyed store: per key, the row of the latest batch."""
    stored = spark.read.parquet(path)
    others = [c for c in stored.columns if c not in keys and c != "batch_id"]
    latest = stored.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])
