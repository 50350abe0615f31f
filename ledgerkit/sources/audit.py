"""The run log: one row per step run, with status, message and rows written.

Stored append-only: a step appends a 'Running' event when it starts and a
closing event ('Success' or 'Error') when it ends; the log's view keeps the
latest event per id. The log is written outside the step's own writes, so
it survives a failed write.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("dag_id", T.StringType()),
    T.StructField("start_ts", T.TimestampType()), T.StructField("end_ts", T.TimestampType()),
    T.StructField("status", T.StringType()), T.StructField("message", T.StringType()),
    T.StructField("row_count", T.LongType()), T.StructField("seq", T.IntegerType())])

# Message prefix of a mart run naming the day it computes ("Calculation for date").
CALC_MESSAGE_PREFIX = "Расчет за дату "

# Longest error text kept in the log: loads keep 500 characters, marts 200.
LOAD_MESSAGE_LIMIT = 500
MART_MESSAGE_LIMIT = 200


def now() -> dt.datetime:
    """The time with its zone: one without would be read in the machine's own zone."""
    return dt.datetime.now(dt.timezone.utc)


class StepResult:
    """Filled in by the step: rows written and an optional closing message."""

    def __init__(self):
        self.row_count: int | None = None
        self.message: str | None = None


class RunLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _append(self, *rows: tuple) -> None:
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    @contextmanager
    def step(self, dag_id: str, message: str, limit: int = MART_MESSAGE_LIMIT, error_prefix: str = ""):
        """Log a step run: a Running row now, Success or Error at the end.

        On failure the error text is cut to ``limit`` characters and the
        exception is raised again."""
        run_id = uuid.uuid4().hex
        start = now()
        self._append((run_id, dag_id, start, None, "Running", message, None, 0))
        result = StepResult()
        try:
            yield result
        except Exception as exc:
            end = now()
            self._append((run_id, dag_id, start, end, "Error", (error_prefix + str(exc))[:limit], None, 1))
            raise
        end = now()
        self._append((run_id, dag_id, start, end, "Success", result.message or message,
                      result.row_count, 1))

    @contextmanager
    def days(self, dag_id: str, days: Sequence[dt.date], limit: int = MART_MESSAGE_LIMIT):
        """Log a run of its own for each day that a step computes: Running rows now, and
        Success or Error at the end. The step fills in the rows stored by day; a day
        that isn't named got none."""
        start = now()
        ids = {day: uuid.uuid4().hex for day in days}
        text = {day: f"{CALC_MESSAGE_PREFIX}{day.isoformat()}" for day in days}
        self._append(*[(ids[d], dag_id, start, None, "Running", text[d], None, 0) for d in days])
        counts: dict[dt.date, int] = {}
        try:
            yield counts
        except Exception as exc:
            self._append(*[(ids[d], dag_id, start, now(), "Error", str(exc)[:limit], None, 1) for d in days])
            raise
        self._append(*[(ids[d], dag_id, start, now(), "Success", text[d], counts.get(d, 0), 1) for d in days])

    def read(self) -> DataFrame:
        """The log: the latest event of every run id."""
        events = self.spark.read.schema(LOG_SCHEMA).parquet(self.path)
        latest = events.groupBy("id").agg(F.max_by(F.struct(*[c for c in LOG_SCHEMA.fieldNames()
                                                              if c != "id"]), F.col("seq")).alias("e"))
        return latest.select("id", *[F.col(f"e.{c}").alias(c) for c in LOG_SCHEMA.fieldNames()
                                     if c not in ("id", "seq")])
