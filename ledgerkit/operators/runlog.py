"""Analysis of the run log: summaries, failures, reruns and restart plans.

Mart runs log one row per procedure and day, their message naming the day
('Расчет за дату YYYY-MM-DD'); a failed run's message holds the error
instead, so it names no day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.dates import lit_date
from ledgerkit.sources.audit import CALC_MESSAGE_PREFIX

_CALC_DATE = CALC_MESSAGE_PREFIX + r"(\d{4}-\d{2}-\d{2})"


def calc_date(message: Column | str) -> Column:
    """The day a mart run computed, from its message; NULL if it names none."""
    m = F.col(message) if isinstance(message, str) else message
    return F.try_to_date(F.nullif(F.regexp_extract(m, _CALC_DATE, 1), F.lit("")), "yyyy-MM-dd")


def run_summary(log: DataFrame) -> DataFrame:
    secs = F.when(F.col("end_ts").isNotNull(),
                  F.unix_micros(F.col("end_ts").cast("timestamp")) / 1e6
                  - F.unix_micros(F.col("start_ts").cast("timestamp")) / 1e6)
    st = F.col("status")
    return log.groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(st == "Success", 1)).alias("success_runs"),
        F.count(F.when(st == "Error", 1)).alias("error_runs"),
        F.count(F.when(st == "Running", 1)).alias("running_runs"),
        F.count("end_ts").alias("ended_runs"),
        F.avg(secs).alias("avg_seconds"), F.max(secs).alias("max_seconds"))


def failed_runs(log: DataFrame, head: int = 200) -> DataFrame:
    bad = log.where((F.col("status") == "Error") | F.col("end_ts").isNull())
    return bad.select("id", "dag_id", "start_ts", "status", calc_date("message").alias("calc_date"),
                      F.substring("message", 1, head).alias("message_head"))


def rerun_history(log: DataFrame) -> DataFrame:
    runs = log.withColumn("calc_date", calc_date("message")).where(F.col("calc_date").isNotNull())
    return runs.groupBy("dag_id", "calc_date").agg(
        F.count(F.lit(1)).alias("runs"), F.min("start_ts").alias("first_start"),
        F.max("start_ts").alias("last_start"),
        F.max_by("status", F.struct("start_ts", "id")).alias("last_status"))


def _day_spine(ranges: Mapping[str, tuple[dt.date, dt.date]], spark) -> DataFrame:
    rows = [(dag, first, last) for dag, (first, last) in ranges.items()]
    base = spark.createDataFrame(rows, "dag_id string, first date, last date")
    return base.select("dag_id", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("calc_date"))


def days_to_restart(log: DataFrame, ranges: Mapping[str, tuple[dt.date, dt.date]]) -> DataFrame:
    """Per procedure, the days of its range that no successful run covers."""
    done = log.where(F.col("status") == "Success").select("dag_id", calc_date("message").alias("calc_date")) \
        .where(F.col("calc_date").isNotNull()).distinct()
    return _day_spine(ranges, log.sparkSession).join(done, on=["dag_id", "calc_date"], how="left_anti")


def stale_days(log: DataFrame, balance_dag: str, turnover_dag: str, first: dt.date, last: dt.date) -> DataFrame:
    """Balance days to recompute: never succeeded, or computed before the
    turnover of the day or before the previous balance day. One stale day
    makes every later day stale."""
    ok = log.where(F.col("status") == "Success").select("dag_id", "start_ts", calc_date("message").alias("d")) \
        .where(F.col("d").isNotNull())
    t_bal = ok.where(F.col("dag_id") == balance_dag).groupBy("d").agg(F.max("start_ts").alias("tb"))
    t_turn = ok.where(F.col("dag_id") == turnover_dag).groupBy("d").agg(F.max("start_ts").alias("tt"))
    days = _day_spine({balance_dag: (first, last)}, log.sparkSession).select(F.col("calc_date").alias("d"))
    prev = t_bal.select(F.date_add("d", 1).alias("d"), F.col("tb").alias("tb_prev"))
    rows = days.join(t_bal, "d", "left").join(t_turn, "d", "left").join(prev, "d", "left")
    local_ok = F.col("tb").isNotNull() & (
        (F.col("d") == lit_date(first))
        | (F.col("tt").isNotNull() & (F.col("tt") < F.col("tb"))
           & F.col("tb_prev").isNotNull() & (F.col("tb_prev") < F.col("tb"))))
    rows = rows.withColumn("bad_day", F.when(~local_ok, F.col("d")))
    # The spine holds one row per day of a fixed range, so one window over it is small.
    first_stale = F.min("bad_day").over(Window.partitionBy(F.lit(1)))
    return rows.withColumn("first_stale", first_stale) \
        .where(F.col("first_stale").isNotNull() & (F.col("d") >= F.col("first_stale"))) \
        .select(F.col("d").alias("calc_date"), "first_stale")


def run_alerts(log: DataFrame) -> DataFrame:
    """One alert per failed run ('error') or unfinished run ('unfinished')."""
    kind = F.when(F.col("status") == "Error", "error") \
        .when(F.col("end_ts").isNull() & (F.col("status") == "Running"), "unfinished")
    return log.select("id", "dag_id", "start_ts", kind.alias("kind")).where(F.col("kind").isNotNull())
