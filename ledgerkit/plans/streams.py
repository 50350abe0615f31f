"""Streaming jobs run over the detail tables until all available rows are
processed. Each takes (spark, data_dir) and returns the current result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.plans.common import YEAR_FIRST, YEAR_LAST, Inputs
from ledgerkit.session import new_run_dir
from ledgerkit.streaming import jobs


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def stream_account_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return jobs.turnover_stream(spark, _path(data_dir, "ft_posting_f"), inp.accounts, inp.rates,
                                YEAR_FIRST, YEAR_LAST, new_run_dir(spark, "stream_account_turnover"))


def stream_form101(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year's reports, kept current while postings arrive in any order."""
    return jobs.report_stream(Inputs(spark, data_dir), _path(data_dir, "ft_posting_f"), new_run_dir(spark, "stream_form101"))


def stream_posting_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.posting_quality_stream(spark, _path(data_dir, "ft_posting_f"),
                                       new_run_dir(spark, "stream_posting_quality"))


def stream_run_log_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.run_log_alert_stream(spark, _path(data_dir, "etl_log"), new_run_dir(spark, "stream_run_log_alerts"))


def stream_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.extract_load_stream(spark, _path(data_dir, "extract_lines"), new_run_dir(spark, "stream_extract_load"))
