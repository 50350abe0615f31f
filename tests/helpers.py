"""Shared test helpers: building small tables and comparing results."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import duckdb
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.dates import lit_date
from ledgerkit.schemas import ACTIVE, AMOUNT, PASSIVE, RUB, struct_of

BANK_TABLES = ("ft_posting_f", "md_account_d", "ft_balance_f", "md_exchange_rate_d", "md_currency_d",
               "md_ledger_account_s", "extract_lines", "etl_log")


def D(x) -> decimal.Decimal:
    return decimal.Decimal(str(x))


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows_of(df) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in df.collect())


def duckdb_rows(data_dir: str, sql: str) -> collections.Counter:
    con = duckdb.connect()
    for t in BANK_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return collections.Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write small detail tables as <folder>/<table>.parquet with their stored schemas."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, struct_of(name)).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def roll_forward(grid: DataFrame, opening: DataFrame, first: dt.date) -> DataFrame:
    """Closing balances of the grid's days from the opening rows of first - 1.

    ``grid`` is ``account_day_grid`` output; rows whose side is neither А nor
    П are dropped (no balance can be signed for them). ``opening`` holds
    (account_rk, balance_out, balance_out_rub) as of first - 1. Only an
    island starting on ``first`` continues an opening; later islands restart
    from zero, as after a validity gap. Turnover is never revalued.
    """
    g = grid.where(F.col("char_type").isin(ACTIVE, PASSIVE))
    active = F.col("char_type") == ACTIVE
    by_day = Window.partitionBy("account_rk").orderBy("on_date")
    g = g.select(
        "on_date", "account_rk",
        F.when(active, F.col("debet_amount") - F.col("credit_amount"))
        .otherwise(F.col("credit_amount") - F.col("debet_amount")).alias("signed"),
        F.when(active, F.col("debet_amount_rub") - F.col("credit_amount_rub"))
        .otherwise(F.col("credit_amount_rub") - F.col("debet_amount_rub")).alias("signed_rub"),
        F.date_sub(F.col("on_date"), F.row_number().over(by_day)).alias("island"))
    open_day = lit_date(first - dt.timedelta(days=1))
    o = opening.select(F.col("account_rk").alias("_acc"), open_day.alias("_island"),
                       F.coalesce("balance_out", F.lit(0).cast(AMOUNT)).alias("open_amt"),
                       F.coalesce("balance_out_rub", F.lit(0).cast(RUB)).alias("open_rub"))
    g = g.join(o, on=[g["account_rk"] == o["_acc"], g["island"] == o["_island"]], how="left")
    running = Window.partitionBy("account_rk", "island").orderBy("on_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Each sum is cast back to its stored type before the addition: adding
    # wide decimals would otherwise give up fraction digits.
    return g.select(
        "on_date", "account_rk",
        (F.coalesce("open_amt", F.lit(0).cast(AMOUNT)) + F.sum("signed").over(running).cast(AMOUNT))
        .cast(AMOUNT).alias("balance_out"),
        (F.coalesce("open_rub", F.lit(0).cast(RUB)) + F.sum("signed_rub").over(running).cast(RUB))
        .cast(RUB).alias("balance_out_rub"))
