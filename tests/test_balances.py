"""Balances are worked out account by account, with one shuffle of their change points."""

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql.types import DateType, LongType, StructField, StructType

from ledgerkit.operators.balances import account_day_grid, balance_periods
from ledgerkit.schemas import AMOUNT, RUB, TURNOVER_COLUMNS


def test_balances_shuffle_their_points_by_account_alone(spark):
    day = dt.date(2018, 1, 2)
    accounts = spark.createDataFrame([(dt.date(2017, 1, 1), None, 1, "А", 34)],
                                     "data_actual_date date, data_actual_end_date date, account_rk long, char_type string, currency_rk long")
    turnover = spark.createDataFrame([(day, 1, Decimal(2), Decimal(2), Decimal(5), Decimal(5))], StructType(
        [StructField("on_date", DateType()), StructField("account_rk", LongType())]
        + [StructField(c, RUB if c.endswith("_rub") else AMOUNT) for c in TURNOVER_COLUMNS[2:]]))
    opening = spark.createDataFrame([(dt.date(2017, 12, 31), 1, Decimal(10), Decimal(10))],
                                    "on_date date, account_rk long, balance_out decimal(20,2), balance_out_rub decimal(30,10)")
    periods = balance_periods(accounts, turnover, opening, [(dt.date(2018, 1, 1), dt.date(2018, 1, 31))])
    plan = periods._jdf.queryExecution().sparkPlan().toString() + periods._jdf.queryExecution().executedPlan().toString()
    keys = set(re.findall(r"hashpartitioning\(([^)]*), \d+\)", plan))
    assert {re.sub(r"#\d+L?", "", k) for k in keys} == {"account_rk"}
    assert sorted((r.valid_from.day, r.valid_to.day, int(r.balance_out)) for r in periods.collect()) == [(1, 1, 10), (2, 31, 13)]


def test_grid_has_no_days_without_a_version(spark):
    accounts = spark.createDataFrame([(dt.date(2018, 1, 2), dt.date(2018, 1, 3), 1, "А")],
                                     "data_actual_date date, data_actual_end_date date, account_rk long, char_type string")
    turnover = spark.createDataFrame([(dt.date(2018, 1, day), rk, *[Decimal(day)] * 4) for rk in (1, 2) for day in (1, 3, 5)], StructType(
        [StructField("on_date", DateType()), StructField("account_rk", LongType())]
        + [StructField(c, RUB if c.endswith("_rub") else AMOUNT) for c in TURNOVER_COLUMNS[2:]]))
    grid = account_day_grid(accounts, turnover, dt.date(2018, 1, 1), dt.date(2018, 1, 9))
    assert sorted((r.on_date.day, r.account_rk, int(r.debet_amount)) for r in grid.collect()) == [(2, 1, 0), (3, 1, 3)]
