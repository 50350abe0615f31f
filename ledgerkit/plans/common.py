"""Shared pieces of the jobs: the reporting year, inputs and the marts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.functions.dates import month_bounds, year_months
from ledgerkit.operators.balances import balances_with_turnover, daily_balances, periods_of, seed_balances, seed_periods
from ledgerkit.operators.postings import account_turnover, in_period, posting_sides
from ledgerkit.schemas import TURNOVER_COLUMNS
from ledgerkit.sources.tables import measured, read_table

# The reporting year: opening balances are stored for the seed day, the
# marts cover every day of the year after it.
SEED_DAY = dt.date(2017, 12, 31)
YEAR_FIRST = dt.date(2018, 1, 1)
YEAR_LAST = dt.date(2018, 12, 31)
YEAR = 2018
MONTHS = year_months(YEAR)
# The seed day and the last day of each month: what monthly reports read of the balances.
REPORT_DAYS = [SEED_DAY, *[month_bounds(m)[1] for m in MONTHS]]


@dataclass
class Inputs:
    """The detail tables of one data folder, read lazily."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def postings(self) -> DataFrame:
        return self.table("ft_posting_f")

    @property
    def accounts(self) -> DataFrame:
        return self.table("md_account_d")

    @property
    def balances(self) -> DataFrame:
        return self.table("ft_balance_f")

    @property
    def rates(self) -> DataFrame:
        return self.table("md_exchange_rate_d")

    @property
    def currencies(self) -> DataFrame:
        return self.table("md_currency_d")

    @property
    def ledger(self) -> DataFrame:
        return self.table("md_ledger_account_s")

    @property
    def extract_lines(self) -> DataFrame:
        return self.table("extract_lines")

    @property
    def etl_log(self) -> DataFrame:
        return self.table("etl_log")


@dataclass
class StoredInputs(Inputs):
    """Detail tables read from the given folders, so that later loads don't change what
    a run reads; tables not listed come from ``data_dir``."""

    folders: dict[str, str] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.folders[name]) if name in self.folders else super().table(name)


def turnover_mart(inp: Inputs, first: dt.date = YEAR_FIRST, last: dt.date = YEAR_LAST,
                  keep: Sequence[str] = ()) -> DataFrame:
    return account_turnover(inp.postings, inp.accounts, inp.rates, first, last, keep)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from there, so a
    result used by several later steps is computed once and its lineage is
    cut (a lost executor does not recompute it)."""
    return df.checkpoint(eager=True)


def _year_rows(inp: Inputs) -> tuple[DataFrame, DataFrame]:
    """The seed day's balances, and the year's turnover with the balances it leads to."""
    seed = measured(seed_balances(inp.balances, inp.rates, SEED_DAY), "seed_balances")
    sides = posting_sides(in_period(inp.postings, "oper_date", YEAR_FIRST, YEAR_LAST))
    return seed, balances_with_turnover(inp.accounts, sides, seed, [(YEAR_FIRST, YEAR_LAST)], inp.rates)


def year_periods(inp: Inputs) -> DataFrame:
    """The year's balances as periods, the seed day included, stored once without the turnover."""
    seed, rows = _year_rows(inp)
    return seed_periods(seed).unionByName(measured(periods_of(rows), "year_balances"))


def year_marts(inp: Inputs, days: Sequence[dt.date] | None = None) -> tuple[DataFrame, DataFrame]:
    """The turnover and balance marts for the reporting year, computed once; with
    ``days``, the balances of those days alone."""
    seed, rows = _year_rows(inp)
    rows = measured(rows, "year")
    return rows.where("booked").select(*TURNOVER_COLUMNS), daily_balances(seed_periods(seed).unionByName(periods_of(rows)), days)


def year_balances(inp: Inputs, days: Sequence[dt.date] | None = None) -> DataFrame:
    """The balance mart of ``year_marts`` alone."""
    return daily_balances(year_periods(inp), days)
