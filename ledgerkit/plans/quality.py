"""Data-quality jobs over the detail tables. Each takes (spark, data_dir)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions.dates import year_months
from ledgerkit.functions.text import pad_code, strip_ws
from ledgerkit.operators import checks
from ledgerkit.operators.temporal import ACCOUNT_INTERVAL, coverage_gaps, repaired_periods
from ledgerkit.plans.common import SEED_DAY, YEAR, YEAR_FIRST, YEAR_LAST, Inputs
from ledgerkit.schemas import TABLE_KEYS
from ledgerkit.session import new_run_dir
from ledgerkit.sources.store import Warehouse, overwrite_table

# Validity end that marks an account as never closed.
FAR_END = dt.date(2050, 12, 31)


def orphan_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine posting legs with a NULL, unknown or not-valid account: the
    legs are written to a quarantine table and returned from it."""
    inp = Inputs(spark, data_dir)
    legs = checks.orphan_legs(inp.postings, inp.accounts)
    wh = Warehouse(spark, new_run_dir(spark, "orphan_postings"))
    overwrite_table(wh, "quarantine", "ft_posting_f_legs", legs)
    return wh.read("quarantine", "ft_posting_f_legs")


def posting_quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.posting_quality(Inputs(spark, data_dir).postings)


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.repeated_postings(Inputs(spark, data_dir).postings)


def orphan_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return checks.orphan_balances(inp.balances, inp.accounts)


def balance_currency_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return checks.balance_currency_mismatch(inp.balances, inp.accounts)


def account_version_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.version_overlaps(Inputs(spark, data_dir).accounts)


def account_version_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_gaps(Inputs(spark, data_dir).accounts, "account_rk", "data_actual_date", "data_actual_end_date")


def detail_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    parts = [checks.key_violations(inp.table(t), t, keys) for t, keys in TABLE_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rate_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days in the reporting range on which a currency has no rate."""
    inp = Inputs(spark, data_dir)
    rows = inp.rates.select("currency_rk", "data_actual_date", "data_actual_end_date").unionByName(
        inp.currencies.select("currency_rk", F.lit(None).cast("date").alias("data_actual_date"),
                              F.lit(None).cast("date").alias("data_actual_end_date")))
    rows = rows.where(F.col("currency_rk").isNotNull())
    return coverage_gaps(rows, "currency_rk", "data_actual_date", "data_actual_end_date", SEED_DAY, YEAR_LAST)


def rate_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.rate_overlaps(Inputs(spark, data_dir).rates)


def currency_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.currency_code_conflicts(Inputs(spark, data_dir).accounts)


def account_number_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.account_number_problems(Inputs(spark, data_dir).accounts)


def unknown_ledger_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return checks.unknown_ledgers(inp.accounts, inp.ledger, YEAR_FIRST, YEAR_LAST)


def side_mismatch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return checks.side_mismatches(inp.accounts, inp.ledger, YEAR_FIRST, YEAR_LAST)


def invalid_side_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.invalid_sides(Inputs(spark, data_dir).accounts)


def account_openings_closings(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.openings_closings(Inputs(spark, data_dir).accounts, year_months(YEAR), FAR_END)


def repair_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account table's history without overlapping, repeated or unchanged versions."""
    code = strip_ws("currency_code")
    accounts = Inputs(spark, data_dir).accounts.select(
        "account_rk", *ACCOUNT_INTERVAL, strip_ws("account_number").alias("account_number"), strip_ws("char_type").alias("char_type"),
        "currency_rk", F.when(code.rlike("^[0-9]{1,2}$"), pad_code(code)).otherwise(code).alias("currency_code"))
    return repaired_periods(accounts, "account_rk", *ACCOUNT_INTERVAL, ["account_number", "char_type", "currency_rk", "currency_code"])
