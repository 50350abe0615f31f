"""Posting operators: legs, daily sides, turnover and rouble conversion.

A posting moves money from its debit account to its credit account; each
amount is in its own account's currency. Every posting row counts, repeated
ones too: two equal payments may both be real.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.dates import lit_date
from ledgerkit.functions.money import sum_amount, to_rub
from ledgerkit.operators.temporal import ACCOUNT_INTERVAL, RATE_INTERVAL, attach_valid


def in_period(df: DataFrame, date_col: str, first: dt.date, last: dt.date) -> DataFrame:
    """Rows dated within [first, last]; a bare comparison on the column so
    the filter reaches the Parquet scan."""
    return df.where((F.col(date_col) >= lit_date(first)) & (F.col(date_col) <= lit_date(last)))


def posting_legs(postings: DataFrame, keep_null_accounts: bool = False) -> DataFrame:
    """Split each posting into a credit leg and a debit leg.

    Columns: oper_date, account_rk, side ('credit' or 'debit'), amount.
    A leg with a NULL account is dropped unless ``keep_null_accounts``.
    """
    legs = postings.select(F.col("oper_date"), F.inline(F.array(
        F.struct(F.col("credit_account_rk").alias("account_rk"), F.lit("credit").alias("side"),
                 F.col("credit_amount").alias("amount")),
        F.struct(F.col("debet_account_rk").alias("account_rk"), F.lit("debit").alias("side"),
                 F.col("debet_amount").alias("amount")))))
    return legs if keep_null_accounts else legs.where(F.col("account_rk").isNotNull())


def posting_sides(postings: DataFrame) -> DataFrame:
    """Per posting day and account: its credit and debit sums in account currency.

    A row exists for every account named on a side that day, whatever the
    amounts; a side without postings or with only NULL amounts sums to 0.
    Legs are dealt out by day and account before they are summed: a task that
    reads many postings then holds no sums for them, and an account with very many
    postings is spread over its days.
    """
    legs = postings.select(F.col("oper_date").alias("on_date"), F.inline(F.array(
        F.struct(F.col("credit_account_rk").alias("account_rk"), F.lit(True).alias("is_credit"), F.col("credit_amount").alias("amount")),
        F.struct(F.col("debet_account_rk").alias("account_rk"), F.lit(False).alias("is_credit"), F.col("debet_amount").alias("amount")))))
    return (legs.where(F.col("account_rk").isNotNull() & F.col("on_date").isNotNull())
            .repartition("on_date", "account_rk").groupBy("on_date", "account_rk")
            .agg(sum_amount(F.when(F.col("is_credit"), F.col("amount"))).alias("credit_amount"),
                 sum_amount(F.when(~F.col("is_credit"), F.col("amount"))).alias("debet_amount")))


def attach_account_version(facts: DataFrame, accounts: DataFrame, date_col: str,
                           columns=("currency_rk",), key: str = "account_rk", prefix: str = "") -> DataFrame:
    """Add columns of the account's version valid on the fact's date."""
    return attach_valid(facts, accounts, key, date_col, list(columns), *ACCOUNT_INTERVAL,
                        dim_key="account_rk", prefix=prefix)


def attach_rate(facts: DataFrame, rates: DataFrame, date_col: str,
                currency_col: str = "currency_rk", rate_col: str = "rate") -> DataFrame:
    """Add the exchange rate of the fact's currency in force on its date (NULL if none).

    Rates are at most one a day and currency, and most facts are in roubles: shuffling
    the facts by currency would move them all, and most of them to one task."""
    out = attach_valid(facts, rates, currency_col, date_col, ["reduced_cource"], *RATE_INTERVAL,
                       dim_key="currency_rk", few=True)
    return out.withColumnRenamed("reduced_cource", rate_col)


def account_turnover(postings: DataFrame, accounts: DataFrame, rates: DataFrame,
                     first: dt.date, last: dt.date, keep: Sequence[str] = ()) -> DataFrame:
    """The turnover mart for [first, last]: per day and account with postings,
    credit and debit sums in account currency and in roubles. ``keep`` adds columns
    of the account's version that day.

    Postings are aggregated to account-days before any lookup; the rouble
    value is the day's sum times the rate of the currency of the account's
    version on that day (1 when there is no version or rate), which equals
    the sum of the converted postings exactly.
    """
    return turnover_in_rub(posting_sides(in_period(postings, "oper_date", first, last)), accounts, rates, keep)


def turnover_in_rub(daily: DataFrame, accounts: DataFrame, rates: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Turnover-mart rows of ``posting_sides`` rows: both sums with their rouble values."""
    with_ccy = attach_account_version(daily, accounts, "on_date", ["currency_rk", *keep])
    with_rate = attach_rate(with_ccy, rates, "on_date")
    return with_rate.select(
        "on_date", "account_rk",
        "credit_amount", to_rub(F.col("credit_amount"), F.col("rate")).alias("credit_amount_rub"),
        "debet_amount", to_rub(F.col("debet_amount"), F.col("rate")).alias("debet_amount_rub"), *keep)


def legs_with_currency(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Posting legs with the currency and start of the account's version on the day."""
    legs = posting_legs(postings)
    out = attach_account_version(legs, accounts, "oper_date", ["currency_rk", "data_actual_date"])
    return out.select("oper_date", "account_rk", "side", "amount", "currency_rk",
                      F.col("data_actual_date").alias("version_start"))


def legs_in_rub(postings: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Posting legs converted to roubles at the rate in force on their day."""
    legs = legs_with_currency(postings, accounts)
    out = attach_rate(legs, rates, "oper_date")
    one = F.lit(1).cast("decimal(14,8)")
    rate = F.when(F.col("currency_rk").isNull(), one).otherwise(F.coalesce(F.col("rate"), one))
    return out.select("oper_date", "account_rk", "side", "amount", "currency_rk",
                      rate.alias("rate"), to_rub(F.col("amount"), rate).alias("amount_rub"))


def debit_in_rub(postings: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Posting rows with the rouble value of their debit leg."""
    with_ccy = attach_account_version(postings, accounts, "oper_date", ["currency_rk"],
                                      key="debet_account_rk")
    with_rate = attach_rate(with_ccy, rates, "oper_date")
    return with_rate.select("oper_date", "credit_account_rk", "credit_amount", "debet_account_rk",
                            "debet_amount",
                            to_rub(F.col("debet_amount"), F.col("rate")).alias("debet_amount_rub"))
