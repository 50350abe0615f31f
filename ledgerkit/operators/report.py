"""Form 101 trial balance: classification, population and ledger sums.

Per ledger account (the first five characters of the account number) and
side, the report sums rouble figures of the population's accounts: opening
balance (the day before the period), debit and credit turnover over the
period, and closing balance (the period's last day). Each figure is split
into rouble accounts (currency code 810 or 643), foreign accounts (all
others, a NULL code included) and their total.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.dates import lit_date, month_bounds
from ledgerkit.functions.money import sum_rub
from ledgerkit.functions.text import strip_ws
from ledgerkit.operators.temporal import LEDGER_INTERVAL, versions_by_month
from ledgerkit.schemas import F101_COLUMNS, F101_MEASURES, ROUBLE_CODES, RUB
from ledgerkit.sources.tables import measured


def ledger_of(account_number: Column | str, length: int = 5) -> Column:
    c = F.col(account_number) if isinstance(account_number, str) else account_number
    return F.substring(strip_ws(c), 1, length)


def is_rouble(currency_code: Column | str) -> Column:
    c = F.col(currency_code) if isinstance(currency_code, str) else currency_code
    return F.coalesce(strip_ws(c).isin(*ROUBLE_CODES), F.lit(False))


def classify_accounts(accounts: DataFrame) -> DataFrame:
    """Each distinct version's ledger account, first-order ledger, side and
    rouble class."""
    v = accounts.dropDuplicates(["account_rk", "data_actual_date"])
    return v.select("account_rk", "data_actual_date",
                    ledger_of("account_number").alias("ledger_account"),
                    ledger_of("account_number", 3).alias("ledger1_account"),
                    F.col("char_type").alias("side"),
                    is_rouble("currency_code").alias("is_rub"))


def monthly_population(accounts: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """Per month and account valid at any time in it: its latest overlapping
    version, with ledger account, side and rouble class."""
    first, last = months[0], month_bounds(months[-1])[1]
    v = versions_by_month(accounts, "account_rk", first, last, "data_actual_date", "data_actual_end_date")
    v = v.where(F.col("month_start").isin(*months))
    return v.select("month_start", "account_rk",
                    ledger_of("account_number").alias("ledger_account"),
                    F.col("char_type").alias("characteristic"),
                    is_rouble("currency_code").alias("is_rub"))


def monthly_chapters(ledger: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """Per month and ledger account: chapter, section and name of the directory row
    overlapping the month with the latest start."""
    first, last = months[0], month_bounds(months[-1])[1]
    cols = ledger.select("ledger_account", "chapter", "section_number", "ledger_account_name", *LEDGER_INTERVAL)
    return versions_by_month(cols, "ledger_account", first, last, *LEDGER_INTERVAL) \
        .select("month_start", "ledger_account", "chapter", "section_number", "ledger_account_name")


def monthly_account_figures(balance_mart: DataFrame, turnover_mart: DataFrame,
                            months: Sequence[dt.date]) -> DataFrame:
    """Per month and account: opening, debit and credit turnover, closing, in roubles.

    Only month-end balance rows are read (and the day before the first
    month); each such row is the closing of its month and the opening of
    the next. Turnover is pre-aggregated per account and month.
    """
    first, last = months[0], month_bounds(months[-1])[1]
    b = balance_mart.where((F.col("on_date") >= lit_date(first - dt.timedelta(days=1)))
                           & (F.col("on_date") <= lit_date(last))
                           & (F.col("on_date") == F.last_day("on_date")))
    zero = F.lit(None).cast(RUB)
    bal = b.select("account_rk", F.inline(F.array(
        F.struct(F.date_add("on_date", 1).alias("month_start"), F.col("balance_out_rub").alias("b_in"),
                 zero.alias("b_out"), zero.alias("t_deb"), zero.alias("t_cre")),
        F.struct(F.trunc("on_date", "month").alias("month_start"), zero.alias("b_in"),
                 F.col("balance_out_rub").alias("b_out"), zero.alias("t_deb"), zero.alias("t_cre")))))
    t = turnover_mart.where((F.col("on_date") >= lit_date(first)) & (F.col("on_date") <= lit_date(last))) \
        .select("account_rk", F.trunc("on_date", "month").alias("month_start"), zero.alias("b_in"),
                zero.alias("b_out"), F.col("debet_amount_rub").alias("t_deb"),
                F.col("credit_amount_rub").alias("t_cre"))
    facts = bal.unionByName(t).where(F.col("month_start").isin(*months))
    # Grouped by the same keys in the same order as the population, so that joining both needs no further shuffle.
    return facts.groupBy("account_rk", "month_start").agg(
        *[F.sum(c).cast(RUB).alias(c) for c in ("b_in", "t_deb", "t_cre", "b_out")])


def _split(measure: str, value: str) -> list[Column]:
    rub = F.col("is_rub")
    return [sum_rub(F.when(rub, F.col(value))).alias(f"{measure}_rub"),
            sum_rub(F.when(~rub, F.col(value))).alias(f"{measure}_val"),
            sum_rub(F.col(value)).alias(f"{measure}_total")]


def form_101(accounts: DataFrame, ledger: DataFrame, balance_mart: DataFrame,
             turnover_mart: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """Form 101 rows for each month given by its first day (report date is the
    first day of the next month). One row per month, ledger account and side
    present in the month's population; an empty sum is 0."""
    months = sorted(months)
    pop = monthly_population(accounts, months)
    figures = monthly_account_figures(balance_mart, turnover_mart, months)
    rows = pop.join(figures, on=["account_rk", "month_start"], how="left")
    sums = rows.groupBy("month_start", "ledger_account", "characteristic").agg(
        *_split("balance_in", "b_in"), *_split("turn_deb", "t_deb"),
        *_split("turn_cre", "t_cre"), *_split("balance_out", "b_out"))
    chapters = measured(monthly_chapters(ledger, months).drop("section_number", "ledger_account_name"), "chapters")
    out = sums.join(chapters, on=["month_start", "ledger_account"], how="left")
    return out.select(F.col("month_start").alias("from_date"),
                      F.last_day("month_start").alias("to_date"),
                      *[c for c in F101_COLUMNS if c not in ("from_date", "to_date")])


def subtotals(rows: DataFrame, ledger: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """Sums of the months' Form 101 rows by chapter, section and first-order ledger account.

    One row per month, level ('chapter', 'section' or 'ledger1') and group; every level
    also groups by side, and a column that a level doesn't group by is NULL. All levels
    come from one grouping over sets of columns. Its grouping id, not the NULLs, tells the
    levels apart: a ledger account missing from the directory has a NULL chapter of its own.
    """
    sections = monthly_chapters(ledger, months).select(F.col("month_start").alias("from_date"), "ledger_account", "section_number")
    placed = rows.join(sections, ["from_date", "ledger_account"], "left") \
        .withColumn("ledger1_account", F.left("ledger_account", F.lit(3)))
    month, chapter, side, section, first_order = (F.col(c) for c in (
        "from_date", "chapter", "characteristic", "section_number", "ledger1_account"))
    level = F.element_at(F.array(F.lit("ledger1"), F.lit("section"), F.lit("chapter")), F.bit_count(F.grouping_id()) + 1)
    sums = placed.groupingSets([[month, chapter, side], [month, chapter, side, section], [month, chapter, side, section, first_order]],
                               month, chapter, side, section, first_order).agg(
        level.alias("level"), F.count("ledger_account").alias("ledger_accounts"), *[sum_rub(m).alias(m) for m in F101_MEASURES])
    return sums.select("from_date", "level", "chapter", "section_number", "ledger1_account", "characteristic",
                       "ledger_accounts", *F101_MEASURES)


def ledger_turnover(accounts: DataFrame, turnover_mart: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """Rouble debit and credit turnover per month, ledger account and side."""
    months = sorted(months)
    first, last = months[0], month_bounds(months[-1])[1]
    pop = monthly_population(accounts, months)
    t = turnover_mart.where((F.col("on_date") >= lit_date(first)) & (F.col("on_date") <= lit_date(last))) \
        .groupBy(F.trunc("on_date", "month").alias("month_start"), "account_rk") \
        .agg(F.sum("debet_amount_rub").cast(RUB).alias("t_deb"),
             F.sum("credit_amount_rub").cast(RUB).alias("t_cre"))
    rows = pop.join(t, on=["month_start", "account_rk"], how="left")
    return rows.groupBy("month_start", "ledger_account", "characteristic").agg(
        *_split("turn_deb", "t_deb"), *_split("turn_cre", "t_cre"))


def ledger_balances(snapshot: DataFrame, balance_mart: DataFrame, day: dt.date) -> DataFrame:
    """Rouble balances on one day per ledger account and side of the given
    account versions (one per account), split rouble, foreign and total."""
    accts = snapshot.select("account_rk", ledger_of("account_number").alias("ledger_account"),
                            F.col("char_type").alias("characteristic"),
                            is_rouble("currency_code").alias("is_rub"))
    b = balance_mart.where(F.col("on_date") == lit_date(day)).select("account_rk", "balance_out_rub")
    rows = accts.join(b, on="account_rk", how="left")
    return rows.groupBy("ledger_account", "characteristic").agg(*_split("balance", "balance_out_rub"))
