"""Jobs that explain the monthly reports and the daily marts, down to accounts and postings.

Each function takes (spark, data_dir) and returns a DataFrame; none writes a mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions.dates import month_sequence
from ledgerkit.functions.money import sum_rub, to_rub
from ledgerkit.operators import report, temporal
from ledgerkit.operators.balances import daily_balances
from ledgerkit.operators.postings import in_period
from ledgerkit.plans.common import MONTHS, REPORT_DAYS, YEAR_FIRST, YEAR_LAST, Inputs, year_periods
from ledgerkit.schemas import AMOUNT, RUB
from ledgerkit.sources.tables import measured


def average_ledger_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily rouble balance per month, ledger account and side; days without a balance count as 0.

    A balance period adds its amount times its days to each month it touches, so no
    rows are made for single days."""
    inp = Inputs(spark, data_dir)
    periods = year_periods(inp)
    months = periods.withColumn("month_start", F.explode(month_sequence(F.col("valid_from"), F.col("valid_to"))))
    days = F.datediff(F.least("valid_to", F.last_day("month_start")), F.greatest("valid_from", "month_start")) + 1
    weighted = months.groupBy("account_rk", "month_start").agg(
        F.sum(F.col("balance_out_rub") * days.cast("decimal(3,0)")).alias("balance_days"))
    rows = report.monthly_population(inp.accounts, MONTHS).join(weighted, ["account_rk", "month_start"], "left")

    def average(of: str, name: str):
        total = F.sum(F.when(F.expr(of), F.col("balance_days"))).cast("double")
        return F.coalesce(total / F.dayofmonth(F.last_day("month_start")), F.lit(0.0)).alias(name)

    return rows.groupBy("month_start", "ledger_account", "characteristic").agg(
        average("is_rub", "average_rub"), average("not is_rub", "average_val"), average("true", "average_total"))


def form101_carryover_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose balance leaves one report row at a month's end and enters another, or none, the next day."""
    inp = Inputs(spark, data_dir)
    periods = year_periods(inp)
    carried = daily_balances(periods, REPORT_DAYS[1:-1]).where("balance_out_rub != 0") \
        .select("account_rk", F.date_add("on_date", 1).alias("month_start"), "balance_out_rub")
    place = ("ledger_account", "characteristic", "is_rub")
    population = measured(report.monthly_population(inp.accounts, MONTHS), "population")
    before = population.select("account_rk", F.add_months("month_start", 1).alias("month_start"), *[F.col(c).alias(f"from_{c}") for c in place])
    now = population.select("account_rk", "month_start", *[F.col(c).alias(f"to_{c}") for c in place])
    rows = carried.join(before, ["account_rk", "month_start"], "left").join(now, ["account_rk", "month_start"], "left")
    stays = [F.col(f"from_{c}").eqNullSafe(F.col(f"to_{c}")) for c in place]
    return rows.where(~(stays[0] & stays[1] & stays[2])).select(
        "month_start", "account_rk", *[f"{side}_{c}" for side in ("from", "to") for c in place], "balance_out_rub")


def form101_debit_credit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and cause, by how much the reports' debit turnover exceeds their credit turnover.

    What a leg counts for depends on its account and day alone. So versions, rates and
    the month's population are looked up once per account-day, and postings then join
    these days by plain keys, which also spreads an account with very many postings."""
    inp = Inputs(spark, data_dir)
    postings = in_period(inp.postings, "oper_date", YEAR_FIRST, YEAR_LAST)
    days = postings.select("oper_date", F.explode(F.array("debet_account_rk", "credit_account_rk")).alias("account_rk")) \
        .where("account_rk is not null").distinct().withColumn("month_start", F.trunc("oper_date", "month"))
    population = report.monthly_population(inp.accounts, MONTHS).select("month_start", "account_rk", F.lit(True).alias("reported"))
    days = days.join(population, ["month_start", "account_rk"], "left")
    days = temporal.attach_valid(days, inp.accounts, "account_rk", "oper_date", ["data_actual_date", "currency_rk", "currency_code"],
                                 *temporal.ACCOUNT_INTERVAL)
    days = temporal.attach_valid(days, inp.rates, "currency_rk", "oper_date", ["data_actual_date", "reduced_cource"],
                                 *temporal.RATE_INTERVAL, prefix="rate_")
    days = measured(days.select(
        "oper_date", "account_rk", F.struct(
            F.coalesce("reported", F.lit(False)).alias("reported"), F.col("data_actual_date").isNotNull().alias("known"),
            (report.is_rouble("currency_code") | F.col("rate_data_actual_date").isNotNull()).alias("rated"),
            "currency_rk", F.col("rate_reduced_cource").alias("rate")).alias("day")), "account_days")

    for side in ("debet", "credit"):
        postings = postings.join(days.select("oper_date", F.col("account_rk").alias(f"{side}_account_rk"), F.col("day").alias(side)),
                                 ["oper_date", f"{side}_account_rk"], "left")

    def value(side: str):
        return F.when(F.col(f"{side}.reported"), F.coalesce(to_rub(F.col(f"{side}_amount"), F.col(f"{side}.rate")), F.lit(0))) \
            .otherwise(0).cast(RUB)

    missing = F.greatest(*[F.col(c).isNull() for c in ("debet_account_rk", "credit_account_rk", "debet_amount", "credit_amount")])
    both = lambda flag: F.col(f"debet.{flag}") & F.col(f"credit.{flag}")
    cause = F.when(missing, "missing").when(~both("reported"), "not_in_report").when(~both("known"), "no_version") \
        .when(~both("rated"), "no_rate").when(~F.col("debet.currency_rk").eqNullSafe(F.col("credit.currency_rk")), "exchange") \
        .otherwise("other")
    gaps = postings.select(F.trunc("oper_date", "month").alias("month_start"), cause.alias("cause"),
                           (value("debet") - value("credit")).alias("gap")).where("gap != 0")
    return gaps.groupBy("month_start", "cause").agg(F.count("*").alias("postings"), sum_rub("gap").alias("gap_rub"))


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting leg of the year with its counterparty and the account's balances before and after the day.

    A balance changes only on days with postings, so the day's closing balance starts a
    period and the opening one ends a period: both are found by key, without a range join."""
    inp = Inputs(spark, data_dir)
    periods = year_periods(inp)
    closing = periods.select("account_rk", F.col("valid_from").alias("on_date"), F.col("balance_out").alias("closing"))
    opening = periods.select("account_rk", F.date_add("valid_to", 1).alias("on_date"), F.col("balance_out").alias("opening"))
    days = closing.unionByName(opening, allowMissingColumns=True).groupBy("account_rk", "on_date").agg(
        F.max("opening").alias("opening"), F.max("closing").alias("closing"))
    legs = in_period(inp.postings, "oper_date", YEAR_FIRST, YEAR_LAST).select(F.col("oper_date").alias("on_date"), F.inline(F.array(*[
        F.struct(F.col(f"{own}_account_rk").alias("account_rk"), F.lit(side).alias("side"),
                 F.col(f"{other}_account_rk").alias("counterparty_rk"), F.col(f"{own}_amount").alias("amount"))
        for own, other, side in (("credit", "debet", "credit"), ("debet", "credit", "debit"))])))
    return legs.where("account_rk is not null").join(days, ["account_rk", "on_date"], "left").select(
        "on_date", "account_rk", "side", "counterparty_rk", "amount",
        F.coalesce("opening", F.lit(0)).cast(AMOUNT).alias("opening"), "closing")
