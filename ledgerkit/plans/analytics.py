"""Analytical jobs over the detail tables and the daily marts.

Each function takes (spark, data_dir) and returns a DataFrame; none writes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkit.functions.dates import day_sequence, lit_date, month_sequence
from ledgerkit.functions.money import sum_amount, sum_rub, to_rub
from ledgerkit.operators import report, temporal
from ledgerkit.operators.balances import account_day_grid
from ledgerkit.operators.postings import (attach_account_version, attach_rate, debit_in_rub,
                                          legs_in_rub, legs_with_currency, posting_legs, posting_sides)
from ledgerkit.plans.common import (MONTHS, REPORT_DAYS, SEED_DAY, YEAR_FIRST, YEAR_LAST, Inputs, materialize,
                                    turnover_mart, year_balances, year_marts, year_periods)
from ledgerkit.schemas import ACTIVE, AMOUNT, PASSIVE, RUB
from ledgerkit.sources.tables import measured

ACCOUNT_COLUMNS = ("account_rk", "data_actual_date", "data_actual_end_date", "account_number", "char_type",
                   "currency_rk", "currency_code")
SNAPSHOT_DAY = dt.date(2018, 6, 30)
# Debit legs worth at least this many roubles are reported by large_postings.
LARGE_POSTING_RUB = 10_000_000
# Hash buckets per month in the first phase of the top-k ranking.
TOP_K_BUCKETS = 64


def account_turnover_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily turnover mart for the reporting year, without storing it."""
    return turnover_mart(Inputs(spark, data_dir))


def account_balance_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily balance mart from the seed day through the year end, without storing it."""
    return year_balances(Inputs(spark, data_dir))


def seed_balance_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerkit.operators.balances import seed_balances
    inp = Inputs(spark, data_dir)
    return seed_balances(inp.balances, inp.rates, SEED_DAY)


def monthly_account_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and month: the four turnover sums of the daily mart."""
    t = turnover_mart(Inputs(spark, data_dir))
    return t.groupBy(F.trunc("on_date", "month").alias("month_start"), "account_rk").agg(
        sum_amount("credit_amount").alias("credit_amount"), sum_rub("credit_amount_rub").alias("credit_amount_rub"),
        sum_amount("debet_amount").alias("debet_amount"), sum_rub("debet_amount_rub").alias("debet_amount_rub"))


def daily_ledger_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rouble turnover per ledger account of the account's version that day."""
    inp = Inputs(spark, data_dir)
    t = turnover_mart(inp, keep=["account_number"])
    return t.groupBy("on_date", report.ledger_of("account_number").alias("ledger_account")).agg(
        F.count(F.lit(1)).alias("accounts"),
        sum_rub("debet_amount_rub").alias("debet_amount_rub"),
        sum_rub("credit_amount_rub").alias("credit_amount_rub"))


def top_accounts_by_turnover(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` accounts by rouble turnover in each month (ties: smaller id).

    Two-phase top-k: accounts are first ranked within (month, hash bucket)
    and only each bucket's best ``top`` survive, so no task sorts a whole
    month; the final ranking per month sees at most buckets x top rows.
    """
    t = turnover_mart(Inputs(spark, data_dir))
    per = t.groupBy(F.trunc("on_date", "month").alias("month_start"), "account_rk").agg(
        F.sum(F.col("debet_amount_rub") + F.col("credit_amount_rub")).cast(RUB).alias("turnover_rub"))
    order = [F.col("turnover_rub").desc(), F.col("account_rk")]
    bucket = F.pmod(F.xxhash64("account_rk"), F.lit(TOP_K_BUCKETS))
    local = per.withColumn("_b", bucket) \
        .withColumn("_r", F.row_number().over(Window.partitionBy("month_start", "_b").orderBy(*order))) \
        .where(F.col("_r") <= top)
    w = Window.partitionBy("month_start").orderBy(*order)
    return local.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top) \
        .select("month_start", F.col("rank").cast("int"), "account_rk", "turnover_rub")


def negative_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose closing balance went below zero during the year."""
    b = year_periods(Inputs(spark, data_dir))
    b = b.where(F.col("valid_from") >= lit_date(YEAR_FIRST))
    neg = F.col("balance_out") < 0
    days = F.datediff("valid_to", "valid_from") + 1
    agg = b.groupBy("account_rk").agg(
        F.min(F.when(neg, F.col("valid_from"))).alias("first_negative"),
        F.coalesce(F.sum(F.when(neg, days)), F.lit(0)).cast("long").alias("negative_days"),
        F.min("balance_out").alias("min_balance"),
        F.min("balance_out_rub").alias("min_balance_rub"))
    return agg.where(F.col("negative_days") > 0)


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts valid on every day of a month that no posting of the month names.

    Validity is measured on the disjoint validity segments, clipped to each
    month they touch: an account is valid all month when its covered days
    add up to the month's length. No account-day rows are generated.
    """
    inp = Inputs(spark, data_dir)
    full = temporal.months_fully_covered(inp.accounts, "account_rk", "data_actual_date", "data_actual_end_date",
                                         YEAR_FIRST, YEAR_LAST)
    legs = posting_legs(inp.postings.where((F.col("oper_date") >= lit_date(YEAR_FIRST))
                                           & (F.col("oper_date") <= lit_date(YEAR_LAST))))
    active = legs.select("account_rk", F.trunc("oper_date", "month").alias("month_start")).distinct()
    return full.join(active, on=["account_rk", "month_start"], how="left_anti") \
        .select("month_start", "account_rk")


def account_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account over the whole posting table: first and last day, legs,
    active days and distinct counterparties (itself excluded).

    Each leg gives its day and its counterparty as rows of their own. These are dealt out
    before they are grouped, so a task that reads many postings holds no groups for them."""
    p = Inputs(spark, data_dir).postings
    legs = p.select("oper_date", F.inline(F.array(
        F.struct(F.col("credit_account_rk").alias("account_rk"), F.col("debet_account_rk").alias("other")),
        F.struct(F.col("debet_account_rk").alias("account_rk"), F.col("credit_account_rk").alias("other")))))
    legs = legs.where(F.col("account_rk").isNotNull())
    counter = F.when(F.col("other") != F.col("account_rk"), F.col("other"))
    facts = legs.select("account_rk", F.inline(F.array(
        F.struct(F.col("oper_date").alias("day"), F.lit(None).cast("long").alias("other"), F.lit(1).alias("legs")),
        F.struct(F.lit(None).cast("date").alias("day"), counter.cast("long").alias("other"), F.lit(0).alias("legs")))))
    keys = ["account_rk", "day", "other"]
    return facts.repartition(*keys).groupBy(*keys).agg(F.sum("legs").alias("legs")).groupBy("account_rk").agg(
        F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.sum("legs").alias("legs"),
        F.count("day").alias("active_days"), F.count("other").alias("counterparties"))


def counterparty_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly flows per (debit account, credit account) pair, in account currencies.

    Most pairs are rare, so postings are dealt out by pair and month before they are summed."""
    p = Inputs(spark, data_dir).postings.where(
        F.col("oper_date").isNotNull() & F.col("debet_account_rk").isNotNull()
        & F.col("credit_account_rk").isNotNull())
    keys = ["month_start", "debet_account_rk", "credit_account_rk"]
    p = p.select(F.trunc("oper_date", "month").alias("month_start"), *keys[1:], "debet_amount", "credit_amount")
    return p.repartition(*keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("postings"), sum_amount("debet_amount").alias("debet_amount"),
        sum_amount("credit_amount").alias("credit_amount"))


def _periods_with_currency(inp: Inputs, periods: DataFrame) -> DataFrame:
    """Balance periods with the currency of the account's version, cut where another version
    takes over; seed rows take the stored balance row's currency."""
    seed_ccy = inp.balances.where(F.col("on_date") == lit_date(SEED_DAY)) \
        .select("on_date", "account_rk", "currency_rk").dropDuplicates(["on_date", "account_rk"]).drop("on_date")
    seed = periods.where(F.col("valid_from") == lit_date(SEED_DAY)).join(seed_ccy, "account_rk", "left")
    # Every day with a balance has a version, so no day is lost.
    versions = measured(temporal.winner_segments(inp.accounts, "account_rk", *temporal.ACCOUNT_INTERVAL, ["currency_rk"]), "versions")
    later = periods.where(F.col("valid_from") > lit_date(SEED_DAY)).join(versions, "account_rk") \
        .where((F.col("seg_from") <= F.col("valid_to")) & (F.col("seg_to").isNull() | (F.col("seg_to") >= F.col("valid_from")))) \
        .withColumns({"valid_from": F.greatest("valid_from", "seg_from"), "valid_to": F.least("valid_to", "seg_to")}).drop("seg_from", "seg_to")
    return later.unionByName(seed)


def currency_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals of closing balances per currency, in currency and roubles.

    Single days are only listed where they are summed, so they are never shuffled."""
    inp = Inputs(spark, data_dir)
    periods = year_periods(inp)
    rows = _periods_with_currency(inp, periods).withColumn("on_date", F.explode(day_sequence(F.col("valid_from"), F.col("valid_to"))))
    return rows.groupBy("on_date", "currency_rk").agg(
        F.count(F.lit(1)).alias("accounts"), sum_amount("balance_out").alias("balance_out"),
        sum_rub("balance_out_rub").alias("balance_out_rub"))


def fx_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end balances revalued at the day's rate against their accumulated rouble value."""
    inp = Inputs(spark, data_dir)
    b = year_balances(inp, REPORT_DAYS[1:])
    rows = attach_account_version(b, inp.accounts, "on_date", ["currency_rk"])
    rows = attach_rate(rows, inp.rates, "on_date")
    revalued = to_rub(F.col("balance_out"), F.col("rate"))
    out = rows.select("on_date", "account_rk", "balance_out", "balance_out_rub",
                      revalued.alias("revalued_rub"),
                      (revalued - F.col("balance_out_rub")).cast(RUB).alias("difference"))
    return out.where(F.col("difference") != 0)


def month_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's closing balance on each month end, with its ledger and side."""
    inp = Inputs(spark, data_dir)
    b = year_balances(inp, REPORT_DAYS[1:])
    rows = attach_account_version(b, inp.accounts, "on_date", ["account_number", "char_type"])
    return rows.select("on_date", "account_rk", report.ledger_of("account_number").alias("ledger_account"),
                       F.col("char_type").alias("characteristic"), "balance_out", "balance_out_rub")


def balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's closing balances as the longest periods without a change."""
    periods = year_periods(Inputs(spark, data_dir))
    amounts = F.struct("balance_out", "balance_out_rub")
    by_start = Window.partitionBy("account_rk").orderBy("valid_from")
    goes_on = (F.date_add(F.lag("valid_to").over(by_start), 1) == F.col("valid_from")) & F.lag(amounts).over(by_start).eqNullSafe(amounts)
    marked = periods.withColumn("starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    runs = marked.withColumn("run", F.sum("starts").over(by_start))
    return runs.groupBy("account_rk", "run").agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"),
        F.first("balance_out").alias("balance_out"), F.first("balance_out_rub").alias("balance_out_rub")).drop("run")


def ledger_balance_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, ledger account, side and currency: opening, turnover and closing in account currency."""
    inp = Inputs(spark, data_dir)
    turnover, balances = year_marts(inp, REPORT_DAYS)
    places = temporal.versions_by_month(inp.accounts, "account_rk", YEAR_FIRST, YEAR_LAST, "data_actual_date", "data_actual_end_date") \
        .select("month_start", "account_rk", report.ledger_of("account_number").alias("ledger_account"),
                F.col("char_type").alias("characteristic"), "currency_rk")
    opening = balances.select("account_rk", F.date_add("on_date", 1).alias("month_start"), F.col("balance_out").alias("opening"))
    closing = balances.select("account_rk", F.trunc("on_date", "month").alias("month_start"), F.col("balance_out").alias("closing"))
    moved = turnover.groupBy("account_rk", F.trunc("on_date", "month").alias("month_start")).agg(
        F.sum("debet_amount").alias("turn_deb"), F.sum("credit_amount").alias("turn_cre"))
    rows = places
    for figures in (opening, closing, moved):
        rows = rows.join(figures, ["account_rk", "month_start"], "left")
    total = "decimal(30,2)"
    sums = rows.groupBy("month_start", "ledger_account", "characteristic", "currency_rk").agg(
        F.count("*").alias("accounts"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(total).alias(c) for c in ("opening", "turn_deb", "turn_cre", "closing")])
    grown = F.col("closing") - F.col("opening")
    net = F.col("turn_deb") - F.col("turn_cre")
    difference = F.when(F.col("characteristic") == ACTIVE, grown - net).when(F.col("characteristic") == PASSIVE, grown + net)
    currencies = F.collect_set(F.struct("currency_rk")).over(Window.partitionBy("month_start", "ledger_account"))
    return sums.withColumn("difference", difference.cast(total)).withColumn("single_currency", F.size(currencies) == 1)


def rate_jumps(spark: SparkSession, data_dir: str, share: str = "0.02") -> DataFrame:
    """Days on which a currency's rate in force changes by more than ``share`` from the day before.

    A rate can only change where a validity segment starts, so no days are listed."""
    segs = temporal.winner_segments(Inputs(spark, data_dir).rates, "currency_rk", *temporal.RATE_INTERVAL, ["reduced_cource"])
    before = Window.partitionBy("currency_rk").orderBy("seg_from")
    pairs = segs.select("currency_rk", F.col("seg_from").alias("on_date"), F.lag("reduced_cource").over(before).alias("previous_rate"),
                        F.col("reduced_cource").alias("rate"), F.date_add(F.lag("seg_to").over(before), 1).alias("follows"))
    step = F.col("rate") - F.col("previous_rate")
    jumps = pairs.where((F.col("follows") == F.col("on_date")) & (F.abs(step) > F.lit(share).cast("decimal(6,4)") * F.abs("previous_rate")))
    size = F.abs("previous_rate").cast("double")
    return jumps.select("currency_rk", "on_date", "previous_rate", "rate", F.when(size != 0, step.cast("double") / size).alias("change"))


def account_day_grid_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roll-forward's input: every valid account-day of the year with its turnover."""
    inp = Inputs(spark, data_dir)
    return account_day_grid(inp.accounts, turnover_mart(inp), YEAR_FIRST, YEAR_LAST)


def account_snapshot_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's version valid on the snapshot day."""
    a = Inputs(spark, data_dir).accounts
    s = temporal.snapshot_on(a, "account_rk", SNAPSHOT_DAY)
    return s.select(*ACCOUNT_COLUMNS)


def accounts_valid_during_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, each account valid in it with its latest overlapping version."""
    a = Inputs(spark, data_dir).accounts
    v = temporal.versions_by_month(a, "account_rk", YEAR_FIRST, YEAR_LAST,
                                   "data_actual_date", "data_actual_end_date")
    return v.select("month_start", *ACCOUNT_COLUMNS)


def classify_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.classify_accounts(Inputs(spark, data_dir).accounts)


def posting_legs_with_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return legs_with_currency(inp.postings, inp.accounts)


def convert_postings_to_rub(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return legs_in_rub(inp.postings, inp.accounts, inp.rates)


def large_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings whose debit leg is worth at least ten million roubles on its day."""
    inp = Inputs(spark, data_dir)
    rows = debit_in_rub(inp.postings, inp.accounts, inp.rates)
    return rows.where(F.col("debet_amount_rub") >= F.lit(LARGE_POSTING_RUB).cast(RUB))


def daily_posting_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and account over the whole posting table: credit and debit sums."""
    return posting_sides(Inputs(spark, data_dir).postings)


def daily_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate in force for every currency and day, with the row it came from."""
    inp = Inputs(spark, data_dir)
    currencies = inp.currencies.select("currency_rk").unionByName(inp.rates.select("currency_rk")) \
        .where(F.col("currency_rk").isNotNull()).distinct()
    days = currencies.select("currency_rk", F.explode(F.sequence(lit_date(SEED_DAY), lit_date(YEAR_LAST),
                                                                F.expr("INTERVAL 1 DAY"))).alias("on_date"))
    rated = temporal.versions_by_day(inp.rates.select("currency_rk", "data_actual_date", "data_actual_end_date",
                                                      "reduced_cource"),
                                     "currency_rk", SEED_DAY, YEAR_LAST, "data_actual_date", "data_actual_end_date")
    out = days.join(rated, on=["currency_rk", "on_date"], how="left")
    return out.select("currency_rk", "on_date", F.col("reduced_cource").alias("rate"),
                      F.col("data_actual_date").alias("source_date"))


def ledger_balances_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rouble balances on the snapshot day per ledger account and side."""
    inp = Inputs(spark, data_dir)
    b = year_balances(inp, [SNAPSHOT_DAY])
    snap = temporal.snapshot_on(inp.accounts, "account_rk", SNAPSHOT_DAY)
    return report.ledger_balances(snap, b, SNAPSHOT_DAY)


def ledger_turnover_for_period(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return report.ledger_turnover(inp.accounts, turnover_mart(inp), MONTHS)


def ledger_chapter_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chapter and name of every ledger account in use, per month."""
    inp = Inputs(spark, data_dir)
    used = report.monthly_population(inp.accounts, MONTHS).select("month_start", "ledger_account").distinct()
    chapters = report.monthly_chapters(inp.ledger, MONTHS)
    return used.join(chapters.drop("section_number"), on=["month_start", "ledger_account"], how="left")


def form101_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form 101 for every month of the year, from the daily marts, without storing it."""
    inp = Inputs(spark, data_dir)
    t, b = year_marts(inp, REPORT_DAYS)
    return report.form_101(inp.accounts, inp.ledger, b, t, MONTHS)


def form101_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year's reports summed by chapter, section and first-order ledger account."""
    return report.subtotals(materialize(form101_year(spark, data_dir)), Inputs(spark, data_dir).ledger, MONTHS)


def trial_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly Form 101 rows whose closing differs from opening plus signed turnover."""
    f = form101_year(spark, data_dir).where(F.col("characteristic").isin(ACTIVE, PASSIVE))
    active = F.col("characteristic") == ACTIVE
    expected = F.when(active, F.col("balance_in_total") + F.col("turn_deb_total") - F.col("turn_cre_total")) \
        .otherwise(F.col("balance_in_total") - F.col("turn_deb_total") + F.col("turn_cre_total")).cast(RUB)
    out = f.select("from_date", "ledger_account", "characteristic", expected.alias("expected_out_total"),
                   "balance_out_total")
    return out.withColumn("difference", (F.col("balance_out_total") - F.col("expected_out_total")).cast(RUB)) \
        .where(F.col("difference") != 0)


def account_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For accounts valid all month with one side: closing = opening + signed turnover."""
    inp = Inputs(spark, data_dir)
    t, b = year_marts(inp, REPORT_DAYS)
    # Validity on the disjoint segments: a month qualifies when its segments
    # cover every day from the day before the month to its end, all with
    # one side. No account-day rows are generated.
    segs = temporal.winner_segments(inp.accounts, "account_rk", "data_actual_date", "data_actual_end_date",
                                    ["char_type"])
    lo, hi = lit_date(SEED_DAY), lit_date(YEAR_LAST)
    segs = segs.where((F.col("seg_from") <= hi) & (F.col("seg_to").isNull() | (F.col("seg_to") >= lo))) \
        .select("account_rk", "char_type", F.greatest("seg_from", lo).alias("s"),
                F.least(F.coalesce("seg_to", hi), hi).alias("e"))
    months = segs.withColumn("month_start", F.explode(month_sequence(F.col("s"), F.date_add("e", 1)))) \
        .where(F.col("month_start").between(lit_date(YEAR_FIRST), hi))
    covered = F.datediff(F.least("e", F.last_day("month_start")), F.greatest("s", F.date_sub("month_start", 1))) + 1
    qual = months.where(covered > 0).groupBy("month_start", "account_rk").agg(
        F.sum(covered).alias("n"), F.min("char_type").alias("side"), F.max("char_type").alias("side_max"),
        F.count(F.when(F.col("char_type").isNull(), 1)).alias("null_sides")) \
        .where((F.col("n") == F.dayofmonth(F.last_day("month_start")) + 1) & (F.col("null_sides") == 0)
               & (F.col("side") == F.col("side_max")) & F.col("side").isin(ACTIVE, PASSIVE))
    bal = b.select("account_rk", "on_date", "balance_out")
    opening = bal.select("account_rk", F.date_add("on_date", 1).alias("month_start"),
                         F.col("balance_out").alias("opening"))
    closing = bal.select("account_rk", F.trunc("on_date", "month").alias("month_start"),
                         F.col("balance_out").alias("closing"))
    turn = t.groupBy("account_rk", F.trunc("on_date", "month").alias("month_start")).agg(
        sum_amount("debet_amount").alias("debit"), sum_amount("credit_amount").alias("credit"))
    rows = qual.join(opening, ["month_start", "account_rk"], "inner") \
        .join(closing, ["month_start", "account_rk"], "left") \
        .join(turn, ["month_start", "account_rk"], "left")
    zero = F.lit(0).cast(AMOUNT)
    debit, credit = F.coalesce("debit", zero), F.coalesce("credit", zero)
    opening_c, closing_c = F.coalesce("opening", zero), F.coalesce("closing", zero)
    diff = F.when(F.col("side") == ACTIVE, closing_c - opening_c - (debit - credit)) \
        .otherwise(closing_c - opening_c - (credit - debit))
    return rows.select("month_start", "account_rk", F.col("opening").cast(AMOUNT), debit.alias("debit"),
                       credit.alias("credit"), F.col("closing").cast(AMOUNT), diff.cast(AMOUNT).alias("difference"))


def daily_turnover_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ledger account's daily rouble debit and credit turnover
    for January 2019: the median of the same weekday over the 52
    weeks of 2018, quiet days counting as zero."""
    from ledgerkit.operators.models import weekday_forecast
    daily = daily_ledger_turnover(spark, data_dir).where(F.col("ledger_account").isNotNull())
    return weekday_forecast(daily, "ledger_account", ["debet_amount_rub", "credit_amount_rub"], YEAR_LAST,
                            dt.date(2019, 1, 1), dt.date(2019, 1, 31))


def posting_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every posting for how unusual its amounts are for its accounts and day."""
    from ledgerkit.operators.models import amount_anomaly_scores
    return amount_anomaly_scores(Inputs(spark, data_dir).postings)
