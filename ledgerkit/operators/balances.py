"""Balance operators: the seed day, the account-day grid and the roll-forward.

The balance of an account on day d is the previous day's balance (0 when the
account has no row that day) plus the day's debit minus credit for an active
account, or minus debit plus credit for a passive one. The side is that of
the account's version on d, so a side change between versions is honoured.

Instead of a loop over days, the recurrence is evaluated in closed form:
the grid of valid account-days is split into islands of consecutive days,
and each balance is the island's opening plus a running sum of signed
turnover over the island (a window partitioned by account, so every task
holds whole accounts and at most one row per account and day).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.dates import day_sequence, lit_date
from ledgerkit.functions.money import to_rub
from ledgerkit.operators.postings import attach_rate
from ledgerkit.operators.temporal import winner_segments
from ledgerkit.sources.tables import measured
from ledgerkit.schemas import ACTIVE, AMOUNT, PASSIVE, RUB, TURNOVER_COLUMNS


def seed_balances(balances: DataFrame, rates: DataFrame, seed_day: dt.date) -> DataFrame:
    """Balance-mart rows for the seed day: the stored balances of that day,
    one per distinct row, with their rouble value at the balance row's own
    currency rate (1 if none). Kept whether or not the account has a version."""
    rows = balances.where(F.col("on_date") == lit_date(seed_day)).dropDuplicates()
    with_rate = attach_rate(rows, rates, "on_date")
    return with_rate.select("on_date", "account_rk", "balance_out",
                            to_rub(F.col("balance_out"), F.col("rate")).alias("balance_out_rub"))


def account_day_grid(accounts: DataFrame, turnover: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per account and day of [first, last] with a valid version: the
    version's side and the day's turnover, 0 on quiet days. ``turnover`` has one row per account and day.

    A version's start and each turnover day begin a run of days up to the next of them. Runs
    are found by account and listed last, so single days are never shuffled."""
    lo, hi = lit_date(first), lit_date(last)
    segs = winner_segments(accounts, "account_rk", "data_actual_date", "data_actual_end_date", ["char_type"]) \
        .where((F.col("seg_from") <= hi) & (F.col("seg_to").isNull() | (F.col("seg_to") >= lo)))
    starts = segs.select("account_rk", F.greatest("seg_from", lo).alias("start"),
                         F.struct("seg_from", F.least(F.coalesce("seg_to", hi), hi).alias("end"), "char_type").alias("version"))
    amounts = ("credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub")
    booked = turnover.where(F.col("on_date").between(lo, hi)).select("account_rk", F.col("on_date").alias("start"), F.lit(True).alias("booked"), *amounts)
    # On a day with both, the turnover comes last and goes on.
    in_order = Window.partitionBy("account_rk").orderBy("start", F.col("booked").isNotNull())
    runs = booked.unionByName(starts, allowMissingColumns=True).select(
        "account_rk", "start", *amounts, F.max("version").over(in_order).alias("version"), F.lead("start").over(in_order).alias("next"))
    runs = runs.withColumn("end", F.least("version.end", F.date_sub("next", 1))) \
        .where(F.col("version").isNotNull() & (F.col("start") <= F.col("end")))
    days = runs.withColumn("on_date", F.explode(day_sequence(F.col("start"), F.col("end"))))
    return days.select("on_date", "account_rk", "version.char_type", *[
        F.coalesce(F.when(F.col("on_date") == F.col("start"), F.col(c)), F.lit(0)).cast(RUB if c.endswith("_rub") else AMOUNT).alias(c)
        for c in amounts])


def _in_spans(day: Column, spans: Sequence[tuple[dt.date, dt.date]]) -> Column:
    return reduce(or_, [day.between(lit_date(a), lit_date(b)) for a, b in spans])


def _islands(segs: DataFrame, spans: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Runs of consecutive days within ``spans`` on which an account has a version with a
    signable side: account_rk, on_date (the first day) and island_end."""
    pairs = F.array(*[F.struct(lit_date(a).alias("lo"), lit_date(b).alias("hi")) for a, b in spans])
    segs = segs.where(F.col("char_type").isin(ACTIVE, PASSIVE)).select("*", F.inline(pairs)) \
        .where((F.col("seg_from") <= F.col("hi")) & (F.col("seg_to").isNull() | (F.col("seg_to") >= F.col("lo")))) \
        .select("account_rk", F.greatest("seg_from", "lo").alias("s"), F.least(F.coalesce("seg_to", "hi"), "hi").alias("e"))
    by_start = Window.partitionBy("account_rk").orderBy("s")
    new_run = F.coalesce(F.date_add(F.lag("e").over(by_start), 1) != F.col("s"), F.lit(True))
    runs = segs.withColumn("run", F.sum(new_run.cast("int")).over(by_start))
    return runs.groupBy("account_rk", "run").agg(F.min("s").alias("on_date"), F.max("e").alias("island_end")).drop("run")


def balances_with_turnover(accounts: DataFrame, turnover: DataFrame, opening: DataFrame,
                           spans: Sequence[tuple[dt.date, dt.date]], rates: DataFrame | None = None) -> DataFrame:
    """The rows of ``turnover`` and the closing balances they lead to, in one table.

    A row with ``booked`` is a turnover row; one with ``valid_to`` says that the account's
    balance is balance_out and balance_out_rub from on_date to valid_to. Most rows are both.
    With ``rates``, ``turnover`` has sums in account currency alone (``posting_sides``), and
    their rouble values are worked out as in the turnover mart.

    ``spans`` are (first, last) pairs with a day or more between them. Each continues the
    rows of ``opening`` (on_date, account_rk, balance_out, balance_out_rub) for the day
    before it. A balance only changes on days with turnover:

    1. Change points are the first day of each island of valid days, the opening (for an
       island at the start of a span) and each turnover row, signed by its side. Turnover
       on days without a signable version changes nothing.
    2. A running sum per island over the change points gives the balance from
       each of them up to the next one or the island's end.

    An island that starts later restarts from zero, as after a validity gap. Turnover
    is never revalued. The account's version of a day is the last one to start before it
    among the account's rows: all steps go by account, and the rows are shuffled once.
    """
    zero_a, zero_r = F.lit(0).cast(AMOUNT), F.lit(0).cast(RUB)
    segs = measured(winner_segments(accounts, "account_rk", "data_actual_date", "data_actual_end_date", ["currency_rk", "char_type"]), "versions")
    versions = segs.select("account_rk", F.col("seg_from").alias("on_date"), F.struct("seg_from", "seg_to", "currency_rk", "char_type").alias("version"))
    starts = _islands(segs, spans).withColumn("island", F.col("on_date"))
    opens = opening.select("account_rk", F.date_add("on_date", 1).alias("on_date"),
                           F.coalesce("balance_out", zero_a).alias("opened"), F.coalesce("balance_out_rub", zero_r).alias("opened_rub")) \
        .where(F.col("on_date").isin([a for a, _ in spans]))
    points = turnover.withColumn("booked", F.lit(True))
    for others in (versions, starts, opens):
        points = points.unionByName(others, allowMissingColumns=True)
    by_day = Window.partitionBy("account_rk").orderBy("on_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    points = points.select(*[c for c in points.columns if c not in ("version", "island", "island_end")],
                           *[F.max(c).over(by_day).alias(c) for c in ("version", "island", "island_end")]) \
        .where("booked or opened is not null or island = on_date")
    valid = F.col("version.seg_to").isNull() | (F.col("version.seg_to") >= F.col("on_date"))
    points = points.select("*", *[F.when(valid, F.col(f"version.{c}")).alias(c) for c in ("currency_rk", "char_type")]).drop("version")
    if rates is not None:
        points = attach_rate(points, rates, "on_date")
        points = points.select("*", *[to_rub(F.col(c), F.col("rate")).alias(f"{c}_rub") for c in ("credit_amount", "debet_amount")])
    counts = F.coalesce((F.col("on_date") <= F.col("island_end"))
                        & (F.col("booked").isNull() | F.col("char_type").isin(ACTIVE, PASSIVE) & _in_spans(F.col("on_date"), spans)), F.lit(False))
    # Turnover that changes no balance is kept apart from its account's islands.
    points = points.withColumn("island", F.when(counts, F.col("island"))).where("booked or island is not null")

    def signed(debit: str, credit: str, opened: str) -> Column:
        grown = F.when(F.col("char_type") == PASSIVE, F.col(credit) - F.col(debit)).otherwise(F.col(debit) - F.col(credit))
        return F.when(F.col("booked"), grown).otherwise(F.col(opened))

    in_island = Window.partitionBy("account_rk", "island").orderBy("on_date")
    so_far = in_island.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    points = points.select(
        *TURNOVER_COLUMNS, F.coalesce("booked", F.lit(False)).alias("booked"), "island",
        F.coalesce(F.date_sub(F.lead("on_date").over(in_island), 1), "island_end").alias("valid_to"),
        F.coalesce(F.sum(signed("debet_amount", "credit_amount", "opened")).over(so_far), zero_a).cast(AMOUNT).alias("balance_out"),
        F.coalesce(F.sum(signed("debet_amount_rub", "credit_amount_rub", "opened_rub")).over(so_far), zero_r).cast(RUB).alias("balance_out_rub"))
    # Of several points on one day, the last one goes on.
    goes_on = F.col("island").isNotNull() & (F.col("valid_to") >= F.col("on_date"))
    return points.select(*TURNOVER_COLUMNS, "booked", *[F.when(goes_on, F.col(c)).alias(c) for c in ("valid_to", "balance_out", "balance_out_rub")]) \
        .where("booked or valid_to is not null")


def periods_of(rows: DataFrame) -> DataFrame:
    """The balance periods among ``balances_with_turnover`` rows."""
    return rows.where("valid_to is not null").select("account_rk", F.col("on_date").alias("valid_from"), "valid_to", "balance_out", "balance_out_rub")


def balance_periods(accounts: DataFrame, turnover: DataFrame, opening: DataFrame,
                    spans: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Closing balances as periods without turnover: account_rk, valid_from, valid_to,
    balance_out and balance_out_rub, for the days of ``spans`` (see ``balances_with_turnover``)."""
    # Balances need no more than the difference of both sides, so only that is shuffled.
    net = turnover.where(_in_spans(F.col("on_date"), spans)).select(
        "on_date", "account_rk", *[(F.col(f"debet_{c}") - F.col(f"credit_{c}")).alias(f"debet_{c}") for c in ("amount", "amount_rub")],
        *[F.lit(0).alias(f"credit_{c}") for c in ("amount", "amount_rub")])
    return periods_of(balances_with_turnover(accounts, net, opening, spans))


def seed_periods(seed: DataFrame) -> DataFrame:
    """Balance rows of single days as periods of one day."""
    return seed.select("account_rk", F.col("on_date").alias("valid_from"), F.col("on_date").alias("valid_to"),
                       "balance_out", "balance_out_rub")


def daily_balances(periods: DataFrame, days: Sequence[dt.date] | None = None) -> DataFrame:
    """One row per account and day of its periods; with ``days``, for those days alone,
    so that reading some month ends makes no rows for the days between."""
    if days is None:
        dates = day_sequence(F.col("valid_from"), F.col("valid_to"))
    else:
        dates = F.filter(F.array(*[lit_date(d) for d in days]), lambda d: d.between(F.col("valid_from"), F.col("valid_to")))
    return periods.select(F.explode(dates).alias("on_date"), "account_rk", "balance_out", "balance_out_rub")


def roll_forward_by_account(accounts: DataFrame, turnover: DataFrame, opening: DataFrame,
                            first: dt.date, last: dt.date) -> DataFrame:
    """Closing balances of every valid account-day of [first, last], continuing
    the opening rows of first - 1. The dense account-day grid is only made by the
    last step, already in its partition."""
    return daily_balances(balance_periods(accounts, turnover, opening, [(first, last)]))


def account_periods(accounts: DataFrame, turnover: DataFrame, balances: DataFrame, rates: DataFrame,
                    seed_day: dt.date, last: dt.date) -> DataFrame:
    """The balance mart from the seed day through ``last`` as periods: the seed day's rows
    and the periods after it."""
    # The seed rows are both output rows and the opening of the roll-forward:
    # store them so they are computed once.
    seed = measured(seed_balances(balances, rates, seed_day), "seed_balances")
    later = balance_periods(accounts, turnover, seed, [(seed_day + dt.timedelta(days=1), last)])
    return seed_periods(seed).unionByName(later)
