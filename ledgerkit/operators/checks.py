"""Data-quality checks of the detail tables: orphans, conflicts, gaps, overlaps.

Each check returns the offending rows only; an empty result means the
table passes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.text import code_points, pad_code, strip_ws
from ledgerkit.operators.postings import attach_account_version, posting_legs
from ledgerkit.operators.report import ledger_of
from ledgerkit.operators.temporal import latest_by, overlaps, pairwise_overlaps
from ledgerkit.schemas import ACTIVE, PASSIVE
from ledgerkit.sources.tables import measured

POSTING_COLUMNS = ("oper_date", "credit_account_rk", "credit_amount", "debet_account_rk", "debet_amount")


def orphan_legs(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Posting legs whose account is NULL, unknown, or has no version valid on the day."""
    columns = ["oper_date", "account_rk", "side", "amount"]
    nameless = posting_legs(postings, keep_null_accounts=True).where(F.col("account_rk").isNull())
    legs = attach_account_version(posting_legs(postings), accounts, "oper_date", ["data_actual_date"], prefix="_v_")
    # Only the few legs without a version are looked up again.
    loose = measured(legs.where(F.col("_v_data_actual_date").isNull()).select(*columns), "loose_legs")
    known = accounts.select("account_rk").distinct().withColumn("_known", F.lit(True))
    reason = F.when(F.col("_known").isNull(), "unknown_account").otherwise("not_valid_on_day")
    return nameless.select(*columns, F.lit("null_account").alias("reason")).unionByName(
        loose.join(known, "account_rk", "left").select(*columns, reason.alias("reason")))


def posting_quality(postings: DataFrame) -> DataFrame:
    """Monthly counts of repeated rows, missing accounts or amounts,
    non-positive amounts and self-postings.

    Rows are first counted per group of identical rows (a partial
    aggregate), then per month, so repeats are exact without a second pass.
    """
    return quality_from_groups(postings.groupBy(*POSTING_COLUMNS).agg(F.count(F.lit(1)).alias("n")))


def quality_from_groups(groups: DataFrame) -> DataFrame:
    """Monthly quality counts from groups of identical posting rows (column n: copies)."""
    n = F.col("n")

    def rows_where(cond):
        return F.sum(F.when(cond, n).otherwise(0)).cast("long")

    null_acc = F.col("credit_account_rk").isNull() | F.col("debet_account_rk").isNull()
    null_amt = F.col("credit_amount").isNull() | F.col("debet_amount").isNull()
    non_pos = (F.col("credit_amount") <= 0) | (F.col("debet_amount") <= 0)
    self_post = F.col("credit_account_rk") == F.col("debet_account_rk")
    return groups.groupBy(F.trunc("oper_date", "month").alias("month_start")).agg(
        F.sum(n).cast("long").alias("rows"), F.sum(n - 1).cast("long").alias("repeated_rows"),
        rows_where(null_acc).alias("null_account_rows"), rows_where(null_amt).alias("null_amount_rows"),
        rows_where(F.coalesce(non_pos, F.lit(False))).alias("non_positive_rows"),
        rows_where(F.coalesce(self_post, F.lit(False))).alias("self_rows"))


def repeated_postings(postings: DataFrame) -> DataFrame:
    """Groups of identical posting rows with at least two copies."""
    return postings.groupBy(*POSTING_COLUMNS).agg(F.count(F.lit(1)).alias("copies")) \
        .where(F.col("copies") > 1)


def orphan_balances(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Stored balances whose account is unknown or not valid on the next day."""
    b = balances.dropDuplicates().withColumn("_next", F.date_add("on_date", 1))
    known = accounts.select("account_rk").distinct().withColumn("_known", F.lit(True))
    b = b.join(known, on="account_rk", how="left")
    b = attach_account_version(b, accounts, "_next", ["data_actual_date"], prefix="_v_")
    reason = F.when(F.col("_known").isNull(), "unknown_account") \
        .when(F.col("_v_data_actual_date").isNull(), "not_valid_next_day")
    return b.select("on_date", "account_rk", "balance_out", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def balance_currency_mismatch(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Stored balances whose currency differs from that of the next day's version."""
    b = balances.dropDuplicates().withColumn("_next", F.date_add("on_date", 1))
    b = attach_account_version(b, accounts, "_next", ["data_actual_date", "currency_rk"], prefix="_v_")
    b = b.where(F.col("_v_data_actual_date").isNotNull()
                & ~F.col("currency_rk").eqNullSafe(F.col("_v_currency_rk")))
    return b.select("on_date", "account_rk", F.col("currency_rk").alias("balance_currency_rk"),
                    F.col("_v_currency_rk").alias("account_currency_rk"))


def version_overlaps(accounts: DataFrame) -> DataFrame:
    return pairwise_overlaps(accounts, "account_rk", "data_actual_date", "data_actual_end_date")


def rate_overlaps(rates: DataFrame) -> DataFrame:
    pairs = pairwise_overlaps(rates, "currency_rk", "data_actual_date", "data_actual_end_date",
                              extra=("reduced_cource",))
    return pairs.select("currency_rk", "first_start", "second_start", "overlap_from", "overlap_to",
                        (F.col("first_reduced_cource") != F.col("second_reduced_cource")).alias("rates_differ"))


def key_violations(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Keys with a NULL part ('null_key') or holding two or more distinct rows ('conflict')."""
    key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    per_key = df.dropDuplicates().groupBy(*keys).agg(F.count(F.lit(1)).alias("variants"))
    problem = F.when(has_null, "null_key").when(F.col("variants") >= 2, "conflict")
    return per_key.select(F.lit(table).alias("table_name"), key_text.alias("key_text"),
                          problem.alias("problem"), "variants").where(F.col("problem").isNotNull())


def currency_code_conflicts(accounts: DataFrame) -> DataFrame:
    """Currency ids whose versions carry more than one (stripped, padded) code."""
    v = accounts.dropDuplicates().select("account_rk", "data_actual_date", "currency_rk",
                                         pad_code(strip_ws("currency_code")).alias("currency_code")) \
        .where(F.col("currency_code").isNotNull())
    per_code = v.groupBy("currency_rk", "currency_code") \
        .agg(F.count_distinct("account_rk", "data_actual_date").alias("versions"))
    multi = per_code.groupBy("currency_rk").agg(F.count(F.lit(1)).alias("codes")).where(F.col("codes") >= 2)
    return per_code.join(multi.select("currency_rk"), on="currency_rk", how="left_semi")


def account_number_problems(accounts: DataFrame) -> DataFrame:
    """Account numbers that are padded, not 20 characters, not all digits, or
    whose embedded currency code (characters 6 to 8) differs from the
    version's code ('810' is accepted for '643')."""
    v = accounts.dropDuplicates(["account_rk", "data_actual_date"])
    n = strip_ws("account_number")
    code = pad_code(strip_ws("currency_code"))
    embedded = F.substring(n, 6, 3)
    mismatch = F.col("currency_code").isNotNull() & (F.length(n) >= 8) & (embedded != code) \
        & ~((embedded == "810") & (code == "643"))
    checks = F.array(
        F.when(F.col("account_number") != n, F.lit("padded")),
        F.when(F.length(n) != 20, F.lit("length")),
        F.when(n.rlike("[^0-9]"), F.lit("not_digits")),
        F.when(mismatch, F.lit("currency_mismatch")))
    return v.select("account_rk", "data_actual_date", F.explode(checks).alias("problem")) \
        .where(F.col("problem").isNotNull())


def versions_overlapping(accounts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    return accounts.dropDuplicates().where(overlaps(first, last, "data_actual_date", "data_actual_end_date"))


def unknown_ledgers(accounts: DataFrame, ledger: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Ledger accounts used in [first, last] that no directory row of the period knows."""
    used = versions_overlapping(accounts, first, last) \
        .select("account_rk", ledger_of("account_number").alias("ledger_account"))
    known = ledger.where(overlaps(first, last, "start_date", "end_date")).select("ledger_account").distinct()
    return used.join(known, on="ledger_account", how="left_anti") \
        .groupBy("ledger_account").agg(F.count_distinct("account_rk").alias("accounts"))


def side_mismatches(accounts: DataFrame, ledger: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Versions whose side differs from their ledger account's characteristic."""
    v = versions_overlapping(accounts, first, last) \
        .select("account_rk", "data_actual_date", ledger_of("account_number").alias("ledger_account"), "char_type")
    d = latest_by(ledger.dropDuplicates().where(overlaps(first, last, "start_date", "end_date"))
                  .select("ledger_account", "start_date", "characteristic"), ["ledger_account"], "start_date")
    rows = v.join(d.select("ledger_account", "characteristic"), on="ledger_account", how="inner")
    return rows.where(~F.col("char_type").eqNullSafe(F.col("characteristic"))) \
        .select("account_rk", "data_actual_date", "ledger_account", "char_type", "characteristic")


def invalid_sides(accounts: DataFrame) -> DataFrame:
    """Versions whose side is not exactly Cyrillic А or П, with its code points."""
    v = accounts.dropDuplicates(["account_rk", "data_actual_date"])
    bad = v.where(F.col("char_type").isNull() | ~F.col("char_type").isin(ACTIVE, PASSIVE))
    return bad.select("account_rk", "data_actual_date", "char_type", code_points("char_type").alias("code_points"))


def openings_closings(accounts: DataFrame, months: Sequence[dt.date], far_end: dt.date) -> DataFrame:
    """Accounts opened and closed per month, from their validity intervals."""
    v = accounts.dropDuplicates()
    per = v.groupBy("account_rk").agg(
        F.min("data_actual_date").alias("opened"),
        F.max("data_actual_end_date").alias("last_end"),
        F.max(F.col("data_actual_end_date").isNull().cast("int")).alias("any_open"))
    closed = F.when((F.col("any_open") == 0) & (F.col("last_end") < F.lit(far_end)), F.col("last_end"))
    events = per.select(F.inline(F.array(
        F.struct(F.trunc("opened", "month").alias("month_start"), F.lit(1).alias("o"), F.lit(0).alias("c")),
        F.struct(F.trunc(closed, "month").alias("month_start"), F.lit(0).alias("o"), F.lit(1).alias("c")))))
    counts = events.where(F.col("month_start").isin(*months)).groupBy("month_start") \
        .agg(F.sum("o").cast("long").alias("opened_accounts"), F.sum("c").cast("long").alias("closed_accounts"))
    spine = accounts.sparkSession.createDataFrame([(m,) for m in months], "month_start date")
    return spine.join(counts, on="month_start", how="left").select(
        "month_start", F.coalesce("opened_accounts", F.lit(0).cast("long")).alias("opened_accounts"),
        F.coalesce("closed_accounts", F.lit(0).cast("long")).alias("closed_accounts"))
