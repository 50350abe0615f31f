"""Forecasting and anomaly scoring built from Spark aggregates.

Both models are plain aggregations and joins, so they scale like the
marts: statistics per ledger account or per account, then a join back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.dates import lit_date
from ledgerkit.schemas import RUB
from ledgerkit.sources.tables import measured


def weekday_forecast(daily: DataFrame, key: str, measures: list[str], train_last: dt.date,
                     horizon_first: dt.date, horizon_last: dt.date, weeks: int = 52) -> DataFrame:
    """Seasonal median forecast: for each key and day of the horizon, the
    median of each measure on the same weekday over the last ``weeks`` weeks
    of training data, quiet days counting as zero.

    Daily turnover is sparse and heavy-tailed (rare very large payments), so
    the median, which minimises absolute error, is used rather than the
    mean. ``daily`` holds (key, on_date, measures...) with one row per key
    and day with activity; the training series is made dense per key by
    exploding the training days (weeks x 7 rows per key).
    """
    train_first = train_last - dt.timedelta(days=7 * weeks - 1)
    keys = daily.select(key).distinct()
    train_days = keys.select(key, F.explode(F.sequence(lit_date(train_first), lit_date(train_last),
                                                       F.expr("INTERVAL 1 DAY"))).alias("on_date"))
    window = daily.where((F.col("on_date") >= lit_date(train_first)) & (F.col("on_date") <= lit_date(train_last)))
    dense = train_days.join(window.select(key, "on_date", *measures), [key, "on_date"], "left")
    per_weekday = dense.groupBy(key, F.dayofweek("on_date").alias("dow")).agg(
        *[F.median(F.coalesce(F.col(m).cast("double"), F.lit(0.0))).cast(RUB).alias(m) for m in measures])
    horizon = keys.select(key, F.explode(F.sequence(lit_date(horizon_first), lit_date(horizon_last),
                                                    F.expr("INTERVAL 1 DAY"))).alias("on_date"))
    out = horizon.withColumn("dow", F.dayofweek("on_date")).join(per_weekday, [key, "dow"], "left")
    zero = F.lit(0).cast(RUB)
    return out.select(key, "on_date", *[F.coalesce(F.col(m), zero).alias(f"{m}_forecast") for m in measures])


def amount_anomaly_scores(postings: DataFrame) -> DataFrame:
    """Score every posting row by how far its amounts sit from its accounts' usual sizes.

    Per account and side, the median and interquartile range of
    log10(1 + |amount|) are estimated with percentile sketches. A leg's
    robust z-score is |x - median| / max(IQR / 1.349, 0.1). The day's score
    measures the debit amount in the same way against all postings of its day. A
    posting's score is the larger of its two legs' scores, plus a tenth of the
    day's, plus 1 for a non-positive amount, plus 1 for a self-posting. A NULL
    account, amount or day scores 0.
    """
    def log_size(c):
        return F.log10(F.abs(F.col(c).cast("double")) + F.lit(1.0))

    legs = postings.select(F.inline(F.array(
        F.struct(F.col("debet_account_rk").alias("account_rk"), F.lit("debit").alias("side"),
                 log_size("debet_amount").alias("x")),
        F.struct(F.col("credit_account_rk").alias("account_rk"), F.lit("credit").alias("side"),
                 log_size("credit_amount").alias("x")))))
    stats = legs.where(F.col("account_rk").isNotNull() & F.col("x").isNotNull()) \
        .groupBy("account_rk", "side").agg(F.percentile_approx("x", [0.25, 0.5, 0.75], 1000).alias("q"))
    scale = F.greatest((F.col("q")[2] - F.col("q")[0]) / F.lit(1.349), F.lit(0.1))
    stats = measured(stats.select("account_rk", "side", F.col("q")[1].alias("med"), scale.alias("scale")), "usual_amounts")
    by_day = postings.where(F.col("oper_date").isNotNull() & F.col("debet_amount").isNotNull()).groupBy("oper_date") \
        .agg(F.percentile_approx(log_size("debet_amount"), [0.25, 0.5, 0.75], 1000).alias("q"))
    # One row for each day, so they go to every task and postings are not shuffled for them.
    by_day = measured(by_day.select("oper_date", F.col("q")[1].alias("day_med"), scale.alias("day_scale")), "usual_days")
    deb = stats.where(F.col("side") == "debit").select(F.col("account_rk").alias("debet_account_rk"),
                                                      F.col("med").alias("d_med"), F.col("scale").alias("d_scale"))
    cre = stats.where(F.col("side") == "credit").select(F.col("account_rk").alias("credit_account_rk"),
                                                       F.col("med").alias("c_med"), F.col("scale").alias("c_scale"))
    rows = postings.join(deb, "debet_account_rk", "left").join(cre, "credit_account_rk", "left") \
        .join(F.broadcast(by_day), "oper_date", "left")
    zd = F.coalesce(F.abs(log_size("debet_amount") - F.col("d_med")) / F.col("d_scale"), F.lit(0.0))
    zc = F.coalesce(F.abs(log_size("credit_amount") - F.col("c_med")) / F.col("c_scale"), F.lit(0.0))
    zday = F.coalesce(F.abs(log_size("debet_amount") - F.col("day_med")) / F.col("day_scale"), F.lit(0.0))
    non_pos = F.coalesce((F.col("debet_amount") <= 0) | (F.col("credit_amount") <= 0), F.lit(False))
    self_post = F.coalesce(F.col("debet_account_rk") == F.col("credit_account_rk"), F.lit(False))
    score = F.greatest(zd, zc) + zday / 10 + non_pos.cast("double") + self_post.cast("double")
    return rows.select("oper_date", "credit_account_rk", "credit_amount", "debet_account_rk", "debet_amount",
                       zd.alias("debit_score"), zc.alias("credit_score"), zday.alias("day_score"), score.alias("score"))
