"""Queries without a fixed output: held-out accuracy of the forecast, a
planted outlier for the anomaly scores, and exact checks of the sketches."""

import collections
import datetime as dt

from pyspark.sql import functions as F

from ledgerkit.operators.models import amount_anomaly_scores, weekday_forecast
from ledgerkit.plans import analytics
from tests.helpers import D, d, write_tables


def test_forecast_beats_zero_on_held_out_month(spark, test_data_root):
    """Train through November, forecast December: per ledger, the forecast
    month total is closer to the actual total than a zero forecast is."""
    data_dir = f"{test_data_root}/sf0.01"
    daily = analytics.daily_ledger_turnover(spark, data_dir).where(F.col("ledger_account").isNotNull())
    fc = weekday_forecast(daily, "ledger_account", ["debet_amount_rub"], dt.date(2018, 11, 30),
                          dt.date(2018, 12, 1), dt.date(2018, 12, 31))
    actual = collections.Counter()
    for r in daily.where(F.col("on_date") >= F.lit(dt.date(2018, 12, 1))).collect():
        actual[r.ledger_account] += float(r.debet_amount_rub)
    predicted = collections.Counter()
    for r in fc.collect():
        predicted[r.ledger_account] += float(r.debet_amount_rub_forecast)
    ledgers = set(predicted)
    err_model = sum(abs(predicted[k] - actual[k]) for k in ledgers)
    err_zero = sum(abs(actual[k]) for k in ledgers)
    assert ledgers and err_model < err_zero


def test_planted_outlier_scores_highest(spark, tmp_path):
    # Made-up postings: account 1 pays account 2 about 100 a day, once a billion.
    rows = [(d("2018-01-01") + dt.timedelta(days=i), 2, D(100 + i % 7), 1, D(100 + i % 7)) for i in range(60)]
    rows.append((d("2018-03-05"), 2, D(1_000_000_000), 1, D(1_000_000_000)))
    rows.append((d("2018-03-06"), 2, D(-5), 1, D(-5)))
    folder = write_tables(spark, str(tmp_path), {"ft_posting_f": rows})
    scored = amount_anomaly_scores(spark.read.parquet(f"{folder}/ft_posting_f.parquet"))
    ranked = scored.orderBy(F.col("score").desc()).collect()
    assert ranked[0].debet_amount == D(1_000_000_000)
    assert scored.count() == len(rows)
    assert all(r.score >= 0 for r in ranked)
