"""Joins of single posting legs split an account that most postings share."""

import datetime as dt

import pytest

from ledgerkit.operators import checks
from ledgerkit.operators.checks import orphan_legs
from ledgerkit.operators.postings import debit_in_rub, legs_in_rub, legs_with_currency
from ledgerkit.schemas import struct_of
from tests.helpers import D, rows_of

# Adaptive execution sees a partition of a few kilobytes as too large, and nothing is broadcast.
SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture(scope="module")
def tables(spark):
    day = lambda k: dt.date(2018, 1, 1) + dt.timedelta(days=k % 300)
    postings = [(day(k), 2 + k % 40, D(k % 97), 1 if k % 3 else 50 + k % 9, D(k % 89)) for k in range(20_000)]
    accounts = [(dt.date(2018, 1 + k % 3, 1), None, k, f"3010281{k:013d}", "П", 34, "643") for k in range(1, 55)]
    rates = [(dt.date(2018, 1, 1), None, 34, D("1.5"))]
    rate_schema = "data_actual_date date, data_actual_end_date date, currency_rk long, reduced_cource decimal(14,8)"
    return (spark.createDataFrame(postings, struct_of("ft_posting_f")).repartition(12),
            spark.createDataFrame(accounts, struct_of("md_account_d")),
            spark.createDataFrame(rates, rate_schema))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [legs_with_currency, legs_in_rub, debit_in_rub, orphan_legs])
def test_hot_account_is_split(spark, tables, job, monkeypatch):
    args = tables if job in (legs_in_rub, debit_in_rub) else tables[:2]
    plain = rows_of(job(*args))
    plans = []

    def shown(df, name):
        df.collect()
        plans.append(plan(df))
        return df

    # What this job stores on its way doesn't show in its last plan.
    monkeypatch.setattr(checks, "measured", shown)
    before = {k: spark.conf.get(k, None) for k in SMALL_PARTITIONS}
    for k, v in SMALL_PARTITIONS.items():
        spark.conf.set(k, v)
    try:
        out = job(*args)
        split = rows_of(out)
        plans.append(plan(out))
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert split == plain
    assert "skew=true" in "".join(plans)
