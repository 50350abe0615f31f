"""What is small or already in place is not a reason to shuffle the postings once more."""

import re

import pytest

from ledgerkit.plans import analytics
from ledgerkit.plans.common import Inputs, turnover_mart


@pytest.fixture()
def by_size(spark):
    """Spark's own broadcasts are off, as for tables too large for them."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def dealt_by(df):
    """The columns by which the plan's exchanges deal out rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {tuple(re.findall(r"(\w+)#\d+", keys)) for keys in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)}


def test_rates_reach_the_facts_without_a_shuffle_by_currency(spark, small_dir, by_size):
    dealt = dealt_by(turnover_mart(Inputs(spark, small_dir)))
    assert ("account_rk",) in dealt
    assert ("currency_rk",) not in dealt


def test_single_days_of_the_grid_are_not_shuffled(spark, small_dir, by_size):
    plan = analytics.account_day_grid_year(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Exchange")


def test_postings_are_not_shuffled_by_day_for_their_scores(spark, small_dir, by_size):
    assert ("oper_date",) not in dealt_by(analytics.posting_anomaly_scores(spark, small_dir))
