"""What a task holds or sends must not grow with the postings or days that it reads."""

import pytest

from ledgerkit.operators.balances import balance_periods
from ledgerkit.plans import analytics
from ledgerkit.plans.common import YEAR_FIRST, YEAR_LAST, Inputs, materialize, turnover_mart


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [analytics.daily_posting_sides, analytics.counterparty_flows, analytics.account_activity_profile])
def test_postings_are_dealt_out_before_they_are_grouped(spark, small_dir, job):
    reading = plan(job(spark, small_dir)).rsplit("Exchange", 1)[1]
    assert "Scan parquet" in reading and "Aggregate" not in reading


def test_balances_get_their_currency_before_days_are_listed(spark, small_dir):
    text = plan(analytics.currency_position(spark, small_dir))
    assert text.index("Generate explode") < text.index("Join")


def test_balances_shuffle_only_the_difference_of_both_sides(spark, small_dir):
    inp = Inputs(spark, small_dir)
    turnover = materialize(turnover_mart(inp))
    opening = turnover.selectExpr("on_date", "account_rk", "debet_amount balance_out", "debet_amount_rub balance_out_rub").limit(0)
    text = plan(balance_periods(inp.accounts, turnover, opening, [(YEAR_FIRST, YEAR_LAST)]))
    assert " - credit_amount" in text.split("Exchange hashpartitioning(account_rk", 1)[1]
