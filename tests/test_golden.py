"""A three-account ledger worked by hand: both sides, both rouble codes, a
changing rate, a missing rate, a validity gap and a posting inside it."""

import datetime as dt

import pytest

from ledgerkit.functions.dates import year_months
from ledgerkit.operators import report
from ledgerkit.operators.balances import account_periods, daily_balances
from ledgerkit.operators.postings import account_turnover
from tests.helpers import D, d, write_tables

A, P = "А", "П"


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    end = d("2018-01-31")
    tables = {
        "md_account_d": [
            (d("2018-01-01"), end, 1, "30102810000000000001", A, 34, "643"),
            (d("2018-01-01"), end, 2, "30111840000000000002", P, 35, "840"),
            (d("2018-01-01"), d("2018-01-02"), 3, "30111810000000000003", P, 34, "810"),
            (d("2018-01-04"), end, 3, "30111810000000000003", P, 34, "810"),
        ],
        "md_exchange_rate_d": [
            (d("2017-12-31"), d("2018-01-01"), 35, D("57.5"), "840"),
            (d("2018-01-02"), d("2018-01-02"), 35, D("58"), "840"),
        ],
        "ft_posting_f": [
            (d("2018-01-02"), 2, D(2), 1, D(116)),
            (d("2018-01-02"), 1, D(50), 3, D(50)),
            (d("2018-01-03"), 3, D(58), 2, D(1)),
            (d("2018-01-04"), 3, D(20), 1, D(20)),
        ],
        "ft_balance_f": [
            (d("2017-12-31"), 1, 34, D(1000)), (d("2017-12-31"), 2, 35, D(10)), (d("2017-12-31"), 3, 34, D(500)),
        ],
        "md_ledger_account_s": [
            (A, "Balance", 1, "S", "SS", "301", "L1", "30102", "Correspondent", A, d("1990-01-01"), d("2050-12-31")),
            (A, "Balance", 1, "S", "SS", "301", "L1", "30111", "Loro", P, d("1990-01-01"), d("2050-12-31")),
        ],
    }
    write_tables(spark, folder, tables)

    def read(t):
        return spark.read.parquet(f"{folder}/{t}.parquet")

    turnover = account_turnover(read("ft_posting_f"), read("md_account_d"), read("md_exchange_rate_d"),
                                d("2018-01-01"), d("2018-01-31"))
    balances = daily_balances(account_periods(read("md_account_d"), turnover, read("ft_balance_f"), read("md_exchange_rate_d"),
                                d("2017-12-31"), d("2018-01-31")))
    f101 = report.form_101(read("md_account_d"), read("md_ledger_account_s"), balances, turnover,
                           [dt.date(2018, 1, 1)])
    return turnover, balances, f101


def test_turnover(ledger):
    got = {(r.on_date.isoformat(), r.account_rk): (r.credit_amount, r.credit_amount_rub, r.debet_amount,
                                                  r.debet_amount_rub) for r in ledger[0].collect()}
    expected = {
        ("2018-01-02", 1): (50, 50, 116, 116), ("2018-01-02", 2): (2, 116, 0, 0), ("2018-01-02", 3): (0, 0, 50, 50),
        ("2018-01-03", 2): (0, 0, 1, 1), ("2018-01-03", 3): (58, 58, 0, 0),
        ("2018-01-04", 1): (0, 0, 20, 20), ("2018-01-04", 3): (20, 20, 0, 0),
    }
    assert got == {k: tuple(D(x) for x in v) for k, v in expected.items()}


def test_balances(ledger):
    rows = {(r.on_date.isoformat(), r.account_rk): (r.balance_out, r.balance_out_rub) for r in ledger[1].collect()}
    assert len(rows) == 95
    assert rows[("2017-12-31", 2)] == (D(10), D(575))
    assert rows[("2018-01-01", 2)] == (D(10), D(575))
    assert rows[("2018-01-02", 1)] == (D(1066), D(1066))
    assert rows[("2018-01-02", 2)] == (D(12), D(691))
    assert rows[("2018-01-03", 2)] == (D(11), D(690))
    assert rows[("2018-01-31", 2)] == (D(11), D(690))
    assert rows[("2018-01-02", 3)] == (D(450), D(450))
    assert ("2018-01-03", 3) not in rows
    assert rows[("2018-01-04", 3)] == (D(20), D(20))
    assert rows[("2018-01-31", 1)] == (D(1086), D(1086))


def test_form_101(ledger):
    rows = {(r.ledger_account, r.characteristic): r for r in ledger[2].collect()}
    assert set(rows) == {("30102", A), ("30111", P)}
    a = rows[("30102", A)]
    assert (a.from_date, a.to_date, a.chapter) == (d("2018-01-01"), d("2018-01-31"), A)
    assert (a.balance_in_rub, a.balance_in_val, a.balance_in_total) == (D(1000), 0, D(1000))
    assert (a.turn_deb_rub, a.turn_cre_rub, a.balance_out_total) == (D(136), D(50), D(1086))
    p = rows[("30111", P)]
    assert (p.balance_in_rub, p.balance_in_val, p.balance_in_total) == (D(500), D(575), D(1075))
    assert (p.turn_deb_rub, p.turn_deb_val, p.turn_deb_total) == (D(50), D(1), D(51))
    assert (p.turn_cre_rub, p.turn_cre_val, p.turn_cre_total) == (D(78), D(116), D(194))
    assert (p.balance_out_rub, p.balance_out_val, p.balance_out_total) == (D(20), D(690), D(710))


def test_month_list_is_whole_year():
    assert len(year_months(2018)) == 12
