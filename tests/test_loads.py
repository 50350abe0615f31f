"""Loading extracts: upsert and full-refresh rules, rejected files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerkit.plans import loads
from ledgerkit.plans.loads import table_after_loads
from ledgerkit.session import new_run_dir
from ledgerkit.sources import extracts as ex
from ledgerkit.sources.audit import RunLog
from ledgerkit.sources.store import Warehouse
from ledgerkit.schemas import struct_of
from tests.helpers import d
from tests.test_cleaning import lines_df

T1 = dt.datetime(2026, 4, 1, 9, 0, 0)
T2 = dt.datetime(2026, 4, 2, 9, 0, 0)
T3 = dt.datetime(2026, 4, 3, 9, 0, 0)
HEAD = b"DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;ACCOUNT_RK;ACCOUNT_NUMBER;CHAR_TYPE;CURRENCY_RK;CURRENCY_CODE"
P = "П".encode()


def test_upserts_apply_in_received_order(spark):
    files = [
        ("inbox/md_account_d_1.csv", T1, [HEAD, b"01.01.2018;31.12.2050;1;30102810000000000001;" + P + b";34;643",
                                          b"01.01.2018;31.12.2050;2;30102810000000000002;" + P + b";34;643"]),
        # The later file changes account 1, adds account 3 and omits the currency code column.
        ("inbox/md_account_d_2.csv", T2, [b"DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;ACCOUNT_RK;ACCOUNT_NUMBER;"
                                          b"CHAR_TYPE;CURRENCY_RK",
                                          b"2018-01-01;NULL;1;30102810000000000001;" + P + b";35",
                                          b"2018-01-01;;3;30102810000000000003;" + P + b";34"]),
        # A file with one key holding two different rows is rejected whole.
        ("inbox/md_account_d_3.csv", T3, [HEAD, b"01.01.2018;;2;X;" + P + b";1;1",
                                          b"01.01.2018;;2;Y;" + P + b";1;1"]),
    ]
    lines = lines_df(spark, files)
    status = {r.file_name: (r.status, r.row_count) for r in ex.file_status(lines).collect()}
    assert status == {"inbox/md_account_d_1.csv": ("Success", 2), "inbox/md_account_d_2.csv": ("Success", 2),
                      "inbox/md_account_d_3.csv": ("Error", None)}
    rows = {r.account_rk: r for r in table_after_loads(lines, "md_account_d").collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1].currency_rk == 35 and rows[1].data_actual_end_date is None and rows[1].currency_code == "643"
    assert rows[2].account_number == "30102810000000000002" and rows[2].data_actual_end_date == d("2050-12-31")
    assert rows[3].currency_code is None


def test_postings_full_refresh_keeps_last_good_file(spark):
    head = b"OPER_DATE;CREDIT_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_ACCOUNT_RK;DEBET_AMOUNT"
    files = [
        ("inbox/ft_posting_f_1.csv", T1, [head, b"01.01.2018;1;10.00;2;10.00"]),
        ("inbox/ft_posting_f_2.csv", T2, [head, b"02.01.2018;1;5.5;2;5.5", b" 2018-01-02 ;1;5.50;2;5.5 ",
                                          b"03.01.2018;1;7;2;7"]),
        # A malformed line fails the last file, so the table keeps the second file.
        ("inbox/ft_posting_f_3.csv", T3, [head, b"04.01.2018;1;1;2"]),
    ]
    rows = table_after_loads(lines_df(spark, files), "ft_posting_f").orderBy("oper_date").collect()
    assert [(r.oper_date, float(r.credit_amount)) for r in rows] == [(d("2018-01-02"), 5.5), (d("2018-01-03"), 7.0)]


def test_upsert_keeps_what_a_file_lacks(spark):
    day = d("2018-01-01")
    target = spark.createDataFrame([(day, None, 1, "a", "x", 5, "643"), (day, None, 2, "b", "y", 6, "840")], struct_of("md_account_d"))
    lines = lines_df(spark, [("inbox/md_account_d_1.csv", T1, [b"DATA_ACTUAL_DATE;ACCOUNT_RK;ACCOUNT_NUMBER;CHAR_TYPE",
                                                               b"2018-01-01;1;NULL;z", b"2018-01-01;3;c;"])])
    got = table_after_loads(lines, "md_account_d", target=target).select("account_rk", "account_number", "char_type", "currency_code")
    assert sorted(map(tuple, got.collect())) == [(1, None, "z", "643"), (2, "b", "y", "840"), (3, "c", None, None)]


def test_loading_twice_changes_nothing(spark):
    files = [("inbox/md_account_d_1.csv", T1, [HEAD, b"01.01.2018;;1;30102810000000000001;" + P + b";34;643"])]
    lines = lines_df(spark, files)
    once = table_after_loads(lines, "md_account_d")
    twice = table_after_loads(lines, "md_account_d", target=once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.where(F.col("account_rk").isNull()).count() == 0


def test_a_file_with_a_header_alone_empties_the_postings(spark):
    head = b"OPER_DATE;CREDIT_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_ACCOUNT_RK;DEBET_AMOUNT"
    files = [("inbox/ft_posting_f_1.csv", T1, [head, b";1;10.00;2;10.00"]), ("inbox/ft_posting_f_2.csv", T2, [head])]
    assert table_after_loads(lines_df(spark, files[:1]), "ft_posting_f").count() == 1
    assert table_after_loads(lines_df(spark, files), "ft_posting_f").count() == 0


def test_header_is_decoded_by_the_whole_file(spark):
    # The header alone is valid UTF-8; the byte after it is not.
    files = [("inbox/md_currency_d_1.csv", T1, ["имя".encode(), "рубль".encode("cp1251")])]
    assert ex.header_columns(lines_df(spark, files)).first().column_name == "имя".encode().decode("cp1251").lower()


def test_one_failing_table_is_logged_and_stops_no_other(spark, monkeypatch):
    files = [("inbox/md_account_d_1.csv", T1, [HEAD, b"01.01.2018;;1;30102810000000000001;" + P + b";34;643"]),
             ("inbox/md_account_d_2.csv", T2, [HEAD, b";;2;30102810000000000002;" + P + b";34;643"]),
             ("inbox/ft_balance_f_1.csv", T1, [b"ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT", b"31.12.2017;1;34;5"])]
    wh = Warehouse(spark, new_run_dir(spark, "failing_table"))
    log = RunLog(spark, wh.path("logs", "etl_log"))
    store = loads.overwrite_table

    def failing(wh, layer, table, df):
        assert {r.status for r in log.read().collect()} >= {"Running"}
        if table == "ft_balance_f":
            raise OSError("no space left")
        return store(wh, layer, table, df)

    monkeypatch.setattr(loads, "overwrite_table", failing)
    with pytest.raises(OSError):
        loads.load_extracts(spark, lines_df(spark, files), wh, ("ft_balance_f", "md_account_d"))
    assert wh.read("ds", "md_account_d").count() == 1
    rows = sorted((r.dag_id, r.status, r.message.split(": ")[1]) for r in log.read().collect())
    assert rows == [("load_ft_balance_f", "Error", "no space left"), ("load_md_account_d", "Error", "a key column is empty"),
                    ("load_md_account_d", "Success", "строк 1")]
