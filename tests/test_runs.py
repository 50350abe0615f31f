"""Runs that load, resume, restate and publish, on small tables built here."""

import datetime as dt
import random

import pytest

from ledgerkit.functions.dates import day_range
from ledgerkit.operators.report import form_101
from ledgerkit.plans import loads
from ledgerkit.plans.common import  SEED_DAY, YEAR_FIRST, YEAR_LAST
from ledgerkit.schemas import DETAIL_TABLES
from ledgerkit.session import storage_path
from ledgerkit.sources.extracts import clean_lines, file_status, overwritten_values, successful_rows
from ledgerkit.sources.store import Warehouse
from tests.helpers import D, d, rows_of, write_tables
from tests.test_cleaning import lines_df

A, P = "А", "П"
T1, T2 = dt.datetime(2026, 4, 1, 9), dt.datetime(2026, 4, 2, 9)


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory):
    """A year of made-up postings between twelve accounts, some with gaps or a change of side."""
    rng = random.Random(4)
    accounts = [(d("2017-01-01"), d("2018-05-31") if k % 4 == 0 else None, k, f"30{100 + k % 3}810{k:012d}", A if k % 2 else P,
                 34 if k % 3 else 35, "643" if k % 3 else "840") for k in range(1, 13)]
    accounts += [(d("2018-08-01"), None, 4, "30100810", A, 34, "643"), (d("2018-03-01"), d("2018-03-31"), 5, "30102", P, 34, "643")]
    days = day_range(YEAR_FIRST, YEAR_LAST)
    postings = [(rng.choice(days), rng.randint(1, 13), D(rng.randint(-5, 900)), rng.choice([None, *range(1, 13)]), D(rng.randint(0, 900)))
                for _ in range(600)]
    tables = {"md_account_d": accounts, "ft_posting_f": postings + postings[:20],
              "ft_balance_f": [(SEED_DAY, k, 35 if k % 3 == 0 else 34, D(100 * k)) for k in range(1, 10)],
              "md_exchange_rate_d": [(d("2017-12-01"), d("2018-06-30"), 35, D("57.5"), "840"), (d("2018-07-01"), None, 35, D("60"), "840")],
              "md_ledger_account_s": [(A, "x", 3, "s", "ss", "301", "l", "30100", "n", A, d("1990-01-01"), None)]}
    return write_tables(spark, str(tmp_path_factory.mktemp("bank") / "t"), tables)


HEADS = {"md_account_d": b"DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;ACCOUNT_RK;ACCOUNT_NUMBER;CHAR_TYPE;CURRENCY_RK;CURRENCY_CODE",
         "ft_posting_f": b"OPER_DATE;CREDIT_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_ACCOUNT_RK;DEBET_AMOUNT",
         "ft_balance_f": b"ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT"}


def received(spark):
    side = A.encode()
    return lines_df(spark, [
        ("in/md_account_d_1.csv", T1, [HEADS["md_account_d"], b"01.01.2017;;1;3010081;" + side + b";34;643", b"01.01.2017;;2;3010181;" + side + b";34;643"]),
        ("in/ft_posting_f.csv", T1, [HEADS["ft_posting_f"], b"05.02.2018;1;10.50;2;10.50", b"06.03.2018;2;1.00;1;1.00"]),
        ("in/ft_balance_f_1.csv", T1, [HEADS["ft_balance_f"], b"31.12.2017;1;34;100.00"]),
        ("in/ft_balance_f_2.csv", T2, [HEADS["ft_balance_f"], b"31.12.2017;1;34;7.00", b"NULL;1;34;1.00", b"31.12.2017;3;34"]),
        ("in/ft_balance_f_3.csv", T2, [HEADS["ft_balance_f"], b"31.12.2017;1;34;7.00", b"NULL;1;34;1.00"]),
        ("in/ft_balance_f_4.csv", T2, [HEADS["ft_balance_f"], b"31.12.2017;1;34;7.00", b"31.12.2017;1;34;8.00"])])


def test_each_failure_is_named_and_the_other_tables_load(spark, scratch):
    wh = Warehouse(spark, scratch)
    fs, blocked = storage_path(spark, wh.path("ds", "md_account_d"))
    fs.create(blocked).close()  # a file stands where the table's folder should be
    status, errors = loads.load_with_causes(spark, received(spark), wh)
    got = {r.file_name[3:-4]: (r.status, r.row_count, r.cause, r.line_no) for r in status.collect()}
    assert got == {"md_account_d_1": ("Error", None, "write_failed", None), "ft_posting_f": ("Success", 2, None, None),
                   "ft_balance_f_1": ("Success", 1, None, None), "ft_balance_f_2": ("Error", None, "field_count", 4),
                   "ft_balance_f_3": ("Error", None, "null_key", 3), "ft_balance_f_4": ("Error", None, "key_conflict", None)}
    assert len(errors) == 1 and not wh.exists("ds", "md_account_d")
    assert {t: wh.read("ds", t).count() for t in DETAIL_TABLES if t != "md_account_d"} == {
        "ft_balance_f": 1, "ft_posting_f": 2, "md_currency_d": 0, "md_exchange_rate_d": 0, "md_ledger_account_s": 0}
    log = {r.message.split(":")[0][3:-4]: r for r in loads.RunLog(spark, wh.path("logs", "etl_log")).read().collect()}
    assert log["ft_balance_f_2"].message.endswith("(line 4)") and log["md_account_d_1"].end_ts is not None
    with pytest.raises(Exception):
        loads.load_extracts(spark, received(spark), wh)


@pytest.mark.parametrize(("encoding", "end"), [("utf-8-sig", "\r\n"), ("cp1251", "\n")])
def test_a_large_file_is_read_in_ranges(spark, scratch, encoding, end):
    rng = random.Random(7)
    rows = [f"{rng.randint(1, 28):02d}.02.2018;{rng.choice(['', 1, 2, '3.0'])};{rng.choice(['', '7.50', '8'])};"
            f" {rng.randint(1, 4)};{rng.choice(['', '1.00', '2'])}" for _ in range(400)] + ["31.02.2018;1;1;1;1", "ж;1;1;1;1"]
    header = HEADS["ft_posting_f"].decode()
    data = end.join([header, *rows, ""]).encode(encoding)
    with open(f"{scratch}/ft_posting_f.csv", "wb") as file:
        file.write(data)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "900")
    try:
        wh = Warehouse(spark, f"{scratch}/wh")
        n = loads.load_large_file(spark, f"{scratch}/ft_posting_f.csv", wh)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    lines = lines_df(spark, [("in/ft_posting_f.csv", T1, data.split(b"\n")[:-1])])
    got = wh.read("ds", "ft_posting_f")
    assert rows_of(got) == rows_of(loads.table_after_loads(lines, "ft_posting_f"))
    assert n == got.count() == file_status(lines).first().row_count
    with open(f"{scratch}/short.csv", "w") as file:
        file.write(f"{header}\n1;2\n")
    with pytest.raises(Exception, match="fields"):
        loads.load_large_file(spark, f"{scratch}/short.csv", wh)
    assert wh.read("ds", "ft_posting_f").count() == n


def test_overwritten_values_name_the_file_and_both_values(spark):
    head = b"data_actual_date;data_actual_end_date;currency_rk;reduced_cource;code_iso_num"
    short = b"data_actual_date;currency_rk;reduced_cource"
    files = [("in/md_exchange_rate_d_1.csv", T1, [short, b"2018-01-01;1;2.5", b"2018-01-01;2;3"]),
             ("in/md_exchange_rate_d_2.csv", T1 + dt.timedelta(hours=1), [head, b"2018-01-01;2018-01-31;1;2.50;840", b"2018-01-02;;1;0.00000012;840"]),
             ("in/md_exchange_rate_d_3.csv", T1 + dt.timedelta(hours=2), [short, b"2018-01-02;1;", b"2018-01-01;1;4.5"])]
    lines = lines_df(spark, files)
    cleaned, status = clean_lines(lines), file_status(lines)
    rows = successful_rows(cleaned, status, "md_exchange_rate_d")
    got = {(r.load_no, r.key_text, r.column_name, r.old_value, r.new_value) for r in overwritten_values(rows, status, "md_exchange_rate_d").collect()}
    assert got == {(2, "2018-01-01|1", "data_actual_end_date", None, "2018-01-31"), (2, "2018-01-01|1", "code_iso_num", None, "840"),
                   (3, "2018-01-02|1", "reduced_cource", "0.00000012", None), (3, "2018-01-01|1", "reduced_cource", "2.50000000", "4.50000000")}
