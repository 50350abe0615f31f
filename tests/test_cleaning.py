"""Extract cleaning rules on small hand-built lines, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerkit.functions.dates import parse_mixed_date
from ledgerkit.functions.text import clean_text, code_points, pad_code, strip_ws
from ledgerkit.sources import extracts as ex

TS = dt.datetime(2026, 4, 1, 9, 0, 0)


def lines_df(spark, files):
    rows = [(name, ts, i + 1, bytearray(line)) for name, ts, lines in files for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, received_ts timestamp_ntz, line_no int, line binary")


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_mixed_dates(spark):
    values = ["09.01.2018", "09-01-2018", "9/1/2018", "09.01.18", "2018-01-09", "2018-01-09 10:00:00",
              "31.02.2018", "01/13/2018", "junk", "", None]
    got = one_col(spark, values, parse_mixed_date)
    assert got[:6] == [dt.date(2018, 1, 9)] * 6
    assert got[6:] == [None] * 5


def test_strip_and_null_tokens(spark):
    assert one_col(spark, ["\t a ", "nan", "  ", "NULL", "N/A", " nan ", "a b", ""], clean_text) == \
        ["a", None, "", None, None, None, "a b", None]
    assert one_col(spark, [" x "], strip_ws) == ["x"]


def test_pad_code_never_truncates(spark):
    assert one_col(spark, ["8", "0", "840", "1234", None], pad_code) == ["008", "000", "840", "1234", None]


def test_code_points(spark):
    assert one_col(spark, ["А", "A", " П", None], code_points) == ["U+0410", "U+0041", "U+0020 U+041F", None]


def test_encodings_give_identical_text(spark):
    text = "ON_DATE;ACCOUNT_RK;NAME\r\n09.01.2018;1;Счёт ;\"a;b\"".split("\r\n")
    files = [
        ("inbox/ft_balance_f_1.csv", TS, [t.encode("utf-8") for t in text]),
        ("inbox/ft_balance_f_2.csv", TS, [("﻿" + text[0]).encode("utf-8")] + [text[1].encode("utf-8")]),
        ("inbox/ft_balance_f_3.csv", TS, [t.encode("cp1251") + b"\r" for t in text]),
        # A Latin-1 file with byte 0x98, which cp1251 cannot decode (made up for the test).
        ("inbox/ft_balance_f_4.csv", TS, [b"ON_DATE", b"x\x98y"]),
    ]
    lines = lines_df(spark, files)
    enc = dict(ex.file_encodings(lines).collect())
    assert enc == {"inbox/ft_balance_f_1.csv": "utf-8", "inbox/ft_balance_f_2.csv": "utf-8-sig",
                   "inbox/ft_balance_f_3.csv": "cp1251", "inbox/ft_balance_f_4.csv": "latin-1"}
    dec = {(r.file_name, r.line_no): r.text for r in ex.decode_lines(lines).collect()}
    for f in ("inbox/ft_balance_f_1.csv", "inbox/ft_balance_f_2.csv", "inbox/ft_balance_f_3.csv"):
        assert dec[(f, 1)] == text[0]
        assert dec[(f, 2)] == text[1]
    assert dec[("inbox/ft_balance_f_4.csv", 2)] == "x\x98y"


def test_quoted_fields_and_headers(spark):
    files = [("inbox/md_ledger_account_s.csv", TS, [b" LEDGER_ACCOUNT ; NAME", b'30102;"a;b ""c"""', b"30103;"])]
    parsed = ex.parse_files(lines_df(spark, files)).orderBy("line_no").collect()
    assert parsed[0].names == ["ledger_account", "name"]
    assert parsed[0].fields == ["30102", 'a;b "c"']
    assert parsed[1].fields == ["30103", ""]


@pytest.mark.parametrize("values,restored,expected", [
    (["8.0", None, "840"], True, ["8", "0", "840"]),
    (["8.5", None, "840"], False, ["8.5", None, "840"]),
    (["8", "9", "10"], False, ["8", "9", "10"]),
])
def test_restore_integers_per_column(spark, values, restored, expected):
    header = b"ON_DATE;ACCOUNT_RK;CURRENCY_RK"
    body = [f"01.01.2018;{i};{v if v is not None else ''}".encode() for i, v in enumerate(values)]
    lines = lines_df(spark, [("inbox/ft_balance_f_1.csv", TS, [header] + body)])
    cleaned = ex.clean_lines(lines).orderBy("line_no").collect()
    assert [r.cleaned[2] for r in cleaned] == expected
    flags = {r.column_name: r.restored for r in ex.restore_flags(ex.parse_files(lines)).collect()}
    assert flags["currency_rk"] is restored


def test_codes_padded_after_restoring(spark):
    header = b"CURRENCY_RK;DATA_ACTUAL_DATE;CURRENCY_CODE"
    body = [b"34;01.01.2018;36.0", b"35;01.01.2018;", b"36;01.01.2018;840.0"]
    lines = lines_df(spark, [("inbox/md_currency_d.csv", TS, [header] + body)])
    got = [r.cleaned[2] for r in ex.clean_lines(lines).orderBy("line_no").collect()]
    assert got == ["036", "000", "840"]
