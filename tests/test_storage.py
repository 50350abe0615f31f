"""Storage keeps what a write does not replace, and extract fields are split as csv does."""

import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F
from ledgerkit.sources.extracts import integer_text, split_fields
from ledgerkit.sources.store import Warehouse, overwrite_table, replace_dates
from tests.helpers import rows_of


@pytest.fixture()
def static_mode(spark):
    """Spark's own default, under which an overwrite replaces every partition."""
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    yield
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def days(spark, *rows):
    return spark.createDataFrame([(dt.date(2018, m, 1), v) for m, v in rows], "on_date date, v int")


def test_replacing_dates_keeps_the_others(spark, scratch, static_mode):
    wh = Warehouse(spark, scratch)
    replace_dates(wh, "dm", "t", days(spark, (1, 1), (2, 2), (3, 3)), "on_date", dt.date(2018, 1, 1), dt.date(2018, 3, 1))
    ends = [dt.date(2018, 1, 1), dt.date(2018, 3, 1)]
    replace_dates(wh, "dm", "t", days(spark, (1, 10)), "on_date", *ends, only=ends)
    assert rows_of(wh.read("dm", "t").select("on_date", "v")) == rows_of(days(spark, (1, 10), (2, 2)))


def test_a_failed_overwrite_keeps_the_old_table(spark, scratch):
    wh = Warehouse(spark, scratch)
    overwrite_table(wh, "ds", "t", spark.range(10))
    with pytest.raises(Exception, match="made to fail"):
        overwrite_table(wh, "ds", "t", spark.range(20).select(
            F.when(F.col("id") == 19, F.raise_error(F.lit("made to fail")).cast("long")).otherwise(F.col("id")).alias("id")))
    assert wh.read("ds", "t").count() == 10
    overwrite_table(wh, "ds", "t", spark.range(3))
    assert wh.read("ds", "t").count() == 3
    assert not wh.exists("ds", "other")


@pytest.mark.parametrize("line", [";b;c", "a;;c", "a;b;", "", ";", '"a;b";"say ""hi""";', '"' + "x" * 50_000 + '";end'])
def test_fields_are_split_as_csv_does(spark, line):
    got = spark.createDataFrame([(line,)], "t string").select(split_fields(F.col("t"))).first()[0]
    assert got == (next(csv.reader([line], delimiter=";")) if line else [""])


def test_a_fraction_of_zero_is_zero(spark):
    got = spark.createDataFrame([(".0",), ("8.0",), ("-007.",), ("0.00",)], "t string").select(integer_text(F.col("t"))).collect()
    assert [r[0] for r in got] == ["0", "8", "-7", "0"]


def test_periods_are_stored_as_they_are_and_read_by_day(spark, scratch):
    wh, (first, last) = Warehouse(spark, scratch), (dt.date(2018, 1, 30), dt.date(2018, 3, 2))
    year = spark.createDataFrame([(dt.date(2018, 1, 1), dt.date(2018, 12, 31), 1)], "on_date date, last_date date, v int")
    assert replace_dates(wh, "dm", "t", year, "on_date", first, last, last_col="last_date") == 32
    assert spark.read.parquet(f"{scratch}/dm/t").count() == 3  # one row a month
    day = dt.date(2018, 2, 10)
    replace_dates(wh, "dm", "t", year.withColumn("v", F.lit(2)), "on_date", day, day, last_col="last_date")
    got = {r.on_date: r.v for r in wh.read("dm", "t").collect()}
    assert got == {first + dt.timedelta(days=i): 2 if first + dt.timedelta(days=i) == day else 1 for i in range(32)}
    assert [(r.on_date, r.v) for r in wh.read("dm", "t", days=[day]).collect()] == [(day, 2)]


def test_single_days_fit_into_a_table_of_periods(spark, scratch):
    wh, (first, last) = Warehouse(spark, scratch), (dt.date(2018, 1, 30), dt.date(2018, 2, 2))
    periods = spark.createDataFrame([(first, last, 1)], "on_date date, last_date date, v int")
    replace_dates(wh, "dm", "t", periods, "on_date", first, last, last_col="last_date")
    replace_dates(wh, "dm", "t", days(spark, (2, 5)), "on_date", dt.date(2018, 2, 1), dt.date(2018, 2, 1))
    assert sorted((r.on_date.day, r.v) for r in wh.read("dm", "t").collect()) == [(1, 5), (2, 1), (30, 1), (31, 1)]


def test_marts_are_stored_with_strong_compression(spark, scratch):
    replace_dates(Warehouse(spark, scratch), "dm", "t", days(spark, (1, 1)), "on_date", dt.date(2018, 1, 1), dt.date(2018, 1, 1))
    assert all("zstd" in f for f in spark.read.parquet(f"{scratch}/dm/t").inputFiles())
