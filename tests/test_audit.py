"""The run log and the report-date rule."""

import datetime as dt
import time

import pytest

from ledgerkit.functions.dates import report_period
from ledgerkit.session import new_run_dir
from ledgerkit.sources.audit import LOAD_MESSAGE_LIMIT, RunLog


def test_report_date_must_start_a_month():
    assert report_period(dt.date(2018, 2, 1)) == (dt.date(2018, 1, 1), dt.date(2018, 1, 31))
    assert report_period("2019-01-01") == (dt.date(2018, 12, 1), dt.date(2018, 12, 31))
    with pytest.raises(ValueError):
        report_period(dt.date(2018, 2, 2))


def test_step_logs_success_and_rows(spark):
    log = RunLog(spark, new_run_dir(spark, "audit_ok") + "/etl_log")
    with log.step("fill_account_turnover_f", "range") as res:
        res.row_count = 42
    rows = log.read().collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.dag_id, r.status, r.row_count, r.message) == ("fill_account_turnover_f", "Success", 42, "range")
    assert r.start_ts <= r.end_ts


def test_failed_step_logs_cut_error_and_raises(spark):
    log = RunLog(spark, new_run_dir(spark, "audit_error") + "/etl_log")
    with pytest.raises(RuntimeError):
        with log.step("fill_account_balance_f", "range"):
            raise RuntimeError("x" * 600)
    with pytest.raises(RuntimeError):
        with log.step("load_md_account_d", "file", limit=LOAD_MESSAGE_LIMIT):
            raise RuntimeError("y" * 600)
    rows = {r.dag_id: r for r in log.read().collect()}
    assert rows["fill_account_balance_f"].status == "Error"
    assert rows["fill_account_balance_f"].message == "x" * 200
    assert len(rows["load_md_account_d"].message) == 500
    assert rows["load_md_account_d"].end_ts is not None


def test_log_times_do_not_depend_on_the_machine_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        log = RunLog(spark, new_run_dir(spark, "audit_zone") + "/etl_log")
        with log.step("fill_account_turnover_f", "range"):
            pass
        start = log.read().selectExpr("unix_timestamp(start_ts)").first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert abs(start - time.time()) < 600
