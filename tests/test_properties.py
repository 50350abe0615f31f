"""Properties: the roll-forward equals a literal day loop, reruns are
idempotent, export then import changes nothing, streams equal batches,
sketches stay within their error, and plans stay in the JVM."""

import collections
import contextlib
import datetime as dt
import io
import math

import pytest
from pyspark.sql import functions as F

from ledgerkit.plans import analytics, streams
from ledgerkit.plans.common import SEED_DAY, YEAR_LAST, Inputs, turnover_mart
from ledgerkit.plans.exchange import compare_copy
from ledgerkit.schemas import F101_SCHEMA
from ledgerkit.session import new_run_dir
from ledgerkit.sources.csvio import export_lines, parse_report_file
from ledgerkit.sources.store import Warehouse, replace_dates
from tests.helpers import rows_of


def _day_loop(accounts, turnover, seed, first, last):
    """The balance rule evaluated day by day in plain Python."""
    versions = collections.defaultdict(set)
    for a in accounts:
        versions[a.account_rk].add((a.data_actual_date, a.data_actual_end_date, a.char_type))
    turn = {(t.on_date, t.account_rk): t for t in turnover}
    prev = {s.account_rk: (s.balance_out or 0, s.balance_out_rub or 0) for s in seed}
    out = {}
    day = first
    while day <= last:
        today = {}
        for acc, vs in versions.items():
            valid = [v for v in vs if v[0] <= day and (v[1] is None or v[1] >= day)]
            if not valid:
                continue
            side = max(valid)[2]
            if side not in ("А", "П"):
                continue
            b, r = prev.get(acc, (0, 0))
            t = turn.get((day, acc))
            deb, cre = (t.debet_amount, t.credit_amount) if t else (0, 0)
            deb_r, cre_r = (t.debet_amount_rub, t.credit_amount_rub) if t else (0, 0)
            sign = 1 if side == "А" else -1
            today[acc] = (b + sign * (deb - cre), r + sign * (deb_r - cre_r))
            out[(day, acc)] = today[acc]
        prev = today
        day += dt.timedelta(days=1)
    return out


def test_roll_forward_equals_day_loop(spark, small_dir):
    inp = Inputs(spark, small_dir)
    last = dt.date(2018, 3, 31)
    balances = analytics.account_balance_year(spark, small_dir) \
        .where((F.col("on_date") > F.lit(SEED_DAY)) & (F.col("on_date") <= F.lit(last))).collect()
    got = {(r.on_date, r.account_rk): (r.balance_out, r.balance_out_rub) for r in balances}
    seed = inp.balances.where(F.col("on_date") == F.lit(SEED_DAY)).dropDuplicates().collect()
    from ledgerkit.operators.balances import seed_balances
    seed_rows = seed_balances(inp.balances, inp.rates, SEED_DAY).collect()
    expected = _day_loop(inp.accounts.collect(), turnover_mart(inp).collect(), seed_rows,
                         SEED_DAY + dt.timedelta(days=1), last)
    assert len(seed) == len(seed_rows)
    assert got == expected


def test_rerun_replaces_only_its_dates(spark, small_dir):
    wh = Warehouse(spark, new_run_dir(spark, "rerun_test"))
    inp = Inputs(spark, small_dir)
    year = turnover_mart(inp)
    replace_dates(wh, "dm", "t", year, "on_date", dt.date(2018, 1, 1), YEAR_LAST)
    before = rows_of(wh.read("dm", "t").select(*year.columns))
    # Rerun March with no postings at all: March ends empty, other dates stay.
    replace_dates(wh, "dm", "t", year.where(F.lit(False)), "on_date", dt.date(2018, 3, 1), dt.date(2018, 3, 31))
    after = wh.read("dm", "t").select(*year.columns)
    march = F.col("on_date").between(F.lit(dt.date(2018, 3, 1)), F.lit(dt.date(2018, 3, 31)))
    assert after.where(march).count() == 0
    assert rows_of(after) == rows_of(year.where(~march))
    # Rerunning March with the real rows restores the full mart, twice in a row.
    for _ in range(2):
        replace_dates(wh, "dm", "t", year, "on_date", dt.date(2018, 3, 1), dt.date(2018, 3, 31))
        assert rows_of(wh.read("dm", "t").select(*year.columns)) == before


def test_export_then_import_is_lossless(spark, small_dir):
    report = analytics.form101_year(spark, small_dir)
    # Odd text values (made up for the test): separators, quotes, a line break and an empty chapter.
    one = report.limit(1)
    rows = report
    for value in ("a;b", 'say "hi"', "two\nlines", None):
        rows = rows.unionByName(one.withColumn("chapter", F.lit(value).cast("string")))
    text = export_lines(rows).orderBy(F.col("is_header").desc()).collect()
    # The file as lines: a quoted value holding a line break spans two lines.
    physical = [part for r in text for part in r.text.split("\n")]
    lines = spark.createDataFrame(
        [("inbox/common/export/dm_f101_round_f.csv", dt.datetime(2026, 1, 1), i + 1, bytearray(t.encode()))
         for i, t in enumerate(physical)], "file_name string, received_ts timestamp_ntz, line_no int, line binary")
    back, errors = parse_report_file(lines, "export/dm_f101_round_f.csv")
    assert errors.count() == 0
    assert compare_copy(rows, back.select(*F101_SCHEMA.fieldNames())).count() == 0
    assert text[0].text.split(";") == F101_SCHEMA.fieldNames()
    assert text[1].text.count(";") == 16
    assert any("\n" in r.text for r in text)


def test_form_101_totals(spark, small_dir):
    f = analytics.form101_year(spark, small_dir)
    for m in ("balance_in", "turn_deb", "turn_cre", "balance_out"):
        assert f.where(F.col(f"{m}_total") != F.col(f"{m}_rub") + F.col(f"{m}_val")).count() == 0


def test_stream_equals_batch(spark, small_dir):
    batch = analytics.account_turnover_year(spark, small_dir)
    stream = streams.stream_account_turnover(spark, small_dir)
    assert rows_of(stream) == rows_of(batch)
    from ledgerkit.operators.checks import posting_quality
    assert rows_of(streams.stream_posting_quality(spark, small_dir)) == \
        rows_of(posting_quality(Inputs(spark, small_dir).postings))


@pytest.mark.parametrize("job", [analytics.account_turnover_year, analytics.account_balance_year,
                                 analytics.convert_postings_to_rub, analytics.form101_year])
def test_plans_stay_in_the_jvm(spark, small_dir, job):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        job(spark, small_dir).explain(mode="formatted")
    plan = out.getvalue()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_decimal_scale_is_kept(spark, small_dir):
    schema = {f.name: f.dataType.simpleString() for f in analytics.account_balance_year(spark, small_dir).schema}
    assert schema["balance_out_rub"] == "decimal(30,10)"
    assert schema["balance_out"] == "decimal(20,2)"


def test_extract_stream_equals_batch_load(spark, small_dir):
    from ledgerkit.plans import loads
    from ledgerkit.schemas import DETAIL_TABLES
    from ledgerkit.streaming import jobs
    root = new_run_dir(spark, "extract_stream_test")
    status = jobs.extract_load_stream(spark, f"{small_dir}/extract_lines.parquet", root)
    assert rows_of(status) == rows_of(loads.load_csv_extracts(spark, small_dir))
    wh = Warehouse(spark, root)
    lines = Inputs(spark, small_dir).extract_lines
    for table in DETAIL_TABLES:
        assert rows_of(wh.read("ds", table)) == rows_of(loads.table_after_loads(lines, table)), table


def test_dense_and_change_point_roll_forward_agree(spark, small_dir):
    from ledgerkit.operators.balances import account_day_grid, roll_forward_by_account, seed_balances
    from tests.helpers import roll_forward
    inp = Inputs(spark, small_dir)
    turnover = turnover_mart(inp)
    seed = seed_balances(inp.balances, inp.rates, SEED_DAY)
    first = SEED_DAY + dt.timedelta(days=1)
    dense = roll_forward(account_day_grid(inp.accounts, turnover, first, YEAR_LAST), seed, first)
    sparse = roll_forward_by_account(inp.accounts, turnover, seed, first, YEAR_LAST)
    assert rows_of(dense) == rows_of(sparse)


def test_stream_restart_neither_loses_nor_repeats(spark, small_dir):
    from ledgerkit.plans.common import YEAR_FIRST
    from ledgerkit.streaming import jobs
    inp = Inputs(spark, small_dir)
    root = new_run_dir(spark, "stream_restart_test")
    path = f"{small_dir}/ft_posting_f.parquet"
    first = rows_of(jobs.turnover_stream(spark, path, inp.accounts, inp.rates, YEAR_FIRST, YEAR_LAST, root))
    again = rows_of(jobs.turnover_stream(spark, path, inp.accounts, inp.rates, YEAR_FIRST, YEAR_LAST, root))
    assert first == again == rows_of(analytics.account_turnover_year(spark, small_dir))
