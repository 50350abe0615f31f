"""Streaming jobs over postings, the run log and extract lines."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions.dates import lit_date
from ledgerkit.functions.money import sum_amount, sum_rub
from ledgerkit.operators.balances import account_periods, balance_periods, daily_balances
from ledgerkit.operators.checks import POSTING_COLUMNS, quality_from_groups
from ledgerkit.operators.postings import in_period, posting_sides, turnover_in_rub
from ledgerkit.operators.report import form_101
from ledgerkit.operators.runlog import run_alerts
from ledgerkit.plans.common import MONTHS, REPORT_DAYS, SEED_DAY, YEAR_FIRST, YEAR_LAST, Inputs
from ledgerkit.schemas import AMOUNT, DETAIL_TABLES, F101_COLUMNS, F101_MEASURES, F101_TABLE, RUB, TURNOVER_COLUMNS, TURNOVER_TABLE
from ledgerkit.streaming.common import batch_writer, file_stream, latest_per_key, run_to_end
from ledgerkit.sources import extracts as ex
from ledgerkit.sources.store import NewDates, Warehouse, stage_dates, within
from ledgerkit.sources.tables import measured


def add_to_turnover(wh: Warehouse, sides: DataFrame, accounts: DataFrame, rates: DataFrame) -> NewDates:
    """The stored turnover of the days in ``sides`` with these sums added, not yet published."""
    days = [r[0] for r in sides.select("on_date").distinct().collect()]  # at most the days of the range
    if wh.exists("dm", TURNOVER_TABLE):
        stored = wh.read("dm", TURNOVER_TABLE).where(within("on_date", days)).select(sides.columns)
        sides = sides.unionByName(stored).groupBy("on_date", "account_rk").agg(
            sum_amount("credit_amount").alias("credit_amount"), sum_amount("debet_amount").alias("debet_amount"))
    rows = turnover_in_rub(sides, accounts, rates).select(*TURNOVER_COLUMNS)
    return stage_dates(wh, "dm", TURNOVER_TABLE, rows, "on_date", days)


def turnover_stream(spark: SparkSession, postings_path: str, accounts: DataFrame, rates: DataFrame,
                    first, last, root: str) -> DataFrame:
    """Keep the stored daily turnover mart current from a stream of postings.

    Each micro-batch is summed per day and account and added to the stored rows of its
    days; only those days are written anew, so a late posting changes its own day alone.
    The mart itself is the stream's state. The batch's number is published in one
    step with its rows: a batch replayed after a stop is seen to be there and left out.
    Returns the mart.
    """
    schema = spark.read.parquet(postings_path).schema
    postings = file_stream(spark, postings_path, schema) \
        .where((F.col("oper_date") >= lit_date(first)) & (F.col("oper_date") <= lit_date(last)))
    wh = Warehouse(spark, root)
    mark = f"{TURNOVER_TABLE}_batch"

    def to_mart(batch: DataFrame, batch_id: int) -> None:
        if wh.pointers("dm")["marks"].get(mark, -1) < batch_id:
            sides = measured(posting_sides(batch), "batch_sides")
            wh.publish("dm", add_to_turnover(wh, sides, accounts, rates), marks={mark: batch_id})

    q = postings.writeStream.foreachBatch(to_mart) \
        .option("checkpointLocation", f"{root}/checkpoints/turnover").trigger(availableNow=True).start()
    run_to_end(q)
    return wh.read("dm", TURNOVER_TABLE).select(*TURNOVER_COLUMNS)


def report_stream(inp: Inputs, postings_path: str, root: str) -> DataFrame:
    """Keep the stored turnover mart and the year's stored Form 101 reports current from a stream of postings.

    Balances are sums, so what a batch adds to any report is the report of the batch's
    own turnover, on balances that start from zero. The first reports hold the
    opening balances alone. Each batch is then worked out for its own accounts, whatever
    was stored before, and its figures are added to the reports of the months that they
    reach. Turnover, reports and the batch's number become visible in one step, so a
    replayed batch is left out. Returns the reports.
    """
    spark, wh, mark = inp.spark, Warehouse(inp.spark, root), f"{F101_TABLE}_batch"
    year = [(YEAR_FIRST, YEAR_LAST)]
    keys = [c for c in F101_COLUMNS if c not in F101_MEASURES]
    no_turnover = turnover_in_rub(posting_sides(inp.postings.where("false")), inp.accounts, inp.rates)

    def reports(accounts: DataFrame, turnover: DataFrame, periods: DataFrame) -> DataFrame:
        return form_101(accounts, inp.ledger, daily_balances(periods, REPORT_DAYS), turnover, MONTHS).select(*F101_COLUMNS)

    if not wh.exists("dm", F101_TABLE):
        opening = account_periods(inp.accounts, no_turnover, inp.balances, inp.rates, SEED_DAY, YEAR_LAST)
        wh.publish("dm", stage_dates(wh, "dm", F101_TABLE, reports(inp.accounts, no_turnover, opening), "from_date", MONTHS))

    def to_reports(batch: DataFrame, batch_id: int) -> None:
        if wh.pointers("dm")["marks"].get(mark, -1) >= batch_id:
            return
        sides = measured(posting_sides(batch), "batch_sides")
        turnover = measured(turnover_in_rub(sides, inp.accounts, inp.rates), "batch_turnover")
        # Stored, since several steps read them and Spark can't plan those joins on top of this one.
        accounts = measured(inp.accounts.join(turnover.select("account_rk").distinct(), "account_rk", "left_semi"), "batch_accounts")
        nothing = no_turnover.select("on_date", "account_rk", F.lit(0).cast(AMOUNT).alias("balance_out"), F.lit(0).cast(RUB).alias("balance_out_rub"))
        added = measured(reports(accounts, turnover, balance_periods(accounts, turnover, nothing, year))
                         .where(reduce(or_, [F.col(m) != 0 for m in F101_MEASURES])), "batch_reports")
        months = [r[0] for r in added.select("from_date").distinct().collect()]  # at most the year's months
        both = wh.read("dm", F101_TABLE).where(within("from_date", months)).select(*F101_COLUMNS).unionByName(added)
        sums = both.groupBy(*keys).agg(*[sum_rub(m).alias(m) for m in F101_MEASURES])
        new = [stage_dates(wh, "dm", F101_TABLE, sums, "from_date", months)] if months else []
        wh.publish("dm", add_to_turnover(wh, sides, inp.accounts, inp.rates), *new, marks={mark: batch_id})

    schema = spark.read.parquet(postings_path).schema
    postings = in_period(file_stream(spark, postings_path, schema), "oper_date", YEAR_FIRST, YEAR_LAST)
    q = postings.writeStream.foreachBatch(to_reports) \
        .option("checkpointLocation", f"{root}/checkpoints/reports").trigger(availableNow=True).start()
    run_to_end(q)
    return wh.read("dm", F101_TABLE).select(*F101_COLUMNS)


def posting_quality_stream(spark: SparkSession, postings_path: str, root: str) -> DataFrame:
    """Monthly posting quality counts kept current from a stream of postings.

    Each micro-batch stores how often each of its rows occurs; the monthly view adds
    the batches up, so a row counts as repeated wherever its copies arrived. The
    stream itself keeps no state.
    """
    schema = spark.read.parquet(postings_path).schema
    store = f"{root}/quality/posting_groups"
    write = batch_writer(store)
    q = file_stream(spark, postings_path, schema).writeStream \
        .foreachBatch(lambda batch, i: write(batch.groupBy(*POSTING_COLUMNS).agg(F.count("*").alias("n")), i)) \
        .option("checkpointLocation", f"{root}/checkpoints/quality").trigger(availableNow=True).start()
    run_to_end(q)
    return quality_from_groups(spark.read.parquet(store).groupBy(*POSTING_COLUMNS).agg(F.sum("n").alias("n")))


def run_log_alert_stream(spark: SparkSession, log_path: str, root: str) -> DataFrame:
    """One alert per failed or unfinished run, never twice for one id."""
    schema = spark.read.parquet(log_path).schema
    alerts = run_alerts(file_stream(spark, log_path, schema)).dropDuplicates(["id"])
    store = f"{root}/monitor/run_alerts"
    q = alerts.writeStream.outputMode("append").foreachBatch(batch_writer(store)) \
        .option("checkpointLocation", f"{root}/checkpoints/alerts").trigger(availableNow=True).start()
    run_to_end(q)
    return latest_per_key(spark, store, ["id"]).select("id", "dag_id", "start_ts", "kind")


def extract_load_stream(spark: SparkSession, lines_path: str, root: str) -> DataFrame:
    """Load extract files as they arrive: each micro-batch's files are
    validated and applied to the stored detail tables in received order;
    per-file statuses are stored by batch id."""
    from ledgerkit.plans.common import materialize
    from ledgerkit.sources.store import overwrite_table

    schema = spark.read.parquet(lines_path).schema
    wh = Warehouse(spark, root)
    status_store = f"{root}/logs/file_status"
    write_status = batch_writer(status_store)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(ex.detail_lines(batch).drop("line"))
        cleaned = materialize(ex.clean_lines(batch, parsed))
        status = materialize(ex.file_status(batch, cleaned, parsed))
        touched = {r[0] for r in status.where("status = 'Success'").select("target_table").distinct().collect()}
        for table in DETAIL_TABLES:
            if table not in touched:
                continue
            rows = ex.successful_rows(cleaned, status, table)
            if table == "ft_posting_f":
                new = ex.last_full_refresh(rows, status, table)
            else:
                target = materialize(wh.read("ds", table)) if wh.exists("ds", table) else None
                new = ex.apply_upserts(rows, table, target)
            overwrite_table(wh, "ds", table, materialize(new))
        write_status(status.select("file_name", "target_table", "status", "row_count"), batch_id)

    lines = file_stream(spark, lines_path, schema)
    q = lines.writeStream.foreachBatch(load_batch) \
        .option("checkpointLocation", f"{root}/checkpoints/extracts").trigger(availableNow=True).start()
    run_to_end(q)
    return latest_per_key(spark, status_store, ["file_name"]).select("file_name", "target_table", "status", "row_count")
