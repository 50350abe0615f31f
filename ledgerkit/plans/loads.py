"""Load jobs: CSV extracts (held as raw lines) into the detail tables.

Keyed tables are upserted file by file in received order, postings are
fully refreshed by each successful file. A failing file writes nothing and
does not stop the others; each file's start and end are logged with its
status and row count, error texts cut to 500 characters.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions.dates import parse_mixed_date
from ledgerkit.functions.text import clean_text, strip_ws
from ledgerkit.plans.common import Inputs, materialize
from ledgerkit.schemas import DETAIL_SCHEMAS, DETAIL_TABLES, TABLE_KEYS
from ledgerkit.session import new_run_dir
from ledgerkit.sources import extracts as ex
from ledgerkit.sources.audit import LOAD_MESSAGE_LIMIT, LOG_SCHEMA, RunLog, now
from ledgerkit.sources.files import read_large_file
from ledgerkit.sources.store import Warehouse, overwrite_table


def detect_file_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.file_encodings(Inputs(spark, data_dir).extract_lines)


def extract_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.header_columns(Inputs(spark, data_dir).extract_lines)


def _matching_cells(spark: SparkSession, data_dir: str, detail_only: bool) -> DataFrame:
    parsed = ex.parse_files(Inputs(spark, data_dir).extract_lines).where(F.col("fields_ok"))
    if detail_only:
        parsed = parsed.where(F.col("table").isNotNull())
    return parsed.select("file_name", "line_no", "names", F.posexplode("fields").alias("pos", "raw")) \
        .select("file_name", "line_no", F.col("names")[F.col("pos")].alias("column_name"), "raw")


def parse_extract_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every date value of the extracts, parsed whatever its format."""
    cells = _matching_cells(spark, data_dir, detail_only=False).where(ex.is_date_name(F.col("column_name")))
    return cells.select("file_name", "line_no", "column_name", strip_ws("raw").alias("raw_value"),
                        parse_mixed_date(clean_text("raw")).alias("parsed"))


def restore_integer_text(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = ex.parse_files(Inputs(spark, data_dir).extract_lines).where(F.col("table").isNotNull())
    return ex.restore_flags(parsed).select("file_name", "column_name", "restored")


def clean_extract_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.cleaned_cells(ex.clean_lines(Inputs(spark, data_dir).extract_lines))


def pad_code_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code columns of the detail extracts: raw value and zero-padded code."""
    lines = Inputs(spark, data_dir).extract_lines
    parsed = materialize(ex.detail_lines(lines))
    both = ex.clean_lines(lines, parsed).join(parsed.where(F.col("fields_ok")).select("file_name", "line_no", "fields"), ["file_name", "line_no"])
    z = F.arrays_zip(F.col("names").alias("n"), F.col("fields").alias("f"), F.col("cleaned").alias("c"))
    cells = both.select("file_name", "line_no", F.inline(z))
    return cells.where(ex.is_code_name(F.col("n"))).select(
        "file_name", "line_no", F.col("n").alias("column_name"), clean_text("f").alias("raw_value"),
        F.col("c").alias("code"))


def dedupe_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ex.distinct_rows(ex.clean_lines(Inputs(spark, data_dir).extract_lines))
    return rows.select("file_name", F.col("first_line_no").cast("int"), "copies")


def extract_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.key_conflicts(ex.clean_lines(Inputs(spark, data_dir).extract_lines))


def quarantine_bad_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot be loaded, written with their raw bytes to a side table."""
    bad = ex.bad_lines(Inputs(spark, data_dir).extract_lines)
    wh = Warehouse(spark, new_run_dir(spark, "quarantine_bad_extract_lines"))
    overwrite_table(wh, "quarantine", "extract_lines", bad)
    return wh.read("quarantine", "extract_lines").select("file_name", "line_no", "reason")


def table_after_loads(lines: DataFrame, table: str, target: DataFrame | None = None,
                      cleaned: DataFrame | None = None, status: DataFrame | None = None) -> DataFrame:
    """The detail table after applying its successful files in received order."""
    cleaned = cleaned if cleaned is not None else ex.clean_lines(lines)
    status = status if status is not None else ex.file_status(lines, cleaned)
    rows = ex.successful_rows(cleaned, status, table)
    if table in TABLE_KEYS:
        return ex.apply_upserts(rows, table, target)
    cols = [n for n, _ in DETAIL_SCHEMAS[table]]
    return ex.last_full_refresh(rows, status, table).select(*cols)


def _log_files(log: RunLog, files: DataFrame, started: dt.datetime, message: Column, seq: int) -> None:
    """Append one event per file (file_name, target_table, status, row_count) to the run log."""
    end = F.lit(now()) if seq else F.lit(None)
    events = files.select(
        F.sha1(F.concat_ws("|", F.lit(started.isoformat()), "file_name")).alias("id"),
        F.concat(F.lit("load_"), F.col("target_table")).alias("dag_id"), F.lit(started).alias("start_ts"),
        end.alias("end_ts"), "status", F.substring(message, 1, LOAD_MESSAGE_LIMIT).alias("message"), "row_count",
        F.lit(seq).alias("seq"))
    events.select(*[F.col(f.name).cast(f.dataType) for f in LOG_SCHEMA.fields]) \
        .coalesce(1).write.mode("append").parquet(log.path)


# What a file's cause means, for the log.
CAUSES = {"field_count": "a line has more or fewer fields than the header", "null_key": "a key column is empty",
          "key_conflict": "one key has different rows"}


def load_with_causes(spark: SparkSession, lines: DataFrame, wh: Warehouse, tables=DETAIL_TABLES) -> tuple[DataFrame, list[Exception]]:
    """Load every received extract into its detail table; one row per file, and the
    errors of the tables that couldn't be stored.

    A row has file_name, target_table, status, row_count (of a loaded file), cause
    ('field_count', 'null_key', 'key_conflict' or 'write_failed' of a failed one) and
    line_no, the first faulty line where one line shows the fault. Each file is logged
    as running before any work on it, and with its outcome once its table is stored. A
    table that can't be stored doesn't stop the others."""
    log = RunLog(spark, wh.path("logs", "etl_log"))
    started = now()
    name = F.col("file_name")
    files = ex.received_files(lines).where(F.col("table").isin(*tables)).select(
        "file_name", F.col("table").alias("target_table"), F.lit("Running").alias("status"), F.lit(None).alias("row_count"))
    _log_files(log, files, started, F.concat(F.lit("Файл принят: "), name), 0)
    try:
        # Parse and clean every file once; all table loads reuse the result.
        parsed = materialize(ex.detail_lines(lines).drop("line"))
        cleaned = materialize(ex.clean_lines(lines, parsed))
        status = materialize(ex.file_status(lines, cleaned, parsed))
    except Exception as error:
        _log_files(log, files.withColumn("status", F.lit("Error")), started, F.concat(name, F.lit(f": {error}")), 1)
        raise
    meaning = F.create_map(*[F.lit(x) for pair in CAUSES.items() for x in pair])[F.col("cause")]
    at_line = F.when(F.col("line_no").isNotNull(), F.format_string(": (line %d)", "line_no")).otherwise("")
    results, errors = [], []
    for table in tables:
        result = status.where(F.col("target_table") == table)
        outcome = F.when(F.col("status") == "Success", F.concat(F.lit("строк "), F.col("row_count").cast("string"))) \
            .otherwise(F.concat(meaning, at_line))
        try:
            overwrite_table(wh, "ds", table, table_after_loads(lines, table, cleaned=cleaned, status=status))
        except Exception as error:
            errors.append(error)
            outcome = F.when(F.col("cause") == "write_failed", F.lit(str(error))).otherwise(outcome)
            result = result.withColumn("status", F.lit("Error")).withColumn("row_count", F.lit(None).cast("long")) \
                .withColumn("cause", F.coalesce("cause", F.lit("write_failed")))
        _log_files(log, result, started, F.concat(name, F.lit(": "), outcome), 1)
        results.append(result.select("file_name", "target_table", "status", "row_count", "cause", "line_no"))
    return reduce(DataFrame.unionByName, results), errors


def load_extracts(spark: SparkSession, lines: DataFrame, wh: Warehouse, tables=DETAIL_TABLES) -> DataFrame:
    """``load_with_causes``, but a table that can't be stored raises its error after the last table."""
    status, errors = load_with_causes(spark, lines, wh, tables)
    if errors:
        raise errors[0]
    return status.select("file_name", "target_table", "status", "row_count")


def load_large_file(spark: SparkSession, path: str, wh: Warehouse, table: str = "ft_posting_f") -> int:
    """Replace a detail table without keys by the distinct cleaned rows of one CSV file of any size.

    Spark reads the file in byte ranges, a task each. What depends on the whole file, its
    encoding and which columns hold whole numbers written as decimals, comes from
    aggregates over its lines. The table changes once all new rows are written; a line with
    more or fewer fields than the header fails the load. Lines without any text and
    lines that repeat the header are no rows. Returns the rows stored."""
    log = RunLog(spark, wh.path("logs", "etl_log"))
    with log.step(f"load_{table}", path, limit=LOAD_MESSAGE_LIMIT) as res:
        res.row_count = overwrite_table(wh, "ds", table, file_rows(spark, path, table))
    return res.row_count


def file_rows(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The distinct cleaned rows of one CSV file, with the columns and types of ``table``."""
    lines, header, encoding = read_large_file(spark, path)
    names = [n.strip().lower() for n in header]
    fields = lines.select(ex.split_fields(ex.decoded(F.col("line"), encoding)).alias("fields"))
    values = fields.select(F.when(F.size("fields") == len(names), F.col("fields"))
                           .otherwise(F.raise_error(F.lit(f"{path}: {CAUSES['field_count']}"))).alias("fields"))
    cells = {name: clean_text(F.col("fields")[k]) for k, name in enumerate(names)}
    # One row with a flag for each column of the header.
    restored = values.agg(*[ex.is_whole_as_decimal(v).alias(name) for name, v in cells.items()]).first().asDict()
    cleaned = {name: ex.clean_value(F.col("fields")[k], F.lit(name), F.lit(bool(restored[name]) and not ex.DATE_NAME.search(name)))
               for k, name in enumerate(names)}
    missing = F.lit(None).cast("string")
    return values.select(*[ex.typed(cleaned.get(name, missing), dtype).alias(name) for name, dtype in DETAIL_SCHEMAS[table]]).distinct()


def load_csv_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, new_run_dir(spark, "load_csv_extracts"))
    return load_extracts(spark, Inputs(spark, data_dir).extract_lines, wh)


def _load_one(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    wh = Warehouse(spark, new_run_dir(spark, f"load_{table}"))
    load_extracts(spark, Inputs(spark, data_dir).extract_lines, wh, tables=(table,))
    return wh.read("ds", table).select(*[n for n, _ in DETAIL_SCHEMAS[table]])


def load_md_account_d(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_one(spark, data_dir, "md_account_d")


def load_ft_balance_f(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_one(spark, data_dir, "ft_balance_f")


def load_ft_posting_f(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_one(spark, data_dir, "ft_posting_f")


def load_md_exchange_rate_d(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_one(spark, data_dir, "md_exchange_rate_d")


def load_md_currency_d(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_one(spark, data_dir, "md_currency_d")


def load_md_ledger_account_s(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_one(spark, data_dir, "md_ledger_account_s")


def upsert_account_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the account extracts as deltas into the stored account table;
    the merged table is written in full before it replaces the target."""
    inp = Inputs(spark, data_dir)
    merged = table_after_loads(inp.extract_lines, "md_account_d", target=inp.accounts)
    wh = Warehouse(spark, new_run_dir(spark, "upsert_account_delta"))
    overwrite_table(wh, "ds", "md_account_d", materialize(merged))
    return wh.read("ds", "md_account_d")


def load_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detail-table extract file: encoding, lines, malformed lines, copies
    removed, distinct rows, unparseable dates and NULL keys, with its status."""
    lines = Inputs(spark, data_dir).extract_lines
    enc = ex.file_encodings(lines)
    parsed = materialize(ex.detail_lines(lines))
    cleaned = materialize(ex.clean_lines(lines, parsed))
    per_line = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(~F.col("fields_ok"), 1)).alias("malformed_lines"))
    bad = ex.bad_lines(lines, parsed, cleaned).groupBy("file_name").agg(
        F.count(F.when(F.col("reason") == "bad_date", 1)).alias("bad_date_lines"),
        F.count(F.when(F.col("reason") == "null_key", 1)).alias("null_key_lines"))
    rows = ex.distinct_rows(cleaned).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("distinct_rows"), F.sum(F.col("copies") - 1).alias("repeated_lines"))
    conflicts = ex.key_conflicts(cleaned).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("conflicting_keys"))
    status = ex.file_status(lines, cleaned, parsed)
    out = status.join(enc, "file_name", "left").join(per_line, "file_name", "left") \
        .join(rows, "file_name", "left").join(bad, "file_name", "left").join(conflicts, "file_name", "left")
    zero = F.lit(0).cast("long")
    return out.select("file_name", "target_table", "status", "encoding",
                      F.coalesce("data_lines", zero).alias("data_lines"),
                      F.coalesce("malformed_lines", zero).alias("malformed_lines"),
                      F.coalesce("repeated_lines", zero).cast("long").alias("repeated_lines"),
                      F.coalesce("distinct_rows", zero).alias("distinct_rows"),
                      F.coalesce("bad_date_lines", zero).alias("bad_date_lines"),
                      F.coalesce("null_key_lines", zero).alias("null_key_lines"),
                      F.coalesce("conflicting_keys", zero).alias("conflicting_keys"))


def extract_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of a keyed detail table that a later extract file overwrote."""
    lines = Inputs(spark, data_dir).extract_lines
    parsed = materialize(ex.detail_lines(lines).drop("line"))
    cleaned = materialize(ex.clean_lines(lines, parsed))
    status = materialize(ex.file_status(lines, cleaned, parsed))
    return reduce(DataFrame.unionByName, [
        ex.overwritten_values(ex.successful_rows(cleaned, status, table), status, table) for table in TABLE_KEYS])
