"""Form 101 exchange: export the report as CSV, import the hand-edited copy,
and show which rows the edit changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.plans.common import Inputs
from ledgerkit.plans.marts import MartStore, REPORT_DATE, fill_f101_round
from ledgerkit.schemas import F101_COLUMNS
from ledgerkit.session import new_run_dir
from ledgerkit.sources.audit import RunLog
from ledgerkit.sources.csvio import export_lines, parse_report_file
from ledgerkit.sources.store import Warehouse, overwrite_table

EXPORT_SUFFIX = "export/dm_f101_round_f.csv"
EDITED_SUFFIX = "export/dm_f101_round_f_edited.csv"


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write the report as one text file, the header first. The report has
    one row per ledger account and side, so a single file stays small."""
    lines = export_lines(report).coalesce(1).sortWithinPartitions(F.col("is_header").desc(), F.col("text"))
    lines.select("text").write.mode("overwrite").text(path)


def export_f101_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the January 2018 Form 101 as a ';' CSV file; return its lines."""
    report = fill_f101_round(spark, data_dir, REPORT_DATE)
    root = new_run_dir(spark, "export_f101_csv")
    log = RunLog(spark, f"{root}/logs/etl_log")
    path = f"{root}/export/dm_f101_round_f"
    with log.step("export_f101_round_f", f"Выгрузка отчета за {REPORT_DATE.isoformat()}") as res:
        write_report_csv(report, path)
        res.row_count = report.count()
    header = ";".join(F101_COLUMNS)
    text = spark.read.text(path)
    return text.select((F.col("value") == header).alias("is_header"), F.col("value").alias("text"))


def read_report_csv(lines: DataFrame, suffix: str) -> DataFrame:
    """The typed rows of an exported file; fails if a value does not convert."""
    rows, errors = parse_report_file(lines, suffix)
    bad = errors.limit(1).collect()
    if bad:
        raise ValueError(f"{bad[0]['file_name']} line {bad[0]['line_no']}: value does not convert")
    return rows


def import_f101_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the hand-edited Form 101 file into the copy table, replacing it whole."""
    lines = Inputs(spark, data_dir).extract_lines
    wh = Warehouse(spark, new_run_dir(spark, "import_f101_csv"))
    log = RunLog(spark, wh.path("logs", "etl_log"))
    with log.step("import_f101_round_f_v2", "Загрузка копии отчета", limit=500) as res:
        rows = read_report_csv(lines, EDITED_SUFFIX).select(*F101_COLUMNS)
        res.row_count = overwrite_table(wh, "dm", "dm_f101_round_f_v2", rows)
    return wh.read("dm", "dm_f101_round_f_v2").select(*F101_COLUMNS)


def compare_copy(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Rows present more often on one side, as multisets (NULL equals NULL)."""
    a = original.select(*F101_COLUMNS)
    b = copy.select(*F101_COLUMNS)
    return a.exceptAll(b).select(F.lit("original").alias("side"), "*") \
        .unionByName(b.exceptAll(a).select(F.lit("copy").alias("side"), "*"))


def compare_f101_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = Inputs(spark, data_dir).extract_lines
    return compare_copy(read_report_csv(lines, EXPORT_SUFFIX), read_report_csv(lines, EDITED_SUFFIX))
