"""Form 101 as a ';'-separated CSV file: export lines and typed import."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.schemas import F101_COLUMNS, F101_SCHEMA
from ledgerkit.sources.extracts import column_value, decode_lines, split_fields
from ledgerkit.functions.text import strip_ws

SEPARATOR = ";"


def csv_field(col: Column) -> Column:
    """A value as CSV text: quoted (quotes doubled) only when it holds the
    separator, a quote or a line break; NULL as an empty field."""
    needs_quote = col.contains(SEPARATOR) | col.contains('"') | col.contains("\n") | col.contains("\r")
    quoted = F.concat(F.lit('"'), F.regexp_replace(col, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(needs_quote, quoted).otherwise(col), F.lit(""))


def as_text(df: DataFrame, name: str) -> Column:
    """Dates as yyyy-mm-dd and decimals in plain notation with all their
    fraction digits (0 is 0.0000000000)."""
    t = df.schema[name].dataType.simpleString()
    c = F.col(name)
    if t == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def export_lines(report: DataFrame) -> DataFrame:
    """The file's lines: the header (is_header true, lower-case column names)
    and one line per report row, fields in column order."""
    header = SEPARATOR.join(F101_COLUMNS)
    body = report.select(F.lit(False).alias("is_header"),
                         F.concat_ws(SEPARATOR, *[csv_field(as_text(report, c)) for c in F101_COLUMNS])
                         .alias("text"))
    head = report.sparkSession.range(1).select(F.lit(True).alias("is_header"), F.lit(header).alias("text"))
    return head.unionByName(body)


def join_quoted_lines(decoded: DataFrame) -> DataFrame:
    """Rejoin lines that continue a quoted value holding a line break.

    A line starts a new record when the quotes before it in its file are
    balanced. Meant for report files, which hold one line per ledger
    account and side, so one window per file stays small.
    """
    quotes = F.length("text") - F.length(F.regexp_replace("text", '"', ""))
    w = Window.partitionBy("file_name").orderBy("line_no")
    before = F.coalesce(F.sum(quotes).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    marked = decoded.withColumn("_start", (before % 2 == 0).cast("int"))
    marked = marked.withColumn("_rec", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    parts = F.sort_array(F.collect_list(F.struct("line_no", "text")))
    return marked.groupBy("file_name", "_rec").agg(
        F.min("line_no").alias("line_no"),
        F.array_join(F.transform(parts, lambda p: p["text"]), "\n").alias("text"))


def parse_report_file(lines: DataFrame, file_suffix: str) -> tuple[DataFrame, DataFrame]:
    """Rows of an exported Form 101 file held as extract lines: columns
    matched by name, text as written, empty fields NULL. Returns the typed
    rows (with the file's line number) and the fields that did not convert."""
    dec = decode_lines(lines.where(F.col("file_name").endswith(file_suffix)))
    dec = join_quoted_lines(dec).withColumn("fields", split_fields(F.col("text")))
    names = dec.where(F.col("line_no") == 1).select(
        "file_name", F.transform("fields", lambda f: F.lower(strip_ws(f))).alias("names"))
    data = dec.where(F.col("line_no") > 1).join(names, "file_name")
    raw, conv = [], []
    for field in F101_SCHEMA.fields:
        v = column_value(F.col("names"), F.col("fields"), field.name)
        v = F.when(v != "", v)
        raw.append(v.alias(f"_raw_{field.name}"))
        if field.dataType.simpleString() == "date":
            conv.append(F.try_to_date(v, "yyyy-MM-dd").alias(field.name))
        elif field.dataType.simpleString() == "string":
            conv.append(v.alias(field.name))
        else:
            conv.append(v.try_cast(field.dataType).alias(field.name))
    rows = data.select("file_name", "line_no", *raw, *conv)
    bad = F.lit(False)
    for field in F101_SCHEMA.fields:
        bad = bad | (F.col(f"_raw_{field.name}").isNotNull() & F.col(field.name).isNull())
    errors = rows.where(bad).select("file_name", "line_no")
    return rows.select("file_name", "line_no", *F101_COLUMNS), errors
