"""CSV extracts stored as raw lines: decoding, splitting, cleaning, validation.

An extract file arrives as rows (file_name, received_ts, line_no, line) with
the raw bytes of each line. Files are ';'-separated with a header line, in
UTF-8 (with or without a byte-order mark), cp1251 or Latin-1. Everything
here works on lines, row-wise or with per-file aggregates in Spark; nothing
passes through the driver.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.dates import parse_mixed_date
from ledgerkit.functions.text import NULL_TOKENS, clean_text, pad_code, strip_ws
from ledgerkit.schemas import DETAIL_SCHEMAS, DETAIL_TABLES, TABLE_KEYS

# One field of a line in which every field follows a ';': a double-quoted text
# (quotes doubled inside) or anything up to the next separator. No match is empty,
# so an empty field, the first one too, is found like any other.
FIELD_PATTERN = r';("[^"]*+(?:""[^"]*+)*+"|[^;]*+)'
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)$"
WHOLE_PATTERN = r"^[+-]?(\d+(\.0*)?|\.0+)$"


def _cp1251_table() -> tuple[str, str]:
    """Latin-1 characters of the bytes 0x80-0xFF and their cp1251 meaning
    (0x98 is undefined in cp1251 and kept as is), built from Python's codec."""
    src, dst = [], []
    for b in range(0x80, 0x100):
        if b == 0x98:
            continue
        src.append(bytes([b]).decode("latin-1"))
        dst.append(bytes([b]).decode("cp1251"))
    return "".join(src), "".join(dst)


_CP1251_SRC, _CP1251_DST = _cp1251_table()


def file_encodings(lines: DataFrame) -> DataFrame:
    """Per file: the first of UTF-8 (with or without BOM), cp1251 and Latin-1
    that decodes all its bytes. Lines are joined by a newline byte, which
    cannot split a UTF-8 sequence, so each line is checked on its own."""
    valid = F.expr("is_valid_utf8(cast(line as string))")
    latin = F.decode(F.col("line"), "ISO-8859-1")
    bom = (F.col("line_no") == 1) & (F.substring(F.col("line"), 1, 3) == F.unhex(F.lit("EFBBBF")))
    per_file = lines.groupBy("file_name").agg(
        F.bool_and(valid).alias("utf8"), F.bool_or(bom).alias("bom"),
        F.bool_and(F.instr(latin, "\u0098") == 0).alias("no98"))
    enc = F.when(F.col("utf8") & F.col("bom"), "utf-8-sig").when(F.col("utf8"), "utf-8") \
        .when(F.col("no98"), "cp1251").otherwise("latin-1")
    return per_file.select("file_name", enc.alias("encoding"))


def decoded(line: Column, encoding: Column) -> Column:
    """A line's bytes as text, without a trailing CR."""
    latin = F.decode(line, "ISO-8859-1")
    text = F.when(encoding.startswith("utf-8"), F.decode(line, "UTF-8")) \
        .when(encoding == "cp1251", F.translate(latin, _CP1251_SRC, _CP1251_DST)).otherwise(latin)
    return F.regexp_replace(text, "\r$", "")


def decode_lines(lines: DataFrame) -> DataFrame:
    """Lines as text: decoded by their file's encoding, without a leading
    byte-order mark on line 1 or a trailing CR."""
    enc = file_encodings(lines)
    text = decoded(F.col("line"), F.col("encoding"))
    text = F.when((F.col("line_no") == 1) & (F.col("encoding") == "utf-8-sig"),
                  F.regexp_replace(text, "^﻿", "")).otherwise(text)
    return lines.join(enc, "file_name").select("file_name", "received_ts", "line_no", "line", "encoding",
                                               text.alias("text"))


def split_fields(text: Column) -> Column:
    """Fields of a ';'-separated line; quoted fields lose their quotes and
    doubled quotes become one."""
    raw = F.regexp_extract_all(F.concat(F.lit(";"), text), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')).otherwise(f))


def target_table(file_name: Column) -> Column:
    """The detail table a file feeds: its base name is T.csv or starts with T_."""
    base = F.element_at(F.split(file_name, "/"), -1)
    out = F.lit(None).cast("string")
    for t in reversed(DETAIL_TABLES):
        out = F.when((base == F.lit(f"{t}.csv")) | base.startswith(f"{t}_"), F.lit(t)).otherwise(out)
    return out


DATE_NAME = re.compile("date|dt")


def is_date_name(name: Column) -> Column:
    return name.rlike(DATE_NAME.pattern)


def is_code_name(name: Column) -> Column:
    return name.contains("code") & ~is_date_name(name)


def parse_files(lines: DataFrame) -> DataFrame:
    """Every line with its file's header: file_name, received_ts, line_no,
    line, table, names (normalised column names), fields (split raw text) and
    fields_ok (field count equals the header's). Line 1 itself is dropped."""
    dec = decode_lines(lines).withColumn("fields", split_fields(F.col("text")))
    headers = dec.where(F.col("line_no") == 1).select(
        "file_name", F.transform("fields", lambda f: F.lower(strip_ws(f))).alias("names"))
    data = dec.where(F.col("line_no") > 1).join(headers, "file_name", "left")
    return data.select("file_name", "received_ts", "line_no", "line", target_table(F.col("file_name")).alias("table"),
                       "names", "fields", (F.size("fields") == F.size("names")).alias("fields_ok"))


def header_columns(lines: DataFrame) -> DataFrame:
    """Per file and 1-based position: the normalised column name."""
    dec = decode_lines(lines).where(F.col("line_no") == 1)
    return dec.select("file_name", F.posexplode(split_fields(F.col("text"))).alias("pos", "raw")) \
        .select("file_name", (F.col("pos") + 1).cast("int").alias("position"),
                F.lower(strip_ws("raw")).alias("column_name"))


def restore_flags(parsed: DataFrame) -> DataFrame:
    """Per file and non-date column (0-based position): whether its values
    are float-style whole numbers, to be restored to integer text.

    Float-style: every non-NULL cleaned value is a decimal number and at
    least one is NULL or has a decimal point. Decided per column, over the
    data lines whose field count matches the header.
    """
    ok = parsed.where(F.col("fields_ok"))
    cells = ok.select("file_name", "names", F.posexplode("fields").alias("pos", "raw"))
    cells = cells.select("file_name", "pos", F.col("names")[F.col("pos")].alias("column_name"),
                         clean_text("raw").alias("v")).where(~is_date_name(F.col("column_name")))
    return cells.groupBy("file_name", "pos", "column_name").agg(is_whole_as_decimal(F.col("v")).alias("restored"))


def is_whole_as_decimal(v: Column) -> Column:
    """Aggregate over a column's cleaned values: are they whole numbers, written as decimals or partly NULL?"""
    return (F.bool_and(v.isNull() | v.rlike(NUMBER_PATTERN)) & F.bool_or(v.isNull() | v.contains("."))
            & F.bool_and(v.isNull() | v.rlike(WHOLE_PATTERN)))


def integer_text(v: Column) -> Column:
    """Whole-number text of a number written with a fraction of zeros ('8.0' -> '8')."""
    whole = F.regexp_replace(F.regexp_replace(F.regexp_replace(v, r"\.0*$", ""), r"^\+", ""), r"^(-?)0+(?=\d)", "$1")
    return F.regexp_replace(whole, r"^-?$", "0").alias("int_text")


def clean_value(raw: Column, name: Column, restored: Column) -> Column:
    """The cleaned text of one field: NULL tokens, stripping, dates as ISO
    yyyy-mm-dd, restored integers and zero-padded codes."""
    v = clean_text(raw)
    date_v = F.date_format(parse_mixed_date(v), "yyyy-MM-dd")
    num_v = F.when(F.coalesce(restored, F.lit(False)),
                   F.when(v.isNull(), F.lit("0")).otherwise(integer_text(v))).otherwise(v)
    num_v = F.when(is_code_name(name), pad_code(num_v)).otherwise(num_v)
    return F.when(is_date_name(name), date_v).otherwise(num_v)


def detail_lines(lines: DataFrame) -> DataFrame:
    """``parse_files`` for the files that feed a detail table."""
    return parse_files(lines).where(F.col("table").isNotNull())


def clean_lines(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Detail-table data lines whose field count matches the header, with
    ``cleaned``: the cleaned value of every field, in header order. ``parsed``
    may pass ``detail_lines(lines)`` already computed."""
    parsed = parsed if parsed is not None else detail_lines(lines)
    flags = restore_flags(parsed).groupBy("file_name").agg(
        F.map_from_entries(F.collect_list(F.struct("pos", "restored"))).alias("restored_at"))
    ok = parsed.where(F.col("fields_ok")).join(flags, "file_name", "left")
    cleaned = F.transform("fields", lambda f, i: clean_value(
        f, F.col("names")[i], F.element_at(F.col("restored_at"), i)))
    return ok.select("file_name", "received_ts", "line_no", "table", "names", cleaned.alias("cleaned"))


def cleaned_cells(cleaned_lines: DataFrame) -> DataFrame:
    """Long form: one row per line and column with the cleaned value."""
    return cleaned_lines.select("file_name", "line_no", "names", F.posexplode("cleaned").alias("pos", "value")) \
        .select("file_name", "line_no", F.col("names")[F.col("pos")].alias("column_name"), "value")


def column_value(names: Column, values: Column, column: str) -> Column:
    """The value of a named column of a line; NULL when the file lacks it."""
    idx = F.array_position(names, column)
    return F.when(idx > 0, F.element_at(values, idx.cast("int")))


def key_text(names: Column, values: Column, keys: Sequence[str]) -> Column:
    return F.concat_ws("|", *[F.coalesce(column_value(names, values, k), F.lit("")) for k in keys])


def _key_of(table: Column, names: Column, values: Column) -> tuple[Column, Column]:
    """Key text and whether a key part is NULL, for the line's table (NULL for postings)."""
    text = F.lit(None).cast("string")
    null_part = F.lit(False)
    for t, keys in TABLE_KEYS.items():
        has_null = F.lit(False)
        for k in keys:
            has_null = has_null | column_value(names, values, k).isNull()
        text = F.when(table == t, key_text(names, values, keys)).otherwise(text)
        null_part = F.when(table == t, has_null).otherwise(null_part)
    return text, null_part


def distinct_rows(cleaned_lines: DataFrame) -> DataFrame:
    """Per file, groups of lines with equal cleaned values: first line and copies."""
    return cleaned_lines.groupBy("file_name", "table", "received_ts", "names", "cleaned").agg(
        F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("copies"))


def key_conflicts(cleaned_lines: DataFrame) -> DataFrame:
    """Keys of keyed files holding two or more different cleaned rows."""
    rows = distinct_rows(cleaned_lines).where(F.col("table") != "ft_posting_f")
    kt, _ = _key_of(F.col("table"), F.col("names"), F.col("cleaned"))
    return rows.groupBy("file_name", kt.alias("key_text")).agg(F.count(F.lit(1)).alias("variants")) \
        .where(F.col("variants") >= 2)


def bad_lines(lines: DataFrame, parsed: DataFrame | None = None, cleaned: DataFrame | None = None) -> DataFrame:
    """Detail-table data lines that cannot be loaded as they stand, with the
    first reason: field_count, null_key or bad_date."""
    parsed = parsed if parsed is not None else detail_lines(lines)
    cl = (cleaned if cleaned is not None else clean_lines(lines, parsed)).select("file_name", "line_no", "cleaned")
    rows = parsed.join(cl, ["file_name", "line_no"], "left")
    _, null_key = _key_of(F.col("table"), F.col("names"), F.col("cleaned"))
    null_key = null_key & (F.col("table") != "ft_posting_f")
    bad_date = F.exists(F.arrays_zip(F.col("names").alias("n"), F.col("fields").alias("f"),
                                     F.col("cleaned").alias("c")),
                        lambda z: is_date_name(z["n"]) & z["f"].isNotNull()
                        & ~(z["f"] == "") & ~z["f"].isin(*NULL_TOKENS)
                        & (strip_ws(z["f"]) != "") & (strip_ws(z["f"]) != "nan") & z["c"].isNull())
    reason = F.when(~F.col("fields_ok"), "field_count").when(null_key, "null_key").when(bad_date, "bad_date")
    return rows.select("file_name", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def received_files(lines: DataFrame) -> DataFrame:
    """file_name, received_ts and table of the files that feed a detail table."""
    return lines.where(F.col("line_no") == 1).select("file_name", "received_ts") \
        .withColumn("table", target_table(F.col("file_name"))).where(F.col("table").isNotNull())


def file_status(lines: DataFrame, cleaned: DataFrame | None = None, parsed: DataFrame | None = None) -> DataFrame:
    """Per detail-table file: 'Success' or 'Error' with its cause, and the distinct cleaned rows.

    A file fails when a data line's field count differs from the header's ('field_count'),
    a key part is NULL ('null_key'), or a key holds two different cleaned rows
    ('key_conflict'). The first of these that applies is the cause; line_no is the first
    line with it, for the two that a single line shows.
    ``cleaned`` and ``parsed`` may pass ``clean_lines(lines)`` and
    ``detail_lines(lines)`` already computed.
    """
    parsed = parsed if parsed is not None else detail_lines(lines)
    files = received_files(lines)
    counts_bad = parsed.groupBy("file_name").agg(F.min(F.when(~F.col("fields_ok"), F.col("line_no"))).alias("bad_count"))
    cl = cleaned if cleaned is not None else clean_lines(lines, parsed)
    rows = distinct_rows(cl)
    kt, null_key = _key_of(F.col("table"), F.col("names"), F.col("cleaned"))
    keyed = F.col("table") != "ft_posting_f"
    per_key = rows.groupBy("file_name", "table", kt.alias("k")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.when(null_key, F.col("first_line_no"))).alias("null_key"))
    per_file = per_key.groupBy("file_name").agg(
        F.sum("n").alias("distinct_rows"),
        F.min(F.when(keyed, F.col("null_key"))).alias("null_key"), F.bool_or(keyed & (F.col("n") > 1)).alias("conflict"))
    st = files.join(counts_bad, "file_name", "left").join(per_file, "file_name", "left")
    cause = F.when(F.col("bad_count").isNotNull(), "field_count").when(F.col("null_key").isNotNull(), "null_key") \
        .when(F.col("conflict"), "key_conflict")
    failed = cause.isNotNull()
    return st.select("file_name", "received_ts", F.col("table").alias("target_table"),
                     F.when(failed, "Error").otherwise("Success").alias("status"),
                     F.when(failed, F.lit(None).cast("long"))
                     .otherwise(F.coalesce(F.col("distinct_rows"), F.lit(0)).cast("long")).alias("row_count"),
                     cause.alias("cause"), F.coalesce("bad_count", "null_key").cast("int").alias("line_no"))


def typed(value: Column, data_type) -> Column:
    """Cleaned text to the stored type; a value that does not convert is NULL."""
    name = data_type.simpleString()
    if name == "date":
        return F.try_to_date(value, "yyyy-MM-dd")
    if name == "string":
        return value
    return value.try_cast(data_type)


def successful_rows(cleaned: DataFrame, status: DataFrame, table: str) -> DataFrame:
    """Distinct cleaned rows of the table's successful files, with the file's
    order (received_ts, file_name) and, per stored column, the value and
    whether the file has that column. ``cleaned`` is ``clean_lines`` output,
    ``status`` that of ``file_status``."""
    ok = status.where((F.col("target_table") == table) & (F.col("status") == "Success")).select("file_name")
    rows = distinct_rows(cleaned.where(F.col("table") == table)).join(ok, "file_name", "left_semi")
    cols = []
    for name, dtype in DETAIL_SCHEMAS[table]:
        cols.append(typed(column_value(F.col("names"), F.col("cleaned"), name), dtype).alias(name))
        cols.append((F.array_position(F.col("names"), name) > 0).alias(f"_has_{name}"))
    return rows.select(F.struct("received_ts", "file_name").alias("_order"), *cols)


def apply_upserts(rows: DataFrame, table: str, target: DataFrame | None = None) -> DataFrame:
    """The table after upserting the files' rows in order onto ``target``.

    Per key, each column takes its value from the latest file that has
    the column (NULL included); a column no file has keeps the stored
    value, else NULL; a column that ``target`` lacks is left out. One
    aggregation over all files, no loop.
    """
    keys = list(TABLE_KEYS[table])
    schema = DETAIL_SCHEMAS[table]
    if target is not None:
        schema = [(name, dtype) for name, dtype in schema if name in target.columns]
        base = target.dropDuplicates().select(
            F.struct(F.lit(None).cast("timestamp_ntz").alias("received_ts"),
                     F.lit("").alias("file_name")).alias("_order"),
            *[x for name, _ in schema for x in (F.col(name), F.lit(True).alias(f"_has_{name}"))])
        rows = base.unionByName(rows.select(base.columns))
    others = [n for n, _ in schema if n not in keys]
    # A stored row sorts before every file: its order struct has a NULL time.
    order = F.struct(F.coalesce(F.col("_order.received_ts"), F.lit("0001-01-01").cast("timestamp_ntz")),
                     F.col("_order.file_name"))
    agg = rows.groupBy(*keys).agg(*[
        F.max_by(F.struct(F.col(n).alias("v")), F.when(F.col(f"_has_{n}"), order)).alias(n) for n in others])
    return agg.select(*[F.col(n) if n in keys else F.col(f"{n}.v").alias(n) for n, _ in schema])


def overwritten_values(rows: DataFrame, status: DataFrame, table: str) -> DataFrame:
    """Every stored value that a later file of the table changed when its files were applied in order.

    ``rows`` is ``successful_rows`` output. One row per file, key and column: load_no (the
    file's place among the table's successful files, from 1), file_name, key_text,
    column_name, old_value and new_value. The first row of a key changes nothing, nor does
    a file without the column. Until a file has the column, its stored value is NULL.
    """
    files = status.where((F.col("target_table") == table) & (F.col("status") == "Success"))
    order = files.select(F.struct("received_ts", "file_name").alias("_order"),
                         F.row_number().over(Window.partitionBy("target_table").orderBy("received_ts", "file_name")).alias("load_no"))
    keys = TABLE_KEYS[table]
    cells = rows.join(order, "_order").select(
        "load_no", F.col("_order.file_name").alias("file_name"), F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_text"),
        F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).cast("string").alias("new_value"), F.col(f"_has_{n}").alias("has"))
                           for n, _ in DETAIL_SCHEMAS[table] if n not in keys])))
    earlier = Window.partitionBy("key_text", "column_name").orderBy("load_no").rowsBetween(Window.unboundedPreceding, -1)
    stored = F.last(F.when(F.col("has"), F.struct("new_value")), ignorenulls=True).over(earlier)
    known = cells.withColumn("old_value", stored["new_value"]).withColumn("loads_before", F.count("*").over(earlier))
    return known.where("has and loads_before > 0 and not (old_value <=> new_value)").select(
        F.lit(table).alias("target_table"), "load_no", "file_name", "key_text", "column_name", "old_value", "new_value")


def last_full_refresh(rows: DataFrame, status: DataFrame, table: str) -> DataFrame:
    """The distinct rows of the table's last successful file: each file replaces the
    table, one with a header alone by no rows."""
    last = status.where((F.col("target_table") == table) & (F.col("status") == "Success")) \
        .agg(F.max(F.struct("received_ts", "file_name")).alias("_last"))
    data = [c for c in rows.columns if not c.startswith("_")]
    return rows.join(last, rows["_order"] == last["_last"], "left_semi").select(*data).dropDuplicates()
