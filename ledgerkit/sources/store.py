"""The warehouse: Parquet tables under one root, written the Spark way.

Layers follow the bank's layout: ``ds`` detail tables, ``dm`` marts and
``logs`` the run log. No write touches rows that a reader may be using: a
table replaced as a whole gets a new version folder, and new dates of a mart go
to a folder of their own. A small pointer file per layer says which folder holds
the current rows of each date; writing its next version makes all new dates, of
several marts too, visible at once.

A mart whose rows stay the same for many days can be stored as periods: a row then
lies in the partition of its first day and names its last one, never later than that
month's end. Readers get a row for each day all the same.

Assumes one writer per layer at a time, as a scheduled batch job has.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerkit.functions.dates import day_range, day_sequence, lit_date
from ledgerkit.session import storage_path

POINTERS = "_current"


@dataclass(frozen=True)
class NewDates:
    """Rows written for some dates of a table and not yet visible to its readers."""

    table: str
    date_col: str
    run: str
    dates: tuple[dt.date, ...]
    schema: T.StructType
    rows: int
    last_col: str | None = None


def spans(dates: Iterable[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """Runs of consecutive days as (first, last)."""
    out: list[tuple[dt.date, dt.date]] = []
    for day in sorted(set(dates)):
        if out and day - out[-1][1] == dt.timedelta(days=1):
            out[-1] = out[-1][0], day
        else:
            out.append((day, day))
    return out


def within(date_col: str, dates: Iterable[dt.date]) -> Column:
    """The column's date is one of ``dates``, as a few ranges that reach the scan."""
    return reduce(or_, [F.col(date_col).between(lit_date(a), lit_date(b)) for a, b in spans(dates)], F.lit(False))


def by_month(dates: Iterable[dt.date]) -> Column:
    """The runs of consecutive days in ``dates``, cut at month ends, as an array of structs of lo and hi."""
    months: dict[dt.date, list[dt.date]] = {}
    for day in dates:
        months.setdefault(day.replace(day=1), []).append(day)
    return F.array(*[F.struct(lit_date(a).alias("lo"), lit_date(b).alias("hi")) for m in sorted(months) for a, b in spans(months[m])])


def clipped(periods: DataFrame, date_col: str, last_col: str, to: Column) -> DataFrame:
    """The parts of ``periods`` (date_col to last_col) within the runs of days ``to``."""
    parts = periods.select("*", F.inline(to)).where((F.col(date_col) <= F.col("hi")) & (F.col(last_col) >= F.col("lo")))
    return parts.withColumns({date_col: F.greatest(date_col, "lo"), last_col: F.least(last_col, "hi")}).drop("lo", "hi")


class Warehouse:
    """Table locations below a root folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def versions(self, layer: str, table: str) -> list[int]:
        """Complete versions of a table that is replaced as a whole, oldest first."""
        fs, path = storage_path(self.spark, self.path(layer, table))
        if not fs.exists(path):
            return []
        names = [f.getPath().getName() for f in fs.listStatus(path)]
        complete = [n for n in names if re.fullmatch(r"v\d{8}", n)
                    and fs.exists(storage_path(self.spark, f"{path.toString()}/{n}/_SUCCESS")[1])]
        return sorted(int(n[1:]) for n in complete)

    def location(self, layer: str, table: str) -> str:
        """Where the rows to read lie: the latest complete version, if the table has versions."""
        found = self.versions(layer, table)
        return self.path(layer, table) + (f"/v{found[-1]:08d}" if found else "")

    def exists(self, layer: str, table: str) -> bool:
        """Whether the table has been stored."""
        return table in self.pointers(layer)["tables"] or bool(self.versions(layer, table))

    def read(self, layer: str, table: str, new: NewDates | None = None, days: Iterable[dt.date] | None = None,
             as_periods: bool = False) -> DataFrame:
        """The table's current rows, of ``days`` alone if given; ``new`` dates count as if they were
        published. ``as_periods`` leaves a table of periods as it is stored."""
        stored = self.pointers(layer)["tables"].get(table)
        if stored is None and new is None:
            return self.spark.read.parquet(self.location(layer, table))
        runs = {} if stored is None else {dt.date.fromisoformat(d): run for d, run in stored["runs"].items()}
        schema, date_col = (new.schema, new.date_col) if new else (T.StructType.fromJson(stored["schema"]), stored["date_col"])
        last_col = new.last_col if new else stored.get("last_col")
        runs |= {d: new.run for d in new.dates} if new else {}
        if days is not None:
            wanted = set(days)
            runs = {d: run for d, run in runs.items() if d in wanted} or dict(list(runs.items())[:1])
        by_run: dict[str, list[dt.date]] = {}
        for day, run in runs.items():
            by_run.setdefault(run, []).append(day)
        path = self.path(layer, table)
        rows = (self.spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.StringType())]))
                .option("basePath", path).parquet(*[f"{path}/run={run}" for run in by_run]))
        if last_col:
            months = reduce(or_, [(F.col("run") == run) & within(date_col, {d.replace(day=i) for d in of_run for i in range(1, d.day + 1)})
                                  for run, of_run in by_run.items()])
            rows = rows.where(months).withColumn(last_col, F.coalesce(last_col, date_col))
            rows = clipped(rows, date_col, last_col, F.coalesce(*[F.when(F.col("run") == run, by_month(of_run)) for run, of_run in by_run.items()]))
            if as_periods:
                return rows.select(*schema.names)
            return rows.withColumn(date_col, F.explode(day_sequence(F.col(date_col), F.col(last_col)))) \
                .select(*[c for c in schema.names if c != last_col])
        current = reduce(or_, [(F.col("run") == run) & within(date_col, of_run) for run, of_run in by_run.items()])
        return rows.where(current).select(*schema.names)

    def pointers(self, layer: str) -> dict:
        """The layer's latest pointer file: per table the run of each date, and the marks of its writers."""
        fs, folder = storage_path(self.spark, self.path(layer, POINTERS))
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        latest = max((n for n in names if re.fullmatch(r"v\d{8}\.json", n)), default=None)
        if latest is None:
            return {"version": 0, "tables": {}, "marks": {}}
        stream = fs.open(storage_path(self.spark, f"{folder.toString()}/{latest}")[1])
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def publish(self, layer: str, *new: NewDates, marks: dict[str, int] | None = None) -> None:
        """Make all ``new`` dates visible at once. ``marks`` are kept with them, for a
        writer that must know after a restart how far it came."""
        now = self.pointers(layer)
        for dates in new:
            table = now["tables"].setdefault(dates.table, {"runs": {}})
            if dates.last_col or not table.get("last_col"):  # single days fit into a table of periods
                table |= {"date_col": dates.date_col, "schema": dates.schema.jsonValue(), "last_col": dates.last_col}
            table["runs"] |= {d.isoformat(): dates.run for d in dates.dates}
        now["marks"] |= marks or {}
        now["version"] += 1
        folder = self.path(layer, POINTERS)
        fs, draft = storage_path(self.spark, f"{folder}/{uuid.uuid4().hex}.draft")
        out = fs.create(draft)
        out.write(json.dumps(now).encode())
        out.close()
        final = storage_path(self.spark, f"{folder}/v{now['version']:08d}.json")[1]
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another writer published {final.toString()} first")


def count_while_writing(df: DataFrame, name: str = "rows", each: Column | None = None) -> tuple[DataFrame, Observation]:
    """Attach an observation that counts the rows as they are written, or adds up ``each``."""
    obs = Observation(name)
    return df.observe(obs, (F.count(F.lit(1)) if each is None else F.coalesce(F.sum(each), F.lit(0))).alias("rows")), obs


def stage_dates(wh: Warehouse, layer: str, table: str, df: DataFrame, date_col: str, dates: Sequence[dt.date],
                last_col: str | None = None) -> NewDates:
    """Write those rows of ``df`` that belong to ``dates`` beside the table, for ``Warehouse.publish``.
    With ``last_col``, rows are periods from date_col to last_col."""
    rows = clipped(df, date_col, last_col, by_month(dates)) if last_col else df.where(within(date_col, dates))
    # Rebalance on the date: each date is written by few tasks (few files per
    # partition), while adaptive execution still splits a date too large for one.
    ordered = rows.select(*[c for c in df.columns if c != date_col], date_col).hint("rebalance", date_col)
    observed, obs = count_while_writing(ordered, each=F.datediff(last_col, date_col) + 1 if last_col else None)
    run = uuid.uuid4().hex
    observed.write.option("compression", "zstd").partitionBy(date_col).parquet(f"{wh.path(layer, table)}/run={run}")
    return NewDates(table, date_col, run, tuple(dates), ordered.schema, int(obs.get["rows"]), last_col)


def replace_dates(wh: Warehouse, layer: str, table: str, df: DataFrame, date_col: str,
                  first: dt.date, last: dt.date, only: Sequence[dt.date] | None = None, last_col: str | None = None) -> int:
    """Store ``df`` as the rows of the dates [first, last] of a date-partitioned
    table: those dates are replaced together, other dates stay untouched, and a date of
    the range without new rows ends empty. ``only`` narrows the range to the listed
    dates, ``last_col`` makes the rows periods. Returns the rows written, one for each day. ``df`` may read the table itself."""
    days = [d for d in day_range(first, last) if only is None or d in set(only)]
    new = stage_dates(wh, layer, table, df, date_col, days, last_col)
    wh.publish(layer, new)
    return new.rows


def overwrite_table(wh: Warehouse, layer: str, table: str, df: DataFrame) -> int:
    """Replace a whole table. The new rows go to a version folder of their own, which
    counts once Spark has marked it complete; until then, and if the write fails,
    readers keep the version before. Older versions stay for running readers and
    can be deleted by whoever looks after the storage."""
    fs, folder = storage_path(wh.spark, wh.path(layer, table))
    taken = [int(f.getPath().getName()[1:]) for f in fs.listStatus(folder)
             if re.fullmatch(r"v\d{8}", f.getPath().getName())] if fs.exists(folder) else []
    observed, obs = count_while_writing(df)
    (observed.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
     .parquet(f"{wh.path(layer, table)}/v{max(taken, default=0) + 1:08d}"))
    return int(obs.get["rows"])
