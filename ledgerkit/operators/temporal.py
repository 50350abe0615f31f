"""Validity intervals: point-in-time lookups, period overlaps, gaps and overlaps.

Dimension rows (account versions, exchange rates, ledger directory rows)
carry an inclusive interval [start, end], a NULL end being open. Where
several rows of one key are valid on a day, the one with the latest start
wins. Identical repeated rows count once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.dates import day_sequence, lit_date, month_sequence
from ledgerkit.sources.tables import measured

ACCOUNT_INTERVAL = ("data_actual_date", "data_actual_end_date")
RATE_INTERVAL = ("data_actual_date", "data_actual_end_date")
LEDGER_INTERVAL = ("start_date", "end_date")


def valid_on_day(day: Column, start: str, end: str) -> Column:
    """start <= day <= end, a NULL end being open."""
    return (F.col(start) <= day) & (F.col(end).isNull() | (F.col(end) >= day))


def overlaps(first: dt.date, last: dt.date, start: str, end: str) -> Column:
    """The row's interval shares a day with [first, last]."""
    return (F.col(start) <= lit_date(last)) & (F.col(end).isNull() | (F.col(end) >= lit_date(first)))


def snapshot_on(dim: DataFrame, key: str | Sequence[str], day: dt.date,
                start: str = ACCOUNT_INTERVAL[0], end: str = ACCOUNT_INTERVAL[1]) -> DataFrame:
    """Point-in-time view: per key, the valid row with the latest start."""
    keys = [key] if isinstance(key, str) else list(key)
    valid = dim.dropDuplicates().filter(valid_on_day(lit_date(day), start, end))
    return latest_by(valid, keys, start)


def latest_by(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the largest ``order_col``.

    ``max_by`` over a struct keeps the aggregation partial (map-side), so a
    hot key costs one row per partition before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order_col)).alias("_w")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in others])


def winner_segments(dim: DataFrame, key: str, start: str, end: str, columns: Sequence[str]) -> DataFrame:
    """Disjoint validity segments per key, each with the winning row's columns.

    The days on which the set of valid rows of a key can change are its
    starts and its ends + 1; between two such boundaries the winner (the
    valid row with the latest start) is constant. Segments are found on
    intervals, never on days, so their number grows with the rows of
    ``dim``, not with the length of the intervals. Where a row starts, it wins;
    only after an end are the key's rows searched for the winner. Columns: key,
    seg_from, seg_to (NULL = open), ``columns``. Days no row covers have no segment.
    """
    cols = list(dict.fromkeys(columns))
    rows = dim.select(key, start, end, *[c for c in cols if c not in (key, start, end)]).dropDuplicates() \
        .where(F.col(key).isNotNull() & F.col(start).isNotNull()
               & (F.col(end).isNull() | (F.col(end) >= F.col(start))))
    packed = F.struct(*[F.col(c).alias(c) for c in cols])
    bounds = rows.select(key, F.col(start).alias("b"), packed.alias("_w")).unionByName(
        rows.where(F.col(end).isNotNull()).select(key, F.date_add(end, 1).alias("b")), allowMissingColumns=True)
    nxt = F.lead("b").over(Window.partitionBy(key).orderBy("b"))
    segs = bounds.groupBy(key, "b").agg(F.max("_w").alias("_w")) \
        .select(key, F.col("b").alias("seg_from"), F.date_sub(nxt, 1).alias("seg_to"), "_w")
    ended = segs.where(F.col("_w").isNull()).drop("_w").join(
        rows.withColumnRenamed(key, "_rk"),
        (F.col(key) == F.col("_rk")) & (F.col(start) < F.col("seg_from"))
        & (F.col(end).isNull() | (F.col(end) >= F.col("seg_from"))))
    resumed = ended.groupBy(key, "seg_from", "seg_to").agg(F.max_by(packed, F.col(start)).alias("_w"))
    won = segs.where(F.col("_w").isNotNull()).unionByName(resumed)
    return won.select(key, "seg_from", "seg_to", *[F.col(f"_w.{c}").alias(c) for c in cols])


def repaired_periods(dim: DataFrame, key: str, start: str, end: str, values: Sequence[str]) -> DataFrame:
    """The history of ``dim`` as one clean sequence per key: the longest periods in which the
    winning rows agree in ``values``. Columns: key, valid_from, valid_to (NULL = open), ``values``."""
    segs = winner_segments(dim, key, start, end, values).withColumn("_v", F.struct(*values))
    by_start = Window.partitionBy(key).orderBy("seg_from")
    goes_on = (F.date_add(F.lag("seg_to").over(by_start), 1) == F.col("seg_from")) & F.lag("_v").over(by_start).eqNullSafe(F.col("_v"))
    runs = segs.withColumn("_starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)) \
        .withColumn("_run", F.sum("_starts").over(by_start))
    return runs.groupBy(key, "_run").agg(
        F.min("seg_from").alias("valid_from"), F.max_by("seg_to", "seg_from").alias("valid_to"), F.first("_v").alias("_v")) \
        .select(key, "valid_from", "valid_to", *[F.col(f"_v.{c}").alias(c) for c in values])


def attach_valid(facts: DataFrame, dim: DataFrame, key: str, date_col: str,
                 columns: Sequence[str], start: str, end: str,
                 dim_key: str | None = None, prefix: str = "", few: bool = False) -> DataFrame:
    """As-of left join: add ``columns`` of the ``dim`` row valid on each fact's date.

    Facts are range-joined to the key's disjoint winner segments, so each
    fact matches at most one segment and never multiplies; no aggregation
    over the facts is needed. The segments are stored first, so that Spark
    picks the join from their size and can split a hot key of a shuffled one.
    ``few`` says that ``dim`` stays small however many facts there are: its segments are
    then sent to every task, and the facts stay where they are. Facts with a NULL key or date, or no valid row, get NULLs.
    """
    dim_key = dim_key or key
    d = dim.withColumnRenamed(dim_key, "_k") if dim_key != "_k" else dim
    segs = winner_segments(d, "_k", start, end, columns)
    names = [f"_c{i}" for i in range(len(columns))]
    segs = segs.select("_k", F.col("seg_from").alias("_sf"), F.col("seg_to").alias("_st"),
                       *[F.col(c).alias(n) for c, n in zip(columns, names)])
    segs = measured(segs, "segments")
    if few:
        segs = F.broadcast(segs)
    cond = (F.col(key) == F.col("_k")) & (F.col(date_col) >= F.col("_sf")) \
        & (F.col("_st").isNull() | (F.col(date_col) <= F.col("_st")))
    out = facts.join(segs, on=cond, how="left")
    return out.select(*[F.col(c) for c in facts.columns],
                      *[F.col(n).alias(prefix + c) for c, n in zip(columns, names)])


def explode_days(dim: DataFrame, first: dt.date, last: dt.date, start: str, end: str,
                 day_col: str = "on_date") -> DataFrame:
    """One row per row of ``dim`` and day of its interval within [first, last].

    Intervals are clipped to the range before exploding, so open ends and
    far ends such as 2050-12-31 cost only the days of the range.
    """
    lo, hi = lit_date(first), lit_date(last)
    clipped = dim.where(overlaps(first, last, start, end) & (F.col(end).isNull() | (F.col(end) >= F.col(start))))
    return clipped.withColumn(
        day_col, F.explode(day_sequence(F.greatest(F.col(start), lo), F.least(F.coalesce(F.col(end), hi), hi))))


def versions_by_day(dim: DataFrame, key: str, first: dt.date, last: dt.date,
                    start: str = ACCOUNT_INTERVAL[0], end: str = ACCOUNT_INTERVAL[1],
                    day_col: str = "on_date") -> DataFrame:
    """Per key and day of [first, last] with a valid row: that day's winning row.

    Exploded from the disjoint winner segments clipped to the range, so
    each key and day appears once without aggregating the days.
    """
    columns = [c for c in dim.columns if c != key]
    segs = winner_segments(dim, key, start, end, columns)
    lo, hi = lit_date(first), lit_date(last)
    segs = segs.where((F.col("seg_from") <= hi) & (F.col("seg_to").isNull() | (F.col("seg_to") >= lo)))
    days = segs.withColumn(day_col, F.explode(day_sequence(
        F.greatest(F.col("seg_from"), lo), F.least(F.coalesce(F.col("seg_to"), hi), hi))))
    return days.select(key, day_col, *columns)


def versions_by_month(dim: DataFrame, key: str | Sequence[str], first: dt.date, last: dt.date,
                      start: str, end: str, month_col: str = "month_start") -> DataFrame:
    """Per key and month of [first, last]: the overlapping row with the latest start."""
    keys = [key] if isinstance(key, str) else list(key)
    lo, hi = lit_date(first), lit_date(last)
    # A row overlaps a month when start <= month end and end >= month start
    # (NULL end open); compared per month, so a row is kept when its start
    # month is not after its end month.
    clipped = dim.dropDuplicates().where(
        overlaps(first, last, start, end)
        & (F.col(end).isNull() | (F.trunc(F.col(end), "month") >= F.trunc(F.col(start), "month"))))
    months = clipped.withColumn(month_col, F.explode(month_sequence(
        F.greatest(F.col(start), lo), F.least(F.coalesce(F.col(end), hi), hi))))
    return latest_by(months, [*keys, month_col], start)


def months_fully_covered(dim: DataFrame, key: str, start: str, end: str,
                         first: dt.date, last: dt.date) -> DataFrame:
    """(key, month_start) for each month of [first, last] on every day of
    which some row of the key is valid, computed on disjoint segments."""
    lo, hi = lit_date(first), lit_date(last)
    segs = winner_segments(dim, key, start, end, [start])
    segs = segs.where((F.col("seg_from") <= hi) & (F.col("seg_to").isNull() | (F.col("seg_to") >= lo))) \
        .select(key, F.greatest("seg_from", lo).alias("s"), F.least(F.coalesce("seg_to", hi), hi).alias("e"))
    months = segs.withColumn("month_start", F.explode(month_sequence(F.col("s"), F.col("e"))))
    covered = F.datediff(F.least("e", F.last_day("month_start")), F.greatest("s", "month_start")) + 1
    per = months.groupBy(key, "month_start").agg(F.sum(covered).alias("days"))
    return per.where(F.col("days") == F.dayofmonth(F.last_day("month_start"))).select(key, "month_start")


def pairwise_overlaps(dim: DataFrame, key: str, start: str, end: str,
                      extra: Sequence[str] = ()) -> DataFrame:
    """Pairs of rows of one key whose intervals share a day.

    Rows sorted by start: a row can only overlap later rows that start no
    later than its own end, so each row is paired by a range self-join on
    the key. Empty intervals (end before start) overlap nothing.
    """
    rows = dim.select(key, start, end, *extra).dropDuplicates([key, start]) \
        .where(F.col(end).isNull() | (F.col(end) >= F.col(start)))
    a = rows.alias("a")
    b = rows.alias("b")
    cond = [F.col(f"a.{key}") == F.col(f"b.{key}"),
            F.col(f"a.{start}") < F.col(f"b.{start}"),
            F.col(f"a.{end}").isNull() | (F.col(f"a.{end}") >= F.col(f"b.{start}"))]
    joined = a.join(b, on=cond)
    overlap_to = F.when(F.col(f"a.{end}").isNull(), F.col(f"b.{end}")) \
        .when(F.col(f"b.{end}").isNull(), F.col(f"a.{end}")) \
        .otherwise(F.least(F.col(f"a.{end}"), F.col(f"b.{end}")))
    return joined.select(
        F.col(f"a.{key}").alias(key),
        F.col(f"a.{start}").alias("first_start"),
        F.col(f"b.{start}").alias("second_start"),
        F.col(f"b.{start}").alias("overlap_from"),
        overlap_to.alias("overlap_to"),
        *[F.col(f"a.{c}").alias(f"first_{c}") for c in extra],
        *[F.col(f"b.{c}").alias(f"second_{c}") for c in extra])


def coverage_gaps(dim: DataFrame, key: str, start: str, end: str,
                  first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Maximal runs of days on which no row of a key is valid.

    Without a range, gaps lie between a key's earliest start and its latest
    start. With [first, last], gaps are the uncovered runs inside it,
    including a key with no usable row at all (one gap over the range) when
    ``dim`` lists it with NULL intervals. Works on intervals, never on days:
    rows sorted by start, the running maximum end so far marks where
    coverage stops (gaps and islands).
    """
    far = F.lit(dt.date(9999, 12, 31))
    rows = dim.select(key, start, end).dropDuplicates()
    usable = rows.where(F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) >= F.col(start))))
    iv = usable.select(key, F.col(start).alias("s"), F.coalesce(F.col(end), far).alias("e"))
    if first is not None:
        lo, hi = lit_date(first), lit_date(last)
        iv = iv.where((F.col("s") <= hi) & (F.col("e") >= lo)) \
            .select(key, F.greatest("s", lo).alias("s"), F.least("e", hi).alias("e"))
        # Sentinels close the range: a zero-length row just before first and after last.
        keys = rows.select(key).distinct()
        iv = iv.unionByName(keys.select(key, F.date_sub(lo, 1).alias("s"), F.date_sub(lo, 1).alias("e"))) \
            .unionByName(keys.select(key, F.date_add(hi, 1).alias("s"), F.date_add(hi, 1).alias("e")))
    else:
        # Starts of rows that are never valid still bound the days looked at.
        span = rows.where(F.col(start).isNotNull()).groupBy(key).agg(F.min(start).alias("lo"), F.max(start).alias("hi"))
        iv = iv.unionByName(span.select(key, F.inline(F.array(
            F.struct(F.col("lo").alias("s"), F.col("lo").alias("e")),
            F.struct(F.col("hi").alias("s"), F.date_sub("hi", 1).alias("e"))))))
    w = Window.partitionBy(key).orderBy("s", "e")
    prev_max = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    with_prev = iv.withColumn("prev_e", prev_max)
    gaps = with_prev.where(F.col("prev_e").isNotNull() & (F.date_add("prev_e", 1) < F.col("s")))
    return gaps.select(key, F.date_add("prev_e", 1).alias("gap_from"),
                       F.date_sub("s", 1).alias("gap_to"),
                       F.datediff(F.date_sub("s", 1), F.col("prev_e")).cast("int").alias("days"))
