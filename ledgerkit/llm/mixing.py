"""Mix sources to target weights by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix. Among
all rates that give a source its target in words and stay within the most allowed
copies, the balanced ones stay closest (in entropy) to taking each document once.
The dual of that problem has one multiplier per source:

    rate = min(max_repeat, exp(b * size))

So a source that must grow repeats its long documents first, and one that must
shrink drops them first: that changes the fewest documents. Newton's method solves
for b; each iteration is one aggregation over the documents counted by size.
The rates are then rounded into whole copies along the documents sorted by size,
so that the words taken from a source stay within about one document of its target.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkit.llm.common import documents, stored, word_count

# Weights of the sources in code-point order, repeating; a null source comes last.
WEIGHTS = (3, 1, 2)
# Words of the whole mix and the most that one source may give, as multiples of what there is.
TOTAL_SHARE = 1.5
MAX_REPEAT = 2.0
# Rounding runs over narrow bands of document sizes, each dealt to this many tasks.
SALTS = 16
MAX_STEPS = 40


def source_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS,
                   total_share: float = TOTAL_SHARE, max_repeat: float = MAX_REPEAT) -> DataFrame:
    """Add ``target`` to a table with one row per source (source, source_size).

    The total is shared by weight. A source whose share exceeds ``max_repeat``
    times its size gets that limit, and the excess is shared again among the
    others. Sources reach their limit in the order of limit / weight. The level is
    what the sources from one on get per weight if all before it are at their limit;
    it rises until the first source that stays below its limit, and that is the final one.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("fill", "weight", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).orderBy(F.lit(1))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    level = ((F.lit(total_share) * F.sum("source_size").over(whole)
              - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
    return (sources.withColumn("weight", weight)
            .withColumn("limit", F.lit(max_repeat) * F.col("source_size"))
            .withColumn("fill", F.col("limit") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max("level").over(whole))
            .withColumn("target", F.least("limit", F.col("weight") * F.col("level")))
            .drop("weight", "limit", "fill", "level"))


def balanced_multipliers(sizes: DataFrame, targets: DataFrame, max_repeat: float = MAX_REPEAT,
                         tolerance: float = 1e-9) -> DataFrame:
    """Solve the dual by Newton's method on the logarithm of the words taken.

    ``sizes`` has source and size per document, ``targets`` source, source_size and
    target. Returns the targets with the multiplier b. The words taken grow with b, and
    b lies between 0 and log(target / source_size); a step that leaves what is known of
    that range halves it instead. Sources without words are left out.
    """
    counts = stored(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "mix_counts")
    end = F.log(F.col("target") / F.col("source_size"))
    full = F.col("target") >= F.lit(max_repeat) * F.col("source_size")
    state = stored(targets.where("source_size > 0 and target > 0").select(
        "*", F.least(end, F.lit(0.0)).alias("low"), F.greatest(end, F.lit(0.0)).alias("high"),
        F.when(full, F.greatest(end, F.lit(0.0))).otherwise(0.0).alias("b")), "mix_step")
    for _ in range(MAX_STEPS):
        size = F.col("d.size")
        rate = F.exp(F.col("s.b") * size)
        moments = (counts.alias("d").join(state.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
                   .groupBy(F.col("s.source").alias("source"))
                   .agg(F.sum(F.least(rate, F.lit(max_repeat)) * F.col("n") * size).alias("words"),
                        F.sum(F.when(rate < max_repeat, rate * F.col("n") * size * size).otherwise(0.0)).alias("slope")))
        low = F.when(F.col("words") < F.col("target"), F.col("b")).otherwise(F.col("low"))
        high = F.when(F.col("words") > F.col("target"), F.col("b")).otherwise(F.col("high"))
        newton = F.col("b") + F.try_divide(F.log(F.col("target") / F.col("words")) * F.col("words"), F.col("slope"))
        step = stored(moments.alias("m").join(state.alias("s"), F.col("m.source").eqNullSafe(F.col("s.source")))
                      .select("s.*", "words", "slope").withColumns({"low": low, "high": high, "newton": newton})
                      .withColumn("gap", F.abs(F.col("words") / F.col("target") - 1)), "mix_step")
        inside = (F.col("newton") >= F.col("low")) & (F.col("newton") <= F.col("high"))
        state = step.withColumn("b", F.when(F.col("gap") < tolerance, F.col("b")).when(inside, F.col("newton"))
                                .otherwise((F.col("low") + F.col("high")) / 2)).drop("words", "slope", "newton", "gap")
        worst = step.agg(F.max("gap")).first()[0]
        if worst is None or worst < tolerance:
            break
    else:
        warnings.warn(f"after {MAX_STEPS} steps a source still misses its target by a share of {worst:.1e}", stacklevel=2)
    return state


def mix(docs: DataFrame, weights: Sequence[int] = WEIGHTS, total_share: float = TOTAL_SHARE,
        max_repeat: float = MAX_REPEAT) -> DataFrame:
    """Choose how often each document enters the mix.

    ``docs`` has source, size (words, not null) and tie, a number that orders
    documents of one size reproducibly; other columns pass through. Adds
    source_size, target (of the source) and copies. Documents of a source
    without words get no copies. An empty table gives an empty result.
    """
    sizes = docs.select("source", "size")
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "mix_sources")
    targets = stored(source_targets(totals, weights, total_share, max_repeat), "mix_targets")
    solved = balanced_multipliers(sizes, targets, max_repeat).select(F.col("source").alias("_s"), "b")
    rates = stored(targets.join(solved, F.col("source").eqNullSafe(F.col("_s")), "left").select(
        F.col("source").alias("_source"), "source_size", "target", "b"), "mix_rates")
    # Rounded, so that sums taken in another order don't tip a copy.
    rate = F.coalesce(F.round(F.least(F.exp(F.col("b") * F.col("size")), F.lit(max_repeat)), 6), F.lit(0.0))
    rated = (docs.join(rates, F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("_rate", rate)
             .withColumn("_band", F.floor(8 * F.log2(F.col("size") + 1)))
             .withColumn("_salt", F.pmod(F.col("tie"), F.lit(SALTS))))
    # A running sum of rates over a source sorted by size, in two levels: within
    # a band and salt here, and before it from the few sums of bands and salts.
    cell = ["_source", "_band", "_salt"]
    sums = rated.groupBy(*cell).agg(F.sum(F.col("_rate").cast("decimal(20,6)")).alias("_sum"))
    earlier = Window.partitionBy("_source").orderBy("_band", "_salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(sums.select(F.col("_source").alias("_o"), F.col("_band").alias("_ob"), F.col("_salt").alias("_os"),
                                 F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")), "mix_offsets")
    up_to = Window.partitionBy(*cell).orderBy("size", "tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upper = F.col("_before") + F.sum(F.col("_rate").cast("decimal(20,6)")).over(up_to) + F.lit(0.5).cast("decimal(2,1)")
    lower = upper - F.col("_rate").cast("decimal(20,6)")
    return (rated.join(offsets, F.col("_source").eqNullSafe(F.col("_o")) & (F.col("_band") == F.col("_ob"))
                       & (F.col("_salt") == F.col("_os")))
            .withColumn("copies", (F.floor(upper) - F.floor(lower)).cast("int"))
            .drop("_source", "_band", "_salt", "_o", "_ob", "_os", "_before", "_rate", "b"))


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the words that the mix takes of it (repeats counted),
    beside its size and its source's size and target."""
    docs = documents(spark, data_dir).select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("tie"))
    return mix(stored(docs, "mix_sizes")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def mix_texts(docs: DataFrame) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it."""
    packed = docs.select(F.struct("*").alias("doc"), "source", word_count(F.col("text")).alias("size"),
                         F.xxhash64("doc_id", "text").alias("tie"))
    return (mix(packed).where("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*"))
