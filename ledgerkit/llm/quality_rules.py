"""Quality rules: text statistics, fixed limits and robust outlier detection.

A text fails outright when it has too few words or repeats itself too much. Of
the others, those that differ from the bulk of their language and source go. The
bulk is described by the minimum covariance determinant: the mean and covariance
of the three quarters of a group that lie closest together. Starting from medians,
each step keeps the nearest three quarters by the present estimate and estimates
anew, which never raises the determinant; it ends when that stands still. All
groups take a step together, as one grouped quantile and one grouped sum.

All of it is DataFrame expressions. A null text counts as empty; null languages and
sources are groups of their own; a document alone in its group is never an outlier.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.common import documents, let, stored, words

# Characters that mark symbol-ridden text.
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
# Words in a window; a window found twice in a text counts as repeated.
WINDOW = 5


MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# The share of a group that the estimate rests on.
COVERAGE = 0.75
# For four normal statistics: widens the covariance of that share to the whole
# group's, and the squared distance that one clean document in 10,000 exceeds.
WIDEN = 1.4866
LIMIT = 23.51
MAX_STEPS = 20

# The statistics compared, and the least spread that each is taken to have, so that
# a group of texts without a single symbol or repeat does not condemn the first one.
# A text's mean word length says little when it is short: it is drawn towards 5.
VECTOR = {
    "word_length": ("log((word_chars + 250) / (n_words + 50))", 0.05),
    "symbols": ("log1p(n_symbols / greatest(n_words, 1))", 0.05),
    "dup_lines": ("log1p(n_dup_lines / greatest(n_words, 1))", 0.05),
    "repeats": ("n_repeat_words / greatest(n_words, 1)", 0.10),
}
X = tuple(VECTOR)
PAIRS = [(a, b) for i, a in enumerate(X) for b in X[:i + 1]]


def _occurrences(text: Column, characters: str) -> Column:
    """How many of the (one-byte) characters a text has."""
    size = F.octet_length(text)
    return reduce(add, [size - F.octet_length(F.replace(text, F.lit(c))) for c in characters])


def repeated_words(tokens: Column) -> Column:
    """Words inside windows that occur twice or more in the text, first occurrence included.

    Windows are compared by a 64-bit hash. Sorting (hash, place) brings equal
    windows together; a repeated window then covers up to five words, fewer
    where the next repeated one begins earlier."""
    n = F.size(tokens)
    places = F.sequence(F.lit(1), n - WINDOW + 1)
    hashes = F.transform(places, lambda i: F.xxhash64(*[F.element_at(tokens, i + k) for k in range(WINDOW)]))

    def covered(hashed: Column) -> Column:
        marked = F.array_sort(F.transform(hashed, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(one: Column, at: Column, sorted_: Column) -> Column:
            return ((F.get(sorted_, at - 1)["h"] == one["h"]).eqNullSafe(True)
                    | (F.get(sorted_, at + 1)["h"] == one["h"]).eqNullSafe(True))

        found = let(marked, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda one, at: twice(one, at, s)), lambda one: one["i"])))
        return let(found, lambda p: F.aggregate(
            F.transform(p, lambda i, at: F.least(F.lit(WINDOW), F.coalesce(F.get(p, at + 1) - i, F.lit(WINDOW)))),
            F.lit(0), add))

    # Most texts repeat no window, which a hash set shows without sorting.
    return F.when(n <= WINDOW, 0).otherwise(let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def text_statistics(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Counts of every whole text, beside its language and source and the columns to
    ``keep`` packed as ``doc``; a null text has none."""
    base = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), "lang", "source", words(F.col("text")).alias("w"), F.coalesce("text", F.lit("")).alias("t"))
    lines = F.filter(F.split("t", "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    return base.select(
        "doc", "lang", "source", F.size("w").cast("long").alias("n_words"),
        (F.char_length("t") - _occurrences(F.col("t"), SPACES)).cast("long").alias("word_chars"),
        _occurrences(F.col("t"), SYMBOLS).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("w")).cast("long").alias("n_repeat_words"))


def _distance(x, mean, factor) -> Column:
    """Squared Mahalanobis distance, by forward substitution with the Cholesky factor."""
    z: dict[str, Column] = {}
    for i, a in enumerate(X):
        z[a] = (x(a) - mean(a) - reduce(add, [factor(a, b) * z[b] for b in X[:i]], F.lit(0.0))) / factor(a, a)
    return reduce(add, [v * v for v in z.values()])


def _with_factor(groups: DataFrame) -> DataFrame:
    """Add the Cholesky factor ``l_a_b`` of the covariance ``c_a_b``, and its log determinant."""
    for i, a in enumerate(X):
        for j, b in enumerate(X[:i + 1]):
            rest = F.col(f"c_{a}_{b}") - reduce(add, [F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}") for k in X[:j]], F.lit(0.0))
            groups = groups.withColumn(f"l_{a}_{b}", F.sqrt(rest) if a == b else rest / F.col(f"l_{b}_{b}"))
    return groups.withColumn("log_det", reduce(add, [2 * F.log(f"l_{a}_{a}") for a in X]))


def _same_group(a: str, b: str) -> Column:
    return F.col(f"{a}.lang").eqNullSafe(F.col(f"{b}.lang")) & F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """The estimate of each lang and source: means ``m_a``, factor ``l_a_b``.

    ``vectors`` has lang, source and the columns of VECTOR."""
    floor = {a: F.lit(least) for a, (_, least) in VECTOR.items()}
    centre = stored(vectors.groupBy("lang", "source").agg(
        *[F.percentile_approx(a, 0.5, 10_000).alias(f"m_{a}") for a in X]), "quality_step")
    spread = (vectors.alias("v").join(centre.alias("g"), _same_group("v", "g"))
              .groupBy("v.lang", "v.source").agg(*[F.first(f"m_{a}").alias(f"m_{a}") for a in X], *[
                  F.percentile_approx(F.abs(F.col(a) - F.col(f"m_{a}")), 0.5, 10_000).alias(f"s_{a}") for a in X]))
    for a, b in PAIRS:
        start = F.pow(1.4826 * F.col(f"s_{a}"), 2) + F.pow(floor[a], 2) if a == b else F.lit(0.0)
        spread = spread.withColumn(f"c_{a}_{b}", start)
    now, last = stored(_with_factor(spread), "quality_step"), None
    for _ in range(MAX_STEPS):
        near = vectors.alias("v").join(now.alias("g"), _same_group("v", "g")).select(
            "v.*", *[F.col(f"g.m_{a}").alias(f"m_{a}") for a in X],
            _distance(lambda a: F.col(f"v.{a}"), lambda a: F.col(f"g.m_{a}"), lambda a, b: F.col(f"g.l_{a}_{b}")).alias("d"))
        cut = stored(near.groupBy("lang", "source").agg(F.percentile_approx("d", COVERAGE, 10_000).alias("cut")),
                     "quality_step")
        off = {a: F.col(f"n.{a}") - F.col(f"n.m_{a}") for a in X}
        sums = (near.alias("n").join(cut.alias("c"), _same_group("n", "c")).where("d <= cut")
                .groupBy("n.lang", "n.source")
                .agg(*[F.first(f"n.m_{a}").alias(f"o_{a}") for a in X], *[F.avg(off[a]).alias(f"e_{a}") for a in X],
                     *[F.avg(off[a] * off[b]).alias(f"q_{a}_{b}") for a, b in PAIRS]))
        estimate = sums.select("lang", "source", *[(F.col(f"o_{a}") + F.col(f"e_{a}")).alias(f"m_{a}") for a in X], *[
            (F.lit(WIDEN) * (F.col(f"q_{a}_{b}") - F.col(f"e_{a}") * F.col(f"e_{b}"))
             + (F.pow(floor[a], 2) if a == b else F.lit(0.0))).alias(f"c_{a}_{b}") for a, b in PAIRS])
        now = stored(_with_factor(estimate), "quality_step")
        total = now.agg(F.sum("log_det")).first()[0]
        if total is None or last is not None and total > last - 1e-3:
            break
        last = total
    else:
        warnings.warn(f"the quality estimates still change after {MAX_STEPS} steps", stacklevel=2)
    return now


def judge(stats: DataFrame) -> DataFrame:
    """Add base_failed, distance (squared; null if failed) and kept to ``text_statistics``."""
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    vectors = stats.withColumn("base_failed", failed).withColumns({a: F.expr(x) for a, (x, _) in VECTOR.items()})
    groups = robust_estimates(vectors.where("not base_failed").select("lang", "source", *X))
    distance = _distance(lambda a: F.col(f"v.{a}"), lambda a: F.col(f"g.m_{a}"), lambda a, b: F.col(f"g.l_{a}_{b}"))
    return (vectors.alias("v").join(groups.alias("g"), _same_group("v", "g"), "left")
            .select("v.*", F.when(~F.col("base_failed"), distance).alias("distance")).drop(*X)
            .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= LIMIT)))


def corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics and the verdict of every document."""
    stats = stored(text_statistics(documents(spark, data_dir), ["doc_id"]), "quality_stats")
    return judge(stats).select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                               "base_failed", "kept", "lang", "source", "distance")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, unchanged."""
    return judge(stored(text_statistics(docs, docs.columns), "quality_stats")).where("kept").select("doc.*")
