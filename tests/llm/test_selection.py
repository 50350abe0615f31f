"""Quality rules, the classifier, search and mixing."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerkit.llm.mixing import mix, mix_texts
from ledgerkit.llm.quality_classifier import Features, fit, sampled_features, scores
from ledgerkit.llm.quality_rules import (COVERAGE, PAIRS, VECTOR, WIDEN, X, judge, keep_good, robust_estimates,
                                         text_statistics)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_statistics_and_base_rules(docs, texts, empty):
    for row in judge(text_statistics(docs, ["doc_id"])).collect():
        text, w = texts[row.doc.doc_id] or "", words(texts[row.doc.doc_id])
        lines = [x for x in text.split("\n") if words(x)]
        seen = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        again = {k for i in range(len(w) - 4) if seen[tuple(w[i:i + 5])] > 1 for k in range(i, i + 5)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))
        assert row.base_failed == (len(w) < 10 or 100 * len(again) > 20 * len(w))
        assert not (row.base_failed and row.kept)
    assert keep_good(docs).columns == docs.columns
    assert keep_good(empty).count() == 0


def test_symbol_ridden_text_is_an_outlier(spark):
    clean = [(k, " ".join(f"word{(k * j) % 97}" for j in range(1, 60)), "en", "a") for k in range(1, 40)]
    junk = (99, " ".join(f"w{j}***%%%" for j in range(60)), "en", "a")
    out = judge(text_statistics(spark.createDataFrame([*clean, junk], "doc_id long, text string, lang string, source string"), ["doc_id"]))
    assert [r.doc.doc_id for r in out.where("not kept and not base_failed").collect()] == [99]


def test_estimates_match_concentration_steps_in_numpy(spark):
    rng, rows = np.random.default_rng(9), []
    for group, n in (("a", 400), (None, 90)):
        x = rng.normal(size=(n, 4)) @ np.array([[1, .8, 0, 0], [0, .5, .3, 0], [0, 0, 1, .2], [0, 0, 0, .4]])
        x[:n // 10] += 9 * rng.choice([-1, 1], (n // 10, 4))
        rows += [("en", group, *map(float, r)) for r in x]
    table = spark.createDataFrame(rows, "lang string, source string, " + ", ".join(f"{a} double" for a in X)).repartition(3)
    rank = lambda v, share: np.sort(v, axis=0)[int(np.ceil(share * len(v))) - 1]
    floor = np.diag([least**2 for _, least in VECTOR.values()])
    for got in robust_estimates(table).collect():
        x = np.array([r[2:] for r in rows if r[1] == got.source])
        mean = rank(x, 0.5)
        cov = np.diag((1.4826 * rank(np.abs(x - mean), 0.5)) ** 2) + floor
        for _ in range(20):
            d = np.einsum("ij,jk,ik->i", x - mean, np.linalg.inv(cov), x - mean)
            near = x[d <= rank(d, COVERAGE)]
            mean, cov = near.mean(axis=0), WIDEN * np.cov(near.T, bias=True) + floor
        assert np.allclose([got[f"m_{a}"] for a in X], mean, atol=0.02)
        assert np.allclose([got[f"c_{a}_{b}"] for a, b in PAIRS], [cov[X.index(a), X.index(b)] for a, b in PAIRS], atol=0.05)


def test_labels_may_be_missing_repeated_or_absent(spark, docs, texts, empty):
    labels = spark.createDataFrame([(k, q) for k, q in [(0, 1), (0, 1), (1, None), (2, 0), (None, 1), (999, 0)]], "doc_id long, quality int")
    rows, good = sampled_features(docs, labels, 100)
    assert sorted(good.tolist()) == [False, True] and len(rows) == 2
    for few in (labels, labels.where("false")):
        found = {r.doc_id: r.score for r in scores(docs, fit(*sampled_features(docs, few, 100))).collect()}
        assert found.keys() == set(range(len(texts))) and all(0 <= s <= 1 for s in found.values())
    assert scores(empty, fit(*sampled_features(empty, labels, 100))).count() == 0


def test_classifier_parts_two_kinds_of_text():
    rng, finder = np.random.default_rng(3), Features()
    made = [" ".join(rng.choice(["alpha", "beta", "gamma"] if k % 2 else ["al%%", "be%%", "ga%%"], 30)) for k in range(200)]
    rows, good = [finder.of(t.encode()) for t in made], np.arange(200) % 2 == 1
    model = fit(rows[:150], good[:150])
    assert [model.score(r) >= 0.5 for r in rows[150:]] == good[150:].tolist()
    assert 0 <= model.score(finder.of(b"")) <= 1


def best_scores(texts, queries, k):
    bags = {i: Counter(words(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for i, t in enumerate(texts)}
    bags = {i: b for i, b in bags.items() if b}
    mean, df = sum(b.total() for b in bags.values()) / len(bags), Counter(t for b in bags.values() for t in b)
    idf = {t: math.log(1 + (len(bags) - n + 0.5) / (n + 0.5)) for t, n in df.items()}
    for q in filter(bags.get, queries):
        score = lambda b: sum(idf[t] * b[t] * 2.2 / (b[t] + 1.2 * (0.25 + 0.75 * b.total() / mean)) for t in bags[q] if t in b)
        yield q, sorted((s for i, b in bags.items() if i != q and (s := score(b))), reverse=True)[:k]


@pytest.mark.parametrize("share", [0.4, 1.5, 1.9, 2.0])
def test_mix_rates_tilt_by_size_within_the_limit(spark, share):
    sizes, n = (10, 300, 1000, 3000), 100
    low, high = -1.0, 1.0
    rates = lambda b: [min(2.0, math.exp(min(b * s, 50))) for s in sizes]
    for _ in range(100):
        b = (low + high) / 2
        low, high = (b, high) if sum(r * s for r, s in zip(rates(b), sizes, strict=True)) < share * sum(sizes) else (low, b)
    rows = spark.createDataFrame([("a", s, 7 * k + s) for s in sizes for k in range(n)], "source string, size long, tie long")
    got = {r["size"]: r.copies for r in mix(rows, total_share=share).groupBy("size").agg(F.sum("copies").alias("copies")).collect()}
    assert all(abs(got[s] - n * r) <= 1.01 for s, r in zip(sizes, rates(high), strict=True))


def test_mix_meets_the_targets(spark, docs, empty):
    rows = spark.range(3000).select("id", F.element_at(F.array(F.lit("a"), F.lit("b"), F.lit(None)), (F.col("id") % 3 + 1).cast("int")).alias("source"),
                                    (F.col("id") % 50).alias("size"), F.xxhash64("id").alias("tie"))
    out = mix(rows).groupBy("source").agg(F.first("target").alias("t"), F.first("source_size").alias("s"),
                                          F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()
    assert math.isclose(sum(r.t for r in out), 1.5 * sum(r.s for r in out))
    assert all(r.most <= 2 and r.t <= 2 * r.s and abs(r.taken - r.t) <= 100 for r in out)
    assert mix_texts(docs).columns == docs.columns
    assert mix_texts(empty).count() == 0
