"""Ranked search by ball trees against scoring every document."""

import math
import random
import re
from collections import Counter

import pytest

from ledgerkit.llm import ball_tree_search as bts


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def expected(docs, items, top):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, c in counts:
            m = 75 + 25 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if t in c)
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top], 1)]
    return out


@pytest.mark.parametrize(("tree", "leaf", "at_once"), [(8192, 64, 256), (70, 3, 2)])
def test_matches_scoring_all_documents(spark, texts, monkeypatch, tree, leaf, at_once):
    monkeypatch.setattr(bts, "TREE_SIZE", tree)
    monkeypatch.setattr(bts, "LEAF_SIZE", leaf)
    monkeypatch.setattr(bts, "QUERIES_AT_ONCE", at_once)
    rng = random.Random(2)
    words = [f"w{k}" for k in range(300)]
    many = [" ".join(words[int(rng.paretovariate(0.6)) % 300] for _ in range(rng.randint(1, 60))) for _ in range(500)]
    rows = list(enumerate(texts + many + many[:30] + many[:1] * 40 + ["W1-w2_w1 é" * 900])) + [(None, many[3]), (5, many[8]), (5, many[8])]
    items = [(k, many[k * 7]) for k in range(12)] + [(50, None), (51, "?"), (52, "not there"), (53, "W1 w1 w9 É é"), (54, texts[0])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, terms string").repartition(3)
    queries = spark.createDataFrame([*items, items[0], (53, "zz")], "item_id long, text string")
    got = bts.search(docs, queries, top=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(expected(rows, items, 7))


def test_empty_tables_have_no_matches(spark, docs, empty):
    queries = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert bts.search(empty, queries).count() == 0
    assert bts.search(docs, queries.where("false")).count() == 0
