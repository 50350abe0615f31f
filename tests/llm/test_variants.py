"""Spelling variants and near-duplicate embeddings against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerkit.llm import embedding_duplicates as ed
from ledgerkit.llm.spelling_variants import spelling_variants


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected_variants(texts, min_length, min_count, ratio):
    runs = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    n = {w: c for w, c in runs.items() if len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize(("min_length", "min_count", "ratio"), [(6, 5, 5), (3, 1, 2)])
def test_variants_match_all_pairs_of_words(spark, min_length, min_count, ratio):
    rng = random.Random(3)
    words = ["".join(rng.choice("abÉé") for _ in range(rng.randint(1, 8))) for _ in range(250)]
    often = [w for w in words for _ in range(int(rng.paretovariate(0.4)) % 400)]
    rng.shuffle(often)
    texts = [" ".join(often[k::7]) for k in range(7)] + [None, "", "x", "ab-ab" * 3, "a" * 5000]
    docs = spark.createDataFrame([(t, k) for k, t in enumerate(texts)], "text string, n long").repartition(3)
    got = spelling_variants(docs, min_length, min_count, ratio).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len(got) == len({r.word for r in got})
    assert {tuple(r) for r in got} == expected_variants(texts, min_length, min_count, ratio)


def test_forms_are_followed_to_the_last(spark):
    counts = {"abcdef": 1, "abcdeg": 5, "abcdhg": 25, "abcihg": 125, "abjihg": 625}
    text = " ".join(w for w, n in counts.items() for _ in range(n))
    out = {r.word: (r.form, r.root) for r in spelling_variants(spark.createDataFrame([(text,)], "text string"), min_count=1).collect()}
    assert out["abcdef"] == ("abcdeg", "abjihg") and out["abjihg"] == (None, "abjihg")


def test_no_words_give_no_rows(spark, empty):
    assert spelling_variants(empty).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(empty, ratio=1)


def expected_links(vectors, threshold):
    usable = {k: np.array(v, float) for k, v in vectors.items()
              if v and None not in v and np.isfinite(v).all() and any(v)}
    links = {k: set() for k in vectors}
    for a, x in usable.items():
        for b, y in usable.items():
            if a != b and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= threshold:
                links[a].add(b)
    component = {k: k for k in vectors}
    for _ in vectors:
        component = {k: min([component[k], *(component[j] for j in links[k])]) for k in vectors}
    return {(k, len(links[k]), component[k], component[k] == k) for k in vectors}


@pytest.mark.parametrize("threshold", [0.9, 0.5, -0.2])
def test_links_match_all_pairs_of_vectors(spark, monkeypatch, threshold):
    monkeypatch.setattr(ed, "TILE", 16)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 10))
    vectors = {k: (centres[k % 12] + rng.normal(size=10) * 0.05 * (k % 9)).tolist() for k in range(200)}
    vectors |= {300 + k: vectors[5] for k in range(40)}
    vectors |= {400: None, 401: [], 402: [0.0] * 10, 403: [1.0, None] * 5, 404: [float("nan")] * 10, 405: [float("inf")] * 10,
                406: vectors[7][:4], 407: [x * 3 for x in vectors[7][:4]], 408: [x * 1e200 for x in vectors[7]]}
    rows = [(k, v, "x") for k, v in vectors.items()] + [(300, vectors[5], "again")]
    out = ed.embedding_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, width string"), threshold)
    assert sorted(tuple(r) for r in out.collect()) == sorted(expected_links(
        {k: v if k != 408 else vectors[7] for k, v in vectors.items()}, threshold))


def test_unusable_vectors_alone(spark):
    rows = [(1, None), (2, [0.0]), (None, None)]
    out = ed.embedding_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert {tuple(r) for r in out.collect()} == {(1, 0, 1, True), (2, 0, 2, True), (None, 0, None, False)}
    assert ed.embedding_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
