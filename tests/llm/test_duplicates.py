"""Near duplicates, repeated bytes and line chunks against brute force."""

import hashlib
import random
import re
from collections import Counter

import pytest

from ledgerkit.llm import near_duplicates as near
from ledgerkit.llm.line_chunks import remove_repeats, without_repeats
from ledgerkit.llm.near_duplicates import near_duplicates, one_of_each_group, verify
from ledgerkit.llm.repeated_bytes import remove_repeated


def groups(texts, width, percent):
    sets, root = [], list(range(len(texts)))
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + width]) for i in range(max(len(w) - width, 0) + 1)} if w else set())
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root, strict=True))}


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_components_match_all_pairs(docs, texts, width, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, width, percent).collect()}
    assert got == groups(texts, width, percent)


def test_a_document_with_a_copied_text_is_linked_by_its_other_text(spark):
    text = lambda name, last: " ".join([*[f"{name}{k}" for k in range(80)], last])
    rows = [(1, text("a", "end")), (2, text("a", "end")), (2, text("b", "end")), (3, text("b", "changed")), (4, text("c", "end"))]
    out = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in out} == {(1, 1), (2, 1), (3, 1), (4, 4)}


def test_one_document_of_each_group_stays(docs, texts, empty):
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r for _, r in groups(texts, 5, 80).values()})
    assert one_of_each_group(empty).count() == 0


def test_repeated_bytes_match_a_count_of_all_windows(docs, texts, empty):
    data = [(t or "").encode() for t in texts]
    count = Counter(b[i:i + 200] for b in data for i in range(len(b) - 199))
    for row in remove_repeated(docs).collect():
        b = data[row.doc_id]
        gone = {k for i in range(len(b) - 199) if count[b[i:i + 200]] > 1 for k in range(i, i + 200)}
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(b), len(gone), sum(k - 1 not in gone for k in gone))
        assert hashlib.sha256(row.kept).digest() == hashlib.sha256(bytes(x for k, x in enumerate(b) if k not in gone)).digest()
    assert remove_repeated(empty).count() == 0


def test_the_inside_of_a_shared_passage_stays_once(spark, docs, texts, empty):
    # Chunks at a passage's edges reach into what stands around it and differ.
    passage = [f"line {k} of the passage" for k in range(60)]
    rows = [(k, "\n".join([f"own {k}", *passage, f"end {k}"])) for k in range(4)]
    out = {r.doc.doc_id: r.kept_text for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[0] == rows[0][1]
    assert all(f"own {k}" in out[k] and f"end {k}" in out[k] and not any(x in out[k].split("\n") for x in passage[15:45])
               for k in range(1, 4))
    single = {r.doc.doc_id: r.kept_text for r in remove_repeats(docs).collect()}
    assert all(single[k] == t for k, t in enumerate(texts) if t is None or "\n" not in t)
    assert without_repeats(docs).columns == docs.columns
    assert without_repeats(empty).count() == 0


def kept_lines(texts):
    """Which text each text leaves: of equal pairs of neighbouring lines the first stays."""
    count, seen, pairs, out = Counter(), set(), [], []
    for t in texts:
        lines = t.split("\n")
        written = [i for i, x in enumerate(lines) if x.strip()]
        pairs.append([(i, j, "\n".join(lines[i:j + 1])) for i, j in zip(written, written[1:], strict=False)])
        count.update(p for *_, p in pairs[-1])
    for t, own in zip(texts, pairs, strict=True):
        gone, needed = set(), set()
        for i, j, p in own:
            if count[p] > 1:
                (gone if p in seen else needed).update(range(i, j + 1))
                seen.add(p)
        out.append("\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone - needed))
    return out


@pytest.mark.parametrize("gap", ["\n", "\n\n"])
def test_short_shared_passages_go_whole_whatever_surrounds_them(spark, gap):
    texts, expected = [], []
    for n in range(2, 7):
        passage = [f"passage {n} line {k}" for k in range(n)]
        for copy in range(4):
            before, after = ([f"{side} {n} {copy} {k}" for k in range(size)] for side, size in (("before", copy), ("after", 3 - copy)))
            texts.append(gap.join([*before, *passage, *after]))
            expected.append([*before, *(passage if copy == 0 else []), *after])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc.doc_id: r.kept_text for r in remove_repeats(rows).collect()}
    assert [[x for x in out[k].split("\n") if x] for k in range(len(texts))] == expected


def test_kept_lines_match_brute_force(spark, texts):
    rng = random.Random(3)
    mixed = ["\n".join(rng.choice(["a", "b", "c", "d", "e", "f", "g", "h", "", " "]) for _ in range(rng.randint(1, 9))) for _ in range(60)]
    for given in (mixed, [t or "" for t in texts]):
        rows = spark.createDataFrame(list(enumerate(given)), "doc_id long, text string").repartition(3)
        out = {r.doc.doc_id: (r.kept_text, r.n_removed) for r in remove_repeats(rows).collect()}
        kept = kept_lines(given)
        assert [out[k][0] for k in range(len(given))] == kept
        assert all((n > 0) == (text != given[k]) for k, (text, n) in out.items())


def test_a_shared_passage_alone_makes_few_pairs(spark, monkeypatch):
    rng = random.Random(8)
    fresh = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passage = fresh(1500)
    texts = [f"{fresh(700)} {passage} {fresh(700)}" for _ in range(40)]
    texts.append(texts[0] + " more")
    seen = []

    def counted(docs, pairs, *rest):
        seen.append(pairs.count())
        return verify(docs, pairs, *rest)

    monkeypatch.setattr(near, "verify", counted)
    out = near.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in out} == {k: k % 40 for k in range(41)}
    assert 1 <= sum(seen) <= 3
