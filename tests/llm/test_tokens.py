"""Token files and encoders against the tokenizer libraries."""

import os
import tempfile
import zlib

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerkit.llm.encoding import default_tokenizer
from ledgerkit.llm.pieces import PieceModel, default_model, encode_texts
from ledgerkit.llm.plane_files import token_digests, write_token_blocks
from ledgerkit.llm.separators import token_counts


def test_plane_files_round_trip(spark, docs, texts, scratch):
    write_token_blocks(docs, f"{scratch}/blocks", default_tokenizer(), block_ids=500)
    library, start = Tokenizer.from_file(default_tokenizer()), 0
    got = {r.doc_id: tuple(r)[1:] for r in token_digests(spark, f"{scratch}/blocks").collect()}
    for k, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert got[k] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_special_strings_repeated_rows_and_no_rows(spark, scratch):
    texts = ["a <|endoftext|> b", "a  <|endoftext|>  b <|endoftext|>", "<|endoftext|", None, "plain words", "plain words"]
    ids_of = lambda t: [*Tokenizer.from_file(default_tokenizer()).encode(t or "", add_special_tokens=False).ids, 0]
    rows = spark.createDataFrame([(min(k, 4), t) for k, t in enumerate(texts)], "doc_id long, text string")
    write_token_blocks(rows, f"{scratch}/blocks", default_tokenizer())
    got = sorted(tuple(r) for r in token_digests(spark, f"{scratch}/blocks").collect())
    lengths = [len(ids_of(t)) for t in texts]
    assert got == [(min(k, 4), sum(lengths[:k]), lengths[k], zlib.crc32(np.array(ids_of(t), "<u4").tobytes())) for k, t in enumerate(texts)]
    write_token_blocks(rows.where("false"), f"{scratch}/none", default_tokenizer())
    assert token_digests(spark, f"{scratch}/none").count() == 0


def test_separators_across_blocks(spark, scratch):
    rng, want = np.random.default_rng(1), {}
    folder = tempfile.mkdtemp(dir=scratch)
    for name, n in enumerate([0, 1, 5, 17, 64, 200]):
        ids, begin, number = rng.integers(0, 4, n).astype("<u2"), 0, 0
        ids.tofile(os.path.join(folder, f"{name}.ids"))
        for end in np.flatnonzero(ids == 0):
            want[f"{name}.ids", number] = (begin, end + 1 - begin, True)
            begin, number = end + 1, number + 1
        if begin < n:
            want[f"{name}.ids", number] = (begin, n - begin, False)
    got = token_counts(spark, folder, end_id=0, id_bytes=2, block_bytes=16).collect()
    assert {(os.path.basename(r.file), r.doc_no): (r.start, r.n_tokens, r.ended) for r in got} == want


def test_pieces_match_the_library(docs, texts, empty):
    library = SentencePieceProcessor(model_file=default_model())
    for row in encode_texts(docs, default_model()).collect():
        assert row.token_ids == library.encode(texts[row.doc_id] or "")
        assert row.round_trip
    assert encode_texts(empty, default_model()).count() == 0


def test_new_words_are_cut_into_pieces_a_bounded_number_at_a_time(monkeypatch):
    model, at_once = PieceModel(default_model()), []
    learn = model._learn
    monkeypatch.setattr(model, "_learn", lambda words: at_once.append(len(words)) or learn(words))
    text = " ".join(f"w{k}" for k in range(20_000))  # made up for the test
    assert [model.decode(ids) for ids in model.encode([text])] == [text]
    assert sum(at_once) == 20_000 and max(at_once) < 10_000
