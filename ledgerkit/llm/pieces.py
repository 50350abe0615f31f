"""Encode and decode texts with a SentencePiece BPE model by suffix-array matching.

The new words of a batch are laid end to end and all positions are sorted by what
follows them. Binary search then finds, for every piece of the vocabulary, the range
of positions where it occurs. Each occurrence is an edge over the text; sorted by
where they end, edges are relaxed once: of those that end at a place, the one whose
piece can stand after the piece before it belongs to the encoding. Two pieces can
stand side by side when no merge across their border would have come before the
merges that made them. The result is that of the model's own merging.

A null text counts as empty and has no ids. A character outside the vocabulary is
written as its bytes. Decoding gives the text back, with U+2581 as a space.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.common import documents

MARK = "▁"
_WORD = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
# Words whose ids are remembered, and new ones that are cut into pieces at once.
MEMORY = 300_000
WORDS_AT_ONCE = 8_192
BATCH = 512


class PieceModel:
    """The vocabulary and the merges that lead to each piece."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        self.byte_id = np.zeros(256, np.int32)
        self.raw = []
        ids: dict[str, int] = {}
        for i in range(n):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_id[int(piece[3:5], 16)] = i
                self.raw.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.raw.append(b"")
            else:
                ids[piece] = i
                self.raw.append(piece.replace(MARK, " ").encode())
        # Merges happen in the order of scores; characters are there from the start.
        order = sorted((p for p in ids if len(p) > 1), key=lambda p: (-model.get_score(ids[p]), ids[p]))
        rank = {p: k for k, p in enumerate(order)}
        self.time = np.full(n + 1, -1, np.int64)  # the last id stands for a character written as bytes
        self.left, self.right = np.arange(n + 1), np.arange(n + 1)
        usable = [p for p in ids if len(p) == 1]
        for piece in order:
            halves = self._merged(piece, rank)
            if len(halves) == 2 and all(h in ids for h in halves):
                i = ids[piece]
                self.time[i], self.left[i], self.right[i] = rank[piece], ids[halves[0]], ids[halves[1]]
                usable.append(piece)
        pairs = [(ids[p[:k]] << 20 | ids[p[k:]], rank[p]) for p in order for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids]
        keys, times = np.array(pairs, np.int64).reshape(-1, 2).T
        at = np.argsort(keys)
        self.pair_keys, self.pair_times = np.append(keys[at], np.iinfo(np.int64).max), np.append(times[at], 0)
        self.other, self.usable = n, usable
        texts = [p.encode() for p in usable]
        self.width = max(map(len, texts))
        self.sizes, self.ids = np.array([len(t) for t in texts]), np.array([ids[p] for p in usable])
        self.low = np.array(texts, dtype=f"S{self.width}")
        self.high = np.array([t.ljust(self.width, b"\xff") for t in texts], dtype=f"S{self.width}")
        self.seen: dict[str, bytes] = {}

    @staticmethod
    def _merged(piece: str, rank: dict[str, int]) -> list[str]:
        """What merging makes of a piece's characters just before the piece itself."""
        parts = list(piece)
        while len(parts) > 2:
            best = min(range(len(parts) - 1), key=lambda k: rank.get(parts[k] + parts[k + 1], 1 << 40))
            if parts[best] + parts[best + 1] not in rank:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def side_by_side(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between pieces a and b alone. The merges
        are undone latest first, looking for one across the border that came earlier."""
        a, b, good = a.copy(), b.copy(), np.ones(len(a), bool)
        until, left = np.full(len(a), 1 << 40), np.arange(len(a))
        while len(left):
            x, y = a[left], b[left]
            key = x << 20 | y
            at = np.searchsorted(self.pair_keys, key)
            crossed = (self.pair_keys[at] == key) & (self.pair_times[at] < until[left])
            good[left[crossed]] = False
            tx, ty = self.time[x], self.time[y]
            undo_a, undo_b = tx > ty, (ty >= tx) & (ty >= 0)
            a[left[undo_a]], until[left[undo_a]] = self.right[x[undo_a]], tx[undo_a]
            # An equal merge further left comes first.
            b[left[undo_b]], until[left[undo_b]] = self.left[y[undo_b]], ty[undo_b] + 1
            left = left[~crossed & (undo_a | undo_b)]
        return good

    def _edges(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of every occurrence of a piece in the text."""
        padded = np.concatenate((data, np.zeros(self.width, np.uint8)))
        rows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, self.width)[:len(data)])
        following = rows.view(f"S{self.width}").ravel()
        suffixes = np.argsort(following, kind="stable")
        ordered = following[suffixes]
        first = np.searchsorted(ordered, self.low, side="left")
        count = np.searchsorted(ordered, self.high, side="right") - first
        which = np.repeat(np.arange(len(count)), count)
        place = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
        start = suffixes[place]
        return start, start + self.sizes[which], self.ids[which]

    def _learn(self, words: list[str]) -> None:
        texts = [w.encode() for w in words]
        data = np.frombuffer(b"\x00".join(texts) + b"\x00", np.uint8)
        sizes = np.array([len(t) for t in texts])
        begin = np.cumsum(sizes + 1) - sizes - 1
        start, end, piece = self._edges(data)
        # Characters without a piece of their own are edges too, written as bytes.
        heads = np.flatnonzero((data & 0xC0) != 0x80)
        tails = np.append(heads[1:], len(data))
        own = np.zeros(len(data) + 1, bool)
        characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        one = characters[end] - characters[start] == 1
        own[start[one]] = True
        own[begin + sizes] = True  # between words
        lone = ~own[heads]
        start, end = np.concatenate((start, heads[lone])), np.concatenate((end, tails[lone]))
        piece = np.concatenate((piece, np.full(lone.sum(), self.other)))
        base = np.repeat(begin, sizes + 1)[start]
        order = np.argsort(end - base, kind="stable")
        start, end, piece, first = start[order], end[order], piece[order], (start == base)[order]
        depth = end - base[order]
        last, before = np.full(len(data) + 1, -1), np.zeros(len(data) + 1, np.int64)
        steps = np.flatnonzero(np.concatenate(([True], depth[1:] != depth[:-1], [True])))
        for lo, hi in zip(steps[:-1].tolist(), steps[1:].tolist(), strict=True):
            s, e, p, f = start[lo:hi], end[lo:hi], piece[lo:hi], first[lo:hi]
            fits = f.copy()
            open_ = np.flatnonzero(~f & (last[s] >= 0))
            fits[open_] = self.side_by_side(last[s[open_]], p[open_])
            last[e[fits]], before[e[fits]] = p[fits], s[fits]
        last, before = last.tolist(), before.tolist()
        for word, text, lo, size in zip(words, texts, begin.tolist(), sizes.tolist(), strict=True):
            at, found = lo + size, []
            while at > lo:
                if last[at] == self.other:
                    found += self.byte_id[np.frombuffer(text[before[at] - lo:at - lo], np.uint8)][::-1].tolist()
                else:
                    found.append(last[at])
                at = before[at]
            self.seen[word] = np.array(found[::-1], "<i4").tobytes()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, as little-endian 32-bit bytes."""
        cut = [_WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        if len(self.seen) > MEMORY:
            self.seen = {}
        new = list({w for one in cut for w in one if w not in self.seen})
        for at in range(0, len(new), WORDS_AT_ONCE):
            self._learn(new[at:at + WORDS_AT_ONCE])
        return (b"".join([self.seen[w] for w in one]) for one in cut)

    def decode(self, ids: bytes) -> str:
        raw = self.raw
        return b"".join([raw[i] for i in np.frombuffer(ids, "<i4").tolist()]).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, token_ids and round_trip: whether decoding them gives the text back."""
    schema = pa.schema([("doc_id", pa.int64()), ("token_ids", pa.list_(pa.int32())), ("round_trip", pa.bool_())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                texts = part.column("text").to_pylist()
                ids = list(pieces.encode(texts))
                same = [pieces.decode(i) == (t or "").replace(MARK, " ") for i, t in zip(ids, texts, strict=True)]
                ends = np.concatenate(([0], np.cumsum([len(i) // 4 for i in ids]))).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), values),
                                                  pa.array(same)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, token_ids array<int>, round_trip boolean")


def corpus_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document, checked by decoding them."""
    return encode_texts(documents(spark, data_dir), default_model()).select(
        "doc_id", F.size("token_ids").alias("n_tokens"), "round_trip", "token_ids")
