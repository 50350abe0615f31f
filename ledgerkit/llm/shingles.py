"""Distinct word shingles of whole texts as 64-bit hashes, for a batch of texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text worked on at once; one longer text is worked on alone.
SLICE = 1 << 19

_RANDOM = np.random.default_rng(20240229)
_LETTER = _RANDOM.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTER[65:91] = _LETTER[97:123]  # A-Z count as a-z
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 0xD1B54A32D192ED03


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _text_slices(texts: pa.StringArray) -> Iterator[tuple[int, int]]:
    sizes = np.fromiter((len(t.as_buffer()) if t.is_valid else 0 for t in texts), np.int64, len(texts))
    begin, held = 0, 0
    for k, size in enumerate(sizes.tolist()):
        if k > begin and held + size > SLICE:
            yield begin, k
            begin, held = k, 0
        held += size
    if begin < len(texts):
        yield begin, len(texts)


def distinct_shingles(texts: pa.StringArray, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``counted_shingles`` without the counts."""
    return ((begin, owner, hashes) for begin, owner, hashes, _ in counted_shingles(texts, width))


def counted_shingles(texts: pa.StringArray, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (number of the first text, owner, hash, count), sorted by owner and hash.

    owner is a text's place after the first. A text with fewer words than the
    width has its whole sequence of words as one shingle; one without words or a
    null one has none."""
    for begin, end in _text_slices(texts):
        parts = [t.as_buffer() if t.is_valid else b"" for t in texts[begin:end]]
        data = np.frombuffer(b" ".join(parts) + b" ", dtype=np.uint8)
        stops = np.cumsum([len(p) + 1 for p in parts])
        space = _IS_SPACE[data]
        before = np.concatenate(([True], space[:-1]))
        starts, ends = np.flatnonzero(~space & before), np.flatnonzero(space & ~before)
        # A word's hash from running sums, shifted to where it would stand at the front.
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_LETTER[data] * _powers(_BASE, len(data)), dtype=np.uint64)))
        word = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts] + (ends - starts).astype(np.uint64))
        owner = np.searchsorted(stops, starts, side="right")
        n_words = np.bincount(owner, minlength=end - begin)
        whole = max(len(word) - width + 1, 0)
        total = np.zeros(whole, np.uint64)
        for k in range(width):
            total = total * np.uint64(_STEP) + word[k:k + whole]
        inside = owner[:whole] == owner[width - 1:width - 1 + whole]
        hashes, owners = [mix(total[inside])], [owner[:whole][inside]]
        firsts = np.cumsum(n_words) - n_words
        for k in np.flatnonzero((n_words > 0) & (n_words < width)).tolist():
            one = np.full(1, n_words[k], np.uint64)
            for x in word[firsts[k]:firsts[k] + n_words[k]]:
                one = mix(one * np.uint64(_STEP) + x)
            hashes.append(one)
            owners.append(np.array([k]))
        h, o = np.concatenate(hashes), np.concatenate(owners)
        order = np.lexsort((h, o))
        h, o = h[order], o[order]
        new = np.ones(len(h), dtype=bool)
        new[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
        yield begin, o[new], h[new], np.diff(np.append(np.flatnonzero(new), len(h)))
