"""Byte-level BPE encoding of whole texts inside Python tasks.

A piece of text that starts at a single space before a visible character never
merges with what stands before it. Texts are therefore cut there, and the ids of
each cut, mostly one word, are remembered: a corpus repeats its words far more
often than it has new ones. The result is that of encoding each text whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

# Words remembered by one Python worker; when full, it starts afresh.
MEMORY = 1_000_000
# New words encoded as one text.
JOINED = 200
# A space not followed by a visible character: cuts at single spaces are unsafe there.
_UNSAFE = re.compile(r" (?:\s|$)")
_CUT = re.compile(r"(?= \S)")


class Encoder:
    """Encodes texts with a tokenizer file, ids as little-endian unsigned 32-bit bytes.

    The string of a special token in a text is ordinary text, or with ``find_special``
    that token, as the tokenizer library itself reads it."""

    def __init__(self, path: str, find_special: bool = False):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not find_special
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()] if find_special else []
        # Tokens are written with one character for each byte.
        self.n_bytes = np.array([len(self.tokenizer.id_to_token(i) or "")
                                 for i in range(self.tokenizer.get_vocab_size())])
        self.seen: dict[str, bytes] = {}

    def texts(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; a null text has none."""
        texts = list(texts)
        # A special token changes how the text beside it is split, so such texts are encoded whole.
        whole = {k: self._whole(t) for k, t in enumerate(texts) if t and any(s in t for s in self.special)}
        cuts = [[] if k in whole else self._cuts(text) for k, text in enumerate(texts)]
        if len(self.seen) > MEMORY:
            self.seen = {}
        self._learn({c for one in cuts for c in one if c not in self.seen})
        seen = self.seen
        return (whole[k] if k in whole else b"".join([seen[c] for c in one]) for k, one in enumerate(cuts))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn(self, new: set[str]) -> None:
        """Encode new cuts, many as one text, and part the ids by their bytes."""
        follows = [c for c in new if c[0] == " " and c[1:2].strip()]
        groups = [[c] for c in new.difference(follows)]
        groups += [follows[at:at + JOINED] for at in range(0, len(follows), JOINED)]
        found = self.tokenizer.encode_batch(["".join(g) for g in groups], add_special_tokens=False)
        for group, encoding in zip(groups, found, strict=True):
            ids = np.array(encoding.ids, dtype="<u4")
            ends = np.cumsum(self.n_bytes[ids])
            stops = np.searchsorted(ends, np.cumsum([len(c.encode()) for c in group]), side="right") * ids.itemsize
            packed, start = ids.tobytes(), 0
            for cut, stop in zip(group, stops.tolist(), strict=True):
                self.seen[cut] = packed[start:stop]
                start = stop

    @staticmethod
    def _cuts(text: str | None) -> list[str]:
        if not text:
            return []
        if _UNSAFE.search(text):
            return [c for c in _CUT.split(text) if c]
        first, *rest = text.split(" ")
        return [first, *[" " + word for word in rest]] if first else [" " + word for word in rest]


@lru_cache(maxsize=2)
def encoder(path: str, find_special: bool = False) -> Encoder:
    """One encoder for each Python worker; Spark runs the tasks side by side, so
    the tokenizer itself uses one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path, find_special)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
