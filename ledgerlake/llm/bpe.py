"""Byte-pair encodings of whole texts with a cache of space-separated chunks.

The encoder never joins what a space separates, so a text's ids are those of
its chunks, each with the space before it, one after the other. A chunk is
encoded once and then looked up, by later tasks of the same Python worker too.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

#: A chunk holds no more than the space before it; where white space follows a space, the split is slower.
_MORE_SPACE, _SPLIT = re.compile(r" \s"), re.compile(r" (?=\S)")
#: New chunks remembered until the ones before them are forgotten.
CACHED = 250_000
#: Chunks encoded as one text, and how the vocabulary writes a space.
JOINED, SPACE = 500, "\u0120"


def chunks(text: str) -> list[str]:
    """``text`` split at every space that begins a chunk; all but the first lack that space."""
    return _SPLIT.split(text) if _MORE_SPACE.search(text) else text.split(" ")


def tokenizer_file(path: str | None = None) -> bytes:
    """The definition of a tokenizer: a ``.json`` file, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return file.read()


class Encoder:
    """Ids of texts as little-endian unsigned 32-bit numbers, without added special tokens."""

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(definition)
        self.special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.chunks: dict[str, bytes] = {}
        self.former: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[n for token, n in vocabulary.items() if token.startswith(SPACE)]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """The ids of every chunk with the space before it, many chunks to a text.

        The only tokens that begin with a space are the first ones of the chunks. Chunks
        that hold further spaces are encoded one by one.
        """
        spaced = [c for c in chunks if " " in c]
        spaced = dict(zip(spaced, self._encode([" " + c for c in spaced]), strict=True))
        plain = [c for c in chunks if " " not in c] if spaced else chunks
        found = []
        for ids in self._encode([" " + " ".join(plain[i:i + JOINED]) for i in range(0, len(plain), JOINED)]):
            first = np.flatnonzero(self.after_space[np.frombuffer(ids, "<u4")]) * 4
            edges = [*first.tolist(), len(ids)]
            found += [ids[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
        if not spaced:
            return found
        following = iter(found)
        return [spaced[c] if c in spaced else next(following) for c in chunks]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text; NULL counts as empty."""
        firsts, split = [], []
        for text in texts:
            parts = [text or ""] if not text or any(s in text for s in self.special) else chunks(text)
            firsts.append(parts.pop(0))
            split.append(parts)
        if len(self.chunks) > CACHED:
            self.chunks, self.former = {}, self.chunks
        known, former = self.chunks, self.former
        new = set().union(*split).difference(known)
        known.update((c, former[c]) for c in new if c in former)
        new = [*new.difference(known)]
        known.update(zip(new, self._encode_chunks(new), strict=True))
        return [first + b"".join(map(known.__getitem__, parts))
                for first, parts in zip(self._encode(firsts), split, strict=True)]


@lru_cache(maxsize=1)
def shared_encoder(definition: bytes) -> Encoder:
    """The encoder that all tasks of a Python worker share, with the chunks they have seen."""
    return Encoder(definition)
