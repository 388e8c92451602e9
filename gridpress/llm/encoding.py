"""Encoding whole texts with a subword vocabulary, inside tasks.

A byte-level vocabulary never joins what stands on both sides of a space
that precedes a visible character, or a letter with the punctuation after
it. So a text can be cut there, each distinct piece encoded once, and the
pieces' ids put together again. Words
repeat, which makes this many times faster than encoding text by text, and
gives the same ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from gridpress.llm.hashing import SpanMemory, byte_hashes, text_blocks

TOKENIZER_FILE = "byte_bpe_50k.json"

# Bytes that may follow a cut: visible ASCII and the first bytes of other
# characters, but for those that begin Unicode's own white space.
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[0x21:0x7F] = True
_VISIBLE[0xC3:0xF5] = True
_VISIBLE[[0xE1, 0xE2, 0xE3]] = False
_LETTER, _PUNCTUATION = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_LETTER[[i for i in range(128) if chr(i).isalpha()]] = True
_PUNCTUATION[[i for i in range(0x21, 0x7F) if not chr(i).isalnum()]] = True


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in a folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class Encoder:
    """Encodes Arrow string columns; keeps the ids of pieces it has seen."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.specials = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.reset()

    def reset(self) -> None:
        self.memory = SpanMemory(self.encode_pieces)
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.starts = np.zeros(1 << 16, dtype=np.int64)
        self.pieces = 0

    def encode_pieces(self, pieces: list[bytes]) -> None:
        encoded = self.tokenizer.encode_batch_fast([p.decode("utf-8", "replace") for p in pieces], add_special_tokens=False)
        ids = [e.ids for e in encoded]
        counts = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        flat = np.fromiter(chain.from_iterable(ids), dtype=np.uint32, count=int(counts.sum()))
        used, self.pieces = self.pieces, self.pieces + len(ids)
        end = self.starts[used]
        while len(self.starts) <= self.pieces:
            self.starts = np.concatenate((self.starts, np.zeros_like(self.starts)))
        while len(self.ids) < end + len(flat):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        self.ids[end : end + len(flat)] = flat
        self.starts[used + 1 : self.pieces + 1] = end + np.cumsum(counts)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per block of texts: all their ids, and each text's bounds among them."""
        for _, data, cuts in text_blocks(texts):
            if self.memory.full():
                self.reset()
            begins = np.zeros(len(data) + 1, dtype=bool)
            begins[1:-1] = _LETTER[data[:-1]] & _PUNCTUATION[data[1:]]
            begins[:-2] |= (data[:-1] == 32) & _VISIBLE[data[1:]]
            text = data.tobytes()
            for special in self.specials:
                at = text.find(special)
                while at >= 0:
                    begins[at + 1 : at + len(special)] = False
                    at = text.find(special, at + len(special))
            begins[cuts[:-1]] = True
            begins[-1] = False
            starts = np.flatnonzero(begins)
            ends = np.append(starts[1:], len(data)) if len(starts) else starts
            rows = self.memory.rows(data, starts, ends, byte_hashes(data, starts, ends)) if len(starts) else starts
            counts = self.starts[rows + 1] - self.starts[rows]
            sums = np.concatenate(([0], np.cumsum(counts)))
            take = np.arange(sums[-1]) + np.repeat(self.starts[rows] - sums[:-1], counts)
            yield self.ids[take], sums[np.searchsorted(starts, cuts)]


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This worker's encoder for a vocabulary; later tasks use it again."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]
